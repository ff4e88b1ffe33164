"""Streaming jobs that incrementally update individual star schema tables from staged rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from playmart.operators.merge import find_new_rows
from playmart.operators.skew import lookup_join
from playmart.plans import derive
from playmart.plans.inserts import insert, reserve_ids, read_overlapping_days
from playmart.plans.loads import build_missing_time_rows
from playmart.schemas import DIM_ARTISTS, DIM_SONGS, DIM_TIME, FACT_SONGPLAYS
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import BatchPosition, StreamSource, start_foreach_batch


def follow_catalog(
    warehouse: Warehouse, records: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Insert new songs and artists as loads arrive in order, keeping the rows from each ID's first load.

    The load number is stored with the rows in the audit column `added_in`.
    """

    def process_batch(batch: BatchPosition, catalog_df: DataFrame) -> None:
        batch.apply(
            warehouse.table(DIM_SONGS),
            lambda table: _upsert_first_seen(
                table, derive.song_rows(catalog_df, "added_in")
            ),
        )
        batch.apply(
            warehouse.table(DIM_ARTISTS),
            lambda table: _upsert_first_seen(
                table, derive.artist_rows(catalog_df, "added_in")
            ),
        )

    source = records.through(lambda df: df.withColumnRenamed("load_no", "added_in"))
    return start_foreach_batch(
        "catalog", warehouse.table(DIM_SONGS), [source], process_batch, every
    )


def _upsert_first_seen(table: Table, candidates_df: DataFrame) -> Table:
    """Insert the rows from each key's first load.

    A batch can contain several loads or only part of one, so a key still accepts later rows from its first load.
    """
    key = table.spec.key
    existing_df = table.read("added_in")
    streamed_df = existing_df.filter("added_in IS NOT NULL")
    new_keys_df = find_new_rows(
        candidates_df.groupBy(*key).agg(F.min("added_in").alias("added_in")),
        existing_df,
        key,
    )
    first_loads_df = new_keys_df.union(streamed_df.select(new_keys_df.columns))
    accepted_df = lookup_join(
        candidates_df, first_loads_df, new_keys_df.columns, "left_semi"
    ).select(existing_df.columns)
    return insert(table, accepted_df.subtract(streamed_df))


def follow_time(
    warehouse: Warehouse, events: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Insert one time dimension row per distinct event second, including for late-arriving events."""

    def process_batch(batch: BatchPosition, times_df: DataFrame) -> None:
        batch.apply(
            warehouse.table(DIM_TIME),
            lambda table: insert(table, build_missing_time_rows(table, times_df)),
        )

    source = events.through(lambda df: derive.event_times(df).dropna())
    return start_foreach_batch(
        "time", warehouse.table(DIM_TIME), [source], process_batch, every
    )


def follow_plays(
    warehouse: Warehouse, events: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Join events to the stored dimensions and insert deduplicated songplay facts.

    Plays are deduplicated by user, song and second against facts that predate the stream, as in the batch load.
    Against the stream's own facts, only exact duplicates are dropped, so results do not depend on batch boundaries.
    """

    def insert_plays(table: Table, plays_df: DataFrame) -> Table:
        table = reserve_ids(table)
        first_streamed_id = table.notes.get("first_streamed_id", table.notes["next_id"])
        songs_df = derive.playable_songs(
            warehouse.read(DIM_SONGS), warehouse.read(DIM_ARTISTS)
        )
        existing_df = read_overlapping_days(table, plays_df)
        is_streamed = col("songplay_id") >= first_streamed_id
        candidates_df = find_new_rows(
            derive.match_titles(plays_df, songs_df),
            existing_df.filter(~is_streamed),
            derive.PLAY_KEY,
            plays_df,
        )
        new_facts_df = candidates_df.select(derive.PLAY_VALUES).distinct()
        if first_streamed_id < table.notes["next_id"]:
            new_facts_df = new_facts_df.subtract(
                existing_df.filter(is_streamed).select(derive.PLAY_VALUES)
            )
        return insert(table, new_facts_df).note("first_streamed_id", first_streamed_id)

    def process_batch(batch: BatchPosition, plays_df: DataFrame) -> None:
        batch.apply(
            warehouse.table(FACT_SONGPLAYS), lambda table: insert_plays(table, plays_df)
        )

    return start_foreach_batch(
        "plays",
        warehouse.table(FACT_SONGPLAYS),
        [events.through(derive.logged_plays)],
        process_batch,
        every,
    )
