"""Stream-stream join between plays of unknown titles and catalog songs, in either arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.epoch import event_second
from playmart.operators.frames import union_by_name
from playmart.operators.merge import find_new_rows
from playmart.operators.skew import lookup_join
from playmart.schemas import DIM_SONGS
from playmart.sources.table import Table
from playmart.sources.updates import upsert
from playmart.sources.value_index import prune_parts_by_value
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import BatchPosition, StreamSource, start_foreach_batch
from playmart.streaming.tables import BUFFERED_PLAYS, BUFFERED_SONGS, LATE_MATCHES


def follow_late_matches(
    warehouse: Warehouse,
    events: StreamSource,
    records: StreamSource,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain play-to-song matches for titles missing from the song dimension when the stream first started.

    Both sides are buffered indefinitely. Plays stay buffered after a match, since another song with the same
    title may arrive. Each batch reads only the buffered parts that contain one of its titles.
    """

    def process_batch(
        batch: BatchPosition, plays_df: DataFrame, songs_df: DataFrame
    ) -> None:
        matches, play_buffer, song_buffer = (
            warehouse.create(spec)
            for spec in (LATE_MATCHES, BUFFERED_PLAYS, BUFFERED_SONGS)
        )
        known_songs = warehouse.table(DIM_SONGS)
        known_songs = known_songs.as_of(
            matches.notes.get("known_songs", known_songs.version)
        )
        all_plays = _buffer_unmatched_rows(play_buffer, plays_df, known_songs)
        all_songs = _buffer_unmatched_rows(song_buffer, songs_df, known_songs)
        new_plays = all_plays.since(play_buffer)
        new_songs = all_songs.since(song_buffer)
        join_inputs = (new_plays, _prune_parts_by_title(all_songs, new_plays)), (
            _prune_parts_by_title(play_buffer, new_songs),
            new_songs,
        )
        match_dfs = [
            lookup_join(left.read(), right.read(), ["title"])
            for left, right in join_inputs
            if left.parts and right.parts
        ]
        # Commit the matches first, so a replay that recomputes them sees the buffers as they were before this batch.
        matches = matches.note("known_songs", known_songs.version)
        batch.apply(
            matches,
            lambda table: (
                upsert(table, union_by_name(match_dfs)) if match_dfs else table
            ),
        )
        batch.apply(play_buffer, lambda _: all_plays)
        batch.apply(song_buffer, lambda _: all_songs)

    sources = [events.through(_select_plays), records.through(_select_songs)]
    return start_foreach_batch(
        "late_matches", warehouse.create(LATE_MATCHES), sources, process_batch, every
    )


def _buffer_unmatched_rows(buffer: Table, df: DataFrame, known_songs: Table) -> Table:
    return (
        buffer
        if df.isEmpty()
        else buffer.append(find_new_rows(df, known_songs.read(), ["title"]).distinct())
    )


def _prune_parts_by_title(buffer: Table, incoming: Table) -> Table:
    return (
        prune_parts_by_value(buffer, "title", incoming.read().select("title"))
        if incoming.parts
        else buffer.emptied()
    )


def _select_plays(events: DataFrame) -> DataFrame:
    return (
        events.select("song_title", "userid", event_second(), "load_no")
        .toDF(*BUFFERED_PLAYS.columns)
        .dropna()
    )


def _select_songs(records: DataFrame) -> DataFrame:
    return (
        records.select("title", "song_id", "load_no")
        .toDF(*BUFFERED_SONGS.columns)
        .dropna()
    )
