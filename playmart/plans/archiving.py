"""Archive settled staging rows (those fully loaded into the star schema), so that merges no longer scan them.

The archive is committed first and staging second, both tagged with the same move ID. A failure between the commits
leaves the rows in both tables; the next run detects this, rolls back the archive write and retries the move.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, isnotnull, struct, when

from playmart.functions.epoch import event_second
from playmart.operators.frames import union_by_name
from playmart.operators.marks import POSITION, flag_by_position, with_row_position
from playmart.operators.merge import find_new_rows
from playmart.operators.parallel import run_concurrently
from playmart.operators.skew import lookup_join
from playmart.plans.derive import expand_to_fact_rows
from playmart.plans.inserts import insert, read_overlapping_days
from playmart.plans.layout import latest_equivalent_version
from playmart.plans.loads import IncrementalSource, late_matches
from playmart.plans.staging import get_last_load_no
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_ARCHIVE_TABLES,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from playmart.sources.storage import materialize, scratch_scope
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse


def archive_settled(warehouse: Warehouse) -> list[Table]:
    """Archive the staged rows that would add nothing in a merge. Plays with no matching song yet stay in staging.

    The next merge inserts the same songs, artists, time rows and facts as it would have. However, it derives user rows
    from the remaining events only, and only `match_archived` matches a new song with a known title to archived plays.
    """
    jobs = (STG_EVENTS, _flag_settled_events), (STG_SONGS, _flag_settled_records)
    # Flagging events also depends on staged songs, but only on unsettled ones, so the order does not matter.
    with scratch_scope():
        return run_concurrently(
            warehouse.spark, lambda job: _archive_settled_rows(warehouse, *job), jobs
        )


def match_archived(warehouse: Warehouse) -> Table:
    """Backfill facts for archived plays whose titles match late-arriving songs, which regular merges do not cover.

    Run this after a merge. The first run checks all songs; later runs check only those added since, and read only the
    archive parts that contain their titles. The operation is idempotent and does not modify the archive.
    """
    facts = warehouse.table(FACT_SONGPLAYS)
    events = warehouse.create(STAGING_ARCHIVE_TABLES[STG_EVENTS])
    catalog = warehouse.tables([DIM_SONGS, DIM_ARTISTS])
    songs, artists = map(
        _split_at_version, catalog, facts.notes.get("archive_matched", (None, None))
    )
    if not events.parts or not (songs.new.parts or artists.new.parts):
        return facts
    with scratch_scope():
        matches = late_matches(facts, events, songs, artists, mostly_known=True)
        pending = insert(
            facts,
            expand_to_fact_rows(
                matches.dropna(subset=["start_time", "user_id", "session_id"])
            ),
        )
    return pending.note(
        "archive_matched", [table.version for table in catalog]
    ).commit()


def _split_at_version(table: Table, version: int | None) -> IncrementalSource:
    """Split `table` into old and new rows at `version`. All rows are new if it is None or if rows were modified."""
    baseline = (
        table.emptied()
        if version is None
        else latest_equivalent_version(table, version)
    )
    return IncrementalSource(
        table, baseline if table.extends(baseline) else table.emptied()
    )


def _archive_settled_rows(
    warehouse: Warehouse,
    spec: TableSpec,
    flag_settled: Callable[[Warehouse, DataFrame], DataFrame],
) -> Table:
    staging = warehouse.table(spec)
    archive = warehouse.create(STAGING_ARCHIVE_TABLES[spec])
    last_move = archive.notes.get("move")
    if (
        last_move
        and last_move["from"] == staging.notes.get("id")
        and last_move["name"] != staging.notes.get("move")
    ):
        archive = (
            archive.since(archive.only(map(archive.root.resolve, last_move["parts"])))
            .note("move", None)
            .commit()
        )
    if not staging.parts:
        return staging

    output = staging.write(
        flag_settled(warehouse, with_row_position(staging.read(*spec.audit.names))),
        "settled",
    )
    settled_parts = output.folders("settled=true")
    move_id = uuid.uuid4().hex
    if not settled_parts:
        output.discard()
        return staging
    move = {
        "name": move_id,
        "from": staging.notes.get("id"),
        "parts": list(map(archive.root.relative, settled_parts)),
    }
    archive.attach(*settled_parts).note("move", move).commit()
    unsettled = staging.note("last_load", get_last_load_no(staging)).only(
        output.folders("settled=false")
    )
    return unsettled.note("move", move_id).commit()


def _flag_settled_records(warehouse: Warehouse, records: DataFrame) -> DataFrame:
    """Flag a record as `settled` if its song and artist keys are each null or already in their dimension."""
    return _flag_settled_rows(
        records,
        records,
        *(warehouse.read(spec).select(*spec.key) for spec in (DIM_SONGS, DIM_ARTISTS)),
    )


def _flag_settled_events(warehouse: Warehouse, events: DataFrame) -> DataFrame:
    """Flag an event as `settled` if its user row, its time row and a fact for each song with its title are loaded."""
    user = when(
        isnotnull("userid"),
        struct(col("userid").alias("user_id"), *DIM_USERS.columns[1:]),
    )
    title = when(isnotnull("sessionid"), col("song_title"))
    keyed = events.withColumns(
        {
            "user": user,
            "user_id": col("userid"),
            "start_time": event_second(),
            "title": title,
        }
    )
    event_times = keyed.select("start_time")
    loaded_users = warehouse.read(DIM_USERS).select(struct("*").alias("user"))
    loaded_times = read_overlapping_days(warehouse.table(DIM_TIME), event_times).select(
        "start_time"
    )
    loaded_plays = _find_fully_loaded_plays(
        warehouse, read_overlapping_days(warehouse.table(FACT_SONGPLAYS), event_times)
    )
    return _flag_settled_rows(events, keyed, loaded_users, loaded_times, loaded_plays)


def _find_fully_loaded_plays(warehouse: Warehouse, facts: DataFrame) -> DataFrame:
    """Return each (user, start time, title) with a fact for every song of that title, including songs not yet merged."""
    existing, staged = (
        warehouse.read(spec).select("song_id", "title")
        for spec in (DIM_SONGS, STG_SONGS)
    )
    songs = (
        existing.union(find_new_rows(staged, existing, DIM_SONGS.key))
        .dropna()
        .distinct()
    )
    songs = materialize(
        lookup_join(
            songs, songs.groupBy("title").agg(count("*").alias("songs")), ["title"]
        )
    )
    plays = lookup_join(
        facts.select("user_id", "start_time", "song_id").distinct(),
        songs,
        ["song_id"],
        origin=facts,
    )
    fully_loaded = (
        plays.groupBy("user_id", "start_time", "title", "songs")
        .count()
        .filter("count = songs")
    )
    return fully_loaded.select("user_id", "start_time", "title")


def _flag_settled_rows(
    rows: DataFrame, keyed: DataFrame, *loaded_keys: DataFrame
) -> DataFrame:
    """Flag a row as `settled` unless `keyed` has a fully non-null key at its position that is not in `loaded_keys`.

    Only keys and positions go through the anti joins, so they never shuffle the wide rows, however many keys are missing.
    """
    unmatched_positions = union_by_name(
        find_new_rows(
            keyed.select(*POSITION, *keys.columns).dropna(), keys, keys.columns
        ).select(*POSITION)
        for keys in loaded_keys
    )
    return (
        flag_by_position(rows, unmatched_positions, "lacks")
        .withColumn("settled", ~col("lacks"))
        .drop("lacks")
    )
