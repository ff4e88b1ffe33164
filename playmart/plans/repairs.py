"""Repair jobs for the staging and star schema tables. Each is safe to rerun and makes one commit per table."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, min_by, struct

from playmart.functions.calendar import day_of
from playmart.functions.epoch import date_pushdown_filter
from playmart.operators.frames import union_by_name
from playmart.operators.merge import find_new_rows, replace_by_key
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.plans import derive
from playmart.plans.inserts import insert, reserve_ids
from playmart.plans.loads import build_missing_time_rows
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    EVENT_VALUE_COLUMNS,
    FACT_SONGPLAYS,
    STG_EVENTS,
    STG_SONGS,
)
from playmart.sources.storage import materialize
from playmart.sources.table import Table
from playmart.sources.updates import delete_days
from playmart.sources.warehouse import Warehouse


def compact_events(warehouse: Warehouse) -> Table:
    """Remove the duplicate staged events caused by retries and repeated loads.

    Among events that differ only by load, keep the earliest and store the group's row count in the audit
    column `copies`. Incomplete events are not filtered out. The audit column `file_path` is dropped.
    """
    table = warehouse.table(STG_EVENTS)
    deduped = (
        table.read()
        .groupBy(EVENT_VALUE_COLUMNS)
        .agg(F.min("load_no").alias("load_no"), count("*").alias("copies"))
    )
    return table.overwrite(deduped).commit()


def dedupe_plays(warehouse: Warehouse) -> Table:
    """Deduplicate facts on start time, user and session, keeping the lowest `songplay_id`.

    Each retained row stores the number of duplicates removed in the audit column `rows_removed`. The merge key
    includes the song, so the next merge reinserts removed plays of other songs if their events are still staged.
    """
    table = reserve_ids(warehouse.table(FACT_SONGPLAYS))
    key = FACT_SONGPLAYS.key
    non_key_struct = struct(
        *(name for name in FACT_SONGPLAYS.columns if name not in key)
    )
    groups = (
        table.read()
        .groupBy(*key)
        .agg(
            min_by(non_key_struct, "songplay_id").alias("kept"),
            count("*").alias("size"),
        )
    )
    return table.overwrite(
        groups.select(*key, "kept.*", (col("size") - 1).alias("rows_removed"))
    ).commit()


def rebuild_days(warehouse: Warehouse, start_date: date, end_date: date) -> Table:
    """Rebuild the facts for an inclusive date range from staging.

    Only files with facts in that range are rewritten. Days that staging no longer covers end up empty.
    """
    if start_date > end_date:
        raise ValueError(
            f"the range of days ends on {end_date}, before it begins on {start_date}"
        )
    events = warehouse.read(STG_EVENTS).filter(
        date_pushdown_filter(start_date, end_date)
    )
    valid_plays = derive.logged_plays(events).filter(
        "user_id IS NOT NULL AND session_id IS NOT NULL"
    )
    plays = valid_plays.filter(day_of("start_time").between(start_date, end_date))
    playable_songs = derive.playable_songs(
        warehouse.read(DIM_SONGS), warehouse.read(DIM_ARTISTS)
    )
    retained_facts = delete_days(
        reserve_ids(warehouse.table(FACT_SONGPLAYS)), [(start_date, end_date)]
    )
    return insert(
        retained_facts,
        derive.expand_to_fact_rows(derive.match_titles(plays, playable_songs)),
    ).commit()


def correct_songs(warehouse: Warehouse) -> Table:
    """Update existing songs from their latest staged load, applying corrections that the merge ignores.

    Changed songs store the load number in the audit column `corrected_in`. New songs are left for the merge to
    insert, and facts are not modified. The next merge matches staged events against the corrected titles.
    """
    table = warehouse.table(DIM_SONGS)
    key = DIM_SONGS.key
    existing = table.read(*DIM_SONGS.audit.names)
    matched = lookup_join(warehouse.read(STG_SONGS), existing, key, "left_semi")
    versions = measured(
        derive.song_rows(
            matched.withColumnRenamed("load_no", "corrected_in"), "corrected_in"
        )
    )
    latest_loads = versions.groupBy(*key).agg(
        F.max("corrected_in").alias("corrected_in")
    )
    latest_rows = materialize(
        lookup_join(versions, latest_loads, latest_loads.columns, "left_semi")
    )

    combined = union_by_name(
        [
            latest_rows.withColumn("staged", lit(True)),
            existing.withColumn("staged", lit(False)),
        ]
    )
    comparison = combined.groupBy(DIM_SONGS.columns).agg(
        expr("any(staged) AS staged"), expr("any(NOT staged) AS stored")
    )
    changed_keys = (
        comparison.groupBy(*key)
        .agg(expr("any(staged) AND any(staged != stored) AS differs"))
        .filter("differs")
    )
    corrected = materialize(
        lookup_join(latest_rows, changed_keys, key, "left_semi").to(existing.schema)
    )
    return (
        table
        if corrected.isEmpty()
        else table.overwrite(replace_by_key(existing, corrected, key)).commit()
    )


def add_missing_members(warehouse: Warehouse) -> list[Table]:
    """Backfill missing user and time dimension rows that facts reference.

    Inferred users have null names and the level of their latest play until one of their events is merged.
    Songs and artists are first-write-wins, so they get no inferred members: those would block the real rows.
    """
    facts = warehouse.read(FACT_SONGPLAYS)
    users = warehouse.table(DIM_USERS)
    times = warehouse.table(DIM_TIME)
    latest_plays = facts.groupBy("user_id", "level").agg(
        F.max("start_time").alias("start_time")
    )
    missing_users = find_new_rows(
        latest_plays, users.read(), DIM_USERS.key, origin=facts
    )
    inferred_users = missing_users.groupBy("user_id").agg(
        F.max(struct("start_time", "level"))["level"].alias("level")
    )
    return [
        insert(users, inferred_users.to(DIM_USERS.schema)).commit(),
        insert(
            times, build_missing_time_rows(times, facts.select("start_time"))
        ).commit(),
    ]
