"""Summary tables that are refreshed incrementally to avoid rescanning already aggregated data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    hll_sketch_agg,
    hll_union_agg,
)

from playmart.functions.calendar import day_of
from playmart.functions.epoch import millis_to_date, filter_timestamped_events
from playmart.plans.inserts import affected_day_ranges
from playmart.schemas import (
    BIGINT,
    BINARY,
    DATE,
    FACT_SONGPLAYS,
    STG_EVENTS,
    TEXT,
    TableSpec,
    columns,
)
from playmart.sources.table import Table
from playmart.sources.updates import delete_days
from playmart.sources.warehouse import Warehouse

DAILY_SONG_PLAYS = TableSpec(
    "daily_song_plays",
    columns(
        play_date=DATE, song_id=TEXT, plays=BIGINT, paid_plays=BIGINT, listeners=BIGINT
    ),
    key=("play_date", "song_id"),
    sort_by=("play_date",),
    dated_by="play_date",
)
DAILY_USERS = TableSpec(
    "daily_user_sketches",
    columns(day=DATE, requests=BIGINT, users=BINARY),
    key=("day",),
)

# 2**14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
REGISTER_BITS = 14


def refresh_daily_song_plays(warehouse: Warehouse) -> Table:
    """Refresh the daily counts of plays, paid plays and exact distinct listeners for each song.

    Only days with new facts since the last refresh are recomputed.
    """
    table = warehouse.create(DAILY_SONG_PLAYS)
    facts = warehouse.table(FACT_SONGPLAYS)
    appended = _appended_since_refresh(facts, table)
    if appended is None:
        pending = table.overwrite(_aggregate_daily_song_plays(facts.read()))
    elif appended.parts:
        day_ranges = affected_day_ranges(appended.read(), "start_time")
        pending = delete_days(table, day_ranges).append(
            _aggregate_daily_song_plays(facts.read_days(day_ranges))
        )
    else:
        return table
    return pending.note("summarized", facts.version).commit()


def refresh_daily_users(warehouse: Warehouse) -> Table:
    """Refresh daily request counts and HyperLogLog user sketches, so that rollups need not scan the event log.

    Sketches are mergeable, so a refresh reads only the events staged since the last one.
    """
    table = warehouse.create(DAILY_USERS)
    events = warehouse.table(STG_EVENTS)
    appended = _appended_since_refresh(events, table)
    if appended is None:
        daily_users = _aggregate_daily_users(events.read())
    elif appended.parts:
        combined = table.read().union(_aggregate_daily_users(appended.read()))
        daily_users = combined.groupBy("day").agg(
            F.sum("requests").alias("requests"), hll_union_agg("users").alias("users")
        )
    else:
        return table
    return table.overwrite(daily_users).note("summarized", events.version).commit()


def _appended_since_refresh(source: Table, summary: Table) -> Table | None:
    """Return the data appended to `source` since the last refresh, or None if a full refresh is required."""
    if "summarized" not in summary.notes:
        return None
    snapshot = source.as_of(summary.notes["summarized"])
    return source.since(snapshot) if source.extends(snapshot) else None


def _aggregate_daily_song_plays(facts: DataFrame) -> DataFrame:
    return facts.groupBy(day_of("start_time").alias("play_date"), "song_id").agg(
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
        count_distinct("user_id").alias("listeners"),
    )


def _aggregate_daily_users(events: DataFrame) -> DataFrame:
    return (
        filter_timestamped_events(events, "userid")
        .groupBy(millis_to_date(col("millis")).alias("day"))
        .agg(
            count("*").alias("requests"),
            hll_sketch_agg("userid", REGISTER_BITS).alias("users"),
        )
    )
