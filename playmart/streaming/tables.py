"""Specs for the streaming output and state tables, and the functions that merge their rows across batches."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, greatest, lit, struct

from playmart.schemas import BIGINT, INT, TEXT, TIMESTAMP, TableSpec, columns

SESSION_GAP_MINUTES = 30


def _get_latest_per_user(sightings: DataFrame) -> DataFrame:
    latest = F.max(struct("last_seen", "level", "first_name", "last_name", "gender"))
    users_df = (
        sightings.groupBy("user_id")
        .agg(latest.alias("latest"))
        .select("user_id", "latest.*")
    )
    return users_df.select(CURRENT_USERS.columns)


def _sum_hourly_activity(figures: DataFrame) -> DataFrame:
    key = HOURLY_ACTIVITY.key
    return figures.groupBy(*key).agg(
        *(
            F.sum(name).alias(name)
            for name in HOURLY_ACTIVITY.columns
            if name not in key
        )
    )


def _merge_session_spans(spans: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id").orderBy("first_play")
    previous_end = F.max("last_play").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    max_gap = expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")
    flagged_df = spans.withColumn(
        "after_pause", col("first_play") > previous_end + max_gap
    )
    return (
        flagged_df.withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("first_play").alias("first_play"),
            F.max("last_play").alias("last_play"),
            F.sum("plays").alias("plays"),
            F.sum("paid_plays").alias("paid_plays"),
        )
        .drop("session")
    )


def _deduplicate_matches(matches: DataFrame) -> DataFrame:
    """Deduplicate matches by key, keeping the earliest event and song load numbers."""
    min_loads = [F.min(name).alias(name) for name in ("event_load", "song_load")]
    loads_waited = greatest(col("song_load").cast("bigint") - col("event_load"), lit(0))
    return (
        matches.groupBy(*LATE_MATCHES.key)
        .agg(*min_loads)
        .withColumn("loads_waited", loads_waited)
    )


CURRENT_USERS = TableSpec(
    "current_users",
    columns(
        user_id=BIGINT,
        first_name=TEXT,
        last_name=TEXT,
        gender=TEXT,
        level=TEXT,
        last_seen=TIMESTAMP,
    ),
    key=("user_id",),
    fold=_get_latest_per_user,
)
HOURLY_ACTIVITY = TableSpec(
    "hourly_activity",
    columns(
        hour_start=TIMESTAMP,
        level=TEXT,
        requests=BIGINT,
        plays=BIGINT,
        errors=BIGINT,
        active_users=BIGINT,
    ),
    key=("hour_start", "level"),
    fold=_sum_hourly_activity,
)
HOURLY_USERS = TableSpec(
    "hourly_users",
    columns(hour_start=TIMESTAMP, level=TEXT, user_id=BIGINT),
    sort_by=("hour_start",),
    dated_by="hour_start",
)
LISTENING_SESSIONS = TableSpec(
    "listening_sessions",
    columns(
        user_id=BIGINT,
        first_play=TIMESTAMP,
        last_play=TIMESTAMP,
        plays=BIGINT,
        paid_plays=BIGINT,
    ),
    key=("user_id", "first_play"),
    fold=_merge_session_spans,
)
BUFFERED_PLAYS = TableSpec(
    "held_plays",
    columns(title=TEXT, user_id=BIGINT, start_time=TIMESTAMP, event_load=INT),
)
BUFFERED_SONGS = TableSpec(
    "held_songs", columns(title=TEXT, song_id=TEXT, song_load=INT)
)
LATE_MATCHES = TableSpec(
    "late_song_matches",
    columns(
        user_id=BIGINT,
        start_time=TIMESTAMP,
        song_id=TEXT,
        event_load=INT,
        song_load=INT,
        loads_waited=BIGINT,
    ),
    key=("user_id", "start_time", "song_id"),
    fold=_deduplicate_matches,
)

STREAM_TABLES = (
    CURRENT_USERS,
    HOURLY_ACTIVITY,
    HOURLY_USERS,
    LISTENING_SESSIONS,
    BUFFERED_PLAYS,
    BUFFERED_SONGS,
    LATE_MATCHES,
)
