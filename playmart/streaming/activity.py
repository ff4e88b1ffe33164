"""Streaming jobs for current users, hourly activity and listening sessions. Late events update earlier results.

The tables are merge-on-read: each micro-batch only appends rows, which are merged with existing rows at read time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, lit, pmod
from pyspark.sql.streaming import StreamingQuery

from playmart.functions.epoch import (
    HOUR_MS,
    MINUTE_MS,
    filter_timestamped_events,
    millis_to_timestamp,
)
from playmart.operators.frames import union_by_name
from playmart.plans.inserts import read_overlapping_days
from playmart.sources.updates import upsert
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import BatchPosition, StreamSource, start_foreach_batch
from playmart.streaming.tables import (
    CURRENT_USERS,
    HOURLY_ACTIVITY,
    HOURLY_USERS,
    LISTENING_SESSIONS,
    SESSION_GAP_MINUTES,
)


def follow_current_users(
    warehouse: Warehouse, events: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Maintain one row per user, with the names and subscription level from that user's latest event."""

    def extract_user_updates(df: DataFrame) -> DataFrame:
        user_events = filter_timestamped_events(df, "userid").withColumn(
            "last_seen", millis_to_timestamp(col("millis"))
        )
        return user_events.withColumnRenamed("userid", "user_id").select(
            CURRENT_USERS.columns
        )

    def process_batch(batch: BatchPosition, batch_df: DataFrame) -> None:
        batch.apply(
            warehouse.table(CURRENT_USERS), lambda table: upsert(table, batch_df)
        )

    return start_foreach_batch(
        "current_users",
        warehouse.create(CURRENT_USERS),
        [events.through(extract_user_updates)],
        process_batch,
        every,
    )


def follow_hourly_activity(
    warehouse: Warehouse, events: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Maintain request, play, error and exact active user counts per hour and subscription level.

    A second table tracks the users already counted in each hour, so a micro-batch only has to increment the counts.
    """

    def extract_request_metrics(df: DataFrame) -> DataFrame:
        return filter_timestamped_events(df).select(
            millis_to_timestamp(col("millis") - pmod("millis", lit(HOUR_MS))).alias(
                "hour_start"
            ),
            "level",
            col("userid").alias("user_id"),
            lit(1).alias("requests"),
            col("song_title").isNotNull().cast("int").alias("plays"),
            (col("status") >= 400).cast("int").alias("errors"),
        )

    def process_batch(batch: BatchPosition, batch_df: DataFrame) -> None:
        existing_users = warehouse.create(HOURLY_USERS)
        batch_users = batch_df.filter("user_id IS NOT NULL").select(
            HOURLY_USERS.columns
        )
        updated_users = existing_users.append(
            batch_users.distinct().subtract(
                read_overlapping_days(existing_users, batch_users)
            )
        )
        new_users = (
            updated_users.since(existing_users)
            .read()
            .withColumn("active_users", lit(1))
        )
        # Commit the counts first, so a replayed batch still identifies the same users as new.
        batch.apply(
            warehouse.table(HOURLY_ACTIVITY),
            lambda table: upsert(table, union_by_name([batch_df, new_users]).fillna(0)),
        )
        batch.apply(existing_users, lambda _: updated_users)

    return start_foreach_batch(
        "hourly_activity",
        warehouse.create(HOURLY_ACTIVITY),
        [events.through(extract_request_metrics)],
        process_batch,
        every,
    )


def follow_listening_sessions(
    warehouse: Warehouse, events: StreamSource, every: str | None = None
) -> StreamingQuery:
    """Sessionize each user's plays, splitting on gaps of over 30 minutes. A late play may merge two sessions."""

    def extract_plays(df: DataFrame) -> DataFrame:
        return filter_timestamped_events(df, "userid", "song_title").select(
            col("userid").alias("user_id"), "millis", "level"
        )

    def process_batch(batch: BatchPosition, batch_df: DataFrame) -> None:
        batch.apply(
            warehouse.table(LISTENING_SESSIONS),
            lambda table: upsert(table, _aggregate_play_spans(batch_df)),
        )

    return start_foreach_batch(
        "listening_sessions",
        warehouse.create(LISTENING_SESSIONS),
        [events.through(extract_plays)],
        process_batch,
        every,
    )


def _aggregate_play_spans(plays: DataFrame) -> DataFrame:
    """Pre-aggregate plays into one span per user and half-hour window.

    Plays in the same window always share a session, so each user needs at most two spans per hour.
    """
    half_hour = floor(col("millis") / (SESSION_GAP_MINUTES * MINUTE_MS)).alias(
        "half_hour"
    )
    return plays.groupBy("user_id", half_hour).agg(
        millis_to_timestamp(F.min("millis")).alias("first_play"),
        millis_to_timestamp(F.max("millis")).alias("last_play"),
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
    )
