"""Peak concurrency reports for the streaming service."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, floor, least, lit, max_by, struct

from playmart.functions.epoch import (
    DAY_MS,
    HOUR_MS,
    millis_to_date,
    filter_timestamped_events,
    millis_to_timestamp,
    with_millis,
)
from playmart.operators.sequence import time_chunk, with_next_value
from playmart.reports.sessions import SESSION
from playmart.schemas import STG_EVENTS
from playmart.sources.warehouse import read_table

# Cap on play duration: long enough to end after any valid timestamp, without overflowing a 64-bit end time.
_ENDLESS_SECONDS = 10**11


def peak_concurrent_plays(spark: SparkSession, location: str) -> DataFrame:
    """Return peak concurrent plays and the first millisecond at that peak, for each day on which a play starts.

    A play ends when its duration elapses or the next play in its session starts. Running sums of starts and ends are
    partitioned by hour, so the global window that carries over active plays only processes one row per hour.
    """
    deltas = (
        _get_play_intervals(read_table(spark, location, STG_EVENTS))
        # Add a zero delta at midnight so plays carried over from the previous day can set the daily peak.
        .selectExpr(
            f"stack(3, millis, 1, end, -1, millis - pmod(millis, {DAY_MS}), 0) AS (millis, change)"
        )
        .groupBy("millis")
        .agg(
            F.sum("change").alias("change"),
            count_if(col("change") == 1).alias("starts"),
        )
        .withColumn("hour", floor(col("millis") / HOUR_MS))
    )
    hourly = (
        deltas.withColumn(
            "rise", F.sum("change").over(Window.partitionBy("hour").orderBy("millis"))
        )
        .groupBy("hour")
        .agg(
            F.sum("change").alias("change"),
            F.sum("starts").alias("starts"),
            F.max("rise").alias("rise"),
            max_by("millis", struct("rise", -col("millis"))).alias("millis"),
        )
    )
    carried_over = F.sum("change").over(Window.orderBy("hour")) - col("change")
    return (
        hourly.withColumn("running", carried_over + col("rise"))
        .groupBy(millis_to_date(col("millis")).alias("play_date"))
        .agg(
            F.sum("starts").alias("plays_started"),
            F.max("running").alias("peak_plays"),
            millis_to_timestamp(
                max_by("millis", struct("running", -col("millis")))
            ).alias("peak_at"),
        )
        .filter("plays_started > 0")
    )


def _get_play_intervals(events: DataFrame) -> DataFrame:
    """Return the (`millis`, `end`) interval of each distinct play, using the longest duration among duplicates."""
    seconds = least(F.max("ev_length").cast("bigint"), lit(_ENDLESS_SECONDS)).alias(
        "seconds"
    )
    plays = (
        filter_timestamped_events(events, *SESSION, "song_title")
        .filter("ev_length > 0")
        .groupBy(*SESSION, "millis")
        .agg(seconds)
    )
    sequenced = with_next_value(
        plays,
        SESSION,
        "millis",
        time_chunk(with_millis(events), SESSION, col("millis")),
    )
    return sequenced.select(
        "millis", least(col("millis") + 1000 * col("seconds"), "next").alias("end")
    )
