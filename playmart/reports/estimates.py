"""Approximate reports that use fixed-size sketches to avoid shuffling every user or title."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    map_from_arrays,
    percentile_approx,
    spark_partition_id,
    trunc,
)

from playmart.functions.epoch import millis_to_date, filter_timestamped_events
from playmart.plans.aggregates import REGISTER_BITS, refresh_daily_users
from playmart.reports.sessions import SESSION
from playmart.schemas import FACT_SONGPLAYS, STG_EVENTS
from playmart.sources.warehouse import Warehouse, read_table

_PERCENTILES = (50, 90, 99)
# This many counters keeps the error in each title's count below 0.05% of total plays.
_TRACKED_TITLES = 6000
_SKETCH_MERGERS = 256


def approx_artist_listeners(spark: SparkSession, location: str) -> DataFrame:
    """Return the exact play count and estimated distinct listeners for each artist."""
    listeners = hll_sketch_estimate(hll_sketch_agg("user_id", REGISTER_BITS))
    plays = read_table(spark, location, FACT_SONGPLAYS)
    return plays.groupBy("artist_id").agg(
        count("*").alias("plays"), listeners.alias("listeners_estimate")
    )


def approx_active_users(spark: SparkSession, location: str) -> DataFrame:
    """Estimate daily, weekly and monthly active users using a temporary table of daily sketches."""
    return roll_up_active_users(
        refresh_daily_users(Warehouse(spark, location).clone([STG_EVENTS])).read()
    )


def roll_up_active_users(sketches: DataFrame) -> DataFrame:
    """Roll up daily HLL sketches into distinct user estimates per day, week and month."""
    periods = expr(
        "stack(3, 'day', day, 'week', trunc(day, 'week'), 'month', trunc(day, 'month'))"
    )
    users = hll_sketch_estimate(hll_union_agg("users"))
    return (
        sketches.select(periods.alias("grain", "period_start"), "requests", "users")
        .groupBy("grain", "period_start")
        .agg(F.sum("requests").alias("requests"), users.alias("users_estimate"))
    )


def approx_session_length_quantiles(spark: SparkSession, location: str) -> DataFrame:
    """Estimate p50, p90 and p99 session length by session start month."""
    sessions = (
        filter_timestamped_events(read_table(spark, location, STG_EVENTS), *SESSION)
        .groupBy(SESSION)
        .agg(
            F.min("millis").alias("start"),
            (F.max("millis") - F.min("millis")).alias("length"),
        )
    )
    quantiles = percentile_approx(
        "length", [percentile / 100 for percentile in _PERCENTILES], 2000
    )
    return (
        sessions.groupBy(
            trunc(millis_to_date(col("start")), "month").alias("session_month")
        )
        .agg(
            count("*").alias("sessions"),
            map_from_arrays(lit(list(_PERCENTILES)), quantiles).alias("lengths"),
        )
        .select(
            "session_month",
            "sessions",
            explode("lengths").alias("percentile", "length_ms"),
        )
        .select("session_month", "percentile", "sessions", "length_ms")
    )


def approx_hot_titles(
    spark: SparkSession, location: str, share: float = 0.005
) -> DataFrame:
    """Find titles with at least `share` of all plays, which skew the title join. May include titles just below it.

    Each task builds one frequent-items sketch. Sketches are merged in two stages so no single task receives them all.
    """
    if not 0.002 <= share <= 1:
        raise ValueError(
            "the sketch can only find titles with a share between 0.002 and 1"
        )
    share_threshold = 0.75 * share
    plays = read_table(spark, location, STG_EVENTS).filter("song_title IS NOT NULL")
    partial_sketch = expr(f"approx_top_k_accumulate(song_title, {_TRACKED_TITLES})")
    merged_sketch = expr(f"approx_top_k_combine(sketch, {_TRACKED_TITLES})")
    return (
        plays.select(
            "song_title", (spark_partition_id() % _SKETCH_MERGERS).alias("merger")
        )
        .groupBy("merger")
        .agg(partial_sketch.alias("sketch"), count("*").alias("plays"))
        # Group by a constant: a global aggregate would also run on empty input and fail with no sketch to combine.
        .groupBy(lit(True))
        .agg(merged_sketch.alias("sketch"), F.sum("plays").alias("total_plays"))
        .select(
            inline(expr(f"approx_top_k_estimate(sketch, {_TRACKED_TITLES})")),
            "total_plays",
        )
        .filter(col("count") >= share_threshold * col("total_plays"))
        .toDF("song_title", "plays_estimate", "total_plays")
    )
