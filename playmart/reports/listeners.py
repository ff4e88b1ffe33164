"""Listener demographics and activity reports. Each fact row counts as one play."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    count_if,
    datediff,
    first,
    greatest,
    grouping,
    isnotnull,
    lit,
    months_between,
    sort_array,
    struct,
    when,
)

from playmart.functions.calendar import day_of, month_of
from playmart.operators.skew import lookup_join
from playmart.schemas import DIM_TIME, DIM_USERS, FACT_SONGPLAYS
from playmart.sources.warehouse import Warehouse, read_table


def plays_calendar_rollup(spark: SparkSession, location: str) -> DataFrame:
    """Count plays, listeners and songs by day, month, year and overall. `grain` identifies the rollup level."""
    date_cols = ["year", "month", "day"]
    plays = _join_time_dimension(
        Warehouse(spark, location), ["user_id", "song_id", "level"], date_cols
    )
    # Pre-aggregate to one row per listener and per song each day to reduce the input to the rollup.
    daily = plays.groupingSets(
        [[*date_cols, "user_id"], [*date_cols, "song_id"]],
        *date_cols,
        "user_id",
        "song_id",
    ).agg(
        (grouping("song_id") == 1).alias("by_user"),
        count("*").alias("plays"),
        count_if(col("level") == "paid").alias("paid_plays"),
    )
    totals = [
        F.sum(when(col("by_user"), col(name))).alias(name)
        for name in ("plays", "paid_plays")
    ]
    grain = coalesce(
        *(when(col(name).isNotNull(), name) for name in reversed(date_cols)), lit("all")
    )
    return (
        daily.rollup(*date_cols)
        .agg(
            *totals,
            count_distinct("user_id").alias("listeners"),
            count_distinct("song_id").alias("songs"),
        )
        .select(grain.alias("grain"), "*")
    )


def plays_by_hour_and_weekday(spark: SparkSession, location: str) -> DataFrame:
    """Count plays and listeners by subscription level, weekday and hour, with the share of each level's plays."""
    hourly = (
        _join_time_dimension(
            Warehouse(spark, location), ["user_id", "level"], ["weekday", "hour"]
        )
        .groupBy("level", "weekday", "hour")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    return hourly.withColumn(
        "share", col("plays") / F.sum("plays").over(Window.partitionBy("level"))
    )


def _join_time_dimension(
    warehouse: Warehouse, fact_columns: list[str], time_columns: list[str]
) -> DataFrame:
    """Inner join plays to the time dimension on `start_time`, selecting the given columns from each."""
    plays = warehouse.read(FACT_SONGPLAYS).select("start_time", *fact_columns)
    return lookup_join(
        plays,
        warehouse.read(DIM_TIME).select("start_time", *time_columns),
        ["start_time"],
    )


def listening_by_gender_and_level(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate listening by gender and subscription level. Users with duplicate dimension rows count once."""
    warehouse = Warehouse(spark, location)
    genders = (
        warehouse.read(DIM_USERS)
        .groupBy("user_id")
        .agg(F.min("gender").alias("gender"))
    )
    return (
        warehouse.read(FACT_SONGPLAYS)
        .groupBy("user_id", "level")
        .agg(count("*").alias("plays"), count_distinct("session_id").alias("sessions"))
        .join(genders, "user_id", "left")
        .groupBy("gender", "level")
        .agg(
            F.sum("plays").alias("plays"),
            count("*").alias("listeners"),
            F.sum("sessions").alias("sessions"),
        )
        .withColumn("plays_per_listener", col("plays") / col("listeners"))
    )


def retention_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly listener retention, with cohorts defined by month of first play."""
    plays = read_table(spark, location, FACT_SONGPLAYS)
    # Deduplicate to one row per user and month so heavy users do not skew the window partitions.
    user_months = plays.select(
        "user_id", month_of("start_time").alias("month")
    ).distinct()
    cohort_size = first("active_users").over(
        Window.partitionBy("cohort_month").orderBy("months_since")
    )
    return (
        user_months.withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
        )
        .groupBy(
            "cohort_month",
            F.round(months_between("month", "cohort_month"))
            .cast("int")
            .alias("months_since"),
        )
        .agg(count("*").alias("active_users"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", col("active_users") / col("cohort_size"))
    )


def user_listening_profile(spark: SparkSession, location: str) -> DataFrame:
    """Return each listener's play, song and artist counts, active days, longest daily streak and top artist.

    A single scan counts plays by song, artist and day. Only the distinct dates are collected into an array.
    """
    plays = read_table(spark, location, FACT_SONGPLAYS).withColumn(
        "day", day_of("start_time")
    )
    group_cols = ["song_id", "artist_id", "day"]
    play_counts = plays.groupingSets(
        [["user_id", name] for name in group_cols], "user_id", *group_cols
    ).agg(
        count("*").alias("plays"),
        F.min("start_time").alias("first_play"),
        F.max("start_time").alias("last_play"),
    )
    artist_plays = when(isnotnull("artist_id"), col("plays"))
    top_artist = F.min(when(isnotnull("artist_id"), struct(-col("plays"), "artist_id")))
    return play_counts.groupBy("user_id").agg(
        F.sum(artist_plays).alias("plays"),
        count("song_id").alias("songs"),
        count("artist_id").alias("artists"),
        F.min("first_play").alias("first_play"),
        F.max("last_play").alias("last_play"),
        count("day").alias("active_days"),
        _longest_streak(sort_array(collect_list("day"))).alias("longest_streak"),
        top_artist["artist_id"].alias("top_artist_id"),
        F.max(artist_plays).alias("top_artist_plays"),
    )


def _longest_streak(days: Column) -> Column:
    """Return the length of the longest run of consecutive days in a sorted array of distinct dates."""

    def make_state(last_day: Column, streak: Column, longest: Column) -> Column:
        return struct(
            last_day.alias("last"), streak.alias("streak"), longest.alias("longest")
        )

    def merge(acc: Column, day: Column) -> Column:
        streak = when(datediff(day, acc["last"]) == 1, acc["streak"] + 1).otherwise(1)
        return make_state(day, streak, greatest(streak, acc["longest"]))

    return aggregate(days, make_state(lit(None).cast("date"), lit(0), lit(0)), merge)[
        "longest"
    ].cast("bigint")
