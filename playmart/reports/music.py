"""Song and artist reports: rankings, trends and catalog coverage. Each fact row counts as one play.

Facts are aggregated before joining to dimensions so popular songs do not skew the joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    concat_ws,
    count,
    count_distinct,
    desc,
    expr,
    lag,
    lit,
    try_divide,
    when,
)

from playmart.functions.calendar import month_of, week_of
from playmart.operators.cooccurrence import find_frequent_pairs
from playmart.operators.sequence import top_n_per_group
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.schemas import DIM_ARTISTS, DIM_SONGS, FACT_SONGPLAYS
from playmart.sources.warehouse import Warehouse, read_table


def top_songs_weekly(spark: SparkSession, location: str, places: int = 10) -> DataFrame:
    """Return the most played songs for each week. Weeks start on Monday."""
    warehouse = Warehouse(spark, location)
    weekly = (
        warehouse.read(FACT_SONGPLAYS)
        .groupBy(week_of("start_time").alias("week_start"), "song_id")
        .agg(count("*").alias("plays"), count_distinct("user_id").alias("listeners"))
    )
    top_n = top_n_per_group(weekly, ["week_start"], [desc("plays"), "song_id"], places)
    titles = (
        warehouse.read(DIM_SONGS).groupBy("song_id").agg(F.min("title").alias("title"))
    )
    return top_n.join(titles, "song_id", "left").select(
        "week_start", "place", "song_id", "title", "plays", "listeners"
    )


def top_artists_by_location(
    spark: SparkSession, location: str, places: int = 5
) -> DataFrame:
    """Return the artists with the most listeners for each listener location."""
    warehouse = Warehouse(spark, location)
    counts = (
        warehouse.read(FACT_SONGPLAYS)
        .groupBy("location", "artist_id")
        .agg(count_distinct("user_id").alias("listeners"), count("*").alias("plays"))
    )
    top_n = measured(
        top_n_per_group(
            counts,
            ["location"],
            [desc("listeners"), desc("plays"), "artist_id"],
            places,
        )
    )
    artist_names = (
        warehouse.read(DIM_ARTISTS)
        .groupBy("artist_id")
        .agg(F.min("artist_name").alias("artist_name"))
    )
    return lookup_join(top_n, artist_names, ["artist_id"], "left").select(
        "location", "place", "artist_id", "artist_name", "listeners", "plays"
    )


def plays_by_release_decade(spark: SparkSession, location: str) -> DataFrame:
    """Aggregate plays, songs, listeners and listening time by release decade (null if the year is unknown)."""
    warehouse = Warehouse(spark, location)
    year = F.max("year")
    songs = (
        warehouse.read(DIM_SONGS)
        .groupBy("song_id")
        .agg(
            when(year > 0, year - year % 10).alias("decade"),
            F.max("duration").alias("duration"),
        )
    )
    plays = warehouse.read(FACT_SONGPLAYS).select("song_id", "user_id")
    return (
        lookup_join(plays, songs, ["song_id"], "left")
        .groupBy("decade")
        .agg(
            count("*").alias("plays"),
            count_distinct("song_id").alias("songs"),
            count_distinct("user_id").alias("listeners"),
            coalesce(F.sum("duration"), lit(0)).alias("seconds_played"),
        )
    )


def artist_catalog_coverage(spark: SparkSession, location: str) -> DataFrame:
    """Return the share of each artist's catalog that has been played, including artists with no plays."""
    warehouse = Warehouse(spark, location)
    play_counts = (
        warehouse.read(FACT_SONGPLAYS)
        .groupBy("song_id")
        .agg(count("*").alias("plays"), F.max("start_time").alias("last_played"))
    )
    catalog_songs = warehouse.read(DIM_SONGS).select("artist_id", "song_id")
    coverage = (
        lookup_join(
            catalog_songs.distinct(),
            play_counts,
            ["song_id"],
            "left",
            origin=catalog_songs,
        )
        .groupBy("artist_id")
        .agg(
            count("*").alias("songs"),
            count("plays").alias("songs_played"),
            F.sum("plays").alias("plays"),
            (count("plays") / count("*")).alias("coverage"),
            F.max("last_played").alias("last_played"),
        )
    )
    artists = warehouse.read(DIM_ARTISTS).select("artist_id").distinct()
    return artists.join(coverage, "artist_id", "left").fillna(
        0, ["songs", "songs_played", "plays"]
    )


def artist_monthly_trend(spark: SparkSession, location: str) -> DataFrame:
    """Return monthly plays per artist, with month-over-month growth, running total and share of monthly plays."""
    plays = read_table(spark, location, FACT_SONGPLAYS).select(
        "artist_id", month_of("start_time").alias("play_month")
    )
    monthly = plays.groupBy("artist_id", "play_month").agg(count("*").alias("plays"))
    # The broadcast table and each artist's window partition stay small: at most one row per calendar month.
    totals = monthly.groupBy("play_month").agg(F.sum("plays").alias("all_plays"))
    artist_window = Window.partitionBy("artist_id").orderBy("play_month")
    is_consecutive_month = add_months(lag("play_month").over(artist_window), 1) == col(
        "play_month"
    )
    previous_plays = when(
        is_consecutive_month, lag("plays").over(artist_window)
    ).otherwise(0)
    return monthly.join(broadcast(totals), "play_month").select(
        "artist_id",
        "play_month",
        "plays",
        previous_plays.alias("previous_plays"),
        try_divide("plays", previous_plays).alias("growth_factor"),
        F.sum("plays").over(artist_window).alias("plays_to_date"),
        (col("plays") / col("all_plays")).alias("share"),
    )


def songs_played_together(
    spark: SparkSession, location: str, least_sessions: int = 3
) -> DataFrame:
    """Return song pairs that co-occur in at least `least_sessions` sessions, with Jaccard similarity as `overlap`."""
    basket_items = read_table(spark, location, FACT_SONGPLAYS).select(
        concat_ws(":", "user_id", "session_id").alias("basket"),
        col("song_id").alias("item"),
    )
    pairs = find_frequent_pairs(basket_items, least_sessions).toDF(
        "song_a", "song_b", "sessions_both", "sessions_a", "sessions_b"
    )
    return pairs.withColumn(
        "overlap", expr("sessions_both / (sessions_a + sessions_b - sessions_both)")
    )
