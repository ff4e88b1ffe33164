"""Alternatives to exact title matching for resolving a play to a song."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_distinct,
    desc_nulls_first,
    explode,
    least,
    lit,
    struct,
    when,
)

from playmart.functions.text import normalize_text
from playmart.operators.frames import union_by_name
from playmart.operators.near_match import match_within_one_edit
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join, pruned_lookup_join
from playmart.schemas import DIM_ARTISTS, DIM_SONGS, STG_EVENTS
from playmart.sources.warehouse import Warehouse


def approx_title_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return every catalogue title within one edit of an unmatched played title, ignoring case and outer spaces."""
    warehouse = Warehouse(spark, location)
    titles = (
        warehouse.read(DIM_SONGS).select(col("title").alias("catalog_title")).distinct()
    )
    catalog = titles.withColumn("listed", normalize_text(col("catalog_title"))).dropna()
    unmatched = (
        warehouse.read(STG_EVENTS)
        .groupBy("song_title")
        .agg(count("*").alias("plays"))
        .join(titles, col("song_title") == col("catalog_title"), "left")
        .filter("catalog_title IS NULL")
        .select(
            "song_title", "plays", normalize_text(col("song_title")).alias("played")
        )
        .dropna()
        .transform(measured)
    )
    fuzzy_pairs = match_within_one_edit(
        unmatched.select("played").distinct(), catalog.select("listed").distinct()
    )
    matches = fuzzy_pairs.join(catalog, "listed")
    return lookup_join(unmatched, matches, ["played"]).select(
        "song_title", "catalog_title", "distance", "plays"
    )


def match_plays_to_one_song(spark: SparkSession, location: str) -> DataFrame:
    """Return the best-matching song for each logged combination of title, artist name and duration.

    Songs with that title are ranked by matching artist name, then by closest duration, then by
    lowest id.
    """
    warehouse = Warehouse(spark, location)
    play_counts = (
        warehouse.read(STG_EVENTS)
        .filter("song_title IS NOT NULL")
        .groupBy("song_title", "artist_name", "ev_length")
        .agg(count("*").alias("plays"))
        .transform(measured)
    )
    songs = warehouse.read(DIM_SONGS).select(
        col("title").alias("song_title"), "song_id", "artist_id", "duration"
    )
    artist_names = (
        warehouse.read(DIM_ARTISTS)
        .select("artist_id", "artist_name")
        .dropna()
        .distinct()
    )
    # Each song has two kinds of blocking key: its title alone, and its title with each of its artist's names.
    songs_with_artist = pruned_lookup_join(
        songs, artist_names, play_counts.select("song_title", "artist_name")
    )
    block_key = struct("song_title", "artist_name")
    title_block_key = struct("song_title", lit(None).alias("artist_name"))
    candidates = union_by_name([songs_with_artist, songs]).select(
        block_key.alias("shelf"),
        col("duration").cast("bigint").alias("length"),
        "song_id",
    )
    queries = play_counts.withColumn(
        "shelf", explode(array_distinct(array(block_key, title_block_key)))
    )
    queries = queries.withColumn("length", col("ev_length").cast("bigint"))

    # Struct comparison is null-safe, so rows with a null artist name or duration still join.
    join_key = struct("shelf", "length").alias("spot")
    nearest = _find_nearest_songs(queries.select("shelf", "length"), candidates).select(
        join_key, "song_id", "length_gap"
    )
    is_artist_match = col("shelf.artist_name").isNotNull().alias("artist_agrees")
    match = when(
        col("song_id").isNotNull(), struct(is_artist_match, "song_id", "length_gap")
    )
    best_matches = (
        queries.select("*", join_key)
        .join(nearest, "spot")
        .groupBy(play_counts.columns)
        .agg(F.max(match).alias("choice"))
    )

    candidate_counts = songs.groupBy("song_title").agg(
        count_distinct("song_id").alias("candidates")
    )
    return lookup_join(
        best_matches, candidate_counts, ["song_title"], "left", origin=play_counts
    ).select(
        *play_counts.columns,
        coalesce("candidates", lit(0)).alias("candidate_songs"),
        "choice.song_id",
        "choice.artist_agrees",
        "choice.length_gap",
    )


def _find_nearest_songs(queries: DataFrame, candidates: DataFrame) -> DataFrame:
    """For each blocking key (`shelf`) and length, return the `song_id` closest in duration and its `length_gap`.

    To avoid a pairwise join, queries and candidates are reduced to one row per blocking key and whole second
    of duration, and each row checks the nearest song on either side. With no durations to compare, the lowest
    id is returned.
    """
    combined = queries.unionByName(candidates, allowMissingColumns=True)
    by_duration = combined.groupBy("shelf", "length").agg(
        F.min("song_id").alias("song_id")
    )
    block_window = Window.partitionBy("shelf")
    song = when(
        col("song_id").isNotNull() & col("length").isNotNull(),
        struct("length", "song_id"),
    )
    neighbors = by_duration.select(
        "shelf",
        "length",
        F.max(song)
        .over(block_window.orderBy(asc_nulls_first("length")))
        .alias("shorter"),
        F.min(song)
        .over(block_window.orderBy(desc_nulls_first("length")))
        .alias("longer"),
        F.min("song_id").over(block_window).alias("least_id"),
    )

    def score_neighbor(neighbor: Column) -> Column:
        gap = F.abs(neighbor["length"] - col("length"))
        return when(
            neighbor.isNotNull(),
            struct(gap.alias("gap"), neighbor["song_id"].alias("id")),
        )

    best = least(score_neighbor(col("shorter")), score_neighbor(col("longer")))
    return neighbors.select(
        "shelf",
        "length",
        coalesce(best["id"], "least_id").alias("song_id"),
        best["gap"].alias("length_gap"),
    )
