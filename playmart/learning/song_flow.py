"""Song ranking and similarity based on play order within sessions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    get,
    isnotnull,
    lit,
    log1p,
    when,
)

from playmart.functions.epoch import timestamp_to_millis
from playmart.learning.factors import factorize, numbered
from playmart.operators.graph import page_rank
from playmart.operators.neighbours import nearest_neighbours
from playmart.operators.sequence import with_position_and_next, time_chunk
from playmart.operators.skew import lookup_join
from playmart.schemas import FACT_SONGPLAYS
from playmart.sources.storage import materialize
from playmart.sources.warehouse import read_table

_SESSION = ["user_id", "session_id"]
_RANK = 16


def count_song_transitions(plays: DataFrame) -> DataFrame:
    """Count direct transitions (`moves`) from `song_id` to a different `next_song_id` within sessions.

    If a shared title fanned one play out into several fact rows, the smallest `song_id` represents the play.
    """
    return (
        _sequence_session_plays(plays)
        .filter("song_id != next.song_id")
        .groupBy("song_id", col("next.song_id").alias("next_song_id"))
        .agg(count("*").alias("moves"))
    )


def song_rank_by_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Compute each song's PageRank on the song transition graph, weighted by transition count."""
    plays = read_table(spark, location, FACT_SONGPLAYS)
    transitions = materialize(
        count_song_transitions(plays).toDF("node", "target", "moves")
    )
    endpoints = (
        transitions.selectExpr("node", "0 AS moves_in", "moves AS moves_out")
        .union(transitions.selectExpr("target", "moves", "0"))
        .union(plays.selectExpr("song_id", "0", "0"))
    )
    nodes = materialize(
        endpoints.groupBy("node").agg(
            *(F.sum(name).alias(name) for name in ("moves_in", "moves_out"))
        )
    )
    edges = lookup_join(transitions, nodes, ["node"]).selectExpr(
        "node", "target", "moves / moves_out AS share"
    )
    return nodes.join(page_rank(nodes, edges), "node").withColumnRenamed(
        "node", "song_id"
    )


def similar_songs_learned(
    spark: SparkSession, location: str, places: int = 10
) -> DataFrame:
    """Recommend songs to play after each song, ranked by embedding similarity."""
    return similar_songs(read_table(spark, location, FACT_SONGPLAYS), places)


def similar_songs(plays: DataFrame, places: int = 10) -> DataFrame:
    """Train song embeddings on adjacent plays and return each song's nearest neighbours.

    Every played song is included, and `similarity` is the cosine similarity. `basis` gives the source of the
    song's embedding: 'sessions' if it was learned. A song never played next to another falls back to the
    'artist' mean, and then to the 'catalog' mean.
    """
    songs = numbered(
        plays.groupBy("song_id").agg(F.min("artist_id").alias("artist_id")), "item"
    )
    song_index = songs.select("song_id", "item")
    context_counts = materialize(_count_context_pairs(plays))
    pairs = lookup_join(context_counts, song_index, ["song_id"])
    pairs = lookup_join(
        pairs, song_index.toDF("context", "query"), ["context"], origin=context_counts
    )
    pairs = materialize(
        pairs.select("query", "item", (20 * log1p("moves")).alias("weight"))
    )

    _, embeddings = factorize(pairs, _RANK, regularization=5.0, passes=6)
    songs = materialize(_with_fallback_vectors(songs.join(embeddings, "item", "left")))
    neighbours = nearest_neighbours(songs.select("item", "vector"), places).join(
        songs.drop("vector"), "item"
    )
    recommendations = neighbours.join(
        song_index.toDF("similar_song_id", "neighbour"), "neighbour"
    )
    return recommendations.select(
        "song_id", "place", "similar_song_id", "similarity", "basis"
    )


def _sequence_session_plays(plays: DataFrame, **agg_exprs: Column) -> DataFrame:
    """Return one row per play with its smallest `song_id` and `agg_exprs`, plus those of the session's `next` play."""
    agg_exprs = {"song_id": F.min("song_id"), **agg_exprs}
    session_plays = plays.groupBy(*_SESSION, "start_time").agg(
        *(expr.alias(name) for name, expr in agg_exprs.items())
    )
    return with_position_and_next(
        session_plays,
        _SESSION,
        ["start_time", *agg_exprs],
        time_chunk(plays, _SESSION, timestamp_to_millis("start_time")),
    )


def _count_context_pairs(plays: DataFrame) -> DataFrame:
    """Count how often (`moves`) each `song_id` was played immediately before or after a `context` song.

    A play that matches several songs splits its weight evenly among them. Only its smallest `song_id` is used
    as context, which avoids a many-to-many join when adjacent titles each match many songs.
    """
    play_contexts = (
        _sequence_session_plays(plays, songs=count_distinct("song_id"))
        .filter("song_id != next.song_id")
        .selectExpr(
            *_SESSION,
            "stack(2, start_time, songs, next.song_id, next.start_time, next.songs, song_id)"
            " AS (start_time, songs, context)",
        )
    )
    pairs = (
        plays.select(*_SESSION, "start_time", "song_id")
        .distinct()
        .join(play_contexts, [*_SESSION, "start_time"])
    )
    return pairs.groupBy("song_id", "context").agg(
        F.sum(1 / col("songs")).alias("moves")
    )


def _with_fallback_vectors(songs: DataFrame) -> DataFrame:
    """Fill each missing `vector` with the artist or catalog mean, and record its source in `basis`."""
    mean_vector = array(
        *(
            coalesce(avg(get("vector", dim)), lit(0)).cast("float")
            for dim in range(_RANK)
        )
    )
    embeddings = songs.filter("vector IS NOT NULL")
    joined_df = lookup_join(
        songs,
        embeddings.groupBy("artist_id").agg(mean_vector.alias("of_artist")),
        ["artist_id"],
        "left",
    )
    basis = (
        when(isnotnull("vector"), "sessions")
        .when(isnotnull("of_artist"), "artist")
        .otherwise("catalog")
    )
    vector = coalesce(
        "vector",
        "of_artist",
        lit(embeddings.agg(mean_vector).first()[0]).cast("array<float>"),
    )
    return joined_df.select(
        "song_id", "item", basis.alias("basis"), vector.alias("vector")
    )
