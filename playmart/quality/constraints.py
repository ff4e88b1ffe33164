"""Checks for constraints that the star schema declares but does not enforce."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, count_distinct, lit, when

from playmart.operators.constraints import (
    count_nulls,
    find_duplicate_keys,
    has_multiple_values,
)
from playmart.operators.frames import union_by_name
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.plans import derive
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from playmart.sources.warehouse import Warehouse, read_table

_MISSING_FLAGS = {
    DIM_SONGS: "song_missing",
    DIM_ARTISTS: "artist_missing",
    DIM_USERS: "user_missing",
    DIM_TIME: "time_missing",
}


def check_required_columns(spark: SparkSession, location: str) -> DataFrame:
    """Count candidate rows from staging that are null in each required star schema column. Run before a merge."""
    warehouse = Warehouse(spark, location)
    events = warehouse.read(STG_EVENTS)
    staged_songs = warehouse.read(STG_SONGS)
    playable = derive.playable_songs(
        warehouse.read(DIM_SONGS), warehouse.read(DIM_ARTISTS)
    )
    # Count fact rows without building them: each title has at most eight null patterns.
    not_null_flags = [
        when(col(name).isNotNull(), True).alias(name)
        for name in FACT_SONGPLAYS.required
    ]
    null_patterns = (
        derive.logged_plays(events).groupBy("title", *not_null_flags).count()
    )
    fact_counts = null_patterns.join(
        playable.groupBy("title").agg(F.sum("pairs").alias("pairs")), "title"
    )
    null_counts = [
        count_nulls(derive.song_rows(staged_songs), DIM_SONGS),
        count_nulls(derive.artist_rows(staged_songs), DIM_ARTISTS),
        count_nulls(derive.user_rows(events), DIM_USERS),
        count_nulls(derive.event_times(events).distinct(), DIM_TIME),
        count_nulls(fact_counts, FACT_SONGPLAYS, copies=col("count") * col("pairs")),
    ]
    return union_by_name(null_counts)


def check_dimension_keys(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate song, artist and user ids, with the columns in which their rows differ."""

    def find_violations(spec: TableSpec) -> DataFrame:
        differing = [
            when(has_multiple_values(name), name)
            for name in spec.columns
            if name not in spec.key
        ]
        df = read_table(spark, location, spec)
        return find_duplicate_keys(
            df, spec, concat_ws(",", *differing).alias("differing_columns")
        ).select(
            lit(spec.name).alias("table_name"),
            col(spec.key[0]).cast("string").alias("key_value"),
            "row_count",
            "differing_columns",
        )

    return union_by_name(map(find_violations, (DIM_SONGS, DIM_ARTISTS, DIM_USERS)))


def check_songplay_uniqueness(spark: SparkSession, location: str) -> DataFrame:
    """Return duplicate (start_time, user_id, session_id) keys in the fact table."""
    return find_duplicate_keys(
        read_table(spark, location, FACT_SONGPLAYS),
        FACT_SONGPLAYS,
        count_distinct("song_id").alias("songs"),
        count_distinct("artist_id").alias("artists"),
        F.min("songplay_id").alias("first_songplay_id"),
    )


def check_fact_references(spark: SparkSession, location: str) -> DataFrame:
    """Return orphaned fact rows whose song, artist, user or time key is missing from its dimension.

    The missing keys are computed first. There are usually few, so joining them back avoids shuffling the facts.
    """
    warehouse = Warehouse(spark, location)
    facts = warehouse.read(FACT_SONGPLAYS).select(
        "songplay_id", *(spec.key[0] for spec in _MISSING_FLAGS)
    )
    flagged = facts
    for spec, flag in _MISSING_FLAGS.items():
        foreign_keys = facts.select(*spec.key).distinct()
        missing_keys = foreign_keys.join(
            warehouse.read(spec).select(*spec.key).distinct(),
            list(spec.key),
            "left_anti",
        )
        flagged = lookup_join(
            flagged,
            measured(missing_keys).withColumn(flag, lit(True)),
            spec.key,
            "left",
            origin=facts,
        )
    flags = list(_MISSING_FLAGS.values())
    return flagged.filter(coalesce(*flags)).select("songplay_id", *flags).fillna(False)
