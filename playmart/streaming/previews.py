"""Dry runs of the streaming jobs.

Each function streams all available staging data from the warehouse at `location` into a scratch
warehouse and returns the job's output table. The source warehouse is not modified.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    FACT_SONGPLAYS,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, late_matches, star, tables
from playmart.streaming.batches import StreamSource


def stream_song_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return the song dimension after running the catalog stream; `added_in` is the load number of each new row."""
    clone = Warehouse(spark, location).clone([DIM_SONGS, DIM_ARTISTS])
    star.follow_catalog(
        clone, _get_staging_source(spark, location, STG_SONGS)
    ).awaitTermination()
    return clone.table(DIM_SONGS).read("added_in")


def stream_time_dimension(spark: SparkSession, location: str) -> DataFrame:
    """Return the rows that the activity stream adds to the time dimension, one per distinct second."""
    clone = Warehouse(spark, location).clone([DIM_TIME])
    before = clone.table(DIM_TIME)
    star.follow_time(
        clone, _get_staging_source(spark, location, STG_EVENTS)
    ).awaitTermination()
    return clone.table(DIM_TIME).since(before).read()


def stream_songplays(spark: SparkSession, location: str) -> DataFrame:
    """Return the deduplicated songplay facts that the activity stream adds."""
    clone = Warehouse(spark, location).clone([DIM_SONGS, DIM_ARTISTS, FACT_SONGPLAYS])
    before = clone.table(FACT_SONGPLAYS)
    star.follow_plays(
        clone, _get_staging_source(spark, location, STG_EVENTS)
    ).awaitTermination()
    return clone.table(FACT_SONGPLAYS).since(before).read()


def stream_late_song_matches(spark: SparkSession, location: str) -> DataFrame:
    """Return plays of unknown titles that match a song in the catalog stream, with each match's delay in loads."""
    clone = Warehouse(spark, location).clone([DIM_SONGS])
    events = _get_staging_source(spark, location, STG_EVENTS)
    songs = _get_staging_source(spark, location, STG_SONGS)
    late_matches.follow_late_matches(clone, events, songs).awaitTermination()
    return clone.read(tables.LATE_MATCHES)


def stream_current_users(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's latest name and subscription level from the activity stream."""
    scratch = Warehouse.scratch(spark)
    activity.follow_current_users(
        scratch, _get_staging_source(spark, location, STG_EVENTS)
    ).awaitTermination()
    return scratch.read(tables.CURRENT_USERS)


def stream_hourly_activity(spark: SparkSession, location: str) -> DataFrame:
    """Return request, play, error and active user counts from the activity stream, per hour and subscription level."""
    scratch = Warehouse.scratch(spark)
    activity.follow_hourly_activity(
        scratch, _get_staging_source(spark, location, STG_EVENTS)
    ).awaitTermination()
    return scratch.read(tables.HOURLY_ACTIVITY)


def stream_listening_sessions(spark: SparkSession, location: str) -> DataFrame:
    """Return listening sessions from the activity stream, split at inactivity gaps longer than 30 minutes."""
    scratch = Warehouse.scratch(spark)
    activity.follow_listening_sessions(
        scratch, _get_staging_source(spark, location, STG_EVENTS)
    ).awaitTermination()
    return scratch.read(tables.LISTENING_SESSIONS)


def _get_staging_source(
    spark: SparkSession, location: str, spec: TableSpec
) -> StreamSource:
    table = Warehouse(spark, location).table(spec)
    return (
        StreamSource.of_commits(table)
        if table.version
        else StreamSource.of_files(spark, table.parts[0], spec)
    )
