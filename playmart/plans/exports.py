"""Derived tables for analysts. Each export overwrites the previous one in a single commit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, when

from playmart.functions.calendar import month_of
from playmart.functions.epoch import (
    filter_timestamped_events,
    millis_to_timestamp,
    with_millis,
)
from playmart.operators.sequence import with_position_and_next, time_chunk
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.schemas import (
    BIGINT,
    BOOLEAN,
    DATE,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    INT,
    STG_EVENTS,
    TEXT,
    TIMESTAMP,
    WHOLE_NUMBER,
    TableSpec,
    columns,
)
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse

WIDE_PLAYS = TableSpec(
    "wide_plays",
    columns(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        play_month=DATE,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        title=TEXT,
        release_year=INT,
        duration=WHOLE_NUMBER,
        artist_name=TEXT,
        artist_location=TEXT,
        gender=TEXT,
        hour=INT,
        week=INT,
        weekday=INT,
    ),
    key=("songplay_id",),
    folder_by=("play_month",),
)

LEVEL_HISTORY = TableSpec(
    "user_level_history",
    columns(
        user_id=BIGINT,
        period_no=INT,
        level=TEXT,
        valid_from=TIMESTAMP,
        valid_to=TIMESTAMP,
        is_current=BOOLEAN,
    ),
    key=("user_id", "period_no"),
)


def write_wide_plays(warehouse: Warehouse) -> Table:
    """Write one denormalized row per fact with its song, artist, user and calendar attributes, partitioned by month.

    For duplicate dimension IDs, each attribute takes its minimum value so that the joins never fan out.
    """
    facts = warehouse.read(FACT_SONGPLAYS).drop("session_id", "location", "user_agent")
    lookups = {
        "start_time": warehouse.read(DIM_TIME).select(
            "start_time", "hour", "week", "weekday"
        ),
        "user_id": _aggregate_min_by_key(warehouse, DIM_USERS, gender="gender"),
        "artist_id": _aggregate_min_by_key(
            warehouse,
            DIM_ARTISTS,
            artist_name="artist_name",
            artist_location="location",
        ),
        "song_id": _aggregate_min_by_key(
            warehouse,
            DIM_SONGS,
            title="title",
            release_year="year",
            duration="duration",
        ),
    }
    wide_plays = facts.withColumn("play_month", month_of("start_time"))
    for join_key, lookup in lookups.items():
        wide_plays = lookup_join(wide_plays, lookup, [join_key], "left", origin=facts)
    # Rebalance to keep the file count per month low while splitting skewed months across tasks.
    rows = wide_plays.select(WIDE_PLAYS.columns).hint("rebalance", "play_month")
    return warehouse.create(WIDE_PLAYS).overwrite(rows).commit()


def _aggregate_min_by_key(
    warehouse: Warehouse, spec: TableSpec, **sources: str
) -> DataFrame:
    min_cols = [F.min(source).alias(name) for name, source in sources.items()]
    return warehouse.read(spec).groupBy(*spec.key).agg(*min_cols)


def write_level_history(warehouse: Warehouse) -> Table:
    """Write each user's subscription level history (SCD Type 2), which the user dimension does not track."""
    return (
        warehouse.create(LEVEL_HISTORY)
        .overwrite(build_level_periods(warehouse.read(STG_EVENTS)))
        .commit()
    )


def build_level_periods(events: DataFrame) -> DataFrame:
    """Return one row per user and contiguous 'free' or 'paid' period. Ties within a millisecond resolve to 'paid'."""
    levels = (
        filter_timestamped_events(events, "userid")
        .filter(col("level").isin("free", "paid"))
        .groupBy("userid", "millis")
        .agg(bool_or(col("level") == "paid").alias("paid"))
    )
    chunk_asc = time_chunk(with_millis(events), ["userid"], col("millis"))
    chunk_desc = None if chunk_asc is None else -chunk_asc
    # In descending time order, `next` is the chronologically previous row.
    lagged = with_position_and_next(
        levels.withColumn("age", -col("millis")),
        ["userid"],
        ["age", "paid"],
        chunk_desc,
    )
    period_starts = measured(
        lagged.filter(~col("paid").eqNullSafe(col("next.paid"))).select(levels.columns)
    )
    return with_position_and_next(
        period_starts, ["userid"], ["millis"], chunk_asc
    ).select(
        col("userid").alias("user_id"),
        col("position").cast("int").alias("period_no"),
        when(col("paid"), "paid").otherwise("free").alias("level"),
        millis_to_timestamp(col("millis")).alias("valid_from"),
        millis_to_timestamp(col("next.millis")).alias("valid_to"),
        col("next").isNull().alias("is_current"),
    )
