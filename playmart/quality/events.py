"""Audits of the staged activity log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, get, length, lit, posexplode, when

from playmart.functions.epoch import (
    millis_to_date,
    event_second,
    filter_timestamped_events,
)
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join, pruned_lookup_join
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    EVENT_VALUE_COLUMNS,
    FACT_SONGPLAYS,
    STG_EVENTS,
    TEXT,
)
from playmart.sources.warehouse import Warehouse, read_table


def profile_staged_events(spark: SparkSession, location: str) -> DataFrame:
    """Profile each column per load: null count, exact distinct count, empty strings and maximum string length."""
    string_values = [col(name).cast("string") for name in EVENT_VALUE_COLUMNS]
    value_counts = (
        read_table(spark, location, STG_EVENTS)
        .select("load_no", posexplode(array(*string_values)).alias("place", "value"))
        .groupBy("load_no", "place", "value")
        .count()
    )
    value, row_count = col("value"), col("count")
    profile = value_counts.groupBy("load_no", "place").agg(
        F.sum(row_count).alias("row_count"),
        F.sum(when(value.isNull(), row_count).otherwise(0)).alias("null_rows"),
        count(value).alias("distinct_values"),
        F.sum(when(value == "", row_count).otherwise(0)).alias("empty_rows"),
        F.max(length(value)).alias("max_length"),
    )
    column_name = get(lit(EVENT_VALUE_COLUMNS), "place")
    is_text = column_name.isin(
        [field.name for field in STG_EVENTS.schema if field.dataType == TEXT]
    )
    return profile.select(
        "load_no",
        column_name.alias("column_name"),
        "row_count",
        "null_rows",
        "distinct_values",
        *(
            when(is_text, col(name)).alias(name)
            for name in ("empty_rows", "max_length")
        ),
    )


def late_arrivals(spark: SparkSession, location: str) -> DataFrame:
    """Return late row counts and maximum delay by load and event date. Reports on those dates need refreshing.

    A row is late if it is older than the high watermark, the latest event time across all earlier loads.
    """
    events = filter_timestamped_events(read_table(spark, location, STG_EVENTS)).select(
        "load_no", "millis", "song_title"
    )
    # This unpartitioned window processes only one row per load.
    prior_loads = Window.orderBy("load_no").rowsBetween(Window.unboundedPreceding, -1)
    latest_per_load = events.groupBy("load_no").agg(F.max("millis").alias("newest"))
    watermarks = measured(
        latest_per_load.select(
            "load_no", F.max("newest").over(prior_loads).alias("mark")
        )
    )
    return (
        lookup_join(events, watermarks, ["load_no"])
        .filter("millis < mark")
        .groupBy("load_no", millis_to_date(col("millis")).alias("event_date"))
        .agg(
            count("*").alias("late_rows"),
            count("song_title").alias("late_plays"),
            F.max(col("mark") - col("millis")).alias("max_delay_ms"),
        )
    )


def reconcile_events_to_facts(spark: SparkSession, location: str) -> DataFrame:
    """Count staged events per load by status: 'loaded', 'pending', or the reason they produce no fact row."""
    warehouse = Warehouse(spark, location)
    songs = warehouse.read(DIM_SONGS).filter("title IS NOT NULL")
    artists = (
        warehouse.read(DIM_ARTISTS)
        .select("artist_id", lit(True).alias("known"))
        .distinct()
    )
    titles = (
        lookup_join(songs.select("title", "artist_id"), artists, ["artist_id"], "left")
        .groupBy("title")
        .agg((count("known") > 0).alias("has_artist"))
    )
    events = warehouse.read(STG_EVENTS).select(
        "load_no",
        col("userid").alias("user_id"),
        event_second().alias("start_time"),
        col("song_title").alias("title"),
        col("sessionid").isNotNull().alias("has_session"),
    )
    join_keys = ["user_id", "start_time", "title"]
    facts = warehouse.read(FACT_SONGPLAYS).select("user_id", "start_time", "song_id")
    facts_with_title = pruned_lookup_join(
        facts, songs.select("song_id", "title").distinct(), events.select(join_keys)
    )
    loaded_keys = facts_with_title.select(
        *join_keys, lit(True).alias("is_loaded")
    ).distinct()
    is_complete = (
        col("has_session") & col("user_id").isNotNull() & col("start_time").isNotNull()
    )
    # Pre-aggregate so that the second join processes only a few rows per title and load.
    flagged_events = lookup_join(events, loaded_keys, join_keys, "left")
    event_counts = flagged_events.groupBy(
        "load_no", "title", is_complete.alias("complete"), "is_loaded"
    ).count()
    status = (
        when(col("title").isNull(), "no_title")
        .when(~col("complete"), "incomplete")
        .when(col("has_artist").isNull(), "unknown_title")
        .when(~col("has_artist"), "unknown_artist")
        .when(col("is_loaded"), "loaded")
        .otherwise("pending")
    )
    by_status = event_counts.join(titles, "title", "left").groupBy(
        "load_no", status.alias("fate")
    )
    return by_status.agg(F.sum("count").alias("event_count"))
