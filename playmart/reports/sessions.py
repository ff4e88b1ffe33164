"""Session reports built from staged events. Sessions are keyed by user ID and session ID and have no length limit."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    struct,
    try_divide,
)

from playmart.functions.epoch import (
    filter_timestamped_events,
    millis_to_timestamp,
    with_millis,
)
from playmart.operators.sequence import (
    with_position_and_next,
    time_chunk,
    with_next_value,
)
from playmart.schemas import EVENT_VALUE_COLUMNS, STG_EVENTS
from playmart.sources.warehouse import read_table

SESSION = ["userid", "sessionid"]


def session_summary(spark: SparkSession, location: str) -> DataFrame:
    """Summarize each session's time span, requests, plays, errors and entry/exit pages after deduplicating events."""
    requests = (
        filter_timestamped_events(read_table(spark, location, STG_EVENTS), *SESSION)
        .select(*EVENT_VALUE_COLUMNS, "millis")
        .distinct()
    )

    def get_first_page(sort_key: Column) -> Column:
        return F.min(struct(sort_key, col("page").isNull(), "page"))["page"]

    return requests.groupBy(SESSION).agg(
        millis_to_timestamp(F.min("millis")).alias("started_at"),
        millis_to_timestamp(F.max("millis")).alias("ended_at"),
        count("*").alias("requests"),
        count("song_title").alias("plays"),
        count_distinct("song_title").alias("titles"),
        count_if(col("status") >= 400).alias("errors"),
        get_first_page(col("millis")).alias("entry_page"),
        get_first_page(-col("millis")).alias("exit_page"),
    )


def page_transitions(spark: SparkSession, location: str) -> DataFrame:
    """Count page-to-page transitions within sessions, with their share of all transitions from the source page."""
    events = read_table(spark, location, STG_EVENTS)
    order_by = ["millis", "iteminsession", "page"]
    visits = (
        filter_timestamped_events(events, *SESSION, "page")
        .select(*SESSION, *order_by)
        .distinct()
    )
    transitions = (
        with_position_and_next(visits, SESSION, order_by, _session_chunk(events))
        .filter("next IS NOT NULL")
        .groupBy(col("page").alias("from_page"), col("next.page").alias("to_page"))
        .agg(count("*").alias("transitions"))
    )
    from_page_window = Window.partitionBy("from_page")
    return transitions.withColumn(
        "share", col("transitions") / F.sum("transitions").over(from_page_window)
    )


def song_skip_rates(
    spark: SparkSession, location: str, skip_within_ms: int = 30_000
) -> DataFrame:
    """Return the skip rate per title. A play ends at the session's next request with a strictly later timestamp."""
    events = read_table(spark, location, STG_EVENTS)
    requests = (
        filter_timestamped_events(events, *SESSION)
        .select(*SESSION, "millis", "song_title")
        .distinct()
    )
    return (
        with_next_value(requests, SESSION, "millis", _session_chunk(events))
        .filter("song_title IS NOT NULL")
        .groupBy("song_title")
        .agg(
            count("*").alias("plays"),
            count("next").alias("ended_plays"),
            count_if(col("next") - col("millis") < skip_within_ms).alias("skips"),
        )
        .withColumn("skip_rate", try_divide("skips", "ended_plays"))
    )


def _session_chunk(events: DataFrame) -> Column | None:
    return time_chunk(with_millis(events), SESSION, col("millis"))
