"""Completeness checks that detect missing or duplicated log data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    explode,
    expr,
    floor,
    lag,
    lit,
    median,
    sequence,
    when,
)

from playmart.functions.epoch import (
    millis_to_date,
    has_valid_ts,
    filter_timestamped_events,
    with_millis,
)
from playmart.operators.merge import find_new_rows
from playmart.operators.sequence import with_exclusive_prefix_sum
from playmart.operators.skew import lookup_join
from playmart.schemas import STG_EVENTS
from playmart.sources.storage import materialize
from playmart.sources.warehouse import read_table

_NUMBERS_PER_STRETCH = 1 << 16
_WEEKS_COMPARED = 4
_LONGEST_OUTAGE_DAYS = 365


def lost_requests(spark: SparkSession, location: str) -> DataFrame:
    """Count requests missing from staging by session start date, using gaps in their sequence numbers.

    The app numbers a session's requests from 0, so each number missing below a user's maximum is a lost request.
    A number counts as seen if any staged row of that session id has it, for that user or a null user (e.g. pre-login).
    A session id with no user is an anonymous session. The date is null if the session has no valid timestamp.
    """
    request_numbers = materialize(
        with_millis(read_table(spark, location, STG_EVENTS))
        .filter("sessionid IS NOT NULL AND iteminsession >= 0")
        .groupBy(
            "sessionid", "userid", col("iteminsession").cast("bigint").alias("number")
        )
        .agg(F.min(when(has_valid_ts(), col("millis"))).alias("millis"))
    )
    anon_counts = request_numbers.groupBy("sessionid", "number").agg(
        count_if(col("userid").isNull()).alias("anonymous")
    )
    bucket = floor(col("number") / _NUMBERS_PER_STRETCH)
    anon_counts = with_exclusive_prefix_sum(
        anon_counts,
        "anonymous_before",
        col("anonymous"),
        "sessionid",
        ["number"],
        bucket,
    )
    user_requests = request_numbers.filter("userid IS NOT NULL")
    anon_requests = request_numbers.filter("userid IS NULL")
    session_requests = user_requests.union(
        find_new_rows(anon_requests, user_requests, ["sessionid"])
    )
    sessions = (
        lookup_join(
            session_requests,
            anon_counts,
            ["sessionid", "number"],
            origin=request_numbers,
        )
        .groupBy("userid", "sessionid")
        .agg(
            millis_to_date(F.min("millis")).alias("session_date"),
            expr("count_if(anonymous = 0) + max(anonymous_before + anonymous)").alias(
                "seen"
            ),
            (F.max("number") + 1).alias("made"),
        )
    )
    lost_count = col("made") - col("seen")
    return sessions.groupBy("session_date").agg(
        count("*").alias("sessions"),
        count_if(lost_count > 0).alias("sessions_with_gaps"),
        F.sum("seen").alias("requests_seen"),
        F.sum(lost_count).alias("requests_lost"),
        (F.sum(lost_count) / F.sum("made")).alias("loss_rate"),
    )


def daily_volume_alerts(
    spark: SparkSession, location: str, factor: float = 1.5
) -> DataFrame:
    """Compare each day's request count with the median for the same weekday over the previous four weeks.

    `alert` is 'low' or 'high' when they differ by more than a factor of `factor`, e.g. after a missing or duplicate
    file. The median uses only days that have requests, and is null if there are none, so neither outages nor the
    weeks before the log began lower it. A day with no requests is included if it has a median, unless it falls
    after the end of the log or in a gap of over a year, such as the one after outlier timestamps from 1970.
    """
    events = filter_timestamped_events(read_table(spark, location, STG_EVENTS))
    # Event timestamps have at most 13 digits, so these unpartitioned windows process fewer than 232,000 rows.
    latest_first = Window.orderBy(desc("day"))
    within_max_gap = (
        datediff(lag("day").over(latest_first), "day") <= _LONGEST_OUTAGE_DAYS
    )
    daily_counts = (
        events.groupBy(millis_to_date(col("millis")).alias("day"))
        .count()
        .withColumn("last_day", when(within_max_gap, None).otherwise(col("day")))
        .withColumn("last_day", F.min("last_day").over(latest_first))
    )
    is_same_day = col("weeks_ago") == 0
    requests = col("requests")
    baseline = col("usual_requests")
    return (
        daily_counts.withColumn(
            "weeks_ago", explode(sequence(lit(0), lit(_WEEKS_COMPARED)))
        )
        .withColumn("event_date", date_add("day", 7 * col("weeks_ago")))
        .filter("event_date <= last_day")
        .groupBy("event_date")
        .agg(
            F.sum(when(is_same_day, col("count")).otherwise(0)).alias("requests"),
            median(when(~is_same_day, col("count"))).alias("usual_requests"),
        )
        .withColumn(
            "alert",
            when(requests * factor < baseline, "low").when(
                requests > baseline * factor, "high"
            ),
        )
    )
