"""App usage reports built from staged events. Events without a valid timestamp are excluded."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_add,
    datediff,
    explode,
    lag,
    lead,
    least,
    lit,
    replace,
    sequence,
    substring_index,
    trunc,
    when,
)

from playmart.functions.epoch import HOUR_MS, millis_to_date, filter_timestamped_events
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.schemas import STG_EVENTS
from playmart.sources.warehouse import read_table

_ROLLING_DAYS = (1, 7, 28)


def active_users_rolling(spark: SparkSession, location: str) -> DataFrame:
    """Return exact daily, 7-day and 28-day active user counts, plus new users per day.

    On any date, a user is counted via their most recent active day. Each active day is valid for `lasts` days, until
    the user's next one (at most 28). Users are counted by day and duration first, so only those counts are exploded.
    """
    events = filter_timestamped_events(
        read_table(spark, location, STG_EVENTS), "userid"
    )
    user_window = Window.partitionBy("userid").orderBy("day")
    interval_counts = (
        events.select("userid", millis_to_date(col("millis")).alias("day"))
        .distinct()
        .select(
            "day",
            least(
                datediff(lead("day").over(user_window), "day"), lit(max(_ROLLING_DAYS))
            ).alias("lasts"),
            lag("day").over(user_window).isNull().alias("is_first"),
        )
        .groupBy("day", "lasts")
        .agg(count("*").alias("users"), count_if("is_first").alias("newcomers"))
    )
    age = col("age")
    active_user_aggs = [
        F.sum(when(age < days, col("users"))).alias(f"users_{days}d")
        for days in _ROLLING_DAYS
    ]
    return (
        interval_counts.withColumn("age", explode(sequence(lit(0), col("lasts") - 1)))
        .groupBy(date_add("day", age).alias("activity_date"))
        .agg(
            *active_user_aggs,
            F.sum(when(age == 0, col("newcomers"))).alias("new_users"),
        )
        .filter("users_1d > 0")
    )


def upgrade_funnel(spark: SparkSession, location: str) -> DataFrame:
    """Count free users who viewed the upgrade page and then upgraded, by month of their first free-tier event."""
    is_step = col("page").isin("Upgrade", "UpgradeDone")
    # In a single scan, keep visits to the two funnel pages and collapse each user's other events into one row.
    visits = measured(
        filter_timestamped_events(read_table(spark, location, STG_EVENTS), "userid")
        .filter(is_step | (col("level") == "free"))
        .groupBy(
            "userid",
            when(is_step, col("page")).alias("page"),
            when(is_step, col("millis")).alias("at"),
        )
        .agg(F.min(when(col("level") == "free", col("millis"))).alias("free_at"))
    )

    def advance_funnel(previous_step: DataFrame, page: str) -> DataFrame:
        page_visits = visits.filter(col("page") == page).select("userid", "at")
        subsequent_visits = lookup_join(page_visits, previous_step, ["userid"]).filter(
            "at >= reached_at"
        )
        return subsequent_visits.groupBy("userid", "free_at").agg(
            F.min("at").alias("reached_at")
        )

    first_free = (
        visits.groupBy("userid").agg(F.min("free_at").alias("free_at")).dropna()
    )
    free = first_free.withColumn("reached_at", col("free_at"))
    viewed = advance_funnel(free, "Upgrade")
    upgraded = advance_funnel(viewed, "UpgradeDone")
    steps = (
        free.withColumn("step", lit(1))
        .union(viewed.select("*", lit(2)))
        .union(upgraded.select("*", lit(3)))
    )
    converted = col("step") == 3
    return steps.groupBy(
        trunc(millis_to_date(col("free_at")), "month").alias("cohort_month")
    ).agg(
        count_if(col("step") == 1).alias("free_users"),
        count_if(col("step") == 2).alias("viewed_users"),
        count_if(converted).alias("upgraded_users"),
        (count_if(converted) / count_if(col("step") == 1)).alias("conversion"),
        (avg(when(converted, col("reached_at") - col("free_at"))) / HOUR_MS).alias(
            "mean_hours_to_upgrade"
        ),
    )


def error_rates_by_client(spark: SparkSession, location: str) -> DataFrame:
    """Return the weekly request error rate and number of affected users per client."""
    client = replace(substring_index("useragent", "/", 1), lit('"'))
    is_error = col("status") >= 400
    return (
        filter_timestamped_events(read_table(spark, location, STG_EVENTS), "status")
        .groupBy(
            trunc(millis_to_date(col("millis")), "week").alias("week_start"),
            client.alias("client"),
        )
        .agg(
            count("*").alias("requests"),
            count_if(is_error).alias("errors"),
            (count_if(is_error) / count("*")).alias("error_rate"),
            count_distinct(when(is_error, col("userid"))).alias("users_hit"),
        )
    )
