"""Churn prediction for recently active users."""

from __future__ import annotations

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    floor,
    lit,
    log,
    log1p,
)

from playmart.functions.epoch import millis_to_date, filter_timestamped_events
from playmart.schemas import STG_EVENTS
from playmart.sources.storage import materialize
from playmart.sources.warehouse import read_table

_PERIOD_DAYS = 28


def predict_user_lapse(
    spark: SparkSession, location: str, cutoff: date = date(2025, 3, 1)
) -> DataFrame:
    """Predict the churn probability of each user active in the four weeks before `cutoff`.

    Churn means no activity in the following four weeks. A logistic regression is trained on all earlier
    four-week periods, whose labels are known before the cutoff.
    """
    features_df = materialize(
        _build_user_period_features(read_table(spark, location, STG_EVENTS), cutoff)
    )
    features_df = features_df.withColumn("features", array_to_vector("features"))
    scoring_df = features_df.filter("period = 0")
    training_df = features_df.filter("period > 0")

    num_examples, num_lapsed = training_df.agg(
        count("*"), count_if(col("label") == 1)
    ).first()
    if 0 < num_lapsed < num_examples:
        scoring_df = (
            LogisticRegression(regParam=0.01, tol=1e-4)
            .fit(training_df)
            .transform(scoring_df)
        )
        probability = vector_to_array("probability")[1]
    else:
        # Training needs both classes. Fall back to the smoothed prior odds, scaled down for more active users.
        prior_odds = (num_lapsed + 1) / (num_examples - num_lapsed + 1)
        probability = prior_odds / (prior_odds + col("active_days"))
    return scoring_df.select(
        "user_id", "active_days", probability.alias("lapse_probability")
    )


def _build_user_period_features(events: DataFrame, cutoff: date) -> DataFrame:
    """Build `features` and `label` for each user and active `period`, numbered backward from 0 at the cutoff."""
    age_days = datediff(lit(cutoff), millis_to_date(col("millis"))) - 1
    days_to_period_end = col("age") % _PERIOD_DAYS
    # Count distinct days with a bitmask to avoid a second shuffle.
    day_bit = call_function("shiftleft", lit(1), days_to_period_end)
    activity = (
        filter_timestamped_events(events, "userid")
        .withColumn("age", age_days)
        .filter(col("age") >= 0)
        .groupBy(
            col("userid").alias("user_id"),
            floor(col("age") / _PERIOD_DAYS).alias("period"),
        )
        .agg(
            bit_count(bit_or(day_bit)).cast("bigint").alias("active_days"),
            F.min(days_to_period_end).alias("idle_days"),
            count("*").alias("requests"),
            (count_if(col("level") == "paid") / count("*")).alias("paid_share"),
            F.max(col("page").eqNullSafe("CloseAccount").cast("double")).alias(
                "closed"
            ),
        )
    )
    user_window = Window.partitionBy("user_id").orderBy("period")
    prev_active_days = coalesce(
        F.sum("active_days").over(user_window.rangeBetween(1, 1)), lit(0)
    )
    has_lapsed = count("*").over(user_window.rangeBetween(-1, -1)) == 0
    log_counts = log("active_days"), log1p(prev_active_days), log("requests")
    return activity.select(
        "user_id",
        "period",
        "active_days",
        array(*log_counts, "idle_days", "paid_share", "closed").alias("features"),
        has_lapsed.cast("double").alias("label"),
    )
