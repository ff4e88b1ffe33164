"""Listener segmentation by hour-of-day listening patterns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, count, expr, greatest, lit

from playmart.operators.sizing import shuffle_partitions
from playmart.schemas import FACT_SONGPLAYS
from playmart.sources.storage import materialize
from playmart.sources.warehouse import read_table

_HOURS_PER_DAY = 24

# Maps each segment to its listeners' mean share of plays in each hour.
Centroids = Mapping[int, Sequence[float]]


def listener_segments(
    spark: SparkSession, location: str, misplaced: float = 0.01
) -> DataFrame:
    """Cluster listeners into up to four segments by running k-means on their hourly profiles.

    `distance` is each listener's squared distance to the assigned centroid. Clusters are initialized from each
    listener's busiest quarter of the day, so the result is deterministic and never worse than that baseline.
    Iteration stops once the fraction of listeners closer to another centroid is at most `misplaced`.
    """
    listeners = materialize(
        _build_hourly_profiles(read_table(spark, location, FACT_SONGPLAYS))
    )
    segment = col("busiest_quarter")
    centroids, _ = _update_centroids(listeners, segment, segment)
    while centroids:
        nearest_segment = array_min(_squared_distances(centroids))["segment"]
        next_centroids, reassigned_fraction = _update_centroids(
            listeners, nearest_segment, segment
        )
        if reassigned_fraction <= misplaced:
            break
        segment = nearest_segment
        centroids = next_centroids

    assigned = F.filter(
        _squared_distances(centroids or {0: [0.0]}),
        lambda candidate: candidate["segment"] == col("segment"),
    )
    distance = greatest(assigned[0]["distance"], lit(0.0))
    return listeners.withColumn("segment", segment).select(
        "user_id", "plays", "segment", distance.alias("distance")
    )


def _build_hourly_profiles(plays: DataFrame) -> DataFrame:
    """Compute each listener's `plays`, `busiest_quarter` and `profile`, a sparse array of play shares by hour."""
    hour_counts_sql = ", ".join(
        f"count_if(hour = {hour})" for hour in range(_HOURS_PER_DAY)
    )
    quarter_counts_sql = ", ".join(
        f"count_if(hour div 6 = {quarter})" for quarter in range(4)
    )
    play_counts = (
        plays.select("user_id", F.hour("start_time").alias("hour"))
        .groupBy("user_id")
        .agg(
            count("*").alias("plays"),
            expr(f"array({hour_counts_sql}) AS hours"),
            expr(f"array({quarter_counts_sql}) AS quarters"),
        )
    )
    shares_sql = "transform(hours, (count, hour) -> named_struct('hour', hour, 'share', count / plays))"
    # Profiles are small but expensive to compare, so keep them from being coalesced into a few partitions.
    return play_counts.repartition(shuffle_partitions(plays)).selectExpr(
        "user_id",
        "plays",
        "int(array_position(quarters, array_max(quarters)) - 1) AS busiest_quarter",
        f"filter({shares_sql}, busy -> busy.share > 0) AS profile",
    )


def _update_centroids(
    listeners: DataFrame, segment: Column, before: Column
) -> tuple[Centroids, float]:
    """Return the new centroids and the fraction of listeners whose `segment` differs from `before`."""
    # A listener's shares add up to 1, so summing shares also counts listeners.
    hourly_rows = (
        listeners.select(segment.alias("segment"), before.alias("before"), "profile")
        .selectExpr("segment", "before", "inline(profile)")
        .groupBy("segment", "hour")
        .agg(
            F.sum("share").alias("share"),
            expr("sum(if(segment = before, 0, share)) AS moved"),
        )
        .collect()
    )
    totals = {row.segment: [0.0] * _HOURS_PER_DAY for row in hourly_rows}
    for row in hourly_rows:
        totals[row.segment][row.hour] = row.share
    centroids = {
        segment_id: [share / sum(shares) for share in shares]
        for segment_id, shares in totals.items()
    }
    return centroids, sum(row.moved for row in hourly_rows) / max(
        1.0, sum(row.share for row in hourly_rows)
    )


def _squared_distances(centroids: Centroids) -> Column:
    """Compute the squared distance to each centroid as its squared norm plus a correction per hour in the profile."""

    def build_distance_sql(centroid: Sequence[float]) -> str:
        shares_sql = ", ".join(f"{share!r}D" for share in centroid)
        correction_sql = (
            f"busy.share * (busy.share - 2 * array({shares_sql})[busy.hour])"
        )
        return f"aggregate(profile, {sum(share**2 for share in centroid)!r}D, (total, busy) -> total + {correction_sql})"

    distance_exprs = (
        f"struct({build_distance_sql(centroids[segment])} AS distance, {segment} AS segment)"
        for segment in sorted(centroids)
    )
    return array(*map(expr, distance_exprs))
