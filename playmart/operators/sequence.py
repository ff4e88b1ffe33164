"""Skew-tolerant window operations for groups of any size.

A window partitioned by user or session sorts each group in one task, and a shared account can make up a
third of the log. Such groups are split into chunks along the sort order. Windows run within each chunk,
and only one summary row per chunk is combined across the group.

`chunk` must be non-decreasing in a group's sort order, and null for groups that are not split. Pass None
if no group is split. The `group_cols` columns must not be null.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    lead,
    lit,
    pmod,
    row_number,
    struct,
    when,
)

from playmart.functions.epoch import HOUR_MS
from playmart.operators.skew import find_hot_keys

_HOT_CHUNK_MS = 10_000


def time_chunk(
    df: DataFrame, group_cols: Sequence[str], millis: Column
) -> Column | None:
    """Build a chunk column that buckets skewed groups by hour, and their hot hours into ten-second intervals.

    Detecting skew scans `df`, so pass it in before any shuffle or expensive filter.
    """
    hour_bucket, fine_bucket = (
        millis - pmod(millis, lit(width)) for width in (HOUR_MS, _HOT_CHUNK_MS)
    )
    hot_groups, hot_hours = find_hot_keys(
        df.dropna(subset=list(group_cols)), group_cols, [*group_cols, hour_bucket]
    )
    return (
        when(hot_hours.holds(), fine_bucket).when(hot_groups.holds(), hour_bucket)
        if hot_groups.pieces
        else None
    )


def with_position_and_next(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[str],
    chunk: Column | None,
) -> DataFrame:
    """Add each row's 1-based `position` in its group, and `next`, the `order_by` values of the following row.

    `order_by` sorts ascending with nulls first and must be unique within a group.
    """
    window = Window.partitionBy(*group_cols, "_chunk").orderBy(*order_by)
    local_cols = {
        "position": row_number().over(window).cast("bigint"),
        "next": lead(struct(*order_by)).over(window),
    }
    return _apply_chunked_window(df, group_cols, struct(*order_by), chunk, local_cols)


def with_next_value(
    df: DataFrame, group_cols: Sequence[str], value_col: str, chunk: Column | None
) -> DataFrame:
    """Add `next`, the group's smallest value of the integer `value_col` that is strictly greater than the row's."""
    # With a descending sort the frame only grows, so the window runs in linear time.
    window = (
        Window.partitionBy(*group_cols, "_chunk")
        .orderBy(desc(value_col))
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    return _apply_chunked_window(
        df, group_cols, col(value_col), chunk, {"next": F.min(value_col).over(window)}
    )


def _apply_chunked_window(
    df: DataFrame,
    group_cols: Sequence[str],
    sort_key: Column,
    chunk: Column | None,
    local_cols: dict[str, Column],
) -> DataFrame:
    """Compute `local_cols` within each chunk, then adjust them using summaries of the group's other chunks."""
    chunked = df.withColumn("_chunk", lit(0) if chunk is None else chunk)
    if chunk is None:
        return chunked.withColumns(local_cols).drop("_chunk")
    group_window = Window.partitionBy(*group_cols).orderBy("_chunk")
    chunk_summaries = (
        chunked.filter("_chunk IS NOT NULL")
        .groupBy(*group_cols, "_chunk")
        .agg(count("*").alias("_size"), F.min(sort_key).alias("_head"))
        .withColumn("_rows_before", F.sum("_size").over(group_window) - col("_size"))
        .withColumn("_next_head", lead("_head").over(group_window))
    )
    adjusted_cols = {
        "position": expr("position + coalesce(_rows_before, 0)"),
        "next": coalesce("next", "_next_head"),
    }
    joined = chunked.withColumns(local_cols).join(
        chunk_summaries, [*group_cols, "_chunk"], "left"
    )
    return joined.select(
        *df.columns, *(adjusted_cols[name].alias(name) for name in local_cols)
    )


def with_exclusive_prefix_sum(
    df: DataFrame,
    output_col: str,
    amount: Column,
    key: str,
    order_by: Sequence[Column | str],
    bucket: Column,
) -> DataFrame:
    """Add `output_col`, the sum of `amount` over the preceding rows with the same `key`, sorted by `order_by`.

    `bucket` splits the sort order into contiguous ranges and must be non-null and non-decreasing. Each bucket is
    summed separately and offset by the total of the earlier buckets, so no task has to process an entire key.
    """
    df = df.withColumns({"_stretch": bucket, "_amount": amount})

    def sum_preceding(window: Window) -> Column:
        return F.sum("_amount").over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        ) - col("_amount")

    # Wrap the key in a struct to make the join null-safe.
    df = df.withColumn("_key", struct(key))
    totals = df.groupBy("_key", "_stretch").agg(F.sum("_amount").alias("_amount"))
    offsets = totals.select(
        "_key",
        "_stretch",
        sum_preceding(Window.partitionBy("_key").orderBy("_stretch")).alias(output_col),
    )
    local_sum = sum_preceding(Window.partitionBy("_key", "_stretch").orderBy(*order_by))
    summed = df.join(offsets, ["_key", "_stretch"]).withColumn(
        output_col, col(output_col) + local_sum
    )
    return summed.drop("_key", "_stretch", "_amount")


def top_n_per_group(
    df: DataFrame, group_cols: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the first `n` rows of each group, with their 1-based rank in `place`.

    Spark applies the limit in every task before the shuffle, so a large group is never shuffled in full.
    """
    rank = row_number().over(Window.partitionBy(*group_cols).orderBy(*order_by))
    return df.withColumn("place", rank).filter(col("place") <= n)
