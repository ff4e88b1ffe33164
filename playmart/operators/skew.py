"""Joins for skewed data, where one key may account for a large share of the rows.

A popular title or a shared account would send all its rows to one task of a shuffle join. Adaptive query
execution splits skewed partitions only if both sides come directly from a shuffle, which a deduplicated
or aggregated side never does. This module therefore detects and salts hot keys itself.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sequence,
    spark_partition_id,
    unix_date,
    when,
    xxhash64,
)

from playmart.operators.sieve import apply_bloom_filter
from playmart.operators.sizing import (
    input_bytes,
    is_small,
    shuffle_partitions,
    will_be_broadcast,
)

_SAMPLED_KEYS_PER_PARTITION = 512
_USUAL_BYTES_PER_KEY = 256
_FEWEST_SAMPLED_ROWS = 50
_USUAL_VALUES_PER_KEY = 16
_WORTH_SIEVING = 4
# Event timestamps have at most 13 digits in epoch milliseconds.
_MOST_EVENT_DAYS = 232_000
_FILTERING_JOINS = ("left_semi", "left_anti")


@dataclass(frozen=True)
class HotKeys:
    """The skewed values of `columns`. `pieces` maps each hot key's hash to its number of salt buckets."""

    columns: Sequence[Column | str]
    pieces: Mapping[int, int]

    def holds(self) -> Column:
        """Return a predicate that is true for rows with a hot key."""
        return xxhash64(*self.columns).isin(*self.pieces)

    def pieces_of_row(self) -> Column:
        """Return the number of salt buckets for each row's key, or 1 if the key is not hot."""
        cases = (
            when(
                xxhash64(*self.columns).isin(
                    [key for key in self.pieces if self.pieces[key] == num_buckets]
                ),
                num_buckets,
            )
            for num_buckets in sorted(set(self.pieces.values()), reverse=True)
        )
        return when(self.holds(), coalesce(*cases)).otherwise(1)


# The source of a join's key distribution: a DataFrame with the same keys, or precomputed hot keys.
HotKeySource = DataFrame | HotKeys | None


def lookup_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    origin: HotKeySource = None,
) -> DataFrame:
    """Perform an inner, left, semi or anti equi-join that stays balanced regardless of skew in `rows`.

    A lookup within Spark's broadcast threshold is broadcast. Otherwise the join is shuffled with hot keys salted.
    A lookup far larger than `rows`, such as full history against one batch, is Bloom-filtered first.

    Both steps scan the key columns. If `rows` is expensive to compute, pass a cheaper upstream `origin` from
    which it inherits some or all of its keys unchanged. Passing precomputed `HotKeys` skips these scans.
    """
    if how not in ("inner", "left", *_FILTERING_JOINS):
        raise ValueError(f"a {how} join cannot be salted on its left side")
    origin = rows if origin is None else origin
    if how in _FILTERING_JOINS:
        lookup = lookup.select(*keys)
    if (
        isinstance(origin, DataFrame) and is_small(origin) and is_small(lookup)
    ) or will_be_broadcast(lookup):
        return rows.join(lookup, list(keys), how)
    hot = origin
    if isinstance(origin, DataFrame):
        common_keys = [key for key in keys if key in origin.columns]
        if input_bytes(lookup) > _WORTH_SIEVING * input_bytes(origin):
            lookup = apply_bloom_filter(lookup, origin, common_keys)
        (hot,) = find_hot_keys(origin, common_keys)
    return salted_join(
        rows, lookup.distinct() if how in _FILTERING_JOINS else lookup, keys, how, hot
    )


def pruned_lookup_join(
    rows: DataFrame, lookup: DataFrame, required: DataFrame
) -> DataFrame:
    """Join `rows` with the distinct (key, value) pairs of `lookup` when only some results are needed.

    `required` identifies those results by the value and some columns of `rows`; others may be returned too. A key
    that is hot on both sides would cause a join explosion, so its values are looked up through `required` instead.
    """
    key_col, value_col = lookup.columns
    high_fanout_keys = (
        lookup.groupBy(key_col).count().filter(col("count") > _USUAL_VALUES_PER_KEY)
    )
    if high_fanout_keys.isEmpty():
        return lookup_join(rows, lookup, [key_col])
    low_fanout, high_fanout = (
        lookup_join(lookup, high_fanout_keys, [key_col], how)
        for how in ("left_anti", "left_semi")
    )
    pruned = lookup_join(required, high_fanout, [value_col]).distinct()
    join_keys = [name for name in pruned.columns if name != value_col]
    return lookup_join(rows, low_fanout, [key_col]).unionByName(
        lookup_join(rows, pruned, join_keys)
    )


def find_hot_keys(rows: DataFrame, *keys: Sequence[Column | str]) -> list[HotKeys]:
    """For each list of key columns, find the values with more rows than an average shuffle partition.

    There are at most as many hot keys as partitions. They are estimated from a sample, which affects only
    how work is distributed, never the result.
    """
    return find_hot_keys_in_sample(sample_for_skew(rows), *keys)


def sample_for_skew(
    rows: DataFrame, bytes_per_key: int = _USUAL_BYTES_PER_KEY
) -> DataFrame:
    """Sample enough rows to detect hot keys, assuming one key per `bytes_per_key` bytes of stored input."""
    return rows.sample(_sample_fraction(rows, bytes_per_key), seed=0)


def find_hot_keys_in_sample(
    sample: DataFrame, *keys: Sequence[Column | str]
) -> list[HotKeys]:
    """Like `find_hot_keys`, for expensive keys that the caller computes only on the output of `sample_for_skew`."""
    hashes = array(*(xxhash64(*columns) for columns in keys))
    return _count_keys(sample.select(posexplode(hashes)), keys)[0]


def find_hot_keys_and_days(
    rows: DataFrame, day: Column, *keys: Sequence[Column | str]
) -> tuple[list[HotKeys], list[date]]:
    """Like `find_hot_keys`, but also collect every distinct event `day` in the same scan. Days are not sampled."""
    is_sampled = pmod(xxhash64("_row"), lit(1 << 40)) < _sample_fraction(rows) * (
        1 << 40
    )
    sampled_hashes = array(*(when(is_sampled, xxhash64(*columns)) for columns in keys))
    values = array_append(sampled_hashes, unix_date(day).cast("bigint"))
    with_row_id = rows.withColumn("_row", monotonically_increasing_id())
    hot, epoch_days = _count_keys(
        with_row_id.select(posexplode(values)).dropna(), keys, _MOST_EVENT_DAYS
    )
    return hot, [date(1970, 1, 1) + timedelta(epoch_day) for epoch_day in epoch_days]


def _sample_fraction(
    rows: DataFrame, bytes_per_key: int = _USUAL_BYTES_PER_KEY
) -> float:
    return min(
        1.0,
        shuffle_partitions(rows)
        * _SAMPLED_KEYS_PER_PARTITION
        * bytes_per_key
        / max(1, input_bytes(rows)),
    )


def _count_keys(
    values: DataFrame, keys: Sequence[Sequence[Column | str]], most_others: int = 0
) -> tuple[list[HotKeys], list[int]]:
    """Return the hot keys among (key index, hash) rows, and the distinct extra values at index `len(keys)`."""
    num_partitions = shuffle_partitions(values)
    extra_index = len(keys)
    counts = (
        values.toDF("key", "hash")
        .groupingSets([["key", "hash"], ["key"]], "key", "hash")
        .count()
    )
    top_rows = counts.orderBy(col("key") < extra_index, desc("count")).take(
        len(keys) * (num_partitions + 1) + most_others + 1
    )
    key_counts = [row for row in top_rows if row.key < extra_index]
    rows_per_partition = key_counts[0]["count"] / num_partitions if key_counts else 0

    bucket_counts: list[dict[int, int]] = [{} for _ in keys]
    for key_index, key_hash, count in key_counts:
        if key_hash is not None and count > max(
            rows_per_partition, _FEWEST_SAMPLED_ROWS
        ):
            # Size salt buckets at a quarter of a partition, so several can hash to one task without overloading it.
            bucket_counts[key_index][key_hash] = 2 ** math.ceil(
                math.log2(4 * count / rows_per_partition)
            )
    return list(map(HotKeys, keys, bucket_counts)), [
        row.hash for row in top_rows if row.key == extra_index and row.hash is not None
    ]


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str, hot: HotKeys
) -> DataFrame:
    """Join with each hot key salted across several tasks, replicating its lookup rows to every salt bucket."""
    if not hot.pieces:
        return rows.join(lookup, list(keys), how)
    num_buckets = hot.pieces_of_row()
    # The partition ID spreads exact duplicates across buckets. Unlike a random salt, it is stable across retries.
    salt = pmod(
        F.hash(*rows.columns).cast("bigint") + spark_partition_id(), num_buckets
    ).cast("int")
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_buckets - 1)))
    return (
        rows.withColumn("_salt", salt)
        .join(replicated, [*keys, "_salt"], how)
        .drop("_salt")
    )
