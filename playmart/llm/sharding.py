"""Range-partition records into shards of near-equal size using sampled splitters.

Records are sorted by key, then by id. Size-weighted sampling estimates the quantiles of that ordering, which split
it into small ranges. Range sizes are computed exactly, and oversized ranges are resampled and split again.
Each shard is a contiguous sequence of ranges.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    greatest,
    lit,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from playmart.llm.frames import settle
from playmart.llm.words import lengths_to_offsets
from playmart.operators.sizing import shuffle_partitions

Position = tuple[int, int]

_LEAST, _GREATEST = -(2**63), 2**63 - 1
_MOST_TASKS = 1 << 13
_SAMPLES_PER_RANGE = 8
_RANGES_AROUND_AN_EDGE = 32
# Track `assign_shards` results: DataFrames do not expose their partitioning, and derived ones may not preserve it.
_slot_ordered_dfs: WeakSet[DataFrame] = WeakSet()


def assign_shards(
    records: DataFrame,
    shards: int,
    size: Column,
    key: Column,
    record_id: Column,
    tolerance: float = 0.01,
) -> DataFrame:
    """Assign each record a zero-based `shard` and a consecutive, zero-based `slot` within that shard.

    `key` and `record_id` are integer sort columns; use a hash as the key to randomise the order. Each shard's size
    deviates from the mean by at most the largest record size or `tolerance` times the mean, whichever is greater.
    Records with the same key get adjacent slots, and can span shards only if their total size exceeds range capacity.

    Null keys and ids are treated as the minimum value, and sizes that are null or below 1 as 1. Records with the same
    key and id are kept together, like one large record. With fewer records than shards, some shards are empty.
    Existing `shard` and `slot` columns are overwritten. Only range statistics and samples are collected to the
    driver, and their count is independent of the number of records.
    """
    if shards < 1 or tolerance <= 0:
        raise ValueError("shards and tolerance must be positive")
    keyed_df = records.select(
        struct("*").alias("record"),
        greatest(size.cast("bigint"), lit(1)).alias("size"),
        coalesce(key.cast("bigint"), lit(_LEAST)).alias("key"),
        coalesce(record_id.cast("bigint"), lit(_LEAST)).alias("id"),
    )
    splitters, ranges = _find_splitters(
        settle(keyed_df.drop("record")), shards, tolerance
    )
    offsets_df = records.sparkSession.createDataFrame(
        _compute_range_offsets(ranges, shards)
    )
    row_number = F.row_number().over(Window.partitionBy("range").orderBy("key", "id"))
    # A single shuffle satisfies the window's partitioning and leaves the partitions ordered by shard and slot.
    ranged_df = _with_range(keyed_df, splitters).repartitionByRange("range")
    numbered_df = ranged_df.withColumn("turn", row_number).join(
        broadcast(offsets_df), "range"
    )
    slot = col("first_slot") + col("turn") - 1
    record = col("record").withField("shard", col("shard")).withField("slot", slot)
    sharded = numbered_df.select(record.alias("record")).select("record.*")
    _slot_ordered_dfs.add(sharded)
    return sharded


def write_shards(sharded: DataFrame, location: str) -> None:
    """Write the result of `assign_shards` as Parquet partitioned by shard. File names sort in slot order.

    Passing the result directly avoids an extra shuffle. If it was transformed or reloaded, it is repartitioned first.
    """
    partitioned_df = (
        sharded
        if sharded in _slot_ordered_dfs
        else sharded.repartitionByRange("shard", "slot")
    )
    partitioned_df.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(location)


@dataclass(frozen=True)
class _Range:
    number: int
    size: int
    records: int
    largest: int
    first: Position
    last: Position

    @property
    def has_one_key(self) -> bool:
        return self.first[0] == self.last[0]


def _find_splitters(
    keyed_df: DataFrame, shards: int, tolerance: float
) -> tuple[list[Position], list[_Range]]:
    """Split ranges until none is oversized, and return the splitters and resulting ranges."""
    min_ranges = max(
        shards / tolerance, 2 * min(shuffle_partitions(keyed_df), _MOST_TASKS)
    )
    splitters: list[Position] = []
    for seed in itertools.count():
        ranged_df = _with_range(keyed_df, splitters)
        ranges = _collect_range_stats(ranged_df)
        split_counts = _plan_range_splits(
            ranges, sum(range_.size for range_ in ranges) / min_ranges
        )
        if not split_counts:
            return splitters, ranges
        splitters = sorted(
            {*splitters, *_sample_splitters(ranged_df, split_counts, seed)}
        )


def _collect_range_stats(ranged_df: DataFrame) -> list[_Range]:
    position = struct("key", "id")
    agg_exprs = [
        F.sum("size"),
        count("*"),
        F.max("size"),
        F.min(position),
        F.max(position),
    ]
    return [
        _Range(*row)
        for row in sorted(ranged_df.groupBy("range").agg(*agg_exprs).collect())
    ]


def _plan_range_splits(ranges: Sequence[_Range], capacity: float) -> dict[_Range, int]:
    """Map each oversized range to the number of half-capacity subranges to split it into.

    A single-key range may exceed `capacity`, up to the size of the largest record.
    """
    single_key_capacity = max([capacity, *(range_.largest for range_ in ranges)])
    return {
        range_: math.ceil(2 * range_.size / capacity)
        for range_ in ranges
        if range_.first != range_.last
        and range_.size > (single_key_capacity if range_.has_one_key else capacity)
    }


def _sample_splitters(
    ranged_df: DataFrame, split_counts: dict[_Range, int], seed: int
) -> Iterator[Position]:
    """Yield size-weighted quantiles of each range, aligned to key boundaries unless the range has a single key."""
    ranges_by_id = {range_.number: range_ for range_ in split_counts}
    strides = [
        range_.size / (num_splits * _SAMPLES_PER_RANGE)
        for range_, num_splits in split_counts.items()
    ]
    strides = ranged_df.sparkSession.createDataFrame(
        pa.table({"range": list(ranges_by_id), "stride": strides})
    )
    uniform = shiftrightunsigned(xxhash64("key", "id", lit(seed)), 11) / float(1 << 53)
    sampled_df = ranged_df.join(broadcast(strides), "range").filter(
        uniform * col("stride") < col("size")
    )
    # Each sampled record represents one stride of bytes, or its own size if that is larger.
    weights_df = sampled_df.groupBy("range", "key", "id").agg(
        F.sum(greatest("size", ceil("stride"))).alias("weight")
    )

    for range_ in split_counts:
        # Splitting at the last position guarantees progress even if the sample is empty.
        yield range_.last if range_.has_one_key else (range_.last[0], _LEAST)
    for range_id, rows in itertools.groupby(
        sorted(weights_df.collect()), lambda row: row.range
    ):
        range_, rows = ranges_by_id[range_id], list(rows)
        cum_weights = np.cumsum([row.weight for row in rows])
        indices = np.searchsorted(
            cum_weights,
            np.arange(1, split_counts[range_])
            * (cum_weights[-1] / split_counts[range_]),
        )
        if range_.has_one_key:
            yield from ((rows[idx].key, rows[idx].id) for idx in indices)
            continue
        for key, occurrences in itertools.groupby(rows[idx].key for idx in indices):
            yield key, _LEAST
            if len(list(occurrences)) > 1 and key < _GREATEST:
                yield key + 1, _LEAST


def _with_range(keyed_df: DataFrame, splitters: Sequence[Position]) -> DataFrame:
    """Add a `range` column: the number of splitters less than or equal to the record's (key, id)."""
    if not splitters:
        return keyed_df.withColumn("range", lit(0).cast("bigint"))
    bounds = _encode_sort_keys(*np.array(splitters, np.int64).T)

    @arrow_udf("bigint")
    def find_range(keys: pa.Array, ids: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(
                bounds, _encode_sort_keys(keys.to_numpy(), ids.to_numpy()), side="right"
            )
        )

    return keyed_df.withColumn("range", find_range("key", "id"))


def _encode_sort_keys(keys: np.ndarray, ids: np.ndarray) -> np.ndarray:
    """Encode signed (key, id) pairs as order-preserving 16-byte strings."""
    return (np.stack([keys, ids], axis=1) ^ _LEAST).astype(">i8").view("S16").ravel()


def _compute_range_offsets(ranges: Sequence[_Range], shards: int) -> pa.Table:
    """Return each range's shard and its first slot within that shard."""
    boundaries = (
        _find_shard_boundaries(
            lengths_to_offsets([range_.size for range_ in ranges]), shards
        )
        if ranges
        else []
    )
    shard_ids = (
        np.searchsorted(boundaries, np.arange(len(ranges)), side="right").astype(
            np.int32
        )
        - 1
    )
    record_offsets = lengths_to_offsets([range_.records for range_ in ranges])[:-1]
    first_slot = record_offsets - record_offsets[np.searchsorted(shard_ids, shard_ids)]
    range_ids = np.array([range_.number for range_ in ranges], np.int64)
    return pa.table({"range": range_ids, "shard": shard_ids, "first_slot": first_slot})


def _find_shard_boundaries(before: np.ndarray, shards: int) -> list[int]:
    """Return the index of each shard's first range.

    `before` holds the exclusive prefix sums of the range sizes, followed by the total.

    Dynamic programming picks boundaries near the quantiles, spreading the skew from a large record over several shards.
    Choosing the boundary nearest each quantile is off by at most one range, so any larger deviation is rejected.
    """
    mean_size = before[-1] / shards
    max_deviation = np.diff(before).max()
    search_offsets = np.arange(-_RANGES_AROUND_AN_EDGE, _RANGES_AROUND_AN_EDGE)
    candidates = np.clip(
        np.searchsorted(before, mean_size * np.arange(shards + 1))[:, None]
        + search_offsets,
        0,
        len(before) - 1,
    )
    candidates[0], candidates[-1] = 0, len(before) - 1

    min_costs = np.zeros(len(search_offsets))
    backpointers = []
    for starts, ends in itertools.pairwise(candidates):
        sizes = before[ends] - before[starts, None]
        is_feasible = (sizes >= 0) & (abs(sizes - mean_size) <= max_deviation)
        costs = np.where(
            is_feasible, min_costs[:, None] + (sizes / mean_size - 1) ** 4, np.inf
        )
        min_costs = costs.min(axis=0)
        backpointers.append(costs.argmin(axis=0))
    boundaries, idx = [], 0
    for starts, predecessors in zip(candidates[-2::-1], reversed(backpointers)):
        boundaries.append(starts[idx := predecessors[idx]])
    return boundaries[::-1]
