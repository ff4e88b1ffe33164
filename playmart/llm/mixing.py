"""Mix sources to target weights using entropy balancing (Hainmueller, 2012).

Each document is assigned a sampling rate: its expected number of copies in the mix. The rates minimise relative
entropy against sampling every document once, subject to a per-source word count target and a cap on the rate.
They have the form min(cap, exp(tilt * size)), with one exponential tilt per source. The tilts minimise a convex
dual, solved by Newton's method with one aggregation per iteration. Rates are then rounded to integer copy counts.

Long documents deviate most from rate 1, because they reach a target with the fewest reweighted documents.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    asc_nulls_last,
    avg,
    broadcast,
    coalesce,
    col,
    exp,
    floor,
    inline,
    least,
    lit,
    rint,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from playmart.llm.frames import settle, select_texts
from playmart.llm.words import word_count
from playmart.operators.sequence import with_exclusive_prefix_sum

MAX_SOURCES = 100_000

Source = str | None

_TOLERANCE = 1e-6
_MAX_ITERATIONS = 200
_ROUNDING_BUCKETS = 4096


@dataclass(frozen=True)
class MixConfig:
    """Configuration for source mixing.

    The word budget is `volume` times the corpus word count, allocated across sources in proportion to `weights`.
    Unlisted sources have zero weight. Each document is sampled at most `most_copies` times, and a source's shortfall
    is redistributed to the others. The tilt is applied to size ** `length_power`. With a power of 0, entropy is
    measured per word instead of per document, which preserves each source's document length distribution.
    """

    weights: Mapping[Source, float]
    volume: float = 1.0
    most_copies: int = 2
    length_power: float = 1.0
    seed: int = 0

    def __post_init__(self) -> None:
        if self.volume < 0 or self.most_copies < 1 or self.length_power < 0:
            raise ValueError(
                "volume and length_power must not be negative, and most_copies must be positive"
            )
        if len(self.weights) > MAX_SOURCES or any(
            weight < 0 for weight in self.weights.values()
        ):
            raise ValueError(
                f"give at most {MAX_SOURCES} weights, none of them negative"
            )

    def targets(self, source_sizes: Mapping[Source, int]) -> dict[Source, float]:
        """Return the target word count per source. Sources reach their cap in ascending order of size / weight."""
        targets = dict.fromkeys(source_sizes, 0.0)
        weights = {
            source: self.weights[source]
            for source in source_sizes
            if self.weights.get(source)
        }
        budget = self.volume * sum(source_sizes.values())
        remaining_weight = math.fsum(weights.values())
        for source in sorted(
            weights, key=lambda source: source_sizes[source] / weights[source]
        ):
            targets[source] = min(
                float(self.most_copies * source_sizes[source]),
                budget * weights[source] / remaining_weight,
            )
            if targets[source] == self.most_copies * source_sizes[source]:
                budget = budget - targets[source]
                remaining_weight = remaining_weight - weights[source]
        return targets


def list_sources(docs: DataFrame) -> list[Source]:
    """Return the distinct `source` values, sorted by code point with nulls last."""
    return [
        source for (source,) in _collect_source_totals(docs.select("source").distinct())
    ]


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the sampling rate and copy count for each row.

    Returns `doc_id`, a `row_hash` of text and source, `source`, `size` in words, `source_size`, the source's `target`,
    `rate`, and `copies` (the rate rounded up or down). Each source is within half a document of its target.

    Null is treated as a regular source. Documents with no words get zero copies. Rows with duplicate or null ids
    are planned individually. The plan is deterministic for a given input and seed.
    """
    spark = docs.sparkSession
    size = word_count(col("text")).alias("size")
    sizes_df = settle(
        select_texts(docs, "source").select("doc_id", _row_hash(), "source", size)
    )
    histogram_df = settle(
        sizes_df.groupBy("source", "size").agg(F.sum("size").alias("words"))
    )
    source_sizes = dict(
        _collect_source_totals(histogram_df.groupBy("source").agg(F.sum("words")))
    )
    targets = config.targets(source_sizes)
    tilts = _solve_tilts(histogram_df, source_sizes, targets, config)

    source_df = _create_source_df(
        spark, source_size=source_sizes, target=targets, tilt=tilts
    )
    rates_df = _join_on_source(sizes_df, source_df).withColumn(
        "rate", _sampling_rate(config)
    )
    return _round_rates(rates_df, config.seed).select(
        "doc_id",
        "row_hash",
        "source",
        "size",
        col("source_size").cast("bigint"),
        "target",
        "rate",
        "copies",
    )


def apply_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Resample documents according to the copy counts from `plan_mix`, preserving all columns.

    Duplicate rows share a join key, so each gets the rounded mean of their copy counts.
    """
    grouped_plan = plan_mix(docs, config).groupBy(
        struct("doc_id", "row_hash").alias("key")
    )
    copies_df = grouped_plan.agg(rint(avg("copies")).alias("copies"))
    join_key = struct(col("doc_id").cast("bigint").alias("doc_id"), _row_hash())
    joined_df = docs.select(struct("*").alias("row"), join_key.alias("key")).join(
        copies_df.hint("shuffle_hash"), "key"
    )
    return joined_df.select(inline(array_repeat("row", col("copies").cast("int"))))


@dataclass
class _TiltSearch:
    """Root-finding state for one source's tilt, bracketed by `low` and `high`."""

    low: float
    high: float
    value: float = 0.0

    def step(self, words: float, slope: float, target: float) -> None:
        """Take a Newton step on the log word count. Bisect instead if the cap pushes the step outside the bracket."""
        self.low, self.high = (
            (self.value, self.high) if words < target else (self.low, self.value)
        )
        candidate = (
            self.value + math.log(target / words) * words / slope
            if slope > 0
            else math.inf
        )
        self.value = (
            candidate
            if self.low < candidate < self.high
            else (self.low + self.high) / 2
        )


def _solve_tilts(
    histogram_df: DataFrame,
    source_sizes: Mapping[Source, int],
    targets: Mapping[Source, float],
    config: MixConfig,
) -> dict[Source, float]:
    """Minimise the dual. Its gradient is the expected word count minus the target, and its Hessian is diagonal."""
    tilts, searches = {}, {}
    for source, target in targets.items():
        if 0 < target < config.most_copies * source_sizes[source]:
            searches[source] = _TiltSearch(
                min(0.0, math.log(target / source_sizes[source])) - 1,
                math.log(config.most_copies) + 1,
            )
        else:
            tilts[source] = math.inf if target else -math.inf

    words = col("words") * _sampling_rate(config)
    slope = when(
        col("tilt") * _length_feature(config) <= math.log(config.most_copies),
        words * _length_feature(config),
    ).otherwise(0.0)
    for _ in range(_MAX_ITERATIONS):
        if not searches:
            return tilts
        tilts_df = _create_source_df(
            histogram_df.sparkSession,
            tilt={source: search.value for source, search in searches.items()},
        )
        moments_df = (
            _join_on_source(histogram_df, tilts_df)
            .groupBy("source")
            .agg(F.sum(words), F.sum(slope))
        )
        for source, expected_words, curvature in moments_df.collect():
            if math.isclose(expected_words, targets[source], rel_tol=_TOLERANCE):
                tilts[source] = searches.pop(source).value
            else:
                searches[source].step(expected_words, curvature, targets[source])
    raise ArithmeticError(f"the tilts of {len(searches)} sources did not converge")


def _round_rates(rates_df: DataFrame, seed: int) -> DataFrame:
    """Round rates to integer copy counts using Pareto sampling (Rosén, 1997).

    Documents are ranked by a hash-based random priority that favours large fractional parts. They are rounded up in
    that order until their source recovers the word count lost by rounding every rate down.
    """
    size, base_copies = col("size"), floor("rate")
    fraction = col("rate") - base_copies
    uniform = (shiftrightunsigned(xxhash64("doc_id", lit(seed)), 12) + 0.5) / float(
        1 << 52
    )
    down_weight = uniform * (1 - fraction)
    up_weight = (1 - uniform) * fraction
    ranked_df = rates_df.filter(fraction > 0).withColumn(
        "turn", down_weight / (down_weight + up_weight)
    )

    # Integer sums are order-independent, which keeps reruns deterministic.
    shortfall_df = rates_df.groupBy("source").agg(
        F.max("target") - F.sum(size * base_copies)
    )
    lookup_df = _create_source_df(
        rates_df.sparkSession, missing=dict(_collect_source_totals(shortfall_df))
    )
    bucket = floor(col("turn") * _ROUNDING_BUCKETS)
    ranked_df = with_exclusive_prefix_sum(
        ranked_df, "before", size, "source", ["turn", "doc_id", "row_hash"], bucket
    )
    is_rounded_up = col("before") + size / 2 <= col("missing")
    rounded_df = _join_on_source(ranked_df, lookup_df).select(
        *rates_df.columns, (base_copies + is_rounded_up.cast("int")).alias("copies")
    )
    return rounded_df.union(
        rates_df.filter(fraction == 0).withColumn("copies", base_copies)
    )


def _row_hash() -> Column:
    return xxhash64(coalesce("text", lit("")), "source").alias("row_hash")


def _length_feature(config: MixConfig) -> Column:
    return F.pow("size", config.length_power)


def _sampling_rate(config: MixConfig) -> Column:
    capped_rate = least(
        exp(col("tilt") * _length_feature(config)), lit(float(config.most_copies))
    )
    return when(col("size") > 0, capped_rate).otherwise(0.0)


def _collect_source_totals(totals_df: DataFrame) -> list[tuple]:
    """Collect one row per source to the driver, sorted by code point with nulls last."""
    rows = totals_df.orderBy(asc_nulls_last("source")).take(MAX_SOURCES + 1)
    if len(rows) > MAX_SOURCES:
        raise ValueError(f"a mix takes at most {MAX_SOURCES} sources; group them first")
    return rows


def _create_source_df(
    spark: SparkSession, **columns: Mapping[Source, float]
) -> DataFrame:
    sources = list(next(iter(columns.values())))
    arrays = {
        name: pa.array([float(values[s]) for s in sources], pa.float64())
        for name, values in columns.items()
    }
    return spark.createDataFrame(
        pa.table({"of_source": pa.array(sources, pa.string()), **arrays})
    )


def _join_on_source(df: DataFrame, source_df: DataFrame) -> DataFrame:
    """Null-safe join to a per-source lookup table, which is broadcast as it has at most `MAX_SOURCES` rows."""
    return df.join(
        broadcast(source_df), col("source").eqNullSafe(col("of_source"))
    ).drop("of_source")
