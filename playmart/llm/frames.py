"""Shared DataFrame helpers for the operators. They keep partitions balanced when keys are skewed."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import copy_context

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql.functions import coalesce, col, lit, struct

from playmart.operators.sequence import top_n_per_group
from playmart.operators.sizing import input_bytes
from playmart.operators.skew import HotKeys, find_hot_keys_in_sample, salted_join
from playmart.sources.storage import materialize, scratch_scope

_FREE_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_BATCH_BYTES = "spark.sql.execution.arrow.maxBytesPerBatch"
_SMALLEST_SPLIT_BYTES = 4 << 20
_BYTES_WORTH_A_TASK = 1 << 20
_MOST_VOICES_PER_DOCUMENT = 64


def use_small_batches(spark: SparkSession) -> None:
    """Limit Arrow batches to 4 MB unless the session already sets a limit. Does not affect results.

    Several copies of each batch are held off-heap, and batches of long texts reach 64 MB by default.
    """
    if spark.conf.get(_BATCH_BYTES, None) is None:
        spark.conf.set(_BATCH_BYTES, "4m")


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each query in this context finishes, instead of waiting for garbage collection."""
    previous_value = spark.conf.get(_FREE_SHUFFLES)
    spark.conf.set(_FREE_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(_FREE_SHUFFLES, previous_value)


def settle(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory and clean up its shuffle files."""
    with freeing_shuffles(rows.sparkSession):
        return materialize(rows)


def materialize_step(step: Callable[..., DataFrame], *args: object) -> DataFrame:
    """Materialize the result of `step` and delete its intermediate scratch tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(settle, step(*args))


def repartition_small_input_by_key(rows: DataFrame, key: str) -> DataFrame:
    """Repartition by `key` if the input files are too small to use all cores. Larger inputs are not shuffled."""
    size = input_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    partitions = min(cores, size // _BYTES_WORTH_A_TASK)
    return (
        rows.repartition(partitions, key)
        if partitions > 1 and size < cores * _SMALLEST_SPLIT_BYTES
        else rows
    )


def select_texts(docs: DataFrame, *extra_cols: Column | str) -> DataFrame:
    """Select `doc_id`, `text` (null becomes empty) and `extra_cols`, prepared for expensive text processing."""
    use_small_batches(docs.sparkSession)
    texts = docs.select(
        col("doc_id").cast("bigint"),
        coalesce("text", lit("")).alias("text"),
        *extra_cols,
    )
    return repartition_small_input_by_key(texts, "doc_id")


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one full row per non-null `doc_id`, keeping the row whose text sorts first.

    Checking the IDs first usually avoids shuffling any text. Otherwise duplicates are dropped map-side.
    """
    docs_with_id = docs.filter(col("doc_id").isNotNull())
    if docs_with_id.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return docs_with_id
    rows = docs_with_id.select(struct("*").alias("row"))
    return top_n_per_group(rows, ["row.doc_id"], ["row.text"], 1).select("row.*")


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Deduplicate by `doc_id` and anti-join against `excluded`. Rows with a null ID all pass through unshuffled."""
    excluded_ids = settle(excluded.select("doc_id"))
    retained = (
        deduplicate_by_id(docs)
        .select("doc_id", struct("*").alias("row"))
        .join(excluded_ids, "doc_id", "left_anti")
    )
    return retained.select("row.*").union(docs.filter(col("doc_id").isNull()))


def find_document_hot_keys(sample: DataFrame, key: str) -> HotKeys:
    """Find hot values of `key` in rows derived from a `sample_for_skew` sample of documents.

    Rows are capped per key and document, because one highly repetitive text is not representative of the rest.
    """
    capped_sample = top_n_per_group(
        sample.select(key, "doc_id"), [key, "doc_id"], [key], _MOST_VOICES_PER_DOCUMENT
    )
    return find_hot_keys_in_sample(capped_sample, [key])[0]


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], hot_keys: HotKeys, **aggregates: Column
) -> DataFrame:
    """Add each group's aggregates to its rows. Keys must not be null.

    Regular keys use a window with a single shuffle. Hot keys use map-side aggregation and a salted join.
    """
    window = Window.partitionBy(*keys)
    regular_rows = rows.filter(~hot_keys.holds()).withColumns(
        {name: expr.over(window) for name, expr in aggregates.items()}
    )
    if not hot_keys.pieces:
        return regular_rows
    hot_rows = rows.filter(hot_keys.holds())
    hot_aggregates = hot_rows.groupBy(*keys).agg(
        *(expr.alias(name) for name, expr in aggregates.items())
    )
    return regular_rows.unionByName(
        salted_join(hot_rows, hot_aggregates, keys, "inner", hot_keys)
    )
