"""Fuzzy matching of strings within edit distance 1, using an equi-join."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    explode,
    floor,
    greatest,
    least,
    levenshtein,
    lit,
    sequence,
    substring,
    xxhash64,
)

from playmart.operators.frames import union_by_name
from playmart.operators.skew import lookup_join
from playmart.sources.storage import materialize

_MAX_BLOCKS = 16
_SMALL_GROUP_SIZE = 4


def match_within_one_edit(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs at edit `distance` 0 or 1 from two single-column DataFrames of distinct, non-empty strings."""
    scored = generate_candidate_pairs(left, right).withColumn(
        "distance", levenshtein(*left.columns, *right.columns, 1)
    )
    return scored.filter("distance >= 0").distinct()


def generate_candidate_pairs(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return all pairs within one edit, plus a few false positives per string.

    Each right string is split into blocks. One edit affects one block, leaving the prefix and suffix equal, so each
    string gets one join key per block, hashed from that prefix and suffix. If a key has many strings on both sides,
    its block is split again, down to single characters if needed. Strings that still share a key are true matches.
    """
    (left_col,), (right_col,) = left.columns, right.columns
    text_len = F.length("text")
    probes = left.toDF("text").withColumn(
        "length", explode(sequence(greatest(text_len - 1, lit(1)), text_len + 1))
    )
    entries = right.toDF("text").withColumn("length", text_len)
    texts = probes.withColumn("is_left", lit(True)).union(
        entries.withColumn("is_left", lit(False))
    )
    texts = texts.withColumns({"key": lit(0), "block": col("text")})
    finalized = []
    while True:
        keyed = _split_blocks(texts)
        min_side_count = least(count_if("is_left"), count_if(~col("is_left"))).alias(
            "fewer"
        )
        hot_keys = materialize(
            keyed.filter("length > 1")
            .groupBy("key")
            .agg(min_side_count)
            .filter(col("fewer") > _SMALL_GROUP_SIZE)
        )
        if hot_keys.isEmpty():
            break
        finalized.append(lookup_join(keyed, hot_keys, ["key"], "left_anti"))
        texts = materialize(lookup_join(keyed, hot_keys, ["key"], "left_semi"))

    keyed = union_by_name([*finalized, keyed])
    left_keyed = keyed.filter("is_left").select("key", col("text").alias(left_col))
    right_keyed = keyed.filter("NOT is_left").select(
        "key", col("text").alias(right_col)
    )
    # Force a sort-merge join: Spark's size estimate ignores the dozens of keys per string, so it would broadcast.
    return left_keyed.join(right_keyed.hint("merge"), "key").drop("key")


def _split_blocks(texts: DataFrame) -> DataFrame:
    """Split each `block` and hash each sub-block's prefix and suffix into `key`. `length` is the right-side block length."""
    length = col("length").cast("bigint")
    block_index = col("place")
    num_blocks = least(length, lit(_MAX_BLOCKS))
    start, end = (
        floor(index * length / num_blocks).cast("int")
        for index in (block_index, block_index + 1)
    )
    suffix_len = col("length") - end
    return texts.withColumn("place", explode(sequence(lit(0), num_blocks - 1))).select(
        "text",
        "is_left",
        xxhash64(
            "key",
            length,
            block_index,
            F.left("block", start),
            F.right("block", suffix_len),
        ).alias("key"),
        substring("block", start + 1, F.length("block") - suffix_len - start).alias(
            "block"
        ),
        (end - start).alias("length"),
    )
