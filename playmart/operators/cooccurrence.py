"""Exact co-occurrence counts for frequent item pairs, for baskets of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_union,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    explode_outer,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    when,
    xxhash64,
)

from playmart.operators.sequence import top_n_per_group
from playmart.operators.sizing import measured
from playmart.operators.skew import lookup_join
from playmart.sources.storage import materialize


def find_frequent_pairs(
    memberships: DataFrame, min_support: int, block: int = 256
) -> DataFrame:
    """Find the item pairs `a` < `b` that co-occur in at least `min_support` baskets, given (`basket`, `item`) rows.

    Returns each pair with its co-occurrence count `shared` and the per-item basket counts `baskets_a` and `baskets_b`.

    Infrequent items are dropped first. Prefix filtering then skips each item's `min_support` - 1 largest baskets
    of over `block` items. A frequent pair is still generated from the smallest basket it shares, and the skipped
    baskets are looked up afterwards. This avoids generating candidates from huge baskets while keeping counts exact.
    """
    basket_items = materialize(memberships.select("basket", "item").distinct())
    frequent_items = (
        basket_items.groupBy("item")
        .agg(count("*").alias("baskets"))
        .filter(col("baskets") >= min_support)
    )
    basket_items = lookup_join(basket_items, frequent_items, ["item"], "left_semi")
    large_baskets = materialize(
        basket_items.groupBy("basket")
        .agg(count("*").alias("size"))
        .filter(col("size") > block)
    )

    if large_baskets.isEmpty():
        pairs = _count_pairs(basket_items.withColumn("size", lit(1)), block)
    else:
        with_size = materialize(
            lookup_join(basket_items, large_baskets, ["basket"], "left").fillna(
                {"size": 1}
            )
        )
        large_basket_items = with_size.filter(col("size") > block)
        skipped = materialize(
            top_n_per_group(
                large_basket_items, ["item"], [desc("size"), "basket"], min_support - 1
            )
        )
        candidates = materialize(
            _count_pairs(
                with_size.join(skipped, ["basket", "item"], "left_anti"), block
            )
        )
        pairs = _add_skipped_basket_counts(
            candidates, skipped, large_basket_items, min_support
        )

    pairs = frequent_pairs = measured(pairs.filter(col("shared") >= min_support))
    for side in "ab":
        pairs = lookup_join(
            pairs,
            frequent_items.toDF(side, f"baskets_{side}"),
            [side],
            origin=frequent_pairs,
        )
    return pairs.select("a", "b", "shared", "baskets_a", "baskets_b")


def _count_pairs(basket_items: DataFrame, block: int) -> DataFrame:
    """Count co-occurrences per pair. Large baskets are split into tiles, one per block pair, to spread the work."""
    num_blocks = ceil(col("size") / block)
    replicated = basket_items.select(
        "basket",
        "item",
        pmod(xxhash64("item"), num_blocks).alias("own"),
        explode(sequence(lit(0), num_blocks - 1)).alias("other"),
    )
    tile_key = [
        "basket",
        least("own", "other").alias("low"),
        greatest("own", "other").alias("high"),
    ]
    tiles = replicated.groupBy(tile_key).agg(
        collect_list(when(col("own") <= col("other"), col("item"))).alias("lows"),
        collect_list(when(col("own") >= col("other"), col("item"))).alias("highs"),
    )
    pairs = (
        tiles.withColumn("x", explode("lows"))
        .withColumn("y", explode("highs"))
        .filter("low < high OR x < y")
    )
    return pairs.groupBy(least("x", "y").alias("a"), greatest("x", "y").alias("b")).agg(
        count("*").alias("shared")
    )


def _add_skipped_basket_counts(
    pairs: DataFrame, skipped: DataFrame, basket_items: DataFrame, min_support: int
) -> DataFrame:
    """Increment `shared` for each basket that was skipped for one item of a pair and also contains the other."""
    skipped_by_item = skipped.groupBy("item").agg(collect_list("basket"))
    candidates = pairs
    for side in "ab":
        pairs = lookup_join(
            pairs,
            skipped_by_item.toDF(side, f"skipped_{side}"),
            [side],
            "left",
            origin=candidates,
        )
    skipped_a, skipped_b = (coalesce(f"skipped_{side}", array()) for side in "ab")
    skipped_baskets = array_union(skipped_a, skipped_b)
    probes = (
        pairs.filter(col("shared") + size(skipped_baskets) >= min_support)
        .withColumn("basket", explode_outer(skipped_baskets))
        .withColumn(
            "item",
            when(array_contains(skipped_a, col("basket")), col("b")).otherwise(
                col("a")
            ),
        )
        .select("a", "b", "shared", "basket", "item")
    )
    lookup = basket_items.select("basket", "item", lit(True).alias("found"))
    joined = lookup_join(measured(probes), lookup, ["basket", "item"], "left")
    return joined.groupBy("a", "b").agg(
        (F.max("shared") + count("found")).alias("shared")
    )
