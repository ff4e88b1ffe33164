"""Exact nearest-neighbour search by cosine similarity, pruning cells too distant to contain a neighbour."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc

from playmart.functions.vectors import direction_of, length_of
from playmart.operators.cell_bounds import exact_best
from playmart.operators.cells import CellTree, best_in_cells
from playmart.operators.sequence import top_n_per_group
from playmart.sources.storage import materialize


def nearest_neighbours(
    vectors: DataFrame, k: int, leaves: int = 16, leaf_size: int = 256
) -> DataFrame:
    """Return the `k` nearest neighbours of each `item` with a `vector`, as `neighbour`, `similarity` and rank `place`.

    IDs must be integers, and `vectors` should be a stored table. Each item is compared with the members of its own
    leaf, then with every leaf that could contain a closer neighbour, without being shuffled to those leaves. Each
    search tile starts with its `leaves` nearest leaves; this setting affects performance only.
    Unit vectors that agree to five digits are treated as equal, and only enough of them to fill a result list are kept.
    """
    with_norm = vectors.withColumn("length", length_of("vector"))
    unit_vectors = with_norm.select(
        "item", direction_of("vector", "length").alias("vector")
    )
    tree = CellTree.of(unit_vectors, leaf_size)
    queries = materialize(
        tree.members.select(col("item").cast("bigint").alias("query"), "vector", "cell")
    )
    candidates = tree.longest(k + 1)
    top_matches = exact_best(
        best_in_cells(queries, candidates, k + 1),
        queries,
        candidates,
        k + 1,
        first_cells=leaves,
    )
    pairs = top_matches.drop("place").toDF("item", "neighbour", "similarity")
    return top_n_per_group(
        pairs.filter("item != neighbour"),
        ["item"],
        [desc("similarity"), "neighbour"],
        k,
    )
