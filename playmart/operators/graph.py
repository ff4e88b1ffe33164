"""Iterative graph algorithms built on joins and aggregations. State is materialized in scratch tables."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, count, expr, lit, struct, xxhash64

from playmart.operators.skew import find_hot_keys, lookup_join, salted_join
from playmart.sources.storage import materialize

_ITERATIONS_PER_CHECK = 7


def connected_components(memberships: DataFrame) -> DataFrame:
    """Group members that share a `link`, directly or transitively. Null links are ignored.

    Returns each `member` with the `least_member` and the `size` of its component.

    Each iteration contracts every member into its first neighbour under a new pseudo-random ordering.
    This shrinks any graph by a constant factor, so a chain of n takes about log n iterations, and a link
    shared by millions of members is contracted in one without generating pairwise edges.
    """
    memberships = memberships.select("member", "link")
    active = memberships.dropna().distinct()
    label_maps = []
    for seed in itertools.count():
        priority = struct(xxhash64("member", lit(seed)).alias("hash"), "member")
        leaders = active.groupBy("link").agg(
            F.min(priority).alias("leader"), count("*").alias("members")
        )
        linked = materialize(
            lookup_join(active, leaders.filter("members > 1").drop("members"), ["link"])
        )
        if linked.isEmpty():
            break
        label_maps.append(
            linked.groupBy("member").agg(F.min("leader")["member"].alias("label"))
        )
        active = (
            lookup_join(linked, label_maps[-1], ["member"])
            .select(col("label").alias("member"), "link")
            .distinct()
        )

    # The label maps shrink with each iteration, so composing them in reverse touches the fewest rows.
    labels, *earlier_maps = [
        *reversed(label_maps),
        memberships.select("member", col("member").alias("label")).distinct(),
    ]
    for label_map in earlier_maps:
        resolved = lookup_join(
            label_map, labels.toDF("label", "final"), ["label"], "left"
        )
        labels = resolved.select("member", coalesce("final", "label").alias("label"))
    labels = materialize(labels)
    components = labels.groupBy("label").agg(
        F.min("member").alias("least_member"), count("*").alias("size")
    )
    return lookup_join(labels, components, ["label"]).drop("label")


def page_rank(
    nodes: DataFrame, edges: DataFrame, damping: float = 0.85, tolerance: float = 9e-4
) -> DataFrame:
    """Compute the PageRank `score` of every `node`, each with a relative error of at most `tolerance`.

    `edges` has `node`, `target` and `share`; a node's shares sum to 1. Dangling nodes distribute
    their score uniformly.

    Dangling nodes and teleportation give every node the same `base`, so any solution of
    rank = base + damping * incoming_rank is proportional to the scores. If one more iteration changes all
    ranks by between `min_delta` and `max_delta`, they lie between the solutions for base - max_delta and
    base - min_delta, which bounds the error of each score.
    """
    # Zero-weight self-loops retain nodes that have no incoming edges.
    edges = materialize(edges.union(nodes.selectExpr("node", "node", "0D")))
    (hot_keys,) = find_hot_keys(edges, ["node"])

    def update_ranks(ranks: DataFrame, base: float) -> DataFrame:
        # A hash join avoids re-sorting the edges in every iteration.
        contributions = salted_join(
            edges,
            ranks.select("node", "rank").hint("shuffle_hash"),
            ["node"],
            "inner",
            hot_keys,
        )
        return contributions.groupBy(col("target").alias("node")).agg(
            expr(f"{base!r}D + {damping!r}D * sum(share * rank) AS rank"),
            expr("max(CASE WHEN node = target THEN rank END) AS before"),
        )

    state, base = nodes.select("node", lit(1.0).alias("rank")), 1 - damping
    while True:
        for _ in range(_ITERATIONS_PER_CHECK):
            state = update_ranks(state, base)
        state = materialize(state)
        delta = col("rank") - col("before")
        min_delta, max_delta, mean_delta, total = state.agg(
            F.min(delta), F.max(delta), avg(delta), F.sum("before")
        ).first()
        if total is None or max_delta - min_delta <= tolerance * (base - max_delta):
            return state.select("node", (col("before") / lit(total)).alias("score"))
        # Target the solution with the current total rank instead of waiting for the total to converge.
        base -= mean_delta
