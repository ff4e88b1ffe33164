"""Exact verification of near-duplicate candidate clusters, in bounded-size tiles and without enumerating pairs.

A large cluster is hash-partitioned into blocks, with its centre replicated to each. Members connected to the centre
within their block need no comparison with each other, so a cluster of close duplicates takes linear work. Each
remaining outlier is then compared with all members small enough to match it, given its exclusive shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    explode,
    expr,
    floor,
    greatest,
    lit,
    pmod,
    sequence,
    shiftleft,
    size,
    when,
    xxhash64,
)

from playmart.llm.frames import with_group_aggregates, settle, materialize_step
from playmart.llm.shingles import (
    SimilarityConfig,
    to_signed_hash_lists,
    count_exclusive_shingles,
)
from playmart.llm.words import split_batches
from playmart.operators.sequence import with_exclusive_prefix_sum
from playmart.operators.skew import find_hot_keys, lookup_join

_MAX_BLOCK_MEMBERS = 512
_BUCKETS_PER_SIZE = 256


@dataclass(frozen=True)
class CandidateVerifier:
    """Compares materialized candidate `texts` in tiles of up to two blocks, each of about `block_shingles` shingles."""

    texts: DataFrame
    likeness: SimilarityConfig
    block_shingles: int

    def links(self, clusters: DataFrame) -> DataFrame:
        """Return (`doc_id`, `root`) edges that connect exactly the transitively similar members of each cluster.

        `clusters` is a materialized table of `circle` (the ID of the cluster's centre), `doc_id` and `n_shingles`.
        """
        (hot_keys,) = find_hot_keys(clusters, ["circle"])
        members = with_group_aggregates(
            clusters, ["circle"], hot_keys, load=F.sum(self._load())
        )
        members = settle(members.withColumn("blocks", self._blocks_for(col("load"))))
        tiles = when(expr("doc_id = circle"), _all_buckets("blocks")).otherwise(
            array(_hash_bucket("blocks"))
        )
        compared = settle(self._compare(members.withColumn("tile", explode(tiles))))
        edges = compared.filter("linked").select("doc_id", "root")

        multi_block_members = members.filter("blocks > 1").select(clusters.columns)
        outliers = settle(
            multi_block_members.join(
                compared.filter("NOT reaches_centre"), ["circle", "doc_id"], "left_semi"
            )
        )
        if outliers.isEmpty():
            return edges
        compared = self._compare(self._tiles_of(outliers, multi_block_members))
        return edges.union(
            settle(compared.filter("linked").select("doc_id", "root").distinct())
        )

    def _tiles_of(self, outliers: DataFrame, members: DataFrame) -> DataFrame:
        """Build tiles that co-locate each outlier with every member of its cluster within its size bound."""
        size_bounds = materialize_step(self._reaches, members)
        block_members = settle(self._in_blocks_by_size(members))
        min_sizes = block_members.groupBy("circle", "block").agg(
            F.min("n_shingles").alias("least")
        )
        probes = lookup_join(
            outliers.join(size_bounds, "doc_id"), min_sizes, ["circle"], origin=outliers
        )
        probes = settle(probes.filter("least <= reach").select(block_members.columns))

        salt_counts = probes.groupBy("circle", "block").agg(
            self._blocks_for(F.sum(self._load())).alias("parties")
        )
        salted_probes = lookup_join(
            probes, salt_counts, ["circle", "block"]
        ).withColumn("party", _hash_bucket("parties"))
        replicated_members = block_members.join(
            salt_counts, ["circle", "block"]
        ).withColumn("party", explode(_all_buckets("parties")))
        return salted_probes.unionByName(replicated_members).withColumn(
            "tile", shiftleft("block", 32) + col("party")
        )

    def _reaches(self, members: DataFrame) -> DataFrame:
        """Compute the size bound (`reach`) per `doc_id`: the maximum shingle count of a member that could match it."""
        similarity = self.likeness

        def compute_shingles(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in split_batches(batches):
                yield batch.select(["doc_id"]).append_column(
                    "shingles", to_signed_hash_lists([*similarity.sets(batch["text"])])
                )

        texts = lookup_join(members.select("doc_id").distinct(), self.texts, ["doc_id"])
        shingle_sets = settle(
            texts.mapInArrow(compute_shingles, "doc_id bigint, shingles array<bigint>")
        )
        # Only non-exclusive shingles can be in the intersection, while exclusive ones are always in the union.
        exclusive_count = coalesce("own", lit(0))
        size_bound = (
            floor((size("shingles") - exclusive_count) * 100 / similarity.percent)
            - exclusive_count
        )
        return shingle_sets.join(
            count_exclusive_shingles(shingle_sets), "doc_id", "left"
        ).select("doc_id", size_bound.alias("reach"))

    def _in_blocks_by_size(self, members: DataFrame) -> DataFrame:
        size_bucket = col("n_shingles").cast(
            "bigint"
        ) * _BUCKETS_PER_SIZE + _hash_bucket(lit(_BUCKETS_PER_SIZE))
        ordered = with_exclusive_prefix_sum(
            members, "before", self._load(), "circle", ["doc_id"], size_bucket
        )
        return ordered.select(
            *members.columns, floor(col("before") / self.block_shingles).alias("block")
        )

    def _compare(self, tiled: DataFrame) -> DataFrame:
        """Return each member's component `root` within its tile, with `linked` and `reaches_centre` flags."""
        similarity = self.likeness

        def find_tile_components(tile: pa.Table) -> pa.Table:
            tile = tile.sort_by("doc_id")
            ids = tile["doc_id"].to_numpy()
            roots = similarity.roots([*similarity.sets(tile["text"].combine_chunks())])
            component_columns = {
                "root": ids[roots],
                "linked": np.isin(roots, roots[ids != ids[roots]]),
                "reaches_centre": np.isin(
                    roots, roots[ids == tile["circle"].to_numpy()]
                ),
            }
            return pa.table(
                {"circle": tile["circle"], "doc_id": ids, **component_columns}
            )

        tile_texts = lookup_join(
            settle(tiled.select("circle", "tile", "doc_id")), self.texts, ["doc_id"]
        )
        schema = "circle bigint, doc_id bigint, root bigint, linked boolean, reaches_centre boolean"
        return tile_texts.groupBy("circle", "tile").applyInArrow(
            find_tile_components, schema
        )

    def _load(self) -> Column:
        return greatest("n_shingles", lit(self.block_shingles // _MAX_BLOCK_MEMBERS))

    def _blocks_for(self, load: Column) -> Column:
        return ceil(load / self.block_shingles)


def _hash_bucket(num_buckets: Column | str) -> Column:
    return pmod(xxhash64("circle", "doc_id"), num_buckets)


def _all_buckets(num_buckets_col: str) -> Column:
    return sequence(lit(0), col(num_buckets_col) - 1)
