"""An exact Jaccard self-join on word shingles that groups near-duplicates without enumerating all pairs.

1. Prune documents with too many exclusive shingles to meet the similarity threshold.
2. Group documents with identical shingle sets into equivalence classes, each represented by its smallest ID.
3. Bucket the representatives by PartEnum signature, so that every similar pair shares a bucket.
4. Merge buckets with the same smallest member into candidate clusters, then merge clusters with the same centre.
   Compare full shingle sets within each cluster, keeping only enough edges to connect similar documents.
5. Compute connected components from the edges.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    desc,
    expr,
    floor,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from playmart.llm.frames import (
    with_group_aggregates,
    deduplicate_by_id,
    settle,
    materialize_step,
    select_texts,
    exclude_documents,
)
from playmart.llm.linking import CandidateVerifier
from playmart.llm.shingles import (
    CELLS_PER_PART,
    SimilarityConfig,
    to_signed_hash_lists,
    count_exclusive_shingles,
)
from playmart.llm.words import split_batches
from playmart.operators.frames import union_by_name
from playmart.operators.graph import connected_components
from playmart.operators.skew import (
    find_hot_keys,
    find_hot_keys_in_sample,
    lookup_join,
    sample_for_skew,
)

# Probing this multiple of the allowed mismatch fraction detects documents whose shingles are 60% exclusive.
_PROBE_OVERSAMPLING_FACTOR = 1.75


def find_near_duplicates(
    docs: DataFrame,
    likeness: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = 1 << 18,
) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `component_id`, the smallest ID among transitive near-duplicates.

    No candidate is dropped: `block_shingles` only limits how much one task compares at once. Shingles are compared
    by 64-bit hash. A text that is null or has no words forms a singleton component. Duplicate input rows produce
    duplicate output rows, and rows with a null ID are never matched.
    """
    texts = select_texts(docs)
    classes = materialize_step(_group_identical_sets, texts, likeness)
    representatives = classes.filter("doc_id = class_id").select("doc_id").distinct()
    candidates = settle(
        lookup_join(representatives, deduplicate_by_id(texts), ["doc_id"])
    )

    edges = CandidateVerifier(candidates, likeness, block_shingles).links(
        materialize_step(_build_candidate_clusters, candidates, likeness)
    )
    components = connected_components(edges.toDF("member", "link")).select(
        "member", "least_member"
    )
    members = lookup_join(
        classes.dropna(),
        components.toDF("class_id", "component_id"),
        ["class_id"],
        "left",
    )
    return union_by_name([members, classes.filter("class_id IS NULL")]).select(
        "doc_id",
        "n_shingles",
        coalesce("component_id", "class_id", "doc_id").alias("component_id"),
    )


def drop_similar(
    docs: DataFrame, likeness: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return one full row per `find_near_duplicates` component, keeping the document with the smallest ID."""
    return exclude_documents(
        docs, find_near_duplicates(docs, likeness).filter("doc_id != component_id")
    )


def _group_identical_sets(texts: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Return each row's `doc_id`, `n_shingles` and `class_id`: the smallest ID with the same set, or null if pruned."""
    schema = "doc_id bigint, n_shingles bigint, digest binary, shingles array<bigint>"
    profiles = settle(
        texts.mapInArrow(partial(_compute_set_profiles, likeness=likeness), schema)
    )
    with_counts = profiles.join(count_exclusive_shingles(profiles), "doc_id", "left")

    is_candidate = 100 * coalesce("own", lit(0)) <= (100 - likeness.percent) * col(
        "n_shingles"
    )
    digest = when(
        is_candidate & expr("n_shingles > 0 AND doc_id IS NOT NULL"), col("digest")
    )
    rows = settle(with_counts.select("doc_id", "n_shingles", digest.alias("digest")))
    members = rows.filter("digest IS NOT NULL")
    with_class_id = lookup_join(
        members,
        members.groupBy("digest").agg(F.min("doc_id").alias("class_id")),
        ["digest"],
    )
    return union_by_name([with_class_id, rows.filter("digest IS NULL")]).drop("digest")


def _build_candidate_clusters(
    candidates: DataFrame, likeness: SimilarityConfig
) -> DataFrame:
    """Return each cluster member's `doc_id`, `n_shingles` and `circle`: the ID of the member with the most `ties`."""
    members = settle(_bucket_memberships(candidates, likeness))
    (hot_keys,) = find_hot_keys(members, ["least"])
    clusters = with_group_aggregates(
        members,
        ["least"],
        hot_keys,
        centre=F.max(struct("ties", "doc_id")),
        members=count("*"),
    )
    return (
        clusters.filter("members > 1")
        .selectExpr("centre.doc_id AS circle", "doc_id", "n_shingles")
        .distinct()
    )


def _bucket_memberships(candidates: DataFrame, likeness: SimilarityConfig) -> DataFrame:
    """Map each `doc_id` to its buckets' smallest IDs (`least`), with `n_shingles` and total bucket size (`ties`).

    As in prefix filtering, two similar sets must share one of their rarer signatures. Each document can therefore
    skip its largest buckets within its `spare` budget, which empties buckets caused by boilerplate or empty cells.
    """
    schema = (
        "doc_id bigint, n_shingles int, band int, spare int, signatures array<bigint>"
    )
    signatures = settle(
        candidates.mapInArrow(partial(_compute_signatures, likeness=likeness), schema)
    )
    exploded = posexplode("signatures").alias("place", "signature")
    (hot_keys,) = find_hot_keys_in_sample(
        sample_for_skew(signatures, bytes_per_key=8).select(exploded), ["signature"]
    )
    entries = signatures.select("doc_id", "band", exploded)
    buckets = with_group_aggregates(
        entries, ["signature"], hot_keys, least=F.min("doc_id"), members=count("*")
    )

    band_keys = ["doc_id", "band"]
    frequency_order = [desc("members"), "place"]
    part = floor(col("place") / CELLS_PER_PART)
    # Among a part's three signatures, the first and third mismatches each imply one differing shingle.
    mismatch_cost = (
        row_number().over(
            Window.partitionBy(*band_keys, part).orderBy(*frequency_order)
        )
        != 2
    ).cast("int")
    frequency_window = Window.partitionBy(*band_keys).orderBy(*frequency_order)
    return (
        buckets.filter("members > 1")
        .join(signatures.drop("signatures").hint("shuffle_hash"), band_keys)
        .withColumn("proves", mismatch_cost)
        .withColumn(
            "spent",
            F.sum("proves").over(
                frequency_window.rowsBetween(Window.unboundedPreceding, 0)
            ),
        )
        .withColumn("ties", F.sum("members").over(Window.partitionBy(*band_keys)))
        .filter("spent >= spare")
        .groupBy("least", "doc_id", "n_shingles")
        .agg(F.max("ties").alias("ties"))
    )


def _compute_set_profiles(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each shingle set's size, digest and probe shingles (those within a fixed hash range)."""
    probe_limit = np.uint64(
        min(
            int(_PROBE_OVERSAMPLING_FACTOR * (100 - likeness.percent) / 100 * 2**64),
            2**64 - 1,
        )
    )
    for batch in split_batches(batches):
        shingle_sets = list(likeness.sets(batch["text"]))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": [len(shingles) for shingles in shingle_sets],
                "digest": [
                    xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                ],
                "shingles": to_signed_hash_lists(
                    [
                        shingles[: shingles.searchsorted(probe_limit)]
                        for shingles in shingle_sets
                    ]
                ),
            }
        )


def _compute_signatures(
    batches: Iterator[pa.RecordBatch], likeness: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        doc_shingles = zip(batch["doc_id"].to_pylist(), likeness.sets(batch["text"]))
        rows = [
            (doc_id, len(shingles), *band_fields)
            for doc_id, shingles in doc_shingles
            for band_fields in likeness.signatures(shingles)
        ]
        if rows:
            doc_ids, *int_columns, signatures = zip(*rows)
            columns = [
                pa.array(doc_ids),
                *(pa.array(values, pa.int32()) for values in int_columns),
                to_signed_hash_lists(signatures),
            ]
            yield pa.record_batch(
                columns, ["doc_id", "n_shingles", "band", "spare", "signatures"]
            )
