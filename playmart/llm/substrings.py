"""Remove passages duplicated from earlier documents, using de Bruijn graph compaction.

Each window of k words is an edge from its first k - 1 words to its last k - 1, and a document is a walk along its
edges. An edge is repeated if it also occurs in a document with a smaller id; its first occurrence is its source.
While a walk keeps matching its source, the repeated edges form a non-branching path, which is compacted into one
span. Hashes only generate candidate spans, which are then verified against the words at both positions.

Adjacent edges usually share an anchor (a minimizer), the minimum hash of their short n-grams. They are shuffled
together by anchor, which cuts the row count fivefold. Equal edges have equal anchors, so they remain co-located.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import partial
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    explode,
    greatest,
    lead,
    least,
    lit,
    posexplode,
    sequence,
    struct,
)

from playmart.llm.frames import (
    with_group_aggregates,
    find_document_hot_keys,
    deduplicate_by_id,
    settle,
    materialize_step,
    select_texts,
)
from playmart.llm.words import Words, to_list_array, split_batches, ngram_hashes
from playmart.operators.frames import union_by_name
from playmart.operators.sieve import apply_bloom_filter
from playmart.operators.skew import (
    find_hot_keys,
    lookup_join,
    salted_join,
    sample_for_skew,
)

_ANCHOR_WORDS = 5
_STORED_BYTES_PER_ANCHOR = 20
_WORDS_PER_SECTION = 256
_TRACK = ["doc_id", "source_id", "shift"]


def remove_repeats(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every word covered by a run of `window` words that also occurs in a document with a smaller id.

    Returns `doc_id`, `n_words`, `n_removed` and `text` (the remaining words joined by single spaces) for each row.
    Runs are matched against the original input, and repeats within a document are ignored. A null or empty text has
    no words. A row with a null id loses no words and is never a source; duplicate rows produce duplicate results.
    Rows sharing an id are one document: only the minimum text is searched, and all lose the words at the same positions.
    """
    docs_with_spans = _join_texts_with_spans(
        find_repeated_spans(docs, window), docs, "left"
    )
    return docs_with_spans.mapInArrow(
        _remove_spans, "doc_id bigint, n_words bigint, n_removed bigint, text string"
    )


def find_repeated_spans(
    docs: DataFrame, window: int = 13, edge_bits: int = 32
) -> DataFrame:
    """Return spans covering all repeated windows: `doc_id`, `start`, `length`, `source_id` and `source_start`.

    Positions are zero-based word offsets. Edges with the same anchor are distinguished by an `edge_bits`-bit hash.
    A collision makes a span fail verification, and the affected documents are retried with a different hash. They
    include the true source, since its edge was matched to the same wrong position. Retries continue until no span fails.
    """
    if window < 1 or not 1 <= edge_bits <= 32:
        raise ValueError("window must be positive, and edge_bits from 1 to 32")
    docs = deduplicate_by_id(docs.select("doc_id", "text"))
    verified_spans = []
    for seed in count():
        spans = materialize_step(
            _proposed_spans, docs, window, seed, min(32, edge_bits << seed)
        )
        false_positives = materialize_step(_find_false_positive_spans, spans, docs)
        if false_positives.isEmpty():
            return union_by_name([*verified_spans, spans])
        verified_spans.append(spans.join(false_positives, spans.columns, "left_anti"))
        retry_ids = settle(
            false_positives.select(
                explode(array("doc_id", "source_id")).alias("doc_id")
            ).distinct()
        )
        docs = settle(lookup_join(retry_ids, docs, ["doc_id"]))


def _proposed_spans(
    docs: DataFrame, window: int, seed: int, edge_bits: int
) -> DataFrame:
    """Compact the graph into candidate spans by merging each path with the one, if any, that starts at its last node."""
    paths = settle(_find_repeated_paths(docs, window, seed, edge_bits))
    path_starts = paths.select(
        *_TRACK, col("first").alias("node"), lit(True).alias("leaves")
    )
    path_ends = paths.select(
        *_TRACK, col("end").alias("node"), lit(True).alias("arrives")
    )
    endpoints = path_starts.join(path_ends, [*_TRACK, "node"], "full").filter(
        "leaves IS NULL OR arrives IS NULL"
    )
    intervals = endpoints.withColumn(
        "end", lead("node").over(Window.partitionBy(*_TRACK).orderBy("node"))
    )
    return intervals.filter("leaves AND end > node").select(
        "doc_id",
        col("node").alias("start"),
        (col("end") - col("node") + (window - 1)).alias("length"),
        "source_id",
        (col("node") + col("shift")).alias("source_start"),
    )


def _find_repeated_paths(
    docs: DataFrame, window: int, seed: int, edge_bits: int
) -> DataFrame:
    """Merge repeated edges that share an anchor into paths from position `first` to `end` (exclusive)."""

    def build_anchor_runs(df: DataFrame) -> DataFrame:
        extract_runs = partial(
            _extract_anchor_runs, window=window, seed=seed, edge_bits=edge_bits
        )
        return select_texts(df).mapInArrow(
            extract_runs, "anchor bigint, doc_id bigint, start int, edges array<int>"
        )

    def explode_edges(runs: DataFrame) -> DataFrame:
        edges = runs.select(
            "anchor", "doc_id", "start", posexplode("edges").alias("step", "edge")
        )
        return edges.withColumn("place", col("start") + col("step")).drop("step")

    def build_paths(edges: DataFrame) -> DataFrame:
        shift = col("source.place") - col("place")
        return (
            edges.filter("source.doc_id < doc_id")
            .groupBy(
                "anchor",
                "start",
                "doc_id",
                col("source.doc_id").alias("source_id"),
                shift.alias("shift"),
            )
            .agg(F.min("place").alias("first"), (F.max("place") + 1).alias("end"))
            .select(*_TRACK, "first", "end")
        )

    runs = build_anchor_runs(docs)
    source = F.min(struct("doc_id", "place"))
    edge_key = ["anchor", "edge"]
    hot_keys = find_document_hot_keys(
        build_anchor_runs(sample_for_skew(docs, _STORED_BYTES_PER_ANCHOR)), "anchor"
    )

    # Most anchors occur in only one document, so their edges are never exploded.
    anchor_window = Window.partitionBy("anchor")
    is_shared = F.min("doc_id").over(anchor_window) < F.max("doc_id").over(
        anchor_window
    )
    shared_edges = explode_edges(
        runs.filter(~hot_keys.holds())
        .withColumn("is_shared", is_shared)
        .filter("is_shared")
    )
    paths = build_paths(
        shared_edges.withColumn("source", source.over(Window.partitionBy(*edge_key)))
    )
    if not hot_keys.pieces:
        return paths
    # Shuffle the edges of hot anchors individually, which removes the skew except for edges that are hot themselves.
    skewed = explode_edges(settle(runs.filter(hot_keys.holds())))
    return paths.union(
        build_paths(
            with_group_aggregates(
                skewed, edge_key, *find_hot_keys(skewed, edge_key), source=source
            )
        )
    )


def _find_false_positive_spans(spans: DataFrame, docs: DataFrame) -> DataFrame:
    """Return the spans whose words have a different SHA-256 digest from those at their source.

    Spans are compared per fixed-size section of the source, so the amount read from a source is bounded by its
    length, however many documents repeat parts of it. Only the texts involved are shuffled, and only once.
    """
    sections = _split_spans_by_section(spans)
    doc_key = ["doc_id", "here", "words"]
    source_key = ["source_id", "there", "words"]
    word_ranges = (
        sections.select(doc_key)
        .union(sections.select(source_key))
        .toDF("doc_id", "start", "length")
    )
    texts = _join_texts_with_spans(
        word_ranges.distinct(),
        apply_bloom_filter(docs, word_ranges, ["doc_id"]),
        "inner",
    )
    digests = settle(
        texts.mapInArrow(
            _digest_spans, "doc_id bigint, start int, length int, digest binary"
        )
    )
    (hot_keys,) = find_hot_keys(sections, source_key)
    joined = sections.join(digests.toDF(*doc_key, "digest"), doc_key)
    joined = salted_join(
        joined,
        digests.toDF(*source_key, "source_digest"),
        source_key,
        "inner",
        hot_keys,
    )
    return joined.filter("digest != source_digest").select(spans.columns)


def _split_spans_by_section(spans: DataFrame) -> DataFrame:
    """Explode spans into one row per section, with length `words`, document offset `here` and source offset `there`."""
    start = col("source_start")
    end = col("source_start") + col("length")
    step = lit(_WORDS_PER_SECTION)
    offset = greatest("section", start)
    return spans.withColumn(
        "section", explode(sequence(start - start % step, end - 1, step))
    ).withColumns(
        {
            "here": col("start") + offset - start,
            "there": offset,
            "words": least(col("section") + step, end) - offset,
        }
    )


def _join_texts_with_spans(spans: DataFrame, docs: DataFrame, how: str) -> DataFrame:
    """Join each text with its list of `spans`. A shuffle hash join avoids sorting the texts."""
    spans_by_doc = spans.groupBy("doc_id").agg(
        collect_list(struct("start", "length")).alias("spans")
    )
    return select_texts(docs).join(spans_by_doc.hint("shuffle_hash"), "doc_id", how)


def _extract_anchor_runs(
    batches: Iterator[pa.RecordBatch], window: int, seed: int, edge_bits: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of edges sharing an anchor, capping its length so that all its windows overlap."""
    anchor_words = min(_ANCHOR_WORDS, window)
    ngrams_per_window = window - anchor_words + 1
    for batch in split_batches(batches):
        words = Words.of(batch["text"])
        row_indices = np.repeat(np.arange(len(batch)), words.counts)
        positions = np.flatnonzero(
            np.arange(len(row_indices)) + window <= words.offsets[1:][row_indices]
        )
        if not len(positions):
            continue
        hashes = words.hashes(seed)
        edges = ngram_hashes(hashes, window)
        ngrams = ngram_hashes(hashes, anchor_words)
        anchors = ngrams[: len(edges)].copy()
        for offset in range(1, ngrams_per_window):
            np.minimum(anchors, ngrams[offset : offset + len(edges)], out=anchors)
        row_indices = row_indices[positions]
        anchors = anchors[positions]
        edges = edges[positions]

        indices = np.arange(len(positions))
        is_boundary = np.append(
            True, (anchors[1:] != anchors[:-1]) | (row_indices[1:] != row_indices[:-1])
        )
        run_starts = np.flatnonzero(
            (indices - np.maximum.accumulate(indices * is_boundary)) % ngrams_per_window
            == 0
        )
        yield pa.record_batch(
            {
                "anchor": anchors[run_starts].view(np.int64),
                "doc_id": batch["doc_id"].take(row_indices[run_starts]),
                "start": (
                    positions[run_starts] - words.offsets[row_indices[run_starts]]
                ).astype(np.int32),
                "edges": to_list_array(
                    np.append(run_starts, len(positions)),
                    (edges >> (64 - edge_bits)).astype(np.int32),
                ),
            }
        )


def _digest_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        digests = []
        for text, spans in zip(
            batch["text"].cast(pa.binary()).to_pylist(), batch["spans"].to_pylist()
        ):
            words = text.split()
            passages = (
                words[span["start"] : span["start"] + span["length"]] for span in spans
            )
            digests += [
                hashlib.sha256(b" ".join(passage)).digest() for passage in passages
            ]
        row_indices = np.repeat(
            np.arange(len(batch)), batch["spans"].value_lengths().to_numpy()
        )
        columns = [
            batch["doc_id"].take(row_indices),
            *batch["spans"].flatten().flatten(),
            pa.array(digests, pa.binary()),
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "length", "digest"])


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches):
        words, n_removed = Words.of(batch["text"]), []
        keep_mask = np.ones(len(words.values), bool)
        for (start, end), spans in zip(
            pairwise(words.offsets.tolist()), batch["spans"].to_pylist()
        ):
            doc_mask = keep_mask[start:end]
            for span in spans or ():
                doc_mask[span["start"] : span["start"] + span["length"]] = False
            n_removed.append(len(doc_mask) - np.count_nonzero(doc_mask))
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_words": words.counts,
                "n_removed": n_removed,
                "text": words.joined(keep_mask),
            }
        )
