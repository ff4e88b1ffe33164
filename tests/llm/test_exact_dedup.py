"""Tests for exact deduplication: chunk ID sequences match if and only if the texts do."""

import hashlib
from collections import defaultdict

from pyspark.sql.functions import length

from playmart.llm import exact_dedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    make_documents_df,
    lowered,
    prose,
)
from tests.support.compare import to_multiset

FIRST = f"{prose(1, 2000)}."
SECOND = f"{prose(2, 2000)}."
TEXTS = [*EDGE_CASE_TEXTS, VERY_LONG_TEXT.upper(), f"{VERY_LONG_TEXT}!", "z" * 5000]
TEXTS += [FIRST + SECOND, SECOND + FIRST, FIRST * 2, FIRST * 3]


def assert_matches_brute_force(spark, rows):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lowered(text)].append(doc_id)
    expected = [
        (
            doc_id,
            keep_id,
            len(ids),
            doc_id == keep_id,
            hashlib.sha256(text.encode()).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for keep_id in [max(set(ids) - {None}, default=None)]
        for doc_id in set(ids)
    ]
    assert to_multiset(
        exact_dedup.find_exact_duplicates(make_documents_df(spark, rows))
    ) == to_multiset(expected)


def test_edge_case_rows_match_brute_force(spark):
    assert_matches_brute_force(
        spark, [*enumerate(TEXTS, -2), (1, "one"), (None, "oNe"), (None, "no id")]
    )


def test_hash_collisions_do_not_merge_distinct_chunks(spark, at_scale, monkeypatch):
    monkeypatch.setattr(
        exact_dedup, "_hash_of", lambda chunk: length(chunk).cast("bigint") % 20
    )
    assert_matches_brute_force(
        spark,
        [(n, prose(n % 150, n % 150 * 5) if n % 2 else f"{n % 7}") for n in range(600)],
    )


def test_handles_skewed_duplicate_group(spark, at_scale):
    assert_matches_brute_force(
        spark, [(n, "Page not found." if n % 3 else prose(n, 20)) for n in range(900)]
    )


def test_concatenated_chunks_reconstruct_text(spark):
    chunks_df = exact_dedup.assign_chunk_ids(make_documents_df(spark, enumerate(TEXTS)))
    assert not any(
        keyword in chunks_df._jdf.queryExecution().executedPlan().toString()
        for keyword in ("Python", "Arrow")
    )
    chunks_by_doc = defaultdict(list)
    for row in chunks_df.orderBy("place").collect():
        chunks_by_doc[row.doc_id].append(row.chunk)
    assert ["".join(chunks_by_doc[doc_id]) for doc_id in range(len(TEXTS))] == list(
        map(lowered, TEXTS)
    )
    original_chunks, swapped_chunks = (
        chunks_by_doc[TEXTS.index(text)] for text in (FIRST + SECOND, SECOND + FIRST)
    )
    assert (
        len(set(original_chunks) & set(swapped_chunks)) >= len(original_chunks) - 3 > 5
    )


def test_drop_copies_keeps_one_full_row_per_group(spark):
    docs_df = make_documents_df(
        spark,
        [
            (1, "Copy", "en", "a"),
            (2, "copy", "fr", "b"),
            (2, "copy", "fr", "b"),
            (3, "other"),
        ],
    )
    assert to_multiset(exact_dedup.drop_copies(docs_df)) == to_multiset(
        docs_df.filter("doc_id > 1").distinct()
    )


def test_empty_input(spark):
    assert exact_dedup.drop_copies(make_documents_df(spark, [])).isEmpty()
