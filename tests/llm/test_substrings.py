"""Tests that substring deduplication matches a brute-force comparison of all word windows."""

import random

import pytest
from pyspark.sql.functions import lit

from playmart.llm import frames, substrings
from playmart.llm.substrings import remove_repeats, find_repeated_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    make_documents_df,
    replace_random_words,
    prose,
    split_words,
)
from tests.support.compare import to_multiset

PASSAGE = prose(1, 60)


def find_duplicate_word_positions(rows, window):
    """Return the (doc_id, position) pairs covered by a window that also occurs in a document with a smaller id."""
    first_seen, duplicate_positions = {}, set()
    for doc_id, words in sorted(
        (doc_id, split_words(text)) for doc_id, text in rows if doc_id is not None
    ):
        for start in range(len(words) - window + 1):
            if (
                first_seen.setdefault(" ".join(words[start : start + window]), doc_id)
                < doc_id
            ):
                duplicate_positions.update(
                    (doc_id, position) for position in range(start, start + window)
                )
    return duplicate_positions


def assert_matches_brute_force(spark, rows, window):
    duplicate_positions = find_duplicate_word_positions(rows, window)
    expected = []
    for doc_id, text in rows:
        remaining_words = [
            word
            for position, word in enumerate(split_words(text))
            if (doc_id, position) not in duplicate_positions
        ]
        expected.append(
            (
                doc_id,
                len(split_words(text)),
                len(split_words(text)) - len(remaining_words),
                " ".join(remaining_words),
            )
        )
    assert to_multiset(
        remove_repeats(make_documents_df(spark, rows), window)
    ) == to_multiset(expected)


def make_random_documents(num_docs, length_limit, vocabulary):
    rng = random.Random(num_docs)
    return [
        (doc_id, " ".join(rng.choices(vocabulary, k=rng.randrange(length_limit))))
        for doc_id in range(num_docs)
    ]


def test_shared_passage_is_merged_into_one_span(spark):
    rows = [
        (5, f"{prose(2, 7)} {PASSAGE}"),
        (9, f"{prose(3, 20)}\n{PASSAGE} {prose(4, 30)}"),
        (11, prose(5, 80)),
    ]
    assert to_multiset(
        find_repeated_spans(make_documents_df(spark, rows))
    ) == to_multiset([(9, 20, 60, 5, 7)])


def test_edge_case_rows(spark):
    twelve_words = prose(6, 12)
    thirteen_words = prose(7, 13)
    texts = [
        *EDGE_CASE_TEXTS,
        replace_random_words(VERY_LONG_TEXT[: 10**5], 1, 40),
        twelve_words,
        twelve_words,
        thirteen_words,
        thirteen_words.replace(" ", "\t\n"),
    ]
    texts += [thirteen_words.upper(), f"{PASSAGE} {PASSAGE}", "la " * 500, "la " * 40]
    assert_matches_brute_force(
        spark,
        [*enumerate(texts, -3), (99, PASSAGE), (99, PASSAGE), (None, PASSAGE)],
        13,
    )


@pytest.mark.parametrize("window", [3, 13])
def test_small_vocabulary_with_frequent_branching_matches_brute_force(spark, window):
    assert_matches_brute_force(
        spark,
        make_random_documents(40, 120, "ab" if window > 3 else "abcdefghijk"),
        window,
    )


def test_frequent_phrase_triggers_salted_join(spark, at_scale, monkeypatch):
    salt_buckets = []
    original_join = frames.salted_join
    monkeypatch.setattr(
        frames,
        "salted_join",
        lambda *args: salt_buckets.append(args[-1].pieces) or original_join(*args),
    )
    phrase = prose(8, 13)
    assert_matches_brute_force(
        spark,
        [(n, f"{prose(n, n % 3)} {phrase} {prose(n % 7, n % 2)}") for n in range(600)],
        13,
    )
    assert salt_buckets[0]


def test_hash_collisions_cause_no_false_positives_or_negatives(spark):
    rows = make_random_documents(30, 100, "ab")
    spans = find_repeated_spans(make_documents_df(spark, rows), edge_bits=4).collect()
    actual_positions = {
        (span.doc_id, position)
        for span in spans
        for position in range(span.start, span.start + span.length)
    }
    assert actual_positions == find_duplicate_word_positions(rows, 13)


def test_search_retries_until_hash_collisions_are_resolved(spark, monkeypatch):
    original_proposed_spans = substrings._proposed_spans

    def propose_with_collisions(docs, window, seed, edge_bits):
        # Simulate collisions: the first six hash seeds each produce the wrong offset in the source document.
        return original_proposed_spans(docs, window, seed, edge_bits).withColumn(
            "source_start", lit(int(seed < 6))
        )

    monkeypatch.setattr(substrings, "_proposed_spans", propose_with_collisions)
    assert to_multiset(
        find_repeated_spans(make_documents_df(spark, [(1, PASSAGE), (2, PASSAGE)]))
    ) == to_multiset([(2, 0, 60, 1, 0)])


def test_one_mismatched_word_in_any_chunk_marks_long_span_as_false_positive(spark):
    words = prose(1, 700).split()
    modified_rows = [
        (position, " ".join([*words[9:position], "other", *words[position + 1 :]]))
        for position in (9, 255, 256, 699)
    ]
    docs = make_documents_df(
        spark, [(0, " ".join(words)), (1, " ".join(words[9:])), *modified_rows]
    )
    candidates_df = docs.filter("doc_id > 0").selectExpr(
        "doc_id", "0 start", "691 length", "0L source_id", "9 source_start"
    )
    assert to_multiset(
        substrings._find_false_positive_spans(candidates_df, docs), "doc_id"
    ) == to_multiset(row[:1] for row in modified_rows)


def test_empty_input(spark):
    assert remove_repeats(make_documents_df(spark, [])).isEmpty()
