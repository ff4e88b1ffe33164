"""Tests that the signature join finds the same connected components as a brute-force pairwise comparison."""

import itertools
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import jaccard
from playmart.llm.linking import CandidateVerifier
from playmart.llm.shingles import SimilarityConfig
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    make_documents_df,
    replace_random_words,
    lowered,
    prose,
    split_words,
)
from tests.support.compare import to_multiset


def get_shingles(text, width):
    words = split_words(lowered(text))
    return {
        " ".join(words[start : start + width])
        for start in range(max(1, len(words) - width + 1))
    } - {""}


def assert_matches_brute_force(spark, rows, likeness, **options):
    shingles = {
        doc_id: get_shingles(text, likeness.shingle_words) for doc_id, text in rows
    }
    component_ids = {doc_id: doc_id for doc_id in shingles}
    for left_id, right_id in itertools.combinations(
        [doc_id for doc_id in shingles if doc_id is not None and shingles[doc_id]], 2
    ):
        num_shared = len(shingles[left_id] & shingles[right_id])
        if 100 * num_shared >= likeness.percent * (
            len(shingles[left_id]) + len(shingles[right_id]) - num_shared
        ):
            min_label, max_label = sorted(
                (component_ids[left_id], component_ids[right_id])
            )
            component_ids = {
                doc_id: min_label if label == max_label else label
                for doc_id, label in component_ids.items()
            }
    expected = [
        (doc_id, len(shingles[doc_id]), component_ids[doc_id]) for doc_id, _ in rows
    ]
    assert to_multiset(
        jaccard.find_near_duplicates(
            make_documents_df(spark, rows), likeness, **options
        )
    ) == to_multiset(expected)
    return component_ids


def assign_random_ids(texts):
    return list(
        zip(random.Random(0).sample(range(-50, 10 * len(texts)), len(texts)), texts)
    )


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.integers(1, 3000), st.integers(30, 99), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_similarity_threshold_share_a_signature(
    num_shared, percent, split_fraction, seed
):
    likeness = SimilarityConfig(percent=percent)
    rng = np.random.default_rng(seed)
    num_different = num_shared * (100 - percent) // percent
    hashes = rng.integers(0, 2**64, num_shared + num_different, np.uint64)
    split_index = round(split_fraction * num_different)
    left_signatures, right_signatures = (
        {
            value
            for _, _, values in likeness.signatures(np.sort(shingles))
            for value in values.tolist()
        }
        for shingles in (hashes[: split_index + num_shared], hashes[split_index:])
    )
    assert left_signatures & right_signatures or not num_different


def test_edge_case_rows(spark):
    nine_shingle_text = prose(1, 11)
    ten_shingle_text = prose(1, 12)
    texts = [
        *EDGE_CASE_TEXTS,
        replace_random_words(VERY_LONG_TEXT, 1, 500),
        "two words",
        "TWO\twords",
        "two words more",
    ]
    texts += [nine_shingle_text, ten_shingle_text, prose(1, 10)]
    component_ids = assert_matches_brute_force(
        spark, [*enumerate(texts), (3, "one"), (None, "one")], SimilarityConfig(3, 90)
    )
    assert (
        component_ids[texts.index(ten_shingle_text)]
        == texts.index(nine_shingle_text)
        != component_ids[len(texts) - 1]
    )


@pytest.mark.parametrize(
    "likeness",
    [SimilarityConfig(3, 90), SimilarityConfig(5, 80), SimilarityConfig(1, 50)],
    ids=str,
)
def test_clusters_chains_and_boilerplate_near_threshold(spark, likeness):
    rng, texts = random.Random(1), []
    for seed in range(60):
        original = prose(seed, length := rng.choice([4, 9, 14, 25, 60, 200, 700]))
        edit_budget = length * (100 - likeness.percent) // 100 + 1
        texts += [
            replace_random_words(
                original,
                rng.random(),
                rng.randint(0, edit_budget // likeness.shingle_words),
            )
            for _ in range(3)
        ]
        texts += [
            prose(seed, length + rng.randint(0, 2 * edit_budget)),
            f"{prose(-seed, seed)} {prose(99, 80)}",
        ]
    words = split_words(prose(100, 400))
    texts += [" ".join(words[start : start + 100]) for start in range(0, 300, 5)]
    assert_matches_brute_force(spark, assign_random_ids(texts), likeness)


def test_cluster_larger_than_block_preserves_edges_between_outliers(spark, at_scale):
    original = prose(1, 150)
    outliers = [replace_random_words(original, seed, 4) for seed in range(40)]
    texts = [
        original,
        *(replace_random_words(original, seed, 1) for seed in range(100, 220)),
        *outliers,
    ]
    texts += [
        f"{outlier} {prose(-seed, 10 + seed % 10)}"
        for seed, outlier in enumerate(outliers, 2)
    ]
    component_ids = assert_matches_brute_force(
        spark, assign_random_ids(texts), SimilarityConfig(3, 90), block_shingles=3000
    )
    assert len(set(component_ids.values())) > 20


@pytest.fixture
def compared(monkeypatch):
    """Return a list that records the input row count of each `CandidateVerifier._compare` call."""
    row_counts = []
    original_compare = CandidateVerifier._compare
    monkeypatch.setattr(
        CandidateVerifier,
        "_compare",
        lambda self, tiled_df: row_counts.append(tiled_df.count())
        or original_compare(self, tiled_df),
    )
    return row_counts


def test_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, at_scale, compared
):
    rows = [
        (n, replace_random_words(prose(1, 200), n, 1) if n % 3 else prose(1, 200))
        for n in range(1500)
    ]
    components_df = jaccard.find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(3, 90), block_shingles=4000
    )
    assert (
        to_multiset(components_df, "component_id") == {(0,): 1500}
        and sum(compared) < 3 * 1500
    )


def test_outliers_are_not_compared_with_every_block_of_a_cluster(spark, compared):
    rows = [
        (n, replace_random_words(prose(1, 200), n, [0, 1, 5][n % 3]))
        for n in range(900)
    ]
    components_df = jaccard.find_near_duplicates(
        make_documents_df(spark, rows), SimilarityConfig(3, 90), block_shingles=4000
    )
    assert to_multiset(components_df.filter("doc_id % 3 < 2"), "component_id") == {
        (0,): 600
    } and compared[1:] == [0]


def test_drop_near_duplicates_keeps_first_row_of_each_component_unchanged(spark):
    text = prose(1, 200)
    docs = make_documents_df(
        spark,
        [
            (1, text, "en", "a"),
            (1, text, "en", "a"),
            (2, replace_random_words(text, 1, 2)),
            (3, None),
            (4, None),
        ],
    )
    assert to_multiset(jaccard.drop_similar(docs)) == to_multiset(
        docs.filter("doc_id != 2").distinct()
    )


def test_empty_input(spark):
    assert jaccard.find_near_duplicates(make_documents_df(spark, [])).isEmpty()
