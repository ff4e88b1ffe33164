"""Tests that sampling rates meet the targets with minimum relative entropy and that copy counts match the rates."""

import math
import random
from collections import defaultdict

import pytest

from playmart.llm.mixing import MixConfig, apply_mix, list_sources, plan_mix
from playmart.llm.queries import source_mix
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, split_words
from tests.support.compare import to_multiset


def corpus(num_docs=3000):
    rng = random.Random(1)
    sources = ["web", "web", "web", "web", "books", "code", None]
    return [
        (n, "word " * int(rng.lognormvariate(3, 1)), "en", rng.choice(sources))
        for n in range(num_docs)
    ]


def group_by_source(plan_df, column="source"):
    grouped = defaultdict(list)
    for row in plan_df.collect():
        grouped[row[column]].append(row)
    return grouped


def assert_copies_match_rate(rows, most_copies=2):
    assert rows[0].source_size == sum(row.size for row in rows)
    assert sum(row.size * row.rate for row in rows) == pytest.approx(
        rows[0].target, rel=1e-5
    )
    assert (
        abs(sum(row.size * row.copies for row in rows) - rows[0].target)
        <= max(row.size for row in rows) / 2
    )
    assert all(
        abs(row.copies - row.rate) < 1 and 0 <= row.copies <= most_copies
        for row in rows
    )


def test_source_shortfall_is_redistributed_iteratively_by_weight():
    config = MixConfig({"a": 3, "b": 1, "c": 2, "d": 3}, volume=1.5)
    assert config.targets({"a": 10, "b": 400, "c": 200, "d": 590, "unnamed": 0}) == {
        "a": 20,
        "b": 345,
        "c": 400,
        "d": 1035,
        "unnamed": 0,
    }


@pytest.mark.parametrize("length_power", [1, 0])
def test_rates_are_exponentially_tilted_and_meet_targets(spark, at_scale, length_power):
    config = MixConfig(
        {"web": 2, "books": 3, "code": 9, None: 1},
        volume=1.2,
        most_copies=3,
        length_power=length_power,
    )
    plan_by_source = group_by_source(
        plan_mix(make_documents_df(spark, corpus()), config)
    )
    for rows in plan_by_source.values():
        assert_copies_match_rate(rows, most_copies=3)
        tilts = [
            math.log(row.rate) / row.size**length_power
            for row in rows
            if 0 < row.rate < 3
        ]
        assert tilts == pytest.approx(tilts[:1] * len(tilts))
        assert sum(row.copies for row in rows) == pytest.approx(
            sum(row.rate for row in rows), rel=0.1
        )
    assert {row.copies for row in plan_by_source["code"] if row.size} == {3}


def test_apply_mix_matches_plan_regardless_of_partitioning(spark):
    docs = make_documents_df(spark, corpus(400))
    config = MixConfig({"web": 1, "books": 1, None: 1})
    copy_counts = {row.doc_id: row.copies for row in plan_mix(docs, config).collect()}
    expected = [row for row in docs.collect() for _ in range(copy_counts[row.doc_id])]
    assert to_multiset(apply_mix(docs.repartition(3), config)) == to_multiset(
        expected
    ) and set(copy_counts.values()) == {0, 1, 2}


def test_edge_case_rows(spark):
    rows = [(n, text, None, "é") for n, text in enumerate(EDGE_CASE_TEXTS)] + [
        (20, None, None, "Z"),
        (21, "a b", None, ""),
    ]
    docs = make_documents_df(
        spark,
        rows := [
            *rows,
            *[(22, "the same row", None, None)] * 5,
            (None, "no id", None, None),
        ],
    )
    assert list_sources(docs) == ["", "Z", "é", None]
    plan_by_source = group_by_source(
        plan_mix(docs, MixConfig({"": 0, "Z": 1, "é": 1, None: 2e-5}, volume=0.9))
    )
    for source_rows in plan_by_source.values():
        assert_copies_match_rate(source_rows)
    sizes = [
        (row.doc_id, row.size)
        for source_rows in plan_by_source.values()
        for row in source_rows
    ]
    assert to_multiset(sizes) == to_multiset(
        (row[0], len(split_words(row[1]))) for row in rows
    )


def test_default_mix_meets_targets_on_sample(spark, sample):
    plan_by_source = group_by_source(source_mix(spark, sample), "source_size")
    for rows in plan_by_source.values():
        assert_copies_match_rate(rows)
    assert sum(rows[0].target for rows in plan_by_source.values()) == pytest.approx(
        1.5 * sum(plan_by_source)
    )


def test_empty_input(spark):
    assert apply_mix(make_documents_df(spark, []), MixConfig({"web": 1})).isEmpty()
