"""Tests that each stage of the corpus pipeline processes the previous stage's output."""

from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import assert_true, col

import corpus_pipeline
from playmart.llm.frames import settle
from tests.llm.corpus import (
    VERY_LONG_TEXT,
    make_documents_df,
    replace_random_words,
    prose,
)
from tests.support.compare import to_multiset


def test_each_stage_removes_only_expected_rows(spark):
    to_cyrillic = str.maketrans("wabcdef", "жабцдеф")
    clean_rows = [(n, prose(n, 120), "xx", "ab"[n % 4 // 3]) for n in range(40)]
    clean_rows += [
        (n, prose(n, 120).translate(to_cyrillic), "yy", None) for n in range(40, 60)
    ] + [(60, VERY_LONG_TEXT, None, "b")]
    non_alpha_rows = [(70, None, "xx", "a"), (71, "", "xx", "a"), (72, "1 2 3")]
    exact_duplicates = [(-1, prose(5, 120).upper(), "xx")]
    near_duplicates = [(80, replace_random_words(prose(6, 120), 1, 2), "xx", "a")]
    null_id_rows = [(None, prose(99, 120), "xx", "a")]
    docs = make_documents_df(
        spark,
        [
            *clean_rows,
            clean_rows[0],
            *non_alpha_rows,
            *exact_duplicates,
            *near_duplicates,
            *null_id_rows,
        ],
    )

    ids_by_stage, columns = {}, docs.columns
    for name, stage in corpus_pipeline.STAGES:
        assert docs.columns == columns
        docs = settle(stage(spark, docs, ""))
        ids_by_stage[name] = to_multiset(
            docs.filter("start = 0") if name == "packing" else docs, "doc_id"
        )
    assert ids_by_stage["near_dedup"] == to_multiset(
        row[:1] for row in clean_rows + null_id_rows
    )
    assert ids_by_stage["exact_dedup"] == ids_by_stage["near_dedup"] + Counter([(80,)])
    assert ids_by_stage["language_id"] == ids_by_stage["exact_dedup"] + Counter(
        [(0,), (-1,)]
    )
    assert ids_by_stage["packing"] == ids_by_stage["mixing"] and set(
        ids_by_stage["mixing"]
    ) <= set(ids_by_stage["near_dedup"])
    assert max(ids_by_stage["mixing"].values()) == 2


def test_rerun_resumes_after_last_completed_stage_if_input_is_unchanged(
    spark, tmp_path, monkeypatch
):
    started_stages = []

    def make_stage(name, condition):
        def apply_filter(_, docs, __):
            started_stages.append(name)
            return docs.filter(condition)

        return name, apply_filter

    def run_pipeline(last_condition):
        monkeypatch.setattr(
            corpus_pipeline,
            "STAGES",
            [make_stage("first", "doc_id > 1"), make_stage("last", last_condition)],
        )
        return to_multiset(
            corpus_pipeline.run_resumably(spark, str(tmp_path), f"{tmp_path}/work"),
            "doc_id",
        )

    make_documents_df(spark, [(1,), (2,), (3,)]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    with pytest.raises(PySparkException, match="on purpose"):
        run_pipeline(assert_true(col("doc_id") < 3, "stopped on purpose").isNull())
    assert (
        run_pipeline("doc_id > 2") == run_pipeline("doc_id > 2") == to_multiset([(3,)])
    )
    assert started_stages == ["first", "last", "last"]

    make_documents_df(spark, [(4,)]).write.parquet(
        f"{tmp_path}/documents.parquet", "append"
    )
    assert run_pipeline("doc_id > 2") == to_multiset([(3,), (4,)])


def test_empty_corpus_produces_no_sequences(spark, tmp_path):
    make_documents_df(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).isEmpty()
