"""Tests that the language identification model is accurate and calibrated on held-out documents."""

import math

import numpy as np
import pytest
from pyspark.sql.functions import array_join, avg, collect_list, expr

from playmart.llm.language import (
    LanguageModel,
    TrainingConfig,
    identify_languages,
    keep_identified,
    train_language_model,
)
from playmart.llm.queries import is_held_out, predicted_languages, read_table
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df
from tests.support.compare import to_multiset

# Two synthetic languages.
TRAINING_ROWS = [(n, "kala mana " * (n + 1), "ka") for n in range(5)] + [
    (n, "жу " * n, "zh") for n in range(5, 9)
]


@pytest.fixture(scope="module")
def model(spark, sample):
    return train_language_model(read_table(spark, sample).filter(~is_held_out()))


def test_held_out_accuracy_and_calibration(spark, large_sample):
    predictions_df = (
        predicted_languages(spark, large_sample)
        .filter("held_out")
        .join(read_table(spark, large_sample), "doc_id")
    )
    accuracy, confidence = predictions_df.agg(
        expr("avg(int(lang_pred = lang))"), avg("score")
    ).first()
    assert accuracy > 0.97 and confidence == pytest.approx(accuracy, abs=0.01)


def test_training_is_independent_of_partitioning(spark, sample, model):
    retrained_model = train_language_model(
        read_table(spark, sample).filter(~is_held_out()).repartition(5)
    )
    assert (
        np.array_equal(retrained_model.weights, model.weights)
        and retrained_model.temperature == model.temperature
    )


def test_l1_penalty_gives_sparse_weights_and_example_limit_does_not_affect_idf(
    spark, sample, model
):
    docs = read_table(spark, sample).filter(~is_held_out())
    sparse_model = train_language_model(docs, TrainingConfig(l1=0.3, most_examples=200))
    assert (
        0 < np.count_nonzero(sparse_model.weights) < np.count_nonzero(model.weights) / 3
    )
    texts = [
        text for (text,) in docs.select("text").collect() if any(map(str.isalpha, text))
    ]
    doc_frequencies = np.bincount(
        np.concatenate([TrainingConfig().grams(text)[0] for text in texts]),
        minlength=len(sparse_model.idf),
    )
    assert np.allclose(
        sparse_model.idf, 1 + math.log(1 + len(texts)) - np.log(1 + doc_frequencies)
    )


def test_save_and_load_preserves_predictions(spark, sample, model, tmp_path):
    docs = read_table(spark, sample)
    for name, trained_model in {
        "full": model,
        "empty": train_language_model(docs.limit(0)),
    }.items():
        trained_model.save(spark, f"{tmp_path}/{name}")
        loaded_model = LanguageModel.load(spark, f"{tmp_path}/{name}")
        assert to_multiset(identify_languages(docs, loaded_model)) == to_multiset(
            identify_languages(docs, trained_model)
        )


def test_long_text_is_not_truncated(spark, sample, model):
    text_by_lang = dict(
        read_table(spark, sample)
        .groupBy("lang")
        .agg(array_join(collect_list("text"), " "))
        .collect()
    )
    docs = make_documents_df(
        spark, [(1, text_by_lang["en"][:1000] * 20 + text_by_lang["de"])]
    )
    assert identify_languages(docs, model).first().lang_pred == "de"


def test_edge_case_rows(spark, model):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, "12 + 34", "音"]),
        (3, "one"),
        (None, "no id"),
    ]
    predictions = identify_languages(make_documents_df(spark, rows), model).collect()
    assert to_multiset(
        (row.doc_id, row.lang_pred == "und") for row in predictions
    ) == to_multiset(
        (doc_id, not any(map(str.isalpha, text or ""))) for doc_id, text in rows
    )
    assert all(
        row.score == 0 if row.lang_pred == "und" else 0.25 <= row.score <= 1
        for row in predictions
    )


def test_filter_drops_low_score_rows_and_keeps_others_unchanged(spark):
    extra_rows = [(20, "kala"), (21, "qqq"), (22, "123", "ka"), (23, None, "zh")]
    docs = make_documents_df(spark, [*TRAINING_ROWS, TRAINING_ROWS[0], *extra_rows])
    filtered_df = keep_identified(docs, train_language_model(docs), least_score=0.6)
    assert to_multiset(filtered_df) == to_multiset(docs.filter("doc_id <= 20"))


@pytest.mark.parametrize(
    ("rows", "guess"),
    [([], ("und", 0)), ([(1, "text")], ("und", 0)), (TRAINING_ROWS[:2], ("ka", 1))],
)
def test_fewer_than_two_languages(spark, rows, guess):
    trained_model = train_language_model(make_documents_df(spark, rows))
    assert to_multiset(
        identify_languages(make_documents_df(spark, [(1, "text")]), trained_model)
    ) == to_multiset([(1, *guess)])
