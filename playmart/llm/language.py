"""Language identification with sparse multinomial logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. Weights are trained on a bounded sample with
FTRL-Proximal (McMahan et al., 2013), whose L1 penalty leaves most of them zero. In each epoch, tasks train on
their shards from a shared state, and their updates are averaged. Part of the sample is held out to calibrate the
probabilities by temperature scaling.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    arrow_udf,
    col,
    lit,
    nullif,
    pmod,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from playmart.llm.frames import (
    freeing_shuffles,
    settle,
    select_texts,
    use_small_batches,
)
from playmart.llm.words import split_batches

UNDETERMINED = "und"
MAX_WEIGHTS = 1 << 24

_LETTER = r"\p{L}"
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
_EXAMPLES_PER_SHARD = 2000
_HOLDOUT_MODULUS = 6
_TEMPERATURES = np.geomspace(1 / 20, 20, 241)


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    N-grams of 1 to `longest_gram` characters are hashed to 2 ** `feature_bits` features. Sampling is hash-based,
    with an equal quota per language and an expected total of at most `most_examples` full texts.
    `alpha` and `beta` control the learning rates, and `l1` and `l2` are the elastic net penalties.
    """

    longest_gram: int = 3
    feature_bits: int = 17
    most_examples: int = 24_000
    epochs: int = 3
    alpha: float = 0.2
    beta: float = 0.01
    l1: float = 0.01
    l2: float = 0.01

    @property
    def features(self) -> int:
        return 1 << self.feature_bits

    def grams(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashed n-gram feature indices and their counts for the full lowercased text."""
        code_points = np.frombuffer(f" {text.lower()} ".encode("utf-32-le"), np.uint32)
        hashes = [code_points * _HASH_MULTIPLIER]
        for offset in range(1, self.longest_gram):
            prefix_hashes = hashes[-1][:-1]
            hashes.append(
                ((prefix_hashes ^ (prefix_hashes >> 15)) + code_points[offset:])
                * _HASH_MULTIPLIER
            )
        features = np.sort(np.concatenate(hashes) >> (32 - self.feature_bits))
        bounds = np.flatnonzero(
            np.concatenate(([True], features[1:] != features[:-1], [True]))
        )
        return features[bounds[:-1]].astype(np.intp), bounds[1:] - bounds[:-1]

    def weights(self, z: np.ndarray, n: np.ndarray) -> np.ndarray:
        """Compute FTRL-Proximal weights from the adjusted gradient sums `z` and squared gradient sums `n`."""
        return (np.clip(z, -self.l1, self.l1) - z) / (
            (self.beta + np.sqrt(n)) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained classifier with a features-by-languages weight matrix of at most `MAX_WEIGHTS` entries."""

    training: TrainingConfig
    languages: list[str]
    idf: np.ndarray
    weights: np.ndarray
    temperature: float = 1.0

    def save(self, spark: SparkSession, location: str) -> None:
        """Save the model to a new directory as a single-row Parquet table."""
        row = {
            "training": [asdict(self.training)],
            "languages": pa.array([self.languages], pa.list_(pa.string())),
            "idf": [self.idf],
            "weights": [self.weights.ravel()],
            "temperature": [self.temperature],
        }
        spark.createDataFrame(pa.table(row)).write.parquet(location)

    @classmethod
    def load(cls, spark: SparkSession, location: str) -> LanguageModel:
        """Load a model written by `save`."""
        config, languages, idf, weights, temperature = (
            column[0] for column in spark.read.parquet(location).toArrow()
        )
        matrix = weights.values.to_numpy().reshape(len(idf), len(languages))
        return cls(
            TrainingConfig(**config.as_py()),
            languages.as_py(),
            idf.values.to_numpy(),
            matrix,
            temperature.as_py(),
        )

    def guess(self, text: Column) -> Column:
        """Predict the language, returning a struct of `lang_pred` and its probability `score`.

        Returns `und` with score 0 if the text is null or has no letters, or if the model has no languages.
        """

        @arrow_udf("lang_pred string, score double")
        def predict_batch(texts: pa.Array) -> pa.Array:
            predictions = [self._likeliest(text.as_py()) for text in texts]
            return pa.array(
                predictions,
                pa.struct({"lang_pred": pa.string(), "score": pa.float64()}),
            )

        return predict_batch(when(text.rlike(_LETTER), text))

    def vector(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Return a text's feature indices and L2-normalised TF-IDF values, using logarithmic term frequency."""
        features, counts = self.training.grams(text)
        values = (1 + np.log(counts, dtype=np.float32)) * self.idf.take(features)
        return features, values / math.sqrt(values @ values)

    def logits(self, text: str) -> np.ndarray:
        features, values = self.vector(text)
        return (values @ self.weights.take(features, axis=0)).astype(np.float64)

    def _likeliest(self, text: str | None) -> tuple[str, float]:
        if text is None or not self.languages:
            return UNDETERMINED, 0.0
        probabilities = _softmax(self.logits(text) / self.temperature)
        return self.languages[probabilities.argmax()], probabilities.max()


def train_language_model(
    docs: DataFrame, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train a classifier that predicts `lang` from `text`.

    Rows with no label or no letters are skipped, and duplicate rows each count. If no rows remain, the model
    has no languages. Training is deterministic regardless of how the input is partitioned.
    """
    labelled = select_texts(docs, "lang").filter(
        col("lang").isNotNull() & col("text").rlike(_LETTER)
    )
    max_languages = MAX_WEIGHTS // config.features
    counts = dict(
        labelled.groupBy("lang").count().orderBy("lang").take(max_languages + 1)
    )
    if len(counts) > max_languages:
        raise ValueError(f"over {max_languages} languages need fewer feature_bits")
    weights = np.zeros((config.features, len(counts)), np.float32)
    model = LanguageModel(
        config,
        list(counts),
        _compute_idf(labelled, sum(counts.values()), config),
        weights,
    )
    if len(counts) < 2:
        return model

    language_quota = config.most_examples / len(counts)
    label = array_position(lit(list(counts)), col("lang")).cast("int") - 1
    row_hash = xxhash64("doc_id", "text", "lang")
    count = lit(list(counts.values()))[label]
    is_sampled = (
        shiftrightunsigned(row_hash, 11) / float(1 << 53) * count < language_quota
    )
    # Skip the holdout for languages with very few examples, which are all needed for training.
    is_holdout = (pmod(row_hash, lit(_HOLDOUT_MODULUS)) == 0) & (
        count > 2 * _HOLDOUT_MODULUS
    )
    columns = {"label": label, "turn": row_hash, "held_back": is_holdout}
    sample = settle(
        labelled.filter(is_sampled).withColumns(columns).select("text", *columns)
    )

    num_shards = math.ceil(
        sum(min(language_quota, count) for count in counts.values())
        / _EXAMPLES_PER_SHARD
    )
    state = np.zeros((2, *weights.shape), np.float32)
    with freeing_shuffles(docs.sparkSession):
        for epoch in range(config.epochs):
            state += _train_epoch(
                sample.filter("NOT held_back"), model, state, num_shards, epoch
            )
    model = replace(model, weights=config.weights(*state))
    return replace(
        model, temperature=_fit_temperature(sample.filter("held_back"), model)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict each row's language from its text alone, returning `doc_id`, `lang_pred` and `score`."""
    return (
        select_texts(docs)
        .select("doc_id", model.guess(col("text")).alias("guess"))
        .select("doc_id", "guess.*")
    )


def keep_identified(
    docs: DataFrame, model: LanguageModel, least_score: float = 0.5
) -> DataFrame:
    """Return the full rows predicted to be in a known language with probability at least `least_score`."""
    use_small_batches(docs.sparkSession)
    predictions = docs.select(
        struct("*").alias("row"), model.guess(col("text")).alias("guess")
    )
    return predictions.filter(nullif("guess.score", lit(0.0)) >= least_score).select(
        "row.*"
    )


def _compute_idf(
    labelled: DataFrame, num_docs: int, config: TrainingConfig
) -> np.ndarray:
    """Compute each feature's smoothed inverse document frequency, pre-aggregating counts within each partition."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(config.features, np.int64)
        for batch in split_batches(batches):
            for text in batch["text"].to_pylist():
                doc_freqs[config.grams(text)[0]] += 1
        yield pa.record_batch(
            {"feature": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = labelled.select("text").mapInArrow(
        count_doc_freqs, "feature bigint, holders bigint"
    )
    features, sums = partial_counts.groupBy("feature").sum("holders").toArrow().columns
    doc_freqs = np.zeros(config.features)
    doc_freqs[features.to_numpy()] = sums.to_numpy()
    return (1 + np.log((1 + num_docs) / (1 + doc_freqs))).astype(np.float32)


def _train_epoch(
    sample: DataFrame,
    model: LanguageModel,
    state: np.ndarray,
    num_shards: int,
    epoch: int,
) -> np.ndarray:
    """Run one training pass over each shard and return the FTRL state update averaged across shards."""
    config = model.training
    broadcast_state = sample.sparkSession.sparkContext.broadcast(state)

    def train_shard(examples: pa.Table) -> pa.Table:
        z, n = local_state = broadcast_state.value.copy()
        examples = examples.sort_by("turn")
        for text, label in zip(examples["text"], examples["label"].to_pylist()):
            features, values = model.vector(text.as_py())
            z_old = z.take(features, axis=0)
            n_old = n.take(features, axis=0)
            weights = config.weights(z_old, n_old)
            errors = _softmax(values @ weights)
            errors[label] -= 1
            gradient = np.outer(values, errors)
            n[features] = n_new = n_old + gradient**2
            z[features] = (
                z_old
                + gradient
                - (np.sqrt(n_new) - np.sqrt(n_old)) / config.alpha * weights
            )
        delta = (local_state - broadcast_state.value).ravel()
        return pa.table({"cell": np.flatnonzero(delta), "change": delta[delta != 0]})

    shuffled = sample.select(
        "text", "label", xxhash64("turn", lit(epoch)).alias("turn")
    )
    by_shard = shuffled.withColumn("shard", pmod("turn", lit(num_shards))).groupBy(
        "shard"
    )
    deltas = by_shard.applyInArrow(train_shard, "cell bigint, change float")
    # Sum as fixed-point integers so the result does not depend on aggregation order.
    indices, totals = (
        deltas.groupBy("cell")
        .agg(F.sum((col("change") * 2.0**32).cast("bigint")))
        .toArrow()
        .columns
    )
    mean_delta = np.zeros(state.size, np.float32)
    mean_delta[indices.to_numpy()] = totals.to_numpy() / 2.0**32 / num_shards
    return mean_delta.reshape(state.shape)


def _fit_temperature(holdout: DataFrame, model: LanguageModel) -> float:
    """Find the temperature that minimises log loss on the holdout set.

    Targets are smoothed as in Platt scaling to avoid overconfidence when there are few examples.
    """

    @arrow_udf("array<double>")
    def compute_logits(texts: pa.Array) -> pa.Array:
        return pa.array(
            [model.logits(text.as_py()) for text in texts], pa.list_(pa.float64())
        )

    scored = (
        holdout.select("turn", "label", compute_logits("text").alias("logits"))
        .toArrow()
        .sort_by("turn")
    )
    if not len(scored):
        return 1.0
    logits = (
        scored["logits"].combine_chunks().flatten().to_numpy().reshape(len(scored), -1)
    )
    smoothing = 1 / (len(scored) + 2)
    targets = np.full(logits.shape, smoothing / (len(model.languages) - 1))
    targets[np.arange(len(scored)), scored["label"].to_numpy()] = 1 - smoothing
    return float(
        max(
            _TEMPERATURES,
            key=lambda t: np.sum(targets * np.log(_softmax(logits / t) + 1e-300)),
        )
    )


def _softmax(logits: np.ndarray) -> np.ndarray:
    exp_logits = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return exp_logits / exp_logits.sum(axis=-1, keepdims=True)
