"""Job entry points for the operators. Each reads `source` and writes its full result to the new directory `output`.

Tables are stored as Parquet. The output of any document-filtering job can feed any job that reads documents.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.functions import col, octet_length, xxhash64

from playmart.llm import (
    chat,
    exact_dedup,
    fingerprints,
    jaccard,
    language,
    mixing,
    packing,
    sharding,
    substrings,
    warc,
)
from playmart.llm.shingles import SimilarityConfig


def write_archives(
    spark: SparkSession, source: str, output: str, least_revisit_bytes: int = 0
) -> None:
    """Write a table of pages as WARC files, deduplicating identical payloads."""
    warc.write_archives(
        spark.read.parquet(source), output, warc.ArchiveConfig(least_revisit_bytes)
    )


def read_archives(spark: SparkSession, source: str, output: str) -> None:
    """Parse a directory of WARC files into a table of payloads, flagging corrupt records."""
    warc.read_pages(spark, source).write.parquet(output)


def learn_languages(
    spark: SparkSession,
    source: str,
    output: str,
    most_examples: int = language.TrainingConfig.most_examples,
) -> None:
    """Train and save a language identification model using documents with a `lang` label."""
    config = language.TrainingConfig(most_examples=most_examples)
    language.train_language_model(spark.read.parquet(source), config).save(
        spark, output
    )


def keep_identified(
    spark: SparkSession, source: str, output: str, model: str, least_score: float = 0.5
) -> None:
    """Keep documents whose language a saved model predicts with probability at least `least_score`."""
    language_model = language.LanguageModel.load(spark, model)
    language.keep_identified(
        spark.read.parquet(source), language_model, least_score
    ).write.parquet(output)


def drop_copies(spark: SparkSession, source: str, output: str) -> None:
    """Deduplicate documents by exact text, ignoring ASCII case."""
    exact_dedup.drop_copies(spark.read.parquet(source)).write.parquet(output)


def drop_similar(
    spark: SparkSession,
    source: str,
    output: str,
    shingle_words: int = 5,
    percent: int = 80,
) -> None:
    """Keep one document from each group of near-duplicates."""
    jaccard.drop_similar(
        spark.read.parquet(source), SimilarityConfig(shingle_words, percent)
    ).write.parquet(output)


def remove_repeats(
    spark: SparkSession, source: str, output: str, window: int = 13
) -> None:
    """Remove passages that already appear in an earlier document."""
    substrings.remove_repeats(spark.read.parquet(source), window).write.parquet(output)


def fingerprint(spark: SparkSession, source: str, output: str) -> None:
    """Write each document's fingerprint for use in detecting edited copies."""
    fingerprints.fingerprint_documents(spark.read.parquet(source)).write.parquet(output)


def mix(
    spark: SparkSession,
    source: str,
    output: str,
    weights: dict,
    volume: float = 1.0,
    most_copies: int = 2,
) -> None:
    """Downsample or upsample documents to match the given source weights."""
    mixing.apply_mix(
        spark.read.parquet(source), mixing.MixConfig(weights, volume, most_copies)
    ).write.parquet(output)


def format_chats(
    spark: SparkSession, source: str, output: str, vocabulary: str | None = None
) -> None:
    """Convert a table of chat turns to token IDs with a loss mask over the assistant messages."""
    chat.format_conversations(
        spark.read.parquet(source), vocabulary=vocabulary
    ).write.parquet(output)


def pack(
    spark: SparkSession,
    source: str,
    output: str,
    capacity: int = 2048,
    end_id: int = 1,
    vocabulary: str | None = None,
) -> None:
    """Pack documents into token sequences with little padding."""
    packing.pack_sequences(
        spark.read.parquet(source), capacity, end_id, vocabulary=vocabulary
    ).write.parquet(output)


def shard(spark: SparkSession, source: str, output: str, shards: int) -> None:
    """Shuffle documents into one directory per shard, balanced by text size in bytes."""
    size = octet_length("text")
    key = xxhash64("text")
    doc_id = col("doc_id")
    sharding.write_shards(
        sharding.assign_shards(spark.read.parquet(source), shards, size, key, doc_id),
        output,
    )
