"""Queries that run each operator on a full corpus with standard settings, replacing large outputs with digests.

A corpus is a directory containing the Parquet tables `documents` (doc_id, text, lang, source), `pages` (page_id, url,
html) and `conversations` (conv_id, turn, role, text).
"""

from __future__ import annotations

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, crc32, length, lit, sha2, xxhash64

from playmart.llm import (
    exact_dedup,
    jaccard,
    language,
    mixing,
    packing,
    sharding,
    substrings,
    warc,
)
from playmart.llm.shingles import SimilarityConfig
from playmart.sources.storage import scratch_folder

SHARDS = 40
RECORD_OVERHEAD_BYTES = 16


def read_table(
    spark: SparkSession, location: str, name: str = "documents"
) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def is_held_out() -> Column:
    """Return whether a document is in the 20% holdout set excluded from model training."""
    return coalesce(
        crc32(col("doc_id").cast("string").cast("binary")) % 5 == 0, lit(False)
    )


def standard_mix(docs: DataFrame) -> mixing.MixConfig:
    """Build the standard config: 1.5x volume, at most two copies per document, and source weights cycling 3, 1, 2."""
    return mixing.MixConfig(
        dict(zip(mixing.list_sources(docs), cycle((3, 1, 2)))),
        volume=1.5,
        most_copies=2,
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each piece's position and token id checksum."""
    return packing.unpack_sequences(
        packing.pack_sequences(read_table(spark, location))
    ).drop("ids")


def repeats_removed(spark: SparkSession, location: str) -> DataFrame:
    """Remove word 13-grams seen in an earlier document, and return word counts and a digest of the remaining text."""
    deduped_df = substrings.remove_repeats(read_table(spark, location), window=13)
    return deduped_df.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def source_mix(spark: SparkSession, location: str) -> DataFrame:
    """Return the number of words sampled from each document under the standard mix."""
    docs = read_table(spark, location)
    plan_df = mixing.plan_mix(docs, standard_mix(docs)).withColumn(
        "taken", col("size") * col("copies")
    )
    return plan_df.select(
        "doc_id", "size", "source_size", "target", "taken", "rate", "copies"
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Find exact duplicates, ignoring ASCII case, and identify the document to keep in each group."""
    return exact_dedup.find_exact_duplicates(read_table(spark, location))


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Round-trip pages through temporary WARC archives and return their record metadata. Fails on corrupt records."""
    archive_path = f"{scratch_folder(spark, 'warc')}/archives"
    warc.write_archives(read_table(spark, location, "pages"), archive_path)
    pages_df = warc.read_pages(spark, archive_path, strict=True)
    return pages_df.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def predicted_languages(spark: SparkSession, location: str) -> DataFrame:
    """Predict each document's language using a model trained without the holdout set."""
    docs = read_table(spark, location)
    predictions_df = language.identify_languages(
        docs, language.train_language_model(docs.filter(~is_held_out()))
    )
    return predictions_df.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def near_copies(spark: SparkSession, location: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity of at least 0.9 on three-word shingles."""
    return jaccard.find_near_duplicates(
        read_table(spark, location), SimilarityConfig(shingle_words=3, percent=90)
    )


def document_shards(spark: SparkSession, location: str) -> DataFrame:
    """Write documents to 40 temporary shards of near-equal byte size and return each document's shard and slot.

    The order is pseudorandom, with identical texts adjacent. Sizes and checksums are computed from the data read back.
    """
    text_bytes = coalesce("text", lit("")).cast("binary")
    size = length(text_bytes).cast("bigint") + RECORD_OVERHEAD_BYTES
    records = read_table(spark, location).select("doc_id", "text")
    output_path = f"{scratch_folder(spark, 'shards')}/shards"
    sharded_df = sharding.assign_shards(
        records, SHARDS, size, xxhash64(text_bytes), col("doc_id")
    )
    sharding.write_shards(sharded_df, output_path)
    stored_df = spark.read.schema(sharded_df.schema).parquet(output_path)
    digest_cols = [
        size.alias("size"),
        crc32(text_bytes).alias("text_crc32"),
        lit("bytes").alias("law"),
    ]
    return stored_df.select(
        "doc_id",
        *digest_cols,
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )
