"""Exact document deduplication by chunk manifest, using only built-in Spark functions.

Each text is split with content-defined chunking. Identical chunks share one chunk ID, verified by comparing their
bytes, and a text's manifest (the `recipe` column) is the ordered list of its chunk IDs. Two texts are equal if and
only if their manifests are, so text is shuffled once, in small chunks, and later stages shuffle only manifests.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_compact,
    array_sort,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count_if,
    dense_rank,
    get,
    lit,
    lower,
    posexplode,
    regexp_extract_all,
    sha2,
    size,
    struct,
    transform,
    unhex,
    when,
    xxhash64,
)

from playmart.llm.frames import (
    find_document_hot_keys,
    settle,
    select_texts,
    exclude_documents,
)
from playmart.llm.words import lower_ascii
from playmart.operators.skew import lookup_join, salted_join, sample_for_skew

# A sentence or line, or 1,024 characters of a longer one.
_PHRASE = r"[^.\n]{1,1024}+[.\n]?|[.\n]"
_PHRASES_PER_CHUNK = 24


def find_exact_duplicates(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Group documents by normalised text and mark the largest `doc_id` in each group as kept.

    Returns one row per document with `doc_id`, `keep_id` (the retained ID), `group_size`, `kept` and `text_sha256`
    (of the normalised text). Null text is treated as empty. Duplicate rows are returned once, but each counts
    towards `group_size`. A null ID sorts below all others.
    """
    manifests = settle(build_chunk_manifests(docs, normalise))
    groups = manifests.groupBy("recipe").agg(
        F.max("doc_id").alias("keep_id"), F.sum("rows").alias("group_size")
    )
    is_kept = col("doc_id").eqNullSafe(col("keep_id"))
    return lookup_join(manifests, groups, ["recipe"]).select(
        "doc_id",
        "keep_id",
        "group_size",
        is_kept.alias("kept"),
        lower(F.hex("sha256")).alias("text_sha256"),
    )


def drop_copies(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Return one full row per document that `find_exact_duplicates` keeps. Rows with a null ID are all retained."""
    return exclude_documents(
        docs, find_exact_duplicates(docs, normalise).filter("NOT kept")
    )


def build_chunk_manifests(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Return each document's `doc_id`, manifest (`recipe`), normalised text `sha256` and input row count (`rows`)."""
    ordered_chunks = array_sort(collect_set(struct("place", "chunk_id")))
    return (
        assign_chunk_ids(docs, normalise)
        .groupBy("doc_id", "sha256")
        .agg(
            ordered_chunks["chunk_id"].alias("recipe"),
            count_if(col("place") == 0).alias("rows"),
        )
    )


def assign_chunk_ids(
    docs: DataFrame, normalise: Callable[[Column], Column] = lower_ascii
) -> DataFrame:
    """Return every `chunk` of every document with its position (`place`) and `chunk_id`.

    The ID combines a hash with the rank of the chunk's bytes among chunks with that hash, so a hash collision
    cannot merge distinct chunks. Chunks with hot keys are ranked once and joined back with a salted join.
    """
    docs = docs.select("doc_id", "text")
    chunks = _split_into_chunks(docs, normalise)
    hot_keys = find_document_hot_keys(
        _split_into_chunks(sample_for_skew(docs), normalise), "hash"
    )
    rank = dense_rank().over(Window.partitionBy("hash").orderBy("chunk"))
    ranked = chunks.filter(~hot_keys.holds()).withColumn("rank", rank)
    if hot_keys.pieces:
        hot_chunks = chunks.filter(hot_keys.holds())
        ranks = hot_chunks.select("hash", "chunk").distinct().withColumn("rank", rank)
        ranked = ranked.unionByName(
            salted_join(hot_chunks, ranks, ["hash", "chunk"], "inner", hot_keys)
        )
    return ranked.select(
        "doc_id", "sha256", "place", "chunk", struct("hash", "rank").alias("chunk_id")
    )


def _split_into_chunks(
    docs: DataFrame, normalise: Callable[[Column], Column]
) -> DataFrame:
    """Split texts at phrase boundaries selected by the phrase's hash. An empty text yields one empty chunk."""
    text = col("text")
    phrases = col("phrases")
    ends = col("ends")

    def get_boundary(phrase: Column, index: Column) -> Column:
        is_boundary = (xxhash64(phrase) % _PHRASES_PER_CHUNK == 0) & (
            index + 1 < size(phrases)
        )
        return when(is_boundary, index + 1)

    def build_chunk(end: Column, index: Column) -> Column:
        start = coalesce(get(ends, index - 1), lit(0))
        return concat_ws("", F.slice(phrases, start + 1, end - start))

    return (
        select_texts(docs)
        .withColumn("text", normalise(text))
        .withColumns(
            {
                "sha256": unhex(sha2(text, 256)),
                "phrases": regexp_extract_all(text, lit(_PHRASE), 0),
            }
        )
        .withColumn(
            "ends",
            array_append(
                array_compact(transform(phrases, get_boundary)), size(phrases)
            ),
        )
        .select(
            "doc_id",
            "sha256",
            posexplode(transform(ends, build_chunk)).alias("place", "chunk"),
        )
        .withColumn("hash", _hash_of(col("chunk")))
    )


def _hash_of(chunk: Column) -> Column:
    return xxhash64(chunk)
