"""Tests that the exact corpus queries match their reference SQL."""

import zlib

import pytest
from pyspark.sql.functions import concat_ws, lit

from playmart.llm import queries, sharding, sql
from playmart.llm.__main__ import main
from tests.llm.corpus import make_documents_df
from tests.support.compare import assert_matches_sql, to_multiset

REFERENCE_SQL = {
    queries.repeats_removed: sql.SUBSTRING_DEDUP,
    queries.exact_copies: sql.EXACT_DUPLICATES,
    queries.archived_pages: sql.ARCHIVED_PAGES,
    queries.near_copies: sql.NEAR_DUPLICATES,
}


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, sample, query):
    assert_matches_sql(query(spark, sample), sample, REFERENCE_SQL[query])


@pytest.mark.parametrize("texts", [["one", "één", "one", "", None], []])
def test_sizes_and_checksums_match_written_shards(spark, tmp_path, monkeypatch, texts):
    make_documents_df(spark, list(enumerate(texts))).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    original_write = sharding.write_shards
    suffixed_text = concat_ws("", "text", lit("!"))
    monkeypatch.setattr(
        sharding,
        "write_shards",
        lambda df, path: original_write(df.withColumn("text", suffixed_text), path),
    )
    written_texts = [f"{text or ''}!".encode() for text in texts]
    expected = [
        (n, len(text) + queries.RECORD_OVERHEAD_BYTES, zlib.crc32(text))
        for n, text in enumerate(written_texts)
    ]
    assert to_multiset(
        queries.document_shards(spark, str(tmp_path)), "doc_id", "size", "text_crc32"
    ) == to_multiset(expected)


def test_cli_writes_query_result(spark, sample, tmp_path):
    main(["exact_copies", sample, str(tmp_path / "copies")])
    assert_matches_sql(
        spark.read.parquet(str(tmp_path / "copies")), sample, sql.EXACT_DUPLICATES
    )
