"""Tests for content-defined chunking and fingerprint-based text containment."""

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from playmart.llm import fingerprints
from playmart.llm.fingerprints import (
    ChunkingConfig,
    compute_containment,
    fingerprint_documents,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose, table


def chunks_byte_by_byte(text, chunking=ChunkingConfig()):
    chunks, start, rolling_hash = [], 0, 0
    for offset, byte in enumerate(text, 1):
        rolling_hash = (2 * rolling_hash + int(fingerprints._GEAR[byte])) % 2**32
        length = offset - start
        threshold = (
            2**32 // chunking.usual // 2
            if length <= chunking.usual
            else 2**32 // chunking.usual * 2
        )
        if (
            (length >= chunking.least and rolling_hash < threshold)
            or length == chunking.most
            or offset == len(text)
        ):
            chunks = [*chunks, text[start:offset]]
            start = offset
    return chunks


def likeness(spark, texts, pairs):
    fingerprints_df = fingerprint_documents(make_documents_df(spark, enumerate(texts)))
    rows = compute_containment(
        table(spark, "doc_id bigint, other_id bigint", pairs), fingerprints_df
    ).collect()
    return [next(row.containment for row in rows if row[:2] == pair) for pair in pairs]


@settings(deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.binary(),
            st.builds(prose, st.integers(), st.integers(0, 300)).map(str.encode),
        )
    )
)
def test_batch_chunking_matches_bytewise_reference(texts):
    texts = [*texts, b"a" * 1000]
    assert list(ChunkingConfig().split(texts)) == list(map(chunks_byte_by_byte, texts))


def test_containment_weights_distinct_chunks_by_length(spark):
    text = f"{prose(1, 200)} {prose(2, 300)} {prose(1, 200)}"
    other_text = f"{prose(3, 50)} {prose(2, 300)}"
    chunks, other_chunks = (
        set(chunks_byte_by_byte(doc.encode())) for doc in (text, other_text)
    )
    assert likeness(spark, [text, other_text], [(0, 1)]) == [
        sum(map(len, chunks & other_chunks)) / sum(map(len, chunks))
    ]


def test_containment_detects_shifted_text_and_excerpts(spark):
    text = prose(1, 2000)
    texts = [text, f"é{text}", text[3001:10_000], prose(2, 2000)]
    shifted, excerpt, reverse, unrelated = likeness(
        spark, texts, [(0, 1), (2, 0), (0, 2), (0, 3)]
    )
    assert (
        shifted > 0.97
        and excerpt > 0.95
        and reverse == pytest.approx(7000 / len(text), abs=0.03)
        and unrelated == 0
    )


def test_edge_case_texts_match_themselves_and_empty_texts_match_only_each_other(spark):
    self_pairs = [(doc_id, doc_id) for doc_id in range(len(EDGE_CASE_TEXTS))]
    scores = likeness(
        spark,
        EDGE_CASE_TEXTS,
        [*self_pairs, (0, 1), (0, 3), (3, 0), (3, 4), (3, 99), (None, 3)],
    )
    assert scores == [1.0] * len(self_pairs) + [1.0, 0.0, 0.0, 0.0, None, None]


def test_fingerprints_every_row_including_duplicate_and_null_ids(spark):
    rows = fingerprint_documents(
        make_documents_df(spark, [(doc_id, prose(1, 90)) for doc_id in (1, 1, 2, None)])
    ).collect()
    assert len(rows) == 4 and len({tuple(row.fingerprint) for row in rows}) == 1
    assert fingerprint_documents(make_documents_df(spark, [])).isEmpty()
