"""Tests that packed sequences contain exactly the tokenizer's ids, with little padding."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from playmart.llm import packing, tokens
from playmart.llm.queries import read_table
from playmart.llm.tokens import DEFAULT_VOCABULARY, BroadcastEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose

TOKENIZER_DIR = Path(os.environ["TOKENIZER_DIR"])
TOKENIZER = Tokenizer.from_file(str(TOKENIZER_DIR / DEFAULT_VOCABULARY))
EDGE_CASE_FRAGMENTS = [
    *" \n\t\x1f\x85\u00a0\u1680\u2003\u3000aé7<.,€",
    "  ",
    "'s",
    "'ll",
    "<|endoftext|>",
]


def ids_of(text):
    return TOKENIZER.encode(text or "", add_special_tokens=False).ids


def assert_packed(sequences_df, rows, capacity):
    """Assert that every token of every row appears in exactly one segment, and return the padding ratio."""
    ids_by_doc = {doc_id: np.array([*ids_of(text), 1], "<u4") for doc_id, text in rows}
    remaining_counts = {
        doc_id: np.full(len(ids_by_doc[doc_id]), count)
        for doc_id, count in Counter(row[0] for row in rows).items()
    }
    sequence_lengths = defaultdict(int)
    for segment in packing.unpack_sequences(sequences_df).orderBy("offset").collect():
        token_ids = ids_by_doc[segment.doc_id]
        span = slice(segment.start, segment.start + segment.length)
        assert (segment.offset, segment.doc_tokens) == (
            sequence_lengths[segment.sequence_id],
            len(token_ids),
        )
        assert (
            segment.ids == token_ids[span].tobytes()
            and len(segment.ids) == 4 * segment.length > 0
        )
        sequence_lengths[segment.sequence_id] += segment.length
        remaining_counts[segment.doc_id][span] -= 1
    assert (
        not any(counts.any() for counts in remaining_counts.values())
        and max(sequence_lengths.values()) <= capacity
    )
    return 1 - sum(sequence_lengths.values()) / (len(sequence_lengths) * capacity)


@pytest.fixture(scope="module")
def encoder(spark):
    return BroadcastEncoder(spark).value


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.one_of(
            st.text(), st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS)).map("".join)
        )
    )
)
def test_per_word_encoding_matches_full_text_encoding(encoder, texts):
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))
    assert encoder.decode(ids, offsets).to_pylist() == texts


def test_encoder_evicts_words_when_cache_is_full(encoder, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 10_000)
    for seed in range(20):
        text = prose(seed, 200).replace(" ", "")
        assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert encoder._known.nbytes < 10_000


def test_rejects_non_byte_level_vocabulary(spark):
    with pytest.raises(ValueError, match="byte-level"):
        BroadcastEncoder(spark, str(TOKENIZER_DIR / "word_bpe_49k.json"))


@pytest.mark.parametrize(
    ("count", "loads"), [(2, [14, 16]), (3, [8, 11, 11]), (9, [4, 5, 6, 7, 8])]
)
def test_differencing_method_matches_known_partitions(count, loads):
    assert (
        sorted(
            packed_bin.load
            for packed_bin in packing.balance_bins(
                dict(enumerate([8, 7, 6, 5, 4])), count
            )
        )
        == loads
    )


def test_bin_count_increases_until_all_items_fit():
    assert len(packing.pack_bins([6] * 5, 10)) == 5


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 200)))
def test_every_item_is_assigned_to_one_bin_within_capacity(lengths):
    bins = packing.pack_bins(lengths, 200)
    assert sorted(item for packed_bin in bins for item in packed_bin) == list(
        range(len(lengths))
    )
    assert all(
        0 < sum(lengths[item] for item in packed_bin) <= 200 for packed_bin in bins
    )


def test_sample_is_packed_with_low_padding_ratio(spark, sample):
    docs = read_table(spark, sample)
    assert (
        assert_packed(
            packing.pack_sequences(docs), docs.select("doc_id", "text").collect(), 2048
        )
        < 0.02
    )


@pytest.mark.parametrize("most_padding", [0.02, 1])
def test_poorly_fitting_documents_are_split_only_to_reduce_padding(spark, most_padding):
    rows = [(doc_id, " a" * 109) for doc_id in range(600)]
    sequences_df = packing.pack_sequences(
        make_documents_df(spark, rows).coalesce(1), 200, most_padding=most_padding
    )
    padding_ratio = assert_packed(sequences_df, rows, 200)
    assert (
        padding_ratio < 0.025
        if most_padding < 1
        else padding_ratio == pytest.approx(0.45)
    )


def test_edge_case_and_duplicate_rows_are_all_packed(spark):
    lengths = [random.Random(seed).randrange(150) for seed in range(200)]
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, *map(prose, range(200), lengths)]),
        (3, "one"),
        (None, "no id"),
    ]
    assert_packed(
        packing.pack_sequences(
            make_documents_df(spark, rows), capacity=512, pool_size=64
        ),
        rows,
        512,
    )


def test_empty_input(spark):
    assert packing.pack_sequences(make_documents_df(spark, [])).isEmpty()


def test_trailing_whitespace_is_encoded_independently_of_next_text(encoder):
    texts = ["\n\n", "0", "end\n\n", "", "next  ", "a", "b."]
    ids, offsets = encoder.encode(pa.array(texts, pa.string()))
    assert [
        ids[start:end].tolist() for start, end in zip(offsets, offsets[1:])
    ] == list(map(ids_of, texts))


def test_caching_a_new_word_does_not_copy_existing_entries(spark):
    encoder = BroadcastEncoder(spark).value
    pool = pa.default_memory_pool()
    long_words = pa.array([f"{number:04}" * 100 for number in range(2000)])
    encoder.encode(long_words)
    text = f"{long_words[7]} new"
    allocated_before = pool.total_bytes_allocated()
    assert encoder.encode(pa.array([text]))[0].tolist() == ids_of(text)
    assert pool.total_bytes_allocated() - allocated_before < long_words.nbytes / 10
    assert len(encoder._known) == len(long_words) + 1


def test_text_larger_than_cache_is_encoded_within_cache_limit(spark, monkeypatch):
    monkeypatch.setattr(tokens, "_MOST_REMEMBERED_BYTES", 10_000)
    encoder = BroadcastEncoder(spark).value
    for num_words in (100, 200, 5000, 100, 300, 400, 400):
        assert encoder.encode(pa.array([prose(0, num_words)]))[0].tolist() == ids_of(
            prose(0, num_words)
        )
        assert encoder._known.nbytes + encoder._ids.nbytes <= 10_000


def test_packed_sequences_are_emitted_in_small_arrow_batches(spark, monkeypatch):
    rows = [(doc_id, " a" * 2500) for doc_id in range(400)]
    docs = make_documents_df(spark, rows).coalesce(1)
    original_map_in_arrow = type(docs).mapInArrow

    def map_with_size_check(df, func, schema):
        def check_batch_sizes(batches):
            for batch in func(batches):
                if batch.nbytes > 1 << 20:
                    raise ValueError(f"a batch of {batch.nbytes} bytes")
                yield batch

        return original_map_in_arrow(df, check_batch_sizes, schema)

    monkeypatch.setattr(type(docs), "mapInArrow", map_with_size_check)
    assert assert_packed(packing.pack_sequences(docs), rows, 2048) < 0.025
