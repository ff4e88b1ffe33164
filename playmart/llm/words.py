"""Word splitting and hashing utilities. Words are delimited by ASCII whitespace."""

from __future__ import annotations

import string
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise, repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    length,
    lit,
    lower,
    octet_length,
    regexp_count,
    translate,
    when,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_BLOCK_BYTES = 2 << 20
# The multipliers of the SplitMix64 generator.
_GOLDEN, _FIRST_MIX, _SECOND_MIX = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def word_count(text: Column) -> Column:
    """Count the words in a text, returning 0 for null."""
    return coalesce(regexp_count(text, lit(WORD_PATTERN)), lit(0)).cast("bigint")


def lower_ascii(text: Column) -> Column:
    """Lowercase A to Z, leaving all other characters unchanged."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == length(text), lower(text)).otherwise(translated)


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into slices of a few megabytes of `column` to bound task memory."""
    for batch in filter(len, batches):
        cumulative_bytes = np.cumsum(
            pc.binary_length(batch[column]).fill_null(0).to_numpy()
        )
        split_indices = np.flatnonzero(np.diff(cumulative_bytes // _BLOCK_BYTES)) + 1
        for start, end in pairwise([0, *split_indices.tolist(), len(batch)]):
            yield batch.slice(start, end - start)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive run lengths to start offsets, followed by the end offset of the last run."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on uint64 in which each input bit affects every output bit."""
    values = (values ^ (values >> 30)) * _FIRST_MIX
    values = (values ^ (values >> 27)) * _SECOND_MIX
    return values ^ (values >> 31)


def ngram_hashes(hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Hash every window of `ngram_size` consecutive hashes. The result is indexed by start position."""
    count = max(0, len(hashes) - ngram_size + 1)
    ngrams = np.full(count, ngram_size, np.uint64)
    for offset in range(ngram_size):
        ngrams *= _GOLDEN
        ngrams += hashes[offset : offset + count]
    return mix64(ngrams)


@dataclass(frozen=True)
class Words:
    """The flattened words of a batch of texts. Text i has the words `values[offsets[i] : offsets[i + 1]]`."""

    values: pa.Array
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        values = word_lists.flatten()
        is_nonempty = pc.binary_length(values).to_numpy() > 0
        return cls(
            values.filter(is_nonempty),
            lengths_to_offsets(is_nonempty)[word_lists.offsets.to_numpy()],
        )

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return an unsigned 64-bit hash of each word."""
        encoded = self.values.cast(pa.binary()).dictionary_encode()
        unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(
            map(xxhash.xxh3_64_intdigest, unique_words, repeat(seed)),
            np.uint64,
            len(unique_words),
        )
        return hashes[encoded.indices.to_numpy()]

    def joined(self, mask: np.ndarray) -> pa.Array:
        """Rebuild each text by joining the words selected by `mask` with single spaces."""
        return pc.binary_join(
            to_list_array(
                lengths_to_offsets(mask)[self.offsets], self.values.filter(mask)
            ),
            " ",
        )
