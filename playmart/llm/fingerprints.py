"""Document fingerprints based on content-defined chunking, robust to insertions and deletions.

A rolling gear hash over the last 32 bytes determines chunk boundaries, so an edit only shifts nearby boundaries.
Chunking is normalised as in FastCDC (Xia et al., 2016): the boundary condition is stricter before the target
length than after it, which keeps chunk sizes similar.

A fingerprint is the sorted set of a text's chunks, each encoded as one integer: a 56-bit digest and an 8-bit length.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    array_join,
    arrow_udf,
    col,
    isnotnull,
    lit,
    lpad,
    size,
    transform,
    when,
)

from playmart.llm.frames import select_texts
from playmart.llm.words import to_list_array, split_batches, lengths_to_offsets, mix64
from playmart.operators.skew import lookup_join

_LENGTH_MASK = 0xFF
_GEAR = (mix64(np.arange(256, dtype=np.uint64)) >> 32).astype(np.uint32)
_NORMALISATION = 2


@dataclass(frozen=True)
class ChunkingConfig:
    """Minimum, target and maximum chunk lengths in bytes. Only a text's last chunk can be below the minimum."""

    least: int = 12
    usual: int = 48
    most: int = 192

    def __post_init__(self) -> None:
        if not 0 < self.least < self.usual < self.most <= _LENGTH_MASK:
            raise ValueError(
                f"chunk lengths must rise, from 1 at least to {_LENGTH_MASK} at most"
            )

    def split(self, texts: list[bytes]) -> Iterator[list[bytes]]:
        """Yield the list of chunks for each text."""
        # Zero bytes contribute nothing to the rolling hash, so this padding resets it before each text.
        padding = bytes(32)
        data = padding.join([b"", *texts])
        hashes = _gear_hashes(data)
        base_threshold = 2**32 // self.usual
        strict_matches = (hashes < base_threshold // _NORMALISATION).tobytes()
        loose_matches = (hashes < base_threshold * _NORMALISATION).tobytes()
        for start, end in pairwise(
            lengths_to_offsets([len(padding) + len(text) for text in texts]).tolist()
        ):
            start, chunks = start + len(padding), []
            while start < end:
                cut = (
                    strict_matches.find(1, start + self.least - 1, start + self.usual)
                    + 1
                )
                cut = (
                    cut
                    or loose_matches.find(1, start + self.usual, start + self.most) + 1
                    or start + self.most
                )
                chunks.append(data[start : cut if cut < end else end])
                start = cut
            yield chunks


def fingerprint(
    text: Column | str, chunking: ChunkingConfig = ChunkingConfig()
) -> Column:
    """Compute the fingerprint of the full text as `array<bigint>`. Null or empty text yields an empty array."""

    @arrow_udf("array<bigint>")
    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        digest, chunk_sets = xxhash.xxh3_64_intdigest, []
        for batch in split_batches(
            [pa.record_batch({"text": texts.fill_null("").cast(pa.binary())})]
        ):
            for chunks in chunking.split(batch["text"].to_pylist()):
                entries = {
                    digest(chunk) & ~_LENGTH_MASK | len(chunk) for chunk in chunks
                }
                chunk_sets.append(
                    np.sort(
                        np.fromiter(entries, np.uint64, len(entries)).view(np.int64)
                    )
                )
        return to_list_array(
            lengths_to_offsets([len(entries) for entries in chunk_sets]),
            np.concatenate([np.zeros(0, np.int64), *chunk_sets]),
        )

    return compute_fingerprints(text)


def fingerprint_documents(
    docs: DataFrame, chunking: ChunkingConfig = ChunkingConfig()
) -> DataFrame:
    """Return `doc_id` and `fingerprint` for every row, including duplicates. Requires no shuffle."""
    return select_texts(docs).select(
        "doc_id", fingerprint("text", chunking).alias("fingerprint")
    )


def containment(query: Column, reference: Column) -> Column:
    """Return the fraction (0 to 1) of the `query` fingerprint's chunk bytes that also occur in `reference`.

    An empty query scores 1 against an empty reference and 0 against any other.
    """
    overlap_ratio = _total_chunk_bytes(
        array_intersect(query, reference)
    ) / _total_chunk_bytes(query)
    return when(size(query) > 0, overlap_ratio).otherwise(
        (size(reference) == 0).cast("double")
    )


def compute_containment(pairs: DataFrame, fingerprints: DataFrame) -> DataFrame:
    """Compute the `containment` of document `doc_id` in document `other_id` for each pair.

    The score is null if either document is missing from `fingerprints`. A document may appear in many pairs.
    """
    joined = pairs.select("doc_id", "other_id")
    for key, alias in (("doc_id", "part"), ("other_id", "whole")):
        lookup = fingerprints.select("doc_id", "fingerprint").toDF(key, alias)
        joined = lookup_join(joined, lookup, [key], "left", origin=pairs.select(key))
    score = when(
        isnotnull("part") & isnotnull("whole"), containment(col("part"), col("whole"))
    )
    return joined.select("doc_id", "other_id", score.alias("containment"))


def as_hex(chunks: Column) -> Column:
    """Format a fingerprint as a string with 16 hexadecimal digits per chunk."""
    return array_join(transform(chunks, lambda chunk: lpad(F.hex(chunk), 16, "0")), "")


def _total_chunk_bytes(chunks: Column) -> Column:
    return aggregate(
        chunks,
        lit(0).cast("bigint"),
        lambda total, chunk: total + chunk.bitwiseAND(_LENGTH_MASK),
    )


def _gear_hashes(data: bytes) -> np.ndarray:
    """Compute the 32-bit rolling hash = 2 * hash + gear[byte] at every byte, doubling the window on each pass."""
    hashes = _GEAR.take(np.frombuffer(data, np.uint8))
    for shift in (1, 2, 4, 8, 16):
        hashes[shift:] += hashes[:-shift] << shift
    return hashes
