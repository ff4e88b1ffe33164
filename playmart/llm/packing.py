"""Pack documents into fixed-length token sequences using Karmarkar-Karp multiway differencing."""

from __future__ import annotations

import heapq
from collections.abc import Iterable, Iterator, Mapping, Sequence
from itertools import islice, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, crc32, inline, monotonically_increasing_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from playmart.llm.frames import select_texts
from playmart.llm.tokens import CachingEncoder, BroadcastEncoder
from playmart.llm.words import split_batches

ID_TYPE = np.dtype("<u4")

# Limit the batch size: each batch is copied several times in transfer to the JVM, where it is stored off-heap.
_IDS_PER_BATCH = 1 << 17
_SEQUENCE_SCHEMA = (
    "sequence_id bigint, length bigint, ids binary,"
    " pieces array<struct<doc_id: bigint, start: bigint, length: bigint, doc_tokens: bigint, offset: bigint>>"
)


class _Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def split(self) -> list[_Piece]:
        """Split into two unequal parts, so that equal-length pieces produce a variety of lengths."""
        split_at = -(-3 * len(self.ids) // 8)
        parts = self._replace(ids=self.ids[:split_at]), self._replace(
            start=self.start + split_at, ids=self.ids[split_at:]
        )
        return [part for part in parts if len(part.ids)]


class _Bin(NamedTuple):
    load: int
    items: tuple[int, ...]


def pack_sequences(
    docs: DataFrame,
    capacity: int = 2048,
    eos_id: int = 1,
    most_padding: float = 0.02,
    pool_size: int = 4096,
    vocabulary: str | None = None,
) -> DataFrame:
    """Tokenize each document, append `eos_id`, and pack the results into sequences of at most `capacity` tokens.

    Documents longer than `capacity` are split into full-length pieces and a remainder. Shorter ones are split only
    if the padding fraction would otherwise exceed `most_padding`. Each task packs its own partition,
    `pool_size` pieces at a time, so tokens are never shuffled and memory use does not grow with the input.

    Returns one row per sequence: `sequence_id` (unique but not consecutive), `length`, `ids` (unpadded token ids
    serialized as `ID_TYPE`) and `pieces`. Each piece records its `offset` in the sequence, its `doc_id`, its `start`
    in that document, its `length` and the document's total token count, `doc_tokens`.

    Null or empty text produces only `eos_id`. All rows are packed, including duplicates and rows with a null id.
    Empty input produces no sequences.
    """
    if capacity < 1 or pool_size < 1 or most_padding <= 0:
        raise ValueError("capacity, most_padding and pool_size must be positive")
    broadcast_encoder = BroadcastEncoder(docs.sparkSession, vocabulary)
    schema = StructType.fromDDL(_SEQUENCE_SCHEMA)
    arrow_schema = to_arrow_schema(schema)
    rows_per_batch = max(1, _IDS_PER_BATCH // capacity)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = _pieces(batches, broadcast_encoder.value, capacity, eos_id)
        sequences = _generate_sequences(pieces, capacity, most_padding, pool_size)
        while batch := list(islice(sequences, rows_per_batch)):
            yield pa.RecordBatch.from_pylist(batch, arrow_schema)

    # Sort within partitions so that task retries produce the same sequences and sequence ids.
    sorted_df = select_texts(docs).sortWithinPartitions("doc_id", "text")
    return sorted_df.mapInArrow(pack_partition, schema).withColumn(
        "sequence_id", monotonically_increasing_id()
    )


def unpack_sequences(sequences_df: DataFrame) -> DataFrame:
    """Explode packed sequences into one row per piece, with its slice of `ids` and an `ids_crc32` checksum."""
    pieces = sequences_df.select("sequence_id", "ids", inline("pieces"))
    pieces = pieces.withColumn(
        "ids",
        col("ids").substr(
            _token_count_to_bytes("offset") + 1, _token_count_to_bytes("length")
        ),
    )
    checksum = crc32("ids").alias("ids_crc32")
    return pieces.select(
        "doc_id",
        "start",
        "length",
        checksum,
        "doc_tokens",
        "sequence_id",
        "offset",
        "ids",
    )


def pack_bins(lengths: Sequence[int], capacity: int) -> list[tuple[int, ...]]:
    """Pack items into few bins of size `capacity` and return each bin's item indices. No length may exceed `capacity`.

    Differencing starts from the lower bound on the bin count. While any bin overflows, the fuller half of the bins
    that fit are closed and the remaining items are rebalanced, adding bins if needed.
    """
    closed_bins = [(item,) for item, length in enumerate(lengths) if length == capacity]
    remaining = {
        item: length for item, length in enumerate(lengths) if length < capacity
    }
    num_bins = 0
    while remaining:
        num_bins = max(num_bins, -(-sum(remaining.values()) // capacity))
        bins = balance_bins(remaining, num_bins)
        if max(bins).load > capacity:
            feasible_bins = sorted(bin_ for bin_ in bins if bin_.load <= capacity)
            bins = feasible_bins[len(feasible_bins) // 2 :]
        num_bins = num_bins - len(bins) if bins else num_bins + 1
        for bin_ in bins:
            closed_bins.append(bin_.items)
            for item in bin_.items:
                del remaining[item]
    return closed_bins


def balance_bins(lengths: Mapping[int, int], num_bins: int) -> list[_Bin]:
    """Partition items into at most `num_bins` bins of near-equal load using the largest differencing method.

    Each item starts as its own partial partition. The two partitions with the largest spread between maximum and
    minimum load are merged repeatedly, pairing heavier bins with lighter ones so that the imbalances cancel.
    Each partition is a heap of its non-empty bins, so a merge combines only those that cannot pair with an empty bin.
    """
    partitions = [
        (-length, item, length, [_Bin(length, (item,))])
        for item, length in lengths.items()
    ]
    heapq.heapify(partitions)
    while len(partitions) > 1:
        (_, partition_id, max_load, first), (_, _, other_max_load, second) = (
            heapq.heappop(partitions),
            heapq.heappop(partitions),
        )
        smaller, larger = sorted((first, second), key=len)
        overlap = range(len(smaller) + len(larger) - num_bins)
        ascending, descending = [heapq.heappop(larger) for _ in overlap], [
            heapq.heappop(smaller) for _ in overlap
        ][::-1]
        merged_bins = [
            _Bin(a.load + b.load, a.items + b.items)
            for a, b in zip(ascending, descending)
        ]
        for bin_ in smaller + merged_bins:
            heapq.heappush(larger, bin_)
        max_load = max(max_load, other_max_load, *(bin_.load for bin_ in merged_bins))
        min_load = larger[0].load if len(larger) == num_bins else 0
        heapq.heappush(
            partitions, (min_load - max_load, partition_id, max_load, larger)
        )
    return partitions[0][3]


def _pieces(
    batches: Iterable[pa.RecordBatch],
    encoder: CachingEncoder,
    capacity: int,
    eos_id: int,
) -> Iterator[_Piece]:
    for batch in split_batches(batches):
        ids, offsets = encoder.encode(batch["text"])
        ids = np.insert(ids.astype(ID_TYPE), offsets[1:], eos_id)
        # Arrow's memory pool retains freed memory, including from earlier steps that ran in the same worker.
        pa.default_memory_pool().release_unused()
        bounds = (offsets + np.arange(len(offsets))).tolist()
        for doc_id, (doc_start, doc_end) in zip(
            batch["doc_id"].to_pylist(), pairwise(bounds)
        ):
            for start in range(doc_start, doc_end, capacity):
                yield _Piece(
                    doc_id,
                    start - doc_start,
                    doc_end - doc_start,
                    ids[start : min(start + capacity, doc_end)],
                )


def _generate_sequences(
    pieces: Iterator[_Piece], capacity: int, most_padding: float, pool_size: int
) -> Iterator[dict]:
    """Yield packed sequences one pool at a time, releasing each pool before loading the next."""
    while pool := list(islice(pieces, pool_size)):
        yield from map(_build_sequence, _pack_pool(pool, capacity, most_padding))
        pool.clear()


def _pack_pool(
    pool: list[_Piece], capacity: int, most_padding: float
) -> Iterator[list[_Piece]]:
    """Yield each sequence's pieces. While padding is too high, split each underfilled bin's longest piece and repack."""
    while pool:
        lengths, next_pool = [len(piece.ids) for piece in pool], []
        bins = pack_bins(lengths, capacity)
        # Exclude one bin from the padding limit, since any packing can leave its last bin nearly empty.
        is_within_limit = sum(lengths) >= (1 - most_padding) * capacity * (
            len(bins) - 1
        )
        for items in bins:
            if (
                is_within_limit
                or sum(lengths[item] for item in items) >= (1 - most_padding) * capacity
            ):
                yield [pool[item] for item in items]
            else:
                *others, longest = (
                    pool[item] for item in sorted(items, key=lengths.__getitem__)
                )
                next_pool += [*others, *longest.split()]
        pool = next_pool


def _build_sequence(pieces: Sequence[_Piece]) -> dict:
    piece_metadata, offset = [], 0
    for piece in pieces:
        piece_metadata.append(
            (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, offset)
        )
        offset += len(piece.ids)
    return {
        "length": offset,
        "ids": b"".join(piece.ids.tobytes() for piece in pieces),
        "pieces": piece_metadata,
    }


def _token_count_to_bytes(col_name: str) -> Column:
    return (col(col_name) * ID_TYPE.itemsize).cast("int")
