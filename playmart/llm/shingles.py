"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Similar sets have a small Hamming distance. The shingle hash space is partitioned into parts, each with three cells.
Every pair of cells in a part yields one signature: a hash of the set's shingles in those cells. One or two mismatched
signatures in a part imply at least one differing shingle there, and three imply at least two. If the number of parts
exceeds half the maximum allowed distance, similar sets are guaranteed to share a signature.

The number of parts depends on the set's size band. A set that could match one in the next band gets signatures in both.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, explode

from playmart.llm.words import (
    Words,
    to_list_array,
    ngram_hashes,
    lengths_to_offsets,
    mix64,
)

CELLS_PER_PART = 3

_PART_HEADROOM_FACTOR = 1.25
_MIN_BAND_RATIO = 1.2
_MATRIX_CELLS = 1 << 22


@dataclass(frozen=True)
class SimilarityConfig:
    """Near-duplicate settings. Two texts match if their shingle sets have Jaccard similarity >= `percent` / 100.

    A shingle is an n-gram of `shingle_words` words with ASCII letters lowercased. A shorter text forms a single
    shingle, and a text with no words has no shingles and never matches.
    """

    shingle_words: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingle_words must be positive, and percent from 1 to 100"
            )

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles as sorted unsigned 64-bit hashes."""
        words = Words.of(pc.ascii_lower(texts))
        hashes = words.hashes()
        ngrams = ngram_hashes(hashes, self.shingle_words)
        for start, end in pairwise(words.offsets.tolist()):
            if end - start < self.shingle_words:
                yield ngram_hashes(hashes[start:end], max(1, end - start))
            else:
                shingles = np.sort(ngrams[start : end - self.shingle_words + 1])
                yield shingles[np.concatenate(([True], shingles[1:] != shingles[:-1]))]

    def most_differences(self, size: int) -> int:
        """Return the maximum Hamming distance between a set of this size and any matching set."""
        return size * (100 - self.percent) // self.percent

    def signatures(self, shingles: np.ndarray) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (band, slack, signatures) for each of a set's size bands, with signatures ordered by part.

        The slack is the amount by which the distance implied by mismatching every signature exceeds the maximum allowed.
        """
        max_distance = self.most_differences(len(shingles))
        if not max_distance:
            return
        prefix_sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(shingles)))
        for band in {
            bisect_right(self._band_ends, size)
            for size in (len(shingles), len(shingles) + max_distance)
        }:
            num_parts = math.ceil(
                _PART_HEADROOM_FACTOR
                * (self.most_differences(self._band_ends[band] - 1) + 1)
                / 2
            )
            cell_ids = np.arange(num_parts * CELLS_PER_PART, dtype=np.uint64)
            bounds = np.append(
                np.searchsorted(shingles, cell_ids * (2**64 // len(cell_ids))),
                len(shingles),
            )
            cell_sums = np.diff(prefix_sums[bounds]).reshape(num_parts, CELLS_PER_PART)
            pair_sums = cell_sums.sum(axis=1, keepdims=True) - cell_sums
            yield band, 2 * num_parts - max_distance, pair_sums.ravel() + mix64(
                cell_ids + (band << 40)
            )

    def roots(self, sets: Sequence[np.ndarray]) -> np.ndarray:
        """Return the lowest index in each set's connected component of the similarity graph.

        All pairs are compared, so the number of sets must be bounded.
        """
        sizes = np.array([len(shingles) for shingles in sets])
        intersections = _intersection_sizes(sets)
        is_similar = 100 * intersections >= self.percent * (
            sizes[:, None] + sizes - intersections
        )
        roots = np.arange(len(sets))
        while (
            (neighbour_roots := np.where(is_similar, roots, roots[:, None]).min(axis=1))
            < roots
        ).any():
            roots = np.minimum(roots, neighbour_roots)
            roots = roots[roots]
        return roots

    @cached_property
    def _band_ends(self) -> list[int]:
        ends = [2]
        ratio = max((100 / self.percent) ** 2, _MIN_BAND_RATIO)
        while ends[-1] < 2**40:
            ends.append(int(ends[-1] * ratio) + 1)
        return ends


def to_signed_hash_lists(arrays: Sequence[np.ndarray]) -> pa.ListArray:
    """Convert arrays of unsigned hashes to an Arrow list array, reinterpreting the values as int64."""
    return to_list_array(
        lengths_to_offsets([len(hashes) for hashes in arrays]),
        np.concatenate(arrays).view(np.int64),
    )


def count_exclusive_shingles(sets_df: DataFrame) -> DataFrame:
    """Count the `shingles` that appear in no other row, as `own` per `doc_id`. Documents with none are omitted."""
    by_shingle = sets_df.select("doc_id", explode("shingles").alias("shingle")).groupBy(
        "shingle"
    )
    exclusive_df = by_shingle.agg(
        F.min("doc_id").alias("doc_id"), count("*").alias("holders")
    ).filter("holders = 1")
    return exclusive_df.groupBy("doc_id").agg(count("*").alias("own"))


def _intersection_sizes(sets: Sequence[np.ndarray]) -> np.ndarray:
    """Compute the intersection size for each pair of different sets by multiplying blocks of the incidence matrix."""
    _, columns, counts = np.unique(
        np.concatenate(sets), return_inverse=True, return_counts=True
    )
    is_shared = counts > 1
    rows = np.repeat(np.arange(len(sets)), [len(shingles) for shingles in sets])[
        is_shared[columns]
    ]
    columns = (np.cumsum(is_shared) - 1)[columns[is_shared[columns]]]

    intersections = np.zeros((len(sets), len(sets)), np.int64)
    num_shared = is_shared.sum()
    block_width = _MATRIX_CELLS // len(sets)
    for start in range(0, num_shared, block_width):
        incidence = np.zeros(
            (len(sets), min(block_width, num_shared - start)), np.float32
        )
        in_block = (start <= columns) & (columns < start + block_width)
        incidence[rows[in_block], columns[in_block] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
