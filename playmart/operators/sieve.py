"""A fixed-size Bloom filter that drops non-matching rows before a join's shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

from playmart.operators.sizing import input_bytes

# An 8 MB filter has a false positive rate of about 1% at five million keys.
_BLOOM_FILTER_WORDS = 1 << 20
_MAX_KEY_INPUT_BYTES = 128 << 20


def apply_bloom_filter(
    probe_df: DataFrame, build_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of `probe_df` whose key is in `build_df`, plus false positives. `probe_df` is not shuffled.

    Each key sets three bits in one of `_BLOOM_FILTER_WORDS` words, so the broadcast is bounded for any number of keys.
    If `build_df` is large enough to saturate the filter, it is not scanned and `probe_df` is returned unfiltered.
    """
    if input_bytes(build_df) > _MAX_KEY_INPUT_BYTES:
        return probe_df
    key_types = [probe_df.schema[key].dataType for key in keys]
    key_hash = xxhash64(
        *(col(key).try_cast(key_type) for key, key_type in zip(keys, key_types))
    )
    word_index = pmod(key_hash, lit(_BLOOM_FILTER_WORDS))
    mask = (
        _bit_mask(key_hash, 32)
        .bitwiseOR(_bit_mask(key_hash, 40))
        .bitwiseOR(_bit_mask(key_hash, 48))
    )
    bloom_filter = build_df.groupBy(word_index.alias("_word")).agg(
        bit_or(mask).alias("_bits")
    )
    might_contain = (word_index == col("_word")) & (
        col("_bits").bitwiseAND(mask) == mask
    )
    return probe_df.join(broadcast(bloom_filter), might_contain, "left_semi")


def _bit_mask(key_hash: Column, offset: int) -> Column:
    bit_index = shiftright(key_hash, offset).bitwiseAND(63).cast("int")
    return call_function("shiftleft", lit(1).cast("bigint"), bit_index)
