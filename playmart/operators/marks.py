"""Flag rows of a stored table by file position, so that selecting them involves only key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    expr,
    get,
    lit,
    map_from_entries,
    sequence,
    struct,
    transform,
    try_element_at,
    xxhash64,
)

from playmart.sources.storage import materialize

POSITION = ("_file", "_row")

_ROWS_PER_WORD = _WORDS_PER_STRETCH = 64
# 32 MB of bitmaps, covering up to 268 million rows.
_MOST_BROADCAST_STRETCHES = 1 << 16


def with_row_position(df: DataFrame) -> DataFrame:
    """Add the `POSITION` columns, which are stable across reads. Call this before any join or aggregation."""
    return df.withColumns(
        {"_file": xxhash64("_metadata.file_path"), "_row": col("_metadata.row_index")}
    )


def flag_by_position(rows: DataFrame, positions: DataFrame, name: str) -> DataFrame:
    """Replace the `POSITION` columns with a boolean column `name` that is true for rows listed in `positions`.

    Positions are encoded as bitmaps with one bit per row, each covering a fixed row range of a file. `rows` is
    shuffled only if there are too many bitmaps to broadcast, and then just once and without skew.
    """
    bitmap_index = expr(f"_row div {_ROWS_PER_WORD * _WORDS_PER_STRETCH}").alias(
        "_stretch"
    )
    word_index = (expr(f"_row div {_ROWS_PER_WORD}") % _WORDS_PER_STRETCH).cast("int")
    mask = call_function(
        "shiftleft", lit(1).cast("bigint"), (col("_row") % _ROWS_PER_WORD).cast("int")
    )
    words = positions.groupBy("_file", bitmap_index, word_index.alias("word")).agg(
        bit_or(mask).alias("bits")
    )
    word_map = map_from_entries(collect_list(struct("word", "bits"))).alias("by_word")
    dense = transform(
        sequence(lit(0), lit(_WORDS_PER_STRETCH - 1)),
        lambda i: try_element_at("by_word", i),
    )
    bitmaps = materialize(
        words.groupBy("_file", "_stretch")
        .agg(word_map)
        .withColumn("_words", dense)
        .drop("by_word")
    )

    strategy = (
        "broadcast" if bitmaps.count() <= _MOST_BROADCAST_STRETCHES else "shuffle_hash"
    )
    joined = rows.select("*", bitmap_index).join(
        bitmaps.hint(strategy), ["_file", "_stretch"], "left"
    )
    is_flagged = coalesce(get("_words", word_index).bitwiseAND(mask) != 0, lit(False))
    return joined.select(*rows.columns, is_flagged.alias(name)).drop(*POSITION)
