"""Strategies for merging staged rows into a target: insert if absent, replace by key and update.

Null keys never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from playmart.operators.sizing import is_small
from playmart.operators.skew import HotKeySource, lookup_join


def find_new_rows(
    staged: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    origin: HotKeySource = None,
) -> DataFrame:
    """Return the staged rows whose key is not in the target. Appending them gives first-write-wins semantics.

    `origin` is forwarded to `lookup_join`.
    """
    return lookup_join(staged, target, keys, "left_anti", origin).select(staged.columns)


def find_new_rows_by_time(
    staged: DataFrame,
    target: DataFrame,
    keys: Sequence[str],
    time_col: str,
    origin: HotKeySource = None,
) -> DataFrame:
    """Like `find_new_rows`, optimized for keys that include `time_col`.

    Most rows in a batch are past the target's high-water mark. They cannot be in the target, so they skip the shuffle.
    """
    if is_small(target):
        return find_new_rows(staged, target, keys, origin)
    # Collect the timestamp as a string to avoid conversion to Python's time zone.
    high_water_mark = target.agg(F.max(time_col).cast("string")).first()[0]
    may_exist = col(time_col) <= lit(high_water_mark).cast(
        target.schema[time_col].dataType
    )
    new_rows = staged.filter(~may_exist.eqNullSafe(True))
    return new_rows.unionByName(
        find_new_rows(staged.filter(may_exist), target, keys, origin)
    )


def replace_by_key(
    target: DataFrame, staged: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Upsert by key: return all staged rows plus the target rows whose key is not staged."""
    return find_new_rows(target, staged, keys).unionByName(staged)


def update_from(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Apply `changes` by key and return every target row with a `matched` flag.

    `changes` must have one row per key. Its values overwrite the target's even when they are null.
    """
    update_cols = [name for name in changes.columns if name not in keys]
    joined = lookup_join(
        target, changes.select(*keys, struct(*update_cols).alias("_new")), keys, "left"
    )
    matched = col("_new").isNotNull()
    updates = {
        name: when(matched, col("_new")[name]).otherwise(col(name))
        for name in update_cols
    }
    return joined.withColumns(updates).select(*target.columns, matched.alias("matched"))
