"""Deletes and updates that leave most of a table's files untouched. Each returns an uncommitted draft."""

from __future__ import annotations

from collections.abc import Callable, Sequence, Set
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from playmart.functions.calendar import DayRange, day_of, in_date_ranges
from playmart.operators.frames import union_by_name
from playmart.sources.table import Table

Transform = Callable[[DataFrame], DataFrame]

_MOST_PARTS = 16


def with_file_path(df: DataFrame) -> DataFrame:
    """Add a `file` column with each row's source file. Must be applied before any join or aggregation."""
    return df.withColumn("file", col("_metadata.file_path"))


def delete_days(table: Table, ranges: Sequence[DayRange]) -> Table:
    """Delete the rows of a dated table that fall in any of the date ranges."""
    outside_ranges = ~in_date_ranges(day_of(table.spec.dated_by), ranges)
    return rewrite_files(
        table,
        with_file_path(table.read_days(ranges)),
        lambda rows: rows.filter(outside_ranges),
    )


def upsert(table: Table, rows: DataFrame) -> Table:
    """Upsert rows into a merge-on-read table (one with a `fold`) by appending them.

    When there are too many parts, compact from the first part that is no larger than all newer parts combined.
    A large part is thus rewritten only after as much new data has arrived, which limits write amplification.
    """
    table = table.append(rows)
    if len(table.parts) <= _MOST_PARTS:
        return table
    sizes = [sum(table.root.file_sizes(part).values()) for part in table.parts]
    compact_from = next(
        (i for i, size in enumerate(sizes) if size <= sum(sizes[i + 1 :])),
        len(sizes) - 2,
    )
    return table.only(table.parts[:compact_from]).append(
        table.root.read(table.schema, table.parts[compact_from:])
    )


def rewrite_files(table: Table, affected_rows: DataFrame, change: Transform) -> Table:
    """Apply `change` to the files listed in the `file` column of `affected_rows`, keeping all other files."""
    file_rows = affected_rows.select("file").distinct().collect() if table.parts else []
    return replace_files(
        table, {table.root.resolve(unquote(row.file)) for row in file_rows}, change
    )


def replace_files(
    table: Table, files: Set[str], change: Transform, max_files: int | None = None
) -> Table:
    """Rewrite the given files (full URIs) with `change` applied, keeping all other files.

    Files in partition folders rely on their paths for partition values, so their entire part is rewritten.
    """
    if not files:
        return table
    partitioned_files = {file for file in files if is_in_partition(table, file)}
    partitioned_parts = [
        part
        for part in table.parts
        if any(f"{file}/".startswith(f"{part}/") for file in partitioned_files)
    ]
    unpartitioned_files = files - partitioned_files
    path_groups = [[part] for part in partitioned_parts] + [sorted(unpartitioned_files)]
    affected_rows = union_by_name(
        table.only(parts).read(*table.spec.audit.names)
        for parts in path_groups
        if parts
    )
    return table.only(
        table.root.all_but(table.parts, {*partitioned_parts, *unpartitioned_files})
    ).append(change(affected_rows), max_files)


def is_in_partition(table: Table, file: str) -> bool:
    """Return whether a file is under a partition folder (`<column>=<value>`) for one of the table's columns."""
    return any(f"/{name}=" in table.root.relative(file) for name in table.spec.columns)
