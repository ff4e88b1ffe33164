"""Compact the small files that a table accumulates with every commit."""

from __future__ import annotations

import math

from playmart.plans.known_tables import KNOWN_TABLES
from playmart.sources.table import MissingTableError, Table
from playmart.sources.updates import is_in_partition, replace_files
from playmart.sources.warehouse import Warehouse


def combine_files(
    warehouse: Warehouse, table: str | None = None, target_file_bytes: int = 128 << 20
) -> list[Table]:
    """Compact small files in the named table, or in all tables including streaming ones. Rows are unchanged."""
    selected = [
        stored
        for stored in warehouse.stored_tables(KNOWN_TABLES)
        if table in (None, stored.spec.name)
    ]
    if table and not selected:
        raise MissingTableError(f"there is no table {table} in {warehouse.location}")
    return [compact_table(stored, target_file_bytes) for stored in selected]


def compact_table(table: Table, target_file_bytes: int) -> Table:
    """Compact files under half of `target_file_bytes` into as few target-sized files as possible, in one commit.

    Larger files are rewritten only if they are in partition directories, and bucketing is preserved. Tables with
    a plain layout are not shuffled. A merge or stream that had caught up with the table resumes from the same
    position. Tables that are only ever written in full are skipped.
    """
    sizes = get_data_file_sizes(table)
    small_files = {file for file, size in sizes.items() if size < target_file_bytes / 2}
    if len(small_files) < 2 or table.spec.folder_by:
        return table
    to_rewrite = small_files | {file for file in sizes if is_in_partition(table, file)}
    draft = replace_files(
        table,
        to_rewrite,
        lambda df: df,
        math.ceil(sum(map(sizes.get, to_rewrite)) / target_file_bytes),
    )
    return draft.note("same_rows_as", table.version).commit()


def get_data_file_sizes(table: Table) -> dict[str, int]:
    """Return the size in bytes of each Parquet file in the table, keyed by full URI."""
    listings = (table.root.file_sizes(part).items() for part in table.parts)
    return {
        file: size
        for listing in listings
        for file, size in listing
        if not file.rpartition("/")[2].startswith(("_", "."))
    }
