"""A data-skipping index to find the parts of a growing table that contain given values without scanning them."""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import regexp_replace, xxhash64

from playmart.operators.sizing import is_small
from playmart.schemas import BIGINT, TEXT, TableSpec, columns
from playmart.sources.table import Table
from playmart.sources.updates import with_file_path
from playmart.sources.warehouse import Warehouse


def prune_parts_by_value(table: Table, column: str, values_df: DataFrame) -> Table:
    """Prune a table to the parts where `column` may contain a value from the single-column `values_df`.

    False positives are possible. The index table `<table>_by_<column>` stores the distinct hashes per folder,
    and each part is indexed on first lookup. Small tables skip the index because a full scan is faster.
    """
    if not table.parts or is_small(table.read()):
        return table
    hashes = values_df.select(xxhash64(*values_df.columns).alias("hash")).distinct()
    matches = (
        _refresh_index(table, column)
        .read()
        .join(hashes, "hash", "left_semi")
        .select("folder")
        .distinct()
    )
    folders = {table.root.resolve(unquote(row.folder)) for row in matches.collect()}
    path_prefixes = {
        folder[:end]
        for folder in folders
        for end, char in enumerate(f"{folder}/")
        if char == "/"
    }
    return table.only(
        part
        for part in table.parts
        if part in path_prefixes or part.rpartition("/")[0] in folders
    )


def _refresh_index(table: Table, column: str) -> Table:
    spec = TableSpec(
        f"{table.spec.name}_by_{column}", columns(folder=TEXT, hash=BIGINT)
    )
    index = Warehouse(table.root.spark, table.root.uri).create(spec)
    # Track parts by full URI, as the index rows do, so that a relocated warehouse is reindexed.
    indexed_parts = index.notes.get("indexed", [])
    unindexed = table.since(table.only(indexed_parts))
    if not unindexed.parts:
        return index
    folder = regexp_replace("file", "/[^/]*$", "")
    entries = with_file_path(unindexed.read()).select(
        folder.alias("folder"), xxhash64(column).alias("hash")
    )
    return (
        index.append(entries.distinct())
        .note("indexed", [*indexed_parts, *unindexed.parts])
        .commit()
    )
