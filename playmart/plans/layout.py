"""Cluster the star tables by their layout keys, so that artist lookups and time-range queries scan less data.

The rewrite also compacts the small files left by repeated loads.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from playmart.operators.parallel import run_concurrently
from playmart.operators.sizing import input_bytes
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAR_TABLES,
    TableSpec,
)
from playmart.sources.buckets import BucketSpec
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse

LAYOUT_KEYS = {
    DIM_SONGS: "artist_id",
    DIM_ARTISTS: "artist_id",
    DIM_USERS: None,
    DIM_TIME: "start_time",
    FACT_SONGPLAYS: "songplay_id",
}

_FEWEST_FILES = 4


def apply_layout(
    warehouse: Warehouse,
    file_bytes: int = 256 << 20,
    specs: Sequence[TableSpec] = STAR_TABLES,
) -> list[Table]:
    """Rewrite the star tables into files of about `file_bytes`, preserving every row.

    Songs and artists are bucketed identically by `artist_id`, which later loads preserve. Time and facts are range
    partitioned by their keys; fact IDs increase with each load, so their files stay in time order. Users have no key.
    """
    tables = warehouse.tables(specs)
    file_counts = {
        table.spec: max(
            _FEWEST_FILES, math.ceil(input_bytes(table.read()) / file_bytes)
        )
        for table in tables
    }

    def rewrite_table(table: Table) -> Table:
        key = LAYOUT_KEYS[table.spec]
        rows = table.read(*table.spec.audit.names)
        if key == "artist_id":
            buckets = BucketSpec(
                key,
                max(
                    count
                    for spec, count in file_counts.items()
                    if LAYOUT_KEYS[spec] == key
                ),
            )
            pending = table.note("buckets", buckets).overwrite(rows)
        else:
            pending = table.overwrite(
                rows.repartitionByRange(file_counts[table.spec], key)
                if key
                else rows.hint("rebalance")
            )
        return pending.note("same_rows_as", table.version).commit()

    return run_concurrently(warehouse.spark, rewrite_table, tables)


def latest_equivalent_version(table: Table, version: int) -> Table:
    """Return the table at `version`, advanced through any consecutive rewrites that left its rows unchanged."""
    while (
        version < table.version
        and table.as_of(version + 1).notes.get("same_rows_as") == version
    ):
        version += 1
    return table if version == table.version else table.as_of(version)


def join_songs_with_artists(songs: Table, artists: Table) -> DataFrame:
    """Join songs to artists on `artist_id`. After `apply_layout`, neither side is shuffled or broadcast."""
    joined = songs.read().hint("merge").join(artists.read(), "artist_id")
    return joined.select("song_id", "title", "year", "duration", *DIM_ARTISTS.columns)
