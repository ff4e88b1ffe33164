"""Permanent user erasure, including from the raw log so that later loads cannot restore the data.

A warehouse retains the files of earlier versions, which would still contain deleted rows. Erasure therefore writes
a new warehouse at another location, where no version or temporary file has ever contained an erased row. Once jobs
use the new warehouse, delete the old directory. Exports and streaming tables are not copied; rerun their jobs.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from playmart.operators.merge import find_new_rows
from playmart.operators.parallel import run_concurrently
from playmart.operators.sizing import repartition_small_input
from playmart.operators.skew import lookup_join
from playmart.plans.inserts import reserve_ids
from playmart.schemas import (
    BIGINT,
    DIM_USERS,
    FACT_SONGPLAYS,
    LOG_LINES,
    SONG_LINES,
    STAGING_ARCHIVE_TABLES,
    STG_EVENTS,
    WAREHOUSE_TABLES,
    TableSpec,
    columns,
)
from playmart.settings import SettingsError
from playmart.sources.mapping import PathMapping, parse_lines
from playmart.sources.storage import materialize, scratch_scope
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse

PERSONAL_TABLES = (LOG_LINES, STG_EVENTS, DIM_USERS, FACT_SONGPLAYS)

_USER_OF_LINE = PathMapping(columns(owner=BIGINT), ("$.userId",))
_LASTING_NOTES = ("next_id", "last_load", "buckets")


def erase_closed_accounts(warehouse: Warehouse, target_location: str) -> list[Table]:
    """Copy the warehouse to a new location, excluding users who have closed their accounts."""
    specs = [
        *filter(
            warehouse.has,
            (
                *WAREHOUSE_TABLES,
                *STAGING_ARCHIVE_TABLES.values(),
                LOG_LINES,
                SONG_LINES,
            ),
        )
    ]
    events = warehouse.read(STG_EVENTS)
    if STAGING_ARCHIVE_TABLES[STG_EVENTS] in specs:
        events = events.union(warehouse.read(STAGING_ARCHIVE_TABLES[STG_EVENTS]))
    return copy_without_users(
        find_closed_accounts(events),
        warehouse,
        Warehouse(warehouse.spark, target_location),
        specs,
    )


def find_closed_accounts(events: DataFrame) -> DataFrame:
    """Return the IDs of users who have ever requested account closure."""
    return events.filter(col("page") == "CloseAccount").select("userid")


def copy_without_users(
    users: DataFrame,
    warehouse: Warehouse,
    target: Warehouse,
    specs: Sequence[TableSpec],
) -> list[Table]:
    """Copy tables to the target warehouse, excluding the rows of `users`, which may hold any number of IDs.

    Rows without a user are kept, and all retained rows are unchanged. Each table is written in one commit. A rerun
    writes only the missing tables, and raises `SettingsError` if the target contains rows for these users.
    """

    def copy_table(spec: TableSpec) -> Table:
        target_table = Table.latest(target.root, spec)
        if target_table.exists:
            if not lookup_join(
                with_owner(spec, target_table.read()),
                erased_ids,
                ["owner"],
                "left_semi",
            ).isEmpty():
                raise SettingsError(
                    f"{target.location} has rows of these users; erase into a new location"
                )
            return target_table
        table = (
            reserve_ids(warehouse.table(spec))
            if spec.identity
            else warehouse.table(spec)
        )
        retained = find_new_rows(
            with_owner(spec, table.read(*spec.audit.names)), erased_ids, ["owner"]
        ).drop("owner")
        metadata = {
            name: table.notes[name] for name in _LASTING_NOTES if name in table.notes
        }
        return (
            replace(target_table, schema=table.schema, notes=metadata)
            .append(retained)
            .commit()
        )

    with scratch_scope():
        erased_ids = materialize(users.toDF("owner").dropna().distinct())
        return run_concurrently(warehouse.spark, copy_table, specs)


def with_owner(spec: TableSpec, rows: DataFrame) -> DataFrame:
    """Add each row's user ID as `owner`. Raw log lines get an owner even if their other fields are invalid."""
    if spec is LOG_LINES:
        return parse_lines(repartition_small_input(rows), _USER_OF_LINE).select(
            *rows.columns, "owner"
        )
    user_id_cols = [col(name) for name in ("userid", "user_id") if name in rows.columns]
    return rows.withColumn(
        "owner", user_id_cols[0] if user_id_cols else lit(None).cast(BIGINT)
    )
