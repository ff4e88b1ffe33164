"""Inserts into star schema tables: NOT NULL checks, surrogate keys and quarantined rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, monotonically_increasing_id, when
from pyspark.sql.types import StructType

from playmart.functions.calendar import DayRange, covering_ranges, day_of
from playmart.operators.constraints import first_missing_column, validate_not_null
from playmart.operators.sizing import input_bytes, is_small
from playmart.schemas import TEXT, columns
from playmart.sources.table import Table
from playmart.sources.updates import rewrite_files, with_file_path


def insert(table: Table, rows: DataFrame, strict: bool = False) -> Table:
    """Append rows and return the uncommitted table, assigning surrogate keys if it has an identity column.

    If `strict`, a row missing a required value raises `MissingValueError` before anything is written.
    Otherwise it is quarantined. Valid and quarantined rows are written in one pass and share one commit.
    """
    spec = table.spec
    if strict:
        validate_not_null(rows, spec)
    if spec.identity:
        table = reserve_ids(table)
        rows = rows.withColumn(
            spec.identity, monotonically_increasing_id() + table.notes["next_id"]
        )
    checked = rows.withColumn("missing_column", first_missing_column(spec))
    output = table.write(
        checked.withColumn("complete", col("missing_column").isNull()), "complete"
    )
    if not output.folders("complete=*"):
        output.discard()
        return table

    inserted = table.only(output.folders("complete=true"))
    if spec.identity and inserted.parts:
        min_id, max_id = (
            inserted.read().agg(F.min(spec.identity), F.max(spec.identity)).first()
        )
        if min_id < table.notes["next_id"]:
            raise OverflowError(f"{spec.name} has used up its ids")
        if table.notes["next_id"] == 0 < min_id:
            inserted = _ensure_ids_start_at_zero(inserted, min_id)
        table = table.note("next_id", max_id + 1)
    quarantine_parts = map(
        table.root.relative,
        [*list_quarantine_parts(table), *output.folders("complete=false")],
    )
    return table.attach(*inserted.parts).note("set_aside", list(quarantine_parts))


def reserve_ids(table: Table) -> Table:
    """Record the next unused ID in the table metadata, so that the IDs of deleted rows are never reused.

    Each task assigns IDs from its own range above that value, as the last step before writing.
    This needs no shuffle and keeps IDs unique across task retries, but leaves gaps.
    """
    if "next_id" not in table.notes:
        max_id = (
            table.read().agg(F.max(table.spec.identity)).first()[0]
            if table.parts
            else None
        )
        table = table.note("next_id", 0 if max_id is None else max_id + 1)
    return table


def read_quarantined_rows(table: Table) -> DataFrame:
    """Read a table's quarantined rows, each with its first `missing_column`."""
    return table.root.read(
        StructType([*table.schema, *columns(missing_column=TEXT)]),
        list_quarantine_parts(table),
    )


def list_quarantine_parts(table: Table) -> list[str]:
    """List the directories that contain a table's quarantined rows."""
    return [table.root.resolve(part) for part in table.notes.get("set_aside", ())]


def read_overlapping_days(table: Table, rows: DataFrame) -> DataFrame:
    """Read the part of a dated table that could contain duplicates of `rows`, covering at least their dates.

    A batch spans few days, so comparing it with the table does not require scanning or shuffling the full history.
    Finding the dates costs a pass over `rows`, which is only worthwhile when the table is the larger of the two.
    """
    existing = table.read()
    if is_small(existing) or input_bytes(existing) <= input_bytes(rows):
        return existing
    return table.read_days(affected_day_ranges(rows, table.spec.dated_by))


def affected_day_ranges(rows: DataFrame, time_col: str) -> list[DayRange]:
    """Return a small set of date ranges that covers every value of `time_col`."""
    # Event times have 13 digits at most, so there are fewer than 232,000 days to collect.
    days = rows.select(day_of(time_col)).distinct().collect()
    return covering_ranges(day for (day,) in days if day)


def _ensure_ids_start_at_zero(inserted: Table, min_id: int) -> Table:
    """Change the lowest ID to 0 by rewriting one file. Needed when the first task inserted no rows."""
    id_col = col(inserted.spec.identity)
    new_id = when(id_col == min_id, 0).otherwise(id_col)
    min_id_row = with_file_path(inserted.read()).filter(id_col == min_id)
    return rewrite_files(
        inserted, min_id_row, lambda df: df.withColumn(inserted.spec.identity, new_id)
    )
