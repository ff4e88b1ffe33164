"""Retract a bad load from the staging and star schema tables.

A staged row is a source of the dimension rows derived from it, and a play is a source of all facts with its start
time, user and session. Rows sourced only from the bad load are deleted. Facts are processed first and staging last,
which preserves referential integrity and makes an interrupted retraction safe to rerun.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if, isnull, lit, struct

from playmart.operators.merge import find_new_rows
from playmart.operators.parallel import run_concurrently
from playmart.operators.skew import lookup_join
from playmart.plans import derive
from playmart.plans.inserts import reserve_ids
from playmart.plans.staging import get_last_load_no
from playmart.schemas import (
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    STAGING_TABLES,
    STG_EVENTS,
    STG_SONGS,
    TableSpec,
)
from playmart.sources.storage import materialize, scratch_scope
from playmart.sources.table import Table
from playmart.sources.updates import rewrite_files, with_file_path
from playmart.sources.warehouse import Warehouse

# Maps each star schema table to its staging table and the projection used to match staged rows to its rows.
_SUPPORT: dict[TableSpec, tuple[TableSpec, Callable[[DataFrame], DataFrame]]] = {
    FACT_SONGPLAYS: (
        STG_EVENTS,
        lambda events: derive.logged_plays(events).select(*FACT_SONGPLAYS.key).dropna(),
    ),
    DIM_SONGS: (STG_SONGS, derive.song_rows),
    DIM_ARTISTS: (STG_SONGS, derive.artist_rows),
    DIM_USERS: (STG_EVENTS, derive.user_rows),
    DIM_TIME: (STG_EVENTS, lambda events: derive.event_times(events).dropna()),
}


@dataclass(frozen=True)
class RetractionResult:
    """The resulting table, with counts of the load's rows kept because other loads share or facts reference them."""

    table: Table
    kept_shared: int = 0
    kept_in_use: int = 0


def retract_load(warehouse: Warehouse, load_no: int) -> list[Table]:
    """Delete a load's staged rows and the star schema rows for which it is the only staged source."""
    return [result.table for result in retract(load_no, warehouse)]


def retract(load_no: int, warehouse: Warehouse) -> list[RetractionResult]:
    """Retract a load from all seven tables, with one commit per table that rewrites only the affected files.

    If a dimension key would lose all its rows while facts still reference it, all of those rows are kept.
    """
    fact_spec, *dimension_specs = _SUPPORT
    with scratch_scope():
        results = [_retract_from_star(warehouse, fact_spec, load_no)]
        results += run_concurrently(
            warehouse.spark,
            lambda spec: _retract_from_star(warehouse, spec, load_no),
            dimension_specs,
        )
    return results + [
        RetractionResult(_delete_staged_load(table, load_no))
        for table in warehouse.tables(STAGING_TABLES)
    ]


def _retract_from_star(
    warehouse: Warehouse, spec: TableSpec, load_no: int
) -> RetractionResult:
    table, (staging_spec, project) = warehouse.table(spec), _SUPPORT[spec]
    staged = warehouse.read(staging_spec)
    is_in_load = col("load_no") == load_no
    load_rows = project(staged.filter(is_in_load))
    other_rows = project(staged.filter(~is_in_load))
    # Join on a struct for null-safe equality.
    values = struct(*load_rows.columns).alias("values")
    existing = with_file_path(table.read()).select(*spec.key, "file", values)

    matched = materialize(
        lookup_join(existing, load_rows.select(values), ["values"], "left_semi")
    )
    other_values = other_rows.select(values, lit(True).alias("is_shared")).distinct()
    flagged = materialize(lookup_join(matched, other_values, ["values"], "left"))
    candidates = to_delete = flagged.filter("is_shared IS NULL")
    if spec is not FACT_SONGPLAYS:
        emptied_key_rows = find_new_rows(
            candidates, find_new_rows(existing, candidates, ["values"]), spec.key
        )
        referenced = lookup_join(
            emptied_key_rows,
            warehouse.read(FACT_SONGPLAYS),
            spec.key,
            "left_semi",
            origin=candidates,
        )
        to_delete = materialize(find_new_rows(candidates, referenced, spec.key))

    shared_count, candidate_count = flagged.agg(
        count("is_shared"), count_if(isnull("is_shared"))
    ).first()
    if deleted_count := to_delete.count():
        table = reserve_ids(table) if spec.identity else table
        table = rewrite_files(
            table,
            to_delete,
            lambda df: find_new_rows(
                df.select("*", values), to_delete, ["values"]
            ).drop("values"),
        ).commit()
    return RetractionResult(table, shared_count, candidate_count - deleted_count)


def _delete_staged_load(table: Table, load_no: int) -> Table:
    is_in_load = col("load_no") == load_no
    draft = rewrite_files(
        table,
        with_file_path(table.read()).filter(is_in_load),
        lambda df: df.filter(~is_in_load),
    )
    return (
        table
        if draft is table
        else draft.note("last_load", get_last_load_no(table)).commit()
    )
