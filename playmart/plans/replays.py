"""Replay a warehouse's load history on scratch copies: incrementally, in strict mode, or with an interruption.

Replays show what a rebuild would produce, which loads strict mode would have rejected, and
whether an interrupted merge recovers. The warehouse at `location` is never modified.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from playmart.operators.constraints import MissingValueError
from playmart.operators.frames import union_by_name
from playmart.operators.parallel import run_concurrently
from playmart.plans import star
from playmart.plans.audit import count_rows_by_version
from playmart.plans.loads import get_star_loads
from playmart.plans.staging import RejectedLineError, write_pending_load
from playmart.schemas import (
    DIM_TIME,
    FACT_SONGPLAYS,
    INT,
    STAGING_TABLES,
    STAR_TABLES,
    TableSpec,
)
from playmart.sources.feeds import FEEDS, read_archived_feeds
from playmart.sources.storage import materialize
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Maps each staging table to the Parquet directory that holds its rows for one load.
Delivery = dict[TableSpec, str]


def incremental_loads(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the star schema with one merge per staged load and return the facts, with the load as `added_in`.

    Staging accumulates, so a late-arriving song creates facts for earlier plays.
    """
    rebuilt = Warehouse.scratch(spark).create_all()
    facts = rebuilt.table(FACT_SONGPLAYS)
    increments = [facts.read().withColumn("added_in", lit(None).cast(INT))]
    for load_no, load_paths in _split_deliveries(Warehouse(spark, location), rebuilt):
        _stage_delivery(rebuilt, load_paths)
        star.merge(rebuilt)
        previous_facts = facts
        facts = rebuilt.table(FACT_SONGPLAYS)
        increments.append(
            facts.since(previous_facts).read().withColumn("added_in", lit(load_no))
        )
    return union_by_name(increments)


def merge_all_or_nothing(spark: SparkSession, location: str) -> DataFrame:
    """Merge each staged load independently in strict mode and return the `status` of each target table."""
    warehouse = Warehouse(spark, location)

    def try_merge_load(load: tuple[int, Delivery]) -> list[tuple[int, str, str]]:
        load_no, load_paths = load
        clone = warehouse.clone(STAR_TABLES).create_all()
        failed_table = None
        _stage_delivery(clone, load_paths)
        try:
            star.merge(clone, strict=True)
        except MissingValueError as error:
            log.warning("load %d: %s", load_no, error)
            failed_table = error.table
        return list(
            _step_statuses(load_no, [spec.name for spec in STAR_TABLES], failed_table)
        )

    results = run_concurrently(
        spark, try_merge_load, _split_deliveries(warehouse, Warehouse.scratch(spark))
    )
    return _create_status_df(
        spark, "table_name", [row for statuses in results for row in statuses]
    )


def stage_all_or_nothing(spark: SparkSession, location: str) -> DataFrame:
    """Stage each archived load in strict mode and return the `status` and `rows_staged` of each feed."""
    scratch = Warehouse.scratch(spark).create_all()
    pending_load = write_pending_load(scratch, read_archived_feeds(spark, location))
    pending_load.error_table().commit()
    statuses = []
    for load_no in pending_load.loads:
        failed_feed = None
        try:
            pending_load.commit(FEEDS, load_no, strict=True)
        except RejectedLineError as error:
            log.warning("load %d: %s", load_no, error)
            failed_feed = error.feed
        statuses += _step_statuses(load_no, [feed.name for feed in FEEDS], failed_feed)

    staged = (
        scratch.read(feed.staging).select("load_no", lit(feed.name).alias("feed"))
        for feed in FEEDS
    )
    counts = union_by_name(staged).groupBy("load_no", "feed").count()
    return (
        _create_status_df(spark, "feed", statuses)
        .join(counts, ["load_no", "feed"], "left")
        .select(
            "load_no", "feed", "status", coalesce("count", lit(0)).alias("rows_staged")
        )
    )


def resume_after_stop(
    spark: SparkSession, location: str, stop_at: TableSpec = DIM_TIME
) -> DataFrame:
    """Simulate a merge failure and return each target's row count before it, at the failure and after the restart.

    The merge is aborted after the new rows of `stop_at` are written but before they are committed.
    """
    clone = Warehouse(spark, location).clone()
    before = clone.tables(STAR_TABLES)
    for draft in star.iter_drafts(
        clone, get_star_loads()[: STAR_TABLES.index(stop_at) + 1]
    ):
        if draft.spec is not stop_at:
            draft.commit()
    counts_at_stop = materialize(
        count_rows_by_version(
            rows_before=before, rows_at_stop=clone.tables(STAR_TABLES)
        )
    )

    restarted = Warehouse(spark, clone.location)
    star.merge(restarted)
    return counts_at_stop.join(
        count_rows_by_version(rows_after=restarted.tables(STAR_TABLES)), "table_name"
    )


def _split_deliveries(
    source: Warehouse, target: Warehouse
) -> list[tuple[int, Delivery]]:
    """Partition each staging table by load in a single pass and return the paths sorted by load number."""
    paths_by_load: dict[int, Delivery] = defaultdict(dict)
    for spec in STAGING_TABLES:
        output = target.root.write(
            "deliveries/data",
            source.read(spec).withColumn("load", col("load_no")),
            "load",
        )
        for path in output.folders("load=*"):
            paths_by_load[int(path.rpartition("=")[2])][spec] = path
    return sorted(paths_by_load.items())


def _stage_delivery(warehouse: Warehouse, load_paths: Delivery) -> None:
    for spec, path in load_paths.items():
        warehouse.table(spec).attach(path).commit()


def _step_statuses(
    load_no: int, steps: Sequence[str], failed_step: str | None
) -> Iterator[tuple[int, str, str]]:
    failed_index = steps.index(failed_step) if failed_step else len(steps)
    for index, step in enumerate(steps):
        yield load_no, step, (
            "committed"
            if index < failed_index
            else "failed" if index == failed_index else "not_run"
        )


def _create_status_df(
    spark: SparkSession, step: str, rows: Sequence[tuple[int, str, str]]
) -> DataFrame:
    schema = pa.schema(
        {"load_no": pa.int32(), step: pa.string(), "status": pa.string()}
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    )
