"""Warehouse audits: row counts per table and per feed file, and unreferenced data paths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when

from playmart.operators.frames import union_by_name
from playmart.plans.inserts import read_quarantined_rows, list_quarantine_parts
from playmart.schemas import FEED_REJECTS, STAR_TABLES
from playmart.sources.feeds import LOG_FEED, SONG_FEED
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse


def count_rows_by_version(**snapshots: Sequence[Table]) -> DataFrame:
    """Count the rows of the given table versions, with one row per `table_name` and one column per keyword.

    A plain count reads only the Parquet footers, not the column data.
    """
    counts = union_by_name(
        table.read().selectExpr(
            f"'{table.spec.name}' AS table_name",
            f"'{label}' AS moment",
            "count(*) AS total",
        )
        for label, tables in snapshots.items()
        for table in tables
    )
    count_cols = [
        F.max(when(col("moment") == label, col("total"))).alias(label)
        for label in snapshots
    ]
    return counts.groupBy("table_name").agg(*count_cols)


def table_row_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the committed rows in each staging and star table, as a first sanity check after a load."""
    return count_rows_by_version(row_count=Warehouse(spark, location).tables())


def set_aside_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows quarantined by merges, grouped by target table and first missing required column."""
    quarantined = union_by_name(
        read_quarantined_rows(table).select(
            lit(table.spec.name).alias("table_name"), "missing_column"
        )
        for table in Warehouse(spark, location).tables(STAR_TABLES)
    )
    return quarantined.groupBy("table_name", "missing_column").agg(
        count("*").alias("row_count")
    )


def file_counts(spark: SparkSession, location: str) -> DataFrame:
    """Count the staged rows, rejected lines and rows with a user or song ID for each staged feed file."""
    warehouse = Warehouse(spark, location)
    staged = (
        warehouse.table(feed.staging)
        .read("file_path")
        .select(
            lit(feed.name).alias("feed"),
            "file_path",
            col(id_col).isNotNull().alias("has_id"),
        )
        for feed, id_col in ((LOG_FEED, "userid"), (SONG_FEED, "song_id"))
    )
    rejected = (
        [warehouse.read(FEED_REJECTS).select("feed", "file_path")]
        if warehouse.has(FEED_REJECTS)
        else []
    )
    lines = union_by_name([*staged, *rejected])
    return lines.groupBy("feed", "file_path").agg(
        count("has_id").alias("rows_staged"),
        count_if(col("has_id").isNull()).alias("lines_rejected"),
        count_if("has_id").alias("rows_with_id"),
    )


def unused_paths(warehouse: Warehouse) -> list[str]:
    """List the data paths that no table currently references, left by earlier versions or uncommitted writes.

    The library never deletes them. They are safe to delete when no job is running and all streams have caught up.
    """
    parts = {
        part
        for table in warehouse.stored_tables()
        for part in (*table.parts, *list_quarantine_parts(table))
    }
    # Every write goes to its own directory, `<table>/data/<unique name>`.
    return sorted(warehouse.root.all_but(warehouse.root.glob("*/data/*"), parts))
