"""Batch load entry points. Each reads its locations from `Settings` and returns an audit DataFrame."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from playmart.plans import star
from playmart.plans.audit import count_rows_by_version
from playmart.plans.loads import get_star_loads
from playmart.plans.staging import PendingLoad, write_pending_load
from playmart.schemas import STAR_TABLES
from playmart.settings import Settings
from playmart.sources.feeds import FEEDS, Feed, read_feeds
from playmart.sources.mapping import ACCEPTED, BLANK, REJECTED
from playmart.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def reset(spark: SparkSession, settings: Settings) -> DataFrame:
    """Drop the staging and star schema tables and recreate them empty."""
    return count_rows_by_version(
        rows_after=Warehouse(spark, settings.warehouse).reset().tables()
    )


def create(spark: SparkSession, settings: Settings) -> DataFrame:
    """Create the staging and star schema tables if they do not exist."""
    return count_rows_by_version(
        rows_after=Warehouse(spark, settings.warehouse).create_all().tables()
    )


def stage(
    spark: SparkSession, settings: Settings, feeds: Sequence[Feed] = FEEDS
) -> DataFrame:
    """Append every file in the feed directories to staging, with one commit per feed.

    Staging is never truncated or deduplicated, so previously staged files are staged again. To stage each
    file once, use `playmart.streaming.feeds` instead.
    """
    warehouse = Warehouse(spark, settings.warehouse)
    specs = [feed.staging for feed in feeds]
    before = warehouse.tables(specs)
    pending_load = write_pending_load(warehouse, read_feeds(spark, settings, feeds))
    pending_load.error_table().commit()
    pending_load.commit(feeds, strict=settings.strict)
    return count_rows_by_version(
        rows_before=before, rows_after=warehouse.tables(specs)
    ).select(
        "table_name",
        "rows_before",
        _line_count_column(pending_load, BLANK).alias("lines_blank"),
        _line_count_column(pending_load, REJECTED).alias("lines_rejected"),
        _line_count_column(pending_load, ACCEPTED).alias("rows_added"),
        "rows_after",
    )


def _line_count_column(pending_load: PendingLoad, parse_status: str) -> Column:
    table_names, counts = zip(
        *((feed.staging.name, pending_load.lines(feed, parse_status)) for feed in FEEDS)
    )
    return map_from_arrays(lit(list(table_names)), lit(list(counts)))[
        col("table_name")
    ].cast("bigint")


def merge(spark: SparkSession, settings: Settings) -> DataFrame:
    """Merge staging into the song, artist, user, time and songplay tables. Also resumes an interrupted merge."""
    warehouse = Warehouse(spark, settings.warehouse)
    before = warehouse.tables(STAR_TABLES)
    star.merge(warehouse, get_star_loads(settings.keep_user_names), settings.strict)
    return count_rows_by_version(
        rows_before=before, rows_after=warehouse.tables(STAR_TABLES)
    )


def load(spark: SparkSession, settings: Settings) -> DataFrame:
    """Stage both feeds, log the staging counts and merge everything into the star schema."""
    warehouse = Warehouse(spark, settings.warehouse)
    before = warehouse.tables()
    for audit_row in stage(spark, settings).collect():
        log.info("staged %s", audit_row.asDict())
    star.merge(warehouse, get_star_loads(settings.keep_user_names), settings.strict)
    return count_rows_by_version(rows_before=before, rows_after=warehouse.tables())
