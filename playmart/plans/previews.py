"""Dry runs of the jobs that modify the warehouse.

Each function runs its job in full, including commits, on a temporary clone of the warehouse at
`location`, and reads back the result. Clones are zero-copy: they share the original's data files
and leave the original unchanged.
"""

from __future__ import annotations

from datetime import date

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    expr,
    lit,
    when,
)

from playmart.functions.calendar import day_of
from playmart.operators.frames import union_by_name
from playmart.plans import (
    aggregates,
    archiving,
    erasure,
    exports,
    layout,
    loads,
    repairs,
    retraction,
    runs,
    star,
)
from playmart.plans.audit import count_rows_by_version, set_aside_counts
from playmart.plans.staging import write_pending_load, get_rejected_lines
from playmart.schemas import (
    BIGINT,
    DIM_ARTISTS,
    DIM_SONGS,
    DIM_TIME,
    DIM_USERS,
    FACT_SONGPLAYS,
    FEED_REJECTS,
    STAGING_ARCHIVE_TABLES,
    STAR_TABLES,
    STG_EVENTS,
    STG_SONGS,
    TEXT,
)
from playmart.settings import Settings
from playmart.sources.feeds import SONG_FEED, read_archived_feeds
from playmart.sources.table import Table
from playmart.sources.warehouse import Warehouse


def reset_warehouse(spark: SparkSession, location: str) -> DataFrame:
    """Return each table's row counts before and after a reset, and the columns it is recreated with."""
    clone = Warehouse(spark, location).clone()
    before = clone.tables()
    runs.reset(spark, Settings(warehouse=clone.location))
    after = clone.tables()
    column_names = (
        when(col("table_name") == table.spec.name, ",".join(table.read().columns))
        for table in after
    )
    return count_rows_by_version(rows_before=before, rows_after=after).withColumn(
        "column_names", coalesce(*column_names)
    )


def merge_staging_into_star(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts inserted by merging staging into all five target tables."""
    clone = Warehouse(spark, location).clone()
    before = clone.table(FACT_SONGPLAYS)
    star.merge(clone)
    return clone.table(FACT_SONGPLAYS).since(before).read()


def rows_set_aside(spark: SparkSession, location: str) -> DataFrame:
    """Count the quarantined rows after a merge, grouped by target table and first missing required column."""
    clone = Warehouse(spark, location).clone()
    star.merge(clone)
    return set_aside_counts(spark, clone.location)


def load_songs(spark: SparkSession, location: str) -> DataFrame:
    """Return the song dimension after inserting staged songs with new IDs, flagged by `is_new`."""
    return _flag_new_rows(*_run_load(spark, location, loads.SONGS_LOAD))


def load_artists(spark: SparkSession, location: str) -> DataFrame:
    """Return the artist dimension after inserting staged artists with new IDs, flagged by `is_new`."""
    return _flag_new_rows(*_run_load(spark, location, loads.ARTISTS_LOAD))


def load_time(spark: SparkSession, location: str) -> DataFrame:
    """Return the time dimension after inserting new event timestamps, flagged by `is_new`."""
    return _flag_new_rows(*_run_load(spark, location, loads.TIME_LOAD))


def load_songplays(spark: SparkSession, location: str) -> DataFrame:
    """Return the fact table after matching staged events to the current dimensions; `is_new` flags inserted rows."""
    return _flag_new_rows(*_run_load(spark, location, loads.PLAYS_LOAD))


def load_users(spark: SparkSession, location: str) -> DataFrame:
    """Return the user dimension after replacing each staged user's rows, flagged by `from_staging`."""
    _, after = _run_load(spark, location, loads.USERS_LOAD)
    return after.read("from_staging")


def update_user_levels(spark: SparkSession, location: str) -> DataFrame:
    """Return the user dimension after updating only levels, with each row's `old_level` and `matched` flag."""
    _, after = _run_load(spark, location, loads.USER_LEVELS_LOAD)
    return after.read("old_level", "from_staging").withColumnRenamed(
        "from_staging", "matched"
    )


def upsert_users_keep_names(spark: SparkSession, location: str) -> DataFrame:
    """Return the user dimension after updating existing users' levels and inserting new users, flagged by `is_new`."""
    _, after = _run_load(spark, location, loads.USERS_KEEP_NAMES_LOAD)
    return after.read("is_new")


def _run_load(
    spark: SparkSession, location: str, load: loads.LoadSpec
) -> tuple[Table, Table]:
    clone = Warehouse(spark, location).clone([load.target, *load.sources])
    before = clone.table(load.target)
    star.merge(clone, [load])
    return before, clone.table(load.target)


def _flag_new_rows(before: Table, after: Table) -> DataFrame:
    inserted = after.since(before)
    existing = after.since(inserted)
    return (
        existing.read()
        .withColumn("is_new", lit(False))
        .union(inserted.read().withColumn("is_new", lit(True)))
    )


def feed_rejects(spark: SparkSession, location: str) -> DataFrame:
    """Return the error table for the archived feeds: each line rejected by staging, with its location and reason."""
    rejects_table = Warehouse.scratch(spark).create(FEED_REJECTS)
    return (
        rejects_table.append(get_rejected_lines(read_archived_feeds(spark, location)))
        .commit()
        .read()
    )


def compact_staged_events(spark: SparkSession, location: str) -> DataFrame:
    """Return the staged events after compaction, with the number of `copies` that each row represents."""
    return repairs.compact_events(Warehouse(spark, location).clone([STG_EVENTS])).read(
        "copies"
    )


def dedupe_songplays(spark: SparkSession, location: str) -> DataFrame:
    """Return the facts deduplicated by time, user and session, with a `rows_removed` count per retained row."""
    return repairs.dedupe_plays(
        Warehouse(spark, location).clone([FACT_SONGPLAYS])
    ).read("rows_removed")


def apply_song_corrections(spark: SparkSession, location: str) -> DataFrame:
    """Return the song dimension with existing songs set to their latest staged rows; `corrected_in` marks changes."""
    return repairs.correct_songs(
        Warehouse(spark, location).clone([DIM_SONGS, STG_SONGS])
    ).read("corrected_in")


def backfill_missing_members(spark: SparkSession, location: str) -> DataFrame:
    """Return user and time dimension row counts before and after backfilling the members that facts reference."""
    clone = Warehouse(spark, location).clone([DIM_USERS, DIM_TIME, FACT_SONGPLAYS])
    before = clone.tables([DIM_USERS, DIM_TIME])
    return count_rows_by_version(
        rows_before=before, rows_after=repairs.add_missing_members(clone)
    )


def rebuild_fact_days(
    spark: SparkSession,
    location: str,
    first_day: date = date(2024, 10, 15),
    last_day: date = date(2024, 11, 14),
) -> DataFrame:
    """Return daily fact counts before and after rebuilding a date range, and the distinct listeners afterwards."""
    clone = Warehouse(spark, location).clone(
        [FACT_SONGPLAYS, *loads.PLAYS_LOAD.sources]
    )
    before = clone.read(FACT_SONGPLAYS).select("start_time", lit(False).alias("after"))
    rebuilt = repairs.rebuild_days(clone, first_day, last_day)
    after = rebuilt.read().select("start_time", lit(True).alias("after"), "user_id")
    return (
        union_by_name([before, after])
        .groupBy(day_of("start_time").alias("play_date"))
        .agg(
            count_if(~col("after")).alias("rows_before"),
            count_if("after").alias("rows_after"),
            count_distinct("user_id").alias("listeners_after"),
        )
    )


def rewrite_table_layout(spark: SparkSession, location: str) -> DataFrame:
    """Return each star table's row count and key distribution after rewriting it by its layout key."""
    tables = layout.apply_layout(Warehouse(spark, location).clone(STAR_TABLES))
    return union_by_name(map(_layout_key_distribution, tables))


def _layout_key_distribution(table: Table) -> DataFrame:
    key = layout.LAYOUT_KEYS[table.spec]
    if key:
        key_counts = table.read().groupBy(key).count()
        stats = key_counts.agg(
            coalesce(F.sum("count"), lit(0)).alias("row_count"),
            count(key).alias("key_values"),
            coalesce(F.max(when(col(key).isNotNull(), col("count"))), lit(0)).alias(
                "largest_key_rows"
            ),
        )
    else:
        null_cols = [
            lit(None).cast(BIGINT).alias(name)
            for name in ("key_values", "largest_key_rows")
        ]
        stats = table.read().agg(count("*").alias("row_count"), *null_cols)
    return stats.select(
        lit(table.spec.name).alias("table_name"),
        lit(key).cast(TEXT).alias("layout_key"),
        "*",
    )


def colocated_catalog(spark: SparkSession, location: str) -> DataFrame:
    """Join songs to artists after bucketing both identically and loading their staged rows."""
    clone = Warehouse(spark, location).clone([STG_SONGS, DIM_SONGS, DIM_ARTISTS])
    layout.apply_layout(clone, specs=[DIM_SONGS, DIM_ARTISTS])
    star.merge(clone, [loads.SONGS_LOAD, loads.ARTISTS_LOAD])
    return layout.join_songs_with_artists(
        clone.table(DIM_SONGS), clone.table(DIM_ARTISTS)
    )


def retract_delivery(spark: SparkSession, location: str, load_no: int = 1) -> DataFrame:
    """Return each table's row counts before and after retracting a batch, and the batch's retained rows by reason."""
    clone = Warehouse(spark, location).clone()
    before = clone.tables()
    retained_counts = [
        {
            "table_name": result.table.spec.name,
            "kept_shared": result.kept_shared,
            "kept_in_use": result.kept_in_use,
        }
        for result in retraction.retract(load_no, clone)
    ]
    counts = count_rows_by_version(rows_before=before, rows_after=clone.tables())
    return counts.join(
        spark.createDataFrame(pa.Table.from_pylist(retained_counts)), "table_name"
    )


def archive_settled_staging(spark: SparkSession, location: str) -> DataFrame:
    """Count the archived and retained rows per staged batch, after archiving rows already in the star schema."""
    clone = Warehouse(spark, location).clone()
    archiving.archive_settled(clone)
    rows = union_by_name(
        clone.read(spec).selectExpr(
            f"'{staging.name}' AS table_name", "load_no", f"{spec is staging} AS kept"
        )
        for staging, archive in STAGING_ARCHIVE_TABLES.items()
        for spec in (staging, archive)
    )
    counts = count_if(~col("kept")).alias("rows_archived"), count_if("kept").alias(
        "rows_kept"
    )
    return rows.groupBy("table_name", "load_no").agg(*counts)


def match_archived_plays(spark: SparkSession, location: str) -> DataFrame:
    """Archive merged staging rows, load the song feed, and return the facts that only archived events produce."""
    clone = Warehouse(spark, location).clone()
    archiving.archive_settled(clone)
    write_pending_load(
        clone, SONG_FEED.parse(SONG_FEED.archived_lines(spark, location))
    ).commit([SONG_FEED])
    star.merge(clone, [loads.SONGS_LOAD, loads.ARTISTS_LOAD])
    before = clone.table(FACT_SONGPLAYS)
    return archiving.match_archived(clone).since(before).read()


def erase_users(spark: SparkSession, location: str) -> DataFrame:
    """Count the rows and users in the raw log, staging and star tables before and after erasing closed accounts."""
    warehouse = Warehouse(spark, location)
    target = Warehouse.scratch(spark)
    erasure.copy_without_users(
        erasure.find_closed_accounts(warehouse.read(STG_EVENTS)),
        warehouse,
        target,
        erasure.PERSONAL_TABLES,
    )
    return union_by_name(
        _count_erasures(warehouse.table(spec), target.table(spec))
        for spec in erasure.PERSONAL_TABLES
    )


def _count_erasures(before: Table, after: Table) -> DataFrame:
    rows = union_by_name(
        erasure.with_owner(table.spec, table.read()).select(
            "owner", lit(table is after).alias("is_after")
        )
        for table in (before, after)
    )
    counts_by_owner = rows.groupBy("owner").agg(
        expr("count_if(NOT is_after) AS had"), expr("count_if(is_after) AS has")
    )
    return counts_by_owner.selectExpr(
        f"'{before.spec.name}' AS table_name",
        "coalesce(sum(had), 0) AS rows_before",
        "count_if(has < had) AS users_erased",
        "coalesce(sum(has), 0) AS rows_after",
        "count_if(has > 0 AND owner IS NOT NULL) AS users_after",
    )


def export_wide_plays(spark: SparkSession, location: str) -> DataFrame:
    """Return the denormalized plays with song, artist, user and calendar attributes, read from monthly partitions."""
    return exports.write_wide_plays(
        Warehouse(spark, location).clone(STAR_TABLES)
    ).read()


def user_level_history(spark: SparkSession, location: str) -> DataFrame:
    """Return each user's history of free and paid subscription periods."""
    return exports.write_level_history(
        Warehouse(spark, location).clone([STG_EVENTS])
    ).read()


def daily_song_plays(spark: SparkSession, location: str) -> DataFrame:
    """Return daily play and listener counts per song, aggregated first and refreshed after loading staged plays."""
    clone = Warehouse(spark, location).clone(
        [FACT_SONGPLAYS, *loads.PLAYS_LOAD.sources]
    )
    aggregates.refresh_daily_song_plays(clone)
    star.merge(clone, [loads.PLAYS_LOAD])
    return aggregates.refresh_daily_song_plays(clone).read()
