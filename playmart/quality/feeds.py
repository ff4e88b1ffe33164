"""Audits of the archived feeds for unmapped fields, schema drift and overlap with staged data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    asc_nulls_first,
    coalesce,
    col,
    count,
    count_if,
    explode,
    first,
    lit,
    map_entries,
    when,
    xxhash64,
)

from playmart.functions.json_values import (
    pushdown_barrier,
    parse_with_sentinel,
    extract_single_object,
    truncate_deep_nesting,
)
from playmart.operators.frames import union_by_name
from playmart.operators.skew import lookup_join
from playmart.schemas import BIGINT, INT, TEXT, columns
from playmart.sources.feeds import FEEDS, LOG_FEED, Feed
from playmart.sources.mapping import ACCEPTED, PathMapping, parse_lines
from playmart.sources.storage import materialize
from playmart.sources.warehouse import read_table

DEVICE_CONTEXT = columns(
    sessionid=BIGINT, page=TEXT, device_os=TEXT, device_build=INT, first_test=TEXT
)


def load_by_nested_paths(
    spark: SparkSession, location: str, mapping_file: str | None = None
) -> DataFrame:
    """Extract the device and first experiment from each log line using a mapping of nested JSON paths."""
    if mapping_file:
        mapping = PathMapping.from_file(spark, DEVICE_CONTEXT, mapping_file)
    else:
        mapping = PathMapping.packaged(DEVICE_CONTEXT, "device_context")
    parsed = parse_lines(LOG_FEED.archived_lines(spark, location), mapping)
    return parsed.filter(col("verdict") == ACCEPTED).select(
        "file_path", "line_no", *DEVICE_CONTEXT.fieldNames()
    )


def feed_key_drift(spark: SparkSession, location: str) -> DataFrame:
    """Profile the top-level JSON keys of each load to detect schema drift, such as new or misspelled keys."""
    feed_lines = (
        feed.archived_lines(spark, location).withColumn("feed", lit(feed.name))
        for feed in FEEDS
    )
    parsed = union_by_name(feed_lines).withColumn(
        "framed",
        pushdown_barrier(parse_with_sentinel(truncate_deep_nesting(col("line")))),
    )
    # Append one null entry per object so that objects are counted in the same pass.
    entries = array_append(map_entries(extract_single_object(col("framed"))), None)
    key_counts = (
        parsed.select("feed", "load_no", explode(entries).alias("entry"))
        .groupBy("feed", "load_no", col("entry.key").alias("json_key"))
        .agg(
            count("*").alias("lines_with_key"),
            count_if(col("entry.value").isNull()).alias("lines_null"),
        )
        .transform(materialize)
    )
    object_counts = key_counts.filter("json_key IS NULL").select(
        "feed", "load_no", col("lines_with_key").alias("objects")
    )
    mapped_flags = (
        when(
            col("feed") == feed.name, col("json_key").isin(feed.mapping.top_level_keys)
        )
        for feed in FEEDS
    )
    return (
        key_counts.filter("json_key IS NOT NULL")
        .join(object_counts, ["feed", "load_no"])
        .withColumns(
            {
                "share": col("lines_with_key") / col("objects"),
                "is_mapped": coalesce(*mapped_flags),
            }
        )
        .drop("objects")
    )


def feed_overlap(spark: SparkSession, location: str) -> DataFrame:
    """Count new and duplicate accepted lines per load. Run before staging, which does not deduplicate.

    Duplicates are classified by first match: a staged row, a line in an earlier load, or a line in the same load.
    """
    return union_by_name(_compute_load_overlap(spark, location, feed) for feed in FEEDS)


def _compute_load_overlap(spark: SparkSession, location: str, feed: Feed) -> DataFrame:
    value_cols = feed.mapped_columns.fieldNames()
    accepted = feed.parse(feed.archived_lines(spark, location)).filter(
        col("verdict") == ACCEPTED
    )
    incoming = materialize(accepted.select(*value_cols, "load_no"))
    # The hash only prefilters the staged rows. The comparison itself uses the column values.
    staged, incoming_hashed = (
        df.withColumn("hash", xxhash64(*value_cols))
        for df in (read_table(spark, location, feed.staging), incoming)
    )
    staged_candidates = lookup_join(
        staged.drop("load_no"), incoming_hashed, ["hash"], "left_semi"
    ).drop("hash")

    # Staged rows have a null load number here and sort first. Each window partition has one row per load.
    load_window = Window.partitionBy(value_cols).orderBy(asc_nulls_first("load_no"))
    occurrences = (
        union_by_name([incoming, staged_candidates])
        .groupBy(*value_cols, "load_no")
        .count()
    )
    first_load = col("origin")
    load_no = col("load_no")
    line_count = col("count")
    return (
        occurrences.withColumn("origin", first("load_no").over(load_window))
        .filter(load_no.isNotNull())
        .groupBy(lit(feed.name).alias("feed"), "load_no")
        .agg(
            F.sum(line_count).alias("lines_accepted"),
            F.sum(when(first_load.isNull(), line_count).otherwise(0)).alias(
                "already_staged"
            ),
            F.sum(when(first_load < load_no, line_count).otherwise(0)).alias(
                "in_earlier_delivery"
            ),
            F.sum(when(first_load == load_no, line_count - 1).otherwise(0)).alias(
                "repeated_in_delivery"
            ),
            count_if(first_load == load_no).alias("new_rows"),
        )
    )
