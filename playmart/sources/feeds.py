"""Readers for the log and song feeds, stored as folders of JSON Lines files or as archive tables."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    monotonically_increasing_id,
    regexp_extract,
    regexp_replace,
    replace,
    substring,
    url_decode,
)
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from playmart.operators.frames import union_by_name
from playmart.operators.sizing import repartition_small_input
from playmart.schemas import LOG_LINES, SONG_LINES, STG_EVENTS, STG_SONGS, TableSpec
from playmart.settings import Settings, SettingsError
from playmart.sources.mapping import PathMapping, parse_lines
from playmart.sources.storage import Folder, scratch_folder
from playmart.sources.warehouse import read_table

# Files under a `load_no=<n>` folder belong to load n.
_LOAD_FOLDER_PATTERN = r"(?:^|/)load_no=(-?[0-9]+)/"
_HIDDEN_PATH_PATTERN = re.compile(r"/(?:_[^/=]*|\.[^/]*)$")
_NON_DATA_PATH_PATTERN = re.compile(
    r"(?:^|/)(?:_SUCCESS|_temporary|_spark_metadata|\.DS_Store|[^/]*\.(?:crc|tmp|_COPYING_)"
    r"|(?:_metadata|_common_metadata|_started_|_committed_|\.spark-staging-)[^/]*)(?:/|$)"
)
_VISIBLE_PREFIX = "v"


@dataclass(frozen=True)
class Feed:
    """An input feed with its staging table, archive table and default path mapping."""

    name: str
    staging: TableSpec
    archive: TableSpec
    make_mapping: Callable[[StructType], PathMapping]

    @property
    def mapped_columns(self) -> StructType:
        """The staging columns parsed from the JSON line."""
        return StructType(
            [field for field in self.staging.schema if field.name != "load_no"]
        )

    @property
    def mapping(self) -> PathMapping:
        return self.make_mapping(self.mapped_columns)

    def archived_lines(self, spark: SparkSession, location: str) -> DataFrame:
        """Read this feed's archive table from the warehouse at `location`."""
        return repartition_small_input(read_table(spark, location, self.archive))

    def parse(self, lines: DataFrame, mapping: PathMapping | None = None) -> DataFrame:
        """Tag the lines with this feed's name and parse them with `parse_lines`."""
        return parse_lines(
            lines.withColumn("feed", lit(self.name)), mapping or self.mapping
        )


LOG_FEED = Feed(
    "log",
    STG_EVENTS,
    LOG_LINES,
    lambda schema: PathMapping.packaged(schema, "activity_log"),
)
SONG_FEED = Feed("songs", STG_SONGS, SONG_LINES, PathMapping.by_name)
FEEDS = (LOG_FEED, SONG_FEED)


def read_feeds(
    spark: SparkSession,
    settings: Settings,
    feeds: Iterable[Feed] = FEEDS,
    reader: DataStreamReader | None = None,
    copies: str | None = None,
) -> DataFrame:
    """Read and parse the feeds from their configured folders, as a stream if `reader` is given.

    Hidden files are copied to the `copies` folder and read from there. For streams, it must persist across restarts.
    """
    parsed_dfs = []
    copies = copies or scratch_folder(spark, "hidden")
    for feed in feeds:
        mapping = None
        if feed is LOG_FEED and settings.log_mapping:
            mapping = PathMapping.from_file(
                spark, feed.mapped_columns, settings.log_mapping
            )
        lines = _read_file_lines(
            reader or spark.read, _get_feed_folder(spark, settings, feed)
        )
        copy_folder = copy_hidden_files(spark, settings, feed, copies)
        if reader or copy_folder.glob("*"):
            original_path = regexp_replace("file_path", f"(^|/){_VISIBLE_PREFIX}", "$1")
            lines = lines.union(
                _read_file_lines(reader or spark.read, copy_folder).withColumn(
                    "file_path", original_path
                )
            )
        load_no = regexp_extract("file_path", _LOAD_FOLDER_PATTERN, 1).try_cast("int")
        parsed_dfs.append(feed.parse(lines.withColumn("load_no", load_no), mapping))
    return union_by_name(parsed_dfs)


def copy_hidden_files(
    spark: SparkSession, settings: Settings, feed: Feed, copies: str
) -> Folder:
    """Copy a feed's hidden files to visible paths under `copies`, skipping those already copied.

    Spark ignores files and folders whose names start with `_` or `.`. These still count as feed data,
    except for checksums and other writers' marker and temporary files.
    """
    source = _get_feed_folder(spark, settings, feed)
    target = Folder(spark, f"{copies}/{feed.name}").create()
    hidden_uris = (
        uri
        for uri in source.find("[_.]*")
        if _HIDDEN_PATH_PATTERN.search(uri)
        and not _NON_DATA_PATH_PATTERN.search(source.relative(uri))
    )
    for path in {
        source.relative(file) for uri in hidden_uris for file in source.file_sizes(uri)
    }:
        visible_path = "/".join(_VISIBLE_PREFIX + name for name in path.split("/"))
        if not _NON_DATA_PATH_PATTERN.search(path) and not target.exists(visible_path):
            source.copy_file(path, target, visible_path)
    return target


def read_archived_feeds(spark: SparkSession, location: str) -> DataFrame:
    """Read and parse the archive tables of both feeds."""
    return union_by_name(
        feed.parse(feed.archived_lines(spark, location)) for feed in FEEDS
    )


def _get_feed_folder(spark: SparkSession, settings: Settings, feed: Feed) -> Folder:
    location = settings.log_folder if feed is LOG_FEED else settings.song_folder
    if not location:
        raise SettingsError(f"no folder is configured for the {feed.name} feed")
    folder = Folder(spark, location)
    if not folder.exists("."):
        raise SettingsError(
            f"the folder of the {feed.name} feed does not exist: {folder.uri}"
        )
    return folder


def _read_file_lines(
    reader: DataFrameReader | DataStreamReader, folder: Folder
) -> DataFrame:
    """Recursively read the lines of all files in a folder."""
    text_df = (
        reader.option("recursiveFileLookup", True)
        .option("lineSep", "\n")
        .text(folder.uri)
    )
    uri = url_decode(replace(col("_metadata.file_path"), lit("+"), lit("%2B")))
    # Streaming sources report `file:/x` as `file:///x`.
    relative_path = substring(
        replace(uri, lit(":///"), lit(":/")), len(folder.uri) + 2, 2**30
    )
    return text_df.select(
        relative_path.alias("file_path"),
        col("_metadata.file_block_start").alias("split_start"),
        col("value").alias("line"),
    )


def with_read_order(lines: DataFrame) -> DataFrame:
    """Record the order in which lines were read from their files. Must be applied before any shuffle."""
    return lines.withColumn("read_order", monotonically_increasing_id())


def add_line_numbers(selected_lines: DataFrame, all_lines: DataFrame) -> DataFrame:
    """Add `line_no` to `selected_lines`, using the stored read order of `all_lines` from the same files.

    Large files are read in splits by several tasks. A line's number is its position in its split plus
    the line count of the preceding splits. This needs one aggregate row per split and avoids sorting the lines.
    """
    split_keys = ["feed", "file_path", "split_start"]
    cumulative_window = Window.partitionBy("feed", "file_path").orderBy("split_start")
    offsets = (
        all_lines.groupBy(split_keys)
        .agg(count("*").alias("lines"), F.max("read_order").alias("last_read"))
        .select(
            *split_keys,
            (F.sum("lines").over(cumulative_window) - col("last_read")).alias("offset"),
        )
    )
    return selected_lines.join(offsets, split_keys).withColumn(
        "line_no", col("read_order") + col("offset")
    )
