"""Warehouse table definitions: schemas, constraints and storage layout."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass, field, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
WHOLE_NUMBER = DecimalType(18, 0)


def columns(**types: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


@dataclass(frozen=True, eq=False)
class TableSpec:
    """Definition of a warehouse table.

    Attributes:
        key: columns that should be unique. Violations are reported, but uniqueness is not enforced.
        required: columns that must be non-null for a row to be written.
        identity: surrogate key column generated during the load.
        sort_by: sort order of the rows within each file.
        dated_by: timestamp column whose date is also stored, so reads can prune by date.
        folder_by: partition columns (one directory per value), for tables that are always fully overwritten.
        audit: additional columns in which jobs record row lineage. They are read only on request,
            and are null for rows written by other jobs.
        fold: function that merges rows for the same entity, such as two records of one user. If set, the table
            is merge-on-read: updates are appended, then merged with existing rows at read time.
    """

    name: str
    schema: StructType
    key: tuple[str, ...] = ()
    required: tuple[str, ...] = ()
    identity: str | None = None
    sort_by: tuple[str, ...] = ()
    dated_by: str | None = None
    folder_by: tuple[str, ...] = ()
    audit: StructType = field(default_factory=columns)
    fold: Callable[[DataFrame], DataFrame] | None = None

    @property
    def columns(self) -> list[str]:
        return self.schema.fieldNames()


STG_EVENTS = TableSpec(
    "stg_events",
    columns(
        artist_name=TEXT,
        ev_auth=TEXT,
        first_name=TEXT,
        gender=TEXT,
        iteminsession=INT,
        last_name=TEXT,
        ev_length=WHOLE_NUMBER,
        level=TEXT,
        location=TEXT,
        method=TEXT,
        page=TEXT,
        registration=WHOLE_NUMBER,
        sessionid=BIGINT,
        song_title=TEXT,
        status=INT,
        ts=TEXT,
        useragent=TEXT,
        userid=BIGINT,
        load_no=INT,
    ),
    audit=columns(file_path=TEXT, copies=BIGINT),
)

STG_SONGS = TableSpec(
    "stg_songs",
    columns(
        song_id=TEXT,
        num_songs=INT,
        title=TEXT,
        artist_name=TEXT,
        artist_latitude=WHOLE_NUMBER,
        year=INT,
        duration=WHOLE_NUMBER,
        artist_id=TEXT,
        artist_longitude=WHOLE_NUMBER,
        artist_location=TEXT,
        load_no=INT,
    ),
    audit=columns(file_path=TEXT),
)

DIM_SONGS = TableSpec(
    "dim_songs",
    columns(song_id=TEXT, title=TEXT, artist_id=TEXT, year=INT, duration=WHOLE_NUMBER),
    key=("song_id",),
    required=("song_id",),
    sort_by=("artist_id",),
    audit=columns(added_in=INT, corrected_in=INT),
)

DIM_ARTISTS = TableSpec(
    "dim_artists",
    columns(
        artist_id=TEXT,
        artist_name=TEXT,
        location=TEXT,
        latitude=WHOLE_NUMBER,
        longitude=WHOLE_NUMBER,
    ),
    key=("artist_id",),
    required=("artist_id",),
    sort_by=("artist_id",),
    audit=columns(added_in=INT),
)

DIM_USERS = TableSpec(
    "dim_users",
    columns(user_id=BIGINT, first_name=TEXT, last_name=TEXT, gender=TEXT, level=TEXT),
    key=("user_id",),
    required=("user_id",),
    audit=columns(from_staging=BOOLEAN, old_level=TEXT, is_new=BOOLEAN),
)

DIM_TIME = TableSpec(
    "dim_time",
    columns(
        start_time=TIMESTAMP,
        hour=INT,
        day=INT,
        week=INT,
        month=INT,
        year=INT,
        weekday=INT,
    ),
    key=("start_time",),
    required=("start_time",),
    sort_by=("start_time",),
    dated_by="start_time",
)

FACT_SONGPLAYS = TableSpec(
    "fact_songplays",
    columns(
        songplay_id=BIGINT,
        start_time=TIMESTAMP,
        user_id=BIGINT,
        level=TEXT,
        song_id=TEXT,
        artist_id=TEXT,
        session_id=TEXT,
        location=TEXT,
        user_agent=TEXT,
    ),
    key=("start_time", "user_id", "session_id"),
    required=("start_time", "user_id", "session_id"),
    identity="songplay_id",
    sort_by=("start_time",),
    dated_by="start_time",
    audit=columns(rows_removed=BIGINT),
)

FEED_REJECTS = TableSpec(
    "feed_rejects",
    columns(
        feed=TEXT,
        file_path=TEXT,
        line_no=BIGINT,
        load_no=INT,
        reason=TEXT,
        column_name=TEXT,
        line=TEXT,
    ),
    key=("feed", "file_path", "line_no", "line"),
)

# Raw feeds archived as tables, with one row per source file line.
LOG_LINES = TableSpec(
    "log_lines", columns(file_path=TEXT, line_no=BIGINT, load_no=INT, line=TEXT)
)
SONG_LINES = TableSpec("song_lines", LOG_LINES.schema)

STAGING_TABLES = (STG_EVENTS, STG_SONGS)
STAR_TABLES = (DIM_SONGS, DIM_ARTISTS, DIM_USERS, DIM_TIME, FACT_SONGPLAYS)
WAREHOUSE_TABLES = STAGING_TABLES + STAR_TABLES

# Archive tables for staged rows that have been loaded into the star schema.
STAGING_ARCHIVE_TABLES = {
    spec: replace(spec, name=f"{spec.name}_archive") for spec in STAGING_TABLES
}

# Event payload columns, excluding load metadata.
EVENT_VALUE_COLUMNS = [name for name in STG_EVENTS.columns if name != "load_no"]

# Maximum character lengths for staging text columns.
MAX_COLUMN_LENGTHS = {"gender": 1}
