"""Event time helpers. The event log stores timestamps as strings of Unix epoch milliseconds (UTC).

All arithmetic uses TIMESTAMP_NTZ, so results do not depend on the session time zone.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_add,
    when,
)

MINUTE_MS = 60_000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_VALID_TS = r"\A-?[0-9]{1,13}\z"


def has_valid_ts() -> Column:
    """Check whether `ts` consists of an optional minus sign and 1 to 13 digits."""
    return col("ts").rlike(_VALID_TS)


def filter_timestamped_events(events: DataFrame, *required_cols: str) -> DataFrame:
    """Keep events with a valid `ts` and non-null `required_cols`, and add the event time as `millis`."""
    is_valid = has_valid_ts()
    for col_name in required_cols:
        is_valid &= col(col_name).isNotNull()
    return with_millis(events.filter(is_valid))


def with_millis(events: DataFrame) -> DataFrame:
    """Add a `millis` column by casting `ts` to bigint, without validating it."""
    return events.withColumn("millis", col("ts").try_cast("bigint"))


def date_pushdown_filter(start_date: date, end_date: date) -> Column:
    """Build a Parquet pushdown predicate that matches all events in the inclusive date range, and possibly others.

    From September 2001 onward, epoch milliseconds have 13 digits, so string order matches numeric order.
    """
    start_ms, end_ms = (
        (day - date(1970, 1, 1)).days * DAY_MS for day in (start_date, end_date)
    )
    if start_ms < 10**12 or end_ms + DAY_MS > 10**13:
        return lit(True)
    return col("ts").between(str(start_ms), str(end_ms + DAY_MS - 1))


def event_second() -> Column:
    """Return `ts` as a timestamp truncated toward zero to whole seconds, or null if it is invalid."""
    return when(
        has_valid_ts(), _add_to_epoch("SECOND", expr("try_cast(ts AS BIGINT) div 1000"))
    )


def millis_to_timestamp(millis: Column) -> Column:
    """Convert epoch milliseconds to a timestamp."""
    return _add_to_epoch("MILLISECOND", millis)


def timestamp_to_millis(col_name: str) -> Column:
    """Convert a timestamp column to epoch milliseconds."""
    return expr(f"CAST(CAST({col_name} - {_EPOCH} AS DECIMAL(18, 3)) * 1000 AS BIGINT)")


def millis_to_date(millis: Column) -> Column:
    """Convert epoch milliseconds to a UTC date."""
    return date_from_unix_date(floor(millis / DAY_MS).cast("int"))


def _add_to_epoch(unit: str, amount: Column) -> Column:
    return timestamp_add(unit, amount, expr(_EPOCH))
