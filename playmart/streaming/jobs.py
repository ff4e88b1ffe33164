"""Registry of streaming jobs, wired to the feed directories and staging tables of a configured warehouse."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.schemas import STG_EVENTS, STG_SONGS
from playmart.settings import Settings
from playmart.sources.warehouse import Warehouse
from playmart.streaming import activity, late_matches, star
from playmart.streaming.batches import StreamSource
from playmart.streaming.feeds import start_feed_stream

_STAGING_SOURCED_STREAMS = {
    "catalog": (star.follow_catalog, [STG_SONGS]),
    "time": (star.follow_time, [STG_EVENTS]),
    "plays": (star.follow_plays, [STG_EVENTS]),
    "late_matches": (late_matches.follow_late_matches, [STG_EVENTS, STG_SONGS]),
    "current_users": (activity.follow_current_users, [STG_EVENTS]),
    "hourly_activity": (activity.follow_hourly_activity, [STG_EVENTS]),
    "listening_sessions": (activity.follow_listening_sessions, [STG_EVENTS]),
}
STREAMS = ("stage", "load", *_STAGING_SOURCED_STREAMS)


def start_stream(
    spark: SparkSession, settings: Settings, name: str, every: str | None = None
) -> StreamingQuery:
    """Start one of `STREAMS` from its checkpoint. 'stage' and 'load' read the feeds; the others read staging tables."""
    if name in ("stage", "load"):
        return start_feed_stream(spark, settings, merge=name == "load", every=every)
    start_job, source_specs = _STAGING_SOURCED_STREAMS[name]
    warehouse = Warehouse(spark, settings.warehouse)
    # Write an initial commit for any table that is still plain Parquet, so the stream can discover its data.
    tables = [
        table if table.version else table.commit()
        for table in warehouse.tables(source_specs)
    ]
    return start_job(warehouse, *map(StreamSource.of_commits, tables), every=every)
