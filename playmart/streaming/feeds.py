"""Exactly-once streaming ingestion of feed files."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from playmart.plans import star
from playmart.plans.loads import get_star_loads
from playmart.plans.staging import PendingLoad, write_pending_load
from playmart.schemas import FEED_REJECTS, STG_EVENTS
from playmart.settings import Settings, SettingsError
from playmart.sources.feeds import FEEDS, copy_hidden_files, read_feeds
from playmart.sources.warehouse import Warehouse
from playmart.streaming.batches import (
    BatchPosition,
    StreamSource,
    start_foreach_batch,
    build_stream_reader,
)


def start_feed_stream(
    spark: SparkSession,
    settings: Settings,
    merge: bool = True,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Stage new files from both feeds and, if `merge` is set, merge into the star schema after each load.

    Files must appear atomically. A load is merged as a unit if all its files are present when a batch starts
    and `files_per_batch` does not split it. Malformed lines and invalid rows are always quarantined, since a
    strict stream would fail on the same batch at every restart. A hidden file that arrives while the
    stream is running is detected on the next batch or restart.
    """
    if settings.strict:
        raise SettingsError("a stream cannot load strictly")
    warehouse = Warehouse(spark, settings.warehouse).create_all()
    hidden_copies_dir = warehouse.root.resolve("deliveries/hidden")

    def process_batch(batch: BatchPosition, parsed_df: DataFrame) -> None:
        rejects = warehouse.create(FEED_REJECTS)
        # A replay must reuse the first attempt's default load number for unnumbered files.
        pending = write_pending_load(
            warehouse,
            parsed_df,
            rejects.notes["default_load"] if batch.is_in(rejects) else None,
        )
        batch.apply(
            rejects.note("default_load", pending.default_load),
            lambda table: table.attach(*pending.rejects.parts),
        )
        for load_no in pending.loads:
            if replace(batch, step=load_no + 1).is_in(warehouse.table(STG_EVENTS)):
                continue
            _stage_load(pending, replace(batch, step=load_no))
            if merge:
                star.merge(warehouse, get_star_loads(settings.keep_user_names))
        if every:
            for feed in FEEDS:
                copy_hidden_files(spark, settings, feed, hidden_copies_dir)

    feeds_df = read_feeds(
        spark,
        settings,
        reader=build_stream_reader(spark, files_per_batch),
        copies=hidden_copies_dir,
    )
    return start_foreach_batch(
        "feeds",
        warehouse.table(STG_EVENTS),
        [StreamSource(feeds_df)],
        process_batch,
        every,
    )


def _stage_load(pending: PendingLoad, batch: BatchPosition) -> None:
    for feed in FEEDS:
        batch.apply(
            pending.warehouse.table(feed.staging),
            lambda _, feed=feed: pending.staged(feed, batch.step),
        )
