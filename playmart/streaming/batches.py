"""Exactly-once micro-batch writes to warehouse tables.

The jobs accept arbitrarily late data, so a watermark could never evict rows from a state store. State is
kept in warehouse tables instead. Spark replays an interrupted batch; each table records the batch
position in the same commit as its rows, so a replay skips the tables that already committed it.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from playmart.operators.frames import union_by_name
from playmart.schemas import TableSpec
from playmart.sources.storage import Folder, scratch_scope
from playmart.sources.table import Table


@dataclass(frozen=True)
class BatchPosition:
    """A position in a stream: a micro-batch, or one `step` of a batch that commits to a table several times."""

    stream: str
    number: int
    step: int = 0

    def is_in(self, table: Table) -> bool:
        return table.notes.get(self.stream, []) >= [self.number, self.step]

    def apply(self, table: Table, update_fn: Callable[[Table], Table]) -> None:
        """Apply `update_fn` to the table and commit the result, unless this batch is already committed to it."""
        if not self.is_in(table):
            update_fn(table).note(self.stream, [self.number, self.step]).commit()


@dataclass(frozen=True)
class StreamSource:
    """A streaming input: a `stream` of data rows, or of notifications that `fetch` resolves to rows per batch."""

    stream: DataFrame
    fetch: Callable[[DataFrame], DataFrame] | None = None

    def rows(self, batch_df: DataFrame) -> DataFrame:
        return self.fetch(batch_df) if self.fetch else batch_df

    def through(self, transform: Callable[[DataFrame], DataFrame]) -> StreamSource:
        """Filter and project at the source, since Spark cannot prune the scan behind a micro-batch."""
        if self.fetch:
            return StreamSource(
                self.stream, lambda batch_df: transform(self.fetch(batch_df))
            )
        return StreamSource(transform(self.stream))

    @classmethod
    def of_files(
        cls,
        spark: SparkSession,
        path: str,
        spec: TableSpec,
        files_per_batch: int | None = None,
    ) -> StreamSource:
        """Stream a single Parquet file, or the files that arrive in a directory and its partitions."""
        if Folder(spark, path).is_file():
            # A plain path must be a directory, but a glob pattern can match a single file.
            parent, _, name = path.rpartition("/")
            path = f"{parent}/{{{name}}}"
        return cls(
            build_stream_reader(spark, files_per_batch)
            .schema(spec.schema)
            .parquet(path)
            .select(spec.columns)
        )

    @classmethod
    def of_commits(cls, table: Table) -> StreamSource:
        """Stream a warehouse table's initial snapshot, followed by the rows appended to it.

        Appends are detected by streaming the commit files. A rewrite, such as a compaction, emits no rows.
        """

        def read_appended_rows(commits_df: DataFrame) -> DataFrame:
            versions = sorted(row.version for row in commits_df.collect())
            # Only the first batch starts at version 1. Read it as a snapshot, since older versions' files may be deleted.
            snapshot_version = sum(
                version == position for position, version in enumerate(versions, 1)
            )
            parts = (
                list(table.as_of(snapshot_version).parts) if snapshot_version else []
            )
            for version in versions[snapshot_version:]:
                before = table.as_of(version - 1)
                after = table.as_of(version)
                if after.extends(before):
                    parts += after.since(before).parts
            return table.only(parts).read()

        return cls(
            build_stream_reader(table.root.spark)
            .schema("version INT")
            .json(table.commit_folder),
            read_appended_rows,
        )


def build_stream_reader(
    spark: SparkSession, files_per_batch: int | None = None
) -> DataStreamReader:
    """Return a file stream reader that picks up new files regardless of their modification time."""
    reader = spark.readStream.option("maxFileAge", "36500d")
    return (
        reader.option("maxFilesPerTrigger", files_per_batch)
        if files_per_batch
        else reader
    )


def start_foreach_batch(
    name: str,
    target: Table,
    sources: list[StreamSource],
    process_batch: Callable[..., None],
    interval: str | None = None,
) -> StreamingQuery:
    """Start a query that calls `process_batch` with each `BatchPosition` and the new rows of every source.

    The query triggers at an `interval` such as '1 minute'; without one, it processes the available data and stops.
    The checkpoint is stored with the `target` table and resets if that table is dropped and recreated.
    """
    root = target.root
    stream_dir = f"{target.spec.name}/streams/{name}-{target.notes.get('id', 0)}"
    if not root.exists(f"{stream_dir}/id"):
        root.publish(f"{stream_dir}/id", uuid.uuid4().hex)
    stream_id = f"{name}-{root.read_text(f'{stream_dir}/id')}"

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        source_dfs = (
            source.rows(
                batch_df.filter(col("inflow") == index).select(source.stream.columns)
            )
            for index, source in enumerate(sources)
        )
        with scratch_scope():
            process_batch(BatchPosition(stream_id, batch_id), *source_dfs)

    union_df = union_by_name(
        source.stream.withColumn("inflow", lit(index))
        for index, source in enumerate(sources)
    )
    checkpoint_path = root.resolve(f"{stream_dir}/progress")
    writer = union_df.writeStream.foreachBatch(on_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    ).start()
