"""File and folder utilities for any file system accessible to Spark."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterable, Iterator, Sequence, Set
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_scoped_scratch: ContextVar[list[ParquetOutput] | None] = ContextVar(
    "scoped_scratch", default=None
)


class Folder:
    """A location on a Hadoop file system. Methods take paths relative to it."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        path = self._hadoop_path(str(location))
        self._fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
        self._root = self._fs.makeQualified(path)
        self.uri: str = self._root.toString().removesuffix("/")

    def resolve(self, path: str) -> str:
        """Return the full URI of a path in Hadoop's format. The path may already be a full URI."""
        return path.replace(":///", ":/", 1) if ":/" in path else f"{self.uri}/{path}"

    def relative(self, uri: str) -> str:
        """Return a URI's path relative to this folder. URIs outside it are returned unchanged."""
        return uri.removeprefix(f"{self.uri}/")

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._at(path))

    def create(self) -> Folder:
        """Create this folder if it does not exist."""
        self._fs.mkdirs(self._root)
        return self

    def glob(self, pattern: str) -> list[str]:
        """Return the full URIs of all paths matching a glob pattern."""
        return [status.getPath().toString() for status in self._matches(pattern)]

    def find(self, name_pattern: str) -> list[str]:
        """Recursively find files and folders whose names match a glob pattern, and return their full URIs."""
        uris, depth_prefix = [], ""
        while len(self._matches(f"{depth_prefix}*")):
            uris += self.glob(f"{depth_prefix}{name_pattern}")
            depth_prefix += "*/"
        return uris

    def is_file(self, path: str = ".") -> bool:
        return self._fs.getFileStatus(self._at(path)).isFile()

    def file_sizes(self, path: str) -> dict[str, int]:
        """Return the size in bytes of each file at or under a path, keyed by full URI."""
        sizes = {}
        for status in self._fs.listStatus(self._at(path)):
            uri = status.getPath().toString()
            sizes |= {uri: status.getLen()} if status.isFile() else self.file_sizes(uri)
        return sizes

    def copy_file(self, path: str, target: Folder, new_path: str) -> None:
        """Atomically copy a file to another folder, using a temporary name that Spark ignores."""
        temp_path = f"{new_path}._COPYING_"
        conf = self.spark._jsc.hadoopConfiguration()
        file_util = getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            self._fs, self._at(path), target._fs, target._at(temp_path), False, conf
        )
        target.rename(temp_path, new_path)

    def all_but(self, uris: Iterable[str], excluded: Set[str]) -> list[str]:
        """Return the minimal list of files and folders covering the data at `uris` minus the `excluded` paths."""
        ancestors = {
            uri[:end] for uri in excluded for end, char in enumerate(uri) if char == "/"
        }
        included, pending = [], [uri for uri in uris if uri not in excluded]
        while pending:
            included += [uri for uri in pending if uri not in ancestors]
            children = (
                child
                for uri in pending
                if uri in ancestors
                for child in self.glob(f"{uri}/[^_.]*")
            )
            pending = [child for child in children if child not in excluded]
        return included

    def read_text(self, path: str = ".") -> str:
        """Read a small UTF-8 file into memory."""
        stream = self._fs.open(self._at(path))
        try:
            return bytes(stream.readAllBytes()).decode("utf-8")
        finally:
            stream.close()

    def publish(self, path: str, text: str) -> None:
        """Atomically write a small file, or raise `FileExistsError` if it already exists."""
        temp_path = self._at(f"_pending-{uuid.uuid4().hex}")
        final_path = self._at(path)
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode("utf-8"))
        finally:
            stream.close()
        self._fs.mkdirs(final_path.getParent())
        if self._fs.exists(final_path) or not self._fs.rename(temp_path, final_path):
            self._fs.delete(temp_path, False)
            raise FileExistsError(final_path.toString())

    def rename(self, path: str, new_path: str) -> None:
        if not self._fs.rename(self._at(path), self._at(new_path)):
            raise OSError(f"cannot rename {path} to {new_path}")

    def read(self, schema: StructType, uris: Sequence[str]) -> DataFrame:
        """Read Parquet files and folders. Columns missing from a file are read as null."""
        df = self.spark.read.schema(schema).parquet(*uris)
        # The limit lets the optimizer drop joins and unions with a table that is known to be empty.
        return df if uris else df.limit(0)

    def write(
        self, parent_path: str, rows: DataFrame, *partition_by: str
    ) -> ParquetOutput:
        """Write rows as Parquet to a new folder under `parent_path`."""
        output = self.new_output(parent_path, rows.schema)
        rows.write.partitionBy(*partition_by).parquet(output.uri)
        return output

    def new_output(self, parent_path: str, schema: StructType) -> ParquetOutput:
        """Return a unique output location under `parent_path` without creating it."""
        return ParquetOutput(
            self, self.resolve(f"{parent_path}/{uuid.uuid4().hex}"), schema
        )

    def temporary_child(self, prefix: str) -> str:
        """Create a temporary subfolder that is deleted when the application exits."""
        child = self._at(f"{prefix}-{uuid.uuid4().hex}")
        self._fs.mkdirs(child)
        self._fs.deleteOnExit(child)
        return child.toString()

    def _matches(self, pattern: str) -> Sequence:
        return self._fs.globStatus(self._at(pattern)) or ()

    def _at(self, path: str):
        return self._hadoop_path(self._root, path)


@dataclass(frozen=True)
class ParquetOutput:
    """A folder of Parquet files newly written by `Folder.write`."""

    parent: Folder
    uri: str
    schema: StructType

    def read(self) -> DataFrame:
        return self.parent.read(self.schema, [self.uri])

    def is_empty(self) -> bool:
        """Return True if no rows were written. Spark writes at most one file for an empty DataFrame."""
        return (
            len(self.parent._matches(f"{self.uri}/[^_.]*")) <= 1
            and self.read().isEmpty()
        )

    def folders(self, pattern: str) -> list[str]:
        """List the partition folders matching a pattern such as `month=*`."""
        return self.parent.glob(f"{self.uri}/{pattern}")

    def discard(self, pattern: str = ".") -> None:
        """Delete the partition folders matching a pattern, or the entire output by default."""
        for folder in self.folders(pattern):
            self.parent._fs.delete(self.parent._at(folder), True)


def scratch_folder(spark: SparkSession, prefix: str) -> str:
    """A new temporary folder that every executor can reach, inside `spark.checkpoint.dir`."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="playmart-"))
        checkpoint_dir = sc.getCheckpointDir()
    return Folder(spark, checkpoint_dir).temporary_child(prefix)


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize rows to a scratch table, which truncates their lineage and survives executor loss.

    This also gives Spark accurate size statistics for choosing downstream join strategies.
    """
    folder = Folder(rows.sparkSession, scratch_folder(rows.sparkSession, "rows"))
    output = ParquetOutput(folder, folder.uri, rows.schema)
    if (scoped_outputs := _scoped_scratch.get()) is not None:
        scoped_outputs.append(output)
    rows.write.mode("append").parquet(output.uri)
    return output.read()


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables `materialize` created in this scope. Others persist until the application exits."""
    token = _scoped_scratch.set(scoped_outputs := [])
    try:
        yield
    finally:
        _scoped_scratch.reset(token)
        for output in scoped_outputs:
            output.discard()
