"""Versioned Parquet tables with atomic commits.

Spark cannot update, delete from or atomically replace plain Parquet. A table is therefore a list of
Parquet paths (parts) tracked in numbered commit files. Newly written parts are invisible to readers
until the next commit file references them. Committed files are never modified or deleted.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.types import StructField, StructType

from playmart.functions.calendar import DayRange, day_of, in_date_ranges
from playmart.schemas import DATE, TableSpec
from playmart.sources.buckets import BucketSpec
from playmart.sources.storage import Folder, ParquetOutput

# Spark pushes Parquet filters down for dates but not for TIMESTAMP_NTZ, so dated tables store both.
_STORED_DATE = StructField("stored_date", DATE)


class MissingTableError(LookupError):
    """A table was used before it was created, or after it was dropped."""


class ConcurrentChangeError(RuntimeError):
    """Another job committed to a table after this one had read it."""


@dataclass(frozen=True)
class Table:
    """An immutable snapshot of one table version.

    Methods that modify the table return a draft: an uncommitted `Table` that can be read and
    modified further, and becomes visible to other readers only after `commit`.

    Attributes:
        schema: the schema the table was created with, or None if the table does not exist.
        parts: the Parquet files and folders that hold its rows.
        notes: job metadata, such as the next available ID, committed atomically with the rows.
    """

    root: Folder
    spec: TableSpec
    version: int = 0
    schema: StructType | None = None
    parts: tuple[str, ...] = ()
    notes: Mapping[str, Any] = field(default_factory=dict)

    @property
    def exists(self) -> bool:
        return self.schema is not None

    @property
    def buckets(self) -> BucketSpec | None:
        """The bucketing shared by all parts, if any. Subsequent writes preserve it."""
        return BucketSpec(*self.notes["buckets"]) if self.notes.get("buckets") else None

    @property
    def commit_folder(self) -> str:
        return f"{self.root.uri}/{self.spec.name}/commits"

    @classmethod
    def latest(cls, root: Folder, spec: TableSpec) -> Table:
        """Load the latest committed version, found by exponential search over the commit files."""
        table, version, step = cls(root, spec), 0, 1
        while step:
            if root.exists(table._commit_file(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return table.as_of(version)

    def as_of(self, version: int) -> Table:
        """Load a committed version. Version 0 is a plain `<name>.parquet` in the warehouse, if one exists."""
        if version == 0:
            initial_parts = tuple(self.root.glob(f"{self.spec.name}.parquet"))
            return Table(
                self.root,
                self.spec,
                0,
                self.spec.schema if initial_parts else None,
                initial_parts,
            )
        manifest = json.loads(self.root.read_text(self._commit_file(version)))
        schema = manifest["schema"] and StructType.fromJson(manifest["schema"])
        parts = tuple(self.root.resolve(part) for part in manifest["parts"])
        return Table(self.root, self.spec, version, schema, parts, manifest["notes"])

    def commit(self) -> Table:
        """Commit this draft as the next version after its base version."""
        manifest = {
            "version": self.version + 1,
            "schema": self.schema and self.schema.jsonValue(),
            "parts": [self.root.relative(part) for part in self.parts],
            "notes": self.notes,
        }
        try:
            self.root.publish(self._commit_file(self.version + 1), json.dumps(manifest))
        except FileExistsError as error:
            raise ConcurrentChangeError(
                f"{self.spec.name} changed since version {self.version}"
            ) from error
        return replace(self, version=self.version + 1)

    def read(self, *audit_columns: str) -> DataFrame:
        """Read the table's columns plus the requested audit columns."""
        return self._read([self.spec.audit[name] for name in audit_columns])

    def read_days(self, ranges: Sequence[DayRange]) -> DataFrame:
        """Read the rows of a dated table in any of the date ranges, using Parquet statistics to skip other days."""
        stored_date = col(_STORED_DATE.name)
        candidates = self._read([_STORED_DATE]).filter(
            stored_date.isNull() | in_date_ranges(stored_date, ranges)
        )
        return candidates.filter(
            in_date_ranges(day_of(self.spec.dated_by), ranges)
        ).drop(_STORED_DATE.name)

    def extends(self, earlier: Table) -> bool:
        """Return whether all changes since an earlier version were append-only."""
        return set(earlier.parts) <= set(self.parts)

    def since(self, earlier: Table) -> Table:
        """Return a draft with only the parts added since an earlier version."""
        earlier_parts = set(earlier.parts)
        return self.only(part for part in self.parts if part not in earlier_parts)

    def only(self, parts: Iterable[str]) -> Table:
        """Return a draft with only the given Parquet files or folders."""
        return replace(self, parts=tuple(parts))

    def write(self, df: DataFrame, *partition_by: str) -> ParquetOutput:
        """Write rows in the table's storage layout without adding them to the table."""
        if self.spec.dated_by:
            df = df.withColumn(_STORED_DATE.name, day_of(self.spec.dated_by))
        data_path = f"{self.spec.name}/data"
        if self.buckets:
            return self.buckets.write(
                df, self.root.new_output(data_path, df.schema), *partition_by
            )
        if self.spec.sort_by:
            df = df.sortWithinPartitions(*partition_by, *self.spec.sort_by)
        return self.root.write(data_path, df, *partition_by)

    def attach(self, *parts: str) -> Table:
        """Return a draft with existing Parquet files or folders added."""
        return replace(self, parts=self.parts + parts)

    def append(self, df: DataFrame, max_files: int | None = None) -> Table:
        """Return a draft with the rows appended. An empty DataFrame adds no part."""
        df = self.spec.fold(df) if self.spec.fold else df
        output = self.write(
            df.coalesce(max_files) if max_files else df, *self.spec.folder_by
        )
        if output.is_empty():
            output.discard()
            return self
        return self.attach(output.uri)

    def emptied(self) -> Table:
        """Return a draft with the table truncated."""
        return replace(self, parts=())

    def overwrite(self, df: DataFrame) -> Table:
        """Return a draft with all rows replaced by `df`, which may be derived from this table."""
        return self.emptied().append(df)

    def note(self, key: str, value: Any) -> Table:
        """Return a draft with `notes[key]` set to a JSON-serializable value."""
        return replace(self, notes={**self.notes, key: value})

    def _read(self, extra_fields: Sequence[StructField]) -> DataFrame:
        schema = StructType([*self.schema, *extra_fields])
        if self.buckets and self.parts:
            return self.buckets.read(self.root.spark, schema, self.parts)
        df = self.root.read(schema, self.parts)
        if self.spec.fold and len(self.parts) > 1:
            return self.spec.fold(df)
        # Restore the column order, since Spark moves partition columns to the end.
        return (
            df if df.columns == schema.fieldNames() else df.select(schema.fieldNames())
        )

    def _commit_file(self, version: int) -> str:
        return f"{self.commit_folder}/{version:010d}.json"
