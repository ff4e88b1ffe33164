"""Access and lifecycle management for the tables in a warehouse folder."""

from __future__ import annotations

import uuid
from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from playmart.schemas import FEED_REJECTS, WAREHOUSE_TABLES, TableSpec, columns
from playmart.sources.storage import Folder, scratch_folder
from playmart.sources.table import MissingTableError, Table


class Warehouse:
    """The tables stored at one location. A folder of plain `<table>.parquet` data is a valid initial state."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.root = Folder(spark, location)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty temporary warehouse that is deleted when the application exits."""
        return cls(spark, scratch_folder(spark, "warehouse"))

    @property
    def location(self) -> str:
        return self.root.uri

    def has(self, spec: TableSpec) -> bool:
        return Table.latest(self.root, spec).exists

    def table(self, spec: TableSpec) -> Table:
        """Return the current version of a table, or raise `MissingTableError` if it does not exist."""
        table = Table.latest(self.root, spec)
        if not table.exists:
            raise MissingTableError(f"there is no table {spec.name} in {self.location}")
        return table

    def tables(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> list[Table]:
        """Return the current versions of the given tables, by default the staging and star schema tables."""
        return [self.table(spec) for spec in specs]

    def stored_tables(
        self, declared_specs: Iterable[TableSpec] = WAREHOUSE_TABLES
    ) -> list[Table]:
        """List all existing tables. Those not in `declared_specs` get a default spec and are read as plain rows."""
        names = sorted(folder.split("/")[-2] for folder in self.root.glob("*/commits"))
        specs = {name: TableSpec(name, columns()) for name in names} | {
            spec.name: spec for spec in declared_specs
        }
        return [
            table
            for spec in specs.values()
            if (table := Table.latest(self.root, spec)).exists
        ]

    def read(self, spec: TableSpec) -> DataFrame:
        """Read the current snapshot of a table. Later commits do not affect the DataFrame."""
        return self.table(spec).read()

    def register_views(self, declared_specs: Iterable[TableSpec]) -> None:
        """Register each table's current snapshot as a temporary view of the same name for `spark.sql`."""
        for table in self.stored_tables(declared_specs):
            table.read().createOrReplaceTempView(table.spec.name)

    def create(self, spec: TableSpec) -> Table:
        """Create an empty table if it does not exist, and return its current version."""
        table = Table.latest(self.root, spec)
        if table.exists:
            return table
        return replace(table, schema=spec.schema).note("id", uuid.uuid4().hex).commit()

    def drop(self, spec: TableSpec) -> None:
        """Drop a table if it exists. Its files are retained so that active readers can finish."""
        table = Table.latest(self.root, spec)
        if table.exists:
            Table(self.root, spec, table.version).commit()

    def create_all(self) -> Warehouse:
        """Create any missing staging and star schema tables, leaving existing tables unchanged."""
        for spec in WAREHOUSE_TABLES:
            self.create(spec)
        return self

    def reset(self) -> Warehouse:
        """Drop the staging, rejects and star schema tables, then recreate empty staging and star schema tables.

        Tables created by exports and streams are kept. To restart a stream from scratch, drop its tables too.
        """
        for spec in (*WAREHOUSE_TABLES, FEED_REJECTS):
            self.drop(spec)
        return self.create_all()

    def clone(self, specs: Iterable[TableSpec] = WAREHOUSE_TABLES) -> Warehouse:
        """Shallow-clone the given tables into a scratch warehouse without copying or modifying their files."""
        clone = Warehouse.scratch(self.spark)
        for table in self.tables(specs):
            Table(
                clone.root,
                table.spec,
                0,
                table.schema,
                table.parts,
                {"buckets": table.buckets},
            ).commit()
        return clone


def read_table(spark: SparkSession, location: str, spec: TableSpec) -> DataFrame:
    """Read the committed rows of a table from the warehouse at `location`."""
    return Warehouse(spark, location).read(spec)
