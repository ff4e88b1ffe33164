"""Native Spark bucketing for Parquet directories, so identically bucketed tables can join without a shuffle.

Spark only supports bucketing for catalog tables, so the directories are temporarily registered as an external table
while writing or planning a read. The session's in-memory catalog is sufficient for this.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, pmod
from pyspark.sql.types import StructType

from playmart.sources.storage import ParquetOutput

_FILE_SYSTEM_PREFIX_PATTERN = re.compile(r"[^:]+:(?://[^/]*)?/")


class BucketSpec(NamedTuple):
    """Bucketing specification that hashes rows on `key` into `count` buckets."""

    key: str
    count: int

    def write(
        self, df: DataFrame, output: ParquetOutput, *partition_by: str
    ) -> ParquetOutput:
        # Rebalancing splits a hot key's bucket across multiple tasks.
        rebalanced = df.withColumn(
            "_bucket", pmod(F.hash(self.key), lit(self.count))
        ).hint("rebalance", "_bucket")
        writer = (
            rebalanced.drop("_bucket")
            .write.bucketBy(self.count, self.key)
            .sortBy(self.key)
        )
        with _temp_external_table(df.sparkSession) as table_name:
            writer.saveAsTable(
                table_name,
                "parquet",
                partitionBy=list(partition_by) or None,
                path=output.uri,
            )
        return output

    def read(
        self, spark: SparkSession, schema: StructType, uris: Sequence[str]
    ) -> DataFrame:
        """Read files and directories, which must share a file system and have been written with this bucket spec."""
        root = _FILE_SYSTEM_PREFIX_PATTERN.match(uris[0])[0]
        escaped_paths = ",".join(
            re.sub(r"[\\{}\[\]*?,]", r"\\\g<0>", uri.removeprefix(root)) for uri in uris
        )
        glob_pattern = f"{root}{{{escaped_paths}}}".replace("\\", "\\\\").replace(
            "'", "\\'"
        )
        with _temp_external_table(spark) as table_name:
            spark.sql(
                f"CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet"
                f" CLUSTERED BY ({self.key}) INTO {self.count} BUCKETS LOCATION '{glob_pattern}'"
            )
            return spark.table(table_name).select(schema.fieldNames())


@contextmanager
def _temp_external_table(spark: SparkSession) -> Iterator[str]:
    """Yield a unique external table name and drop the table on exit, leaving its data files intact."""
    table_name = f"playmart_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
