"""DataFrame size estimates based on the file sizes Spark has already listed, without scanning data.

PySpark prints these statistics in `explain("cost")` but has no method that returns them, so this module
reads them from the JVM. They are only used to choose between equivalent plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from playmart.sources.storage import materialize


def input_bytes(rows: DataFrame) -> int:
    """Return the total size of the input files of `rows`."""
    scans = rows._jdf.queryExecution().analyzed().collectLeaves()
    return sum(
        int(str(scans.apply(i).computeStats().sizeInBytes()))
        for i in range(scans.size())
    )


def is_small(rows: DataFrame) -> bool:
    """Whether all input of `rows` lies within `spark.sql.autoBroadcastJoinThreshold`."""
    return input_bytes(rows) <= _broadcast_threshold(rows)


def will_be_broadcast(rows: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for `rows` qualifies it for a broadcast join."""
    return int(
        str(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    ) <= _broadcast_threshold(rows)


def measured(rows: DataFrame) -> DataFrame:
    """Materialize `rows` if its input is large, so that joins are planned on its actual, possibly small, size."""
    return rows if is_small(rows) else materialize(rows)


def repartition_small_input(rows: DataFrame) -> DataFrame:
    """Repartition across all cores ahead of expensive work if the input is too small to be read in parallel."""
    return (
        rows.repartition(rows.sparkSession.sparkContext.defaultParallelism)
        if is_small(rows)
        else rows
    )


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the number of shuffle partitions for `rows`, before Spark coalesces small ones."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _broadcast_threshold(rows: DataFrame) -> int:
    return max(
        0,
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold(),
    )
