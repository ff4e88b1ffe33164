"""Checks for not-null and unique key constraints, which Parquet tables cannot declare."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when

from playmart.schemas import TableSpec


class MissingValueError(ValueError):
    """Raised when a row to be written has a null in a required column."""

    def __init__(self, table: str, column: str):
        super().__init__(
            f"cannot write {table}: the required column {column} would be null"
        )
        self.table = table
        self.column = column


def first_missing_column(spec: TableSpec) -> Column:
    """Return the name of the first required column that is null in a row, or null if there is none."""
    return coalesce(*(when(col(name).isNull(), name) for name in spec.required))


def validate_not_null(df: DataFrame, spec: TableSpec) -> None:
    """Raise `MissingValueError` if any required column contains a null."""
    # The filter is pushed down to the scan, so only incomplete rows pass through the joins upstream of `df`.
    null_column = (
        df.filter(first_missing_column(spec).isNotNull())
        .agg(F.min(first_missing_column(spec)))
        .first()[0]
    )
    if null_column:
        raise MissingValueError(spec.name, null_column)


def count_nulls(df: DataFrame, spec: TableSpec, copies: Column | int = 1) -> DataFrame:
    """Count total rows (`candidates`) and `null_rows` per required column, weighting each row by `copies`."""

    def count_where(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, copies)), lit(0))

    null_counts = [
        count_where(col(name).isNull()).alias(name) for name in spec.required
    ]
    return (
        df.agg(count_where(lit(True)).alias("candidates"), *null_counts)
        .unpivot("candidates", list(spec.required), "column_name", "null_rows")
        .select(
            lit(spec.name).alias("table_name"), "column_name", "candidates", "null_rows"
        )
    )


def find_duplicate_keys(
    df: DataFrame, spec: TableSpec, *aggregates: Column
) -> DataFrame:
    """Return the keys that occur in multiple rows, with their `row_count` and any additional `aggregates`."""
    return (
        df.groupBy(*spec.key)
        .agg(count("*").alias("row_count"), *aggregates)
        .filter("row_count > 1")
    )


def has_multiple_values(column: str) -> Column:
    """Return an aggregate that is true if a column has multiple distinct values in its group, counting null as one."""
    non_null_count = count(column)
    return (non_null_count > 0) & (
        (non_null_count < count("*")) | (F.min(column) != F.max(column))
    )
