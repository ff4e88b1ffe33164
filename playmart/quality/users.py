"""Preview the changes that an upsert would make to the user dimension."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    col,
    concat_ws,
    count_if,
    lit,
    struct,
    to_json,
    when,
)

from playmart.plans import derive
from playmart.schemas import DIM_USERS, STG_EVENTS
from playmart.sources.warehouse import Warehouse

_ATTRIBUTES = [name for name in DIM_USERS.columns if name not in DIM_USERS.key]


def pending_user_changes(spark: SparkSession, location: str) -> DataFrame:
    """Return existing users whose rows a merge would change. Run before the merge, which keeps no history.

    `changed_columns` lists the columns in which a user would lose or gain a value.
    """
    warehouse = Warehouse(spark, location)
    existing = warehouse.read(DIM_USERS).withColumn("staged", lit(False))
    staged = derive.user_rows(warehouse.read(STG_EVENTS)).withColumn(
        "staged", lit(True)
    )
    # Serialize the full row so that it can be compared like any other column.
    combined = existing.union(staged).withColumn("row", to_json(struct(*_ATTRIBUTES)))
    value_presence = (
        combined.unpivot(
            ["user_id", "staged"], ["row", *_ATTRIBUTES], "aspect", "value"
        )
        .groupBy("user_id", "aspect", "value")
        .agg(bool_or(~col("staged")).alias("before"), bool_or("staged").alias("after"))
    )
    column_name = col("aspect")
    in_target = col("before")
    in_source = col("after")
    changed_columns = [
        when(bool_or((column_name == name) & (in_target != in_source)), name)
        for name in _ATTRIBUTES
    ]
    user_diffs = value_presence.groupBy("user_id").agg(
        count_if((column_name == "row") & in_target & in_source).alias("rows_kept"),
        count_if((column_name == "row") & ~in_source).alias("rows_removed"),
        count_if((column_name == "row") & ~in_target).alias("rows_added"),
        concat_ws(",", *changed_columns).alias("changed_columns"),
        (bool_or(in_target) & bool_or(in_source)).alias("is_replaced"),
    )
    return user_diffs.filter("is_replaced AND rows_removed + rows_added > 0").drop(
        "is_replaced"
    )
