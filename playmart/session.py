"""SparkSession setup for the CLI."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession

# The settings in this module do not affect query results.
STARTUP_CONF = {
    "spark.ui.enabled": "false",
    # A load reuses the same few hundred generated classes for every batch, so keep them cached.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}
TUNING_CONF = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    "spark.sql.codegen.useIdInClassName": "false",
}


def build_session(
    name: str = "playmart", conf: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. `conf` has the highest precedence, and cluster settings override `TUNING_CONF`."""
    spark = (
        SparkSession.builder.appName(name)
        .config(map={**STARTUP_CONF, **(conf or {})})
        .getOrCreate()
    )
    context_conf = spark.sparkContext.getConf()
    for key, value in TUNING_CONF.items():
        if not context_conf.contains(key):
            spark.conf.set(key, value)
    return spark
