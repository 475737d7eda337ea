"""A Spark session configured for these jobs."""

from __future__ import annotations

from pyspark.sql import SparkSession


def build_session(app_name: str = "coinlake", master: str | None = None, conf: dict[str, str] | None = None) -> SparkSession:
    """Session with adaptive execution and UTC as the session time zone.

    Adaptive execution re-plans joins from runtime sizes (broadcasting a side
    only when it is measured small), coalesces small shuffle partitions and
    splits skewed ones. Settings already given by the cluster win over
    nothing here except the time zone, which the jobs rely on for dates.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    for key, value in {**defaults, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()
