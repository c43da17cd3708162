"""Spark session configuration.

Results are independent of session settings, including the time zone. The settings here only
affect performance.
"""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

RUNTIME_DEFAULTS = {
    # Split skewed join partitions even if this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join when all lookup partitions fit, to avoid sorting wide fact rows.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The marts exceed the default of 100 fields, above which every operator copies the whole row.
    "spark.sql.codegen.maxFields": "200",
}


def apply_defaults(spark: SparkSession) -> None:
    """Apply the runtime defaults for any settings not already set on the session."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override SQL settings for the duration of a `with` block."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def build_session(
    app_name: str, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session.

    Master, memory and the shuffle partition count come from `settings` or spark-submit.
    """
    spark = (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        # Recording a Python call site for every column expression slows planning for wide marts.
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        # A single mart generates more classes than the default codegen cache size of 100.
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        # Adaptive query execution regenerates the full plan description after every stage.
        .config("spark.sql.ui.explainMode", "simple")
        .config(map=dict(settings or {}))
        .getOrCreate()
    )
    apply_defaults(spark)
    return spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
