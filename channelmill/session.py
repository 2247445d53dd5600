"""SparkSession creation and default configuration for channelmill jobs."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

_STARTUP_CONFIG = {
    "spark.ui.enabled": "false",
    # Recording a Python call site for every Column makes large plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Python workers need tens of times an Arrow batch's size in working memory.
SMALL_ARROW_BATCH_CONFIG = {"spark.sql.execution.arrow.maxBytesPerBatch": "2m"}

# Cluster settings take precedence over these defaults. They do not affect results, except for
# the date that "today" resolves to.
DEFAULT_CONFIG = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Lets timestamp filters skip row groups using Parquet statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Lets a task write accepted and quarantined rows concurrently without sorting them. Set for
    # the whole session, because changing it during a write makes the write fail.
    "spark.sql.maxConcurrentOutputFileWriters": "4",
    # Sketches start small, so a task can hold many before falling back to sort-based aggregation.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "65536",
    **SMALL_ARROW_BATCH_CONFIG,
}


def build_session(
    master: str | None = None, overrides: Mapping[str, str] | None = None
) -> SparkSession:
    """Create a SparkSession, or return the active one unchanged.

    Omit `master` when running under spark-submit.
    """
    if active_session := SparkSession.getActiveSession():
        return active_session
    builder = SparkSession.builder.appName("channelmill")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**_STARTUP_CONFIG, **(overrides or {})}).getOrCreate()
    for key, value in DEFAULT_CONFIG.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def settings(spark: SparkSession, changes: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. The overrides are also visible to other threads."""
    previous_config = {key: spark.conf.get(key, None) for key in changes}
    try:
        for key, value in changes.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_config.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
