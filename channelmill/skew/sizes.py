"""Size checks for choosing between a simple plan and a scalable one.

They use the optimizer's size estimate and do not trigger a Spark job. Setting
`spark.sql.autoBroadcastJoinThreshold` to -1 makes every table count as large.
"""

from pyspark.sql import DataFrame

# Adaptive query execution coalesces a shuffle of this size into one task regardless of partitioning.
MAX_SINGLE_TASK_BYTES = 1 << 20


def fits_broadcast(df: DataFrame) -> bool:
    """Whether the rows are within `spark.sql.autoBroadcastJoinThreshold`."""
    return _estimate_size_bytes(df) <= _get_broadcast_threshold(df)


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the DataFrame is too small to benefit from skew handling."""
    return _estimate_size_bytes(df) <= min(
        MAX_SINGLE_TASK_BYTES, _get_broadcast_threshold(df)
    )


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
