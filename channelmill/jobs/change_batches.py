"""Store hourly deltas of the daily channel totals, and compact older batches into one.

Summing either the hourly or the compacted table by property, day and channel gives the current
totals. Summing up to a given `batch_end` gives the totals a dashboard showed at that time.
"""

from datetime import UTC, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.dates import to_microseconds, whole_periods
from channelmill.operators.properties import select_properties
from channelmill.operators.restatements import is_readable
from channelmill.operators.total_changes import (
    TOTALS_SCHEMA,
    add_up,
    compute_batch_deltas,
)
from channelmill.sources.batches import BATCH_ID_COLUMN, BatchTable

_HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
_SCHEMA = f"batch_end timestamp, {TOTALS_SCHEMA}"


def store_hourly_changes(updates: DataFrame, registry: DataFrame, path: str) -> None:
    """Overwrite the table at `path` with one batch per UTC hour in which updates were received.

    The batch ID is `batch_end` in hours since the Unix epoch. All hours are computed in one job.
    """
    valid_updates = select_properties(updates.filter(is_readable()), registry)
    batch_id = whole_periods(F.unix_micros("received_ts"), _HOUR) + 1
    deltas = compute_batch_deltas(
        valid_updates.withColumn(BATCH_ID_COLUMN, batch_id).drop("received_ts"),
        BATCH_ID_COLUMN,
    )
    batch_end = F.timestamp_micros(F.col(BATCH_ID_COLUMN) * to_microseconds(_HOUR))
    table = BatchTable(updates.sparkSession, path, _SCHEMA)
    table.publish(deltas.withColumn("batch_end", batch_end))


def compact_changes(
    spark: SparkSession, source_path: str, target_path: str, cut_off: datetime
) -> None:
    """Copy the source batches to `target_path`, compacting those that end by `cut_off` into one."""

    def sum_deltas(deltas: DataFrame) -> DataFrame:
        return add_up(deltas).withColumn("batch_end", F.lit(cut_off))

    BatchTable(spark, source_path, _SCHEMA).compact(
        target_path, (cut_off - _EPOCH) // _HOUR, sum_deltas
    )


def read_changes(spark: SparkSession, path: str) -> DataFrame:
    """Read an hourly or compacted table, with one row per `batch_end` and group."""
    return BatchTable(spark, path, _SCHEMA).read().drop(BATCH_ID_COLUMN)
