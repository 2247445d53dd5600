"""Shared streaming job utilities: output layout, trigger configuration and deduplication.

A job writes its result to `<path>/result` and its checkpoint to `<path>/checkpoint`. Restarting
with the same path resumes from the checkpoint. The result is a plain Parquet table, to which each
micro-batch appends only its own rows or changes.
"""

from collections.abc import Callable
from typing import ClassVar

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from channelmill.session import settings
from channelmill.sources import files
from channelmill.sources.batches import BATCH_ID_COLUMN, BatchTable, Aggregator

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

# Streaming state is never evicted, so store it on disk with RocksDB. Values already set on the
# session take precedence.
_ROCKSDB_STATE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


class StreamingJob:
    """Base class for streaming jobs that write their output under `path`.

    With an `interval` such as `"1 minute"`, the job runs until stopped. Without one, it processes
    the available input and terminates. Spark fixes the number of `state_partitions` on the first
    run and never coalesces them, so tune it per job; the default is the session's shuffle
    partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        interval: str | None = None,
        state_partitions: int | None = None,
    ):
        self.spark = spark
        self.path = path
        self.result_path = f"{path}/result"
        self._trigger = (
            {"processingTime": interval} if interval else {"availableNow": True}
        )
        self._settings = (
            {_SHUFFLE_PARTITIONS: str(state_partitions)} if state_partitions else {}
        )

    def _append(self, df: DataFrame) -> StreamingQuery:
        """Append to the result using Spark's file sink, which commits each batch exactly once."""
        return self._start(
            df.writeStream.format("parquet").option("path", self.result_path)
        )

    def _on_each_batch(
        self, changes_df: DataFrame, process_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Call `process_batch` on each non-empty micro-batch, cached to allow repeated reads."""

        def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
            batch_df.persist(StorageLevel.MEMORY_AND_DISK)
            try:
                # count() evaluates every partition, which stateful operators need to commit state.
                if batch_df.count():
                    process_batch(batch_df, batch_id)
            finally:
                batch_df.unpersist()

        return self._start(
            changes_df.writeStream.outputMode("update").foreachBatch(
                process_cached_batch
            )
        )

    def _start(self, writer: DataStreamWriter) -> StreamingQuery:
        checkpoint = f"{self.path}/checkpoint"
        if files.exists(self.spark, self.result_path) and not files.exists(
            self.spark, checkpoint
        ):
            raise ValueError(
                f"{self.path} holds a result, but not the checkpoint to go on from"
            )
        checkpointed_writer = writer.option("checkpointLocation", checkpoint)
        state_config = {
            key: self.spark.conf.get(key, value)
            for key, value in _ROCKSDB_STATE_CONFIG.items()
        }
        # A query snapshots the session config at startup, so a temporary override is enough.
        with settings(self.spark, state_config | self._settings):
            return checkpointed_writer.trigger(**self._trigger).start()


class ChangeStream(StreamingJob):
    """A streaming job that writes a change log of rows matching `schema`, tagged by `batch_id`.

    `fold` is the aggregation that reduces the change log to the current snapshot.
    """

    schema: ClassVar[str]
    fold: ClassVar[Aggregator]

    def read(self, compacted: str | None = None) -> DataFrame:
        """Return the current snapshot. Pass a `compacted` table to avoid rereading its batches."""
        snapshot_df = self.fold(self._result.read(compacted))
        return self._present(snapshot_df.to(StructType.fromDDL(self.schema)))

    def compact(
        self, path: str, max_batch_id: int | None = None, compacted: str | None = None
    ) -> None:
        """Compact the batches up to `max_batch_id` (default: all) into a new table.

        Safe to call while the job is running. Given a previously `compacted` table, only newer
        batches are read.
        """
        # Cap at the latest batch; otherwise readers would skip future batches as already compacted.
        latest_batch_id = (
            self._result.read(compacted)
            .agg(F.max(BATCH_ID_COLUMN))
            .fillna(-1)
            .first()[0]
        )
        max_batch_id = (
            latest_batch_id
            if max_batch_id is None
            else min(max_batch_id, latest_batch_id)
        )
        self._result.compact(path, max_batch_id, self.fold, compacted)

    def _present(self, snapshot_df: DataFrame) -> DataFrame:
        """Post-process the snapshot before it is returned to readers. A no-op by default."""
        return snapshot_df

    @property
    def _result(self) -> BatchTable:
        return BatchTable(self.spark, self.result_path, self.schema)


def filter_to_batch_range(
    batch_df: DataFrame, column: str, stored_df: DataFrame, margin: int = 0
) -> DataFrame:
    """Filter `stored_df` to the batch's range of a numeric or date column, widened by `margin`.

    The range predicate lets Spark skip files outside the range.
    """
    lower_bound, upper_bound = batch_df.agg(
        F.min(column) - margin, F.max(column) + margin
    ).first()
    return stored_df.filter(F.col(column).between(lower_bound, upper_bound))


def deduplicate_stream(df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the batch where it first appears. Requires update mode.

    Unlike `dropDuplicates`, this is an aggregation, so duplicates are combined before the shuffle
    and a heavily duplicated row cannot overload a single task. It relies on `current_timestamp`
    returning the batch timestamp, which is preserved when a batch is replayed after a restart.
    """
    return (
        df.withColumn("_batch_time", F.current_timestamp())
        .groupBy(*df.columns)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"))
        .filter("_is_new")
        .drop("_is_new")
    )
