"""Append-only Parquet tables, written one batch at a time."""

from collections.abc import Callable
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from channelmill.sources import files
from channelmill.sources.outputs import (
    draft_beside,
    resolve_readable_path,
    check_no_overlap,
    replacing,
    finalize_replacement,
)

BATCH_ID_COLUMN = "batch_id"

Aggregator = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class BatchTable:
    """A table at `path`, partitioned by `batch_id` and readable by any Parquet reader."""

    spark: SparkSession
    path: str
    schema: str

    def read(self, compacted: str | None = None) -> DataFrame:
        """Read all batches written so far, including the `batch_id` column.

        If given, the `compacted` table written by `compact` is read instead of the batches it covers.
        """
        paths = [self.path] if files.exists(self.spark, self.path) else []
        df = self._scan(*paths)
        if not compacted:
            return df
        compacted_df = self._scan(resolve_readable_path(self.spark, compacted))
        max_batch_id = compacted_df.agg(F.max(BATCH_ID_COLUMN)).first()[0]
        return (
            df
            if max_batch_id is None
            else compacted_df.union(df.filter(F.col(BATCH_ID_COLUMN) > max_batch_id))
        )

    def append(self, df: DataFrame, batch_id: int) -> None:
        """Commit a batch with a single rename. Existing batches are skipped, so replay is idempotent."""
        partition_path = f"{self.path}/{BATCH_ID_COLUMN}={batch_id}"
        if not files.exists(self.spark, partition_path):
            with draft_beside(self.spark, self.path) as staging_path:
                df.to(StructType.fromDDL(self.schema)).write.parquet(staging_path)
                files.move(self.spark, staging_path, partition_path)

    def publish(
        self, batches_df: DataFrame, validate: Callable[[DataFrame], None] | None = None
    ) -> None:
        """Replace the table with these batches once they are written and pass `validate`, if given."""
        schema = self._with_batch()
        with replacing(
            self.spark, self.path, f"batches of {', '.join(schema.names)}"
        ) as staging_path:
            # Rebalancing writes a small batch as one file and splits a large one across tasks.
            batches_df.to(schema).hint("rebalance", BATCH_ID_COLUMN).write.parquet(
                staging_path, partitionBy=BATCH_ID_COLUMN
            )
            if validate:
                validate(self._scan(staging_path))

    def compact(
        self,
        path: str,
        max_batch_id: int,
        aggregate: Aggregator,
        compacted: str | None = None,
    ) -> "BatchTable":
        """Write a new table with all batches through `max_batch_id` compacted into that batch.

        `aggregate` reduces change records to current state and must accept its own output mixed
        with changes. Later batches are copied as is. This table is not modified, and the new one
        is published only if both aggregate to the same rows. It may build on, and replace, an
        earlier `compacted` table.
        """
        if not files.exists(self.spark, self.path):
            raise FileNotFoundError(f"there are no batches at {self.path}")
        check_no_overlap(self.spark, path, [self.path])
        finalize_replacement(self.spark, path)
        source_df = self.read(compacted)
        should_compact = F.col(BATCH_ID_COLUMN) <= max_batch_id
        columns = StructType.fromDDL(self.schema).names

        def validate_totals(written_df: DataFrame) -> None:
            before_df, after_df = (
                aggregate(df).select(columns) for df in (source_df, written_df)
            )
            signed_df = before_df.withColumn("_sign", F.lit(1)).union(
                after_df.withColumn("_sign", F.lit(-1))
            )
            diff_df = signed_df.groupBy(columns).agg(F.sum("_sign").alias("_balance"))
            if not diff_df.filter(F.col("_balance") != 0).isEmpty():
                raise ValueError(f"compacting {self.path} would change its totals")

        compacted_df = aggregate(source_df.filter(should_compact)).select(
            *columns, F.lit(max_batch_id).alias(BATCH_ID_COLUMN)
        )
        table = replace(self, path=path)
        table.publish(
            compacted_df.unionByName(source_df.filter(~should_compact)), validate_totals
        )
        return table

    def _scan(self, *paths: str) -> DataFrame:
        return self.spark.read.schema(self._with_batch()).parquet(*paths)

    def _with_batch(self) -> StructType:
        return StructType.fromDDL(f"{self.schema}, {BATCH_ID_COLUMN} bigint")


@dataclass(frozen=True)
class DailyStateTable:
    """Streaming state partitioned by day, so each batch reads only the days it needs.

    A replayed batch appends its rows again, so use this only where duplicates are harmless.
    """

    spark: SparkSession
    path: str
    schema: str

    def append(self, df: DataFrame, day: Column, batch_id: int) -> None:
        """Append a batch's rows, partitioned by `day`, which must not be null."""
        batch_df = df.withColumns({BATCH_ID_COLUMN: F.lit(batch_id), "day": day})
        batch_df = batch_df.to(
            StructType.fromDDL(f"{self.schema}, {BATCH_ID_COLUMN} bigint, day date")
        )
        batch_df.hint("rebalance", "day").write.parquet(
            self.path, mode="append", partitionBy="day"
        )

    def before(self, batch_id: int, days_df: DataFrame) -> DataFrame:
        """Read earlier batches for the dates in `days_df`, without listing files in other partitions."""
        partition_names_df = days_df.toDF("day").select(
            F.concat(F.lit("day="), F.col("day").cast("string"))
        )
        requested_partitions = {
            name for (name,) in partition_names_df.distinct().collect()
        }
        existing_partitions = {
            entry.name for entry in files.list_folder(self.spark, self.path)
        }
        paths = (
            f"{self.path}/{name}"
            for name in sorted(requested_partitions & existing_partitions)
        )
        df = self.spark.read.schema(f"{self.schema}, {BATCH_ID_COLUMN} bigint").parquet(
            *paths
        )
        return df.filter(F.col(BATCH_ID_COLUMN) < batch_id).drop(BATCH_ID_COLUMN)
