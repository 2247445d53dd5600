"""A Parquet table that is updated incrementally by overwriting selected partitions."""

import json
import uuid
from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from channelmill.sources import files
from channelmill.sources.outputs import claim, replacing

PartitionValue = date | int


@dataclass(frozen=True)
class PartitionedTable:
    """A table at `path`, partitioned by a non-null date or bucket number in `column`.

    Plain Parquet cannot overwrite multiple partitions atomically, so new rows are fully staged
    under `_pending` first. If an update is interrupted, the next one completes it from there.
    Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    column: str

    def read(self, partitions: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing files in the rest."""
        existing_names = {
            entry.name for entry in files.list_folder(self.spark, self.path)
        }
        if partitions is None:
            names = {
                name for name in existing_names if name.startswith(f"{self.column}=")
            }
        else:
            names = existing_names & set(map(self._folder_name, partitions))
        if not names:
            return self._no_rows()
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return self._conform(
            reader.parquet(*(f"{self.path}/{name}" for name in sorted(names)))
        )

    def partitions_of(self, df: DataFrame) -> list[PartitionValue]:
        """Return the sorted distinct partition values in `df`."""
        return sorted(row[0] for row in df.select(self.column).distinct().collect())

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        with replacing(self.spark, self.path, self._kind()) as staging_path:
            self._writer(df).save(staging_path)

    def update(
        self,
        partitions: Collection[PartitionValue],
        transform: Callable[[DataFrame], DataFrame],
        batch_id: int | None = None,
    ) -> None:
        """Overwrite only the given partitions with the result of applying `transform` to them.

        If the transform is not idempotent, pass a `batch_id` and reuse it on retries.
        """
        claim(self.spark, self.path, self._kind())
        last_batch_id = self._recover()
        if batch_id is not None and batch_id == last_batch_id:
            return
        updated_df = self._conform(transform(self.read(partitions)))
        updated_df.write.parquet(self._pending("rows"), mode="overwrite")
        staged_partitions = set(self.partitions_of(self._pending_rows()))
        if unexpected_partitions := staged_partitions.difference(partitions):
            raise ValueError(
                f"rows lie outside the partitions to replace: {sorted(unexpected_partitions)}"
            )
        dirs_to_clear = sorted(
            map(self._folder_name, set(partitions) - staged_partitions)
        )
        plan = json.dumps(
            {"id": uuid.uuid4().hex, "batch_id": batch_id, "emptied": dirs_to_clear}
        )
        files.write_text(self.spark, self._pending("plan"), plan)
        self._apply(plan)

    def _recover(self) -> int | None:
        """Complete the last update if it was interrupted, and return its `batch_id`."""
        plan = files.read_text(self.spark, self._pending("plan"))
        if not plan:
            return None
        if files.read_text(self.spark, self._pending("done")) != plan:
            self._apply(plan)
        return json.loads(plan)["batch_id"]

    def _apply(self, plan: str) -> None:
        writer = self._writer(self._pending_rows())
        writer.save(self.path, mode="overwrite", partitionOverwriteMode="dynamic")
        for name in json.loads(plan)["emptied"]:
            if files.exists(self.spark, f"{self.path}/{name}"):
                empty_df = self._no_rows().drop(self.column)
                empty_df.write.parquet(f"{self.path}/{name}", mode="overwrite")
        files.write_text(self.spark, self._pending("done"), plan)

    def _kind(self) -> str:
        return f"table by {self.column} of {', '.join(StructType.fromDDL(self.schema).names)}"

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        # Rebalancing gives a small partition one file and splits a large one over many tasks.
        rebalanced_df = self._conform(df).hint("rebalance", self.column)
        return rebalanced_df.write.format("parquet").partitionBy(self.column)

    def _conform(self, df: DataFrame) -> DataFrame:
        return df.to(StructType.fromDDL(self.schema))

    def _no_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet()

    def _pending_rows(self) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(self._pending("rows"))

    def _pending(self, name: str) -> str:
        return f"{self.path}/_pending/{name}"

    def _folder_name(self, partition: PartitionValue) -> str:
        return f"{self.column}={partition}"
