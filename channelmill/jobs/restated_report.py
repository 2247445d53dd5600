"""A stored report that supports upserts of restated rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.operators.report_rows import keep_active_rows
from channelmill.operators.restatements import (
    REPORT_ROW_KEY,
    is_readable,
    get_latest_versions,
    report_week,
)
from channelmill.sources.partitioned import PartitionedTable
from channelmill.sources.schemas import METRICS
from channelmill.sources.tables import replace_table

_SCHEMA = f"""
    origin string, origin_id bigint, {", ".join(f"{name} string" for name in REPORT_ROW_KEY + METRICS)},
    extracted_at timestamp, report_week date
"""


class RestatedReport:
    """The latest version of every report row, partitioned by week under `path`.

    A row that becomes inactive is kept as a tombstone, hidden from readers, so that a late-arriving
    older version cannot restore it. The result therefore does not depend on how the updates are
    batched, ordered or replayed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._table = PartitionedTable(spark, f"{path}/rows", _SCHEMA, "report_week")
        self._quarantine = f"{path}/quarantine"

    def start(self, report_rows: DataFrame) -> None:
        """Overwrite the report from a full extraction, keeping each row's latest active version."""
        rows = keep_active_rows(report_rows).withColumn("extracted_at", F.lit(None))
        self._table.overwrite(
            _get_latest_versions(_as_versions(rows, "report", "row_id"))
        )

    def merge(self, updates: DataFrame, load: str) -> None:
        """Upsert one load of updates, rewriting only the affected weekly partitions.

        Invalid updates are quarantined in the partition named by `load`. An interrupted load is
        safe to rerun.
        """
        invalid_updates = updates.filter(~is_readable()).distinct()
        replace_table(invalid_updates, f"{self._quarantine}/load={load}")

        versions = _as_versions(updates.filter(is_readable()), "update", "update_id")
        affected_weeks = self._table.partitions_of(versions)
        self._table.update(
            affected_weeks,
            lambda existing: _get_latest_versions(existing.unionByName(versions)),
        )

    def read(self) -> DataFrame:
        """Read the current active rows, with `origin` and `origin_id` for lineage."""
        return keep_active_rows(self._table.read()).drop("extracted_at", "report_week")

    def quarantined(self) -> DataFrame:
        """Read the quarantined updates from all loads."""
        return self._spark.read.parquet(self._quarantine)


def _as_versions(rows: DataFrame, origin: str, id_column: str) -> DataFrame:
    return rows.select(
        F.lit(origin).alias("origin"),
        F.col(id_column).alias("origin_id"),
        *REPORT_ROW_KEY,
        *METRICS,
        F.col("extracted_at").cast("timestamp"),
        report_week(),
    )


def _get_latest_versions(versions: DataFrame) -> DataFrame:
    """Return the latest version of each row.

    Rows from the full extraction have a null `extracted_at`, so any update takes precedence.
    """
    return get_latest_versions(versions, "extracted_at", "origin_id")
