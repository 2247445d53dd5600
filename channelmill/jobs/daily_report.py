"""A daily report partitioned by date, so late events only require refreshing a few partitions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from channelmill.functions.channels import DEFAULT_RULES, Rule, channel_group
from channelmill.functions.dates import (
    REPORT_START,
    TODAY,
    DateLike,
    date_range,
    resolve_date,
)
from channelmill.functions.text import fill_not_set
from channelmill.operators.metrics import MONEY_TYPE
from channelmill.operators.report_rows import keep_active_rows
from channelmill.operators.traffic import run_report_request
from channelmill.sources.partitioned import PartitionedTable

_SCHEMA = f"""
    property_id string, event_date date, source_medium string, campaign string,
    channel_group string, sessions bigint, transactions bigint, revenue {MONEY_TYPE}
"""


class DailyReport:
    """Active traffic per registered property, day, source/medium and campaign."""

    def __init__(
        self, spark: SparkSession, path: str, rules: Sequence[Rule] = DEFAULT_RULES
    ):
        self._table = PartitionedTable(spark, path, _SCHEMA, "event_date")
        self._rules = rules

    def load(
        self,
        hits: DataFrame,
        registry: DataFrame,
        start: DateLike = REPORT_START,
        end: DateLike = TODAY,
    ) -> None:
        """Overwrite the entire table with the report for `start` through `end`."""
        self._table.overwrite(self._compute(hits, registry, start, end))

    def refresh(
        self,
        hits: DataFrame,
        registry: DataFrame,
        start: DateLike,
        end: DateLike = TODAY,
    ) -> None:
        """Overwrite the partitions from `start` through `end`, leaving all others untouched."""
        start_date, end_date = (
            resolve_date(hits.sparkSession, day) for day in (start, end)
        )
        report = self._compute(hits, registry, start_date, end_date)
        self._table.update(date_range(start_date, end_date), lambda _: report)

    def read(self) -> DataFrame:
        """Read the stored report."""
        return self._table.read()

    def _compute(
        self, hits: DataFrame, registry: DataFrame, start: DateLike, end: DateLike
    ) -> DataFrame:
        dimensions = [
            fill_not_set(name).alias(name) for name in ("source_medium", "campaign")
        ]
        report = run_report_request(
            hits, registry, start, end, ["event_date", *dimensions]
        )
        channel = channel_group("source_medium", self._rules)
        return keep_active_rows(report).withColumn("channel_group", channel)
