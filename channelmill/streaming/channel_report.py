"""Streaming job that appends to the channel report as report rows arrive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from channelmill.functions.channels import DEFAULT_RULES, Rule
from channelmill.operators.report_rows import channel_report
from channelmill.sources.report_csv import CSV_HEADERS
from channelmill.streaming.running import StreamingJob

_SCHEMA = f"row_id bigint, {', '.join(f'{name} string' for name in CSV_HEADERS)}"


class ChannelReportStream(StreamingJob):
    """A stateless stream that cleans, classifies and labels each row as the batch job does."""

    def start(
        self,
        report_rows: DataFrame,
        registry: DataFrame,
        rules: Sequence[Rule] = DEFAULT_RULES,
    ) -> StreamingQuery:
        """Start the query on a stream of report rows."""
        return self._append(
            channel_report(report_rows, registry, rules, keep=["row_id"])
        )

    def read(self) -> DataFrame:
        """Return the report rows written so far."""
        return self.spark.read.schema(_SCHEMA).parquet(self.result_path)
