"""Extraction progress, updated incrementally as report pages arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill.operators.pages import page_row_count
from channelmill.streaming.running import ChangeStream


class PageProgressStream(ChangeStream):
    """Tracks requests, failures, rows received and pending pages per property.

    Each batch appends one small partial aggregate per page. These can be merged in any order, so
    the stream is stateless.
    """

    schema = """
        property_id string, page_offset bigint, requests bigint, failed_requests bigint,
        successful_id bigint, row_count bigint, last_fetched_at timestamp
    """

    def start(self, pages: DataFrame) -> StreamingQuery:
        """Start the query on a stream of report pages."""
        page_stats = pages.select(
            "property_id",
            "page_offset",
            F.lit(1).alias("requests"),
            F.col("error").isNotNull().cast("int").alias("failed_requests"),
            F.when(F.col("error").isNull(), F.col("request_id")).alias("successful_id"),
            page_row_count().alias("row_count"),
            F.col("fetched_at").alias("last_fetched_at"),
        )
        return self._on_each_batch(
            page_stats,
            lambda batch_df, batch_id: self._result.append(
                self.fold(batch_df), batch_id
            ),
        )

    @staticmethod
    def fold(page_stats: DataFrame) -> DataFrame:
        """Aggregate to one row per page, using the row count of its first successful request."""
        return page_stats.groupBy("property_id", "page_offset").agg(
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
            F.min_by("row_count", "successful_id").alias("row_count"),
            F.min("successful_id").alias("successful_id"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )

    def _present(self, page_stats: DataFrame) -> DataFrame:
        return page_stats.groupBy("property_id").agg(
            F.sum("requests").alias("requests"),
            F.sum("failed_requests").alias("failed_requests"),
            F.count("successful_id").alias("pages_received"),
            F.count_if(F.col("successful_id").isNull()).alias("pages_pending"),
            F.zeroifnull(F.sum("row_count")).alias("rows_received"),
            F.max("last_fetched_at").alias("last_fetched_at"),
        )
