"""Daily traffic per property and channel, updated incrementally as events arrive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill.functions.dates import REPORT_START, DateLike, resolve_date
from channelmill.operators.metrics import (
    MONEY_TYPE,
    explode_metric_units,
    sum_money,
    aggregate_metric_units,
)
from channelmill.operators.properties import label_properties, select_properties
from channelmill.operators.traffic import dimension
from channelmill.sources.batches import BATCH_ID_COLUMN
from channelmill.streaming.running import ChangeStream, deduplicate_stream


class DailyTrafficStream(ChangeStream):
    """Computes exact sessions, transactions and revenue despite late or duplicate events.

    Deduplication state holds the sessions and purchases of registered properties, not raw events.
    Each batch appends per-day deltas for new sessions and purchases. The result is the sum of
    these deltas per property, day and channel.
    """

    schema = f"""
        property_id string, point_of_sale string, event_date date, channel_group string,
        sessions bigint, transactions bigint, revenue {MONEY_TYPE}
    """

    def start(
        self, hits: DataFrame, registry: DataFrame, start_date: DateLike = REPORT_START
    ) -> StreamingQuery:
        """Start the query on a stream of hits, covering registered properties from `start_date`."""

        def process_batch(units: DataFrame, batch_id: int) -> None:
            self._result.append(
                label_properties(aggregate_metric_units(units), registry), batch_id
            )

        hits_in_range = hits.filter(
            F.col("event_date") >= resolve_date(self.spark, start_date)
        )
        units = explode_metric_units(
            hits_in_range, ["property_id", "event_date", dimension("channel_group")]
        )
        return self._on_each_batch(
            deduplicate_stream(select_properties(units, registry)), process_batch
        )

    @staticmethod
    def fold(deltas: DataFrame) -> DataFrame:
        """Sum deltas per property, day and channel, keeping each group's latest `point_of_sale`."""
        return deltas.groupBy("property_id", "event_date", "channel_group").agg(
            F.max_by("point_of_sale", BATCH_ID_COLUMN).alias("point_of_sale"),
            F.sum("sessions").alias("sessions"),
            F.sum("transactions").alias("transactions"),
            sum_money("revenue").alias("revenue"),
        )
