"""Sessionize the event stream into visits, merging visits when a late event bridges their gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill.functions.dates import utc_day
from channelmill.operators.metrics import MONEY_TYPE, purchase_amount
from channelmill.operators.traffic import dimension
from channelmill.operators.visits import (
    VISITOR_KEY,
    merge_pieces,
    aggregate_partial_visits,
)
from channelmill.sources.batches import DailyStateTable
from channelmill.streaming.running import ChangeStream, filter_to_batch_range

_SEEN_HITS_SCHEMA = "hit_id bigint, received_micros bigint"


class VisitStream(ChangeStream):
    """Maintain one row per visit, including open visits, updated after every micro-batch.

    Each batch aggregates its new hits into partial visits and appends them. Partial visits can be
    merged in any order, so a batch never reads the stored visits.

    Detecting redelivered hits requires every hit ID seen so far, which is too much for the state
    store. The IDs are stored in `<path>/seen` instead, along with the received timestamp, which is
    the same for a duplicate and its original.
    """

    schema = f"""
        property_id string, visitor_id bigint, started_at timestamp, ended_at timestamp,
        channel_group string, hit_count bigint, transactions bigint, revenue {MONEY_TYPE},
        first_hit_id bigint
    """
    fold = staticmethod(merge_pieces)

    def start(self, hits_df: DataFrame) -> StreamingQuery:
        """Start the streaming query. Hits with a null `visitor_id` are dropped."""
        visitor_hits_df = hits_df.filter(F.col("visitor_id").isNotNull()).select(
            "hit_id",
            *VISITOR_KEY,
            "event_ts",
            dimension("channel_group"),
            "is_purchase",
            purchase_amount(),
            F.unix_micros("received_ts").alias("received_micros"),
        )
        return self._on_each_batch(visitor_hits_df, self._apply)

    def _present(self, snapshot_df: DataFrame) -> DataFrame:
        return snapshot_df.drop("first_hit_id")

    def _apply(self, hits_df: DataFrame, batch_id: int) -> None:
        seen_table = DailyStateTable(self.spark, f"{self.path}/seen", _SEEN_HITS_SCHEMA)
        received_day = utc_day(F.col("received_micros"))
        seen_df = filter_to_batch_range(
            hits_df,
            "received_micros",
            seen_table.before(batch_id, hits_df.select(received_day)),
        )
        distinct_df = hits_df.distinct()
        self._result.append(
            aggregate_partial_visits(distinct_df.join(seen_df, "hit_id", "left_anti")),
            batch_id,
        )
        seen_table.append(distinct_df, received_day, batch_id)
