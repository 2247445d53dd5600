"""Streaming join of purchases to landing hits in the same session."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from channelmill.functions.dates import to_microseconds, utc_day, whole_periods
from channelmill.operators.sessions import SESSION_KEY
from channelmill.operators.traffic import dimension
from channelmill.skew.joins import join_salted
from channelmill.sources.batches import BATCH_ID_COLUMN, DailyStateTable
from channelmill.sources.scratch import workspace
from channelmill.streaming.running import ChangeStream, filter_to_batch_range

PURCHASE_WINDOW = timedelta(hours=2)

_STEPS_SCHEMA = """
    hit_id bigint, session_id bigint, property_id string, event_micros bigint, is_landing boolean,
    is_purchase boolean, page_url string, channel_group string, amount decimal(18,2)
"""


class LandingPurchaseStream(ChangeStream):
    """Tracks landing page conversions and time to purchase. Hits may arrive out of order.

    Landings and purchases are stored by day in `<path>/steps` rather than in the state store. Each
    batch reads the stored hits for its sessions and days, and appends the matches that include at
    least one new hit.
    """

    schema = """
        purchase_hit_id bigint, landing_hit_id bigint, property_id string, page_url string,
        channel_group string, amount decimal(18,2), seconds_to_purchase bigint
    """

    def start(
        self, hits: DataFrame, window: timedelta = PURCHASE_WINDOW
    ) -> StreamingQuery:
        """Start the query on a stream of hits."""
        state_table = DailyStateTable(self.spark, f"{self.path}/steps", _STEPS_SCHEMA)
        event_time = F.col("event_micros")
        margin = to_microseconds(window)
        lookup_days = F.explode(
            F.sequence(utc_day(event_time - margin), utc_day(event_time + margin))
        )

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            stored_df = state_table.before(batch_id, batch_df.select(lookup_days))
            stored_df = filter_to_batch_range(
                batch_df, "event_micros", stored_df, margin
            )
            stored_df = stored_df.join(
                batch_df.select(*SESSION_KEY).distinct(), [*SESSION_KEY], "left_semi"
            )
            combined_df = batch_df.withColumn("is_new", F.lit(True))
            combined_df = combined_df.unionByName(
                stored_df.withColumn("is_new", F.lit(False))
            )
            with workspace(batch_df.sparkSession) as stage:
                steps = combined_df.groupBy(*batch_df.columns).agg(
                    F.bool_and("is_new").alias("is_new")
                )
                steps = stage(steps, "steps")
                self._result.append(find_new_matches(steps, window), batch_id)
                state_table.append(
                    steps.filter("is_new"), utc_day(event_time), batch_id
                )

        return self._on_each_batch(select_landings_and_purchases(hits), process_batch)

    @staticmethod
    def fold(matches: DataFrame) -> DataFrame:
        """Drop the batch ID. Each match is appended once and never updated, so none need merging."""
        return matches.drop(BATCH_ID_COLUMN)


def select_landings_and_purchases(hits: DataFrame) -> DataFrame:
    """Select landing and purchase hits that have a session ID, with the columns needed to match."""
    is_landing = F.col("event_name") == "session_start"
    return hits.filter(
        F.col("session_id").isNotNull() & (is_landing | F.col("is_purchase"))
    ).select(
        "hit_id",
        *SESSION_KEY,
        F.unix_micros("event_ts").alias("event_micros"),
        is_landing.alias("is_landing"),
        "is_purchase",
        "page_url",
        dimension("channel_group"),
        "amount",
    )


def find_new_matches(
    steps: DataFrame, window: timedelta = PURCHASE_WINDOW
) -> DataFrame:
    """Join purchases to same-session landings up to `window` earlier, where either hit `is_new`.

    The join key includes a time bucket of length `window`, so a purchase is only compared with
    landings in the same or previous bucket. Salting spreads skewed buckets across tasks.
    """
    bucket = whole_periods(F.col("event_micros"), window)
    purchases = steps.filter("is_purchase").select(
        *SESSION_KEY, bucket.alias("slot"), "hit_id", "event_micros", "amount", "is_new"
    )
    landing = F.struct("hit_id", "event_micros", "page_url", "channel_group", "is_new")
    landings = steps.filter("is_landing").select(
        *SESSION_KEY,
        F.explode(F.array(bucket, bucket + 1)).alias("slot"),
        landing.alias("landing"),
    )
    elapsed = F.col("event_micros") - F.col("landing.event_micros")
    return (
        join_salted(purchases, landings, [*SESSION_KEY, "slot"])
        .filter(elapsed.between(0, to_microseconds(window)))
        .filter(F.col("is_new") | F.col("landing.is_new"))
        .select(
            F.col("hit_id").alias("purchase_hit_id"),
            F.col("landing.hit_id").alias("landing_hit_id"),
            "property_id",
            "landing.page_url",
            "landing.channel_group",
            "amount",
            whole_periods(elapsed, timedelta(seconds=1)).alias("seconds_to_purchase"),
        )
    )
