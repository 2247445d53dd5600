"""Sessionize each visitor's hits into visits by inactivity gap, when session IDs are unreliable."""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.dates import micros_between, to_microseconds, whole_periods
from channelmill.operators.metrics import sum_money, purchase_amount
from channelmill.skew.windows import row_number, sliced_window
from channelmill.sources.scratch import stage

VISIT_GAP = timedelta(minutes=30)
VISITOR_KEY = ("visitor_id", "property_id")


def assign_visits(hits: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Label each distinct hit with its visit's number and first hit, and its position in the visit.

    Inactivity longer than `gap` starts a new visit. Hits without a visitor ID get no visit.

    Inactivity that long cannot occur within a time bucket of length `gap`, so hits are numbered
    only within their bucket and visit boundaries are detected on per-bucket aggregates. The time
    range bounds the number of buckets per visitor, regardless of hit volume.
    """
    # Bucket anonymous hits by hit ID to avoid skew on the null visitor key.
    has_visitor = F.col("visitor_id").isNotNull()
    bucket = F.coalesce(
        F.when(has_visitor, whole_periods(F.unix_micros("event_ts"), gap)), "hit_id"
    )
    bucketed_hits = hits.select(
        "hit_id", *VISITOR_KEY, "event_ts", bucket.alias("slot")
    ).distinct()
    bucketed_hits = stage(bucketed_hits, "timed-hits")
    bucket_key = [*VISITOR_KEY, "slot"]

    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy("slot")
    inactivity_micros = micros_between(
        F.lag("ended_at").over(visitor_window), "first.event_ts"
    )
    visit_start = F.when(F.col("opens_visit"), F.struct("hits_before", "first.hit_id"))
    bucket_summaries = (
        bucketed_hits.filter(has_visitor)
        .groupBy(*bucket_key)
        .agg(
            F.min(F.struct("event_ts", "hit_id")).alias("first"),
            F.max("event_ts").alias("ended_at"),
            F.count("*").alias("hits"),
        )
        .withColumn(
            "opens_visit",
            F.coalesce(inactivity_micros > to_microseconds(gap), F.lit(True)),
        )
        .withColumn("hits_before", F.sum("hits").over(visitor_window) - F.col("hits"))
        .select(
            *bucket_key,
            "hits_before",
            F.count_if("opens_visit").over(visitor_window).alias("visit_no"),
            F.max(visit_start).over(visitor_window).alias("opener"),
        )
    )
    numbered_hits = sliced_window(
        bucketed_hits, bucket_key, ["event_ts", "hit_id"], {"place": row_number()}
    )
    return numbered_hits.join(bucket_summaries, bucket_key, "left").select(
        "hit_id",
        "property_id",
        "visitor_id",
        "visit_no",
        F.col("opener.hit_id").alias("visit_hit_id"),
        (F.col("hits_before") - F.col("opener.hits_before") + F.col("place")).alias(
            "hit_no"
        ),
    )


def aggregate_partial_visits(
    unique_hits: DataFrame, gap: timedelta = VISIT_GAP
) -> DataFrame:
    """Aggregate deduplicated, classified hits by visitor and time bucket of length `gap`.

    Inactivity within a bucket cannot exceed the gap, so each partial visit belongs to one visit.
    The time range bounds the number of partial visits per visitor, regardless of hit volume.
    """
    bucket = whole_periods(F.unix_micros("event_ts"), gap).alias("slot")
    first_hit = F.min(F.struct("event_ts", "hit_id", "channel_group"))
    return (
        unique_hits.groupBy(*VISITOR_KEY, bucket)
        .agg(
            first_hit["event_ts"].alias("started_at"),
            F.max("event_ts").alias("ended_at"),
            first_hit["hit_id"].alias("first_hit_id"),
            first_hit["channel_group"].alias("channel_group"),
            F.count("*").alias("hit_count"),
            F.count_if("is_purchase").alias("transactions"),
            sum_money(purchase_amount()).alias("revenue"),
        )
        .drop("slot")
    )


def merge_pieces(pieces: DataFrame, gap: timedelta = VISIT_GAP) -> DataFrame:
    """Merge partial visits that overlap or are at most `gap` apart into visits.

    Visits and partial visits share a schema, so stored visits can be merged with new partial
    visits incrementally.
    """
    visitor_window = Window.partitionBy(*VISITOR_KEY).orderBy(
        "started_at", "first_hit_id"
    )
    max_previous_end = F.max("ended_at").over(
        visitor_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    exceeds_gap = micros_between(max_previous_end, "started_at") > to_microseconds(gap)
    first_partial = F.min(F.struct("started_at", "first_hit_id", "channel_group"))
    return (
        pieces.withColumn("visit", F.count_if(exceeds_gap).over(visitor_window))
        .groupBy(*VISITOR_KEY, "visit")
        .agg(
            first_partial["started_at"].alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            first_partial["first_hit_id"].alias("first_hit_id"),
            first_partial["channel_group"].alias("channel_group"),
            F.sum("hit_count").alias("hit_count"),
            F.sum("transactions").alias("transactions"),
            sum_money("revenue").alias("revenue"),
        )
        .drop("visit")
    )
