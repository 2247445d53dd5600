"""Attribution models that credit purchases to channels and campaigns."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.channels import channel_group
from channelmill.functions.columns import compute_once
from channelmill.functions.dates import (
    micros_between,
    to_microseconds,
    month_start,
    whole_periods,
)
from channelmill.functions.text import fill_not_set
from channelmill.operators.journeys import JOURNEY_KEY, assign_journeys
from channelmill.operators.metrics import sum_money
from channelmill.skew.windows import forward_fill, sliced_window
from channelmill.sources.scratch import stage

UNMARKETED_CHANNELS = ("Direct", "Not Set")
PATH_SEPARATOR = " > "


def attribute_last_non_direct(
    hits: DataFrame, lookback: timedelta = timedelta(days=90)
) -> DataFrame:
    """Attribute each purchase to the visitor's last marketing touch within `lookback`.

    A touch is any hit outside the Direct and Not Set channels, on any property. A purchase keeps
    its own channel if it is itself a touch or has no touch in the lookback window.
    """
    is_touch = ~F.col("own_channel").isin(*UNMARKETED_CHANNELS)
    campaign = fill_not_set("campaign").alias("campaign")
    touch = F.struct("event_ts", "hit_id", "own_channel", campaign)
    classified = compute_once(hits, "own_channel", channel_group("source_medium"))
    events = classified.withColumn("touch", F.when(is_touch, touch))
    event_keys = ["visitor_id", "event_ts", "hit_id"]
    purchases = events.filter("is_purchase").select(
        *event_keys, "amount", "own_channel", "touch"
    )
    purchases = stage(purchases.distinct(), "purchases")

    needs_touch = F.col("touch").isNull() & F.col("visitor_id").isNotNull()
    unattributed = purchases.filter(needs_touch)
    touches = events.filter(is_touch).select(*event_keys, "touch")
    candidates = stage(
        _filter_candidate_touches(touches, unattributed, lookback).distinct(), "touches"
    )
    is_unattributed = F.col("touch").isNull()
    timeline = sliced_window(
        unattributed.unionByName(candidates, allowMissingColumns=True),
        ["visitor_id"],
        ["event_ts", is_unattributed, "hit_id"],
        {"last_touch": forward_fill("touch")},
    )
    in_lookback = micros_between("last_touch.event_ts", "event_ts") <= to_microseconds(
        lookback
    )
    resolved = timeline.filter(is_unattributed).withColumn(
        "touch", F.when(in_lookback, F.col("last_touch"))
    )
    return (
        purchases.filter(~needs_touch)
        .unionByName(resolved.drop("last_touch"))
        .select(
            "hit_id",
            "amount",
            "own_channel",
            F.col("touch.hit_id").alias("touch_hit_id"),
            F.coalesce("touch.own_channel", "own_channel").alias("credited_channel"),
            F.col("touch.campaign").alias("credited_campaign"),
        )
    )


def aggregate_conversion_paths(
    sessions: DataFrame, steps_per_chunk: int = 10_000
) -> DataFrame:
    """Aggregate journeys, conversions and revenue by channel path.

    Consecutive sessions on the same channel collapse into one path entry. Long paths are built in
    chunks across tasks, so only the final concatenation runs in a single task.
    """
    channel_changed = ~F.col("channel_group").eqNullSafe(F.col("previous_channel"))
    path_chunks = (
        assign_journeys(sessions)
        .groupBy(
            *JOURNEY_KEY, F.floor(F.col("step") / steps_per_chunk).alias("stretch")
        )
        .agg(
            _concat_ordered(
                "step", F.when(channel_changed, F.col("channel_group"))
            ).alias("path"),
            F.bool_or("converts").alias("converts"),
            sum_money("revenue").alias("revenue"),
        )
    )
    journeys = path_chunks.groupBy(*JOURNEY_KEY).agg(
        _concat_ordered("stretch", F.nullif("path", F.lit(""))).alias("path"),
        F.bool_or("converts").alias("converts"),
        sum_money("revenue").alias("revenue"),
    )
    return journeys.groupBy("path").agg(
        F.count("*").alias("journeys"),
        F.count_if("converts").alias("conversions"),
        sum_money("revenue").alias("revenue"),
    )


def attribute_multi_touch(
    sessions: DataFrame, half_life: timedelta = timedelta(days=7)
) -> DataFrame:
    """Compute first-touch, last-touch, linear and time-decay revenue per month and channel."""
    age_in_half_lives = micros_between(
        "started_at", "closing.started_at"
    ) / to_microseconds(half_life)
    journey_channels = (
        assign_journeys(sessions)
        .filter(F.col("closing").isNotNull())
        .groupBy(
            *JOURNEY_KEY,
            "channel_group",
            month_start("closing.session_date").alias("month_start"),
            F.col("closing.revenue").alias("value"),
        )
        .agg(
            F.bool_or(F.col("previous_channel").isNull()).alias("opens"),
            F.bool_or("converts").alias("closes"),
            F.count("*").alias("touches"),
            F.sum(F.pow(0.5, age_in_half_lives)).alias("weight"),
        )
    )
    revenue = F.col("value")
    journey_window = Window.partitionBy(*JOURNEY_KEY)
    shares = {
        name: F.col(name) / F.sum(name).over(journey_window)
        for name in ("touches", "weight")
    }
    return (
        journey_channels.withColumns(
            {f"share_of_{name}": share for name, share in shares.items()}
        )
        .groupBy("month_start", "channel_group")
        .agg(
            sum_money(F.when(F.col("opens"), revenue)).alias("first_touch_revenue"),
            sum_money(F.when(F.col("closes"), revenue)).alias("last_touch_revenue"),
            F.sum(revenue * F.col("share_of_touches")).alias("linear_revenue"),
            F.sum(revenue * F.col("share_of_weight")).alias("time_decay_revenue"),
        )
    )


def compute_assisted_revenue(sessions: DataFrame, channel: str = "CRM") -> DataFrame:
    """Compute a channel's last-touch and assisted conversions and revenue by source and campaign.

    A journey counts once per source/campaign pair. Several pairs can assist a conversion, but at
    most one is its last touch.
    """
    group_keys = ("source_medium", "campaign")
    journeys = (
        assign_journeys(sessions)
        .filter(F.col("channel_group") == channel)
        .groupBy(*JOURNEY_KEY, *group_keys)
        .agg(
            F.bool_or("converts").alias("closed"),
            F.max("closing.revenue").alias("value"),
        )
    )
    is_last_touch = F.col("closed")
    revenue = F.col("value")
    is_assist = ~is_last_touch & revenue.isNotNull()
    return journeys.groupBy(*group_keys).agg(
        F.count("*").alias("journeys"),
        F.count_if(is_last_touch).alias("closed_conversions"),
        F.count_if(is_assist).alias("assisted_conversions"),
        sum_money(F.when(is_last_touch, revenue)).alias("closed_revenue"),
        sum_money(F.when(is_assist, revenue)).alias("assisted_revenue"),
    )


def _filter_candidate_touches(
    touches: DataFrame, purchases: DataFrame, lookback: timedelta
) -> DataFrame:
    """Keep only touches that could match a purchase, to avoid sorting those of other visitors.

    Time is split into buckets of length `lookback`. A candidate touch falls in the same bucket as
    one of the visitor's purchases or in the preceding bucket.
    """
    bucket = whole_periods(F.unix_micros("event_ts"), lookback)
    candidate_keys = purchases.select(
        "visitor_id", F.explode(F.array(bucket - 1, bucket)).alias("period")
    )
    return (
        touches.withColumn("period", bucket)
        .join(
            stage(candidate_keys.distinct(), "buyers"),
            ["visitor_id", "period"],
            "left_semi",
        )
        .drop("period")
    )


def _concat_ordered(order_col: str, text: Column) -> Column:
    """Return an aggregate that concatenates non-null `text` values, sorted by `order_col`."""
    entries = F.collect_list(
        F.when(text.isNotNull(), F.struct(order_col, text.alias("text")))
    )
    return F.array_join(F.sort_array(entries)["text"], PATH_SEPARATOR)
