"""Conversion funnel and cohort retention reports by channel."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.dates import week_start
from channelmill.functions.numbers import ratio
from channelmill.operators.metrics import sum_money
from channelmill.operators.sessions import SESSION_KEY, get_session_starts
from channelmill.skew.windows import forward_fill, sliced_window, backward_fill
from channelmill.sources.scratch import stage

_VIEW, _CART, _CHECKOUT, _PURCHASE = range(4)
_STAGES = ("viewed", "carted", "checked_out", "purchased")


def compute_funnel(hits: DataFrame) -> DataFrame:
    """Count sessions that reach view, cart, checkout and purchase, per property and channel.

    A session reaches a stage only after all earlier ones, in time order; ties are allowed.
    """
    return (
        get_session_starts(hits)
        .join(_compute_stages_reached(hits), list(SESSION_KEY), "left")
        .groupBy("property_id", "channel_group")
        .agg(
            F.count("*").alias("sessions"),
            *(F.count_if(name).alias(name) for name in _STAGES)
        )
    )


def compute_cohort_retention(sessions: DataFrame) -> DataFrame:
    """Compute weekly retention and revenue for cohorts defined by acquisition week and channel."""
    session_info = F.struct(
        "session_date", "started_at", "session_id", "property_id", "channel_group"
    )
    # Pre-aggregate by visitor and week to keep window partitions small even with skewed visitors.
    visitor_weeks = (
        sessions.filter(F.col("visitor_id").isNotNull())
        .groupBy("visitor_id", week_start("session_date").alias("week"))
        .agg(
            F.min(session_info).alias("arrival"), sum_money("revenue").alias("revenue")
        )
        .withColumn("arrival", F.min("arrival").over(Window.partitionBy("visitor_id")))
    )
    cohort_week = week_start("arrival.session_date")
    cohorts = visitor_weeks.groupBy(
        cohort_week.alias("cohort_week"),
        F.col("arrival.channel_group").alias("first_channel"),
        (F.datediff("week", cohort_week) / 7).cast("int").alias("week_no"),
    ).agg(F.count("*").alias("active_visitors"), sum_money("revenue").alias("revenue"))
    # Every visitor is active in week 0, so the maximum weekly count equals the cohort size.
    cohort_size = F.max("active_visitors").over(
        Window.partitionBy("cohort_week", "first_channel")
    )
    return cohorts.select(
        "cohort_week",
        "first_channel",
        "week_no",
        cohort_size.alias("cohort_size"),
        "active_visitors",
        "revenue",
        ratio("active_visitors", cohort_size).alias("retention"),
    )


def _compute_stages_reached(hits: DataFrame) -> DataFrame:
    """Flag funnel stages per session using each cart event's previous view and next checkout."""
    event_name = F.col("event_name")
    funnel_stage = F.col("stage")
    event_ts = F.col("event_ts")
    event_stage = (
        F.when(event_name == "view_item", _VIEW)
        .when(event_name == "add_to_cart", _CART)
        .when(event_name == "begin_checkout", _CHECKOUT)
    )
    stages = F.explode(F.array(event_stage, F.when(F.col("is_purchase"), _PURCHASE)))
    funnel_events = hits.select(
        *SESSION_KEY, "event_ts", stages.alias("stage")
    ).dropna()
    funnel_events = stage(funnel_events.distinct(), "funnel-steps")
    window_functions = {
        "last_view": forward_fill(F.when(funnel_stage == _VIEW, event_ts)),
        "next_checkout": backward_fill(F.when(funnel_stage == _CHECKOUT, event_ts)),
    }
    is_cart_after_view = (funnel_stage == _CART) & F.col("last_view").isNotNull()
    first_checkout = F.min(F.when(is_cart_after_view, F.col("next_checkout")))
    return (
        sliced_window(
            funnel_events, SESSION_KEY, ["event_ts", "stage"], window_functions
        )
        .groupBy(*SESSION_KEY)
        .agg(
            F.bool_or(funnel_stage == _VIEW).alias("viewed"),
            F.bool_or(is_cart_after_view).alias("carted"),
            first_checkout.isNotNull().alias("checked_out"),
            (
                first_checkout <= F.max(F.when(funnel_stage == _PURCHASE, event_ts))
            ).alias("purchased"),
        )
    )
