"""Estimates from mergeable, bounded-size sketches, for when exact aggregates are too expensive."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.channels import channel_group
from channelmill.functions.text import ALL, fill_not_set
from channelmill.operators.traffic import dimension

# 2^14 registers give distinct counts a standard error of 0.8%, in at most 16 KB.
HLL_PRECISION = 14
# A KLL sketch of this size has a rank error of up to about 0.15%.
QUANTILE_SKETCH_SIZE = 2000

_MERGE_GROUPS = 1024


def estimate_monthly_audience(hits: DataFrame) -> DataFrame:
    """Estimate distinct sessions and visitors per property, month and channel."""
    return hits.groupBy(
        "property_id", dimension("month_start"), dimension("channel_group")
    ).agg(
        F.hll_sketch_estimate(_hll_sketch("session_id")).alias("sessions"),
        F.hll_sketch_estimate(_hll_sketch("visitor_id")).alias("visitors"),
    )


def build_daily_visitor_sketches(hits: DataFrame) -> DataFrame:
    """Build a visitor HLL sketch per day and channel, to be stored for `estimate_rolling_reach`."""
    return (
        hits.filter(F.col("visitor_id").isNotNull())
        .groupBy("event_date", dimension("channel_group"))
        .agg(_hll_sketch("visitor_id").alias("visitors"))
    )


def estimate_rolling_reach(
    sketches: DataFrame, window_days: Sequence[int] = (7, 28)
) -> DataFrame:
    """Estimate rolling distinct visitors from daily sketches, per channel and for `(all)`."""
    overall = sketches.groupBy("event_date", F.lit(ALL).alias("channel_group")).agg(
        F.hll_union_agg("visitors").alias("visitors")
    )
    channel_window = Window.partitionBy("channel_group").orderBy(
        F.unix_date("event_date")
    )

    def estimate_reach(days: int) -> Column:
        merged_sketch = F.hll_union_agg("visitors").over(
            channel_window.rangeBetween(1 - days, 0)
        )
        return F.hll_sketch_estimate(merged_sketch).alias(f"visitors_{days}d")

    return sketches.unionByName(overall).select(
        "event_date", "channel_group", *map(estimate_reach, window_days)
    )


def estimate_order_value_quantiles(
    hits: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Return exact order counts and approximate order value percentiles per month and channel.

    The sketch stores integer cents, so each percentile is an observed order amount.
    """
    group_keys = ("month_start", "channel_group")
    cents = (F.col("amount") * 100).cast("bigint").alias("cents")
    sketches = (
        hits.filter(F.col("is_purchase") & F.col("amount").isNotNull())
        .select("hit_id", *map(dimension, group_keys), cents)
        .distinct()
        .groupBy(*group_keys)
        .agg(
            F.count("*").alias("order_count"),
            F.kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"),
        )
    )

    def estimate_percentile(percentile: int) -> Column:
        value_cents = F.kll_sketch_get_quantile_bigint(
            "sketch", F.lit(percentile / 100)
        )
        return (
            (value_cents.cast("decimal(18,0)") / 100)
            .cast("decimal(18,2)")
            .alias(f"p{percentile}")
        )

    return sketches.select(
        *group_keys, "order_count", *map(estimate_percentile, percentiles)
    )


def find_frequent_sources(
    hits: DataFrame, min_share: float = 0.005, max_error: float = 0.001
) -> DataFrame:
    """Return source/campaign pairs that account for at least `min_share` of delivered hits.

    Counts are accurate to within `max_error` times the total hit count, and no pair with a share
    below `min_share - max_error` is returned. Each task emits one frequent-items sketch, so the
    long tail is never shuffled.
    """
    # The sketch's error is under 3 / max_items_tracked of its input, here half of max_error.
    max_items_tracked = F.lit(math.ceil(6 / max_error))
    threshold = min_share - max_error / 2
    pair_json = F.to_json(
        F.array(fill_not_set("source_medium"), fill_not_set("campaign"))
    )
    # Merge in two stages so a large scan does not send all of its sketches to a single task.
    partial_sketches = hits.groupBy(F.spark_partition_id() % _MERGE_GROUPS).agg(
        F.call_function("approx_top_k_accumulate", pair_json, max_items_tracked).alias(
            "summary"
        ),
        F.count("*").alias("hits"),
    )
    merged = partial_sketches.groupBy(F.lit(ALL)).agg(
        F.call_function(
            "approx_top_k_combine", F.col("summary"), max_items_tracked
        ).alias("summary"),
        F.sum("hits").alias("hits"),
    )
    top_items = F.call_function(
        "approx_top_k_estimate", F.col("summary"), max_items_tracked
    )
    return (
        merged.select("hits", F.inline(top_items))
        .filter(F.col("count") >= threshold * F.col("hits"))
        .withColumn("pair", F.from_json("item", "array<string>"))
        .select(
            F.get("pair", 0).alias("source_medium"),
            F.get("pair", 1).alias("campaign"),
            channel_group(F.get("pair", 0)).alias("channel_group"),
            F.col("count").alias("hit_count"),
        )
    )


def _hll_sketch(column: str) -> Column:
    return F.hll_sketch_agg(column, HLL_PRECISION)
