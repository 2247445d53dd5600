"""Exact distinct counts at several time grains, since daily distinct counts are not additive."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.dates import month_start, week_start
from channelmill.functions.text import ALL
from channelmill.operators.metrics import (
    UNIT_TYPES,
    explode_metric_units,
    sum_money,
    aggregate_metric_units,
)
from channelmill.operators.traffic import dimension

_COUNTS = ("sessions", "visitors", "transactions")
_REPORT_ROW = "struct<grain: string, period_start: date, channel_group: string>"


def aggregate_by_period(hits: DataFrame) -> DataFrame:
    """Aggregate sessions, visitors, transactions and revenue per property by day, week and month.

    Each period has one row per channel and an `(all)` row across channels. A session or visitor
    counts once per row, on the date of its first occurrence there. First occurrences are additive,
    so only daily totals need to be exploded into the six combinations of grain and level.
    """
    day = F.col("event_date")
    channel = F.col("channel_group")
    period_starts = {"day": day, "week": week_start(day), "month": month_start(day)}
    # A metric unit has at most one row per day and channel, which bounds the window partitions.
    unit_keys = (*UNIT_TYPES, "property_id")
    levels = {
        "channel": (channel, Window.partitionBy(*unit_keys, channel).orderBy(day)),
        "overall": (F.lit(ALL), Window.partitionBy(*unit_keys).orderBy(day, channel)),
    }
    first_seen_flags, report_rows = {}, []
    for grain, start in period_starts.items():
        for level, (label, window) in levels.items():
            flag = f"first_in_{grain}_{level}"
            first_seen_flags[flag] = F.coalesce(
                F.lag(day).over(window) < start, F.lit(True)
            )
            row = F.struct(F.lit(grain), start, label).cast(_REPORT_ROW)
            report_rows.append(F.when(F.col(flag), row))

    metrics = (*_COUNTS, "revenue")
    daily = explode_metric_units(
        hits, ["property_id", day, dimension("channel_group")], metrics
    )
    flagged = daily.distinct().repartition(*unit_keys).withColumns(first_seen_flags)
    return (
        aggregate_metric_units(flagged, metrics)
        .select(
            "property_id", *metrics, F.inline(F.array_compact(F.array(*report_rows)))
        )
        .groupBy("property_id", "grain", "period_start", "channel_group")
        .agg(
            *(F.sum(name).alias(name) for name in _COUNTS),
            sum_money("revenue").alias("revenue"),
        )
    )
