"""Dashboard totals and time series, computed from typed facts.

Each report aggregates before applying window functions. Windows run over days or months per
property and channel, so partition size depends on the date range rather than traffic volume.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.channels import detect_crm_tool
from channelmill.functions.dates import month_start, week_start
from channelmill.functions.numbers import ratio
from channelmill.functions.text import ALL
from channelmill.operators.facts import REVENUE_TOTAL_TYPE, fact_sums, aggregate_facts
from channelmill.operators.traffic import filter_date_range
from channelmill.skew.joins import with_group_totals
from channelmill.sources.schemas import METRICS


def compute_daily_totals(report_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Compute totals, conversion rate and average order value per property, day and channel."""
    return (
        aggregate_facts(report_rows, registry, "report_date", "channel_group")
        .select(
            "property_id", "point_of_sale", "report_date", "channel_group", *METRICS
        )
        .withColumn("conversion_rate", ratio("transactions", "sessions"))
        .withColumn("order_value", ratio("revenue", "transactions"))
    )


def compute_drilldown(facts: DataFrame) -> DataFrame:
    """Roll up totals overall (level 0) and by channel, source/medium and campaign (levels 1-3)."""
    hierarchy = ("channel_group", "source_medium", "campaign")
    # Pre-aggregate to the finest grain, since the rollup expands each input row into four.
    leaf_totals = facts.groupBy(*hierarchy).agg(
        F.count("*").alias("fact_count"), *fact_sums()
    )
    rolled_up = leaf_totals.rollup(*hierarchy).agg(
        (len(hierarchy) - F.bit_count(F.grouping_id())).alias("level"),
        *fact_sums("fact_count", *METRICS),
    )
    return rolled_up.fillna(ALL, subset=hierarchy).select(
        "level", *hierarchy, "fact_count", *METRICS
    )


def aggregate_crm_sources(facts: DataFrame) -> DataFrame:
    """Aggregate CRM traffic by platform, month and source, with session and revenue shares."""
    sources = (
        facts.filter(F.col("channel_group") == "CRM")
        .groupBy(
            "platform", month_start("report_date").alias("month_start"), "source_medium"
        )
        .agg(*fact_sums())
    )
    return with_group_totals(
        sources,
        ["platform", "month_start"],
        crm_sessions=(F.sum, "sessions"),
        crm_revenue=(F.sum, "revenue"),
    ).select(
        "platform",
        "month_start",
        "source_medium",
        detect_crm_tool("source_medium").alias("crm_tool"),
        *METRICS,
        ratio("sessions", "crm_sessions").alias("session_share"),
        ratio("revenue", "crm_revenue").alias("revenue_share"),
    )


def compare_site_and_app(facts: DataFrame) -> DataFrame:
    """Pivot site and app totals into separate columns per week and channel."""
    platforms = ("Site", "App")
    weekly = (
        facts.filter(F.col("platform").isin(*platforms))
        .groupBy(week_start("report_date").alias("week_start"), "channel_group")
        .agg(
            *(
                F.sum(
                    F.when(F.col("platform") == platform, F.col(metric)).otherwise(0)
                ).alias(f"{platform.lower()}_{metric}")
                for metric in METRICS
                for platform in platforms
            )
        )
    )
    total_revenue = F.col("site_revenue") + F.col("app_revenue")
    return weekly.withColumn("app_revenue_share", ratio("app_revenue", total_revenue))


def compare_month_over_month(facts: DataFrame) -> DataFrame:
    """Compare each property's channels with the prior calendar month and add session shares."""
    monthly = facts.groupBy(
        "property_id", "channel_group", month_start("report_date").alias("month_start")
    ).agg(*fact_sums("sessions", "revenue"))
    month_index = F.year("month_start") * 12 + F.month("month_start")
    channel_window = Window.partitionBy("property_id", "channel_group").orderBy(
        month_index
    )
    prior_month_window = channel_window.rangeBetween(-1, -1)
    month_window = Window.partitionBy("property_id", "month_start")
    revenue_change = F.col("revenue") - F.col("prior_revenue")
    return (
        monthly.repartition("property_id")
        .withColumn("prior_sessions", F.max("sessions").over(prior_month_window))
        .withColumn("prior_revenue", F.max("revenue").over(prior_month_window))
        .withColumn("revenue_growth", ratio(revenue_change, "prior_revenue"))
        .withColumn(
            "session_share", ratio("sessions", F.sum("sessions").over(month_window))
        )
    )


def compute_running_totals(facts: DataFrame, start: date, end: date) -> DataFrame:
    """Build a zero-filled daily series per property and channel with 7-day and month-to-date sums.

    Each series runs from its first to its last fact date between `start` and `end`.
    """
    keys = ("property_id", "channel_group")
    daily = (
        filter_date_range(facts, start, end, "report_date")
        .groupBy(*keys, F.col("report_date").alias("day"))
        .agg(*fact_sums("sessions", "revenue"))
    )
    next_day = F.lead("day").over(Window.partitionBy(*keys).orderBy("day"))
    has_facts = F.col("report_date") == F.col("day")
    zero_filled = (
        daily.withColumn("until", F.coalesce(F.date_sub(next_day, 1), "day"))
        .withColumn("report_date", F.explode(F.sequence("day", "until")))
        .select(
            *keys,
            "report_date",
            *(
                F.when(has_facts, F.col(m)).otherwise(0).alias(m)
                for m in ("sessions", "revenue")
            ),
        )
    )
    rolling_window = Window.partitionBy(*keys).orderBy("report_date").rowsBetween(-6, 0)
    mtd_window = Window.partitionBy(*keys, month_start("report_date")).orderBy(
        "report_date"
    )
    return zero_filled.withColumns(
        {
            "sessions_7d": F.sum("sessions").over(rolling_window),
            "revenue_7d": F.sum("revenue")
            .over(rolling_window)
            .cast(REVENUE_TOTAL_TYPE),
            "revenue_month_to_date": F.sum("revenue")
            .over(mtd_window)
            .cast(REVENUE_TOTAL_TYPE),
        }
    )
