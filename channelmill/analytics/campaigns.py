"""Campaign rankings, flights and spelling variants, computed from typed facts."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.dates import month_start
from channelmill.functions.numbers import ratio
from channelmill.functions.text import NOT_SET, spelling_key
from channelmill.operators.facts import REVENUE_TOTAL_TYPE, fact_sums
from channelmill.skew.joins import with_group_totals
from channelmill.skew.windows import row_number, running_sum, sliced_window
from channelmill.sources.schemas import METRICS
from channelmill.sources.scratch import stage

# Placeholder campaign names that the reporting service assigns to untagged traffic.
AUTOMATIC_CAMPAIGNS = (NOT_SET, "(direct)", "(organic)", "(referral)", "(other)")


def get_top_campaigns(facts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the `top_n` campaigns by revenue for each month and channel.

    Spark applies the rank limit within each task before the shuffle, so a channel's long tail
    is never shuffled to a single partition.
    """
    group_keys = ("month_start", "channel_group")
    rank_window = Window.partitionBy(*group_keys).orderBy(
        F.desc("revenue"), F.desc("sessions"), "campaign"
    )
    return (
        facts.withColumn("month_start", month_start("report_date"))
        .groupBy(*group_keys, "campaign")
        .agg(*fact_sums())
        .withColumn("campaign_rank", F.row_number().over(rank_window))
        .filter(F.col("campaign_rank") <= top_n)
        .select(*group_keys, "campaign_rank", "campaign", *METRICS)
    )


def compute_revenue_concentration(facts: DataFrame) -> DataFrame:
    """Rank source/campaign pairs with positive revenue and add their cumulative revenue share."""
    group_keys = ("source_medium", "campaign")
    pair_revenue = (
        facts.groupBy(*group_keys)
        .agg(*fact_sums("revenue"))
        .filter(F.col("revenue") > 0)
    )
    pair_revenue = stage(pair_revenue, "earning-pairs")
    window_functions = {
        "revenue_rank": row_number(),
        "cumulative_revenue": running_sum("revenue"),
    }
    total_revenue = pair_revenue.agg(F.sum("revenue")).scalar()
    return sliced_window(
        pair_revenue, [], [-F.col("revenue"), *group_keys], window_functions
    ).select(
        "revenue_rank",
        *group_keys,
        "revenue",
        F.col("cumulative_revenue").cast(REVENUE_TOTAL_TYPE),
        ratio("cumulative_revenue", total_revenue).alias("cumulative_share"),
    )


def find_campaign_flights(facts: DataFrame, max_gap_days: int = 3) -> DataFrame:
    """Return each property's campaign flights (periods of activity) with their metric totals.

    A new flight starts when an active date is more than `max_gap_days` after the previous one.
    """
    campaign_keys = ("property_id", "campaign")
    daily = (
        facts.filter(~F.col("campaign").isin(*AUTOMATIC_CAMPAIGNS))
        .groupBy(*campaign_keys, "report_date")
        .agg(*fact_sums())
    )
    campaign_window = Window.partitionBy(*campaign_keys).orderBy("report_date")
    gap_days = F.datediff("report_date", F.lag("report_date").over(campaign_window))
    return (
        daily.withColumn(
            "flight", F.count_if(gap_days > max_gap_days).over(campaign_window)
        )
        .groupBy(*campaign_keys, "flight")
        .agg(
            F.min("report_date").alias("first_date"),
            F.max("report_date").alias("last_date"),
            F.count("*").alias("active_days"),
            *fact_sums(),
        )
        .drop("flight")
    )


def find_spelling_variants(facts: DataFrame) -> DataFrame:
    """Map campaign names that differ only in case or separators to the most used spelling."""
    campaigns = (
        facts.groupBy("campaign")
        .agg(*fact_sums("sessions", "revenue"))
        .withColumn("campaign_key", spelling_key("campaign"))
    )
    variants = with_group_totals(
        campaigns,
        ["campaign_key"],
        spellings=(F.sum, F.lit(1)),
        preferred=(F.min, F.struct(-F.col("sessions"), "campaign")),
    )
    return variants.filter(F.col("spellings") > 1).select(
        "campaign",
        "campaign_key",
        F.col("preferred.campaign").alias("preferred_campaign"),
        "spellings",
        "sessions",
        "revenue",
    )
