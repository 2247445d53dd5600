"""Aggregate and time series queries for the dashboard."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import totals
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_facts, read_tables

_MONTH = sql.truncate_date("month", "report_date")


def channel_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the main time series of totals and rates per property, day and channel."""
    return totals.compute_daily_totals(
        *read_tables(spark, data_dir, "report_rows", "registry")
    )


CHANNEL_DAILY_TOTALS_SQL = f"""
WITH {sql.FACTS}
SELECT property_id, point_of_sale, report_date, channel_group, {sql.FACT_SUMS},
    {sql.safe_divide("sum(transactions)", "sum(sessions)")} AS conversion_rate,
    {sql.safe_divide("sum(revenue)", "sum(transactions)")} AS order_value
FROM facts GROUP BY ALL
"""


def channel_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up totals by channel, source/medium and campaign, including the grand total."""
    return totals.compute_drilldown(read_facts(spark, data_dir))


CHANNEL_DRILLDOWN_SQL = f"""
WITH {sql.FACTS}
SELECT level, if(level > 0, channel_group, '(all)') AS channel_group,
    if(level > 1, source_medium, '(all)') AS source_medium,
    if(level > 2, campaign, '(all)') AS campaign, count(*) AS fact_count, {sql.FACT_SUMS}
FROM (SELECT *, unnest([0, 1, 2, 3]) AS level FROM facts)
GROUP BY ALL
"""


def crm_source_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each source's totals and share of the CRM channel per platform and month."""
    return totals.aggregate_crm_sources(read_facts(spark, data_dir))


CRM_SOURCE_BREAKDOWN_SQL = f"""
WITH {sql.FACTS},
sources AS (
    SELECT platform, {_MONTH} AS month_start, source_medium,
        CASE WHEN contains(lower(source_medium), 'insider') THEN 'insider'
            WHEN contains(lower(source_medium), 'pushnews') THEN 'pushnews'
            ELSE 'firebase' END AS crm_tool,
        {sql.FACT_SUMS}
    FROM facts WHERE channel_group = 'CRM' GROUP BY ALL)
SELECT *, {sql.safe_divide("sessions", "sum(sessions) OVER crm")} AS session_share,
    {sql.safe_divide("revenue", "sum(revenue) OVER crm")} AS revenue_share
FROM sources
WINDOW crm AS (PARTITION BY platform, month_start)
"""


def site_app_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare site and app metrics for each week and channel."""
    return totals.compare_site_and_app(read_facts(spark, data_dir))


SITE_APP_COMPARISON_SQL = f"""
WITH {sql.FACTS}
SELECT {sql.truncate_date("week", "report_date")} AS week_start, channel_group,
    sum(if(platform = 'Site', sessions, 0))::BIGINT AS site_sessions,
    sum(if(platform = 'App', sessions, 0))::BIGINT AS app_sessions,
    sum(if(platform = 'Site', transactions, 0))::BIGINT AS site_transactions,
    sum(if(platform = 'App', transactions, 0))::BIGINT AS app_transactions,
    sum(if(platform = 'Site', revenue, 0))::DECIMAL(28,6) AS site_revenue,
    sum(if(platform = 'App', revenue, 0))::DECIMAL(28,6) AS app_revenue,
    {sql.safe_divide("app_revenue", "sum(revenue)")} AS app_revenue_share
FROM facts WHERE platform IN ('Site', 'App') GROUP BY 1, 2
"""


def channel_month_over_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute month-over-month channel performance and the channel mix for each property."""
    return totals.compare_month_over_month(read_facts(spark, data_dir))


CHANNEL_MONTH_OVER_MONTH_SQL = f"""
WITH {sql.FACTS},
monthly AS (
    SELECT property_id, channel_group, {_MONTH} AS month_start, {sql.SESSIONS_SUM},
        {sql.REVENUE_SUM}
    FROM facts GROUP BY ALL),
month_before AS (
    SELECT property_id, channel_group, (month_start + INTERVAL 1 MONTH)::DATE AS month_start,
        sessions AS prior_sessions, revenue AS prior_revenue
    FROM monthly)
SELECT *, {sql.safe_divide("revenue - prior_revenue", "prior_revenue")} AS revenue_growth,
    {sql.safe_divide("sessions", "sum(sessions) OVER all_channels")} AS session_share
FROM monthly LEFT JOIN month_before USING (property_id, channel_group, month_start)
WINDOW all_channels AS (PARTITION BY property_id, month_start)
"""


def channel_running_totals(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build gap-filled daily series with trailing seven-day and month-to-date totals."""
    return totals.compute_running_totals(read_facts(spark, data_dir), start, end)


CHANNEL_RUNNING_TOTALS_SQL = f"""
WITH {sql.FACTS},
calendar AS (
    SELECT property_id, channel_group,
        unnest(generate_series(min(report_date), max(report_date), INTERVAL 1 DAY))::DATE
            AS report_date
    FROM facts WHERE facts.report_date {sql.IN_REPORT_PERIOD} GROUP BY 1, 2),
series AS (
    SELECT property_id, channel_group, report_date, coalesce(sum(sessions), 0)::BIGINT AS sessions,
        coalesce(sum(revenue), 0)::DECIMAL(28,6) AS revenue
    FROM calendar LEFT JOIN facts USING (property_id, channel_group, report_date) GROUP BY ALL)
SELECT *, (sum(sessions) OVER week)::BIGINT AS sessions_7d,
    (sum(revenue) OVER week)::DECIMAL(28,6) AS revenue_7d,
    (sum(revenue) OVER (PARTITION BY property_id, channel_group, {_MONTH} ORDER BY report_date)
        )::DECIMAL(28,6) AS revenue_month_to_date
FROM series
WINDOW week AS (PARTITION BY property_id, channel_group ORDER BY report_date
    RANGE INTERVAL 6 DAYS PRECEDING)
"""
