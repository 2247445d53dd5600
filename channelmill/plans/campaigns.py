"""Campaign report queries."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import campaigns
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import read_facts


def top_campaigns_per_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten campaigns by revenue for each channel and month."""
    return campaigns.get_top_campaigns(read_facts(spark, data_dir))


TOP_CAMPAIGNS_PER_CHANNEL_SQL = f"""
WITH {sql.FACTS},
monthly AS (
    SELECT {sql.truncate_date("month", "report_date")} AS month_start, channel_group, campaign,
        {sql.FACT_SUMS}
    FROM facts GROUP BY ALL)
SELECT month_start, channel_group,
    (row_number() OVER (PARTITION BY month_start, channel_group
        ORDER BY revenue DESC, sessions DESC, campaign))::INT AS campaign_rank,
    campaign, sessions, transactions, revenue
FROM monthly QUALIFY campaign_rank <= 10
"""


def campaign_revenue_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank source/campaign pairs by revenue, with cumulative shares to show concentration."""
    return campaigns.compute_revenue_concentration(read_facts(spark, data_dir))


CAMPAIGN_REVENUE_CONCENTRATION_SQL = f"""
WITH {sql.FACTS},
pairs AS (SELECT source_medium, campaign, {sql.REVENUE_SUM} FROM facts GROUP BY ALL)
SELECT row_number() OVER ranking AS revenue_rank, *,
    (sum(revenue) OVER ranking)::DECIMAL(28,6) AS cumulative_revenue,
    cumulative_revenue::DOUBLE / (sum(revenue) OVER ())::DOUBLE AS cumulative_share
FROM pairs WHERE revenue > 0
WINDOW ranking AS (ORDER BY revenue DESC, source_medium, campaign)
"""


def campaign_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each campaign's flights (periods with traffic) and their metric totals."""
    return campaigns.find_campaign_flights(read_facts(spark, data_dir))


CAMPAIGN_FLIGHTS_SQL = f"""
WITH {sql.FACTS},
tagged AS (
    FROM facts
    WHERE campaign NOT IN ('(not set)', '(direct)', '(organic)', '(referral)', '(other)')),
takeoffs AS (
    SELECT DISTINCT property_id, campaign, report_date, report_date AS first_date FROM tagged today
    WHERE NOT EXISTS (
        FROM tagged WHERE property_id = today.property_id AND campaign = today.campaign
            AND today.report_date - report_date BETWEEN 1 AND 3))
SELECT property_id, campaign, first_date, max(tagged.report_date) AS last_date,
    count(DISTINCT tagged.report_date) AS active_days, {sql.FACT_SUMS}
FROM tagged ASOF JOIN takeoffs USING (property_id, campaign, report_date)
GROUP BY ALL
"""


def campaign_spelling_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find campaigns with multiple spellings and map each to the variant with the most sessions."""
    return campaigns.find_spelling_variants(read_facts(spark, data_dir))


CAMPAIGN_SPELLING_VARIANTS_SQL = rf"""
WITH {sql.FACTS},
spelled AS (
    SELECT campaign, {sql.SESSIONS_SUM}, {sql.REVENUE_SUM},
        trim(regexp_replace(lower(campaign), '[ \t\n\v\f\r_-]+', ' ', 'g'), ' ') AS campaign_key
    FROM facts GROUP BY ALL)
SELECT campaign, campaign_key,
    first_value(campaign) OVER (PARTITION BY campaign_key ORDER BY sessions DESC, campaign)
        AS preferred_campaign,
    count(*) OVER (PARTITION BY campaign_key) AS spellings, sessions, revenue
FROM spelled QUALIFY spellings > 1
"""
