"""Queries for sessionization, customer journeys, identity resolution and purchase attribution."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import attribution, behaviour
from channelmill.analytics.identity import stitch_visitors
from channelmill.analytics.markov import attribute_by_removal_effect
from channelmill.operators.sessions import aggregate_sessions
from channelmill.operators.visits import assign_visits
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import read_sessions, read_tables
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.tables import read_table, replace_table


def build_session_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one row per session, with its source, campaign, channel and purchases."""
    sessions = aggregate_sessions(read_table(spark, data_dir, "hits"))
    return replace_table(sessions, new_scratch_path(spark, "sessions"))


BUILD_SESSION_TABLE_SQL = f"WITH {sql.SESSIONS} FROM sessions"


def sessionize_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign events to visits using a 30-minute inactivity timeout."""
    return assign_visits(read_table(spark, data_dir, "hits"))


SESSIONIZE_HITS_SQL = f"""
WITH {sql.VISIT_HITS}
SELECT hit_id, property_id, visitor_id, visit_no, first_value(hit_id) OVER visit AS visit_hit_id,
    row_number() OVER visit AS hit_no
FROM visit_hits
WINDOW visit AS (PARTITION BY property_id, visitor_id, visit_no ORDER BY event_ts, hit_id)
UNION ALL BY NAME
SELECT hit_id, property_id FROM unique_hits WHERE visitor_id IS NULL
"""


def last_non_direct_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each purchase to the visitor's last non-direct touch in a 90-day lookback."""
    return attribution.attribute_last_non_direct(read_table(spark, data_dir, "hits"))


LAST_NON_DIRECT_ATTRIBUTION_SQL = f"""
WITH {sql.UNIQUE_HITS},
touches AS (FROM unique_hits WHERE channel_group NOT IN ('Direct', 'Not Set'))
SELECT p.hit_id, p.amount, p.channel_group AS own_channel, t.hit_id AS touch_hit_id,
    coalesce(t.channel_group, p.channel_group) AS credited_channel,
    CASE WHEN t.hit_id IS NOT NULL THEN {sql.filled("t.campaign")} END AS credited_campaign
FROM unique_hits p LEFT JOIN touches t ON t.visitor_id = p.visitor_id
    AND epoch_us(p.event_ts) - epoch_us(t.event_ts) BETWEEN 0 AND 90 * 86400000000
WHERE p.is_purchase AND p.channel_group IN ('Direct', 'Not Set')
QUALIFY row_number() OVER (PARTITION BY p.hit_id ORDER BY t.event_ts DESC, t.hit_id DESC) = 1
UNION ALL
SELECT hit_id, amount, channel_group, hit_id, channel_group, {sql.filled("campaign")}
FROM touches WHERE is_purchase
"""


def channel_conversion_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate journeys, conversions and revenue by channel path."""
    return attribution.aggregate_conversion_paths(read_sessions(spark, data_dir))


CHANNEL_CONVERSION_PATHS_SQL = f"""
WITH {sql.JOURNEYS},
spelled AS (
    SELECT string_agg(channel_group, ' > ' ORDER BY step) FILTER (is_change) AS path,
        bool_or(transactions > 0) AS converts, sum(revenue) AS revenue
    FROM (
        SELECT *, channel_group IS DISTINCT FROM
            lag(channel_group) OVER (PARTITION BY journey ORDER BY step) AS is_change
        FROM journey_sessions)
    GROUP BY journey)
SELECT path, count(*) AS journeys, count(*) FILTER (converts) AS conversions,
    sum(revenue)::DECIMAL(28,2) AS revenue
FROM spelled GROUP BY ALL
"""


def multi_touch_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly first-touch, last-touch, linear and time-decay revenue per channel."""
    return attribution.attribute_multi_touch(read_sessions(spark, data_dir))


MULTI_TOUCH_ATTRIBUTION_SQL = f"""
WITH {sql.JOURNEYS},
weighted AS (
    SELECT journey, s.step, s.channel_group, closing.revenue AS value,
        {sql.truncate_date("month", "closing.session_date")} AS month_start,
        pow(0.5, (epoch_us(closing.started_at) - epoch_us(s.started_at)) / 86400e6 / 7) AS weight
    FROM journey_sessions s JOIN journey_sessions closing USING (journey)
    WHERE closing.transactions > 0),
credited AS (
    SELECT month_start, channel_group, if(step = min(step) OVER whole, value, 0) AS first_touch,
        if(step = max(step) OVER whole, value, 0) AS last_touch,
        value::DOUBLE / count(*) OVER whole AS linear,
        value::DOUBLE * weight / sum(weight) OVER whole AS time_decay
    FROM weighted WINDOW whole AS (PARTITION BY journey))
SELECT month_start, channel_group, sum(first_touch)::DECIMAL(28,2) AS first_touch_revenue,
    sum(last_touch)::DECIMAL(28,2) AS last_touch_revenue, sum(linear) AS linear_revenue,
    sum(time_decay) AS time_decay_revenue
FROM credited GROUP BY ALL
"""


def crm_assisted_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute last-touch and assisted conversions and revenue for each CRM campaign."""
    return attribution.compute_assisted_revenue(
        read_sessions(spark, data_dir, "source_medium", "campaign")
    )


CRM_ASSISTED_REVENUE_SQL = f"""
WITH {sql.JOURNEYS},
roles AS (
    SELECT DISTINCT journey, s.source_medium, s.campaign, closing.revenue AS value,
        s.source_medium = closing.source_medium AND s.campaign = closing.campaign AS closed
    FROM journey_sessions s
    LEFT JOIN (FROM journey_sessions WHERE transactions > 0) closing USING (journey)
    WHERE s.channel_group = 'CRM')
SELECT source_medium, campaign, count(*) AS journeys,
    count(*) FILTER (closed) AS closed_conversions,
    count(*) FILTER (NOT closed) AS assisted_conversions,
    coalesce(sum(value) FILTER (closed), 0)::DECIMAL(28,2) AS closed_revenue,
    coalesce(sum(value) FILTER (NOT closed), 0)::DECIMAL(28,2) AS assisted_revenue
FROM roles GROUP BY ALL
"""


def markov_channel_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute revenue by removal effect: the drop in conversion probability without a channel."""
    return attribute_by_removal_effect(read_sessions(spark, data_dir))


def channel_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's sessions at every funnel step, from item view to purchase."""
    return behaviour.compute_funnel(read_table(spark, data_dir, "hits"))


CHANNEL_FUNNEL_SQL = f"""
WITH {sql.SESSIONS},
views AS (
    SELECT property_id, session_id, min(event_ts) AS viewed_at FROM hits
    WHERE event_name = 'view_item' GROUP BY ALL),
carts AS (
    SELECT property_id, session_id, min(event_ts) AS carted_at
    FROM hits JOIN views USING (property_id, session_id)
    WHERE event_name = 'add_to_cart' AND event_ts >= viewed_at GROUP BY ALL),
checkouts AS (
    SELECT property_id, session_id, min(event_ts) AS checked_out_at
    FROM hits JOIN carts USING (property_id, session_id)
    WHERE event_name = 'begin_checkout' AND event_ts >= carted_at GROUP BY ALL),
purchases AS (
    SELECT property_id, session_id, min(event_ts) AS purchased_at
    FROM hits JOIN checkouts USING (property_id, session_id)
    WHERE is_purchase AND event_ts >= checked_out_at GROUP BY ALL)
SELECT property_id, channel_group, count(*) AS sessions, count(viewed_at) AS viewed,
    count(carted_at) AS carted, count(checked_out_at) AS checked_out,
    count(purchased_at) AS purchased
FROM sessions LEFT JOIN views USING (property_id, session_id)
    LEFT JOIN carts USING (property_id, session_id)
    LEFT JOIN checkouts USING (property_id, session_id)
    LEFT JOIN purchases USING (property_id, session_id)
GROUP BY ALL
"""


def channel_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly cohort retention and revenue by acquisition channel."""
    sessions = aggregate_sessions(read_table(spark, data_dir, "hits"), details=())
    return behaviour.compute_cohort_retention(sessions)


CHANNEL_COHORT_RETENTION_SQL = f"""
WITH {sql.SESSIONS},
arrivals AS (
    SELECT visitor_id, {sql.truncate_date("week", "session_date")} AS cohort_week,
        channel_group AS first_channel
    FROM sessions WHERE visitor_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY visitor_id ORDER BY session_date, started_at, session_id, property_id) = 1),
cohorts AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week, first_channel) AS cohort_size FROM arrivals)
SELECT cohort_week, first_channel, ((session_date - cohort_week) // 7)::INT AS week_no, cohort_size,
    count(DISTINCT visitor_id) AS active_visitors, sum(revenue)::DECIMAL(28,2) AS revenue,
    active_visitors / cohort_size AS retention
FROM sessions JOIN cohorts USING (visitor_id)
GROUP BY 1, 2, 3, 4
"""


def stitch_site_app_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve browser and app visitor IDs to person IDs using shared logins."""
    return stitch_visitors(*read_tables(spark, data_dir, "hits", "registry"))


STITCH_SITE_APP_VISITORS_SQL = """
WITH RECURSIVE logins AS (
    FROM (SELECT DISTINCT visitor_id, account_id FROM hits)
    WHERE visitor_id IS NOT NULL AND account_id IS NOT NULL
    QUALIFY count(*) OVER (PARTITION BY visitor_id) <= 20),
visitors AS (
    SELECT visitor_id, count(*) FILTER (platform = 'Site') > 0 AS on_site,
        count(*) FILTER (platform = 'App') > 0 AS in_app
    FROM hits LEFT JOIN registry USING (property_id) WHERE visitor_id IS NOT NULL GROUP BY ALL),
reachable AS (
    SELECT visitor_id AS origin, visitor_id FROM visitors
    UNION
    SELECT origin, other.visitor_id
    FROM reachable JOIN logins own USING (visitor_id) JOIN logins other USING (account_id))
SELECT origin AS visitor_id, min(visitors.visitor_id) AS person_id, count(*) AS visitor_count,
    bool_or(on_site) AND bool_or(in_app) AS uses_both
FROM reachable JOIN visitors USING (visitor_id)
GROUP BY origin
"""
