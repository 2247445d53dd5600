"""Data quality checks on the dashboard's source data."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import quality
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_facts, read_tables
from channelmill.sources.tables import read_table

_EACH_DAY = "unnest(generate_series(DATE '2025-01-01', DATE '2025-06-30', INTERVAL 1 DAY))::DATE"


def reconcile_report_with_hits(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Reconcile reported metrics with raw events by property, day and channel."""
    hits, registry = read_tables(spark, data_dir, "hits", "registry")
    return quality.reconcile(read_facts(spark, data_dir), hits, registry, start, end)


RECONCILE_REPORT_WITH_HITS_SQL = f"""
WITH {sql.FACTS}, {sql.UNIQUE_HITS},
r AS (
    SELECT property_id, report_date, channel_group, {sql.FACT_SUMS}
    FROM facts SEMI JOIN hits USING (property_id) GROUP BY ALL),
h AS (
    SELECT property_id, event_date AS report_date, channel_group, {sql.HIT_METRICS}
    FROM unique_hits SEMI JOIN registry USING (property_id) GROUP BY ALL)
SELECT property_id, report_date, channel_group,
    CASE WHEN h.sessions IS NULL THEN 'report_only' WHEN r.sessions IS NULL THEN 'hits_only'
        WHEN r.sessions = h.sessions AND r.transactions = h.transactions AND r.revenue = h.revenue
        THEN 'equal' ELSE 'different' END AS status,
    r.sessions AS report_sessions, h.sessions AS hit_sessions,
    r.transactions AS report_transactions, h.transactions AS hit_transactions,
    r.revenue AS report_revenue, h.revenue AS hit_revenue
FROM r FULL JOIN h USING (property_id, report_date, channel_group)
WHERE report_date {sql.IN_REPORT_PERIOD}
"""


def missing_report_days(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Find the date ranges in which a registered property has no valid data."""
    registry = read_table(spark, data_dir, "registry")
    return quality.find_missing_days(read_facts(spark, data_dir), registry, start, end)


MISSING_REPORT_DAYS_SQL = f"""
WITH {sql.FACTS},
absent AS (
    SELECT *, report_date
        - (row_number() OVER (PARTITION BY property_id ORDER BY report_date))::INT AS stretch
    FROM (SELECT property_id, point_of_sale, {_EACH_DAY} AS report_date FROM registry)
    ANTI JOIN facts USING (property_id, report_date))
SELECT property_id, point_of_sale, min(report_date) AS first_date, max(report_date) AS last_date,
    count(*)::INT AS missing_days
FROM absent GROUP BY property_id, point_of_sale, stretch
"""


def late_hit_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile late-arriving events and their revenue to size the refresh lookback window."""
    return quality.compute_lateness_profile(read_table(spark, data_dir, "hits"))


LATE_HIT_PROFILE_SQL = f"""
WITH {sql.UNIQUE_HITS},
profile AS (
    SELECT property_id,
        if(received_ts < event_ts, -1,
            (epoch_us(received_ts) - epoch_us(event_ts)) // 86400000000)::INT AS days_late,
        count(*) AS hit_count, {sql.PURCHASE_TOTALS}
    FROM unique_hits GROUP BY ALL)
SELECT *, sum(hit_count) OVER (PARTITION BY property_id ORDER BY days_late)
    / sum(hit_count) OVER (PARTITION BY property_id) AS arrived_share
FROM profile
"""


def duplicate_purchase_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate purchases and measure how much they inflate transactions and revenue."""
    return quality.find_duplicate_purchases(read_table(spark, data_dir, "hits"))


DUPLICATE_PURCHASE_AUDIT_SQL = f"""
WITH {sql.UNIQUE_HITS}
SELECT property_id, transaction_id, hit_id AS first_hit_id, event_date, channel_group,
    count(*) OVER later AS extra_transactions,
    coalesce(sum(amount) OVER later, 0)::DECIMAL(28,2) AS extra_revenue
FROM unique_hits WHERE is_purchase AND transaction_id <> ''
WINDOW later AS (PARTITION BY property_id, transaction_id ORDER BY event_ts, hit_id
    ROWS BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING)
QUALIFY row_number() OVER later = 1 AND extra_transactions > 0
"""


def channel_anomaly_days(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Find daily session spikes and drops per property and channel, after a four-week baseline."""
    detection_start = start + timedelta(weeks=4)
    return quality.find_anomalous_days(
        read_facts(spark, data_dir), detection_start, end
    )


CHANNEL_ANOMALY_DAYS_SQL = f"""
WITH {sql.FACTS},
series AS (
    SELECT property_id, channel_group, report_date, coalesce(sum(sessions), 0)::BIGINT AS sessions
    FROM (
        SELECT *, {_EACH_DAY} AS report_date
        FROM (SELECT DISTINCT property_id, channel_group FROM facts))
    LEFT JOIN facts USING (property_id, channel_group, report_date)
    GROUP BY ALL),
compared AS (
    SELECT *, median(sessions) OVER (PARTITION BY property_id, channel_group, weekday(report_date)
        ORDER BY report_date ROWS BETWEEN 4 PRECEDING AND 1 PRECEDING) AS baseline
    FROM series)
SELECT *, if(sessions > baseline, 'spike', 'drop') AS direction
FROM compared
WHERE report_date >= DATE '2025-01-29' AND baseline >= 10
    AND (sessions >= 2 * baseline OR sessions <= baseline / 2)
"""
