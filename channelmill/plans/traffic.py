"""Traffic report queries computed from raw events."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.analytics.periods import aggregate_by_period
from channelmill.functions.text import fill_not_set
from channelmill.operators import traffic
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_tables
from channelmill.sources.schemas import DIMENSIONS
from channelmill.sources.scratch import stage
from channelmill.sources.tables import read_table


def traffic_report_by_dimensions(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Aggregate traffic for registered properties by week, device and campaign."""
    hits_df, registry_df = read_tables(spark, data_dir, "hits", "registry")
    filled_cols = [fill_not_set(name).alias(name) for name in ("device", "campaign")]
    return traffic.run_report_request(
        hits_df, registry_df, start, end, ["week_start", *filled_cols]
    )


TRAFFIC_REPORT_BY_DIMENSIONS_SQL = f"""
WITH {sql.UNIQUE_HITS}
SELECT property_id, {sql.truncate_date("week", "event_date")} AS week_start,
    {sql.filled("device")} AS device, {sql.filled("campaign")} AS campaign, {sql.HIT_METRICS}
FROM unique_hits SEMI JOIN registry USING (property_id)
WHERE event_date {sql.IN_REPORT_PERIOD}
GROUP BY ALL
"""


def traffic_report_slice(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Return the daily report page at offset 100, sorted by descending revenue and sessions."""
    order_by = [-F.col("revenue"), -F.col("sessions"), "property_id", *DIMENSIONS]
    return traffic.report_page(
        _stage_daily_report(spark, data_dir, start, end), order_by, offset=100
    )


TRAFFIC_REPORT_SLICE_SQL = f"""
WITH {sql.DAILY_TRAFFIC}
SELECT row_number() OVER (ORDER BY revenue DESC, sessions DESC, property_id, raw_date,
    source_medium NULLS FIRST, campaign NULLS FIRST) - 1 AS row_pos, *
FROM daily_traffic
ORDER BY row_pos LIMIT 100000 OFFSET 100
"""


def paginate_traffic_report(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Paginate each property's daily report in a deterministic order."""
    return traffic.paginate_report(_stage_daily_report(spark, data_dir, start, end))


PAGINATE_TRAFFIC_REPORT_SQL = f"""
WITH {sql.DAILY_TRAFFIC}
SELECT property_id, row_pos, row_pos // 100000 * 100000 AS page_offset,
    count(*) OVER (PARTITION BY property_id, row_pos // 100000) AS page_rows,
    * EXCLUDE (property_id, row_pos)
FROM (
    SELECT *, row_number() OVER (PARTITION BY property_id
        ORDER BY raw_date, source_medium NULLS FIRST, campaign NULLS FIRST) - 1 AS row_pos
    FROM daily_traffic)
"""


def recount_sessions_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact session and visitor counts by day, week and month, per channel and overall."""
    return aggregate_by_period(read_table(spark, data_dir, "hits"))


RECOUNT_SESSIONS_BY_PERIOD_SQL = f"""
WITH {sql.UNIQUE_HITS},
graded AS (
    SELECT *, date_trunc(grain, event_date)::DATE AS period_start
    FROM (SELECT *, unnest(['day', 'week', 'month']) AS grain FROM unique_hits))
SELECT property_id, grain, period_start, coalesce(channel_group, '(all)') AS channel_group,
    count(DISTINCT session_id) AS sessions, count(DISTINCT visitor_id) AS visitors,
    {sql.PURCHASE_TOTALS}
FROM graded
GROUP BY property_id, grain, period_start, ROLLUP (graded.channel_group)
"""


def _stage_daily_report(
    spark: SparkSession, data_dir: str, start: date, end: date
) -> DataFrame:
    hits_df, registry_df = read_tables(spark, data_dir, "hits", "registry")
    return stage(
        traffic.build_daily_report_rows(hits_df, registry_df, start, end), "report"
    )
