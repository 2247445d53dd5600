"""Jobs that build and maintain stored tables."""

from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.analytics import customers
from channelmill.jobs import (
    change_batches,
    clean_hits,
    fact_load,
    ingest,
    resumable_load,
    retention,
)
from channelmill.jobs.daily_report import DailyReport
from channelmill.jobs.restated_report import RestatedReport
from channelmill.jobs.star import DashboardStar
from channelmill.operators.facts import build_facts_with_row_id
from channelmill.operators.restatements import build_version_history
from channelmill.operators.traffic import filter_as_of
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_tables
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.tables import read_table, replace_table


def ingest_page_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the saved responses, quarantine corrupt records, and return a per-line report."""
    path = new_scratch_path(spark, "ingested-pages")
    ingest.ingest_lines(read_table(spark, data_dir, "page_lines"), path)
    return ingest.read_line_report(spark, path)


def load_channel_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the typed fact table and quarantine rejected rows."""
    path = new_scratch_path(spark, "facts")
    fact_load.load_facts(*read_tables(spark, data_dir, "report_rows", "registry"), path)
    return fact_load.read_facts(spark, path)


LOAD_CHANNEL_FACTS_SQL = f"WITH {sql.FACTS} FROM facts"


def resume_stopped_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load pages up to each property's first failure, then resume with the retried requests."""
    pages, registry = read_tables(spark, data_dir, "report_pages", "registry")
    path = new_scratch_path(spark, "extraction")
    resumable_load.first_load(pages, registry, path)
    resumable_load.resume_load(pages, path)
    return resumable_load.read_loaded_rows(spark, path)


RESUME_STOPPED_EXTRACTION_SQL = f"""
WITH {sql.EXTRACTION}, {sql.build_extraction_ctes("retried", "error IS NOT NULL, request_id")}
SELECT property_id, page_offset, row_index, min(load_no) AS load_no, raw_date, source_medium,
    campaign, sessions, transactions, revenue
FROM (SELECT *, 1 AS load_no FROM extraction_rows UNION ALL SELECT *, 2 FROM retried_rows)
WHERE is_active
GROUP BY ALL
"""


def refresh_recent_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the daily report as of 25 June, then refresh the last eight days of the period."""
    hits, registry = read_tables(spark, data_dir, "hits", "registry")
    report = DailyReport(spark, new_scratch_path(spark, "daily-report"))
    hits_snapshot = filter_as_of(hits, datetime(2025, 6, 25, tzinfo=UTC))
    report.load(hits_snapshot, registry, FIRST_DAY, date(2025, 6, 24))
    report.refresh(hits, registry, date(2025, 6, 23), LAST_DAY)
    return report.read()


REFRESH_RECENT_DAYS_SQL = f"""
WITH {sql.UNIQUE_HITS}
FROM (
    SELECT property_id, event_date, {sql.filled("source_medium")} AS source_medium,
        {sql.filled("campaign")} AS campaign, channel_group, {sql.HIT_METRICS}
    FROM unique_hits SEMI JOIN registry USING (property_id)
    WHERE event_date {sql.IN_REPORT_PERIOD}
        AND (event_date >= DATE '2025-06-23' OR received_ts < TIMESTAMPTZ '2025-06-25 00:00:00+00')
    GROUP BY ALL)
WHERE sessions > 0 OR revenue > 0
"""


def merge_report_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the full extraction, then merge the updates in two batches split by arrival time."""
    report_rows, updates = read_tables(spark, data_dir, "report_rows", "report_updates")
    report = RestatedReport(spark, new_scratch_path(spark, "restated-report"))
    report.start(report_rows)
    received_micros = F.unix_micros("received_ts")
    median_micros = updates.agg(F.percentile_approx(received_micros, 0.5)).first()[0]
    report.merge(updates.filter(received_micros <= median_micros), load="1")
    report.merge(updates.filter(received_micros > median_micros), load="2")
    return report.read()


MERGE_REPORT_UPDATES_SQL = f"""
WITH versions AS (
    SELECT 'report' AS origin, row_id AS origin_id, * EXCLUDE (row_id)
    FROM report_rows WHERE {sql.classify_activity()} = 'active'
    UNION ALL BY NAME
    SELECT 'update' AS origin, update_id AS origin_id, * EXCLUDE (update_id, received_ts)
    FROM report_updates WHERE {sql.classify_activity()} <> 'unreadable'),
newest AS (
    FROM versions
    QUALIFY row_number() OVER (PARTITION BY property_id, raw_date, source_medium, campaign
        ORDER BY extracted_at DESC NULLS LAST, origin_id DESC) = 1)
SELECT * EXCLUDE (extracted_at) FROM newest WHERE {sql.classify_activity()} = 'active'
"""


def restatement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every version of the restated rows with its validity interval (SCD Type 2)."""
    history = build_version_history(read_table(spark, data_dir, "report_updates"))
    return replace_table(history, new_scratch_path(spark, "restatement-history"))


RESTATEMENT_HISTORY_SQL = f"""
WITH moments AS (
    SELECT * EXCLUDE (received_ts) FROM report_updates WHERE {sql.classify_activity()} <> 'unreadable'
    QUALIFY row_number() OVER (
        PARTITION BY property_id, raw_date, source_medium, campaign, extracted_at
        ORDER BY update_id DESC) = 1),
changes AS (
    FROM moments
    QUALIFY [sessions, transactions, revenue] IS DISTINCT FROM
        lag([sessions, transactions, revenue]) OVER (
            PARTITION BY property_id, raw_date, source_medium, campaign ORDER BY extracted_at))
SELECT * EXCLUDE (extracted_at), (row_number() OVER in_order)::INT AS version_no,
    extracted_at AS valid_from, lead(extracted_at) OVER in_order AS valid_to
FROM changes
WINDOW in_order AS (
    PARTITION BY property_id, raw_date, source_medium, campaign ORDER BY extracted_at)
"""


def load_clean_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate and load hits, drop crawlers, fix clock skew and null placeholder visitor IDs."""
    path = new_scratch_path(spark, "clean-hits")
    clean_hits.load_clean_hits(read_table(spark, data_dir, "hits"), path)
    return clean_hits.read_clean_hits(spark, path)


LOAD_CLEAN_HITS_SQL = """
WITH crawlers AS (
    SELECT property_id, session_id FROM hits WHERE session_id IS NOT NULL
    GROUP BY ALL HAVING count(DISTINCT hit_id) > 100 AND NOT bool_or(is_purchase)),
placeholders AS (
    SELECT visitor_id, true AS is_placeholder FROM hits
    GROUP BY visitor_id HAVING count(DISTINCT account_id) > 20),
judged AS (
    SELECT DISTINCT hits.*,
        epoch_us(received_ts) - epoch_us(event_ts) NOT BETWEEN -300000000 AND 2592000000000
            AS clock_mended,
        is_placeholder IS NOT NULL AS visitor_cleared
    FROM hits ANTI JOIN crawlers USING (property_id, session_id)
    LEFT JOIN placeholders USING (visitor_id))
SELECT * REPLACE (
    if(clock_mended, make_timestamp(epoch_us(received_ts) - 10800000000)::DATE, event_date)
        AS event_date,
    if(clock_mended, received_ts, event_ts) AS event_ts,
    if(visitor_cleared, NULL, visitor_id) AS visitor_id)
FROM judged
"""


def score_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each customer's first purchase channel, totals and RFM scores."""
    scores = customers.score_customers(read_table(spark, data_dir, "hits"))
    return replace_table(scores, new_scratch_path(spark, "customers"))


SCORE_CUSTOMERS_SQL = f"""
WITH {sql.UNIQUE_HITS},
buyers AS (
    SELECT account_id, first(channel_group ORDER BY event_ts, hit_id) AS first_channel,
        max(event_date) AS last_date, {sql.PURCHASE_TOTALS},
        coalesce(sum(amount) FILTER (channel_group = 'CRM'), 0)::DECIMAL(28,2) AS crm_revenue
    FROM unique_hits WHERE is_purchase AND account_id IS NOT NULL GROUP BY account_id)
SELECT *,
    (1 + 5 * (rank() OVER (ORDER BY last_date) - 1) // count(*) OVER ())::INT AS recency_score,
    least(transactions, 5)::INT AS frequency_score,
    (1 + 5 * (rank() OVER (ORDER BY revenue) - 1) // count(*) OVER ())::INT AS value_score
FROM buyers
"""


def expire_visitor_data(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 5, 1, tzinfo=UTC),
) -> DataFrame:
    """Write the clean hits, nulling the identifiers of visitors last seen before `cut_off`."""
    path = new_scratch_path(spark, "retained-hits")
    retention.load_retained_hits(read_table(spark, data_dir, "hits"), path, cut_off)
    return retention.read_retained_hits(spark, path)


EXPIRE_VISITOR_DATA_SQL = f"""
SELECT * REPLACE (
    {", ".join(f"if(expired, NULL, {name}) AS {name}" for name in retention.IDENTIFIER_COLUMNS)})
FROM (
    SELECT *, if(visitor_id IS NULL, received_ts, max(received_ts) OVER (PARTITION BY visitor_id))
        < TIMESTAMPTZ '2025-05-01 00:00:00+00' AS expired
    FROM ({LOAD_CLEAN_HITS_SQL}))
"""


def compact_change_batches(
    spark: SparkSession,
    data_dir: str,
    cut_off: datetime = datetime(2025, 7, 5, tzinfo=UTC),
) -> DataFrame:
    """Write hourly change batches for the daily totals, then compact those up to `cut_off`."""
    hourly_path = new_scratch_path(spark, "hourly-changes")
    compacted_path = new_scratch_path(spark, "compacted")
    updates, registry = read_tables(spark, data_dir, "report_updates", "registry")
    change_batches.store_hourly_changes(updates, registry, hourly_path)
    change_batches.compact_changes(spark, hourly_path, compacted_path, cut_off)
    return change_batches.read_changes(spark, compacted_path)


COMPACT_CHANGE_BATCHES_SQL = f"""
WITH ends AS (
    SELECT batch_end, lead(batch_end) OVER (ORDER BY batch_end) AS next_end
    FROM (
        SELECT DISTINCT greatest(TIMESTAMPTZ '2025-07-05 00:00:00+00',
            date_trunc('hour', received_ts) + INTERVAL 1 HOUR) AS batch_end
        FROM report_updates)),
current_versions AS (
    FROM ends JOIN report_updates ON received_ts < batch_end
    WHERE {sql.classify_activity()} <> 'unreadable'
    QUALIFY row_number() OVER (
        PARTITION BY batch_end, property_id, raw_date, source_medium, campaign
        ORDER BY extracted_at DESC, update_id DESC) = 1),
{sql.build_facts_cte("current_versions", "batch_end, next_end")},
signed AS (
    SELECT *, 1 AS sign FROM facts
    UNION ALL
    SELECT * REPLACE (next_end AS batch_end), -1 FROM facts WHERE next_end IS NOT NULL)
FROM (
    SELECT batch_end, property_id, report_date, channel_group, sum(sign)::BIGINT AS row_count,
        sum(sign * sessions)::BIGINT AS sessions, sum(sign * transactions)::BIGINT AS transactions,
        sum(sign * revenue)::DECIMAL(28,6) AS revenue
    FROM signed GROUP BY ALL)
WHERE row_count <> 0 OR sessions <> 0 OR transactions <> 0 OR revenue <> 0
"""


def load_dashboard_star(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a star schema in two batches, split at 1 June 2025, and return the joined report."""
    facts = build_facts_with_row_id(
        *read_tables(spark, data_dir, "report_rows", "registry")
    )
    star = DashboardStar(spark, new_scratch_path(spark, "star"))
    in_first_batch = F.col("report_date") < date(2025, 6, 1)
    star.load(facts.filter(in_first_batch), load_no=1)
    star.load(facts.filter(~in_first_batch), load_no=2)
    return star.report()
