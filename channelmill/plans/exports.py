"""The channel report and its exports."""

import contextlib
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.jobs import dashboard
from channelmill.operators.fallback import report_with_fallback
from channelmill.operators.metrics import MONEY_TYPE, sum_money
from channelmill.operators.report_rows import channel_report
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_tables
from channelmill.sources.page_files import write_report_pages
from channelmill.sources.report_csv import read_report_csv, write_ordered_csv
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.tables import read_table, table_path

_NUMERIC_METRICS = {
    "sessions": "bigint",
    "transactions": "bigint",
    "revenue": MONEY_TYPE,
}


def build_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the combined channel report for all properties from decoded report rows."""
    return channel_report(
        *read_tables(spark, data_dir, "report_rows", "registry"), keep=["row_id"]
    )


BUILD_CHANNEL_REPORT_SQL = f"""
WITH {sql.CHANNEL_REPORT} SELECT * EXCLUDE (property_id, list_pos) FROM channel_report
"""


def export_dashboard_from_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report pages as JSON Lines, export them to CSV, and read the CSV back."""
    pages, registry = read_tables(spark, data_dir, "report_pages", "registry")
    pages_path = new_scratch_path(spark, "pages")
    output_path = new_scratch_path(spark, "dashboard")
    write_report_pages(pages, pages_path)
    dashboard.export_from_pages(spark, pages_path, registry, output_path)
    return read_report_csv(spark, output_path)


EXPORT_DASHBOARD_FROM_PAGES_SQL = f"""
WITH {sql.EXTRACTION}
SELECT * REPLACE (nullif(point_of_sale, '') AS point_of_sale,
    nullif(transactions, '') AS transactions)
FROM (
    SELECT {sql.REPORT_COLUMNS} FROM extraction_rows JOIN registry USING (property_id)
    WHERE is_active)
"""


def export_dashboard_from_hits(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Export the reporting period directly from raw events and read the CSV back."""
    hits_path = table_path(data_dir, "hits")
    output_path = new_scratch_path(spark, "dashboard")
    registry = read_table(spark, data_dir, "registry")
    dashboard.export_from_hits(spark, hits_path, registry, output_path, start, end)
    return read_report_csv(spark, output_path, _NUMERIC_METRICS)


EXPORT_DASHBOARD_FROM_HITS_SQL = f"""
WITH {sql.DAILY_TRAFFIC}
SELECT * REPLACE (nullif(point_of_sale, '') AS point_of_sale)
FROM (
    SELECT {sql.REPORT_COLUMNS} FROM daily_traffic JOIN registry USING (property_id)
    WHERE sessions > 0 OR revenue > 0)
"""


def export_ordered_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the report as a single sorted CSV and return its records (record 0 is the header)."""
    report_rows, registry = read_tables(spark, data_dir, "report_rows", "registry")
    path = f"{new_scratch_path(spark, 'dashboard')}/channel_report.csv"
    return write_ordered_csv(
        dashboard.build_ordered_report(report_rows, registry, ["row_id"]), path
    )


EXPORT_ORDERED_CSV_SQL = rf"""
WITH {sql.CHANNEL_REPORT}
SELECT row_number() OVER (ORDER BY list_pos, property_id, row_id) AS record_no,
    array_to_string(list_transform(
        [point_of_sale, report_date, source_medium, campaign, sessions, transactions, revenue,
            channel_group],
        lambda field: CASE WHEN regexp_matches(field, '[,"\r\n]')
            THEN '"' || replace(field, '"', '""') || '"' ELSE coalesce(field, '') END
    ), ',') AS record_text
FROM channel_report
UNION ALL
SELECT 0, 'Ponto de Venda,Data,Origem / mídia da sessão,Campanha da sessão,'
    || 'Sessões,Transações,Receita,Origem Agrupada'
"""


def reload_dashboard_in_full(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run three scheduled full reloads to the same path and return the totals after each.

    The first runs at the end of March, the second finds no input, and the third is the restart
    at the end of the period.
    """
    hits_path = table_path(data_dir, "hits")
    out_path = new_scratch_path(spark, "dashboard")
    registry = read_table(spark, data_dir, "registry")
    schedule = [
        (hits_path, date(2025, 3, 31), datetime(2025, 4, 1, tzinfo=UTC)),
        (new_scratch_path(spark, "undelivered-hits"), LAST_DAY, None),
        (hits_path, LAST_DAY, None),
    ]
    totals_path = new_scratch_path(spark, "run-totals")
    for run_no, (path, end, as_of) in enumerate(schedule, start=1):
        with contextlib.suppress(dashboard.InputUnavailable):
            dashboard.export_from_hits(
                spark, path, registry, out_path, FIRST_DAY, end, as_of=as_of
            )
        current_export = read_report_csv(spark, out_path, _NUMERIC_METRICS)
        current_export.groupBy(F.lit(run_no).alias("run_no"), "point_of_sale").agg(
            F.count("*").alias("row_count"),
            F.sum("sessions").alias("sessions"),
            F.sum("transactions").alias("transactions"),
            sum_money("revenue").alias("revenue"),
            F.max("report_date").alias("last_date"),
        ).write.parquet(totals_path, mode="append")
    return spark.read.parquet(totals_path)


RELOAD_DASHBOARD_IN_FULL_SQL = f"""
WITH {sql.UNIQUE_HITS},
exported AS (
    SELECT run_no, property_id, event_date, source_medium, campaign, {sql.HIT_METRICS}
    FROM (SELECT *, unnest([1, 2, 3]) AS run_no FROM unique_hits WHERE event_date {sql.IN_REPORT_PERIOD})
    WHERE run_no = 3 OR (event_date <= DATE '2025-03-31'
        AND received_ts < TIMESTAMPTZ '2025-04-01 00:00:00+00')
    GROUP BY ALL)
SELECT run_no, nullif(point_of_sale, '') AS point_of_sale, count(*) AS row_count,
    sum(sessions)::BIGINT AS sessions, sum(transactions)::BIGINT AS transactions,
    sum(revenue)::DECIMAL(28,2) AS revenue, max(event_date)::VARCHAR AS last_date
FROM exported JOIN registry USING (property_id)
WHERE sessions > 0 OR revenue > 0
GROUP BY ALL
"""


def fill_failed_properties_from_hits(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Build the channel report from pages, falling back to hits for incomplete extractions."""
    tables = read_tables(spark, data_dir, "report_pages", "hits", "registry")
    return report_with_fallback(*tables, start, end)


FILL_FAILED_PROPERTIES_FROM_HITS_SQL = f"""
WITH {sql.EXTRACTION}, {sql.DAILY_TRAFFIC},
from_hits AS (
    SELECT property_id, 'hits' AS origin, raw_date, source_medium, campaign,
        sessions::VARCHAR AS sessions, transactions::VARCHAR AS transactions,
        revenue::VARCHAR AS revenue
    FROM daily_traffic JOIN extraction_ends USING (property_id)
    WHERE status <> 'complete' AND (daily_traffic.sessions > 0 OR daily_traffic.revenue > 0)),
combined AS (
    FROM from_hits
    UNION ALL
    SELECT property_id, if(status = 'complete', 'pages', 'partial'), raw_date, source_medium,
        campaign, sessions, transactions, revenue
    FROM extraction_rows JOIN extraction_ends USING (property_id)
    WHERE is_active AND property_id NOT IN (SELECT property_id FROM from_hits))
SELECT property_id, origin, {sql.REPORT_COLUMNS} FROM combined JOIN registry USING (property_id)
"""
