"""Queries on the requests, rows and completion status of a single extraction run."""

from pyspark.sql import DataFrame, SparkSession

from channelmill.operators import pages
from channelmill.operators.extraction import Extraction
from channelmill.operators.report_rows import add_activity_status
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import read_tables
from channelmill.sources.schemas import DIMENSIONS, METRICS
from channelmill.sources.tables import read_table


def extraction_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the extraction status, stop offset and row counts for each registered property."""
    return Extraction.of(
        *read_tables(spark, data_dir, "report_pages", "registry")
    ).status()


EXTRACTION_STATUS_SQL = f"""
WITH {sql.EXTRACTION}
SELECT property_id, status, stop_offset, count(row_index) AS rows_read,
    count(*) FILTER (is_active) AS active_rows
FROM extraction_ends LEFT JOIN extraction_rows USING (property_id)
GROUP BY ALL
"""


def page_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the attempt number, row count and outcome of each page request."""
    return pages.page_audit(read_table(spark, data_dir, "report_pages"))


PAGE_AUDIT_SQL = """
SELECT request_id, property_id, page_offset,
    (row_number() OVER (PARTITION BY property_id, page_offset ORDER BY request_id))::INT AS attempt,
    CASE WHEN error IS NULL THEN coalesce(len(rows), 0) END AS row_count,
    CASE WHEN error IS NOT NULL THEN 'failed' WHEN row_count = 0 THEN 'empty'
        WHEN row_count < page_limit THEN 'short' ELSE 'full' END AS outcome,
    error
FROM report_pages
"""


def decode_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the report pages into rows with named string columns, without filtering."""
    page_rows = pages.flatten_pages(read_table(spark, data_dir, "report_pages"))
    columns = [*DIMENSIONS, *METRICS, "dimension_cells", "metric_cells"]
    return pages.decode_rows(page_rows).select(
        "request_id", "row_pos", "property_id", *columns
    )


DECODE_REPORT_PAGES_SQL = f"""
WITH {sql.PAGE_ROWS}
SELECT request_id, row_pos, property_id, raw_date, source_medium, campaign, sessions,
    transactions, revenue, dimension_cells, metric_cells
FROM page_rows
"""


def screen_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report row as active, idle or unreadable, and include its parsed metrics."""
    classified = add_activity_status(read_table(spark, data_dir, "report_rows"))
    return classified.select("row_id", "verdict", "sessions_value", "revenue_value")


SCREEN_REPORT_ROWS_SQL = f"""
SELECT row_id, {sql.classify_activity()} AS verdict, {sql.count_of("sessions")} AS sessions_value,
    CASE WHEN isfinite(amount) THEN amount END AS revenue_value
FROM (SELECT *, {sql.amount_of("revenue")} AS amount FROM report_rows)
"""
