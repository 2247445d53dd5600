"""Each export step as a standalone query over a full table, for tracing a value to its source."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions import channels, dates, numbers, text
from channelmill.functions.dates import TODAY, DateLike
from channelmill.operators import extraction, pages, properties, report_rows, traffic
from channelmill.plans import sql_parts as sql
from channelmill.plans.inputs import FIRST_DAY, LAST_DAY, read_tables
from channelmill.sources import page_files, report_csv
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.tables import read_table

_PAGE = ("request_id", "property_id", "page_offset")
_ROW_PLACE = (*_PAGE, "row_index", "row_pos")
_HIT = ("hit_id", "property_id", "event_date", "source_medium", "campaign")

_FIRST_ATTEMPTS = """first_attempts AS (
    SELECT *, CASE WHEN error IS NULL THEN coalesce(len(rows), 0) END AS row_count FROM report_pages
    QUALIFY row_number() OVER (PARTITION BY property_id, page_offset ORDER BY request_id) = 1)"""


def read_report_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the pages as JSON Lines, read them back, and count total and active rows per page."""
    pages_path = new_scratch_path(spark, "pages")
    page_files.write_report_pages(
        read_table(spark, data_dir, "report_pages"), pages_path
    )
    count_cols = {
        "row_count": pages.page_row_count(),
        "active_rows": pages.count_active("rows"),
    }
    return (
        page_files.read_report_pages(spark, pages_path)
        .withColumns(count_cols)
        .drop("rows")
    )


READ_REPORT_PAGES_SQL = f"""
WITH {sql.PAGE_ROWS}
SELECT * EXCLUDE (rows), CASE WHEN error IS NULL THEN coalesce(len(rows), 0) END AS row_count,
    (SELECT count(*) FROM page_rows WHERE request_id = page.request_id AND is_active) AS active_rows
FROM report_pages page
"""


def stop_at_short_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's pages up to and including the first one below the page limit."""
    first_attempts_df = extraction.deduplicate_page_requests(
        read_table(spark, data_dir, "report_pages")
    )
    pages_df = extraction.stop_at_short_page(first_attempts_df)
    return pages_df.select(*_PAGE, pages.page_row_count().alias("row_count"))


STOP_AT_SHORT_PAGE_SQL = f"""
WITH {_FIRST_ATTEMPTS}
SELECT request_id, property_id, page_offset, row_count FROM first_attempts page
WHERE NOT EXISTS (
    FROM first_attempts
    WHERE property_id = page.property_id AND page_offset < page.page_offset
        AND row_count < page_limit)
"""


def flatten_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each row's position within its page and its report."""
    return pages.flatten_pages(read_table(spark, data_dir, "report_pages")).select(
        *_ROW_PLACE
    )


FLATTEN_PAGES_SQL = (
    f"WITH {sql.PAGE_ROWS} SELECT {', '.join(_ROW_PLACE)} FROM page_rows"
)


def stop_at_failure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each property's row positions before its first failed request or invalid row."""
    first_attempts_df = extraction.deduplicate_page_requests(
        read_table(spark, data_dir, "report_pages")
    )
    return extraction.stop_at_failure(
        pages.flatten_pages(first_attempts_df), first_attempts_df
    ).select(*_ROW_PLACE)


STOP_AT_FAILURE_SQL = f"""
WITH {sql.PAGE_ROWS}, {_FIRST_ATTEMPTS},
attempted AS (FROM page_rows SEMI JOIN first_attempts USING (request_id)),
failures AS (
    SELECT property_id, [page_offset, row_index] AS place FROM attempted WHERE is_bad
    UNION ALL
    SELECT property_id, [page_offset, 0] FROM first_attempts WHERE error IS NOT NULL)
SELECT {", ".join(_ROW_PLACE)} FROM attempted
WHERE NOT EXISTS (
    FROM failures WHERE property_id = attempted.property_id AND place <= [page_offset, row_index])
"""


def decode_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every page row with its position and its values decoded into named columns."""
    return pages.decode_rows(
        pages.flatten_pages(read_table(spark, data_dir, "report_pages"))
    )


DECODE_ROWS_SQL = (
    f"WITH {sql.PAGE_ROWS} SELECT * EXCLUDE (is_active, is_bad) FROM page_rows"
)


def select_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter raw hits to registered properties."""
    hits_df, registry_df = read_tables(spark, data_dir, "hits", "registry")
    return properties.select_properties(hits_df.select(*_HIT), registry_df)


SELECT_PROPERTIES_SQL = (
    f"SELECT {', '.join(_HIT)} FROM hits SEMI JOIN registry USING (property_id)"
)


def filter_date_range(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: date = LAST_DAY
) -> DataFrame:
    """Filter raw hits to the reporting period."""
    hits_df = read_table(spark, data_dir, "hits").select(*_HIT)
    return traffic.filter_date_range(hits_df, start, end)


FILTER_DATE_RANGE_SQL = (
    f"SELECT {', '.join(_HIT)} FROM hits WHERE event_date {sql.IN_REPORT_PERIOD}"
)


def _traffic_sql(metrics: str) -> str:
    return f"""
WITH {sql.UNIQUE_HITS}
SELECT property_id, event_date, source_medium, campaign, {metrics}
FROM (
    SELECT property_id, event_date, source_medium, campaign, {sql.HIT_METRICS}
    FROM unique_hits GROUP BY ALL)
"""


def traffic_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate all hits into the three metrics by property, day, source/medium and campaign."""
    return traffic.build_traffic_report(read_table(spark, data_dir, "hits"))


TRAFFIC_REPORT_SQL = _traffic_sql("sessions, transactions, revenue")


def sessions_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic report with only the sessions metric."""
    return traffic.build_traffic_report(
        read_table(spark, data_dir, "hits"), metrics=["sessions"]
    )


SESSIONS_METRIC_SQL = _traffic_sql("sessions")


def transactions_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic report with only the transactions metric."""
    return traffic.build_traffic_report(
        read_table(spark, data_dir, "hits"), metrics=["transactions"]
    )


TRANSACTIONS_METRIC_SQL = _traffic_sql("transactions")


def revenue_metric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the traffic report with only the revenue metric."""
    return traffic.build_traffic_report(
        read_table(spark, data_dir, "hits"), metrics=["revenue"]
    )


REVENUE_METRIC_SQL = _traffic_sql("revenue")


def report_page(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first page of report rows, sorted by property and then arrival order."""
    report_rows_df = read_table(spark, data_dir, "report_rows")
    return traffic.report_page(report_rows_df, ["property_id", "row_id"])


REPORT_PAGE_SQL = """
SELECT row_number() OVER (ORDER BY property_id, row_id) - 1 AS row_pos, *
FROM report_rows ORDER BY row_pos LIMIT 100000
"""


def parse_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report row's sessions and transactions as numbers, or null if invalid."""
    count_cols = (
        numbers.parse_count(name).alias(name) for name in ("sessions", "transactions")
    )
    return read_table(spark, data_dir, "report_rows").select("row_id", *count_cols)


PARSE_COUNT_SQL = f"""
SELECT row_id, {sql.count_of("sessions")} AS sessions,
    {sql.count_of("transactions")} AS transactions
FROM report_rows
"""


def parse_amount(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each report row's revenue as a number, or null if invalid."""
    revenue = numbers.parse_amount("revenue").alias("revenue")
    return read_table(spark, data_dir, "report_rows").select("row_id", revenue)


PARSE_AMOUNT_SQL = (
    f"SELECT row_id, {sql.amount_of('revenue')} AS revenue FROM report_rows"
)


def keep_active_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the report rows that have sessions or revenue."""
    return report_rows.keep_active_rows(read_table(spark, data_dir, "report_rows"))


KEEP_ACTIVE_ROWS_SQL = (
    f"SELECT * FROM report_rows WHERE {sql.classify_activity()} = 'active'"
)


def dash_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each report row's date for the dashboard."""
    report_date = dates.dash_date("raw_date").alias("report_date")
    return read_table(spark, data_dir, "report_rows").select("row_id", report_date)


DASH_DATE_SQL = (
    f"SELECT row_id, {sql.dashed('raw_date')} AS report_date FROM report_rows"
)


def fill_not_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each report row's source/medium and campaign with missing values filled."""
    filled_cols = (
        text.fill_not_set(name).alias(name) for name in ("source_medium", "campaign")
    )
    return read_table(spark, data_dir, "report_rows").select("row_id", *filled_cols)


FILL_NOT_SET_SQL = f"""
SELECT row_id, {sql.filled("source_medium")} AS source_medium, {sql.filled("campaign")} AS campaign
FROM report_rows
"""


def match_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each report row matches the terms of each default channel rule."""
    match_cols = (
        rule.matches(text.fill_not_set("source_medium")).alias(f"rule_{rule.number}")
        for rule in channels.DEFAULT_RULES
    )
    return read_table(spark, data_dir, "report_rows").select("row_id", *match_cols)


MATCH_TERMS_SQL = f"""
SELECT row_id, {", ".join(f"tests[{n}] AS rule_{n}" for n in range(1, 10))}
FROM (SELECT row_id, {sql.match_rules()} AS tests FROM report_rows)
"""


def channel_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each report row into a channel group."""
    channel = channels.channel_group("source_medium").alias("channel_group")
    return read_table(spark, data_dir, "report_rows").select("row_id", channel)


CHANNEL_GROUP_SQL = (
    f"SELECT row_id, {sql.classify_channel()} AS channel_group FROM report_rows"
)


def label_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter report rows to registered properties and add each property's point of sale."""
    return properties.label_properties(
        *read_tables(spark, data_dir, "report_rows", "registry")
    )


LABEL_PROPERTIES_SQL = """
SELECT property_id, report_rows.* EXCLUDE (property_id), point_of_sale
FROM report_rows JOIN registry USING (property_id)
"""


def channel_report(
    spark: SparkSession, data_dir: str, start: date = FIRST_DAY, end: DateLike = TODAY
) -> DataFrame:
    """Aggregate hits to daily sessions, transactions and revenue by source, campaign and channel."""
    hits_df, registry_df = read_tables(spark, data_dir, "hits", "registry")
    daily_df = traffic.build_daily_report_rows(hits_df, registry_df, start, end)
    return report_rows.channel_report(daily_df, registry_df)


CHANNEL_REPORT_SQL = f"""
WITH {sql.build_daily_traffic_cte("BETWEEN DATE '2025-01-01' AND current_date")}
SELECT {sql.REPORT_COLUMNS} FROM daily_traffic JOIN registry USING (property_id)
WHERE sessions > 0 OR revenue > 0
"""


def union_properties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the channel report for sites with the report for all other properties."""
    report_rows_df, registry_df = read_tables(
        spark, data_dir, "report_rows", "registry"
    )
    is_site = F.col("platform") == "Site"
    return properties.union_properties(
        report_rows.channel_report(report_rows_df, registry_df.filter(condition))
        for condition in (is_site, ~is_site)
    )


UNION_PROPERTIES_SQL = f"""
WITH {sql.CHANNEL_REPORT} SELECT * EXCLUDE (row_id, property_id, list_pos) FROM channel_report
"""


def export_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the channel report from report rows, using the dashboard's column headers."""
    report_df = report_rows.channel_report(
        *read_tables(spark, data_dir, "report_rows", "registry")
    )
    return report_csv.export_columns(report_df)


EXPORT_COLUMNS_SQL = f"""
WITH {sql.CHANNEL_REPORT}
SELECT point_of_sale AS "Ponto de Venda", report_date AS "Data",
    source_medium AS "Origem / mídia da sessão", campaign AS "Campanha da sessão",
    sessions AS "Sessões", transactions AS "Transações", revenue AS "Receita",
    channel_group AS "Origem Agrupada"
FROM channel_report
"""


def write_report_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the channel report built from report rows to a CSV directory and read it back."""
    output_path = new_scratch_path(spark, "dashboard")
    report_csv.write_report_csv(export_columns(spark, data_dir), output_path)
    return report_csv.read_report_csv(spark, output_path)


WRITE_REPORT_CSV_SQL = f"""
WITH {sql.CHANNEL_REPORT}
SELECT * EXCLUDE (row_id, property_id, list_pos)
    REPLACE (nullif(point_of_sale, '') AS point_of_sale, nullif(transactions, '') AS transactions)
FROM channel_report
"""
