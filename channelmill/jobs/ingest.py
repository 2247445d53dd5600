"""Load saved responses into a page table, quarantining corrupt lines instead of failing."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.operators.page_lines import BLANK, CORRUPT, OK, parse_page_lines
from channelmill.operators.pages import count_active, page_row_count
from channelmill.operators.traffic import PAGE_SIZE
from channelmill.sources.outlets import (
    QUARANTINE,
    read_routed_table,
    write_routed_tables,
)
from channelmill.sources.schemas import PAGE_LINES, page_rows_type

_PAGES_SCHEMA = f"""
    line_id bigint, file_name string, property_id string, page_offset bigint, error string,
    rows {page_rows_type()}
"""
_LINE_REPORT_SCHEMA = """
    line_id bigint, status string, property_id string, page_offset bigint, row_count bigint,
    active_rows bigint
"""


def ingest_lines(lines: DataFrame, path: str) -> None:
    """Parse each line once, and overwrite the pages, quarantine and line report at `path`."""
    status = F.col("status")
    parsed = parse_page_lines(lines).withColumns(
        {
            "line_text": F.when(status == CORRUPT, F.col("line_text")),
            "row_count": F.when(status == OK, page_row_count()),
            "active_rows": F.when(status == OK, count_active("rows")),
        }
    )
    target_table = (
        F.when(status == CORRUPT, QUARANTINE)
        .when(status == BLANK, BLANK)
        .otherwise("pages")
    )
    write_routed_tables(parsed, target_table, path)


def read_ingested_pages(
    spark: SparkSession, path: str, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Read the pages of both successful and failed requests as input for an `Extraction`.

    The lines do not record the requested row limit, so `page_size` supplies it. A quarantined line
    appears as a missing page.
    """
    pages = read_routed_table(spark, path, "pages", _PAGES_SCHEMA).withColumnRenamed(
        "line_id", "request_id"
    )
    return pages.withColumn("page_limit", F.lit(page_size).cast("bigint"))


def read_quarantined_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the corrupt lines, each with its source file name and full text."""
    return read_routed_table(spark, path, QUARANTINE, PAGE_LINES)


def read_line_report(spark: SparkSession, path: str) -> DataFrame:
    """Read the parse status of every line, with total and active row counts for `OK` lines."""
    return spark.read.schema(_LINE_REPORT_SCHEMA).parquet(path).drop("outlet")
