"""Read and write report pages as JSON Lines, one request per line."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.sources import schemas
from channelmill.sources.outputs import replacing

_REQUIRED_COLUMNS = ("request_id", "property_id", "page_offset", "page_limit")


def write_report_pages(pages: DataFrame, path: str) -> None:
    """Write pages to a directory of JSON Lines files, replacing any existing pages."""
    with replacing(pages.sparkSession, path, "report pages") as staging_path:
        append_report_pages(pages, staging_path)


def append_report_pages(pages: DataFrame, path: str) -> None:
    """Append pages to a directory of JSON Lines files."""
    pages.write.json(
        path, mode="append", timestampFormat="yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"
    )


def read_report_pages(spark: SparkSession, path: str) -> DataFrame:
    """Read saved pages in parallel.

    The read fails on a line that is corrupt or missing a required column: its page cannot be
    identified, so there is no way to tell where to truncate a property's report. To quarantine
    such lines instead, see `jobs.ingest`.
    """
    pages = spark.read.json(path, schema=schemas.REPORT_PAGES, mode="FAILFAST")
    has_required_values = F.least(
        *(F.col(name).isNotNull() for name in _REQUIRED_COLUMNS)
    )
    error_message = f"a saved page lacks one of {', '.join(_REQUIRED_COLUMNS)}"
    return pages.filter(
        F.when(has_required_values, True).otherwise(F.raise_error(error_message))
    )


def read_page_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read saved responses as raw lines, with the file name and an ID unique within the scan."""
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"),
        F.col("_metadata.file_name").alias("file_name"),
        F.col("value").alias("line_text"),
    )
