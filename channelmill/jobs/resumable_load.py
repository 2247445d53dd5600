"""Load an extraction's rows incrementally as failed requests are retried.

Each load adds one partition to `<path>/rows` and then checkpoints each property's stop offset and
status in `<path>/stops`. A load writes only its own partitions, so the latest is safe to rerun.
"""

from pyspark.sql import DataFrame, SparkSession

from channelmill.operators.extraction import Extraction
from channelmill.operators.report_rows import keep_active_rows
from channelmill.sources import files
from channelmill.sources.schemas import DIMENSIONS, METRICS
from channelmill.sources.tables import replace_table

_POSITION_COLUMNS = ("property_id", "page_offset", "row_index")


def first_load(pages: DataFrame, registry: DataFrame, path: str) -> None:
    """Write load 1: each registered property's active rows, up to where its extraction stopped."""
    _store(Extraction.of(pages, registry), path, load_no=1)


def resume_load(pages: DataFrame, path: str, load_no: int = 2) -> None:
    """Load the retried pages, resuming from the failed requests in the previous checkpoint."""
    spark = pages.sparkSession
    checkpoint_path = f"{path}/stops/load_no={load_no - 1}"
    if not files.exists(spark, f"{checkpoint_path}/_SUCCESS"):
        raise ValueError(f"load {load_no - 1} has not finished at {path}")
    _store(
        Extraction.resumed(pages, spark.read.parquet(checkpoint_path)), path, load_no
    )


def read_loaded_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the rows of all loads, each with its position in the extraction and its `load_no`."""
    return spark.read.parquet(f"{path}/rows").select(
        *_POSITION_COLUMNS, "load_no", *DIMENSIONS, *METRICS
    )


def read_load_checkpoints(spark: SparkSession, path: str) -> DataFrame:
    """Read each property's stop offset and status for every load that included it."""
    return spark.read.parquet(f"{path}/stops")


def _store(extraction: Extraction, path: str, load_no: int) -> None:
    if files.exists(
        extraction.pages.sparkSession, f"{path}/rows/load_no={load_no + 1}"
    ):
        raise ValueError(
            f"load {load_no + 1} already builds on load {load_no} at {path}"
        )
    rows = keep_active_rows(extraction.rows()).select(
        *_POSITION_COLUMNS, *DIMENSIONS, *METRICS
    )
    replace_table(rows, f"{path}/rows/load_no={load_no}")
    replace_table(extraction.status(), f"{path}/stops/load_no={load_no}")
