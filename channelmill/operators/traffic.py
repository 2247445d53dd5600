"""Reporting API operations on raw events: filtering, aggregation and pagination."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import channel_group
from channelmill.functions.columns import ColumnOrName, as_column
from channelmill.functions.dates import (
    REPORT_START,
    TODAY,
    DateLike,
    format_compact_date,
    month_start,
    resolve_date,
    week_start,
)
from channelmill.operators.metrics import (
    DEFAULT_METRICS,
    explode_metric_units,
    aggregate_metric_units,
)
from channelmill.operators.properties import select_properties
from channelmill.skew.windows import take_leading_slices, row_number, sliced_window
from channelmill.sources.schemas import DIMENSIONS
from channelmill.sources.scratch import stage

PAGE_SIZE = 100_000
DEFAULT_DIMENSIONS = ("event_date", "source_medium", "campaign")

_DERIVED_DIMENSIONS = {
    "raw_date": lambda: format_compact_date("event_date"),
    "week_start": lambda: week_start("event_date"),
    "month_start": lambda: month_start("event_date"),
    "channel_group": lambda: channel_group("source_medium"),
}


def dimension(name: ColumnOrName) -> Column:
    """Resolve a hit column, or derive one of raw_date, week_start, month_start or channel_group."""
    if isinstance(name, str) and name in _DERIVED_DIMENSIONS:
        return _DERIVED_DIMENSIONS[name]().alias(name)
    return as_column(name)


def filter_date_range(
    df: DataFrame,
    start: DateLike = REPORT_START,
    end: DateLike = TODAY,
    date_column: str = "event_date",
) -> DataFrame:
    """Keep rows dated from `start` to `end`, inclusive.

    `today` is resolved once, up front, so the range stays fixed if a job runs past midnight.
    """
    start_date, end_date = (
        resolve_date(df.sparkSession, bound) for bound in (start, end)
    )
    return df.filter(F.col(date_column).between(start_date, end_date))


def filter_as_of(df: DataFrame, as_of: datetime | None) -> DataFrame:
    """Keep rows received before `as_of` to reproduce a past run, or all rows if it is None."""
    return df if as_of is None else df.filter(F.col("received_ts") < as_of)


def build_traffic_report(
    hits: DataFrame,
    dimensions: Sequence[ColumnOrName] = DEFAULT_DIMENSIONS,
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> DataFrame:
    """Aggregate metrics by property and dimensions, including groups with no activity.

    Each dimension is a name supported by `dimension`, or an aliased Column. Values are compared
    exactly, and a session is counted once in every group where it has a hit.
    """
    group_keys = ["property_id", *map(dimension, dimensions)]
    return aggregate_metric_units(
        explode_metric_units(hits, group_keys, metrics).distinct(), metrics
    )


def run_report_request(
    hits: DataFrame,
    properties: DataFrame | Sequence[str],
    start: DateLike = REPORT_START,
    end: DateLike = TODAY,
    dimensions: Sequence[ColumnOrName] = DEFAULT_DIMENSIONS,
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> DataFrame:
    """Build a report for the requested properties, date range, dimensions and metrics."""
    report = build_traffic_report(
        filter_date_range(hits, start, end), dimensions, metrics
    )
    # Spark pushes this filter down to the scan unless that would require shuffling the hits.
    return select_properties(report, properties)


def build_daily_report_rows(
    hits: DataFrame,
    properties: DataFrame | Sequence[str],
    start: DateLike = REPORT_START,
    end: DateLike = TODAY,
) -> DataFrame:
    """Build the standard daily report with the decoded report row columns and numeric metrics."""
    report = run_report_request(hits, properties, start, end)
    with_raw_date = report.withColumn("raw_date", format_compact_date("event_date"))
    return with_raw_date.select("property_id", *DIMENSIONS, *DEFAULT_METRICS)


def report_page(
    report: DataFrame,
    order_by: Sequence[ColumnOrName],
    limit: int = PAGE_SIZE,
    offset: int = 0,
) -> DataFrame:
    """Return up to `limit` rows starting at `offset`, with the zero-based position in `row_pos`.

    `order_by` sorts ascending, nulls first, and must define a total order; negate a numeric column
    to sort descending. Only about `offset + limit` rows are sorted, and the sort runs in parallel.
    """
    if limit < 0 or offset < 0:
        raise ValueError("limit and offset must not be negative")
    leading_rows = stage(
        take_leading_slices(report, order_by, offset + limit), "leading-rows"
    )
    ranked = sliced_window(leading_rows, [], order_by, {"place": row_number()})
    page = ranked.filter(F.col("place").between(offset + 1, offset + limit))
    return page.select((F.col("place") - 1).alias("row_pos"), *report.columns)


def paginate_report(
    report: DataFrame,
    order_by: Sequence[ColumnOrName] = DIMENSIONS,
    page_size: int = PAGE_SIZE,
) -> DataFrame:
    """Add each row's position within its property's report, and its page's offset and row count."""
    if page_size < 1:
        raise ValueError("page_size must be positive")
    row_numbers = {"place": row_number(), "from_end": row_number(backward=True)}
    row_pos = F.col("place") - 1
    pos_in_page = row_pos % page_size
    return sliced_window(report, ["property_id"], order_by, row_numbers).select(
        "property_id",
        row_pos.alias("row_pos"),
        (row_pos - pos_in_page).alias("page_offset"),
        F.least(pos_in_page + F.col("from_end"), F.lit(page_size)).alias("page_rows"),
        *(name for name in report.columns if name != "property_id"),
    )
