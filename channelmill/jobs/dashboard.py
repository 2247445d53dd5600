"""The main job: export the channel report as the CSV that the dashboard loads."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule
from channelmill.functions.dates import REPORT_START, TODAY, DateLike
from channelmill.operators.extraction import COMPLETE, Extraction
from channelmill.operators.pages import audit_summaries
from channelmill.operators.report_rows import channel_report
from channelmill.operators.traffic import build_daily_report_rows, filter_as_of
from channelmill.sources.page_files import read_report_pages
from channelmill.sources.report_csv import export_columns, write_report_csv
from channelmill.sources.schemas import DIMENSIONS
from channelmill.sources.scratch import workspace
from channelmill.sources.tables import read_input, replace_table

log = logging.getLogger(__name__)

_FILE_ORDER = ("list_pos", "property_id", "row_order")


class InputUnavailable(OSError):
    """Raised when a run cannot open its input. The previous output is left unchanged."""


def export_report(
    report_rows: DataFrame,
    registry: DataFrame,
    output_path: str,
    order_by: Sequence[str] = (),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Overwrite `output_path` with the channel report built from decoded rows.

    Without `order_by`, writes a directory of unordered part files, which requires no shuffle.
    With `order_by`, writes a single file containing the result of `build_ordered_report`.
    """
    if order_by:
        report = build_ordered_report(report_rows, registry, order_by, rules)
    else:
        report = export_columns(channel_report(report_rows, registry, rules))
    write_report_csv(report, output_path, single_file=bool(order_by))
    log.info("wrote the channel report to %s", output_path)


def build_ordered_report(
    report_rows: DataFrame,
    registry: DataFrame,
    order_by: Sequence[str],
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Build the channel report with export headers, sorted by registry order, then `order_by`."""
    keyed_rows = report_rows.withColumn("row_order", F.struct(*order_by))
    return export_columns(
        channel_report(keyed_rows, registry, rules, _FILE_ORDER).orderBy(*_FILE_ORDER)
    )


def export_from_pages(
    spark: SparkSession,
    pages_path: str,
    registry: DataFrame,
    output_path: str,
    *,
    audit_path: str | None = None,
    single_file: bool = False,
    use_retries: bool = False,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> dict[str, int]:
    """Export one extraction's saved pages and return the property count for each status.

    Every line is validated before any output is written. A partially extracted property keeps the
    rows fetched before its extraction stopped. To distinguish this from success, each page's row
    count or error is written to `pages` and each property's status to `properties` under
    `audit_path`, which defaults to `<output_path>_audit`.
    """
    with _handle_input_errors(pages_path):
        pages = read_report_pages(spark, pages_path)
    with workspace(spark) as materialize:
        # The pages are read twice (to find where pagination ends, then for rows) but parsed once.
        extraction = Extraction.of(materialize(pages, "pages"), registry, use_retries)
        status_counts = _write_audit(
            extraction, audit_path or f"{output_path.rstrip('/')}_audit"
        )
        order_by = ("page_offset", "row_index") if single_file else ()
        export_report(extraction.rows(), registry, output_path, order_by, rules)
    return status_counts


def export_from_hits(
    spark: SparkSession,
    hits_path: str,
    registry: DataFrame,
    output_path: str,
    start: DateLike = REPORT_START,
    end: DateLike = TODAY,
    *,
    as_of: datetime | None = None,
    single_file: bool = False,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Export the channel report directly from raw events.

    Each run recomputes the full date range, so scheduled runs pick up late events automatically.
    """
    with _handle_input_errors(hits_path):
        hits = read_input(spark, hits_path, "hits")
    report_rows = build_daily_report_rows(
        filter_as_of(hits, as_of), registry, start, end
    )
    export_report(
        report_rows, registry, output_path, DIMENSIONS if single_file else (), rules
    )


@contextmanager
def _handle_input_errors(path: str) -> Iterator[None]:
    try:
        yield
    except AnalysisException as error:
        log.error("cannot open %s; the previous export stays in place", path)
        raise InputUnavailable(f"cannot open {path}: {error.getCondition()}") from error


def _write_audit(extraction: Extraction, path: str) -> dict[str, int]:
    replace_table(audit_summaries(extraction.summaries), f"{path}/pages")
    property_statuses = replace_table(extraction.status(), f"{path}/properties")
    status_counts = dict(property_statuses.groupBy("status").count().collect())
    level = logging.INFO if set(status_counts) <= {COMPLETE} else logging.WARNING
    log.log(
        level, "properties by extraction status: %s; details in %s", status_counts, path
    )
    return status_counts
