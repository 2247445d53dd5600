"""Versioning of restated report rows. Each update is a full snapshot of a row's metrics."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.dates import parse_date, week_start
from channelmill.functions.numbers import has_activity_from_text
from channelmill.skew.windows import (
    lead_non_null,
    lag_non_null,
    running_sum,
    sliced_window,
)
from channelmill.sources.schemas import DIMENSIONS, METRICS
from channelmill.sources.scratch import stage

# Business key shared by all versions of a row. Comparison is exact and null-safe.
REPORT_ROW_KEY = ("property_id", *DIMENSIONS)

_SENTINEL_DATE = date(1900, 1, 1)


def is_readable() -> Column:
    """Return whether an update's sessions and revenue both parse. Other updates are ignored."""
    return has_activity_from_text("sessions", "revenue").isNotNull()


def report_day() -> Column:
    """Return the date shared by all versions of a row, or a sentinel if missing or invalid."""
    return F.coalesce(parse_date("raw_date"), F.lit(_SENTINEL_DATE))


def report_week() -> Column:
    """Return the week partition that stores all versions of a row."""
    return week_start(report_day()).alias("report_week")


def get_latest_versions(
    versions: DataFrame, *order_by: str, per: tuple[str, ...] = REPORT_ROW_KEY
) -> DataFrame:
    """Return the version with the greatest `order_by` values for each `per` key."""
    value_columns = [name for name in versions.columns if name not in per]
    latest = versions.groupBy(*per).agg(
        F.max_by(F.struct(*value_columns), F.struct(*order_by)).alias("newest")
    )
    return latest.select(*per, "newest.*")


def build_version_history(updates: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history with one row per change to a report row's metrics.

    An update with unchanged metrics does not create a new version. The current version of a
    row has a null `valid_to`.
    """
    valid_updates = updates.filter(is_readable()).drop("received_ts")
    deduplicated = get_latest_versions(
        valid_updates, "update_id", per=(*REPORT_ROW_KEY, "extracted_at")
    )
    metrics = F.struct(*METRICS)
    has_changed = ~metrics.eqNullSafe(F.col("figures_before"))
    history = sliced_window(
        stage(deduplicated, "restatements"),
        REPORT_ROW_KEY,
        ["extracted_at"],
        {"figures_before": lag_non_null(metrics)},
        {
            "version_no": running_sum(has_changed.cast("int")),
            "valid_to": lead_non_null(F.when(has_changed, F.col("extracted_at"))),
        },
    )
    return history.filter(has_changed).select(
        "update_id",
        *REPORT_ROW_KEY,
        *METRICS,
        F.col("version_no").cast("int"),
        F.col("extracted_at").alias("valid_from"),
        "valid_to",
    )
