"""Build the channel report from decoded report rows using only row-level transformations."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule, channel_group
from channelmill.functions.dates import dash_date
from channelmill.functions.numbers import has_activity, parse_amount, parse_count
from channelmill.functions.text import fill_not_set
from channelmill.operators.properties import label_properties
from channelmill.sources.schemas import METRICS


def keep_active_rows(df: DataFrame) -> DataFrame:
    """Keep rows where sessions and revenue both parse and at least one is positive.

    The metric columns may be strings or numeric. Transactions are ignored.
    """
    dtypes = dict(df.dtypes)
    sessions = parse_count("sessions") if dtypes["sessions"] == "string" else "sessions"
    revenue = parse_amount("revenue") if dtypes["revenue"] == "string" else "revenue"
    return df.filter(has_activity(sessions, revenue))


def add_activity_status(df: DataFrame) -> DataFrame:
    """Add a `verdict` column (active, idle or unreadable) and the finite parsed metric values."""
    parsed = df.withColumns(
        {
            "sessions_value": parse_count("sessions"),
            "revenue_value": parse_amount("revenue"),
        }
    )
    is_active = has_activity("sessions_value", "revenue_value")
    return parsed.withColumns(
        {
            "verdict": F.when(is_active, "active")
            .when(~is_active, "idle")
            .otherwise("unreadable"),
            "revenue_value": F.when(
                F.abs("revenue_value") < float("inf"), F.col("revenue_value")
            ),
        }
    )


def channel_report(
    report_rows: DataFrame,
    registry: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the eight dashboard columns for every active row of a registered property.

    Metrics pass through unchanged and rows are not re-aggregated, so rows that differed only in
    their representation of a missing value remain separate. The original source/medium spelling is
    preserved so channels can be broken down by source. `keep` lists extra columns to prepend, from
    the report rows or the registry. `report_rows` may be a streaming DataFrame.
    """
    label_columns = [
        "point_of_sale",
        *(name for name in keep if name not in report_rows.columns),
    ]
    return label_properties(
        keep_active_rows(report_rows), registry, label_columns
    ).select(
        *keep,
        "point_of_sale",
        dash_date("raw_date").alias("report_date"),
        fill_not_set("source_medium").alias("source_medium"),
        fill_not_set("campaign").alias("campaign"),
        *METRICS,
        channel_group("source_medium", rules).alias("channel_group"),
    )
