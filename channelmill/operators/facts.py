"""Build typed daily facts from the report rows that pass validation."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule, channel_group
from channelmill.functions.columns import compute_once
from channelmill.functions.dates import parse_date
from channelmill.functions.numbers import has_activity, parse_amount, parse_count
from channelmill.functions.text import fill_not_set
from channelmill.operators.properties import label_properties, select_properties
from channelmill.skew.joins import join_lookup

METRIC_LIMIT = 1_000_000_000
LABEL_COLUMNS = ("point_of_sale", "platform")
REVENUE_TYPE = "decimal(18,6)"
REVENUE_TOTAL_TYPE = "decimal(28,6)"


def validate_rows(report_rows: DataFrame, registry: DataFrame) -> DataFrame:
    """Add registry labels, parsed values and a rejection `reason` (null for valid rows)."""
    labels = registry.select("property_id", *LABEL_COLUMNS)
    labelled = join_lookup(report_rows, labels, "property_id", "left")
    unregistered = F.when(F.col("point_of_sale").isNull(), "unregistered_property")
    return _parse_rows(labelled).withColumn(
        "reason", F.coalesce(unregistered, _reject_reason())
    )


def fact_columns(rules: Sequence[Rule] = DEFAULT_RULES) -> list[Column]:
    """Return the fact column expressions for a validated row, excluding registry labels."""
    # Cast from the string rather than the double so ties round exactly. Values far below the
    # decimal's scale are replaced with 0, since their exponent may be out of range for a decimal.
    is_negligible = F.abs("revenue_value") < 1e-7
    revenue = (
        F.when(is_negligible, "0").otherwise(F.col("revenue")).try_cast(REVENUE_TYPE)
    )
    return [
        *map(F.col, ("property_id", "report_date")),
        fill_not_set("source_medium").alias("source_medium"),
        fill_not_set("campaign").alias("campaign"),
        channel_group("source_medium", rules).alias("channel_group"),
        F.col("sessions_value").alias("sessions"),
        F.col("transactions_value").alias("transactions"),
        revenue.alias("revenue"),
    ]


def build_channel_facts(
    report_rows: DataFrame, registry: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Build one typed, classified fact per valid row, without deduplicating or aggregating."""
    return label_properties(
        build_unlabelled_facts(report_rows, rules), registry, LABEL_COLUMNS
    )


def build_unlabelled_facts(
    report_rows: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Build facts for all properties, registered or not, with the `keep` columns first."""
    return (
        _parse_rows(report_rows)
        .filter(_reject_reason().isNull())
        .select(*keep, *fact_columns(rules))
    )


def build_facts_with_row_id(
    report_rows: DataFrame, registry: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Build unlabelled facts for registered properties, keeping `row_id`."""
    return select_properties(
        build_unlabelled_facts(report_rows, rules, ["row_id"]), registry
    )


def aggregate_facts(
    report_rows: DataFrame,
    registry: DataFrame,
    *keys: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Sum facts by property and `keys`. Only the aggregated rows are joined to the registry."""
    totals = (
        build_unlabelled_facts(report_rows, rules)
        .groupBy("property_id", *keys)
        .agg(*fact_sums())
    )
    return label_properties(totals, registry, LABEL_COLUMNS)


def fact_sums(*metrics: str) -> list[Column]:
    """Return a sum expression per metric, aliased to its name. Defaults to all three metrics."""
    return [
        F.sum(name)
        .cast(REVENUE_TOTAL_TYPE if name == "revenue" else "bigint")
        .alias(name)
        for name in metrics or ("sessions", "transactions", "revenue")
    ]


def _parse_rows(rows: DataFrame) -> DataFrame:
    parsed = F.struct(
        parse_date("raw_date").alias("report_date"),
        parse_count("sessions").alias("sessions_value"),
        parse_count("transactions").alias("transactions_value"),
        parse_amount("revenue").alias("revenue_value"),
    )
    return compute_once(rows, "parsed", parsed).select("*", "parsed.*").drop("parsed")


def _reject_reason() -> Column:
    is_active = has_activity("sessions_value", "revenue_value")
    metrics = ("sessions_value", "transactions_value", "revenue_value")
    # Spark sorts NaN above every number, so it fails the range check just like infinity.
    in_range = (F.least(*metrics) > -METRIC_LIMIT) & (
        F.greatest(*metrics) < METRIC_LIMIT
    )
    return (
        F.when(is_active.isNull(), "unreadable")
        .when(~is_active, "idle")
        .when(F.col("report_date").isNull(), "bad_date")
        .when(F.col("transactions_value").isNull(), "bad_transactions")
        .when(~in_range, "metric_out_of_range")
    )
