"""Compute sessions, visitors, transactions and revenue from events that may contain duplicates.

Every metric is defined over distinct *units*: sessions, visitors or purchases. Events are first
reduced to their distinct units, and the metrics are plain counts and sums over those. The same
step deduplicates redelivered events without shuffling full event rows, and since each purchase is
a separate unit, a large session cannot cause task skew.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName

MONEY_TYPE = "decimal(28,2)"
DEFAULT_METRICS = ("sessions", "transactions", "revenue")

UNIT_TYPES = {
    "unit_session": "bigint",
    "unit_visitor": "bigint",
    "unit_purchase": "bigint",
    "unit_amount": "decimal(18,2)",
}


def sessions_metric() -> Column:
    """Count non-null session ids over deduplicated units."""
    return F.count("unit_session").alias("sessions")


def visitors_metric() -> Column:
    """Count non-null visitor ids over deduplicated units."""
    return F.count("unit_visitor").alias("visitors")


def transactions_metric() -> Column:
    """Count purchase events over deduplicated units."""
    return F.count("unit_purchase").alias("transactions")


def revenue_metric() -> Column:
    """Sum purchase amounts over deduplicated units, or return 0 if there are none."""
    return sum_money("unit_amount").alias("revenue")


METRICS = {
    "sessions": sessions_metric,
    "visitors": visitors_metric,
    "transactions": transactions_metric,
    "revenue": revenue_metric,
}


def sum_money(amount: ColumnOrName) -> Column:
    """Return the exact sum of the non-null amounts, or 0 if there are none."""
    return F.zeroifnull(F.sum(amount)).cast(MONEY_TYPE)


def purchase_amount() -> Column:
    """Return `amount` for purchases, else null. Cart hits have an amount but are not revenue."""
    return F.when(F.col("is_purchase"), F.col("amount")).alias("amount")


def explode_metric_units(
    hits: DataFrame,
    keys: Sequence[ColumnOrName],
    metrics: Sequence[str] = DEFAULT_METRICS,
) -> DataFrame:
    """Explode each hit into one row per unit, with its `keys`. The result is not deduplicated.

    Every hit emits a session unit, all-null if necessary, so groups with no activity are kept.
    """
    unknown = sorted(set(metrics) - set(METRICS))
    if unknown or not metrics:
        raise ValueError(f"choose metrics from {sorted(METRICS)}, not {unknown}")
    base_units = [
        (
            _build_unit_struct(unit_session="session_id")
            if "sessions" in metrics
            else _build_unit_struct()
        )
    ]
    if "visitors" in metrics:
        base_units.append(_build_unit_struct(unit_visitor="visitor_id"))
    units = F.array(*base_units)
    if {"transactions", "revenue"} & set(metrics):
        purchase_unit = _build_unit_struct(unit_purchase="hit_id", unit_amount="amount")
        units = F.when(
            F.col("is_purchase"), F.array(*base_units, purchase_unit)
        ).otherwise(units)
    return (
        hits.select(*keys, units.alias("_units"))
        .select("*", F.inline("_units"))
        .drop("_units")
    )


def aggregate_metric_units(
    units: DataFrame, metrics: Sequence[str] = DEFAULT_METRICS
) -> DataFrame:
    """Aggregate deduplicated units into metrics, grouping by all non-unit columns."""
    keys = [name for name in units.columns if name not in UNIT_TYPES]
    return units.groupBy(*keys).agg(*(METRICS[name]() for name in metrics))


def _build_unit_struct(**sources: str) -> Column:
    return F.struct(
        *(
            (F.col(sources[name]) if name in sources else F.lit(None))
            .cast(data_type)
            .alias(name)
            for name, data_type in UNIT_TYPES.items()
        )
    )
