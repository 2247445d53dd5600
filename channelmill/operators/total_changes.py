"""Compute incremental changes to the daily channel totals from new report row versions."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.operators.facts import (
    REVENUE_TOTAL_TYPE,
    fact_sums,
    build_unlabelled_facts,
)
from channelmill.operators.restatements import REPORT_ROW_KEY, get_latest_versions
from channelmill.sources.schemas import METRICS

# The current version of a row is the one that sorts last by these columns.
VERSION_ORDER = ("extracted_at", "update_id")

GROUP_KEY = ("property_id", "report_date", "channel_group")
MEASURE_COLUMNS = ("row_count", *METRICS)
TOTALS_SCHEMA = f"""
    property_id string, report_date date, channel_group string, row_count bigint, sessions bigint,
    transactions bigint, revenue {REVENUE_TOTAL_TYPE}
"""


def compute_total_deltas(versions: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Compute deltas to the totals from versions with a `sign` of 1 (add) or -1 (retract)."""
    signed_measures = {name: F.col(name) * F.col("sign") for name in METRICS} | {
        "row_count": F.col("sign")
    }
    return add_up(
        build_unlabelled_facts(versions, keep=["sign", *per]).withColumns(
            signed_measures
        ),
        per,
    )


def add_up(changes: DataFrame, per: Sequence[str] = ()) -> DataFrame:
    """Sum the changes per group, dropping groups where every measure nets to zero."""
    sums = changes.groupBy(*per, *GROUP_KEY).agg(*fact_sums(*MEASURE_COLUMNS))
    return sums.filter(F.greatest(*(F.col(name) != 0 for name in MEASURE_COLUMNS)))


def compute_batch_deltas(updates: DataFrame, batch_column: str) -> DataFrame:
    """Compute the deltas for each batch of valid updates, relative to all lower-numbered batches.

    Updates are first deduplicated to one version per row and batch, so the number of batches
    bounds the size of each window partition.
    """
    latest_per_batch = get_latest_versions(
        updates, *VERSION_ORDER, per=(*REPORT_ROW_KEY, batch_column)
    )
    history_window = Window.partitionBy(*REPORT_ROW_KEY).orderBy(batch_column)
    versions_by_sign = F.create_map(F.lit(1), "new", F.lit(-1), "old")
    versions = (
        latest_per_batch.select(
            *REPORT_ROW_KEY,
            batch_column,
            F.struct(*VERSION_ORDER, *METRICS).alias("new"),
        )
        .withColumn(
            "old",
            F.max("new").over(
                history_window.rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .filter(F.col("old").isNull() | (F.col("new") > F.col("old")))
        .select(
            *REPORT_ROW_KEY,
            batch_column,
            F.explode(versions_by_sign).alias("sign", "version"),
        )
        .select(*REPORT_ROW_KEY, batch_column, "sign", "version.*")
    )
    return compute_total_deltas(versions, [batch_column])
