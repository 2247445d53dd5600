"""Enforce data retention by erasing inactive visitors' identifiers while preserving hit counts."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.jobs.clean_hits import CLEAN_HITS_SCHEMA, CleaningLimits, clean_hits
from channelmill.skew.joins import join_large_lookup
from channelmill.sources.outputs import list_archived_versions, finalize_replacement
from channelmill.sources.scratch import workspace
from channelmill.sources.tables import replace_table

IDENTIFIER_COLUMNS = (
    "visitor_id",
    "account_id",
    "transaction_id",
    "page_url",
    "referrer",
)


def load_retained_hits(
    hits: DataFrame,
    path: str,
    cutoff: datetime,
    limits: CleaningLimits = CleaningLimits(),
) -> list[str]:
    """Overwrite `path` with the clean hits, marking those of inactive visitors as `expired`.

    Expired hits have their identifiers set to null. A visitor is inactive if none of their hits,
    on any property, was received at or after `cutoff`. A hit without a visitor expires based on
    its own `received_ts`. The clean hits are staged only for the duration of this call, and
    crawler hits are never written, so no file from this run retains an erased value. An
    interrupted run leaves `path` unchanged.

    Returns the directories of archived table versions, which may still contain erased values. Only
    their owner may delete them, and the erasure is complete once that is done.
    """
    with workspace(hits.sparkSession) as materialize:
        return _expire_and_store(
            materialize(clean_hits(hits, limits), "clean-hits"), path, cutoff
        )


def expire_stored_hits(spark: SparkSession, path: str, cutoff: datetime) -> list[str]:
    """Apply a new `cutoff` to the output of `load_retained_hits`, and return archived versions."""
    finalize_replacement(spark, path)
    return _expire_and_store(read_retained_hits(spark, path), path, cutoff)


def read_retained_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the stored hits. Any job that consumes hits can also read `path` directly."""
    return spark.read.schema(f"{CLEAN_HITS_SCHEMA}, expired boolean").parquet(path)


def _expire_and_store(hits: DataFrame, path: str, cutoff: datetime) -> list[str]:
    is_recent = F.col("received_ts") >= F.lit(cutoff)
    is_expired = ~is_recent & F.col("came_back").isNull()
    if "expired" in hits.columns:
        is_expired |= F.col("expired")
    column_updates = {
        name: F.when(~is_expired, F.col(name)) for name in IDENTIFIER_COLUMNS
    } | {"expired": is_expired}
    with workspace(hits.sparkSession) as materialize:
        active_visitors = (
            hits.filter(is_recent).select("visitor_id").dropna().distinct()
        )
        active_visitors = materialize(
            active_visitors.withColumn("came_back", F.lit(True)), "active-visitors"
        )
        redacted_hits = join_large_lookup(
            hits, active_visitors, ["visitor_id"], "left"
        ).withColumns(column_updates)
        replace_table(
            redacted_hits.select(*dict.fromkeys([*hits.columns, *column_updates])), path
        )
    return list_archived_versions(hits.sparkSession, path)
