"""Load raw events into a clean event table, and quarantine crawler events."""

from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.dates import micros_between, to_microseconds, utc_day
from channelmill.operators.sessions import SESSION_KEY
from channelmill.skew.joins import join_lookup
from channelmill.sources.outlets import (
    QUARANTINE,
    read_routed_table,
    write_routed_tables,
)
from channelmill.sources.schemas import HITS
from channelmill.sources.scratch import stage

CLEAN = "clean"
CLEAN_HITS_SCHEMA = f"{HITS}, clock_mended boolean, visitor_cleared boolean"


@dataclass(frozen=True)
class CleaningLimits:
    """Data quality thresholds and the UTC offset of the properties' local time."""

    session_hits: int = 100
    clock_ahead: timedelta = timedelta(minutes=5)
    clock_behind: timedelta = timedelta(hours=720)
    visitor_accounts: int = 20
    utc_offset: timedelta = timedelta(hours=-3)


def load_clean_hits(
    hits: DataFrame, path: str, limits: CleaningLimits = CleaningLimits()
) -> None:
    """Overwrite the clean and quarantine tables at `path`, routing each distinct hit to one.

    A session with too many hits and no purchase is classified as a crawler and quarantined
    unchanged. In clean hits, a device timestamp outside the clock skew limits is replaced with
    `received_ts` (`clock_mended`), and a visitor ID shared by too many accounts is treated as a
    placeholder and set to null (`visitor_cleared`). Any job that consumes hits can read
    `<path>/outlet=clean`.
    """
    processed_hits = _deduplicate_and_repair(hits, limits)
    write_routed_tables(
        processed_hits,
        F.when(F.col("clock_mended").isNull(), QUARANTINE).otherwise(CLEAN),
        path,
    )


def clean_hits(hits: DataFrame, limits: CleaningLimits = CleaningLimits()) -> DataFrame:
    """Return only the clean hits, as `load_clean_hits` would store them."""
    return _deduplicate_and_repair(hits, limits).filter(
        F.col("clock_mended").isNotNull()
    )


def read_clean_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the clean hits table."""
    return read_routed_table(spark, path, CLEAN, CLEAN_HITS_SCHEMA)


def read_quarantined_hits(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined crawler hits with their raw values."""
    return read_routed_table(spark, path, QUARANTINE, HITS)


def _deduplicate_and_repair(hits: DataFrame, limits: CleaningLimits) -> DataFrame:
    """Deduplicate and repair hits. Crawler hits keep their raw values, with both flags null."""
    flagged_hits = join_lookup(
        hits.distinct(), _find_crawler_sessions(hits, limits), SESSION_KEY, "left"
    )
    flagged_hits = join_lookup(
        flagged_hits, _find_placeholder_visitors(hits, limits), "visitor_id", "left"
    )

    is_clean = F.col("is_crawler").isNull()
    delay = micros_between("event_ts", "received_ts")
    has_valid_ts = delay.between(
        -to_microseconds(limits.clock_ahead), to_microseconds(limits.clock_behind)
    )
    should_fix_ts = is_clean & ~has_valid_ts
    should_clear_id = is_clean & F.col("is_placeholder").isNotNull()
    received_date = utc_day(
        F.unix_micros("received_ts") + to_microseconds(limits.utc_offset)
    )
    column_updates = {
        "event_date": F.when(should_fix_ts, received_date).otherwise(
            F.col("event_date")
        ),
        "event_ts": F.when(should_fix_ts, F.col("received_ts")).otherwise(
            F.col("event_ts")
        ),
        "visitor_id": F.when(~should_clear_id, F.col("visitor_id")),
        "clock_mended": F.when(is_clean, should_fix_ts),
        "visitor_cleared": F.when(is_clean, should_clear_id),
    }
    return flagged_hits.withColumns(column_updates).select(
        *dict.fromkeys([*hits.columns, *column_updates])
    )


def _find_crawler_sessions(hits: DataFrame, limits: CleaningLimits) -> DataFrame:
    is_crawler = (F.count("*") > limits.session_hits) & ~F.bool_or("is_purchase")
    session_hits = (
        hits.select("hit_id", *SESSION_KEY, "is_purchase").dropna().distinct()
    )
    flagged_sessions = session_hits.groupBy(*SESSION_KEY).agg(
        is_crawler.alias("is_crawler")
    )
    return stage(flagged_sessions.filter("is_crawler"), "crawlers")


def _find_placeholder_visitors(hits: DataFrame, limits: CleaningLimits) -> DataFrame:
    is_placeholder = F.count("*") > limits.visitor_accounts
    visitor_accounts = hits.select("visitor_id", "account_id").dropna().distinct()
    flagged_visitors = visitor_accounts.groupBy("visitor_id").agg(
        is_placeholder.alias("is_placeholder")
    )
    return stage(flagged_visitors.filter("is_placeholder"), "placeholders")
