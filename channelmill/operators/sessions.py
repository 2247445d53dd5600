"""Aggregate raw events into one row per session."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule, channel_group
from channelmill.functions.text import fill_not_set
from channelmill.operators.metrics import MONEY_TYPE

# `session_id` comes first because sorting is faster with a high-cardinality leading key.
SESSION_KEY = ("session_id", "property_id")

_FILL_NOT_SET_COLUMNS = ("source_medium", "campaign")


def get_session_starts(
    hits: DataFrame, details: Sequence[str] = (), rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return each session's time range and its first hit's visitor, date, channel and `details`.

    The first hit is the earliest, with ties broken by lowest ID. Duplicate hits do not affect the
    result, so a single aggregation is enough. Request only the `details` columns you need, since
    each one adds to the shuffle size.
    """
    first_hit_columns = dict.fromkeys(
        ("visitor_id", "event_date", "source_medium", *details)
    )
    return (
        _filter_session_hits(hits)
        .groupBy(*SESSION_KEY)
        .agg(
            F.min(F.struct("event_ts", "hit_id", *first_hit_columns)).alias(
                "first_hit"
            ),
            F.max("event_ts").alias("ended_at"),
        )
        .select("*", "first_hit.*")
        .select(
            "property_id",
            "session_id",
            "visitor_id",
            F.col("event_date").alias("session_date"),
            F.col("event_ts").alias("started_at"),
            "ended_at",
            *(
                (
                    fill_not_set(name).alias(name)
                    if name in _FILL_NOT_SET_COLUMNS
                    else name
                )
                for name in details
            ),
            channel_group("source_medium", rules).alias("channel_group"),
        )
    )


def aggregate_sessions(
    hits: DataFrame,
    details: Sequence[str] = ("device", "source_medium", "campaign"),
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Extend `get_session_starts` with each session's `hit_count`, `transactions` and `revenue`.

    The metrics need deduplicated hits, so they are computed separately from the wide string
    columns. All three aggregates are co-partitioned by session and join without a shuffle, and
    Spark prunes an aggregate whose columns are unused.
    """
    session_key = list(SESSION_KEY)
    hit_counts = (
        _filter_session_hits(hits)
        .groupBy(*session_key)
        .agg(F.count_distinct("hit_id").alias("hit_count"))
    )
    purchases = (
        _filter_session_hits(hits)
        .filter("is_purchase")
        .select(*session_key, "hit_id", "amount")
        .distinct()
        .groupBy(*session_key)
        .agg(F.count("*").alias("transactions"), F.sum("amount").alias("revenue"))
    )
    session_starts = get_session_starts(hits, details, rules)
    return (
        session_starts.join(hit_counts, session_key, "left")
        .join(purchases, session_key, "left")
        .select(
            *session_starts.columns,
            "hit_count",
            F.zeroifnull("transactions").alias("transactions"),
            F.zeroifnull("revenue").cast(MONEY_TYPE).alias("revenue"),
        )
    )


def _filter_session_hits(hits: DataFrame) -> DataFrame:
    return hits.filter(F.col("session_id").isNotNull())
