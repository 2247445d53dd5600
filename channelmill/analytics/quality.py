"""Data quality checks: missing days, reconciliation, late arrivals, duplicates and anomalies."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.channels import channel_group
from channelmill.functions.dates import micros_between, whole_periods
from channelmill.functions.numbers import ratio
from channelmill.operators.facts import fact_sums
from channelmill.operators.metrics import MONEY_TYPE, sum_money, purchase_amount
from channelmill.operators.traffic import filter_date_range, run_report_request
from channelmill.sources.schemas import METRICS


def reconcile(
    facts: DataFrame, hits: DataFrame, registry: DataFrame, start: date, end: date
) -> DataFrame:
    """Compare reporting service metrics with raw event totals per property, day and channel.

    Properties that export no events are excluded because there is nothing to compare against.
    """
    join_keys = ["property_id", "report_date", "channel_group"]
    report_totals = (
        filter_date_range(facts, start, end, "report_date")
        .groupBy(*join_keys)
        .agg(*fact_sums())
        .join(hits.select("property_id").distinct(), "property_id", "left_semi")
        .toDF(*join_keys, *(f"report_{metric}" for metric in METRICS))
    )
    hit_totals = run_report_request(
        hits, registry, start, end, ["event_date", "channel_group"]
    ).toDF(*join_keys, *(f"hit_{metric}" for metric in METRICS))
    all_match = F.least(
        *(F.col(f"report_{metric}") == F.col(f"hit_{metric}") for metric in METRICS)
    )
    status = (
        F.when(F.col("hit_sessions").isNull(), "report_only")
        .when(F.col("report_sessions").isNull(), "hits_only")
        .when(all_match, "equal")
        .otherwise("different")
    )
    metric_cols = [
        f"{source}_{metric}" for metric in METRICS for source in ("report", "hit")
    ]
    return report_totals.join(hit_totals, join_keys, "full").select(
        *join_keys, status.alias("status"), *metric_cols
    )


def find_missing_days(
    facts: DataFrame, registry: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the date ranges from `start` to `end` in which a registered property has no facts."""
    property_cols = ("property_id", "point_of_sale")
    fact_dates = filter_date_range(facts, start, end, "report_date").select(
        *property_cols, "report_date"
    )
    # Add sentinel dates just outside the range so leading and trailing gaps are also detected.
    sentinel_dates = F.array(F.date_sub(F.lit(start), 1), F.date_add(F.lit(end), 1))
    days = fact_dates.distinct().union(
        registry.select(*property_cols, F.explode(sentinel_dates))
    )
    next_day = F.lead("report_date").over(
        Window.partitionBy("property_id").orderBy("report_date")
    )
    return days.select(
        *property_cols,
        F.date_add("report_date", 1).alias("first_date"),
        F.date_sub(next_day, 1).alias("last_date"),
        (F.datediff(next_day, "report_date") - 1).alias("missing_days"),
    ).filter(F.col("missing_days") > 0)


def compute_lateness_profile(hits: DataFrame) -> DataFrame:
    """Aggregate hits and purchases by property and whole days late, with cumulative hit share.

    A hit received before its event timestamp, due to clock skew, has a delay of -1.
    """
    delay = whole_periods(micros_between("event_ts", "received_ts"), timedelta(days=1))
    days_late = F.greatest(delay, F.lit(-1)).cast("int").alias("days_late")
    profile = (
        hits.select(
            "hit_id", "property_id", days_late, "is_purchase", purchase_amount()
        )
        .distinct()
        .groupBy("property_id", "days_late")
        .agg(
            F.count("*").alias("hit_count"),
            F.count_if("is_purchase").alias("transactions"),
            sum_money("amount").alias("revenue"),
        )
    )
    window = Window.partitionBy("property_id")
    cumulative_hits = F.sum("hit_count").over(window.orderBy("days_late"))
    return profile.withColumn(
        "arrived_share", ratio(cumulative_hits, F.sum("hit_count").over(window))
    )


def find_duplicate_purchases(hits: DataFrame) -> DataFrame:
    """Return orders recorded by multiple hits, with the overcounted transactions and revenue."""
    transaction_keys = ("property_id", "transaction_id")
    detail_cols = ("event_ts", "hit_id", "event_date", "source_medium", "amount")
    orders = (
        hits.filter(F.col("is_purchase") & (F.col("transaction_id") != ""))
        .select(*transaction_keys, *detail_cols)
        .distinct()
        .groupBy(*transaction_keys)
        .agg(
            F.min(F.struct(*detail_cols)).alias("original"),
            F.count("*").alias("sent"),
            sum_money("amount").alias("revenue"),
        )
    )
    return orders.filter(F.col("sent") > 1).select(
        *transaction_keys,
        F.col("original.hit_id").alias("first_hit_id"),
        "original.event_date",
        channel_group("original.source_medium").alias("channel_group"),
        (F.col("sent") - 1).alias("extra_transactions"),
        (F.col("revenue") - F.zeroifnull("original.amount"))
        .cast(MONEY_TYPE)
        .alias("extra_revenue"),
    )


def find_anomalous_days(
    facts: DataFrame,
    start: date,
    end: date,
    factor: float = 2.0,
    min_baseline: float = 10.0,
) -> DataFrame:
    """Return days when sessions spike or drop by at least `factor`, per property and channel.

    The baseline is the median for the same weekday over the previous four weeks. Days with a
    baseline below `min_baseline` are skipped. A day without facts counts as 0 sessions.
    """
    if min_baseline <= 0:
        raise ValueError("min_baseline must be positive")
    keys = ("property_id", "channel_group")
    daily = (
        filter_date_range(facts, start - timedelta(weeks=4), end, "report_date")
        .groupBy(*keys, "report_date")
        .agg(*fact_sums("sessions"))
    )
    # Replicate each row to the four later dates that use it in their baseline. This covers every
    # date with a baseline, including those without facts, and avoids a calendar table.
    exploded = daily.withColumn(
        "weeks", F.explode(F.sequence(F.lit(0), F.lit(4)))
    ).withColumn("report_date", F.date_add("report_date", 7 * F.col("weeks")))
    current_sessions, *prior_sessions = (
        F.sum(F.when(F.col("weeks") == lag, F.col("sessions")).otherwise(0))
        for lag in range(5)
    )
    sorted_prior = F.sort_array(F.array(*prior_sessions))
    sessions = F.col("sessions")
    baseline = F.col("baseline")
    direction = F.when(sessions >= baseline * factor, "spike").when(
        sessions * factor <= baseline, "drop"
    )
    return (
        filter_date_range(exploded, start, end, "report_date")
        .groupBy(*keys, "report_date")
        .agg(
            current_sessions.alias("sessions"),
            ((sorted_prior[1] + sorted_prior[2]) / 2).alias("baseline"),
        )
        .withColumn("direction", direction)
        .filter((baseline >= min_baseline) & F.col("direction").isNotNull())
    )
