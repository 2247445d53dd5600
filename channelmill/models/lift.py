"""Estimate the incremental revenue of CRM campaigns.

Both estimators compare *exposed* cases with *controls* in the same stratum. `compute_holdout_lift`
uses the randomized holdouts of tested sends. `compute_crm_lift` covers every campaign from the
events alone, by coarsened exact matching (Iacus, King and Porro, 2012); it is observational, so
unobserved purchase intent can still bias it.

A visitor may contribute many correlated cases, so confidence intervals use the variance between
random groups of visitors rather than between cases.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.dates import (
    DateLike,
    micros_between,
    to_microseconds,
    month_start,
    resolve_date,
)
from channelmill.functions.numbers import ratio
from channelmill.functions.text import ALL
from channelmill.operators.sessions import aggregate_sessions
from channelmill.skew.joins import join_salted
from channelmill.sources.scratch import stage

_NUM_VARIANCE_GROUPS = 100
# Student's t for a two-sided 95% interval, with _NUM_VARIANCE_GROUPS - 1 degrees of freedom.
_T_CRITICAL_95 = 1.984


def compute_crm_lift(
    hits: DataFrame,
    start: DateLike | None = None,
    end: DateLike | None = None,
    outcome_days: int = 14,
    history_days: int = 56,
) -> DataFrame:
    """Estimate incremental revenue per CRM campaign and in total, with a 95% confidence interval.

    A case is a visitor-day with at least one session, optionally bounded by `start` and `end`. It
    is exposed if any session came through CRM, and is split among those sessions' campaigns. Its
    outcome is the visitor's revenue on any channel over `outcome_days`, censored at their next
    exposure or the end of the data, so no purchase is attributed twice.

    Controls have no exposure in the trailing `outcome_days`, nor during an outcome period as long
    as the exposed case's. They are matched on month, property, device, login state, session count
    and bucketed prior activity. Unmatched exposed cases count only toward `exposed_cases`; if no
    case is matched, the estimates are null.
    """
    spark = hits.sparkSession
    visitor_day_key = ["visitor_id", "day"]
    flagged_hits = hits.withColumn("signed_in", F.col("account_id").isNotNull())
    sessions = aggregate_sessions(
        flagged_hits, ["device", "signed_in", "campaign"]
    ).drop("hit_count")
    sessions = sessions.filter(F.col("visitor_id").isNotNull())
    sessions = stage(sessions.withColumnRenamed("session_date", "day"), "sessions")
    visitor_days = _build_visitor_days(sessions, outcome_days, history_days)
    if start:
        visitor_days = visitor_days.filter(F.col("day") >= resolve_date(spark, start))
    if end:
        visitor_days = visitor_days.filter(F.col("day") <= resolve_date(spark, end))
    visitor_days = stage(visitor_days, "visitor-days")

    exposures = sessions.filter(_is_crm()).groupBy(*visitor_day_key, "campaign").count()
    exposed = visitor_days.join(exposures, visitor_day_key).withColumns(
        {"share": F.col("count") / F.col("exposures"), "period": F.col("clear_days")}
    )
    periods = F.explode(F.sequence(F.lit(1), "clear_days"))
    controls = visitor_days.filter("is_untouched").withColumn("period", periods)
    cases = exposed.unionByName(
        controls.withColumn("share", F.lit(1.0)), allowMissingColumns=True
    )
    days_in_period = F.filter(
        "ahead", lambda x: F.datediff(x["day"], "day") < F.col("period")
    )
    outcome = F.aggregate(days_in_period, F.lit(0.0), lambda acc, x: acc + x["revenue"])
    cases = cases.withColumns(
        {"stratum": F.struct("stratum", "period"), "outcome": outcome}
    )
    return _estimate_lift(cases)


def compute_holdout_lift(
    assignments: DataFrame, hits: DataFrame, within: timedelta = timedelta(days=14)
) -> DataFrame:
    """Estimate incremental revenue against the holdout, per tested campaign and in total.

    A case is a matched visitor in a send; their first assignment decides treatment or holdout. Its
    outcome is their revenue from the send until `within` later. Its stratum is the send and the
    segment, within which the holdout was randomized. The output schema matches `compute_crm_lift`.
    """
    case_key = ["visitor_id", "campaign", "assigned_at"]
    first_assignment = F.min_by(
        F.struct("segment", "is_holdout"), "assignment_id"
    ).alias("first")
    audience = (
        assignments.filter(F.col("visitor_id").isNotNull())
        .groupBy(*case_key)
        .agg(first_assignment)
    )
    audience = stage(audience.select(*case_key, "first.*"), "audience")
    purchases = hits.filter("is_purchase").select(
        "hit_id", "visitor_id", "event_ts", "amount"
    )
    purchases = stage(purchases.dropna().distinct(), "purchases")
    outcomes = (
        join_salted(audience.select(*case_key), purchases, ["visitor_id"])
        .filter(
            micros_between("assigned_at", "event_ts").between(
                0, to_microseconds(within) - 1
            )
        )
        .groupBy(*case_key)
        .agg(F.sum("amount").cast("double").alias("outcome"))
    )
    cases = audience.join(outcomes, case_key, "left").select(
        "visitor_id",
        F.struct("campaign", "assigned_at", "segment").alias("stratum"),
        F.when(~F.col("is_holdout"), F.col("campaign")).alias("campaign"),
        F.lit(1.0).alias("share"),
        F.zeroifnull("outcome").alias("outcome"),
    )
    return _estimate_lift(cases)


def _is_crm() -> Column:
    return F.col("channel_group") == "CRM"


def _build_visitor_days(
    sessions: DataFrame, outcome_days: int, history_days: int
) -> DataFrame:
    """Build visitor-days with their stratum, lookahead revenue and censored period length."""
    context_cols = ("property_id", "device", "signed_in")
    # Aggregating to visitor-days bounds each window partition below by the number of days.
    visitor_days = sessions.groupBy("visitor_id", "day").agg(
        F.min(F.struct("started_at", "session_id", *context_cols)).alias("opening"),
        F.count("*").alias("sessions"),
        F.count_if(_is_crm()).alias("exposures"),
        F.sum("transactions").alias("transactions"),
        F.sum("revenue").cast("double").alias("revenue"),
    )
    visitor_window = Window.partitionBy("visitor_id")
    day_window = visitor_window.orderBy(F.unix_date("day"))
    future_window = visitor_window.orderBy(F.desc("day")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    history_window = day_window.rangeBetween(-history_days, -1)
    stratum = F.struct(
        month_start("day").alias("month"),
        *(F.col("opening")[name].alias(name) for name in context_cols),
        F.least("sessions", F.lit(3)).alias("sessions_that_day"),
        *(
            _log2_bucket(F.sum(n).over(history_window)).alias(n)
            for n in ("sessions", "transactions")
        ),
    )
    next_exposure = F.min(F.when(F.col("exposures") > 0, F.col("day"))).over(
        future_window
    )
    data_end_exclusive = F.lit(sessions.agg(F.max("day") + 1).first()[0])
    period_end = F.least(F.col("day") + outcome_days, next_exposure, data_end_exclusive)
    recent_exposures = F.sum("exposures").over(
        day_window.rangeBetween(1 - outcome_days, 0)
    )
    daily_revenue = F.collect_list(F.struct("day", "revenue"))
    return visitor_days.select(
        "visitor_id",
        "day",
        "exposures",
        stratum.alias("stratum"),
        (recent_exposures == 0).alias("is_untouched"),
        F.datediff(period_end, "day").alias("clear_days"),
        daily_revenue.over(day_window.rangeBetween(0, outcome_days - 1)).alias("ahead"),
    )


def _log2_bucket(count: Column) -> Column:
    """Bucket a count into the ranges 0, 1-2, 3-6, 7-14 and so on."""
    return F.floor(F.log2(F.zeroifnull(count) + 1.5))


def _estimate_lift(cases: DataFrame) -> DataFrame:
    """Estimate lift by comparing exposed cases with the control mean of their stratum.

    Expects `visitor_id`, `stratum`, `share`, `outcome` and `campaign` (null for controls).
    """
    variance_group = F.pmod(
        F.xxhash64("visitor_id"), F.lit(_NUM_VARIANCE_GROUPS)
    ).alias("group")
    sums = F.sum("share").alias("cases"), F.sum(
        F.col("share") * F.col("outcome")
    ).alias("total")
    group_totals = stage(
        cases.groupBy("stratum", "campaign", variance_group).agg(*sums), "lift-cells"
    )
    controls = group_totals.filter(F.col("campaign").isNull()).drop("campaign")
    baselines = controls.groupBy("stratum").agg(
        F.sum("cases").alias("controls"),
        (F.sum("total") / F.sum("cases")).alias("baseline"),
    )
    # From here on, a null campaign marks the total across all campaigns.
    exposed = (
        group_totals.filter(F.col("campaign").isNotNull())
        .withColumn("campaign", F.explode(F.array("campaign", F.lit(None))))
        .join(baselines, "stratum", "left")
    )
    count = F.col("cases")
    is_matched = F.col("baseline").isNotNull()
    exposed_terms = exposed.select(
        "campaign",
        "group",
        count.alias("exposed_cases"),
        F.when(is_matched, count).otherwise(0).alias("matched_cases"),
        F.when(is_matched, F.col("total")).alias("observed_revenue"),
        (count * F.col("baseline")).alias("expected_revenue"),
    )
    weighted_residual = (
        F.col("standing_for")
        / F.col("controls")
        * (F.col("total") - count * F.col("baseline"))
    )
    control_terms = (
        exposed.groupBy("stratum", "campaign", "controls", "baseline")
        .agg(F.sum("cases").alias("standing_for"))
        .join(controls, "stratum")
        .select("campaign", "group", weighted_residual.alias("pull_on_baselines"))
    )
    return _aggregate_with_confidence_intervals(
        exposed_terms.unionByName(control_terms, allowMissingColumns=True)
    )


def _aggregate_with_confidence_intervals(terms: DataFrame) -> DataFrame:
    """Aggregate per campaign, deriving the standard error from each variance group's influence."""
    metric_cols = (
        "exposed_cases",
        "matched_cases",
        "observed_revenue",
        "expected_revenue",
    )
    sums = [F.sum(name).alias(name) for name in metric_cols]
    lift = F.col("observed_revenue") - F.col("expected_revenue")
    campaign_window = Window.partitionBy("campaign")
    lift_per_case = ratio(
        F.sum(lift).over(campaign_window), F.sum("matched_cases").over(campaign_window)
    )
    influence = (
        F.zeroifnull(lift)
        - F.zeroifnull("pull")
        - F.col("matched_cases") * lift_per_case
    )
    margin = _T_CRITICAL_95 * F.sqrt(
        F.sum(F.col("influence") ** 2)
        * _NUM_VARIANCE_GROUPS
        / (_NUM_VARIANCE_GROUPS - 1)
    )
    return (
        terms.groupBy("campaign", "group")
        .agg(*sums, F.sum("pull_on_baselines").alias("pull"))
        .withColumn("influence", influence)
        .groupBy("campaign")
        .agg(*sums, margin.alias("margin"))
        .select(
            F.col("campaign").isNull().alias("is_total"),
            F.coalesce("campaign", F.lit(ALL)).alias("campaign"),
            *metric_cols,
            lift.alias("added_revenue"),
            (lift - F.col("margin")).alias("added_revenue_low"),
            (lift + F.col("margin")).alias("added_revenue_high"),
            ratio(lift, "expected_revenue").alias("relative_lift"),
        )
    )
