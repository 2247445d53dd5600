"""Recency, frequency and monetary value (RFM) scores for building CRM audiences."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.operators.metrics import sum_money
from channelmill.operators.traffic import dimension
from channelmill.skew.windows import running_sum, sliced_window
from channelmill.sources.scratch import stage

MAX_SCORE = 5


def score_customers(hits: DataFrame) -> DataFrame:
    """Return the first purchase channel, totals and RFM scores for each purchasing account.

    Frequency is the purchase count, capped at 5. Recency and value are quintile scores: 1, plus 1
    for each full 20% of customers with a strictly earlier last purchase date or strictly lower
    revenue, respectively. Ties get the same score.
    """
    purchases = hits.filter(F.col("is_purchase") & F.col("account_id").isNotNull())
    purchase_cols = ("hit_id", "account_id", "event_date", "event_ts", "amount")
    crm_amount = F.when(F.col("channel_group") == "CRM", F.col("amount"))
    customers = stage(
        purchases.select(*purchase_cols, dimension("channel_group"))
        .distinct()
        .groupBy("account_id")
        .agg(
            F.min_by("channel_group", F.struct("event_ts", "hit_id")).alias(
                "first_channel"
            ),
            F.max("event_date").alias("last_date"),
            F.count("*").alias("transactions"),
            sum_money("amount").alias("revenue"),
            sum_money(crm_amount).alias("crm_revenue"),
        ),
        "customers",
    )
    return customers.withColumns(
        {
            "recency_score": _rank_score(customers, "last_date"),
            "frequency_score": F.least("transactions", F.lit(MAX_SCORE)).cast("int"),
            "value_score": _rank_score(customers, "revenue"),
        }
    )


def _rank_score(customers: DataFrame, column: str) -> Column:
    """Score `column` by quintile, ranking only distinct values to find each score's lower bound."""
    value_counts = stage(customers.groupBy(column).count(), "values")
    ranked = sliced_window(value_counts, [], [column], {"upto": running_sum("count")})
    score = F.expr(
        f"int(1 + {MAX_SCORE} * (upto - count) div {max(customers.count(), 1)})"
    )
    thresholds = ranked.groupBy(score).agg(F.min(column)).collect()
    eligible_scores = (
        F.when(F.col(column) >= min_value, score) for score, min_value in thresholds
    )
    return F.array_max(F.array(F.lit(1), *eligible_scores))
