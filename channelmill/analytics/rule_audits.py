"""Channel rule audits: unclassified sources, overlapping rules and the impact of rule changes.

Facts are pre-aggregated by source, so the rules are evaluated on far fewer rows.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule, winning_rule
from channelmill.functions.columns import compute_once
from channelmill.operators.facts import fact_sums
from channelmill.operators.rule_sets import apply_rule_sets
from channelmill.sources.schemas import METRICS


def find_unclassified_sources(
    facts: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Return traffic totals for sources that match no rule, grouped case-insensitively."""
    return (
        facts.groupBy("source_medium", "property_id")
        .agg(
            F.min("report_date").alias("first"),
            F.max("report_date").alias("last"),
            *fact_sums(),
        )
        .transform(compute_once, "rule", winning_rule("source_medium", rules))
        .filter(F.col("rule").isNull())
        .groupBy(F.lower("source_medium").alias("source_key"))
        .agg(
            F.count_distinct("source_medium").alias("spellings"),
            F.count_distinct("property_id").alias("property_count"),
            F.min("first").alias("first_date"),
            F.max("last").alias("last_date"),
            *fact_sums(),
        )
    )


def find_rule_overlaps(
    facts: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES
) -> DataFrame:
    """Aggregate traffic by its first matching rule and each rule that also matches it.

    A row that pairs a rule with itself holds all traffic classified by that rule.
    """
    match_exprs = (F.when(rule.matches("source_medium"), rule.number) for rule in rules)
    return (
        _aggregate_source_totals(facts, "source_medium")
        .withColumn("matches", F.array_compact(F.array(*match_exprs)))
        .withColumn("matching_rule", F.explode("matches"))
        .groupBy(F.get("matches", 0).alias("winning_rule"), "matching_rule")
        .agg(
            F.count("*").alias("source_count"),
            *fact_sums("fact_count", "sessions", "revenue"),
        )
    )


def compute_rule_change_impact(facts: DataFrame, channel_rules: DataFrame) -> DataFrame:
    """Aggregate traffic by old and new channel per draft rule set, including unchanged traffic."""
    sources = _aggregate_source_totals(facts, "source_medium", "channel_group")
    return (
        apply_rule_sets(
            sources.withColumnRenamed("channel_group", "old_channel"), channel_rules
        )
        .withColumnRenamed("channel_group", "new_channel")
        .withColumn("changed", F.col("old_channel") != F.col("new_channel"))
        .groupBy("rule_set", "old_channel", "new_channel", "changed")
        .agg(F.count("*").alias("source_count"), *fact_sums("fact_count", *METRICS))
    )


def _aggregate_source_totals(facts: DataFrame, *keys: str) -> DataFrame:
    return facts.groupBy(*keys).agg(F.count("*").alias("fact_count"), *fact_sums())
