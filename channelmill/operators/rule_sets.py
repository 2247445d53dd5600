"""Classify source/medium values using the default rules or rule sets stored in a table."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.functions.channels import (
    DEFAULT_CHANNEL,
    DEFAULT_RULES,
    Rule,
    channel_group,
    find_first_matching_rule,
    normalize_terms,
    winning_rule,
)
from channelmill.functions.text import MATCH_MODES, fill_not_set
from channelmill.sources.scratch import stage

BYTES_PER_PASS = 8 << 20


def classify_sources(df: DataFrame, rules: Sequence[Rule] = DEFAULT_RULES) -> DataFrame:
    """Return each distinct source/medium with its channel, first matching rule and row count."""
    counts = df.groupBy(fill_not_set("source_medium").alias("source_medium")).count()
    return counts.select(
        "source_medium",
        winning_rule("source_medium", rules).cast("int").alias("rule_no"),
        channel_group("source_medium", rules).alias("channel_group"),
        F.col("count").alias("row_count"),
    )


def load_rule_set(channel_rules: DataFrame, name: str) -> list[Rule]:
    """Load a rule set in priority order, for use in any job in place of the default rules.

    Rules with an unknown match mode are skipped.
    """
    rule_rows = (
        channel_rules.filter(F.col("rule_set") == name)
        .orderBy("priority", "rule_id")
        .collect()
    )
    if not rule_rows:
        raise ValueError(f"there is no rule set {name!r}")
    return [
        Rule(row.rule_id, row.match_mode, tuple(row.terms or ()), row.channel)
        for row in rule_rows
        if row.match_mode in MATCH_MODES
    ]


def apply_rule_sets(
    sources: DataFrame, channel_rules: DataFrame, bytes_per_pass: int = BYTES_PER_PASS
) -> DataFrame:
    """Return one row per input row and rule set, with the matching `rule_id` and `channel_group`.

    Each rule set is broadcast as a sorted array, so the query plan does not grow with the number
    of rules. A rules table larger than `bytes_per_pass` is split into hash buckets and applied one
    bucket per pass, carrying the highest-priority match forward.
    """
    fields = (
        F.col("match_mode").alias("mode"),
        normalize_terms("terms").alias("terms"),
        "channel",
    )
    rules = channel_rules.select(
        "rule_set", F.struct("priority", "rule_id", *fields).alias("rule")
    )
    total_bytes = F.sum(F.octet_length(F.to_json("rule")))
    num_passes = math.ceil((rules.agg(total_bytes).first()[0] or 1) / bytes_per_pass)

    df = sources.withColumn("rule_set", rules.agg(F.collect_set("rule_set")).scalar())
    df = df.withColumn("rule_set", F.explode("rule_set")).withColumn(
        "winner", F.lit(None)
    )
    for pass_index in range(num_passes):
        rule_bucket = rules.filter(
            F.pmod(F.xxhash64("rule.rule_id"), F.lit(num_passes)) == pass_index
        )
        rule_arrays = rule_bucket.groupBy("rule_set").agg(
            F.sort_array(F.collect_list("rule")).alias("rules")
        )
        df = (
            (stage(df, "classified") if pass_index else df)
            .join(F.broadcast(rule_arrays), "rule_set", "left")
            .withColumn(
                "winner",
                F.least("winner", find_first_matching_rule("source_medium", "rules")),
            )
            .drop("rules")
        )
    channel = F.coalesce("winner.channel", F.lit(DEFAULT_CHANNEL)).alias(
        "channel_group"
    )
    return df.select(*sources.columns, "rule_set", "winner.rule_id", channel)
