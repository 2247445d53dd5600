"""Load report rows into the typed fact table that dashboards query."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.channels import DEFAULT_RULES, Rule
from channelmill.operators.facts import (
    LABEL_COLUMNS,
    REVENUE_TYPE,
    validate_rows,
    fact_columns,
)
from channelmill.sources.outlets import (
    QUARANTINE,
    read_routed_table,
    write_routed_tables,
)
from channelmill.sources.schemas import REPORT_ROWS

FACTS_SCHEMA = f"""
    row_id bigint, property_id string, point_of_sale string, platform string, report_date date,
    source_medium string, campaign string, channel_group string, sessions bigint,
    transactions bigint, revenue {REVENUE_TYPE}
"""


def load_facts(
    report_rows: DataFrame,
    registry: DataFrame,
    path: str,
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> None:
    """Overwrite the fact and quarantine tables at `path`, routing each row to exactly one."""
    is_rejected = F.col("reason").isNotNull()
    validated_rows = validate_rows(report_rows, registry).select(
        "row_id",
        *LABEL_COLUMNS,
        *fact_columns(rules),
        "reason",
        F.when(is_rejected, F.struct(*report_rows.columns)).alias("raw"),
    )
    write_routed_tables(
        validated_rows, F.when(is_rejected, QUARANTINE).otherwise("facts"), path
    )


def read_facts(spark: SparkSession, path: str) -> DataFrame:
    """Read the fact table."""
    return read_routed_table(spark, path, "facts", FACTS_SCHEMA)


def read_quarantined_rows(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined rows with their raw values and rejection `reason`."""
    schema = f"raw struct<{REPORT_ROWS}>, reason string"
    return read_routed_table(spark, path, QUARANTINE, schema).select("raw.*", "reason")
