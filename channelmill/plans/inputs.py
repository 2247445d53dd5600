"""The reporting period and derived inputs shared by the named queries."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from channelmill.functions.dates import REPORT_START
from channelmill.operators.facts import build_channel_facts
from channelmill.operators.sessions import aggregate_sessions
from channelmill.sources.scratch import stage
from channelmill.sources.tables import read_table

FIRST_DAY = REPORT_START
LAST_DAY = date(2025, 6, 30)


def read_tables(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read the named input tables and return them in the same order."""
    return [read_table(spark, data_dir, table) for table in tables]


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the typed facts from the report rows without materializing them."""
    return build_channel_facts(*read_tables(spark, data_dir, "report_rows", "registry"))


def read_sessions(spark: SparkSession, data_dir: str, *extra_columns: str) -> DataFrame:
    """Materialize a session table with the columns needed for journeys, plus `extra_columns`."""
    sessions = aggregate_sessions(read_table(spark, data_dir, "hits"), extra_columns)
    return stage(sessions.drop("ended_at", "hit_count"), "sessions")
