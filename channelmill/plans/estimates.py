"""Approximate reports and ML models, validated against error bounds instead of reference SQL."""

import logging
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession

from channelmill.analytics import sketches
from channelmill.models import channel_labels, forecast, lift, purchase
from channelmill.operators.sessions import get_session_starts
from channelmill.plans.inputs import FIRST_DAY, read_tables
from channelmill.sources.scratch import new_scratch_path, stage
from channelmill.sources.tables import read_table, replace_table

log = logging.getLogger(__name__)


def approx_channel_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a fast monthly traffic report with approximate session and visitor counts."""
    return sketches.estimate_monthly_audience(read_table(spark, data_dir, "hits"))


def approx_rolling_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store visitor sketches per day and channel, and use them to estimate 7- and 28-day reach."""
    daily_sketches = sketches.build_daily_visitor_sketches(
        read_table(spark, data_dir, "hits")
    )
    return sketches.estimate_rolling_reach(
        replace_table(daily_sketches, new_scratch_path(spark, "visitor-sketches"))
    )


def approx_order_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate order value quantiles per month and channel."""
    return sketches.estimate_order_value_quantiles(read_table(spark, data_dir, "hits"))


def approx_leading_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source/campaign pairs that account for at least 0.5% of incoming events."""
    return sketches.find_frequent_sources(read_table(spark, data_dir, "hits"))


def learn_channel_from_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a channel for every source, training on labels assigned before June."""
    labels, report_rows = read_tables(spark, data_dir, "source_labels", "report_rows")
    sources = channel_labels.build_labelled_sources(
        labels, report_rows, datetime(2025, 6, 1, tzinfo=UTC)
    )
    return channel_labels.predict_channels(sources)


def predict_session_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the purchase probability of sessions from May on, training on earlier sessions."""
    return purchase.score_sessions(
        read_table(spark, data_dir, "hits"), date(2025, 5, 1)
    )


def forecast_channel_sessions(
    spark: SparkSession, data_dir: str, errors_path: str | None = None
) -> DataFrame:
    """Forecast the last two weeks of the period from earlier data, and report the forecast errors.

    The errors are logged and written to `errors_path`, which defaults to a scratch table.
    """
    daily_sessions = forecast.count_daily_sessions(
        get_session_starts(read_table(spark, data_dir, "hits"))
    )
    predictions = forecast.forecast_sessions(
        stage(daily_sessions, "daily"), FIRST_DAY, date(2025, 6, 16)
    )
    staged_predictions = stage(predictions, "forecast")
    errors_path = errors_path or new_scratch_path(spark, "forecast-errors")
    errors = replace_table(
        forecast.compute_forecast_errors(staged_predictions), errors_path
    )
    log.info(
        "of %d sessions, the forecast misses %.1f and the baseline %d", *errors.first()
    )
    return staged_predictions.drop("baseline_sessions")


def estimate_crm_lift(
    spark: SparkSession,
    data_dir: str,
    start: date | None = None,
    end: date | None = None,
) -> DataFrame:
    """Estimate the incremental revenue from CRM campaigns against a baseline of similar visitors."""
    return lift.compute_crm_lift(read_table(spark, data_dir, "hits"), start, end)


def measure_crm_holdout_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the incremental revenue from CRM sends against their randomized holdout groups."""
    return lift.compute_holdout_lift(
        *read_tables(spark, data_dir, "crm_assignments", "hits")
    )
