"""Forecast daily sessions per property and channel.

A forecast is the series' exponentially weighted level times its channel's weekday seasonality.
Most series are too sparse to estimate their own seasonality, so it is pooled over all properties.
Both are plain aggregates, and no model is fitted per series.
"""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.operators.traffic import filter_date_range

SERIES_KEY = ("property_id", "channel_group")


def count_daily_sessions(sessions: DataFrame) -> DataFrame:
    """Count sessions per property, channel and `day`."""
    by_day = sessions.groupBy(*SERIES_KEY, F.col("session_date").alias("day"))
    return by_day.agg(F.count("*").alias("sessions"))


def forecast_sessions(
    daily: DataFrame,
    start: date,
    end: date,
    horizon_days: int = 14,
    half_life_days: float = 14.0,
) -> DataFrame:
    """Forecast the days after `end` for every series with a session from `start` to `end`.

    The result has `forecast_sessions`, `actual_sessions` (0 where `daily` has no data) and
    `baseline_sessions`, a seasonal naive forecast that repeats the last seven days of history.
    """
    day, sessions = F.col("day"), F.col("sessions")
    weight = F.pow(0.5, F.datediff(F.lit(end), day) / half_life_days)
    history = filter_date_range(daily, start, end, "day")
    levels = history.groupBy(*SERIES_KEY).agg(
        F.sum(weight * sessions).alias("weighted_sessions")
    )
    horizon = levels.withColumn(
        "day",
        _explode_date_range(
            end + timedelta(days=1), end + timedelta(days=horizon_days)
        ),
    ).withColumn("weekday", F.weekday(day))
    last_week = history.filter(day > end - timedelta(days=7)).select(
        *SERIES_KEY,
        F.weekday(day).alias("weekday"),
        sessions.alias("baseline_sessions"),
    )
    # Safe to broadcast: seven rows per channel, regardless of the number of properties.
    weekday_factors = F.broadcast(_compute_weekday_factors(history, start, end, weight))
    return (
        horizon.join(weekday_factors, ["channel_group", "weekday"])
        .join(last_week, [*SERIES_KEY, "weekday"], "left")
        .join(daily.filter(day > end), [*SERIES_KEY, "day"], "left")
        .select(
            *SERIES_KEY,
            day.alias("forecast_date"),
            F.zeroifnull(sessions).alias("actual_sessions"),
            (F.col("weighted_sessions") * F.col("scale")).alias("forecast_sessions"),
            F.zeroifnull("baseline_sessions").alias("baseline_sessions"),
        )
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Sum actual sessions and the absolute errors of daily channel totals into one row."""
    actual = F.sum("actual_sessions")
    daily_errors = forecast.groupBy("channel_group", "forecast_date").agg(
        actual.alias("actual_sessions"),
        F.abs(F.sum("forecast_sessions") - actual).alias("forecast_error"),
        F.abs(F.sum("baseline_sessions") - actual).alias("baseline_error"),
    )
    sum_cols = ("actual_sessions", "forecast_error", "baseline_error")
    return daily_errors.agg(
        *(F.zeroifnull(F.sum(name)).alias(name) for name in sum_cols)
    )


def _compute_weekday_factors(
    history: DataFrame, start: date, end: date, weight: Column
) -> DataFrame:
    """Compute the factor per channel and weekday that scales a weighted sum to a forecast."""
    if end - start < timedelta(days=6):
        raise ValueError("the history must cover every weekday")
    totals = history.groupBy("channel_group", "day").agg(
        F.sum("sessions").alias("sessions")
    )
    date_spine = (
        totals.select("channel_group")
        .distinct()
        .withColumn("day", _explode_date_range(start, end))
    )
    # Add-one smoothing prevents zero weekday factors for low-volume channels.
    smoothed_mean = (F.zeroifnull(F.sum("sessions")) + 1) / F.count("*")
    weekday_stats = (
        date_spine.join(totals, ["channel_group", "day"], "left")
        .groupBy("channel_group", F.weekday("day").alias("weekday"))
        .agg(smoothed_mean.alias("usual"), F.sum(weight).alias("weight"))
    )
    channel_window = Window.partitionBy("channel_group")
    scale = F.col("usual") / F.sum(F.col("usual") * F.col("weight")).over(
        channel_window
    )
    return weekday_stats.select("channel_group", "weekday", scale.alias("scale"))


def _explode_date_range(start: date, end: date) -> Column:
    return F.explode(F.sequence(F.lit(start), F.lit(end)))
