"""Journeys: a visitor's sessions, across properties, up to and including one with a purchase."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.operators.sessions import SESSION_KEY
from channelmill.skew.windows import (
    lag_non_null,
    row_number,
    running_sum,
    sliced_window,
    backward_fill,
)

JOURNEY_KEY = ("visitor_id", "lone_session", "journey_no")


def assign_journeys(sessions: DataFrame) -> DataFrame:
    """Assign each session in a stored session table to a journey, identified by `JOURNEY_KEY`.

    A session with a null `visitor_id` forms its own journey. The added columns are:

    - `step`: a sequence number that increases within the journey.
    - `converts`: whether this session has the purchase that ends the journey.
    - `previous_channel`: the previous session's channel; null for a journey's first session.
    - `closing`: the converting session's start, date and revenue; null if there is none yet.

    Spark prunes any of these columns that a report does not use.
    """
    converts = F.col("converts")
    prepared = sessions.withColumns(
        {
            "lone_session": F.when(
                F.col("visitor_id").isNull(), F.struct(*SESSION_KEY)
            ),
            "converts": F.col("transactions") > 0,
        }
    )
    window_exprs = {
        "step": row_number(),
        "conversions": running_sum(converts.cast("int")),
        "before": lag_non_null(F.struct("converts", "channel_group")),
        "closing": backward_fill(
            F.when(converts, F.struct("started_at", "session_date", "revenue"))
        ),
    }
    order_cols = ["started_at", "session_id", "property_id"]
    return (
        sliced_window(
            prepared, ["visitor_id", "lone_session"], order_cols, window_exprs
        )
        .withColumn("journey_no", F.col("conversions") - converts.cast("int"))
        .withColumn(
            "previous_channel",
            F.when(~F.col("before.converts"), F.col("before.channel_group")),
        )
        .drop("conversions", "before")
    )
