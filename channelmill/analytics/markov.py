"""Attribution by removal effects in a first-order Markov chain of channels.

Follows Anderl et al., "Mapping the customer journey" (2016). Spark aggregates journeys into
channel transition counts, and the resulting small chain is solved exactly on the driver.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.operators.journeys import assign_journeys


def attribute_by_removal_effect(sessions: DataFrame) -> DataFrame:
    """Allocate total revenue by the drop in conversion probability when each channel is removed.

    Removal effect and attributed revenue are null if no journey converts. The rule list bounds
    the number of channels, and therefore the number of rows collected to the driver.
    """
    transition_rows = (
        assign_journeys(sessions)
        .groupBy("previous_channel", "channel_group")
        .agg(
            F.count("*").alias("sessions"),
            F.count_if("converts").alias("purchases"),
            F.sum("revenue").alias("revenue"),
        )
        .collect()
    )
    channels = sorted(
        {name for row in transition_rows for name in row[:2] if name is not None}
    )

    state_index = {channel: i for i, channel in enumerate(channels)}
    starts, purchases = np.zeros((2, len(channels)))
    transitions = np.zeros((len(channels), len(channels)))
    for row in transition_rows:
        target = state_index[row.channel_group]
        purchases[target] += row.purchases
        if row.previous_channel is None:
            starts[target] = row.sessions
        elif row.previous_channel != row.channel_group:
            transitions[state_index[row.previous_channel], target] = row.sessions

    effects = attributed_revenue = [None] * len(channels)
    if purchases.any():
        effects = compute_removal_effects(starts, transitions, purchases)
        attributed_revenue = (
            float(sum(row.revenue for row in transition_rows)) * effects / effects.sum()
        )
    result = {
        "channel_group": pa.array(channels, pa.string()),
        "removal_effect": pa.array(effects, pa.float64()),
        "attributed_revenue": pa.array(attributed_revenue, pa.float64()),
    }
    return sessions.sparkSession.createDataFrame(pa.table(result))


def compute_removal_effects(
    starts: np.ndarray, transitions: np.ndarray, purchases: np.ndarray
) -> np.ndarray:
    """Compute each channel's removal effect from journey start, transition and purchase counts.

    Removing a channel loses exactly the conversions on paths through it. That loss is the
    probability of reaching the channel times the probability of converting from it, so a single
    matrix inversion covers all channels.
    """
    # A state's outflow equals its inflow, so counting entries also accounts for journey exits.
    outflow = starts + transitions.sum(axis=0)
    identity = np.eye(len(starts))
    expected_visits = np.linalg.inv(identity - transitions / outflow[:, None])
    conversion_prob = expected_visits @ (purchases / outflow)
    journeys_reaching = starts @ expected_visits / np.diag(expected_visits)
    effects = np.clip(
        journeys_reaching * conversion_prob / (starts @ conversion_prob), 0.0, 1.0
    )

    reachability = np.linalg.matrix_power((transitions + identity) > 0, len(starts))
    return np.where(reachability @ (purchases > 0), effects, 0.0)
