"""Predict a session's purchase probability from features known at session start."""

from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.operators.sessions import SESSION_KEY, aggregate_sessions
from channelmill.sources.scratch import stage

FEATURES = (
    "property_id",
    "channel_group",
    "source",
    "device",
    "signed_in",
    "was_referred",
)
NUM_FEATURES = 2**16
# Variance of the Gaussian prior on each weight (L2 regularization). It shrinks rare sources and
# small properties toward the average until they have enough sessions.
PRIOR_VARIANCE = 0.5


def score_sessions(hits: DataFrame, score_from: date) -> DataFrame:
    """Train on sessions before `score_from` and score those on or after it.

    The logistic regression is fitted to session counts per feature combination, so it iterates
    over far fewer rows than there are sessions.
    """
    sessions = stage(_build_session_features(hits), "session-features")
    should_score = F.col("session_date") >= score_from
    label = F.col("purchased").cast("double").alias("label")
    train_counts = stage(
        sessions.filter(~should_score).groupBy(*FEATURES, label).count(),
        "feature-cells",
    )
    total, positives = train_counts.agg(
        F.sum("count"), F.sum(F.col("count") * F.col("label"))
    ).first()

    scored = sessions.filter(should_score)
    if total and 0 < positives < total:
        hasher = FeatureHasher(
            inputCols=FEATURES, outputCol="features", numFeatures=NUM_FEATURES
        )
        regression = LogisticRegression(
            weightCol="count",
            regParam=1 / (PRIOR_VARIANCE * total),
            standardization=False,
            tol=1e-3,
        )
        scored = (
            Pipeline(stages=[hasher, regression]).fit(train_counts).transform(scored)
        )
        probability = vector_to_array("probability")[1]
    else:
        # With fewer than two classes there is nothing to fit; use Laplace's rule of succession.
        probability = F.lit(((positives or 0) + 1) / ((total or 0) + 2))
    session_cols = ("property_id", "session_id", "channel_group", "purchased")
    return scored.select(*session_cols, probability.alias("purchase_probability"))


def _build_session_features(hits: DataFrame) -> DataFrame:
    flags = {
        "signed_in": F.col("account_id").isNotNull(),
        "was_referred": F.col("referrer").isNotNull(),
    }
    return aggregate_sessions(
        hits.withColumns(flags), ["source_medium", "device", *flags]
    ).select(
        *SESSION_KEY,
        "session_date",
        "channel_group",
        F.lower("source_medium").alias("source"),
        "device",
        *flags,
        (F.col("transactions") > 0).alias("purchased"),
    )
