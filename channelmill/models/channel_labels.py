"""Predict a channel for every traffic source from a subset labelled by analysts."""

from datetime import datetime

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, IndexToString, StringIndexer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.sources.scratch import stage

NUM_FEATURES = 2**14
# Variance of the Gaussian prior on each weight, wide enough for one strong term to decide a label.
PRIOR_VARIANCE = 4.0


def build_labelled_sources(
    labels: DataFrame, report_rows: DataFrame, test_start: datetime
) -> DataFrame:
    """Return each lowercased source with its latest label and train/test split.

    `data_split` is `train` if that label predates `test_start`, `test` if it does not, and
    `unlabeled` if the source has no timestamped label.
    """
    annotation = F.struct("labeled_at", "label_id", "hand_label")
    labelled_sources = labels.select(
        "source_medium",
        F.when(F.col("hand_label").isNotNull(), annotation).alias("verdict"),
    )
    report_sources = report_rows.select("source_medium").distinct()
    is_train = F.col("verdict.labeled_at") < test_start
    split = F.when(is_train, "train").when(~is_train, "test").otherwise("unlabeled")
    return (
        labelled_sources.unionByName(report_sources, allowMissingColumns=True)
        .filter(F.col("source_medium") != "")
        .groupBy(F.lower("source_medium").alias("source_key"))
        .agg(F.max("verdict").alias("verdict"))
        .select("source_key", "verdict.hand_label", split.alias("data_split"))
    )


def predict_channels(sources: DataFrame) -> DataFrame:
    """Add `predicted_channel` and its `confidence` to the output of `build_labelled_sources`.

    Fits a multinomial logistic regression on the tokenized source keys of the training split only.
    """
    tokenized = stage(sources, "sources").withColumn(
        "terms", _tokenize_source_key(F.col("source_key"))
    )
    train_df = tokenized.filter(F.col("data_split") == "train")
    sample_labels = [
        row.hand_label for row in train_df.select("hand_label").distinct().take(2)
    ]
    if len(sample_labels) < 2:
        label, confidence = (sample_labels[0], 1.0) if sample_labels else (None, None)
        return tokenized.select(
            *sources.columns,
            F.lit(label).cast("string").alias("predicted_channel"),
            F.lit(confidence).cast("double").alias("confidence"),
        )

    indexer = StringIndexer(inputCol="hand_label", outputCol="label").fit(train_df)
    hasher = HashingTF(
        numFeatures=NUM_FEATURES, binary=True, inputCol="terms", outputCol="words"
    )
    classifier = LogisticRegression(
        featuresCol="words",
        regParam=1 / (PRIOR_VARIANCE * train_df.count()),
        standardization=False,
        tol=1e-2,
    )
    label_decoder = IndexToString(
        inputCol="prediction", outputCol="channel", labels=indexer.labels
    )
    model = Pipeline(stages=[hasher, classifier, label_decoder]).fit(
        indexer.transform(train_df)
    )
    return model.transform(tokenized).select(
        *sources.columns,
        F.col("channel").alias("predicted_channel"),
        F.array_max(vector_to_array("probability")).alias("confidence"),
    )


def _tokenize_source_key(key: Column) -> Column:
    """Split the key into words, plus a `<source>/` token and a `/<medium>` token."""
    words = F.regexp_extract_all(key, F.lit(r"[\p{L}\p{N}]+"), 0)
    source = F.concat(F.trim(F.substring_index(key, "/", 1)), F.lit("/"))
    medium = F.concat(F.lit("/"), F.trim(F.substring_index(key, "/", -1)))
    return F.concat(words, F.array(source, medium))
