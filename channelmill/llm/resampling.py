"""Select documents that resemble a target distribution using importance resampling.

Follows Xie et al., "Data selection for language models via importance resampling" (2023). A
bag-of-n-grams model over hashed unigrams and bigrams is fitted to both the target and the raw
corpus. A document's importance weight is its likelihood ratio under the two models. Adding Gumbel
noise to the log weights and taking the top k gives a weighted sample without replacement.

The number of hash buckets is independent of corpus size, so a small target has sparse counts and
would overfit. Each bucket of the target model is therefore smoothed towards the raw model, with
less shrinkage where its counts provide stronger evidence.
"""

import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.llm.corpus import bounded_sample, unwrap_rows, wrap_rows
from channelmill.llm.words import PUNCTUATION_BYTE_CLASSES, Words, hash_ngrams
from channelmill.llm.workers import compute_batch_columns, map_batches
from channelmill.skew.windows import running_sum, sliced_window
from channelmill.sources.scratch import stage, workspace

# Mixture weight of the raw model in the target model, which bounds the penalty for one n-gram.
_SMOOTHING = 0.1
# Prior strength: the expected target count at which a bucket's observed ratio gets half weight.
_PRIOR_NGRAMS = 200
# Smaller counts gain weight as their deviance exceeds this threshold (three standard errors).
_CHANCE_DEVIANCE = 9
# Median deviance for independent n-grams, and the weight of that prior in pseudo-buckets.
_MEDIAN_DEVIANCE, _PRIOR_BUCKETS = 0.455, 100
# A document is considered target-like if it reaches this weight after adding one standard error
# to each of its log ratios.
_MIN_WEIGHT = 0.001
_MODEL_ERROR = _PRIOR_NGRAMS**-0.5


def fit_log_ratios(
    documents: DataFrame,
    target_ids: DataFrame,
    hash_bits: int = 16,
    max_target: int = 200_000,
) -> np.ndarray:
    """Estimate the target-to-raw log probability ratio of each hash bucket.

    The raw model is fitted on all of `documents`. The target model is fitted on rows whose `doc_id`
    is in a sample of at most `max_target` of the `target_ids`. This limit lets the sample be
    broadcast, so no text is shuffled. There are 2 ** `hash_bits` buckets. If there is no target
    text, all log ratios are 0.
    """
    n_buckets = 1 << hash_bits
    ids = target_ids.select("doc_id").dropna().distinct()
    sample = bounded_sample(ids, "doc_id", max_target).withColumn(
        "is_target", F.lit(True)
    )
    texts = documents.select("doc_id", "text").join(
        F.broadcast(sample), "doc_id", "left"
    )

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw, target = np.zeros((2, n_buckets), np.int64)
        for batch in batches:
            text_idx, bucket_ids = _hash_ngrams(batch["text"], n_buckets)
            in_target = np.array(batch["is_target"].is_valid())[text_idx]
            raw += np.bincount(bucket_ids, minlength=n_buckets)
            target += np.bincount(bucket_ids[in_target], minlength=n_buckets)
        nonzero = np.flatnonzero(raw)
        yield pa.record_batch(
            {"bucket": nonzero, "raw": raw[nonzero], "target": target[nonzero]}
        )

    counts = map_batches(
        texts, count_ngrams, "bucket bigint, raw bigint, target bigint"
    )
    bucket_ids, raw, target = map(
        np.array, counts.groupBy("bucket").sum("raw", "target").toArrow()
    )
    if not target.any():
        return np.zeros(n_buckets)
    ratios = np.ones(n_buckets)
    ratios[bucket_ids] = _compute_smoothed_ratios(raw, target)
    return np.log((1 - _SMOOTHING) * ratios + _SMOOTHING)


def weigh_documents(documents: DataFrame, log_ratios: np.ndarray) -> DataFrame:
    """Add or overwrite `n_ngrams` and `log_weight`, computed from each row's full `text`.

    The weight is null if the text is null or has no words.
    """
    spark = documents.sparkSession
    log_ratios_bc = spark.sparkContext.broadcast(log_ratios)

    def compute_log_weights(texts: pa.Array) -> list[pa.Array]:
        text_idx, bucket_ids = _hash_ngrams(texts, len(log_ratios_bc.value))
        counts = np.bincount(text_idx, minlength=len(texts))
        log_weights = np.bincount(text_idx, log_ratios_bc.value[bucket_ids], len(texts))
        return [pa.array(counts), pa.array(log_weights, mask=counts == 0)]

    ddl = "n_ngrams bigint, log_weight double"
    return documents.withColumns(
        compute_batch_columns(spark, compute_log_weights, ["text"], ddl)
    )


def gumbel_top_k(weighted: DataFrame, k: int | Column, seed: int = 0) -> DataFrame:
    """Add `sample_key` (`log_weight` plus Gumbel noise) and flag the top `k` rows as `kept`.

    `k` may also be a predicate, in which case the sample size is the number of matching rows. The
    noise is derived from a hash of `doc_id` and `seed`, so sampling is deterministic across retries
    and repartitioning. Duplicate rows tie, and all rows tied with the k-th are kept. Rows with a
    null weight are never kept. Existing output columns are overwritten. `weighted` is read twice,
    and only its keys are shuffled.
    """
    keyed = weighted.withColumn("sample_key", F.col("log_weight") + _gumbel_noise(seed))
    predicate = k if isinstance(k, Column) else F.lit(False)
    with workspace(weighted.sparkSession) as materialize:
        counts = F.count("*").alias("count"), F.count_if(predicate).alias("counted")
        keys = materialize(keyed.groupBy("sample_key").agg(*counts), "keys").dropna()
        if isinstance(k, Column):
            k = keys.agg(F.sum("counted")).first()[0]
        ranked = sliced_window(
            keys, [], [-F.col("sample_key")], {"upto": running_sum("count")}
        )
        top_k = ranked.filter(F.col("upto") - F.col("count") < k)
        threshold = top_k.agg(F.min("sample_key")).first()[0]
    return keyed.withColumn(
        "kept", F.coalesce(F.col("sample_key") >= threshold, F.lit(False))
    )


def select_by_quality(
    documents: DataFrame,
    labels: DataFrame,
    k: int | None = None,
    carry: Sequence[str] = ("*",),
) -> DataFrame:
    """Resample `documents`, using those with a `quality` of 1 in `labels` as the target.

    `k` defaults to the number of target-like documents, so a clean corpus is kept almost entirely.
    Returns every row with its `carry` columns plus `n_ngrams`, `log_weight`, `sample_key` and
    `kept`. Each text is scored once, without truncation, and the rows are then materialized, so
    limit `carry` to the columns needed. Other labels, including nulls, are ignored. If there are no
    target documents, all texts with at least one word get equal weight. Empty input yields empty
    output.
    """
    log_ratios = fit_log_ratios(documents, labels.filter(F.col("quality") == 1))
    weighted = weigh_documents(
        wrap_rows(documents, "doc_id", "text", carry=carry), log_ratios
    )
    is_target_like = F.col("log_weight") + _MODEL_ERROR * F.col("n_ngrams") >= math.log(
        _MIN_WEIGHT
    )
    df = gumbel_top_k(
        stage(weighted.drop("text"), "weights"), is_target_like if k is None else k
    )
    output_cols = "n_ngrams", "log_weight", "sample_key", "kept"
    return unwrap_rows(df, {name: df[name] for name in output_cols})


def _compute_smoothed_ratios(raw: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Compute each bucket's target-to-raw frequency ratio from its counts, shrunk towards 1.

    Duplicate documents and repeated words make the counts overdispersed relative to independent
    draws. The dispersion is estimated from the median bucket deviance.
    """
    expected = raw * (target.sum() / raw.sum())
    deviance = sum(
        2
        * observed
        * np.log(np.divide(observed, mean, out=np.ones(len(raw)), where=observed > 0))
        for observed, mean in ((target, expected), (raw - target, raw - expected))
    )
    dispersions = np.append(
        deviance[expected >= 1] / _MEDIAN_DEVIANCE, np.ones(_PRIOR_BUCKETS)
    )
    deviance_weight = 1 - np.exp(
        1 - deviance / (_CHANCE_DEVIANCE * max(np.median(dispersions), 1))
    )
    weight = np.maximum(deviance_weight, expected / (expected + _PRIOR_NGRAMS))
    return 1 + weight * (target / expected - 1)


def _gumbel_noise(seed: int) -> Column:
    uniform = (F.pmod(F.xxhash64(F.lit(seed), "doc_id"), F.lit(1 << 52)) + 0.5) / (
        1 << 52
    )
    return -F.log(-F.log(uniform))


def _hash_ngrams(texts: pa.Array, n_buckets: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the text index and hash bucket of every unigram and bigram.

    Tokens are words and runs of punctuation. All bigrams of two identical tokens share one bucket,
    so repetition is detected even for rare words.
    """
    words = Words.of(texts, PUNCTUATION_BYTE_CLASSES)
    unigrams = words.hashes()
    bigram_starts = np.flatnonzero(words.opens_window(2))
    bigrams = (hash_ngrams(unigrams, 2) * (unigrams[:-1] != unigrams[1:]))[
        bigram_starts
    ]
    bucket_ids = (np.concatenate([unigrams, bigrams]) >> 32) * np.uint64(
        n_buckets
    ) >> 32
    return np.concatenate([words.owners, words.owners[bigram_starts]]), bucket_ids.view(
        np.int64
    )
