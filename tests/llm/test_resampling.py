"""Tests for importance resampling."""

import math
import re
import statistics
from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from channelmill.llm.corpus import read_corpus_table
from channelmill.llm.queries import resample_by_quality
from channelmill.llm.resampling import (
    fit_log_ratios,
    gumbel_top_k,
    select_by_quality,
    weigh_documents,
)
from channelmill.llm.words import Words, hash_ngrams
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

TOKEN_PATTERN = re.compile(
    r"[0-9A-Za-z\x80-\U0010ffff]+|[^\s0-9A-Za-z\x80-\U0010ffff]+", re.ASCII
)


def compute_hash_buckets(text):
    tokens = TOKEN_PATTERN.findall(text)
    hashes = Words.of(pa.array(tokens, pa.string())).hashes()
    bigrams = zip(hash_ngrams(hashes, 2).tolist(), pairwise(tokens))
    return [
        value >> 48
        for value in hashes.tolist() + [h * (a != b) for h, (a, b) in bigrams]
    ]


def compute_expected_weights(texts, target_ids):
    buckets_by_doc = {
        doc_id: compute_hash_buckets(text) for doc_id, text in texts.items()
    }
    raw_counts, target_counts = (
        Counter(b for n in ids for b in buckets_by_doc[n])
        for ids in (texts, target_ids)
    )
    target_fraction = target_counts.total() / raw_counts.total()
    deviance = {}
    log_ratio = {}
    for bucket, count in raw_counts.items():
        cells = (target_counts[bucket], target_fraction * count), (
            count - target_counts[bucket],
            (1 - target_fraction) * count,
        )
        deviance[bucket] = sum(
            2 * observed * math.log(observed / expected)
            for observed, expected in cells
            if observed
        )
    dispersions = [
        deviance[bucket] / 0.455
        for bucket in raw_counts
        if target_fraction * raw_counts[bucket] >= 1
    ]
    noise_threshold = 9 * max(statistics.median(dispersions + [1] * 100), 1)
    for bucket, count in raw_counts.items():
        expected = target_fraction * count
        shrinkage_factor = max(
            1 - math.exp(1 - deviance[bucket] / noise_threshold),
            expected / (expected + 200),
        )
        log_ratio[bucket] = math.log(
            1 + 0.9 * shrinkage_factor * (target_counts[bucket] / expected - 1)
        )
    return {
        n: (sum(log_ratio[b] for b in buckets), len(buckets))
        for n, buckets in buckets_by_doc.items()
    }


def test_sample_weights_and_selection_match_brute_force(spark, sample_dir):
    labels = collect_sorted_rows(
        read_corpus_table(spark, sample_dir, "labels"), "doc_id", "quality"
    )
    weights = compute_expected_weights(
        load_sample_texts(sample_dir), [n for n, quality in labels if quality]
    )
    actual = collect_sorted_rows(resample_by_quality(spark, sample_dir))
    expected = [
        (doc_id, pytest.approx(weight))
        for doc_id, (weight, _) in sorted(weights.items())
    ]
    assert [row[:2] for row in actual] == expected
    k = sum(
        weight + count / 200**0.5 >= math.log(0.001)
        for weight, count in weights.values()
    )
    ranked_kept_flags = [kept for *_, kept in sorted(actual, key=lambda row: -row[2])]
    assert ranked_kept_flags == [True] * k + [False] * (len(actual) - k)


def test_small_target_set_fits_full_model_and_rejects_spam(spark):
    target_texts = [f"The river rose by {feet} feet." for feet in range(15)]
    documents = make_documents_df(spark, target_texts + ["$$$ BUY NOW ### !!!"] * 15)
    labels = make_df(spark, LABELS_SCHEMA, [(n, 1) for n in range(15)])
    assert len(fit_log_ratios(documents, labels)) == 2**16
    selected = select_by_quality(documents, labels)
    assert collect_sorted_rows(selected.filter("kept"), "doc_id", "text") == list(
        enumerate(target_texts)
    )
    assert "Python" not in get_physical_plan(selected)


def test_selection_agrees_with_held_out_labels(spark, sample_dir):
    documents, labels = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    selected = select_by_quality(documents, labels.filter("doc_id % 3 > 0"))
    held_out = selected.join(labels.filter("doc_id % 3 = 0"), "doc_id")
    confusion_matrix = Counter(collect_sorted_rows(held_out, "quality", "kept"))
    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]


def test_keeps_nearly_all_documents_in_clean_corpus(spark, sample_dir):
    documents, labels = (
        read_corpus_table(spark, sample_dir, t) for t in ("documents", "labels")
    )
    clean_df = documents.join(labels.filter("quality = 1"), "doc_id", "left_semi")
    kept_counts = Counter(
        collect_sorted_rows(
            select_by_quality(clean_df, labels.filter("doc_id % 3 = 0")), "kept"
        )
    )
    assert kept_counts[False,] <= 0.02 * kept_counts[True,]


def test_weight_is_target_to_raw_likelihood_ratio(spark):
    documents = make_documents_df(spark, ["good"] * 15_000 + ["junk"] * 45_000)
    log_ratios = fit_log_ratios(
        documents, documents.filter("text = 'good'"), max_target=10_000
    )
    weighted_df = weigh_documents(
        make_documents_df(spark, ["good", "junk"]), log_ratios
    )
    assert collect_sorted_rows(weighted_df, "doc_id", "log_weight") == [
        (0, pytest.approx(math.log(0.9 * 4 + 0.1))),
        (1, pytest.approx(math.log(0.1))),
    ]


def test_gumbel_top_k_samples_k_rows_in_proportion_to_weight(spark, as_if_large):
    weighted_df = spark.range(60_000).selectExpr(
        "id AS doc_id", "ln(1 + 2 * (id % 2)) AS log_weight"
    )
    sampled_df = gumbel_top_k(weighted_df, k=1000)
    selected_rows = collect_sorted_rows(sampled_df.filter("kept"), "doc_id")
    assert selected_rows == collect_sorted_rows(
        sampled_df.orderBy(F.desc("sample_key")).limit(1000), "doc_id"
    )
    assert sum(doc_id % 2 for (doc_id,) in selected_rows) == pytest.approx(750, abs=50)


def test_handles_edge_case_rows_duplicates_and_column_name_collisions(spark):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "plain"), (20, "twice"), (20, "twice")]
    documents = make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(
        {"kept": F.lit(7), "count": F.lit(7)}
    )
    labels = make_df(
        spark, LABELS_SCHEMA, [(20, 1), (20, 1), (None, 1), (3, None), (99, 1)]
    )
    selected = select_by_quality(documents, labels)
    assert selected.count() == len(rows)
    assert collect_sorted_rows(selected.filter("not kept"), "doc_id", "log_weight") == [
        (n, None) for n in range(3)
    ]


@pytest.mark.parametrize("texts", [[], ["a b", "c"]])
def test_keeps_all_documents_when_labels_are_empty(spark, texts):
    selected = select_by_quality(
        make_documents_df(spark, texts), make_df(spark, LABELS_SCHEMA, [])
    )
    assert collect_sorted_rows(selected, "log_weight", "kept") == [(0.0, True)] * len(
        texts
    )
