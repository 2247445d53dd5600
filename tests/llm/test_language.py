"""Tests for language identification."""

import math
import re
import zlib
from collections import Counter, defaultdict
from functools import cache

import pytest
from pyspark.sql import functions as F

from channelmill.llm import language
from channelmill.llm.corpus import read_corpus_table
from channelmill.llm.language import identify_language, train_language_model
from channelmill.llm.queries import predict_languages
from channelmill.session import settings
from channelmill.sources.scratch import stage
from tests.llm.support import DOCUMENTS_SCHEMA, make_documents_df
from tests.support import make_df, collect_sorted_rows

TRAINING_ROWS = [
    (1, "the cat is walking and the dog is talking, the end", "en"),
    (2, "die Zeitung und die Wohnung", "de"),
    (3, "unlabelled words teach nothing", None),
    (None, None, "fr"),
]


@pytest.fixture(scope="module")
def model(spark):
    return train_language_model(make_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS))


def collect_predictions(spark, model, texts):
    predictions_df = identify_language(make_documents_df(spark, texts), model)
    return [
        row[1:]
        for row in collect_sorted_rows(predictions_df, "doc_id", "lang_pred", "score")
    ]


def tokenize_words(text):
    return re.findall(r"[^\W\d_]+", text.lower())


def extract_word_features(word):
    """Return features in backoff order: the word (key 0), then its n-grams keyed by length, longest first."""
    padded = f" {word} "
    ngrams = {
        n: [padded[i : i + n] for i in range(len(padded) - n + 1)] for n in (4, 3, 2)
    }
    return {0: [word], **ngrams, 1: list(word)}


def predict_by_brute_force(training_rows, texts):
    counts = defaultdict(Counter)
    totals = defaultdict(Counter)
    word_counts = Counter(
        (word, lang) for text, lang in training_rows for word in tokenize_words(text)
    )
    for (word, lang), count in word_counts.items():
        for n, features in extract_word_features(word).items():
            totals[n][lang] += count * len(features)
            for feature in features:
                counts[n, feature][lang] += count

    @cache
    def score_word(word):
        scores = Counter()
        for n, features in extract_word_features(word).items():
            known_counts = [
                counts[n, feature] for feature in features if (n, feature) in counts
            ]
            unseen_prob = min(1e-7, 0.5 / max(totals[n].values()))
            for lang, count in (
                entry for lang_counts in known_counts for entry in lang_counts.items()
            ):
                scores[lang] += math.log(count / totals[n][lang] / unseen_prob) / len(
                    known_counts
                )
            if known_counts:
                break
        return scores

    for text in texts:
        word_scores = list(map(score_word, tokenize_words(text)))
        lang_scores = {
            lang: sum(scores[lang] for scores in word_scores)
            for lang, _ in totals[0].most_common()
        }
        best_lang = max(lang_scores, key=lang_scores.get)
        normalizer = sum(
            math.exp(total - lang_scores[best_lang]) for total in lang_scores.values()
        )
        yield best_lang, pytest.approx(
            sum(map(bool, word_scores)) / len(word_scores) / normalizer
        )


def test_short_text_predictions_match_brute_force_backoff(spark, sample_dir):
    documents_df = read_corpus_table(spark, sample_dir, "documents")
    training_df = documents_df.filter("doc_id < 300")
    held_out_rows = collect_sorted_rows(documents_df.filter("doc_id >= 300"), "text")
    texts = [
        " ".join(tokenize_words(text)[-count:])
        for (text,) in held_out_rows
        for count in (1, 3, 40)
    ]
    texts = [*filter(None, texts), "zq zq 語", "xßx"]
    expected = list(
        predict_by_brute_force(collect_sorted_rows(training_df, "text", "lang"), texts)
    )
    assert (
        collect_predictions(
            spark, train_language_model(training_df, max_features=5000), texts
        )
        == expected
    )


def test_duplicate_texts_do_not_skew_partitions(spark, model, as_if_large, monkeypatch):
    def stage_partition_counts(df, name):
        by_partition = df.groupBy(F.spark_partition_id().alias("task"))
        return stage(
            by_partition.agg(F.count_if(F.col("score") >= 0).alias("rows")), name
        )

    monkeypatch.setattr(language, "stage", stage_partition_counts)
    texts_df = spark.range(9000).selectExpr(
        "if(id % 3 = 0, 'the zebra', concat('die ', id)) AS text"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        partition_sizes = [
            count
            for _, count in collect_sorted_rows(identify_language(texts_df, model))
        ]
    assert (
        sum(partition_sizes) == 9000
        and len(partition_sizes) == 8
        and max(partition_sizes) < 1.3 * min(partition_sizes)
    )


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    true_labels = dict(
        collect_sorted_rows(
            read_corpus_table(spark, sample_dir, "documents"), "doc_id", "lang"
        )
    )
    rows = collect_sorted_rows(predict_languages(spark, sample_dir))
    assert [row[0] for row in rows] == sorted(true_labels)
    assert all(
        is_held_out == (zlib.crc32(str(doc_id).encode()) % 4 == 2)
        for doc_id, is_held_out, _, _ in rows
    )
    assert all(0 <= score <= 1 for *_, score in rows)
    is_correct = [
        lang == true_labels[doc_id]
        for doc_id, is_held_out, lang, _ in rows
        if is_held_out
    ]
    assert sum(is_correct) >= 0.99 * len(is_correct)


def test_prefers_known_words_and_backs_off_to_ngrams(spark, model):
    texts = ["THE Dog", "Rechnung", "singing", "ßz", "Zeitung " * 5 + "the " * 50_000]
    assert [lang for lang, _ in collect_predictions(spark, model, texts)] == [
        "en",
        "de",
        "en",
        "de",
        "en",
    ]


def test_score_is_posterior_from_word_frequencies(spark):
    model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, [(1, "a a a b", "x"), (2, "a b b b", "y")])
    )
    assert collect_predictions(spark, model, ["a", "b b", "a b", "a 語"]) == [
        ("x", pytest.approx(3 / 4)),
        ("y", pytest.approx(9 / 10)),
        ("x", pytest.approx(1 / 2)),
        ("x", pytest.approx(3 / 8)),
    ]


def test_texts_without_letters_or_in_unknown_script_score_zero(spark, model):
    texts = [None, "", "12 + 3", "\N{COMBINING ACUTE ACCENT}", "日本語"]
    assert collect_predictions(spark, model, texts) == [("und", 0.0)] * 4 + [
        ("en", 0.0)
    ]


def test_model_keeps_most_frequent_features_up_to_max_features(spark):
    small_model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS), max_features=20
    )
    assert set(small_model.words) == {"the", "is", "die"}
    assert len(small_model.words) + len(small_model.ngrams) <= 20


@pytest.mark.parametrize("max_features", [0, 60])
def test_max_features_does_not_change_predictions(
    spark, model, as_if_large, max_features
):
    texts = [
        "cat",
        "und",
        "Wohnung the",
        "die dog dog",
        "Rechnung",
        "singing",
        "tz",
        "語 end",
        None,
    ]
    small_model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, TRAINING_ROWS), max_features=max_features
    )
    assert collect_predictions(spark, small_model, texts) == collect_predictions(
        spark, model, texts
    )


def test_counts_rare_and_long_words_in_every_language(spark):
    long_word = "z" * 70
    training_rows = [
        (1, f"a a a {long_word}", "x"),
        (2, f"a {long_word} {long_word} {long_word}", "y"),
    ]
    model = train_language_model(
        make_df(spark, DOCUMENTS_SCHEMA, training_rows), max_features=20
    )
    expected_score = pytest.approx(3 / 4)
    assert collect_predictions(spark, model, ["a", long_word]) == [
        ("x", expected_score),
        ("y", expected_score),
    ]


def test_single_occurrence_in_large_corpus_affects_prediction(spark):
    common_word_df = spark.range(23).selectExpr(
        "if(id < 12, 'x', 'y') AS lang", "repeat('a ', 1000000) AS text"
    )
    model = train_language_model(
        common_word_df.union(make_df(spark, "lang string, text string", [("y", "b")]))
    )
    assert collect_predictions(spark, model, ["b"]) == [("y", pytest.approx(24 / 35))]


def test_handles_duplicates_null_ids_and_column_name_collisions(spark, model):
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "the cat", "de")] * 2
    ).withColumn("score", F.lit("old"))
    predictions_df = identify_language(documents_df, model)
    assert predictions_df.columns.count("score") == 1
    assert (
        collect_sorted_rows(predictions_df, "doc_id", "lang_pred") == [(None, "en")] * 2
    )


def test_handles_empty_input_for_training_and_prediction(spark, model):
    empty_df = make_df(spark, DOCUMENTS_SCHEMA, [])
    assert identify_language(empty_df, model).count() == 0
    assert collect_predictions(spark, train_language_model(empty_df), ["the cat"]) == [
        ("und", 0.0)
    ]
