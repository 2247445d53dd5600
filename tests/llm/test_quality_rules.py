"""Tests for text quality metrics and risk-controlled cutoff calibration."""

import math
import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmill.llm.corpus import read_corpus_table
from channelmill.llm.quality_rules import (
    Rule,
    apply_cutoffs,
    binomial_tail,
    calibrate_cutoffs,
    measure_texts,
)
from channelmill.llm.queries import apply_quality_rules
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
    split,
)
from tests.support import make_df, get_physical_plan, collect_sorted_rows

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)
NOISE_RULES = [Rule("noise", "noise", lenient=1.0, strict=0.5)]


def compute_expected_metrics(text):
    words = split(text)
    lines = [line for line in (text or "").split("\n") if split(line)]
    ngrams = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + n
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for n in range(5)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text or "")),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 10 or 100 * len(repeated_positions) > 20 * len(words),
    )


def get_calibrated_cutoffs(spark, rows):
    """Return the noise cutoff per stratum, calibrated on (stratum, noise, quality) rows."""
    schema = (
        "doc_id bigint, base_failed boolean, lang string, noise double, quality int"
    )
    labelled_df = make_df(
        spark, schema, [(n, False, *row) for n, row in enumerate(rows)]
    )
    cutoffs = calibrate_cutoffs(
        labelled_df, labelled_df.select("doc_id", "quality"), rules=NOISE_RULES
    )
    return dict(collect_sorted_rows(cutoffs.select("lang", "cutoffs.noise")))


def test_computes_metrics_for_edge_case_and_repetitive_texts(spark):
    rng = Random(1)
    fragments = ["a ", "b ", "a\n", "#<é😀 ", "\n", " \n", "b\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(300)]
    repeated_prefix = "a b c d e " * 2
    texts += [repeated_prefix + " ".join(map(str, range(n))) for n in (39, 40)] + [
        "on " * 50_000,
        *EDGE_CASE_TEXTS,
    ]
    metrics_df = measure_texts(make_documents_df(spark, texts))
    assert collect_sorted_rows(metrics_df, "doc_id", *METRIC_COLUMNS) == [
        (n, *compute_expected_metrics(t)) for n, t in enumerate(texts)
    ]
    assert "Python" not in get_physical_plan(metrics_df)


def test_drops_low_quality_and_keeps_high_quality_sample_documents(
    spark, large_sample_dir
):
    rows = collect_sorted_rows(
        apply_quality_rules(spark, large_sample_dir), "doc_id", *METRIC_COLUMNS, "kept"
    )
    texts = load_sample_texts(large_sample_dir)
    assert [row[:-1] for row in rows] == [
        (n, *compute_expected_metrics(texts[n])) for n in sorted(texts)
    ]
    assert not any(kept and failed for *_, failed, kept in rows)
    labels = dict(
        collect_sorted_rows(
            read_corpus_table(spark, large_sample_dir, "labels").drop("toxic")
        )
    )
    confusion_matrix = Counter(
        (labels.get(n), kept) for n, *_, failed, kept in rows if not failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.05 * confusion_matrix[0, False]


def test_binomial_tail_matches_exact_cdf(spark):
    cases = [(0, 0), (0, 59), (3, 100), (40, 40), (30, 900)]
    tails = make_df(spark, "k bigint, n bigint", cases)
    tails = tails.withColumn("tail", binomial_tail(F.col("k"), F.col("n"), 0.05))
    for k, n, tail in collect_sorted_rows(tails):
        terms = (math.comb(n, i) * 0.05**i * 0.95 ** (n - i) for i in range(k + 1))
        assert tail == pytest.approx(sum(terms))


def test_calibration_requires_more_labels_with_more_strata(spark):
    # 0.95 ** n falls below 0.05 at n = 59, and below 0.05 / 2 at n = 72.
    assert set(get_calibrated_cutoffs(spark, [("en", 0.1, 1)] * 58)) == set()
    assert set(get_calibrated_cutoffs(spark, [("en", 0.1, 1)] * 59)) == {"en"}
    assert set(
        get_calibrated_cutoffs(spark, [("en", 0.1, 1)] * 71 + [(None, 0.1, 1)] * 72)
    ) == {None}


def test_false_rejection_bound_holds_when_quality_classes_overlap(spark):
    rng = Random(2)
    good_rows = [
        (str(stratum), rng.random(), 1) for stratum in range(20) for _ in range(1500)
    ]
    bad_rows = [(stratum, 0.5 + noise / 2, 0) for stratum, noise, _ in good_rows]
    cutoffs = get_calibrated_cutoffs(spark, good_rows + bad_rows).values()
    assert len(cutoffs) == 20
    assert 0.95 <= min(cutoffs) < 1


def find_cutoff_by_brute_force(good_scores, bad_scores, level):
    errors = {}
    for cutoff in (0.5 ** (step / 23) for step in range(24)):
        false_rejections, num_good = sum(noise > cutoff for noise in good_scores), len(
            good_scores
        )
        terms = (
            math.comb(num_good, n) * 0.05**n * 0.95 ** (num_good - n)
            for n in range(false_rejections + 1)
        )
        if sum(terms) > level:
            break
        errors[cutoff] = false_rejections + sum(noise <= cutoff for noise in bad_scores)
    best_cutoffs = [
        cutoff for cutoff in errors if errors[cutoff] == min(errors.values())
    ]
    return best_cutoffs[(len(best_cutoffs) - 1) // 2] if best_cutoffs else None


def test_cutoffs_match_brute_force(spark):
    rng, rows, expected = Random(3), [], {}
    for stratum in map(str, range(40)):
        good_scores = [rng.gauss(0.4, 0.15) for _ in range(rng.randrange(60, 600))]
        bad_scores = [rng.gauss(0.9, 0.15) for _ in range(rng.randrange(100))]
        rows += [(stratum, noise, 1) for noise in good_scores] + [
            (stratum, noise, 0) for noise in bad_scores
        ]
        if cutoff := find_cutoff_by_brute_force(
            good_scores, bad_scores, level=0.05 / 40
        ):
            expected[stratum] = cutoff
    assert 5 < len(set(expected.values())) < len(expected) < 40
    assert get_calibrated_cutoffs(spark, rows) == pytest.approx(expected)


def test_handles_edge_case_rows_and_labels_and_column_name_collisions(spark):
    clean_text, symbols = "one two three four five six seven eight nine ten", "#" * 30
    rows = [(n, clean_text, "en") for n in range(80)] + [
        (80, clean_text + symbols, "en")
    ] * 2
    rows += [
        (81, clean_text + symbols, "unlabelled"),
        (None, clean_text, None),
        (82, None, "en"),
    ]
    colliding_columns = dict.fromkeys(
        ("kept", "n_words", "words", "row", "cutoffs", "step"), F.lit("mine")
    )
    metrics_df = measure_texts(
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns)
    )
    labels = [(n, 1) for n in range(80)] + [(0, 0), (80, 0), (81, None), (None, 1)]
    result_df = apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, make_df(spark, LABELS_SCHEMA, labels))
    )
    assert result_df.count() == len(rows)
    assert collect_sorted_rows(
        result_df.filter("not kept"), "doc_id", "failed_rules", "words"
    ) == [
        *[(80, ["symbols"], "mine")] * 2,
        (82, [], "mine"),
    ]


def test_handles_empty_input(spark):
    metrics_df = measure_texts(make_df(spark, DOCUMENTS_SCHEMA, []))
    assert apply_cutoffs(
        metrics_df, calibrate_cutoffs(metrics_df, make_df(spark, LABELS_SCHEMA, []))
    ).isEmpty()
