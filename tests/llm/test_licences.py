"""Tests for licence scanning."""

import math
import re
from collections import Counter
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from channelmill.llm.licences import DEFAULT_TEMPLATES, Template, scan_licences
from channelmill.llm.queries import find_licences
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
)
from tests.support import (
    make_arrow_table,
    assert_same_rows,
    make_df,
    get_physical_plan,
    collect_sorted_rows,
)

PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}
BASE_COLUMNS = "doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels"


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def compute_expected_base_row(doc_id, text):
    words = tokenize_words(text)
    labels_by_pos = {
        pos: label
        for phrase, label in PHRASES.items()
        for pos in range(len(words))
        if words[pos : pos + len(phrase.split())] == phrase.split()
    }
    match_bounds = min(labels_by_pos, default=None), max(labels_by_pos, default=None)
    return (
        doc_id,
        len(words),
        len(labels_by_pos),
        *match_bounds,
        ",".join(sorted(set(labels_by_pos.values()))),
    )


def collect_matches(spark, texts, templates=DEFAULT_TEMPLATES):
    scanned_df = scan_licences(make_documents_df(spark, texts), templates)
    return [row.matches for row in sorted(scanned_df.collect())]


def test_finds_base_phrases_and_additional_labels_in_sample(spark, sample_dir):
    licences_df = find_licences(spark, sample_dir)
    texts = sorted(load_sample_texts(sample_dir).items())
    assert collect_sorted_rows(licences_df, *BASE_COLUMNS) == [
        compute_expected_base_row(*row) for row in texts
    ]
    rows = collect_sorted_rows(licences_df, "labels", "score")
    labels = {label for labels_csv, _ in rows for label in labels_csv.split(",")}
    assert labels == {
        "",
        "apache-2.0",
        "cc-by",
        "cc-by-nc",
        "gpl",
        "gpl-3.0",
        "mit",
        "reserved",
    }
    assert all(
        0 < score <= 1 if labels_csv else score == 0 for labels_csv, score in rows
    )
    assert "Python" not in get_physical_plan(licences_df)


def test_finds_all_occurrences_in_random_and_edge_case_texts(spark, tmp_path):
    rng = Random(1)
    fragments = ["CC", "by", "cc-BY", "General\nPublic", "license", "LİCENSE", "é"]
    fragments += ["all_rights", "reserved"]
    texts = [" ".join(rng.choices(fragments, k=rng.randrange(40))) for _ in range(300)]
    rows = list(enumerate([*texts, *EDGE_CASE_TEXTS, "cc by " * 20_000, "cc by"]))
    pq.write_table(
        make_arrow_table(DOCUMENTS_SCHEMA, rows), tmp_path / "documents.parquet"
    )
    assert collect_sorted_rows(find_licences(spark, str(tmp_path)), *BASE_COLUMNS) == [
        compute_expected_base_row(*row) for row in rows
    ]


def test_each_template_fully_matches_its_own_text(spark):
    matches_by_doc = collect_matches(
        spark, [template.wording for template in DEFAULT_TEMPLATES]
    )
    for template_id, matches in enumerate(matches_by_doc):
        assert (template_id, 1.0) in [
            (match.template, match.score) for match in matches
        ]


def test_key_phrases_are_required_and_optional_words_increase_score(spark):
    templates = [Template("sample", "given under the [open sample terms] of [today]")]
    full_matches, key_only_matches, *other_matches = collect_matches(
        spark,
        [
            "It is given under the Open Sample Terms of today.",
            "open sample terms for today",
            "given under the open sample terms of yesterday",
            "given under the open sample terms as of today",
            "given under the closed sample terms of today",
        ],
        templates,
    )
    assert [tuple(match) for match in full_matches] == [(5, 0, "sample", 1.0)]
    assert key_only_matches[0].start == 0 and 0.3 < key_only_matches[0].score < 0.7
    assert other_matches == [[], [], []]


def test_handles_duplicates_null_ids_column_name_collisions_and_empty_input(spark):
    documents_df = make_df(spark, DOCUMENTS_SCHEMA, [(None, "MIT License")] * 2)
    documents_df = documents_df.withColumns(
        {name: F.lit("mine") for name in ("words", "matches", "row")}
    )
    scanned_df = scan_licences(documents_df).select("words", "n_words", "matches.label")
    assert collect_sorted_rows(scanned_df) == [("mine", 2, ["mit"])] * 2
    assert collect_matches(spark, []) == []


def test_rejects_template_without_key_phrase(spark):
    with pytest.raises(ValueError, match="key phrase"):
        collect_matches(spark, ["text"], [Template("vague", "nothing mandatory")])


def match_by_brute_force(texts):
    """Yield scored matches by trying every template at every position in each text."""
    doc_freq = Counter(word for text in texts for word in set(tokenize_words(text)))

    def sum_idf(terms):
        return sum(
            math.log(1 + (len(texts) + 1) / (doc_freq[word] + 1)) for word, _ in terms
        )

    for doc_id, text in enumerate(texts):
        words = dict(enumerate(tokenize_words(text)))
        for template_id, template in enumerate(DEFAULT_TEMPLATES):
            template_terms = template.words()
            key_positions = [
                pos for pos, (_, is_key) in enumerate(template_terms) if is_key
            ]
            for offset in range(-len(template_terms), len(words)):
                if all(
                    words.get(offset + pos) == template_terms[pos][0]
                    for pos in key_positions
                ):
                    matched_terms = [
                        term
                        for pos, term in enumerate(template_terms, offset)
                        if words.get(pos) == term[0]
                    ]
                    score = sum_idf(matched_terms) / sum_idf(template_terms)
                    yield doc_id, offset + key_positions[
                        0
                    ], template_id, template.label, score


def test_labels_and_scores_of_corrupted_notices_match_brute_force(spark):
    rng = Random(7)

    def make_corrupted_notice(template):
        return " ".join(
            "x" if rng.random() < 0.1 else word for word, _ in template.words()
        )

    texts = [
        " ".join(map(make_corrupted_notice, rng.choices(DEFAULT_TEMPLATES, k=3)))
        for _ in range(200)
    ]
    matches = collect_sorted_rows(
        scan_licences(make_documents_df(spark, texts)).select(
            "doc_id", F.inline("matches")
        )
    )
    assert_same_rows(matches, match_by_brute_force(texts))
    assert len({score for *_, score in matches}) > 20
