"""Tests for exact substring deduplication."""

from hashlib import sha256
from random import Random

import pytest
from pyspark.sql import functions as F

from channelmill.llm.queries import cut_repeated_passages
from channelmill.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
    split,
)
from tests.support import make_df, collect_sorted_rows


def deduplicate_by_brute_force(texts, window):
    seen = set()
    for doc_id, text in sorted(texts.items()):
        words, removed_positions = split(text), set()
        for start in range(len(words) - window + 1):
            if (passage := tuple(words[start : start + window])) in seen:
                removed_positions.update(range(start, start + window))
            seen.add(passage)
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), deduplicated_text


def assert_matches_brute_force(spark, texts, window):
    deduplicated_df = remove_repeated_passages(make_documents_df(spark, texts), window)
    rows = collect_sorted_rows(
        deduplicated_df, "doc_id", "n_words", "n_removed", "text"
    )
    actual = [(*counts, " ".join(split(text))) for *counts, text in rows]
    assert actual == list(deduplicate_by_brute_force(dict(enumerate(texts)), window))


@pytest.mark.parametrize("period", DIFFERENCE_COVERS)
def test_difference_cover_generates_every_residue(period):
    cover = DIFFERENCE_COVERS[period]
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))


def test_sample_deduplication_matches_brute_force(spark, sample_dir):
    expected = deduplicate_by_brute_force(load_sample_texts(sample_dir), 20)
    assert collect_sorted_rows(cut_repeated_passages(spark, sample_dir)) == [
        (*counts, sha256(text.encode()).hexdigest()) for *counts, text in expected
    ]


def test_handles_19_and_20_word_passages_at_every_offset_pair(spark, as_if_large):
    rng, texts = Random(1), list(EDGE_CASE_TEXTS)
    for offset_pair_index in range(13 * 13):
        for length in (19, 20):
            passage = generate_words(rng, length)
            texts += [
                " ".join(generate_words(rng, n) + passage)
                for n in divmod(offset_pair_index, 13)
            ]
    texts += ["again " * 30_000, " ".join(generate_words(rng, 30_000) * 2)]
    assert_matches_brute_force(spark, texts, 20)


@pytest.mark.parametrize("window", [1, 5, 11, 50])
def test_removes_overlapping_duplicates_across_window_sizes(spark, window):
    rng = Random(window)
    source = generate_words(rng, 400, vocabulary=2)
    texts = [
        " ".join(source[rng.randrange(400) :][: rng.randrange(120)]) for _ in range(40)
    ]
    assert_matches_brute_force(spark, texts + EDGE_CASE_TEXTS, window)


def test_preserves_whitespace_and_reports_removed_spans(spark):
    texts = [" a b\nc ", "x\n\na  b\ty z b c\n", "a b", "a b", None]
    deduplicated_df = remove_repeated_passages(
        make_documents_df(spark, texts), window=2
    )
    assert [
        (row.text, list(map(tuple, row.removed_spans)))
        for row in sorted(deduplicated_df.collect())
    ] == [
        (" a b\nc ", []),
        ("x\n\ny z ", [(1, 3), (5, 7)]),
        ("", [(0, 2)]),
        ("", [(0, 2)]),
        (None, []),
    ]


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [(-5, "a b c"), (-5, "a b c"), (7, "a b"), (7, "z a b"), (None, "a b")]
    colliding_columns = {
        name: F.lit("mine") for name in ("n_words", "lone_anchors", "row", "a.b")
    }
    deduplicated_df = remove_repeated_passages(
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns), window=2
    )
    assert collect_sorted_rows(
        deduplicated_df, "doc_id", "text", "n_words", "lone_anchors"
    ) == [
        (-5, "a b c", 3, "mine"),
        (7, "z ", 3, "mine"),
    ]


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    assert_matches_brute_force(spark, texts, 20)
