"""Tests for near-duplicate detection."""

from collections import defaultdict
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from channelmill.llm.group_links import GroupLinker
from channelmill.llm.near_duplicates import (
    MinHash,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from channelmill.llm.queries import group_near_duplicates
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_words,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows


def cluster_by_brute_force(texts, percent):
    shingles_by_doc, docs_by_shingle, groups = {}, defaultdict(set), {}
    for doc_id, text in texts.items():
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - 4, 1) if words else 0)
        shingles = shingles_by_doc[doc_id] = {tuple(words[i : i + 5]) for i in starts}
        group = {doc_id}
        for other_id in set().union(
            *(docs_by_shingle[shingle] for shingle in shingles)
        ):
            other_shingles = shingles_by_doc[other_id]
            if other_id not in group and 100 * len(
                shingles & other_shingles
            ) >= percent * len(shingles | other_shingles):
                group |= groups[other_id]
        groups |= dict.fromkeys(group, group)
        for shingle in shingles:
            docs_by_shingle[shingle].add(doc_id)
    return [
        (n, len(shingles_by_doc[n]), min(groups[n]), n == min(groups[n]))
        for n in sorted(texts)
    ]


def assert_matches_brute_force(spark, texts, percent, **options):
    groups = find_near_duplicate_groups(
        make_documents_df(spark, texts), MinHash(percent / 100, **options)
    )
    assert collect_sorted_rows(groups) == cluster_by_brute_force(
        dict(enumerate(texts)), percent
    )


def apply_random_edits(rng, words, num_edits):
    words = list(words)
    for _ in range(num_edits):
        position = rng.randrange(len(words))
        words[position : position + rng.randrange(3)] = generate_words(
            rng, rng.randrange(3), 3
        )
    return words


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = cluster_by_brute_force(load_sample_texts(sample_dir), 85)
    assert collect_sorted_rows(group_near_duplicates(spark, sample_dir)) == expected


def test_handles_threshold_boundary_transitive_matches_and_edge_cases(spark):
    rng = Random(1)
    at_threshold, below_threshold, chain, long_doc = (
        generate_words(rng, n) for n in (104, 104, 400, 40_000)
    )
    texts = [
        at_threshold,
        at_threshold[:89],
        below_threshold,
        below_threshold[:88],
        long_doc,
        apply_random_edits(rng, long_doc, 50),
    ]
    texts += [chain[start : start + 100] for start in rng.sample(range(0, 300, 6), 50)]
    short_texts = [
        "One two",
        "one\n TWO ",
        "one two three",
        "É",
        "é",
        "a " * 4,
        "a " * 5,
        "a " * 6,
    ]
    assert_matches_brute_force(
        spark, [*map(" ".join, texts), *short_texts, *EDGE_CASE_TEXTS * 2], 85
    )


@pytest.mark.parametrize("percent", [80, 85])
def test_large_partially_connected_groups_match_brute_force(
    spark, as_if_large, percent
):
    rng = Random(percent)
    base_a, base_b, boilerplate = (generate_words(rng, n) for n in (120, 90, 60))
    texts = [apply_random_edits(rng, base_a, rng.randint(1, 4)) for _ in range(500)]
    texts += [apply_random_edits(rng, base_b, rng.randint(2, 3)) for _ in range(200)]
    texts += [
        apply_random_edits(rng, rng.choice(texts), 1)[rng.randrange(9) :]
        for _ in range(150)
    ]
    texts += [boilerplate + generate_words(rng, rng.randint(3, 30)) for _ in range(200)]
    texts += [texts[0]] * 400
    rng.shuffle(texts)
    assert_matches_brute_force(
        spark, list(map(" ".join, texts)), percent, block_hashes=15_000
    )


def test_pages_sharing_only_a_template_are_pruned_before_pairwise_comparison(
    spark, monkeypatch
):
    def spy_thin(*args):
        links, remaining_df = original_thin(*args)
        remaining_counts.append(remaining_df.select("doc_id").distinct().count())
        return links, remaining_df

    original_thin = GroupLinker.thin
    remaining_counts = []
    rng = Random(3)
    monkeypatch.setattr(GroupLinker, "thin", spy_thin)
    template = generate_words(rng, 200)
    texts = [template + generate_words(rng, 25) for _ in range(2000)]
    texts += [text[:-2] + ["another", "ending"] for text in texts[:10]]
    documents = make_documents_df(spark, map(" ".join, texts))
    groups = find_near_duplicate_groups(documents, MinHash(block_hashes=15_000))
    duplicates = collect_sorted_rows(
        groups.filter("NOT kept"), "doc_id", "component_id"
    )
    assert duplicates == [(2000 + n, n) for n in range(10)]
    assert len(remaining_counts) == 1 and remaining_counts[0] <= 20


def test_collisions_follow_binomial_distribution_assumed_by_match_threshold():
    rng, minhash = Random(2), MinHash(0.85)
    pairs = [
        (words, words[:89]) for words in (generate_words(rng, 104) for _ in range(2000))
    ]
    *_, signatures = minhash.sketch(
        pa.array([" ".join(text) for pair in pairs for text in pair])
    )
    signatures = np.array(signatures.to_pylist())
    collisions = (signatures[::2] == signatures[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(128 * 0.85, abs=0.4)
    assert collisions.var() == pytest.approx(128 * 0.85 * 0.15, rel=0.15)
    assert minhash.min_collisions == 85 < collisions.min()


def test_handles_duplicate_ids_null_ids_and_column_name_collisions(spark):
    rows = [(-1, "a b"), (-1, "a b"), (2, "A  b"), (3, None), (4, None), (None, "a b")]
    colliding_columns = {"kept": F.lit("mine"), "component_id": F.lit("mine")}
    deduplicated_df = drop_near_duplicates(
        make_df(spark, DOCUMENTS_SCHEMA, rows).withColumns(colliding_columns)
    )
    assert collect_sorted_rows(deduplicated_df, "doc_id", "kept") == [
        (-1, "mine"),
        (3, "mine"),
        (4, "mine"),
    ]


def test_handles_empty_input(spark):
    assert_matches_brute_force(spark, [], 80)
