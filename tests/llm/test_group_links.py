"""Test that pruning bounds within a group drop no links, regardless of the base set."""

from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from channelmill.llm.group_links import GroupLinker
from channelmill.sources.scratch import workspace
from tests.support import make_arrow_table, make_df, collect_sorted_rows

MEMBERS_SCHEMA = """
    leader bigint, is_near boolean, doc_id bigint, tree bigint, n_shingles bigint,
    coordinates array<tinyint>, differences array<bigint>, block bigint
"""
THRESHOLD = Fraction(4, 5)


def generate_similar_sets(rng, count):
    """Generate variants of a few related sets, many with Jaccard similarity near the threshold."""
    core = set(range(60))
    prototypes = [
        core ^ set(rng.sample(range(90), rng.randrange(12))) for _ in range(3)
    ]
    mutations = (rng.sample(range(100), rng.randrange(3, 18)) for _ in range(count))
    return [rng.choice(prototypes) ^ set(mutation) for mutation in mutations]


def make_member_rows(shingle_sets, base):
    return [
        (0, True, n, n, len(shingles), [1], sorted(shingles ^ base), 0)
        for n, shingles in enumerate(shingle_sets)
    ]


def find_connected_components(node_count, links):
    component_ids = list(range(node_count))
    for a, b in links:
        low, high = sorted((component_ids[a], component_ids[b]))
        component_ids = [
            low if component_id == high else component_id
            for component_id in component_ids
        ]
    return component_ids


def cluster_by_brute_force(shingle_sets):
    pairs = combinations(enumerate(shingle_sets), 2)
    links = [(m, n) for (m, a), (n, b) in pairs if len(a & b) >= THRESHOLD * len(a | b)]
    return find_connected_components(len(shingle_sets), links)


def test_block_clusters_match_brute_force(spark):
    linker = GroupLinker(THRESHOLD, min_collisions=1, block_hashes=1)
    for rng in map(Random, range(150)):
        shingle_sets = generate_similar_sets(rng, rng.randint(1, 40))
        base = rng.choice([set(), set(range(60)), shingle_sets[0]])
        links = collect_sorted_rows(
            linker.link_blocks(
                make_arrow_table(MEMBERS_SCHEMA, make_member_rows(shingle_sets, base))
            )
        )
        assert len(links) < len(shingle_sets) and find_connected_components(
            len(shingle_sets), links
        ) == cluster_by_brute_force(shingle_sets)


@pytest.mark.parametrize(("min_collisions", "links"), [(2, 1), (3, 0)])
def test_discards_pairs_below_min_collisions(spark, min_collisions, links):
    duplicate_members = [
        (0, False, n, n, 9, [7, 7, n], list(range(9)), 0) for n in (1, 2)
    ]
    linker = GroupLinker(THRESHOLD, min_collisions, block_hashes=1)
    assert (
        len(linker.link_blocks(make_arrow_table(MEMBERS_SCHEMA, duplicate_members)))
        == links
    )


def test_large_group_with_empty_base_matches_brute_force(spark):
    shingle_sets = generate_similar_sets(Random(1), 600)
    members_df = make_df(
        spark, MEMBERS_SCHEMA, make_member_rows(shingle_sets, base=set())
    ).drop("block")
    with workspace(spark) as materialize:
        links = collect_sorted_rows(
            GroupLinker(THRESHOLD, 1, block_hashes=2000).links(members_df, materialize)
        )
    expected = cluster_by_brute_force(shingle_sets)
    assert (
        20 < len(set(expected)) < 580
        and find_connected_components(len(shingle_sets), links) == expected
    )
