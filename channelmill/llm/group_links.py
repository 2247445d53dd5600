"""Find links within groups of similar sets without an all-pairs comparison.

Each member is encoded as its `differences`: the symmetric difference between its shingles and the
group's base set. Its `excess` measures how far the number of differences exceeds the budget for its
size. Two members are similar if and only if their weighted overlap of differences is at least the
sum of their excesses. This gives exact bounds, like the length, prefix and positional filters of
Xiao et al., "Efficient similarity joins for near duplicate detection" (2008):

- A pair whose excesses sum to zero or less needs no overlap. Both members also link to the group's
  `anchor`, the member with the minimum excess, so these pairs are never compared.
- Any other similar pair appears in the posting list of its rarest shared difference. With
  differences sorted rarest first, the remaining suffix bounds the overlap. A member's `reach` in a
  posting list is the maximum excess that a candidate from that list may have.

Members known to be connected share a component ID (`tree`) and are never compared. A group that is
too large for one task is first rebased on its majority shingles, then pruned by applying the bounds
in distributed joins. This eliminates pages that only share a template. The remaining members are
distributed to tasks in blocks of bounded size, where the same bounds are applied.
"""

import math
from collections import Counter
from dataclasses import dataclass
from fractions import Fraction
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.llm.words import counts_to_offsets, concat_ranges, sum_segments
from channelmill.skew.joins import join_large_lookup
from channelmill.skew.sizes import get_shuffle_partitions
from channelmill.sources.scratch import Stager

GROUP_KEYS = ["leader", "is_near"]
MEMBER_COLUMNS = [
    *GROUP_KEYS,
    "doc_id",
    "tree",
    "n_shingles",
    "coordinates",
    "differences",
]

# Smaller blocks do not justify the overhead of a separate task.
_MIN_BLOCK_MEMBERS = 128
# Repeat pruning while each pass retains at most this fraction of the large groups' members.
_PROGRESS_RATIO = 0.5


@dataclass(frozen=True)
class GroupLinker:
    """Links members that have enough `coordinates` collisions and meet the similarity threshold."""

    threshold: Fraction
    min_collisions: int
    block_hashes: int

    def links(self, members: DataFrame, materialize: Stager) -> DataFrame:
        """Return enough links to connect all similar members.

        `members` must be materialized and have the columns in `MEMBER_COLUMNS`.
        """
        link_dfs = []
        small_group_dfs = []
        small_member_count = 0
        max_remaining = math.inf
        is_large = F.col("hashes") > self.block_hashes
        while True:
            groups = materialize(_find_unresolved_groups(members), "groups")
            members = join_large_lookup(members, groups, GROUP_KEYS)
            member_counts = Counter(
                dict(groups.groupBy(is_large).sum("size").collect())
            )
            small_member_count += member_counts[False]
            if not 0 < member_counts[True] <= max_remaining:
                break
            small_group_dfs.append(members.filter(~is_large))
            anchor_links, members = self.thin(members.filter(is_large), materialize)
            link_dfs.append(anchor_links)
            max_remaining = _PROGRESS_RATIO * member_counts[True]
        block_links = self._meet(
            reduce(DataFrame.union, small_group_dfs, members),
            small_member_count + member_counts[True],
        )
        return reduce(DataFrame.union, link_dfs, block_links)

    def thin(
        self, members: DataFrame, materialize: Stager
    ) -> tuple[DataFrame, DataFrame]:
        """Prune each group, returning its anchor links and the members that may have other links."""
        doc_freq = F.col("count")
        group_size = F.col("size")
        shingles = members.select(
            *GROUP_KEYS, group_size, F.explode("differences").alias("shingle")
        )
        shingles = materialize(
            shingles.groupBy(*shingles.columns).count().filter(doc_freq > 1), "lists"
        )
        members = _rebase_members(
            members, shingles.filter(2 * doc_freq > group_size), materialize
        )
        excess = self._excess(F.size("differences").cast("bigint"), F.col("n_shingles"))
        members = materialize(
            members.select(*MEMBER_COLUMNS, excess.alias("excess")), "rebased"
        )

        anchor = F.min(F.struct("excess", "doc_id", "tree")).alias("anchor")
        anchors = materialize(members.groupBy(GROUP_KEYS).agg(anchor), "anchors")
        members = join_large_lookup(members, anchors, GROUP_KEYS)
        matches_anchor = F.col("excess") + F.col("anchor.excess") <= 0
        anchor_links = members.filter(
            matches_anchor & (F.col("tree") != F.col("anchor.tree"))
        )
        component_id = F.when(matches_anchor, F.col("anchor.tree")).otherwise(
            F.col("tree")
        )
        members = members.withColumn("tree", component_id)

        list_sizes = shingles.select(
            _list_id(), F.least(doc_freq, group_size - doc_freq).alias("holders")
        )
        candidates = self._within_reach(
            members, list_sizes.filter(F.col("holders") > 1), materialize
        )
        remaining = members.join(
            candidates, [*GROUP_KEYS, "doc_id"], "left_semi"
        ).select(MEMBER_COLUMNS)
        return anchor_links.select("doc_id", "anchor.doc_id"), materialize(
            remaining, "thinned"
        )

    def link_blocks(self, members: pa.Table) -> pa.Table:
        """Return a spanning forest of the new links between two blocks or within a single block."""
        doc_ids, block_ids, sizes = (
            members[name].to_numpy() for name in ("doc_id", "block", "n_shingles")
        )
        differences = members["differences"].combine_chunks()
        excess = self._excess(np.array(differences.value_lengths(), np.int64), sizes)
        components = members["tree"].to_numpy().copy()
        anchor = excess.argmin()
        links = []

        def merge_components(member: int, matches: np.ndarray) -> None:
            to_merge = np.unique(
                components[matches][components[matches] != components[member]]
            )
            links.extend((doc_ids[member], component) for component in to_merge)
            components[np.isin(components, to_merge)] = components[member]

        merge_components(anchor, np.flatnonzero(excess + excess[anchor] <= 0))
        index = _PrefixIndex(differences, excess, self._share_weight)
        coordinates = members["coordinates"].combine_chunks().flatten().to_numpy()
        coordinates = coordinates.reshape(len(doc_ids), -1)
        is_pending = np.ones(len(doc_ids), bool)
        join_sides = block_ids if np.ptp(block_ids) else doc_ids
        for probe in np.flatnonzero(
            (components != components[anchor]) & index.has_prefix
        ):
            is_pending[probe] = False
            candidates = index.candidates(probe)
            is_eligible = (components[candidates] != components[probe]) & (
                join_sides[candidates] != join_sides[probe]
            )
            candidates = candidates[is_pending[candidates] & is_eligible]
            collisions = (coordinates[candidates] == coordinates[probe]).sum(axis=1)
            if len(candidates := candidates[collisions >= self.min_collisions]):
                weighted_overlap = self._share_weight * index.shared(probe, candidates)
                if len(
                    matches := candidates[
                        weighted_overlap >= excess[probe] + excess[candidates]
                    ]
                ):
                    merge_components(probe, matches)
        return pa.table(dict(zip("ab", np.array(links, np.int64).reshape(-1, 2).T)))

    @property
    def _share_weight(self) -> int:
        """The amount of a pair's combined excess that one shared difference offsets."""
        return 2 * (self.threshold.denominator + self.threshold.numerator)

    def _excess[T: (Column, np.ndarray)](self, n_differences: T, n_shingles: T) -> T:
        numerator, denominator = self.threshold.as_integer_ratio()
        return (denominator + numerator) * n_differences - (
            denominator - numerator
        ) * n_shingles

    def _within_reach(
        self, members: DataFrame, list_sizes: DataFrame, materialize: Stager
    ) -> DataFrame:
        """Return the prefix postings whose bounds allow a match in another component."""
        excess = F.col("excess")
        reach = F.col("reach")
        is_unanchored = F.col("is_loose")
        postings = members.withColumn("shingle", F.explode("differences")).select(
            *(*GROUP_KEYS, "doc_id", "tree", excess, _list_id()),
            F.col("anchor.excess").alias("least_excess"),
            (F.col("tree") != F.col("anchor.tree")).alias("is_loose"),
        )
        frequency_window = Window.partitionBy(*GROUP_KEYS, "doc_id").orderBy(
            F.desc("holders"), "list"
        )
        prefixes = materialize(
            join_large_lookup(postings, list_sizes, ["list"])
            .withColumn(
                "remaining", F.row_number().over(frequency_window).cast("bigint")
            )
            .withColumn("reach", self._share_weight * F.col("remaining") - excess)
            .filter(reach >= F.col("least_excess")),
            "prefixes",
        )

        def aggregate_bounds(condition: Column) -> Column:
            min_excess = F.min(F.when(condition, excess))
            max_reach = F.max(F.when(condition, reach))
            return F.struct(min_excess.alias("excess"), max_reach.alias("reach"))

        bounds = prefixes.groupBy("list").agg(
            (F.min("tree") != F.max("tree")).alias("is_mixed"),
            aggregate_bounds(F.lit(True)).alias("of_all"),
            aggregate_bounds(is_unanchored).alias("of_loose"),
        )
        match_bounds = F.when(is_unanchored, F.col("of_all")).otherwise(
            F.col("of_loose")
        )
        with_bounds = join_large_lookup(
            prefixes, materialize(bounds.filter("is_mixed"), "bounds"), ["list"]
        )
        return with_bounds.filter(
            (reach >= match_bounds["excess"]) & (excess <= match_bounds["reach"])
        )

    def _meet(self, members: DataFrame, member_count: int) -> DataFrame:
        """Split groups into blocks to bound task memory and skew, then link each pair of blocks."""
        n_partitions = get_shuffle_partitions(members)
        blocks_by_size = F.ceil(
            F.col("size") / max(member_count / n_partitions, _MIN_BLOCK_MEMBERS)
        )
        parallel_blocks = F.least(blocks_by_size, F.lit(math.isqrt(2 * n_partitions)))
        n_blocks = F.greatest(
            F.ceil(F.col("hashes") / self.block_hashes), parallel_blocks
        )
        return (
            members.withColumn("block", F.pmod(F.xxhash64("doc_id"), n_blocks))
            .withColumn("partner", F.explode(F.sequence(F.lit(0), n_blocks - 1)))
            .select(
                *MEMBER_COLUMNS,
                "block",
                F.sort_array(F.array("block", "partner")).alias("meeting"),
            )
            .groupBy(*GROUP_KEYS, "meeting")
            .applyInArrow(
                lambda block_pair: self.link_blocks(block_pair), "a bigint, b bigint"
            )
        )


class _PrefixIndex:
    """Each member's shared differences, rarest first, with an inverted index over the prefixes."""

    def __init__(
        self, differences: pa.Array, excess: np.ndarray, overlap_weight: int
    ) -> None:
        codes = differences.flatten().dictionary_encode().indices.to_numpy()
        member_indices, doc_freq = (
            differences.value_parent_indices().to_numpy(),
            np.bincount(codes),
        )
        codes, member_indices = (
            column[doc_freq[codes] > 1] for column in (codes, member_indices)
        )
        self._codes = codes = codes[
            np.lexsort((codes, doc_freq[codes], member_indices))
        ]
        self._counts = np.bincount(member_indices, minlength=len(excess))
        self._starts = counts_to_offsets(self._counts)
        self._owners = member_indices
        self._excess = excess
        suffix_lengths = self._starts[member_indices + 1] - np.arange(len(codes))
        self._reach = overlap_weight * suffix_lengths - excess[member_indices]

        min_excess = np.full(len(doc_freq), np.iinfo(np.int64).max)
        np.minimum.at(min_excess, codes, excess[member_indices])
        self._in_prefix = self._reach >= min_excess[codes]
        postings = np.flatnonzero(self._in_prefix)
        self._posted = postings[np.argsort(codes[postings])]
        self._list_sizes = np.bincount(codes[postings], minlength=len(doc_freq))
        self._list_starts = counts_to_offsets(self._list_sizes)
        self._is_probes = np.zeros(len(doc_freq), bool)
        self.has_prefix = sum_segments(self._in_prefix, self._starts) > 0

    def candidates(self, probe: int) -> np.ndarray:
        """Return members that share a posting list with `probe` and satisfy both reach bounds."""
        positions = np.arange(*self._starts[probe : probe + 2])
        positions = positions[self._in_prefix[positions]]
        list_sizes = self._list_sizes[self._codes[positions]]
        postings = self._posted[
            concat_ranges(self._list_starts[self._codes[positions]], list_sizes)
        ]
        within_bound = (
            np.repeat(self._reach[positions], list_sizes)
            >= self._excess[self._owners[postings]]
        )
        postings = postings[
            within_bound & (self._reach[postings] >= self._excess[probe])
        ]
        return np.flatnonzero(np.bincount(self._owners[postings]))

    def shared(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        """Count the differences that each candidate shares with `probe`."""
        probe_codes = self._codes[slice(*self._starts[probe : probe + 2])]
        counts = self._counts[candidates]
        self._is_probes[probe_codes] = True
        is_shared = self._is_probes[
            self._codes[concat_ranges(self._starts[candidates], counts)]
        ]
        self._is_probes[probe_codes] = False
        return sum_segments(is_shared, counts_to_offsets(counts))


def symmetric_difference(left: Column, right: Column) -> Column:
    """Return the elements that appear in exactly one of the two arrays."""
    return F.concat(F.array_except(left, right), F.array_except(right, left))


def _find_unresolved_groups(members: DataFrame) -> DataFrame:
    """Return the groups that still have multiple components, with their sizes."""
    overhead = len(MEMBER_COLUMNS) + F.size("coordinates") / 8
    groups = members.groupBy(GROUP_KEYS).agg(
        (F.min("tree") != F.max("tree")).alias("is_open"),
        F.count("*").alias("size"),
        F.sum(F.size("differences") + overhead).alias("hashes"),
    )
    return groups.filter("is_open").drop("is_open")


def _rebase_members(
    members: DataFrame, majority_diffs: DataFrame, materialize: Stager
) -> DataFrame:
    """Recompute `differences` after applying each group's majority differences to its base set."""
    changes = majority_diffs.groupBy(GROUP_KEYS).agg(
        F.collect_list("shingle").alias("changes")
    )
    rebased_diffs = symmetric_difference(F.col("differences"), F.col("changes"))
    members = join_large_lookup(
        members, materialize(changes, "changes"), GROUP_KEYS, "left"
    )
    return members.withColumn("differences", F.coalesce(rebased_diffs, "differences"))


def _list_id() -> Column:
    return F.xxhash64(*GROUP_KEYS, "shingle").alias("list")
