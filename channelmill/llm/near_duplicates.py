"""Near-duplicate detection using an inverted index join on MinHash signature coordinates.

Two signatures collide in a coordinate with probability equal to their Jaccard similarity, so a
similar pair almost certainly reaches a minimum number of collisions. The steps are:

1. Deduplicate identical shingle sets: link each document to the one with the smallest id, and
   process only that representative.
2. Add each document to a posting list for each (coordinate, value) pair and apply prefix filtering.
   A pair with enough collisions must share a list in both documents' *prefixes* (their shortest
   lists), so the long lists caused by boilerplate are skipped.
3. Choose each list's most central member as its leader, and merge lists with the same leader.
   If a leader appears most often in another leader's lists, reassign its lists to that leader, so
   a pair is rarely compared in two groups.
4. Compare members with their leader: count collisions, and verify pairs that reach the collision
   threshold on the full sets. Verified members are already connected, so all pairs among them are
   skipped. A large group of near-duplicates therefore costs one comparison per member.
5. Compare unmatched members with the rest of the merged list. `group_links` prunes candidates
   using exact bounds and collision counts, and verifies the remainder.
6. Compute connected components from the resulting links.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from channelmill.llm.corpus import deduplicate_by_id
from channelmill.llm.group_links import (
    MEMBER_COLUMNS,
    GroupLinker,
    symmetric_difference,
)
from channelmill.llm.words import (
    Words,
    mix64,
    counts_to_offsets,
    concat_ranges,
    sum_segments,
    hash_ngrams,
)
from channelmill.llm.workers import compute_batch_columns
from channelmill.skew.components import connected_components
from channelmill.skew.joins import join_large_lookup, with_group_totals
from channelmill.skew.sizes import fits_broadcast, get_shuffle_partitions
from channelmill.sources.scratch import Stager, stage, workspace

# Keeps the coordinates-by-shingles matrix within the CPU cache.
_SHINGLE_BATCH_SIZE = 1024

_SKETCH_SCHEMA = "n_shingles bigint, set_hash binary, signature array<bigint>"
_SHINGLE_SET_SCHEMA = (
    "n_shingles bigint, shingles array<bigint>, signature array<bigint>"
)


@dataclass(frozen=True)
class MinHash:
    """MinHash similarity and candidate search parameters.

    `miss_chance` bounds the probability that a pair exactly at `threshold` has too few collisions.
    `block_hashes` is the approximate number of hashes per block; it does not affect the result.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    coordinates: int = 128
    miss_chance: float = 1e-7
    block_hashes: int = 500_000

    @property
    def min_collisions(self) -> int:
        """The minimum collision count for a match, derived from the exact binomial tail."""
        k, p = self.coordinates, self.threshold
        tails = accumulate(
            math.comb(k, n) * p**n * (1 - p) ** (k - n) for n in range(k)
        )
        return max(1, sum(tail <= self.miss_chance for tail in tails))

    @property
    def prefix(self) -> int:
        """The number of posting lists to read per document to find all its matches."""
        return self.coordinates - self.min_collisions + 1

    @property
    def ratio(self) -> Fraction:
        """The similarity threshold as a fraction, for integer arithmetic."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def sketch(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's shingle set size, 128-bit set hash and MinHash signature."""
        sizes, shingle_sets, signatures = self.full_sets(texts)
        shingles = shingle_sets.values.to_numpy().view(np.uint64)
        offsets = shingle_sets.offsets.to_numpy()
        set_hashes = np.stack(
            [sum_segments(shingles, offsets), sum_segments(mix64(shingles), offsets)],
            axis=1,
        )
        return [
            sizes,
            pa.array([row.tobytes() for row in set_hashes], pa.binary()),
            signatures,
        ]

    def full_sets(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's set size, distinct 64-bit shingle hashes and MinHash signature."""
        words = Words.of(pc.ascii_lower(texts))
        width = self.shingle_words
        # Pad short texts to the shingle width so that each forms a single shingle.
        padded_lengths = np.maximum(words.counts, width)
        starts = counts_to_offsets(padded_lengths)[:-1]
        padded = np.zeros(padded_lengths.sum(), np.uint64)
        padded[concat_ranges(starts, words.counts)] = words.hashes()
        hashes = hash_ngrams(padded, width).view(np.int64)
        counts = (padded_lengths - width + 1) * (words.counts > 0)
        shingle_sets = [
            _deduplicate_values(hashes[start : start + count])
            for start, count in zip(starts, counts)
        ]

        multipliers = (
            mix64(np.arange(1, self.coordinates + 1, dtype=np.uint64)).view(np.int64)
            | 1
        )
        signatures = np.full(
            (len(shingle_sets), self.coordinates), np.iinfo(np.int64).max
        )
        for signature, shingles in zip(signatures, shingle_sets):
            for offset in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
                permuted = (
                    multipliers[:, None]
                    * shingles[offset : offset + _SHINGLE_BATCH_SIZE]
                )
                np.minimum(signature, permuted.min(axis=1), out=signature)
        return [
            np.fromiter(map(len, shingle_sets), np.int64),
            pa.array(shingle_sets, pa.large_list(pa.int64())),
            pa.FixedSizeListArray.from_arrays(signatures.ravel(), self.coordinates),
        ]


def find_near_duplicate_groups(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Group near-duplicates, returning `doc_id`, `n_shingles`, `component_id` and `kept`.

    Texts are lowercased (A-Z only) and split on ASCII whitespace. A text shorter than the shingle
    width forms a single shingle; a null or blank text has no shingles and matches nothing.
    `component_id` is the smallest id in the connected component, and that document is marked
    `kept`. Rows with a null id are dropped, duplicate ids are resolved by keeping the maximum text,
    and other columns are ignored. Empty input returns no rows. Very long texts are compared in
    full, using eight bytes per shingle.
    """
    spark = documents.sparkSession
    texts = deduplicate_by_id(
        documents.select(F.col("doc_id").cast("bigint"), "text"), "doc_id", "text"
    )
    with workspace(spark) as stager:
        screened = _screen_candidates(texts, minhash, stager)
        candidates = stager(
            screened.filter("is_candidate").select("doc_id"), "candidates"
        )
        shingle_sets = texts.join(_with_hash_join_hint(candidates), "doc_id")
        shingle_sets = shingle_sets.withColumns(
            compute_batch_columns(
                spark, minhash.full_sets, ["text"], _SHINGLE_SET_SCHEMA
            )
        )
        # Seven bits per value are enough to count collisions; truncation can only overcount.
        coordinates = F.transform(
            "signature", lambda value: value.bitwiseAND(127).cast("tinyint")
        )
        shingle_sets = stager(
            shingle_sets.drop("text").withColumn("coordinates", coordinates), "sets"
        )
        members = stager(_merge_posting_lists(shingle_sets, minhash, stager), "members")
        checked = stager(_check_leaders(members, shingle_sets, minhash), "checked")
        linker = GroupLinker(
            minhash.ratio, minhash.min_collisions, minhash.block_hashes
        )
        components = connected_components(
            screened.select(F.col("doc_id").alias("a"), F.col("original").alias("b"))
            .union(checked.filter("is_attached").select("doc_id", "leader"))
            .union(linker.links(checked.select(MEMBER_COLUMNS), stager))
        )

        labelled = with_group_totals(
            components, ["component"], smallest=(F.min, "node")
        )
        component_id = F.coalesce("smallest", "doc_id")
        return stage(
            screened.join(labelled, F.col("doc_id") == F.col("node"), "left").select(
                "doc_id",
                "n_shingles",
                component_id.alias("component_id"),
                (component_id == F.col("doc_id")).alias("kept"),
            ),
            "near_duplicate_groups",
        )


def drop_near_duplicates(
    documents: DataFrame, minhash: MinHash = MinHash()
) -> DataFrame:
    """Keep one row per group from `find_near_duplicate_groups`, preserving all columns."""
    documents = deduplicate_by_id(documents, "doc_id", "text")
    duplicate_ids = (
        find_near_duplicate_groups(documents, minhash)
        .filter(~F.col("kept"))
        .select("doc_id")
    )
    duplicate_ids = _with_hash_join_hint(stage(duplicate_ids, "surplus"))
    return documents.join(
        duplicate_ids, documents["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )


def _with_hash_join_hint(ids: DataFrame) -> DataFrame:
    """Hint a broadcast join if the ids fit, else a shuffle hash join, to avoid sorting texts."""
    return ids.hint("broadcast" if fits_broadcast(ids) else "shuffle_hash")


def _deduplicate_values(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _build_postings(sketches: DataFrame) -> DataFrame:
    """Return a (`list`, `doc_id`) posting for each (coordinate, value) pair of each signature."""
    pairs = sketches.select(
        "doc_id", F.posexplode("signature").alias("coordinate", "value")
    )
    return pairs.select(F.xxhash64("coordinate", "value").alias("list"), "doc_id")


def _screen_candidates(texts: DataFrame, minhash: MinHash, stager: Stager) -> DataFrame:
    """Compute `n_shingles`, `original` (smallest id with the same set) and `is_candidate`.

    Exact duplicates are not candidates. Neither are documents whose prefix contains only singleton
    posting lists, which are usually the majority.
    """
    with workspace(texts.sparkSession) as temp_stager:
        sketch_cols = compute_batch_columns(
            texts.sparkSession, minhash.sketch, ["text"], _SKETCH_SCHEMA
        )
        sketches = temp_stager(texts.withColumns(sketch_cols).drop("text"), "sketches")
        has_words = F.col("n_shingles") > 0
        singleton_counts = (
            _build_postings(sketches.filter(has_words))
            .groupBy("list")
            .agg(F.count("*").alias("size"), F.min("doc_id").alias("doc_id"))
            .filter(F.col("size") == 1)
            .groupBy("doc_id")
            .count()
        )
        is_original = has_words & (F.col("first") == F.col("doc_id"))
        screened = (
            with_group_totals(
                sketches.drop("signature"), ["set_hash"], first=(F.min, "doc_id")
            )
            .join(singleton_counts, "doc_id", "left")
            .select(
                "doc_id",
                "n_shingles",
                F.when(has_words, F.col("first")).alias("original"),
                (is_original & (F.zeroifnull("count") < minhash.prefix)).alias(
                    "is_candidate"
                ),
            )
        )
        return stager(screened, "screened")


def _merge_posting_lists(
    sketches: DataFrame, minhash: MinHash, stager: Stager
) -> DataFrame:
    """Merge posting lists by leader into distinct (`leader`, `doc_id`) rows, without self-pairs."""
    postings = with_group_totals(
        _build_postings(sketches), ["list"], size=(F.sum, F.lit(1))
    )
    shortest_lists = F.slice(
        F.sort_array(F.collect_list(F.struct("size", "list"))), 1, minhash.prefix
    )
    prefixes = (
        postings.groupBy("doc_id")
        .agg(F.sum("size").alias("collisions"), shortest_lists.alias("prefix"))
        .select("doc_id", "collisions", F.inline("prefix"))
        .filter(F.col("size") > 1)
        .drop("size")
    )
    leader_agg = (F.min, F.struct(-F.col("collisions"), "doc_id"))
    memberships = with_group_totals(
        stager(prefixes, "prefixes"), ["list"], leader=leader_agg
    )
    memberships = stager(
        memberships.groupBy(F.col("leader.doc_id").alias("leader"), "doc_id").count(),
        "led",
    )

    is_leader = F.col("leader") == F.col("doc_id")
    most_frequent_leader = F.max_by("leader", F.struct("count", is_leader, "leader"))
    successors = (
        memberships.groupBy("doc_id")
        .agg(
            most_frequent_leader.alias("successor"), F.bool_or(is_leader).alias("leads")
        )
        .filter(F.col("leads") & (F.col("successor") != F.col("doc_id")))
        .select(F.col("doc_id").alias("leader"), "successor")
    )
    return (
        join_large_lookup(
            memberships, stager(successors, "successors"), ["leader"], "left"
        )
        .select(F.coalesce("successor", "leader").alias("leader"), "doc_id")
        .filter(F.col("leader") != F.col("doc_id"))
        .distinct()
    )


def _check_leaders(
    members: DataFrame, shingle_sets: DataFrame, minhash: MinHash
) -> DataFrame:
    """Compare members with their leader, returning `is_attached` and the `GroupLinker` inputs.

    Each list is salted, with its leader replicated to every salt. A member containing most of the
    leader's shingles is marked `is_near` and stored as its symmetric difference from the leader.
    The rest form a separate group with their full sets. Near members that could match a member of
    that group appear in both.
    """
    salted = members.withColumn(
        "salt", F.pmod(F.xxhash64("doc_id"), F.lit(get_shuffle_partitions(members)))
    )
    salts = (
        salted.groupBy("leader")
        .agg(F.collect_set("salt").alias("salts"))
        .hint("shuffle_hash")
    )
    leaders = shingle_sets.join(salts, F.col("leader") == F.col("doc_id")).select(
        "leader",
        F.explode("salts").alias("salt"),
        F.struct("n_shingles", "coordinates", "shingles").alias("led_by"),
    )

    numerator, denominator = minhash.ratio.as_integer_ratio()
    size = F.col("n_shingles")
    leader_size = F.col("led_by.n_shingles")
    overlap = F.shiftright(size + leader_size - F.size("apart"), 1)
    collisions = F.zip_with(
        "coordinates", "led_by.coordinates", lambda left, right: left == right
    )
    has_min_collisions = (
        F.size(F.array_remove(collisions, False)) >= minhash.min_collisions
    )
    meets_threshold = denominator * overlap >= numerator * (
        size + leader_size - overlap
    )
    is_far = (
        2 * (denominator * overlap - (denominator - numerator) * size)
        <= denominator * leader_size
    )
    near_flags = F.array(F.when(2 * overlap > leader_size, True), F.when(is_far, False))
    matched_leader = F.when(F.col("is_attached"), F.col("leader"))
    # Window partitions are bounded: a document has at most one leader per list in its prefix.
    tree_id = F.coalesce(
        matched_leader,
        F.min(matched_leader).over(Window.partitionBy("doc_id")),
        "doc_id",
    )
    differences = F.when(F.col("is_near"), F.col("apart")).otherwise(F.col("shingles"))
    return (
        shingle_sets.join(salted.hint("shuffle_hash"), "doc_id")
        .join(leaders, ["leader", "salt"])
        .withColumn(
            "apart", symmetric_difference(F.col("shingles"), F.col("led_by.shingles"))
        )
        .withColumn("is_attached", has_min_collisions & meets_threshold)
        .withColumn("is_near", F.explode(F.array_compact(near_flags)))
        .withColumn("differences", differences)
        .withColumn("tree", tree_id)
        .select(*MEMBER_COLUMNS, "is_attached")
    )
