"""Align the tokens of two tokenizers for cross-tokenizer model distillation.

Tokenizer A is a byte-level BPE and B a SentencePiece model. Both encode the whole text. The tokens
are split into groups at the byte offsets where both encodings have a token boundary, and every A
token is linked to every B token in its group.

A token with a leading space almost always starts at a token boundary of the other tokenizer. Where
the offsets confirm this, the position is an anchor. The span between two anchors is a window,
usually one word, whose groups depend only on its ids. Each distinct window is therefore aligned
once and cached.
"""

import os
import re
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, fields
from functools import cached_property
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tiktoken import Encoding

from channelmill.llm.bpe import ID_BYTES, Vocabulary, pack_ids
from channelmill.llm.corpus import unwrap_rows, wrap_rows
from channelmill.llm.words import (
    from_byte_buffers,
    to_byte_buffers,
    counts_to_offsets,
    counts_to_segment_ids,
    concat_ranges,
    sum_segments,
)
from channelmill.llm.workers import compute_batch_columns, map_batches
from channelmill.sources.scratch import stage, workspace

DEFAULT_PIECE_MODEL = "piece_bpe_32k.model"

_TOKEN_COLUMNS = "ids_a", "ends_a", "ids_b", "ends_b"
_ALIGNED_SCHEMA = f"{' binary, '.join(_TOKEN_COLUMNS)} binary, n_a bigint, n_b bigint, n_groups bigint"
_SCORED_SCHEMA = "n_links bigint, n_best bigint, count_sum bigint, rare map<bigint, bigint>, groups string"

# Two token ids and a row's index in its batch are packed into one 64-bit integer.
_ID_BITS = 21
_ID_MASK = (1 << _ID_BITS) - 1
# No token has this id, so it can separate the A ids of a window or group from its B ids.
_SEPARATOR = 1 << _ID_BITS
# Maximum total size of the aligned windows that a worker caches between batches.
_CACHE_BYTES = 1 << 20

# Pre-tokenization pattern that a byte-level tokenizer applies before BPE merges.
_BYTE_LEVEL_PATTERN = (
    r"'(?:s|t|re|ve|m|ll|d)| ?\p{L}++| ?\p{N}++| ?[^\s\p{L}\p{N}]++|\s++$|\s+(?!\S)|\s"
)
# That pattern overflows the regex engine on a long whitespace run, unless the run ends the text.
_LONG_RUN = 100_000
_SPACES = re.compile(r"[^\S\x1c-\x1f]{100,}")
_SPACE_MARK = "\N{LOWER ONE EIGHTH BLOCK}"


@dataclass(frozen=True)
class TokenizerPair:
    """The two tokenizers to align. Both treat special token strings as plain text."""

    vocabulary: Vocabulary
    piece_model: bytes

    @classmethod
    def load(
        cls, path_a: str | None = None, path_b: str | None = None
    ) -> "TokenizerPair":
        """Read a `tokenizers` file and a SentencePiece model, by default from `$TOKENIZER_DIR`."""
        path_b = path_b or os.path.join(
            os.environ["TOKENIZER_DIR"], DEFAULT_PIECE_MODEL
        )
        with open(path_b, "rb") as file:
            return cls(Vocabulary.load(path_a), file.read())

    @cached_property
    def aligner(self) -> "_Aligner":
        """The aligner with its lookup tables and window cache, built once per worker."""
        return _Aligner(self)

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}


def align_tokens(documents: DataFrame, tokenizers: TokenizerPair) -> DataFrame:
    """Add both encodings of each row's full `text`, prefixed with a space, and their groups.

    `ids_a` and `ids_b` hold little-endian 32-bit ids. `ends_a` and `ends_b` hold one byte per
    token, which is 1 for the last token of a group. `n_a`, `n_b` and `n_groups` are the token and
    group counts. A text has no tokens if it is null or empty, or if it does not round-trip through
    both tokenizers. Duplicate rows are preserved, existing columns with the output names are
    replaced, and an empty input gives an empty output. Very long texts are aligned without
    chunking, using about a hundred times their size in memory.
    """
    spark = documents.sparkSession
    broadcast_tokenizers = spark.sparkContext.broadcast(tokenizers)

    def align_batch(texts: pa.Array) -> list[pa.Array | np.ndarray]:
        return broadcast_tokenizers.value.aligner.align(texts)

    return documents.withColumns(
        compute_batch_columns(spark, align_batch, ["text"], _ALIGNED_SCHEMA)
    )


def format_groups(aligned: DataFrame) -> DataFrame:
    """Add `groups`, each row's alignment in the form `a1,a2|b1;a3|b2,b3`; empty without tokens."""

    def format_batch(*token_columns: pa.Array) -> list[pa.Array]:
        return [_Groups(*token_columns).spelled()]

    return aligned.withColumns(
        compute_batch_columns(
            aligned.sparkSession, format_batch, _TOKEN_COLUMNS, "groups string"
        )
    )


def count_pairs(aligned: DataFrame) -> DataFrame:
    """Build the translation table: the number of `documents` linking each `id_a` and `id_b`.

    `is_best` marks the pairs with the highest document count for their `id_a`, including ties.
    Every row counts as a document, including duplicates.
    """

    def count_batch_pairs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = _Groups(*batch.columns)
            rows, pairs, _ = groups.by_row(groups.links())
            pair_row_keys, _ = np.unique(pairs << _ID_BITS | rows, return_counts=True)
            pairs, doc_counts = np.unique(pair_row_keys >> _ID_BITS, return_counts=True)
            yield pa.record_batch({"pair": pairs, "documents": doc_counts})

    counts = map_batches(
        aligned.select(*_TOKEN_COLUMNS),
        count_batch_pairs,
        "pair bigint, documents bigint",
    )
    id_a = F.shiftright("pair", _ID_BITS)
    id_b = F.col("pair").bitwiseAND(_ID_MASK)
    # Each window partition is bounded by the size of vocabulary B.
    max_doc_count = F.max("documents").over(Window.partitionBy("id_a"))
    return (
        counts.groupBy(id_a.cast("int").alias("id_a"), id_b.cast("int").alias("id_b"))
        .agg(F.sum("documents").alias("documents"))
        .withColumn("is_best", F.col("documents") == max_doc_count)
    )


def score_links(
    aligned: DataFrame,
    pairs: DataFrame,
    passthrough_columns: Sequence[str] = ("doc_id",),
    max_broadcast: int = 1_000_000,
    summary: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return each row's `passthrough_columns` with `n_links`, `n_best` and `count_sum`.

    `n_best` counts the links whose pair is marked `is_best` in the stored table `pairs`, and
    `count_sum` sums the pairs' document counts over all links. Pairs missing from the table
    contribute zero. `max_broadcast` does not affect the result: up to that many of the most
    frequent pairs are broadcast to avoid join skew, and the rest are joined. If `summary` is given,
    the same pass adds `groups`, the result of applying it to the output of `format_groups`.
    """
    spark = aligned.sparkSession
    include_groups = summary is not None
    pair_key = F.shiftleft(F.col("id_a").cast("bigint"), _ID_BITS) + F.col("id_b")
    pairs = pairs.select(
        pair_key.alias("pair"), F.col("is_best").cast("tinyint"), "documents"
    )
    frequent_pairs = (
        _get_most_frequent_pairs(pairs, max_broadcast).toArrow().sort_by("pair")
    )
    # Append a sentinel that matches no pair, so that searches past the end stay in bounds.
    broadcast_pairs = spark.sparkContext.broadcast(
        [np.append(column, -1) for column in frequent_pairs.columns]
    )

    def score_batch(*token_columns: pa.Array) -> list[pa.Array | np.ndarray]:
        groups = _Groups(*token_columns)
        formatted_groups = (
            groups.spelled() if include_groups else pa.nulls(len(token_columns[0]))
        )
        return [*groups.scores(*broadcast_pairs.value), formatted_groups]

    def add_rare_score(name: str) -> Column:
        return F.col(name) + F.zeroifnull(f"rare_{name}")

    scored = wrap_rows(aligned, *_TOKEN_COLUMNS, carry=passthrough_columns)
    scored = scored.withColumns(
        compute_batch_columns(spark, score_batch, _TOKEN_COLUMNS, _SCORED_SCHEMA)
    ).drop(*_TOKEN_COLUMNS)
    output_columns = {"n_links": F.col("n_links")} | {
        n: add_rare_score(n) for n in ("n_best", "count_sum")
    }
    if summary:
        scored = scored.withColumn("groups", summary(F.col("groups")))
        output_columns["groups"] = F.col("groups")
    with workspace(spark) as materialize:
        scored = materialize(
            scored.withColumn("id", F.monotonically_increasing_id()), "scored"
        )
        rare_scores = (
            scored.select("id", F.explode("rare").alias("pair", "links"))
            .join(pairs, "pair")
            .groupBy("id")
            .agg(
                F.sum(F.col("links") * F.col("is_best")).alias("rare_n_best"),
                F.sum(F.col("links") * F.col("documents")).alias("rare_count_sum"),
            )
        )
        return stage(
            unwrap_rows(scored.join(rare_scores, "id", "left"), output_columns),
            "link_scores",
        )


def _get_most_frequent_pairs(pairs: DataFrame, limit: int) -> DataFrame:
    """Filter by the lowest power-of-two document count that leaves at most `limit` pairs."""
    bit_length = F.length(F.bin("documents"))
    bucket_sizes = dict(pairs.groupBy(bit_length).count().collect())
    top_buckets = [
        n
        for n in bucket_sizes
        if sum(size for bits, size in bucket_sizes.items() if bits >= n) <= limit
    ]
    return pairs.filter(bit_length.isin(top_buckets))


class _Aligner:
    def __init__(self, tokenizers: TokenizerPair) -> None:
        self._sides = _ByteLevelAdapter(tokenizers.vocabulary), _SentencePieceAdapter(
            tokenizers.piece_model
        )
        self.memo = _WindowCache(*(adapter.lengths for adapter in self._sides))

    def align(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Compute the output columns of `align_tokens` for a batch of texts."""
        prefixed = pa.array(
            [f" {t}" if t else "" for t in texts.to_pylist()], pa.large_string()
        )
        encoded = [adapter.encode(prefixed) for adapter in self._sides]
        is_lossless = pc.and_(
            *(
                adapter.spells(ids, prefixed)
                for adapter, ids in zip(self._sides, encoded)
            )
        )
        ids_a, ids_b = encoded = [pc.if_else(is_lossless, ids, b"") for ids in encoded]

        flags = self.memo.marks_of(self._windows(encoded))
        ends_a = flags[flags < 2]
        ends_b = flags[flags >> 1 == 1] - 2
        bounds_a, bounds_b = (to_byte_buffers(ids)[1] // ID_BYTES for ids in encoded)
        return [
            *(
                ids_a,
                from_byte_buffers(ends_a, bounds_a),
                ids_b,
                from_byte_buffers(ends_b, bounds_b),
            ),
            *(np.diff(bounds_a), np.diff(bounds_b), sum_segments(ends_a, bounds_a)),
        ]

    def _windows(self, encoded: list[pa.Array]) -> pa.Array:
        """Split the encodings into windows at offsets where both start a space-prefixed token."""
        ids = [to_byte_buffers(packed)[0].view("<u4") for packed in encoded]
        space_tokens = [
            adapter.space_marked(token_ids)
            for adapter, token_ids in zip(self._sides, ids)
        ]
        windows_by_side = []
        for token_ids, (token_indices, starts), (_, other_starts) in zip(
            ids, space_tokens, reversed(space_tokens)
        ):
            anchors = token_indices[np.isin(starts, other_starts, kind="table")]
            windows_by_side.append(
                from_byte_buffers(
                    token_ids, ID_BYTES * np.append(anchors, len(token_ids))
                )
            )
        return _concat_ids(*windows_by_side)


class _TokenizerAdapter:
    """Base adapter that maps a tokenizer's ids to their bytes."""

    def __init__(self, spellings: list[bytes]) -> None:
        if len(spellings) > _SEPARATOR:
            raise ValueError(f"a tokenizer has more than {_SEPARATOR} ids")
        self.lengths = np.array(list(map(len, spellings)))
        self._spellings = pa.array(spellings, pa.large_binary())
        self._has_space = np.array([token.startswith(b" ") for token in spellings])

    def spells(self, ids: pa.Array, texts: pa.Array) -> pa.Array:
        """Return whether each row's ids decode to exactly the bytes of its text."""
        packed, bounds = to_byte_buffers(ids)
        data, offsets = to_byte_buffers(self._spellings.take(packed.view("<u4")))
        return pc.equal(from_byte_buffers(data, offsets[bounds // ID_BYTES]), texts)

    def space_marked(self, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices and byte offsets of the tokens that start with a space."""
        token_indices = np.flatnonzero(self._has_space.take(ids))
        return token_indices, counts_to_offsets(self.lengths.take(ids))[token_indices]


class _ByteLevelAdapter(_TokenizerAdapter):
    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = dict(zip(vocabulary.ids, vocabulary.spellings))
        super().__init__(
            [bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 1)]
        )
        self._ids = np.array(vocabulary.ids, "<u4")
        self._by_rank = Encoding(
            "byte-level",
            pat_str=_BYTE_LEVEL_PATTERN,
            mergeable_ranks={
                token: rank for rank, token in enumerate(vocabulary.spellings)
            },
            special_tokens={},
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed token ids."""
        ranks, offsets = to_byte_buffers(
            pa.array(map(self._ranks, texts.to_pylist()), pa.binary())
        )
        return from_byte_buffers(self._ids.take(ranks.view("<u4")), offsets)

    def _ranks(self, text: str) -> bytes:
        # Splitting is safe: the pattern also splits before the last space of a non-trailing run.
        whitespace_runs = _SPACES.finditer(text) if len(text) > _LONG_RUN else ()
        split_points = [
            run.end() - 1 for run in whitespace_runs if run.end() < len(text)
        ]
        chunks = (
            text[start:end]
            for start, end in zip([0, *split_points], [*split_points, None])
        )
        return b"".join(
            pack_ids(self._by_rank.encode_ordinary(chunk)) for chunk in chunks
        )


class _SentencePieceAdapter(_TokenizerAdapter):
    def __init__(self, model: bytes) -> None:
        self._processor = SentencePieceProcessor(model_proto=model)
        token_bytes = list(map(self._piece_bytes, range(self._processor.vocab_size())))
        super().__init__(token_bytes)
        self._spans_words = any(b" " in token.lstrip(b" ") for token in token_bytes)

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as packed ids, treating its leading space as the model's dummy prefix.

        If no piece spans a word boundary, identical words produce identical pieces. Each distinct
        word is then encoded only once.
        """
        data, offsets = to_byte_buffers(texts)
        is_space = data == ord(" ")
        is_boundary = np.zeros(len(data) + 1, bool)
        if not self._spans_words:
            is_boundary[1:-2] = is_space[1:-1] & ~(is_space[:-2] | is_space[2:])
        is_boundary[offsets] = True
        split_points = np.flatnonzero(is_boundary)
        words = from_byte_buffers(data, split_points).dictionary_encode()
        unprefixed_words = pc.binary_slice(words.dictionary, 1, len(data)).to_pylist()
        pieces = self._processor.encode(unprefixed_words, num_threads=1)
        sizes = ID_BYTES * np.fromiter(map(len, pieces), np.int64)
        packed = from_byte_buffers(
            np.fromiter(chain.from_iterable(pieces), "<u4"), counts_to_offsets(sizes)
        )
        ids, id_offsets = to_byte_buffers(packed.take(words.indices))
        return from_byte_buffers(
            ids, id_offsets[np.searchsorted(split_points, offsets)]
        )

    def _piece_bytes(self, token_id: int) -> bytes:
        piece = self._processor.id_to_piece(token_id)
        if self._processor.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        return piece.replace(_SPACE_MARK, " ").encode()


class _WindowCache:
    """Caches bit flags for each id in a window: 1 = end of group, 2 = B token, 4 = separator."""

    def __init__(self, lengths_a: np.ndarray, lengths_b: np.ndarray) -> None:
        self._lengths_a = lengths_a
        self._lengths_b = lengths_b
        self._windows = self._marks = pa.array([], pa.large_binary())

    def __len__(self) -> int:
        return len(self._windows)

    def marks_of(self, windows: pa.Array) -> np.ndarray:
        """Return the concatenated flags of all windows, aligning each uncached window once."""
        # Cached windows come first, so their dictionary indices stay the same.
        dict_encoded = pa.concat_arrays([self._windows, windows]).dictionary_encode()
        num_cached = len(self)
        flags = pa.concat_arrays(
            [self._marks, self._align(dict_encoded.dictionary[num_cached:])]
        )
        retained_indices = np.flatnonzero(
            to_byte_buffers(dict_encoded.dictionary)[1][1:] <= _CACHE_BYTES
        )
        self._windows, self._marks = dict_encoded.dictionary.take(
            retained_indices
        ), flags.take(retained_indices)
        return to_byte_buffers(flags.take(dict_encoded.indices[num_cached:]))[0]

    def _align(self, windows: pa.Array) -> pa.Array:
        packed, offsets = to_byte_buffers(windows)
        ids = packed.view("<u4")
        bounds = offsets // ID_BYTES
        separator_distance = np.repeat(
            np.flatnonzero(ids == _SEPARATOR), np.diff(bounds)
        ) - np.arange(len(ids))
        in_a = separator_distance > 0
        in_b = separator_distance < 0
        ends_a = np.cumsum(self._lengths_a.take(ids[in_a]))
        ends_b = np.cumsum(self._lengths_b.take(ids[in_b]))
        flags = np.full(len(ids), 4, np.uint8)
        flags[in_a] = np.isin(ends_a, ends_b, kind="table")
        flags[in_b] = 2 + np.isin(ends_b, ends_a, kind="table")
        return from_byte_buffers(flags, bounds)


class _Links(NamedTuple):
    """Token id `pairs` and their link counts (`times`), sorted by group or row index (`owners`)."""

    owners: np.ndarray
    pairs: np.ndarray
    times: np.ndarray


class _Groups:
    """The dictionary-encoded alignment groups of a batch of rows.

    Cardinality is low, and most work is done once per distinct group.
    """

    def __init__(
        self, ids_a: pa.Array, ends_a: pa.Array, ids_b: pa.Array, ends_b: pa.Array
    ):
        (is_end_a, bounds_a), (is_end_b, _) = to_byte_buffers(ends_a), to_byte_buffers(
            ends_b
        )
        group_bounds = [
            np.append(0, np.flatnonzero(ends.view(bool)) + 1)
            for ends in (is_end_a, is_end_b)
        ]
        packed = to_byte_buffers(ids_a)[0], to_byte_buffers(ids_b)[0]
        groups_by_side = [
            from_byte_buffers(ids, ID_BYTES * bounds)
            for ids, bounds in zip(packed, group_bounds)
        ]
        dict_encoded = _concat_ids(*groups_by_side).dictionary_encode()
        self._codes = dict_encoded.indices.to_numpy()
        self._bounds = np.searchsorted(group_bounds[0], bounds_a)
        unique_indices = np.empty(len(dict_encoded.dictionary), np.int64)
        unique_indices[self._codes] = np.arange(len(self._codes))
        self._halves = [
            to_byte_buffers(groups.take(unique_indices)) for groups in groups_by_side
        ]
        self._every_code = np.arange(len(unique_indices) + 1)

    def spelled(self) -> pa.Array:
        """Format each row's groups as a string."""

        def join_segments(
            bounds: np.ndarray, texts: pa.Array, separator: str
        ) -> pa.Array:
            return pc.binary_join(
                pa.LargeListArray.from_arrays(bounds, texts), separator
            )

        formatted_sides = (
            join_segments(
                offsets // ID_BYTES, pc.cast(packed.view("<u4"), pa.string()), ","
            )
            for packed, offsets in self._halves
        )
        groups = pc.binary_join_element_wise(*formatted_sides, "|")
        return join_segments(self._bounds, groups.take(self._codes), ";")

    def links(self) -> _Links:
        """Return the links of each distinct group.

        Duplicate tokens within a group are aggregated first, since the tokenizers can stay
        misaligned for an entire run of a repeated character.
        """

        def count_group_tokens(
            packed: np.ndarray, offsets: np.ndarray
        ) -> tuple[np.ndarray, ...]:
            groups = counts_to_segment_ids(np.diff(offsets) // ID_BYTES)
            keys, counts = np.unique(
                groups << _ID_BITS | packed.view("<u4"), return_counts=True
            )
            return keys >> _ID_BITS, keys & _ID_MASK, counts

        (group_a, ids_a, counts_a), (group_b, ids_b, counts_b) = (
            count_group_tokens(*side) for side in self._halves
        )
        left, right = self._matches(group_a, group_b)
        return _Links(
            group_a[left],
            ids_a[left] << _ID_BITS | ids_b[right],
            counts_a[left] * counts_b[right],
        )

    def by_row(self, links: _Links) -> _Links:
        """Expand the links of distinct groups to every row that contains the group."""
        is_linked = np.isin(self._codes, links.owners, kind="table")
        keys = (counts_to_segment_ids(np.diff(self._bounds)) << 32 | self._codes)[
            is_linked
        ]
        keys, counts = np.unique(keys, return_counts=True)
        key_indices, link_indices = self._matches(keys & 0xFFFFFFFF, links.owners)
        return _Links(
            keys[key_indices] >> 32,
            links.pairs[link_indices],
            counts[key_indices] * links.times[link_indices],
        )

    def scores(
        self, frequent_pairs: np.ndarray, is_best: np.ndarray, doc_counts: np.ndarray
    ) -> list[pa.Array | np.ndarray]:
        """Return each row's link count, two frequent-pair scores, and link counts per rare pair."""
        links = self.links()
        pair_indices = np.searchsorted(frequent_pairs[:-1], links.pairs)
        is_rare = frequent_pairs[pair_indices] != links.pairs
        group_bounds = np.searchsorted(links.owners, self._every_code)
        sums = [
            sum_segments(
                sum_segments(links.times * weights, group_bounds).take(self._codes),
                self._bounds,
            )
            for weights in (
                1,
                is_best[pair_indices] * ~is_rare,
                doc_counts[pair_indices] * ~is_rare,
            )
        ]

        rows, pairs, counts = self.by_row(
            _Links(*(column[is_rare] for column in links))
        )
        keys, key_indices = np.unique(rows << 2 * _ID_BITS | pairs, return_inverse=True)
        rows, pairs = np.divmod(keys, 1 << 2 * _ID_BITS)
        totals = np.zeros(len(keys), np.int64)
        np.add.at(totals, key_indices, counts)
        bounds = np.searchsorted(rows, np.arange(len(self._bounds))).astype(np.int32)
        return [*sums, pa.MapArray.from_arrays(bounds, pairs, totals)]

    def _matches(
        self, codes: np.ndarray, sorted_codes: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Inner join `codes` with `sorted_codes`, and return the matching indices into each."""
        starts = np.searchsorted(sorted_codes, self._every_code)
        sizes = np.diff(starts)[codes]
        return counts_to_segment_ids(sizes), concat_ranges(starts[codes], sizes)


def _concat_ids(ids_a: pa.Array, ids_b: pa.Array) -> pa.Array:
    separator = pa.scalar(pack_ids([_SEPARATOR]), pa.large_binary())
    return pc.binary_join_element_wise(ids_a, ids_b, separator)
