"""Tests for document chunking and sequence packing."""

import zlib
from collections import Counter, defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from channelmill.llm.bpe import pack_ids
from channelmill.llm.packing import (
    assemble_sequences,
    cut_pieces,
    pack_pieces,
    plan_packing,
)
from channelmill.llm.queries import pack_sequences
from tests.llm.support import DOCUMENTS_SCHEMA, load_sample_texts
from tests.support import make_df, collect_sorted_rows

PIECES_SCHEMA = "doc_id bigint, piece int, length bigint"


def compute_expected_fill_levels(lengths, capacity):
    large_lengths = sorted(length for length in lengths if 3 * length > capacity)
    fill_levels = []
    while large_lengths:
        fill_levels.append(large_lengths.pop())
        if fitting_lengths := [
            length for length in large_lengths if fill_levels[-1] + length <= capacity
        ]:
            large_lengths.remove(fitting_lengths[-1])
            fill_levels[-1] += fitting_lengths[-1]
    for length in sorted((n for n in lengths if 3 * n <= capacity), reverse=True):
        if candidate_levels := [
            level for level in fill_levels if level + length <= capacity
        ]:
            fill_levels[fill_levels.index(max(candidate_levels))] += length
        else:
            fill_levels.append(length)
    return sorted(fill_levels)


def get_contiguous_fill_levels(placements):
    fill_levels = defaultdict(int)
    for sequence_id, offset, length in sorted(placements):
        assert offset == fill_levels[sequence_id]
        fill_levels[sequence_id] += length
    assert list(fill_levels) == list(range(len(fill_levels)))
    return sorted(fill_levels.values())


@settings(max_examples=300, deadline=None)
@given(st.lists(st.integers(1, 12) | st.integers(1, 30), max_size=80))
def test_packing_plan_matches_sequential_bin_packing(lengths):
    placements = [
        (
            p.first_sequence + n // p.per_sequence,
            p.offset + n % p.per_sequence * p.length,
            p.length,
        )
        for p in plan_packing(Counter(lengths), 30)
        for n in range(p.pieces)
    ]
    assert get_contiguous_fill_levels(placements) == compute_expected_fill_levels(
        lengths, 30
    )


def test_packs_all_sample_tokens_with_high_utilization(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        token_ids = tokenizer.encode(text, add_special_tokens=False).ids + [2]
        for piece, end in enumerate(sorted(range(len(token_ids), 0, -1024))):
            start = max(end - 1024, 0)
            checksum = zlib.crc32(pack_ids(token_ids[start:end]))
            expected.append((doc_id, piece, start, end - start, checksum))
    rows = collect_sorted_rows(pack_sequences(spark, sample_dir))
    assert [row[:5] for row in rows] == expected
    fill_levels = get_contiguous_fill_levels(
        (sequence_id, offset, length) for *_, length, _, sequence_id, offset in rows
    )
    assert fill_levels == compute_expected_fill_levels([row[3] for row in rows], 1024)
    assert sum(fill_levels) > 0.98 * 1024 * len(fill_levels)


def test_handles_skewed_piece_lengths(spark, as_if_large):
    lengths = [3] * 4000 + list(range(1, 11)) * 30
    pieces = make_df(
        spark, PIECES_SCHEMA, [(n, 0, length) for n, length in enumerate(lengths)]
    )
    placements = collect_sorted_rows(
        pack_pieces(pieces, 10), "sequence_id", "offset", "length"
    )
    assert get_contiguous_fill_levels(placements) == compute_expected_fill_levels(
        lengths, 10
    )


def test_assembles_sequences_from_edge_case_rows(spark, vocabulary):
    rows = [
        (1, None),
        (2, " a" * 3),
        (2, " a" * 3),
        (3, " a" * 6),
        (4, ""),
        (None, "lost"),
    ]
    pieces = cut_pieces(
        make_df(spark, DOCUMENTS_SCHEMA, rows), vocabulary, capacity=4, end_id=2
    )
    colliding_columns = {
        name: F.lit("mine") for name in ("offset", "place", "pieces", "row", "_slice")
    }
    sequences = assemble_sequences(
        pack_pieces(pieces.withColumns(colliding_columns), 4)
    )
    assert sorted(map(tuple, sequences.collect())) == [
        (0, pack_ids([257, 257, 257, 2]), [2], [0]),
        (1, pack_ids([257, 257, 257, 2]), [3], [0]),
        (2, pack_ids([257, 257, 257, 2]), [3, 1], [0, 3]),
        (3, pack_ids([2]), [4], [0]),
    ]


def test_handles_empty_input(spark, vocabulary):
    assert (
        pack_pieces(
            cut_pieces(make_df(spark, DOCUMENTS_SCHEMA, []), vocabulary, 4, 2), 4
        ).collect()
        == []
    )


@pytest.mark.parametrize("length", [None, 0, 11])
def test_rejects_invalid_piece_lengths(spark, length):
    with pytest.raises(ValueError, match="no length from 1 to 10"):
        pack_pieces(make_df(spark, PIECES_SCHEMA, [(1, 0, length)]), 10)
