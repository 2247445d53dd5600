"""Pack tokenized documents into fixed-capacity sequences, splitting only oversized documents.

A sequence holds at most two pieces longer than a third of its capacity, so those are paired first,
each with the longest piece that fits. The shorter pieces are then placed using best-fit decreasing
bin packing.

Pieces of equal length are interchangeable, so the plan for the whole corpus is computed from the
length histogram. It describes runs of sequences with the same layout, and its size depends only on
the capacity. Each piece is assigned a position based on its rank among pieces of the same length.
"""

from bisect import bisect_left, insort
from collections import Counter
from collections.abc import Mapping
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import let
from channelmill.llm.bpe import ID_BYTES, Vocabulary, encode_texts, pack_ids
from channelmill.llm.corpus import deduplicate_by_id
from channelmill.skew.windows import row_number, sliced_window
from channelmill.sources.scratch import stage


class Placement(NamedTuple):
    """The placement of a range of equal-length pieces, starting at zero-based `first_rank`.

    `pieces` is the total count. Consecutive sequences each get `per_sequence`, starting at `offset`.
    """

    length: int
    first_rank: int
    pieces: int
    first_sequence: int
    per_sequence: int
    offset: int


def cut_pieces(
    documents: DataFrame, vocabulary: Vocabulary, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each document, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids`. Only documents longer than
    `capacity` are split, and only their first piece can be partial. Null text is treated as empty.
    Rows with a null id are dropped, and duplicate ids are resolved by keeping the maximum text.
    Empty input returns no rows. A very long text is encoded in full by a single task, after which
    its pieces are processed independently.
    """
    texts = deduplicate_by_id(documents.select("doc_id", "text"), "doc_id", "text")

    def split_tokens(token_ids: Column) -> Column:
        num_tokens = (F.length(token_ids) / ID_BYTES).cast("bigint")
        num_pieces = F.ceil(num_tokens / capacity)

        def build_piece(piece_index: Column) -> Column:
            end = num_tokens - (num_pieces - 1 - piece_index) * capacity
            start = F.greatest(end - capacity, F.lit(0))
            byte_span = (start * ID_BYTES + 1).cast("int"), (
                (end - start) * ID_BYTES
            ).cast("int")
            return F.struct(
                piece_index.cast("int").alias("piece"),
                start.alias("start"),
                (end - start).alias("length"),
                F.substring(token_ids, *byte_span).alias("token_ids"),
            )

        return F.transform(F.sequence(F.lit(0), num_pieces - 1), build_piece)

    terminated_ids = F.concat("token_ids", F.lit(pack_ids([end_id])))
    return encode_texts(texts, vocabulary).select(
        "doc_id", F.inline(let(terminated_ids, split_tokens))
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign `sequence_id` and `offset` to rows with a `length`, keyed by `doc_id` and `piece`.

    Sequence ids start at 0, and pieces within a sequence are contiguous. Pieces of equal length are
    placed in key order. Existing output columns are replaced, and all other columns are preserved.
    Raises ValueError if any length is null or outside the range 1 to `capacity`.
    """
    row_struct = F.struct("*").alias("row")
    keyed = pieces.drop("sequence_id", "offset").select(
        "doc_id", "piece", "length", row_struct
    )
    keyed = stage(keyed, "pieces")
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(keyed.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces have no length from 1 to {capacity}"
        )

    schema = pa.schema((name, pa.int64()) for name in Placement._fields)
    placements = [
        placement._asdict() for placement in plan_packing(histogram, capacity)
    ]
    plan = pieces.sparkSession.createDataFrame(pa.Table.from_pylist(placements, schema))
    ranked = sliced_window(
        keyed, ["length"], ["doc_id", "piece"], {"place": row_number()}
    )
    relative_rank = F.col("place") - 1 - F.col("first_rank")
    return (
        ranked.join(F.broadcast(plan), "length")
        .filter(relative_rank.between(0, F.col("pieces") - 1))
        .withColumn("nth", relative_rank)
        .select(
            "row.*",
            F.expr("first_sequence + nth div per_sequence").alias("sequence_id"),
            F.expr("offset + nth % per_sequence * length").alias("offset"),
        )
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate pieces into one row per `sequence_id` with `token_ids`, `doc_ids` and `offsets`."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "token_ids")))
    token_ids = F.aggregate(
        "pieces.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            token_ids.alias("token_ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def plan_packing(histogram: Mapping[int, int], capacity: int) -> list[Placement]:
    """Compute placements from a histogram mapping piece length to piece count."""
    plan = _PackingPlan(histogram, capacity)
    lengths = sorted(histogram, reverse=True)
    large_lengths = [length for length in lengths if 3 * length > capacity]
    for length in large_lengths:
        plan.match(
            length,
            [
                other
                for other in large_lengths
                if other <= min(length, capacity - length)
            ],
        )
    for length in lengths[len(large_lengths) :]:
        plan.best_fit(length)
    return plan.placements


class _SequenceRun(NamedTuple):
    """A run of consecutive sequences with the same remaining capacity."""

    gap: int
    first: int
    sequences: int


class _PackingPlan:
    def __init__(self, histogram: Mapping[int, int], capacity: int) -> None:
        self.placements: list[Placement] = []
        self._histogram = histogram
        self._left = Counter(histogram)
        self._capacity = capacity
        self._runs: list[_SequenceRun] = []
        self._sequences = 0

    def match(self, length: int, partner_lengths: list[int]) -> None:
        """Place large pieces in new sequences, paired with the longest remaining pieces that fit."""
        for partner_length in partner_lengths:
            remaining = self._left[length]
            if num_pairs := (
                remaining // 2
                if partner_length == length
                else min(remaining, self._left[partner_length])
            ):
                insort(
                    self._runs,
                    self._put(partner_length, self._put(length, self._open(num_pairs))),
                )
        if num_unmatched := self._left[length]:
            insort(self._runs, self._put(length, self._open(num_unmatched)))

    def best_fit(self, length: int) -> None:
        """Place small pieces in the smallest gaps that fit, opening new sequences when none do."""
        while remaining := self._left[length]:
            best_fit_index = bisect_left(self._runs, (length,))
            if best_fit_index < len(self._runs):
                run = self._runs.pop(best_fit_index)
            else:
                run = self._open(max(remaining // (self._capacity // length), 1))
            per_sequence = min(run.gap // length, remaining)
            num_used = min(run.sequences, remaining // per_sequence)
            insort(
                self._runs,
                self._put(length, run._replace(sequences=num_used), per_sequence),
            )
            if num_used < run.sequences:
                insort(
                    self._runs,
                    _SequenceRun(
                        run.gap, run.first + num_used, run.sequences - num_used
                    ),
                )

    def _open(self, num_sequences: int) -> _SequenceRun:
        self._sequences += num_sequences
        return _SequenceRun(
            self._capacity, self._sequences - num_sequences, num_sequences
        )

    def _put(
        self, length: int, run: _SequenceRun, per_sequence: int = 1
    ) -> _SequenceRun:
        first_rank = self._histogram[length] - self._left[length]
        num_pieces = per_sequence * run.sequences
        offset = self._capacity - run.gap
        self.placements.append(
            Placement(length, first_rank, num_pieces, run.first, per_sequence, offset)
        )
        self._left[length] -= num_pieces
        return run._replace(gap=run.gap - per_sequence * length)
