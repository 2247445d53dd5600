"""Substring deduplication using difference-cover anchors.

Given a difference cover modulo some period, any two positions can be moved onto the cover by the
same shift, which is less than the period. So even if short anchors are hashed only at cover
positions, two identical windows always share an anchor at the same offset. There are three steps:

1. Count the anchors. Unique anchors cannot indicate a duplicate.
2. Expand the other anchors into candidate windows, and find each window's first occurrence.
3. Remove the words of every candidate window that is not a first occurrence.

Both searches are plain aggregations with map-side combining, and occurrences are never compared
pairwise, so a passage shared by a third of the corpus costs no more than any other. Windows are
compared by 128-bit fingerprints.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.llm.corpus import deduplicate_by_id, unwrap_rows, wrap_rows
from channelmill.llm.words import (
    Words,
    from_byte_buffers,
    counts_to_offsets,
    sum_segments,
    hash_ngrams,
)
from channelmill.llm.workers import compute_batch_columns, map_batches
from channelmill.sources.scratch import stage

# Perfect difference sets (minimal difference covers), keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
    73: (0, 1, 3, 7, 15, 31, 36, 54, 63),
}

_POSITION_SCHEMA = "doc_id bigint, position bigint"
_RESULT_SCHEMA = """text string, n_words bigint, n_removed bigint,
    removed_spans array<struct<start: bigint, end: bigint>>"""


def remove_repeated_passages(documents: DataFrame, window: int = 20) -> DataFrame:
    """Remove every sequence of `window` words from `text` that has an earlier occurrence.

    Occurrences are ordered by `doc_id`, then by start position, and are matched against the
    original input. Words are split on ASCII whitespace and compared without normalization.
    Whitespace following a removed span is also removed; all other text is preserved. Adds or
    overwrites `n_words`, `n_removed` and `removed_spans` (0-based word positions, end exclusive).

    Null text stays null and has no words. Rows with a null id are dropped, and rows sharing an id
    are deduplicated by keeping the greatest text. Empty input yields empty output. Long texts are
    not truncated and need tens of times their size in memory.
    """
    spark = documents.sparkSession
    cover = _Cover.for_window(window)
    documents = deduplicate_by_id(documents, "doc_id", "text")
    doc_id = F.col("doc_id").cast("bigint")
    texts = documents.select(doc_id, "text")

    unique_anchors = (
        map_batches(texts, cover.anchors, f"anchor bigint, {_POSITION_SCHEMA}")
        .groupBy("anchor")
        .agg(
            F.count("*").alias("count"),
            *(F.min(c).alias(c) for c in ("doc_id", "position")),
        )
        .filter(F.col("count") == 1)
    )
    # Steps 2 and 3 run in one query plan so that the texts are shuffled only once.
    with_anchors = texts.join(
        stage(_build_position_bitmaps(unique_anchors, "lone_anchors"), "lone_anchors"),
        "doc_id",
        "left",
    )
    first_windows = (
        map_batches(
            with_anchors, cover.windows, f"high bigint, low bigint, {_POSITION_SCHEMA}"
        )
        .groupBy("high", "low")
        .agg(
            F.min("doc_id").alias("doc_id"),
            F.min_by("position", "doc_id").alias("position"),
        )
    )
    passthrough = wrap_rows(documents.withColumn("text", F.lit("")), doc_id)
    joined = with_anchors.join(
        _build_position_bitmaps(first_windows, "first_windows"), "doc_id", "left"
    )
    joined = joined.join(passthrough, "doc_id", "left")
    inputs = [joined[name] for name in ("text", "lone_anchors", "first_windows")]
    return unwrap_rows(
        joined, compute_batch_columns(spark, cover.cut, inputs, _RESULT_SCHEMA)
    )


def _build_position_bitmaps(positions: DataFrame, output_col: str) -> DataFrame:
    """Aggregate each document's positions into a sparse bitmap of 64-bit blocks."""
    return (
        positions.groupBy("doc_id", F.expr("position div 64").alias("block"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(position % 64))")).alias("bits"))
        .groupBy("doc_id")
        .agg(F.collect_list(F.struct("block", "bits")).alias(output_col))
    )


@dataclass(frozen=True)
class _Cover:
    """Per-batch implementation of the three deduplication steps."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Cover":
        """Choose the sparsest cover with anchors over a third of the window, so they stay rare."""
        if window < 1:
            raise ValueError("a window needs at least one word")
        return cls(
            window,
            max((p for p in DIFFERENCE_COVERS if 3 * p <= 2 * window), default=1),
        )

    @property
    def anchor_width(self) -> int:
        """The maximum anchor length, in words, that fits in the window after any shift."""
        return self.window - self.period + 1

    def anchors(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the hash, document id and position of every anchor."""
        for batch in batches:
            words = Words.of(batch["text"])
            idx = np.flatnonzero(self._opens_anchor(words))
            anchors = hash_ngrams(words.hashes(), self.anchor_width)[idx].view(np.int64)
            yield pa.record_batch(
                {"anchor": anchors, **_get_word_positions(batch, words, idx)}
            )

    def windows(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield each candidate window's fingerprint and its first position in each document."""
        for batch in batches:
            words = Words.of(batch["text"])
            idx = np.flatnonzero(self._extended(words, batch["lone_anchors"]))
            hashes = words.hashes()
            high, low = (
                hash_ngrams(hashes, self.window, s)[idx].view(np.int64) for s in (1, 2)
            )
            windows = pa.table(
                {"high": high, "low": low, **_get_word_positions(batch, words, idx)}
            )
            groups = windows.group_by(["high", "low", "doc_id"], use_threads=False)
            first_positions = groups.aggregate([("position", "min")])
            yield from first_positions.rename_columns(
                {"position_min": "position"}
            ).to_batches()

    def cut(
        self, texts: pa.Array, unique_anchors: pa.Array, first_windows: pa.Array
    ) -> list[pa.Array | np.ndarray]:
        """Return the deduplicated texts, total and removed word counts, and removed spans."""
        words = Words.of(texts)
        is_dup = self._extended(words, unique_anchors) & ~_bitmaps_to_mask(
            words, first_windows
        )
        is_removed = _dilate_mask(is_dup, before=self.window - 1)
        continues_span = np.roll(is_removed, 1) & is_removed & (words.positions > 0)
        first_idx = np.flatnonzero(is_removed & ~continues_span)
        last_idx = np.flatnonzero(is_removed & ~np.roll(continues_span, -1))
        spans = pa.StructArray.from_arrays(
            [words.positions[first_idx], words.positions[last_idx] + 1],
            ["start", "end"],
        )
        return [
            pc.if_else(
                texts.is_valid(), _remove_word_spans(words, first_idx, last_idx), None
            ),
            words.counts,
            sum_segments(is_removed, words.bounds),
            pa.LargeListArray.from_arrays(
                np.searchsorted(first_idx, words.bounds), spans
            ),
        ]

    def _opens_anchor(self, words: Words) -> np.ndarray:
        on_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        return on_cover[words.positions % self.period] & words.opens_window(
            self.anchor_width
        )

    def _extended(self, words: Words, unique_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the words that start a window containing a non-unique anchor."""
        is_shared = self._opens_anchor(words) & ~_bitmaps_to_mask(words, unique_anchors)
        return _dilate_mask(is_shared, after=self.period - 1) & words.opens_window(
            self.window
        )


def _get_word_positions(batch: pa.RecordBatch, words: Words, idx: np.ndarray) -> dict:
    return {
        "doc_id": batch["doc_id"].take(words.owners[idx]),
        "position": words.positions[idx],
    }


def _bitmaps_to_mask(words: Words, bitmaps: pa.Array) -> np.ndarray:
    """Return a mask of the words whose position is set in their document's bitmap."""
    blocks = bitmaps.flatten()
    offsets = (
        words.bounds[bitmaps.value_parent_indices()]
        + 64 * blocks.field("block").to_numpy()
    )
    bits = np.unpackbits(
        blocks.field("bits").to_numpy().view(np.uint8), bitorder="little"
    )
    set_bits = np.flatnonzero(bits)
    mask = np.zeros(len(words), bool)
    mask[offsets[set_bits // 64] + set_bits % 64] = True
    return mask


def _dilate_mask(mask: np.ndarray, before: int = 0, after: int = 0) -> np.ndarray:
    """Flag each index `i` where `mask` is set anywhere from `i - before` through `i + after`."""
    prefix_sums = counts_to_offsets(np.pad(mask, (before, after)))
    return prefix_sums[before + after + 1 :] > prefix_sums[: len(mask)]


def _remove_word_spans(
    words: Words, first_idx: np.ndarray, last_idx: np.ndarray
) -> pa.Array:
    """Remove the given inclusive word spans and their trailing whitespace from the texts."""
    text_ends = words.text_offsets[words.owners[last_idx] + 1]
    ends = np.minimum(np.append(words.starts, len(words.data))[last_idx + 1], text_ends)
    deltas = np.zeros(len(words.data) + 1, np.int8)
    deltas[words.starts[first_idx]] += 1
    deltas[ends] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    removed_bytes = counts_to_offsets(ends - words.starts[first_idx])[
        np.searchsorted(first_idx, words.bounds)
    ]
    return from_byte_buffers(words.data[keep_mask], words.text_offsets - removed_bytes)
