"""Vectorized word tokenization into byte offsets, with word and n-gram hashing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# Lookup tables from byte to class. A word is a run of bytes with the same nonzero class.
WHITESPACE_BYTE_CLASSES = bytes(not bytes([byte]).isspace() for byte in range(256))
PUNCTUATION_BYTE_CLASSES = bytes(
    byte_class and (1 if byte > 127 or chr(byte).isalnum() else 2)
    for byte, byte_class in enumerate(WHITESPACE_BYTE_CLASSES)
)

# Constants from the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared byte buffer.

    Word `i` is `data[starts[i]:ends[i]]`. Text `t` contains words `bounds[t]` to `bounds[t + 1]`,
    end exclusive.
    """

    data: np.ndarray
    text_offsets: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array, byte_classes: bytes = WHITESPACE_BYTE_CLASSES
    ) -> "Words":
        """Split each text into words. Null texts have no words."""
        data, offsets = to_byte_buffers(texts)
        classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = classes[1:] != classes[:-1]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        runs = np.flatnonzero(classes[boundaries[:-1]])
        starts = boundaries[runs]
        return cls(
            data,
            offsets,
            starts,
            boundaries[runs + 1],
            np.searchsorted(starts, offsets),
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return counts_to_segment_ids(self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The 0-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    def opens_window(self, width: int) -> np.ndarray:
        """Return a mask of the words that start a full `width`-word window within their text."""
        return np.arange(len(self)) + width <= np.repeat(self.bounds[1:], self.counts)

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        n_chunks = (self.ends - self.starts + 7) // 8
        chunk_starts = concat_ranges(self.starts, n_chunks, step=8)
        remaining = (np.repeat(self.ends, n_chunks) - chunk_starts).astype(np.uint64)
        chunks = uint64_view[chunk_starts] << (64 - 8 * np.minimum(remaining, 8))
        return sum_segments(
            mix64(mix64(chunks) + remaining * _GOLDEN_GAMMA),
            counts_to_offsets(n_chunks),
        )


def to_byte_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the strings' concatenated bytes and their offsets. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_byte_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from bytes and offsets. Inverse of `to_byte_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def hash_ngrams(word_hashes: np.ndarray, width: int, seed: int = 0) -> np.ndarray:
    """Hash every complete sliding window of `width` words."""
    hashes = mix64(word_hashes + np.uint64(seed))
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        hashes = mix64(hashes[:-step] * _GOLDEN_GAMMA + hashes[step:])
        current_width += step
    return hashes


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> 31
    return values


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def counts_to_segment_ids(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to a segment id for each element."""
    return np.repeat(np.arange(len(counts)), counts)


def concat_ranges(starts: np.ndarray, counts: np.ndarray, step: int = 1) -> np.ndarray:
    """Concatenate ranges of `counts[i]` values that start at `starts[i]` and advance by `step`."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - step * offsets[:-1], counts) + step * np.arange(
        offsets[-1]
    )


def sum_segments(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum integers or booleans between consecutive offsets. uint64 sums wrap on overflow."""
    prefix_sums = np.zeros(
        len(values) + 1, np.uint64 if values.dtype == np.uint64 else np.int64
    )
    np.cumsum(values, out=prefix_sums[1:])
    return np.diff(prefix_sums[offsets])
