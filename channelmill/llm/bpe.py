"""Byte-level BPE with a backtracking encoder and an offset-table decoder.

A token sequence is the BPE encoding of a text if and only if every adjacent pair is compatible,
meaning that encoding the pair's bytes in isolation yields the same two tokens. The encoder
therefore never applies the merges. It takes the longest Aho-Corasick match at each position, falls
back to shorter tokens if that match is incompatible, and backtracks from dead ends. It backtracks
from each position at most once, so encoding takes linear time.

Token ids are stored as binary values of little-endian unsigned 32-bit integers, which a data loader
can read with `numpy.frombuffer(ids, "<u4")`.
"""

import json
import os
import re
import struct
from collections.abc import Iterable
from dataclasses import dataclass, fields
from functools import cache, cached_property
from itertools import chain, pairwise

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers.pre_tokenizers import ByteLevel

from channelmill.llm.words import from_byte_buffers, to_byte_buffers
from channelmill.llm.workers import compute_batch_columns

ID_BYTES = 4
DEFAULT_VOCABULARY = "byte_bpe_50k.json"

# Per-worker cache limits: bytes of encoded pieces, and number of pair compatibility results.
_KNOWN_BYTES, _KNOWN_PAIRS = 24 << 20, 500_000
# Encode in batches because the automaton's matches use over 100x the memory of the input pieces.
_PIECE_BATCH_SIZE = 8192

_ENCODED_SCHEMA = "token_ids binary, n_tokens bigint"
_BYTE_TOKENS = 256
_SPACE, _LETTER, _NUMBER, _OTHER = range(4)
_CONTRACTION = re.compile("'(?:s|t|re|ve|m|ll|d)")


def encode_texts(documents: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Tokenize `text` and add or replace the `token_ids` and `n_tokens` columns.

    Null text is treated as empty and yields no tokens. Added tokens are encoded as their own ids.
    Duplicate rows are preserved, and empty input gives empty output. Long texts are not truncated;
    encoding takes linear time and up to 100x the text's size in memory.
    """
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_vocab.value.encoder.encode(texts)
        return [token_ids, _count_ids(token_ids)]

    return documents.withColumns(
        compute_batch_columns(spark, encode, ["text"], _ENCODED_SCHEMA)
    )


def decode_tokens(df: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Decode `token_ids` to text and add or replace the `decoded` column.

    Null ids decode to an empty string, unknown ids are skipped, and invalid UTF-8 becomes U+FFFD.
    """
    spark = df.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def decode(token_ids: pa.Array) -> list[pa.Array]:
        return [broadcast_vocab.value.decoder.decode(token_ids)]

    return df.withColumns(
        compute_batch_columns(spark, decode, ["token_ids"], "decoded string")
    )


def round_trip(documents: DataFrame, vocabulary: "Vocabulary") -> DataFrame:
    """Combine `encode_texts` and `decode_tokens` in one Python worker per task instead of two."""
    spark = documents.sparkSession
    broadcast_vocab = spark.sparkContext.broadcast(vocabulary)

    def encode_and_decode(texts: pa.Array) -> list[pa.Array]:
        token_ids = broadcast_vocab.value.encoder.encode(texts)
        return [
            token_ids,
            _count_ids(token_ids),
            broadcast_vocab.value.decoder.decode(token_ids),
        ]

    schema = f"{_ENCODED_SCHEMA}, decoded string"
    return documents.withColumns(
        compute_batch_columns(spark, encode_and_decode, ["text"], schema)
    )


@dataclass(frozen=True)
class Vocabulary:
    """BPE tokens in rank order: the 256 bytes, then one per merge of two lower-ranked tokens."""

    spellings: list[bytes]
    ids: list[int]
    merges: list[tuple[int, int]]
    added_tokens: dict[str, int]

    @classmethod
    def load(cls, path: str | None = None) -> "Vocabulary":
        """Load a `tokenizers` JSON file, defaulting to `DEFAULT_VOCABULARY` in `$TOKENIZER_DIR`."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, encoding="utf-8") as file:
            config = json.load(file)
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is not a plain byte-level BPE tokenizer")
        model = config["model"]
        ranks = {symbol: byte for byte, symbol in enumerate(_byte_symbols())}
        token_bytes = [bytes([byte]) for byte in range(_BYTE_TOKENS)]
        merges = []
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            if left + right in ranks or left not in ranks or right not in ranks:
                raise ValueError(
                    f"{path} does not build each token once, from earlier ones"
                )
            merges.append((ranks[left], ranks[right]))
            token_bytes.append(token_bytes[ranks[left]] + token_bytes[ranks[right]])
            ranks[left + right] = len(ranks)
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        return cls(
            token_bytes,
            [model["vocab"][symbol] for symbol in ranks],
            merges,
            added_tokens,
        )

    @cached_property
    def encoder(self) -> "_Encoder":
        """The encoder and its lookup tables, built once per worker."""
        return _Encoder(self)

    @cached_property
    def decoder(self) -> "_Decoder":
        """The decoder and its offset table, built once per worker."""
        return _Decoder(self)

    def __getstate__(self) -> dict:
        return {field.name: getattr(self, field.name) for field in fields(self)}


class _Decoder:
    """An offset table of token bytes indexed by id. Out-of-range ids map to a final empty entry."""

    def __init__(self, vocabulary: Vocabulary) -> None:
        bytes_by_id = dict(zip(vocabulary.ids, vocabulary.spellings))
        bytes_by_id |= {
            token_id: text.encode()
            for text, token_id in vocabulary.added_tokens.items()
        }
        token_bytes = [
            bytes_by_id.get(token_id, b"") for token_id in range(max(bytes_by_id) + 2)
        ]
        self._table = pa.array(token_bytes, pa.large_binary())

    def decode(self, token_ids: pa.Array) -> pa.Array:
        """Decode each packed id sequence to a string."""
        data, offsets = to_byte_buffers(token_ids)
        ids = np.minimum(data.view("<u4"), len(self._table) - 1)
        token_bytes, token_offsets = to_byte_buffers(self._table.take(ids))
        texts = from_byte_buffers(
            token_bytes, token_offsets[offsets // ID_BYTES]
        ).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())


class _Encoder:
    def __init__(self, vocabulary: Vocabulary) -> None:
        self._ids = np.array(vocabulary.ids, "<u4")
        self._lengths = [len(token_bytes) for token_bytes in vocabulary.spellings]
        self._compatible = _PairCompatibilityCache(vocabulary.merges)

        # Skip tokens that are always preempted by other merges, since no encoding can contain them.
        reachable = {bytes([byte]): byte for byte in range(_BYTE_TOKENS)}
        for rank, parts in enumerate(vocabulary.merges, _BYTE_TOKENS):
            parts_reachable = all(
                vocabulary.spellings[part] in reachable for part in parts
            )
            if parts_reachable and self._compatible.stay_apart(*parts, below=rank):
                reachable[vocabulary.spellings[rank]] = rank
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._shorter = [None] * len(self._lengths)
        for token_bytes, rank in reachable.items():
            self._automaton.add_word(token_bytes.decode("latin-1"), rank)
            prefixes = (token_bytes[:end] for end in range(len(token_bytes) - 1, 0, -1))
            self._shorter[rank] = next(
                (reachable[p] for p in prefixes if p in reachable), None
            )
        self._automaton.make_automaton()

        added_tokens = sorted(vocabulary.added_tokens, key=len, reverse=True)
        self._added = re.compile("|".join(map(re.escape, added_tokens)) or "(?!)")
        added_ids = [pack_ids([vocabulary.added_tokens[text]]) for text in added_tokens]
        self._known = pa.array(added_tokens, pa.large_binary()), pa.array(
            added_ids, pa.large_binary()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return each text's packed ids, encoding only pieces missing from the worker's cache."""
        data, offsets = to_byte_buffers(texts)
        piece_offsets = _piece_offsets(data, offsets, self._added)
        cached_pieces, cached_ids = self._known
        pieces = from_byte_buffers(data, piece_offsets).dictionary_encode()
        # Build the hash table on the batch's pieces and probe it with the cache to keep it small.
        batch_indices = pc.index_in(cached_pieces, pieces.dictionary)
        cache_indices = np.full(len(pieces.dictionary), -1)
        cache_indices[batch_indices.drop_null().to_numpy()] = np.flatnonzero(
            batch_indices.is_valid()
        )
        misses = pieces.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(cached_pieces) + np.arange(len(misses))

        chunks = (
            misses.slice(i, _PIECE_BATCH_SIZE)
            for i in range(0, len(misses), _PIECE_BATCH_SIZE)
        )
        packed_ids = pa.concat_arrays([cached_ids, *map(self._encode_pieces, chunks)])
        if cached_pieces.nbytes + misses.nbytes + packed_ids.nbytes <= _KNOWN_BYTES:
            self._known = pa.concat_arrays([cached_pieces, misses]), packed_ids
        ids, id_offsets = to_byte_buffers(
            packed_ids.take(cache_indices).take(pieces.indices)
        )
        return from_byte_buffers(
            ids, id_offsets[np.searchsorted(piece_offsets, offsets)]
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.Array:
        data, offsets = to_byte_buffers(pieces)
        longest = self._longest_tokens(data, offsets)
        lengths = self._lengths
        shorter = self._shorter
        compatible = self._compatible
        vocab_size = len(lengths)
        is_dead_end = bytearray(len(data) + 1)
        tokens, token_offsets = [], [0]
        for start, stop in pairwise(offsets.tolist()):
            pos, token = start, longest[start]
            while pos < stop:
                end = pos + lengths[token]
                if not is_dead_end[end] and (
                    pos == start or compatible[tokens[-1] * vocab_size + token]
                ):
                    tokens.append(token)
                    pos, token = end, longest[end]
                elif (token := shorter[token]) is None:
                    is_dead_end[pos] = True
                    token = tokens.pop()
                    pos -= lengths[token]
            token_offsets.append(len(tokens))
        return from_byte_buffers(self._ids[tokens], ID_BYTES * np.array(token_offsets))

    def _longest_tokens(self, data: np.ndarray, offsets: np.ndarray) -> memoryview:
        """Return the longest token that starts at each byte offset and ends within its piece."""
        matches = self._automaton.iter(data.tobytes().decode("latin-1"))
        last_indices, tokens = (
            np.fromiter(chain.from_iterable(matches), np.int32).reshape(-1, 2).T
        )
        lengths = np.array(self._lengths, np.int64)[tokens]
        starts = last_indices + 1 - lengths
        within_piece = last_indices < np.repeat(offsets[1:], np.diff(offsets))[starts]
        longest = np.zeros(len(data) + 1, np.int64)
        np.maximum.at(longest, starts, (lengths << 32 | tokens) * within_piece)
        return memoryview(longest.astype(np.int32))


class _PairCompatibilityCache(dict):
    """A lazily populated cache of token pair compatibility, keyed by `left * vocab_size + right`."""

    def __init__(self, merges: list[tuple[int, int]]) -> None:
        self._parts = [None] * _BYTE_TOKENS + merges
        self._merged = {pair: rank for rank, pair in enumerate(merges, _BYTE_TOKENS)}

    def __missing__(self, pair: int) -> bool:
        if len(self) >= _KNOWN_PAIRS:
            self.clear()
        vocab_size = len(self._parts)
        return self.setdefault(
            pair, self.stay_apart(*divmod(pair, vocab_size), below=vocab_size)
        )

    def stay_apart(self, left: int, right: int, below: int) -> bool:
        """Return True if no merge with a rank less than `below` crosses the tokens' boundary.

        Undoes the tokens' merges in reverse order. The tokens are incompatible if a pair spanning
        the boundary would have merged before either half was consumed by another merge.
        """
        while self._merged.get((left, right), below) >= below:
            if max(left, right) < _BYTE_TOKENS:
                return True
            if left > right:
                below, left = left, self._parts[left][1]
            else:
                below, right = right + 1, self._parts[right][0]
        return False


def pack_ids(ids: list[int]) -> bytes:
    """Pack ids into a binary `token_ids` value."""
    return struct.pack(f"<{len(ids)}I", *ids)


def _count_ids(token_ids: pa.Array) -> pa.Array:
    return pa.array(np.diff(to_byte_buffers(token_ids)[1]) // ID_BYTES)


def _piece_offsets(
    data: np.ndarray, offsets: np.ndarray, added_pattern: re.Pattern
) -> np.ndarray:
    """Compute the byte-level pre-tokenizer's split offsets, vectorized over a batch of texts.

    A piece is an added token, a contraction, a run of whitespace, or a run of letters, numbers or
    other characters with an optional leading space.
    """
    text = data.tobytes().decode()
    code_points = np.frombuffer(text.encode("utf-32-le"), "<u4")
    byte_offsets = np.flatnonzero(np.append(data, np.uint8(0)) & 0xC0 != 0x80)
    text_starts = np.searchsorted(byte_offsets, offsets)
    spans = [
        m.span()
        for a, b in pairwise(text_starts)
        for m in added_pattern.finditer(text, a, b)
    ]
    is_boundary = np.zeros(len(code_points) + 1, bool)
    is_boundary[text_starts] = is_boundary[np.array(spans, np.int64)] = True

    char_classes = _classify_code_points(code_points)
    is_split = is_boundary.copy()
    is_split[1:-1] |= char_classes[1:] != char_classes[:-1]
    is_last_space = (
        (char_classes[:-1] == _SPACE)
        & (char_classes[1:] != _SPACE)
        & ~is_boundary[1:-1]
    )
    is_split[:-2] |= is_last_space
    is_split[1:-1] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    for start, end in map(re.Match.span, _CONTRACTION.finditer(text)):
        if is_split[start] and not is_boundary[start + 1 : end].any():
            is_split[start + 1], is_split[end] = False, True
    for start, end in spans:
        is_split[start + 1 : end] = False
    return byte_offsets[np.flatnonzero(is_split)]


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    lookup_codes = [*range(128), *np.unique(code_points[code_points > 127]).tolist()]
    lookup_table = np.zeros(lookup_codes[-1] + 1, np.uint8)
    lookup_table[lookup_codes] = [
        _classify_character(chr(code)) for code in lookup_codes
    ]
    return lookup_table[code_points]


@cache
def _classify_character(character: str) -> int:
    """Classify a character using `tokenizers`, whose Unicode version may differ from Python's."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str
    for char_class, example in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenize(example + character)) == 1:
            return char_class
    return _SPACE


def _byte_symbols() -> Iterable[str]:
    """Yield each byte's vocabulary symbol: itself if visible, else a code point from U+0100 up."""
    fallback_codes = iter(range(_BYTE_TOKENS, 2 * _BYTE_TOKENS))
    for symbol in map(chr, range(_BYTE_TOKENS)):
        yield (
            symbol
            if symbol.isprintable() and symbol != " "
            else chr(next(fallback_codes))
        )


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    token_options = "single_word", "lstrip", "rstrip"
    return (
        (model["type"], pre_tokenizer.get("type")) == ("BPE", "ByteLevel")
        and pre_tokenizer.get("use_regex", True)
        and not (pre_tokenizer["add_prefix_space"] or config["normalizer"])
        and not any(map(model.get, model_options))
        and not any(
            token[key] for token in config["added_tokens"] for key in token_options
        )
    )
