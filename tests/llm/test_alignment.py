"""Test cross-tokenizer alignment against the `tokenizers` and `sentencepiece` libraries."""

import hashlib
import os
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, batched, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from channelmill.llm.alignment import (
    DEFAULT_PIECE_MODEL,
    TokenizerPair,
    align_tokens,
    count_pairs,
    score_links,
    format_groups,
)
from channelmill.llm.bpe import DEFAULT_VOCABULARY, pack_ids
from channelmill.llm.queries import align_tokenizers
from channelmill.sources.scratch import stage
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows

SIZES = ("doc_id", "n_a", "n_b", "n_groups")
SCORES = ("n_links", "n_best", "count_sum")
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"


@pytest.fixture(scope="module")
def tokenizers():
    return TokenizerPair.load()


@cache
def libraries():
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    bpe_tokenizer = Tokenizer.from_file(os.path.join(tokenizer_dir, DEFAULT_VOCABULARY))
    bpe_tokenizer.encode_special_tokens = True
    return bpe_tokenizer, SentencePieceProcessor(
        model_file=os.path.join(tokenizer_dir, DEFAULT_PIECE_MODEL)
    )


def compute_alignment_groups(text):
    """Compute reference alignment groups over the full text, without splitting at anchors."""
    bpe_tokenizer, sp_tokenizer = libraries()
    if not text or sp_tokenizer.decode(ids_b := sp_tokenizer.encode(text)) != text:
        return []
    encoding = bpe_tokenizer.encode(f" {text}", add_special_tokens=False)
    pieces = [
        sp_tokenizer.id_to_piece(n).replace(SPACE_MARKER, " ").encode() for n in ids_b
    ]
    ends_a = list(accumulate(map(len, encoding.tokens)))
    ends_b = list(
        accumulate(
            1 if sp_tokenizer.is_byte(n) else len(p) for n, p in zip(ids_b, pieces)
        )
    )
    shared_boundaries = set(ends_a) & set(ends_b)
    groups_by_side = [[]], [[]]
    for groups, tokens in zip(
        groups_by_side, (zip(encoding.ids, ends_a), zip(ids_b, ends_b))
    ):
        for token_id, end in tokens:
            groups[-1].append(token_id)
            groups += [[]] if end in shared_boundaries else []
    return list(zip(*groups_by_side))[:-1]


def align_by_brute_force(texts):
    groups = {n: compute_alignment_groups(text) for n, text in texts.items()}
    links = defaultdict(Counter)
    for doc_id, doc_groups in groups.items():
        for group in doc_groups:
            for (a, count_a), (b, count_b) in product(
                *(Counter(side).items() for side in group)
            ):
                links[doc_id][a, b] += count_a * count_b
    doc_freqs = Counter(pair for doc_links in links.values() for pair in doc_links)
    max_doc_freqs = Counter()
    for (a, _), doc_freq in doc_freqs.items():
        max_doc_freqs[a] = max(max_doc_freqs[a], doc_freq)
    for doc_id, doc_groups in sorted(groups.items()):
        yield (
            doc_id,
            *(sum(len(group[side]) for group in doc_groups) for side in (0, 1)),
            len(doc_groups),
            links[doc_id].total(),
            sum(
                n
                for pair, n in links[doc_id].items()
                if doc_freqs[pair] == max_doc_freqs[pair[0]]
            ),
            sum(n * doc_freqs[pair] for pair, n in links[doc_id].items()),
            ";".join(
                "|".join(",".join(map(str, side)) for side in group)
                for group in doc_groups
            ),
        )


def test_sample_alignment_matches_brute_force(spark, sample_dir):
    expected = [
        (*stats, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *stats, groups in align_by_brute_force(load_sample_texts(sample_dir))
    ]
    assert collect_sorted_rows(align_tokenizers(spark, sample_dir)) == expected


@pytest.mark.parametrize("max_broadcast", [0, 60, 10**6])
def test_edge_cases_match_brute_force_at_any_broadcast_limit(
    spark, as_if_large, tokenizers, max_broadcast
):
    rng = Random(1)
    fragments = [
        *" \n\t'é語😀1.",
        "  ",
        "the",
        "'ll",
        "ing",
        "<|endoftext|>",
        "<s>",
        "</s>",
        "<0x41>",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(30))) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        f"a{SPACE_MARKER}b",
        " " * 999,
        "ab" * 20_000,
        *["the same"] * 150,
    ]
    aligned_df = stage(
        format_groups(align_tokens(make_documents_df(spark, texts), tokenizers)),
        "aligned",
    )
    pairs_df = stage(count_pairs(aligned_df), "pairs")
    scored_df = score_links(aligned_df, pairs_df, [*SIZES, "groups"], max_broadcast)
    expected = list(align_by_brute_force(dict(enumerate(texts))))
    assert collect_sorted_rows(scored_df, *SIZES, *SCORES, "groups") == expected


def test_memoizes_windows_and_does_not_anchor_on_spaces_inside_tokens():
    aligner = TokenizerPair.load().aligner
    for _ in range(2):
        aligner.align(pa.array(["river town river", "town town"]))
    assert len(aligner.memo) == 2
    # Tokenizer A encodes the first three spaces as separate tokens; B encodes them as one.
    aligner.align(pa.array(["river    town"]))
    assert len(aligner.memo) == 3


@pytest.mark.parametrize("run", ["w", "\n", "7"])
def test_encodes_runs_of_over_a_million_characters(tokenizers, run):
    text = f"a {run * 1_100_000} b"
    ids_a, _, ids_b, *_ = tokenizers.aligner.align(pa.array([text]))
    bpe_tokenizer, sp_tokenizer = libraries()
    assert ids_a[0].as_py() == pack_ids(bpe_tokenizer.encode(f" {text}").ids)
    assert ids_b[0].as_py() == pack_ids(sp_tokenizer.encode(text))


def find_encoding_mismatches(tokenizers, texts):
    ids_a, _, ids_b, *_ = tokenizers.aligner.align(pa.array(texts))
    bpe_tokenizer, sp_tokenizer = libraries()
    expected_a = bpe_tokenizer.encode_batch(
        [f" {text}" for text in texts], add_special_tokens=False
    )
    expected = zip(
        (pack_ids(e.ids) for e in expected_a), map(pack_ids, sp_tokenizer.encode(texts))
    )
    actual = zip(ids_a.to_pylist(), ids_b.to_pylist())
    return [
        text
        for text, actual_ids, expected_ids in zip(texts, actual, expected)
        if actual_ids != expected_ids
    ]


def test_encoding_matches_reference_for_every_vocabulary_token(tokenizers):
    token_texts = {
        token_bytes.decode(errors="ignore")
        for token_bytes in tokenizers.vocabulary.spellings
    }
    texts = [f"7{text}" for text in sorted(token_texts) if SPACE_MARKER not in text]
    assert find_encoding_mismatches(tokenizers, texts) == []


def test_tokenization_matches_reference_across_first_unicode_planes(tokenizers):
    characters = map(chr, [*range(0xD800), *range(0xE000, 0x34000)])
    probes = (f"{c}'s\n\n{c}" for c in characters if c != SPACE_MARKER)
    texts = [" ".join(batch) for batch in batched(probes, 16)]
    assert [
        hex(ord(text[0])) for text in find_encoding_mismatches(tokenizers, texts)
    ] == []


def test_handles_duplicate_rows_null_ids_and_column_name_collisions(spark, tokenizers):
    colliding_columns = {
        name: F.lit("mine") for name in ("id", "rare", "n_a", "n_best")
    }
    documents_df = make_df(
        spark, DOCUMENTS_SCHEMA, [(None, "the")] * 2 + [(1, None)]
    ).withColumns(colliding_columns)
    aligned_df = align_tokens(documents_df, tokenizers)
    assert collect_sorted_rows(count_pairs(aligned_df), "documents", "is_best") == [
        (2, True)
    ]
    scored_df = score_links(
        aligned_df, count_pairs(aligned_df), ["doc_id", *colliding_columns]
    )
    assert collect_sorted_rows(scored_df, "doc_id", "id", "n_a", *SCORES) == [
        (None, "mine", 1, 1, 1, 2),
        (None, "mine", 1, 1, 1, 2),
        (1, "mine", 0, 0, 0, 0),
    ]


def test_empty_input_returns_no_rows(spark, tokenizers):
    aligned_df = align_tokens(make_documents_df(spark, []), tokenizers)
    assert score_links(aligned_df, count_pairs(aligned_df)).collect() == []
