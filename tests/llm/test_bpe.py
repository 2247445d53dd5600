"""Test BPE encoding and decoding against the `tokenizers` library."""

import json
import os
from hashlib import sha256

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from channelmill.llm.bpe import Vocabulary, decode_tokens, encode_texts, pack_ids
from channelmill.llm.queries import encode_and_decode
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_documents_df,
    load_sample_texts,
)
from tests.support import make_df, collect_sorted_rows

CHARACTERS = " \n\t'sStdm1²é!.\x1c\x85\xa0\u3000😀語"
FRAGMENTS = [*CHARACTERS, "  ", "ll", "re", "the", "<|endoftext|>", "<|"]


def assert_matches_reference_tokenizer(vocabulary, tokenizer, texts):
    expected = tokenizer.encode_batch(texts, add_special_tokens=False)
    actual = vocabulary.encoder.encode(pa.array(texts, pa.string()))
    assert actual.to_pylist() == [pack_ids(encoding.ids) for encoding in expected]


def test_sample_encoding_matches_reference(spark, sample_dir, tokenizer):
    expected = []
    for doc_id, text in sorted(load_sample_texts(sample_dir).items()):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        digests = (
            sha256(content).hexdigest() for content in (pack_ids(ids), text.encode())
        )
        expected.append((doc_id, len(ids), *digests))
    assert collect_sorted_rows(encode_and_decode(spark, sample_dir)) == expected


@settings(max_examples=500, deadline=None)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), max_size=6)
)
def test_arbitrary_text_batches_match_reference(vocabulary, tokenizer, texts):
    assert_matches_reference_tokenizer(vocabulary, tokenizer, texts)


def test_encodes_long_runs_that_force_backtracking(vocabulary, tokenizer):
    patterns = ["a", "-", "=", "0", "ab", "\n", " ", "ÃÂ", ".", "the"]
    repeat_counts = [*range(1, 70), 50_001]
    assert_matches_reference_tokenizer(
        vocabulary,
        tokenizer,
        [pattern * n for pattern in patterns for n in repeat_counts],
    )


def test_handles_vocabulary_with_unreachable_token(tokenizer, tmp_path):
    config = json.loads(tokenizer.to_str())
    merges = [["b", "c"], ["a", "b"], ["ab", "c"], ["a", "a"], ["aa", "a"]]
    symbols = [s for s, n in config["model"]["vocab"].items() if n < 256]
    vocab = {
        symbol: n
        for n, symbol in enumerate(symbols + ["".join(pair) for pair in merges])
    }
    config["model"] |= {"vocab": vocab, "merges": merges}
    path = tmp_path / "small.json"
    path.write_text(json.dumps(config | {"added_tokens": []}))
    texts = ["abc", "aaabcab", "aaa", "aaaaa"]
    assert_matches_reference_tokenizer(
        Vocabulary.load(str(path)), Tokenizer.from_file(str(path)), texts
    )


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


def test_round_trips_edge_case_and_duplicate_rows(spark, vocabulary):
    df = make_documents_df(spark, EDGE_CASE_TEXTS * 2).withColumns(
        {"doc_id": F.lit(None), "token_ids": F.lit(1), "decoded": F.lit(2)}
    )
    decoded_rows = collect_sorted_rows(
        decode_tokens(encode_texts(df, vocabulary), vocabulary), "text", "decoded"
    )
    assert len(decoded_rows) == 2 * len(EDGE_CASE_TEXTS)
    assert all(decoded_text == (text or "") for text, decoded_text in decoded_rows)
    assert (
        encode_texts(make_df(spark, DOCUMENTS_SCHEMA, []), vocabulary).collect() == []
    )


def test_decoding_skips_unknown_ids_and_replaces_invalid_utf8(
    spark, vocabulary, tokenizer
):
    sequences = [[], [50256, 64], [64, 99_999, 65], [127], [127, 102, 172, 253]]
    df = make_df(
        spark, "n int, token_ids binary", enumerate([*map(pack_ids, sequences), None])
    )
    expected = [
        tokenizer.decode(ids, skip_special_tokens=False) for ids in [*sequences, []]
    ]
    assert collect_sorted_rows(decode_tokens(df, vocabulary), "n", "decoded") == list(
        enumerate(expected)
    )
