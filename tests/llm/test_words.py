"""Tests for batched word tokenization and hashing."""

import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from channelmill.llm.words import PUNCTUATION_BYTE_CLASSES, Words, hash_ngrams
from tests.llm.support import split


def spelled(words):
    return [
        words.data[start:end].tobytes().decode()
        for start, end in zip(words.starts, words.ends)
    ]


@given(
    st.lists(st.none() | st.text("ab\x00é \n\x1c", max_size=30), min_size=1, max_size=8)
)
def test_words_and_hashes_match_regex_tokenization(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [word for text in texts for word in split(text)]
    assert spelled(words) == expected
    assert words.counts.tolist() == [len(split(text)) for text in texts]
    hashes = words.hashes().tolist()
    assert len(set(hashes)) == len(set(expected)) == len(set(zip(hashes, expected)))


@given(st.lists(st.sampled_from("ab"), max_size=60), st.integers(1, 21))
def test_ngram_hashes_are_equal_iff_ngrams_are_equal(letters, ngram_size):
    hashes = hash_ngrams(
        Words.of(pa.array([" ".join(letters)])).hashes(), ngram_size
    ).tolist()
    ngrams = [
        tuple(letters[i : i + ngram_size]) for i in range(len(letters) - ngram_size + 1)
    ]
    assert (
        len(set(hashes))
        == len(set(ngrams))
        == len(set(zip(hashes, ngrams, strict=True)))
    )


def test_punctuation_can_be_tokenized_separately():
    words = Words.of(pa.array(["Olá!! a,b", "c"]), PUNCTUATION_BYTE_CLASSES)
    assert spelled(words) == ["Olá", "!!", "a", ",", "b", "c"]
