"""Helpers for building small test corpora. All texts are synthetic."""

import re
from collections.abc import Iterable
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tests.support import make_df, sort_rows

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)
LABELS_SCHEMA = "doc_id bigint, quality int, toxic int"
CONVERSATIONS_SCHEMA = "conv_id bigint, turn bigint, role string, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "x",
    "a\x00b \x00 \x00\x00",
    "no\xa0break\u2003here\x1cnor\x85here",
    "İstanbul \N{KELVIN SIGN}elvin ǅ ß 😀 日本語 e\N{COMBINING ACUTE ACCENT}",
    "1 2 3 ... !!!",
    "w" * 70_000,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a multi-partition documents DataFrame with sequential IDs starting at 0."""
    return make_df(spark, DOCUMENTS_SCHEMA, enumerate(texts)).repartition(3)


def load_sample_texts(data_dir: str) -> dict[int, str]:
    """Load the sample corpus as a mapping from document ID to text."""
    rows = pq.read_table(f"{data_dir}/documents.parquet").to_pylist()
    return {row["doc_id"]: row["text"] for row in rows}


def split(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def generate_words(rng: Random, count: int, vocabulary: int = 10**9) -> list[str]:
    """Generate random words. The default `vocabulary` size makes duplicates unlikely."""
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def group_turns_by_conversation(rows: Iterable[tuple]) -> dict[int, list[tuple]]:
    """Return sorted `(turn, role, text)` tuples for each non-null conversation ID.

    Null roles and texts become empty strings.
    """
    conversations = {}
    for conv_id, turn, role, text in rows:
        conversations.setdefault(conv_id, []).append((turn, role or "", text or ""))
    return {
        conv_id: sort_rows(turns)
        for conv_id, turns in conversations.items()
        if conv_id is not None
    }
