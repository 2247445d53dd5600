"""Corpus table loading and helpers shared by the corpus operators."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName
from channelmill.skew.joins import join_large_lookup
from channelmill.sources.scratch import stage
from channelmill.sources.tables import table_path

_SAMPLE_HASH_RANGE = 1 << 62


def read_corpus_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read `documents`, `labels`, `embeddings`, `pages` or `conversations` from `data_dir`."""
    return spark.read.parquet(table_path(data_dir, table))


def split_words(text: ColumnOrName, separators: str = r"[\x20\x09-\x0D]+") -> Column:
    """Split text into words, on ASCII whitespace by default. Null text gives an empty array."""
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), separators), "")


def wrap_rows(
    df: DataFrame, *extra_cols: ColumnOrName, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Nest the `carry` columns in a `row` struct to avoid name collisions with temporary columns."""
    return df.select(*extra_cols, F.struct(*carry).alias("row"))


def unwrap_rows(df: DataFrame, result_cols: Mapping[str, Column]) -> DataFrame:
    """Flatten the `row` struct and add `result_cols`, replacing columns of the same name."""
    row_cols = {
        name.lower(): df["row"][name].alias(name) for name in df.select("row.*").columns
    }
    return df.select(
        *(row_cols | {name: c.alias(name) for name, c in result_cols.items()}).values()
    )


def deduplicate_by_id(df: DataFrame, id_col: str, content_col: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `content_col` for each id.

    In the common case where the ids are already unique, only the ids are shuffled.
    """
    non_null_df = df.filter(F.col(id_col).isNotNull())
    if non_null_df.groupBy(id_col).count().filter(F.col("count") > 1).isEmpty():
        return non_null_df
    row = F.struct("*")
    window = Window.partitionBy(id_col).orderBy(
        F.desc(content_col), F.xxhash64(row.cast("string"))
    )
    ranked_df = non_null_df.select(
        row.alias("row"), F.row_number().over(window).alias("place")
    )
    return ranked_df.filter(F.col("place") == 1).select("row.*")


def with_document_key(documents: DataFrame) -> DataFrame:
    """Select `doc_id`, `text` and a compact composite `key` of the id and text hash."""
    return documents.select("doc_id", "text", _document_key(documents).alias("key"))


def exclude_rejected(documents: DataFrame, rejected_df: DataFrame) -> DataFrame:
    """Drop documents whose `key` is rejected. No text is shuffled if the keys can be broadcast."""
    rejected_keys = stage(rejected_df.select("key").distinct(), "rejected")
    wrapped_df = wrap_rows(documents, _document_key(documents).alias("key"))
    return join_large_lookup(wrapped_df, rejected_keys, ["key"], "left_anti").select(
        "row.*"
    )


def bounded_sample(df: DataFrame, key: str, max_rows: int) -> DataFrame:
    """Sample up to `max_rows` rows by key hash, returning all rows if within the limit."""
    key_hash = F.pmod(F.xxhash64(F.lit("sample"), key), F.lit(_SAMPLE_HASH_RANGE))
    # Pre-filter to keep the merge of the per-partition top-k results small.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        df.filter(key_hash < int(fraction * _SAMPLE_HASH_RANGE))
        .orderBy(key_hash)
        .limit(max_rows)
    )


def _document_key(documents: DataFrame) -> Column:
    return F.struct(
        documents["doc_id"], F.xxhash64(documents["text"]).alias("text_hash")
    )
