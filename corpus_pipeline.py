"""Pipeline that converts raw documents into packed training sequences.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT

Each stage is a function of `(spark, docs, sf_dir)`, where `sf_dir` contains the corpus tables. Its
output is written as Parquet and read back as the next stage's `docs`, so losing an executor
recomputes at most the current stage. Every stage except the last preserves its input columns,
regardless of their names, and empty input produces empty output.

The two filter stages treat duplicate rows identically. Rows are then deduplicated by ID, keeping
the one with the greatest text value, and rows with a null ID are dropped in the same step. No stage
truncates its input texts, regardless of length.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import compute_once
from channelmill.llm import (
    bpe,
    language,
    near_duplicates,
    packing,
    resampling,
    substrings,
)
from channelmill.llm.corpus import (
    with_document_key,
    read_corpus_table,
    unwrap_rows,
    exclude_rejected,
)
from channelmill.llm.queries import END_OF_DOCUMENT, SEQUENCE_TOKENS
from channelmill.session import build_session
from channelmill.sources.scratch import stage, workspace

MIN_LANGUAGE_SCORE = 0.5


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that are not identified as one of the corpus's labelled languages.

    Texts that are null or contain no letters are dropped; a null `lang` alone does not drop a row.
    If no document has a `lang`, there is no training data, so every text with a letter is kept.
    """
    model = language.train_language_model(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\pL"))
    scored_df = language.identify_language(
        with_document_key(docs), model, carry=["key"]
    )
    return exclude_rejected(docs, scored_df.filter(F.col("score") < MIN_LANGUAGE_SCORE))


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample the corpus towards the documents labelled as high quality.

    Texts that are null or contain no words are dropped. Ties are kept.
    """
    labels_df = read_corpus_table(spark, sf_dir, "labels")
    sampled_df = resampling.select_by_quality(
        with_document_key(docs), labels_df, carry=["key"]
    )
    return exclude_rejected(docs, sampled_df.filter(~F.col("kept")))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates (at least 80% similar), keeping the first document in each cluster.

    Texts that are null or contain no words are all kept.
    """
    return near_duplicates.drop_near_duplicates(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages, recompute `n_chars` and drop documents that lose every word.

    The first occurrence in the document with the smallest ID is kept. Texts that are null or
    contain no words pass through unchanged.
    """
    passthrough_struct = F.struct("*").withField("text", F.lit("")).alias("row")
    deduped_df = substrings.remove_repeated_passages(
        docs.select("doc_id", "text", passthrough_struct)
    )
    deduped_df = compute_once(
        deduped_df, "outcome", F.struct("text", "n_words", "n_removed")
    )
    text = deduped_df["outcome"]["text"]
    n_removed = deduped_df["outcome"]["n_removed"]
    updated_columns = {"text": text}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = F.when(
            n_removed == 0, deduped_df["row"]["n_chars"]
        ).otherwise(F.length(text))
    return unwrap_rows(
        deduped_df.filter(
            (n_removed == 0) | (n_removed < deduped_df["outcome"]["n_words"])
        ),
        updated_columns,
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents: one row per chunk, with `token_ids`, `sequence_id` and `offset`.

    A null or empty text yields one chunk containing only the end-of-document token. Chunks of equal
    length are interchangeable, but their placement is deterministic across runs.
    """
    chunks_df = packing.cut_pieces(
        docs, bpe.Vocabulary.load(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    chunks_df = chunks_df.withColumn("ids_crc32", F.crc32("token_ids"))
    return packing.pack_pieces(chunks_df, SEQUENCE_TOKENS)


STAGES = [
    ("language_id", keep_known_languages),
    ("quality_classifier", keep_good_quality),
    ("minhash_near_dedup", keep_one_of_each_group),
    ("substring_dedup", cut_repeats),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir`, retaining only the final output."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *cleaning_stages, (final_name, final_transform) = STAGES
    with workspace(spark) as materialize:
        for name, transform in cleaning_stages:
            docs = materialize(transform(spark, docs, sf_dir), name)
        return stage(final_transform(spark, docs, sf_dir), final_name)


def main() -> None:
    """Run the pipeline and write one row per training sequence."""
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training sequences."
    )
    parser.add_argument(
        "tables", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="new folder for the sequences")
    args = parser.parse_args()
    packed_df = run(build_session(), args.tables)
    packing.assemble_sequences(packed_df).write.parquet(args.output)


if __name__ == "__main__":
    main()
