"""Queries that run each operator over its full input table, given `(spark, data_dir)`.

When an operator returns text or token ids, its query reports digests instead, so two runs can be
compared without storing their full output.
"""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from channelmill.functions.columns import compute_once
from channelmill.llm import (
    alignment,
    bpe,
    html_text,
    language,
    licences,
    near_duplicates,
    neighbours,
    packing,
    quality_rules,
    resampling,
    substrings,
)
from channelmill.llm.corpus import read_corpus_table, split_words
from channelmill.sources.scratch import stage, workspace

SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT = 2


def predict_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    documents = read_corpus_table(spark, data_dir, "documents")
    fold = F.crc32(F.col("doc_id").cast("string")) % 4
    documents = documents.withColumn("held_out", fold.eqNullSafe(2))
    model = language.train_language_model(documents.filter(~F.col("held_out")))
    return language.identify_language(documents, model, carry=["doc_id", "held_out"])


def cut_repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate 20-word windows and return word counts and a digest of each remaining text."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    digest = F.sha2(F.concat_ws(" ", split_words("text")), 256)
    return substrings.remove_repeated_passages(documents, window=20).select(
        "doc_id", "n_words", "n_removed", digest.alias("kept_sha256")
    )


def encode_and_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return bpe.round_trip(documents, bpe.Vocabulary.load()).select(
        "doc_id",
        "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def pack_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 1,024-token sequences and return each chunk's position."""
    documents = read_corpus_table(spark, data_dir, "documents")
    chunks = packing.cut_pieces(
        documents, bpe.Vocabulary.load(), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    digests = chunks.withColumn("ids_crc32", F.crc32("token_ids")).drop("token_ids")
    return packing.pack_pieces(digests, SEQUENCE_TOKENS)


def find_nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours of each embedding whose id is divisible by 20."""
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(F.col("vec_id") % 20 == 0)
    return neighbours.search(neighbours.build_index(embeddings), queries, k=20)


def group_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents linked by a Jaccard similarity of at least 0.85."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return near_duplicates.find_near_duplicate_groups(
        documents, near_duplicates.MinHash(threshold=0.85)
    )


def apply_quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's quality metrics and apply the cutoffs calibrated for its language."""
    documents = read_corpus_table(spark, data_dir, "documents").select(
        "doc_id", "lang", "text"
    )
    metrics_df = stage(quality_rules.measure_texts(documents).drop("text"), "measures")
    labels = read_corpus_table(spark, data_dir, "labels")
    cutoffs = quality_rules.calibrate_cutoffs(metrics_df, labels)
    return quality_rules.apply_cutoffs(metrics_df, cutoffs).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        F.array_join("failed_rules", ",").alias("failed_rules"),
    )


def find_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect licence notices in each document and report where the base templates match."""

    def format_labels(matches: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(matches["label"])), ",")

    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = compute_once(
        licences.scan_licences(documents), "matches", F.col("matches")
    )
    base_matches = F.filter(
        "matches", lambda m: m["template"] < len(licences.BASE_TEMPLATES)
    )
    return scanned.select(
        "doc_id",
        "n_words",
        F.size(base_matches).cast("bigint").alias("n_base"),
        F.array_min(base_matches["start"]).alias("first_word"),
        F.array_max(base_matches["start"]).alias("last_word"),
        format_labels(base_matches).alias("base_labels"),
        format_labels(F.col("matches")).alias("labels"),
        F.coalesce(F.array_max("matches.score"), F.lit(0.0)).alias("score"),
    )


def extract_articles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_corpus_table(spark, data_dir, "pages")
    return html_text.extract_main_text(pages).select(
        "page_id", "url", "text", "n_chars"
    )


def resample_by_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log importance weight and whether it was sampled."""
    documents = read_corpus_table(spark, data_dir, "documents")
    labels = read_corpus_table(spark, data_dir, "labels")
    selected = resampling.select_by_quality(documents, labels, carry=["doc_id"])
    return selected.select("doc_id", "log_weight", "sample_key", "kept")


def align_tokenizers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score the links by corpus frequency."""
    documents = read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    aligned = alignment.align_tokens(documents, alignment.TokenizerPair.load()).drop(
        "text"
    )
    doc_cols = ("doc_id", "n_a", "n_b", "n_groups")
    score_cols = ("n_links", "n_best", "count_sum")
    with workspace(spark) as materialize:
        aligned = materialize(aligned, "aligned")
        pairs = materialize(alignment.count_pairs(aligned), "pairs")
        df = alignment.score_links(
            aligned, pairs, doc_cols, summary=partial(F.sha2, numBits=256)
        )
    digest = F.when(F.col("n_groups") > 0, F.col("groups")).otherwise("")
    return df.select(*doc_cols, *score_cols, digest.alias("groups_sha256"))
