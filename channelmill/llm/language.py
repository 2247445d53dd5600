"""Word-based language identification with character n-gram backoff.

Based on Jauhiainen et al., "HeLI, a word-based backoff method for language identification" (2016).
A word in any language's vocabulary is scored by its log frequency in each language. An
out-of-vocabulary (OOV) word gets the mean score of its known n-grams, using the longest n-gram
length that has a match.

Log frequencies are stored as gains relative to an unseen feature, so a language needs no entry for
a feature it lacks. The vocabulary grows with the corpus, so it is stored in a table. Only the most
frequent features, which would skew a join, are broadcast; rare features are looked up with a join.
"""

from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.llm.corpus import unwrap_rows, wrap_rows
from channelmill.llm.words import counts_to_segment_ids
from channelmill.llm.workers import compute_batch_columns, map_batches
from channelmill.skew.joins import join_large_lookup, join_lookup
from channelmill.sources.scratch import Stager, stage, workspace

UNDETERMINED = "und"

_UNSEEN_FREQUENCY = 1e-7
_WHOLE_WORD = 0
# Longer words are always looked up with a join, which bounds the broadcast size in bytes.
_LONGEST_WORD = 64
# Multiples of this step sum exactly in floating point, so summation order cannot affect ties.
_GAIN_STEP = 2.0**-32
# Partial score schema for a text or word: the number of matched features, their total gain per
# language, and the occurrence counts of features that still need a lookup.
_TALLY = "known bigint, gains array<double>, rare map<string, int>"


@dataclass(frozen=True)
class LanguageModel:
    """Per-language gains for all words and n-grams, with the most frequent held in memory.

    The `features` table persists until the application ends and is not sent to workers. `words` and
    `ngrams` map frequent features to IDs, and `gains` holds each language's feature IDs and gains.
    Languages are sorted by the amount of training text, in descending order.
    """

    languages: list[str]
    words: dict[str, int]
    ngrams: dict[str, int]
    longest_ngram: int
    gains: list[tuple[np.ndarray, np.ndarray]]
    features: DataFrame | None

    def tally_words(self, texts: pa.Array) -> list[pa.Array | np.ndarray]:
        """Return each text's `has_letter` flag, word count and partial scores from frequent words."""
        text_indices, words = _extract_words(texts)
        encoded = words.dictionary_encode()
        feature_ids = [
            self.words.get(word, -1) for word in encoded.dictionary.to_pylist()
        ]
        codes = encoded.indices.to_numpy()
        n_distinct = len(encoded.dictionary)
        feature_ids = np.array(feature_ids, np.int64)[codes]
        is_frequent = feature_ids >= 0
        n_known, gains = self._sum_gains(
            text_indices[is_frequent], feature_ids[is_frequent], len(texts)
        )
        n_words = np.bincount(text_indices, minlength=len(texts))
        pair_keys, counts = np.unique(
            text_indices[~is_frequent] * n_distinct + codes[~is_frequent],
            return_counts=True,
        )
        offsets = np.searchsorted(
            pair_keys, np.arange(len(texts) + 1) * n_distinct
        ).astype(np.int32)
        rare_counts = pa.MapArray.from_arrays(
            offsets, encoded.dictionary.take(pair_keys % n_distinct), counts
        )
        has_letter = pc.match_substring_regex(texts, r"\pL").fill_null(False)
        return [has_letter, n_words, n_known, gains, rare_counts]

    def tally_ngrams(self, words: pa.Array) -> pa.RecordBatch:
        """Return partial scores per word and n-gram length, backing off until a frequent match."""
        source_words = []
        lengths = []
        matched_ids = []
        rare_counts = []
        for word in words.to_pylist():
            padded = f" {word} "
            for n in range(self.longest_ngram, 0, -1):
                ngrams = [padded[i : i + n] for i in range(len(padded) - n + 1)]
                source_words.append(word)
                lengths.append(n)
                matched_ids.append(
                    [self.ngrams[ngram] for ngram in ngrams if ngram in self.ngrams]
                )
                rare_counts.append(
                    Counter(ngram for ngram in ngrams if ngram not in self.ngrams)
                )
                if matched_ids[-1]:
                    break
        row_indices = counts_to_segment_ids(
            np.fromiter(map(len, matched_ids), np.int64)
        )
        n_known, gains = self._sum_gains(
            row_indices, np.fromiter(chain(*matched_ids), np.int64), len(matched_ids)
        )
        return pa.record_batch(
            {
                "word": pa.array(source_words, pa.string()),
                "n": pa.array(lengths, pa.int32()),
                "known": n_known,
                "gains": gains,
                "rare": pa.array(rare_counts, pa.map_(pa.string(), pa.int32())),
            }
        )

    def _sum_gains(
        self, row_indices: np.ndarray, feature_ids: np.ndarray, n_rows: int
    ) -> tuple[np.ndarray, pa.Array]:
        sums = np.empty((n_rows, len(self.languages)))
        for lang_index, (lang_feature_ids, gains) in enumerate(self.gains):
            gain_by_feature = np.zeros(len(self.words) + len(self.ngrams))
            gain_by_feature[lang_feature_ids] = gains
            sums[:, lang_index] = np.bincount(
                row_indices, gain_by_feature[feature_ids], n_rows
            )
        offsets = np.arange(n_rows + 1, dtype=np.int32) * len(self.languages)
        n_known = np.bincount(row_indices, minlength=n_rows)
        return n_known, pa.ListArray.from_arrays(offsets, sums.ravel())


def train_language_model(
    documents: DataFrame, longest_ngram: int = 4, max_features: int = 1_000_000
) -> LanguageModel:
    """Train a model by counting the words and n-grams in `text` for each `lang`.

    Duplicate rows are counted each time they occur; rows with a null text or language are ignored.
    The model retains every feature. `max_features` does not affect predictions: it limits the
    entries held in memory, split evenly across languages and feature types.
    """
    labelled = documents.filter(F.col("lang").isNotNull()).select("lang", "text")
    with workspace(documents.sparkSession) as keep:
        words = map_batches(
            labelled, _count_words, "lang string, feature string, count bigint"
        )
        words = keep(_sum_counts(words.withColumn("n", F.lit(_WHOLE_WORD))), "words")
        counts = words.union(
            keep(_sum_counts(_extract_ngrams(words, longest_ngram)), "ngrams")
        )
        totals = keep(
            counts.groupBy("lang", "n").agg(F.sum("count").alias("total")), "totals"
        )
        ranked = totals.filter(F.col("n") == _WHOLE_WORD).orderBy(
            F.desc("total"), "lang"
        )
        languages = ranked.toArrow()["lang"].to_pylist()
        features = stage(_compute_gains(counts, totals, languages), "features")
        max_entries = max_features // (max(len(languages), 1) * (longest_ngram + 1))
        top_features = _select_top_features(features, max_entries, keep).toArrow()
    return _build_model(features, top_features, languages, longest_ngram)


def identify_language(
    documents: DataFrame, model: LanguageModel, carry: Sequence[str] = ("*",)
) -> DataFrame:
    """Return the `carry` columns plus `lang_pred` and `score`, based only on each row's full `text`.

    The score is the language's posterior probability times the fraction of words matched directly
    or by n-gram backoff. Ties go to the language with the most training text. Texts that are null
    or have no letters get `und` and 0, as do all texts if the model is empty. Existing output
    columns are replaced, duplicate rows are preserved, and empty input gives empty output. Long
    texts are not truncated and use tens of times their size in memory.

    The `carry` columns are materialized and shuffled once, keyed by a unique row ID.
    """
    rows = wrap_rows(documents, "text", carry=carry)
    if not model.languages:
        return unwrap_rows(
            rows, {"lang_pred": F.lit(UNDETERMINED), "score": F.lit(0.0)}
        )
    with workspace(documents.sparkSession) as keep:
        predictions = unwrap_rows(
            _score_texts(rows, model, keep), _prediction_columns(model.languages)
        )
        return stage(predictions, "languages")


def _score_texts(texts: DataFrame, model: LanguageModel, keep: Stager) -> DataFrame:
    """Replace each row's `text` with its word counts and total gain per language."""
    spark = texts.sparkSession
    n_languages = len(model.languages)
    broadcast_model = spark.sparkContext.broadcast(replace(model, features=None))

    def score_words(batch: pa.Array) -> list[pa.Array | np.ndarray]:
        return broadcast_model.value.tally_words(batch)

    def score_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            broadcast_model.value.tally_ngrams(batch["feature"]) for batch in batches
        )

    def stage_with_row_ids(scores: DataFrame) -> DataFrame:
        return keep(scores.withColumn("id", F.monotonically_increasing_id()), "tallies")

    features = model.features.withColumn("gains", F.map_from_entries("gains"))
    words = features.filter(F.col("n") == _WHOLE_WORD).drop("n")
    ngrams = features.filter(F.col("n") != _WHOLE_WORD).drop("n")

    schema = f"has_letter boolean, n_words bigint, {_TALLY}"
    texts = texts.withColumns(
        compute_batch_columns(spark, score_words, ["text"], schema)
    )
    texts = stage_with_row_ids(texts.drop("text"))

    rare_words = texts.select(F.explode(F.map_keys("rare")).alias("feature")).distinct()
    oov_words = rare_words.join(words, "feature", "left_anti")
    ngram_scores = stage_with_row_ids(
        map_batches(oov_words, score_ngrams, f"word string, n int, {_TALLY}")
    )
    mean_gains = F.transform(
        "gains", lambda gain, i: F.struct(i, _quantize_gain(gain / F.col("known")))
    )
    backoff_scores = (
        _add_rare_feature_scores(ngram_scores, ngrams, n_languages)
        .filter(F.col("known") > 0)
        .groupBy(F.col("word").alias("feature"))
        .agg(F.map_from_entries(F.max_by(mean_gains, "n")).alias("gains"))
    )
    return _add_rare_feature_scores(
        texts, words.union(keep(backoff_scores, "backed_off")), n_languages
    )


def _add_rare_feature_scores(
    partial_scores: DataFrame, features: DataFrame, n_languages: int
) -> DataFrame:
    """Look up rare features and add their match counts and gains to the partial scores."""
    occurrences = F.col("times")
    gain_sums = F.array(
        *(
            F.sum(occurrences * F.try_element_at("gains", F.lit(i)))
            for i in range(n_languages)
        )
    )
    rare_features = partial_scores.select(
        "id", F.explode("rare").alias("feature", "times")
    )
    rare_scores = (
        join_large_lookup(rare_features, features, ["feature"])
        .groupBy("id")
        .agg(F.sum(occurrences).alias("rare_known"), gain_sums.alias("rare_gains"))
    )
    gains = F.transform(
        "gains", lambda gain, i: gain + F.zeroifnull(F.get("rare_gains", i))
    )
    updated_columns = {
        "known": F.col("known") + F.zeroifnull("rare_known"),
        "gains": gains,
    }
    return (
        partial_scores.drop("rare")
        .join(rare_scores, "id", "left")
        .withColumns(updated_columns)
    )


def _prediction_columns(languages: list[str]) -> dict[str, Column]:
    """Build the predicted language and confidence columns for scored texts."""
    max_gain = F.array_max("gains")
    best_language = F.get(F.lit(languages), F.array_position("gains", max_gain) - 1)
    normalizer = F.aggregate(
        "gains", F.lit(0.0), lambda acc, gain: acc + F.exp(gain - max_gain)
    )
    coverage = F.col("known") / F.greatest("n_words", F.lit(1))
    return {
        "lang_pred": F.when(F.col("has_letter"), best_language).otherwise(UNDETERMINED),
        "score": F.when(F.col("has_letter"), coverage / normalizer).otherwise(0.0),
    }


def _extract_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Tokenize into lowercase runs of letters and combining marks; return text indices and words."""
    tokens = pc.split_pattern_regex(pc.utf8_lower(texts.fill_null("")), r"[^\pL\pM]+")
    words = tokens.flatten()
    is_word = pc.not_equal(words, "")
    return tokens.value_parent_indices().filter(is_word).to_numpy(), words.filter(
        is_word
    )


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text_indices, words = _extract_words(batch["text"])
        labelled_words = pa.table(
            {"lang": batch["lang"].take(text_indices), "feature": words}
        )
        counts = labelled_words.group_by(["lang", "feature"], use_threads=False)
        counts = counts.aggregate([([], "count_all")]).rename_columns(
            {"count_all": "count"}
        )
        yield from counts.to_batches()


def _sum_counts(counts: DataFrame) -> DataFrame:
    return counts.groupBy("lang", "n", "feature").agg(F.sum("count").alias("count"))


def _extract_ngrams(words: DataFrame, longest_ngram: int) -> DataFrame:
    """Explode space-padded words into n-grams, dropping the uninformative space unigram."""
    padded = F.concat(F.lit(" "), "feature", F.lit(" "))
    ngrams_by_length = [
        F.regexp_extract_all(padded, F.lit(f"(?=(.{{{n}}}))."))
        for n in range(1, longest_ngram + 1)
    ]
    return (
        words.withColumn("feature", F.explode(F.concat(*ngrams_by_length)))
        .withColumn("n", F.length("feature"))
        .filter(F.col("feature") != " ")
    )


def _quantize_gain(gain: Column) -> Column:
    return F.rint(gain / _GAIN_STEP) * _GAIN_STEP


def _compute_gains(
    counts: DataFrame, totals: DataFrame, languages: list[str]
) -> DataFrame:
    """Return one row per feature, with its gain for each language in which it occurs.

    The frequency of an unseen feature is capped at half an occurrence in the largest language, so a
    single occurrence has a positive gain even in a large corpus.
    """
    max_totals = totals.groupBy("n").agg(F.max("total").alias("largest"))
    unseen_frequency = F.least(F.lit(_UNSEEN_FREQUENCY), 0.5 / F.col("largest"))
    gain = _quantize_gain(F.log(F.col("count") / F.col("total") / unseen_frequency))
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    )
    entry = F.struct(lang_index.cast("int").alias("language"), gain.alias("gain"))
    return (
        join_lookup(counts, totals, ["lang", "n"])
        .join(F.broadcast(max_totals), "n")
        .groupBy("n", "feature")
        .agg(F.collect_list(entry).alias("gains"))
    )


def _select_top_features(
    features: DataFrame, max_entries: int, keep: Stager
) -> DataFrame:
    """Return all gain entries for the top features of each language and feature type.

    To avoid sorting the features, the cutoff comes from a histogram of gains, which has at most
    sqrt(2 * total) distinct values. Tied features that would exceed `max_entries` are all excluded
    and looked up with a join instead.
    """
    entries = features.filter(F.length("feature") <= _LONGEST_WORD).select(
        "*", F.inline("gains")
    )
    group_keys = ["language", "n"]
    cumulative_entries = F.sum("entries").over(
        Window.partitionBy(*group_keys).orderBy(F.desc("gain"))
    )
    cutoffs = (
        entries.groupBy(*group_keys, "gain")
        .agg(F.sum(F.size("gains")).alias("entries"))
        .withColumn("fits", cumulative_entries <= max_entries)
        .groupBy(*group_keys)
        .agg(F.min(F.when(F.col("fits"), F.col("gain"))).alias("least"))
    )
    return (
        join_lookup(entries, keep(cutoffs, "borders"), group_keys)
        .filter(F.col("gain") >= F.col("least"))
        .select("n", "feature", F.inline("gains"))
        .distinct()
    )


def _build_model(
    features: DataFrame,
    top_features: pa.Table,
    languages: list[str],
    longest_ngram: int,
) -> LanguageModel:
    words, ngrams, gains = {}, {}, []
    for lang_index in range(len(languages)):
        lang_features = top_features.filter(pc.field("language") == lang_index)
        feature_ids = [
            (words if n == _WHOLE_WORD else ngrams).setdefault(
                feature, len(words) + len(ngrams)
            )
            for n, feature in zip(
                lang_features["n"].to_pylist(), lang_features["feature"].to_pylist()
            )
        ]
        gains.append(
            (np.array(feature_ids, np.int64), lang_features["gain"].to_numpy())
        )
    return LanguageModel(languages, words, ngrams, longest_ngram, gains, features)
