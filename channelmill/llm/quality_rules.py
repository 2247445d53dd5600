"""Quality rules with statistically calibrated cutoffs, using only native DataFrame functions.

Each rule has a grid of cutoffs from lenient to strict. The grid is fixed before any label is seen,
so every labelled document can serve as holdout data. Cutoffs are chosen as in Angelopoulos et al.,
"Learn then test" (2021). For each stratum and grid step, an exact binomial test checks the null
hypothesis that the combined rules exceed the allowed false rejection rate. Steps are tested in a
fixed sequence until one fails, which needs no multiple-testing correction; a Bonferroni correction
applies across strata. Any passing step is valid, and the one with the fewest holdout errors is
selected.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from channelmill.functions.columns import compute_once, let
from channelmill.llm.corpus import unwrap_rows, split_words, wrap_rows
from channelmill.skew.joins import join_lookup
from channelmill.sources.scratch import stage

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
REPEAT_WINDOW = 5
STEPS = 24


@dataclass(frozen=True)
class Rule:
    """Rejects a document whose `signal`, a SQL expression over its metrics, exceeds the cutoff."""

    name: str
    signal: str
    lenient: float
    strict: float

    def cutoff(self, step: Column) -> Column:
        """Return the cutoff for a step from 1 to `STEPS`. Cutoffs decrease geometrically."""
        return self.lenient * F.pow(
            F.lit(self.strict / self.lenient), (step - 1) / (STEPS - 1)
        )


DEFAULT_RULES = (
    Rule("symbols", "try_divide(n_symbols, word_chars)", 0.6, 0.01),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.9, 0.15),
    Rule("duplicate_lines", "try_divide(n_dup_lines, n_lines)", 1.0, 0.4),
    Rule("long_words", "try_divide(word_chars, n_words)", 40.0, 8.0),
    Rule("short_words", "try_divide(n_words, word_chars)", 0.9, 0.33),
)


def measure_texts(documents: DataFrame) -> DataFrame:
    """Add quality metrics for each row's `text`, overwriting columns with the same names.

    The metrics are `n_words`, `word_chars`, `n_symbols`, `n_capitals`, `n_lines` (non-blank lines),
    `n_dup_lines` (duplicates of an earlier line), `n_repeat_words` (words in a 5-gram that occurs
    more than once in the text) and `base_failed` (too short or too repetitive under the fixed
    thresholds). Null text is treated as empty, so its counts are all 0 and it fails. Duplicate rows
    are preserved, and empty input yields empty output. Long texts are not truncated, at the cost of
    sorting their n-grams.
    """
    text = F.coalesce("row.text", F.lit(""))
    non_blank_lines = F.filter(
        F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")
    )
    df = compute_once(wrap_rows(documents), "lines", non_blank_lines)
    df = compute_once(df, "words", split_words(text))
    words, lines = df["words"], df["lines"]

    def count_chars(char_class: str) -> Column:
        return F.octet_length(text) - F.octet_length(
            F.regexp_replace(text, f"{char_class}+", "")
        )

    metrics = {
        "n_words": F.size(words),
        "word_chars": F.length(F.concat_ws("", words)),
        "n_symbols": count_chars("[#*$%&|<>]"),
        "n_capitals": count_chars("[A-Z]"),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_repeat_words": _count_repeated_words(words),
    }
    metrics_df = unwrap_rows(
        df, {name: value.cast("bigint") for name, value in metrics.items()}
    )
    too_short = F.col("n_words") < MIN_WORDS
    too_repetitive = 100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col(
        "n_words"
    )
    return metrics_df.withColumn("base_failed", too_short | too_repetitive)


def calibrate_cutoffs(
    metrics_df: DataFrame,
    labels: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
    max_false_rejection: float = 0.05,
    alpha: float = 0.05,
) -> DataFrame:
    """Calibrate `cutoffs` per stratum using the documents that have a `quality` in `labels`.

    With probability at least 1 - `alpha`, jointly across all strata, the rules reject at most
    `max_false_rejection` of the good documents that pass the base checks. Strata with too few
    labels to reach significance at any step are omitted. Null is treated as its own stratum. Labels
    with a null id or quality are ignored, and a document is good if any of its labels is positive.
    The result also includes the test statistics: `step`, `good`, `good_rejected`, `bad`,
    `bad_rejected` and `p_value`.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        F.bool_or(F.col("quality") == 1).alias("is_good")
    )
    holdout = (
        metrics_df.filter(~F.col("base_failed"))
        .select(
            "doc_id",
            _key(stratum_col),
            _first_rejecting_step(rules).alias("rejected_from"),
        )
        .distinct()
        .join(doc_labels.dropna(), "doc_id")
    )
    is_good = F.col("is_good")
    is_rejected = F.col("rejected_from") <= F.col("step")
    filters = {
        "good": is_good,
        "good_rejected": is_good & is_rejected,
        "bad": ~is_good,
        "bad_rejected": ~is_good & is_rejected,
    }
    step_counts = stage(
        holdout.groupBy("stratum", "is_good", "rejected_from")
        .count()
        .withColumn("step", F.explode(_steps()))
        .groupBy("stratum", "step")
        .agg(
            *(
                F.sum(F.when(c, F.col("count")).otherwise(0)).alias(n)
                for n, c in filters.items()
            )
        ),
        "ladder",
    )

    corrected_alpha = alpha / max(step_counts.count() // STEPS, 1)
    p_value = binomial_tail(F.col("good_rejected"), F.col("good"), max_false_rejection)
    window = Window.partitionBy("stratum")
    net_errors = F.col("good_rejected") - F.col("bad_rejected")
    return (
        step_counts.withColumn("p_value", p_value)
        .withColumn(
            "is_proven",
            F.max("p_value").over(window.orderBy("step")) <= corrected_alpha,
        )
        .filter("is_proven")
        .withColumn("is_best", net_errors == F.min(net_errors).over(window))
        .filter("is_best")
        # Break ties with the median step to leave a margin on both sides.
        .withColumn("middle", F.percentile_approx("step", 0.5).over(window))
        .filter(F.col("step") == F.col("middle"))
        .select(
            F.col("stratum.value").alias(stratum_col),
            F.struct(*(r.cutoff(F.col("step")).alias(r.name) for r in rules)).alias(
                "cutoffs"
            ),
            "step",
            *filters,
            "p_value",
        )
    )


def apply_cutoffs(
    metrics_df: DataFrame,
    cutoffs: DataFrame,
    stratum_col: str = "lang",
    rules: Sequence[Rule] = DEFAULT_RULES,
) -> DataFrame:
    """Add `failed_rules` and `kept` to every row, overwriting columns with the same names.

    Only the base checks apply to strata without cutoffs.
    """
    lookup = stage(cutoffs.select(_key(stratum_col), "cutoffs"), "cutoffs")
    signals = F.struct(*(F.expr(rule.signal).alias(rule.name) for rule in rules)).alias(
        "signals"
    )
    df = join_lookup(
        wrap_rows(metrics_df, _key(stratum_col), signals), lookup, "stratum", "left"
    )
    failures = (
        F.when(df["signals"][r.name] > df["cutoffs"][r.name], r.name) for r in rules
    )
    evaluated = unwrap_rows(df, {"failed_rules": F.array_compact(F.array(*failures))})
    return evaluated.withColumn(
        "kept", ~F.col("base_failed") & (F.size("failed_rules") == 0)
    )


def binomial_tail(successes: Column, trials: Column, prob: float) -> Column:
    """Compute the exact binomial CDF, P(X <= `successes`), summing in log space."""

    def add_log_term(acc: Column, count: Column) -> Column:
        term = acc[0] + F.log((trials - count + 1) / count * (prob / (1 - prob)))
        return F.array(
            term, F.greatest(term, acc[1]) + F.log1p(F.exp(-F.abs(term - acc[1])))
        )

    log_prob_zero = trials * F.log1p(F.lit(-prob))
    counts = F.array_remove(F.sequence(F.lit(0), successes), 0)
    return F.exp(
        F.aggregate(counts, F.array(log_prob_zero, log_prob_zero), add_log_term)[1]
    )


def _key(stratum_col: str) -> Column:
    """Wrap the stratum column in a struct to make a null-safe join key."""
    return F.struct(F.col(stratum_col).alias("value")).alias("stratum")


def _steps() -> Column:
    return F.sequence(F.lit(1), F.lit(STEPS))


def _first_rejecting_step(rules: Sequence[Rule]) -> Column:
    def is_rejected(step: Column) -> Column:
        return F.array_contains(
            F.array(*(F.expr(r.signal) > r.cutoff(step) for r in rules)), True
        )

    return F.array_min(F.filter(_steps(), is_rejected))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by an n-gram that occurs more than once."""
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)

    def get_ngram(start: Column) -> Column:
        return F.slice(words, start, REPEAT_WINDOW)

    def to_struct(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", get_ngram(start)).alias("words"), start.alias("start")
        )

    def find_dups(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["words"].isin(
                *(F.get(sorted_ngrams, i + d)["words"] for d in (-1, 1))
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(dup_starts: Column) -> Column:
        gaps = F.transform(
            dup_starts, lambda start, i: start - F.get(dup_starts, i - 1)
        )
        return F.aggregate(
            gaps, F.lit(0), lambda n, gap: n + F.least(gap, F.lit(REPEAT_WINDOW))
        )

    # If all hashes are distinct, no n-gram repeats, so most texts skip the sort.
    hashes = F.array_distinct(
        F.transform(starts, lambda start: F.xxhash64(get_ngram(start)))
    )
    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(hashes) == F.size(words) - REPEAT_WINDOW + 1, 0)
        .otherwise(
            let(
                let(F.sort_array(F.transform(starts, to_struct)), find_dups),
                count_covered,
            )
        )
    )
