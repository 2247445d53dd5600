"""Cleaning and matching of dimension values."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

from channelmill.functions.columns import ColumnOrName, as_column

NOT_SET = "(not set)"
ALL = "(all)"
MATCH_MODES = ("equals", "any", "all")


def fill_not_set(value: ColumnOrName) -> Column:
    """Replace nulls and empty strings with `(not set)`. Whitespace is not trimmed."""
    value = as_column(value)
    return F.coalesce(F.when(value != "", value), F.lit(NOT_SET))


def match_terms(value: ColumnOrName, terms: Iterable[str | None], mode: str) -> Column:
    """Return whether the value `equals` a term, or contains `any` or `all` terms, ignoring case.

    Terms are matched literally. Null and empty terms are skipped; if none remain, nothing matches.
    """
    if mode not in MATCH_MODES:
        raise ValueError(f"match mode must be one of {MATCH_MODES}, not {mode!r}")
    text = F.lower(value)
    lower_terms = [F.lower(F.lit(term)) for term in terms if term]
    if not lower_terms:
        return F.lit(False)
    # Use separate predicates rather than IN: repeating `text` triggers subexpression elimination,
    # so Spark computes it once per row and reuses it in every later rule.
    predicates = [
        text == term if mode == "equals" else text.contains(term)
        for term in lower_terms
    ]
    return reduce(operator.and_ if mode == "all" else operator.or_, predicates)


def spelling_key(value: ColumnOrName) -> Column:
    """Normalize case, whitespace, underscores and hyphens to build a matching key."""
    return F.trim(F.regexp_replace(F.lower(value), r"[\s_-]+", " "))
