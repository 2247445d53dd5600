"""Detect licence notices using a positional inverted index of their rarest words.

Each template is indexed by the two required words with the lowest document frequency in the corpus.
Texts are searched for those words only. Each hit yields a candidate start position for its
templates, and positions where both indexed words agree are verified: key phrases must match
exactly, and the remaining words add to the score by their inverse document frequency (IDF).

Only required words are indexed, so the index causes no false negatives. Matching runs within each
row using DataFrame functions, and only the document frequencies of template words are shuffled.
"""

import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.functions.columns import compute_once, json_literal, let
from channelmill.llm.corpus import unwrap_rows, split_words, wrap_rows

# All ASCII characters except digits and lowercase letters.
_SEPARATORS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)

_POSTINGS_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = """array<struct<
    label: string, words: array<struct<word: string, is_key: boolean, weight: double>>>>"""


@dataclass(frozen=True)
class Template:
    """The standard wording of a licence notice, with required key phrases in square brackets."""

    label: str
    wording: str

    def words(self) -> list[tuple[str, bool]]:
        """Return each word with a flag indicating whether it is part of a key phrase."""
        parts = re.split(r"[\[\]]", self.wording.translate(_LOWER_CASE))
        return [
            (word, part_index % 2 == 1)
            for part_index, part in enumerate(parts)
            for word in re.split(_SEPARATORS, part)
            if word
        ]


# Generic phrases that identify a licence family.
BASE_TEMPLATES = (
    Template("cc-by", "[CC BY]"),
    Template("gpl", "[General Public License]"),
    Template("reserved", "[All rights reserved]"),
)

# The notices and SPDX identifiers of common public licences.
NOTICE_TEMPLATES = (
    Template("agpl", "under the terms of the GNU [Affero General Public License]"),
    Template("apache-2.0", "Licensed under the [Apache License, Version 2.0]"),
    Template("apache-2.0", "Licensed under the [Apache License 2.0]"),
    Template("apache-2.0", "SPDX-License-Identifier: [Apache-2.0]"),
    Template(
        "bsd", "[Redistribution and use in source and binary forms], with or without"
    ),
    Template("bsd", "SPDX-License-Identifier: [BSD]-3-[Clause]"),
    Template("cc-by-nc", "Licensed under [CC BY-NC] 4.0"),
    Template(
        "cc-by-nc", "[Creative Commons Attribution-NonCommercial] 4.0 International"
    ),
    Template("cc-by-nd", "Licensed under [CC BY-ND] 4.0"),
    Template("cc-by-sa", "Licensed under [CC BY-SA] 4.0"),
    Template("cc-by-sa", "[Creative Commons Attribution-ShareAlike] 4.0 International"),
    Template("cc0", "[CC0 1.0] Universal"),
    Template("gpl-2.0", "licensed under the [GNU General Public License, version 2]"),
    Template("gpl-2.0", "SPDX-License-Identifier: [GPL-2.0]"),
    Template("gpl-3.0", "licensed under the [GNU General Public License, version 3]"),
    Template("gpl-3.0", "SPDX-License-Identifier: [GPL-3.0]"),
    Template(
        "isc", "[Permission to use, copy, modify, and/or distribute] this software"
    ),
    Template("lgpl", "under the terms of the GNU [Lesser General Public License]"),
    Template("mit", "Released under the [MIT License]"),
    Template(
        "mit", "[Permission is hereby granted, free of charge], to any person obtaining"
    ),
    Template("mit", "[SPDX-License-Identifier: MIT]"),
    Template(
        "mpl-2.0", "subject to the terms of the [Mozilla Public License], v. [2.0]"
    ),
    Template(
        "unlicense", "This is [free and unencumbered software] released into the public"
    ),
)

DEFAULT_TEMPLATES = BASE_TEMPLATES + NOTICE_TEMPLATES


def scan_licences(
    documents: DataFrame, templates: Sequence[Template] = DEFAULT_TEMPLATES
) -> DataFrame:
    """Scan `text` for licence notices and add or replace the `n_words` and `matches` columns.

    Each match has a `start` (zero-based word offset of the first key word), the `template` index,
    its `label`, and a `score`: the IDF-weighted fraction of template words found at their expected
    positions. Matches are sorted by those fields and may overlap. Words are runs of digits, letters
    and non-ASCII characters, and only A-Z are lowercased. A null text has no words or matches.
    Duplicate rows are preserved and each counts towards the IDF weights. Empty input returns no
    rows. Very long texts are scanned in full, as a single array of words.
    """
    if not templates or not all(
        any(is_key for _, is_key in t.words()) for t in templates
    ):
        raise ValueError(
            "there must be templates, and each needs a key phrase in brackets"
        )
    idf = _compute_idf(documents, {word for t in templates for word, _ in t.words()})
    tokenized = compute_once(
        wrap_rows(documents), "words", _split_licence_words("row.text")
    )
    words = tokenized["words"]
    matches = _verify_alignments(
        words, _find_candidate_alignments(words, templates, idf), templates, idf
    )
    return unwrap_rows(
        tokenized, {"n_words": F.size(words).cast("bigint"), "matches": matches}
    )


def _split_licence_words(text_col: str) -> Column:
    return split_words(
        F.translate(text_col, string.ascii_uppercase, string.ascii_lowercase),
        _SEPARATORS,
    )


def _compute_idf(documents: DataFrame, vocabulary: set[str]) -> dict[str, float]:
    """Compute each word's smoothed IDF, using an empty-string sentinel to count all documents."""
    present_words = F.array_intersect(
        _split_licence_words("text"), F.lit(sorted(vocabulary))
    )
    doc_words = documents.select(
        F.explode(F.array_append(present_words, "")).alias("word")
    )
    doc_freq = defaultdict(int, doc_words.groupBy("word").count().collect())
    return {
        word: math.log(1 + (doc_freq[""] + 1) / (doc_freq[word] + 1))
        for word in vocabulary
    }


def _find_candidate_alignments(
    words: Column, templates: Sequence[Template], idf: Mapping[str, float]
) -> Column:
    """Find alignments where both indexed words of a template imply the same start position.

    Each is encoded as one integer, `start * num_templates + template_id`, because Spark intersects
    numeric arrays by hashing but struct arrays by pairwise comparison.
    """
    indexes = defaultdict(list), defaultdict(list)
    for template_id, template in enumerate(templates):
        keys = [
            (word, offset)
            for offset, (word, is_key) in enumerate(template.words())
            if is_key
        ]
        rarest = sorted(keys, key=lambda key: -idf[key[0]])[:2]
        for index, (word, offset) in zip(indexes, (rarest[0], rarest[-1])):
            index[word].append({"template": template_id, "offset": offset})
    indexed_words = sorted(set().union(*indexes))

    def lookup_alignments(index: Mapping[str, list], hits: Column) -> Column:
        def align_hit(pos: Column) -> Column:
            postings = F.try_element_at(
                json_literal(index, _POSTINGS_TYPE), F.get(words, pos)
            )
            hit_pos = pos.cast("bigint")
            num_templates = len(templates)
            return F.transform(
                postings,
                lambda p: (hit_pos - p["offset"]) * num_templates + p["template"],
            )

        return F.flatten(F.array_compact(F.transform(hits, align_hit)))

    positions = F.transform(
        words, lambda word, pos: F.when(word.isin(indexed_words), pos).otherwise(-1)
    )
    return let(
        F.array_remove(positions, -1),
        lambda hits: F.array_intersect(
            *(lookup_alignments(index, hits) for index in indexes)
        ),
    )


def _verify_alignments(
    words: Column,
    alignments: Column,
    templates: Sequence[Template],
    idf: Mapping[str, float],
) -> Column:
    """Return sorted, scored matches for the alignments whose key phrases match exactly."""
    template_specs = [
        {
            "label": template.label,
            "words": [
                {"word": w, "is_key": k, "weight": idf[w]} for w, k in template.words()
            ],
        }
        for template in templates
    ]

    def sum_weights(weighted_words: Column) -> Column:
        return F.aggregate(
            weighted_words, F.lit(0.0), lambda acc, word: acc + word["weight"]
        )

    def build_match(alignment: Column) -> Column:
        template_id = F.pmod(alignment, F.lit(len(templates))).cast("int")
        template_start = F.floor(alignment / len(templates)).cast("int")
        template = json_literal(template_specs, _TEMPLATES_TYPE)[template_id]
        expected = template["words"]
        missing = F.filter(
            expected,
            lambda e, i: ~e["word"].eqNullSafe(F.get(words, template_start + i)),
        )
        return F.when(
            ~F.array_contains(missing["is_key"], True),
            F.struct(
                (template_start + F.array_position(expected["is_key"], True) - 1).alias(
                    "start"
                ),
                template_id.alias("template"),
                template["label"].alias("label"),
                (1 - sum_weights(missing) / sum_weights(expected)).alias("score"),
            ),
        )

    return F.sort_array(F.array_compact(F.transform(alignments, build_match)))
