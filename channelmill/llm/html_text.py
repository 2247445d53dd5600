"""Extract the main text of web pages using line-block text density.

Based on Chen, "General web page text extraction based on the line block distribution function"
(2009). The page is stripped of markup and split into lines, whose lengths are summed over a sliding
window. Each run of nonzero sums is a segment (`_Rise`), and a segment with a high enough peak
density counts as content (a "surge"). The main text spans the first through last content segments.

Long comments and notices can also be dense, so structural hints from the markup help select the
segments. A segment is always kept or dropped in full.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from channelmill.llm.html_lines import Element, Line, is_boilerplate_heading, read_lines
from channelmill.llm.workers import compute_batch_columns

# Minimum peak density of a content segment, as a fraction of the main segment's peak.
_SURGE_SHARE = 0.2
# Score multipliers for the structural hints used to select the main segment.
_TITLE_WEIGHT = 4
_CONTENT_WEIGHT = 4
_FURNITURE_WEIGHT = 0.005


def extract_main_text(pages: DataFrame, window: int = 3, surge: int = 86) -> DataFrame:
    """Add or replace the `text` and `n_chars` columns, computed from each row's full `html`.

    A content segment has at least `surge` characters within `window` consecutive lines. Pages with
    less text fall back to the best-scoring segment. Character references are decoded, whitespace is
    collapsed, and blocks are joined with a space. Null, empty or textless pages yield an empty
    string, and malformed markup is parsed on a best-effort basis. Duplicate rows are preserved, and
    empty input gives empty output. Runtime is linear in page size, and memory usage is tens of
    times the page size.
    """

    def extract_batch(documents: pa.Array) -> list[pa.Array]:
        texts = [main_text(html or "", window, surge) for html in documents.to_pylist()]
        return [pa.array(texts, pa.string())]

    text_columns = compute_batch_columns(
        pages.sparkSession, extract_batch, ["html"], "text string"
    )
    return pages.withColumns(text_columns).withColumn(
        "n_chars", F.length("text").cast("bigint")
    )


def main_text(html: str, window: int, surge: int) -> str:
    """Return the text from the first through last content segments, with any preceding title."""
    all_segments = list(_find_rises(read_lines(html), window))
    main_segment = max(
        all_segments, key=lambda segment: segment.claim(surge), default=None
    )
    if not (main_segment and main_segment.claim(surge)[0]):
        return ""
    # Apparent boilerplate that contains the main segment is really a page wrapper.
    wrappers = main_segment.furniture_around()
    segments = _within_reach(
        [segment for segment in all_segments if segment.place.furniture in wrappers],
        main_segment,
    )

    content_indices = [
        i
        for i, segment in enumerate(segments)
        if segment.surges_beside(main_segment, surge)
    ]
    first, last = content_indices[0], content_indices[-1]
    for i in reversed(range(first)):
        if segments[i].flows_into(segments[first]):
            first = i
    for i in range(last + 1, len(segments)):
        if segments[last].flows_into(segments[i]):
            last = i

    body = segments[first : last + 1]
    preceding = all_segments[: all_segments.index(body[0])][-1:]
    title = [segment for segment in preceding if segment.is_header_of(body[0])]
    title = title or [
        segment for segment in segments[:first][-1:] if segment.is_title_of(body[0])
    ]
    return " ".join(line.text for segment in title + body for line in segment.lines)


@dataclass(frozen=True, eq=False)
class _Rise:
    """A segment's non-blank lines and its peak density (`height`, the maximum window sum)."""

    lines: list[Line]
    height: int

    @cached_property
    def place(self) -> Element:
        return max(self.lines, key=lambda line: len(line.text)).element

    @cached_property
    def levels(self) -> set[int]:
        """The heading levels in this segment, including 0 if it has a non-heading line."""
        return {line.element.heading for line in self.lines}

    def claim(self, surge: int) -> tuple[int, float]:
        """Return the `(priority, score)` sort key used to select the main segment.

        The priority is 2 for likely content, 1 for fallback text and 0 for boilerplate.
        """
        element, levels = self.place, self.levels
        has_heading_and_body = 0 in levels and len(levels) > 1
        is_dense = self.height >= surge
        score = sum(len(line.text) for line in self.lines)
        score *= _TITLE_WEIGHT ** (1 in levels) * _CONTENT_WEIGHT**element.is_content
        if element.furniture:
            return (
                2 * (element.is_content or (has_heading_and_body and is_dense)),
                score * _FURNITURE_WEIGHT,
            )
        return 1 + (element.is_content or has_heading_and_body or is_dense), score

    def surges_beside(self, main_segment: "_Rise", surge: int) -> bool:
        """Return whether this segment is dense enough to count as content.

        The threshold doubles for a single line when the main segment has several. Layouts that wrap
        each paragraph in a container produce many low-density segments, so `<p>` segments in the
        main segment's article always qualify.
        """
        element = self.place
        if (
            element.article
            and element.article is main_segment.place.article
            and element.block.tag == "p"
        ):
            return True
        is_isolated_line = len(self.lines) == 1 < len(main_segment.lines)
        threshold = max(surge, _SURGE_SHARE * main_segment.height) * (
            1 + is_isolated_line
        )
        return self is main_segment or self.height >= threshold

    def announces_furniture(self) -> bool:
        """Return whether the first line is a boilerplate heading outside any article."""
        text, element = self.lines[0]
        return (
            bool(element.heading)
            and not element.article
            and is_boilerplate_heading(text)
        )

    def flows_into(self, other: "_Rise") -> bool:
        """Return whether `other` continues this segment, separated only by embedded elements.

        They must share a container that is part of an article or has a heading.
        """
        container = self.lines[-1].element.box
        return container is other.lines[0].element.box and bool(
            container and (container.article or container.is_headed)
        )

    def furniture_around(self) -> set[Element | None]:
        ancestors = {None}
        boilerplate = self.place.furniture
        while boilerplate:
            ancestors.add(boilerplate)
            boilerplate = boilerplate.parent.furniture
        return ancestors

    def is_title_of(self, other: "_Rise") -> bool:
        if self.place.article:
            return any(self.levels) and self.place.article is other.place.article
        return all(self.levels) and not other.lines[0].element.heading

    def is_header_of(self, other: "_Rise") -> bool:
        """Return whether this is `other`'s title, in a header of the same or parent container."""
        header = self.place.furniture
        container = other.lines[0].element.box
        if not (header and header.is_header and header.parent.box and container):
            return False
        return header.parent.box in (
            container,
            container.parent.box,
        ) and self.is_title_of(other)


def _within_reach(segments: list[_Rise], main_segment: _Rise) -> list[_Rise]:
    """Return the segments from the page title, or its article's start, up to a boilerplate heading."""
    main_index = segments.index(main_segment)
    start = next((i for i in range(main_index + 1) if 1 in segments[i].levels), 0)
    article = segments[start].place.article
    while start and article and segments[start - 1].place.article is article:
        start -= 1
    later_indices = range(main_index + 1, len(segments))
    return segments[
        start : next(
            (i for i in later_indices if segments[i].announces_furniture()), None
        )
    ]


def _find_rises(lines: list[Line], window: int) -> Iterator[_Rise]:
    prefix_sums = list(accumulate((len(line.text) for line in lines), initial=0))
    window_sums = [
        prefix_sums[min(i + window, len(lines))] - prefix_sums[i]
        for i in range(len(lines))
    ]
    for has_text, group in groupby(
        zip(window_sums, lines), key=lambda block: block[0] > 0
    ):
        if has_text:
            densities, segment_lines = zip(*group)
            yield _Rise([line for line in segment_lines if line.text], max(densities))
