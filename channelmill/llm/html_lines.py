"""Parse a web page into lines of plain text.

Line breaks in served HTML are not meaningful, so lines are derived from the elements. Each block
element starts a new line, and layout container boundaries and link-only lines become blank lines.
The only other visible text dropped here is an article's byline. Each line references its source
element, which provides structural hints for content extraction.
"""

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser
from itertools import groupby
from typing import NamedTuple

# HTML tags grouped by layout role.
_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_LEVELS = {f"h{level}": level for level in range(1, 7)}
_BLOCK_TAGS = {*_HEADING_LEVELS} | set(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr li main menu nav ol p pre section summary table
    tbody td tfoot th thead tr ul""".split()
)
_INVISIBLE_TAGS = set(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)
# Tags implicitly closed by the next tag of the same name, unless a listed container is in between.
_CLOSED_BY_SIBLING = {
    "a": (),
    "li": ("ul", "ol", "menu"),
    **dict.fromkeys(("dd", "dt"), ("dl",)),
    **dict.fromkeys(("td", "th", "tr"), ("table",)),
}
# Number of blank lines before and after a page region, a layout container and a text section.
_REGION_GAP, _BOX_GAP, _PART_GAP = 3, 2, 1

# Boilerplate indicators: tags, ARIA roles, and common keywords in class names and ids.
_BOILERPLATE_TAGS = set("aside dialog footer form header menu nav".split())
_BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
_ADVERT_WORDS = set(
    "ad ads adsbygoogle advert advertisement advertising adverts".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | set(
    """banner breadcrumb breadcrumbs byline comment comments consent cookie cookies copyright disqus
    footer gdpr header masthead menu meta modal nav navbar navigation newsletter notice pager
    pagination popup promo related replies reply share sharedaddy sharing sidebar signup social
    sponsor sponsored subscribe toolbar topbar widget""".split()
)
# Neutral words allowed in a boilerplate name. Any other word means the name describes a topic.
_LAYOUT_WORDS = set(
    """area articles bar block bottom box buttons container inline inner item left links list main
    outer page posts primary reader right section site slot stories thread top unit user wrap
    wrapper""".split()
)
# Also allowed, as in "post-comments", except in the name of the article's own header.
_CONTENT_WORDS = set("article body content entry post story text".split())
# A nested article that follows this much of the outer article's text is treated as a user comment.
_MIN_CONTENT_CHARS = 80

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_COMMENTS_HEADING = re.compile(
    r"\d+ (responses?|thoughts? on)\b|(add|leave|post) an? (comment|reply)$",
    re.IGNORECASE,
)
_PROSE = re.compile(r"[\w.!?]")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_NUMERIC_ENTITY = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element with its structural hints.

    `block`, `box` and `furniture` are the nearest block element, layout container and boilerplate
    element. `article` is the outermost enclosing article.
    """

    tag: str
    parent: "Element | None" = None
    block: "Element | None" = None
    box: "Element | None" = None
    furniture: "Element | None" = None
    article: "Element | None" = None
    gap: int = 0
    heading: int = 0
    is_link: bool = False
    is_unseen: bool = False
    is_sectioned: bool = False
    is_content: bool = False
    is_header: bool = False
    # Whether this is the nearest layout container of a heading.
    is_headed: bool = False
    looks_like_furniture: bool = False
    # Parser counts at the start tag. A closed article, form or td holds its own counts instead.
    tally: "_Tally | None" = None


class Line(NamedTuple):
    """A line's text (empty for a blank line) and the element in which it starts."""

    text: str
    element: Element


def read_lines(html: str) -> list[Line]:
    """Parse HTML into lines in linear time, handling malformed markup on a best-effort basis."""
    return _LineReader().read(html)


def is_boilerplate_heading(heading: str) -> bool:
    """Return whether a heading introduces boilerplate, e.g. "Related stories" or "Leave a reply"."""
    return bool(_find_boilerplate_words(heading) or _COMMENTS_HEADING.match(heading))


def _find_boilerplate_words(name: str) -> set[str]:
    """Return the boilerplate keywords in `name`, or an empty set if it also has topic words."""
    words = set(map(str.lower, _NAME_WORD.findall(name))) - _LAYOUT_WORDS
    if "header" not in words:
        words -= _CONTENT_WORDS
    return words if words <= _BOILERPLATE_WORDS else set()


class _Tally(NamedTuple):
    lines: int = 0
    headings: int = 0
    titles: int = 0
    prose_chars: int = 0


@dataclass(slots=True)
class _TextRuns:
    """The text fragments of a line, stored as `(text, is_link)` pairs."""

    element: Element
    runs: list[tuple[str, bool]] = field(default_factory=list)

    def text(self) -> str:
        return " ".join("".join(data for data, _ in self.runs).split())

    def bare_links(self) -> int:
        """Return the number of links in a link-only line, or 0 if the line is prose."""
        n_links = sum(
            is_link for is_link, _ in groupby(is_link for _, is_link in self.runs)
        )
        if not n_links:
            return 0
        text = self.text()
        non_link_text = "".join(data for data, is_link in self.runs if not is_link)
        if n_links > 1 and text.endswith((".", "!", "?")):
            return 0
        is_link_list = n_links > 2 and 4 * len(non_link_text) < len(text)
        return n_links * (is_link_list or not _PROSE.search(non_link_text))


class _LineReader(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self._open = [Element("")]
        self._depths = defaultdict(list)
        self._elements: list[Element] = []
        # Lines interleaved with boundary elements, whose gaps are only known after parsing.
        self._parts: list[_TextRuns | Element] = []
        self._line: _TextRuns | None = None
        self._lines = self._headings = self._titles = self._prose_chars = 0

    def read(self, html: str) -> list[Line]:
        # Truncate numeric entities: eight digits already exceed the Unicode range, and Python
        # rejects integer strings with thousands of digits.
        self.feed(_LONG_NUMERIC_ENTITY.sub(r"&#\1", html.removeprefix("\ufeff")))
        # Unparsed input is either trailing text or truncated markup. Only flush the text.
        if not self.rawdata.startswith("<"):
            self.close()
        self._close_from(1)
        self._settle_furniture()

        lines = []
        for part in self._parts:
            lines += (
                [_TextRuns(part)] * part.gap if isinstance(part, Element) else [part]
            )
        link_counts = [0, *(line.bare_links() for line in lines), 0]
        texts = [""]
        for line, prev_count, count, next_count in zip(
            lines, link_counts, link_counts[1:], link_counts[2:]
        ):
            is_isolated_link = count == 1 and not (prev_count or next_count)
            is_in_content = (
                texts[-1] or line.element.article or line.element.heading == 2
            )
            is_navigation = count and not (is_isolated_link and is_in_content)
            texts.append("" if is_navigation else line.text())
        return [Line(text, line.element) for text, line in zip(texts[1:], lines)]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _CLOSED_BY_SIBLING:
            if self._depth(tag) > max(
                map(self._depth, _CLOSED_BY_SIBLING[tag]), default=0
            ):
                self.handle_endtag(tag)
        if tag == "br":
            self._line = None
        if tag not in _VOID_TAGS:
            element = _build_element(tag, dict(attrs), self._open[-1], self._tally())
            self._depths[tag].append(len(self._open))
            self._open.append(element)
            self._elements.append(element)
            self._mark_border(element)

    def handle_endtag(self, tag: str) -> None:
        if depth := self._depth(tag):
            self._close_from(depth)
        if tag in _BLOCK_TAGS:
            self._line = None

    def handle_data(self, data: str) -> None:
        element = self._open[-1]
        is_byline = element.article and element.block.tag == "header"
        if element.is_unseen or is_byline or (self._line is None and data.isspace()):
            return
        if self._line is None:
            self._line = _TextRuns(element)
            self._parts.append(self._line)
            self._lines += 1
            self._headings += element.heading > 0
            self._titles += element.heading == 1
        self._line.runs.append((data, element.is_link))
        self._prose_chars += (
            0 if element.is_link or element.heading else len(data.strip())
        )

    def parse_marked_section(self, i: int, report: bool = True) -> int:
        return self.parse_bogus_comment(i, report)

    def _depth(self, tag: str) -> int:
        """Return the depth of the innermost open element with this tag, or 0 if there is none."""
        depths = self._depths[tag]
        return depths[-1] if depths else 0

    def _tally(self) -> _Tally:
        return _Tally(self._lines, self._headings, self._titles, self._prose_chars)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            element = self._open.pop()
            self._depths[element.tag].pop()
            if element.tag in ("article", "form", "td"):
                element.tally = _Tally(
                    *(end - start for end, start in zip(self._tally(), element.tally))
                )
            self._mark_border(element)

    def _mark_border(self, element: Element) -> None:
        if element.block is element and not element.is_unseen:
            self._line = None
            self._parts.append(element)

    def _settle_furniture(self) -> None:
        """Classify boilerplate using the final content counts and propagate hints to descendants."""
        has_titled_article = any(
            e.tag == "article" and e.tally.titles for e in self._elements
        )
        for element in self._elements:
            counts = element.tally
            if element.tag == "td" and counts.lines > 1:
                element.gap = _PART_GAP if element.article else _REGION_GAP
            elif element.tag == "form" and (counts.headings or counts.lines > 2):
                element.looks_like_furniture = (
                    2 * counts.prose_chars <= self._prose_chars
                )
            elif (
                element.tag == "article"
                and has_titled_article
                and element.article is element
            ):
                element.looks_like_furniture = not counts.titles

            element.furniture = element.parent.furniture
            if element.looks_like_furniture:
                element.furniture, element.gap = element, _REGION_GAP
            else:
                element.is_content |= element.parent.is_content
            element.box = element if element.gap else element.parent.box
            if element.heading and element.box:
                element.box.is_headed = True


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, start_counts: _Tally
) -> Element:
    style = attributes.get("style") or ""
    role = (attributes.get("role") or "").lower()
    heading_level = _HEADING_LEVELS.get(tag, parent.heading)
    is_permalink = heading_level and (attributes.get("href") or "").startswith("#")
    is_link = parent.is_link or (
        tag == "a" and "href" in attributes and not is_permalink
    )
    element = Element(
        tag,
        parent,
        block=parent.block,
        article=parent.article,
        heading=heading_level,
        is_link=heading_level != 1 and is_link,
        is_unseen=bool(
            parent.is_unseen
            or tag in _INVISIBLE_TAGS
            or "hidden" in attributes
            or _HIDDEN_STYLE.search(style)
        ),
        is_sectioned=parent.is_sectioned or "main" in (tag, role) or tag == "section",
        tally=start_counts,
    )
    # Ignore a heading's id, which only repeats its text.
    class_and_id = f"{attributes.get('class') or ''} {'' if heading_level else attributes.get('id') or ''}"
    keywords = set().union(*map(_find_boilerplate_words, class_and_id.split()))
    if tag not in _BLOCK_TAGS and (tag == "html" or keywords.isdisjoint(_ADVERT_WORDS)):
        return element

    element.block = element
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        element.article, element.is_content = parent.article or element, True
        element.gap = _PART_GAP if parent.article else _REGION_GAP
        preceding_chars = start_counts.prose_chars - element.article.tally.prose_chars
        element.looks_like_furniture = (
            tag == "article" and preceding_chars >= _MIN_CONTENT_CHARS
        )
    elif "main" in (tag, role):
        element.is_content, element.gap = True, _REGION_GAP
    elif tag != "body" and not (
        tag == "header" and (parent.article or parent.is_sectioned)
    ):
        is_section = tag == "section" or (tag == "div" and parent.article)
        element.gap = _PART_GAP if is_section else _BOX_GAP * (tag in ("div", "form"))
        element.is_header = tag == "header" or keywords == {"header"}
        element.looks_like_furniture = (
            tag in _BOILERPLATE_TAGS or role in _BOILERPLATE_ROLES or bool(keywords)
        )
    return element
