"""Extract main text from HTML using tag-path ratios (based on Wu, Li, Hu and Wu, CIKM 2013).

A page is split into text blocks, grouped by their path of block-level tags from the root. Articles
concentrate long, punctuated text on a few paths, while menus and ads consist of short text or links.
Each path's length and punctuation features are combined into one score. Scores are smoothed over
the path tree so that headings, lists and tables are boosted by adjacent prose. Paths near the
highest score are classified as content, and their blocks are kept regardless of length.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotemart.llm.tasks import map_bytes
from quotemart.session import register_pickle_by_value

register_pickle_by_value(__name__)

# HTML elements grouped by layout role. All others are treated as inline and excluded from tag paths.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_TEXT_BLOCK_TAGS = _HEADING_TAGS | set(
    "p pre blockquote ul ol li dl dt dd figure figcaption hgroup address summary".split()
)
_TABLE_TAGS = frozenset("table caption thead tbody tfoot tr td th".split())
_CONTAINER_TAGS = frozenset("main article section div center details fieldset".split())
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_NON_TEXT_TAGS = frozenset(
    "title script style noscript template svg iframe object video audio select textarea button".split()
)
_PATH_TAGS = (
    _TEXT_BLOCK_TAGS
    | _TABLE_TAGS
    | _CONTAINER_TAGS
    | _BOILERPLATE_TAGS
    | _NON_TEXT_TAGS
)
# Maps each start tag to the elements with optional end tags that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Keywords in a class, id or ARIA role that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments complementary consent
    contentinfo cookie cookies footer masthead menu modal nav navbar navigation newsletter notice popup promo related
    replies reply share sidebar social sponsor sponsored subscribe""".split()
)
# Classes such as `has-sidebar` describe a wrapper's layout and should not mark it as boilerplate.
_LAYOUT_CLASS_PATTERN = re.compile(r"\S*\b(?:has|no|with|tag|category)[-_]\S+")
_ATTRIBUTE_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python's int() rejects strings with thousands of digits. Such values are not valid code points anyway.
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?、。，；：！？،؟।]")

# Score decay factors per edge of the path tree, based on the element being entered or exited.
# Scores decay sharply at the boundary of an article or top-level container.
_TEXT_STEP = 0.995
_CONTAINER_STEP = 0.8
_BORDER_STEP = 0.05
# Score multiplier, applied once for being inside an article element and once for being near a headline.
_HINT_WEIGHT = 2.0

THRESHOLD = 0.7


@dataclass(eq=False, slots=True)
class _TagPath:
    parent: _TagPath | None
    tag: str
    is_furniture: bool = False
    is_unseen: bool = False
    in_article: bool = False
    has_headline: bool = False
    n_blocks: int = 0
    length: int = 0
    n_link_blocks: int = 0
    punctuation: int = 0
    score: float = 0.0


class _BlockParser(HTMLParser):
    """Parses a page into `paths` (parents first) and `blocks` of (path, text, is_link_heavy).

    Link-heavy blocks are counted separately and excluded from their path's length and punctuation totals.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paths: dict[tuple, _TagPath] = {(): _TagPath(None, "body")}
        self.blocks: list[tuple[_TagPath, str, bool]] = []
        self._path = self.paths[()]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._link_length = 0

    def handle_starttag(self, tag, attrs):
        if tag in _PATH_TAGS:
            while tag not in _NON_TEXT_TAGS and (
                self._path.tag == "p"
                or self._path.tag in _IMPLIED_END_TAGS.get(tag, ())
            ):
                self._leave()
            self._enter(tag, dict(attrs))
        elif tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
        elif tag in ("br", "hr"):
            self.end_block()

    def handle_endtag(self, tag):
        if tag == "a":
            self._in_link = False
        elif self._open_tags[tag]:
            while self._leave() != tag:
                continue

    def handle_data(self, data):
        if not self._path.is_unseen:
            self._pieces.append(data)
            self._link_length += len(" ".join(data.split())) if self._in_link else 0

    def parse_marked_section(self, i, report=True):
        """Parse `<![` as the start of a comment, as browsers do. The base class raises on most marked sections."""
        return self.parse_bogus_comment(i)

    def end_block(self) -> None:
        if self._path.is_unseen:
            return
        if text := " ".join("".join(self._pieces).split()):
            is_link_heavy = (
                2 * self._link_length > len(text)
                and self._path.tag not in _HEADING_TAGS
            )
            self.blocks.append((self._path, text, is_link_heavy))
            if is_link_heavy:
                self._path.n_link_blocks += 1
            else:
                self._path.n_blocks += 1
                self._path.length += len(text)
                self._path.punctuation += len(_PUNCTUATION_PATTERN.findall(text))
        self._pieces.clear()
        self._link_length = 0

    def _enter(self, tag: str, attrs: dict[str, str | None]) -> None:
        if tag not in _NON_TEXT_TAGS:
            self.end_block()
        attr_text = _LAYOUT_CLASS_PATTERN.sub(
            "", " ".join(attrs.get(name) or "" for name in ("class", "id", "role"))
        )
        attr_words = frozenset(
            word.lower() for word in _ATTRIBUTE_WORD_PATTERN.findall(attr_text)
        )
        in_article = self._open_tags["article"] or self._open_tags["main"]
        is_header = tag == "header" or "header" in attr_words
        is_boilerplate = bool(attr_words & _BOILERPLATE_KEYWORDS) or (
            not in_article if is_header else tag in _BOILERPLATE_TAGS
        )
        is_hidden = (
            tag in _NON_TEXT_TAGS
            or "hidden" in attrs
            or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style") or ""))
        )
        child = _TagPath(
            self._path, tag, is_boilerplate, is_hidden or self._path.is_unseen
        )
        child.in_article = tag == "article" or self._path.in_article
        self._path = self.paths.setdefault(
            (self._path, tag, attr_words, is_hidden), child
        )
        self._open_tags[tag] += 1

    def _leave(self) -> str:
        self.end_block()
        tag, self._path = self._path.tag, self._path.parent
        self._open_tags[tag] -= 1
        self._in_link &= tag in _NON_TEXT_TAGS
        return tag


def _propagate_boilerplate(paths: list[_TagPath]) -> None:
    """Propagate the boilerplate flag to descendants, exempting wrappers of the headline and most of the page text."""
    subtree_lengths = {path: path.length for path in paths}
    headline_paths = {path for path in paths if path.tag in ("h1", "main")}
    for path in reversed(paths[1:]):
        subtree_lengths[path.parent] += 0 if path.tag == "h1" else subtree_lengths[path]
        if path in headline_paths:
            headline_paths.add(path.parent)
    for path in paths[1:]:
        is_wrapper = (
            path in headline_paths
            and path.tag != "header"
            and 2 * subtree_lengths[path] > subtree_lengths[paths[0]]
        )
        path.is_furniture = path.parent.is_furniture or (
            path.is_furniture and not is_wrapper
        )


def _mark_headline_containers(paths: list[_TagPath]) -> None:
    """Set `has_headline` on each headline's nearest enclosing container and its descendants."""
    for path in paths:
        if path.tag == "h1" and not path.is_furniture:
            while path.parent and path.tag not in _CONTAINER_TAGS:
                path = path.parent
            path.has_headline = True
    for path in paths[1:]:
        path.has_headline |= path.parent.has_headline


def _fused_score(path: _TagPath) -> float:
    """Return the geometric mean of total and per-block length and punctuation, boosted by article and headline hints."""
    if not path.n_blocks or path.is_furniture:
        return 0.0
    length = path.length
    punctuation = path.punctuation + 1
    text_ratio = length / path.n_blocks
    punctuation_ratio = punctuation / path.n_blocks
    weight = _HINT_WEIGHT ** (path.in_article + path.has_headline)
    return weight * (length * text_ratio * punctuation * punctuation_ratio) ** 0.25


def _smoothing_factor(path: _TagPath) -> float:
    if path.tag in ("article", "main") or (
        path.tag in _CONTAINER_TAGS and path.parent.parent is None
    ):
        return _BORDER_STEP
    return (
        _CONTAINER_STEP
        if path.tag in _CONTAINER_TAGS and not path.in_article
        else _TEXT_STEP
    )


def _smooth_scores(paths: list[_TagPath]) -> None:
    """Propagate decayed scores bottom-up and then top-down, keeping the maximum at each path."""
    for path in reversed(paths[1:]):
        path.parent.score = max(path.parent.score, path.score * _smoothing_factor(path))
    for path in paths[1:]:
        path.score = max(path.score, path.parent.score * _smoothing_factor(path))


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Return newline-separated blocks from paths scoring at least `threshold` times the page's highest score.

    Link-heavy blocks are dropped if they make up the majority of the blocks on their path.
    """
    parser = _BlockParser()
    parser.feed(_OVERLONG_CHARREF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    parser.end_block()
    paths = list(parser.paths.values())
    _propagate_boilerplate(paths)
    _mark_headline_containers(paths)
    for path in paths:
        path.score = _fused_score(path)
    _smooth_scores(paths)
    min_score = threshold * max(path.score for path in paths)
    return "\n".join(
        text
        for path, text, is_link_heavy in parser.blocks
        if path.score >= min_score
        and not path.is_furniture
        and not (is_link_heavy and path.n_link_blocks > path.n_blocks)
    )


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add the main `text` and its `n_chars` from each page's full `html`, in one pass without a shuffle.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    with newlines. A `<br>` also ends a block. Malformed markup is parsed on a best-effort basis. Null,
    empty and boilerplate-only pages produce empty text, and tied paths are all kept. Every row is
    preserved, including duplicates and rows with nulls. Output columns replace existing columns with
    the same name.
    """

    def extract_batch(html_docs: Iterable[bytes]) -> Iterator[str]:
        return (
            extract_page_text(html.decode(errors="replace"), threshold)
            for html in html_docs
        )

    extracted = pages.withColumn("text", map_bytes(extract_batch, "html", "string"))
    return extracted.withColumn("n_chars", F.length("text").cast("long"))
