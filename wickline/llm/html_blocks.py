"""Parse a web page into flat text blocks and compute their shallow features. Runs in linear time on any input."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field
from typing import NamedTuple

FEATURES = (
    "words",
    "link_density",
    "previous_words",
    "previous_link_density",
    "next_words",
    "next_link_density",
    "is_heading",
    "in_article",
    "in_furniture",
    "beside_article",
)

# HTML tags grouped by their role in text extraction.
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCK_TAGS = (
    _HEADING_TAGS
    | _BOILERPLATE_TAGS
    | frozenset(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure hgroup hr li main "
        "ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_IMPLICITLY_CLOSED_BY = {
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

# Keywords in a class, id or role attribute that indicate boilerplate or article content.
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored subscribe "
    "widget".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Classes with these prefixes describe an element's contents or topic rather than its role.
_MODIFIER_PREFIXES = ("category-", "has-", "no-", "tag-", "with-")
# Higher-ranked elements are more likely to contain the article. An article keyword match has rank 1.
_ARTICLE_RANKS = {"main": 2, "article": 3}

_MARKUP_PATTERN = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?|!--.*?(?:-->|\Z)|[!?/][^>]*+>?)""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Python rejects decimal integers with thousands of digits. Eight digits already exceed the largest code point.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass
class _BoilerplateRegion:
    """A candidate boilerplate element. Treated as a page wrapper if it contains the title and most of the text."""

    words: int = 0
    holds_title: bool = False


class _Element(NamedTuple):
    """An open element, including the state inherited from its ancestors."""

    tag: str = ""
    hidden: bool = False
    linked: bool = False
    heading: bool = False
    article_rank: int = 0
    region: _BoilerplateRegion | None = None
    article_header: bool = False


class _Block(NamedTuple):
    text: str
    words: int
    link_density: float
    within: _Element


@dataclass
class _BlockParser:
    blocks: list[_Block] = field(default_factory=list)
    open_elements: list[_Element] = field(default_factory=lambda: [_Element()])
    open_tags: Counter[str] = field(default_factory=Counter)
    pending: list[tuple[str, bool]] = field(default_factory=list)

    def text(self, raw: str) -> None:
        if raw and not self.open_elements[-1].hidden:
            decoded = (
                html.unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self.pending.append((decoded, self.open_elements[-1].linked))

    def start(self, tag: str, attributes: str) -> None:
        if tag == "br":
            self.text(" ")
        elif tag in _BLOCK_TAGS:
            self.end("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.open_elements[-1].tag, ()):
                self.end(self.open_elements[-1].tag)
        if tag not in _VOID_TAGS and not (tag != "a" and attributes.endswith("/")):
            self.open_elements.append(
                _parse_start_tag(tag, attributes, self.open_elements[-1])
            )
            self.open_tags[tag] += 1

    def end(self, tag: str) -> None:
        """Close the element and any unclosed descendants. An unmatched end tag closes no elements."""
        if tag in _BLOCK_TAGS:
            self.end_block()
        closed_tag = None if self.open_tags[tag] else tag
        while closed_tag != tag:
            closed_tag = self.open_elements.pop().tag
            self.open_tags[closed_tag] -= 1

    def end_block(self) -> None:
        if self.pending and (
            words := "".join(text for text, _ in self.pending).split()
        ):
            link_words = "".join(
                text for text, in_link in self.pending if in_link
            ).split()
            text = " ".join(words)
            element = self.open_elements[-1]
            self.blocks.append(
                _Block(
                    text,
                    len(words),
                    sum(map(len, link_words)) / (len(text) - len(words) + 1),
                    element,
                )
            )
            if element.region:
                element.region.words += len(words)
        self.pending.clear()


def extract_text_blocks(page: str) -> list[tuple]:
    """Return the page's visible blocks in order, each as a tuple of its text followed by its ``FEATURES`` values.

    Character references are decoded, and whitespace and line breaks within a block collapse to a single space.
    """
    blocks = _parse_blocks(page)
    total_words = sum(block.words for block in blocks)

    def is_boilerplate(element: _Element) -> bool:
        region = element.region
        in_boilerplate_region = region is not None and not (
            region.holds_title and 2 * region.words > total_words
        )
        return in_boilerplate_region or (element.article_header and not element.heading)

    boilerplate_mask = [is_boilerplate(block.within) for block in blocks]
    max_rank = max(
        (
            block.within.article_rank
            for block, excluded in zip(blocks, boilerplate_mask)
            if not excluded
        ),
        default=0,
    )
    padded_stats = [
        (0, 0.0),
        *((block.words, block.link_density) for block in blocks),
        (0, 0.0),
    ]
    feature_rows = []
    for i, (text, _, _, element) in enumerate(blocks):
        rank = element.article_rank
        layout_flags = (
            element.heading,
            0 < rank == max_rank,
            boilerplate_mask[i],
            rank < max_rank,
        )
        feature_rows.append(
            (
                text,
                *padded_stats[i + 1],
                *padded_stats[i],
                *padded_stats[i + 2],
                *map(int, layout_flags),
            )
        )
    return feature_rows


def _parse_blocks(page: str) -> list[_Block]:
    parser, position = _BlockParser(), 0
    while markup_match := _MARKUP_PATTERN.search(page, position):
        parser.text(page[position : markup_match.start()])
        position = markup_match.end()
        closing_slash, tag, attributes = markup_match.groups("")
        tag = tag.lower()
        if closing_slash:
            parser.end(tag)
        elif tag in _RAW_TEXT_TAGS and not attributes.endswith("/"):
            end_match = re.compile(rf"</{tag}(?=[\s/>])", re.IGNORECASE).search(
                page, position
            )
            position = end_match.start() if end_match else len(page)
        elif tag:
            parser.start(tag, attributes)
    parser.text(page[position:])
    parser.end_block()
    return parser.blocks


def _parse_start_tag(tag: str, raw_attributes: str, parent: _Element) -> _Element:
    attributes = {
        name: value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(raw_attributes.lower())
    }
    hidden = (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
    keywords = (
        _extract_hint_keywords(attributes)
        if attributes and tag in _BLOCK_TAGS and tag != "body"
        else frozenset()
    )
    rank = _ARTICLE_RANKS.get(tag, int(not keywords.isdisjoint(_ARTICLE_KEYWORDS)))
    # A heading's id is derived from its text, so it is not a layout hint.
    boilerplate_hints = (
        frozenset()
        if tag in _HEADING_TAGS
        else (keywords & _BOILERPLATE_KEYWORDS) | (_BOILERPLATE_TAGS & {tag})
    )
    is_article_header = boilerplate_hints == {"header"} and parent.article_rank > 0
    region = (
        _BoilerplateRegion()
        if boilerplate_hints and not is_article_header
        else parent.region
    )
    if region and tag in ("h1", "main"):
        region.holds_title = True
    return _Element(
        tag,
        parent.hidden or hidden,
        parent.linked or (tag == "a" and "href" in attributes),
        tag in _HEADING_TAGS or (parent.heading and tag not in _BLOCK_TAGS),
        max(parent.article_rank, rank),
        region,
        parent.article_header or is_article_header,
    )


def _extract_hint_keywords(attributes: dict[str, str]) -> frozenset[str]:
    names = " ".join(
        attributes.get(name, "") for name in ("class", "id", "role")
    ).split()
    return frozenset(
        word
        for name in names
        if not name.startswith(_MODIFIER_PREFIXES)
        for word in re.findall("[a-z]+", name)
    )
