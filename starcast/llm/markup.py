"""Split a web page into text lines, one per block, using the standard streaming HTML parser.

Each line records its tag count and enclosing block element. Each element records a content hint
derived from its tag, class, id and role. Selecting the main content is left to the caller.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from functools import lru_cache
from html.parser import HTMLParser


def _parse_name_set(names: str) -> frozenset[str]:
    return frozenset(names.split())


# HTML tag categories.
VOID_TAGS = _parse_name_set(
    "area base br col embed hr img input link meta param source track wbr"
)
NON_CONTENT_TAGS = _parse_name_set(
    "audio button canvas iframe noscript object script select style svg template textarea title"
    " video"
)
HEADING_TAGS = _parse_name_set("h1 h2 h3 h4 h5 h6")
CONTENT_TAGS = HEADING_TAGS | _parse_name_set(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre section"
    " summary table tbody tfoot th thead tr ul"
)
FURNITURE = _parse_name_set("aside dialog footer form menu nav")
ROOT_TAGS = _parse_name_set("#page body html")
ARTICLE_TAGS = _parse_name_set("article main")
BLOCK_TAGS = (
    CONTENT_TAGS
    | FURNITURE
    | ROOT_TAGS
    | ARTICLE_TAGS
    | _parse_name_set("br center div fieldset header hr legend td")
)
# Maps a start tag to the open elements it implicitly closes when their end tags are omitted.
IMPLIED_END_TAGS = {
    "a": ("a",),
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Words in a class, id or role that indicate boilerplate.
BOILERPLATE_WORDS = _parse_name_set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments"
    " complementary consent contentinfo footer masthead nav navbar newsletter pagination popup"
    " promo sidebar sponsored widget"
)
# Words that may indicate either boilerplate or a topic, as in `share-price` or `related-work`.
AMBIGUOUS_WORDS = _parse_name_set(
    "alert cookie cookies copyright dialog header menu modal navigation notice related replies"
    " reply share social sponsor subscribe"
)
# Words that only describe position or structure, and so do not count as topic words.
LAYOUT_WORDS = _parse_name_set(
    "area article articles bar block body bottom box btn button buttons container content entry"
    " form icon icons inner item items left link links list main media message page panel post"
    " posts primary reader right section side site slot stories text this thread tools top unit"
    " user wrap wrapper"
)
# Words that mark a name as a phrase, as in `comment-on-results`, rather than a page component.
CONNECTIVE_WORDS = _parse_name_set("about against and of on the versus")
# A class such as `has-sidebar` or `tag-social` describes the content and is not boilerplate.
DESCRIPTIVE_CLASS_PATTERN = re.compile(r"(?:^|[-_])(?:has|with|no|tag|category)[-_]")
NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# The parser raises an error on a decimal character reference that is too long to convert.
OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#[0-9]{600,};?")
MARKUP_START_PATTERN = re.compile(r"<[A-Za-z/!?]")


class ContentHint(IntEnum):
    """Boilerplate hint from an element's tag and attributes. HEADER may be page- or article-level."""

    NONE = 0
    DOUBTFUL = 1
    HEADER = 2
    FURNITURE = 3


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element, with the range of lines it spans and the state inherited from its ancestors.

    `block` is the nearest enclosing block element, and `box` the nearest not in `CONTENT_TAGS`.
    `region` is left for the caller to populate.
    """

    tag: str
    parent: Element | None = None
    classes: str = ""
    depth: int = 0
    first: int = 0
    end: int = 0
    unseen: bool = False
    linked: bool = False
    hint: ContentHint = ContentHint.NONE
    block: Element | None = None
    box: Element | None = None
    region: Element | None = None


@dataclass(slots=True)
class Line:
    """The text of one block, with its non-link character count and tag count.

    `labelled` is true if all of its text is inside inline elements marked as boilerplate.
    """

    text: str
    unlinked: int
    tags: int
    block: Element
    labelled: bool

    @property
    def is_links(self) -> bool:
        return 4 * self.unlinked < len(self.text)


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page and return its text lines and block elements in document order."""
    parser = _LineParser()
    parser.feed(OVERLONG_CHAR_REF_PATTERN.sub("\N{REPLACEMENT CHARACTER}", html))
    parser.close()
    return parser.lines, parser.elements


class _LineParser(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self._top = Element("#page")
        self._top.block = self._top.box = self._top
        self.lines: list[Line] = []
        self.elements = [self._top]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags = self._unlinked = self._unlabelled = 0

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._top.unseen:
            self._end_line()
            if tag != "br" and self._top.block.tag == "p":
                self._close("p")
        while self._top.tag in IMPLIED_END_TAGS.get(tag, ()):
            self._close(self._top.tag)
        self._tags = 1 if tag == "body" else self._tags + (not self._top.unseen)
        if tag in VOID_TAGS:
            return
        parent = self._top
        attributes = {name: value or "" for name, value in attrs}
        element = Element(
            tag, parent, attributes.get("class", ""), parent.depth + 1, len(self.lines)
        )
        element.linked = parent.linked or (tag == "a" and "href" in attributes)
        element.unseen = (
            parent.unseen or tag in NON_CONTENT_TAGS or _is_hidden(attributes)
        )
        element.block = element if tag in BLOCK_TAGS else parent.block
        element.box = (
            element if tag in BLOCK_TAGS and tag not in CONTENT_TAGS else parent.box
        )
        # Ignore attributes in code blocks, where a class such as `comment` is syntax highlighting.
        element.hint = _classify_element(
            tag, {} if self._open["pre"] or self._open["code"] else attributes
        )
        if tag in BLOCK_TAGS:
            self.elements.append(element)
        elif parent is not parent.block:
            element.hint = max(element.hint, parent.hint)
        self._top = element
        self._open[tag] += 1

    def handle_endtag(self, tag):
        self._tags += not self._top.unseen
        if tag in BLOCK_TAGS and not self._top.unseen:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data):
        top = self._top
        if not top.unseen:
            self._pieces.append(data)
            length = len(data.strip())
            self._unlinked += 0 if top.linked else length
            self._unlabelled += (
                length if top is top.block or top.hint < ContentHint.FURNITURE else 0
            )

    def parse_marked_section(self, i, report=True):
        """Skip `<![...>` as browsers do. The inherited method raises on unknown keywords."""
        return self.parse_bogus_comment(i)

    def close(self):
        """Finish parsing, discarding a truncated tag or comment instead of emitting it as text."""
        if MARKUP_START_PATTERN.match(self.rawdata):
            self.rawdata = ""
        super().close()
        self._close("#page")

    def _close(self, tag: str) -> None:
        while True:
            element = self._top
            if element.block is element and not element.unseen:
                self._end_line()
            element.end = len(self.lines)
            self._open[element.tag] -= 1
            self._top = element.parent
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            is_boilerplate = not self._unlabelled
            self.lines.append(
                Line(text, self._unlinked, self._tags, self._top.block, is_boilerplate)
            )
            self._tags = 0
        self._pieces, self._unlinked, self._unlabelled = [], 0, 0


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or (
        "style" in attributes and bool(HIDDEN_STYLE_PATTERN.search(attributes["style"]))
    )


def _classify_element(tag: str, attributes: dict[str, str]) -> ContentHint:
    hint = (
        ContentHint.FURNITURE
        if tag in FURNITURE
        else ContentHint.HEADER if tag == "header" else ContentHint.NONE
    )
    if not attributes or tag in ROOT_TAGS or tag == "main":
        return hint
    # The id of a heading or section is usually a slug of the heading text.
    for attribute in (
        ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    ):
        for name in attributes.get(attribute, "").split():
            hint = max(hint, _classify_name(name, attribute == "id", tag == "section"))
    return hint


@lru_cache(maxsize=4096)
def _classify_name(name: str, is_id: bool, of_section: bool) -> ContentHint:
    words = {word.lower() for word in NAME_TOKEN_PATTERN.findall(name)} - LAYOUT_WORDS
    boilerplate = words & BOILERPLATE_WORDS
    ambiguous = words & AMBIGUOUS_WORDS
    if not (boilerplate or ambiguous) or DESCRIPTIVE_CLASS_PATTERN.search(name):
        return ContentHint.NONE
    if words == {"header"}:
        return ContentHint.HEADER
    has_topic = bool(words - boilerplate - ambiguous - CONNECTIVE_WORDS)
    may_be_phrase = is_id or not words.isdisjoint(CONNECTIVE_WORDS)
    is_uncertain = (
        may_be_phrase and has_topic
        if boilerplate
        else has_topic or (is_id and of_section)
    )
    return ContentHint.DOUBTFUL if is_uncertain else ContentHint.FURNITURE
