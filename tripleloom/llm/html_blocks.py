"""Parse possibly malformed HTML into a tree of block elements with text nodes as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html.parser import HTMLParser

TEXT = "#text"

# HTML elements grouped by layout behaviour. Any tag not listed is treated as inline.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog dir div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre search section summary table tbody td tfoot th thead tr ul".split()
)
_EMBEDDED_TAGS = frozenset(
    "audio button canvas datalist iframe noframes noscript object script select style svg template "
    "textarea title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_DOCUMENT_TAGS = frozenset({"html", "head", "body"})
HEADING_TAGS = frozenset({"h1", "h2", "h3", "h4", "h5", "h6"})
# Elements with optional end tags: maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert adverts advertisement banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sharing sidebar social sponsor sponsored "
    "subscribe widget".split()
)
# Words that describe position or layout rather than content. Ignored when classifying names.
_LAYOUT_WORDS = frozenset(
    "area articles bar block body bottom box btn button buttons column container form global icon "
    "icons inner item items left link links list main outer page panel post posts primary reader "
    "right secondary section site slot stories thread top unit user wrap wrapper".split()
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_STATE_PREFIX_PATTERN = re.compile(r"(?:has|with|no|tag|category)[-_]")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# int() rejects strings with thousands of digits, so long character references are truncated.
# Eight digits are enough to keep the value outside the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{20})0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly an element's markup indicates that it is boilerplate."""

    NONE = 0
    MENTIONED = 1
    """A class or id mixes a boilerplate keyword with other words, e.g. ``related-work``."""
    NAMED = 2
    """A class or id has only boilerplate and layout words, e.g. ``comments``, ``sidebar-left``."""
    DECLARED = 3
    """The tag or ARIA role marks the element as boilerplate."""


@dataclass(slots=True)
class Node:
    """A block element or a run of inline content. ``parent`` is an index into the node list."""

    tag: str
    parent: int
    hint: BoilerplateHint = BoilerplateHint.NONE
    text: str = ""
    link_chars: int = 0
    links: int = 0


def parse_block_tree(html: str) -> list[Node]:
    """Return the nodes in document order, starting with the body. Parents precede children."""
    builder = _TreeBuilder()
    builder.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html))
    builder.close()
    builder.end_text()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """An entry on the stack of open elements. Embedded content, such as SVG, creates no blocks.

    A label is an inline element with a boilerplate class or id, such as a share button. Its text
    is kept only if prose follows it.
    """

    tag: str
    block: int
    is_unseen: bool = False
    is_embedded: bool = False
    is_label: bool = False


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self.nodes = [Node("body", -1)]
        self._open = [_OpenElement("body", 0)]
        self._depth = Counter()
        self._pieces = []
        self._link_pieces = []
        self._links = 0
        self._prose_end = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in _VOID_TAGS:
            return self._void(tag)
        if tag in _DOCUMENT_TAGS:
            return
        is_block = tag in _BLOCK_TAGS and not self._open[-1].is_embedded
        if is_block:
            tags_to_close = ("p", *_IMPLICITLY_CLOSED_TAGS.get(tag, ()))
            while (
                current_tag := self.nodes[self._open[-1].block].tag
            ) in tags_to_close:
                self.handle_endtag(current_tag)
            self.end_text()
        elif tag == "a":
            self.handle_endtag(tag)
            self._links += 1
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hint = self._hint(tag, attributes)
        element = _OpenElement(
            tag, parent.block, is_embedded=parent.is_embedded or tag in _EMBEDDED_TAGS
        )
        element.is_unseen = (
            parent.is_unseen or element.is_embedded or _is_hidden(attributes)
        )
        element.is_label = parent.is_label and tag not in ("article", "main")
        if is_block:
            element.block = len(self.nodes)
            self.nodes.append(Node(tag, parent.block, hint))
        elif hint >= BoilerplateHint.NAMED and self.nodes[parent.block].tag not in (
            *HEADING_TAGS,
            "pre",
        ):
            element.is_label = True
        self._depth[tag] += 1
        self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        if tag in HEADING_TAGS and not self._depth[tag]:
            tag = next(
                (heading for heading in sorted(HEADING_TAGS) if self._depth[heading]),
                tag,
            )
        if not self._depth[tag]:
            return
        while True:
            if self._open[-1].block != self._open[-2].block:
                self.end_text()
            closed_tag = self._open.pop().tag
            self._depth[closed_tag] -= 1
            if closed_tag == tag:
                return

    def handle_data(self, data: str) -> None:
        if not self._open[-1].is_unseen:
            self._pieces.append(data)
            self._after_break = self._after_break and data.isspace()
            if self._depth["a"]:
                self._link_pieces.append(data)
            if not self._open[-1].is_label and not data.isspace():
                self._prose_end = len(self._pieces)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse ``<![...`` as a comment, as HTML specifies. The base class may reject it."""
        return self.parse_bogus_comment(i, report)

    def end_text(self) -> None:
        if self._prose_end and (
            text := _collapse_whitespace(self._pieces[: self._prose_end])
        ):
            link_chars = min(len(_collapse_whitespace(self._link_pieces)), len(text))
            self.nodes.append(
                Node(
                    TEXT,
                    self._open[-1].block,
                    BoilerplateHint.NONE,
                    text,
                    link_chars,
                    self._links,
                )
            )
        self._pieces, self._link_pieces, self._links, self._prose_end = [], [], 0, 0

    def _void(self, tag: str) -> None:
        """Treat one ``<br>`` as whitespace. Two in a row, or an ``<hr>``, end the text node."""
        if tag == "hr" or tag == "br" and self._after_break:
            self.end_text()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _hint(self, tag: str, attributes: dict[str, str]) -> BoilerplateHint:
        # Exempt article headers, which hold the title, and heading names, which mirror their text.
        exempt_words = {"header"} if self._depth["article"] else set()
        role = attributes.get("role", "").lower()
        if (
            tag in _BOILERPLATE_TAGS
            and tag not in exempt_words
            or role in _BOILERPLATE_ROLES
        ):
            return BoilerplateHint.DECLARED
        if not attributes or tag in HEADING_TAGS:
            return BoilerplateHint.NONE
        names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
        return max(
            (_classify_name(name, exempt_words) for name in names),
            default=BoilerplateHint.NONE,
        )


def _classify_name(name: str, exempt_words: set[str]) -> BoilerplateHint:
    words = (
        {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
        - _LAYOUT_WORDS
        - exempt_words
    )
    if _STATE_PREFIX_PATTERN.match(name) or words.isdisjoint(_BOILERPLATE_WORDS):
        return BoilerplateHint.NONE
    return (
        BoilerplateHint.NAMED
        if words <= _BOILERPLATE_WORDS
        else BoilerplateHint.MENTIONED
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return bool(attributes) and (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )


def _collapse_whitespace(fragments: list[str]) -> str:
    return " ".join("".join(fragments).split())
