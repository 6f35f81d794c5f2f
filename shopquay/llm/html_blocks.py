"""Parse HTML into leaf blocks: the text between block-level tags, with its position in the tree.

The parser runs in linear time and accepts any input. Unclosed tags are closed as in a browser.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

FURNITURE = "furniture"
ARTICLE = "article"
CONTENT = "content"

# HTML elements grouped by rendering behaviour.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_INVISIBLE_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
# Maps each start tag to the open elements it implicitly closes.
_IMPLICIT_CLOSE_RULES = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags and class, id or role keywords used to classify page sections.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav select".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert aside banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr header login masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo recommended related replies reply share "
    "sharing side sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
_CONTENT_WORDS = frozenset("article content entry main post prose story".split())
_STATE_PREFIXES = frozenset("category has is no tag with without".split())

_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?""",
    re.DOTALL,
)
_INVISIBLE_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _INVISIBLE_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_MAX_CACHED_CHARS = 512


@dataclass(eq=False, slots=True)
class Element:
    """An element that starts a new text block. ``mark`` is the zone inferred from its markup."""

    tag: str
    mark: str | None
    parent: Element | None
    in_link: bool = False
    open_inline: dict[str, int] = field(default_factory=dict)


@dataclass(slots=True)
class Block:
    """A span of ``text`` directly inside an ``element``, with its link density."""

    text: str
    element: Element
    link_share: float


class Page:
    """A parsed page, with ``blocks`` in document order and ``elements`` ordered parents first."""

    def __init__(self, html: str) -> None:
        self.blocks: list[Block] = []
        self.elements = [Element("html", None, None)]
        self._top = self.elements[0]
        self._open = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        pos = 0
        while markup := _MARKUP_PATTERN.search(html, pos):
            if markup.start() > pos:
                self._text(html[pos : markup.start()])
            closing, tag, attributes = markup.groups("")
            pos, tag = markup.end(), tag.lower()
            if closing:
                self._end(tag)
            elif tag in _INVISIBLE_END_TAG_PATTERNS:
                if not attributes.endswith("/"):
                    pos = _INVISIBLE_END_TAG_PATTERNS[tag].search(html, pos).end()
            elif tag:
                self._start(tag, attributes)
        self._text(html[pos:])
        self._flush()

    def _text(self, raw: str) -> None:
        text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw)) if "&" in raw else raw
        self._pieces.append(text)
        if self._in_link():
            self._linked += len(text.strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _VOID_TAGS:
            self._pieces.append(" " if tag in ("br", "hr") else "")
            return
        zone = (_cached_mark if len(attributes) < _MAX_CACHED_CHARS else _mark)(
            tag, attributes
        )
        if tag not in BLOCK_TAGS and zone != FURNITURE:
            self._top.open_inline[tag] = (
                1 if tag == "a" else self._top.open_inline.get(tag, 0) + 1
            )
            return
        self._flush()
        while tag in BLOCK_TAGS and self._top.tag in (
            "p",
            *_IMPLICIT_CLOSE_RULES.get(tag, ()),
        ):
            self._pop()
        self._top = Element(tag, zone, self._top, self._in_link() or tag == "a")
        self._open[tag] += 1
        self.elements.append(self._top)

    def _end(self, tag: str) -> None:
        if self._top.open_inline.get(tag):
            self._top.open_inline[tag] -= 1
        elif self._open[tag]:
            self._flush()
            while self._pop() != tag:
                pass
        elif tag in BLOCK_TAGS:
            self._flush()

    def _pop(self) -> str:
        tag, self._top = self._top.tag, self._top.parent
        self._open[tag] -= 1
        return tag

    def _in_link(self) -> bool:
        return self._top.in_link or bool(self._top.open_inline.get("a"))

    def _flush(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.blocks.append(
                    Block(text, self._top, min(self._linked / len(text), 1))
                )
            self._pieces, self._linked = [], 0


def _mark(tag: str, attributes: str) -> str | None:
    """Infer an element's zone from its tag and attributes. Hidden elements are boilerplate."""
    if tag in ("html", "body"):
        return None
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    names = " ".join(
        attrs.get(name, "") for name in ("class", "id", "role", "itemprop")
    ).split()
    tokenized = (
        re.findall("[a-z]+", re.sub("(?<=[a-z])(?=[A-Z])", " ", n).lower())
        for n in names
    )
    words = {
        word
        for tokens in tokenized
        if _STATE_PREFIXES.isdisjoint(tokens[:1])
        for word in tokens
    }
    is_hidden = "hidden" in attrs or re.search(
        r"display\s*:\s*none", attrs.get("style", "")
    )
    if is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_WORDS:
        return FURNITURE
    if tag == "article":
        return ARTICLE
    return CONTENT if tag == "main" or words & _CONTENT_WORDS else None


_cached_mark = lru_cache(maxsize=1 << 12)(_mark)
