"""Parse an HTML page into leaf blocks: runs of text uninterrupted by block-level tags."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags, grouped by how they affect text flow.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav "
    "ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Maps a start tag to the open elements it implicitly closes, as in ``<li>one<li>two``. Any
# block-level tag also closes an open paragraph.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Maps each page region to the keywords that indicate it in a tag, class, id or role.
REGION_KEYWORDS = {
    "advert": "ad ads adv advert adverts advertisement advertising adsbygoogle promo promoted "
    "promotion sponsor sponsored",
    "comments": "comment comments discussion disqus feedback replies reply respond responses",
    "content": "article articlebody body content entry main post prose story text",
    "footer": "colophon contentinfo copyright foot footer ftr legal",
    "form": "form login newsletter search signin signup subscribe subscription",
    "header": "banner brand hdr header logo masthead topbar",
    "menu": "breadcrumb breadcrumbs crumbs menu nav navbar navigation pager pagination toolbar",
    "notice": "alert consent cookie cookies dialog gdpr hidden modal notice overlay paywall popup",
    "sidebar": "aside complementary popular rail recommended related share sharing side sidebar "
    "social tags teaser trending widget",
}
REGION_BY_KEYWORD = {
    word: region for region, words in REGION_KEYWORDS.items() for word in words.split()
}
MARKUP_START = re.compile("<[A-Za-z/!?]")
NAME_WORDS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# Python rejects integer strings with thousands of digits, so numeric entities are truncated.
# Eight digits already exceed the largest code point.
OVERLONG_ENTITY = re.compile("&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the blocks in ``[first_block, end_block)``.

    ``regions`` are inferred from its own tag and attributes. Among the element and its ancestors,
    ``block`` is the nearest block-level element, ``named`` is the nearest with any regions, and
    ``tags`` is the set of block-level tags.
    """

    tag: str
    parent: Element | None = None
    block: Element | None = None
    named: Element | None = None
    tags: frozenset[str] = frozenset()
    regions: frozenset[str] = frozenset()
    first_block: int = 0
    end_block: int = 0


@dataclass(slots=True)
class Block:
    """A leaf text block. ``element`` is the innermost element containing all of ``text``."""

    text: str
    link_share: float
    element: Element


def leaf_blocks(html: str) -> list[Block]:
    """Return non-empty blocks in document order, with entities decoded and whitespace collapsed.

    Scripts, styles, comments and form controls are ignored. Unclosed and stray tags are tolerated.
    """
    parser = _BlockParser()
    parser.feed(OVERLONG_ENTITY.sub(r"&#\1", html))
    parser.close()
    return parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self):
        super().__init__()
        root = Element("")
        root.block = root
        self.blocks: list[Block] = []
        self._open, self._open_tags = [root], Counter()
        self._parts = []
        self._linked = 0
        self._textless = 0
        self._holder = root

    def handle_starttag(self, tag, attrs):
        if tag in BLOCK_TAGS and not self._textless:
            self._end_block()
            while (
                open_tag := self._open[-1].block.tag
            ) == "p" or open_tag in IMPLICITLY_CLOSED_BY.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag not in VOID_TAGS:
            self._open.append(
                _create_child(self._open[-1], tag, attrs, len(self.blocks))
            )
            self._open_tags[tag] += 1
            self._textless += tag in NON_TEXT_TAGS

    def handle_endtag(self, tag):
        if self._open_tags[tag]:
            while self._close_innermost() != tag:
                pass
        elif tag == "p" and not self._textless:
            self._end_block()

    def handle_data(self, data):
        if self._textless or (not self._parts and data.isspace()):
            return
        if not self._parts:
            self._holder = self._open[-1]
        self._parts.append(data)
        self._linked += len(data) if self._open_tags["a"] else 0

    def parse_marked_section(self, start, report=1):
        # The base class raises on unknown marked sections; treat them as comments, as browsers do.
        return self.parse_bogus_comment(start, report)

    def close(self):
        # The unparsed buffer may hold a truncated tag or comment, which must not become text.
        if not MARKUP_START.match(self.rawdata):
            super().close()
        self._end_block()
        while self._open:
            self._close_innermost()

    def _close_innermost(self) -> str:
        element = self._open.pop()
        if element.block is element and not self._textless:
            self._end_block()
        if self._holder is element:
            self._holder = element.parent
        element.end_block = len(self.blocks)
        self._open_tags[element.tag] -= 1
        self._textless -= element.tag in NON_TEXT_TAGS
        return element.tag

    def _end_block(self) -> None:
        raw_text = "".join(self._parts)
        if text := " ".join(raw_text.split()):
            self.blocks.append(
                Block(text, min(self._linked / len(raw_text.strip()), 1), self._holder)
            )
        self._parts, self._linked = [], 0


def _create_child(
    parent: Element, tag: str, attributes: list, first_block: int
) -> Element:
    regions = _infer_regions(tag, attributes)
    child = Element(
        tag, parent, parent.block, parent.named, parent.tags, regions, first_block
    )
    if regions:
        child.named = child
    if tag in BLOCK_TAGS:
        child.block, child.tags = child, parent.tags | {tag}
    return child


def _infer_regions(tag: str, attributes: list) -> frozenset[str]:
    if tag in ("html", "body") or not (attributes or tag in REGION_BY_KEYWORD):
        return frozenset()
    words = [tag]
    for name, value in attributes:
        if name in ("class", "id", "role", "itemprop"):
            words += map(str.lower, NAME_WORDS.findall(value or ""))
        elif name == "hidden" or (name == "style" and HIDDEN_STYLE.search(value or "")):
            words.append("hidden")
    return frozenset(
        REGION_BY_KEYWORD[word] for word in words if word in REGION_BY_KEYWORD
    )
