"""Parse HTML pages into visible text blocks annotated with structural metadata."""

from __future__ import annotations

import pickle
import re
import zlib
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard

from rollbook.llm.batches import list_sizes, sizes_to_offsets, sizes_to_parent_indices

# The zone of a block: boilerplate, plain body content, inside <main>, inside the innermost
# element containing the title and most of the content, or inside the main <article>.
FURNITURE, BODY, MAIN, TITLED, ARTICLE = range(5)

BLOCKS_TYPE = pa.list_(
    pa.struct(
        {
            "text": pa.string(),
            "slot": pa.int64(),
            "zone": pa.int8(),
            "is_title": pa.bool_(),
        }
    )
)

_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    """audio button canvas iframe noscript object script select style svg template textarea title
    video""".split()
)
_SIBLING_CLOSED_TAGS = frozenset("dd dt li td th".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# A class, id or role marks boilerplate if it has one of these words and the rest are layout words.
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer header masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies share sidebar social
    sponsor sponsored subscribe widget""".split()
)
_LAYOUT_WORDS = frozenset(
    """area article articles author bar block body bottom box button buttons container content entry
    form global icons inline inner item items label left link links list main media meta mobile
    outer page panel post posts primary reader right secondary section signup site slot stories
    story text thread tools top unit user wrap wrapper""".split()
)
# These words distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_LONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# Matches a tag (capturing its name and attributes), a comment, or other markup that browsers treat
# as a comment. A page may be truncated inside any of them.
_MARKUP = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?: [^=>]++ | =\s*+"[^"]*+" | =\s*+'[^']*+' | = )*+)
           | !(?=--) .*? (?:--!?(?=>)|\Z)
           | [!?/] [^>]*+ )
        (?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?|(/)\Z"""
)
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}\b|\Z", re.IGNORECASE) for tag in ("script", "style")
}


def parse_pages(documents: pa.Array) -> pa.Array:
    """Parse each page into a serialized, compressed `BLOCKS_TYPE` value.

    Character references are decoded and whitespace is collapsed. A block's `slot` is a hash of its
    enclosing tags and classes, so it is stable across pages with the same layout. Unclosed and
    unmatched tags are tolerated, and a null page has no blocks.
    """
    pages, compressor = [], zstandard.ZstdCompressor()
    for html in documents.cast(pa.binary()).fill_null(b"").to_pylist():
        reader = _BlockReader()
        reader.read(html.decode("utf-8-sig", "replace"))
        pages.append(compressor.compress(pickle.dumps(reader.blocks())))
    return pa.array(pages, pa.binary())


def unpack_pages(packed: pa.Array) -> pa.ListArray:
    """Deserialize the output of `parse_pages` into a `BLOCKS_TYPE` array."""
    decompress = zstandard.ZstdDecompressor().decompress
    return pa.array(
        [pickle.loads(decompress(page)) for page in packed.to_pylist()], BLOCKS_TYPE
    )


def select_main_texts(pages: pa.ListArray) -> pa.Array:
    """Join each page's blocks from the innermost zone with the title or >= 25% of the content."""
    blocks = pages.flatten()
    page_indices = sizes_to_parent_indices(list_sizes(pages))
    sizes = pc.utf8_length(blocks.field("text")).to_numpy()
    zones = np.where(sizes > 0, blocks.field("zone").to_numpy(), FURNITURE)
    is_title = blocks.field("is_title").to_numpy(zero_copy_only=False)

    def sum_in_zone(zone: int, values: np.ndarray) -> np.ndarray:
        return np.bincount(page_indices, values * (zones >= zone), len(pages))

    selected_zones = np.full(len(pages), BODY)
    for zone in (MAIN, TITLED, ARTICLE):
        has_enough_text = 4 * sum_in_zone(zone, sizes) >= sum_in_zone(BODY, sizes)
        selected_zones[has_enough_text | (sum_in_zone(zone, is_title) > 0)] = zone
    is_selected = zones >= selected_zones[page_indices]
    offsets = sizes_to_offsets(
        np.bincount(page_indices[is_selected], minlength=len(pages))
    )
    selected_texts = pa.ListArray.from_arrays(
        offsets, blocks.field("text").filter(is_selected)
    )
    return pc.binary_join(selected_texts, "\n\n")


@dataclass
class _BoilerplateRegion:
    """A candidate boilerplate element, which may turn out to wrap the whole article."""

    characters: int = 0
    has_landmark: bool = False


@dataclass(slots=True)
class _Element:
    """An open element. `muted` marks inline boilerplate, whose text is excluded from its block."""

    tag: str = ""
    block_tag: str = ""
    slot: int = 0
    zone: int = BODY
    region: _BoilerplateRegion | None = None
    article: object = None
    unseen: bool = False
    in_link: bool = False
    in_code: bool = False
    muted: bool = False
    first_block: int = 0


@dataclass
class _Block:
    text: str
    element: _Element
    mostly_links: bool

    @property
    def is_title(self) -> bool:
        return self.element.block_tag == "h1"

    def marked_zone(self, page_chars: int) -> int:
        region = self.element.region
        zone = self.element.zone
        if region and not (region.has_landmark and 2 * region.characters > page_chars):
            return FURNITURE
        return (
            FURNITURE
            if self.mostly_links and zone != ARTICLE and not self.is_title
            else zone
        )


class _BlockReader:
    def __init__(self) -> None:
        self._stack = [_Element()]
        self._open = Counter()
        self._parts: list[str] = []
        self._linked = 0
        self._after_break = False
        self._found: list[_Block] = []
        self._last_title = -1
        self._titled_spans: list[range] = []

    def read(self, html: str) -> None:
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if pos < markup.start():
                self._add_text(html[pos : markup.start()])
            pos, (is_end_tag, name, attr_text) = markup.end(), markup.groups()
            if is_end_tag:
                self._close(name.lower())
            elif name:
                tag = name.lower()
                attributes = _parse_attributes(attr_text) if attr_text else {}
                self._start(tag, attributes)
                if "/" in attributes:
                    self._close(tag)
                elif tag in _RAW_TEXT_END:
                    pos = _RAW_TEXT_END[tag].search(html, pos).start()
        self._add_text(html[pos:])

    def blocks(self) -> list[tuple[str, int, int, bool]]:
        self._end_block()
        page_chars = sum(len(block.text) for block in self._found)
        zones = [block.marked_zone(page_chars) for block in self._found]
        allowed_articles = (None, self._main_article(zones))
        zones = [
            zone if block.element.article in allowed_articles else FURNITURE
            for block, zone in zip(self._found, zones)
        ]
        for i in self._titled_span(zones):
            if zones[i] != FURNITURE:
                zones[i] = max(zones[i], TITLED)
        return [
            (block.text, block.element.slot, zone, block.is_title)
            for block, zone in zip(self._found, zones)
        ]

    def _start(self, tag: str, attributes: dict[str, str]) -> None:
        if not self._stack[-1].unseen:
            if tag in _BLOCK_TAGS:
                self._end_block()
                self._close("p")
                if {tag, self._stack[-1].block_tag} <= _SIBLING_CLOSED_TAGS:
                    self._close(self._stack[-1].block_tag)
            elif tag == "br":
                self._line_break()
        if tag not in _VOID_TAGS:
            self._stack.append(_create_child(self._stack[-1], tag, attributes))
            self._stack[-1].first_block = len(self._found)
            self._open[tag] += 1

    def _add_text(self, text: str) -> None:
        element = self._stack[-1]
        if element.unseen or element.muted:
            return
        if "&" in text:
            # Truncate long numeric references: eight digits already exceed the Unicode range,
            # and thousands would exceed the digit limit of `int`.
            text = unescape(_LONG_CHAR_REF.sub(r"&#\1", text))
        self._parts.append(text)
        self._linked += len(text.strip()) * element.in_link
        self._after_break &= text.isspace()

    def _main_article(self, zones: list[int]) -> object:
        """Return the longest article, preferring those with a title. The others are teasers."""
        sizes, titled_articles = Counter(), set()
        for block, zone in zip(self._found, zones):
            if zone == ARTICLE:
                sizes[block.element.article] += len(block.text)
                if block.is_title:
                    titled_articles.add(block.element.article)
        return max(
            sizes,
            key=lambda article: (article in titled_articles, sizes[article]),
            default=None,
        )

    def _titled_span(self, zones: list[int]) -> range:
        """Return the block range of the innermost element with a title and > 2/3 of other text."""
        sizes = (
            len(block.text) * (zone != FURNITURE and not block.is_title)
            for block, zone in zip(self._found, zones)
        )
        prefix_sums = list(accumulate(sizes, initial=0))
        candidates = (
            span
            for span in self._titled_spans
            if 3 * (prefix_sums[span.stop] - prefix_sums[span.start])
            > 2 * prefix_sums[-1]
        )
        return min(candidates, key=len, default=range(0))

    def _line_break(self) -> None:
        """Treat a single <br> as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._parts.append(" ")
        self._after_break = True

    def _close(self, tag: str) -> None:
        """Close the innermost `tag`, if one is open, and everything inside it."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            if self._stack[-1].tag in _BLOCK_TAGS and not self._stack[-1].unseen:
                self._end_block()
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.first_block <= self._last_title:
                self._titled_spans.append(range(closed.first_block, len(self._found)))

    def _end_block(self) -> None:
        if self._parts and (text := " ".join("".join(self._parts).split())):
            block = _Block(text, self._stack[-1], 3 * self._linked > 2 * len(text))
            if block.is_title:
                self._last_title = len(self._found)
            if block.element.region:
                block.element.region.characters += len(text)
            self._found.append(block)
        self._parts, self._linked = [], 0


def _parse_attributes(text: str) -> dict[str, str]:
    """Parse attributes into a name-to-value dict. A self-closing tag also gets the key '/'."""
    matches = reversed(_ATTRIBUTE.findall(text))
    return {name.lower() or slash: "".join(value) for name, *value, slash in matches}


def _create_child(parent: _Element, tag: str, attributes: dict[str, str]) -> _Element:
    style = attributes.get("style")
    hidden = "hidden" in attributes or bool(style and _HIDDEN_STYLE.search(style))
    child = _Element(
        tag, parent.block_tag, parent.slot, parent.zone, parent.region, parent.article
    )
    child.unseen = (
        parent.unseen
        or tag in _NON_CONTENT_TAGS
        or (hidden and tag not in ("html", "body"))
    )
    child.in_link = parent.in_link or (tag == "a" and "href" in attributes)
    child.in_code = parent.in_code or tag in ("code", "pre")
    if child.unseen or tag == "html":
        return child

    classes = attributes.get("class", "")
    role = attributes.get("role", "")
    # Ignore the ids of headings and inline elements, which are anchors derived from their text.
    use_id = tag in _BLOCK_TAGS and tag not in _HEADINGS
    hints = _find_boilerplate_words(
        classes, role, attributes.get("id", "") if use_id else ""
    )
    if tag not in _BLOCK_TAGS:
        # Inside code, classes such as `comment` are only syntax highlighting.
        child.muted = parent.muted or (bool(hints) and not child.in_code)
        return child

    words = _split_name_words(classes)
    child.block_tag = tag
    child.slot = zlib.crc32(" ".join([tag, *words]).encode(), parent.slot)
    hints |= _BOILERPLATE_TAGS & {tag}
    is_article = "article" in (tag, role)
    if is_article and parent.zone != ARTICLE:
        child.zone, child.article = ARTICLE, object()
    elif "main" in (tag, role):
        child.zone, hints = max(parent.zone, MAIN), frozenset()
    if parent.zone != BODY or _ARTICLE_WORDS.intersection(words):
        hints -= {"header"}
    # Treat a nested article as a user comment.
    if (
        hints or parent.muted or (is_article and parent.zone == ARTICLE)
    ) and tag != "body":
        child.region = _BoilerplateRegion()
    if child.region and tag in ("h1", "main"):
        child.region.has_landmark = True
    return child


@lru_cache(1 << 12)
def _find_boilerplate_words(*attributes: str) -> frozenset[str]:
    """Return the boilerplate words of fully matching names, e.g. ad-slot but not related-work."""
    word_sets = (
        set(_split_name_words(name)) - _LAYOUT_WORDS
        for name in " ".join(attributes).split()
    )
    return frozenset().union(
        *(words for words in word_sets if words <= _BOILERPLATE_WORDS)
    )


@lru_cache(1 << 12)
def _split_name_words(names: str) -> tuple[str, ...]:
    return tuple(word.lower() for word in _NAME_WORD.findall(names))
