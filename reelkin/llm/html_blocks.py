"""Parse possibly malformed HTML into text blocks within a tree of block-level elements."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# HTML elements by category: block-level, void (no end tag), and non-content (not page text).
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset"
    " figcaption figure footer form header hgroup li main menu nav ol p pre section summary table"
    " tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist iframe label noscript object option select svg template"
    " video".split()
)
# Open elements that each start tag implicitly closes. Any block tag also closes a paragraph or heading.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(?P<raw>script|style|textarea|title)(?=[\s/>])[^>]*+>?(?P<inner>.*?)(?:</(?P=raw)\s*>|\Z)
      | <(?P<end>/?)(?P<tag>[a-z][^\s/>]*+)
         (?P<attributes>(?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Modifier classes such as "has-sidebar" or "category-social" do not describe the element's own role.
_QUALIFIER_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)(?:[-_]|(?=[A-Z]))\S+"
)
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``names`` holds the tokens of its class, id and role attributes.

    Counts cover the whole subtree: ``n_blocks`` text blocks, with ``n_chars`` characters outside
    links and ``n_linked`` inside links.
    """

    tag: str
    names: frozenset[str]
    parent: Element | None
    first: TextBlock | None = None
    longest: TextBlock | None = None
    n_blocks: int = 0
    n_chars: int = 0
    n_linked: int = 0


@dataclass(eq=False, slots=True)
class TextBlock:
    """Text between two block boundaries or line breaks; ``n_linked`` characters are in links."""

    text: str
    n_linked: int
    element: Element


@dataclass
class Page:
    """A parsed page: its title, and its elements (root first) and text blocks in document order."""

    title: str = ""
    elements: list[Element] = field(default_factory=list)
    blocks: list[TextBlock] = field(default_factory=list)


def parse_page(html: str) -> Page:
    """Parse a page in a single pass, decoding character references and collapsing whitespace."""
    page = Page(elements=[Element("body", frozenset(), None)])
    # One stack entry per open tag: (tag, nearest block element, is_hidden, in_link).
    stack = [("", page.elements[0], False, False)]
    open_counts = Counter()
    text_buffer, link_buffer = [], []

    def append_text(text: str) -> None:
        _, _, is_hidden, in_link = stack[-1]
        if text and not is_hidden:
            text_buffer.append(unescape(text))
            if in_link:
                link_buffer.append(text_buffer[-1])

    def flush_block() -> None:
        if text := " ".join("".join(text_buffer).split()):
            n_linked = min(len(text), len(" ".join(" ".join(link_buffer).split())))
            page.blocks.append(TextBlock(text, n_linked, stack[-1][1]))
        text_buffer.clear()
        link_buffer.clear()

    def close_tag(tag: str) -> None:
        remaining = open_counts[tag] - 1
        while open_counts[tag] > remaining >= 0:
            if stack[-1][0] in _BLOCK_TAGS and not stack[-1][2]:
                flush_block()
            open_counts[stack.pop()[0]] -= 1

    def open_tag(tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS and stack[-1][0] not in _NON_CONTENT_TAGS:
            implied_ends = _IMPLIED_END_TAGS.get(tag, ())
            while (
                (parent_tag := stack[-1][1].tag) == "p"
                or parent_tag in HEADING_TAGS
                or parent_tag in implied_ends
            ):
                close_tag(parent_tag)
        _, element, is_hidden, in_link = stack[-1]
        names, hidden_by_attr, has_href = _parse_attributes(attributes)
        is_hidden = is_hidden or hidden_by_attr or tag in _NON_CONTENT_TAGS
        if tag in _BLOCK_TAGS:
            if not is_hidden:
                flush_block()
            element = Element(tag, names, element)
            page.elements.append(element)
        stack.append((tag, element, is_hidden, in_link or tag == "a" and has_href))
        open_counts[tag] += 1

    position = 0
    for markup in _MARKUP_PATTERN.finditer(html):
        append_text(html[position : markup.start()])
        position, tag = markup.end(), (markup["tag"] or "").lower()
        if tag in ("br", "hr"):
            flush_block()
        elif tag in _VOID_TAGS or tag in ("", "html", "head", "body"):
            if not page.title and (markup["raw"] or "").lower() == "title":
                page.title = " ".join(unescape(markup["inner"]).split())
        elif markup["end"]:
            close_tag(tag)
        elif tag in _BLOCK_TAGS or tag == "a" or not markup["attributes"].endswith("/"):
            open_tag(tag, markup["attributes"])
    append_text(html[position:])
    flush_block()
    _aggregate_element_counts(page)
    return page


def _aggregate_element_counts(page: Page) -> None:
    for block in page.blocks:
        element = block.element
        element.n_blocks += 1
        element.n_chars += len(block.text) - block.n_linked
        element.n_linked += block.n_linked
        element.longest = _get_longest_block(element.longest, block)
        while element and not element.first:
            element.first, element = block, element.parent
    for element in page.elements[:0:-1]:
        element.parent.n_blocks += element.n_blocks
        element.parent.n_chars += element.n_chars
        element.parent.n_linked += element.n_linked
        element.parent.longest = _get_longest_block(
            element.parent.longest, element.longest
        )


def _get_longest_block(*blocks: TextBlock | None) -> TextBlock | None:
    return max(blocks, key=lambda block: len(block.text) if block else 0)


def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool, bool]:
    """Return an element's name tokens, whether it is hidden, and whether it has an ``href``."""
    if not attributes:
        return frozenset(), False, False
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    raw_names = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    raw_names = _QUALIFIER_PATTERN.sub("", raw_names)
    is_hidden = "hidden" in attrs or attrs.get("aria-hidden") == "true"
    is_hidden = is_hidden or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    return (
        frozenset(map(str.lower, _NAME_PART_PATTERN.findall(raw_names))),
        is_hidden,
        "href" in attrs,
    )
