"""Main-text extraction from web pages using tag-path ratios (after Wu, Li, Hu and Wu, CIKM 2013).

An article's paragraphs share the same root-to-leaf tag path, and that path has a lot of text and
punctuation per parent element. Menus, adverts and comments have little of either, or spread it
over many elements. For each page:

1. Sum the non-link text and punctuation per tag path, and divide by its number of parent elements.
2. Smooth both ratios over the path tree, so that a heading or list inside an article benefits from
   the ratios of the surrounding paragraphs.
3. Combine the two into a score by taking their geometric mean.
4. Select the paths that reach a given fraction of the page's best score, and return their blocks.

The markup serves as a prior: paths through boilerplate, link lists and comment threads are
excluded, and paths outside the headline's container are down-weighted.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, length, make_valid_utf8

from reelkin.llm.columns import text_or_empty
from reelkin.llm.html_blocks import HEADING_TAGS, Element, Page, TextBlock, parse_page
from reelkin.operators.skew import repartition_if_needed

# Tags, and tokens in class names, ids and roles, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs byline"
    " comment comments complementary consent contentinfo cookie cookies copyright dialog"
    " discussion foot footer gdpr header login masthead menu modal nav navbar navigation"
    " newsletter notice pager pagination popup promo recommended related replies reply search"
    " share sharing side sidebar signup social sponsor sponsored subscribe tags toolbar topbar"
    " widget".split()
)
# Tags used for page layout. Other tags, such as lists and quotes, only structure the text.
_CONTAINER_TAGS = frozenset("article center div main section td".split())
_PUNCTUATION_PATTERN = re.compile(r"[.,;:!?…。、，；：！？।،؟]")

DEFAULT_SCORE_THRESHOLD = 0.25
# Fraction of a container's ratios that propagates to its parent and child containers.
_DAMPING_FACTOR = 0.1
# Prior weight of paths outside the article container.
_OUTSIDE_ARTICLE_WEIGHT = 0.1
# Maximum length of a label line, such as an author name or a date.
_MAX_LABEL_CHARS = 60


@dataclass(eq=False, slots=True)
class _TagPath:
    """A tag path and its text statistics.

    ``box`` is the path's container (its longest prefix that ends in a layout element), and
    ``outer`` is the container of its parent path. ``furniture`` flags boilerplate. ``holders`` are
    the parents of the elements that contain its text blocks.
    """

    outer: _TagPath | None
    furniture: bool
    box: _TagPath | None = None
    holders: set[Element] = field(default_factory=set)
    n_chars: int = 0
    n_linked: int = 0
    n_marks: int = 0


def extract_main_text(
    pages: DataFrame, threshold: float = DEFAULT_SCORE_THRESHOLD
) -> DataFrame:
    """Extract the main text from ``html``, returning ``page_id``, ``url``, ``text``, ``n_chars``.

    A path is selected if it scores at least ``threshold`` times the page's best score. Blocks are
    joined by a single newline, with character references decoded and whitespace collapsed.

    Pages are parsed in full and independently, without a shuffle, so duplicate rows and null ids or
    URLs pass through. A null page, or one without content, yields an empty string. Paths that tie
    for the best score are all selected.
    """

    def extract_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [
                extract_page_text(html.as_py(), threshold) for html in batch["html"]
            ]
            yield batch.drop_columns("html").append_column(
                "text", pa.array(texts, pa.string())
            )

    html = make_valid_utf8(text_or_empty("html")).alias("html")
    rows = pages.select(col("page_id").cast("long"), col("url").cast("string"), html)
    extracted = repartition_if_needed(rows).mapInArrow(
        extract_batches, "page_id long, url string, text string"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_page_text(html: str, threshold: float = DEFAULT_SCORE_THRESHOLD) -> str:
    """Extract the main text of a single page."""
    page = parse_page(html)
    headline = _find_headline(page)
    path_by_element = _build_tag_paths(page, headline)
    for block in page.blocks:
        path = path_by_element[block.element]
        path.holders.add(block.element.parent)
        path.n_chars += len(block.text)
        path.n_linked += block.n_linked
        path.n_marks += len(_PUNCTUATION_PATTERN.findall(block.text))
    prose_blocks = [
        block for block in page.blocks if _is_prose(path_by_element[block.element])
    ]
    if not prose_blocks:
        return ""

    containers = [
        path for path in dict.fromkeys(path_by_element.values()) if path.box is path
    ]
    article_containers, lead_block = _find_article_containers(
        page, headline, prose_blocks
    )
    article_containers, prior = {
        path_by_element[element].box for element in article_containers
    }, {None: _OUTSIDE_ARTICLE_WEIGHT}
    for container in containers:
        prior[container] = (
            1.0 if container in article_containers else prior[container.outer]
        )
    text_ratio, punct_ratio = Counter(), Counter()
    for path in dict.fromkeys(path_by_element[block.element] for block in prose_blocks):
        weight = prior[path.box] / len(path.holders)
        text_ratio[path.box] += weight * (path.n_chars - path.n_linked)
        punct_ratio[path.box] += weight * (path.n_marks + 1)
    text_ratio, punct_ratio = (
        _smooth_scores(containers, article_containers, ratio)
        for ratio in (text_ratio, punct_ratio)
    )

    def score_block(block: TextBlock) -> float:
        container = path_by_element[block.element].box
        return math.sqrt(text_ratio[container] * punct_ratio[container])

    min_score = threshold * max(map(score_block, prose_blocks))
    content = {block for block in prose_blocks if score_block(block) >= min_score}
    if lead_block and any(
        prior[path_by_element[block.element].box] > _OUTSIDE_ARTICLE_WEIGHT
        for block in content
    ):
        content.add(headline)
    return "\n".join(block.text for block in page.blocks if block in content)


def _is_prose(path: _TagPath) -> bool:
    return not path.furniture and 3 * path.n_linked <= 2 * path.n_chars


def _iter_self_and_ancestors(element: Element | None) -> Iterator[Element]:
    while element:
        yield element
        element = element.parent


def _find_headline(page: Page) -> TextBlock | None:
    """Return the heading that best matches the page title, or else the first non-link h1."""

    def score_heading(block: TextBlock) -> tuple[int, bool]:
        prefix = block.text[:40]
        return len(prefix) * (prefix in page.title), block.element.tag == "h1"

    headings = [
        block
        for block in page.blocks
        if block.element.tag in HEADING_TAGS and block.n_linked < len(block.text)
    ]
    best = max(headings, key=score_heading, default=None)
    return best if best and any(score_heading(best)) else None


def _find_main_element(page: Page) -> Element | None:
    """Find a main or article element with most of the text, as a fallback for the headline."""
    semantic_elements = (
        element for element in page.elements if element.tag in ("article", "main")
    )
    n_chars = page.elements[0].n_chars
    candidates = (
        element for element in semantic_elements if 2 * element.n_chars > n_chars
    )
    return next(
        (
            candidate
            for candidate in candidates
            if not any(map(_is_comment, _iter_self_and_ancestors(candidate)))
        ),
        None,
    )


def _is_comment(element: Element) -> bool:
    return bool(element.names & {"comment", "comments", "replies", "reply"})


def _build_tag_paths(page: Page, headline: TextBlock | None) -> dict[Element, _TagPath]:
    """Map each element to its tag path.

    Path steps are keyed by tag and names. Each unnamed container, other than a ``section``, gets
    its own step.
    """
    root = page.elements[0]
    anchor_ancestors = set(
        _iter_self_and_ancestors(
            headline.element if headline else _find_main_element(page)
        )
    )
    sibling_groups = defaultdict(list)
    for element in page.elements[1:]:
        sibling_groups[
            element.parent, element.tag, element.names, element.n_blocks > 1
        ].append(element)
    comment_elements, paragraphs = set(), set()
    for (*_, is_multi_block), siblings in sibling_groups.items():
        if len(siblings) > 1 and not is_multi_block:
            paragraphs.update(siblings)
        elif (
            len(siblings) > 1
            and anchor_ancestors.isdisjoint(siblings)
            and _is_comment_thread(siblings)
        ):
            comment_elements.update(siblings)

    path_by_element = {root: _TagPath(None, False)}
    path_by_key = {}
    path_by_element[root].box = path_by_element[root]
    for element in page.elements[1:]:
        parent_path = path_by_element[element.parent]
        tag = element.tag
        # An element with the headline and much of the text is a page wrapper, whatever its names.
        is_wrapper = element in anchor_ancestors and (
            tag == "article" or 3 * element.n_chars > root.n_chars
        )
        is_boilerplate = not is_wrapper and (
            element in comment_elements or _is_boilerplate(element)
        )
        is_container = tag in _CONTAINER_TAGS and element not in paragraphs
        needs_own_path = is_container and not element.names and tag != "section"
        path_key = (
            parent_path,
            tag,
            element.names,
            is_boilerplate,
            is_container,
            element if needs_own_path else None,
        )
        if path_key not in path_by_key:
            path_by_key[path_key] = path = _TagPath(
                parent_path.box, parent_path.furniture or is_boilerplate
            )
            path.box = path if is_container else parent_path.box
        path_by_element[element] = path_by_key[path_key]
    return path_by_element


def _is_boilerplate(element: Element) -> bool:
    is_menu = element.tag in ("ul", "ol") and element.n_linked > 2 * element.n_chars
    return (
        is_menu
        or element.tag in _BOILERPLATE_TAGS
        or bool(element.names & _BOILERPLATE_NAMES)
    )


def _is_comment_thread(siblings: list[Element]) -> bool:
    """Return whether every sibling starts like a comment: a short label distinct from the body."""

    def starts_with_label(element: Element) -> bool:
        label = element.first.text
        label_element = element.first.element
        body = element.longest.element
        is_distinct = (label_element.tag, label_element.names) != (body.tag, body.names)
        is_distinct = (
            is_distinct
            or len(siblings) > 2
            and label_element.tag != "li"
            and label[-1] not in ".!?"
        )
        return (
            is_distinct
            and len(label) <= _MAX_LABEL_CHARS
            and label_element.tag not in HEADING_TAGS
        )

    return siblings[0].tag in ("article", "div", "li") and all(
        map(starts_with_label, siblings)
    )


def _find_article_containers(
    page: Page, headline: TextBlock | None, prose_blocks: list[TextBlock]
) -> tuple[list[Element], TextBlock | None]:
    """Return the likely article containers and the first prose block after the headline.

    The container is the lowest common ancestor of the headline and that block. Falls back to all
    ``article`` elements, with no lead block.
    """
    prose_set = set(prose_blocks)
    following_blocks = (
        page.blocks[page.blocks.index(headline) + 1 :] if headline else []
    )
    if lead_block := next(
        (block for block in following_blocks if block in prose_set), None
    ):
        headline_ancestors = set(_iter_self_and_ancestors(headline.element))
        common_ancestor = next(
            element
            for element in _iter_self_and_ancestors(lead_block.element)
            if element in headline_ancestors
        )
        if common_ancestor.parent or headline.element.parent is common_ancestor:
            return [common_ancestor], lead_block
    return [element for element in page.elements if element.tag == "article"], None


def _smooth_scores(
    containers: list[_TagPath], article_containers: set[_TagPath], ratios: Counter
) -> Counter:
    """For each container, sum the ratios of all containers, damped by their distance in the tree.

    A non-root article container scores at least as high as its best child, so that text placed
    directly in it, between its sections, ranks with the best of them.
    """
    subtree_scores = ratios.copy()
    for container in containers[:0:-1]:
        subtree_scores[container.outer] += _DAMPING_FACTOR * subtree_scores[container]
    smoothed = subtree_scores.copy()
    for container in containers[1:]:
        smoothed[container] += _DAMPING_FACTOR * (
            smoothed[container.outer] - _DAMPING_FACTOR * subtree_scores[container]
        )
    for container in containers[1:]:
        if container.outer in article_containers and container.outer.outer:
            smoothed[container.outer] = max(
                smoothed[container.outer], smoothed[container]
            )
    return smoothed
