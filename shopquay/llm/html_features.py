"""Block-level features for main text extraction, based on ancestors, position and text."""

from __future__ import annotations

import re
from collections import Counter
from itertools import repeat

from shopquay.llm.html_blocks import ARTICLE, CONTENT, FURNITURE, Block, Element, Page

_ZONE_PRECEDENCE = (FURNITURE, ARTICLE, CONTENT, None)
_MULTI_ARTICLE_ZONE = "one of several articles"
_MIN_PROSE_SHARE = 0.25
_CONTAINER_TAGS = frozenset("article body div html main section td".split())
_SECTIONING_BOILERPLATE_TAGS = frozenset("aside footer header nav".split())
# Phrases common in notices, ads and footers.
_NOTICE_PATTERN = re.compile(
    r"©|cookie|rights reserved|advertis|sponsor|subscri|sign in|privacy|repl[iy]"
)
_NOTICE_CHARS = 300


def assign_zones(page: Page) -> list[str | None]:
    """Return each block's inherited zone. Boilerplate takes precedence over any nested zone.

    If there is no title outside boilerplate, treat the article's wrappers as misclassified and
    ignore their zones.
    """

    def propagate_zones(ignored: set[Element]) -> list[str | None]:
        inherited: dict[Element | None, str | None] = {None: None}
        for element in page.elements:
            own_zone = None if element in ignored else element.mark
            inherited[element] = min(
                inherited[element.parent], own_zone, key=_ZONE_PRECEDENCE.index
            )
        return [inherited[block.element] for block in page.blocks]

    zones = propagate_zones(set())
    for block, zone in zip(page.blocks, zones, strict=True):
        if block.element.tag == "h1" and zone != FURNITURE:
            return zones
    return propagate_zones(_find_article_wrappers(page))


def extract_block_features(page: Page) -> list[list[str]]:
    """Return the feature names for each block. Every feature is crossed with the block's role.

    Position is measured relative to three containers: the one with the most prose, the one with
    the title, and the one with the lead (the first text after the title).
    """
    roles = _resolve_block_roles(page)
    prose_chars: Counter[Element] = Counter()
    title_container = lead_container = None
    for block, role in zip(page.blocks, roles, strict=True):
        if role in (ARTICLE, _MULTI_ARTICLE_ZONE, CONTENT, None):
            prose_chars[_find_container(block.element)] += _prose(block)
            if block.element.tag == "h1":
                title_container = block.element.parent
                lead_container = None
            elif title_container and not lead_container:
                lead_container = _find_container(block.element)
    prose_container = max(prose_chars, key=prose_chars.get, default=None)

    def get_depth(
        element: Element, container: Element | None, parent_depth: int | None
    ) -> int | None:
        """Return the nesting depth within ``container``, capped at 2, or ``None`` if outside it."""
        if element is container or parent_depth is None:
            return 0 if element is container else None
        return min(parent_depth + (element.tag in _CONTAINER_TAGS), 2)

    contexts = {None: (frozenset(), None, None, None)}
    for element in page.elements:
        tags, *parent_depths = contexts[element.parent]
        tags = (
            tags
            if element.tag in tags or element.mark == FURNITURE
            else tags | {element.tag}
        )
        depths = map(
            get_depth,
            repeat(element),
            (prose_container, title_container, lead_container),
            parent_depths,
        )
        contexts[element] = (tags, *depths)

    features = []
    seen = set()
    total_prose_chars = max(prose_chars.total(), 1)
    for block, role in zip(page.blocks, roles, strict=True):
        tags, prose_depth, title_depth, lead_depth = contexts[block.element]
        in_title_container = title_container and title_depth is not None
        position = (
            f"{role} richest={prose_depth is not None} titled={in_title_container}"
        )
        text = block.text
        link_bucket = round(2 * block.link_share)
        is_notice = len(text) < _NOTICE_CHARS and bool(
            _NOTICE_PATTERN.search(text.lower())
        )
        features.append(
            [
                f"{role}",
                f"{role} first={role not in seen}",
                position,
                f"{position} links={link_bucket}",
                f"{position} first={position not in seen}",
                f"{position} opening={lead_depth}",
                f"{position} depths={prose_depth},{title_depth}",
                f"{role} tag={block.element.tag}",
                f"{role} tag={block.element.tag} links={link_bucket}",
                f"{role} words={min(text.count(' ').bit_length(), 6)}",
                f"{role} share={min(int(4 * _prose(block) / total_prose_chars), 4)}",
                f"{role} sentence={text[-1] in '.!?'}",
                f"{role} notice={is_notice}",
                *(f"{role} under={tag}" for tag in sorted(tags)),
            ]
        )
        seen |= {role, position}
    return features


def _find_article_wrappers(page: Page) -> set[Element]:
    """Find boilerplate containers, such as forms or ``sidebar-layout``, that wrap the article.

    A wrapper contains the ``main`` element, a titled article, or a title and most of the prose.
    """
    prose_chars = Counter()
    h1_ancestors = set()
    wrappers = set()
    for block in page.blocks:
        prose_chars[block.element] += _prose(block)
    for element in reversed(page.elements):
        prose_chars[element.parent] += prose_chars[element]
        if element.tag == "h1" or element in h1_ancestors:
            h1_ancestors.add(element.parent)
        is_article = element.mark in (ARTICLE, CONTENT) and element in h1_ancestors
        if is_article or element.tag == "main" or element in wrappers:
            wrappers.add(element.parent)
    wrappers |= {e for e in h1_ancestors if 2 * prose_chars[e] > prose_chars[None]}
    candidates = (
        e
        for e in page.elements
        if e.mark == FURNITURE and e.tag not in _SECTIONING_BOILERPLATE_TAGS
    )
    return wrappers.intersection(candidates)


def _resolve_block_roles(page: Page) -> list[str | None]:
    """Return each block's zone, prefixed with ``other`` unless it is boilerplate or the main zone.

    The main zone is the most specific one with a title or at least ``_MIN_PROSE_SHARE`` of the
    prose. Teasers and comments often use ``article`` too, so untitled articles rank last when a
    page has multiple articles.
    """
    nearest_article: dict[Element | None, Element | None] = {None: None}
    for element in page.elements:
        nearest_article[element] = (
            element if element.mark == ARTICLE else nearest_article[element.parent]
        )
    block_zones = zip(page.blocks, assign_zones(page), strict=True)
    regions = [(zone, nearest_article[block.element]) for block, zone in block_zones]
    prose_chars, titled_regions = Counter(), set()
    for block, region in zip(page.blocks, regions, strict=True):
        if region[0] != FURNITURE:
            prose_chars[region] += _prose(block)
            titled_regions.update([region] if block.element.tag == "h1" else [])
    min_prose_chars = _MIN_PROSE_SHARE * prose_chars.total()
    articles = {region for region in prose_chars if region[0] == ARTICLE}
    ambiguous_articles = articles - titled_regions if len(articles) > 1 else set()
    ranks = {
        region: (region in ambiguous_articles, _ZONE_PRECEDENCE.index(region[0]))
        for region in prose_chars
        if region in titled_regions or prose_chars[region] >= min_prose_chars
    }
    best_rank = min(ranks.values(), default=None)

    def get_role(region: tuple[str | None, Element | None]) -> str | None:
        if region[0] != FURNITURE and ranks.get(region) != best_rank:
            return f"other {region[0]}"
        return _MULTI_ARTICLE_ZONE if region in ambiguous_articles else region[0]

    return [*map(get_role, regions)]


def _prose(block: Block) -> float:
    return len(block.text) * (1 - block.link_share)


def _find_container(element: Element) -> Element:
    """Return the nearest container ancestor, stopping after at most four levels."""
    for _ in range(4):
        element = element.parent or element
        if element.tag in _CONTAINER_TAGS:
            break
    return element
