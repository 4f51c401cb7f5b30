"""Heuristics for selecting the main article from a page's non-template content."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Container

from hoistway.llm.html_blocks import HEADING_TAGS, Node

# Layout containers, and elements that contain body text.
LAYOUT_TAGS = frozenset(
    "article body center div form main section table tbody td tr".split()
)
_PARAGRAPH_TAGS = frozenset(["blockquote", "p", "pre"])

# Tags and class, id or role names that mark an element as boilerplate, regardless of its text.
_BOILERPLATE_TAGS = frozenset(
    ["aside", "dialog", "footer", "form", "header", "menu", "nav"]
)
_BOILERPLATE_WORDS = """
    ad ads advert adverts advertisement advertising alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies footer header hidden masthead menu
    modal nav navbar navigation newsletter notice pager pagination popup promo related replies
    reply search share sharing sidebar signup social sponsor sponsored subscribe toolbar widget
""".split()

# Skip modifiers such as "has-sidebar" or "tag-social", which do not identify the element's role.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"(?:^| )(?:(?!(?:has|with|without|no|tag|category)-)\w+-)*"
    rf"(?:{'|'.join(_BOILERPLATE_WORDS)})[0-9]*\b"
)
_HEADER_NAME_PATTERN = re.compile("header|banner|masthead")

_MIN_MENU_LINKS = 3
_MENU_LINK_SHARE = 0.8
_NON_MENU_TAGS = _PARAGRAPH_TAGS | {"", "article", "body", "html", "main"}

# In characters: the minimum article length after a title, and the maximum comment byline length.
_MIN_ARTICLE_LENGTH = 200
_MAX_BYLINE_LENGTH = 60

_MAIN_SHARE = 0.5
_DECLARED_SHARE = 0.3

ProseLengths = dict[Node, int]
Weight = Callable[[Node], float]


def measure_prose(page: Node, constant_nodes: Container[Node] = ()) -> ProseLengths:
    """Map each candidate content node to its number of non-link characters.

    Excludes `constant_nodes`, boilerplate, menus, and comment threads that follow a title and
    article body. Headings in an article's own header are kept.
    """
    prose: ProseLengths = {}
    chars_since_title = -math.inf

    def measure(node: Node, in_article: bool) -> tuple[int, int, int]:
        nonlocal chars_since_title
        if (
            node in constant_nodes
            or chars_since_title >= _MIN_ARTICLE_LENGTH
            and _is_comment_thread(node)
        ):
            return 0, 0, 0
        length, link_chars, links, children = (
            len(node.text),
            node.linked,
            node.links,
            node.children,
        )
        chars_since_title += length - link_chars
        if children and _is_boilerplate(node):
            keep_headings = in_article and _is_header(node)
            children = [
                child
                for child in children
                if keep_headings and child.tag in HEADING_TAGS
            ]
        for child in children:
            child_length, child_link_chars, child_links = measure(
                child, in_article or node.tag == "article"
            )
            length, link_chars, links = (
                length + child_length,
                link_chars + child_link_chars,
                links + child_links,
            )
        if (
            not length
            or link_chars >= _MENU_LINK_SHARE * length
            and _is_menu(node, links)
        ):
            return 0, 0, 0
        if node.tag == "h1":
            chars_since_title = 0
        prose[node] = length - link_chars
        return length, link_chars, links

    measure(page, False)
    return prose


def extract_article_blocks(
    page: Node, prose: ProseLengths, weight: Weight
) -> list[str]:
    """Return the text blocks of the page's article in document order.

    Descend from the root into the layout element with most of the `weight`, stopping at an article
    element or when the content spans several siblings. A title skipped during descent is kept.
    """
    region, skipped = page, []
    while region.tag != "article":
        candidates = [child for child in region.children if child in prose]
        main = _find_main_node(candidates, prose, weight)
        if main is None:
            break
        skipped += candidates[: candidates.index(main)]
        region = main
    titles = [
        node for subtree in skipped for node in subtree.walk(prose) if node.tag == "h1"
    ]
    if region.tag == "article" or "h1" in _collect_tags(region, prose):
        titles = []
    return [
        node.text
        for subtree in [*titles[-1:], region]
        for node in subtree.walk(prose)
        if node.text
    ]


def _find_main_node(
    nodes: list[Node], prose: ProseLengths, weight: Weight
) -> Node | None:
    """Return the node that contains the article, or None if no single node does."""
    if len(nodes) > 1:
        min_weight = max(_DECLARED_SHARE * sum(map(weight, nodes)), _MIN_ARTICLE_LENGTH)
        nodes = [
            node
            for node in nodes
            if _has_article_signals(node, prose, weight, min_weight)
        ] or nodes
    main = max(nodes, key=weight, default=None)
    if main is None or main.tag not in LAYOUT_TAGS:
        return None
    siblings = [node for node in nodes if node is not main and prose[node]]
    if any(_is_continuation(main, sibling, prose) for sibling in siblings):
        return None
    return main if weight(main) >= _MAIN_SHARE * sum(map(weight, nodes)) else None


def _has_article_signals(
    node: Node, prose: ProseLengths, weight: Weight, min_weight: float
) -> bool:
    """Return whether the node contains <main> or has at least two of three article signals.

    One signal is not enough, because teasers also use <article> and site titles also use <h1>.
    """
    tags = _collect_tags(node, prose)
    signals = [
        "article" in tags,
        "h1" in tags,
        weight(node) >= min_weight and node.tag in LAYOUT_TAGS,
    ]
    return "main" in tags or sum(signals) >= 2


def _is_continuation(main: Node, sibling: Node, prose: ProseLengths) -> bool:
    """Return whether two siblings appear to belong to the same article."""
    if "h1" in _collect_tags(main, prose) and main.tag != "section":
        return False
    if (sibling.tag, sibling.names) != (main.tag, main.names):
        return sibling.tag in _PARAGRAPH_TAGS
    is_text_only = not any(child.tag for child in main.children)
    return bool(main.names) or main.tag in ("article", "section") or is_text_only


def _is_menu(node: Node, n_links: int) -> bool:
    """Return whether a node with high link density is a menu.

    A menu needs several links, except that one is enough for a <div> without headings.
    """
    if node.tag == "div":
        return n_links >= _MIN_MENU_LINKS or HEADING_TAGS.isdisjoint(
            _collect_tags(node)
        )
    return n_links >= _MIN_MENU_LINKS and node.tag not in _NON_MENU_TAGS


def _is_comment_thread(element: Node) -> bool:
    """Return whether the element holds repeated children of the same kind, each with a byline."""
    if len(element.children) < 2 or element.tag not in ("div", "section"):
        return False
    posts = [
        child for child in element.children if child.tag not in {*HEADING_TAGS, "form"}
    ]
    is_repeated = (
        len(posts) > 1 and len({(post.tag, post.names) for post in posts}) == 1
    )
    return is_repeated and all(map(_has_byline, posts))


def _has_byline(post: Node) -> bool:
    bylines = (
        child
        for child in post.children
        if child.tag not in HEADING_TAGS
        and (child.names or child.tag in ("", "footer", "header"))
    )
    lengths = (sum(len(node.text) for node in byline.walk()) for byline in bylines)
    return len(post.children) > 1 and any(
        0 < length <= _MAX_BYLINE_LENGTH for length in lengths
    )


def _is_boilerplate(element: Node) -> bool:
    """Return whether the element is marked up as boilerplate and does not wrap the main content."""
    name_match = element.names and _BOILERPLATE_NAME_PATTERN.search(element.names)
    if not (element.tag in _BOILERPLATE_TAGS or name_match and element.tag != "body"):
        return False
    tags = _collect_tags(element)
    if "main" in tags or {"article", "h1"} <= tags:
        return False
    return not ({"h1", "p"} <= tags and element.tag in LAYOUT_TAGS) or _is_header(
        element
    )


def _is_header(element: Node) -> bool:
    return bool(_HEADER_NAME_PATTERN.search(f"{element.tag} {element.names}"))


def _collect_tags(element: Node, only: Container[Node] | None = None) -> set[str]:
    return {node.tag for node in element.walk(only)}
