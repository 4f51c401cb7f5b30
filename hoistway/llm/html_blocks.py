"""Lenient HTML parser that builds a tree of block elements and text, even from malformed markup."""

from __future__ import annotations

import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from html import unescape

# Elements that start a new text block. All others, including unknown tags, are treated as inline.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p
    pre section summary table tbody td tfoot th thead tr ul""".split()
)
HEADING_TAGS = frozenset(["h1", "h2", "h3", "h4", "h5", "h6"])

# Start tag -> (open elements it implicitly closes, scope boundaries that stop the search).
_IMPLIED_ENDS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
    "tr": ({"tr"}, {"table"}),
}

# As in browsers, elements nested deeper than this become siblings instead.
_MAX_DEPTH = 128

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:
        !--(?:-?>|.*?(?:--!?>|\Z))
      | (script|style|textarea)(?![^\s/>]){_ATTRIBUTES}.*?(?:</\1\s*>|\Z)
      | (/?)([a-z][^\s/>]*+)({_ATTRIBUTES})(?:>|\Z)
      | [!?/][^>]*+(?:>|\Z)
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_NAME_ATTRIBUTE = re.compile(
    r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_NAME_WORD = re.compile(
    r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+(?:[0-9]+[a-z]+)*(?:[0-9]{1,2}\b)?"
)
_HIDDEN_ATTRIBUTE = re.compile(
    r"""(?i)(?<!:)\shidden(?=[\s=]|$)|display\s*:\s*none|aria-hidden=["']?true"""
)

# Elements whose content is not rendered as page text.
_IGNORED_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template title video".split()
)


@dataclass(slots=True, eq=False)
class Node:
    """A block element, or a text node if `tag` is empty.

    `names` holds an element's classes, id and role, normalized to kebab-case without serial
    numbers. For a text node, `links` is the link count and `linked` is the link text length.
    """

    tag: str
    names: str = ""
    text: str = ""
    linked: int = 0
    links: int = 0
    children: list[Node] = field(default_factory=list)

    def walk(self, only: Container[Node] | None = None) -> Iterator[Node]:
        """Yield this node and its descendants in document order, pruning nodes not in `only`."""
        stack = [self]
        while stack:
            node = stack.pop()
            if only is None or node in only:
                yield node
                stack += reversed(node.children)


def parse_page(html: str) -> Node:
    """Parse HTML into a tree, decoding character references and collapsing whitespace."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(html.removeprefix("\ufeff"))
    builder.add_text(parts[0])
    end_tags = {tag.lower() for slash, tag in zip(parts[2::5], parts[3::5]) if slash}
    ignored_tag = title = None
    for slash, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        tag = tag and tag.lower()
        if ignored_tag:
            ignored_tag = None if slash and tag == ignored_tag else ignored_tag
        elif tag in _BLOCK_TAGS:
            (
                builder.end_element(tag)
                if slash
                else builder.start_element(tag, attributes)
            )
        elif tag == "a":
            builder.set_link(not slash and "href" in attributes.lower())
        elif tag == "br":
            builder.break_line()
        elif (
            tag in _IGNORED_TAGS
            and tag in end_tags
            and not slash
            and not attributes.endswith("/")
        ):
            ignored_tag = tag
        if text and not ignored_tag:
            builder.add_text(text)
        elif ignored_tag == "title":
            title = title or " ".join(_decode_entities(text).split())
    builder.end_text()
    if title and "h1" not in end_tags:
        _mark_headline(builder.open[0], title)
    return builder.open[0]


def _mark_headline(page: Node, title: str) -> None:
    """Promote the first <div>, <h2> or <h3> matching the title to <h1>, for pages without one."""
    for node in page.walk():
        if node.tag in ("div", "h2", "h3") and len(node.children) == 1:
            text = node.children[0].text
            if 2 * len(text) > len(title) and title.startswith(text):
                node.tag = "h1"
                return


class _TreeBuilder:
    def __init__(self) -> None:
        self.open = [Node("html")]
        self._pieces: list[str] = []
        self._in_link = self._at_line_start = False
        self._linked = self._links = 0

    def add_text(self, text: str) -> None:
        self._pieces.append(decoded := _decode_entities(text))
        self._at_line_start = self._at_line_start and decoded.isspace()
        if self._in_link:
            self._linked += len(decoded.strip())

    def break_line(self) -> None:
        """Treat a single <br> as whitespace and two consecutive ones as the end of a text block."""
        if self._at_line_start:
            self.end_text()
        self._pieces.append(" ")
        self._at_line_start = True

    def set_link(self, in_link: bool) -> None:
        self._in_link = in_link
        self._links += in_link

    def end_text(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = Node("", "", text, min(self._linked, len(text)), self._links)
                self.open[-1].children.append(block)
            self._pieces, self._linked, self._links = [], 0, 0
            self._in_link = False

    def start_element(self, tag: str, attributes: str) -> None:
        self.end_text()
        current_tag = self.open[-1].tag
        if (
            current_tag == "p"
            or current_tag in HEADING_TAGS
            or len(self.open) > _MAX_DEPTH
        ):
            self.open.pop()
        if tag in _IMPLIED_ENDS:
            self._close(*_IMPLIED_ENDS[tag])
        if tag != "hr":
            element = Node(tag, _extract_names(attributes) if attributes else "")
            self.open[-1].children.append(element)
            self.open.append(element)

    def end_element(self, tag: str) -> None:
        self.end_text()
        if self.open[-1].tag == tag:
            self.open.pop()
        else:
            self._close(HEADING_TAGS if tag in HEADING_TAGS else {tag}, set())

    def _close(self, tags: set[str], boundary_tags: set[str]) -> None:
        for depth in range(len(self.open) - 1, 0, -1):
            if self.open[depth].tag in tags:
                del self.open[depth:]
                return
            if self.open[depth].tag in boundary_tags:
                return


def _decode_entities(text: str) -> str:
    if "&" not in text:
        return text
    # Truncate long numeric references: they are invalid and can exceed Python's int digit limit.
    return unescape(re.sub(r"&#0*([0-9]{1,8})[0-9]*", r"&#\1", text))


def _extract_names(attributes: str) -> str:
    names = [
        "-".join(_NAME_WORD.findall(name)).lower()
        for value in _NAME_ATTRIBUTE.findall(attributes)
        for name in value.split()
    ]
    return " ".join(
        [*names, "hidden"] if _HIDDEN_ATTRIBUTE.search(attributes) else names
    )
