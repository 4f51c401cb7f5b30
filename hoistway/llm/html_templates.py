"""Extract the main text of web pages by inferring each host's template from equivalence classes.

Follows Arasu and Garcia-Molina (2003). A page is tokenized into start tags, end tags and text
blocks, each qualified by its DOM path. Tokens with the same occurrence vector across a host's pages
form an equivalence class, and large, frequent classes are attributed to the template. A class is
valid if its tokens appear in order and it nests properly with other classes. The gaps between the
tokens of valid classes are the slots, which hold page-specific content.

A host may have several layouts, so classes are also inferred separately for each layout.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    col,
    collect_list,
    count,
    explode,
    length,
    lit,
    lower,
    regexp_extract,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh3_64_intdigest

from hoistway.functions.names import column
from hoistway.llm.html_article import (
    LAYOUT_TAGS,
    ProseLengths,
    extract_article_blocks,
    measure_prose,
)
from hoistway.llm.html_blocks import Node, parse_page
from hoistway.llm.rows import pack_row, unpack_row
from hoistway.llm.tasks import MemoCache, map_column, iter_slices, text_or_empty
from hoistway.operators.joins import lookup
from hoistway.storage import checkpoint

_OCCURRENCE_FIELDS = ("host", "layout", "page", "token", "first", "prose", "count")
_ANY_LAYOUT = -1
_MAX_CACHED_TEMPLATES = 256
_ROW_OVERHEAD_BYTES = 48

Tokens = list[tuple[int, Node]]


class ClassMember(NamedTuple):
    """A token's equivalence class id, position in the class, class size and mean prose length."""

    number: int
    place: int
    size: int
    prose: int


def extract_main_text(
    df: DataFrame,
    templates: DataFrame | None = None,
    url: str = "url",
    html: str = "html",
    out: str = "text",
    broadcast_bytes: int = 32 << 20,
) -> DataFrame:
    """Add column `out` with each page's article blocks in document order, joined by blank lines.

    Static template text is removed. The article is the remaining slot with the most prose across
    the host, excluding menus, ads, comments and other boilerplate identified by the markup.
    `templates` is the output of `infer_templates` and is inferred from `df` by default. It is
    broadcast if it fits in `broadcast_bytes`; otherwise a skew-aware join splits up large hosts.

    Null or empty pages produce an empty string. Extraction uses the layout template first, then the
    host template. Pages with no URL, or whose host has too few pages, rely on their own structure.
    Malformed markup is repaired as in a browser. All rows, including duplicates, and all other
    columns are preserved; an existing `out` column is replaced.
    """
    if templates is None:
        templates = checkpoint(infer_templates(df, url, html))
    pages = pack_row(df, host=_host_key(url))
    size_bytes = (
        templates.agg(F.sum(length("template") + _ROW_OVERHEAD_BYTES)).first()[0] or 0
    )
    content = text_or_empty(col("row")[html])

    def join_templates(
        pages_df: DataFrame, templates_df: DataFrame, join_key: str
    ) -> DataFrame:
        if size_bytes <= broadcast_bytes:
            return pages_df.join(broadcast(templates_df), join_key, "left")
        return lookup(pages_df, templates_df, join_key)

    def hash_layouts(chunk: pa.Array) -> list[int]:
        return [_layout_hash(parse_page(page)) for page in chunk.to_pylist()]

    def extract(chunk: pa.StructArray) -> list[str]:
        cache = MemoCache(_parse_template_members, _MAX_CACHED_TEMPLATES)
        return [
            extract_page_text(
                page["html"], cache[page["template"]], cache[page["of_layout"]]
            )
            for page in chunk.to_pylist()
        ]

    is_host_template = col("layout") == _ANY_LAYOUT
    layout_templates = templates.filter(~is_host_template).select(
        xxhash64("host", "layout").alias("layout"), col("template").alias("of_layout")
    )
    if layout_templates.isEmpty():
        pages = pages.withColumn("of_layout", lit(None).cast("string"))
    else:
        layout_key = xxhash64("host", map_column(content, hash_layouts, pa.int64()))
        pages = join_templates(
            pages.withColumn("layout", layout_key), layout_templates, "layout"
        )
    pages = join_templates(
        pages, templates.filter(is_host_template).drop("layout"), "host"
    )
    inputs = struct(content.alias("html"), "template", "of_layout")
    return unpack_row(pages, **{out: map_column(inputs, extract, pa.string())})


def infer_templates(
    df: DataFrame,
    url: str = "url",
    html: str = "html",
    min_pages: int = 5,
    min_share: float = 0.5,
) -> DataFrame:
    """Return the large, frequent equivalence classes as `host`, `layout` (hashes) and `template`.

    Layout -1 covers all pages of a host; a host with several layouts also gets one row per layout.
    A class is frequent if it occurs in at least `min_pages` pages and `min_share` of that row's
    pages, which bounds template size by the average page length. Occurrence vectors are stored as
    hash sums and partially aggregated before the shuffle, so no task collects all of a host's pages.
    """
    pages = df.select(_host_key(url).alias("host"), text_or_empty(html).alias("html"))
    occurrences = pages.filter("host IS NOT NULL").mapInArrow(
        _count_token_occurrences,
        ", ".join(f"{name} bigint" for name in _OCCURRENCE_FIELDS),
    )
    tokens = checkpoint(
        occurrences.withColumn("layout", explode(array("layout", lit(_ANY_LAYOUT))))
        .groupBy("host", "layout", "token")
        .agg(
            count("*").alias("support"),
            F.sum(F.hash("page", "count")).alias("vector"),
            F.sum("first").alias("order"),
            avg("prose").cast("bigint").alias("prose"),
        )
        .filter(col("support") >= min_pages)
    )
    # The root element occurs in every page, so the maximum support equals the page count.
    hosts = tokens.groupBy("host").agg(F.max("support").alias("host_pages"))
    layouts = checkpoint(
        tokens.groupBy("host", "layout")
        .agg(F.max("support").alias("n_pages"))
        .join(hosts, "host")
        .filter((col("layout") == _ANY_LAYOUT) | (col("n_pages") < col("host_pages")))
    )
    member = struct("order", array("token", "prose").alias("entry"))
    classes = (
        tokens.join(layouts, ["host", "layout"])
        .filter(col("support") >= min_share * col("n_pages"))
        .groupBy("host", "layout", "support", "vector")
        .agg(sort_array(collect_list(member))["entry"].alias("members"))
        .filter("size(members) > 1")
    )
    return classes.groupBy("host", "layout").agg(
        to_json(sort_array(collect_list("members"))).alias("template")
    )


def extract_page_text(
    html: str,
    host_members: dict[int, ClassMember],
    layout_members: dict[int, ClassMember] | None = None,
) -> str:
    """Extract one page's article using the class members of its host and layout templates."""
    page = parse_page(html)
    page_prose = measure_prose(page)
    tokens = _tokens(page) if host_members or layout_members else []
    # A layout made up of duplicate pages has no slots; fall back to the host template in that case.
    if layout_members:
        if blocks := _extract_slot_blocks(
            page, page_prose, _match_template(tokens, layout_members)
        ):
            return "\n\n".join(blocks)
    mean_prose = _match_template(tokens, host_members)
    blocks = _extract_slot_blocks(page, page_prose, mean_prose)
    # If all of a host's pages are identical, all text looks constant, so ignore the template.
    if not blocks and mean_prose.get(page, 0) <= page_prose.get(page, 0):
        blocks = extract_article_blocks(page, page_prose, page_prose.get)
    return "\n\n".join(blocks)


def _extract_slot_blocks(
    page: Node, page_prose: ProseLengths, mean_prose: ProseLengths
) -> list[str]:
    """Extract article blocks from the slots between the matched template nodes in `mean_prose`."""
    constant_nodes = _constant_text_nodes(mean_prose, page_prose)
    slot_prose = measure_prose(page, constant_nodes) if constant_nodes else page_prose

    def weight(node: Node) -> float:
        """Return the non-template prose length, preferring the more reliable cross-page mean."""
        return max(
            mean_prose.get(node, page_prose[node])
            - (page_prose[node] - slot_prose[node]),
            0,
        )

    return extract_article_blocks(page, slot_prose, weight)


def _host_key(url: str) -> Column:
    host = regexp_extract(
        column(url), r"^\s*(?:[^/:]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]+)", 1
    )
    return when(host != "", xxhash64(lower(host)))


def _count_token_occurrences(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for chunk in (chunk for batch in batches for chunk in iter_slices(batch)):
        rows = []
        for host, html in zip(chunk["host"].to_pylist(), chunk["html"].to_pylist()):
            page, page_hash = parse_page(html), _hash(html, 0)
            layout = _layout_hash(page)
            prose = measure_prose(page)
            seen = {}
            for position, (token, node) in enumerate(
                _tokens(page) if page.children else []
            ):
                if token in seen:
                    seen[token][-1] += 1
                else:
                    seen[token] = [
                        host,
                        layout,
                        page_hash,
                        token,
                        position,
                        prose.get(node, 0),
                        1,
                    ]
            rows += seen.values()
        table = np.array(rows, np.int64).reshape(-1, len(_OCCURRENCE_FIELDS))
        yield pa.record_batch(dict(zip(_OCCURRENCE_FIELDS, table.T)))


def _layout_hash(page: Node) -> int:
    """Hash the page's top-level structure: its wrappers and the kinds of containers they hold."""
    levels, containers = [], [page]
    while len(containers) == 1 and containers[0].tag != "article":
        containers = [
            child for child in containers[0].children if child.tag in LAYOUT_TAGS
        ]
        levels.append(",".join(dict.fromkeys(map(_kind, containers))))
    return _hash("/".join(levels), 0)


def _kind(element: Node) -> str:
    """Return the tag and names, omitting <article> and <body> names, which often vary by topic."""
    return (
        element.tag
        if element.tag in ("article", "body")
        else f"{element.tag} {element.names}"
    )


def _tokens(page: Node) -> Tokens:
    """Tokenize a page into (path hash, node) pairs.

    Sibling layout elements of the same kind, such as table columns, are distinguished by position.
    """
    tokens = []

    def visit(element: Node, path_hash: int) -> None:
        tokens.append((path_hash, element))
        sibling_counts = {}
        for child in element.children:
            if not child.tag:
                tokens.append((_hash(child.text, path_hash + 1), child))
                continue
            kind = _kind(child)
            if child.tag in LAYOUT_TAGS:
                sibling_counts[kind] = ordinal = sibling_counts.get(kind, 0) + 1
                kind = f"{kind} {ordinal}"
            visit(child, _hash(kind, path_hash))
        tokens.append((-path_hash, element))

    visit(page, 1)
    return tokens


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1


def _parse_template_members(template: str | None) -> dict[int, ClassMember]:
    return {
        token: ClassMember(class_id, position, len(members), prose)
        for class_id, members in enumerate(json.loads(template or "[]"))
        for position, (token, prose) in enumerate(members)
    }


def _match_template(tokens: Tokens, members: dict[int, ClassMember]) -> ProseLengths:
    """Map the nodes of classes that are valid on this page to their mean prose length across pages.

    A class is valid if every occurrence has all its tokens in order and is properly nested, that
    is, it ends before the next token of any enclosing class.
    """
    matched = [(members[token], node) for token, node in tokens if token in members]
    next_position = defaultdict(int)
    stack = []
    invalid = set()
    for (class_id, position, size, _), _ in matched:
        if class_id in invalid or position != next_position[class_id]:
            invalid.add(class_id)
            continue
        if position == 0:
            stack.append(class_id)
        while stack[-1] != class_id:
            invalid.add(stack.pop())
        next_position[class_id] = (position + 1) % size
        if position + 1 == size:
            stack.pop()
    invalid.update(stack)
    return {
        node: member.prose for member, node in matched if member.number not in invalid
    }


def _constant_text_nodes(
    mean_prose: ProseLengths, page_prose: ProseLengths
) -> set[Node]:
    """Return the template's static text nodes.

    A mostly constant <article> is treated as duplicated content rather than template text.
    """
    constant_nodes = {node for node in mean_prose if node.text and node in page_prose}
    for article in (
        node for node in mean_prose if constant_nodes and node.tag == "article"
    ):
        article_nodes = constant_nodes.intersection(article.walk(page_prose))
        if 2 * sum(map(page_prose.get, article_nodes)) > mean_prose[article]:
            constant_nodes -= article_nodes
    return constant_nodes
