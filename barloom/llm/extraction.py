"""Extract the main text of web pages using composite text density.

See Sun, Song and Liao, "DOM Based Content Extraction via Text Density" (2011). A node's density is
its characters per tag, weighted to penalize links. The core content node is the one with the
highest sum of child densities. The minimum density on its path to the body is the threshold.
The content also includes subtrees that are structurally similar to the core and reachable without
dropping below the threshold, and adjacent blocks of any size that meet the threshold, such as a
lead or a closing paragraph.

Elements marked as boilerplate, such as a footer or reader comments, have zero density.
Pages are independent, so extraction is one pass without a shuffle.
"""

from itertools import pairwise
from math import e, log

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barloom.llm.dom import HEADING_TAGS, Node, parse
from barloom.llm.words import to_utf8_bytes
from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Fraction of the highest density sum that a subtree outside the core needs to count as content.
_MIN_SIZE_RATIO = 1 / 3
_LINK_DENSITY_THRESHOLD = 0.8
_MAX_BYLINE_CHARS = 60
_CONTAINER_TAGS = ("div", "li", "article")
# Text directly inside these tags is unstructured: not in a paragraph, heading, list or table.
_GENERIC_CONTAINER_TAGS = ("body", "center", "div")


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add the ``text`` extracted from each row's ``html``, and its length as ``n_chars``.

    Existing columns with these names are replaced; all others pass through. Duplicates are kept.
    """
    return pages.withColumn("text", main_text(F.col("html"))).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def main_text(html: Column) -> Column:
    """Return a page's content blocks in document order, separated by blank lines.

    Character references are decoded, and whitespace within a block is collapsed. Null, empty and
    boilerplate-only pages yield an empty string.
    """

    @F.arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        trees = (parse(page.as_py().decode("utf-8-sig", "replace")) for page in pages)
        return pa.array(
            ["\n\n".join(extract_content_blocks(tree)) for tree in trees], pa.string()
        )

    return extract(to_utf8_bytes(html))


def extract_content_blocks(page: list[Node]) -> list[str]:
    """Return text blocks from the first selected subtree to the last, including short ones."""
    excluded = _flag_boilerplate(page)
    densities = [
        0.0 if excluded[node.index] else composite_density(node, page[0])
        for node in page
    ]
    density_sums = [0.0] * len(page)
    densest_child = {}
    for node in page[1:]:
        density_sums[node.parent.index] += densities[node.index]
        if (
            densities[node.index]
            > densities[densest_child.setdefault(node.parent, node).index]
        ):
            densest_child[node.parent] = node

    def signature(node: Node) -> tuple:
        return node.depth, node.tag, densest_child.get(node, node).tag

    core = max(page, key=lambda node: density_sums[node.index])
    if _is_post(densest_child.get(core, core), page):
        core = _find_article_before_thread(core, page, density_sums)
    path = [core]
    while path[-1].parent:
        path.append(path[-1].parent)
    threshold = min(densities[node.index] for node in path)

    reachable = [True] * len(page)
    for node in page[1:]:
        is_dense = densities[node.index] >= threshold
        reachable[node.index] = is_dense and reachable[node.parent.index]
        excluded[node.index] |= excluded[node.parent.index] or (
            not is_dense and _is_link_list(node)
        )
    min_sum = _MIN_SIZE_RATIO * density_sums[core.index]
    selected = [
        node
        for node in page
        if node is core
        or (
            reachable[node.index]
            and density_sums[node.index] >= min_sum
            and signature(node) == signature(core)
        )
    ]

    nested_article = _find_single_article(
        page[core.index + 1 : core.end], page, excluded
    )
    articles = [
        node for node in path + nested_article if node.tag in ("article", "main")
    ]
    if not articles:
        wrappers, has_headline = _find_article_wrappers(path, page, excluded)
        first = selected[0].index
        last = max(node.end for node in selected)
        for node in page[:first] + page[last:]:
            if (
                node.parent not in wrappers
                or excluded[node.index]
                or node.index < first < node.end
            ):
                continue
            if _is_link_list(node) or _is_comment_thread(node, page):
                excluded[node.index : node.end] = [True] * (node.end - node.index)
            elif _is_article_continuation(
                node, page, excluded, reachable[node.index], has_headline
            ):
                selected.append(node)

    runs = [node for node in page if node.text and not excluded[node.index]]
    start, end = _content_range(selected, articles, runs)
    return [run.text for run in runs if start <= run.index < end]


def composite_density(node: Node, body: Node) -> float:
    """Compute characters per tag, weighted by inverse link density. Zero divisors count as 1."""
    if not node.chars:
        return 0.0
    tags = max(node.tags, 1)
    non_link_chars = max(node.chars - node.link_chars, 1)
    page_link_ratio = max(body.link_chars, 1) / body.chars
    base = log(
        node.chars / non_link_chars * node.link_chars + page_link_ratio * node.chars + e
    )
    inverse_link_density = (
        node.chars / max(node.link_chars, 1) * tags / max(node.links, 1)
    )
    return node.chars / tags * log(inverse_link_density, base)


def _flag_boilerplate(page: list[Node]) -> list[bool]:
    """Flag each node that belongs to a boilerplate subtree.

    A marked wrapper around the main element, or around the headline and most of the text, is
    treated as layout instead. So is a form that wraps the whole page, including other boilerplate.
    """
    has_main, has_headline = (
        [node.tag == tag for node in page] for tag in ("main", "h1")
    )
    has_boilerplate = [False] * len(page)
    for node in reversed(page[1:]):
        has_boilerplate[node.parent.index] |= (
            node.furniture or has_boilerplate[node.index]
        )
        has_main[node.parent.index] |= has_main[node.index]
        has_headline[node.parent.index] |= has_headline[node.index]

    flags = [False] * len(page)
    for node in page[1:]:
        has_most_text = node.tag != "header" and 2 * node.chars > page[0].chars
        is_layout = has_main[node.index] or (has_headline[node.index] and has_most_text)
        if node.tag == "form" and node.chars == page[0].chars:
            is_layout |= has_boilerplate[node.index]
        flags[node.index] = flags[node.parent.index] or (
            node.furniture and not is_layout
        )
    return flags


def _find_article_before_thread(
    thread: Node, page: list[Node], density_sums: list[float]
) -> Node:
    """Find the article before ``thread`` by its headline, falling back to the thread itself.

    An unmarked comment thread can have a higher density sum than the article it follows.
    """
    candidates = [
        node.parent
        for node in page
        if node.tag == "h1" and node.parent.end <= thread.index
    ]
    article = max(candidates, key=lambda node: density_sums[node.index], default=thread)
    has_paragraph = any(node.tag == "p" for node in page[article.index : article.end])
    min_sum = (
        0 if article.tag == "article" else _MIN_SIZE_RATIO * density_sums[thread.index]
    )
    return (
        article if has_paragraph and density_sums[article.index] > min_sum else thread
    )


def _find_single_article(
    nodes: list[Node], page: list[Node], excluded: list[bool]
) -> list[Node]:
    """Return the sole outermost article or main element, if it has a headline and a paragraph.

    When an article is short, unrelated notices next to it give its parent the higher density sum.
    """
    articles = [
        n for n in nodes if n.tag in ("article", "main") and not excluded[n.index]
    ]
    if not articles or articles[-1].index >= articles[0].end:
        return []
    tags = {node.tag for node in page[articles[0].index : articles[0].end]}
    return articles[:1] if {"h1", "p"} <= tags else []


def _find_article_wrappers(
    path: list[Node], page: list[Node], excluded: list[bool]
) -> tuple[set[Node], bool]:
    """Return the ancestors to search for adjacent content, and whether they contain its headline.

    These extend up to the first ancestor with more text than the core, then on to the one that
    contains the headline preceding the core, unless that is the body.
    """
    core, *ancestors = path
    headlines = [n for n in page[: core.end] if n.tag == "h1" and not excluded[n.index]]
    outermost = next((node for node in ancestors if node.chars > core.chars), core)
    has_headline = False
    if headlines and headlines[-1].index < core.index:
        common_ancestor = next(
            node for node in ancestors if node.index < headlines[-1].index
        )
        if common_ancestor.parent and common_ancestor.depth < outermost.depth:
            outermost = common_ancestor
        has_headline = common_ancestor.depth >= outermost.depth
    return {node for node in ancestors if node.depth >= outermost.depth}, has_headline


def _is_article_continuation(
    block: Node,
    page: list[Node],
    excluded: list[bool],
    is_dense: bool,
    has_headline: bool,
) -> bool:
    """Return whether a block adjacent to the core is content.

    Paragraphs in the same container as the headline need not meet the density threshold.
    Unstructured text that shares only a page-wide container with the core is treated as unrelated.
    """
    runs = [
        run
        for run in page[block.index : block.end]
        if run.text and not excluded[run.index]
    ]
    plain_runs = [
        run for run in runs if run.link_chars < _LINK_DENSITY_THRESHOLD * run.chars
    ]
    if any(run.parent.tag not in _GENERIC_CONTAINER_TAGS for run in plain_runs):
        return is_dense or has_headline
    body, wrapper = page[0], block.parent
    return (
        is_dense
        and bool(plain_runs)
        and wrapper is not body
        and (has_headline or wrapper.chars < body.chars)
    )


def _content_range(
    selected: list[Node], articles: list[Node], runs: list[Node]
) -> tuple[int, int]:
    """Return the index range of the first article, or else of the selection and its headings."""
    if articles:
        return articles[0].index, articles[0].end
    start = min(node.index for node in selected)
    preceding_runs = [run for run in runs if run.index < start]
    while preceding_runs and preceding_runs[-1].parent.tag in HEADING_TAGS:
        start = preceding_runs.pop().index
    return start, max(node.end for node in selected)


def _is_post(node: Node, page: list[Node]) -> bool:
    """Return whether a node is a container with multiple text runs, such as a name and comment."""
    num_runs = sum(bool(descendant.text) for descendant in page[node.index : node.end])
    return node.tag in _CONTAINER_TAGS and num_runs > 1


def _is_comment_thread(block: Node, page: list[Node]) -> bool:
    """Return whether most of a block's text is in containers that start with a byline.

    A short paragraph or minor heading counts as a byline only if several containers start with one.
    """
    runs = [node for node in page[block.index : block.end] if node.text]
    bylines, prev_index = {}, -1
    for run, next_run in pairwise(runs):
        container = run
        while container.end <= next_run.index:
            container = container.parent
        is_label = run.chars <= _MAX_BYLINE_CHARS and not run.text.endswith(
            (".", "!", "?")
        )
        is_title = {run.parent.tag, next_run.parent.tag} & {"h1", "h2", "h3"}
        if (
            container.tag in _CONTAINER_TAGS
            and prev_index < container.index
            and is_label
            and not is_title
        ):
            bylines[container] = run
        prev_index = run.index
    has_byline = len(bylines) > 1 or any(
        run.parent.tag in _CONTAINER_TAGS for run in bylines.values()
    )
    has_headline = any(run.parent.tag == "h1" for run in runs)
    return (
        has_byline
        and not has_headline
        and 2 * sum(container.chars for container in bylines) > block.chars
    )


def _is_link_list(node: Node) -> bool:
    return node.links > 1 and node.link_chars >= _LINK_DENSITY_THRESHOLD * node.chars
