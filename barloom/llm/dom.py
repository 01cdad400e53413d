"""Parse HTML, including malformed markup, into the block tree that a browser would lay out.

Inline elements are flattened into text runs, which are the leaves. Nodes are stored in a list in
document order, so a subtree is a slice and deep nesting needs no recursion.
"""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from itertools import takewhile
from typing import NamedTuple

from barloom.session import register_pickle_by_value

register_pickle_by_value(__name__)

# Standard HTML tags, grouped by layout and parsing rules.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form header hgroup hr legend li main menu nav ol p pre search "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg "
    "template textarea title video".split()
)
_IMPLIED_TAGS = frozenset("html head body".split())
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "tr": {"tr", *_CELL_TAGS},
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    **dict.fromkeys(HEADING_TAGS, HEADING_TAGS),
}

# Tags, and tokens in a role, class or id, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav search".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert adverts advertisement advertising alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies dialog "
    "discussion footer header masthead menu modal nav navbar navigation newsletter notice "
    "pagination popup promo related replies reply share sidebar signup social sponsor sponsored "
    "subscribe".split()
)
# Tokens that describe an element's contents or category, describe its state, or mark it as part
# of the article.
_QUALIFIER_WORDS = frozenset("category has no tag with without".split())
_STATE_WORDS = frozenset("closed disabled enabled free open".split())
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Boilerplate tokens that are also section titles in academic papers.
_SECTION_TITLES = frozenset("discussion related".split())
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Node:
    """A block element, or a text run if ``tag`` is empty. Its subtree is ``page[index:end]``.

    Counts cover the whole subtree; ``tags`` counts descendant blocks and links. ``furniture``
    flags elements marked as boilerplate.
    """

    index: int
    parent: "Node | None"
    tag: str = ""
    text: str = ""
    furniture: bool = False
    depth: int = 0
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    links: int = 0


class _OpenElement(NamedTuple):
    tag: str
    block: Node
    hidden: bool


def parse(html: str) -> list[Node]:
    """Parse a page into a list of nodes in document order, starting with the body."""
    builder = _TreeBuilder()
    # HTMLParser can raise on "<![" and on overlong character references. Treat them as browsers
    # do: as a comment and a replacement character, respectively.
    builder.feed(_OVERLONG_CHARREF_PATTERN.sub("\ufffd", html.replace("<![", "<!_[")))
    builder.close()
    builder.end_run()
    for node in builder.page[1:]:
        node.depth = node.parent.depth + 1
    for node in reversed(builder.page):
        node.end = max(node.end, node.index + 1)
        if parent := node.parent:
            parent.end = max(parent.end, node.end)
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + bool(node.tag)
            parent.links += node.links
    return builder.page


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.page = [Node(0, None, "body")]
        self._stack = [_OpenElement("body", self.page[0], False)]
        self._open = Counter()
        self._run: list[str] = []
        self._links = self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS and not self._stack[-1].hidden:
            self.end_run()
            while (
                open_tag := self._stack[-1].block.tag
            ) == "p" or open_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.handle_endtag(open_tag)
        elif tag == "br":
            self.handle_data(" ")
        elif tag == "a":
            self.handle_endtag("a")

        attributes = {name: value or "" for name, value in attrs}
        if (
            tag in _VOID_TAGS
            or tag in _IMPLIED_TAGS
            or (tag == "a" and "href" not in attributes)
        ):
            return
        _, block, hidden = self._stack[-1]
        hidden = hidden or tag in _NON_TEXT_TAGS or _is_hidden(attributes)
        is_boilerplate = self._is_furniture(tag, attributes)
        if tag not in _BLOCK_TAGS:
            hidden = hidden or is_boilerplate
        elif not hidden:
            block = Node(len(self.page), block, tag, furniture=is_boilerplate)
            self.page.append(block)
        self._links += tag == "a" and not hidden
        self._stack.append(_OpenElement(tag, block, hidden))
        self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if not self._open[tag]:
            if tag == "p" and not self._stack[-1].hidden:
                self.end_run()
            return
        closed_tag = None
        while closed_tag != tag:
            closed_tag, _, hidden = self._stack[-1]
            if closed_tag in _BLOCK_TAGS and not hidden:
                if tag not in _BLOCK_TAGS:
                    return
                self.end_run()
            self._stack.pop()
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].hidden:
            self._run.append(data)
            if self._open["a"]:
                self._link_chars += len(data.strip())

    def end_run(self) -> None:
        if text := " ".join("".join(self._run).split()):
            run = Node(
                len(self.page), self._stack[-1].block, text=text, chars=len(text)
            )
            run.link_chars = min(self._link_chars, len(text))
            run.tags = run.links = self._links
            self.page.append(run)
        self._run.clear()
        self._links = self._link_chars = 0

    def _is_furniture(self, tag: str, attributes: dict[str, str]) -> bool:
        """Return whether an element is marked as boilerplate.

        An article's own header and sections count as content, as do comments in code blocks.
        """
        if tag == "main" or self._open["pre"] or self._open["code"]:
            return False
        markers = _boilerplate_markers(attributes.get("id", ""))
        if tag == "section" and self._open["article"]:
            markers -= _SECTION_TITLES
        markers |= {tag} & _BOILERPLATE_TAGS
        for name in (
            attributes.get("role", "").split() + attributes.get("class", "").split()
        ):
            markers |= _boilerplate_markers(name)
        if self._open["article"] or self._open["main"]:
            markers.discard("header")
        return bool(markers) and tag not in HEADING_TAGS


def _boilerplate_markers(name: str) -> set[str]:
    """Return the boilerplate tokens in a name. ``has-sidebar`` and ``nav-open`` yield none."""
    words = [word.lower() for word in _NAME_TOKEN_PATTERN.findall(name)]
    if not words or words[-1] in _STATE_WORDS:
        return set()
    markers = (
        set(takewhile(lambda word: word not in _QUALIFIER_WORDS, words))
        & _BOILERPLATE_WORDS
    )
    return markers if _ARTICLE_WORDS.isdisjoint(words) else markers - {"header"}


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )
