"""Parse an HTML page into the nodes and text blocks it contributes to its site style tree.

A node is a block element, identified by its path from the root. Siblings with the same tag and
classes, such as the paragraphs of an article, are merged into one node. Digits in class names and
ids are ignored because they are often page-specific, so unnamed and numbered containers are
distinguished by position instead.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser

import pyarrow as pa
from xxhash import xxh64_intdigest

# HTML tags, grouped by how they are rendered.
VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
IGNORED_TAGS = set(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
HEADING_TAGS = set("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = set("center div section table td".split())
BLOCK_TAGS = (
    HEADING_TAGS
    | CONTAINER_TAGS
    | set(
        "address article aside blockquote caption dd details dialog dl dt fieldset figcaption figure "
        "footer form header li main menu nav ol p pre summary th tr ul".split()
    )
)
# Elements that each start tag implicitly closes, innermost first, after closing any open <p>.
IMPLIED_END_TAGS = {
    "li": ["li"],
    "dd": ["dd", "dt"],
    "dt": ["dd", "dt"],
    "td": ["td", "th"],
    "th": ["td", "th"],
    "tr": ["td", "th", "tr"],
} | dict.fromkeys(HEADING_TAGS, sorted(HEADING_TAGS))

# Tags, ARIA roles and class or id keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = set("aside dialog footer header menu nav".split())
BOILERPLATE_ROLES = set(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = set(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies footer header masthead menu nav navbar navigation newsletter notice popup "
    "promo related share sidebar social sponsor sponsored subscribe".split()
)

PAGE_SCHEMA = (
    "digest bigint, nodes array<struct<path bigint, parent int, role int, heading int>>, "
    "features array<struct<node int, feature bigint, chars bigint, link_chars bigint>>, "
    "blocks array<struct<node int, text string>>"
)

_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


class Role(IntEnum):
    """A node's content role, inferred from the markup."""

    SIDE = 0
    BESIDE_ARTICLE = 1
    UNMARKED = 2
    ARTICLE = 3


@dataclass(slots=True, eq=False)
class _Element:
    """A block element; ``chars`` counts its non-link characters, including descendants."""

    tag: str
    name: str
    parent: _Element | None
    is_side: bool = False
    has_side_name: bool = False
    is_article: bool = False
    holds_title: bool = False
    chars: int = 0
    role: Role = Role.UNMARKED
    node: int = 0
    children: Counter = field(default_factory=Counter)


@dataclass(slots=True)
class _OpenTag:
    """An open tag; ``block_depth`` is the stack index of the nearest block (self or ancestor)."""

    tag: str
    element: _Element
    block_depth: int
    is_unseen: bool
    is_link: bool


class _PageParser(HTMLParser):
    """Collects block elements and their text, closing unclosed tags much as a browser does."""

    def __init__(self) -> None:
        super().__init__()
        self.elements = [_Element("body", "", None)]
        self.blocks: list[tuple[_Element, str, int]] = []
        self._stack = [_OpenTag("", self.elements[0], 0, False, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._link_chars = 0

    def read(self, html: str) -> None:
        self.feed(html)
        self.close()
        self._end_block()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        return self.parse_bogus_comment(start, report)

    def handle_data(self, data: str) -> None:
        if not (top := self._stack[-1]).is_unseen:
            self._pieces.append(data)
            self._link_chars += len(" ".join(data.split())) if top.is_link else 0

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag == "br":
            self.handle_data(" ")
        elif tag == "hr" and not self._stack[-1].is_unseen:
            self._end_block()
        if tag in VOID_TAGS or tag in ("html", "head", "body"):
            return
        attrs = {name: value or "" for name, value in attributes}
        if tag in BLOCK_TAGS:
            for tag_to_close in ("p", *IMPLIED_END_TAGS.get(tag, ())):
                if self._stack[-1].element.tag == tag_to_close:
                    self._close_to(self._stack[-1].block_depth)
        elif tag == "a":
            self.handle_endtag("a")
        top = self._stack[-1]
        is_hidden = top.is_unseen or tag in IGNORED_TAGS or _is_hidden(attrs)
        is_link = top.is_link or (tag == "a" and "href" in attrs)
        element, depth = top.element, top.block_depth
        if tag in BLOCK_TAGS:
            self._end_block()
            element = _create_child_element(top.element, tag, attrs)
            depth = len(self._stack)
            self.elements.append(element)
        self._depths[tag].append(len(self._stack))
        self._stack.append(_OpenTag(tag, element, depth, is_hidden, is_link))

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths.get(tag):
            if (
                tag in BLOCK_TAGS
                or tag in IGNORED_TAGS
                or depths[-1] > self._stack[-1].block_depth
            ):
                self._close_to(depths[-1])

    def _close_to(self, depth: int) -> None:
        if depth <= self._stack[-1].block_depth:
            self._end_block()
        while len(self._stack) > depth:
            self._depths[self._stack.pop().tag].pop()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            element = self._stack[-1].element
            # Titles are often permalinks, so don't count them as link text.
            link_chars = 0 if element.tag == "h1" else min(self._link_chars, len(text))
            element.chars += len(text) - link_chars
            self.blocks.append((element, text, link_chars))
        self._pieces.clear()
        self._link_chars = 0


def read_pages(htmls: pa.StringArray, page_type: pa.DataType) -> pa.StructArray:
    """Parse each HTML page into a ``PAGE_SCHEMA`` struct."""
    return pa.array([parse_page(html) for html in htmls.to_pylist()], page_type)


def parse_page(html: str) -> tuple[int, list[tuple], list[tuple], list[tuple]]:
    """Return a page's main-content digest, nodes (parents first), features and text blocks.

    A feature is a hash of either a distinct text in a node or the node's style (the sequence of
    its children). Style features have a character count of 0.
    """
    parser = _PageParser()
    parser.read(html)
    _assign_roles(parser.elements, parser.blocks)

    nodes = [(0, -1, parser.elements[0].role, 0)]
    children: list[dict[str, int]] = [{}]
    for element in parser.elements[1:]:
        parent = element.parent.node
        name = f"{element.name}:{element.role}"
        element.node = children[parent].setdefault(name, len(nodes))
        if element.node == len(nodes):
            heading_level = int(element.tag[1]) if element.tag in HEADING_TAGS else 0
            nodes.append(
                (_hash(name, nodes[parent][0]), parent, element.role, heading_level)
            )
            children.append({})

    features = {
        (node, _hash(" ".join(names))): [0, 0] for node, names in enumerate(children)
    }
    digest = 0
    for element, text, link_chars in parser.blocks:
        feature = _hash(text, 1)
        counts = features.setdefault((element.node, feature), [0, 0])
        counts[0] += len(text)
        counts[1] += link_chars
        if element.role >= Role.UNMARKED:
            digest = _hash(str(feature), digest)
    blocks = [(element.node, text) for element, text, _ in parser.blocks]
    return digest, nodes, [(*key, *counts) for key, counts in features.items()], blocks


def _create_child_element(
    parent: _Element, tag: str, attrs: dict[str, str]
) -> _Element:
    class_and_id = (
        f"{attrs.get('class', '')} {'' if tag in HEADING_TAGS else attrs.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    name = ".".join([tag, *sorted(words)])
    if tag in CONTAINER_TAGS and (not words or any(map(str.isdigit, class_and_id))):
        parent.children[tag] += 1
        name += f"[{parent.children[tag]}]"
    role = attrs.get("role")
    # A header inside an article contains its title, so it is not boilerplate.
    exempt = {"header"} if parent.is_article else set()
    return _Element(
        tag,
        name,
        parent,
        is_side=(tag in BOILERPLATE_TAGS and tag not in exempt)
        or role in BOILERPLATE_ROLES,
        has_side_name=tag == "form"
        or not BOILERPLATE_KEYWORDS.isdisjoint(words - exempt),
        is_article=parent.is_article or not {"article", "main"}.isdisjoint([tag, role]),
        holds_title=tag in ("h1", "main"),
    )


def _assign_roles(
    elements: list[_Element], blocks: list[tuple[_Element, str, int]]
) -> None:
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.holds_title |= element.holds_title
    for element in elements[1:]:
        # A form or a class such as "has-sidebar" may wrap the whole page.
        wraps_page = element.holds_title and 2 * element.chars > elements[0].chars
        is_boilerplate = element.is_side or (element.has_side_name and not wraps_page)
        if is_boilerplate or element.parent.role == Role.SIDE:
            element.role = Role.SIDE
        elif element.is_article:
            element.role = Role.ARTICLE
    chars_by_role = Counter()
    for element, text, link_chars in blocks:
        chars_by_role[element.role] += len(text) - link_chars
    # A short, untitled article may just be a teaser, so it should not demote unmarked content.
    has_title = any(
        element.holds_title for element in elements if element.role == Role.ARTICLE
    )
    if has_title or chars_by_role[Role.ARTICLE] > chars_by_role[Role.UNMARKED]:
        for element in elements:
            if element.role == Role.UNMARKED and element.tag != "h1":
                element.role = Role.BESIDE_ARTICLE


def _is_hidden(attrs: dict[str, str]) -> bool:
    return "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))


def _hash(text: str, seed: int = 0) -> int:
    return xxh64_intdigest(text.encode(), seed) >> 1
