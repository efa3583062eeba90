"""Parse an HTML page into block elements and text blocks, each identified by a structural hash (its ``role``)."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from itertools import zip_longest

from xxhash import xxh3_64_intdigest

# HTML block elements, divided into layout containers and paragraph-level tags.
CONTAINER_TAGS = frozenset(
    "article aside center dialog div fieldset footer form header main nav section td".split()
)
PARAGRAPH_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li menu ol p pre "
    "summary table th tr ul".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th",
    "th": "td th",
    "tr": "td th tr",
}

# Tags and class, id or role keywords that mark an element as boilerplate rather than main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog footer masthead menu modal nav navbar navigation newsletter notice pagination "
    "popup promo related share sidebar social sponsor sponsored subscribe widget".split()
)

# Matches a comment, a declaration, an entire element that is never rendered as body text, or a single tag.
_MARKUP_REGEX = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?"
    r"|(script|style|title|textarea|noscript|iframe|template|svg|select|button|object|audio|video|canvas)"
    r"(?=[\s/>])[^>]*+(?:(?<=/)>|.*?(?:</\1\s*>|\Z))"
    r"""|(/?)([a-z][^\s/>]*+)((?:=\s*"[^"]*+"|=\s*'[^']*+'|[^>=]++|=)*+)>?)""",
    re.DOTALL | re.IGNORECASE,
)
_ATTRIBUTE_REGEX = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_HIDDEN_STYLE_REGEX = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Names that vary between pages, such as "post-17", "tag-ads" or "has-sidebar". Excludes grid widths like "col-md-8".
_VOLATILE_NAME_REGEX = re.compile(
    r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*|(?<!col)(?<!-[a-z]{2})[-_]\d+"
)
_LETTERS_REGEX = re.compile("[a-z]+")


@dataclass(eq=False)
class Element:
    """A block element. ``role`` hashes its DOM path: tags, names and each container's index among matching siblings."""

    tag: str
    names: str
    role: int
    parent: Element | None = None
    is_furniture: bool = False
    article: Element | None = None
    is_leaf: bool = True

    @property
    def is_container(self) -> bool:
        """Whether this is a layout container. An unnamed leaf below the top level is treated as a paragraph."""
        return self.tag in CONTAINER_TAGS and bool(
            self.names or not self.is_leaf or not self.parent.tag
        )


@dataclass(eq=False)
class TextBlock:
    """Contiguous text directly inside an element. Its ``role`` is a hash of that element's ``role`` and the text."""

    element: Element
    role: int
    text: str
    prose_chars: int


class Page:
    """A parsed page: its elements, text blocks and role hash sequence (``tokens``), all in document order.

    As in a browser, malformed markup is tolerated: unmatched end tags are ignored and missing ones are inferred.
    """

    def __init__(self, html: str):
        self.root = Element("", "", 0)
        self.elements: list[Element] = []
        self.blocks: list[TextBlock] = []
        self.tokens: list[int] = []
        self._current = self.root
        self._open_tags = Counter()
        self._seen_roles = Counter()
        self._pieces: list[str] = []
        self._link_chars = 0
        self._read(_MARKUP_REGEX.split(html.removeprefix("\N{BYTE ORDER MARK}")))
        self._spread_furniture()

    def _read(self, parts: list[str | None]) -> None:
        in_link = after_break = False
        for text, closing_slash, tag, attributes in zip_longest(
            parts[0::5], parts[2::5], parts[3::5], parts[4::5]
        ):
            if text:
                self._pieces.append(text := unescape(text))
                self._link_chars += len(text) if in_link else 0
                after_break = after_break and text.isspace()
            tag = tag and tag.lower()
            if tag in PARAGRAPH_TAGS or tag in CONTAINER_TAGS:
                self._end_block()
                if closing_slash:
                    self._close(tag)
                    in_link = False
                else:
                    self._open(tag, attributes)
            elif tag == "a":
                in_link = not closing_slash and "href" in attributes.lower()
            elif tag == "hr" or tag == "br" and after_break:
                self._end_block()
            elif tag == "br":
                self._pieces.append(" ")
                after_break = True
        self._end_block()
        while self._current is not self.root:
            self._close(self._current.tag)

    def _end_block(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                block = TextBlock(
                    self._current,
                    _hash_role(self._current, text),
                    text,
                    max(len(text) - self._link_chars, 0),
                )
                self.blocks.append(block)
                self.tokens.append(block.role)
            self._pieces, self._link_chars = [], 0

    def _open(self, tag: str, attributes: str) -> None:
        while self._current.tag in ("p", *_IMPLIED_END_TAGS.get(tag, "").split()):
            self._close(self._current.tag)
        parent = self._current
        names, is_boilerplate = (
            _parse_attributes(attributes) if attributes else ("", False)
        )
        is_page_header = parent.article is None and (
            tag == "header" or names in ("header", "site-header")
        )
        role = _hash_role(parent, f"\n{tag} {names}")
        if tag in CONTAINER_TAGS:
            self._seen_roles[role] += 1
            role = _hash_role(parent, f"\n{tag} {names} {self._seen_roles[role]}")

        element = Element(
            tag,
            names,
            role,
            parent,
            is_boilerplate or is_page_header or tag in _BOILERPLATE_TAGS,
        )
        element.article = element if tag in ("article", "main") else parent.article
        parent.is_leaf, self._current = False, element
        self._open_tags[tag] += 1
        self.elements.append(element)
        self.tokens.append(role)

    def _close(self, tag: str) -> None:
        remaining = max(self._open_tags[tag] - 1, 0)
        while self._open_tags[tag] > remaining:
            self._open_tags[self._current.tag] -= 1
            self.tokens.append(-self._current.role)
            self._current = self._current.parent

    def _spread_furniture(self) -> None:
        """Propagate the boilerplate flag to descendants.

        An element containing an ``h1`` or ``main`` and most of the text is treated as a wrapper regardless of its name.
        """
        char_counts = dict.fromkeys([self.root, *self.elements], 0)
        title_ancestors = set()
        for block in self.blocks:
            char_counts[block.element] += block.prose_chars
        for element in reversed(self.elements):
            char_counts[element.parent] += char_counts[element]
            if element.tag in ("h1", "main") or element in title_ancestors:
                title_ancestors.add(element.parent)
        for element in self.elements:
            is_wrapper = (
                element in title_ancestors
                and 2 * char_counts[element] > char_counts[self.root]
            )
            element.is_furniture = (
                element.parent.is_furniture or element.is_furniture and not is_wrapper
            )


def _hash_role(parent: Element, name: str) -> int:
    return xxh3_64_intdigest(name.encode(), parent.role) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return an element's stable class, id and role names, and whether it is hidden or has a boilerplate keyword."""
    values = {
        name: "".join(value)
        for name, *value in _ATTRIBUTE_REGEX.findall(attributes.lower())
    }
    names = _VOLATILE_NAME_REGEX.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = (
        "hidden" in values
        or _HIDDEN_STYLE_REGEX.search(values.get("style", "")) is not None
    )
    return " ".join(names.split()), is_hidden or not _BOILERPLATE_WORDS.isdisjoint(
        _LETTERS_REGEX.findall(names)
    )
