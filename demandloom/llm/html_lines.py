"""Extract visible text from HTML as one line per block, with flags derived from the markup."""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Bit flags for a line's context. ``FURNITURE`` marks boilerplate, and ``PROSE`` marks a paragraph,
# heading or list inside an <article>.
FURNITURE, MAIN, ARTICLE, PROSE, _LINK, _HIDDEN = (1 << bit for bit in range(6))

_PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote td th figcaption".split()
)
_BOILERPLATE_TAGS = frozenset("nav aside footer menu dialog form".split())
_BLOCK_TAGS = {*_PROSE_TAGS, *_BOILERPLATE_TAGS} | {
    *"html body main article section header hgroup div center address hr ul ol dl".split(),
    *"table caption thead tbody tfoot tr figure fieldset legend details summary".split(),
}
_HIDDEN_TAGS = frozenset(
    "template svg canvas object audio video select button datalist".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_RAW_TAGS = "script style title textarea iframe noscript noframes".split()
# Maps an element to the start tags that implicitly close it when it is the innermost open block.
_SIBLING_TAGS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr"}}
_SIBLING_TAGS |= {"td": {"td", "th", "tr"}, "th": {"td", "th", "tr"}, "p": _BLOCK_TAGS}

# Keywords in a class, id or role attribute that indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adv advert adverts advertisement banner sponsor sponsored promo cookie cookies consent
    notice newsletter subscribe popup modal sidebar widget menu nav navbar navigation breadcrumb
    breadcrumbs pagination masthead header footer comment comments replies related share social
    complementary contentinfo""".split()
)
# Classes that describe the layout or part of the article, such as "has-sidebar" or "entry-header".
_IGNORED_CLASS_RE = re.compile(
    r"\b(?:has|with|without|no|tag|category)[-_]\S*|\b(?:article|entry|post)[-_]+header"
)
_NAMING_ATTRIBUTE_RE = re.compile(
    r"""\s(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|\S+)""", re.IGNORECASE
)
_MARKUP_RE = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>=]++|=)*+)(?:>|\Z)"""
    r"|!--.*?(?:-->|\Z)|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?|\Z", re.IGNORECASE) for tag in _RAW_TAGS
}
_MENU_LINK_DENSITY = 0.8


def extract_text_lines(html: str) -> list[tuple[str, int]]:
    """Return each block's text and flags in document order, tolerating unclosed and unmatched tags.

    Character references are decoded, and whitespace within a block, including line breaks, is
    collapsed to one space. A block with high link density is treated as a menu unless it is article
    prose. An element containing an <h1> and most of the page's text is not treated as boilerplate,
    regardless of its tag or attributes.
    """
    parser, position = _PageParser(), 0
    while match := _MARKUP_RE.search(html, position):
        if match.start() > position:
            parser.add(html[position : match.start()])
        position = match.end()
        closing, tag, attributes = match.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            parser.close(tag)
        elif tag in _RAW_END_TAG_PATTERNS:
            position = _RAW_END_TAG_PATTERNS[tag].search(html, position).end()
        else:
            parser.open(tag, attributes)
    parser.add(html[position:])
    return parser.finish()


@dataclass
class _BoilerplateElement:
    """A suspected boilerplate element and its character span."""

    start: int
    end: float = math.inf
    has_headline: bool = False


class _OpenElement(NamedTuple):
    """An open element with its closest block and boilerplate ancestors, including itself."""

    tag: str = ""
    flags: int = 0
    block: str = ""
    furniture: _BoilerplateElement | None = None


class _PageParser:
    """Accumulates text lines while tracking the stack of open elements."""

    def __init__(self):
        self._lines, self._size = [], 0
        self._stack = [_OpenElement()]
        self._n_open = Counter()
        self._pieces = []
        self._holder = _OpenElement()
        self._linked = 0

    def add(self, text: str) -> None:
        if not (parent := self._stack[-1]).flags & _HIDDEN:
            self._pieces.append(text := unescape(text))
            self._holder = parent
            if parent.flags & _LINK:
                self._linked += len("".join(text.split()))

    def open(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._end_line()
            while tag in _SIBLING_TAGS.get(self._stack[-1].block, ()):
                self.close(self._stack[-1].block)
        if tag in _VOID_TAGS or tag in _HIDDEN_TAGS and attributes.endswith("/"):
            if tag == "br":
                self.add(" ")
            return
        _, flags, block, boilerplate = self._stack[-1]
        has_boilerplate_attrs = (
            attributes
            and tag not in ("html", "body")
            and _has_boilerplate_attributes(attributes)
        )
        is_page_header = tag == "header" and not flags & ARTICLE
        if tag == "main":
            flags, boilerplate = flags | MAIN, None
        elif (
            tag in _BOILERPLATE_TAGS
            or is_page_header
            or has_boilerplate_attrs
            and is_block
        ):
            boilerplate = _BoilerplateElement(self._size)
        elif tag in _HIDDEN_TAGS or has_boilerplate_attrs and block != "pre":
            flags |= _HIDDEN
        if tag == "article":
            flags |= ARTICLE
        elif tag in _PROSE_TAGS and flags & ARTICLE:
            flags |= PROSE
        elif tag == "a" and "href" in attributes.lower():
            flags |= _LINK
        if tag == "h1":
            for ancestor in filter(
                None, [element.furniture for element in self._stack]
            ):
                ancestor.has_headline = True
        self._stack.append(
            _OpenElement(tag, flags, tag if is_block else block, boilerplate)
        )
        self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
        while self._n_open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                self._end_line()
            closed = self._stack.pop()
            self._n_open[closed.tag] -= 1
            if closed.furniture and closed.furniture is not self._stack[-1].furniture:
                closed.furniture.end = self._size
            if closed.tag == tag:
                break

    def finish(self) -> list[tuple[str, int]]:
        def is_page_wrapper(element: _BoilerplateElement) -> bool:
            span_length = min(element.end, self._size) - element.start
            return element.has_headline and 2 * span_length > self._size

        self._end_line()
        return [
            (
                line,
                (
                    flags | FURNITURE
                    if boilerplate and not is_page_wrapper(boilerplate)
                    else flags
                ),
            )
            for line, flags, boilerplate in self._lines
        ]

    def _end_line(self) -> None:
        if words := "".join(self._pieces).split():
            line = " ".join(words)
            flags = self._holder.flags & ~_LINK
            n_chars = len(line) - len(words) + 1
            if not flags & PROSE and self._linked >= _MENU_LINK_DENSITY * n_chars:
                flags |= FURNITURE
            self._lines.append((line, flags, self._holder.furniture))
            self._size += n_chars
        self._pieces, self._linked = [], 0


def _has_boilerplate_attributes(attributes: str) -> bool:
    if not (values := _NAMING_ATTRIBUTE_RE.findall(attributes)):
        return False
    normalized = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", " ".join(values)).lower()
    return not _BOILERPLATE_KEYWORDS.isdisjoint(
        re.findall("[a-z]+", _IGNORED_CLASS_RE.sub(" ", normalized))
    )
