"""Parse possibly malformed HTML into text blocks, each linked to its ancestor block elements."""

import re
from collections import Counter
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Tags grouped by their role in the HTML standard. Any other element is inline and does not end a block.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form header hgroup hr legend li main menu nav ol p pre search section summary table tbody td tfoot "
    "th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title xmp".split()
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the ancestor search).
IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ol", "ul", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}

# Matches a comment, tag or declaration, including one truncated by the end of the input.
_MARKUP = re.compile(
    r"<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?"""
    r"|<[!?/][^>]*+>?",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_RAW_TEXT_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in RAW_TEXT_TAGS
}
# Truncates numeric references: code points have at most seven digits, and Python rejects very long integer strings.
_NUMERIC_CHAR_REF = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


@dataclass(eq=False, slots=True)
class Element:
    """A block element. ``names`` holds the tokens from its class, id and role attributes, excluding digits."""

    tag: str
    names: frozenset[str]
    parent: "Element | None"
    hidden: bool = False


class Block(NamedTuple):
    """A text block with markup stripped, character references decoded and whitespace collapsed."""

    element: Element
    text: str
    linked: int  # number of characters inside links


@lru_cache(maxsize=4_096)
def _parse_attributes(attributes: str) -> tuple[frozenset[str], bool]:
    """Return an element's lowercased class, id and role tokens, and whether it is hidden."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = _NAME_WORD.findall(
        " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    hidden = (
        "hidden" in values
        or values.get("aria-hidden") == "true"
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return frozenset(name.lower() for name in names), bool(hidden)


class Page:
    """A parsed page's text ``blocks`` and block ``elements`` (root first, parents before their children)."""

    def __init__(self, html: str):
        self.blocks: list[Block] = []
        self.elements = [Element("body", frozenset(), None)]
        self._current = self.elements[0]
        self._open = Counter()
        self._texts = []
        self._linked = 0
        self._in_link = False
        self._line_is_empty = True
        position = 0
        while markup := _MARKUP.search(html, position):
            self._add_text(html[position : markup.start()])
            position = markup.end()
            tag = (markup[2] or "").lower()
            if markup[1]:
                self._end(tag)
            elif tag in RAW_TEXT_TAGS and not markup[3].endswith("/"):
                position = _RAW_TEXT_END[tag].search(html, position).start()
            elif tag:
                self._start(tag, markup[3])
        self._add_text(html[position:])
        self._end_block()

    def _add_text(self, text: str) -> None:
        if text and not self._current.hidden:
            self._texts.append(
                unescape(_NUMERIC_CHAR_REF.sub(r"&#\1", text)) if "&" in text else text
            )
            self._linked += len(self._texts[-1].strip()) * self._in_link
            self._line_is_empty &= text.isspace()

    def _break_line(self) -> None:
        """Treat a single line break as whitespace and an empty line as the end of the block."""
        if self._line_is_empty:
            self._end_block()
        self._add_text(" ")
        self._line_is_empty = True

    def _end_block(self) -> None:
        if not self._current.hidden:
            if text := " ".join("".join(self._texts).split()):
                self.blocks.append(
                    Block(self._current, text, min(self._linked, len(text)))
                )
            self._texts, self._linked = [], 0

    def _start(self, tag: str, attributes: str) -> None:
        if tag == "a":
            self._in_link = "href" in attributes.lower()
            return
        names, hidden = _parse_attributes(attributes)
        if tag in BLOCK_TAGS:
            self._end_implied(tag)
            self._end_block()
        elif tag == "br":
            self._break_line()
        hidden = (
            hidden
            or tag in NON_TEXT_TAGS
            or (self._current.hidden and tag == self._current.tag)
        )
        if tag not in VOID_TAGS and (
            tag in BLOCK_TAGS or (hidden and not attributes.endswith("/"))
        ):
            self._current = Element(
                tag, names, self._current, hidden or self._current.hidden
            )
            self.elements.append(self._current)
            self._open[tag] += 1

    def _end_implied(self, tag: str) -> None:
        """Apply implied end tags: close a paragraph before any block, and a list item, cell or row before the next."""
        if self._open["p"]:
            self._end("p")
        if self._current.tag in HEADING_TAGS and (tag in HEADING_TAGS or tag == "p"):
            self._end(self._current.tag)
        tags_to_close, boundary_tags = IMPLIED_END_TAGS.get(tag, ((), ()))
        if any(self._open[name] for name in tags_to_close):
            element = self._current
            while element.tag not in tags_to_close and element.tag not in boundary_tags:
                element = element.parent
            if element.tag in tags_to_close:
                self._end(element.tag)

    def _end(self, tag: str) -> None:
        if tag == "a" or (tag in BLOCK_TAGS and self._texts):
            self._in_link = False
        target_open_count = self._open[tag] - 1
        while self._open[tag] > max(target_open_count, 0):
            self._end_block()
            self._open[self._current.tag] -= 1
            self._current = self._current.parent
