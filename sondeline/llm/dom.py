"""A lenient HTML parser that flattens the DOM trees of many pages into parallel lists."""

import re
from collections import Counter
from collections.abc import Iterable
from functools import lru_cache
from html import unescape
from typing import NamedTuple

# Elements that do not break a line of text.
INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rt "
    "ruby s samp small span strike strong sub sup time tt u var".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

_IGNORED_TAGS = frozenset(
    "area base body col head html img link meta param source track wbr".split()
)
_VOID_TAGS = frozenset("embed hr input".split())
_NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)

# Start tags that implicitly close open elements.
_PARAGRAPH_CLOSING_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote center dd details dialog div dl dt fieldset figcaption "
    "figure footer form header hgroup hr li main menu nav ol p pre section "
    "table td th tr ul".split()
)
_CELL_TAGS = {"td", "th"}
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(_CELL_TAGS, _CELL_TAGS),
    "tr": {*_CELL_TAGS, "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {*_CELL_TAGS, "tr", "thead", "tbody"}),
}

# As in browsers, elements nested beyond this depth become siblings. Their text is preserved.
_MAX_DEPTH = 512

_MARKUP = re.compile(
    r"""<(?:
        !-- (?: -?> | .*? (?:-->|\Z) )
      | (script|style|title|textarea|noscript|noframes|iframe) (?=[\s/>])
            (?: [^>]*/> | .*? (?:</\1\s*>|\Z) )
      | (/?) ([a-z][^\s/>]*+) ((?: [^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')? )*+) (?:>|\Z)
      | [!?/] [^>]*+ (?:>|\Z)
    )""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_LONG_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class Element(NamedTuple):
    """An HTML tag and the words in its class, id, role and itemprop attributes."""

    tag: str
    words: tuple[str, ...] = ()
    hidden: bool = False


TEXT = Element("#text")


class Nodes:
    """DOM nodes of a batch of pages in document order. Node ``i`` has descendants ``i + 1:ends[i]``.

    Text nodes are leaves. Inline elements with no ``Element.words`` are merged into them. Scripts,
    styles, comments and hidden text are dropped.
    """

    def __init__(self, pages: Iterable[str]):
        self.elements: list[Element] = []
        self.parents: list[int] = []
        self.depths: list[int] = []
        self.ends: list[int] = []
        self.linked: list[int] = []
        self.roots: list[int] = []
        self._pieces: list[list[str]] = []
        for page in pages:
            self._read(page)
        # A text node ends with a space whenever a block element or whitespace follows it.
        self.texts = ["".join(fragments) for fragments in self._pieces]

    def _read(self, page: str) -> None:
        self._open, self._counts = [], Counter()
        self._hidden = self._link_depth = 0
        self._leaf, self._leaf_open = None, False
        self.roots.append(len(self.elements))
        self._push(Element("body"))
        parts = _MARKUP.split(page)
        self._text(parts[0].removeprefix("\N{BYTE ORDER MARK}"))
        for closing_slash, tag, attributes, text in zip(
            *(parts[i::5] for i in range(2, 6))
        ):
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._text(text)
        while self._open:
            self._pop()

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _IGNORED_TAGS:
            return
        if tag == "br":
            return self._text(" ")
        element = _parse_element(tag, attributes)
        if tag == "a" and "href" in attributes.lower():
            self._link_depth = len(self._open)
        if tag in _PARAGRAPH_CLOSING_TAGS and self._counts["p"]:
            self._end("p")
        while self.elements[self._open[-1]].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._pop()
        if tag not in INLINE_TAGS or element.words or element.hidden:
            self._push(element)
            if tag in _VOID_TAGS or (attributes.endswith("/") and self._hidden):
                self._pop()

    def _end(self, tag: str) -> None:
        current_tag = self.elements[self._open[-1]].tag
        if tag == "a":
            self._link_depth = 0
        if (
            tag in INLINE_TAGS
            and current_tag not in INLINE_TAGS
            or tag in _IGNORED_TAGS
        ):
            return
        if tag in HEADING_TAGS and current_tag in HEADING_TAGS:
            tag = current_tag
        if self._counts[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._text(" ")

    def _text(self, text: str) -> None:
        if self._hidden or not text:
            return
        if "&" in text:
            text = unescape(_LONG_REFERENCE.sub(r"&#\1", text))
        if not self._leaf_open and not text.isspace():
            self._leaf, self._leaf_open = self._add(TEXT), True
        if self._leaf is not None:
            self._pieces[self._leaf].append(text)
            if self._link_depth:
                self.linked[self._leaf] += len(" ".join(text.split()))

    def _add(self, element: Element) -> int:
        depth = min(len(self._open), _MAX_DEPTH)
        self.elements.append(element)
        self.parents.append(self._open[depth - 1] if depth else -1)
        self.depths.append(depth)
        self.ends.append(len(self.elements))
        self.linked.append(0)
        self._pieces.append([])
        return len(self.elements) - 1

    def _push(self, element: Element) -> None:
        self._interrupt(element)
        self._open.append(self._add(element))
        self._counts[element.tag] += 1
        self._hidden += element.hidden

    def _pop(self) -> str:
        node = self._open.pop()
        element = self.elements[node]
        self.ends[node] = len(self.elements)
        self._counts[element.tag] -= 1
        self._hidden -= element.hidden
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        self._interrupt(element)
        return element.tag

    def _interrupt(self, element: Element) -> None:
        self._leaf_open = False
        if self._leaf is not None and element.tag not in INLINE_TAGS:
            self._pieces[self._leaf].append(" ")


@lru_cache(maxsize=1024)
def _parse_element(tag: str, attributes: str) -> Element:
    values = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(
        values.get(name, "") for name in ("class", "id", "role", "itemprop")
    )
    words = tuple(sorted({word.lower() for word in _NAME_WORD.findall(names)}))
    hidden = (
        tag in _NON_PROSE_TAGS
        or "hidden" in values
        or _HIDDEN_STYLE.search(values.get("style", ""))
    )
    return Element(tag, words, bool(hidden))
