"""Strip HTML markup from a page, returning its text lines and their positions in the element tree."""

import html
import re
from dataclasses import dataclass

# HTML tags grouped by how they affect text extraction.
RAW_TEXT_TAGS = frozenset(
    "script style title textarea noscript iframe xmp noembed noframes".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset(
    "html body div main article section nav aside header footer form center dialog menu td".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = (
    CONTAINER_TAGS
    | HEADING_TAGS
    | frozenset(
        "p ul ol li dl dt dd table caption thead tbody tfoot tr th blockquote pre figure figcaption "
        "address details summary fieldset legend hgroup br hr".split()
    )
)
BOILERPLATE_TAGS = frozenset(
    "nav aside header footer form dialog menu button select label svg template object canvas audio video".split()
)
# ARIA roles that mark boilerplate around the main content.
BOILERPLATE_ROLES = frozenset(
    "navigation banner contentinfo complementary search dialog alertdialog alert menu menubar form".split()
)
# A class or id indicates boilerplate only if it consists entirely of the words below: `cookie-notice` matches, but
# `social-impact` does not. Layout words are not sufficient on their own.
COMMENT_WORDS = frozenset("comment comments reply replies respond disqus".split())
BOILERPLATE_WORDS = COMMENT_WORDS | frozenset(
    "nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar header masthead footer "
    "copyright sidebar aside widget related recommended trending share sharing social notice cookie cookies consent "
    "gdpr banner popup modal newsletter subscribe signup login ad ads adsbygoogle advert adverts advertisement "
    "sponsor sponsored promo".split()
)
LAYOUT_WORDS = frozenset(
    "site page main primary secondary global top bottom left right inline sticky mobile user reader post posts "
    "articles stories area section wrap wrapper container box block bar panel slot unit list item thread form links "
    "buttons icons body text".split()
)

_TOKEN_PATTERN = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        |[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL | re.VERBOSE,
)
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for name in RAW_TEXT_TAGS
}
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# A decimal character reference longer than any code point. Python's int() rejects strings with thousands of digits.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{8,}+);?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from `first` (inclusive) to `last` (exclusive)."""

    name: str
    parent: "Element | None"
    first: int
    last: int = 0
    classes: str = ""
    furniture: bool = False
    comment: bool = False
    hidden: bool = False
    article: bool = False


@dataclass(slots=True)
class Line:
    """A block's text, its count of link characters, and the number of container tags since the previous line."""

    text: str
    linked: int
    block: Element
    gap: int


def _decode_entities(raw_text: str) -> str:
    if "&#" in raw_text:
        raw_text = _LONG_CHAR_REF_PATTERN.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:8]};", raw_text
        )
    return html.unescape(raw_text)


def _find_boilerplate_words(names: str) -> frozenset[str]:
    """Return the non-layout words from the class names or ids that indicate boilerplate."""
    word_sets = (
        {word.lower() for word in _NAME_PART_PATTERN.findall(name)} - LAYOUT_WORDS
        for name in names.split()
    )
    return frozenset().union(
        *(words for words in word_sets if words <= BOILERPLATE_WORDS)
    )


def _annotate_element(element: Element, raw_attrs: str, in_code: bool) -> Element:
    attrs = (
        {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )
    role = attrs.get("role", "").lower()
    element.classes = attrs.get("class", "")
    # Ignore class and id hints on headings, inline elements and code, which belong to the surrounding text.
    is_structural = (
        element.name in BLOCK_TAGS and element.name not in HEADING_TAGS and not in_code
    )
    boilerplate_words = (
        _find_boilerplate_words(f"{element.classes} {attrs.get('id', '')}")
        if is_structural and attrs
        else frozenset()
    )
    element.comment = not boilerplate_words.isdisjoint(COMMENT_WORDS)
    element.article = (
        element.name == "article"
        or role == "article"
        or attrs.get("itemprop") == "articleBody"
    )
    element.hidden = (
        "hidden" in attrs
        or attrs.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attrs.get("style", "")))
    )
    element.furniture = element.name in BOILERPLATE_TAGS or (
        element.name not in ("html", "body", "main")
        and (role in BOILERPLATE_ROLES or bool(boilerplate_words))
    )
    return element


class _MarkupStripper:
    """Consumes a page's tags and text in document order. Unclosed elements are closed along with their parent."""

    def __init__(self) -> None:
        self.lines: list[Line] = []
        self.elements = [Element("html", None, 0)]
        self._open = self.elements[:]
        self._blocks = self.elements[:]
        self._depths: dict[str, int] = {}
        self._silent = 0
        self._pieces: list[str] = []
        self._linked = self._gap = 0

    def text(self, raw_text: str) -> None:
        if not self._silent:
            self._pieces.append(decoded := _decode_entities(raw_text))
            if self._depths.get("a"):
                self._linked += len(decoded.strip())

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            if tag not in VOID_TAGS and self._blocks[-1].name == "p":
                self.end("p")
        if tag in VOID_TAGS or tag in ("svg", "a") and raw_attrs.endswith((" /", '"/')):
            return
        if (
            tag == self._blocks[-1].name
            and tag in ("li", "dt", "dd", "td", "th")
            or tag == "a"
        ):
            self.end(tag)
        in_code = bool(self._depths.get("pre") or self._depths.get("code"))
        element = _annotate_element(
            Element(tag, self._blocks[-1], len(self.lines)), raw_attrs, in_code
        )
        self._gap += tag in CONTAINER_TAGS
        self._open.append(element)
        self._depths[tag] = self._depths.get(tag, 0) + 1
        self._silent += self._silences(element)
        if tag in BLOCK_TAGS:
            self._blocks.append(element)
            self.elements.append(element)

    def end(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
        while self._depths.get(tag) and self._close().name != tag:
            pass

    def finish(self) -> None:
        while len(self._open) > 1:
            self._close()
        self._end_line()
        self.elements[0].last = len(self.lines)

    @staticmethod
    def _silences(element: Element) -> bool:
        return element.hidden or element.furniture and element.name not in BLOCK_TAGS

    def _close(self) -> Element:
        element = self._open.pop()
        self._depths[element.name] -= 1
        self._silent -= self._silences(element)
        if element is self._blocks[-1]:
            self._end_line()
            self._blocks.pop().last = len(self.lines)
            self._gap += element.name in CONTAINER_TAGS
        return element

    def _end_line(self) -> None:
        if self._pieces:
            if text := " ".join("".join(self._pieces).split()):
                self.lines.append(
                    Line(
                        text, min(self._linked, len(text)), self._blocks[-1], self._gap
                    )
                )
                self._gap = 0
            self._pieces, self._linked = [], 0


def strip_markup(page: str) -> tuple[list[Line], list[Element]]:
    """Return a page's visible lines and block elements in document order. Runs in linear time on any input."""
    stripper, pos = _MarkupStripper(), 0
    while token := _TOKEN_PATTERN.search(page, pos):
        if token.start() > pos:
            stripper.text(page[pos : token.start()])
        closing_slash, tag, raw_attrs = token.groups()
        pos, tag = token.end(), (tag or "").lower()
        if closing_slash:
            stripper.end(tag)
        elif tag in RAW_TEXT_TAGS:
            if not raw_attrs.endswith("/"):
                pos = (
                    end_tag.end()
                    if (end_tag := _RAW_TEXT_END_PATTERNS[tag].search(page, pos))
                    else len(page)
                )
        elif tag:
            stripper.start(tag, raw_attrs)
    stripper.text(page[pos:])
    stripper.finish()
    return stripper.lines, stripper.elements
