"""Parse a page into text lines with tag counts, using the standard library's HTML parser."""

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Block tags start a line, void tags have no end tag, and implicitly closed tags end at the next
# start tag of the same name.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("dd dt li td th tr".split())

# Elements whose content is never rendered as body text.
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)

# Elements, ARIA roles, and class or id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts banner breadcrumb breadcrumbs comment "
    "comments consent cookie cookies copyright foot footer gdpr masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies reply share "
    "sharing sidebar social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Classes such as "has-sidebar" or "tag-cookies" describe an element's content, not its role.
_DESCRIPTIVE_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")
_NAME_WORD = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


class Element:
    """A node in the HTML element tree, spanning the lines in the range ``[first, stop)``."""

    def __init__(self, tag: str, parent: "Element | None", first_line: int) -> None:
        self.tag = tag
        self.parent = parent
        self.first = first_line
        self.stop = first_line
        self.block = self if parent is None or tag in _BLOCK_TAGS else parent.block
        self.article = self if tag == "article" else parent and parent.article
        self.is_unseen = tag in _NON_TEXT_TAGS or bool(parent and parent.is_unseen)
        self.is_furniture = bool(parent and parent.is_furniture)
        self.is_link = tag not in ("article", "main") and bool(
            parent and parent.is_link
        )


class Line(NamedTuple):
    """A text block with its non-link character count and the tag count since the previous block."""

    text: str
    prose_chars: int
    tags: int
    element: Element


def extract_lines(html: str) -> list[Line]:
    """Return the non-empty text lines in document order. Source newlines do not split lines."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self._element = Element("", None, 0)
        self._open: Counter[str] = Counter()
        self._parts: list[str] = []
        self._prose_chars = self._tags = 0
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in _BLOCK_TAGS:
            self._end_line()
            enclosing_tag = self._element.block.tag
            if enclosing_tag == "p" or (
                enclosing_tag == tag and tag in _IMPLICITLY_CLOSED_TAGS
            ):
                self._leave(enclosing_tag)
        elif tag == "br":
            if self._after_break:
                self._end_line()
            self._parts.append(" ")
            self._after_break = True
        self._tags += 1
        if tag not in _VOID_TAGS:
            self._enter(tag, {name: value or "" for name, value in attrs})

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in _BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._leave(tag)

    def handle_data(self, data: str) -> None:
        if self._element.is_unseen:
            return
        self._parts.append(data)
        if words := data.split():
            self._after_break = False
            if not self._element.is_link:
                self._prose_chars += len(" ".join(words))

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        self._leave("")

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        element = self._element = Element(tag, self._element, len(self.lines))
        self._open[tag] += 1
        element.is_link |= tag == "a" and "href" in attributes
        if tag == "main" or attributes.get("role") == "main":
            element.is_furniture = False
        elif tag == "h1" and element.article and element.article.is_furniture:
            # The article with the headline is content even inside a form or an unclosed menu.
            while element is not self._element.article.parent:
                element.is_furniture, element = False, element.parent
        elif _is_boilerplate(element, attributes):
            element.is_furniture = True
            element.is_unseen |= tag not in _BLOCK_TAGS

    def _leave(self, tag: str) -> None:
        """Close the innermost ``tag`` element and any unclosed descendants."""
        while True:
            element = self._element
            if element.block is element:
                self._end_line()
            element.stop, self._element = len(self.lines), element.parent
            self._open[element.tag] -= 1
            if element.tag == tag:
                return

    def _end_line(self) -> None:
        if not self._parts:
            return
        if text := " ".join("".join(self._parts).split()):
            self.lines.append(
                Line(text, self._prose_chars, self._tags, self._element.block)
            )
            self._tags = 0
        self._parts, self._prose_chars = [], 0


def _is_boilerplate(element: Element, attributes: dict[str, str]) -> bool:
    if element.tag in _BOILERPLATE_TAGS or (
        element.tag == "header" and not element.article
    ):
        return True
    if not attributes or element.tag in ("html", "body"):
        return False
    class_and_id = _DESCRIPTIVE_CLASS.sub(
        "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
    )
    words = {word.lower() for word in _NAME_WORD.findall(class_and_id)}
    return bool(
        words & _BOILERPLATE_WORDS
        or ("header" in words and not element.article)
        or attributes.get("role") in _BOILERPLATE_ROLES
        or "hidden" in attributes
        or _HIDDEN_STYLE.search(attributes.get("style", ""))
    )
