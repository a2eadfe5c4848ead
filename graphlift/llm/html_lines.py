"""Parse a web page into lines of text using the standard library's streaming HTML parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Inline elements. All other elements start and end a line.
_INLINE_TAGS = frozenset(
    """a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q
    ruby s samp small span strike strong sub sup time tt u var wbr""".split()
)
# Containers for block-level elements.
_CONTAINER_TAGS = frozenset(("", "article", "body", "div", "main", "section"))
# Elements that have no end tag.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is not body text.
_SKIPPED_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style
    svg template textarea title video""".split()
)
# Maps a start tag to the open elements it implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Weights for text explicitly marked as boilerplate and for text with only an ambiguous hint.
MARKED, DOUBTFUL = 0.1, 0.7
# Tags and class, id or role keywords that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BOILERPLATE_WORDS = frozenset(
    """ad ads advert adverts advertisement breadcrumb breadcrumbs comment comments complementary
    contentinfo cookie footer gdpr masthead menubar nav navbar navigation newsletter pager
    pagination popup promo replies sidebar signup sponsored subscribe toolbar topbar""".split()
)
# Keywords that may also name a topic. They are conclusive only in a class made of _LAYOUT_WORDS.
_AMBIGUOUS_WORDS = frozenset(
    """advertising alert banner consent cookies copyright dialog foot menu modal notice related
    reply search share sharing side social sponsor widget""".split()
)
_LAYOUT_WORDS = _AMBIGUOUS_WORDS | frozenset(
    """area articles bar block bottom box button buttons container form icons left links list main
    posts right site stories tools top wrap wrapper""".split()
)
# Attributes used to classify an element.
_HINT_ATTRIBUTES = frozenset("class hidden id itemprop role style".split())
# Maximum number of characters counted as a link's label. Any remainder counts as text.
_LABEL_CHARS = 16
# Keywords that distinguish an article header from a site header.
_ARTICLE_WORDS = frozenset("article entry post story".split())
# Headings that introduce a section of reader comments or related links.
_BOILERPLATE_HEADING = re.compile(
    r"(?:\d+ |reader |user )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|repl(?:y|ies)|responses?)|leave a (?:comment|reply)"
    r"|related (?:articles|posts|stories)",
    re.IGNORECASE,
)
# Modifier classes such as "has-sidebar" or "tag-social" do not identify the element's role.
_MODIFIERS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
# The parser fails on a character reference with thousands of digits.
_OVERLONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_UNFINISHED_MARKUP = re.compile(r"<!--.*|<[A-Za-z/!?][^>]*>?", re.DOTALL)


@dataclass(eq=False)
class Element:
    """An HTML element spanning the lines from ``start`` (inclusive) to ``stop`` (exclusive).

    ``anchor`` holds the tokens of its id when the id alone lowered its ``weight``.
    """

    tag: str
    parent: "Element | None" = None
    classes: str = ""
    weight: float = 1.0
    anchor: frozenset[str] = frozenset()
    unread: bool = False
    of_article: bool = False
    start: int = 0
    stop: int = 0


class Line(NamedTuple):
    """A text block, with its link label character count and whether it is entirely linked.

    ``tags`` is the greater of its inline elements per word and its longest run of inline tags.
    """

    text: str
    link_chars: int
    tags: float
    element: Element
    is_link: bool


def parse_page(html: str) -> tuple[list[Line], list[Element]]:
    """Parse a page into lines and elements in document order, tolerating malformed HTML."""
    parser = _PageParser()
    parser.feed(_OVERLONG_REFERENCE.sub(_shorten_reference, html))
    parser.close()
    return parser.lines, parser.elements


def _shorten_reference(reference: re.Match) -> str:
    return "&#0" + reference[1].lstrip("0")[:8]


class _PageParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[Line] = []
        self.elements = [Element("")]
        self._open = [("", self.elements[0])]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._tags_before: Counter[int] = Counter()
        self._link_chars = self._label_left = 0
        self._in_link = self._has_unlinked = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        element = _describe(tag, dict(attrs))
        if tag == "a":
            self._in_link = any(name == "href" for name, _ in attrs)
            self._label_left = _LABEL_CHARS
        if self._breaks_line(tag):
            self._end_line()
            while self._open[-1][0] in ("p", *_IMPLIED_END_TAGS.get(tag, ())):
                self._close_element()
        parent = self._open[-1][1]
        element.unread |= parent.unread
        # Tags inside code blocks are only syntax highlighting, so don't count them.
        if tag in _INLINE_TAGS and not element.unread and not self._open_counts["pre"]:
            self._tags_before[len(self._pieces)] += 1
        # Treat a boilerplate element as a block if it appears between blocks, not mid-sentence.
        is_standalone = (
            element.weight == MARKED
            and parent.tag in _CONTAINER_TAGS
            and not self._pieces
        )
        if tag not in _VOID_TAGS and (
            tag not in _INLINE_TAGS or element.unread or is_standalone
        ):
            element.parent, element.start = parent, len(self.lines)
            self.elements.append(element)
            self._open.append((tag, element))
            self._open_counts[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag == "a" or tag not in _INLINE_TAGS:
            self._in_link = False
        if self._open_counts[tag]:
            while self._close_element() != tag:
                continue
        elif self._breaks_line(tag):
            self._end_line()

    def handle_data(self, data: str) -> None:
        if self._open[-1][1].unread or (not self._pieces and data.isspace()):
            return
        self._pieces.append(data)
        if self._in_link:
            label_chars = min(self._label_left, len(" ".join(data.split())))
            self._link_chars, self._label_left = (
                self._link_chars + label_chars,
                self._label_left - label_chars,
            )
        else:
            self._has_unlinked |= not data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the inherited method fails on an unknown keyword."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        """Drop unterminated markup, which the inherited method would emit as text."""
        while not self.cdata_elem and (
            unterminated := _UNFINISHED_MARKUP.match(self.rawdata)
        ):
            self.rawdata = self.rawdata[unterminated.end() :]
            self.feed("")
        super().close()
        while self._open:
            self._close_element()

    def _breaks_line(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _SKIPPED_TAGS
            and not self._open_counts["svg"]
        )

    def _close_element(self) -> str:
        tag, element = self._open[-1]
        if not element.unread:
            self._end_line()
        element.stop = len(self.lines)
        self._open.pop()
        self._open_counts[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            container = next(
                element for _, element in reversed(self._open) if not element.unread
            )
            if container.tag in HEADINGS and container.parent.start == len(self.lines):
                _apply_heading_weight(container, text)
            run_lengths = self._tags_before.values()
            tags = max(sum(run_lengths) / (1 + text.count(" ")), 0, *run_lengths)
            self.lines.append(
                Line(text, self._link_chars, tags, container, not self._has_unlinked)
            )
        self._pieces, self._link_chars, self._has_unlinked = [], 0, False
        self._tags_before.clear()


def _apply_heading_weight(heading: Element, text: str) -> None:
    """Downweight a box with a boilerplate heading, or reset it if its id just repeats the heading."""
    box = heading.parent
    if _BOILERPLATE_HEADING.fullmatch(text):
        box.weight = MARKED if box.tag in ("div", "section") else box.weight
    elif box.anchor and box.anchor <= _tokenize_name(text):
        box.weight = 1.0


def _tokenize_name(name: str) -> frozenset[str]:
    return frozenset(map(str.lower, _NAME_WORDS.findall(_MODIFIERS.sub("", name))))


def _get_name_weight(name: str, is_class: bool) -> float:
    words = _tokenize_name(name) if name else frozenset()
    if words & _BOILERPLATE_WORDS:
        return MARKED
    if words & _AMBIGUOUS_WORDS:
        return MARKED if is_class and words <= _LAYOUT_WORDS else DOUBTFUL
    return 1.0


def _describe(tag: str, attributes: dict[str, str | None]) -> Element:
    """Build an Element, inferring its effective tag, weight and visibility from its attributes."""
    if _HINT_ATTRIBUTES.isdisjoint(attributes):
        return Element(
            tag,
            weight=MARKED if tag in _BOILERPLATE_TAGS else 1.0,
            unread=tag in _SKIPPED_TAGS,
        )
    classes, element_id, role, style = (
        attributes.get(key) or "" for key in ("class", "id", "role", "style")
    )
    words = _tokenize_name(f"{classes} {element_id}")
    is_skipped = (
        tag in _SKIPPED_TAGS or "hidden" in attributes or bool(_INVISIBLE.search(style))
    )
    if role in ("main", "article"):
        tag = role
    elif attributes.get("itemprop") == "articleBody":
        tag = "main"
    elif "header" in words and tag == "div":
        tag = "header"
    element = Element(
        tag, None, classes, unread=is_skipped, of_article=bool(words & _ARTICLE_WORDS)
    )
    if tag in _BOILERPLATE_TAGS:
        element.weight = MARKED
    elif tag not in ("html", "body", "main"):
        class_weight = min(
            _get_name_weight(name, True) for name in (role, *classes.split())
        )
        element.weight = (
            class_weight
            if tag in HEADINGS
            else min(class_weight, _get_name_weight(element_id, False))
        )
        element.anchor = (
            _tokenize_name(element_id)
            if element.weight < class_weight == 1
            else frozenset()
        )
    return element
