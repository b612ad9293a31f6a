"""Parse HTML into lines of text with per-line tag counts, using the standard library parser."""

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Block-level tags for prose, tables and page layout. Each starts and ends a line.
PROSE_TAGS = HEADING_TAGS | set(
    "address blockquote caption dd dl dt figcaption figure li ol p pre summary ul".split()
)
TABLE_TAGS = frozenset("table tbody tfoot thead tr".split())
LAYOUT_TAGS = frozenset(
    "article aside body center details dialog div fieldset footer form header hgroup html main menu nav section td th".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements whose content is never rendered as page text.
IGNORED_TAGS = frozenset(
    "audio canvas iframe noscript object script select style svg template textarea title video".split()
)
# Boilerplate indicators: tags, ARIA roles, and keywords in a class or id.
BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer form header label menu nav".split()
)
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts aside banner breadcrumb breadcrumbs comment comments consent "
    "cookie cookies copyright foot footer header masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo related replies reply share sharing side sidebar signup social sponsor sponsored "
    "subscribe toolbar widget".split()
)
# Maps a start tag to the open elements it implicitly closes, where end tags are optional.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}

_BLOCK_TAGS = PROSE_TAGS | TABLE_TAGS | LAYOUT_TAGS
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
# Modifier classes ("has-sidebar") and topic classes ("category-social") do not describe an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(r"(?<!\S)(?:has|no|with|without)[-_]\S*")
_TOPIC_CLASS_PATTERN = re.compile(r"(?<!\S)(?:category|tag)-\S*")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element spanning the lines from ``first`` (inclusive) to ``end`` (exclusive)."""

    tag: str
    parent: "Element | None"
    first: int
    end: int = 0
    classes: str = ""
    furniture: bool = False
    unseen: bool = False


@dataclass(slots=True)
class Line:
    """A text block with its link character count and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    element: Element


def _get_semantic_names(tag: str, attributes: dict[str, str]) -> str:
    """Return the class names and id, omitting any that do not describe the element's role."""
    classes = _MODIFIER_CLASS_PATTERN.sub("", attributes.get("class", ""))
    element_id = attributes.get("id", "")
    if tag == "article":
        classes = _TOPIC_CLASS_PATTERN.sub("", classes)
    # Heading ids are usually slugs of the heading text, such as "side-effects", so require an exact keyword match.
    return (
        classes
        if tag in HEADING_TAGS and element_id not in BOILERPLATE_KEYWORDS
        else f"{classes} {element_id}"
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in BOILERPLATE_TAGS or attributes.get("role") in BOILERPLATE_ROLES:
        return True
    if not attributes or tag in ("html", "body", "main"):
        return False
    tokens = _NAME_TOKEN_PATTERN.findall(_get_semantic_names(tag, attributes))
    return not BOILERPLATE_KEYWORDS.isdisjoint(
        token.lower().rstrip("0123456789") for token in tokens
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        "style" in attributes and _HIDDEN_STYLE_PATTERN.search(attributes["style"])
    )


class _LineParser(HTMLParser):
    """Streaming parser that tracks the open elements and the current line without building a full DOM."""

    def __init__(self):
        super().__init__()
        self.lines: list[Line] = []
        self.current = Element("html", None, 0)
        self.elements = [self.current]
        self.open_tags: Counter[str] = Counter()
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.in_link = False

    def end_line(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.lines.append(
                    Line(text, min(self.linked, len(text)), self.tags, self.current)
                )
                self.tags = 0
            self.parts, self.linked = [], 0

    def end_element(self) -> str:
        element = self.current
        if element.tag in _BLOCK_TAGS and not element.unseen:
            self.end_line()
        element.end = len(self.lines)
        self.open_tags[element.tag] -= 1
        self.current = element.parent
        return element.tag

    def handle_starttag(self, tag, attrs):
        is_block = tag in _BLOCK_TAGS
        if (is_block or tag in ("br", "hr")) and not self.current.unseen:
            self.end_line()
        self.tags += 1
        if tag in VOID_TAGS:
            return
        while is_block and (
            self.current.tag == "p" or self.current.tag in IMPLIED_END_TAGS.get(tag, ())
        ):
            self.end_element()
        attributes = {name: value or "" for name, value in attrs}
        self.in_link |= tag == "a" and "href" in attributes
        # Inside <pre>, a span with a class such as "comment" is syntax highlighting, not boilerplate.
        is_code_span = tag == "span" and self.open_tags["pre"] > 0
        is_boilerplate = not is_code_span and _is_boilerplate(tag, attributes)
        # Skip inline boilerplate here, since it has no line of its own to filter out later.
        is_ignored = (
            self.current.unseen
            or tag in IGNORED_TAGS
            or _is_hidden(attributes)
            or (is_boilerplate and not is_block)
        )
        if is_block or is_ignored:
            self.current = Element(
                tag,
                self.current,
                len(self.lines),
                0,
                attributes.get("class", ""),
                is_boilerplate,
                is_ignored,
            )
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def handle_endtag(self, tag):
        if self.open_tags[tag] > 0:
            while self.end_element() != tag:
                pass
        self.tags += 1
        self.in_link &= tag != "a" and tag not in _BLOCK_TAGS

    def handle_data(self, data):
        if not self.current.unseen:
            self.parts.append(data)
            self.linked += len(data.strip()) if self.in_link else 0

    def parse_marked_section(self, i, report=1):
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)


def parse_html_lines(html: str) -> tuple[list[Line], list[Element]]:
    """Return a page's non-empty lines and its elements, parents before children. Invalid nesting is repaired."""
    parser = _LineParser()
    # References with thousands of digits can exceed Python's int conversion limit and are not valid code points.
    parser.feed(re.sub(r"&#\d{1000,};?", "�", html))
    parser.close()
    while parser.current:
        parser.end_element()
    return parser.lines, parser.elements
