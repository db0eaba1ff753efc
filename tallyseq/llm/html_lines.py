"""Parse a web page's visible text into lines, one per block, each labelled with a zone inferred from the markup."""

import html
import re
from collections import Counter
from typing import NamedTuple

# Line zones inferred from the markup: unmarked, main region, article or boilerplate.
UNMARKED, MAIN, ARTICLE, CLUTTER = range(4)

# HTML elements grouped by how their text is handled.
_RAW_TEXT = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "iframe",
    "noembed",
    "noframes",
}
_VOID = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "param",
    "source",
    "track",
    "wbr",
}
_HIDDEN_TAGS = {
    "template",
    "svg",
    "canvas",
    "object",
    "audio",
    "video",
    "select",
    "datalist",
    "button",
}
_BLOCK_TAGS = set(
    "address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table "
    "tbody td tfoot th thead tr ul".split()
)
# Maps a start tag to the open elements it implicitly closes, as their end tags are optional.
_ENDED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Tags, ARIA roles and class/id keywords that indicate boilerplate.
_BOILERPLATE_TAGS = {"nav", "aside", "footer", "form", "menu", "dialog"}
_BOILERPLATE_ROLES = {
    "navigation",
    "banner",
    "contentinfo",
    "complementary",
    "search",
    "dialog",
    "alertdialog",
    "alert",
    "menu",
}
_BOILERPLATE_WORDS = set(
    "ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu "
    "breadcrumb breadcrumbs pagination pager masthead footer sidebar widget related cookie cookies consent notice "
    "popup modal newsletter subscribe share social comment comments replies".split()
)
# A class containing one of these words (e.g. has-sidebar) is a modifier and does not identify the element.
_QUALIFIERS = {"has", "no", "with", "without", "is", "tag", "category"}

_MARKUP = re.compile(
    r"""<(?:(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)(?:>|\Z)"""
    r"""|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))""",
    re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>|\Z", re.IGNORECASE) for tag in _RAW_TEXT
}
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_OVERLONG_CHAR_REF = re.compile(r"&#0*(\d{1,8})\d*")


class Line(NamedTuple):
    text: str
    zone: int


class _Element(NamedTuple):
    tag: str
    zone: int
    seen: bool


def page_lines(page: str) -> list[Line]:
    """Parse HTML into lines, decoding character references and collapsing whitespace. Tolerates malformed markup."""
    parser, pos = _LineParser(), 0
    while markup := _MARKUP.search(page, pos):
        parser.add_text(page[pos : markup.start()])
        (closing_slash, tag, raw_attrs), pos = markup.groups(), markup.end()
        tag = tag and tag.lower()
        if closing_slash:
            parser.close(tag)
        elif tag in _RAW_TEXT:
            pos = _RAW_TEXT_END_PATTERNS[tag].search(page, pos).end()
        elif tag:
            parser.open(tag, raw_attrs)
    parser.add_text(page[pos:])
    parser.end_line()
    return parser.lines


class _LineParser:
    def __init__(self):
        self.lines: list[Line] = []
        self._stack = [_Element("", UNMARKED, True)]
        self._n_open = Counter()
        self._parts = []

    def add_text(self, text: str) -> None:
        if text and self._stack[-1].seen:
            self._parts.append(
                html.unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
                if "&" in text
                else text
            )

    def end_line(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                self.lines.append(Line(text, self._stack[-1].zone))
            self._parts = []

    def open(self, tag: str, raw_attrs: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_line()
            if tag != "br" and self._stack[-1].tag not in _HIDDEN_TAGS:
                self.close("p")
            while self._stack[-1].tag in _ENDED_BY.get(tag, ()):
                self.close(self._stack[-1].tag)
        if tag not in _VOID and (tag in _BLOCK_TAGS or not raw_attrs.endswith("/")):
            self._stack.append(_build_element(tag, raw_attrs, self._stack[-1]))
            self._n_open[tag] += 1

    def close(self, tag: str) -> None:
        while self._n_open[tag]:
            if self._stack[-1].tag in _BLOCK_TAGS:
                # The end tag of an inline element opened before a visible block does not close that block.
                if tag not in _BLOCK_TAGS and self._stack[-1].seen:
                    return
                self.end_line()
            closed_tag = self._stack.pop().tag
            self._n_open[closed_tag] -= 1
            if closed_tag == tag:
                return


def _build_element(tag: str, raw_attrs: str, parent: _Element) -> _Element:
    attrs = (
        {
            name: value.strip("\"'")
            for name, value in _ATTRIBUTE.findall(raw_attrs.lower())
        }
        if raw_attrs
        else {}
    )
    role, words = attrs.get("role"), set()
    if tag not in ("html", "body", "main"):
        for name in f"{attrs.get('class', '')} {attrs.get('id', '')}".split():
            parts = re.split("[-_]", name)
            words.update(parts if _QUALIFIERS.isdisjoint(parts) else ())
    # A header inside the main content holds its title; any other header is treated as the site header.
    is_site_header = (tag == "header" or "header" in words) and parent.zone == UNMARKED
    is_boilerplate = (
        is_site_header
        or tag in _BOILERPLATE_TAGS
        or role in _BOILERPLATE_ROLES
        or not words.isdisjoint(_BOILERPLATE_WORDS)
    )
    is_hidden = (
        tag in _HIDDEN_TAGS
        or "hidden" in attrs
        or bool(attrs and _HIDDEN_STYLE.search(attrs.get("style", "")))
    )
    if tag not in _BLOCK_TAGS:
        return _Element(
            tag, parent.zone, parent.seen and not is_hidden and not is_boilerplate
        )
    is_article = (
        tag == "article" or role == "article" or attrs.get("itemprop") == "articlebody"
    )
    zone = (
        CLUTTER
        if is_boilerplate
        else ARTICLE if is_article else MAIN if "main" in (tag, role) else UNMARKED
    )
    return _Element(
        tag,
        zone if tag == "main" else max(zone, parent.zone),
        parent.seen and not is_hidden,
    )
