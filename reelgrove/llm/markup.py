"""Convert HTML to lines of text, with one line per block element.

The output does not depend on source line breaks, so minified pages work too. Container tags emit
blank lines, and boilerplate such as menus and ads emits nothing else. Boilerplate is detected by
its tag, by its class, id or role, or by a heading such as "3 comments".

Some sites wrap the whole page in a form, or in an element named like "content-sidebar-wrap". Such a
layout wrapper (a *frame*) is distinguished from boilerplate because it contains the headline. Unless
it is an ``article``, it must also contain most of the text.
"""

import math
import re
from collections import Counter
from collections.abc import Set
from html import unescape
from typing import NamedTuple

MIN_LAYOUT_WRAPPER_CHARS = 400


def _word_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# HTML elements grouped by layout role.
_HEADINGS = _word_set("h1 h2 h3 h4 h5 h6")
_LANDMARKS = _word_set("article main")
_WRAPPERS = _LANDMARKS | _word_set(
    "aside body center div footer form header nav section td"
)
_BLOCKS = _WRAPPERS.union(
    _HEADINGS,
    _word_set(
        "address blockquote caption dd details dialog dl dt fieldset figcaption figure hr"
    ),
    _word_set("li menu ol p pre summary table th tr ul"),
)
_VOID_TAGS = _word_set(
    "area base br col embed hr img input link meta param source track wbr"
)
_IMPLICITLY_CLOSED_BY = {
    "li": "li",
    "dd": "dd dt",
    "dt": "dd dt",
    "td": "td th tr",
    "th": "td th tr",
}
_BOILERPLATE_TAGS = _word_set(
    "aside audio button canvas dialog footer form iframe menu nav noscript object select svg "
    "template video"
)
# Class, id or role tokens that indicate boilerplate.
_BOILERPLATE_WORDS = _word_set(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb "
    "breadcrumbs comment comments complementary consent contentinfo cookie cookies copyright "
    "dialog disqus foot footer gdpr hidden masthead menu modal nav navbar navigation newsletter "
    "notice pager pagination popup promo related replies reply share sharing side sidebar signup "
    "social sponsor sponsored subscribe toolbar topbar widget"
)
# Tokens of modifier classes, which only describe the content, e.g. "has-sidebar" or "tag-cookies".
_MODIFIER_WORDS = _word_set("category has no tag with without")
# Standalone ad labels, and headings that mark the section they open as boilerplate.
_ADVERT_LABEL = re.compile(
    r"advertisements?|sponsored(?: content| links)?", re.IGNORECASE
)
_COMMENTS = r"(?:comments?|repl(?:y|ies)|responses?)"
_BOILERPLATE_TITLE = re.compile(
    rf"(?:{_ADVERT_LABEL.pattern}|[0-9]+ {_COMMENTS}|{_COMMENTS} \([0-9]+\)|leave a {_COMMENTS}"
    r"|reader comments|related (?:articles|posts|stories)|most (?:popular|read)"
    r"|you m(?:ay|ight) also like|(?P<outside_articles>comments)):?",
    re.IGNORECASE,
)

# Unterminated markup matches to the end of the page, which keeps matching linear.
_MARKUP = re.compile(
    r"""<(?: !--.*?(?:-->|\Z)
           | (?P<raw>script|style|textarea|title)(?=[\s/>]).*?(?:</(?P=raw)\b[^>]*+>?|\Z)
           | (?P<end>/)?(?P<tag>[a-z][^\s/>]*+)
             (?P<attributes>(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
           | [!?/][^>]*+>? )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_INVISIBLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Python rejects very long integer strings, and eight digits already exceed the Unicode range.
_LONG_CHAR_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Line(NamedTuple):
    """A block's text, its link character count, and its enclosing article or main landmark."""

    text: str = ""
    link_chars: int = 0
    landmark: str = ""
    is_headline: bool = False


class _Element(NamedTuple):
    tag: str = ""
    block: str = ""
    landmark: str = ""
    in_link: bool = False
    in_header: bool = False
    in_furniture: bool = False
    in_code: bool = False


class _ParsePosition(NamedTuple):
    """A start tag's source offset, and the character, headline and line counts before it."""

    at: int
    n_chars: int
    n_headlines: int
    n_lines: int


def page_lines(html: str, gap: int) -> list[Line]:
    """Parse a page into lines, with ``gap`` blank lines around each article or main element."""
    layout = _build_layout(html, gap, frames=set())
    if frames := layout.frames():
        layout = _build_layout(html, gap, frames)
    return layout.lines


def _build_layout(html: str, gap: int, frames: Set[int]) -> "_Layout":
    layout, offset = _Layout(gap, frames), 0
    for markup in _MARKUP.finditer(html):
        if offset < markup.start():
            layout.add_text(html[offset : markup.start()])
        offset = markup.end()
        if markup["end"]:
            layout.close(markup["tag"].lower())
        elif markup["tag"]:
            layout.open(markup["tag"].lower(), markup["attributes"], markup.start())
    layout.add_text(html[offset:])
    layout.finish()
    return layout


class _Layout:
    """Tracks the open element stack and emitted lines. Tolerates missing and unmatched end tags."""

    def __init__(self, gap: int, frames: Set[int]):
        self.lines: list[Line] = []
        self._gap = gap
        self._open = [_Element()]
        self._open_tags = Counter()
        self._texts: list[str] = []
        self._link_chars = 0
        self._holder = _Element()
        self._after_break = False
        self._bare_text_at: int | None = None
        self._frames = frames
        self._opened: list[_ParsePosition] = []
        self._n_chars = self._n_headlines = 0
        self._shows_headline = False
        self._headed_furniture_chars: dict[int, float] = {}

    def frames(self) -> set[int]:
        """Return the source offsets of article wrappers that were misclassified as boilerplate."""
        if self._shows_headline or any(line.landmark for line in self.lines):
            return set()
        threshold = max(self._n_chars / 2, MIN_LAYOUT_WRAPPER_CHARS)
        return {
            offset
            for offset, n_chars in self._headed_furniture_chars.items()
            if n_chars > threshold
        }

    def add_text(self, raw: str) -> None:
        element = self._open[-1]
        self._n_chars += 0 if element.in_link else len(raw.strip())
        is_headline = element.landmark and element.block in _HEADINGS
        if element.in_furniture or (element.in_header and not is_headline):
            return
        text = unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        self._texts.append(text)
        self._holder = element
        self._link_chars += len(text.strip()) if element.in_link else 0
        self._after_break = self._after_break and text.isspace()

    def open(self, tag: str, attributes: str, offset: int) -> None:
        if tag == "br":
            # A single <br> is whitespace, and two in a row are a paragraph break.
            if self._after_break:
                self.end_line()
            self._texts.append(" ")
            self._after_break = True
        elif tag in _BLOCKS:
            block = self._open[-1].block
            if block == "p" or tag in _IMPLICITLY_CLOSED_BY.get(block, "").split():
                self.close(block)
            self._pass_edge(tag)
        if (
            tag not in _VOID_TAGS
            and not attributes.endswith((" /", '"/', "'/"))
            and attributes != "/"
        ):
            self._push(
                _make_child_element(
                    self._open[-1], tag, attributes, offset in self._frames
                ),
                offset,
            )

    def close(self, tag: str) -> None:
        if tag == "p":
            self.end_line()
        closed_tag = None
        while self._open_tags[tag] and closed_tag != tag:
            closed_tag = self._pop()
            if (
                closed_tag in _HEADINGS
                and closed_tag != "h1"
                and self._titles_furniture()
            ):
                self._open[-1], self._texts = (
                    self._open[-1]._replace(in_furniture=True),
                    [],
                )
            if closed_tag in _BLOCKS:
                self._pass_edge(closed_tag)

    def end_line(self) -> bool:
        """Flush the current line and return whether it had any text."""
        text, element = self._line_text(), self._holder
        if _ADVERT_LABEL.fullmatch(text) and element.block not in (
            "h1",
            "li",
            "td",
            "th",
        ):
            text = ""
        if text:
            self.lines.append(
                Line(text, self._link_chars, element.landmark, element.block == "h1")
            )
        self._texts, self._link_chars = [], 0
        return bool(text)

    def finish(self) -> None:
        """Flush the last line and close any elements that are still open."""
        self.end_line()
        while self._opened:
            self._pop()

    def _line_text(self) -> str:
        return " ".join("".join(self._texts).split())

    def _titles_furniture(self) -> bool:
        """Return whether the current line is a boilerplate heading that starts its container."""
        container = self._open[-1]
        if (
            container.tag not in ("div", "section")
            or self._opened[-1].at in self._frames
        ):
            return False
        title = _BOILERPLATE_TITLE.fullmatch(self._line_text())
        if not title or (title["outside_articles"] and container.landmark == "article"):
            return False
        return self._opened[-1].n_lines == len(self.lines)

    def _push(self, element: _Element, offset: int) -> None:
        self._open.append(element)
        self._opened.append(
            _ParsePosition(offset, self._n_chars, self._n_headlines, len(self.lines))
        )
        self._open_tags[element.tag] += 1
        if element.tag == "h1":
            self._n_headlines += 1
            self._shows_headline |= not (element.in_furniture or element.in_header)

    def _pop(self) -> str:
        element = self._open.pop()
        start = self._opened.pop()
        self._open_tags[element.tag] -= 1
        if element.in_furniture and self._n_headlines > start.n_headlines:
            n_chars = (
                math.inf if element.tag == "article" else self._n_chars - start.n_chars
            )
            self._headed_furniture_chars[start.at] = n_chars
        return element.tag

    def _pass_edge(self, tag: str) -> None:
        """Flush the current line at a block boundary and emit any blank lines for the tag."""
        had_text = self.end_line()
        landmark = self._open[-1].landmark
        if tag in _LANDMARKS and landmark != "article":
            self.lines += [Line()] * self._gap
        elif tag in _WRAPPERS and landmark != "article":
            if had_text:
                # Adjacent wrappers with direct text act as paragraphs, so remove the gap between them.
                if (
                    self._bare_text_at == len(self.lines) - 3
                    and not self.lines[-2].text
                ):
                    del self.lines[-3:-1]
                self._bare_text_at = len(self.lines)
            self.lines.append(Line())


def _make_child_element(
    parent: _Element, tag: str, attributes: str, is_layout_wrapper: bool
) -> _Element:
    is_page_container = tag in ("html", "body", "main")
    # Ignore syntax-highlighting classes such as "comment", and heading ids, which repeat the text.
    attr_names = ("class", "role") if tag in _HEADINGS else ("class", "id", "role")
    attr_names = () if is_layout_wrapper or parent.in_code else attr_names
    tokens = (
        _attribute_tokens(attributes, attr_names)
        if attributes and not parent.in_furniture
        else set()
    )
    has_boilerplate_tag = tag in _BOILERPLATE_TAGS and not (
        is_layout_wrapper and tag == "form"
    )
    is_boilerplate = (
        parent.in_furniture or has_boilerplate_tag or bool(tokens & _BOILERPLATE_WORDS)
    )
    is_header = parent.in_header or tag == "header" or "header" in tokens
    return _Element(
        tag=tag,
        block=tag if tag in _BLOCKS else parent.block,
        landmark=tag if tag in _LANDMARKS else parent.landmark,
        in_link=parent.in_link or (tag == "a" and "href" in attributes.lower()),
        in_header=is_header and not is_page_container and tag != "article",
        in_furniture=is_boilerplate and not is_page_container,
        in_code=tag in ("code", "pre") or (parent.in_code and tag not in _BLOCKS),
    )


def _attribute_tokens(attributes: str, attr_names: tuple[str, ...]) -> set[str]:
    """Tokenize the attributes in ``attr_names``, adding ``hidden`` if the element is invisible."""
    tokens = set()
    for name, value in _ATTRIBUTE.findall(attributes):
        name = name.lower()
        if name == "hidden" or (name == "style" and _INVISIBLE.search(value)):
            tokens.add("hidden")
        elif name in attr_names:
            for label in value.split():
                words = {word.lower() for word in _NAME_WORD.findall(label)}
                tokens |= set() if words & _MODIFIER_WORDS else words
    return tokens
