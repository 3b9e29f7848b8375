"""Convert HTML to lines of text, with blank lines marking layout boundaries."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from enum import IntEnum
from html import unescape
from typing import NamedTuple

# Elements without content.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
# Elements that start a new line.
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd details dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup hr li "
    "ol p pre summary tbody tfoot thead tr ul".split()
)
# Layout containers, which start a new line and also emit blank lines.
_CONTAINER_TAGS = frozenset(
    "article aside body center dialog div fieldset footer form header main menu nav section table "
    "td th".split()
)
# Elements whose content is never rendered as text.
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
# Elements, ARIA roles and class or id words that indicate boilerplate around the article.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts aside banner breadcrumb breadcrumbs comment comments "
    "consent cookie cookies disqus footer gdpr header masthead menu modal nav navbar navigation "
    "newsletter notice pager pagination popup promo related replies reply share sidebar social "
    "sponsor sponsored subscribe".split()
)
# Words that only describe position or container type, so "ad-slot" is classified like "ad".
_LAYOUT_WORDS = frozenset(
    "area articles bar block bottom box button buttons container form inline inner item items left "
    "links list main media outer page post posts primary reader right secondary section signup "
    "site slot stories thread top unit user widget wrap wrapper".split()
)
# Modifier classes such as "has-sidebar" or "tag-menu" do not identify the element's purpose.
_MODIFIER_PATTERN = re.compile(r"(?<!\S)(?:has|with|no|is|tag|category)[-_]\S*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Minimum text length for an element containing an <h1> to count as an article.
_MIN_ARTICLE_LENGTH = 200
# Open elements that a start tag implicitly closes when they are the innermost block.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}


# Matches a comment, declaration or tag. Unterminated markup extends to the end of the input, as in
# a browser, so nothing is scanned twice.
_MARKUP_PATTERN = re.compile(
    r"<!--(?:-?>|.*?(?:-->|\Z))|<[!?][^>]*+>?"
    r"""|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?""",
    re.DOTALL,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s/=]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
# Raw text elements, in which only the matching end tag is parsed as markup.
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}[\s/>]|\Z", re.IGNORECASE)
    for tag in ("script", "style", "textarea", "title")
}
# Python rejects very long integer strings; eight digits already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateLevel(IntEnum):
    """How strongly the markup suggests that a line is boilerplate."""

    NONE = 0
    # A class or id mixes a boilerplate word with unrelated words, e.g. "related-work".
    HINTED = 1
    # A class or id has only boilerplate and layout words, e.g. "related-posts".
    NAMED = 2
    # The tag or ARIA role explicitly marks boilerplate, e.g. <nav>.
    DECLARED = 3


class Line(NamedTuple):
    """A block's text and its length in characters, excluding whitespace and link text."""

    text: str = ""
    length: int = 0
    in_article: bool = False
    doubt: BoilerplateLevel = BoilerplateLevel.NONE


BLANK_LINE = Line()


def strip_markup(html: str) -> list[Line]:
    """Return the page's visible text blocks in document order.

    A container is padded with one blank line on each side, or two if it holds several blocks. An
    article is padded with three and has none inside. A table of single-block cells is not padded.
    """
    page, pos = _PageState(), 0
    while match := _MARKUP_PATTERN.search(html, pos):
        page.add_text(html[pos : match.start()])
        is_end_tag, name, raw_attrs = match.groups("")
        tag, pos = name.lower(), match.end()
        if is_end_tag:
            page.end(tag)
        elif tag and not (tag in _HIDDEN_TAGS and raw_attrs.endswith("/")):
            page.start(tag, raw_attrs)
            if tag in _RAW_TEXT_END_PATTERNS:
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).start()
    page.add_text(html[pos:])
    return page.finish()


class _ContentStats(NamedTuple):
    """Content counts for the page parsed so far, or for a single element."""

    blocks: int
    length: int
    cells: int
    headings: int
    articles: int
    mains: int


@dataclass(slots=True)
class _Element:
    tag: str
    is_unseen: bool
    doubt: BoilerplateLevel
    first_line: int
    before: _ContentStats
    # Tag of the nearest enclosing block, which may be this element itself.
    block: str | None


class _PageState:
    """Parser state: the lines emitted so far and the stack of open elements.

    Each slot holds either one line of text or a container's blank lines.
    """

    def __init__(self) -> None:
        self._slots: list[tuple[Line, ...]] = []
        self._stack: list[_Element] = []
        self._open: Counter[str] = Counter()
        self._started: Counter[str] = Counter(td=0, th=0, h1=0, article=0, main=0)
        self._text: list[str] = []
        self._link_length = self._blocks = self._length = 0
        self._after_break = False
        # Text buffer position and link length at the start of each open inline element to drop.
        self._marks: dict[int, tuple[int, int]] = {}
        # Slot range and level of each suspected boilerplate element, in closing order.
        self._doubted: list[tuple[int, int, BoilerplateLevel]] = []

    def start(self, tag: str, raw_attrs: str) -> None:
        if tag == "br":
            self._break_line()
            return
        is_block = tag in _TEXT_BLOCK_TAGS or tag in _CONTAINER_TAGS
        if is_block:
            while (
                block_tag := self._block()
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(block_tag)
            self._end_line()
        elif tag == "a":
            self.end("a")
        if tag in _VOID_TAGS:
            return
        attrs = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attrs)
        }
        is_hidden = _is_hidden(tag, attrs)
        level = self._doubt(tag, attrs)
        if not is_block and (is_hidden or level >= BoilerplateLevel.NAMED):
            self._marks[len(self._stack)] = len(self._text), self._link_length
        block_tag = tag if is_block else self._block()
        self._stack.append(
            _Element(tag, is_hidden, level, len(self._slots), self._tally(), block_tag)
        )
        self._open[tag] += 1
        self._started[tag] += 1
        if tag in _CONTAINER_TAGS:
            self._slots.append(())

    def end(self, tag: str) -> None:
        if not self._open[tag]:
            if tag == "p":
                self._end_line()
            return
        while self._stack[-1].tag != tag:
            self._pop(closed=False)
        self._pop(closed=True)

    def add_text(self, text: str) -> None:
        if not text:
            return
        if "&" in text:
            text = unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        self._text.append(text)
        self._after_break = self._after_break and text.isspace()
        if self._open["a"]:
            self._link_length += sum(map(len, text.split()))

    def finish(self) -> list[Line]:
        while self._stack:
            self._pop(closed=False)
        self._end_line()
        lines = []
        active_spans = []
        pending_spans = sorted(self._doubted, key=lambda span: (-span[0], span[1]))
        for index, slot in enumerate(self._slots):
            while active_spans and active_spans[-1][0] <= index:
                active_spans.pop()
            level = active_spans[-1][1] if active_spans else BoilerplateLevel.NONE
            while pending_spans and pending_spans[-1][0] == index:
                _, end, span_level = pending_spans.pop()
                active_spans.append((end, level := max(level, span_level)))
            lines += (line._replace(doubt=level) for line in slot) if level else slot
        return lines

    def _tally(self) -> _ContentStats:
        tag_counts = self._started
        counts = (
            tag_counts["td"] + tag_counts["th"],
            tag_counts["h1"],
            tag_counts["article"],
            tag_counts["main"],
        )
        return _ContentStats(self._blocks, self._length, *counts)

    def _doubt(self, tag: str, attrs: dict[str, str]) -> BoilerplateLevel:
        """Return an element's boilerplate level based on its tag and attributes.

        A header inside the main content holds the title, so it is not boilerplate. Class names
        inside code are ignored because they denote syntax highlighting tokens.
        """
        in_content = self._open["article"] + self._open["main"] > 0
        if tag in _BOILERPLATE_TAGS and not (tag == "header" and in_content):
            return BoilerplateLevel.DECLARED
        if attrs.get("role", "").lower() in _BOILERPLATE_ROLES:
            return BoilerplateLevel.DECLARED
        # Some sites wrap the whole page in a form, so this tag is no more reliable than a class name.
        if tag == "form":
            return BoilerplateLevel.NAMED
        if (
            not attrs
            or tag in ("html", "body")
            or self._open["pre"] + self._open["code"]
        ):
            return BoilerplateLevel.NONE
        names = _MODIFIER_PATTERN.sub(
            "", f"{attrs.get('class', '')} {attrs.get('id', '')}"
        ).split()
        return max(
            (_classify_name(name, in_content) for name in names),
            default=BoilerplateLevel.NONE,
        )

    def _block(self) -> str | None:
        return self._stack[-1].block if self._stack else None

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as the end of the block."""
        if self._after_break:
            self._end_line()
        self._text.append(" ")
        self._after_break = True

    def _end_line(self) -> None:
        """Flush the text buffer. Text before an inline element to be dropped gets its own line."""
        n_parts, link_length = next(iter(self._marks.values()), (0, 0))
        self._add_line(self._text[:n_parts], link_length)
        for element in (self._stack[depth] for depth in self._marks):
            element.first_line, element.before = len(self._slots), self._tally()
        self._add_line(self._text[n_parts:], self._link_length - link_length)
        self._text, self._link_length, self._after_break = [], 0, False
        self._marks.clear()

    def _add_line(self, parts: list[str], link_length: int) -> None:
        if words := "".join(parts).split():
            text = " ".join(words)
            length = len(text) - len(words) + 1 - link_length
            self._slots.append((Line(text, length, self._open["article"] > 0),))
            self._blocks, self._length = self._blocks + 1, self._length + length

    def _pop(self, closed: bool) -> None:
        element = self._stack.pop()
        if element.tag == element.block:
            self._end_line()
        self._open[element.tag] -= 1
        if mark := self._marks.pop(len(self._stack), None):
            self._text[mark[0] :], self._link_length = [], mark[1]
        if not (element.is_unseen or element.doubt or element.tag in _CONTAINER_TAGS):
            return
        stats = _ContentStats(
            *(
                current - before
                for current, before in zip(self._tally(), element.before)
            )
        )
        level = (
            BoilerplateLevel.NONE
            if _wraps_article(element, stats, closed)
            else element.doubt
        )
        if element.is_unseen or level >= BoilerplateLevel.NAMED:
            self._blocks, self._length = element.before[:2]
        if element.is_unseen:
            self._forget(element.first_line, whole_line=not mark)
            return
        if element.tag in _CONTAINER_TAGS and not self._open["article"]:
            self._slots[element.first_line] = (BLANK_LINE,) * _count_gap_lines(
                element.tag, stats
            )
            self._slots.append(self._slots[element.first_line])
        if level and element.first_line < len(self._slots):
            self._doubted.append((element.first_line, len(self._slots), level))

    def _forget(self, first_line: int, whole_line: bool) -> None:
        del self._slots[first_line:]
        while self._doubted and self._doubted[-1][0] >= first_line:
            self._doubted.pop()
        if whole_line:
            self._text, self._link_length = [], 0


def _count_gap_lines(tag: str, stats: _ContentStats) -> int:
    if not stats.blocks or (tag == "table" and stats.blocks <= stats.cells):
        return 0
    return {"article": 3, "section": 1}.get(tag, min(stats.blocks, 2))


def _wraps_article(element: _Element, stats: _ContentStats, closed: bool) -> bool:
    """Return whether the element contains the main content and so is not boilerplate.

    An unclosed element also contains the content that was meant to follow it.
    """
    if stats.mains or (stats.articles and not closed):
        return True
    if element.doubt == BoilerplateLevel.DECLARED:
        return False
    has_first_article = stats.articles > 0 and not element.before.articles
    can_wrap_article = element.doubt == BoilerplateLevel.HINTED or element.tag in (
        "form",
        "article",
    )
    is_titled_text = stats.headings > 0 and stats.length >= _MIN_ARTICLE_LENGTH
    return is_titled_text or (has_first_article and can_wrap_article)


def _is_hidden(tag: str, attrs: dict[str, str]) -> bool:
    style = attrs.get("style", "").lower().replace(" ", "")
    return tag in _HIDDEN_TAGS or "hidden" in attrs or "display:none" in style


def _classify_name(name: str, in_content: bool) -> BoilerplateLevel:
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}
    if not (words - {"header"} if in_content else words) & _BOILERPLATE_WORDS:
        return BoilerplateLevel.NONE
    return (
        BoilerplateLevel.HINTED
        if words - _BOILERPLATE_WORDS - _LAYOUT_WORDS
        else BoilerplateLevel.NAMED
    )
