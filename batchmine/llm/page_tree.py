"""Parses HTML, including malformed markup, into a tree of layout boxes and their text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

# Elements whose content is not page text and is skipped up to the end tag.
RAW_TAGS = "iframe noembed noframes noscript script select style svg template textarea title".split()
# Layout elements. Each one creates its own box.
BOX_TAGS = frozenset(
    "article aside button center details dialog div dl fieldset figure footer form header main menu nav ol section "
    "table td ul".split()
)
# Text flow elements. They end the current block, but only create a box if hidden or named by a class, id or role.
FLOW_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary th tr".split()
)
# Open elements that each start tag implicitly closes, in addition to an open paragraph.
IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}
# Tags, ARIA roles and class/id keywords that mark a box as boilerplate.
BOILERPLATE_TAGS = frozenset("aside button dialog footer menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation search toolbar".split()
)
BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies footer "
    "masthead menu modal nav navbar navigation newsletter notice pagination popup promo related replies share "
    "sidebar social sponsor sponsored subscribe".split()
)

_ATTRIBUTES = r"""(?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*"""
_MARKUP = re.compile(
    rf"""<(?:!--.*?(?:-->|\Z)
        |[!?][^>]*>?
        |({"|".join(RAW_TAGS)})(?=[\s/>]){_ATTRIBUTES}(?:(?<=/)>|.*?(?:</\1\s*>|\Z))
        |(/?)([a-z][^\s/>]*)({_ATTRIBUTES})>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


@dataclass(slots=True)
class Box:
    """A layout element. ``style`` lists the labels of its direct child blocks and boxes."""

    parent: int
    label: str
    in_article: bool = False
    is_furniture: bool = False
    looks_like_furniture: bool = False
    style: list[str] = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0


@dataclass(frozen=True)
class Page:
    """A parsed page: boxes (root first, parents before children) and ``(box index, text)`` blocks in page order."""

    boxes: list[Box]
    blocks: list[tuple[int, str]]


def parse_page(markup: str) -> Page:
    """Parse a full page, decoding character references and collapsing whitespace within each block."""
    builder, position = _PageBuilder(), 0
    for match in _MARKUP.finditer(markup):
        start, end = match.span()
        if start > position:
            builder.add_text(markup[position:start])
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
        position = end
    builder.add_text(markup[position:])
    return builder.finish()


class _PageBuilder:
    def __init__(self) -> None:
        self._page = Page([Box(-1, "")], [])
        self._open: list[tuple[str, int]] = [("", 0)]
        self._open_counts: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._in_link = False
        self._headlines: list[int] = []

    def add_text(self, raw_text: str) -> None:
        text = html.unescape(raw_text)
        self._pieces.append(text)
        if self._in_link:
            self._page.boxes[self._open[-1][1]].link_chars += len(
                " ".join(text.split())
            )

    def open(self, tag: str, attributes: str) -> None:
        if tag in FLOW_TAGS or tag in BOX_TAGS:
            self._end_block()
            while self._open[-1][0] == "p" or self._open[-1][0] in IMPLIED_ENDS.get(
                tag, ()
            ):
                self._pop()
            self._open.append((tag, self._place(tag, attributes)))
            self._open_counts[tag] += 1
            if tag in ("h1", "main"):
                self._headlines.append(self._open[-1][1])
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pieces.append(" ")
        elif tag == "hr":
            self._end_block()

    def close(self, tag: str) -> None:
        if tag == "a":
            self._in_link = False
        elif self._open_counts[tag]:
            self._end_block()
            while self._pop() != tag:
                pass
        elif tag == "p":
            self._end_block()

    def finish(self) -> Page:
        """Flag boilerplate boxes and return the page. Names like ``with-sidebar`` on article wrappers are ignored."""
        self._end_block()
        boxes = self._page.boxes
        for box in boxes[1:]:
            box.is_furniture |= boxes[box.parent].is_furniture
        subtree_chars = [0 if box.is_furniture else box.chars for box in boxes]
        for index in range(len(boxes) - 1, 0, -1):
            subtree_chars[boxes[index].parent] += subtree_chars[index]
        headlines = [
            index for index in self._headlines if not boxes[index].is_furniture
        ]
        ancestor = max(
            headlines,
            key=lambda i: (boxes[i].in_article, "main" not in boxes[i].label),
            default=0,
        )
        in_article = boxes[ancestor].in_article
        while ancestor > 0:
            boxes[ancestor].looks_like_furniture &= not (
                in_article or 2 * subtree_chars[ancestor] > subtree_chars[0]
            )
            ancestor = boxes[ancestor].parent
        for box in boxes[1:]:
            box.is_furniture |= (
                box.looks_like_furniture or boxes[box.parent].is_furniture
            )
        return self._page

    def _place(self, tag: str, attributes: str) -> int:
        """Record the element in its parent's style and return the index of the box that holds its text."""
        parent_index = self._open[-1][1]
        boxes = self._page.boxes
        parent = boxes[parent_index]
        if not attributes and tag in FLOW_TAGS:
            parent.style.append(tag)
            return parent_index
        attr_values = {
            name.lower(): "".join(value)
            for name, *value in _ATTRIBUTE.findall(attributes)
        }
        role = attr_values.get("role", "").lower()
        names = " ".join(attr_values.get(name, "") for name in ("class", "id", "role"))
        words = [word.lower() for word in _NAME_WORD.findall(names)]
        is_hidden = "hidden" in attr_values or bool(
            _HIDING_STYLE.search(attr_values.get("style", ""))
        )
        parent.style.append(" ".join([tag, *words]))
        if tag in FLOW_TAGS and not words and not is_hidden:
            return parent_index
        is_site_header = not parent.in_article and (
            tag == "header" or "header" in words
        )
        boxes.append(
            Box(
                parent=parent_index,
                label=parent.style[-1],
                in_article=parent.in_article
                or tag in ("article", "main")
                or role == "main",
                is_furniture=is_hidden
                or tag in BOILERPLATE_TAGS
                or role in BOILERPLATE_ROLES,
                looks_like_furniture=tag == "form"
                or is_site_header
                or not BOILERPLATE_WORDS.isdisjoint(words),
            )
        )
        return len(boxes) - 1

    def _pop(self) -> str:
        tag, _ = self._open.pop()
        self._open_counts[tag] -= 1
        self._in_link = False
        return tag

    def _end_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._pieces).split())
            box_index = self._open[-1][1]
            self._pieces.clear()
            if text:
                self._page.blocks.append((box_index, text))
                self._page.boxes[box_index].chars += len(text)
