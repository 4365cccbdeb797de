"""Parse HTML into a tree of block elements with text blocks as leaves.

Inline markup is flattened into the surrounding text. Content a browser would not render is omitted.
"""

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

# Element categories, based on the HTML standard.
BLOCK_TAGS = frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p "
    "pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = (
    "iframe",
    "noembed",
    "noframes",
    "noscript",
    "script",
    "style",
    "textarea",
    "title",
)
NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
IMPLIED_TAGS = frozenset(("html", "head", "body"))
HEADING_TAGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))

# Elements with optional end tags: start tag -> (tags it implicitly closes, scope boundary tags).
CELLS, TERMS = {"td", "th"}, {"dd", "dt"}
AUTO_CLOSE_RULES = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(CELLS, (CELLS, {"tr", "table"})),
    **dict.fromkeys(TERMS, (TERMS, {"dl"})),
}

TEXT_TAG = "#text"

# In labelled pages, "1" marks an element's text as main text and "0" clears an inherited label.
LABEL_ATTRIBUTE = "data-main-text"

HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True)
class Node:
    """An element, or a text block tagged `TEXT_TAG`. `parent` is an index into the node list."""

    tag: str
    parent: int
    names: str = ""
    is_marked: bool = False
    text: str = ""
    link_chars: int = 0
    n_inline_tags: int = 0
    n_controls: int = 0


def parse_page(html: str) -> list[Node]:
    """Return the nodes in document order, root first. Tolerates malformed or deeply nested HTML."""
    builder = _TreeBuilder()
    # As browsers do, treat `<![` as a comment and oversized numeric character references as invalid.
    builder.feed(re.sub(r"&#0*[1-9][0-9]{7,}", "&#0", html.replace("<![", "<! [")))
    builder.close()
    return builder.nodes


@dataclass(slots=True)
class _OpenElement:
    """An element on the parser stack, with the state its descendants inherit."""

    tag: str
    block: int
    is_hidden: bool = False
    is_link: bool = False
    is_marked: bool = False
    inline_names: str = ""
    has_ended: bool = False


class _TreeBuilder(HTMLParser):
    CDATA_CONTENT_ELEMENTS = RAW_TEXT_TAGS

    def __init__(self) -> None:
        super().__init__()
        self.nodes = [Node("body", parent=0)]
        self._stack = [_OpenElement("body", block=0)]
        # Stack indices of open elements by tag, to avoid scanning the stack on deeply nested pages.
        self._places: dict[str, list[int]] = defaultdict(list)
        self._runs: list[tuple[str, _OpenElement]] = []
        self._n_inline_tags = 0
        self._after_break = False

    def handle_starttag(
        self, tag: str, attributes: list[tuple[str, str | None]]
    ) -> None:
        if tag in BLOCK_TAGS:
            self._close_implied(tag)
        parent = self._stack[-1]
        if tag in ("input", "button", "select", "textarea"):
            self.nodes[parent.block].n_controls += 1
        if tag in VOID_TAGS:
            self._break(tag)
        elif tag not in IMPLIED_TAGS:
            self._open(tag, dict(attributes), parent)

    def handle_endtag(self, tag: str) -> None:
        block_tag = self.nodes[self._stack[-1].block].tag
        if tag in HEADING_TAGS and block_tag in HEADING_TAGS:
            tag = block_tag
        if not self._places[tag]:
            return
        if tag in BLOCK_TAGS or tag in NON_TEXT_TAGS or self._stack[-1].tag == tag:
            self._close(tag)
            return
        # Closing a non-link inline element does not close the blocks opened inside it.
        element = self._stack[self._places[tag][-1]]
        if element.block == self._stack[-1].block or element.is_link:
            self._close(tag)
        else:
            self._places[tag].pop()
            element.has_ended = True

    def handle_data(self, data: str) -> None:
        if not self._stack[-1].is_hidden and (self._runs or not data.isspace()):
            self._runs.append((data, self._stack[-1]))
            self._after_break = self._after_break and data.isspace()

    def close(self) -> None:
        # Skip unparsed input that starts like markup, as it is a truncated tag or comment.
        if not re.match(r"<[a-zA-Z/!?]", self.rawdata):
            super().close()
        self._end_block()

    def updatepos(self, _: int, position: int) -> int:
        """Skip the base parser's line number tracking, which is unused here."""
        return position

    def _open(
        self, tag: str, attributes: dict[str, str | None], parent: _OpenElement
    ) -> None:
        element = _OpenElement(
            tag, parent.block, parent.is_hidden, parent.is_link, parent.is_marked
        )
        element.is_hidden |= tag in NON_TEXT_TAGS or tag in RAW_TEXT_TAGS
        names = ""
        if attributes:
            names = " ".join(
                filter(None, map(attributes.get, ("id", "class", "role", "itemprop")))
            )
            element.is_hidden |= "hidden" in attributes
            element.is_hidden |= bool(
                HIDDEN_STYLE_PATTERN.search(attributes.get("style") or "")
            )
            element.is_link |= tag == "a" and "href" in attributes
            if LABEL_ATTRIBUTE in attributes:
                element.is_marked = attributes[LABEL_ATTRIBUTE] != "0"
        if tag in BLOCK_TAGS and not element.is_hidden:
            self._end_block()
            element.block = len(self.nodes)
            self.nodes.append(Node(tag, parent.block, names))
        else:
            element.inline_names = parent.inline_names or names
            self._n_inline_tags += 1
        self._places[tag].append(len(self._stack))
        self._stack.append(element)

    def _break(self, tag: str) -> None:
        """Treat a single `<br>` as whitespace; end the block on two in a row or on `<hr>`."""
        if self._stack[-1].is_hidden:
            return
        if tag == "hr" or tag == "br" and self._after_break:
            self._end_block()
        elif tag == "br":
            self.handle_data(" ")
            self._after_break = True

    def _close_implied(self, tag: str) -> None:
        block_tag = self.nodes[self._stack[-1].block].tag
        if self._places["p"]:
            self._close("p")
        elif block_tag in HEADING_TAGS and (tag == "p" or tag in HEADING_TAGS):
            self._close(block_tag)
        siblings, scope_tags = AUTO_CLOSE_RULES.get(tag, ((), ()))
        if any(self._places[sibling] for sibling in siblings):
            innermost = max(
                siblings | scope_tags, key=lambda name: self._places[name][-1:]
            )
            if innermost in siblings:
                self._close(innermost)

    def _close(self, tag: str) -> None:
        block = self._stack[-1].block
        stack_index = self._places[tag][-1]
        while len(self._stack) > stack_index or self._stack[-1].has_ended:
            closed = self._stack.pop()
            if not closed.has_ended:
                self._places[closed.tag].pop()
        if self._stack[-1].block != block:
            self._end_block()

    def _end_block(self) -> None:
        if self._runs and (
            text := " ".join("".join(data for data, _ in self._runs).split())
        ):
            runs = [
                (data, element) for data, element in self._runs if not data.isspace()
            ]
            # Inline element names apply to the block only if they cover all of its text.
            names = {element.inline_names for _, element in runs}
            names = names.pop() if len(names) == 1 else ""
            first = runs[0][1]
            link_chars = sum(
                len(data.strip()) for data, element in runs if element.is_link
            )
            counts = link_chars, self._n_inline_tags
            self.nodes.append(
                Node(TEXT_TAG, first.block, names, first.is_marked, text, *counts)
            )
        self._runs, self._n_inline_tags, self._after_break = [], 0, False
