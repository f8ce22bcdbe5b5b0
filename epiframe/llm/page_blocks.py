"""Leaf blocks of a web page: runs of text that no block-level tag interrupts."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html.parser import HTMLParser

#: Tags that run inside a line of text; every other tag starts and ends blocks.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark meter nobr output"
    " q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
#: Tags without content or end tag.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Tags whose text is never part of the page.
UNSEEN = frozenset("head script style noscript template title textarea select button datalist iframe object svg".split())
#: Tags that can stand in a page's head; any other tag, or text, ends a head left open.
IN_HEAD = frozenset("title meta link base style script noscript template".split())
#: An opening tag ends these open ones, as far as the nearest listed container.
ENDED_BY = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"tr", "table"}),
    "th": ({"td", "th"}, {"tr", "table"}),
}
NAME_PARTS = re.compile(r"[a-z]+")
#: Class names that tell what an element has or lacks ("ad-free", "no-sidebar"), not what it is.
NOT_A_NAME = re.compile(r"(?:no|non|without|has|with|hide|show)[-_]\S*|\S*[-_](?:free|less)")


class Element:
    """An open tag. ``told`` is what it adds to the tags and class words above it.

    Elements point to the one above, so that blocks share what is above them and a page's
    memory grows with its length, however deep it nests.
    """

    __slots__ = ("above", "block_tag", "label", "tag", "told")

    def __init__(self, above: Element | None, tag: str, told: list[str], label: str | None):
        self.above, self.tag, self.told = above, tag, told
        self.block_tag = tag if tag not in INLINE else above.block_tag if above else ""
        self.label = label if label is not None else above.label if above else None


@dataclass
class Block:
    """Text with white space collapsed, the innermost tag that holds it, and its link share."""

    text: str
    element: Element | None
    linked: float

    @property
    def label(self) -> str | None:
        return self.element.label if self.element else None


class _Blocks(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.open: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # of the open tags, by tag
        self.told: set[str] = set()
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.linked = self.unseen = 0

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.blocks.append(Block(text, self.open[-1] if self.open else None, min(1.0, self.linked / len(text))))
        self.parts, self.linked = [], 0

    def nearest(self, *tags: str) -> int:
        """Place of the innermost open tag of these kinds, or -1."""
        return max((self.places[tag][-1] for tag in tags if self.places[tag]), default=-1)

    def pop_to(self, position: int) -> None:
        while len(self.open) > position:
            element = self.open.pop()
            self.places[element.tag].pop()
            if element.tag not in INLINE:
                self.places["block"].pop()
            self.told.difference_update(element.told)
            self.unseen -= element.tag in UNSEEN

    def end_head(self) -> None:
        """End an open head, unless what comes now is inside one of its elements."""
        if self.open and self.open[-1].tag == "head":
            self.pop_to(len(self.open) - 1)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in IN_HEAD:
            self.end_head()
        if tag == "br":
            self.parts.append(" ")
        if tag == "body":
            self.pop_to(0)
        if tag not in INLINE:
            self.end_block()
            ended, within = ENDED_BY.get(tag, ((), ()))
            while (last := self.nearest("p", *ended)) > self.nearest(*within):
                self.pop_to(last)
        if tag not in VOID:
            values = dict(attrs)
            names = " ".join(values.get(name) or "" for name in ("class", "id", "role")).lower().split()
            found = {f"named {w}" for name in names if not NOT_A_NAME.fullmatch(name) for w in NAME_PARTS.findall(name)}
            if tag not in INLINE and tag not in ("html", "body"):
                found.add(f"in {tag}")
            told = sorted(found - {"named none"} - self.told)
            self.told.update(told)
            self.places[tag].append(len(self.open))
            if tag not in INLINE:
                self.places["block"].append(len(self.open))
            self.open.append(Element(self.open[-1] if self.open else None, tag, told, values.get("data-main")))
            self.unseen += tag in UNSEEN

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        last = self.nearest(tag)
        # The end of an inline tag ends no block.
        if last >= 0 and (tag not in INLINE or last > self.nearest("block")):
            self.pop_to(last)

    def handle_data(self, data: str) -> None:
        if data.strip():
            self.end_head()
        if not self.unseen:
            self.parts.append(data)
            if self.places["a"]:
                self.linked += len(data)


def page_blocks(html: str | None) -> list[Block]:
    """Blocks of a page in order; broken, cut off and empty markup gives what text there is.

    ``data-main`` of the nearest tag that has it is the block's label in training pages.
    """
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    return parser.blocks
