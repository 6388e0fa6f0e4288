"""Read the visible text of web pages, block by block."""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser
from typing import NamedTuple

# Elements that are part of a line of text; any other element starts a new block.
INLINE = frozenset(
    "a abbr b bdi bdo cite code data dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
UNSEEN = frozenset("head title script style noscript template svg iframe object select textarea button".split())
AROUND = frozenset("nav header footer aside form menu dialog".split())
MAIN = frozenset(["article", "main"])
# Words in an element's class, id or role that mark it as no part of the article.
ASIDE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!\bhas[_-])(?<!\bwith[_-])(?<!\bno[_-])(?:ads?|advert\w*|banner|sponsor\w*|promo\w*|nav\w*|menu|breadcrumbs?|header|footer|sidebar|aside"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|share|social|related|comments?|replies|respond|disqus)(?:$|[\s_-])",
    re.IGNORECASE,
)
# Inside an article only an element with one of these names as a whole is no part of it.
ASIDE_CLASSES = frozenset(
    "ad ads advert adverts advertisement advertising banner sponsor sponsored promo promotion nav navbar navigation menu breadcrumb"
    " breadcrumbs sidebar aside cookies cookie-notice consent notice popup modal newsletter subscribe share share-buttons social"
    " social-share related related-posts comment comments comment-list comments-area replies respond disqus_thread footer".split()
)
DEEPEST = 512  # elements inside each other that are told apart, as in browsers
LETTERS = re.compile(r"\S")
# End tags may be omitted: what may stand in a head, what ends a paragraph, and which items end others of their list.
IN_HEAD = frozenset("title meta link base script style noscript template".split())
ENDS_PARAGRAPH = frozenset(
    "address article aside blockquote details div dl fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr li main"
    " menu nav ol p pre section table ul".split()
)
ENDS_ITEMS = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "td": ("td", "th"), "th": ("td", "th"), "tr": ("tr",)}
LISTS = frozenset("ul ol menu dl table article main".split())


class Block(NamedTuple):
    """A line of text, whether it lies in the page's article, and whether in something around it.

    `marks` counts the elements outside the article whose names speak against
    it. They may be wrappers of the whole page, so only the number tells.
    """

    text: str
    in_article: bool
    in_aside: bool
    marks: int = 0


class BlockReader(HTMLParser):
    """Collects the blocks of one page; unclosed and stray tags are tolerated."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.blocks: list[Block] = []
        self.parts: list[str] = []
        self.links: list[str] = []
        self.open: list[tuple[str, bool, bool, bool, int]] = []  # tag, unseen, aside, article, marks
        self.too_deep: Counter[str] = Counter()

    def _state(self) -> tuple[bool, bool, bool, int]:
        return self.open[-1][1:] if self.open else (False, False, False, 0)

    def _end_omitted(self, tag: str) -> None:
        """Close what a start tag ends without an end tag."""
        if self.open and self.open[-1][0] == "head" and tag not in IN_HEAD:
            self.open.pop()
        if tag in ENDS_ITEMS:
            for at in range(len(self.open) - 1, -1, -1):
                if self.open[at][0] in LISTS:
                    break
                if self.open[at][0] in ENDS_ITEMS[tag]:
                    del self.open[at:]
                    break
        if tag in ENDS_PARAGRAPH:
            at = len(self.open) - 1
            while at >= 0 and self.open[at][0] in INLINE:
                at -= 1
            if at >= 0 and self.open[at][0] == "p":
                del self.open[at:]

    def end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        self.parts.clear()
        if text:
            _, aside, article, marks = self._state()
            self.blocks.append(Block(text, article, aside, marks))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()
        self._end_omitted(tag)
        if tag == "a":
            self.links += [value.strip() for name, value in attrs if name == "href" and value and value.strip()][:1]
        if tag in VOID:
            return
        unseen, aside, article, marks = self._state()
        names = " ".join(value for name, value in attrs if value and name in ("class", "id", "role"))
        if tag in MAIN and not aside:
            article = True
        elif tag in ("html", "body") or tag == "header" and article:
            pass  # names of the whole page tell of its layout; the header of an article holds its title
        elif tag in AROUND and (tag != "form" or article):  # a form outside may hold the whole page
            aside = True
        elif article:
            aside = aside or not ASIDE_CLASSES.isdisjoint(names.lower().split())
        elif names and ASIDE_NAMES.search(names):
            marks += 1
        if len(self.open) == DEEPEST:
            self.too_deep[tag] += 1
            return
        self.open.append((tag, unseen or tag in UNSEEN, aside, article, marks))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag not in INLINE:
            self.end_block()

    def handle_endtag(self, tag: str) -> None:
        if tag not in INLINE:
            self.end_block()
        if self.too_deep[tag]:
            self.too_deep[tag] -= 1
            return
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data: str) -> None:
        if self.open and self.open[-1][0] == "head" and LETTERS.search(data):
            self.open.pop()
        if not self._state()[0]:
            self.parts.append(data)


def read_page(html: str | None) -> tuple[list[Block], list[str]]:
    """The visible blocks of a page and the targets of its links, in order; none for a null or empty page."""
    reader = BlockReader()
    reader.feed(html or "")
    reader.close()
    reader.end_block()
    return reader.blocks, reader.links


def read_blocks(html: str | None) -> list[Block]:
    """The visible blocks of a page in order; none for a null or empty page."""
    return read_page(html)[0]
