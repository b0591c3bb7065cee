"""Main text of web pages by line-block distribution.

Markup is stripped to lines, one per block element.  Lines inside page furniture
(menus, adverts, forms, comments and the like) are left out; an element that is
named like furniture but holds the page's text is none.  The lengths of the lines
are summed over a sliding window; text starts where the sum surges and ends where
it dives, and every line between the two points is kept, with a short one that
directly follows a long one.  Where
article marks hold most of the page's text, they bound the result, and their lines
weigh enough to surge however short they are.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import DataFrame

BLOCKS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure"
    " footer form h1 h2 h3 h4 h5 h6 header hr html li main menu nav ol p pre section summary table tbody td tfoot th"
    " thead tr ul".split()
)
FURNITURE = frozenset(
    "aside audio button canvas dialog fieldset footer form head iframe input menu nav noscript object script select"
    " style svg template textarea title video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Words of class, id or role that name page furniture.
FURNITURE_NAMES = re.compile(
    r"(?:^|[\s_-])(?<!has-)(?<!with-)(?<!no-)(?:ad|ads|advert\w*|banner|breadcrumbs?|comments?|commentlist|complementary|consent|contentinfo|cookies?"
    r"|disqus|disclaimer|footer|hidden|masthead|menu|modal|nav\w*|newsletter|notice|notification|pagination|popup|promo\w*"
    r"|related|replies|respond|search|share|sharing|sidebar|signup|skip|social|sponsor\w*|subscribe|tags|toolbar|widget)"
    r"(?=$|[\s_-])",
    re.IGNORECASE,
)
# Furniture by name that is none where next to no text is left outside it; reader comments always are.
READERS = re.compile(r"comment|disqus|repl(?:y|ies)|respond", re.IGNORECASE)
# Elements that end where another begins, if their end tag was left out: the tags
# that end them, and those beyond which an open one is not looked for.
LEFT_OPEN = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
    "option": ({"option"}, {"select"}),
}
KEEPS_PARAGRAPH = frozenset("body caption dd dt html li summary tbody td tfoot th thead tr".split())
PARAGRAPH = ({"p"}, {"button", "caption", "object", "table", "td", "th"})
# An article element so named is not the page's own article.
SIDE_ARTICLE = re.compile(r"comment|repl(?:y|ies)|teaser|related|promo|sponsor|advert", re.IGNORECASE)
WINDOW = 3
# Share of the page's largest window sum at which text surges and dives.
SURGE = 0.1


class _Lines(HTMLParser):
    """Lines of a page: [text, length that counts, inside the marked article, innermost furniture]."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.open: list[tuple[str, int, bool]] = []
        self.count: Counter[str] = Counter()
        # Furniture: the one around it (-1: none), and whether it is furniture whatever it holds.
        self.boxes: list[tuple[int, bool]] = []
        self.lines: list[tuple[str, int, bool, int]] = []
        self.parts: list[str] = []
        self.linked = 0

    def state(self) -> tuple[int, bool]:
        """The innermost furniture around the place, and whether it is inside an article."""
        return self.open[-1][1:] if self.open else (-1, False)

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            box, article = self.state()
            self.lines.append((text, max(0, len(text) - self.linked), article, box))
        self.parts, self.linked = [], 0

    def close_from(self, i: int) -> None:
        self.count.subtract(tag for tag, *_ in self.open[i:])
        del self.open[i:]

    def close_left_open(self, tags: set[str], limits: set[str]) -> None:
        if any(self.count[tag] for tag in tags):
            for i in range(len(self.open) - 1, -1, -1):
                tag = self.open[i][0]
                if tag in tags:
                    self.close_from(i)
                if tag in tags or tag in limits:
                    break

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCKS:
            self.end_line()
            if tag not in KEEPS_PARAGRAPH:
                self.close_left_open(*PARAGRAPH)
        elif tag == "br":
            self.parts.append(" ")
        if tag in LEFT_OPEN:
            self.close_left_open(*LEFT_OPEN[tag])
        if tag in VOID:
            return
        box, article = self.state()
        names = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
        fixed = (tag in FURNITURE and tag != "form") or (tag == "header" and not article) or any(name == "hidden" for name, _ in attrs)
        if tag in ("article", "main") and not SIDE_ARTICLE.search(names):
            # An article inside furniture is a comment or a teaser, unless only a menu was left open.
            box, article = -1 if self.count["nav"] or self.count["header"] else box, True
        elif fixed or tag == "form" or (names and tag not in ("html", "body") and FURNITURE_NAMES.search(names)):
            self.boxes.append((box, fixed or bool(READERS.search(names))))
            box = len(self.boxes) - 1
        self.open.append((tag, box, article))
        self.count[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCKS:
            self.end_line()
        if not self.count[tag]:
            return
        for i in range(len(self.open) - 1, -1, -1):
            if self.open[i][0] == tag:
                self.close_from(i)
                break
            # An inline end tag closes nothing beyond its block.
            if tag not in BLOCKS and self.open[i][0] in BLOCKS:
                break

    def handle_data(self, data: str) -> None:
        box = self.state()[0]
        if box < 0 or not self.boxes[box][1]:
            self.parts.append(data)
            if any(name == "a" for name, *_ in self.open[-3:]):
                self.linked += len(data)


def _furniture(boxes: list[tuple[int, bool]], lines: list[tuple[str, int, bool, int]]) -> list[bool]:
    """Which of the elements that look like furniture are.

    An element that holds most of the page's text is none, if less than a tenth of
    the text lies outside furniture.
    """
    own = [0] * (len(boxes) + 1)
    for text, _, _, box in lines:
        own[box] += len(text)
    whole, outside, total = own[:], own[-1], sum(own)
    for i in range(len(boxes) - 1, -1, -1):
        if boxes[i][0] >= 0:
            whole[boxes[i][0]] += whole[i]
    found: list[bool] = []
    for i, (around, fixed) in enumerate(boxes):
        hidden = fixed or (around >= 0 and found[around])
        if not hidden and 2 * whole[i] > total and 10 * outside < total:
            outside += own[i]
            found.append(False)
        else:
            found.append(True)
    return found


def page_lines(html: str) -> list[tuple[str, int, bool]]:
    """Text, length without links, and whether it is inside the marked article, of every line outside furniture."""
    parser = _Lines()
    parser.feed(html)
    parser.close()
    parser.end_line()
    furniture = _furniture(parser.boxes, parser.lines)
    return [(text, size, article) for text, size, article, box in parser.lines if box < 0 or not furniture[box]]


def main_text(html: str | None, window: int = WINDOW, surge: float = SURGE) -> str:
    """The article of a page, its blocks joined by two line feeds; empty if there is none."""
    lines = page_lines(html or "")
    sizes = [size for _, size, _ in lines]
    sums = [sum(sizes[i : i + window]) for i in range(len(lines))]
    least = surge * max(sums, default=0)
    bounded = 2 * sum(len(text) for text, _, article in lines if article) > sum(len(text) for text, *_ in lines)
    if bounded:
        sizes = [max(size, int(least) + 1) if article else 0 for _, size, article in lines]
        sums = [sum(sizes[i : i + window]) for i in range(len(lines))]
    kept, inside, before = [], False, 0
    for (text, _, article), size, total in zip(lines, sizes, sums, strict=True):
        # A surge needs text of its own in the line; a dive is a window almost without text
        # that does not begin with the short end of a long passage.
        inside = (total > least and (inside or size > 0)) or (inside and size > 0 and before > least)
        before = size
        if inside and (article or not bounded):
            kept.append(text)
    return "\n\n".join(kept)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Main text of every page.

    ``pages`` needs ``page_id``, ``url`` and ``html``; other columns are ignored.
    Character references are decoded, white space inside a block becomes one
    space, blocks stay in page order.  A null or empty page has the text "".
    Returns page_id, url and text.
    """

    def extract(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            yield batch[["page_id", "url"]].assign(text=[main_text(html) for html in batch["html"]])

    columns = pages.select("page_id", "url", "html")
    return columns.mapInPandas(extract, "page_id bigint, url string, text string")
