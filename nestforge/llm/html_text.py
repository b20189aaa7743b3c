"""Extract the main text of web pages.

The parser of the standard library streams a page's events; they are turned
into lines, one per block element.  For every line the ratio of text to tags
is taken and smoothed with a Gaussian over its neighbours.  Lines above a
threshold mark content, and the regions (article, main or another container)
that hold such lines are kept whole, so that short paragraphs between long
ones stay.  Elements that declare themselves as menus, footers, adverts and
the like never count as content.
"""

from __future__ import annotations

import re
from collections import Counter, defaultdict
from functools import lru_cache
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Elements that begin a new block of text.
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol p pre section summary table tbody td tfoot th thead "
    "title tr ul".split())
#: Elements whose text is never part of an article.
NEVER = frozenset(
    "aside audio button canvas dialog embed footer form head iframe input label menu nav noscript object script select "
    "style svg template textarea title video".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Containers that bound a region.
REGIONS = frozenset("article main section div td body".split())
#: Words in class, id or role that mark an element as something else than content.
MARKED = frozenset(
    "ad ads advert adverts advertisement advertisements advertising banner breadcrumb breadcrumbs comment comments complementary "
    "consent contentinfo cookie cookies discussion disqus footer header masthead menu menubar modal nav navbar navigation "
    "newsletter notice notices popup promo promoted promotion related replies respond search share sharing sidebar sidebars "
    "social sponsor sponsored subscribe toolbar widget widgets".split())
#: Whole class names that mark an element as something else than content even within an article.
#: Others, and ids, may well name a part or a topic of the article there.
CLEARLY_MARKED = frozenset(
    "ad ads advert adverts advertisement advertisements ad-banner ad-container ad-slot ad-unit ad-wrapper breadcrumb breadcrumbs "
    "comment comments cookie-banner cookie-notice nav navbar newsletter newsletter-signup popup promo promoted related-articles "
    "related-posts share share-buttons sharing sidebar social-share sponsor sponsored subscribe".split())
CLEAR_ROLES = frozenset("banner complementary contentinfo menu menubar navigation search toolbar".split())
WORD = re.compile(r"[a-z]+")
#: Elements that end where one of the given elements begins, unless a container lies between.
ENDS_AT = {
    "p": BLOCKS - frozenset("body caption dd dt head html legend li tbody td tfoot th thead title tr".split()) | {"hgroup", "search"},
    "li": frozenset(["li"]),
    **dict.fromkeys(("dt", "dd"), frozenset(["dt", "dd"])),
    **dict.fromkeys(("td", "th"), frozenset("td th tr tbody tfoot thead".split())),
    "tr": frozenset("tr tbody tfoot thead".split()),
    **dict.fromkeys(("thead", "tbody", "tfoot"), frozenset("tbody tfoot thead".split())),
    "option": frozenset(["option", "optgroup"]),
}
TABLE_PARTS = frozenset("caption table tbody td tfoot th thead tr".split())
#: Tags inside these do not end elements around them.
CLOSED = frozenset("button caption object td template th".split())
#: Elements that no tag ends beyond, table parts aside for those in ``CLOSED``.
HOLDS = (BLOCKS - ENDS_AT.keys() - {"div", "address"}) | {"table", "ul", "ol", "dl", "select"}
SIGMA = 1.0


@lru_cache(4096)
def _roles(tag: str) -> tuple[str, ...]:
    """The lists that an open element is kept in: its name's, and those of elements that matter to later tags."""
    own = {"#closed": CLOSED, "#block": BLOCKS | CLOSED, "#part": HOLDS | ENDS_AT.keys(), "#other": HOLDS | ENDS_AT.keys() | CLOSED}
    return tag, *[role for role, tags in own.items() if tag in tags]


class _Lines(HTMLParser):
    """Collects (text, tags, region, whether inside an article) per block."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[tuple[str, int, int]] = []
        self.parts: list[str] = []
        self.tags = 0
        self.open: list[str] = []  # the elements around the current place
        self.places: dict[str, list[int]] = defaultdict(list)  # by role, places in ``open``, so that no tag searches all of it
        self.skipped: int | None = None  # the place in ``open`` of the element whose text is skipped
        self.regions: list[tuple[str, int]] = [("body", 0)]
        self.within: Counter[str] = Counter()  # the regions but for the first, by tag
        self.made = 0

    def _end_block(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append((text, self.tags, self.regions[-1][1]))
            self.tags = 0
        self.parts.clear()

    def _inside(self) -> bool:
        return self.within["article"] + self.within["main"] > 0

    def _marked(self, tag: str, attrs: list[tuple[str, str | None]]) -> bool:
        named = {k: v.lower() for k, v in attrs if v and k in ("class", "id", "role")}
        if self._inside() or tag in ("article", "main"):
            return bool(CLEARLY_MARKED & {*named.get("class", "").split()} or CLEAR_ROLES & {*named.get("role", "").split()})
        return any(w in MARKED for v in named.values() for w in WORD.findall(v))

    def _cut(self, place: int) -> None:
        """End the element at ``place`` in ``open`` and all within it."""
        for tag in self.open[place:]:
            for role in _roles(tag):
                self.places[role].pop()
        del self.open[place:]
        if self.skipped is not None and self.skipped >= place:
            self.skipped = None

    def _end_implied(self, tag: str) -> None:
        """End the elements that HTML lets go unclosed before ``tag``."""
        near = self.places["#part" if tag in TABLE_PARTS else "#other"]
        at = len(near) - 1
        while at >= 0:
            around = self.open[near[at]]
            if tag in ENDS_AT.get(around, ()):
                self._cut(near[at])
            elif around in HOLDS or around in CLOSED and tag not in TABLE_PARTS:
                break
            at -= 1

    def _place_of(self, tag: str) -> int | None:
        """The place in ``open`` of the element that an end tag ends."""
        role = "table" if tag in TABLE_PARTS else "#closed" if tag in BLOCKS | NEVER else "#block"
        own, limit = self.places[tag], self.places[role]
        return own[-1] if own and (not limit or own[-1] >= limit[-1]) else None

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._end_implied(tag)
        marked = self._marked(tag, attrs)
        # An element left open ends where the article begins.
        if self.skipped is not None and tag in ("article", "main") and not marked and not self._inside() and self.open[self.skipped] not in ("article", "main"):
            self._cut(self.skipped)
        if tag not in VOID:
            for role in _roles(tag):
                self.places[role].append(len(self.open))
            self.open.append(tag)
        if self.skipped is not None:
            return
        if tag in BLOCKS:
            self._end_block()
        self.tags += 1
        if tag == "br":
            self.parts.append(" ")
        skip = tag in NEVER or tag == "header" and not self._inside() or marked and tag not in ("html", "body")
        if skip and tag not in VOID:
            self._end_block()
            self.skipped = len(self.open) - 1
        elif tag in REGIONS:
            # Within an article, inner containers belong to its region.
            self.made += not self._inside()
            self.regions.append((tag, self.regions[-1][1] if self._inside() else self.made))
            self.within[tag] += 1

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in VOID:
            self.handle_starttag(tag, attrs)
        elif self.skipped is None:
            self.handle_starttag(tag, attrs)
            self.handle_endtag(tag)

    def handle_endtag(self, tag: str) -> None:
        place, skipped = self._place_of(tag), self.skipped
        if place is not None:
            self._cut(place)
        if self.skipped is not None or skipped is not None and place == skipped:
            return
        if tag in BLOCKS:
            self._end_block()
        self.tags += 1
        if tag in REGIONS and self.within[tag]:
            ended = None
            while ended != tag:
                ended = self.regions.pop()[0]
                self.within[ended] -= 1

    def handle_data(self, data: str) -> None:
        if self.skipped is None:
            self.parts.append(data)

    def close(self) -> None:
        super().close()
        self._end_block()


def smoothed(ratios: np.ndarray, sigma: float = SIGMA) -> np.ndarray:
    """Gaussian average of each value with its neighbours."""
    reach = int(3 * sigma + 0.5)
    kernel = np.exp(-0.5 * (np.arange(-reach, reach + 1) / sigma) ** 2)
    weight = np.convolve(np.ones(len(ratios)), kernel, "full")[reach : reach + len(ratios)]
    return np.convolve(ratios, kernel, "full")[reach : reach + len(ratios)] / weight


def main_text(html: str | None) -> str:
    """The main text of one page, its blocks joined by line breaks."""
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    if not parser.lines:
        return ""
    ratio = smoothed(np.array([len(text) / max(1, tags) for text, tags, _ in parser.lines]))
    threshold = min(float(ratio.std()), float(ratio.max()))
    chosen = {region for (_, _, region), r in zip(parser.lines, ratio, strict=True) if r >= threshold}
    return "\n".join(text for text, _, region in parser.lines if region in chosen)


def extract_text(pages: DataFrame, html: str = "html", text: str = "text", n_chars: str = "n_chars") -> DataFrame:
    """Add the main text of every page and its length in code points.

    All columns of ``pages`` stay, except that ``text`` and ``n_chars`` are
    replaced if they exist.  A null or empty page, or one without content, has
    an empty text.
    """

    @F.pandas_udf("string")
    def extracted(page: pd.Series) -> pd.Series:
        return page.map(main_text, na_action=None)

    return pages.withColumn(text, extracted(F.col(html))).withColumn(n_chars, F.length(text).cast("long"))
