"""Main text of web pages from parser events and the text-to-tag ratio of their lines.

The page is read once as a stream of events and cut into lines at block tags. Ratios of
text to tags are smoothed along the page and split into a high and a low cluster; the
innermost container that holds most of the high lines is the core of the content. The
region around it is the enclosing article or main element, and any wider container whose
other lines are mostly high too. All its lines belong to the text, so headings, leads and
short paragraphs between long ones stay.
"""

from __future__ import annotations

import re
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd mark q s samp small span "
                   "strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
CONTAINERS = frozenset("article body div main section table td".split())
SKIPPED = frozenset("aside button dialog footer form head header iframe menu nav noscript object script select style svg "
                    "template textarea".split())
# Class names, ids and roles that mark what is not content. Each consists of one of the first
# words, alone or with some of the second: "cookie-notice" and "sidebar-left", not "no-sidebar".
UNWANTED = frozenset("ad ads advert advertisement banner breadcrumb breadcrumbs comment comments complementary contentinfo cookie "
                     "cookies disqus footer header menu nav navbar navigation newsletter notice popup promo promotion related "
                     "share sharing sidebar social sponsor sponsored subscribe widget".split())
BESIDE = frozenset("area articles bar block bottom box buttons container form global icons inner left links list main media "
                   "outer posts primary right secondary section site top wrap wrapper".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# What becomes of an element's text: it goes, or all but its headings go. Numbers from 0 on stand
# for the elements with unwanted names, whose text goes unless it is most of the page's.
GONE, HEADINGS_STAY, STAYS = -1, -2, None
CELLS = frozenset("td th caption".split())
AFTER_P = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer "
                    "form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul".split())
# What a start tag ends when the end tag was left out: (ended elements, elements that shield those around them).
IMPLIED = {tag: (frozenset({"p"}), CELLS | {"button", "object", "template"}) for tag in AFTER_P}
IMPLIED_TOO = {
    "li": (frozenset({"li"}), CELLS | {"ul", "ol", "menu", "dir"}),
    **dict.fromkeys(("dt", "dd"), (frozenset({"dt", "dd"}), CELLS | {"dl"})),
    **dict.fromkeys(("td", "th"), (frozenset({"td", "th"}), frozenset({"tr", "table"}))),
    "tr": (frozenset({"tr", "td", "th"}), frozenset({"table"})),
    **dict.fromkeys(("thead", "tbody", "tfoot"), (frozenset("thead tbody tfoot tr td th".split()), frozenset({"table"}))),
}
BELL = np.exp(-0.5 * np.arange(-2, 3) ** 2)
MOST = 0.8  # share of the high lines' text that the core of the content holds


def unwanted(names: str) -> bool:
    """Whether one of the class names, ids or roles marks an element that is not content."""
    for name in names.lower().split():
        words = set(re.split("[-_]+", name))
        if words & UNWANTED and words <= UNWANTED | BESIDE:
            return True
    return False


class PageLines(HTMLParser):
    """Lines of a page: their text, number of tags and innermost container."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.parents = [-1]           # of each container; the page itself is container 0
        self.kinds = [""]             # tag of each container
        self.open: list[tuple[str, int, int | None]] = [("", 0, STAYS)]  # tag, container, what becomes of its text
        self.around: list[int | None] = []  # for each element with an unwanted name, the one around it
        self.fates: list[int | None] = []
        self.texts: list[str] = []
        self.tags: list[int] = []
        self.places: list[int] = []
        self._pieces: list[str] = []
        self._tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self._pieces).split())
        if text:
            self.texts.append(text)
            self.tags.append(self._tags)
            self.places.append(self.open[-1][1])
            self.fates.append(self.open[-1][2])
            self._tags = 0
        self._pieces = []

    def end_implied(self, tag: str) -> None:
        """Close the open elements that the start of ``tag`` ends."""
        for ends in (IMPLIED, IMPLIED_TOO):
            if tag in ends:
                ended, shields = ends[tag]
                outermost = None
                for at in range(len(self.open) - 1, 0, -1):
                    if self.open[at][0] in shields:
                        break
                    if self.open[at][0] in ended:
                        outermost = at
                if outermost:
                    del self.open[outermost:]

    def handle_starttag(self, tag, attrs):
        self._tags += 1
        if tag not in INLINE:
            self.end_line()
            self.end_implied(tag)
        if tag in VOID:
            return
        _, place, around = self.open[-1]
        fate = around
        if around == HEADINGS_STAY and tag in HEADINGS:
            fate = STAYS
        elif around not in (GONE, HEADINGS_STAY) and tag in SKIPPED:
            titled = tag == "header" and any(kind in ("article", "main") for kind, _, _ in self.open)
            fate = HEADINGS_STAY if titled else GONE
        elif around not in (GONE, HEADINGS_STAY) and tag not in HEADINGS | {"article", "body", "html", "main"} \
                and unwanted(" ".join(value for name, value in attrs if value and name in ("class", "id", "role"))):
            fate = GONE
            if tag not in INLINE:
                fate = len(self.around)
                self.around.append(around)
        if tag in CONTAINERS:
            self.parents.append(place)
            self.kinds.append(tag)
            place = len(self.parents) - 1
        if fate == GONE or tag not in INLINE:
            self.open.append((tag, place, fate))

    def handle_startendtag(self, tag, attrs):
        self._tags += 1
        if tag not in INLINE:
            self.end_line()

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_line()
        for at in range(len(self.open) - 1, 0, -1):
            if self.open[at][0] == tag:
                del self.open[at:]
                break

    def handle_data(self, data):
        if self.open[-1][2] not in (GONE, HEADINGS_STAY):
            self._pieces.append(data)

    def drop_unwanted(self) -> None:
        """Drop the lines of elements with unwanted names, but not of those that hold most of the text."""
        sizes = [0] * len(self.around)
        for text, fate in zip(self.texts, self.fates):
            while fate is not STAYS:
                sizes[fate] += len(text)
                fate = self.around[fate]
        stays, whole = {STAYS: True}, sum(map(len, self.texts))
        for element, around in enumerate(self.around):
            stays[element] = stays[around] and 2 * sizes[element] > whole
        kept = [i for i, fate in enumerate(self.fates) if stays[fate]]
        self.texts, self.tags, self.places = ([values[i] for i in kept] for values in (self.texts, self.tags, self.places))


def high_lines(ratios: np.ndarray) -> np.ndarray:
    """Which smoothed ratios belong to the higher of two clusters (all, if they are alike)."""
    smooth = np.convolve(np.pad(ratios, 2, mode="edge"), BELL / BELL.sum(), mode="valid")
    border = smooth.mean()
    for _ in range(20):
        high = smooth >= border
        if high.all():
            break
        new = (smooth[high].mean() + smooth[~high].mean()) / 2
        if new == border:
            break
        border = new
    return smooth >= border


def widened(core: int, page: PageLines, held: np.ndarray, whole: np.ndarray) -> int:
    """The container of all content around ``core``, by each container's text in high lines and in all."""
    around = [core]
    while around[-1]:
        around.append(page.parents[around[-1]])
    named = [place for kind in ("main", "article") for place in around if page.kinds[place] == kind]
    region = named[-1] if named else core
    for place in around[around.index(region) + 1:]:
        if held[place] - held[region] > (whole[place] - whole[region]) / 2:
            region = place
    return region


def main_text(html: str | None) -> str:
    """The page's content lines in order, joined by single spaces; "" for null or no text."""
    page = PageLines()
    page.feed(html or "")
    page.close()
    page.end_line()
    page.drop_unwanted()
    if not page.texts:
        return ""
    chars = np.fromiter(map(len, page.texts), float, len(page.texts))
    high = high_lines(chars / np.maximum(1, page.tags))
    held = np.bincount(page.places, chars * high, len(page.parents))
    whole = np.bincount(page.places, chars, len(page.parents))
    for place in range(len(held) - 1, 0, -1):
        held[page.parents[place]] += held[place]
        whole[page.parents[place]] += whole[place]
    region = widened(max(place for place in range(len(held)) if held[place] >= MOST * held[0]), page, held, whole)
    inside = [False] * len(held)
    for place in range(region, len(held)):
        inside[place] = place == region or page.parents[place] >= region and inside[page.parents[place]]
    return " ".join(text for text, place in zip(page.texts, page.places) if inside[place])


def main_text_column(html: Column) -> Column:
    """:func:`main_text` of a column of pages, in Arrow batches."""

    @F.arrow_udf("string")
    def of(pages: pa.Array) -> pa.Array:
        return pa.array([main_text(page.as_py()) for page in pages], pa.string())

    return of(html)
