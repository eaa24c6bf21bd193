"""Main text of web pages, by text-to-tag ratios over parser events.

The page streams through the standard library's parser into lines: one per
block element.  Each line has a ratio of text to tags.  Smoothed over its
neighbours with a Gaussian, the ratio is high along an article and low along
menus, and a threshold that splits the lines into two clusters selects the
content (after Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios",
WWW 2010).  Short lines between and beside the selected ones, such as lists, verse
and dialogue, belong to the same text unless they are links.  Elements that say what they hold take part in the choice: menus,
forms, adverts and comments never count as text, and when the chosen lines lie in
an ``article`` or ``main`` element, the region is that whole element.  A class or
id such as ``has-sidebar`` may also name the wrapper of a whole page, so names
hide no block that holds the article.  Names such as ``entry-header`` or ``share-price``
leave open what the block is; it stays unless it is mostly links.  End tags that HTML
lets authors omit are implied.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import defaultdict
from html.parser import HTMLParser
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SILENT = frozenset("script style noscript template svg math iframe object canvas head title textarea select".split())
ASIDE = frozenset("nav header footer aside button menu dialog".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q rp rt ruby s "
                   "samp small span strike strong sub sup time tt u var wbr img".split())
ROLES = frozenset("navigation banner contentinfo complementary search form menu menubar dialog alertdialog".split())
# Words in class and id names of blocks that are not part of the article.
LABELS = re.compile(
    r"(?<![^\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|nav\w*|menu|breadcrumbs?|side-?bar|footer|header|masthead"
    r"|cookies?|consent|notice|popup|modal|newsletter|subscribe|signup|login|share|social|related|recommended|widget"
    r"|comments?|comment-?list|respond|disqus)(?![^\s_-])", re.I)
# Those that mean the same in any longer name, such as ``post-comments``.
CERTAIN = re.compile(r"ads?|advert.*|sponsor.*|promo.*|breadcrumbs?|side-?bar|consent|popup|newsletter|comments?|comment-?list|disqus")
# Words that add nothing to a label: ``site-header`` is a header, ``share-price`` no sharing block.
PLACES = frozenset("site page top bottom left right main global primary secondary mobile desktop sticky fixed area bar block "
                   "box button buttons container content group icon icons inner item items link links list outer panel "
                   "post posts row section wrap wrapper".split())
# Names of lists whose entries are often ``article`` elements too.
LISTS = frozenset("comment comments comment-list commentlist respond disqus related recommended".split())
# Page builders give every block of a page this name.
BUILDING_BLOCK = frozenset(["widget"])
HEAD = frozenset("base basefont bgsound link meta noframes noscript script style template title head html".split())
# Start tags that end an open paragraph.
BLOCKS = frozenset("address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure "
                   "footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary "
                   "table ul".split())
SCOPES = BLOCKS | frozenset("body button caption html object tbody td template tfoot th thead tr".split())
ITEM_SCOPES = SCOPES - {"address", "div", "p"}
TABLE = frozenset(["table"])
CELLS = frozenset(["td", "th"])
ROWS = CELLS | {"tr", "caption"}
SECTIONS = ROWS | {"thead", "tbody", "tfoot"}
# For start tags: the open elements they end, and the elements beyond which they end none.
IMPLIED_ENDS = ({"li": (frozenset(["li"]), ITEM_SCOPES), "body": (frozenset(["head"]), frozenset()), "tr": (ROWS, TABLE)}
                | dict.fromkeys(("dd", "dt"), (frozenset(["dd", "dt"]), ITEM_SCOPES))
                | dict.fromkeys(CELLS, (CELLS, TABLE)) | dict.fromkeys(("thead", "tbody", "tfoot"), (SECTIONS, TABLE)))
PARAGRAPH = frozenset(["p"])
SMOOTHING = np.exp(-0.5 * (np.arange(-2, 3) / 1.0) ** 2)


# Blocks that are single parts of a text; other elements group them.
PARTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre".split())


def names_labels(name: str) -> tuple[frozenset[str], bool]:
    """The labels in a class or id name, and whether the name leaves no doubt about them."""
    found = frozenset(label.lower() for label in LABELS.findall(name))
    others = set(re.split("[_-]", LABELS.sub("", name).lower())) - PLACES - {""}
    return found, not others or any(CERTAIN.fullmatch(label) for label in found)


class Line(NamedTuple):
    text: str
    tags: int
    element: int  # number of the enclosing main element, or 0
    heading: bool
    linked: int  # characters in links
    group: int  # number of the element that holds this block


class _Lines(HTMLParser):
    """Collects one line per block with text.

    Labelled blocks and main elements are numbered as they start; those in ``shown`` hide nothing.
    """

    def __init__(self, shown: frozenset[int] = frozenset()):
        super().__init__(convert_charrefs=True)
        self.shown = shown
        self.lines: list[Line] = []
        self.parts: list[str] = []
        self.tags = self.linked = 0
        self.link = False
        # (tag, silent, labelled, is a main element, block around, group around)
        self.open: list[tuple[str, bool, bool, bool, int, int]] = []
        self.places: defaultdict[str, list[int]] = defaultdict(list)  # where each tag is open, outermost first
        self.silent = self.labelled = self.main = self.mains = 0
        self.heading = False
        self.block = 0
        self.blocks: list[tuple[str, frozenset[str], int]] = [("", frozenset(), 0)]  # (tag, labels, block around)
        self.doubtful: set[int] = set()  # blocks whose names may mean something else
        self.sizes = [0]  # text directly in each block
        self.link_sizes = [0]  # that part of it which is in links
        self.group = 0
        self.groups = [0]  # the group around each group

    def end_line(self) -> None:
        text = " ".join("".join(self.parts).split())
        if text:
            self.lines.append(Line(text, self.tags, self.mains if self.main else 0, self.heading, self.linked, self.group))
        self.parts = []
        self.tags = self.linked = 0

    def close_from(self, at: int) -> None:
        for tag, silent, labelled, main, _, _ in self.open[at:]:
            self.places[tag].pop()
            self.link &= tag != "a"
            self.silent -= silent
            self.labelled -= labelled
            self.main -= main
        self.block, self.group = self.open[at][4:]
        del self.open[at:]

    def imply_ends(self, ends: frozenset[str], scopes: frozenset[str]) -> None:
        limit = max((self.places[tag][-1] for tag in scopes - ends if self.places[tag]), default=-1)
        within = [places[at] for places in map(self.places.__getitem__, ends)
                  if (at := bisect_right(places, limit)) < len(places)]
        if within:
            self.close_from(min(within))

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag not in INLINE:
            self.end_line()
            self.heading = len(tag) == 2 and tag[0] == "h" and tag[1].isdigit()
        if self.open and self.open[-1][0] == "head" and tag not in HEAD:
            self.close_from(len(self.open) - 1)
        if tag in IMPLIED_ENDS:
            self.imply_ends(*IMPLIED_ENDS[tag])
        if tag in BLOCKS:
            self.imply_ends(PARAGRAPH, SCOPES)
        if tag in VOID:
            self.tags += not (self.silent or self.labelled)
            return
        if tag == "a":
            self.link = any(name == "href" for name, _ in attrs)
        main = tag in ("article", "main")
        silent = tag in SILENT or tag in ASIDE and not (tag == "header" and self.main)
        labels, sure = frozenset(["form"] if tag == "form" else []), tag == "form"
        if attrs and not silent and tag not in ("html", "body"):
            named = {name: value for name, value in attrs if value}
            silent = named.get("role", "").lower() in ROLES or "hidden" in dict(attrs)
            if not main and ("class" in named or "id" in named):
                for name in f"{named.get('class', '')} {named.get('id', '')}".split():
                    found, certain = names_labels(name)
                    labels |= found
                    sure |= bool(found) and certain
        around = self.block
        if labels or main:
            self.block = len(self.blocks)
            self.blocks.append((tag, labels, around))
            self.sizes.append(0)
            self.link_sizes.append(0)
            if labels and not sure:
                self.doubtful.add(self.block)
        labelled = bool(labels) and self.block not in self.shown
        self.places[tag].append(len(self.open))
        self.open.append((tag, silent, labelled, main, around, self.group))
        if tag not in INLINE and tag not in PARTS:
            self.groups.append(self.group)
            self.group = len(self.groups) - 1
        self.silent += silent
        self.labelled += labelled
        self.tags += not (self.silent or self.labelled)
        self.mains += main and not self.main
        self.main += main

    def handle_endtag(self, tag: str) -> None:
        self.tags += not (self.silent or self.labelled)
        if tag not in INLINE:
            self.end_line()
            self.heading = False
        if self.places[tag]:
            self.close_from(self.places[tag][-1])

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        return self.parse_bogus_comment(i)  # as browsers read it; the base class raises on unknown sections

    def handle_data(self, data: str) -> None:
        if self.silent and self.open[-1][0] == "head" and data.strip():
            self.close_from(len(self.open) - 1)
        if not self.silent:
            self.sizes[self.block] += len(data.strip())
            self.link_sizes[self.block] += len(data.strip()) * self.link
            if not self.labelled:
                self.parts.append(data)
                if self.link:
                    self.linked += len(data.strip())

    def misnamed(self) -> frozenset[int]:
        """The labelled blocks that hold text of the article, whatever their names say.

        They hold a ``main`` element or the longest ``article``, or most of the page's
        text where no such element stands apart from them.  Blocks with doubtful names
        belong to the text around them unless they are mostly links.
        """
        totals, linked = self.sizes.copy(), self.link_sizes.copy()
        for i in range(len(totals) - 1, 0, -1):
            totals[self.blocks[i][2]] += totals[i]
            linked[self.blocks[i][2]] += linked[i]
        listed, elements = [False], []
        for i, (tag, labels, around) in enumerate(self.blocks[1:], 1):
            listed.append(listed[around] or not LISTS.isdisjoint(labels))
            if totals[i] and (tag == "main" or tag == "article" and not listed[i]):
                elements.append(i)
        holders = [i for i in elements if self.blocks[i][0] == "main"]
        holders.append(max((i for i in elements if self.blocks[i][0] == "article"), key=totals.__getitem__, default=0))
        inside = [not elements]  # where the article can be
        for i, (_, _, around) in enumerate(self.blocks[1:], 1):
            inside.append(inside[around] or i in holders)
        holders += [i for i in range(1, len(totals)) if inside[i] and 2 * totals[i] > totals[0]]
        holding: set[int] = set()
        found = {i for i in self.doubtful if 2 * linked[i] <= totals[i]}
        for i in holders:
            while i and i not in holding:
                holding.add(i)
                i = self.blocks[i][2]
        found |= holding
        hidden_by = [frozenset()]
        for i, (_, labels, around) in enumerate(self.blocks[1:], 1):
            hidden_by.append(hidden_by[around] if i in found else hidden_by[around] | labels)
        own = [(size, labels) for size, labels, within in zip(self.sizes, hidden_by, inside) if within]
        if sum(size for size, labels in own if labels == BUILDING_BLOCK) > sum(size for size, labels in own if not labels):
            found.update(i for i, block in enumerate(self.blocks) if inside[i] and block[1] == BUILDING_BLOCK)
        return frozenset(i for i in found if self.blocks[i][1])


def read_lines(html: str, shown: frozenset[int] = frozenset()) -> _Lines:
    parser = _Lines(shown)
    parser.feed(html)
    parser.close()
    parser.end_line()
    return parser


def split_level(values: np.ndarray) -> float:
    """The level between the two clusters that split ``values`` with the least spread."""
    low, high = float(values.min()), float(values.max())
    level = (low + high) / 2
    for _ in range(50):
        upper = values >= level
        if upper.all() or not upper.any():
            break
        moved = (values[upper].mean() + values[~upper].mean()) / 2
        if moved == level:
            break
        level = moved
    return level


def whole_text(chosen: np.ndarray, lines: list[Line], groups: list[int]) -> np.ndarray:
    """``chosen`` with the lines that belong to the same text.

    In an element with chosen lines, these are all lines from the first to the last
    of them and their neighbours up to the next link; between elements, gaps that
    are not mostly links.
    """
    sizes = np.array([len(line.text) for line in lines])
    linked = np.array([line.linked for line in lines])
    links = np.concatenate(([-1], np.flatnonzero(2 * linked > sizes), [len(lines)]))
    first, last = [len(lines)] * len(groups), [-1] * len(groups)
    for i, line in enumerate(lines):
        first[line.group] = min(first[line.group], i)
        last[line.group] = i
    for group in range(len(groups) - 1, 0, -1):
        around = groups[group]
        first[around], last[around] = min(first[around], first[group]), max(last[around], last[group])
    spans: dict[int, tuple[int, int]] = {}
    for i in np.flatnonzero(chosen).tolist():
        group = lines[i].group
        if first[group] == last[group]:  # an element of one line is itself a part
            group = groups[group]
        spans[group] = spans.get(group, (i, i))[0], i
    whole = chosen.copy()
    for group, (start, end) in spans.items():
        start = max(first[group], links[np.searchsorted(links, start) - 1] + 1)
        end = min(last[group], links[np.searchsorted(links, end, "right")] - 1)
        whole[start:end + 1] = True
    kept = np.flatnonzero(whole)
    for before, after in zip(kept[:-1], kept[1:]):
        gap = slice(before + 1, after)
        whole[gap] = 2 * linked[gap].sum() <= sizes[gap].sum()
    return whole


def main_text(html: str | None) -> str:
    """The article's blocks, white space collapsed, joined by empty lines; empty when there is none."""
    parser = read_lines(html or "")
    if shown := parser.misnamed():
        parser = read_lines(html, shown)
    if not parser.lines:
        return ""
    sizes = np.array([len(line.text) for line in parser.lines])
    ratios = sizes / np.maximum([line.tags for line in parser.lines], 1)
    weights = np.convolve(np.ones(len(ratios)), SMOOTHING)[2:-2]
    smooth = np.convolve(ratios, SMOOTHING)[2:-2] / weights
    level = min(split_level(smooth), ratios.mean())
    chosen = smooth >= level
    for lines in (range(len(chosen)), range(len(chosen) - 1, -1, -1)):
        outside = True  # smoothing reaches past the ends of a region: cut poor lines there
        for i in lines:
            chosen[i] &= not outside or ratios[i] >= level
            outside = not chosen[i]
    for i, line in enumerate(parser.lines[:-1]):
        chosen[i] |= line.heading and chosen[i + 1]  # a heading goes with the block below it
    element = np.array([line.element for line in parser.lines])
    held = np.bincount(element, sizes * chosen)
    if held[1:].any():  # short blocks of the article belong to it as much as long ones
        chosen = (element > 0) & (2 * held >= np.bincount(element, sizes))[element]
        chosen |= element == 1 + held[1:].argmax()
    else:
        chosen = whole_text(chosen, parser.lines, parser.groups)
    return "\n\n".join(line.text for line, keep in zip(parser.lines, chosen) if keep)


def with_main_text(pages: DataFrame, html_col: str = "html", name: str = "text") -> DataFrame:
    """``pages`` with the main text of each row; null pages have an empty text."""
    @F.pandas_udf("string")
    def extract(html: pd.Series) -> pd.Series:
        return html.map(main_text)

    return pages.withColumn(name, extract(F.col(html_col)))
