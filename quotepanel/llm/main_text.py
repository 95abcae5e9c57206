"""The main text of web pages, found by scoring the tree of their elements.

A page becomes a tree of elements with blocks of text.  Parts that are never
main text (menus, headers, footers, forms, scripts, reader comments and the
like, told by tag, role or class name) are left out with all they hold.  Class
names also describe layouts ("has-sidebar"), so a name never excludes an element
that holds the page's article or most of its text; and where most of the text
stands in forms or menus (a page inside one form, a menu that is never closed),
these count as layout too.  A heading in an article's own header belongs to the
article.  The other blocks give points for their length and their commas, less for text
inside links, to the elements around them, half as many with each level.
The element with the most points holds the main text, together with those
siblings that read like text or head it; an article with the articles beside
it that do.

A null or empty page has an empty text; markup that isn't closed is closed
where the next block starts; repeated rows each get their text; no rows give
no rows.
"""

from __future__ import annotations

import re
from collections import Counter
from html.parser import HTMLParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotepanel.llm.shared import python_columns, read

#: Elements without content.
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that stand in a line of text; all others start and end a block.
INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd mark q s samp small span strike strong "
                   "sub sup time tt u var wbr".split())
#: Elements that never hold main text.
LEFT_OUT = frozenset("head script style noscript template nav header footer aside form button select textarea option iframe object svg canvas "
                     "menu dialog".split())
#: Those of them that can stand around a whole page.
FRAMES = frozenset(("form", "nav"))
LEFT_OUT_ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu".split())
#: Words in class names and ids of such parts.
LEFT_OUT_NAMES = frozenset("ad ads adv advert adverts advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie cookies "
                           "disqus footer header masthead menu modal nav navbar navigation newsletter notice notification popup promo promoted related "
                           "replies reply respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split())
#: Those of reader comments, which can be articles themselves and longer than the main text.
COMMENT_NAMES = frozenset("comment comments disqus replies reply respond".split())
#: Reader comments follow more characters of text than this; what such a name stands on before them is a layout.
LINE = 60
#: Elements that class names can't exclude.
WHOLE = frozenset(("html", "body", "main", "article"))
HEADINGS = frozenset(("h1", "h2", "h3", "h4", "h5", "h6"))
#: An opening tag closes an open element of the same row, up to the nearest of the last.
CLOSES = {"li": (("li",), ("ul", "ol")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)), "tr": (("tr",), ("table",)),
          "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table"))}
LEVELS = 6
#: A sibling belongs to the main text from this share of the best element's points.
SIBLING_SHARE = 0.2
MAX_LINKED = 0.5


class Page(HTMLParser):
    """The elements of a page and its pieces of text, in page order."""

    def __init__(self, left_out: frozenset[str] = LEFT_OUT):
        super().__init__(convert_charrefs=True)
        self.left_out = left_out
        self.tags, self.parents, self.out = ["#page"], [-1], [False]
        self.framed, self.framed_text = [False], 0  # elements left out for a frame alone, and their unlinked characters
        self.open, self.count = [0], Counter()
        self.named: dict[int, tuple[int, bool]] = {}  # elements with a listed name: (pieces before it, named for comments)
        self.pieces: list[tuple[int, str, bool]] = []  # (element, text, in a link)
        self.ends: list[tuple[int, int]] = []  # (element, pieces up to its end) of each block
        self.blocks: list[tuple[int, str, int]] = []  # (element, text, characters in links)

    def end_block(self) -> None:
        if len(self.pieces) > (self.ends[-1][1] if self.ends else 0):
            at = self.open[-1]
            while self.tags[at] in INLINE:
                at = self.parents[at]
            self.ends.append((at, len(self.pieces)))

    def finish(self) -> None:
        """Close the page and make the blocks from all pieces that aren't left out."""
        self.close()
        self.end_block()
        if self.named:
            self._leave_out_named()
        start = 0
        for at, end in self.ends:
            pieces = [x for x in self.pieces[start:end] if not self.out[x[0]]]
            text = " ".join("".join(data for _, data, _ in pieces).split())
            if text:
                self.blocks.append((at, text, min(sum(len(data) for _, data, linked in pieces if linked), len(text))))
            start = end

    def _leave_out_named(self) -> None:
        """Leave out the elements with a listed name, outer ones first, but not those around the main text.

        Such an element stays if it holds a main element, an article longer
        than the text ahead of it, or most of the text of a page that marks no
        main text elsewhere.  Reader comments after the text always go.
        """
        count = len(self.tags)
        comments = {at for at, (_, named) in self.named.items() if named}
        text, article = [0] * count, [0] * count  # unlinked characters, and those of the longest article inside
        main, title = [False] * count, [False] * count
        for at, data, linked in self.pieces:
            text[at] += 0 if linked else len(data.strip())
        plain = text[:]  # without what is in reader comments
        for at in range(count - 1, 0, -1):
            up, tag = self.parents[at], self.tags[at]
            if main[at] or title[at]:
                comments.discard(at)
            text[up] += text[at]
            plain[up] += 0 if at in comments else plain[at]
            article[up] = max(article[up], article[at], text[at] if tag == "article" else 0)
            main[up] |= main[at] or tag == "main" and text[at] > 0
            title[up] |= title[at] or tag == "h1" and text[at] > 0
        inside = [""] * count  # the nearest main or article element
        below_name = [False] * count
        marked = False
        for at in range(1, count):
            up, tag = self.parents[at], self.tags[at]
            inside[at] = tag if tag in ("main", "article") else inside[up]
            below_name[at] = below_name[up] or at in self.named
            marked |= inside[at] == tag and text[at] > 0 and not below_name[at]
        total, ahead, seen = plain[0], 0, 0
        for at in range(1, count):
            up = self.parents[at]
            self.out[at] |= self.out[up]
            if self.out[at] or at not in self.named:
                continue
            before = self.named[at][0]
            ahead += sum(len(data.strip()) for x, data, linked in self.pieces[seen:before]
                         if not linked and not self.out[x] and self.tags[x] not in HEADINGS)
            seen = before
            late = ahead > LINE
            most = 2 * text[at] > total + (text[at] if at in comments else 0) and not (late if inside[up] else marked)
            own_article = article[at] > ahead and inside[up] != "article"
            if main[at] or (most or own_article) and not (late and at in comments):
                total += plain[at] if at in comments else 0
                marked |= main[at] or own_article
            else:
                self.out[at] = True

    def _close_to(self, depth: int) -> None:
        for at in self.open[depth:]:
            self.count[self.tags[at]] -= 1
        del self.open[depth:]

    def _close(self, tags, within=()) -> None:
        """Close the innermost open element of ``tags``, unless one of ``within`` is nearer."""
        if not any(self.count[t] for t in tags):
            return
        for depth in range(len(self.open) - 1, 0, -1):
            tag = self.tags[self.open[depth]]
            if tag in tags:
                self._close_to(depth)
                return
            if tag in within:
                return

    def handle_starttag(self, tag, attrs):
        if tag == "br":
            self.pieces.append((self.open[-1], " ", False))
        if tag in VOID:
            if tag == "hr":
                self.end_block()
            return
        if tag not in INLINE:
            self.end_block()
            self._close(("p", *HEADINGS) if tag == "p" or tag in HEADINGS else ("p",), WHOLE | {"div", "section", "td", "th", "li", "table", "blockquote"})
            if tag in CLOSES:
                self._close(*CLOSES[tag])
        given, parent = dict(attrs), self.open[-1]
        if tag in HEADINGS and self.tags[parent] in ("header", "hgroup") and self.count["article"]:
            while self.tags[parent] in ("header", "hgroup"):
                parent = self.parents[parent]
        names = re.split(r"[^a-z0-9]+", f"{given.get('class') or ''} {given.get('id') or ''}".lower())
        out = tag in self.left_out or (given.get("role") or "").lower() in LEFT_OUT_ROLES
        if tag not in WHOLE and not LEFT_OUT_NAMES.isdisjoint(names):
            self.named[len(self.tags)] = len(self.pieces), not COMMENT_NAMES.isdisjoint(names)
        self.tags.append(tag)
        self.parents.append(parent)
        self.framed.append((self.framed[parent] or not self.out[parent]) and (tag in FRAMES or self.framed[parent] and not out))
        self.out.append(self.out[parent] or out)
        self.open.append(len(self.tags) - 1)
        self.count[tag] += 1

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag not in INLINE:
            self.end_block()
        if self.count[tag]:
            self._close((tag,), () if tag not in INLINE else WHOLE | {"div", "p", "td", "li"})

    def handle_data(self, data):
        if not self.out[self.open[-1]]:
            self.pieces.append((self.open[-1], data, self.count["a"] > 0))
        elif self.framed[self.open[-1]] and not self.count["a"]:
            self.framed_text += len(data.strip())


def _points(page: Page) -> tuple[dict[int, float], dict[int, list[int]]]:
    """Points of each element, and the characters and linked characters under it."""
    points: dict[int, float] = {}
    under: dict[int, list[int]] = {}
    for at, text, linked in page.blocks:
        own = (1 + text.count(",") + len(text) / 100) * (1 - linked / len(text))
        if page.tags[at] in ("p", "pre", *HEADINGS):
            at = page.parents[at]
        share = 1.0
        for _ in range(LEVELS):
            if at < 0:
                break
            points[at] = points.get(at, 0) + own * share
            held = under.setdefault(at, [0, 0])
            held[0] += len(text)
            held[1] += linked
            at, share = page.parents[at], share / 2
    return points, under


def _reads_like_text(at: int, best: int, points: dict[int, float], under: dict[int, list[int]]) -> bool:
    """Whether a sibling of the best element has enough points and not too many links."""
    chars, linked = under.get(at, (0, 0))
    return points.get(at, 0) >= SIBLING_SHARE * points[best] and linked <= MAX_LINKED * chars


def _main_elements(page: Page) -> set[int]:
    """The best element (or the article around it) and the siblings that belong to it."""
    points, under = _points(page)
    best = max(points, key=lambda at: (points[at], -at))
    above = best
    while above > 0:
        if page.tags[above] in ("article", "main"):
            return {above, *(at for at, tag in enumerate(page.tags) if tag == page.tags[above] and page.parents[at] == page.parents[above]
                             and _reads_like_text(at, above, points, under))}
        above = page.parents[above]
    while page.parents[best] > 0 and under.get(page.parents[best]) == under[best]:  # a wrapper that holds nothing else
        best = page.parents[best]
    kept, parent = {best}, page.parents[best]
    for at, tag in enumerate(page.tags):
        if at and page.parents[at] == parent and at != best:
            if tag in ("p", "pre", *HEADINGS) or _reads_like_text(at, best, points, under):
                kept.add(at)
    return kept


def main_text(html: str | None) -> str:
    """The main text, one line per block; white space inside a block is one blank."""
    page = Page()
    page.feed(html or "")
    page.finish()
    if page.framed_text > max(LINE, sum(len(text) - linked for _, text, linked in page.blocks)):
        page = Page(LEFT_OUT - FRAMES)
        page.feed(html)
        page.finish()
    if not page.blocks:
        return ""
    kept = _main_elements(page)
    inside = [False] * len(page.tags)
    for at, parent in enumerate(page.parents):
        inside[at] = at in kept or parent >= 0 and inside[parent]
    return "\n".join(text for at, text, _ in page.blocks if inside[at])


def extract(pages: DataFrame, html: str = "html") -> DataFrame:
    """``pages`` without its markup, with ``text``."""
    return python_columns(pages, html, "text string", lambda found: [[main_text(x) for x in found]])


def main_text_job(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every page."""
    pages = extract(read(spark, source_dir, "pages").select("page_id", "url", "html"))
    return pages.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
