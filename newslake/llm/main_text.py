"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters for each tag inside it,
raised where few of them are links and lowered where many are. An element's sum
is that of its children's densities. The element with the greatest sum holds the
article; the lowest density on the way from it up to the body is the threshold
at which other parts of the page count as text too, and of each such part the
element with the greatest sum is taken.

Elements that are no article whatever their density (menus, footers, forms,
adverts, comments and so on) are known by their tags, roles and class names and
take no part. One that holds nearly all text of the page, its ``main`` or its
longest article is a frame around the page, and its density decides. A chosen element inside an ``article`` or ``main`` stands for all
of it, so that short paragraphs and headings stay. On pages without these, the
smallest element around the dense parts and the page's main headings does, without
its link lists and the boxes beside them that have no heading.
"""

from __future__ import annotations

import html
import math
import re
from bisect import bisect_left
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from newslake.sources.tables import read_table

_MARKUP = re.compile(
    r"<!--.*?(?:--!?>|\Z)|<!\[CDATA\[.*?(?:\]\]>|\Z)|<[!?][^>]*(?:>|\Z)"
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*+)>|<(/?)([a-zA-Z][^\s/>]*)([^>]*)(?:>|\Z)""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s"'>/=]+)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+))?""")

EMPTY = set("area base br col embed hr img input link meta param source track wbr".split())
#: Their content is no markup; none of it is shown as page text.
RAW = set("script style title textarea iframe noembed noframes".split())
BLOCKS = set("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol option p pre section summary table
    tbody td tfoot th thead tr ul""".split())
#: Elements that a start tag ends when it is still open, and where the search for it stops.
CLOSES = {"li": ({"li"}, {"ul", "ol", "menu"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}),
          "tr": ({"tr"}, {"table"}), "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}),
          "option": ({"option"}, {"select"})}
SCOPE = {"table", "td", "th", "caption", "button", "object", "template"}

NO_TEXT = set("nav footer aside form menu dialog button select template noscript svg object canvas audio video".split())
#: Parts of class names, ids and roles that mark anything but the article.
NO_TEXT_NAMES = set("""ad ads adsense advert adverts advertisement advertising banner breadcrumb breadcrumbs comment
    commentlist comments complementary consent contentinfo cookie cookies copyright disclaimer disqus footer gdpr login masthead menu
    modal nav navbar navigation newsletter notice notices pager pagination popup promo promoted promotion recommended
    related replies respond search share sharing sidebar signup skip social sponsor sponsored subscribe toolbar
    widget""".split())
#: Text elements are marked by a whole class name only: "share", but not "share-price".
PROSE = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "dt", "dd", "blockquote", "pre", "span", "em", "strong", "b", "i"}
#: Inside an article, ids are mostly made from headings, so only these mark anything.
IDS_INSIDE = {"comments", "disqus_thread", "respond"}
#: These mark page headers, but an article's own header belongs to it.
HEADERS = {"header"}
ARTICLE = {"article", "main"}
HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
#: Boxes for layout. Beside the dense parts, one without a heading is a site name, an advert or a side column.
BOXES = {"div", "table", "td", "center", "ul", "ol", "dl"}
#: An element with this share of the page's unlinked text is no side part, whatever its name.
MOST = 0.75


class Page:
    """Elements of a page in order of their start tags, and its text by element."""

    def __init__(self, source: str):
        self.tag, self.parent, self.end = ["#page"], [-1], [0]
        self.dropped, self.link = [False], [False]
        self._named: list[int] = []  # elements that only their names mark as no article
        #: (element, text), and (-1, "") where a block starts or ends.
        self.text: list[tuple[int, str]] = []
        self._open, self._count, self._inside = [0], {}, 0
        at = 0
        while match := _MARKUP.search(source, at):
            if match.start() > at:
                self.text.append((self._open[-1], source[at:match.start()]))
            at = match.end()
            closing, name, attributes = match.group(1, 2, 3) if match[2] else match.group(4, 5, 6)
            if not name:
                continue
            name = name.lower()
            if closing:
                self._close(name)
            else:
                self._start(name, attributes)
                if name in RAW:
                    stop = re.compile(f"</{name}(?![a-z])", re.I).search(source, at)
                    at = stop.start() if stop else len(source)
        if at < len(source):
            self.text.append((self._open[-1], source[at:]))
        self._pop(0)
        if self._named:
            self._drop_named()

    def _drop_named(self) -> None:
        """Drop the elements marked by their names, but for frames around the page."""
        size = [0] * len(self.tag)
        for element, text in self.text:
            if element >= 0 and not self.link[element] and not self.dropped[element]:
                size[element] += len(text.strip())
        for element in range(len(size) - 1, 0, -1):
            size[self.parent[element]] += size[element]
        holds = [self.tag[e] == "main" or self.tag[e] == "article" and 2 * size[e] > size[0] for e in range(len(size))]
        for element in range(len(size) - 1, 0, -1):
            holds[self.parent[element]] |= holds[element]
        for element in self._named:
            if not holds[element] and (not size[0] or size[element] < MOST * size[0]):
                self.dropped[element] = True
        for element in range(1, len(size)):
            self.dropped[element] |= self.dropped[self.parent[element]]

    def _pop(self, depth: int) -> None:
        """Close open elements down to ``depth``."""
        while len(self._open) > depth:
            element = self._open.pop()
            name = self.tag[element]
            self.end[element] = len(self.tag)
            if element:
                self._count[name] -= 1
            self._inside -= name in ARTICLE
            if name in BLOCKS:
                self.text.append((-1, ""))

    def _close(self, name: str) -> None:
        if self._count.get(name):
            depth = len(self._open) - 1
            while self.tag[self._open[depth]] != name:
                depth -= 1
            self._pop(depth)

    def _close_open(self, names: set[str], stops: set[str]) -> None:
        if any(map(self._count.get, names)):
            for depth in range(len(self._open) - 1, 0, -1):
                name = self.tag[self._open[depth]]
                if name in names:
                    return self._pop(depth)
                if name in stops:
                    return None
        return None

    def _start(self, name: str, attributes: str) -> None:
        if name in BLOCKS:
            self._close_open({"p"}, SCOPE)
            self.text.append((-1, ""))
        if name in CLOSES:
            self._close_open(*CLOSES[name])
        element, parent = len(self.tag), self._open[-1]
        if name in EMPTY:
            self.text.append((parent, " " if name == "br" else ""))
        self.tag.append(name)
        self.parent.append(parent)
        self.end.append(element + 1)
        self.link.append(self.link[parent] or name == "a")
        self.dropped.append(self.dropped[parent] or self._is_no_text(name, attributes, element))
        if name not in EMPTY:
            self._open.append(element)
            self._count[name] = self._count.get(name, 0) + 1
            self._inside += name in ARTICLE

    def _is_no_text(self, name: str, attributes: str, element: int) -> bool:
        if name == "form":
            self._named.append(element)
        elif name in NO_TEXT or name in RAW or name in HEADERS and not self._inside:
            return True
        if len(attributes) < 3 or name in ("html", "body", "main"):
            return False
        for key, value in _ATTRIBUTE.findall(attributes):
            key, value = key.lower(), value.strip("\"'").lower()
            if key == "hidden" or key == "aria-hidden" and value == "true":
                return True
            if key == "style":
                if re.search(r"display\s*:\s*none|visibility\s*:\s*hidden", value):
                    return True
            elif key in ("class", "id", "role"):
                if key == "id" and (self._inside or name in PROSE or name in ARTICLE):
                    words = {value} & IDS_INSIDE and {"comments"}
                else:
                    words = set(value.split() if name in PROSE else re.split(r"[^a-z0-9]+", value))
                if words & NO_TEXT_NAMES or words & HEADERS and not self._inside:
                    self._named.append(element)
        return False

    def densities(self) -> tuple[list[float], list[float]]:
        """Composite text density of every element, and the sum over its children."""
        n = len(self.tag)
        chars, link_chars, tags, link_tags = [0] * n, [0] * n, [1] * n, [int(x) for x in self.link]
        for element, text in self.text:
            if element >= 0:
                size = len(text.strip())
                chars[element] += size
                link_chars[element] += size * self.link[element]
        for element in range(n - 1, 0, -1):
            parent = self.parent[element]
            for values in (chars, link_chars, tags, link_tags):
                values[parent] += values[element]
        self.chars, self.link_chars = chars, link_chars
        linked = link_chars[0] / max(chars[0], 1)  # the share of links in the whole page
        density, total = [0.0] * n, [0.0] * n
        for element in range(n - 1, -1, -1):
            if chars[element] and not self.dropped[element]:
                c, lc = chars[element], link_chars[element]
                base = 1 + math.log(math.log(c / max(c - lc, 1) * lc + linked * c + math.e))
                few_links = math.log(1 + c / max(lc, 1) * tags[element] / max(link_tags[element], 1))
                density[element] = c / tags[element] * few_links / base
                total[element] = total[element] or density[element]
                if element:
                    total[self.parent[element]] += density[element]
        return density, total

    def article(self) -> list[tuple[int, int]]:
        """The chosen elements as ranges of elements, in page order."""
        density, total = self.densities()
        greatest = list(range(len(total)))  # by element, the one with the greatest sum inside it
        for at in range(len(total) - 1, 0, -1):
            parent = self.parent[at]
            if total[greatest[at]] >= total[greatest[parent]]:
                greatest[parent] = greatest[at]
        whole = [0]  # by element, the article element that it is or lies in
        for at in range(1, len(total)):
            whole.append(at if self.tag[at] in ARTICLE else whole[self.parent[at]])
        best = greatest[0]
        threshold, element = density[best], best
        while element > 0 and self.tag[element] != "body":
            element = self.parent[element]
            threshold = min(threshold, density[element])
        chosen, at = [], element
        while at < self.end[element]:
            if density[at] >= threshold > 0:
                pick = whole[greatest[at]] or greatest[at]
                chosen.append((pick, self.end[pick]))
                # Go on with what the element holds beside its choice.
                at = self.end[pick] if pick == at else at + 1
            else:
                at += 1
        return chosen if not chosen or any(whole[start] for start, _ in chosen) else self._around(chosen)

    def _around(self, dense: list[tuple[int, int]]) -> list[tuple[int, int]]:
        """The smallest element with the dense parts and the page's main headings, without link lists and side boxes.

        Headings that are links name the site or other pages.
        """
        headings = [e for e, tag in enumerate(self.tag) if tag in HEADINGS and self.chars[e] and not self.dropped[e]
                    and 2 * self.link_chars[e] <= self.chars[e]]
        highest = min((self.tag[e] for e in headings), default="")
        kept = sorted({*dense, *((e, self.end[e]) for e in headings if self.tag[e] == highest)})
        top, last = kept[0][0], max(end for _, end in kept)
        while self.end[top] < last:
            top = self.parent[top]

        def holds(starts: list[int], element: int) -> bool:
            following = bisect_left(starts, element)
            return following < len(starts) and starts[following] < self.end[element]

        ends, starts = dict(kept), [start for start, _ in kept]
        chosen, at = [], top
        while at < self.end[top]:
            end = ends.get(at, at + 1)
            if at not in ends and self.tag[at] not in HEADINGS and not holds(starts, at):
                links = self.tag[at] in BLOCKS and 2 * self.link_chars[at] > self.chars[at]
                if links or self.tag[at] in BOXES and not holds(headings, at):
                    at = self.end[at]
                    continue
            chosen.append((at, end))
            at = end
        return chosen

    def main_text(self) -> str:
        chosen = sorted(self.article())
        taken = bytearray(len(self.tag))
        for start, end in chosen:
            taken[start:end] = b"\1" * (end - start)
        blocks, block = [], []
        for element, text in [*self.text, (-1, "")]:
            if element < 0:
                if block and (words := html.unescape("".join(block)).split()):
                    blocks.append(" ".join(words))
                block = []
            elif taken[element] and not self.dropped[element]:
                block.append(text)
        return "\n\n".join(blocks)


def extract_main_text(source: str | None) -> str:
    """The article of an HTML page: its blocks in page order with an empty line between.

    Null, empty and text-free pages give an empty string; plain text comes back
    as it is but for white space.
    """
    return Page(source).main_text() if source else ""


def with_main_text(pages: DataFrame, html_column: str = "html", text: str = "text") -> DataFrame:
    """Replace the column with the HTML by one with the main text."""
    kept = pages.drop(text) if text != html_column else pages
    at = kept.columns.index(html_column)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = pa.array([extract_main_text(source.as_py()) for source in batch.column(at)], pa.string())
            yield pa.RecordBatch.from_arrays([found if i == at else c for i, c in enumerate(batch.columns)],
                                             names=names)

    out = kept.withColumn(html_column, F.col(html_column).cast("string")).withColumnRenamed(html_column, text)
    names = out.columns
    return out.mapInArrow(run, out.schema)


def pages_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    pages = read_table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return with_main_text(pages).withColumn("n_chars", F.length("text").cast("long"))
