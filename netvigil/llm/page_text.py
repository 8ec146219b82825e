"""The main text of web pages, found from markup and from neighbouring pages.

Pages whose URLs lie next to each other on a host share a template. Each page is
paired with its neighbour in URL order, the text lines of both are aligned by
their longest common subsequence, and lines that both have are deleted. Lines
that a page marks as its article stay, whatever its neighbour holds, since
mirrored articles and quoted paragraphs are content; but where the lines of its own
outside the article are several times as long, the mark is on a teaser, and they
are the text.

Only hashes of lines are brought into URL order, never the text.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from html.parser import HTMLParser

import pandas as pd
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from netvigil.llm.sharding import numbered
from netvigil.llm.words import read_table
from netvigil.session import stored

INLINE = frozenset("a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark math q rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements that never hold main text.
SKIPPED = frozenset("script style noscript template head title nav aside footer form button select textarea iframe svg canvas object audio video dialog menu".split())
#: Words in class or id that name page furniture.
FURNITURE = frozenset(
    "ad ads adv advert advertisement advertising adsense sponsor sponsored promo promotion banner cookie cookies consent gdpr notice notices alert "
    "popup modal overlay newsletter subscribe subscription signup login paywall sidebar rail widget widgets menu nav navbar navigation breadcrumb breadcrumbs "
    "header masthead topbar footer comment comments disqus respond replies share sharing social related recommended recommendations pagination pager skip toc copyright".split()
)
#: Words that may stand beside one of these in a name, such as "ad-slot" or "related-posts".
COMPANIONS = frozenset("area bar block box container inner links list posts section slot stories unit wrap wrapper".split())
TEASER = 3  # an article this many times shorter than the page's other own lines is a teaser
#: Elements that a start tag closes where their end tag is missing, and those beyond which it does not look.
_BLOCKS = frozenset("address article aside blockquote div dl fieldset figure footer form h1 h2 h3 h4 h5 h6 header hr main menu nav ol p pre section table ul".split())
_IMPLIED = {tag: (frozenset(["p"]), frozenset("td th table button".split())) for tag in _BLOCKS} | {
    "li": (frozenset(["li"]), frozenset("ul ol menu".split())), "dt": (frozenset(["dt", "dd"]), frozenset(["dl"])), "dd": (frozenset(["dt", "dd"]), frozenset(["dl"])),
    "option": (frozenset(["option"]), frozenset(["select"])), "tr": (frozenset(["tr"]), frozenset(["table"])),
    "td": (frozenset(["td", "th"]), frozenset(["tr", "table"])), "th": (frozenset(["td", "th"]), frozenset(["tr", "table"])),
}
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar form".split())


class _Lines(HTMLParser):
    """Collects text blocks as (article number or -1, text), leaving out page furniture."""

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.blocks: list[tuple[int, str]] = []
        self.parts: list[str] = []
        self.open: list[tuple[str, bool, int]] = []  # element, whether it is left out, its article or -1
        self.articles = 0

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Marked sections have no meaning in a page and are comments, whatever they contain."""
        return self.parse_bogus_comment(i)

    @property
    def left_out(self) -> bool:
        return bool(self.open) and self.open[-1][1]

    @property
    def article(self) -> int:
        return self.open[-1][2] if self.open else -1

    def end_block(self) -> None:
        if self.parts:
            if text := " ".join("".join(self.parts).split()):
                self.blocks.append((self.article, text))
            self.parts.clear()

    def close_to(self, place: int) -> None:
        if any(tag not in INLINE for tag, *_ in self.open[place:]):
            self.end_block()
        del self.open[place:]

    def is_furniture(self, tag: str, attrs: list) -> bool:
        inside = self.article >= 0
        if tag in SKIPPED or tag == "header" and not inside:
            return True
        if tag in ("html", "body"):
            return False
        for name, value in attrs:
            if name in ("class", "id") and value and any(self.names_furniture(x, inside) for x in value.lower().split()):
                return True
            if name == "hidden" or name == "role" and value in ROLES or name == "aria-hidden" and value == "true" or name == "style" and value and re.search(r"display\s*:\s*none", value):
                return True
        return False

    @staticmethod
    def names_furniture(name: str, inside: bool) -> bool:
        """Outside the article one telling word is enough; inside, the whole name must tell."""
        words = {x for x in re.split(r"[^a-z]+", name) if x}
        return not words.isdisjoint(FURNITURE - {"header"}) and words <= FURNITURE | COMPANIONS if inside else not words.isdisjoint(FURNITURE)

    def handle_starttag(self, tag: str, attrs: list) -> None:
        closed, barrier = _IMPLIED.get(tag, (frozenset(), frozenset()))
        for place in range(len(self.open) - 1, -1, -1) if closed else ():
            if self.open[place][0] in closed:
                self.close_to(place)
                break
            if self.open[place][0] in barrier:
                break
        if tag == "br" and not self.left_out:
            self.parts.append(" ")
        if tag not in INLINE:
            self.end_block()
        if tag in VOID:
            return
        furniture, marks = self.is_furniture(tag, attrs), tag in ("article", "main")
        # An element that was never closed ends where the article begins.
        left_out = furniture or self.left_out and not (marks and self.article < 0 or tag == "body")
        article = self.article
        if marks and article < 0 and not left_out:
            article, self.articles = self.articles, self.articles + 1
        self.open.append((tag, left_out, article))

    def handle_endtag(self, tag: str) -> None:
        for place in range(len(self.open) - 1, -1, -1):
            if self.open[place][0] == tag:
                self.close_to(place)
                return
            if tag in INLINE and self.open[place][0] not in INLINE:
                return

    def handle_data(self, data: str) -> None:
        if not self.left_out:
            self.parts.append(data)


def text_lines(html: str | None) -> tuple[list[str], list[str]]:
    """The lines inside the page's article, and the other lines that are not plain furniture.

    Of several articles the one with most text counts; the others are teasers.
    """
    parser = _Lines()
    parser.feed(html or "")
    parser.close()
    parser.end_block()
    sizes: dict[int, int] = {}
    for article, text in parser.blocks:
        sizes[article] = sizes.get(article, 0) + len(text)
    sizes.pop(-1, None)
    main = max(sizes, key=sizes.get, default=None)
    return [t for a, t in parser.blocks if a == main], [t for a, t in parser.blocks if a == -1]


def common_lines(a: list[str], b: list[str]) -> set[int]:
    """Places in ``a`` of a longest common subsequence of both lists.

    Equal pairs are taken in order and the longest increasing chain is kept up to
    date, which is near-linear when few lines repeat within a page.
    """
    places: dict[str, list[int]] = {}
    for j in range(len(b) - 1, -1, -1):
        places.setdefault(b[j], []).append(j)
    ends: list[int] = []
    chains: list[tuple] = []
    for i, line in enumerate(a):
        for j in places.get(line, ()):
            at = bisect_left(ends, j)
            link = (i, chains[at - 1] if at else None)
            if at == len(ends):
                ends.append(j)
                chains.append(link)
            else:
                ends[at], chains[at] = j, link
    found, link = set(), chains[-1] if chains else None
    while link:
        found.add(link[0])
        link = link[1]
    return found


def page_text(html: str | None, shared: set[int]) -> str:
    """The main text of a page, given which of the lines outside its article a neighbour has, too.

    A copy of a whole page keeps all its lines.
    """
    article, others = text_lines(html)
    own = [x for i, x in enumerate(others) if i not in shared]
    if sum(map(len, own)) * 10 < sum(map(len, others)):
        own = [] if article else others
    return "\n\n".join(own if sum(map(len, own)) > TEASER * sum(map(len, article)) else article)


def _address(url: F.Column) -> list[F.Column]:
    """Host and path of a URL, without scheme, query or fragment."""
    bare = F.regexp_replace(F.lower(F.coalesce(url, F.lit(""))), r"^[a-z]+://|[?#].*$", "")
    return [F.substring_index(bare, "/", 1).alias("host"), F.regexp_replace(bare, "^[^/]*", "").alias("path")]


def _line_hashes(html: pd.Series) -> pd.Series:
    """A hash of each line outside the page's article."""
    return pd.Series([[xxhash.xxh3_64_intdigest(x.encode("utf-8", "replace")) >> 1 for x in text_lines(page)[1]] for page in html])


def _shared_lines(lines: pd.Series, neighbours: pd.Series) -> pd.Series:
    return pd.Series([sorted(common_lines(list(a), list(b))) for a, b in zip(lines, neighbours, strict=True)])


def _texts(html: pd.Series, shared: pd.Series) -> pd.Series:
    return pd.Series([page_text(page, set() if places is None else set(places)) for page, places in zip(html, shared, strict=True)])


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the main text of each page (empty if none).

    Blocks are joined by an empty line, white space within a block is one space.
    Each page is compared with the next page in URL order on its host, or with the
    one before where there is no next. Null html gives an empty text; repeated rows
    each give a row.
    """
    keyed = pages.select("page_id", "url", "html", F.xxhash64("page_id", "url", "html").alias("page"))
    lines = stored(keyed.select("page", *_address(F.col("url")), F.pandas_udf(_line_hashes, "array<long>")("html").alias("lines")), "page-lines")
    ordered, _ = numbered(lines.where(F.size("lines") > 0), ["host", "path", "page"], "ordered-lines")
    beside = lambda step, name: ordered.select((F.col("__number") + step).alias("__number"), F.struct("host", "lines").alias(name))
    near = ordered.join(beside(-1, "after"), "__number", "left").join(beside(1, "before"), "__number", "left")
    same = lambda side: F.when(F.col(f"{side}.host") == F.col("host"), F.col(f"{side}.lines"))
    pairs = near.select("page", "lines", F.coalesce(same("after"), same("before")).alias("neighbour")).where("neighbour is not null")
    shared = pairs.select("page", F.pandas_udf(_shared_lines, "array<int>")("lines", "neighbour").alias("shared")).where(F.size("shared") > 0)
    found = keyed.join(stored(shared.dropDuplicates(["page"]), "shared-lines"), "page", "left")
    return found.select("page_id", "url", F.pandas_udf(_texts, "string")("html", "shared").alias("text"))


def page_text_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every stored page with its length."""
    return main_text(read_table(spark, data_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
