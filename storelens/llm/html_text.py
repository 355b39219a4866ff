"""Main text of web pages: structure first, then what a host repeats.

Each page is split into blocks of text. Markup tells most of them apart: blocks in
an article or main element are kept, menus, headers, footers, adverts, forms,
comments and the like are dropped. What markup can't tell is decided by what the pages of
a host repeat outside their articles: a run of words, as long as it recurs, is boilerplate
if it is on the pages of at least ``SHARE`` of the host's different texts and of no fewer
than ``LEAST_TEXTS``. On pages without an article covered words go, the runs between them
stay. In an article a block goes if such runs cover all of it and are in ``LEAST_TEXTS``
different articles too: a notice or advert without a mark of its own. A headline that the
host's menus list is in one article only and stays, as does a quoted passage or a reprint
that the host has in articles alone. A text under several addresses counts once.

What recurs is found with suffix arrays: the words of a host's pages stand in a row, and
their suffixes are put in order, so that equal runs are neighbours. A large host is dealt
into blocks of about ``BLOCK_WORDS`` words, each with an array of its own. A text is in one
block only, so the counts of all blocks add up to those of the host. Suffixes are ordered
by their first ``RUN_WORDS`` words: a longer run is on as many texts as the least common of
the short runs in it, or fewer, so words in common short runs are exactly those in common
runs of any length. A page whose url names no host stays whole.

Defined results: a page without main text, with empty or with NULL html gives the
empty string. Rows with the same ``page_id`` keep a row each.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import blake2b
from html.parser import HTMLParser

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored
from storelens.operators.joins import small_side

RUN_WORDS = 8
SHARE = 0.1
LEAST_TEXTS = 3
BLOCK_WORDS = 250_000

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_INLINE = frozenset(
    "a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span strike "
    "strong sub sup time tt u var wbr".split()
)
_RAW = frozenset("head title script style noscript template svg math iframe object canvas audio video".split())
_AROUND = frozenset(
    "nav header footer aside button select textarea fieldset dialog menu".split()
)
_MAIN = frozenset("article main".split())
# Whole class names, ids and roles that mark what surrounds an article.
_AROUND_NAMES = frozenset(
    "ad ads advert adverts advertisement sponsored sponsor promo banner cookie cookies consent notice alert comment "
    "comments respond replies sidebar menu nav navbar navigation breadcrumb breadcrumbs header footer share sharing "
    "social related recommended newsletter subscribe signup login popup modal overlay widget contentinfo complementary "
    "search pagination pager copyright disclaimer ad-banner ad-container ad-slot comment-list comments-area "
    "cookie-banner cookie-consent cookie-notice main-menu main-nav main-navigation nav-menu page-footer page-header "
    "post-navigation related-articles related-posts share-buttons sidebar-left sidebar-right site-footer site-header "
    "site-navigation social-links social-share widget-area".split()
)
_KEPT, _DROPPED, _OPEN, _UNREAD = "kept", "dropped", "open", ""
_UNLESS_AROUND_MAIN = "dropped unless an article or main element is in it"

_IN_HEAD = frozenset("base basefont bgsound head link meta noframes noscript script style template title".split())
_NOT_IN_P = (
    "address article aside blockquote center dd details dialog dir div dl dt fieldset figcaption figure footer form h1 "
    "h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre search section summary table ul"
)
# End tags that HTML lets pages leave out: a start tag, the open elements it ends, and
# the elements it doesn't look beyond.
_ENDS: dict[str, list[tuple[list[str], list[str]]]] = {}
for _starts, _ended, _within in (
    ("body", "head", ""),
    ("li", "li", "ul ol menu dir table"),
    ("dt dd", "dt dd", "dl table"),
    ("td th", "td th", "table"),
    ("tr", "td th tr caption colgroup", "table"),
    ("tbody thead tfoot", "td th tr tbody thead tfoot caption colgroup", "table"),
    ("option", "option", "select datalist"),
    ("optgroup", "option optgroup", "select"),
    ("rt rp", "rt rp", "ruby"),
    ("button", "button", ""),
    (_NOT_IN_P, "p", "td th caption button"),
):
    for _tag in _starts.split():
        _ENDS.setdefault(_tag, []).append((_ended.split(), _within.split()))


class _Blocks(HTMLParser):
    """Collects the text of each block of a page and the area it is in.

    An area is an element with a rule for the text in it; area 0 is the page.
    """

    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.texts: list[tuple[int, str]] = []
        self.areas: list[tuple[int, str]] = [(0, _OPEN)]  # the area around it, its rule
        self._open: list[tuple[str, int]] = []  # tag, area
        self._places: defaultdict[str, list[int]] = defaultdict(list)  # of each tag's open elements
        self._block_places: list[int] = []
        self._ending: set[int] = set()  # inline elements that end with the block in them
        self._parts: list[str] = []

    def _area(self) -> int:
        return self._open[-1][1] if self._open else 0

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            if text:
                self.texts.append((self._area(), text))
            self._parts.clear()

    def _innermost(self, tags: list[str]) -> int:
        return max((self._places[t][-1] for t in tags if self._places[t]), default=-1)

    def _end_from(self, place: int) -> None:
        """End the open element at ``place`` and all in it."""
        while place - 1 in self._ending:
            place -= 1
        blocks = self._block_places
        if (blocks and blocks[-1] >= place) or self._area() != (self._open[place - 1][1] if place else 0):
            self._end_block()
        while len(self._open) > place:
            tag, _ = self._open.pop()
            at = len(self._open)
            if at in self._ending:
                self._ending.remove(at)
            else:
                self._places[tag].pop()
            if blocks and blocks[-1] == at:
                blocks.pop()

    def _rule(self, tag: str, attrs: list[tuple[str, str | None]]) -> str | None:
        if tag in _RAW:
            return _UNREAD
        if tag in _AROUND or any(k == "hidden" for k, _ in attrs):
            return _DROPPED
        if tag in _MAIN or ("role", "main") in attrs:
            return _KEPT
        names = " ".join(v for k, v in attrs if v and k in ("class", "id", "role"))
        if tag == "form" or (names and tag not in ("html", "body") and not _AROUND_NAMES.isdisjoint(names.lower().split())):
            return _UNLESS_AROUND_MAIN
        return None

    def handle_starttag(self, tag, attrs):
        if self._open and self._open[-1][0] == "head" and tag not in _IN_HEAD:
            self._end_from(len(self._open) - 1)
        for ended, within in _ENDS.get(tag, ()):
            while (place := self._innermost(ended)) > self._innermost(within):
                self._end_from(place)
        if tag not in _INLINE:
            self._end_block()
        if tag in _VOID:
            return
        area = self._area()
        rule = None if self.areas[area][1] == _UNREAD else self._rule(tag, attrs)
        if rule is not None:
            self._end_block()
            self.areas.append((area, rule))
            area = len(self.areas) - 1
        self._places[tag].append(len(self._open))
        if tag not in _INLINE:
            self._block_places.append(len(self._open))
        self._open.append((tag, area))

    def handle_endtag(self, tag):
        if tag not in _INLINE:
            self._end_block()
        places = self._places[tag]
        if not places:
            return
        if tag in _INLINE and self._block_places and self._block_places[-1] > places[-1]:
            self._ending.add(places.pop())
        else:
            self._end_from(places[-1])

    def handle_data(self, data):
        if self._open and self._open[-1][0] == "head" and not data.isspace():
            self._end_from(len(self._open) - 1)
        if self.areas[self._area()][1] != _UNREAD:
            self._parts.append(data)

    def close(self):
        super().close()
        self._end_block()


def page_blocks(html: str | None) -> list[tuple[str, str]]:
    """The blocks of a page in order, each with whether it is kept, dropped or open."""
    parser = _Blocks()
    parser.feed(html or "")
    parser.close()
    around_main = {0}
    for around, rule in parser.areas:
        while rule == _KEPT and around not in around_main:
            around_main.add(around)
            around = parser.areas[around][0]
    kinds: list[str] = []
    for area, (around, rule) in enumerate(parser.areas):
        if kinds and kinds[around] == _DROPPED:
            rule = _DROPPED  # nothing inside a menu or advert is main text
        elif rule == _UNLESS_AROUND_MAIN:
            rule = kinds[around] if area in around_main else _DROPPED
        kinds.append(rule)
    return [(kinds[area], text) for area, text in parser.texts]


def _hash(words: Iterable[str]) -> int:
    return int.from_bytes(blake2b(" ".join(words).encode("utf-8", "surrogatepass"), digest_size=8).digest(), signed=True)


def repeated_runs(streams: list[list[str]], texts: list[int], least: int = 1) -> Iterator[tuple[list[str], int]]:
    """Each run of ``RUN_WORDS`` words in ``least`` different texts or more, and in how many.

    ``texts`` numbers the text that each stream of words belongs to.
    """
    text = np.repeat(texts, [len(s) for s in streams])
    stream = np.repeat(np.arange(len(streams)), [len(s) for s in streams])
    if len(text) < RUN_WORDS:
        return
    words = np.concatenate([np.asarray(s, dtype=object) for s in streams])
    rank, told = pd.factorize(words)[0].astype(np.int64), 1
    while told < RUN_WORDS:  # two neighbouring runs with known ranks give the rank of a longer one
        step = min(told, RUN_WORDS - told)
        rank = np.unique(rank[:-step] * len(words) + rank[step:], return_inverse=True)[1]
        told += step
    starts = np.flatnonzero(stream[: len(rank)] == stream[RUN_WORDS - 1 :])  # runs that end in their stream
    suffixes = starts[np.lexsort((text[starts], rank[starts]))]
    new_run = np.diff(rank[suffixes], prepend=-1) != 0
    new_text = new_run | (np.diff(text[suffixes], prepend=-1) != 0)
    first = np.flatnonzero(new_run)
    counts = np.add.reduceat(new_text.astype(np.int64), first) if len(first) else first
    for at, n in zip(suffixes[first[counts >= least]], counts[counts >= least]):
        yield words[at : at + RUN_WORDS], int(n)


def _covering_runs(blocks: list[str]) -> Iterator[tuple[int, list[str]]]:
    """Runs that together hold every word of a block, with its place; short blocks have none."""
    for place, block in enumerate(blocks):
        words = block.split(" ")
        last = len(words) - RUN_WORDS
        if last >= 0:
            for start in (*range(0, last, RUN_WORDS), last):
                yield place, words[start : start + RUN_WORDS]


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        articles, words, runs, around, copies = [], [], [], [], []
        for html in batch["html"]:
            texts = {_KEPT: [], _DROPPED: [], _OPEN: []}
            for kind, text in page_blocks(html):
                texts[kind].append(text)
            article = texts[_KEPT]
            open_words = [] if article else " ".join(texts[_OPEN]).split(" ") if texts[_OPEN] else []
            rest = texts[_DROPPED] + (texts[_OPEN] if article else [])
            articles.append(article or None)
            words.append(open_words)
            if article:
                runs.append([_hash(run) for _, run in _covering_runs(article)])
            else:
                runs.append([_hash(open_words[i : i + RUN_WORDS]) for i in range(len(open_words) - RUN_WORDS + 1)])
            around.append(" ".join(rest).split())
            copies.append(_hash(article or open_words))
        columns = {"article": articles, "words": words, "runs": runs, "around": around, "copy": copies}
        yield batch[["row", "page_id", "url", "host"]].assign(**columns)


def _block_runs(block: pd.DataFrame) -> pd.DataFrame:
    streams = [*block["words"], *block["around"]]
    found = repeated_runs(streams, [*range(len(block))] * 2, int(block["least"].iloc[0]))
    counts = pd.DataFrame([(_hash(run), n) for run, n in found], columns=["run", "n"]).astype("int64")
    return counts.assign(host=block["host"].iloc[0])[["host", "run", "n"]]


def _common_runs(pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """``host, run``: runs outside articles that are on enough pages of a host to be boilerplate."""
    blocks = hosts.select("host", "blocks", F.when(F.col("blocks") > 1, 1).otherwise(LEAST_TEXTS).alias("least"))
    texts = pages.select("host", "copy", "words", "around").join(small_side(blocks), "host").dropDuplicates(["host", "copy"])
    counts = (
        texts.withColumn("block", F.pmod("copy", "blocks"))
        .groupBy("host", "block")
        .applyInPandas(_block_runs, "host string, run long, n long")
    )
    total = counts.groupBy("host", "run").agg(F.sum("n").alias("n")).where(F.col("n") >= LEAST_TEXTS)
    enough = F.col("n") >= F.lit(SHARE) * F.col("host_texts")
    return total.join(small_side(hosts.select("host", "host_texts")), "host").where(enough).select("host", "run")


def _repeats(parsed: DataFrame, common: DataFrame) -> DataFrame:
    """``row, found``: which runs of a page are boilerplate, for pages that have any."""
    runs = parsed.select("host", "row", "copy", F.col("article").isNotNull().alias("whole"), F.posexplode("runs").alias("at", "run"))
    found = stored(runs.join(small_side(common), ["host", "run"]), "page-repeats")
    in_articles = found.where("whole").groupBy("host", "run").agg(F.count_distinct("copy").alias("articles"))
    in_articles = small_side(in_articles.where(F.col("articles") >= LEAST_TEXTS))
    found = found.join(in_articles, ["host", "run"], "left").where("not whole or articles is not null")
    return stored(found.groupBy("row").agg(F.collect_list("at").alias("found")), "page-boilerplate")


def _without_boilerplate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        texts = []
        for article, words, found in zip(batch["article"], batch["words"], batch["found"]):
            found = set(found)
            if article is None:
                gone = {i for start in found for i in range(start, start + RUN_WORDS)}
                kept = [w for i, w in enumerate(words) if i not in gone]
            else:
                places = [place for place, _ in _covering_runs(article)]
                gone = set(places) - {place for at, place in enumerate(places) if at not in found}
                kept = [block for place, block in enumerate(article) if place not in gone]
            texts.append(" ".join(kept))
        yield batch[["page_id", "url"]].assign(text=texts)


def main_text(pages: DataFrame) -> DataFrame:
    """``page_id, url, text`` for each row of ``pages`` (``page_id, url, html``)."""
    host = F.regexp_extract(F.lower(F.coalesce("url", F.lit(""))), r"^(?:[a-z][a-z0-9+.-]*:)?//([^/?#]*)", 1)
    parsed = stored(
        pages.select(F.monotonically_increasing_id().alias("row"), "page_id", "url", "html", host.alias("host")).mapInPandas(
            _parse,
            "row long, page_id long, url string, host string, article array<string>, words array<string>, runs array<long>, "
            "around array<string>, copy long",
        ),
        "page-blocks",
    )
    on_hosts = parsed.where("host != ''")
    hosts = stored(
        on_hosts.groupBy("host")
        .agg(
            F.count_distinct("copy").alias("host_texts"),
            F.ceil(F.sum(F.size("words") + F.size("around")) / BLOCK_WORDS).alias("blocks"),
        )
        .where((F.col("host_texts") >= LEAST_TEXTS) & (F.col("blocks") > 0)),
        "page-hosts",
    )
    repeats = small_side(_repeats(parsed, stored(_common_runs(on_hosts, hosts), "page-runs")))
    text = F.array_join(F.coalesce("article", "words"), " ").alias("text")
    changed = parsed.join(repeats, "row").select("page_id", "url", "article", "words", "found")
    return (
        parsed.join(repeats, "row", "left_anti")
        .select("page_id", "url", text)
        .unionByName(changed.mapInPandas(_without_boilerplate, "page_id long, url string, text string"))
    )
