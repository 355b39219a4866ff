"""Toxicity scores from a weighted lexicon of word beginnings.

``learn`` finds the lexicon in labelled documents: beginnings of words that occur
in toxic documents far more often than chance allows, each weighted by its log
odds. ``ToxicityModel.score`` matches all of them at once with an Aho-Corasick
automaton, after folding the usual disguises: look-alike letters of other
scripts, full-width letters, and digits that stand for letters. Matches inside an
exception phrase don't count. The sum of weights is set against the length of the
text by a small logistic model, fitted on the same documents.

The labelled documents are a sample of at most ``max_labelled`` rows, picked by a
hash of their id, so fitting costs the same at any corpus size. Every document is
scored, whole.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from zlib import crc32

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from storelens.llm.storage import small_batches

MAX_LABELLED = 20_000
SHORTEST, LONGEST = 3, 10
MIN_DOCS = 4

# Letters of other scripts that look like Latin ones, each above its twin.
_LOOKALIKES = str.maketrans(
    "абвгеіјкмнорѕстухԁԛԝαεικνορτυχ",
    "a6breijkmhopsctyxdqwaeikvoptux",
)
# Digits and signs that are read as letters.
_DIGITS = str.maketrans("01345678@$", "oieasbtbas")
_FULL_WIDTH = {code: code - 0xFEE0 for code in range(0xFF01, 0xFF5F)}
_FOLD = {**_FULL_WIDTH, **_LOOKALIKES, **_DIGITS}
_WORD = re.compile(r"\w+")


def fold(text: str) -> str:
    """Lower case, with look-alikes and digits as the letters they stand for.

    The result has one character for each character of the lower-cased text.
    """
    return text.lower().translate(_FOLD)


def beginnings(text: str) -> set[str]:
    """The beginnings of all words of a text, up to the whole word."""
    return {
        word[:n]
        for word in set(_WORD.findall(fold(text)))
        for n in range(SHORTEST, min(len(word), LONGEST) + 1)
    }


@lru_cache(maxsize=4)
def _automaton(terms: tuple[tuple[str, float], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in terms:
        found.add_word(term, (len(term), weight))
    found.make_automaton()
    return found


def _around(text: str, start: int) -> tuple[str, str]:
    """The word at ``start`` with the word before it, and with the word after it."""
    this = _WORD.match(text, start)
    end = start
    while end and not _WORD.match(text[end - 1]):
        end -= 1
    begin = end
    while begin and _WORD.match(text[begin - 1]):
        begin -= 1
    after = _WORD.search(text, this.end())
    return (
        f"{text[begin:end]} {this[0]}" if end else "",
        f"{this[0]} {after[0]}" if after else "",
    )


def matches(
    text: str, terms: tuple[tuple[str, float], ...], exceptions: frozenset[str] = frozenset()
) -> tuple[float, list[tuple[str, str]]]:
    """Sum of weights of the terms that begin a word, and the phrases around them."""
    if not text or not terms:
        return 0.0, []
    folded, total, phrases = fold(text), 0.0, []
    for end, (length, weight) in _automaton(terms).iter(folded):
        start = end - length + 1
        if start and (folded[start - 1].isalnum() or folded[start - 1] == "_"):
            continue
        around = _around(folded, start)
        if exceptions.isdisjoint(around):
            total += weight
            phrases.append(around)
    return total, phrases


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon, its exception phrases, and how weight and length make a score."""

    terms: tuple[tuple[str, float], ...]
    exceptions: frozenset[str]
    without_match: float  # log odds of a text in which nothing matches
    intercept: float
    by_weight: float
    by_length: float

    def score_text(self, text: str | None) -> float:
        total, _ = matches(text or "", self.terms, self.exceptions)
        odds = self.without_match
        if total > 0:
            odds = self.intercept + self.by_weight * math.log(total) + self.by_length * math.log(1 + len(text))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))

    def score(self, text: Column) -> Column:
        """Likeliness of the toxic label, 0 to 1. NULL and empty texts match nothing."""
        model = self

        @pandas_udf("double")
        def scored(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([model.score_text(t) for t in texts], dtype="float64")

        return scored(text)


def _term_counts(labelled: DataFrame) -> DataFrame:
    """Documents with each beginning: ``term, toxic, clean``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen = {0: Counter(), 1: Counter()}
            for text, toxic in zip(batch["text"], batch["toxic"]):
                seen[int(toxic)].update(beginnings(text))
            terms = list(seen[0].keys() | seen[1].keys())
            yield pd.DataFrame(
                {"term": terms, "toxic": [seen[1][t] for t in terms], "clean": [seen[0][t] for t in terms]}
            )

    rows = labelled.mapInPandas(count, "term string, toxic long, clean long")
    return rows.groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _surprise(toxic: int, clean: int, base: float) -> float:
    """Log of how unlikely so many toxic documents are at the base rate."""
    n = toxic + clean
    rate = toxic / n
    if rate <= base:
        return 0.0
    rest = clean * math.log((1 - rate) / (1 - base)) if clean else 0.0
    return toxic * math.log(rate / base) + rest


def _choose_terms(counts: list, n_terms: int, toxic: int, clean: int) -> tuple[tuple[str, float], ...]:
    """Terms beyond chance, without those that only lengthen a chosen one.

    Each is spelled out as far as nearly all of its documents agree, so that
    ``idiot`` is chosen and not ``idi``, which also begins innocent words.
    """
    longer: dict[str, list[tuple[int, str]]] = {}
    for term, a, _ in counts:
        longer.setdefault(term[:-1], []).append((a, term))
    support = {term: (a, b) for term, a, b in counts}
    base = toxic / (toxic + clean)
    weight = lambda a, b: math.log((a + 0.5) / (toxic + 1)) - math.log((b + 0.5) / (clean + 1))
    beyond_chance = math.log(n_terms + 1)
    chosen: dict[str, float] = {}
    for term, a, b in sorted(counts, key=lambda c: (len(c[0]), c[0])):
        if a < 4 * b or _surprise(a, b, base) < beyond_chance:
            continue
        if not any(term[:n] in chosen for n in range(SHORTEST, len(term))):
            chosen[term] = weight(a, b)
    spelled = {}
    for term in chosen:
        full, needed = term, 0.95 * support[term][0]
        while (best := max(longer.get(full, [(0, "")])))[0] >= needed:
            full = best[1]
        spelled[full] = weight(*support[full])
    return tuple(sorted(spelled.items()))


def _fit_odds(totals: np.ndarray, lengths: np.ndarray, toxic: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression of the label on log weight and log length, with a ridge."""
    x = np.column_stack([np.ones(len(totals)), np.log(totals), np.log1p(lengths)])
    w, ridge = np.zeros(3), np.diag([0.01, 1.0, 1.0])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        slope = x.T @ (toxic - p) - ridge @ w
        w = w + np.linalg.solve(x.T @ (x * (p * (1 - p))[:, None]) + ridge, slope)
    return tuple(map(float, w))


def learn(
    docs: DataFrame,
    labels: DataFrame,
    exceptions: frozenset[str] = frozenset(),
    max_labelled: int = MAX_LABELLED,
) -> ToxicityModel:
    """Learn a model from the documents that ``labels`` marks.

    ``docs`` needs ``doc_id, text``; ``labels`` needs ``doc_id, toxic`` (1 or 0;
    rows with NULL are left out, and of several rows for a document the largest
    label counts). Phrases that surround a match in at least ``MIN_DOCS`` clean
    documents and in no toxic one are added to ``exceptions``. Without labelled
    rows of both kinds nothing matches and every score is below one half.
    """
    small_batches(docs.sparkSession)
    picked = (
        labels.where("toxic is not null and doc_id is not null")
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("toxic"))
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(max_labelled)
    )
    labelled = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).join(
        F.broadcast(picked), "doc_id"  # at most max_labelled pairs of numbers
    )
    labelled = _one_of_each_copy(labelled).select("text", "toxic").persist()
    try:
        return _fit(labelled, exceptions)
    finally:
        labelled.unpersist()


def _one_of_each_copy(labelled: DataFrame) -> DataFrame:
    """Leave one of most groups of near copies, whose words would all look telling.

    Texts count as copies if the smallest hash of their three-word runs is equal.
    """

    def smallest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            words = [t.split() for t in batch["text"]]
            yield batch[["text", "toxic"]].assign(
                copy=[min(crc32(" ".join(w[i : i + 3]).encode()) for i in range(max(1, len(w) - 2))) for w in words]
            )

    rows = labelled.mapInPandas(smallest, "text string, toxic int, copy long")
    return rows.dropDuplicates(["copy", "toxic"])


def _fit(labelled: DataFrame, exceptions: frozenset[str]) -> ToxicityModel:
    sizes = {r[0]: r[1] for r in labelled.groupBy("toxic").count().collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return ToxicityModel((), exceptions, math.log(0.5 / (1 + clean)), 0.0, 0.0, 0.0)
    counts = _term_counts(labelled)
    often = counts.where(f"toxic + clean >= {MIN_DOCS}")
    total = often.agg(
        F.count("*").alias("n"),
        F.collect_list(F.when(F.expr(f"toxic >= {MIN_DOCS} and toxic >= 4 * clean"), F.struct("term", "toxic", "clean"))).alias("terms"),
    ).first()
    terms = _choose_terms([tuple(t) for t in total["terms"]], total["n"], toxic, clean)

    def found(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            hits = [matches(t, terms, exceptions) for t in batch["text"]]
            yield pd.DataFrame(
                {
                    "toxic": batch["toxic"],
                    "total": [h[0] for h in hits],
                    "length": batch["text"].str.len(),
                    "phrases": [sorted({p for pair in h[1] for p in pair if p}) for h in hits],
                }
            )

    seen = labelled.mapInPandas(found, "toxic int, total double, length long, phrases array<string>").toPandas()
    hit = seen[seen["total"] > 0]
    by_label = {k: Counter(p for ps in hit.loc[hit["toxic"] == k, "phrases"] for p in ps) for k in (0, 1)}
    innocent = {p for p, n in by_label[0].items() if n >= MIN_DOCS and p not in by_label[1]}
    missed = seen[seen["total"] == 0]["toxic"]
    return ToxicityModel(
        terms,
        exceptions | innocent,
        min(-0.01, math.log((missed.sum() + 0.5) / ((1 - missed).sum() + 0.5))),
        *_fit_odds(hit["total"].to_numpy(), hit["length"].to_numpy(), hit["toxic"].to_numpy()),
    )
