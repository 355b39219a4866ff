"""Rank documents for queries by reading posting lists in order of impact.

A term's impact on a document is what it adds to the score. Each task indexes a block of
documents: one list for each query term, greatest impact first. The lists of a query are
read a stretch at a time, never at random (NRA; Fagin, Lotem and Naor, 2003). What was
read is the lower end of a document's score; the next unread impact of every list in
which it has not shown up bounds the rest. Reading goes on until no other document can
enter the best ones and both ends meet for those that can. Scores, ties included, are
therefore exact. The best of earlier blocks raise the bar for later ones.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import islice
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelens.llm.storage import small_batches, stored

BEST = 50
QUERIES_AT_ONCE = 2000
_FIRST_READ = 256
_ROWS_AT_ONCE = 500

# Terms are made of ASCII letters and digits and of all characters beyond ASCII.
_TERM_BYTES = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """The terms of a text in order, A-Z as a-z. NULL has none."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def _term_counts(docs: DataFrame, ids: dict[bytes, int]) -> DataFrame:
    """Per document with terms: their number, and which query terms it holds how often."""
    shared = docs.sparkSession.sparkContext.broadcast(ids)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        known = shared.value
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                rows = []
                for doc_id, text in batch.iloc[start : start + _ROWS_AT_ONCE][["doc_id", "text"]].itertuples(index=False):
                    found = terms(text)
                    if found:
                        held = {known[t]: n for t, n in Counter(found).items() if t in known}
                        rows.append((doc_id, len(found), list(held), list(held.values())))
                yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "times"])

    return stored(
        docs.select("doc_id", "text").where("text is not null").mapInPandas(count, "doc_id long, n long, terms array<int>, times array<long>"),
        "term-counts",
    )


def _document_frequencies(counts: DataFrame, size: int) -> np.ndarray:
    """How many documents hold each query term."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=size)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_pydict({"term": pa.array(held), "df": pa.array(total[held])})

    # One row for each term of the queries searched at once.
    rows = counts.select("terms").mapInArrow(add, "term long, df long").groupBy("term").agg(F.sum("df"))
    out = np.zeros(size, dtype=np.int64)
    for term, df in rows.collect():
        out[term] = df
    return out


class _Block:
    """Posting lists of one block of documents, greatest impact first."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, n_docs: int, n_terms: int) -> None:
        self.doc_ids = batch.column("doc_id").to_numpy()
        n = batch.column("n").to_numpy()
        if 50 * int(n.max()) * n_docs >= 2**63:
            n = n.astype(object)
        length = (50 + 50 * n * n_docs // n_terms).astype(np.int64)
        held = batch.column("terms")
        doc = np.repeat(np.arange(len(n)), np.diff(held.offsets.to_numpy()))
        term, times = held.flatten().to_numpy(), batch.column("times").flatten().to_numpy()
        impact = weights[term] * (1_000_000_000 * times // (1000 * times + 20 * length[doc]))
        order = np.lexsort((-impact, term))
        self.docs, self.impacts = doc[order], impact[order]
        self.ends = np.searchsorted(term[order], np.arange(len(weights) + 1))

    def best(self, query: list[int], k: int, bar: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and scores of all documents that can be among the best ``k`` and reach ``bar``."""
        at = np.array([self.ends[t] for t in query])
        ends = np.array([self.ends[t + 1] for t in query])
        low = np.zeros(len(self.doc_ids), dtype=np.int64)
        unseen = np.ones((len(query), len(low)), dtype=bool)
        stretch = _FIRST_READ
        while True:
            for i in np.flatnonzero(at < ends):
                read = slice(at[i], min(at[i] + stretch, ends[i]))
                docs = self.docs[read]
                low[docs] += self.impacts[read]
                unseen[i, docs] = False
                at[i] = read.stop
            stretch *= 4
            if k <= len(low):
                bar = max(bar, int(np.partition(low, len(low) - k)[len(low) - k]))
            left = np.flatnonzero(at < ends)
            if not len(left):
                break
            bounds = self.impacts[at[left]]
            if bounds.sum() < bar:  # documents not met so far are out
                able = np.flatnonzero(low + bounds.sum() >= bar)
                rest = bounds @ unseen[np.ix_(left, able)]
                if not rest[low[able] + rest >= bar].any():
                    break
        chosen = np.flatnonzero(low >= max(bar, 1))
        return self.doc_ids[chosen], low[chosen]


def _first(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _search(docs: DataFrame, queries: list[tuple[Any, str | None]], k: int) -> DataFrame:
    """``query, doc_id, score`` of the best documents of every task, for each query by its place."""
    ids: dict[bytes, int] = {}
    wanted = [[ids.setdefault(t, len(ids)) for t in dict.fromkeys(terms(text))] for _, text in queries]
    counts = _term_counts(docs, ids)
    n_docs, n_terms = counts.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = _document_frequencies(counts, len(ids))
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in held], dtype=np.int64)
    shared = docs.sparkSession.sparkContext.broadcast((wanted, weights))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wanted, weights = shared.value
        none = np.empty(0, np.int64)
        best = [(none, none)] * len(wanted)
        for batch in batches:
            if not len(batch):
                continue
            block = _Block(batch, weights, n_docs, n_terms)
            for q, query in enumerate(wanted):
                if query:
                    known, scores = best[q]
                    more, new = block.best(query, k, int(scores[-1]) if len(scores) == k else 0)
                    best[q] = _first(np.concatenate([known, more]), np.concatenate([scores, new]), k)
        sizes = [len(b[0]) for b in best]
        yield pa.RecordBatch.from_pydict(
            {
                "query": pa.array(np.repeat(np.arange(len(best)), sizes)),
                "doc_id": pa.array(np.concatenate([none, *(b[0] for b in best)])),
                "score": pa.array(np.concatenate([none, *(b[1] for b in best)])),
            }
        )

    return counts.mapInArrow(search, "query long, doc_id long, score long")


def _ranked(found: DataFrame, k: int, *group: str) -> DataFrame:
    order = Window.partitionBy(*group).orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def search(docs: DataFrame, queries: DataFrame, k: int = BEST) -> DataFrame:
    """The ``k`` best documents (``doc_id, text``) of each query (``item_id, text``).

    Returns ``item_id, rank, doc_id, score`` with ranks from 1, equal scores by ``doc_id``.
    Only scores above 0 count, so a query whose terms occur nowhere has no rows, like one
    that is NULL or empty. Equal rows of ``queries`` are one query; documents that repeat
    a ``doc_id`` are ranked each by itself. Other columns are ignored. Queries are searched
    some thousands at a time, each time in all documents.
    """
    spark = docs.sparkSession
    small_batches(spark)
    items = queries.select("item_id", "text").distinct().toLocalIterator()
    out = None
    while chunk := [(r.item_id, r.text) for r in islice(items, QUERIES_AT_ONCE)]:
        found = _search(docs, chunk, k).withColumn("share", F.pmod(F.xxhash64("doc_id"), F.lit(64)))
        # The best of each share first, so that no task takes in what all others found.
        best = _ranked(_ranked(found, k, "query", "share"), k, "query")
        names = spark.createDataFrame([(i, item) for i, (item, _) in enumerate(chunk)], "query long, item_id long")
        rows = stored(best.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score"), "best-documents")
        out = rows if out is None else out.unionByName(rows)
    return spark.createDataFrame([], "item_id long, rank int, doc_id long, score long") if out is None else out
