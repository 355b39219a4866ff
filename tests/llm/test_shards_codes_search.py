"""Shuffled shards, vector codes and ranked search against brute-force versions.

All texts and vectors here are made up for the tests.
"""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from storelens.llm import impact_search, sharding, vector_codes
from storelens.session import run_folder


def shards_of(spark, rows, shards, schema="doc_id long, text string, shard string, slot int"):
    # The columns ``shard`` and ``slot`` clash with names of the result.
    table = spark.createDataFrame(rows, schema)
    return sharding.shuffle_into_shards(table, F.octet_length("text"), run_folder(spark, "test-shards"), shards, bucket_bytes=3000)


def test_shards_hold_every_row_once_in_random_order(spark):
    rows = [(i, "w" * (i % 90), "x", i) for i in range(1000)] + [(None, None, None, None)] * 500 + [(7, "long " * 4000, "x", 1)]
    got = shards_of(spark, rows, 7).collect()
    assert Counter(tuple(r.record) for r in got) == Counter(rows)
    slots = [sorted(r.slot for r in got if r.shard == s) for s in range(7)]
    assert all(s == list(range(len(s))) for s in slots) and {len(s) for s in slots} == {214, 215}
    order = [r.record.doc_id for r in sorted(got, key=lambda r: (r.shard, r.slot)) if r.record.doc_id is not None]
    assert abs(np.corrcoef(order, range(len(order)))[0, 1]) < 0.15
    first = Counter(r.shard for r in got if r.record.doc_id is None)  # equal rows spread as well
    assert max(first.values()) < 130


def test_fewer_rows_than_shards_and_none(spark):
    got = shards_of(spark, [(1, "a", "x", 1), (2, None, "x", 1)], 5).collect()
    assert len({r.shard for r in got}) == 2 and {r.slot for r in got} == {0}
    assert shards_of(spark, [], 5).count() == 0


def test_products_of_large_numbers_are_exact():
    random = np.random.default_rng(3)
    for top in (10, 2**25, 2**30):
        x, y = (random.integers(-top, top, (n, 8)) for n in (50, 7))
        assert (vector_codes.exact_products(x, y) == np.array([[sum(map(int.__mul__, map(int, a), map(int, b))) for b in y] for a in x])).all()


def coded_by_hand(rows):
    """Codes, errors and codebooks of ``(key, whole numbers)`` rows with plain Python numbers."""
    parts = [(k, [v[i : i + len(v) // 8] for i in range(0, len(v), len(v) // 8)]) for k, v in rows]
    books = [[p[i] for _, p in sorted(parts)[:16]] for i in range(8)]

    def nearest(part, book):
        return min((sum((a - b) ** 2 for a, b in zip(part, e)), i) for i, e in enumerate(book))

    for _ in range(6):
        for i, book in enumerate(books):
            near = [(nearest(p[i], book)[1], p[i]) for _, p in parts]
            for e in {n for n, _ in near}:
                mine = [p for n, p in near if n == e]
                book[e] = [sum(c) // len(mine) for c in zip(*mine)]
    found = {k: [nearest(p[i], books[i]) for i in range(8)] for k, p in parts}
    return {k: ("".join(f"{i:02x}" for _, i in f), sum(d for d, _ in f)) for k, f in found.items()}, books


@pytest.mark.parametrize("count, top", [(300, 1.0), (9, 900.0)])
def test_codes_match_plain_arithmetic(spark, count, top):
    random = np.random.default_rng(2)
    x = (random.standard_normal((count, 16)) * top).round(2)
    x[5] = x[6]
    rows = [(i, v.tolist(), i % 3 if i % 4 else None, "x") for i, v in enumerate(x)]
    odd = [(900, None, 1, "x"), (901, [float("nan")] * 16, 1, "x"), (902, [None] * 16, 1, "x"), (903, [float("-inf")] * 16, 1, "x")]
    table = spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>, label int, error string").repartition(5)
    codes, books = vector_codes.compress(table)
    got = vector_codes.with_label_errors(codes).collect()
    want, want_books = coded_by_hand([(i, [math.floor(4096 * v) for v in r]) for i, r in enumerate(x.tolist())])
    assert {r.vec_id: (r.code, r.error) for r in got} == want and books.entries.tolist() == want_books
    sums = Counter()
    for i, _, label, _ in rows:
        sums[label] += want[i][1]
    assert {r.vec_id: r.label_error for r in got} == {i: sums[label] for i, _, label, _ in rows}


def test_no_vectors_and_unfit_ones(spark):
    schema = "vec_id long, embedding array<double>, label int"
    codes, books = vector_codes.compress(spark.createDataFrame([(1, None, 1)], schema))
    assert vector_codes.with_label_errors(codes).count() == 0 and books.entries.size == 0
    with pytest.raises(ValueError):
        vector_codes.compress(spark.createDataFrame([(1, [0.5] * 7, 1)], schema))
    with pytest.raises(OverflowError):
        vector_codes.compress(spark.createDataFrame([(1, [1e9] * 8, 1)], schema))


def ranked_by_hand(docs, items, k):
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    counts = [(i, Counter(split(t))) for i, t in docs]
    counts = [(i, c) for i, c in counts if c]
    n, length = len(counts), sum(c.total() for _, c in counts)
    out = {}
    for item, text in items:
        scores = []
        for doc, held in counts:
            m, score = 50 + 50 * held.total() * n // length, 0
            for t in set(split(text)) & set(held):
                df = sum(t in c for _, c in counts)
                score += math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) * (10**9 * held[t] // (1000 * held[t] + 20 * m))
            if score > 0:
                scores.append((-score, doc))
        for rank, (score, doc) in enumerate(sorted(scores)[:k], 1):
            out[item, rank] = (doc, -score)
    return out


def test_ranking_matches_brute_force(spark):
    random = np.random.default_rng(4)
    words = [f"w{i}" for i in range(60)] + ["Été", "ÉTÉ", "WORD", "x-y", "世界"]
    text = lambda n: " ".join(words[int(i)] for i in np.minimum(random.exponential(12, n), 64))
    docs = [(i, text(int(random.integers(1, 60))), "s") for i in range(900)]
    docs += [(1000 + i, "w1 w2 w40 copy", "s") for i in range(80)] + [(2000, None, "s"), (2001, " -- ", "s"), (2002, text(9000), "s")]
    items = [(i, text(12)) for i in range(20)] + [(50, None), (51, ""), (52, "nowhere"), (53, "w1 copy"), (53, "w1 copy")]
    table = spark.createDataFrame(docs, "doc_id long, text string, score string").repartition(3)
    for k in (5, 50):
        got = impact_search.search(table, spark.createDataFrame(items, "item_id long, text string"), k).collect()
        assert len(got) == len({(r.item_id, r["rank"]) for r in got})
        assert {(r.item_id, r["rank"]): (r.doc_id, r.score) for r in got} == ranked_by_hand([d[:2] for d in docs], items, k)


def test_reading_stops_early_with_exact_scores():
    """A rare term decides the best documents long before the common list ends."""
    import pyarrow as pa

    n = 20_000
    rows = {"doc_id": list(range(n)), "n": [100] * n, "terms": [[0, 1] if i < 60 else [0] for i in range(n)], "times": [[1, 1 + i] if i < 60 else [1] for i in range(n)]}
    batch = pa.RecordBatch.from_pydict(rows, schema=pa.schema([("doc_id", pa.int64()), ("n", pa.int64()), ("terms", pa.list_(pa.int32())), ("times", pa.list_(pa.int64()))]))
    block = impact_search._Block(batch, np.array([1, 9000]), n, 100 * n)
    ids, scores = block.best([0, 1], 5, 0)
    assert ids.tolist() == [55, 56, 57, 58, 59]
    assert scores.tolist() == [10**9 // 3000 + 9000 * (10**9 * (1 + i) // (1000 * (1 + i) + 2000)) for i in ids.tolist()]


def test_search_without_documents_or_queries(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert impact_search.search(docs, items).count() == 0
    assert impact_search.search(items.withColumnRenamed("item_id", "doc_id"), items.limit(0)).count() == 0
