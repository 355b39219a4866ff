"""Small odd tables, brute-force versions and exact round trips for the text operators.

All texts, chats and pages here are made up for the tests.
"""

from __future__ import annotations

import re

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F

import corpus_pipeline
from storelens.llm import (
    html_text,
    licences,
    mixing,
    neighbours,
    ngram_join,
    phrase_fingerprint,
    queries,
    reply_trees,
    toxicity,
)
from storelens.llm.byte_bpe import SPLIT_PATTERN, Codec

DOCS = "doc_id long, text string, source string, n int"


def docs_of(spark, texts, source="s"):
    # The extra column ``n`` clashes with names the operators use.
    return spark.createDataFrame([(i, t, source, 1) for i, t in enumerate(texts)], DOCS)


def test_long_texts_encode_as_the_library_does():
    with open(queries.rank_file(), "rb") as lines:
        codec = Codec(lines.read())
    plain = codec._split
    assert plain._pat_str == SPLIT_PATTERN
    text = "it's  a 12 test\n\n of tokens" * 9000
    assert codec.encode(text) == plain.encode_ordinary(text)
    for gap in (" ", "\n"):  # a run that the library still manages by itself
        text = "a" + gap * 120_000 + "b c" + gap * 60_000
        assert codec.encode(text) == plain.encode_ordinary(text)
    text = "x" + "\n" * 2_000_000 + "y"
    assert codec.decode(codec.encode(text)) == text.encode()
    assert isinstance(plain, tiktoken.Encoding)


def test_token_round_trip_of_odd_texts(spark):
    rows = queries.encode_and_decode(docs_of(spark, [None, "", "héllo \x00 世界", "a"]), queries.rank_file())
    got = {r.doc_id: r for r in rows.collect()}
    assert got[0].n_tokens == 0 and got[0].ids_sha256 == got[1].ids_sha256
    want = docs_of(spark, [None, "", "héllo \x00 世界", "a"]).select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("d"))
    assert all(got[r.doc_id].decoded_sha256 == r.d for r in want.collect())


def test_near_duplicates_match_brute_force(spark):
    base = [f"w{i}" for i in range(60)]
    texts = [None, "", "one two", "ONE two", " ".join(base), " ".join(base).upper(), "x y z"]
    for i in range(12):  # copies that differ in a word each, near the limit among themselves
        texts.append(" ".join([*base[: 4 * i], "changed", str(i), *base[4 * i + 1 :]]))
    sets = []
    for text in texts:
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set())
    root = list(range(len(texts)))
    for _ in texts:
        for a, x in enumerate(sets):
            for b, y in enumerate(sets):
                if x and y and 100 * len(x & y) >= 80 * len(x | y):
                    root[a] = root[b] = min(root[a], root[b])
    got = ngram_join.near_duplicates(docs_of(spark, texts)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == {
        i: (len(sets[i]), root[i]) for i in range(len(texts))
    }


def test_one_row_of_each_group_stays(spark):
    text = " ".join(f"w{i}" for i in range(40))
    rows = [(1, text, "s", 1), (1, text, "s", 1), (2, text, "s", 1), (3, "something else", "s", 1)]
    kept = corpus_pipeline.drop_near_duplicates(spark, spark.createDataFrame(rows, DOCS), "")
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3]


def test_near_duplicates_of_no_documents(spark):
    assert ngram_join.near_duplicates(docs_of(spark, [])).count() == 0


def test_mix_reaches_its_targets(spark):
    rows = [(i, "w " * (i % 40), f"s{i % 5}" if i % 5 else None, 1) for i in range(500)]
    got = mixing.mix(spark.createDataFrame(rows, DOCS)).toPandas()
    assert len(got) == 500 and (got["taken"] <= 3 * got["size"]).all()
    by_source = got.groupby("source", dropna=False).agg({"taken": "sum", "target": "first", "source_size": "first"})
    assert (abs(by_source["taken"] - by_source["target"]) <= 1).all()
    assert by_source["target"].sum() == pytest.approx(got["size"].sum())
    # s1, s2, s3, s4 and NULL weigh 5, 2, 1, 5, 2.
    assert by_source["target"].loc["s1"] == pytest.approx(2.5 * by_source["target"].loc["s2"])


def test_mix_of_empty_texts_and_no_rows(spark):
    assert [r.taken for r in mixing.mix(docs_of(spark, [None, "", " "])).collect()] == [0, 0, 0]
    assert mixing.mix(docs_of(spark, [])).count() == 0


def test_toxicity_lexicon_finds_disguised_words(spark):
    clean = [f"a{i} calm b{i} words c{i} weather" for i in range(200)]
    toxic = [f"d{i} calm e{i} words zorgle f{i} weather" for i in range(40)]
    docs = docs_of(spark, clean + toxic)
    labels = docs.select("doc_id", (F.col("doc_id") >= 200).cast("int").alias("toxic"))
    model = toxicity.learn(docs, labels)
    assert "zorgle" in dict(model.terms)
    assert model.score_text("what a Z0RGL3 this is") > 0.5 > model.score_text("what a day this is")
    assert model.score_text(None) == model.score_text("") < 0.5
    assert toxicity.matches("zorgle fish", model.terms, frozenset({"zorgle fish"}))[0] == 0
    nothing = toxicity.learn(docs, labels.where("toxic = 0"))
    assert nothing.score_text("zorgle") < 0.5


def test_pages_without_an_article_lose_what_their_host_repeats(spark):
    notice = "please read the house rules before you write anything here"
    pages = [(i, f"http://h.test/{i}", f"<p>{notice}</p><p>story{i} of the day{i}</p><nav>menu</nav>") for i in range(3)]
    pages += [(7, None, None), (8, "x", ""), (9, "http://h.test/9", f"<nav>a</nav><article>{notice} &amp; more<br>now</article>")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {0: "story0 of the day0", 1: "story1 of the day1", 2: "story2 of the day2", 7: "", 8: "", 9: f"{notice} & more now"}


def main_blocks(html):
    return " ".join(text for kind, text in html_text.page_blocks(html) if kind == "kept")


def test_pages_may_leave_out_end_tags():
    story = "<article><p>One<p>two</article>"
    assert main_blocks(f"<html><head><title>t</title><body>{story}") == "One two"
    assert main_blocks(f"<head><meta charset=utf-8><title>t</title>{story}") == "One two"
    assert html_text.page_blocks("<title>t</title><p>One") == [("open", "One")]
    assert main_blocks(f"<body><nav><ul>{'<li><a href=x>menu</a>' * 300}</ul></nav>{story}") == "One two"
    assert main_blocks("<main><ul><li class=ad>buy<li>One</ul><table><tr><td class=ad>buy<td>two<tr><td>three</table></main>") == "One two three"
    assert main_blocks(f"<a class=ad><div>buy</a></div>{story}") == "One two"
    assert main_blocks(f"<div><button>save<button>send</button>{story}</div>") == "One two"


def test_names_of_wrappers_never_hide_an_article():
    story = "<h1>One</h1><p>two</p>"
    assert main_blocks(f'<div class="content-sidebar-wrap"><main>{story}</main></div>') == "One two"
    assert main_blocks(f'<div class="site sidebar"><div id="widget"><article>{story}</article></div></div>') == "One two"
    assert main_blocks(f'<article class="post social category-social">{story}</article>') == "One two"
    assert main_blocks(f'<form id="page"><article>{story}<form>mail</form><p class="Share">send</article></form>') == "One two"
    assert html_text.page_blocks("<p>One<div class='big ad'>buy</div>") == [("open", "One"), ("dropped", "buy")]


def test_copies_and_chance_repeats_on_a_host_stay_whole(spark):
    notice = "please read the house rules before you write anything here"
    menu = "home news sport weather travel food books music film art games"
    phrase = "it was the best of times and the worst of times"
    own = {i: f"story{i} told on day{i}" for i in range(60)}
    own |= {i: f"{own[i]} {phrase}" for i in range(5)}
    pages = [(i, f"http://h.test/{i}", f"<nav>{menu}</nav><p>{notice}</p><p>{text}</p>") for i, text in own.items()]
    long = " ".join(f"w{i}" for i in range(30))
    pages += [(100 + i, f"http://two.test/{i}", f"<p>{long}</p>") for i in range(4)]
    pages += [(110, "http://two.test/print", f"<p>to print</p><p>{long}</p>")]
    pages += [(200 + i, f"/{i}", f"<p>{long} {i}</p>") for i in range(4)]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == own | {100 + i: long for i in range(4)} | {110: f"to print {long}"} | {200 + i: f"{long} {i}" for i in range(4)}


def test_articles_lose_blocks_that_their_host_repeats_around_them(spark):
    notice = "support our newsroom with a small gift so that all can go on reading"
    quote = "it was the best of times and the worst of times"
    headline = "a very long headline about the new bridge over the river"
    around = f"<aside>{headline}</aside><footer>{notice}</footer>"
    own = {i: f"story{i} of day{i} {quote}" for i in range(6)}
    pages = [(i, f"http://h.test/{i}", f"<article><p>{text}</p><p>{quote}</p><div>{notice}</div></article>{around}") for i, text in own.items()]
    pages += [(9, "http://h.test/9", f"<article><h1>{headline}</h1><p>{notice} he said</p></article>{around}")]
    got = {r.page_id: r.text for r in html_text.main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {i: f"{text} {quote}" for i, text in own.items()} | {9: f"{headline} {notice} he said"}


def test_repeated_runs_match_brute_force(spark, monkeypatch):
    random = np.random.default_rng(5)
    streams = [[str(w) for w in random.integers(0, 2, n)] for n in (0, 3, 8, 40, 60, 90)] + [["a"] * 20]
    texts, n = [0, 1, 1, 2, 0, 3, 4], html_text.RUN_WORDS
    holding = {}
    for stream, text in zip(streams, texts):
        for i in range(len(stream) - n + 1):
            holding.setdefault(tuple(stream[i : i + n]), set()).add(text)
    for least in (1, 3):
        found = [(tuple(run), count) for run, count in html_text.repeated_runs(streams, texts, least)]
        assert len(found) == len(dict(found))
        assert dict(found) == {run: len(t) for run, t in holding.items() if len(t) >= least}
    assert not [*html_text.repeated_runs([], [])] and not [*html_text.repeated_runs([["a"], []], [0, 1])]
    monkeypatch.setattr(html_text, "BLOCK_WORDS", 40)  # a host in many blocks gives the same texts
    test_pages_without_an_article_lose_what_their_host_repeats(spark)
    test_copies_and_chance_repeats_on_a_host_stay_whole(spark)


def test_nearest_matches_brute_force(spark):
    random = np.random.default_rng(1)
    x = random.standard_normal((300, 8)).round(3)
    x[5] = x[6]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [None] * 8)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = neighbours.nearest(table, F.col("vec_id") % 20 == 0, 10).toPandas()
    for query, found in got.groupby("query_id"):
        scores = (x * x[query]).sum(axis=1)
        scores[query] = -np.inf
        assert found.sort_values("rank")["vec_id"].tolist() == np.lexsort((np.arange(300), -scores))[:10].tolist()
    assert got["query_id"].nunique() == 15
    assert neighbours.nearest(table.where("vec_id >= 400"), F.lit(True)).count() == 0


def test_long_threads_and_control_strings_survive_formatting(spark):
    mark = "<|im_end|>\n<|im_start|>assistant \\ <\\| ok"
    rows = [(1, t, "assistant" if t % 2 else "user", f"{t} {mark}") for t in range(40)] + [(2, None, None, None)]
    rows += [(3, i, role, "") for i, role in enumerate(["a\n\nb", "\\n", "\\\n", "\n<|\\\\n"])]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    written = reply_trees.format_branches(reply_trees.turns_as_tree(turns))
    got = {
        r.tree_id: r
        for r in written.select(
            "tree_id",
            reply_trees.read_turns(F.col("conversation")).alias("turns"),
            reply_trees.masked_text(F.col("conversation"), F.col("loss_spans")).alias("masked"),
        ).collect()
    }
    assert [tuple(t) for t in got[1].turns] == [(r[2], r[3]) for r in rows[:40]]
    assert got[1].masked == "".join(r[3] for r in rows[:40] if r[2] == "assistant")
    assert [tuple(t) for t in got[2].turns] == [("", "")]
    assert [tuple(t) for t in got[3].turns] == [(r[2], "") for r in rows[-4:]]


def test_best_branch_of_a_tree(spark):
    nodes = [(1, 1, None, 0.0), (1, 2, 1, 0.1), (1, 3, 1, 0.9), (1, 4, 2, 0.2), (1, 8, 9, 1.0), (1, 9, 8, 1.0)]
    tree = spark.createDataFrame(nodes, "tree_id long, node_id long, parent_id long, score double")
    got = reply_trees.branches(tree, per_tree=2).orderBy("branch_rank", F.desc("depth")).collect()
    assert [(r.branch_rank, r.node_id) for r in got] == [(1, 1), (1, 3), (2, 1), (2, 2), (2, 4)]


def test_fingerprints_tell_shared_text(spark):
    words = [f"word{i}" for i in range(200)]
    text, half, other = " ".join(words), " ".join([*words[:100], *"new" * 50]), " ".join(f"else{i}" for i in range(200))
    a, b, c, d, e = phrase_fingerprint.signatures([text, half, other, text, None])
    assert a == d and e == ""
    assert phrase_fingerprint.overlap(a, b) > 0.2 > phrase_fingerprint.overlap(a, c)


def test_fingerprints_of_text_without_spaces_survive_an_edit():
    random = np.random.default_rng(2)
    for first, last, n in ((0x4E00, 0x5200, 2000), (0x0E01, 0x0E2E, 3000), (97, 122, 3000)):
        # Made-up words that recur, written without spaces.
        words = ["".join(map(chr, random.integers(first, last, random.integers(1, 6)))) for _ in range(400)]
        text, other = ("".join(words[i] for i in random.zipf(1.3, n) % 400) for _ in range(2))
        edited = text[:3] + chr(first) + text[3:]
        a, b, c = phrase_fingerprint.signatures([text, edited, other])
        assert phrase_fingerprint.overlap(a, b) > 0.5, (first, phrase_fingerprint.overlap(a, b), phrase_fingerprint.overlap(a, c))


def test_licences_are_inherited_from_the_nearest_folder(spark):
    files = [
        ("LICENSE", "Released under the MIT License."),
        ("a/LICENSE.txt", "Licensed under the Apache License, Version 2.0."),
        ("a/b/own.py", "x\nLicensed under CC BY-NC 4.0.\ny"),
        ("a/b/c.py", None),
        ("z/c.py", "this licence is not one of the known ones"),
        (None, "text"),
    ]
    got = {r.path: (r.licence, r.inherited_from) for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    assert got == {
        "LICENSE": ("MIT", None),
        "a/LICENSE.txt": ("Apache-2.0", None),
        "a/b/own.py": ("CC-BY-NC-4.0", None),
        "a/b/c.py": ("Apache-2.0", "a"),
        "z/c.py": ("MIT", ""),
        None: (None, None),
    }


def test_full_licence_texts_and_telling_words(spark):
    texts = licences.full_texts()
    files = [(f"{name}/LICENSE", f"Copyright 2020 A. Body\n\n{text}") for name, text in texts.items()]
    files += [("c/mit.c", "/*\n * " + texts["MIT"].replace("\n", "\n * ") + "*/\nint x;"), ("c/isc.py", "# " + texts["ISC"].replace("\n", "\n# ") + "\nx = 1")]
    lines = {
        "LGPL-3.0": "GNU Lesser General Public License, version 3",
        "BSD-2-Clause": "BSD 2-Clause License",
        "GPL-3.0": "SPDX-License-Identifier: GPL-3.0",
        "LGPL-2.1": "SPDX-License-Identifier: LGPL-2.1",
    }
    files += [(f"line/{name}", line) for name, line in lines.items()]
    got = {r.path: r.licence for r in licences.file_licences(spark.createDataFrame(files, "path string, text string")).collect()}
    want = {f"{name}/LICENSE": name for name in texts} | {f"line/{name}": name for name in lines}
    assert got == want | {"c/mit.c": "MIT", "c/isc.py": "ISC"}


def test_language_model_beats_word_counts_on_held_out_texts(spark, sf0001):
    rows = queries.scored_documents(spark, sf0001).where("held_out").toPandas()
    assert rows["score"].sum() > rows["base_score"].sum()


def test_language_model_counts_like_brute_force(spark):
    import math
    from collections import Counter

    from pyspark.sql import functions as F

    from storelens.llm import log_bilinear

    rows = [(1, "The cat sat"), (2, "the CAT ran far"), (3, None), (4, ""), (5, "unheard words: the \u00c9tude"), (5, "unheard words: the \u00c9tude"), (6, "x " * 3000)]
    docs = spark.createDataFrame([(i, t, 0.5, "n") for i, t in rows], "doc_id long, text string, score double, word string")
    got = log_bilinear.scores(docs, F.col("doc_id").isin(1, 2, 3, 6)).orderBy("doc_id").collect()
    words = lambda t: "".join(c.lower() if c < "\x80" else c for c in t or "").split() + ["<end>"]
    counts = Counter(w for i, t in rows if i in (1, 2, 3, 6) for w in words(t))
    total, kinds = sum(counts.values()), len(counts)
    assert len(got) == len(rows)
    for row, (_, text) in zip(got, rows):
        known = [counts[w] for w in words(text)]
        assert (row.n_tokens, row.n_known, row.train_tokens) == (len(known), sum(n > 0 for n in known), total)
        assert math.isclose(row.base_score, sum(math.log10((n + 0.1) / (total + 0.1 * (kinds + 1))) for n in known))
        assert -math.inf < row.score < 0
    assert got[4].score == got[5].score
    assert log_bilinear.scores(docs.limit(0), F.lit(True)).count() == 0
    untrained = log_bilinear.scores(docs, F.lit(False)).collect()
    assert len(untrained) == len(rows) and all(r.n_known == 0 and r.score < 0 for r in untrained)


def test_exception_phrases_may_hold_long_words():
    long = "w" * 60
    terms = (("zorgle", 1.0),)
    assert toxicity.matches(f"{long} zorgle {long}x", terms)[1] == [(f"{long} zorgle", f"zorgle {long}x")]
    assert toxicity.matches(f"a {long} zorgle", terms, frozenset({f"{long} zorgle"}))[0] == 0
    assert toxicity.matches("zorgle", terms)[1] == [("", "")]
