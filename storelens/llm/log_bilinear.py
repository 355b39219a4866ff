"""Language model scores: a log-bilinear neural model over words and word classes.

The probability of a word is that of its class after the two classes before it,
times that of the word among those of its class, after the same two. The most frequent
words are classes of their own; all others share one class for each way a word can end.

* **Classes** follow a log-bilinear model (Mnih and Hinton, 2007): vectors of the two
  preceding classes, each through its own matrix, predict the vector of the next. It
  is trained in numpy by noise-contrastive estimation on the class trigrams of all
  training texts. There are at most ``CLASSES ** 3`` different trigrams, so a few
  replicas share them at any corpus size and their weights are averaged.
* **Words of a class** have vectors of their own, which the same prediction is compared
  with. They are trained in the same way, each class by itself, on every context of its
  words; the draws follow the number of words in the corpus, and so does the vocabulary:
  each word that occurs ``OWN_VECTOR`` times has a vector, up to ``VECTORS`` words.
* **Rarer words** of a class share one vector, and its probability by their counts with
  absolute discounting. What the discount frees goes to unseen words, spread over as many
  as are likely to exist.

Batched matrix products turn both parts into tables of normalised log-probabilities and
of normalising sums for every context. Scoring then takes one short product for a word.

Word counts are exact and stay distributed. A table of fixed size holds the most
frequent words for every task; the other words of a text are sent to their counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelens.llm.shingles import ENDINGS, word_hashes
from storelens.llm.storage import small_batches, stored

CLASSES = 256
OWN_CLASS = CLASSES - ENDINGS  # words that are a class of their own
END = 0  # the class of a text's end, and of what lies before its start
HEAD_WORDS = 1 << 16
WIDTH = 32
REPLICAS, ROUNDS, STEPS, BATCH, NOISE = 6, 2, 300, 2048, 64
OWN_VECTOR, VECTORS = 50, 1 << 15
DRAWS, LEAST_STEPS = 0.1, 100  # draws for each word of the corpus
WORD_BATCH, STEADY = 512, 5
CONTEXTS_AT_ONCE = 2_000_000  # different pairs of context and word that a replica trains on
_SMOOTH = 0.1


@dataclass(frozen=True)
class Weights:
    """Input and output vectors of the classes, context matrices and biases."""

    seen: np.ndarray
    out: np.ndarray
    near: np.ndarray
    far: np.ndarray
    bias: np.ndarray

    def parts(self) -> list[np.ndarray]:
        return [self.seen, self.out, self.near, self.far, self.bias]

    @staticmethod
    def start(frequencies: np.ndarray) -> Weights:
        random = np.random.default_rng(3)
        vectors = random.normal(0, 0.1, (2, CLASSES, WIDTH))
        return Weights(vectors[0], vectors[1], np.eye(WIDTH), np.eye(WIDTH) / 2, np.log(frequencies))

    def contexts(self) -> np.ndarray:
        """The vector that each two classes predict."""
        vectors = (self.seen @ self.far)[:, None] + (self.seen @ self.near)[None]
        return vectors.reshape(-1, WIDTH).astype(np.float32)

    def log10_table(self) -> np.ndarray:
        """Log-probability of each class (last axis) after each two, flat."""
        near, far = self.seen @ self.near @ self.out.T, self.seen @ self.far @ self.out.T
        table = np.empty((CLASSES, CLASSES, CLASSES), dtype=np.float32)
        for before in range(CLASSES):
            scores = far[before] + near + self.bias
            top = scores.max(axis=1, keepdims=True)
            scores -= top + np.log(np.exp(scores - top).sum(axis=1, keepdims=True))
            table[before] = scores / np.log(10)
        return table.reshape(-1)


def _add_rows(at: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    places = (at[:, None] * WIDTH + np.arange(WIDTH)).ravel()
    return np.bincount(places, rows.ravel(), CLASSES * WIDTH).reshape(CLASSES, WIDTH)


def train(weights: Weights, codes: np.ndarray, counts: np.ndarray, noise: np.ndarray, steps: int, seed: int) -> Weights:
    """Noise-contrastive estimation with Adam on counted trigrams.

    Each batch draws trigrams in proportion to their counts, and one shared set of
    noise classes from ``noise``.
    """
    random = np.random.default_rng(seed)
    parts = [p.copy() for p in weights.parts()]
    first, second = [np.zeros_like(p) for p in parts], [np.zeros_like(p) for p in parts]
    upto, noise_upto, log_noise = np.cumsum(counts), np.cumsum(noise), np.log(noise * NOISE)
    for step in range(1, steps + 1):
        seen, out, near, far, bias = parts
        picked = codes[np.searchsorted(upto, random.random(BATCH) * upto[-1], side="right")]
        a, b, c = picked // CLASSES**2, picked // CLASSES % CLASSES, picked % CLASSES
        others = np.searchsorted(noise_upto, random.random(NOISE) * noise_upto[-1], side="right")
        context = seen[b] @ near + seen[a] @ far
        true = 1 / (1 + np.exp(np.clip((context * out[c]).sum(1) + bias[c] - log_noise[c], -30, 30)))
        false = -1 / (1 + np.exp(-np.clip(context @ out[others].T + bias[others] - log_noise[others], -30, 30)))
        # Gradients of the log-likelihood.
        to_context = true[:, None] * out[c] + false @ out[others]
        slopes = [
            _add_rows(b, to_context @ near.T) + _add_rows(a, to_context @ far.T),
            _add_rows(c, true[:, None] * context) + _add_rows(others, false.T @ context),
            seen[b].T @ to_context,
            seen[a].T @ to_context,
            np.bincount(c, true, CLASSES) + np.bincount(others, false.sum(0), CLASSES),
        ]
        rate = 0.02 * (1 - 0.9 * step / steps)
        for part, m, v, slope in zip(parts, first, second, slopes):
            slope = slope / BATCH
            m += 0.1 * (slope - m)
            v += 0.01 * (slope * slope - v)
            part += rate * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return Weights(*parts)


def train_words(contexts: np.ndarray, at: np.ndarray, words: np.ndarray, counts: np.ndarray, start: np.ndarray, steps: int, seed: int) -> np.ndarray:
    """Vectors of the words of a class, each with its bias last, by noise-contrastive estimation.

    ``at`` and ``words`` pair contexts with the words found there ``counts`` times; the noise
    follows the words' own frequencies, to which the biases of ``start`` correspond. A word's
    steps are as long as its draws in a batch tell, so rare words stay near their frequency.
    """
    random = np.random.default_rng(seed)
    weights = start.astype(np.float32)
    noise = np.exp(start[:, -1]) / np.exp(start[:, -1]).sum()
    log_noise = np.log(noise * WORD_BATCH).astype(np.float32)
    expected = (noise * WORD_BATCH + STEADY).astype(np.float32)[:, None]
    length = 1 + np.einsum("ij,ij->", contexts, contexts) / len(contexts)
    upto, noise_upto = np.cumsum(counts), np.cumsum(noise)
    for step in range(steps):
        picked = np.searchsorted(upto, random.random(WORD_BATCH) * upto[-1], side="right").clip(max=len(at) - 1)
        others = np.searchsorted(noise_upto, random.random(WORD_BATCH), side="right").clip(max=len(start) - 1)
        word, x = words[picked], np.pad(contexts[at[picked]], ((0, 0), (0, 1)), constant_values=1)
        true = 1 / (1 + np.exp(np.clip(np.einsum("ij,ij->i", x, weights[word]) - log_noise[word], -30, 30)))
        false = -1 / (1 + np.exp(-np.clip(x @ weights[others].T - log_noise[others], -30, 30)))
        slope = np.zeros_like(weights)
        np.add.at(slope, others, false.T @ x)
        np.add.at(slope, word, true[:, None] * x)
        weights += (1 - 0.9 * step / steps) / length * slope / expected
    return weights.astype(np.float64)


def log_sums(contexts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For every context, the logarithm by which the scores of a class's words are normalised."""
    out = np.empty(len(contexts), dtype=np.float32)
    weights = weights.astype(np.float32)
    for start in range(0, len(contexts), 4096):
        scores = contexts[start : start + 4096] @ weights[:, :-1].T + weights[:, -1]
        top = scores.max(axis=1)
        out[start : start + 4096] = top + np.log(np.exp(scores - top[:, None]).sum(axis=1))
    return out


@dataclass(frozen=True)
class Vocabulary:
    """What every task knows of the word counts: the frequent words and totals."""

    words: np.ndarray  # hashes, ascending
    counts: np.ndarray
    items: np.ndarray  # the class of words that are one; beyond, words with vectors; else the ending
    item_class: np.ndarray
    tokens: int
    types: int
    texts: int
    in_class: np.ndarray  # of the words without vectors by ending: tokens, discount, chance of one unseen word

    def base(self, counts):
        return np.log10((counts + _SMOOTH) / (self.tokens + _SMOOTH * (self.types + 1)))

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Whether each word is a frequent one, its place if so, and its item."""
        ending = (words & np.uint64(ENDINGS - 1)).astype(np.int64)
        if not len(self.words):
            return np.zeros(len(words), bool), ending, ending
        at = np.minimum(np.searchsorted(self.words, words), len(self.words) - 1)
        known = self.words[at] == words
        return known, at, np.where(known, self.items[at], ending)


def _trigrams(items: np.ndarray, item_class: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Codes of the class before last, the last and the next, up to the text's end, and the next item."""
    items = np.append(items, END)
    line = np.concatenate([[END, END], item_class[items]])
    return (line[:-2] * CLASSES + line[1:-1]) * CLASSES + line[2:], items


def _counted(pieces: list[np.ndarray], counts: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    values, at = np.unique(np.concatenate(pieces), return_inverse=True)
    return values, np.bincount(at, np.concatenate(counts)).astype(np.int64)


def _count_values(texts: DataFrame, values_of, name: str) -> DataFrame:
    """Count numbers drawn from texts, added up within each task first."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, counts, size = [], [], 0
        for batch in batches:
            for values in values_of(batch["text"]):
                held.append(values)
                counts.append(np.ones(len(values)))
                size += len(values)
                if size > 4_000_000:
                    values, n = _counted(held, counts)
                    held, counts, size = [values], [n], len(values)
                    if size > 2_000_000:
                        yield pd.DataFrame({name: values.astype(np.int64), "n": n})
                        held, counts, size = [], [], 0
        if held:
            values, n = _counted(held, counts)
            yield pd.DataFrame({name: values.astype(np.int64), "n": n})

    rows = texts.select("text").mapInPandas(count, f"{name} long, n long")
    return rows.groupBy(name).agg(F.sum("n").alias("n"))


def _vocabulary(counts: DataFrame, texts: int) -> Vocabulary:
    # At most HEAD_WORDS rows, whatever the corpus holds.
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD_WORDS).toPandas()
    words, n = head["word"].to_numpy(np.int64).astype(np.uint64), head["n"].to_numpy(np.int64)
    ending = (words & np.uint64(ENDINGS - 1)).astype(np.int64)
    rank = np.arange(len(words))
    # Ordered by count: first the words that are classes, then those with vectors.
    vectors = OWN_CLASS + min(int((n[OWN_CLASS:] >= OWN_VECTOR).sum()), VECTORS)
    items = np.where(rank < vectors, ENDINGS + rank, ending)
    item_class = np.concatenate([np.arange(CLASSES), ending[OWN_CLASS:vectors]])
    one_if = lambda c: F.sum(F.when(c, 1).otherwise(0))
    stats = counts.groupBy(F.col("word").bitwiseAND(ENDINGS - 1).alias("ending")).agg(
        F.sum("n").alias("tokens"), F.count("*").alias("types"), one_if(F.col("n") == 1).alias("once"), one_if(F.col("n") == 2).alias("twice")
    ).toPandas()
    table = np.zeros((ENDINGS, 4))
    table[stats["ending"].to_numpy(int)] = stats[["tokens", "types", "once", "twice"]].to_numpy(float)
    tokens, types = int(table[:, 0].sum()) + texts, int(table[:, 1].sum()) + (texts > 0)
    own = rank < vectors  # what is left are the words told apart by their counts
    table[:, 0] -= np.bincount(ending[own], n[own], ENDINGS)
    table[:, 1] -= np.bincount(ending[own], minlength=ENDINGS)
    for times, column in ((1, 2), (2, 3)):
        table[:, column] -= np.bincount(ending[own & (n == times)], minlength=ENDINGS)
    total, kinds, once, twice = table.T
    discount = (once + 0.5) / (once + 2 * twice + 1)
    unseen_kinds = once * (once + 1) / (2 * (twice + 1)) + 1
    # An empty class gets one made-up token, all of it for unseen words.
    free = np.where(total > 0, discount * kinds, 1.0)
    in_class = np.stack([np.maximum(total, 1), discount, free / np.maximum(total, 1) / unseen_kinds], axis=1)
    order = np.argsort(words)
    return Vocabulary(words[order], n[order], items[order], item_class, tokens, types, texts, in_class)


@dataclass(frozen=True)
class Model:
    classes: Weights
    words: np.ndarray  # vector and bias of each item
    sums: np.ndarray  # by ending and context

    def digest(self) -> str:
        parts = [*self.classes.parts(), self.words, self.sums]
        return sha256(b"".join(np.ascontiguousarray(p).tobytes() for p in parts)).hexdigest()


def _fit(texts: DataFrame, vocabulary: Broadcast) -> Model:
    """Train on the words of all texts in their contexts."""

    def codes_of(batch):
        for words in word_hashes(batch):
            codes, items = _trigrams(vocabulary.value.find(words)[2], vocabulary.value.item_class)
            yield codes << 16 | items

    found = stored(_count_values(texts, codes_of, "code"), "words-in-context")
    classes = _fit_classes(found.groupBy(F.shiftright("code", 16).alias("code")).agg(F.sum("n").alias("n")))
    return Model(classes, *_fit_words(found, classes, vocabulary))


def _fit_words(found: DataFrame, classes: Weights, vocabulary: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """Vectors of all items that share a class, and the sums that normalise them."""
    items = len(vocabulary.value.item_class)
    ending = F.shiftright("code", 16).bitwiseAND(CLASSES - 1)
    found = found.where((ending < ENDINGS) & (ending != END)).select(
        ending.alias("ending"), F.shiftright("code", 24).cast("int").alias("context"), F.col("code").bitwiseAND(0xFFFF).cast("int").alias("item"), "n"
    )
    totals = found.groupBy("ending", "item").agg(F.sum("n").alias("n"), F.count("*").alias("pairs")).toPandas()
    # Like the vocabulary, these have one entry for each word with a vector.
    frequency = np.full(items, 0.5)
    frequency[totals["item"].to_numpy()] += totals["n"].to_numpy(float)
    weights, sums = np.zeros((items, WIDTH + 1)), np.zeros((ENDINGS, CLASSES**2), dtype=np.float32)
    if not len(totals):
        return weights, sums
    replicas = np.maximum(1, -(-totals.groupby("ending")["pairs"].sum() // CONTEXTS_AT_ONCE))
    shared = found.sparkSession.sparkContext.broadcast((classes.contexts(), frequency))

    def members(ending: int) -> np.ndarray:
        return np.flatnonzero((vocabulary.value.item_class == ending) & ((np.arange(items) < ENDINGS) | (np.arange(items) >= CLASSES)))

    def learn(key: tuple[int, int], share: pd.DataFrame) -> pd.DataFrame:
        contexts, frequency = shared.value
        mine, share = members(key[0]), share.sort_values(["context", "item"])
        start = np.zeros((len(mine), WIDTH + 1))
        start[:, -1] = np.log(frequency[mine] / frequency[mine].sum())
        n = share["n"].to_numpy(float)
        steps = max(LEAST_STEPS, int(DRAWS * n.sum() / WORD_BATCH)) if len(mine) > 1 else 0
        words = np.searchsorted(mine, share["item"].to_numpy())
        learned = train_words(contexts, share["context"].to_numpy(), words, n, start, steps, key[1])
        return pd.DataFrame({"ending": [key[0]], "weights": [learned.tobytes()], "n": [n.sum()]})

    def finish(key: tuple[int], learned: pd.DataFrame) -> pd.DataFrame:
        learned = learned.sort_values(["n", "weights"])
        mean = np.average([np.frombuffer(w) for w in learned["weights"]], axis=0, weights=learned["n"])
        total = log_sums(shared.value[0], mean.reshape(-1, WIDTH + 1))
        return pd.DataFrame({"ending": [key[0]], "weights": [mean.tobytes()], "sums": [total.tobytes()]})

    shares = F.create_map(*[F.lit(int(x)) for pair in replicas.items() for x in pair])[F.col("ending").cast("int")]
    learned = found.withColumn("replica", F.pmod(F.xxhash64("context"), shares)).groupBy("ending", "replica")
    learned = stored(learned.applyInPandas(learn, "ending long, weights binary, n double"), "word-vectors")
    for row in learned.groupBy("ending").applyInPandas(finish, "ending long, weights binary, sums binary").collect():
        weights[members(row.ending)] = np.frombuffer(row.weights).reshape(-1, WIDTH + 1)
        sums[row.ending] = np.frombuffer(row.sums, dtype=np.float32)
    return weights, sums


def _fit_classes(trigrams: DataFrame) -> Weights:
    """Train on the class trigrams of all texts, by averaged replicas."""
    trigrams = stored(trigrams, "class-trigrams")
    by_class = trigrams.groupBy((F.col("code") % CLASSES).alias("class")).agg(F.sum("n").alias("n")).toPandas()
    frequencies = np.full(CLASSES, 0.5)
    frequencies[by_class["class"].to_numpy(int)] += by_class["n"].to_numpy(float)
    frequencies /= frequencies.sum()
    weights = Weights.start(frequencies)
    noise = frequencies**0.75 / (frequencies**0.75).sum()
    shares = stored(trigrams.withColumn("replica", F.pmod(F.xxhash64("code"), F.lit(REPLICAS))), "trigram-shares")
    for round_ in range(ROUNDS):

        def improve(share: pd.DataFrame) -> pd.DataFrame:
            share = share.sort_values("code")
            better = train(weights, share["code"].to_numpy(), share["n"].to_numpy(float), noise, STEPS, round_)
            flat = np.concatenate([p.ravel() for p in better.parts()])
            return pd.DataFrame({"weights": [flat.tobytes()], "n": [float(share["n"].sum())]})

        better = shares.groupBy("replica").applyInPandas(improve, "weights binary, n double").toPandas()
        if len(better):
            flat = np.average([np.frombuffer(w) for w in better["weights"]], axis=0, weights=better["n"])
            cuts = np.cumsum([p.size for p in weights.parts()])[:-1]
            weights = Weights(*(x.reshape(p.shape) for x, p in zip(np.split(flat, cuts), weights.parts())))
    return weights


_tables: dict[str, tuple[np.ndarray, np.ndarray]] = {}


def _table(digest: str, model: Broadcast) -> tuple[np.ndarray, np.ndarray]:
    """The model's class table and context vectors in this process, built on first use."""
    if digest not in _tables:
        _tables.clear()
        _tables[digest] = model.value.classes.log10_table(), model.value.classes.contexts()
    return _tables[digest]


def scores(docs: DataFrame, learn_from: Column) -> DataFrame:
    """Score all texts with a model of those for which ``learn_from`` holds.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored and repeated rows
    are scored each by itself.
    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``; scores are
    log10 probabilities of the whole text and its end. ``base_score`` uses smoothed
    word counts alone. NULL reads as an empty text, which is one token, its end.
    Without training texts every word is unseen.
    """
    spark = docs.sparkSession
    small_batches(spark)
    texts = docs.where(learn_from).select("text")
    counts = stored(_count_values(texts, word_hashes, "word"), "word-counts")
    vocabulary = spark.sparkContext.broadcast(_vocabulary(counts, texts.count()))
    known = vocabulary.value
    fitted = _fit(texts, vocabulary)
    digest, model = fitted.digest(), spark.sparkContext.broadcast(fitted)

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        v, m = vocabulary.value, model.value
        table, contexts = _table(digest, model)
        vectors = m.words.astype(np.float32)
        tokens, discount, _ = v.in_class.T
        for batch in batches:
            rows = []
            for words in word_hashes(batch["text"]):
                found, at, items = v.find(words)
                codes, _ = _trigrams(items, v.item_class)
                total = float(table[codes].sum(dtype=np.float64))
                shares = np.flatnonzero(v.item_class[items] < ENDINGS)
                item, context = items[shares], codes[shares] // CLASSES
                fit = np.einsum("ij,ij->i", contexts[context], vectors[item, :-1]) + vectors[item, -1]
                total += float((fit - m.sums[v.item_class[item], context]).sum(dtype=np.float64)) / np.log(10)
                counts = v.counts[at[found]] if len(v.words) else np.empty(0)
                counted = items[found] < ENDINGS
                group = items[found][counted]
                total += np.log10((counts[counted] - discount[group]) / tokens[group]).sum()
                base = v.base(counts).sum() + v.base(v.texts)
                rows.append((len(words) + 1, int(found.sum()) + (v.texts > 0), base, total, words[~found].astype(np.int64)))
            frame = pd.DataFrame(rows, columns=["n_tokens", "n_known", "base", "total", "rare"])
            yield frame.assign(doc_id=batch["doc_id"].to_numpy())[["doc_id", "n_tokens", "n_known", "base", "total", "rare"]]

    scored = stored(
        docs.select("doc_id", "text").mapInPandas(
            score, "doc_id long, n_tokens long, n_known long, base double, total double, rare array<long>"
        ).withColumn("row", F.monotonically_increasing_id()),
        "frequent-words",
    )
    # The other words meet their counts by a join; frequent words never take part, so no key is hot.
    in_class = F.array(*(F.array(*map(F.lit, map(float, row))) for row in known.in_class))
    group = F.get(in_class, F.col("word").bitwiseAND(ENDINGS - 1).cast("int"))
    seen = F.col("n").isNotNull()
    words = scored.select("row", F.explode("rare").alias("word")).groupBy("row", "word").agg(F.count("*").alias("times"))
    smooth = F.lit(float(known.tokens + _SMOOTH * (known.types + 1)))
    rare = (
        words.join(counts, "word", "left")
        .select(
            "row",
            "times",
            seen.cast("long").alias("seen"),
            F.log10((F.coalesce("n", F.lit(0)) + _SMOOTH) / smooth).alias("b"),
            F.log10(F.when(seen, (F.col("n") - group[1]) / group[0]).otherwise(group[2])).alias("s"),
        )
        .groupBy("row")
        .agg(
            F.sum(F.col("times") * F.col("seen")).alias("more_known"),
            F.sum(F.col("times") * F.col("b")).alias("more_base"),
            F.sum(F.col("times") * F.col("s")).alias("more_total"),
        )
    )
    plus = lambda a, b: F.col(a) + F.coalesce(b, F.lit(0))
    return scored.join(rare, "row", "left").select(
        "doc_id",
        "n_tokens",
        plus("n_known", "more_known").alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        plus("base", "more_base").alias("base_score"),
        plus("total", "more_total").alias("score"),
    )
