"""Find the licence of every file: its own notice, or that of the nearest folder.

1. Sentences are compared with short notices of known licences by the cosine of
   their TF-IDF vectors. Document frequencies come from all files; a word that no
   notice uses weighs as much as the rarest.
2. Only sentences with a telling word are looked at. Words are left out of the
   telling ones while those left out couldn't reach the threshold by themselves, so
   no match is lost.
3. Whole licence files and header comments are compared with the full texts of
   licences in the same way, and count before single sentences. Here a word weighs by
   how few of the full texts use it.
4. Words that tell similar licences apart (lesser, affero, a version, the number of
   clauses) have to agree, however alike the rest is.
5. A file without a notice of its own takes the licence of the licence file
   (``LICENSE``, ``COPYING``, ...) in the nearest folder above it.

Everything is a built-in DataFrame operation. The notices are a parameter of a few
dozen short texts; only their words' weights pass through the driver program.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Mapping, Sequence
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelens.llm.storage import stored

# Usual short notices, by SPDX identifier.
NOTICES: Mapping[str, Sequence[str]] = {
    "Apache-2.0": ["Licensed under the Apache License, Version 2.0", "SPDX-License-Identifier: Apache-2.0"],
    "MIT": ["Released under the MIT License", "Licensed under the MIT license", "SPDX-License-Identifier: MIT"],
    "ISC": ["Released under the ISC License", "Licensed under the ISC license", "SPDX-License-Identifier: ISC"],
    "BSD-2-Clause": ["Licensed under the BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"],
    "BSD-3-Clause": ["Licensed under the BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"],
    "GPL-2.0": ["Licensed under the GNU General Public License, version 2", "SPDX-License-Identifier: GPL-2.0"],
    "GPL-3.0": ["Licensed under the GNU General Public License, version 3", "SPDX-License-Identifier: GPL-3.0"],
    "LGPL-2.1": ["Licensed under the GNU Lesser General Public License, version 2.1", "SPDX-License-Identifier: LGPL-2.1"],
    "LGPL-3.0": ["Licensed under the GNU Lesser General Public License, version 3", "SPDX-License-Identifier: LGPL-3.0"],
    "AGPL-3.0": ["Licensed under the GNU Affero General Public License, version 3", "SPDX-License-Identifier: AGPL-3.0"],
    "MPL-2.0": ["This work is subject to the terms of the Mozilla Public License, v. 2.0", "SPDX-License-Identifier: MPL-2.0"],
    "CC-BY-4.0": ["Licensed under CC BY 4.0", "SPDX-License-Identifier: CC-BY-4.0"],
    "CC-BY-SA-4.0": ["Licensed under CC BY-SA 4.0", "SPDX-License-Identifier: CC-BY-SA-4.0"],
    "CC-BY-NC-4.0": ["Licensed under CC BY-NC 4.0", "SPDX-License-Identifier: CC-BY-NC-4.0"],
}
# What a text in lower case, with one space for each gap between words, has to hold.
TELLING: Mapping[str, str] = {
    "Apache-2.0": r"apache (licen[sc]e )?(version |v )?2",
    "MIT": r"\bmit\b|permission is hereby granted free of charge",
    "ISC": r"\bisc\b|permission to use copy modify and (or )?distribute",
    "BSD-2-Clause": r"bsd 2 clause|redistributions in binary form",
    "BSD-3-Clause": r"bsd 3 clause|endorse or promote",
    "MPL-2.0": r"mozilla public licen[sc]e (version |v )?2|mpl 2",
    "CC-BY-4.0": r"\bby 4",
    "CC-BY-SA-4.0": r"\bby sa 4",
    "CC-BY-NC-4.0": r"\bby nc 4",
}
# The first GNU licence that a text names with its version is the one it is about.
_GNU = r"(affero |lesser |library |\b[al]?gpl |)(?:general public licen[sc]e\D{0,120}?|(?<=gpl )(?:v )?)(\d(?: 1\b)?)"
_GNU_KINDS = {"affero ": "AGPL", "agpl ": "AGPL", "lesser ": "LGPL", "library ": "LGPL", "lgpl ": "LGPL", "": "GPL", "gpl ": "GPL"}
THRESHOLD = 0.7
LICENCE_FILE = r"(?i)^(licen[sc]e|copying|notice)(\.\w+)?$"
_GAP = r"[^a-z0-9]+"
# A sentence ends at a line break, or at a full stop before white space.
_SENTENCE_END = r"[\r\n]+|(?<=[.!?;])\s+"


def _words(notice: str) -> list[str]:
    return [w for w in re.split(_GAP, notice.lower()) if w]


def _telling(vectors: list[dict[str, float]], threshold: float) -> list[str]:
    telling: set[str] = set()
    for vector in vectors:
        left_out = 0.0
        for word, weight in sorted(vector.items(), key=lambda w: w[1]):
            left_out += weight * weight
            if left_out >= threshold * threshold:
                telling.add(word)
    return sorted(telling)


def full_texts() -> dict[str, str]:
    """The full text of each licence that has one here, by SPDX identifier."""
    texts = {f.name.removesuffix(".txt"): f.read_text() for f in (resources.files(__package__) / "licence_texts").iterdir()}
    # The Affero licence differs from the GPL in its name and one section.
    texts["AGPL-3.0"] = re.sub("(?i)GNU General", "GNU Affero General", texts["GPL-3.0"])
    return texts


def _agrees(licence, text) -> F.Column:
    """Whether the words that tell ``licence`` from similar ones are in ``text``."""
    words = F.regexp_replace(F.lower(text), _GAP, " ")
    kinds = F.create_map(*(F.lit(x) for kind in _GNU_KINDS.items() for x in kind))
    version = F.regexp_extract(words, _GNU, 2)
    gnu = F.concat(kinds[F.regexp_extract(words, _GNU, 1)], F.lit("-"), F.when(version.contains(" "), F.translate(version, " ", ".")).otherwise(F.concat(version, F.lit(".0"))))
    agrees = F.when(licence.rlike("^[AL]?GPL-"), F.coalesce(gnu == licence, F.lit(False)))
    for name, pattern in TELLING.items():
        found = words.rlike(pattern)
        if name == "BSD-2-Clause":
            found &= ~words.rlike("endorse or promote|bsd 3 clause")
        agrees = agrees.when(licence == name, found)
    return agrees.otherwise(True)


def _header(text) -> F.Column:
    """The comment that a text starts with, or NULL."""
    start = F.ltrim(text)
    lines = F.split(start, "\n")
    code = F.array_position(F.transform(lines, lambda line: ~line.rlike(r"^\s*(#|//|--|;|%)")), True).cast("int")
    return (
        F.when(start.startswith("/*"), F.substring_index(start, "*/", 1))
        .when(start.startswith("<!--"), F.substring_index(start, "-->", 1))
        .when(start.rlike("^(#|//|--|;|%)"), F.array_join(F.when(code > 0, F.slice(lines, 1, code - 1)).otherwise(lines), "\n"))
    )


def whole_texts(files: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Licence files and header comments that are a licence's full text: ``path, licence, score``."""
    spark = files.sparkSession
    counts = {name: Counter(_words(text)) for name, text in full_texts().items()}
    used = Counter(w for words in counts.values() for w in words)
    weight = {w: math.log((len(counts) + 1) / n) for w, n in used.items()}
    terms = []
    for name, words in counts.items():
        norm = math.sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))
        terms += [(w, name, weight[w], n * weight[w] / norm) for w, n in words.items()]
    terms = spark.createDataFrame(terms, "word string, licence string, weight double, part double")
    is_licence = F.regexp_extract("path", r"([^/]*)$", 1).rlike(LICENCE_FILE)
    texts = stored(
        files.where(F.col("text").rlike("(?i)licen[sc]e|permission|redistribution"))
        .select("path", F.when(is_licence, F.col("text")).otherwise(_header(F.col("text"))).alias("whole"))
        .where(F.col("whole").rlike("(?i)licen[sc]e|permission|redistribution"))
        .withColumn("id", F.sha2("whole", 256)),
        "licence-texts",
    )
    different = texts.groupBy("id").agg(F.first("whole").alias("whole"))
    weights = terms.select("word", "weight").distinct()
    counted = (
        different.select("id", F.explode(F.split(F.lower("whole"), _GAP)).alias("word"))
        .where("word != ''")
        .groupBy("id", "word")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(weights), "word", "left")
        .withColumn("value", F.col("n") * F.coalesce("weight", F.lit(math.log(len(counts) + 1))))
    )
    norms = counted.groupBy("id").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    alike = (
        counted.join(F.broadcast(terms.drop("weight")), "word")
        .groupBy("id", "licence")
        .agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
        .join(norms, "id")
        .select("id", "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
        .where(F.col("score") >= threshold)
    )
    return texts.join(alike, "id").where(_agrees(F.col("licence"), F.col("whole"))).select("path", "licence", "score")


def notices(files: DataFrame, known: Mapping[str, Sequence[str]] = NOTICES, threshold: float = THRESHOLD) -> DataFrame:
    """The best notice in each file that has one: ``path, licence, score``.

    The score is the cosine, at least ``threshold``; ties go to the first identifier.
    """
    spark = files.sparkSession
    texts = [(name, Counter(_words(n))) for name, each in known.items() for n in each]
    vocabulary = sorted({w for _, words in texts for w in words})
    all_words = F.split(F.lower("text"), _GAP)
    used = files.select(F.explode(F.array_intersect(all_words, F.array(*map(F.lit, vocabulary)))).alias("word"))
    seen = {r[0]: r[1] for r in used.groupBy("word").count().collect()}
    total = files.count()
    weight = {w: math.log((total + 1) / (seen.get(w, 0) + 1)) + 1 for w in vocabulary}
    rarest = math.log(total + 1) + 1

    vectors = []
    for _, words in texts:
        norm = math.sqrt(sum((n * weight[w]) ** 2 for w, n in words.items()))
        vectors.append({w: n * weight[w] / norm for w, n in words.items()})
    terms = spark.createDataFrame(
        [(w, i, texts[i][0], v) for i, vector in enumerate(vectors) for w, v in vector.items()],
        "word string, notice int, licence string, part double",
    )
    weights = spark.createDataFrame(list(weight.items()), "word string, weight double")
    pattern = r"(?i)(?<![a-z0-9])(" + "|".join(_telling(vectors, threshold)) + ")(?![a-z0-9])"

    sentences = stored(
        files.where(F.col("text").rlike(pattern))
        .select("path", F.explode(F.split("text", _SENTENCE_END)).alias("sentence"))
        .where(F.col("sentence").rlike(pattern)),
        "licence-sentences",
    )
    # Each different sentence is compared once, however many files hold it.
    different = sentences.select("sentence").distinct()
    counted = (
        different.select("sentence", F.explode(F.split(F.lower("sentence"), _GAP)).alias("word"))
        .where("word != ''")
        .groupBy("sentence", "word")
        .agg(F.count("*").alias("n"))
        .join(F.broadcast(weights), "word", "left")
        .withColumn("value", F.col("n") * F.coalesce("weight", F.lit(rarest)))
    )
    norms = counted.groupBy("sentence").agg(F.sqrt(F.sum(F.col("value") * F.col("value"))).alias("norm"))
    matched = (
        counted.join(F.broadcast(terms), "word")
        .groupBy("sentence", "notice", "licence")
        .agg(F.sum(F.col("value") * F.col("part")).alias("dot"))
        .join(norms, "sentence")
        .select("sentence", "licence", F.round(F.col("dot") / F.col("norm"), 9).alias("score"))
        .where((F.col("score") >= threshold) & _agrees(F.col("licence"), F.col("sentence")))
    )
    found = (
        sentences.join(matched, "sentence")
        .select("path", "licence", "score", F.lit(1).alias("part"))
        .unionByName(whole_texts(files, threshold).withColumn("part", F.lit(0)))
    )
    return (
        found.groupBy("path")
        .agg(F.min(F.struct("part", (-F.col("score")).alias("minus"), "licence")).alias("best"))
        .select("path", "best.licence", (-F.col("best.minus")).alias("score"))
    )


def folder(path) -> F.Column:
    """The folder of a path, without a final slash; '' for the top."""
    return F.regexp_replace(path, r"/?[^/]*$", "")


def file_licences(
    files: DataFrame, known: Mapping[str, Sequence[str]] = NOTICES, threshold: float = THRESHOLD
) -> DataFrame:
    """``path, licence, score, inherited_from`` for every row of ``files`` (``path, text``).

    ``inherited_from`` is the licence file's folder, or NULL for a notice of the
    file's own. Files without either have NULL in all three. A folder with several
    licence files uses the one that matches best. A NULL path inherits nothing.
    """
    own = notices(files.where("path is not null"), known, threshold)
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    granted = (
        own.where(name.rlike(LICENCE_FILE))
        .groupBy(folder(F.col("path")).alias("above"))
        .agg(F.min(F.struct((-F.col("score")).alias("minus"), "licence")).alias("grant"))
    )
    # Each different folder looks upwards once.
    folders = files.select(folder(F.col("path")).alias("folder")).where("folder is not null").distinct()
    steps = F.split("folder", "/")
    above = F.transform(F.sequence(F.lit(0), F.size(steps)), lambda n: F.concat_ws("/", F.slice(steps, 1, n)))
    nearest = (
        folders.select("folder", F.explode(F.array_distinct(above)).alias("above"))
        .join(granted, "above")
        .groupBy("folder")
        .agg(F.max(F.struct(F.length("above").alias("near"), "above", "grant")).alias("from"))
    )
    return (
        files.select("path", folder(F.col("path")).alias("folder"))
        .join(own, "path", "left")
        .join(nearest, "folder", "left")
        .select(
            "path",
            F.coalesce("licence", "from.grant.licence").alias("licence"),
            F.coalesce("score", -F.col("from.grant.minus")).alias("score"),
            F.when(F.col("licence").isNull(), F.col("from.above")).alias("inherited_from"),
        )
    )
