"""Fingerprints from Lempel-Ziv phrases: texts that compress alike look alike.

Each text is parsed the way an LZ78 compressor does it, over words: the parser
takes the longest known phrase plus one more word and remembers that as a new
phrase. Texts that share passages build the same phrases. The fingerprint keeps
the ``SIZE`` smallest hashes of the phrase set, and two fingerprints estimate the
overlap of the two sets (exactly, when both have at most ``SIZE`` phrases).

Scripts that put no space between words (Chinese, Japanese, Thai and the like) and runs
of over ``LONGEST_WORD`` characters without white space are parsed character by
character, so that an edit only changes the phrases near it.

Equal texts have equal fingerprints. White space only separates words. A NULL or empty text has the empty fingerprint, which is wholly like another empty
one and unlike any other.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql.functions import pandas_udf
from pyspark.sql.types import DoubleType, StringType

SIZE = 64
LONGEST_WORD = 64
# Thai, Lao, Tibetan, Burmese, Khmer, kana, bopomofo and Chinese characters.
_UNSPACED = "\u0e00-\u109f\u1780-\u17ff\u3005-\u3007\u3040-\u312f\u31a0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
_ANY_UNSPACED = re.compile(f"[{_UNSPACED}]")
_UNITS = re.compile(f"[{_UNSPACED}]|[^{_UNSPACED}]+")


def _units(text: str) -> list[str]:
    """The words of a text, and the characters of what isn't in words."""
    words = text.split()
    if not text.isascii() and _ANY_UNSPACED.search(text):
        words = [unit for word in words for unit in _UNITS.findall(word)]
    if max(map(len, words), default=0) <= LONGEST_WORD:
        return words
    return [unit for word in words for unit in (word if len(word) > LONGEST_WORD else (word,))]


def phrases(text: str) -> set[str]:
    """The phrases an LZ78 parse of the text adds to its dictionary."""
    known: set[str] = set()
    add = known.add
    phrase = ""
    for unit in _units(text):
        phrase = f"{phrase} {unit}"
        if phrase not in known:
            add(phrase)
            phrase = ""
    return known  # a last phrase that is already known adds nothing


def _smallest(hashes: np.ndarray) -> str:
    if len(hashes) > SIZE:
        hashes = np.partition(hashes, SIZE - 1)[:SIZE]
    return np.unique((hashes >> np.uint64(32)).astype(">u4")).tobytes().hex()


def signatures(texts: pd.Series) -> list[str]:
    """Fingerprints of many texts; their phrases are hashed together."""
    found = [phrases(t) if t else set() for t in texts]
    flat = np.empty(sum(map(len, found)), dtype=object)
    ends = np.cumsum([0, *map(len, found)])
    for known, start, end in zip(found, ends, ends[1:]):
        flat[start:end] = list(known)
    hashes = pd.util.hash_array(flat, categorize=False) if len(flat) else np.empty(0, "u8")
    return [_smallest(hashes[start:end]) for start, end in zip(ends, ends[1:])]


@pandas_udf(StringType())
def fingerprint(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Fingerprint of each text, as hexadecimal digits."""
    for texts in batches:
        parts = [signatures(texts[i : i + 500]) for i in range(0, len(texts), 500)]
        yield pd.Series([s for part in parts for s in part], dtype=object)


def overlap(one: str, other: str) -> float:
    """Estimated share of phrases that two fingerprints have in common, 0 to 1."""
    if one == other:
        return 1.0
    a, b = (np.frombuffer(bytes.fromhex(x), ">u4") for x in (one, other))
    both = np.union1d(a, b)[:SIZE]
    return float((np.isin(both, a) & np.isin(both, b)).mean())


@pandas_udf(DoubleType())
def likeness(one: pd.Series, other: pd.Series) -> pd.Series:
    """How alike two fingerprints are, 0 to 1."""
    return pd.Series([overlap(a or "", b or "") for a, b in zip(one, other)], dtype="float64")
