"""Hashes of words and word runs of many texts at once, with numpy.

Words are the bytes between ASCII white space, with A-Z read as a-z. A word's hash
is a polynomial of random values for its bytes, modulo 2^64, so one running sum over
a buffer gives the hashes of all its words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np

_RANDOM = np.random.default_rng(7)
_BYTE = _RANDOM.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BYTE[65:91] = _BYTE[97:123]
_GAP = np.zeros(256, dtype=bool)
_GAP[[9, 10, 11, 12, 13, 32]] = True

# A number from 1 to 63 for the last byte of a word: 26 for letters, the rest shared.
_ENDING = np.array([b - 96 if 97 <= b <= 122 else 27 + b % 37 for b in range(256)], dtype=np.uint64)
_ENDING[65:91] = _ENDING[97:123]
ENDINGS = 64

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 2**64)
_PLACE = _RANDOM.integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BUFFER = 1 << 20


def _powers(factor: int, n: int) -> np.ndarray:
    steps = np.full(n, factor, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_UP, _DOWN = _powers(_FACTOR, BUFFER + 1), _powers(_INVERSE, BUFFER + 1)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the differences between hashes over all 64 bits."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _buffer_words(buffer: bytes) -> tuple[np.ndarray, np.ndarray]:
    """Hash and start of each word of a buffer; the last six bits tell its ending."""
    data = np.frombuffer(buffer, np.uint8)
    gap = _GAP[data]
    edge = np.flatnonzero(np.diff(gap, prepend=True, append=True))
    starts, ends = edge[::2], edge[1::2]
    up = _UP if len(data) <= BUFFER else _powers(_FACTOR, len(data))
    down = _DOWN if len(data) <= BUFFER else _powers(_INVERSE, len(data))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(_BYTE[data] * up[: len(data)], dtype=np.uint64)])
    hashes = mixed((sums[ends] - sums[starts]) * down[starts])
    return hashes & ~np.uint64(ENDINGS - 1) | _ENDING[data[ends - 1]], starts


def _pieces(text: bytes) -> Iterator[bytes]:
    """A long text cut at white space."""
    start = 0
    while len(text) - start > BUFFER:
        cut = max(text.rfind(c, start, start + BUFFER) for c in (b" ", b"\n", b"\t", b"\r"))
        if cut <= start:  # one word fills the buffer
            cuts = [c for c in (text.find(x, start + BUFFER) for x in (b" ", b"\n", b"\t", b"\r")) if c >= 0]
            if not cuts:
                break
            cut = min(cuts)
        yield text[start:cut]
        start = cut + 1
    yield text[start:]


def word_hashes(texts: Iterable[str | None]) -> Iterator[np.ndarray]:
    """The hashes of each text's words, in order. NULL reads as an empty text."""
    held: list[bytes] = []
    size = 0
    for text in texts:
        data = (text or "").encode("utf-8", "surrogatepass")
        if size + len(data) + 1 > BUFFER:
            yield from _held_words(held)
            held, size = [], 0
        if len(data) >= BUFFER:
            parts = [_buffer_words(piece)[0] for piece in _pieces(data) if piece]
            yield np.concatenate(parts) if parts else np.empty(0, np.uint64)
        else:
            held.append(data)
            size += len(data) + 1
    yield from _held_words(held)


def _held_words(held: list[bytes]) -> Iterator[np.ndarray]:
    if held:
        hashes, starts = _buffer_words(b" ".join(held) + b" ")
        ends = np.cumsum([len(d) + 1 for d in held])
        yield from np.split(hashes, np.searchsorted(starts, ends[:-1]))


def run_hashes(words: np.ndarray, length: int) -> np.ndarray:
    """Hashes of all runs of ``length`` words; of all words as one run, if there are fewer."""
    if not len(words):
        return words
    length = min(length, len(words))
    n = len(words) - length + 1
    total = np.full(n, length, dtype=np.uint64)
    for i in range(length):
        total += words[i : i + n] * _PLACE[i]
    return mixed(total)
