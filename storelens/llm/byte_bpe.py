"""Byte-level BPE: texts to token ids and back to the exact bytes.

The ids come from the tiktoken library with a local rank file. Ids travel as
one binary value per text (little-endian unsigned 32-bit integers), a quarter
of the size of a list of longs and ready to be written to a training shard.

Long texts are cut before they reach the library, at places where the split
pattern always ends a match, so the ids equal those of the whole text:

* before white space that follows something else;
* around a very long run of white space, whose own match is known (the run, or
  the run without its last character when other text follows). The library's
  pattern matcher overflows its stack on such runs.

Defined results: a NULL text gives NULL ids, an empty text gives empty ids.
"""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import pandas_udf

from storelens.llm.storage import small_batches

SPLIT_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)

# The characters that \s matches in the split pattern (Unicode White_Space).
_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
_BOUNDARY = re.compile(f"(?<=[^{_SPACE}])[{_SPACE}]")
_LONG_RUN = re.compile(f"[{_SPACE}]{{50000,}}")

CHUNK_CHARS = 100_000


class Codec:
    """Encodes and decodes whole texts with one rank file's vocabulary."""

    def __init__(self, rank_lines: bytes, pattern: str = SPLIT_PATTERN):
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in (line.split() for line in rank_lines.splitlines() if line)
        }
        self._split = tiktoken.Encoding(
            "ranks", pat_str=pattern, mergeable_ranks=ranks, special_tokens={}
        )
        self._whole = tiktoken.Encoding(
            "ranks-whole", pat_str=r"[\s\S]+", mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str) -> list[int]:
        if len(text) <= CHUNK_CHARS:
            return self._split.encode_ordinary(text)
        ids: list[int] = []
        start = 0
        for run in _LONG_RUN.finditer(text):
            end = run.end() if run.end() == len(text) else run.end() - 1
            ids += self._encode_chunks(text, start, run.start())
            ids += self._whole.encode_ordinary(text[run.start() : end])
            start = end
        return ids + self._encode_chunks(text, start, len(text))

    def _encode_chunks(self, text: str, start: int, stop: int) -> list[int]:
        ids: list[int] = []
        while start < stop:
            cut = _BOUNDARY.search(text, start + CHUNK_CHARS, stop)
            end = cut.start() if cut else stop
            ids += self._split.encode_ordinary(text[start:end])
            start = end
        return ids

    def decode(self, ids: list[int]) -> bytes:
        return self._split.decode_bytes(ids)


@lru_cache(maxsize=2)
def _codec(rank_lines: bytes) -> Codec:
    return Codec(rank_lines)


class ByteBpe:
    """Column functions for one rank file.

    The file is read once by the driver program and shipped to the tasks as a
    broadcast; it is a vocabulary of fixed size (under 1 MB for 50,000 ranks).
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        small_batches(spark)
        with open(rank_file, "rb") as lines:
            shared = spark.sparkContext.broadcast(lines.read())

        @pandas_udf("binary")
        def encode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared.value)
            for texts in batches:
                yield texts.map(
                    lambda t: None if t is None else np.array(codec.encode(t), "<u4").tobytes()
                )

        @pandas_udf("binary")
        def decode(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            codec = _codec(shared.value)
            for values in batches:
                yield values.map(
                    lambda v: None if v is None else codec.decode(np.frombuffer(v, "<u4").tolist())
                )

        self._encode, self._decode = encode, decode

    def encode(self, text: Column) -> Column:
        """Token ids of each text, as little-endian unsigned 32-bit integers."""
        return self._encode(text)

    def decode(self, ids: Column) -> Column:
        """The exact bytes that ``ids`` stand for, which need not be valid UTF-8."""
        return self._decode(ids)
