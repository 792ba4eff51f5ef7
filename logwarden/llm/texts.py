"""Helpers shared by the text operators: batches of texts and hashes of words."""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

#: The separators between words: space and the control characters 9 to 13.
WORD = "[^\\x20\\x09-\\x0D]+"
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True

_rng = np.random.default_rng(20240229)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_START = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD6E8FEB86659FD93
_BASE_INVERSE = pow(_BASE, -1, 2**64)


def documents(spark: SparkSession, base: str) -> DataFrame:
    """The documents table of a data folder."""
    return spark.read.parquet(os.path.join(base, "documents.parquet"))


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """A public vocabulary file; ``folder`` defaults to the variable TOKENIZER_DIR."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def in_chunks(texts: Iterable, limit: int = 1_000_000) -> Iterator[list[str]]:
    """Consecutive texts in lists of about ``limit`` characters; nulls become empty texts.

    Bounds the word lists that a task holds at once; one longer text is a list of its own.
    """
    held, size = [], 0
    for text in texts:
        text = text if isinstance(text, str) else ""
        if held and size + len(text) > limit:
            yield held
            held, size = [], 0
        held.append(text)
        size += len(text)
    if held:
        yield held


def byte_slices(texts: pa.Array, limit: int = 1_000_000) -> Iterator[tuple[int, int]]:
    """Start and length of consecutive parts of an Arrow column with about ``limit`` bytes each, one text at least."""
    sizes = pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
    part = np.cumsum(sizes, dtype=np.int64) // limit
    starts = np.flatnonzero(np.diff(part, prepend=-1))
    yield from zip(starts.tolist(), np.diff(starts, append=len(sizes)).tolist(), strict=True)


def normalized(text):
    """``text`` with every run of separators replaced by one space; null counts as empty."""
    runs = "[\\x09-\\x0D][\\x20\\x09-\\x0D]*|\\x20[\\x20\\x09-\\x0D]+"
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly, so that any of their bits can be compared."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class ShingleHasher:
    """64-bit hashes of all runs of ``width`` words of a text, without making the words.

    The bytes of a text (without separators) are the digits of a polynomial
    modulo 2^64; differences of its prefix sums give the hash of any run of
    words.  A text with fewer words than ``width`` is one run.
    """

    def __init__(self, width: int = 5):
        self.width = width
        self._powers = self._inverse = np.ones(1, np.uint64)

    def _grow(self, n: int) -> None:
        if n > len(self._powers):
            n = max(n, 2 * len(self._powers))
            steps = np.full(n, _BASE, np.uint64)
            steps[0] = 1
            self._powers = np.multiply.accumulate(steps)
            steps[1:] = _BASE_INVERSE
            self._inverse = np.multiply.accumulate(steps)

    def __call__(self, text: str) -> np.ndarray:
        return self.spans(text.encode("utf-8", "surrogatepass"))[0]

    def spans(self, data: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Hashes of the runs; byte positions where each word starts and ends."""
        raw = np.frombuffer(data, np.uint8)
        solid = ~_SPACE[raw]
        edge = np.diff(solid.view(np.int8), prepend=np.int8(0), append=np.int8(0))
        starts, ends = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
        if not len(starts):
            return np.empty(0, np.uint64), starts, ends
        digits = _BYTE[raw[solid]]
        first = np.zeros(len(starts) + 1, np.int64)  # of each word, among the digits
        np.cumsum(ends - starts, out=first[1:])
        digits[first[:-1]] ^= _START
        self._grow(len(digits) + 1)
        sums = np.zeros(len(digits) + 1, np.uint64)
        np.cumsum(digits * self._powers[: len(digits)], out=sums[1:])
        width = min(self.width, len(starts))
        low, high = first[: len(starts) - width + 1], first[width:]
        return mix((sums[high] - sums[low]) * self._inverse[low]), starts, ends
