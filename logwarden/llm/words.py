"""Words of whole Arrow columns of text, found in their bytes without a Python string for each.

A text's ASCII letters count in lower case.  Bytes from 128 on always belong to
words, so the tables below need to name ASCII characters only.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from logwarden.llm.texts import mix

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0xD6E8FEB86659FD93)


def byte_set(characters: str) -> np.ndarray:
    """A table that is true for the given ASCII characters."""
    table = np.zeros(256, bool)
    table[[ord(c) for c in characters]] = True
    return table


#: Everything in ASCII but digits and letters.
SYMBOLS = byte_set("".join(c for c in map(chr, range(128)) if not c.isalnum()))
#: The same words as a regular expression, for text in lower case.
ALPHANUMERIC = "[^\\x00-\\x2F\\x3A-\\x60\\x7B-\\x7F]+"


@dataclass
class Words:
    """The words of several texts, in order."""

    distinct: pa.Array  # different words
    ids: np.ndarray  # of each word, among the different ones
    row: np.ndarray  # the text that holds each word
    start: np.ndarray  # first byte of each word in its text
    end: np.ndarray  # the byte after it
    piece: np.ndarray  # equal for words with nothing but separators between them

    def runs(self, width: int) -> np.ndarray:
        """Where ``width`` words of one piece begin."""
        last = len(self.ids) - width + 1
        return np.flatnonzero(self.piece[width - 1 :] == self.piece[:last]) if last > 0 else np.empty(0, np.int64)

    def phrases(self, at: np.ndarray, width: int) -> pa.Array:
        """The runs of ``width`` words that begin at ``at``, joined by spaces."""
        return pc.binary_join_element_wise(*[self.distinct.take(pa.array(self.ids[at + k])) for k in range(width)], " ")

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        ends = np.frombuffer(self.distinct.buffers()[1], np.int32)[: len(self.distinct) + 1].astype(np.int64)
        letters = np.frombuffer(self.distinct.buffers()[2], np.uint8, ends[-1])
        place = np.arange(len(letters)) - np.repeat(ends[:-1], np.diff(ends))
        return mix(np.add.reduceat(mix((place << 8 | letters).astype(np.uint64) + _STEP), ends[:-1]))[self.ids]


def run_hashes(words: np.ndarray, width: int) -> np.ndarray:
    """Hashes of all runs of ``width`` words, from the hashes of the words."""
    n = max(len(words) - width + 1, 0)
    total = words[:n].copy()
    for k in range(1, width):
        total = total * _STEP + words[k : k + n]
    return mix(total)


def split_words(texts: pa.Array, separators: np.ndarray, breaks: np.ndarray | None = None) -> Words | None:
    """Words between the ``separators``; ``breaks`` also end a piece. None where no text has a word; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    if not len(texts):
        return None
    bounds = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[bounds[0] : bounds[-1]]
    bounds = bounds - bounds[0]
    inside = ~(separators if breaks is None else separators | breaks)[data]
    if not inside.any():
        return None
    cuts = bounds[(bounds > 0) & (bounds < len(data))]
    edge = np.diff(inside.view(np.int8), prepend=np.int8(0), append=np.int8(0))
    touching = cuts[inside[cuts] & inside[cuts - 1]]  # words of two texts with nothing between them
    start = np.sort(np.concatenate([np.flatnonzero(edge == 1), np.unique(touching)]))
    end = np.sort(np.concatenate([np.flatnonzero(edge == -1), np.unique(touching)]))
    row = np.repeat(np.arange(len(texts)), np.diff(np.searchsorted(start, bounds)))
    piece = row
    if breaks is not None:
        piece = np.cumsum(breaks[data], dtype=np.int32)[start] + row
    ends = np.zeros(len(start) + 1, np.int32)
    np.cumsum(end - start, out=ends[1:])
    words = pa.Array.from_buffers(pa.string(), len(start), [None, pa.py_buffer(ends), pa.py_buffer(_LOWER[data[inside]])])
    coded = words.dictionary_encode()
    return Words(coded.dictionary, coded.indices.to_numpy(), row, start - bounds[row], end - bounds[row], piece)
