"""SentencePiece encoding and decoding for merge-type vocabularies.

A text is cut into segments that no piece of the vocabulary crosses (a word
with the white space before it).  Each distinct segment is encoded once: an
agenda holds the adjacent symbol pairs that form a piece, best score first and
leftmost among equals; the best pair is merged and its new neighbours join the
agenda, until no pair is left.  Symbols outside the vocabulary become bytes.
Each batch checks its new segments against the sentencepiece library, and
stops the job if one differs.
"""

from __future__ import annotations

import heapq
import re
from array import array
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.llm.texts import byte_slices, documents, tokenizer_file

SPACE = "▁"
_RUNS = re.compile(r" +[^ \n]*|\n[^ \n]*")


def segments(text: str) -> list[str]:
    """Cut a text before each run of spaces and each line break.

    A segment stands for itself if it starts with a line break, and else for a
    space and itself.  Joined, the segments give a space and the text.
    """
    if SPACE in text:
        text = text.replace(SPACE, " ")
    if not text:
        return []
    if "  " in text or text[0] == " ":
        return [s[1:] if s[0] == " " else s for s in _RUNS.findall(" " + text)]
    return text.replace("\n", " \n").split(" ")


def surface(segment: str) -> str:
    """What a segment stands for, with spaces as the vocabulary writes them."""
    return segment if segment[:1] == "\n" else SPACE + segment.replace(" ", SPACE)


class MergeEncoder:
    """Encodes texts with a merge-type vocabulary; remembers up to ``remember`` segments."""

    def __init__(self, model: bytes, remember: int = 400_000):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        n = self.library.get_piece_size()
        kinds = (self.library.is_control, self.library.is_unknown, self.library.is_byte, self.library.is_unused)
        self.pieces = {
            self.library.id_to_piece(i): (-self.library.get_score(i), i)
            for i in range(n)
            if not any(kind(i) for kind in kinds)
        }
        if any("\n" in p or re.search(f"[^{SPACE}]{SPACE}", p) for p in self.pieces):
            raise ValueError("pieces of this vocabulary cross words; segments can't be encoded apart")
        self.joined = {p[i : i + 2] for p in self.pieces for i in range(len(p) - 1)}
        self.bytes = [self.library.piece_to_id(f"<0x{b:02X}>") for b in range(256)]
        self.remember = remember
        self.known: dict[str, bytes] = {}  # ids as 32-bit integers
        self._tabulate()

    def _tabulate(self) -> None:
        """Tables for words: the piece of each letter (-1: none), and all merges, best score first."""
        self.letters = np.full(1 << 16, -1, np.int64)
        for p, (_, i) in self.pieces.items():
            if len(p) == 1 and ord(p) < len(self.letters) - 1:
                self.letters[ord(p)] = i
        ranked = sorted((cost, i, p) for p, (cost, i) in self.pieces.items() if len(p) > 1)
        self.never, self.merged = len(ranked), np.array([i for _, i, _ in ranked], np.int64)
        splits = ((p[:k], p[k:], rank) for rank, (_, _, p) in enumerate(ranked) for k in range(1, len(p)))
        pairs = sorted((self.pieces[a][1] << 32 | self.pieces[b][1], rank) for a, b, rank in splits if a in self.pieces and b in self.pieces)
        self.pairs, self.pair_rank = np.array(pairs, np.int64).reshape(-1, 2).T.copy()

    def merge(self, text: str) -> bytes:
        """Piece ids of one segment, by a heap as agenda; for long segments and rare characters."""
        pieces, symbols, n = self.pieces, list(text), len(text)
        after, before = list(range(1, n + 1)), list(range(-1, n - 1))
        agenda: list[tuple[float, int, str]] = []

        def plan(i: int, j: int) -> None:
            if i >= 0 and j < n and (pair := symbols[i] + symbols[j]) in pieces:
                heapq.heappush(agenda, (pieces[pair][0], i, pair))

        for i in range(n - 1):
            plan(i, i + 1)
        while agenda:
            _, i, pair = heapq.heappop(agenda)
            j = after[i]
            if not symbols[i] or j >= n or symbols[i] + symbols[j] != pair:
                continue  # one of the two has been merged since
            symbols[i], symbols[j], after[i] = pair, "", after[j]
            if after[i] < n:
                before[after[i]] = i
            plan(i, after[i])
            plan(before[i], i)
        return b"".join(self.symbol_ids(s) for s in symbols if s)

    def symbol_ids(self, symbol: str) -> bytes:
        return array("i", [self.pieces[symbol][1]] if symbol in self.pieces else [self.bytes[b] for b in symbol.encode()]).tobytes()

    def scores(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Index in the table of merges of each pair of pieces, best score first; ``never`` if they don't merge."""
        pair = left << 32 | right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_rank[at], self.never)

    def merge_equal(self, symbols: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Encode words of one length together: a row of pieces and an agenda for each word.

        Each step merges the best pair of every word that has one, so all rows
        keep one length.  Yields the numbers of the words that are done, and their ids.
        """
        words, agenda = np.arange(len(symbols)), self.scores(symbols[:, :-1], symbols[:, 1:])
        while len(words) and agenda.shape[1]:
            at = agenda.argmin(axis=1)
            best = agenda[np.arange(len(words)), at]
            done = best == self.never
            if done.any():
                yield words[done], symbols[done]
                words, symbols, agenda, at, best = (x[~done] for x in (words, symbols, agenda, at, best))
                if not len(words):
                    return
            n, rows = len(words), np.arange(len(words))
            symbols[rows, at] = self.merged[best]
            kept = np.ones(symbols.shape, bool)
            kept[rows, at + 1] = False
            symbols = symbols[kept].reshape(n, -1)
            agenda = agenda[kept[:, 1:]].reshape(n, -1)  # without the pair that has merged
            for side in (0, 1):  # the new piece with the one before it, and with the one after it
                near = rows[(at > 0) if side == 0 else (at < agenda.shape[1])]
                i = at[near] - 1 + side
                agenda[near, i] = self.scores(symbols[near, i], symbols[near, i + 1])
        yield words, symbols

    def merge_all(self, texts: list[str]) -> list[bytes]:
        """Piece ids of many segments."""
        out = [b""] * len(texts)
        by_length: dict[int, list[int]] = {}
        for i, text in enumerate(texts):
            by_length.setdefault(len(text), []).append(i)
        for length, some in by_length.items():
            if length <= 32:
                joined = "".join([texts[i] for i in some]).encode("utf-32-le", "surrogatepass")
                codes = np.frombuffer(joined, "<u4").reshape(-1, length)
                symbols = self.letters[np.minimum(codes, len(self.letters) - 1)]
                # Runs of spaces have pieces with equal scores, which the table can't order.
                plain = (symbols >= 0).all(axis=1) & (codes[:, 1:] != ord(SPACE)).all(axis=1)
                numbers = np.array(some)[plain]
                for rows, ids in self.merge_equal(symbols[plain]):
                    raw, width = ids.astype(np.int32).tobytes(), 4 * ids.shape[1]
                    for row, i in enumerate(numbers[rows].tolist()):
                        out[i] = raw[row * width : (row + 1) * width]
                some = np.array(some)[~plain].tolist()
            for i in some:
                out[i] = self.merge(texts[i])
        return out

    def apart(self, segment: str) -> bool:
        """Whether no piece joins the last character to the one before, as with most punctuation."""
        return len(segment) > 1 and segment[-2] != "\n" and surface(segment)[-2:] not in self.joined

    def learn(self, new: list[str]) -> None:
        """Encode new segments, and check them against the library."""
        ends = [s for s in new if self.apart(s)]
        whole = list({*new}.difference(ends).union(s[:-1] for s in ends).difference(self.known))
        # The library puts a space before each text; a line break after it stays apart from it.
        for segment, ids, right in zip(whole, self.merge_all([surface(s) for s in whole]), self.library.encode(whole, num_threads=1), strict=True):
            if segment and ids != array("i", right[1:] if segment[0] == "\n" else right).tobytes():
                raise ValueError(f"{segment!r} gives {array('i', ids)}, and {right} in the library")
            self.known[segment] = ids
        for segment in ends:
            self.known[segment] = self.known[segment[:-1]] + self.symbol_ids(segment[-1])

    def encode_all(self, texts: list[str]) -> Iterator[np.ndarray]:
        """The ids of each text."""
        cut = [segments(t) for t in texts]
        if len(self.known) > self.remember:
            self.known.clear()
        self.learn([s for s in set(chain.from_iterable(cut)) if s not in self.known])
        for parts in cut:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, parts)), np.int32)


def encode(docs: DataFrame, model: bytes, with_decoded: bool = False) -> DataFrame:
    """``docs`` with ``ids``, the piece ids of each text, in place of ``text``.

    There are no begin or end ids; null and empty texts have none.  With
    ``with_decoded``, the text that the ids decode to follows.  Batches are
    encoded and returned in parts of about a million bytes of text.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = MergeEncoder(model)
        for batch in batches:
            for start, n in byte_slices(batch["text"]):
                part = batch.slice(start, n)
                ids = list(encoder.encode_all([t or "" for t in part["text"].to_pylist()]))
                ends = np.cumsum([0, *map(len, ids)]).astype(np.int32)
                new = {"ids": pa.ListArray.from_arrays(ends, np.concatenate(ids))}
                if with_decoded:
                    new["decoded"] = pa.array([encoder.library.decode(i.tolist()) if len(i) else "" for i in ids], pa.string())
                yield pa.RecordBatch.from_pydict({k: part[k] for k in part.schema.names if k != "text"} | new)

    schema = docs.drop("text").schema.add("ids", T.ArrayType(T.IntegerType()))
    return docs.mapInArrow(coded, schema.add("decoded", "string") if with_decoded else schema)


def decode(ids: Column | str, model: bytes) -> Column:
    """The text of each list of piece ids."""

    @F.pandas_udf("string")
    def text(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        for batch in batches:
            yield pd.Series([library.decode(i.tolist()) if i is not None and len(i) else "" for i in batch], dtype=object)

    return text(ids)


def encoded_documents(docs: DataFrame, model: bytes) -> DataFrame:
    """Per document its number of tokens, and digests of its ids and of the text decoded from them.

    Null and empty texts have no tokens; repeated rows give repeated results.
    """
    return encode(docs.select("doc_id", "text"), model, with_decoded=True).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join("ids", ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def piece_digests(spark: SparkSession, base: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """``encoded_documents`` of the documents table with a public 32,000-piece vocabulary."""
    return encoded_documents(documents(spark, base), tokenizer_file(model_file))
