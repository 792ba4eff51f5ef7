"""Language identification by unigram pieces, summed over all segmentations.

Every language has a probability for each piece of a fixed public vocabulary.
The probability of a word is the sum over all ways to cut it into pieces, found
by a forward pass over its letters; a text's score is the product over its
words.  The probabilities come from labelled texts by expectation
maximization, which counts each piece by its share of all segmentations.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import chain

import numpy as np
import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.pieces import SPACE
from logwarden.llm.texts import documents, in_chunks, tokenizer_file
from logwarden.session import materialize

#: Runs of letters; longer runs are cut, so that no product of probabilities vanishes.
_WORDS = re.compile(r"[^\W\d_]{1,24}")
UNDETERMINED = "und"


def words(text: str) -> list[str]:
    found = _WORDS.findall(text.lower())
    if all(map(str.isalpha, found)):
        return found
    # The pattern also lets number signs through, such as fractions and circled digits.
    return [part for word in found for part in "".join(c if c.isalpha() else " " for c in word).split()]


_BASE, _SPREAD = np.uint64(0xD6E8FEB86659FD93), np.uint64(0x9E3779B97F4A7C15)


def _hashes(codes: np.ndarray) -> Iterator[np.ndarray]:
    """Of each row's first letter, first two, and so on."""
    held = np.zeros(len(codes), np.uint64)
    for letter in codes.T:
        held = held * _BASE + letter
        yield held


def _letters(equally_long: list[str]) -> np.ndarray:
    """One row of code points for each word."""
    joined = "".join(equally_long).encode("utf-32-le", "surrogatepass")
    return np.frombuffer(joined, "<u4").reshape(len(equally_long), -1).astype(np.uint64)


class LanguageModel:
    """Piece probabilities by language, and the sums over all segmentations of words.

    ``probabilities`` has one row per piece and one column per language.  A
    letter that is no piece has the probability ``unknown`` in every language.
    """

    def __init__(self, languages: list[str], pieces: list[str], probabilities: np.ndarray, unknown: float = 1e-8):
        self.languages, self.pieces, self.unknown = languages, pieces, unknown
        self.longest = max(map(len, pieces), default=1)
        keys = np.array([[*_hashes(_letters([p]))][-1][0] for p in pieces], np.uint64)
        order = np.argsort(keys)
        self.order, self.keys, self.probabilities = order, keys[order], probabilities[order]
        self.seen = np.zeros(1 << 20, bool)  # says quickly that most runs of letters are no piece
        self.seen[(self.keys * _SPREAD) >> np.uint64(44)] = True

    def forward(self, codes: np.ndarray) -> tuple[np.ndarray, list[tuple]]:
        """Sums up to each letter (letter, word, language), and where pieces lie: start, end, words, pieces."""
        n = codes.shape[1]
        sums = np.zeros((n + 1, len(codes), len(self.languages)))
        sums[0] = 1
        found = []
        for start in range(n):
            sums[start + 1] += self.unknown * sums[start]
            for end, held in enumerate(_hashes(codes[:, start : start + self.longest]), start + 1):
                rows = np.flatnonzero(self.seen[(held * _SPREAD) >> np.uint64(44)])
                at = np.minimum(np.searchsorted(self.keys, held[rows]), len(self.keys) - 1)
                right = self.keys[at] == held[rows]
                rows, at = rows[right], at[right]
                if len(rows):
                    sums[end, rows] += sums[start, rows] * self.probabilities[at]
                    found.append((start, end, rows, at))
        return sums, found

    def blocks(self, distinct: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        """Words of equal length, with their letters and the space before them."""
        by_length: dict[int, list[str]] = {}
        for word in distinct:
            by_length.setdefault(len(word), []).append(word)
        for same in by_length.values():
            for at in range(0, len(same), 20_000):
                some = same[at : at + 20_000]
                yield some, _letters([SPACE + w for w in some])

    def log_probabilities(self, distinct: Iterable[str]) -> Iterator[tuple[list[str], np.ndarray]]:
        for some, codes in self.blocks(distinct):
            yield some, np.log(self.forward(codes)[0][-1])

    def expected(self, counts: dict[str, np.ndarray]) -> np.ndarray:
        """Expected uses of each piece in words that occur ``counts`` times in each language."""
        uses = np.zeros_like(self.probabilities)
        for some, codes in self.blocks(counts):
            sums, found = self.forward(codes)
            after = np.zeros_like(sums)
            after[-1] = np.array([counts[w] for w in some]) / sums[-1]
            at_start = {}
            for hit in found:
                at_start.setdefault(hit[0], []).append(hit)
            for start in range(codes.shape[1] - 1, -1, -1):
                after[start] = self.unknown * after[start + 1]
                for _, end, rows, at in at_start.get(start, ()):
                    use = after[end, rows] * self.probabilities[at]
                    after[start, rows] += use
                    np.add.at(uses, at, sums[start, rows] * use)
        return uses


def letter_pieces(model: bytes) -> list[str]:
    """The vocabulary's pieces that words in lower case can hold, in its order."""
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [library.id_to_piece(i) for i in range(library.get_piece_size()) if not library.is_byte(i)]
    return [p for p in names if p == p.lower() and (p == SPACE or p.removeprefix(SPACE).isalpha())]


def train(docs: DataFrame, vocabulary: list[str], per_language: int = 400, rounds: int = 2) -> LanguageModel:
    """Learn from about ``per_language`` labelled documents of each language, chosen by a hash of their ids.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows without a language are
    left out.  Both the sample and the vocabulary are bounded, so word counts
    and piece counts stay small whatever the size of the corpus.
    """
    docs = docs.filter("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    languages = sorted(sizes)
    if not languages:
        return LanguageModel([], vocabulary, np.empty((len(vocabulary), 0)))
    share = F.element_at(F.create_map(*chain.from_iterable((F.lit(k), F.lit(per_language / n)) for k, n in sizes.items())), F.col("lang"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) / float(1 << 30)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: dict[str, Counter] = {}
            for text, lang in zip(batch["text"], batch["lang"], strict=True):
                found.setdefault(lang, Counter()).update(words(text))
            for lang, counts in found.items():
                yield pd.DataFrame({"lang": lang, "word": list(counts), "n": list(counts.values())})

    counted = docs.filter(place < share).mapInPandas(count, "lang string, word string, n long")
    by_language = [F.sum(F.when(F.col("lang") == F.lit(k), F.col("n")).otherwise(0)).cast("double") for k in languages]
    counted = materialize(counted.groupBy("word").agg(F.array(*by_language).alias("n")))

    first = np.array([[1 / (10 + rank)] * len(languages) for rank in range(len(vocabulary))])
    model = LanguageModel(languages, vocabulary, first / first.sum(axis=0))
    for _ in range(rounds):

        def expect(batches: Iterator[pd.DataFrame], model: LanguageModel = model) -> Iterator[pd.DataFrame]:
            uses = sum(model.expected(dict(zip(b["word"], b["n"], strict=True))) for b in batches)
            if np.ndim(uses):
                piece, k = np.nonzero(uses)
                yield pd.DataFrame({"piece": model.order[piece], "k": k, "n": uses[piece, k]})

        sums = counted.mapInPandas(expect, "piece int, k int, n double").groupBy("piece", "k").agg(F.sum("n").alias("n"))
        uses = np.full(first.shape, 0.01)
        for row in sums.collect():  # at most the vocabulary times the languages
            uses[row.piece, row.k] += row.n
        model = LanguageModel(languages, vocabulary, uses / uses.sum(axis=0))
    return model


def language_of(text: Column | str, model: LanguageModel, remember: int = 400_000) -> Column:
    """Struct of ``lang_pred`` and ``score``, the share of that language's probability among all.

    A text that is null or has no letter is ``und``, with score 0.
    """

    @F.pandas_udf("lang_pred string, score double")
    def predicted(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        known: dict[str, int] = {}
        logs = np.empty((0, len(model.languages)))
        for batch in batches:
            out = []
            for texts in in_chunks(batch):
                cut = [words(t) for t in texts]
                if len(known) > remember:
                    known, logs = {}, logs[:0]
                new = {w for w in chain.from_iterable(cut) if w not in known}
                blocks = [logs]
                for some, found in model.log_probabilities(new):
                    known.update(zip(some, range(len(known), len(known) + len(some)), strict=True))
                    blocks.append(found)
                logs = np.concatenate(blocks)
                for parts in cut:
                    if not parts or not model.languages:
                        out.append((UNDETERMINED, 0.0))
                        continue
                    score = logs[np.fromiter(map(known.__getitem__, parts), np.int64, len(parts))].sum(axis=0)
                    best = int(score.argmax())
                    out.append((model.languages[best], 1 / math.fsum(np.exp(score - score[best]))))
            yield pd.DataFrame(out, columns=["lang_pred", "score"])

    return predicted(text)


def held_out(doc_id: Column) -> Column:
    """Documents that training never sees: a quarter, by the CRC-32 of their ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 4 == 2, F.lit(False))


def trained(docs: DataFrame, model_file: str = "piece_bpe_32k.model") -> LanguageModel:
    """A model of the languages that ``docs`` names, learned from documents that aren't held out."""
    return train(docs.filter(~held_out(F.col("doc_id"))), letter_pieces(tokenizer_file(model_file)))


def predicted_languages(spark: SparkSession, base: str) -> DataFrame:
    """The language of every document, by a model of the labelled ones that aren't held out."""
    docs = documents(spark, base)
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), language_of("text", trained(docs)).alias("of"))
    return rows.select("doc_id", "held_out", "of.lang_pred", "of.score")


def in_known_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` without those whose language is undetermined, all columns unchanged.

    A model that has learned no language can't tell any; then only texts that
    are null or have no letter go.
    """
    if not model.languages:

        @F.pandas_udf("boolean")
        def has_letters(texts: pd.Series) -> pd.Series:
            return pd.Series([bool(t and _WORDS.search(t)) for t in texts], dtype=bool)

        return docs.filter(has_letters("text"))
    rows = docs.select(F.struct(*docs.columns).alias("row"), language_of("text", model).alias("of"))
    return rows.filter(F.col("of.lang_pred") != UNDETERMINED).select("row.*")
