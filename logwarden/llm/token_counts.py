"""Token counts under a unigram vocabulary, without tokenizing each text.

The distinct pre-tokens of a batch are the leaves of a trie.  Its nodes are
visited depth first: each prefix gets the score and the length of its best
segmentation once, whatever the number of pre-tokens that share it, and a
pre-token's count is what its last node holds.  A text's count is the sum over
its pre-tokens.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from itertools import chain

import pandas as pd
import sentencepiece
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.pieces import SPACE, segments, surface
from logwarden.llm.texts import documents, in_chunks, tokenizer_file


def ranked_pieces(model: bytes) -> dict[str, float]:
    """Log probabilities of a vocabulary's pieces by Zipf's law over their rank.

    For vocabularies that hold the order of their pieces and no frequencies.
    Runs of spaces are left out: each space begins a pre-token.
    """
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    names = [
        library.id_to_piece(i)
        for i in range(library.get_piece_size())
        if not (library.is_control(i) or library.is_unknown(i) or library.is_byte(i))
    ]
    names = [p for p in names if p == SPACE or p.strip(SPACE)]
    total = math.log(sum(1 / r for r in range(1, len(names) + 1)))
    return {p: -math.log(r) - total for r, p in enumerate(names, 1)}


def best_lengths(pre_tokens: Iterable[str], pieces: dict[str, float]) -> Iterator[tuple[str, int]]:
    """Each pre-token with the number of tokens of its most probable segmentation.

    A character that is no piece scores less than any piece and counts as its
    UTF-8 bytes.  Among equal scores the one with the longest last piece wins.
    """
    longest, unknown = max(map(len, pieces), default=1), min(pieces.values(), default=0.0) - 10
    score, count, last = [0.0], [0], ""  # of each prefix on the path to the current node
    for word in sorted(pre_tokens):
        shared, most = 0, min(len(last), len(word))
        while shared < most and last[shared] == word[shared]:
            shared += 1
        del score[shared + 1 :], count[shared + 1 :]
        for end in range(shared + 1, len(word) + 1):
            best, tokens = -math.inf, 0
            for start in range(max(0, end - longest), end):
                p = pieces.get(word[start:end])
                if p is not None and score[start] + p > best:
                    best, tokens = score[start] + p, count[start] + 1
            if word[end - 1] not in pieces and score[end - 1] + unknown > best:
                best, tokens = score[end - 1] + unknown, count[end - 1] + len(word[end - 1].encode())
            score.append(best)
            count.append(tokens)
        last = word
        yield word, count[-1]


def token_count(text: Column | str, pieces: dict[str, float], remember: int = 400_000) -> Column:
    """Number of tokens of each text; null and empty texts have none."""

    @F.pandas_udf("long")
    def counted(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        known: dict[str, int] = {}
        for batch in batches:
            out = []
            for texts in in_chunks(batch, 4_000_000):
                cut = [segments(t) for t in texts]
                if len(known) > remember:
                    known.clear()
                new = {surface(s): s for s in set(chain.from_iterable(cut)) if s not in known}
                known.update((new[s], n) for s, n in best_lengths(new, pieces))
                out += [sum(map(known.__getitem__, parts)) for parts in cut]
            yield pd.Series(out, dtype="int64")

    return counted(text)


def counted_documents(spark: SparkSession, base: str, model_file: str = "piece_bpe_32k.model") -> DataFrame:
    """Tokens of every document under a public vocabulary, for budgets before any encoding."""
    pieces = ranked_pieces(tokenizer_file(model_file))
    return documents(spark, base).select("doc_id", token_count("text", pieces).alias("n_tokens"))
