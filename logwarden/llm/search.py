"""Ranked search of the documents for each of many test items.

One pass over the documents counts how many hold each term of the items.  In a
second one, each task ranks its documents for every item, a term at a time and
the rarest first.  A document gets a score (an accumulator) only while the terms
left could still lift a new one among the best; after that, only documents that
have one are added to.  The tasks' best documents are ranked again together.
"""

from __future__ import annotations

import math
import os
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.texts import byte_slices, documents
from logwarden.llm.words import SYMBOLS, split_words

#: BM25 with k1 = 1.2 and b = 0.75, in whole numbers.
LENGTH_SHARE = 75


def _term_places(texts: pa.Array, terms: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Words in each text; then for each pair of a text and one of ``terms`` in it, by term: term, text and occurrences."""
    words = split_words(texts, SYMBOLS)
    if words is None:
        return np.zeros(len(texts), np.int64), *[np.empty(0, np.int64)] * 3
    which = pc.fill_null(pc.index_in(words.distinct, value_set=terms), -1).to_numpy().astype(np.int64)[words.ids]
    pairs, times = np.unique(which[which >= 0] * len(texts) + words.row[which >= 0], return_counts=True)
    return np.bincount(words.row, minlength=len(texts)), pairs // len(texts), pairs % len(texts), times


def term_statistics(docs: DataFrame, terms: pa.Array) -> tuple[int, int, np.ndarray]:
    """Documents with words, words in all documents, and documents that hold each of ``terms``."""
    shared = docs.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(len(shared.value) + 2, np.int64)
        for batch in batches:
            for start, length in byte_slices(batch["text"], 8_000_000):
                n, term, _, _ = _term_places(batch["text"][start : start + length], shared.value)
                sums += np.bincount(term, minlength=len(sums))
                sums[-2:] += np.count_nonzero(n), n.sum()
        yield pa.record_batch({"at": np.flatnonzero(sums), "n": sums[sums > 0]})

    sums = np.zeros(len(terms) + 2, np.int64)
    for row in docs.select("text").mapInArrow(count, "at long, n long").groupBy("at").agg(F.sum("n").alias("n")).collect():
        sums[row["at"]] = row["n"]
    return int(sums[-2]), int(sums[-1]), sums[:-2]


class _Best:
    """The ``k`` best documents that a task has seen for one item, whose terms come rarest first with their weights."""

    def __init__(self, terms: list[int], weights: list[int], k: int):
        self.terms, self.weights, self.k = terms, np.array(weights, np.int64), k
        self.scores, self.docs = np.empty(0, np.int64), np.empty(0, np.int64)

    def add(self, docs: np.ndarray, first: np.ndarray, holders: np.ndarray, values: np.ndarray, peaks: np.ndarray) -> None:
        """Rank further documents; term t has ``holders[first[t]:first[t + 1]]`` with ``values``, at most ``peaks[t]``."""
        score, open_to_new = np.zeros(len(docs), np.int64), True
        kth = self.scores[-1] if len(self.scores) == self.k else 0
        left = np.cumsum((self.weights * peaks[self.terms])[::-1])[::-1]  # what this term and those after it can add
        for term, weight, most in zip(self.terms, self.weights, left, strict=True):
            if open_to_new and most <= score.max():
                kth = max(kth, np.partition(score, -self.k)[-self.k] if len(score) > self.k else 0)
            open_to_new = open_to_new and most >= kth
            held, value = holders[first[term] : first[term + 1]], values[first[term] : first[term + 1]]
            if not open_to_new:
                has_score = score[held] > 0
                held, value = held[has_score], value[has_score]
            score[held] += weight * value
        some = np.flatnonzero((score > 0) & (score >= kth))
        scores, docs = np.concatenate([self.scores, score[some]]), np.concatenate([self.docs, docs[some]])
        order = np.lexsort((docs, -scores))[: self.k]
        self.scores, self.docs = scores[order], docs[order]


def _ranked(docs: DataFrame, items: DataFrame, k: int) -> DataFrame:
    """The best documents of each task for ``items``, which the driver collects."""
    rows = items.toArrow()
    split = split_words(rows["text"].combine_chunks(), SYMBOLS) if rows.num_rows else None
    terms = split.distinct if split else pa.array([], pa.string())
    used = [Counter() for _ in range(rows.num_rows)]
    for row, term in zip(split.row.tolist(), split.ids.tolist(), strict=True) if split else []:
        used[row][term] += 1
    n_docs, n_words, holding = term_statistics(docs, terms)
    weight = [math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1))) for df in holding]
    queries = []
    for counts in used:
        rare_first = sorted((t for t in counts if weight[t] > 0 and holding[t]), key=lambda t: (holding[t], t))
        queries.append((rare_first, [weight[t] * counts[t] for t in rare_first]))
    shared = docs.sparkSession.sparkContext.broadcast((terms, queries, rows["item_id"].combine_chunks()))

    def rank(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        terms, queries, item_ids = shared.value
        best = [(i, _Best(*query, k)) for i, query in enumerate(queries) if query[0]]
        for batch in batches:
            for start, length in byte_slices(batch["text"], 8_000_000):
                n, term, row, times = _term_places(batch["text"][start : start + length], terms)
                doc_ids = batch["doc_id"][start : start + length]
                known = doc_ids.is_valid().to_numpy(zero_copy_only=False)[row]
                term, row, times = term[known], row[known], times[known]
                if not len(term):
                    continue
                norm = np.array([100 - LENGTH_SHARE + LENGTH_SHARE * x * n_docs // n_words for x in n.tolist()], np.int64)
                values = 1_000_000_000 * times // (1000 * times + 8 * norm[row])
                first = np.searchsorted(term, np.arange(len(terms) + 1))
                peaks = np.zeros(len(terms), np.int64)
                peaks[np.unique(term)] = np.maximum.reduceat(values, np.unique(first[:-1][np.diff(first) > 0]))
                for _, one in best:
                    one.add(pc.fill_null(doc_ids, 0).to_numpy(), first, row, values, peaks)
        for i, one in best:
            if len(one.docs):
                item = pa.array(np.full(len(one.docs), i))
                yield pa.record_batch({"item": item, "item_id": item_ids.take(item), "doc_id": one.docs, "score": one.scores})

    kind = items.schema["item_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(rank, f"item long, item_id {kind}, doc_id long, score long")


def best_documents(docs: DataFrame, items: DataFrame, k: int = 10, block_bytes: int = 16 << 20) -> DataFrame:
    """For each item its ``k`` best documents: ``item_id``, ``rank`` from 1, ``doc_id`` and ``score``.

    Terms are runs of letters and digits, in lower case in ASCII.  The score is
    BM25 in whole numbers, summed over the item's terms with repeats.  Equal
    scores go by ``doc_id``; documents without any of the terms are no result.
    Repeated rows of ``items`` count once, and rows that share an id but not
    their text are ranked each by itself.  Rows of ``docs`` that repeat are
    ranked each; those without a ``doc_id`` count in the statistics only.

    At most about ``block_bytes`` of items are sent to the tasks at once; more
    are ranked in several rounds over the documents.
    """
    items = items.select("item_id", "text").distinct()
    blocks = int((items.agg(F.sum(F.octet_length("text") + 16)).first()[0] or 0) // block_bytes) + 1
    found = []
    for b in range(blocks):
        some = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == b)
        found.append(_ranked(docs, some, k).withColumn("block", F.lit(b)))
    best = Window.partitionBy("block", "item").orderBy(F.desc("score"), "doc_id")
    ranked = reduce(DataFrame.union, found).withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k)
    return ranked.select("item_id", "rank", "doc_id", "score")


def documents_for_items(spark: SparkSession, base: str) -> DataFrame:
    """``best_documents`` of the documents table for the benchmark items."""
    return best_documents(documents(spark, base), spark.read.parquet(os.path.join(base, "benchmark.parquet")))
