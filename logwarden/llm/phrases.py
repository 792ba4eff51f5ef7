"""Phrases whose words occur together more often than apart.

Phrases are counted level by level: a run of words is only counted if both
runs that are one word shorter are frequent, so rare phrases, nearly all there
are, never leave their task.  The counts then meet their parts' counts in two
merge joins, one in the order of first words and one in the order of last words.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.texts import byte_slices, documents
from logwarden.llm.words import byte_set, run_hashes, split_words
from logwarden.session import materialize

SPACES = byte_set(" \t")
ENDS = byte_set(".,;:!?\n\x0b\x0c\r")


def _words(texts: pa.Array, langs: pa.Array) -> tuple | None:
    """The words of some texts; the language of each, by number; hashes of words with their languages; the languages."""
    words = split_words(texts, SPACES, ENDS)
    if words is None:
        return None
    langs = langs.dictionary_encode()
    seeds, names = np.zeros(len(langs.dictionary), np.uint64), split_words(langs.dictionary, byte_set(""))
    if names is not None:
        seeds[names.row] = names.hashes()
    lang = langs.indices.to_numpy()[words.row].astype(np.int64)
    return words, lang, words.hashes() ^ seeds[lang], langs.dictionary


def frequent_set(spark: SparkSession, counts: DataFrame, width: int, bits: int):
    """A broadcast table of 2^``bits`` bits, one set for each phrase of ``width`` words; rare phrases may share it."""

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = _words(batch["phrase"], batch["lang"])
            if found is not None:
                at = np.unique(run_hashes(found[2], width)[found[0].runs(width)] >> np.uint64(64 - bits))
                bit = (np.uint64(1) << (at & np.uint64(63))).view(np.int64)
                yield pa.record_batch({"cell": (at >> np.uint64(6)).view(np.int64), "bit": bit})

    cells = counts.mapInArrow(places, "cell long, bit long").groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table = np.zeros(1 << (bits - 6), np.int64)
    table[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return spark.sparkContext.broadcast(table.view(np.uint64))


def counted(docs: DataFrame, width: int, shorter, bits: int) -> DataFrame:
    """``lang``, ``phrase`` and ``f`` of the runs of ``width`` words whose two shorter runs are in the set ``shorter``, if given."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, length in byte_slices(batch["text"], 1_000_000):
                found = _words(batch["text"][start : start + length], batch["lang"][start : start + length])
                if found is None:
                    continue
                words, lang, hashes, names = found
                at = words.runs(width)
                if shorter is not None:
                    cell = run_hashes(hashes, width - 1) >> np.uint64(64 - bits)
                    known = shorter.value[cell >> np.uint64(6)] >> (cell & np.uint64(63)) & np.uint64(1) > 0
                    at = at[known[at] & known[at + 1]]
                key = lang[at] * len(words.distinct) + words.ids[at]
                for k in range(1, width):
                    key = np.unique(key, return_inverse=True)[1] * len(words.distinct) + words.ids[at + k]
                _, first, f = np.unique(key, return_index=True, return_counts=True)
                at = at[first]
                yield pa.record_batch({"lang": names.take(pa.array(lang[at])), "phrase": words.phrases(at, width), "f": f})

    return docs.mapInArrow(count, "lang string, phrase string, f long").groupBy("lang", "phrase").agg(F.sum("f").alias("f"))


def collocations(docs: DataFrame, longest: int = 3, least: int = 10, covered: int = 50, top: int = 2000, bits: int = 24) -> DataFrame:
    """The ``top`` phrases of each language by how much their parts belong together.

    A phrase of 2 to ``longest`` words with at least ``least`` occurrences ``a``
    is cut where its parts are most frequent: ``l`` and ``r`` are their
    occurrences, and ``score`` is the millionths of a*a / (l*r).  ``n`` counts the
    language's words.  Phrases that occur inside one longer phrase in ``covered``
    percent of cases or more are left out in favour of it.  Ranks go by score,
    then occurrences, then bytes.  Texts without a language count as ``und``,
    null texts as empty.  ``bits`` is the size of the set of frequent phrases
    that the tasks get, 2^bits bits; a larger one lets fewer rare phrases pass.
    """
    docs = docs.select("text", F.coalesce("lang", F.lit("und")).alias("lang"))
    words = counted(docs, 1, None, bits).groupBy("lang", F.when(F.col("f") >= least, F.col("phrase")).alias("phrase"))
    levels = [materialize(words.agg(F.sum("f").alias("f")))]  # rare words in one row for each language
    totals = levels[0].groupBy("lang").agg(F.sum("f").alias("n"))
    levels[0] = levels[0].filter("phrase IS NOT NULL")
    for width in range(2, longest + 1):
        shorter = frequent_set(docs.sparkSession, levels[-1], width - 1, bits)
        levels.append(materialize(counted(docs, width, shorter, bits).filter(F.col("f") >= least)))

    counts = reduce(DataFrame.union, levels)
    size = F.size(F.split("phrase", " "))
    cuts = reduce(DataFrame.union, levels[1:]).select("lang", "phrase", F.col("f").alias("a"), size.alias("size"))
    cuts = cuts.select("*", F.explode(F.sequence(F.lit(1), F.col("size") - 1)).alias("k"))
    cuts = cuts.withColumn("first", F.expr("substring_index(phrase, ' ', k)")).withColumn("rest", F.expr("substring_index(phrase, ' ', k - size)"))
    by_first = counts.select("lang", F.col("phrase").alias("first"), F.col("f").alias("l")).hint("merge")
    by_rest = counts.select("lang", F.col("phrase").alias("rest"), F.col("f").alias("r")).hint("merge")
    cuts = materialize(cuts.join(by_first, ["lang", "first"]).join(by_rest, ["lang", "rest"]))

    inside = [
        cuts.filter((F.col("k") == F.col("size") - 1) & (100 * F.col("a") >= covered * F.col("l"))).select("lang", F.col("first").alias("phrase")),
        cuts.filter((F.col("k") == 1) & (100 * F.col("a") >= covered * F.col("r"))).select("lang", F.col("rest").alias("phrase")),
    ]
    a, l, r = (F.col(c).cast("decimal(19,0)") for c in ("a", "l", "r"))
    scored = cuts.withColumn("score", F.call_function("div", a * a * 1_000_000, l * r))
    worst = scored.groupBy("lang", "phrase", "a").agg(F.min(F.struct("score", "k", "l", "r")).alias("cut"))
    own = worst.join(inside[0].union(inside[1]), ["lang", "phrase"], "left_anti").select("lang", "phrase", "a", "cut.*")
    best = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    ranked = own.withColumn("rank", F.row_number().over(best).cast("long")).filter(F.col("rank") <= top)
    return ranked.join(totals, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def document_phrases(spark: SparkSession, base: str) -> DataFrame:
    """``collocations`` of the documents table."""
    return collocations(documents(spark, base))
