"""Passages of test items in training texts, found and cut out.

The items' runs of words are small next to the corpus, so each task gets them
as a hash set and slides over the words of its texts.  A run whose hash is in
the set counts only if its words are equal.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.llm.texts import byte_slices, documents
from logwarden.llm.words import ALPHANUMERIC, SYMBOLS, Words, run_hashes, split_words
from logwarden.session import materialize

PASSAGE = "struct<first:int,last:int,start:int,end:int>"
FOUND = f"struct<n_words:int,passages:array<{PASSAGE}>,items:array<string>>"
_BITS = 24


def item_windows(items: DataFrame, width: int = 10) -> DataFrame:
    """``window`` and ``item`` (its id as text) for all runs of ``width`` words; an item with fewer words is one window."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    words = F.regexp_extract_all(F.translate("text", upper, upper.lower()), F.lit(ALPHANUMERIC), F.lit(0))
    listed = items.select(F.col("item_id").cast("string").alias("item"), words.alias("words")).filter(F.size("words") > 0)
    starts = F.sequence(F.lit(1), F.greatest(F.size("words") - F.lit(width - 1), F.lit(1)))
    runs = F.transform(starts, lambda i: F.array_join(F.slice("words", i, F.lit(width)), " "))
    return listed.select("item", F.explode(runs).alias("window")).distinct()


class _HashSet:
    """Windows of one number of words, with the items that hold each."""

    def __init__(self, width: int, windows: pa.Array, items: list[list[int]]):
        self.width, self.windows = width, windows
        self.first = np.cumsum([0, *map(len, items)])
        self.items = np.array([i for held in items for i in held], np.int64)
        split = split_words(windows, SYMBOLS)
        self.seen = np.zeros(1 << _BITS, bool)
        self.seen[run_hashes(split.hashes(), width)[split.runs(width)] >> np.uint64(64 - _BITS)] = True

    def hits(self, words: Words, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where windows begin among the words, and which."""
        at = words.runs(self.width)
        at = at[self.seen[run_hashes(hashes, self.width)[at] >> np.uint64(64 - _BITS)]]
        which = pc.index_in(words.phrases(at, self.width), value_set=self.windows)
        equal = which.is_valid().to_numpy(zero_copy_only=False)
        return at[equal], which.drop_null().to_numpy().astype(np.int64)


def _lists(row: np.ndarray, rows: int, values: pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(row, np.arange(rows + 1)), pa.int32()), values)


def _search(texts: pa.Array, names: list[str], sets: list[_HashSet]) -> pa.StructArray:
    """One ``FOUND`` for each text."""
    n, words = len(texts), split_words(texts, SYMBOLS)
    count, hit_row, hit_item = np.zeros(n, np.int64), [np.empty(0, np.int64)], [np.empty(0, np.int64)]
    first = last = row = start = end = np.empty(0, np.int64)
    if words is not None:
        count, hashes = np.bincount(words.row, minlength=n), words.hashes()
        change = np.zeros(len(words.ids) + 1, np.int64)
        for windows in sets:
            at, which = windows.hits(words, hashes)
            np.add.at(change, at, 1)
            np.add.at(change, at + windows.width, -1)
            held = np.diff(windows.first)[which]
            hit_row.append(np.repeat(words.row[at], held))
            within = np.arange(held.sum()) - np.repeat(np.cumsum(held) - held, held)
            hit_item.append(windows.items[np.repeat(windows.first[which], held) + within])
        hit = np.flatnonzero(np.cumsum(change)[:-1] > 0)
        begins = np.diff(hit, prepend=-2) > 1
        begins[1:] |= words.row[hit[1:]] != words.row[hit[:-1]]
        first, last = hit[begins], hit[np.roll(begins, -1)]
        row, start, end = words.row[first], words.start[first], words.end[last]
        before = np.searchsorted(words.row, row)
        first, last = first - before, last - before
    spans = pa.StructArray.from_arrays([pa.array(x, pa.int32()) for x in (first, last, start, end)], ["first", "last", "start", "end"])
    pairs = np.unique(np.concatenate(hit_row) * max(len(names), 1) + np.concatenate(hit_item))
    items = pa.array(names, pa.string()).take(pa.array(pairs % max(len(names), 1)))
    columns = [pa.array(count, pa.int32()), _lists(row, n, spans), _lists(pairs // max(len(names), 1), n, items)]
    return pa.StructArray.from_arrays(columns, ["n_words", "passages", "items"])


def _finder(spark: SparkSession, windows: DataFrame):
    """A column function that finds ``windows``, which the driver collects."""
    rows = windows.groupBy("window").agg(F.collect_set("item").alias("items")).toArrow()
    names = sorted({name for held in rows["items"].to_pylist() for name in held})
    code, texts = {name: i for i, name in enumerate(names)}, rows["window"].combine_chunks()
    widths = pc.add(pc.count_substring(texts, " "), 1)
    parts = [(w, pc.equal(widths, w)) for w in widths.unique().to_pylist()]
    sets = [(w, texts.filter(some), [[code[i] for i in held] for held in rows["items"].filter(some).to_pylist()]) for w, some in parts]
    shared = spark.sparkContext.broadcast((names, sets))

    @F.arrow_udf(FOUND)
    def find(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        names, sets = shared.value
        sets = [_HashSet(*one) for one in sets]
        for batch in batches:
            parts = [_search(batch[at : at + n], names, sets) for at, n in byte_slices(batch, 4_000_000)]
            yield pa.concat_arrays(parts) if parts else _search(batch, names, sets)

    return find


def with_passages(docs: DataFrame, items: DataFrame, width: int = 10, block_bytes: int = 32 << 20) -> DataFrame:
    """``document`` (all columns of ``docs``), ``n_words``, ``n_hit``, ``passages`` and ``items``.

    A word is hit if it lies in a run of ``width`` words that an item holds too,
    or in a run equal to all words of a shorter item.  ``passages`` are the
    stretches of hit words, by their places among the words and the bytes of the
    text; they may overlap if there are several blocks.  ``items`` are the ids of
    the items found, sorted as text.  A null text has no words; an item without
    an id is found but not named.

    At most about ``block_bytes`` of windows are sent to the tasks at once.  Items
    with more are searched for in several rounds over the documents.
    """
    windows = materialize(item_windows(items, width))
    size = windows.agg(F.sum(F.octet_length("window") + F.coalesce(F.octet_length("item"), F.lit(0)) + 16)).first()[0] or 0
    blocks = int(size // block_bytes) + 1
    found = docs.select(F.struct(*docs.columns).alias("document"))
    for k in range(blocks):
        some = windows if blocks == 1 else windows.filter(F.pmod(F.xxhash64("window"), F.lit(blocks)) == k)
        find = _finder(docs.sparkSession, some)
        found = found.select("*", find("document.text").alias(f"found_{k}"))
        found = found if blocks == 1 else materialize(found)
    each = [F.col(f"found_{k}") for k in range(blocks)]
    passages = F.array_sort(F.concat(*[x["passages"] for x in each]))
    items_found = F.array_sort(reduce(F.array_union, [x["items"] for x in each]))
    found = found.select("document", each[0]["n_words"].alias("n_words"), passages.alias("passages"), items_found.alias("items"))
    return found.select("document", "n_words", _covered("passages").alias("n_hit"), "passages", "items")


def _covered(passages: str) -> Column:
    """Number of words in sorted passages, each word once."""

    def add(so_far: Column, p: Column) -> Column:
        new = F.greatest(p["last"] + 1 - F.greatest(p["first"], so_far["next"]), F.lit(0))
        return F.struct((so_far["words"] + new).alias("words"), F.greatest(so_far["next"], p["last"] + 1).alias("next"))

    return F.aggregate(passages, F.struct(F.lit(0).alias("words"), F.lit(0).alias("next")), add, lambda x: x["words"])


def without_test_passages(docs: DataFrame, items: DataFrame, width: int = 10, whole_documents: bool = False) -> DataFrame:
    """``docs`` with the items' passages cut out of their texts, or without the documents that hold any."""
    found = with_passages(docs, items, width)
    if whole_documents:
        return found.filter("n_hit = 0").select("document.*")
    raw = F.col("document.text").cast("binary")

    def keep(so_far: Column, p: Column) -> Column:
        between = F.substring(raw, so_far["next"] + 1, F.greatest(p["start"] - so_far["next"], F.lit(0)))
        return F.struct(F.concat(so_far["kept"], between).alias("kept"), F.greatest(so_far["next"], p["end"]).alias("next"))

    start = F.struct(F.lit(b"").alias("kept"), F.lit(0).alias("next"))
    rest = F.aggregate("passages", start, keep, lambda x: F.concat(x["kept"], F.substring(raw, x["next"] + 1, F.length(raw))))
    text = F.when(F.col("n_hit") > 0, rest.cast("string")).otherwise(F.col("document.text"))
    return found.select(F.col("document").withField("text", text).alias("document")).select("document.*")


def contaminated_documents(spark: SparkSession, base: str) -> DataFrame:
    """How many words of each document belong to benchmark items, and to how many; ``items_sha256`` digests their ids."""
    found = with_passages(documents(spark, base).select("doc_id", "text"), spark.read.parquet(os.path.join(base, "benchmark.parquet")))
    return found.select(
        "document.doc_id",
        F.col("n_words").cast("long").alias("n_words"),
        F.col("n_hit").cast("long").alias("n_hit"),
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )
