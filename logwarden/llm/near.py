"""Near-duplicate documents by order min-hash and banded alignment.

A text is its sequence of five-word shingles, each labelled with how often it
has occurred before.  A sketch takes the few labelled shingles with the smallest
hashes and keeps them in the order of the text, so texts with a high edit
similarity often agree in it, and texts with the same shingles in another order
don't.  Texts that agree in a sketch are aligned within a band around the
diagonal, and linked if the alignment holds enough of their shingles.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.llm.texts import ShingleHasher, documents, mix, normalized
from logwarden.operators.components import components
from logwarden.session import materialize, run_folder

WIDTH, SIMILARITY = 5, 0.8
_SEEDS = np.random.default_rng(7).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LABEL = np.uint64(0xA0761D6478BD642F)
#: Characters of text that one side of a block of comparisons holds, on average.
BLOCK = 4_000_000
#: Up to so many row numbers are broadcast to pick texts; more are joined by a shuffle.
BROADCAST_ROWS = 500_000


def labelled(shingles: np.ndarray) -> np.ndarray:
    """Hashes that also tell the first, second, ... occurrence of a shingle apart."""
    order = np.argsort(shingles, kind="stable")
    same = np.concatenate([[False], np.diff(shingles[order]) == 0]) if len(order) else np.zeros(0, bool)
    if not same.any():
        return shingles
    run = np.arange(len(order)) - np.maximum.accumulate(np.where(same, 0, np.arange(len(order))))
    out = shingles.copy()
    out[order] += run.astype(np.uint64) * _LABEL
    return mix(out)


def order_sketches(shingles: np.ndarray, sketches: int, length: int) -> np.ndarray:
    """One hash for each sketch: its ``length`` smallest labelled shingles in the order of the text."""
    values, length = labelled(shingles), min(length, len(shingles))
    out = np.zeros(sketches, np.uint64)
    step = max(1, 2_000_000 // max(1, len(values)))
    for at in range(0, sketches, step) if length else ():
        seeds = _SEEDS[at : min(at + step, sketches), None]
        hashed = values * seeds
        chosen = np.sort(np.argpartition(hashed, length - 1, axis=1)[:, :length], axis=1)
        held = np.broadcast_to(seeds[:, 0], len(seeds)).copy()
        for column in values[chosen].T:
            held = mix(held ^ column)
        out[at : at + len(seeds)] = held
    return out


def aligned_similarity(a: np.ndarray, b: np.ndarray, at_least: float = SIMILARITY) -> float:
    """Shingles that an alignment matches, as a share of all shingles of both texts; 0 if below ``at_least``.

    The alignment keeps to the band around the diagonal that so similar texts
    can't leave.  It handles one row at a time, all of its columns as the bits
    of one integer.
    """
    total = len(a) + len(b)
    need = total * at_least / (1 + at_least)
    band = int(total - 2 * need + 1e-9)
    if not total or abs(len(a) - len(b)) > band or len(np.intersect1d(a, b)) < need - (len(a) - len(np.unique(a))) - 1e-9:
        return 0.0
    shorter = min(len(a), len(b))
    differ = np.flatnonzero(a[:shorter] != b[:shorter])
    head = int(differ[0]) if len(differ) else shorter
    differ = np.flatnonzero(a[len(a) - shorter + head :] != b[len(b) - shorter + head :])
    tail = shorter - head - 1 - int(differ[-1]) if len(differ) else shorter - head
    rows, columns = a[head : len(a) - tail].tolist(), b[head : len(b) - tail].tolist()
    at: dict[int, int] = {}
    for i, value in enumerate(columns):
        at[value] = at.get(value, 0) | 1 << i
    every = (1 << len(columns)) - 1
    free, window = every, (1 << 2 * band + 1) - 1
    for i, value in enumerate(rows):
        if match := at.get(value):
            match &= window << i - band if i >= band else window >> band - i
            used = free & match
            free = (free + used | free - used) & every
    matched = head + tail + len(columns) - free.bit_count()
    return matched / (total - matched) if matched >= need - 1e-9 else 0.0


def sketch_texts(text: Column | str, sketches: int, length: int) -> Column:
    """Order sketches of each text; an empty list for texts without words."""

    @F.pandas_udf("array<long>")
    def sketched(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        hasher = ShingleHasher(WIDTH)
        for batch in batches:
            found = [hasher(t) if t else np.empty(0, np.uint64) for t in batch]
            yield pd.Series([order_sketches(s, sketches, length).view(np.int64) if len(s) else [] for s in found], dtype=object)

    return sketched(text)


def similar(a: Column | str, b: Column | str, at_least: float = SIMILARITY) -> Column:
    """Whether an alignment of two texts holds the share ``at_least`` of their shingles."""

    @F.pandas_udf("boolean")
    def aligned(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        hasher = ShingleHasher(WIDTH)
        for left, right in batches:
            yield pd.Series([aligned_similarity(hasher(x), hasher(y), at_least) > 0 for x, y in zip(left, right, strict=True)], dtype=bool)

    return aligned(a, b)


def links_across(shingles: list[np.ndarray], classes: np.ndarray, asking: np.ndarray, at_least: float = SIMILARITY) -> list[tuple[int, int]]:
    """Pairs of classes that similar texts join, found by comparing the texts ``asking`` with all of other classes.

    Counts the shingles that two texts have in common first and aligns only
    those with enough.  Texts whose classes are joined already aren't compared.
    """
    sizes = np.array([len(s) for s in shingles])
    starts = np.cumsum(sizes) - sizes
    ids = np.unique(np.concatenate([labelled(s) for s in shingles]), return_inverse=True)[1]
    now, links = classes.copy(), []
    for i in np.flatnonzero(asking):
        own = np.zeros(len(ids), bool)
        own[ids[starts[i] : starts[i] + sizes[i]]] = True
        common = np.add.reduceat(own[ids], starts, dtype=np.int64)
        enough = common >= (sizes + sizes[i]) * at_least / (1 + at_least) - 1e-9
        for j in np.flatnonzero(enough & (now != now[i])):
            if now[i] != now[j] and aligned_similarity(shingles[i], shingles[j], at_least):
                links.append((int(classes[i]), int(classes[j])))
                now[now == now[j]] = now[i]
    return links


def _compare_blocks(at_least: float):
    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        """Links between classes; the rows of a block follow each other."""
        hasher = ShingleHasher(WIDTH)
        rows = (row for batch in batches for row in zip(batch["block"], batch["class"], batch["asks"], batch["text"], strict=True))
        for _, block in groupby(rows, itemgetter(0)):
            held = [(hasher(text), of, asks) for _, of, asks, text in block]
            shingles, classes, asking = zip(*held, strict=True)
            if links := links_across(list(shingles), np.array(classes), np.array(asking), at_least):
                yield pd.DataFrame(links, columns=["a", "b"])

    return compare


def _texts_of(rows: DataFrame, numbers: DataFrame) -> DataFrame:
    """``row`` and ``text`` of the rows with these numbers (column ``row``, each once)."""
    few = numbers.count() <= BROADCAST_ROWS
    return rows.select("row", "text").join(F.broadcast(numbers) if few else numbers, "row", "left_semi")


def _missed_links(rows: DataFrame, shared: DataFrame, at_least: float) -> DataFrame:
    """Links (``a``, ``b``) between the classes of texts that share a sketch but ended in different classes.

    Within each sketch, the texts outside its largest class are compared with
    all texts of other classes.  Both sides are dealt over blocks of bounded
    size, so a large group spreads over many tasks.
    """
    parts = shared.groupBy("sketch", "class").agg(F.count("*").alias("n"), F.sum("size").alias("size"))
    main, largest = F.max_by("class", F.struct("n", "class")), F.max_by("size", F.struct("n", "class"))
    groups = parts.groupBy("sketch").agg(
        main.alias("main"), F.count("*").alias("classes"),
        F.ceil(F.sum("size") / BLOCK).alias("columns"), F.ceil((F.sum("size") - largest) / BLOCK).alias("lines"),
    )
    apart = shared.join(groups.filter("classes > 1"), "sketch").withColumn("outside", F.col("class") != F.col("main"))
    line, column = F.pmod(F.xxhash64("node"), "lines"), F.pmod(F.xxhash64("node"), "columns")
    answering = F.transform(F.sequence(F.lit(0), F.col("lines") - 1), lambda i: F.struct(i.alias("line"), column.alias("column")))
    asking = F.transform(F.sequence(F.lit(0), F.col("columns") - 1), lambda i: F.struct(line.alias("line"), i.alias("column")))
    cells = F.when(F.col("outside"), F.array_union(answering, asking)).otherwise(answering)
    apart = materialize(apart.select("node", "sketch", "class", "outside", line.alias("own"), F.explode(cells).alias("cell")))
    texts = _texts_of(rows, materialize(apart.select(F.col("node").alias("row")).distinct())).withColumnRenamed("row", "node")
    block = F.xxhash64("sketch", "cell").alias("block")
    asks = (F.col("outside") & (F.col("own") == F.col("cell.line"))).alias("asks")
    blocks = apart.join(texts, "node").select(block, "class", asks, "text").repartition("block").sortWithinPartitions("block")
    return blocks.mapInPandas(_compare_blocks(at_least), "a long, b long")


def _stored(docs: DataFrame, *more: Column, sketches: int = 24, length: int = 4) -> DataFrame:
    """Texts with their sketches and a number for each row, written so that the numbers stay."""
    folder, words = run_folder(docs.sparkSession, "near_duplicates"), F.trim(normalized(F.col("text")))
    docs.select(
        F.monotonically_increasing_id().alias("row"),
        "doc_id",
        F.when(words != "", F.md5(words)).alias("content"),
        "text",
        F.length("text").alias("size"),
        sketch_texts("text", sketches, length).alias("sketches"),
        *more,
    ).write.parquet(folder)
    return docs.sparkSession.read.parquet(folder)


def _classed(rows: DataFrame, at_least: float = SIMILARITY) -> DataFrame:
    """``rows`` with the ``class_id`` of their near-duplicates, its ``class_size`` and whether they stay (``kept``).

    Texts that have the same words are one node; texts without words stay alone.
    Of the texts that share a sketch, each is first compared with the one that
    shares most sketches with others (in a group of edited copies, the text that
    all were made from) and with the one next to it in the order of the following
    sketches (the most similar ones).  That unites most classes at a cost that
    grows with the number of texts.  Then all texts that share a sketch and are
    still in different classes are compared, so no link among them is lost.
    """
    texts = rows.filter("content is not null").groupBy("content")
    texts = texts.agg(F.min("row").alias("node"), F.min_by(F.struct("sketches", "size"), "row").alias("held")).select("content", "node", "held.*")
    posted = texts.select("node", "size", F.posexplode("sketches").alias("i", "sketch"), F.col("sketches").alias("all"))
    following = F.get("all", F.pmod(F.col("i") + 1, F.size("all"))).alias("next")
    posted = posted.select("node", "size", F.xxhash64("i", "sketch").alias("sketch"), following)
    shared = posted.withColumn("n", F.count("*").over(Window.partitionBy("sketch"))).filter("n > 1")
    shared = materialize(shared)
    known = shared.join(shared.groupBy("node").agg(F.sum("n").alias("known")), "node")
    group = Window.partitionBy("sketch")
    partners = F.array(
        F.max(F.struct("known", (-F.col("node")).alias("of"))).over(group)["of"] * -1,
        F.lag("node").over(group.orderBy("next", "node")),
    )
    pairs = known.select("node", partners.alias("others")).select("node", F.explode("others").alias("other")).filter("node <> other")
    pairs = materialize(pairs.select(F.least("node", "other").alias("a"), F.greatest("node", "other").alias("b")).distinct())

    needed = pairs.select(F.explode(F.array("a", "b")).alias("row")).distinct()
    held = rows.select("row", "text").join(needed, "row", "left_semi")
    left, right = held.select(F.col("row").alias("a"), F.col("text").alias("x")), held.select(F.col("row").alias("b"), F.col("text").alias("y"))
    links = pairs.join(left, "a").join(right, "b").filter(similar("x", "y", at_least)).select("a", "b")

    united, found = components(links), F.coalesce("component", "node").alias("class")
    missed = _missed_links(rows, shared.join(united, "node", "left").select("node", "sketch", "size", found), at_least)
    joined = components(missed).select(F.col("node").alias("class"), F.col("component").alias("joined"))
    classes = texts.select("content", "node").join(united, "node", "left").select("content", found).join(joined, "class", "left")
    classed = rows.select("row", "doc_id", "content").join(classes, "content", "left")
    classed = materialize(classed.select("row", "doc_id", F.coalesce("joined", "class", "row").alias("class")))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "row")).alias("first")
    sizes = classed.groupBy("class").agg(first, F.count("*").alias("class_size"))
    kept = (F.col("row") == F.col("first.row")).alias("kept")
    return classed.join(sizes, "class").select("row", "doc_id", F.col("first.doc_id").alias("class_id"), "class_size", kept)


def near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Per document: the smallest id of its near-duplicates, how many they are, and whether it stays.

    A null ``doc_id`` stays only where all are null; of rows that share an id, one stays.
    """
    return _classed(_stored(docs), **options).drop("row")


def without_near_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each class of near-duplicates, all columns unchanged."""
    rest = F.struct("doc_id", *[c for c in docs.columns if c not in ("doc_id", "text")])
    rows = _stored(docs, rest.alias("rest"))
    kept = _classed(rows).filter("kept").select("row")
    return rows.join(kept, "row", "left_semi").select(*[F.col("text" if c == "text" else f"rest.{c}") for c in docs.columns])


def near_duplicate_documents(spark: SparkSession, base: str) -> DataFrame:
    """``near_duplicates`` of the documents table: five-word shingles, a similarity of 0.8 or more."""
    return near_duplicates(documents(spark, base))
