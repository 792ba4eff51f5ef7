"""Exact deduplication with an extendible-hash index on shared files.

The index holds one entry per document: the hash of its text, a digest and its
id.  A directory maps the leading bits of the hash to buckets; a bucket with
too much text is split by one more bit (which doubles the directory where it
has no bits left), so each bucket fits one task.  The owner of a bucket gets
the texts of its range of hashes, chains different texts under one hash, tells
them apart by their bytes, and says which document of each text stays.  Copies
are combined on their way: those of a batch are sent once, and those of texts
that could overfill a bucket by their number meet in other tasks first.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.llm.texts import documents, normalized
from logwarden.session import materialize, run_folder

STEP_BITS = 10
#: Tasks in which the copies of a very frequent text are combined before its owner gets them.
SPREAD = 64


def directory(keys: DataFrame, capacity: int) -> np.ndarray:
    """The lowest hash of each bucket, ascending; ``keys`` has ``key`` and ``bytes``, one row per hash.

    The driver sees 2^10 sums for each bucket that is still too large, never keys.
    """
    lows, overfull = [], [(0, 0)]  # buckets: their leading bits, and how many
    while overfull:
        depth = overfull[0][1]
        deeper = min(depth + STEP_BITS, 64)
        cell = F.shiftrightunsigned("key", 64 - deeper)
        some = keys
        if depth:
            some = keys.filter(F.shiftrightunsigned("key", 64 - depth).isin([prefix for prefix, _ in overfull]))
        sums = {r.cell: r.bytes for r in some.groupBy(cell.alias("cell")).agg(F.sum("bytes").alias("bytes")).collect()}
        todo, overfull = overfull, []
        while todo:
            prefix, bits = todo.pop()
            width = deeper - bits
            held = sum(sums.get(c, 0) for c in range(prefix << width, (prefix + 1) << width))
            if held <= capacity or bits == 60:
                lows.append(prefix << (64 - bits))
            elif width:
                todo += [(2 * prefix, bits + 1), (2 * prefix + 1, bits + 1)]
            else:
                overfull.append((prefix, bits))
    return np.array(sorted(lows), np.uint64)


def _combine(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """One row for each different text of a batch, with its smallest id and the number of its copies."""
    for batch in batches:
        copies = batch.sort_values(["no_id", "id"]).groupby(["key", "text"], sort=False, as_index=False)
        first = {c: (c, "first") for c in batch.columns if c not in ("key", "text", "n")}
        yield copies.agg(**first, n=("n", "sum"))[list(batch.columns)]


def _deal(lows: np.ndarray) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Combines the texts of each batch and adds the bucket of their hashes, in one Python process a task."""

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in _combine(batches):
            yield batch.assign(bucket=np.searchsorted(lows, batch["key"].to_numpy().view(np.uint64), "right") - 1)

    return deal


def _own(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The different texts under each hash, numbered, with their smallest id and all their copies.

    Rows come in the order of their hashes; texts are compared byte by byte.
    """
    last, chain = None, {}
    columns = ["key", "text_sha256", "no_id", "id", "n", "link"]

    def told() -> list[tuple]:
        return [(last, digest, *first, n, link) for link, (digest, first, n) in enumerate(chain.values())]

    for batch in batches:
        out = []
        for key, digest, text, *first, n in zip(*[batch[c] for c in ("key", "text_sha256", "text", "no_id", "id", "n")], strict=True):
            if key != last:
                out += told()
                last, chain = key, {}
            _, smallest, copies = chain.get(text, (digest, first, 0))
            chain[text] = digest, min(smallest, first), copies + n
        yield pd.DataFrame(out, columns=columns)
    yield pd.DataFrame(told(), columns=columns)


def exact_duplicates(docs: DataFrame, capacity: int = 64 << 20, hashed: Callable[[str], Column] = F.xxhash64) -> DataFrame:
    """Per document: the one that stays of its equal texts, how many they are, and a digest.

    Texts are equal if they are after each run of white space has become one
    space; null counts as empty.  The row with the smallest ``doc_id`` stays, one
    of them if rows share it, and a null ``doc_id`` only where all are null.
    ``capacity`` bounds the bytes of a bucket; ``hashed`` gives the 64-bit hash of a column.
    """
    spark, folder = docs.sparkSession, run_folder(docs.sparkSession, "exact_index")
    texts = docs.select("doc_id", normalized(F.col("text")).alias("text"))
    texts = texts.select("doc_id", "text", hashed("text").alias("key"), F.sha2("text", 256).alias("text_sha256"))
    texts.select(
        "doc_id", "key", "text_sha256", F.octet_length("text").alias("bytes"), F.monotonically_increasing_id().alias("row")
    ).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")

    keys = entries.groupBy("key").agg(F.max("bytes").cast("long").alias("bytes"), F.sum("bytes").alias("all_bytes"))
    lows = directory(keys, capacity)
    # Each of these hashes stands for more than ``capacity`` bytes of text, which bounds their number.
    frequent = materialize(keys.filter(F.col("all_bytes") > capacity).select("key"))

    id_type = docs.schema["doc_id"].dataType
    known = F.coalesce("doc_id", F.lit(0).cast(id_type)).alias("id")
    sent = texts.select("key", "text_sha256", "text", F.col("doc_id").isNull().alias("no_id"), known, F.lit(1).cast("long").alias("n"))
    rest = sent
    if not frequent.isEmpty():
        met = sent.join(F.broadcast(frequent), "key", "left_semi").mapInPandas(_combine, sent.schema)
        met = met.repartition(SPREAD, "key", F.spark_partition_id() % SPREAD)
        rest = sent.join(F.broadcast(frequent), "key", "left_anti").union(met)
    (
        rest.mapInPandas(_deal(lows), T.StructType([*sent.schema.fields, T.StructField("bucket", T.LongType())]))
        .repartition("bucket")
        .sortWithinPartitions("bucket", "key")
        .mapInPandas(_own, f"key long, text_sha256 string, no_id boolean, id {id_type.simpleString()}, n long, link int")
        .write.parquet(f"{folder}/chains")
    )
    chains = spark.read.parquet(f"{folder}/chains")
    chains = chains.select("key", "text_sha256", F.expr("if(no_id, null, id)").alias("keep_id"), F.col("n").alias("group_size"), "link")

    staying = entries.join(chains, ["key", "text_sha256"]).filter(F.col("doc_id").eqNullSafe(F.col("keep_id")))
    staying = staying.groupBy(*chains.columns).agg(F.min("row").alias("first"))
    return entries.join(staying, ["key", "text_sha256"]).select(
        "doc_id", "keep_id", "group_size", (F.col("row") == F.col("first")).alias("kept"), "text_sha256", "link"
    )


def without_copies(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each text, all columns unchanged."""
    kept = exact_duplicates(docs).filter("kept").select(F.col("doc_id").alias("id"), F.col("text_sha256").alias("digest"))
    rows = docs.select("doc_id", F.sha2(normalized(F.col("text")), 256).alias("digest"), F.struct(*docs.columns).alias("row"))
    same = rows["doc_id"].eqNullSafe(kept["id"]) & (rows["digest"] == kept["digest"])
    return rows.join(kept, same, "left_semi").dropDuplicates(["doc_id", "digest"]).select("row.*")


def document_copies(spark: SparkSession, base: str) -> DataFrame:
    """``exact_duplicates`` of the documents table."""
    return exact_duplicates(documents(spark, base))
