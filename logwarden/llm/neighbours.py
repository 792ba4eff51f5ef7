"""Approximate nearest neighbours by the order of pivots.

A few vectors serve as pivots.  Every vector is represented by the pivots in
order of nearness, and posted in the inverted file of each pivot with its place
in that order.  Vectors that are near each other see the pivots in nearly the
same order, so a query ranks the vectors by the footrule distance (the sum of
the differences of places) and computes the true measure only for the best.
"""

from __future__ import annotations

import math
import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.session import materialize


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` (doubles) of vectors that can be compared.

    Vectors that are null, zero or hold a null or non-finite component take no
    part, and rows that repeat both columns count once.
    """
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    v = F.col("embedding")
    kept = vectors.select("vec_id", v.cast("array<double>").alias("embedding")).filter("vec_id is not null")
    return kept.filter(F.forall(v, finite) & F.exists(v, lambda x: x != 0)).dropDuplicates()


class Pivots:
    """Orders of nearness to the pivots.

    Vectors get one more component that makes all of them as long as the
    longest; then the largest inner product with a query is the smallest
    distance, and pivots near a query are near its neighbours.
    """

    def __init__(self, vectors: np.ndarray, longest: float):
        self.longest = longest
        self.vectors = self.extended(vectors)

    def extended(self, vectors: np.ndarray) -> np.ndarray:
        rest = np.sqrt(np.maximum(self.longest**2 - (vectors**2).sum(axis=1), 0))
        return np.column_stack([vectors, rest])

    def places(self, vectors: np.ndarray, query: bool = False) -> np.ndarray:
        """One row per pivot, its inverted file: the pivot's place in the order of each vector."""
        own = np.column_stack([vectors, np.zeros(len(vectors))]) if query else self.extended(vectors)
        order = np.argsort(-(own @ self.vectors.T), axis=1, kind="stable")
        places = np.empty_like(order, dtype=np.int16)
        np.put_along_axis(places, order, np.arange(order.shape[1], dtype=np.int16)[None], axis=1)
        return np.ascontiguousarray(places.T)


def _nearest(pivots: Pivots, k: int, share: float):
    """Search one block of vectors for one block of queries."""

    def search(queries: pd.DataFrame, block: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(block):
            block = block.sort_values("vec_id")  # ties in the footrule go to smaller ids
            ids, vectors = block["vec_id"].to_numpy(), np.stack(block["embedding"].to_list())
            asked = np.stack(queries["embedding"].to_list())
            files, own = pivots.places(vectors), pivots.places(asked, query=True).T
            best = min(len(ids), math.ceil(share * len(ids)) + k)
            position = np.arange(len(ids))
            for query_id, query, places in zip(queries["vec_id"], asked, own, strict=True):
                footrule = np.zeros(len(ids), np.int32)
                for file, place in zip(files, places, strict=True):
                    footrule += np.abs(file - place)
                found = np.argpartition(footrule * np.int64(len(ids)) + position, best - 1)[:best]
                found = found[ids[found] != query_id]
                score = (vectors[found] * query).sum(axis=1)
                for i in np.lexsort((ids[found], -score))[:k]:
                    out.append((query_id, int(ids[found[i]]), float(score[i])))
        return pd.DataFrame(out, columns=["query_id", "vec_id", "score"])

    return search


def nearest(
    vectors: DataFrame, is_query: Column, k: int = 20, pivots: int = 128, share: float = 0.25, block: int = 20_000, queries: int = 5_000
) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, other than itself.

    Vectors and queries meet in blocks of about ``block`` and ``queries`` rows,
    dealt out by a hash, so no task grows with the table.  In each block the
    true measure is computed for the ``share`` of vectors that the pivots rank
    first: more of them find more of the true neighbours.
    """
    vectors = materialize(usable(vectors))
    size = vectors.agg(F.count("*").alias("n"), F.max(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x * x)).alias("most")).first()
    kind = "query_id long, vec_id long, score double"
    if not size.n:
        found = vectors.sparkSession.createDataFrame([], kind)
    else:
        chosen = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(pivots).collect()
        search = _nearest(Pivots(np.array([r.embedding for r in chosen]), math.sqrt(size.most)), k, share)
        asked = materialize(vectors.filter(is_query))
        rows, columns = math.ceil(size.n / block), max(1, math.ceil(asked.count() / queries))

        def dealt(table: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
            every = F.explode(F.sequence(F.lit(0), F.lit(m - 1))).alias(other)
            return table.select("*", F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int").alias(own), every)

        left = dealt(asked, "column", columns, "row", rows).groupBy("row", "column")
        right = dealt(vectors, "row", rows, "column", columns).groupBy("row", "column")
        found = left.cogroup(right).applyInPandas(search, kind)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.select("query_id", F.row_number().over(order).alias("rank"), "vec_id", "score").filter(F.col("rank") <= k)


def embedding_neighbours(spark: SparkSession, base: str) -> DataFrame:
    """The 20 nearest vectors found for each twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(os.path.join(base, "embeddings.parquet"))
    return nearest(vectors, F.col("vec_id") % 20 == 0)
