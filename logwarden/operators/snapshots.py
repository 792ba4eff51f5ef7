"""Small tables that every micro-batch of a stream replaces as a whole.

A micro-batch reads what the one before it has left and writes its own
snapshot.  If it is run again after a restart, it reads the same one and
replaces its own, so it has no effect twice.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.schemas import POSITION


def numbered_folders(spark: SparkSession, path: str, name: str) -> list[int]:
    """The numbers of the folders ``<name>=<number>`` in ``path``, ascending."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(path)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    names = [entry.getPath().getName() for entry in fs.listStatus(root)] if fs.exists(root) else []
    return sorted(int(n.split("=", 1)[1]) for n in names if n.startswith(f"{name}="))


def is_written(spark: SparkSession, folder: str) -> bool:
    """True if Spark has finished writing ``folder``."""
    done = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder, "_SUCCESS")
    return done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done)


class Snapshots:
    """Snapshots of one table in ``path``, by batch id; those that this object wrote are removed once two newer ones exist."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark, self.path, self.schema = spark, path, schema
        self._written: list[str] = []

    def before(self, batch_id: int | None = None) -> DataFrame:
        """The newest snapshot older than ``batch_id`` (or of all), empty if there is none."""
        ids = [i for i in numbered_folders(self.spark, self.path, "batch") if batch_id is None or i < batch_id]
        if not ids:
            return self.spark.createDataFrame([], self.schema).limit(0)  # known to be empty before any task runs
        return self.spark.read.schema(self.schema).parquet(os.path.join(self.path, f"batch={ids[-1]}"))

    def fixed(self, batch_id: int, table: Callable[[], DataFrame]) -> DataFrame:
        """The snapshot of this micro-batch; ``table()`` is written as such unless an earlier attempt has done so."""
        if not is_written(self.spark, os.path.join(self.path, f"batch={batch_id}")):
            self.write(table(), batch_id)
        return self.before(batch_id + 1)

    def write(self, table: DataFrame, batch_id: int) -> None:
        folder = os.path.join(self.path, f"batch={batch_id}")
        table.write.mode("overwrite").parquet(folder)
        self._written = [f for f in self._written if f != folder] + [folder]
        while len(self._written) > 3:
            old = self.spark.sparkContext._jvm.org.apache.hadoop.fs.Path(self._written.pop(0))
            old.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration()).delete(old, True)


class SeenPositions:
    """Which positions of a topic a stream has had, as ranges without gaps.

    The ranges grow with the number of gaps in the offsets, not with messages.
    A micro-batch only meets those that lie among its own offsets, so a stream
    without late copies meets next to none.
    """

    BLOCK_BITS = 12  # ranges and messages are matched by blocks of 4096 offsets
    SMALL = 100_000  # ranges of this number are sent to all tasks

    def __init__(self, spark: SparkSession, path: str):
        self.snapshots = Snapshots(spark, path, "kafka_partition INT, first BIGINT, last BIGINT")

    def only_new(self, batch: DataFrame, batch_id: int) -> DataFrame:
        """The messages of a micro-batch that no earlier one had, each position once.

        Each use of a micro-batch reads all of its columns from the source again,
        so its span, one row per partition, is fetched once, and only if needed.
        """
        ranges = self.snapshots.before(batch_id)
        if ranges.isEmpty():
            return batch.dropDuplicates(POSITION)
        span = batch.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("low"), F.max("kafka_offset").alias("high"))
        span = batch.sparkSession.createDataFrame(span.toArrow())
        near = ranges.join(span, "kafka_partition").filter("last >= low AND first <= high")
        blocks = F.sequence(*[F.shiftright(F.expr(e), self.BLOCK_BITS) for e in ("greatest(first, low)", "least(last, high)")])
        near = near.select(F.col("kafka_partition").alias("p"), "first", "last", F.explode(blocks).alias("block"))
        if near.count() <= self.SMALL:
            near = F.broadcast(near)
        known = (
            (F.col("kafka_partition") == F.col("p"))
            & (F.shiftright("kafka_offset", self.BLOCK_BITS) == F.col("block"))
            & F.col("kafka_offset").between(F.col("first"), F.col("last"))
        )
        return batch.join(near, known, "left_anti").dropDuplicates(POSITION)

    def remember(self, batch: DataFrame, batch_id: int) -> None:
        """Add the positions of a micro-batch, or those ``only_new`` in it, after its output is written."""
        block = F.shiftright("kafka_offset", self.BLOCK_BITS)
        runs = batch.select(*POSITION).distinct().selectExpr(
            "kafka_partition",
            "kafka_offset",
            f"kafka_offset - row_number() OVER (PARTITION BY kafka_partition, shiftright(kafka_offset, {self.BLOCK_BITS}) ORDER BY kafka_offset) AS run",
        )
        runs = runs.groupBy("kafka_partition", block.alias("block"), "run").agg(F.min("kafka_offset").alias("first"), F.max("kafka_offset").alias("last"))
        ranges = self.snapshots.before(batch_id).union(runs.select("kafka_partition", "first", "last"))
        so_far = "OVER (PARTITION BY kafka_partition ORDER BY first, last ROWS BETWEEN UNBOUNDED PRECEDING AND"
        starts = ranges.selectExpr("*", f"coalesce(first > 1 + max(last) {so_far} 1 PRECEDING), true) AS starts")
        joined = starts.selectExpr("*", f"count_if(starts) {so_far} CURRENT ROW) AS number").groupBy("kafka_partition", "number")
        merged = joined.agg(F.min("first").alias("first"), F.max("last").alias("last"))
        self.snapshots.write(merged.select("kafka_partition", "first", "last"), batch_id)
