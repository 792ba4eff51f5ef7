"""The account of a detection run: where it stands and what became of every message."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.decode import DROPPED, REJECTED, VALID
from logwarden.functions.replies import BAD_BODY, HTTP_ERROR, NO_REPLY, SCORED
from logwarden.operators.snapshots import Snapshots

#: Everything that can become of a message, each counted under its own name.
OUTCOMES = ["nulls", "rejected", NO_REPLY, HTTP_ERROR, BAD_BODY, "quiet", "alerts"]


class RunAccount:
    """Counts per partition, kept in ``<out>/account``, and committed positions, in ``<out>/offsets``.

    Both are written after a micro-batch's output, so a position is never ahead
    of it, and both continue after a restart.  A partition that can't be scored
    any more shows up at once: ``no_reply`` grows while ``quiet`` stands still.
    """

    def __init__(self, spark: SparkSession, out: str, topic: str, group_id: str = "anomaly-detector"):
        counts = ", ".join(f"{name} BIGINT" for name in ["messages", *OUTCOMES])
        self._counts = Snapshots(spark, os.path.join(out, "account"), f"kafka_partition INT, committed_offset BIGINT, {counts}")
        self._offsets = Snapshots(
            spark,
            os.path.join(out, "offsets"),
            "group_id STRING, topic STRING, kafka_partition INT, committed_offset BIGINT, committed_at TIMESTAMP, leader_epoch INT, metadata STRING",
        )
        self.topic, self.group_id = topic, group_id

    def add(self, decoded: DataFrame, replied: DataFrame, batch_id: int) -> None:
        """Add a micro-batch: its ``decoded`` messages and, for those that are logs, the scorer's ``replied``."""
        unscored = F.when(F.col("outcome") == DROPPED, "nulls").when(F.col("outcome") == REJECTED, "rejected")
        verdict = F.when(F.col("reply_cause") != SCORED, F.col("reply_cause")).when(F.col("anomaly"), "alerts").otherwise("quiet")
        each = decoded.filter(F.col("outcome") != VALID).select("kafka_partition", "kafka_offset", unscored.alias("what"))
        each = each.union(replied.select("kafka_partition", "kafka_offset", verdict.alias("what")))
        new = each.groupBy("kafka_partition").agg(
            (F.max("kafka_offset") + 1).alias("committed_offset"),
            F.count("*").alias("messages"),
            *[F.count_if(F.col("what") == name).alias(name) for name in OUTCOMES],
        )
        sums = [F.sum(name).alias(name) for name in ["messages", *OUTCOMES]]
        total = self._counts.before(batch_id).union(new).groupBy("kafka_partition").agg(F.max("committed_offset").alias("committed_offset"), *sums)
        self._counts.write(total, batch_id)
        commit = [F.lit(self.group_id), F.lit(self.topic), "kafka_partition", "committed_offset", F.current_timestamp()]
        committed = self._counts.before(batch_id + 1).select(*commit, F.lit(None).cast("int"), F.lit(None).cast("string"))
        self._offsets.write(committed.toDF(*self._offsets.before(0).columns), batch_id)

    def counts(self) -> DataFrame:
        """Per partition the next offset to read, its messages, and how many had each outcome."""
        return self._counts.before()

    def positions(self) -> DataFrame:
        """The newest committed offset of each partition, in the form of a consumer group's commits."""
        return self._offsets.before()
