"""Alert sinks: a Kafka topic or a folder of text messages.

Alerts are message values only, with no key and no headers.  Both writers
need a checkpoint location: the folder sink commits each micro-batch through
its metadata log (exactly once); the Kafka sink is at least once, so a
restart may resend the last uncommitted micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

# Writes one micro-batch, given with its id; a batch replayed after a restart comes with the same id.
BatchWriter = Callable[[DataFrame, int], None]


def folder_batches(path: str, columns: list[str]) -> BatchWriter:
    """Write each micro-batch to its own Parquet folder; a replayed batch replaces its own rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select(*columns).write.mode("overwrite").parquet(os.path.join(path, f"batch={batch_id}"))

    return write


def kafka_batches(bootstrap_servers: str, topic: str) -> BatchWriter:
    """Publish the ``value`` column of each micro-batch to a Kafka topic, without key or headers; at least once."""

    def write(batch: DataFrame, batch_id: int) -> None:
        batch.select("value").write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers).option("topic", topic).save()

    return write


def folder_writer(values: DataFrame, path: str, checkpoint: str) -> DataStreamWriter:
    """Write the ``value`` column as text lines into ``path``."""
    return values.select("value").writeStream.format("text").option("path", path).option(
        "checkpointLocation", checkpoint
    )


def kafka_writer(values: DataFrame, bootstrap_servers: str, topic: str, checkpoint: str) -> DataStreamWriter:
    """Publish the ``value`` column to one Kafka topic (needs the spark-sql-kafka package)."""
    return (
        values.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
    )
