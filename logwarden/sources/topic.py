"""Log-topic sources: a landed table, a folder stream or a live Kafka topic.

All three give the same columns (``MESSAGE_SCHEMA``): topic, kafka_partition,
kafka_offset, broker_time, msg_key, payload, headers.  Downstream transforms do
not care whether the DataFrame is a batch or a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.decode import VALID, decode_logs
from logwarden.operators.dedup import once_per_position
from logwarden.schemas import MESSAGE_SCHEMA, POSITION
from logwarden.session import read_table, stream_table

DEFAULT_TOPIC = "api-logs"


def read_messages(spark: SparkSession, base: str) -> DataFrame:
    """The landed messages table of a data folder."""
    return read_table(spark, base, "log_messages")


def spread_by_position(messages: DataFrame) -> DataFrame:
    """Hash-partition messages by position when the input has fewer splits than cores.

    Decoding is CPU-bound and runs where the rows are.  A large input already
    has many splits and is decoded in the scan stage; then only the decoded,
    pruned columns cross the position shuffle of the dedup.  An input with
    fewer splits than the cluster has task slots (one big file, one row
    group) is instead shuffled by position first: decoding then runs on every
    core, and the later dedup and position joins reuse this partitioning, so
    there is still a single shuffle.  The split count is known when the plan
    is built (a file listing, no job).
    """
    if messages.isStreaming:
        return messages
    spark = messages.sparkSession
    slots = spark.sparkContext.defaultParallelism
    if messages.rdd.getNumPartitions() >= slots:
        return messages
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return messages.repartition(max(parts, slots), *POSITION)


def topic_messages(messages: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages of one topic, one row per (partition, offset).

    The topic filter is pushed into the Parquet scan; landed copies are removed
    by position.
    """
    return once_per_position(messages.filter(F.col("topic") == F.lit(topic)))


def decoded_logs(
    messages: DataFrame, topic: str = DEFAULT_TOPIC, dedup: bool = True, columns: list[str] | None = None
) -> DataFrame:
    """Valid decoded logs of one topic, one row per message.

    Decoding is narrow; see ``spread_by_position`` for where it runs relative
    to the position dedup.  Without ``columns`` the result has the message
    columns plus the nine log fields, deduplicated by position (a sort-based
    aggregate keeping one row per position).  With ``columns`` it has the
    position plus those columns, and the dedup is a hash ``distinct`` over
    them: landed copies of a position are identical, so equal rows are
    exactly the copies, and the hash aggregate avoids sorting.
    """
    msgs = spread_by_position(messages.filter(F.col("topic") == F.lit(topic)))
    decoded = decode_logs(msgs)
    valid = decoded.filter(F.col("outcome") == F.lit(VALID)).drop("outcome", "problem", "reason", "text")
    if columns is not None:
        narrow = valid.select(*POSITION, *[c for c in columns if c not in POSITION])
        return narrow.distinct() if dedup else narrow
    return once_per_position(valid) if dedup else valid


def landed_log_stream(spark: SparkSession, base: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the landed messages table of a data folder, file by file."""
    opts = {"maxFilesPerTrigger": str(max_files_per_trigger)} if max_files_per_trigger else None
    return stream_table(spark, base, "log_messages", MESSAGE_SCHEMA, opts)


def kafka_log_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str = DEFAULT_TOPIC,
    starting_offsets: str = "earliest",
    group_id_prefix: str | None = None,
    max_offsets_per_trigger: int | None = None,
    extra_options: dict[str, str] | None = None,
) -> DataFrame:
    """Subscribe to one log topic by name, from the earliest offset by default.

    Needs the ``spark-sql-kafka-0-10`` package on the cluster.  Kafka's own
    columns are renamed to the landed-table names so every job reads both.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .option("includeHeaders", "true")
        .option("failOnDataLoss", "false")
    )
    if group_id_prefix:
        reader = reader.option("groupIdPrefix", group_id_prefix)
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    for k, v in (extra_options or {}).items():
        reader = reader.option(k, v)
    return kafka_columns(reader.load())


def kafka_columns(raw: DataFrame) -> DataFrame:
    """Rename the Kafka source's columns to the landed message columns."""
    return raw.select(
        F.col("topic"),
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("broker_time"),
        F.col("key").alias("msg_key"),
        F.col("value").alias("payload"),
        # Kafka names a header's name "key"; the message schema calls it "name".
        F.transform("headers", lambda h: F.struct(h["key"].alias("name"), h["value"].alias("value"))).alias("headers"),
    )
