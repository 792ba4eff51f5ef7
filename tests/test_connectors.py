"""Connector shapes that need no broker: Kafka column mapping and writer set-up."""

import datetime as dt
import os
import tempfile

from pyspark.sql import functions as F

from logwarden.functions.decode import decode_logs
from logwarden.schemas import MESSAGE_SCHEMA
from logwarden.sources.sinks import folder_writer, kafka_writer
from logwarden.sources.topic import kafka_columns

KAFKA_SCHEMA = (
    "key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, "
    "timestampType INT, headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def test_kafka_rows_map_to_message_columns(spark):
    # A made-up record shaped like the Kafka source's output.
    row = (b"acct-1", b'{"status":200}', "api-logs", 3, 42, dt.datetime(2026, 3, 2, 0, 0, 0), 0, [("trace-id", b"ab")])
    raw = spark.createDataFrame([row], KAFKA_SCHEMA)
    mapped = kafka_columns(raw)
    assert mapped.schema.simpleString() == MESSAGE_SCHEMA.simpleString()
    got = decode_logs(mapped).first()
    assert (got["kafka_partition"], got["kafka_offset"], got["status"], got["outcome"]) == (3, 42, 200, "valid")


def test_alert_writers_build_without_starting(spark):
    values = spark.readStream.format("rate").load().select(F.col("value").cast("string").alias("value"))
    folder = tempfile.mkdtemp(prefix="sink-")
    assert folder_writer(values, os.path.join(folder, "out"), os.path.join(folder, "ck")) is not None
    assert kafka_writer(values, "localhost:9092", "sink-topic", os.path.join(folder, "ck2")) is not None
