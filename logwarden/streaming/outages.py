"""Scoring through a model service that fails at times, without losing a log or scoring one twice."""

from __future__ import annotations

import os
import time
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.decode import REJECTED, VALID
from logwarden.functions.render import alert_json, log_struct_of, request_json
from logwarden.functions.replies import SCORED, decode_replies
from logwarden.operators.remote import NOT_CALLED, CircuitBreaker, HttpTransport, ReplayTransport, score_remote
from logwarden.operators.snapshots import is_written
from logwarden.operators.upsert import VersionedTable
from logwarden.schemas import LOG_SCHEMA, POSITION
from logwarden.session import read_table, run_folder
from logwarden.sources.sinks import BatchWriter, folder_batches
from logwarden.sources.topic import DEFAULT_TOPIC
from logwarden.streaming.jobs import on_messages, read_batches

QUEUED = T.StructType().add("kafka_partition", "integer").add("kafka_offset", "long").add("attempts", "integer").add("log", LOG_SCHEMA)


class HttpService:
    """The model service at a URL; it may answer any log at the next call."""

    def __init__(self, url: str, max_in_flight: int = 50, deadline_s: float = 5.0, failures: int = 20, pause_s: float = 1.0):
        self.url, self.max_in_flight, self.deadline_s, self.failures, self.pause_s = url, max_in_flight, deadline_s, failures, pause_s

    def attach(self, queue: DataFrame) -> DataFrame:
        """Add what calls for these logs need; asked once per micro-batch, and kept while a log waits."""
        return queue

    def may_answer(self) -> Column:
        return F.lit(True)

    def call(self, queue: DataFrame) -> DataFrame:
        """Add ``http_status`` and ``body`` to queued logs."""
        url, failures, pause_s = self.url, self.failures, self.pause_s
        factory = lambda: CircuitBreaker(HttpTransport(url), failures, pause_s)
        rows = queue.withColumn("request", request_json(F.col("log")))
        return score_remote(rows, factory, "request", self.max_in_flight, self.deadline_s, "drop").drop("request")


class RecordedService(HttpService):
    """Answers the n-th call for a message with its n-th recorded reply, and none after the last."""

    def __init__(self, spark: SparkSession, base: str, topic: str, **limits):
        super().__init__("", **({"pause_s": 0.01} | limits))
        calls = read_table(spark, base, "model_replies").filter(F.col("topic") == topic)
        replies = F.array_sort(F.collect_list(F.struct("call_id", "http_status", "body"))).alias("replies")
        self.replies = calls.groupBy(*POSITION).agg(replies)

    def attach(self, queue: DataFrame) -> DataFrame:
        return queue.join(self.replies, POSITION, "left")

    def may_answer(self) -> Column:
        return F.coalesce(F.col("attempts") < F.size("replies"), F.lit(False))

    def call(self, queue: DataFrame) -> DataFrame:
        failures, pause_s = self.failures, self.pause_s
        reply = F.col("replies")[F.col("attempts")]
        rows = queue.withColumns({"request": request_json(F.col("log")), "status_then": reply["http_status"], "body_then": reply["body"]})
        factory = lambda: CircuitBreaker(ReplayTransport(), failures, pause_s)
        called = score_remote(rows, factory, "request", self.max_in_flight, self.deadline_s, "drop", ["status_then", "body_then"])
        return called.drop("request", "status_then", "body_then")


def queue_of(spark: SparkSession, out: str) -> VersionedTable:
    """The logs of a run in ``out`` that still wait for a score."""
    return VersionedTable(spark, os.path.join(out, "queue"), POSITION, "attempts", QUEUED)


def _call_in_rounds(spark: SparkSession, waiting: DataFrame, service: HttpService, folder: str) -> list[DataFrame]:
    """Call until every log is scored or can't be; the rounds' logs with ``cause``, and verdicts where they are scored.

    Each round is written before the next one starts, so a restart goes on from
    the last one and no log that has its score is sent again.  A log that still
    waits keeps what the service attached to it, so that isn't looked up again.
    """
    rounds, waiting = [], service.attach(waiting)
    attached = [c for c in waiting.columns if c not in QUEUED.names]
    while True:
        path = os.path.join(folder, f"round={len(rounds)}")
        if not is_written(spark, path):
            replies = decode_replies(service.call(waiting.filter(service.may_answer())))
            calls = (F.col("attempts") + F.when(F.col("http_status") == NOT_CALLED, 0).otherwise(1)).cast("int")
            verdict = [F.col("reconstruction_error").alias("error"), F.col("is_anomaly").alias("anomaly"), F.col("reply_cause").alias("cause")]
            kept = [F.when(F.col("reply_cause") != SCORED, F.col(c)).alias(c) for c in attached]
            replies.select(*POSITION, calls.alias("attempts"), "log", *kept, *verdict).write.mode("overwrite").parquet(path)
        rounds.append(spark.read.parquet(path))
        waiting = rounds[-1].filter(F.col("cause") != SCORED).select(*QUEUED.names, *attached)
        if waiting.filter(service.may_answer()).isEmpty():
            return rounds
        if rounds[-1].filter(F.col("cause") == SCORED).isEmpty():
            time.sleep(service.pause_s)  # the service is down; the topic keeps what comes in the meantime


def score_through_outages(
    spark: SparkSession,
    base: str | None = None,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    service: HttpService | None = None,
    trigger: str = "available",
    messages: DataFrame | None = None,
    publish: BatchWriter | None = None,
) -> DataFrame:
    """Score the log stream through a service that fails at times: each log is called until it has a score, and never after.

    While the service is down, a few probes go out and everything else waits.
    A log that the service won't answer any more stays in the queue
    (``queue_of``), and is tried again with the next micro-batch.  Alerts are
    published once each, to ``publish`` or ``<out>/alerts``.  Returns each scored
    log's number of calls, error and flag.
    """
    out = out or run_folder(spark, "score_through_outages")
    service = service or RecordedService(spark, base, topic)
    publish = publish or folder_batches(os.path.join(out, "alerts"), [*POSITION, "value"])
    quarantine = folder_batches(os.path.join(out, "quarantine"), [*POSITION, "broker_time", "raw", "reason"])
    queue = queue_of(spark, out)

    def handle(batch: DataFrame, batch_id: int) -> None:
        start = os.path.join(out, "waiting", f"batch={batch_id}")
        if not is_written(spark, start):
            logs = batch.filter(F.col("outcome") == VALID).select(*POSITION, F.lit(0).alias("attempts"), log_struct_of().alias("log"))
            logs.withColumn("queued", F.lit(False)).union(queue.live().withColumn("queued", F.lit(True))).write.mode("overwrite").parquet(start)
        waiting = spark.read.parquet(start)
        rounds = reduce(DataFrame.union, _call_in_rounds(spark, waiting.drop("queued"), service, os.path.join(out, "calls", f"batch={batch_id}")))
        last = rounds.groupBy(*POSITION).agg(F.max("attempts").alias("calls"), F.bool_or(F.col("cause") == SCORED).alias("scored"))
        now = waiting.join(last, POSITION, "left").withColumn("deleted", F.coalesce("scored", F.lit(False)))
        changed = now.filter("queued AND calls IS NOT NULL OR NOT queued AND NOT deleted")
        queue.merge(changed.withColumn("attempts", F.coalesce("calls", "attempts")).select(*QUEUED.names, "deleted"))
        alerts = rounds.filter((F.col("cause") == SCORED) & F.col("anomaly"))
        publish(alerts.withColumn("value", alert_json(F.col("log"), F.col("error"), F.col("anomaly"))), batch_id)
        quarantine(batch.filter(F.col("outcome") == REJECTED), batch_id)

    on_messages(spark, base, topic, messages, out, trigger, handle)
    return scored_in(spark, out)


def scored_in(spark: SparkSession, out: str) -> DataFrame:
    """The logs that a run in ``out`` has scored so far."""
    schema = "kafka_partition INT, kafka_offset BIGINT, attempts INT, error DOUBLE, anomaly BOOLEAN, cause STRING"
    rows = read_batches(spark, os.path.join(out, "calls"), schema).filter(F.col("cause") == SCORED)
    return rows.select(*POSITION, F.col("attempts").cast("long"), "error", "anomaly")
