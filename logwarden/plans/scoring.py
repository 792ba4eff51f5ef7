"""Scoring decoded logs through the model service and building verdicts.

The service's answers come from a recorded call log (``model_replies``): the
reply to a message is its call with the greatest ``call_id``, and a message
without a call got no reply.  ``score_remote`` replays those answers through
the real client path (bounded in-flight calls, deadlines); the other jobs use
the same answers as a keyed join, which needs no Python at all.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.render import alert_json, log_struct_of, request_json
from logwarden.functions.replies import SCORED, decode_replies
from logwarden.operators.remote import ReplayTransport, latest_calls, score_remote
from logwarden.operators.upsert import VersionedTable
from logwarden.schemas import LOG_FIELD_NAMES, POSITION
from logwarden.session import is_directory, materialize, read_table, run_folder
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages


def _calls(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "model_replies")


def scoring_requests(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Request body per decoded log: the flat log as JSON, nulls written out."""
    logs = decoded_logs(read_messages(spark, base), topic)
    return logs.select(*POSITION, request_json(log_struct_of()).alias("body"))


def score_remote_job(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    max_in_flight: int = 50,
    deadline_s: float = 5.0,
) -> DataFrame:
    """One service call per decoded log, with the reply's status and body on its own row.

    The recorded reply travels with the row as call context; the scorer sends
    the request body once per row through a bounded pool with a deadline.
    """
    logs = decoded_logs(read_messages(spark, base), topic).select(
        *POSITION, request_json(log_struct_of()).alias("request")
    )
    recorded = latest_calls(_calls(spark, base), topic).select(
        *POSITION, F.col("http_status").alias("_rec_status"), F.col("body").alias("_rec_body")
    )
    rows = logs.join(recorded, on=POSITION, how="left")
    scored = score_remote(
        rows,
        ReplayTransport,
        request_col="request",
        max_in_flight=max_in_flight,
        deadline_s=deadline_s,
        context_cols=["_rec_status", "_rec_body"],
    )
    return scored.select(*POSITION, "http_status", "body")


def structure_replies(spark: SparkSession, base: str) -> DataFrame:
    """Calls whose reply decodes, with score and flag."""
    calls = decode_replies(_calls(spark, base).select("call_id", "http_status", "body"))
    return calls.filter(F.col("reply_cause") == SCORED).select("call_id", "reconstruction_error", "is_anomaly")


def replied_logs(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded logs with their message columns and the decoded latest reply.

    Columns: message columns, the nine log fields, ``call_id``, ``http_status``,
    ``body``, ``reconstruction_error``, ``is_anomaly`` and ``reply_cause``.
    The dedup of the logs and the latest-call aggregate are both keyed on the
    position, so the join reuses their partitioning.
    """
    logs = decoded_logs(read_messages(spark, base), topic)
    calls = latest_calls(_calls(spark, base), topic)
    return decode_replies(logs.join(calls, on=POSITION, how="left"))


def scored_logs(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Decoded logs whose latest reply decodes, with error and anomaly."""
    return decoded_logs(read_messages(spark, base), topic).join(verdicts_of_calls(spark, base, topic), on=POSITION)


def verdicts_of_calls(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``error`` and ``anomaly`` of each message whose latest reply decodes."""
    replies = decode_replies(latest_calls(_calls(spark, base), topic)).filter(F.col("reply_cause") == SCORED)
    return replies.select(*POSITION, F.col("reconstruction_error").alias("error"), F.col("is_anomaly").alias("anomaly"))


def flagged_logs(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """``scored_logs`` that the service flagged; only their messages are decoded."""
    flagged = verdicts_of_calls(spark, base, topic).filter("anomaly")
    return decoded_logs(read_messages(spark, base).filter(F.col("topic") == topic).join(flagged, on=POSITION), topic)


def drop_unscored(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Counts of decoded logs per scoring outcome: scored, no_reply, http_error, bad_body."""
    rows = replied_logs(spark, base, topic)
    return rows.groupBy(F.col("reply_cause").alias("cause")).agg(F.count(F.lit(1)).alias("logs"))


def retry_unscored_logs(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None) -> DataFrame:
    """Decoded logs that no call has scored, with their calls and the cause of the last one.

    Their requests are added to ``<out>/queue``.  A log that is queued there
    already isn't queued again, so a repeated run adds nothing.
    """
    out = out or run_folder(spark, "retry_unscored_logs")
    logs = decoded_logs(read_messages(spark, base), topic, columns=LOG_FIELD_NAMES)
    calls = _calls(spark, base).filter(F.col("topic") == topic).select("call_id", *POSITION, "http_status", "body")
    tried = decode_replies(calls).groupBy(*POSITION).agg(
        F.count_distinct("call_id").alias("attempts"),
        F.max_by("reply_cause", "call_id").alias("last_cause"),
        F.bool_or(F.col("reply_cause") == SCORED).alias("scored"),
    )
    unscored = logs.join(tried, POSITION, "left").filter(~F.coalesce("scored", F.lit(False)))
    attempts = F.coalesce("attempts", F.lit(0)).alias("attempts")
    unscored = materialize(unscored.select(*POSITION, attempts, "last_cause", log_struct_of().alias("log")))

    queue, requests = os.path.join(out, "queue"), unscored.select(*POSITION, request_json(F.col("log")).alias("body"))
    if is_directory(spark, queue):
        requests = requests.join(spark.read.schema(requests.schema).parquet(queue), POSITION, "left_anti")
    requests.write.mode("append").parquet(queue)
    return unscored


def attach_verdict(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Output records: position, nested log, error and anomaly, for every scored log."""
    rows = scored_logs(spark, base, topic)
    return rows.select(*POSITION, log_struct_of().alias("log"), "error", "anomaly")


def keep_flagged(scored: DataFrame) -> DataFrame:
    """Only rows the service flagged; the score plays no part."""
    return scored.filter(F.col("anomaly"))


def render_scored_alerts(scored: DataFrame) -> DataFrame:
    """Alert JSON for flagged scored logs (``kafka_partition, kafka_offset, alert``)."""
    flagged = keep_flagged(scored)
    return flagged.select(*POSITION, alert_json(log_struct_of(), F.col("error"), F.col("anomaly")).alias("alert"))


def replay_alerts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Alerts of a one-off backfill: position, broker time, nine log fields, error."""
    rows = flagged_logs(spark, base, topic)
    return rows.select(*POSITION, "broker_time", *LOG_FIELD_NAMES, "error")


def client_alert_rate(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per caller account: scored requests, flagged requests and their ratio."""
    rows = scored_logs(spark, base, topic)
    agg = rows.groupBy("msg_key").agg(
        F.count(F.lit(1)).alias("scored"), F.sum(F.col("anomaly").cast("long")).alias("alerts")
    )
    return agg.select("msg_key", "scored", "alerts", (F.col("alerts") / F.col("scored")).alias("rate"))


def trace_id(headers) -> F.Column:
    """Value of the first header named exactly 'trace-id' with a non-null value, as text."""
    first = F.try_element_at(
        F.filter(headers, lambda h: (h["name"] == F.lit("trace-id")) & h["value"].isNotNull()), F.lit(1)
    )
    return F.make_valid_utf8(first["value"].cast("string"))


def was_retried(headers) -> F.Column:
    """True when some header is named 'retry'."""
    return F.coalesce(F.exists(headers, lambda h: h["name"] == F.lit("retry")), F.lit(False))


def enriched_alerts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Alerts with caller account, trace id and broker time for routing and tracing."""
    rows = flagged_logs(spark, base, topic)
    return rows.select(
        *POSITION,
        F.make_valid_utf8(F.col("msg_key").cast("string")).alias("account"),
        trace_id(F.col("headers")).alias("trace_id"),
        "broker_time",
        "endpoint",
        "requestId",
        "error",
    )


def rescore_disagreements(spark: SparkSession, base: str) -> DataFrame:
    """Messages with two or more decodable calls whose flags disagree."""
    calls = decode_replies(_calls(spark, base).select("call_id", "topic", *POSITION, "http_status", "body"))
    ok = calls.filter(F.col("reply_cause") == SCORED)
    agg = ok.groupBy("topic", *POSITION).agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("is_anomaly").cast("long")).alias("flagged"),
        F.min("reconstruction_error").alias("min_error"),
        F.max("reconstruction_error").alias("max_error"),
    )
    return agg.filter((F.col("calls") >= 2) & (F.col("flagged") > 0) & (F.col("flagged") < F.col("calls")))


def model_call_stats(spark: SparkSession, base: str) -> DataFrame:
    """Daily service health: calls, unanswered calls, non-2xx replies, latency p50/p99."""
    from logwarden.functions.timecols import utc_date
    from logwarden.operators.quantiles import discrete_percentiles

    calls = _calls(spark, base).select(
        utc_date(F.col("sent_at")).alias("day"), "http_status", "latency_ms"
    )
    counts = calls.groupBy("day").agg(
        F.count(F.lit(1)).alias("calls"),
        F.sum(F.col("http_status").isNull().cast("long")).alias("no_reply"),
        F.sum((F.col("http_status").isNotNull() & ~F.col("http_status").between(200, 299)).cast("long")).alias(
            "non_2xx"
        ),
    )
    pct = discrete_percentiles(calls, ["day"], "latency_ms", {"p50_ms": "0.5", "p99_ms": "0.99"})
    return counts.join(pct, on="day", how="left").select(
        "day", "calls", "no_reply", "non_2xx", F.col("p50_ms").cast("int"), F.col("p99_ms").cast("int")
    )


def alert_calls(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Every decodable call on a decoded log: position, call id, the log's request id, score and flag."""
    logs = decoded_logs(read_messages(spark, base), topic).select(*POSITION, F.col("requestId").alias("request_id"))
    calls = decode_replies(
        _calls(spark, base).filter(F.col("topic") == F.lit(topic)).select("call_id", *POSITION, "http_status", "body")
    ).filter(F.col("reply_cause") == SCORED)
    return calls.join(logs, on=POSITION).select(
        *POSITION, "call_id", "request_id", F.col("reconstruction_error").alias("error"), "is_anomaly"
    )


ALERT_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("call_id", T.LongType()),
        T.StructField("request_id", T.StringType()),
        T.StructField("error", T.DoubleType()),
    ]
)


def alert_table(spark: SparkSession, path: str) -> VersionedTable:
    """The alert table keyed by source message; the greatest call id wins."""
    return VersionedTable(spark, path, POSITION, "call_id", ALERT_TABLE_SCHEMA)


def merge_calls(table: VersionedTable, calls: DataFrame) -> int:
    """Merge decodable calls: a true flag inserts or replaces the row, a false flag deletes it."""
    return table.merge(calls.withColumn("deleted", ~F.col("is_anomaly")))


def merge_alerts_idempotent(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, chunks: int = 3
) -> DataFrame:
    """Apply the call log to a keyed alert table as successive merges, in call-id order.

    The calls are cut into ``chunks`` consecutive call-id ranges and merged one
    range at a time, as a consumer would after each batch.  Each merge keeps,
    per message, the row of its greatest call id, so the order of arrival
    inside a merge does not matter and replaying a range changes nothing.
    Returns the live rows of the final table.
    """
    out = out or run_folder(spark, "merge_alerts_idempotent")
    # The decoded calls feed several merges; keep them (spilling to disk as needed).
    calls = alert_calls(spark, base, topic).persist()
    try:
        table = alert_table(spark, out)
        span = calls.agg(F.min("call_id").alias("lo"), F.max("call_id").alias("hi")).first()
        if span["lo"] is not None:
            lo, hi = span["lo"], span["hi"]
            width = (hi - lo) // chunks + 1
            for i in range(chunks):
                start, stop = lo + i * width, lo + (i + 1) * width
                merge_calls(table, calls.filter((F.col("call_id") >= start) & (F.col("call_id") < stop)))
    finally:
        calls.unpersist()
    return table.live()


def header_trace_ids(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Trace id header and retry marker of each message."""
    from logwarden.sources.topic import topic_messages

    msgs = topic_messages(read_messages(spark, base).select("topic", *POSITION, "headers"), topic)
    return msgs.select(*POSITION, trace_id(F.col("headers")).alias("trace_id"), was_retried(F.col("headers")).alias("retried"))


def replay_alerts_batch(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None) -> DataFrame:
    """Bounded backfill of the detection job: write the alert table and the quarantine, replacing earlier runs.

    One pass decodes every message once; flagged logs and rejected messages
    are written together into one table partitioned by ``kind`` ('alert' or
    'quarantine'), overwriting the previous run.  Returns the alert rows read
    back, so a second run over unchanged input returns the same rows.
    """
    from logwarden.functions.decode import REJECTED, VALID
    from logwarden.plans.ingest import decode_outcomes

    out = out or run_folder(spark, "replay_alerts_batch")
    rows = decode_outcomes(spark, base, topic).select(
        *POSITION, "broker_time", "payload", "outcome", "reason", *LOG_FIELD_NAMES
    )
    replied = decode_replies(rows.join(latest_calls(_calls(spark, base), topic), on=POSITION, how="left"))
    is_alert = (F.col("outcome") == VALID) & (F.col("reply_cause") == SCORED) & F.col("is_anomaly")
    kind = F.when(is_alert, F.lit("alert")).when(F.col("outcome") == REJECTED, F.lit("quarantine"))
    table = replied.select(
        *POSITION,
        "broker_time",
        *LOG_FIELD_NAMES,
        F.col("reconstruction_error").alias("error"),
        F.when(F.col("outcome") == REJECTED, F.col("payload")).alias("raw"),
        "reason",
        kind.alias("kind"),
    ).filter(F.col("kind").isNotNull())
    table.write.mode("overwrite").partitionBy("kind").parquet(out)
    # A run without alerts or rejects leaves no folder for them, so the table is read with its schema.
    alerts = spark.read.schema(table.schema).parquet(out).filter(F.col("kind") == "alert")
    return alerts.select(*POSITION, "broker_time", *LOG_FIELD_NAMES, "error")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the test suite.

HEADER_TRACE_IDS_SQL = """
WITH m AS (SELECT DISTINCT kafka_partition, kafka_offset, headers FROM log_messages WHERE topic = 'api-logs')
SELECT kafka_partition, kafka_offset,
       decode(list_filter(headers, lambda h: h.name = 'trace-id' AND h.value IS NOT NULL)[1].value) AS trace_id,
       coalesce(len(list_filter(headers, lambda h: h.name = 'retry')) > 0, false) AS retried
FROM m"""

MODEL_CALL_STATS_SQL = """
WITH c AS (SELECT CAST(timezone('UTC', sent_at) AS DATE) AS day, http_status, latency_ms FROM model_replies),
r AS (SELECT day, latency_ms, row_number() OVER (PARTITION BY day ORDER BY latency_ms) AS rn,
             count(*) OVER (PARTITION BY day) AS n FROM c WHERE latency_ms IS NOT NULL),
p AS (SELECT day, min(latency_ms) FILTER (WHERE rn * 2 >= n) AS p50_ms,
             min(latency_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms FROM r GROUP BY day)
SELECT c.day, count(*) AS calls, count(*) FILTER (WHERE http_status IS NULL) AS no_reply,
       count(*) FILTER (WHERE http_status IS NOT NULL AND http_status NOT BETWEEN 200 AND 299) AS non_2xx,
       any_value(p.p50_ms) AS p50_ms, any_value(p.p99_ms) AS p99_ms
FROM c LEFT JOIN p ON c.day = p.day GROUP BY c.day"""
