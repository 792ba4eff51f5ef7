"""Caller accounts, message keys and duplicates.

One account key may send a large share of all traffic, so no job here gathers
one key's messages into a single task: per-key work is either a partial
aggregate (combined map-side before the shuffle) or split by time first.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.paths import route_templates
from logwarden.operators.sessions import slices_with_session
from logwarden.schemas import POSITION
from logwarden.session import materialize
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages, topic_messages

SESSION_GAP_US = 30 * 60 * 1_000_000


def _messages(spark: SparkSession, base: str, topic: str, cols: list[str]) -> DataFrame:
    return topic_messages(read_messages(spark, base).select("topic", *POSITION, *cols), topic)


def heavy_hitter_clients(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, min_share: float = 0.01
) -> DataFrame:
    """Caller accounts sending at least ``min_share`` of all messages of the topic (null keys count in the total)."""
    msgs = _messages(spark, base, topic, ["msg_key"])
    # Counts per account (null keys included) are read twice -- for the total
    # and for the filter -- so they are written once instead of recomputed.
    per_key = materialize(msgs.groupBy("msg_key").agg(F.count(F.lit(1)).alias("messages")))
    total = per_key.agg(F.sum("messages")).scalar()
    keyed = per_key.filter(F.col("msg_key").isNotNull())
    return keyed.filter(F.col("messages") >= F.lit(min_share) * total).select(
        "msg_key", "messages", (F.col("messages") / total).alias("share")
    )


def _misra_gries(capacity: int):
    """Per-partition Misra-Gries summary with at most ``capacity`` counters.

    Each Arrow batch is counted exactly (vectorized) and merged into the
    running summary; when it holds more than ``capacity`` keys, the
    (capacity+1)-th largest count is subtracted from every counter and
    non-positive ones are dropped (the mergeable-summary reduction).  A key's
    counter then undercounts it by at most the sum of subtractions, which is
    emitted alongside as ``slack`` and is at most n/(capacity+1).
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        summary = pd.Series(dtype="int64")
        slack = 0
        rows = 0
        for pdf in batches:
            rows += len(pdf)
            keys = pdf["msg_key"].dropna()
            if keys.empty:
                continue
            counts = keys.map(bytes).value_counts()
            summary = summary.add(counts, fill_value=0).astype("int64")
            if len(summary) > capacity:
                cut = int(summary.nlargest(capacity + 1).iloc[-1])
                slack += cut
                summary = summary[summary > cut] - cut
        out = pd.DataFrame({"msg_key": list(summary.index), "est": summary.to_numpy(dtype="int64")})
        out["slack"] = slack
        out["rows"] = rows
        # One marker row carries the partition totals even when the summary is empty.
        marker = pd.DataFrame({"msg_key": [None], "est": [0], "slack": [slack], "rows": [rows]})
        yield pd.concat([out.assign(rows=0, slack=0), marker], ignore_index=True)

    return run


def approx_heavy_hitters(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    min_share: float = 0.01,
    max_overcount: float = 0.001,
) -> DataFrame:
    """Heavy-hitter accounts from bounded-memory summaries (each task keeps at most 1/max_overcount counters).

    ``messages`` never undercounts a key and overcounts it by at most
    ``max_overcount * total``; every key with share >= ``min_share`` is
    reported, none with share < ``min_share - max_overcount``.
    """
    capacity = int(round(1.0 / max_overcount))
    msgs = _messages(spark, base, topic, ["msg_key"]).select("msg_key")
    schema = T.StructType(
        [
            T.StructField("msg_key", T.BinaryType()),
            T.StructField("est", T.LongType()),
            T.StructField("slack", T.LongType()),
            T.StructField("rows", T.LongType()),
        ]
    )
    parts = msgs.mapInPandas(_misra_gries(capacity), schema)
    totals = parts.agg(F.sum("rows").alias("total"), F.sum("slack").alias("slack"))
    total = totals.select("total").scalar()
    slack = totals.select("slack").scalar()
    est = parts.filter(F.col("msg_key").isNotNull()).groupBy("msg_key").agg(F.sum("est").alias("est"))
    upper = F.col("est") + slack
    return est.filter(upper >= F.lit(min_share) * total).select(
        "msg_key", upper.alias("messages"), (upper / total).alias("share")
    )


def client_sessions(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, gap_us: int = SESSION_GAP_US
) -> DataFrame:
    """Per caller, sessions of messages separated by more than ``gap_us`` of silence.

    Broker times are cut into buckets as wide as the gap.  Inside one bucket
    two consecutive messages of a key are always less than a gap apart, so a
    bucket is one piece of one session: (first, last, count) per (key,
    bucket) is a plain partial aggregate, safe for a hot key.  Pieces are then
    chained in time order per key -- at most one row per key and bucket, a
    number bounded by the time span, not by the traffic.
    """
    msgs = _messages(spark, base, topic, ["broker_time", "msg_key"]).filter(F.col("msg_key").isNotNull())
    us = F.unix_micros("broker_time")
    pieces = msgs.groupBy("msg_key", (us - F.pmod(us, F.lit(gap_us))).alias("_bucket")).agg(
        F.min("broker_time").alias("start"), F.max("broker_time").alias("last"), F.count(F.lit(1)).alias("messages")
    )
    w = Window.partitionBy("msg_key").orderBy("_bucket")
    prev_last = F.lag("last").over(w)
    new = F.when(
        prev_last.isNull() | ((F.unix_micros("start") - F.unix_micros(prev_last)) > F.lit(gap_us)), 1
    ).otherwise(0)
    flagged = pieces.withColumn("_new", new)
    sessions = flagged.withColumn(
        "_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    )
    return sessions.groupBy("msg_key", "_sid").agg(
        F.min("start").alias("start"), F.max("last").alias("last"), F.sum("messages").alias("messages")
    ).select("msg_key", "start", "last", "messages")


def session_path_surprise(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, gap_us: int = SESSION_GAP_US, slice_us: int = 10_000_000
) -> DataFrame:
    """Per caller session, how rare its steps from route to route are among all steps: the mean of -ln(share).

    Steps are found within slices of time, and between the last log of one slice
    and the first of the next.  So no task holds a busy caller's whole history.
    """
    logs = decoded_logs(read_messages(spark, base), topic, columns=["broker_time", "msg_key", "endpoint"])
    logs = materialize(logs.filter("msg_key IS NOT NULL AND endpoint IS NOT NULL"))
    at = F.unix_micros("broker_time")
    logs = logs.join(route_templates(logs), "endpoint").select(
        "msg_key", "template", F.floor(at / F.lit(slice_us)).alias("slice"), F.struct(at.alias("us"), *POSITION).alias("order")
    )
    before = F.lag("template").over(Window.partitionBy("msg_key", "slice").orderBy("order"))
    steps = logs.select("msg_key", "slice", before.alias("a"), F.col("template").alias("b")).filter("a IS NOT NULL")
    slices = logs.groupBy("msg_key", "slice").agg(
        F.min("order.us").alias("first"),
        F.max("order.us").alias("last"),
        F.min_by("template", "order").alias("b"),
        F.max_by("template", "order").alias("exit"),
    )
    slices = materialize(slices_with_session(slices, "msg_key", gap_us))
    came_from = F.lag("exit").over(Window.partitionBy("msg_key", "session").orderBy("slice"))
    between = slices.select("msg_key", "session", came_from.alias("a"), "b").filter("a IS NOT NULL")
    within = steps.join(slices.select("msg_key", "slice", "session"), ["msg_key", "slice"]).select("msg_key", "session", "a", "b")
    counts = materialize(within.union(between).groupBy("msg_key", "session", "a", "b").agg(F.count("*").alias("n")))

    total = counts.agg(F.sum("n")).scalar()
    rarity = counts.groupBy("a", "b").agg(F.ln(total / F.sum("n")).alias("surprise"))
    return counts.join(rarity, ["a", "b"]).groupBy("msg_key", F.timestamp_micros("session").alias("start")).agg(
        F.sum("n").alias("steps"), (F.sum(F.col("n") * F.col("surprise")) / F.sum("n")).alias("surprise")
    )


def partition_key_skew(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per partition: messages, the busiest key and its share, and unkeyed messages."""
    msgs = _messages(spark, base, topic, ["msg_key"])
    per_key = msgs.groupBy("kafka_partition", "msg_key").agg(F.count(F.lit(1)).alias("n"))
    # Busiest key: most messages, ties to the smaller key in byte order.
    top = F.min(F.when(F.col("msg_key").isNotNull(), F.struct((-F.col("n")).alias("neg"), F.col("msg_key").alias("k"))))
    agg = per_key.groupBy("kafka_partition").agg(
        F.sum("n").alias("messages"),
        top.alias("_top"),
        F.sum(F.when(F.col("msg_key").isNull(), F.col("n")).otherwise(0)).alias("null_keys"),
    )
    return agg.select(
        "kafka_partition",
        "messages",
        F.col("_top.k").alias("top_key"),
        (-F.col("_top.neg") / F.col("messages")).alias("top_share"),
        "null_keys",
    )


def duplicate_request_ids(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Request ids carried by two or more messages, with the first position carrying each."""
    logs = decoded_logs(read_messages(spark, base), topic, columns=["requestId"]).filter(F.col("requestId").isNotNull())
    agg = logs.groupBy("requestId").agg(
        F.count(F.lit(1)).alias("messages"), F.min(F.struct(*POSITION)).alias("_first")
    )
    return agg.filter(F.col("messages") >= 2).select(
        "requestId",
        "messages",
        F.col("_first.kafka_partition").alias("first_offset_partition"),
        F.col("_first.kafka_offset").alias("first_offset"),
    )


def producer_retries(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages repeating an earlier payload of the same partition, with the original offset.

    Payloads are compared through their SHA-256 digest and length, computed
    before the position dedup, so the shuffles carry 40 bytes per message
    instead of the payload.  Per (partition, digest) the smallest offset is
    a partial aggregate joined back; a payload repeated very often stays a
    single aggregate row.
    """
    raw = read_messages(spark, base).filter(F.col("topic") == F.lit(topic))
    raw = raw.filter(F.col("payload").isNotNull() & (F.length("payload") > 0)).select(
        *POSITION, F.sha2(F.col("payload"), 256).alias("_h"), F.length("payload").alias("_len")
    )
    msgs = raw.dropDuplicates(POSITION)
    keys = ["kafka_partition", "_h", "_len"]
    first = msgs.groupBy(*keys).agg(F.min("kafka_offset").alias("original_offset"), F.count(F.lit(1)).alias("_n"))
    repeated = first.filter(F.col("_n") >= 2)
    out = msgs.join(repeated, on=keys).filter(F.col("kafka_offset") != F.col("original_offset"))
    return out.select(*POSITION, "original_offset")


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the test suite.

_TOPIC_ONCE = "WITH m AS (SELECT DISTINCT * FROM log_messages WHERE topic = 'api-logs')"

HEAVY_HITTER_CLIENTS_SQL = f"""{_TOPIC_ONCE},
t AS (SELECT count(*) AS total FROM m)
SELECT msg_key, count(*) AS messages, count(*) / any_value(t.total) AS share
FROM m, t WHERE msg_key IS NOT NULL GROUP BY msg_key HAVING count(*) >= 0.01 * any_value(t.total)"""

PARTITION_KEY_SKEW_SQL = f"""{_TOPIC_ONCE},
k AS (SELECT kafka_partition, msg_key, count(*) AS n FROM m GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY kafka_partition ORDER BY n DESC, msg_key) AS rn
      FROM k WHERE msg_key IS NOT NULL),
p AS (SELECT kafka_partition, sum(n) AS messages, coalesce(sum(n) FILTER (WHERE msg_key IS NULL), 0) AS null_keys
      FROM k GROUP BY kafka_partition)
SELECT p.kafka_partition, p.messages, r.msg_key AS top_key, r.n / p.messages AS top_share, p.null_keys
FROM p LEFT JOIN r ON p.kafka_partition = r.kafka_partition AND r.rn = 1"""

PRODUCER_RETRY_DUPLICATES_SQL = f"""{_TOPIC_ONCE},
g AS (SELECT kafka_partition, kafka_offset,
             min(kafka_offset) OVER (PARTITION BY kafka_partition, payload) AS original_offset
      FROM m WHERE payload IS NOT NULL AND octet_length(payload) > 0)
SELECT kafka_partition, kafka_offset, original_offset FROM g WHERE kafka_offset <> original_offset"""

CLIENT_SESSIONS_SQL = f"""{_TOPIC_ONCE},
o AS (SELECT msg_key, broker_time,
             lag(broker_time) OVER (PARTITION BY msg_key ORDER BY broker_time) AS prev
      FROM m WHERE msg_key IS NOT NULL),
f AS (SELECT *, CASE WHEN prev IS NULL OR broker_time - prev > INTERVAL 30 MINUTE THEN 1 ELSE 0 END AS new FROM o),
s AS (SELECT *, sum(new) OVER (PARTITION BY msg_key ORDER BY broker_time
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sid FROM f)
SELECT msg_key, min(broker_time) AS start, max(broker_time) AS last, count(*) AS messages
FROM s GROUP BY msg_key, sid"""
