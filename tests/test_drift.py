"""Drift, level shifts, explained alerts and the retry queue, against plain-Python versions."""

import math
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logwarden.functions.paths import route_template
from logwarden.plans import drift, scoring
from logwarden.plans.verdicts import scored_events
from logwarden.sources.topic import decoded_logs, read_messages


@pytest.fixture(scope="module")
def base():
    return data_dir("sf0.01")


@pytest.fixture(scope="module")
def logs(spark, base):
    rows = decoded_logs(read_messages(spark, base)).drop("payload", "headers")
    return rows.withColumn("template", route_template(F.col("endpoint"))).withColumn("us", F.unix_micros("broker_time")).collect()


def test_live_feature_drift(spark, base, logs):
    trained = scored_events(spark, base).select("log.*").collect()
    got = {(r.day.toordinal(), r.field): (r.logs, r.distance) for r in drift.live_feature_drift(spark, base).collect()}
    days = defaultdict(list)
    for r in logs:
        days[719163 + r.us // 86_400_000_000].append(r)
    want = {}
    for field in drift.FIELDS:
        b = sorted(r[field] or 0 for r in trained)
        for day, rows in days.items():
            a = sorted(r[field] or 0 for r in rows)
            gap = max(abs(bisect_right(a, v) / len(a) - bisect_right(b, v) / len(b)) for v in {*a, *b})
            want[day, field] = (len(a), pytest.approx(gap))
    assert got == want


def test_traffic_level_shifts(spark, base, logs):
    counts = defaultdict(Counter)
    for r in logs:
        if r.endpoint is not None:
            counts[r.template][r.us // 3_600_000_000] += 1
    hours = [h for c in counts.values() for h in c]
    want = {}
    for template, c in counts.items():
        for h in range(min(hours) + 168, max(hours)):
            expected = sum(c[i] for i in range(h - 168, h)) / 168
            if expected >= 1 and abs(c[h] - expected) > 3 * math.sqrt(expected):
                want[h, template] = (c[h], pytest.approx(expected))
    rows = drift.traffic_level_shifts(spark, base).withColumn("h", F.unix_seconds("hour") / 3600).collect()
    assert want and {(r.h, r.template): (r.requests, r.expected) for r in rows} == want


def test_explain_alerts(spark, base, logs):
    peers = defaultdict(list)
    for r in logs:
        peers[r.template, r.method].append(r)
    at = {(r.kafka_partition, r.kafka_offset): r for r in logs}
    ordered = {(k, f): sorted(r[f] or 0 for r in rows) for k, rows in peers.items() for f in drift.FIELDS}
    got = drift.explain_alerts(spark, base).collect()
    assert len(got) == scoring.replay_alerts(spark, base).count() > 0
    for r in got:
        log = at[r.kafka_partition, r.kafka_offset]
        key, n = (log.template, log.method), len(peers[log.template, log.method])
        assert (r.template, r.method, r.peers) == (*key, n)
        rank = lambda f: bisect_right(ordered[key, f], log[f] or 0) / n
        assert [r.latency_rank, r.size_rank, r.params_rank, r.headers_rank] == pytest.approx(
            [rank(f) for f in ("responseTimeMs", "responseSizeBytes", "queryParamCount", "headerCount")]
        )
        status = ordered[key, "status"]
        assert r.status_share == pytest.approx((bisect_right(status, log.status) - bisect_left(status, log.status)) / n)


def test_retry_queue_takes_each_log_once(spark, base, logs, tmp_path):
    calls = spark.read.parquet(f"{base}/model_replies.parquet").filter("topic = 'api-logs'").collect()
    scored = spark.read.parquet(f"{base}/model_replies.parquet").join(scoring.structure_replies(spark, base), "call_id")
    scored = {(r.kafka_partition, r.kafka_offset) for r in scored.filter("topic = 'api-logs'").collect()}
    attempts = Counter((r.kafka_partition, r.kafka_offset) for r in calls)
    want = {p: attempts[p] for r in logs if (p := (r.kafka_partition, r.kafka_offset)) not in scored}
    for _ in range(2):
        got = scoring.retry_unscored_logs(spark, base, out=str(tmp_path)).collect()
        assert {(r.kafka_partition, r.kafka_offset): r.attempts for r in got} == want and len(got) == len(want)
        assert all((r.last_cause is None) == (r.attempts == 0) for r in got)
        assert spark.read.parquet(f"{tmp_path}/queue").count() == len(want)
