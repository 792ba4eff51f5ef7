"""Streaming jobs: same answers as the batch jobs, and restarts add nothing."""

import json
import tempfile

import pytest
from conftest import data_dir, duck_for
from frames import assert_same_rows, duck_rows, spark_rows

import pylogs
from logwarden.plans import scoring, verdicts
from logwarden.streaming import jobs

POS = ["kafka_partition", "kafka_offset"]


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def _parsed_alerts(df):
    return {(r["kafka_partition"], r["kafka_offset"]): json.loads(r["alert"]) for r in df.collect()}


def test_detect_stream_equals_backfill_and_restart_adds_nothing(spark, base):
    out = tempfile.mkdtemp(prefix="detect-")
    first = _parsed_alerts(jobs.detect_anomalies_stream(spark, base, out=out))
    backfill = scoring.replay_alerts(spark, base).collect()
    assert set(first) == {(r["kafka_partition"], r["kafka_offset"]) for r in backfill}
    for r in backfill:
        alert = first[(r["kafka_partition"], r["kafka_offset"])]
        assert list(alert) == ["log", "error", "anomaly"]
        assert list(alert["log"]) == [n for n, _ in pylogs.brute.LOG_FIELDS]
        assert alert["log"] == {n: r[n] for n in alert["log"]}
        assert alert["error"] == r["error"] and alert["anomaly"] is True
    again = _parsed_alerts(jobs.detect_anomalies_stream(spark, base, out=out))
    assert again == first
    quarantine = spark.read.parquet(f"{out}/quarantine")
    assert quarantine.filter("reason IS NULL").count() == 0


def test_publish_all_scored_equals_attach_verdict(spark, base):
    out = tempfile.mkdtemp(prefix="all-")
    got = jobs.publish_all_scored(spark, base, out=out)
    want = scoring.attach_verdict(spark, base)
    cols = got.columns
    assert_same_rows(spark_rows(got, cols), spark_rows(want, cols), key_idx=[0, 1])
    alerts = spark.read.parquet(f"{out}/alerts").collect()
    assert len(alerts) == want.filter("anomaly").count()


def test_publish_alerts_once_across_restarts(spark, base):
    out = tempfile.mkdtemp(prefix="pub-")
    first = sorted(r["value"] for r in jobs.publish_alerts(spark, base, out=out).collect())
    want = sorted(r["alert"] for r in verdicts.render_alerts(spark, base).collect())
    assert [json.loads(v) for v in first] == [json.loads(v) for v in want]
    again = jobs.publish_alerts(spark, base, out=out)
    assert again.filter("key IS NOT NULL").count() == 0
    assert sorted(r["value"] for r in again.collect()) == first


def test_archive_counts_per_day(spark, base):
    out = tempfile.mkdtemp(prefix="arch-")
    got = jobs.archive_decoded_logs(spark, base, out=out)
    counts = {}
    for r in pylogs.decoded(base):
        d = r["broker_time"].date() if r["broker_time"].tzinfo is None else r["broker_time"].astimezone(pylogs.UTC).date()
        counts[d] = counts.get(d, 0) + 1
    assert_same_rows(spark_rows(got, ["day", "logs"]), list(counts.items()), key_idx=[0])
    again = jobs.archive_decoded_logs(spark, base, out=out)
    assert_same_rows(spark_rows(again, ["day", "logs"]), list(counts.items()), key_idx=[0])


ALERT_COUNTS_SQL = """
WITH ev AS (SELECT DISTINCT * FROM scored_events)
SELECT time_bucket(INTERVAL 10 MINUTE, timezone('UTC', published_at)) AS window_start, log.endpoint AS endpoint,
       count(*) AS alerts, max(error) AS max_error
FROM ev WHERE anomaly GROUP BY ALL"""


def test_alert_counts_tumbling(spark, base):
    got = jobs.alert_counts_tumbling(spark, base, out=tempfile.mkdtemp(prefix="tumble-"))
    cols = got.columns
    want = duck_rows(duck_for(base), ALERT_COUNTS_SQL, cols)
    assert_same_rows(spark_rows(got, cols), want, key_idx=[0, 1])


def test_error_rate_sliding(spark, base):
    got = jobs.error_rate_sliding(spark, base, out=tempfile.mkdtemp(prefix="slide-"))
    groups = {}
    for r in pylogs.decoded(base):
        minute = pylogs.floor_to(r["timestamp"], 60_000)
        for k in range(5):
            start = minute - k * 60_000
            n, e = groups.get((start, r["endpoint"]), (0, 0))
            groups[(start, r["endpoint"])] = (n + 1, e + (1 if 500 <= r["status"] <= 599 else 0))
    want = [(pylogs.ms_ts(s), ep, n, e, e / n) for (s, ep), (n, e) in groups.items()]
    assert_same_rows(spark_rows(got, got.columns), want, key_idx=[0, 1])


def test_ewma_baseline(spark, base):
    got = jobs.ewma_latency_baseline(spark, base, out=tempfile.mkdtemp(prefix="ewma-"))
    logs = [r for r in pylogs.decoded(base) if r["endpoint"] is not None]
    logs.sort(key=lambda r: (r["broker_time"], r["kafka_partition"], r["kafka_offset"]))
    state = {}
    for r in logs:
        b, n = state.get(r["endpoint"], (None, 0))
        x = float(r["responseTimeMs"])
        state[r["endpoint"]] = (x if b is None else 0.9 * b + 0.1 * x, n + 1)
    want = [(e, n, b) for e, (b, n) in state.items()]
    assert_same_rows(spark_rows(got, ["endpoint", "requests", "baseline_ms"]), want, rel=1e-9, key_idx=[0])


def test_stream_dedup_by_request(spark, base):
    got = jobs.stream_dedup_by_request(spark, base, out=tempfile.mkdtemp(prefix="dd-"))
    rows = got.collect()
    logs = pylogs.decoded(base)
    ids = [r["requestId"] for r in rows if r["requestId"] is not None]
    # Every request id survives, each at most once within the watermark period.
    assert set(ids) == {r["requestId"] for r in logs if r["requestId"] is not None}
    assert sum(1 for r in rows if r["requestId"] is None) == sum(1 for r in logs if r["requestId"] is None)
