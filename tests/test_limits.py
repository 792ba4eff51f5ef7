"""Extreme times, quiet days, wrong clocks and slow services; all rows are made up for the tests."""

import json
import os
import time
from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logwarden.operators.remote import score_remote
from logwarden.plans import scoring, traffic, verdicts
from logwarden.streaming import jobs

NOON = datetime(2026, 3, 3, 12, tzinfo=timezone.utc)


def landed(spark, folder, times, flag="true"):
    """Logs with the given request times (ms; None: the broker's), all answered alike."""
    source = data_dir("sf0.001")
    messages = spark.read.parquet(f"{source}/log_messages.parquet").schema
    calls = spark.read.parquet(f"{source}/model_replies.parquet").schema
    landed_rows = []
    for i, ms in enumerate(times):
        at = NOON + timedelta(minutes=i)
        log = {"timestamp": int(at.timestamp() * 1000) if ms is None else ms, "endpoint": "/a", "method": "GET", "status": 200,
               "responseTimeMs": 5, "queryParamCount": 0, "headerCount": 1, "responseSizeBytes": 9, "requestId": f"r{i}"}
        landed_rows.append(("api-logs", 0, i, at, None, json.dumps(log).encode(), None))
    spark.createDataFrame(landed_rows, messages).coalesce(1).write.parquet(f"{folder}/log_messages.parquet")
    body = '{"reconstruction_error": 0.9, "is_anomaly": %s}' % flag
    rows = [(i, "api-logs", 0, i, f"r{i}", NOON, 200, 3, body) for i in range(len(times))]
    spark.createDataFrame(rows, calls).write.parquet(f"{folder}/model_replies.parquet")
    return folder


def test_reports_count_logs_with_extreme_times(spark, tmp_path):
    base = landed(spark, str(tmp_path / "t"), [-(2**63), 2**63 - 1, None])
    assert traffic.hourly_traffic_summary(spark, base).agg(F.sum("requests")).first()[0] == 3
    assert traffic.status_class_counts(spark, base).count() >= 1
    assert {r.kind for r in traffic.implausible_timestamps(spark, base).collect()} == {"ahead", "behind"}
    assert traffic.late_arrivals(spark, base).first().late == 1
    traffic.error_burst_windows(spark, base).collect()
    traffic.distinct_requests_hourly(spark, base).collect()


def test_backfill_of_a_day_without_alerts(spark, tmp_path):
    base = landed(spark, str(tmp_path / "t"), [None, None], flag="false")
    assert scoring.replay_alerts_batch(spark, base, out=str(tmp_path / "out")).count() == 0


def test_one_clock_far_ahead_closes_no_windows(spark, tmp_path):
    base = landed(spark, str(tmp_path / "t"), [4_102_444_800_000] + [None] * 30)
    out = str(tmp_path / "out")
    jobs.watermarked_window_counts(spark, base, out=out, trigger="available").collect()
    late = landed(spark, str(tmp_path / "more"), [None] * 60)
    for name in os.listdir(f"{late}/log_messages.parquet"):
        if name.startswith("part-"):
            rows = spark.read.parquet(f"{late}/log_messages.parquet/{name}").withColumn("kafka_partition", F.lit(0)).filter("kafka_offset > 30")
            if not rows.isEmpty():
                rows.write.mode("append").parquet(f"{base}/log_messages.parquet")
    spark.createDataFrame([(i, "api-logs", 0, i, f"r{i}", NOON, 200, 3, '{"reconstruction_error": 0.9, "is_anomaly": true}') for i in range(31, 60)],
                          spark.read.parquet(f"{base}/model_replies.parquet").schema).write.mode("append").parquet(f"{base}/model_replies.parquet")
    counts = jobs.watermarked_window_counts(spark, base, out=out, trigger="available")
    assert counts.agg(F.sum("alerts")).first()[0] >= 45  # all but the windows still open


def test_a_slow_call_frees_its_task(spark):
    slow = lambda: lambda request, *context: (time.sleep(3), (200, "{}"))[1]
    rows = spark.createDataFrame([("{}",)], "request string").coalesce(1)
    score_remote(rows, slow, deadline_s=5).collect()
    began = time.monotonic()
    assert score_remote(rows, slow, deadline_s=0.2, on_timeout="drop").first().http_status is None
    assert time.monotonic() - began < 2.5


@pytest.mark.parametrize("job", [verdicts.keep_anomalies, verdicts.render_alerts, verdicts.daily_alert_digest])
def test_the_flag_is_read_in_the_scan(spark, job):
    plan = job(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(anomaly,true)" in plan or "IsNotNull(anomaly)" in plan
