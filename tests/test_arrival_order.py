"""Streams whose files land out of order, and the detection job on a live topic; all rows are made up for the tests."""

import json
from datetime import datetime, timedelta, timezone

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

from logwarden.plans import offsets
from logwarden.plans.models import ReconstructionModel, fit_reconstruction_model
from logwarden.schemas import LOG_FIELD_NAMES
from logwarden.sources.topic import kafka_columns
from logwarden.streaming import jobs
from logwarden.streaming.account import RunAccount

NOON = datetime(2026, 3, 3, 12, tzinfo=timezone.utc)
KAFKA = (
    "topic STRING, partition INT, offset BIGINT, timestamp TIMESTAMP, key BINARY, value BINARY, "
    "headers ARRAY<STRUCT<key: STRING, value: BINARY>>"
)


def payload(**fields):
    return json.dumps({"endpoint": "/a", "method": "GET", "status": 200} | fields).encode()


def land(spark, base, logs):
    """Append one file of messages (offset, minutes after noon, request id, latency)."""
    schema = spark.read.parquet(f"{data_dir('sf0.001')}/log_messages.parquet").schema
    rows = [
        ("api-logs", 0, i, NOON + timedelta(minutes=m), None, payload(requestId=r, responseTimeMs=ms), None) for i, m, r, ms in logs
    ]
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(f"{base}/log_messages.parquet")


EARLY = [(1, 0, "a", 10), (2, 5, "b", 500), (3, 6, None, 7), (4, 70, "d", 90)]
LATE = [(5, 71, "d", 20), (6, 300, "a", 40), (7, 301, None, 1000), (7, 301, None, 1000)]


@pytest.mark.parametrize("files", [[EARLY, LATE], [LATE, EARLY], [EARLY, EARLY + LATE]])
def test_baseline_is_the_same_in_any_order(spark, tmp_path, files):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    for logs in files:
        land(spark, base, logs)
        row = jobs.ewma_latency_baseline(spark, base, out=out).first()
    want = None
    for ms in [10, 500, 7, 90, 20, 40, 1000]:
        want = ms if want is None else 0.9 * want + 0.1 * ms
    assert row.requests == 7 and row.baseline_ms == pytest.approx(want)


@pytest.mark.parametrize("files", [[EARLY, LATE], [LATE, EARLY]])
def test_only_repeated_requests_are_dropped(spark, tmp_path, files):
    base, out = str(tmp_path / "in"), str(tmp_path / "out")
    for logs in files:
        land(spark, base, logs)
        kept = jobs.stream_dedup_by_request(spark, base, out=out).collect()
    # "a" comes again after hours; "d" comes twice within a minute, and the one that lands first stays.
    first_d = 4 if files[0] is EARLY else 5
    assert sorted(r.kafka_offset for r in kept) == sorted([1, 2, 3, first_d, 6, 7])


def topic_stream(spark, folder):
    """A stream of rows as the Kafka source gives them."""
    rows = [("api-logs", 0, i, NOON, None, payload(requestId=str(i), status=s), None) for i, s in enumerate([200, 500, 404, 500])]
    rows += [("api-logs", 0, 9, NOON, None, b"[1]", None), ("other", 0, 1, NOON, None, payload(), None)]
    spark.createDataFrame(rows, KAFKA).write.parquet(folder)
    return kafka_columns(spark.readStream.schema(KAFKA).parquet(folder))


def by_status(logs):
    """A service that flags server errors and has no answer for missing pages."""
    body = F.when(F.col("status") == 500, F.lit('{"reconstruction_error": 2.5, "is_anomaly": true}'))
    return logs.withColumn("http_status", F.when(F.col("status") != 404, F.lit(200))).withColumn(
        "body", F.coalesce(body, F.lit('{"reconstruction_error": 0.5, "is_anomaly": false}'))
    )


def test_detection_on_a_live_topic(spark, tmp_path):
    out, sent = str(tmp_path / "out"), []
    publish = lambda batch, batch_id: sent.extend(json.loads(r.value) for r in batch.collect())
    messages = topic_stream(spark, str(tmp_path / "topic"))
    jobs.detect_anomalies_stream(spark, out=out, scorer=by_status, messages=messages, publish=publish)
    assert sorted(a["log"]["requestId"] for a in sent) == ["1", "3"]
    account = RunAccount(spark, out, "api-logs").counts().first().asDict()
    assert {k: n for k, n in account.items() if n} == {"committed_offset": 10, "messages": 5, "rejected": 1, "no_reply": 1, "quiet": 1, "alerts": 2}
    assert [bytes(r.raw) for r in spark.read.parquet(f"{out}/quarantine").collect()] == [b"[1]"]


def test_a_micro_batch_keeps_the_payloads_of_rejected_messages_only(spark, tmp_path):
    kept, messages = [], topic_stream(spark, str(tmp_path / "topic"))
    handle = lambda batch, batch_id: kept.extend(r.asDict() for r in batch.collect())
    jobs.on_messages(spark, None, "api-logs", messages, str(tmp_path / "out"), "available", handle)
    assert {r["kafka_offset"]: r["raw"] for r in kept} == {0: None, 1: None, 2: None, 3: None, 9: b"[1]"}
    assert set(kept[0]) == {"kafka_partition", "kafka_offset", "broker_time", "outcome", "raw", "reason", *LOG_FIELD_NAMES}


def test_all_verdicts_of_a_live_topic(spark, tmp_path):
    scored, alerts = [], []
    jobs.publish_all_scored(
        spark,
        out=str(tmp_path / "out"),
        scorer=by_status,
        messages=topic_stream(spark, str(tmp_path / "topic")),
        publish_scored=lambda batch, batch_id: scored.extend(r.value for r in batch.collect()),
        publish=lambda batch, batch_id: alerts.extend(r.value for r in batch.collect()),
    )
    assert len(scored) == 3 and len(alerts) == 2 and set(alerts) < set(scored)


def test_stream_scored_with_a_saved_model(spark, tmp_path):
    # No components: the error is the mean square of the features, and all six are zero for the plain GET answered 200.
    model = ReconstructionModel([0.0] * 6, [1.0] * 6, [[0.0] * 6], threshold=0.0)
    model.save(spark, str(tmp_path / "model"))
    saved = ReconstructionModel.load(spark, str(tmp_path / "model"))
    assert saved == model
    messages = topic_stream(spark, str(tmp_path / "topic"))
    alerts = jobs.detect_anomalies_stream(spark, out=str(tmp_path / "out"), scorer=saved.score, messages=messages)
    assert sorted(json.loads(r.alert)["log"]["status"] for r in alerts.collect()) == [404, 500, 500]


def test_a_group_goes_on_from_its_own_commits(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "out")
    assert offsets.resume_from_committed(spark, base, out=out).count() > 0
    assert offsets.resume_from_committed(spark, base, out=out).count() == 0


def test_a_restart_keeps_the_saved_model(spark, tmp_path):
    base, out = data_dir("sf0.001"), str(tmp_path / "out")
    first = jobs.detect_with_saved_model(spark, base, out=out).collect()
    scored = fit_reconstruction_model(spark, base).filter(F.col("error") > first[0].threshold).collect()
    assert {(r.kafka_partition, r.kafka_offset): r.error for r in first} == pytest.approx(
        {(r.kafka_partition, r.kafka_offset): r.error for r in scored}
    )
    assert sorted(jobs.detect_with_saved_model(spark, base, out=out).collect()) == sorted(first)
