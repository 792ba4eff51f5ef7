"""What streams and keyed tables keep between batches."""

import random
import shutil
from collections import Counter

import pytest
from conftest import data_dir
from pyspark.sql import functions as F
from pyspark.sql import types as T

import brute
import pylogs
from logwarden.operators.snapshots import SeenPositions
from logwarden.operators.upsert import VersionedTable
from logwarden.plans import offsets, scoring
from logwarden.streaming import jobs
from logwarden.streaming.account import OUTCOMES, RunAccount


def test_seen_positions_grow_with_gaps_only(spark, tmp_path):
    """Batches of made-up offsets with gaps, late copies and a replay."""
    seen, rng, had = SeenPositions(spark, str(tmp_path / "seen")), random.Random(1), set()
    missing = {(p, o) for p in (0, 1) for o in rng.sample(range(20000), 5)}
    for batch_id in range(5):
        rows = [(p, o) for p in (0, 1) for o in range(batch_id * 4000, (batch_id + 1) * 4000)]
        rows += rng.choices(rows, k=50) + [(p, o) for p in (0, 1) for o in rng.sample(range((batch_id + 1) * 4000), 100)]
        rows = [r for r in rows if r not in missing]
        batch = spark.createDataFrame([(*r, "x") for r in rows], "kafka_partition int, kafka_offset long, payload string")
        for _ in range(2 if batch_id == 3 else 1):
            fresh = [tuple(r[:2]) for r in seen.only_new(batch, batch_id).collect()]
            assert len(fresh) == len(set(fresh)) and set(fresh) == set(rows) - had
            seen.remember(batch, batch_id)
        had |= set(rows)
    ranges = seen.snapshots.before().collect()
    assert sum(r.last - r.first + 1 for r in ranges) == len(had) and len(ranges) <= len(missing) + 2
    assert len(list((tmp_path / "seen").iterdir())) == 3


def test_a_micro_batch_is_read_once(spark, tmp_path, monkeypatch):
    """Made-up messages, every third of them landed twice; a later run also reads the offsets of its micro-batch."""
    landed, read, handled = jobs.landed_log_stream, spark.sparkContext.accumulator(0), []

    def noted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    def stream(*args):
        messages = landed(*args)
        return messages.mapInArrow(noted, messages.schema)

    def handle(batch, batch_id):
        handled.extend(r.kafka_offset for r in batch.select("kafka_offset").collect())
        assert batch.filter("outcome = 'valid'").count() == batch.count()

    monkeypatch.setattr(jobs, "landed_log_stream", stream)
    schema = spark.read.parquet(data_dir("odd") + "/log_messages.parquet").schema
    for low, high, reads in [(0, 300, 1), (200, 500, 2)]:
        rows = [("api-logs", 0, i, None, None, bytearray(b"{}"), None) for i in range(low, high) for _ in range(1 + (i % 3 == 0))]
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{tmp_path}/log_messages.parquet")
        before = read.value
        jobs.on_messages(spark, str(tmp_path), "api-logs", None, str(tmp_path / "out"), "available", handle)
        assert sorted(handled) == list(range(high)) and read.value - before == reads * len(rows)


def _outcomes(base):
    calls = {}
    import pyarrow.parquet as pq

    for c in pq.read_table(f"{base}/model_replies.parquet").to_pylist():
        key = (c["topic"], c["kafka_partition"], c["kafka_offset"])
        if key not in calls or c["call_id"] > calls[key]["call_id"]:
            calls[key] = c
    for m in pylogs.messages(base):
        outcome, call = brute.decode_payload(m["payload"])[0], calls.get(("api-logs", m["kafka_partition"], m["kafka_offset"]))
        if outcome != "valid":
            yield m["kafka_partition"], {"dropped": "nulls"}.get(outcome, outcome)
        elif call is None or call["http_status"] is None:
            yield m["kafka_partition"], "no_reply"
        elif not 200 <= call["http_status"] <= 299:
            yield m["kafka_partition"], "http_error"
        else:
            reply = brute.decode_reply(call["http_status"], call["body"])
            yield m["kafka_partition"], "bad_body" if reply is None else "alerts" if reply[1] else "quiet"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_account_of_a_detection_run(spark, tmp_path, folder):
    """The topic lands in two parts, and the job is stopped in between."""
    base, source, out = str(tmp_path / "in"), data_dir(folder), str(tmp_path / "out")
    messages = spark.read.parquet(f"{source}/log_messages.parquet")
    shutil.copyfile(f"{source}/model_replies.parquet", (tmp_path / "in").mkdir() or f"{base}/model_replies.parquet")
    early = F.col("broker_time") < F.lit("2026-03-08").cast("timestamp")
    messages.filter(early).write.parquet(f"{base}/log_messages.parquet")
    jobs.monitor_detection_run(spark, base, out=out)
    messages.filter(~early | (F.col("kafka_offset") % 50 == 0)).write.mode("append").parquet(f"{base}/log_messages.parquet")
    got = {r.kafka_partition: r for r in jobs.monitor_detection_run(spark, base, out=out).collect()}

    want, ends = Counter(_outcomes(source)), {}
    for m in pylogs.messages(source):
        ends[m["kafka_partition"]] = max(ends.get(m["kafka_partition"], 0), m["kafka_offset"] + 1)
    assert {p: r.committed_offset for p, r in got.items()} == ends
    for p, r in got.items():
        assert [r[name] for name in OUTCOMES] == [want[p, name] for name in OUTCOMES]
        assert r.messages == sum(r[name] for name in OUTCOMES)
    alerts = spark.read.parquet(f"{out}/alerts")
    assert alerts.count() == alerts.select("kafka_partition", "kafka_offset").distinct().count() == scoring.replay_alerts(spark, source).count()

    RunAccount(spark, out, "api-logs").positions().write.parquet(f"{base}/consumer_offsets.parquet")
    lag = offsets.consumer_lag(spark, base).collect()
    assert len(lag) == len(ends) and all(r.lag == 0 for r in lag)


def test_merges_leave_other_buckets_unwritten(spark, tmp_path):
    """Random updates and deletes in many merges, against a dictionary."""
    schema = T.StructType.fromDDL("k int, v long, x string, n long")
    table = VersionedTable(spark, str(tmp_path / "t"), ["k"], "v", schema, grow_only=["n"], buckets=16, merges_per_rewrite=3)
    rng, want, at = random.Random(2), {}, list(range(1000))
    rng.shuffle(at)
    for merge in range(8):
        keys = range(200) if merge < 3 else [7, 8]
        rows = [(k, at.pop(), f"x{merge}", rng.randrange(99), rng.random() < 0.2) for k in keys if at]
        assert table.merge(spark.createDataFrame(rows, "k int, v long, x string, n long, deleted boolean")) == merge + 1
        for k, v, x, n, deleted in rows:
            old = want.get(k, (-1, None, -1, None))
            want[k] = (max((v, x, deleted), (old[0], old[1], old[3]))[:2] + (max(n, old[2]), max((v, deleted), (old[0], old[3]))[1]))
        assert {r.k: (r.v, r.x, r.n, r.deleted) for r in table.snapshot().collect()} == want
    assert {r.k for r in table.live().collect()} == {k for k, row in want.items() if not row[3]}
    rewritten = {i: len(list((tmp_path / "t" / f"version={i}").glob("bucket=*"))) for i in (-1, -2)}
    assert rewritten[-1] == 16 and rewritten[-2] <= 2


def test_an_interrupted_merge_changes_nothing(spark, tmp_path):
    schema = T.StructType.fromDDL("k int, v long")
    table = VersionedTable(spark, str(tmp_path / "t"), ["k"], "v", schema)
    rows = spark.createDataFrame([(1, 1, False)], "k int, v long, deleted boolean")
    table.merge(rows)
    table._write(rows.withColumn("v", F.lit(5).cast("long")), 2, 64)
    (tmp_path / "t" / "manifest=2").mkdir()
    assert [tuple(r) for r in table.live().collect()] == [(1, 1)]
    assert table.merge(rows.withColumn("k", F.lit(2))) == 2
    assert sorted(tuple(r) for r in table.live().collect()) == [(1, 1), (2, 1)]
