"""Scoring through a service that fails: each log once, the rest queued."""

import json
import shutil
import sys
import time
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark import cloudpickle
from pyspark.sql import functions as F

import brute
import pylogs
from logwarden.operators.remote import NOT_CALLED, CircuitBreaker, score_remote
from logwarden.streaming import outages

cloudpickle.register_pickle_by_value(sys.modules[__name__])


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_logs_are_called_until_they_have_a_score(spark, tmp_path, folder):
    """The topic lands in two parts."""
    source, base, out = data_dir(folder), tmp_path / "in", str(tmp_path / "out")
    replies, want, left = defaultdict(list), {}, set()
    for c in sorted(pq.read_table(f"{source}/model_replies.parquet").to_pylist(), key=lambda c: c["call_id"]):
        replies[c["topic"], c["kafka_partition"], c["kafka_offset"]].append(brute.decode_reply(c["http_status"], c["body"]))
    for r in pylogs.decoded(source):
        at = (r["kafka_partition"], r["kafka_offset"])
        scored = [(n, *reply) for n, reply in enumerate(replies["api-logs", *at], 1) if reply]
        want |= {at: scored[0]} if scored else {}
        left |= set() if scored else {at}
    messages = spark.read.parquet(f"{source}/log_messages.parquet")
    early = F.col("kafka_offset") % 2 == 0
    messages.filter(early).write.parquet(f"{base}/log_messages.parquet")
    shutil.copyfile(f"{source}/model_replies.parquet", base / "model_replies.parquet")
    outages.score_through_outages(spark, str(base), out=out)
    messages.filter(~early).write.mode("append").parquet(f"{base}/log_messages.parquet")
    rows = outages.score_through_outages(spark, str(base), out=out).collect()
    assert len(rows) == len(want) and {tuple(r[:2]): tuple(r[2:]) for r in rows} == want
    queued = [tuple(r[:2]) for r in outages.queue_of(spark, out).live().collect()]
    assert len(queued) == len(left) and set(queued) == left
    assert spark.read.parquet(f"{out}/alerts").count() == sum(v[2] for v in want.values())


class Watched(outages.RecordedService):
    """Notes for each round whether it reads the recorded calls."""

    def __init__(self, *args):
        super().__init__(*args)
        self.reads = []

    def call(self, queue):
        self.reads.append(any("model_replies" in f for f in queue.inputFiles()))
        return super().call(queue)


def test_recorded_calls_are_read_in_the_first_round_only(spark, tmp_path):
    """Made-up logs: the n-th gets its score at the n-th call, but the last one never."""
    odd = data_dir("odd")
    logs = [("api-logs", 0, i, None, None, bytearray(b'{"status": 500}'), None) for i in range(4)]
    spark.createDataFrame(logs, spark.read.parquet(f"{odd}/log_messages.parquet").schema).write.parquet(f"{tmp_path}/log_messages.parquet")
    good = '{"reconstruction_error": 1.5, "is_anomaly": true}'
    calls = [(10 * i + n, "api-logs", 0, i, 200 if n == i < 3 else 503, good) for i in range(4) for n in range(min(i, 2) + 1)]
    names = "call_id long, topic string, kafka_partition int, kafka_offset long, http_status int, body string"
    spark.createDataFrame(calls, names).write.parquet(f"{tmp_path}/model_replies.parquet")
    service, out = Watched(spark, str(tmp_path), "api-logs"), str(tmp_path / "out")
    got = outages.score_through_outages(spark, str(tmp_path), out=out, service=service).collect()
    assert sorted(map(tuple, got)) == [(0, i, i + 1, 1.5, True) for i in range(3)]
    assert [tuple(r[:3]) for r in outages.queue_of(spark, out).live().collect()] == [(0, 3, 3)]
    assert service.reads == [True, False, False]


class Flaky:
    """A made-up service that is down while the file ``down`` exists; it notes each request it reads."""

    def __init__(self, folder):
        self.folder = folder

    def __call__(self, request, *context):
        if (self.folder / "down").exists():
            return None, None
        body = json.loads(request)
        with open(self.folder / f"read-{time.monotonic_ns()}-{body['requestId']}", "w") as f:
            f.write(str(body["status"]))
        return 200, json.dumps({"reconstruction_error": body["status"], "is_anomaly": body["status"] >= 500})


class FlakyService(outages.HttpService):
    """Comes back after three rounds, and stops the job once in the middle of the first run."""

    def __init__(self, folder):
        super().__init__("", failures=3, pause_s=0.01)
        self.folder, self.rounds = folder, 0
        (folder / "down").touch()

    def call(self, queue):
        self.rounds += 1
        if self.rounds == 2:
            raise RuntimeError("stopped")
        if self.rounds == 4:
            (self.folder / "down").unlink()
        folder = self.folder
        rows = queue.withColumn("request", F.to_json("log", {"ignoreNullFields": "false"}))
        return score_remote(rows, lambda: CircuitBreaker(Flaky(folder), 3, 0.01), "request", max_in_flight=2).drop("request")


def test_a_service_that_recovers_scores_each_log_once(spark, tmp_path):
    rows = [("api-logs", 0, i, None, None, bytearray(json.dumps({"status": 200 + 100 * (i % 4), "requestId": f"r{i}"}).encode()), None) for i in range(300)]
    spark.createDataFrame(rows, spark.read.parquet(data_dir("odd") + "/log_messages.parquet").schema).write.parquet(f"{tmp_path}/log_messages.parquet")
    service, out = FlakyService(tmp_path), str(tmp_path / "out")
    with pytest.raises(Exception, match="stopped"):
        outages.score_through_outages(spark, str(tmp_path), out=out, service=service)
    got = outages.score_through_outages(spark, str(tmp_path), out=out, service=service).collect()
    assert sorted(r.kafka_offset for r in got) == list(range(300)) and service.rounds >= 4
    read = Counter(p.name.split("-")[2] for p in tmp_path.glob("read-*"))
    assert len(read) == 300 and set(read.values()) == {1}
    assert outages.queue_of(spark, out).live().isEmpty()
    assert spark.read.parquet(f"{out}/alerts").count() == sum(r.anomaly for r in got) == 75


def test_circuit_breaker():
    up, calls = [False], []
    breaker = CircuitBreaker(lambda request: calls.append(request) or ((200, "") if up[0] else (503, "")), failures=3, pause_s=0.05)
    assert [breaker(b"")[0] for _ in range(6)] == [503] * 3 + [NOT_CALLED] * 3 and len(calls) == 3
    time.sleep(0.06)
    assert [breaker(b"")[0] for _ in range(3)] == [503, NOT_CALLED, NOT_CALLED]
    up[0] = True
    time.sleep(0.06)
    assert [breaker(b"")[0] for _ in range(3)] == [200] * 3
