"""Models by time and partition, and thresholds out of daily summaries, against plain-Python versions."""

import datetime as dt
import math
import shutil
from collections import defaultdict

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import brute
import pylogs
from logwarden.plans import rollouts, verdicts
from logwarden.streaming import jobs


def live_model(models, partition, time):
    fit = [m for m in models if m["kafka_partition"] == partition and m["live_from"] <= time]
    fit = [m for m in fit if len(m["weights"]) == 32 and all(w is not None and math.isfinite(w) for w in m["weights"])]
    return max(fit, key=lambda m: (m["live_from"], m["rollout_id"]), default=None)


def error(w, r):
    x = [(r["status"] - 200) / 256, r["responseTimeMs"] / 256, r["queryParamCount"] / 8, r["headerCount"] / 16, r["responseSizeBytes"] / 4096, float(r["method"] == "POST")]
    h = [max(0, sum(w[6 * i + j] * x[j] for j in range(6)) + w[12 + i]) for i in range(2)]
    back = [sum(w[14 + 2 * i + j] * h[j] for j in range(2)) + w[26 + i] for i in range(6)]
    return sum((a - b) ** 2 for a, b in zip(x, back)) / 6


def table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_each_log_meets_the_model_live_at_its_time(spark, tmp_path, folder):
    """Half of the topic lands first, when the latest rollouts are not yet known."""
    source, base, out = data_dir(folder), tmp_path / "in", str(tmp_path / "out")
    utc = lambda m: m | {"live_from": m["live_from"].replace(tzinfo=None)}
    models = [utc(m) for m in table(source, "model_rollouts")]
    want = {}
    for r in pylogs.decoded(source):
        m = live_model(models, r["kafka_partition"], r["broker_time"].replace(tzinfo=None))
        if m:
            e = error(m["weights"], r)
            want[r["kafka_partition"], r["kafka_offset"]] = (m["rollout_id"], m["model_version"], pytest.approx(e), e > m["cut"])
    half = F.lit("2026-03-09").cast("timestamp")
    messages, known = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("log_messages", "model_rollouts"))
    messages.filter(F.col("broker_time") < half).write.parquet(f"{base}/log_messages.parquet")
    known.filter(F.col("live_from") < half).write.parquet(f"{base}/model_rollouts.parquet")
    jobs.detect_with_live_models(spark, str(base), out=out)
    messages.filter(F.col("broker_time") >= half).write.mode("append").parquet(f"{base}/log_messages.parquet")
    known.filter(F.col("live_from") >= half).write.mode("append").parquet(f"{base}/model_rollouts.parquet")
    got = {tuple(r[:2]): tuple(r[2:]) for r in jobs.detect_with_live_models(spark, str(base), out=out).collect()}
    assert got == want
    assert spark.read.parquet(f"{out}/alerts").count() == sum(v[3] for v in want.values()) > 0


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_model_versions_compared(spark, folder):
    base, groups = data_dir(folder), defaultdict(list)
    models = table(base, "model_rollouts")
    for c in table(base, "model_replies"):
        if c["topic"] == "api-logs":
            groups[(live_model(models, c["kafka_partition"], c["sent_at"]) or {"model_version": None})["model_version"]].append(c)
    want = {}
    for version, calls in groups.items():
        scored = [s for s in (brute.decode_reply(c["http_status"], c["body"]) for c in calls) if s]
        latency = pylogs.disc([c["latency_ms"] for c in calls], 99, 100)
        want[version] = (len(calls), len(scored), sum(s[1] for s in scored), latency, pylogs.disc([s[0] for s in scored], 1, 2))
    assert {r[0]: tuple(r[1:]) for r in rollouts.compare_model_versions(spark, base).collect()} == want and len(want) > 2


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_thresholds_of_the_last_seven_days(spark, tmp_path, folder):
    """The second run reads the last day only, and the third one reads it again."""
    source, base, out = data_dir(folder), tmp_path / "in", str(tmp_path / "out")
    errors = defaultdict(dict)
    for e in table(source, "scored_events"):
        if e["model_version"] is not None:
            errors[e["published_at"].date(), e["model_version"]][e["kafka_partition"], e["kafka_offset"]] = e["error"]
    want = {}
    for day, version in errors:
        held = sorted(x for back in range(7) for x in errors.get((day - dt.timedelta(back), version), {}).values())
        want[day, version] = held
    last = max(day for day, _ in errors)
    events = spark.read.parquet(f"{source}/scored_events.parquet")
    midnight = F.lit(str(last)).cast("timestamp")
    events.filter(F.col("published_at") < midnight).write.parquet(f"{base}/scored_events.parquet")
    got = verdicts.rolling_alert_threshold(spark, str(base), out).collect()
    shutil.move(f"{base}/scored_events.parquet", f"{base}/past.parquet")
    events.filter(F.col("published_at") >= midnight).write.parquet(f"{base}/scored_events.parquet")
    for _ in range(2):
        new = verdicts.rolling_alert_threshold(spark, str(base), out, since=last).collect()
        assert {r.day for r in new} == {last}
    found = {(r.day, r.model_version): r for r in got + new}
    assert found.keys() == want.keys()
    for key, held in want.items():
        n, rank = len(held), math.ceil(0.99 * len(held) - 1e-9)
        ranks = [i for i, x in enumerate(held, 1) if x == found[key].threshold]
        assert found[key].rows == n and ranks and min(abs(i - rank) for i in ranks) <= 0.001 * n


def test_a_threshold_among_missing_numbers(spark, tmp_path):
    """Made-up errors: of a hundred, two are NaN in one version and one in the other."""
    events = spark.read.parquet(data_dir("sf0.001") + "/scored_events.parquet")
    first = events.limit(1).drop("kafka_offset", "error", "model_version")
    rows = spark.range(200).selectExpr("id AS kafka_offset", "IF(id < 100, 'a', 'b') AS model_version", "IF(id IN (0, 1, 100), double('NaN'), double(id % 100)) AS error")
    first.crossJoin(rows).select(*events.columns).write.parquet(f"{tmp_path}/scored_events.parquet")
    got = {r.model_version: r.threshold for r in verdicts.rolling_alert_threshold(spark, str(tmp_path)).collect()}
    assert math.isnan(got["a"]) and got["b"] == 99.0
