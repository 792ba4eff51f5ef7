"""Incidents, recovered logs, backtests and session paths against plain-Python versions."""

import datetime as dt
import json
import math
from collections import Counter, defaultdict

import numpy as np
import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import brute
import pylogs
from logwarden.plans import clients, incidents, models, scoring
from logwarden.schemas import LOG_FIELD_NAMES

HALF_HOUR = dt.timedelta(minutes=30)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_incidents_equal_links_between_all_alerts(spark, tmp_path, folder):
    _check_incidents(spark, tmp_path, data_dir(folder))


def test_incidents_of_a_route_with_most_alerts(spark, tmp_path):
    """One in three messages goes to the same route, and every scored one is flagged."""
    base = data_dir("sf0.001")
    messages = spark.read.parquet(f"{base}/log_messages.parquet")
    hot = F.regexp_replace(F.col("payload").cast("string"), '"endpoint": *"[^"]*"', '"endpoint":"/hot"').cast("binary")
    messages.withColumn("payload", F.when(F.col("kafka_offset") % 3 == 0, hot).otherwise(F.col("payload"))).write.parquet(f"{tmp_path}/log_messages.parquet")
    replies = spark.read.parquet(f"{base}/model_replies.parquet")
    replies.withColumn("body", F.regexp_replace("body", "false", "true")).write.parquet(f"{tmp_path}/model_replies.parquet")
    _check_incidents(spark, tmp_path, str(tmp_path))


def _check_incidents(spark, tmp_path, base):
    alerts = [r.asDict() for r in scoring.replay_alerts(spark, base).collect()]
    keys = {(r.kafka_partition, r.kafka_offset): r.msg_key for r in spark.read.parquet(f"{base}/log_messages.parquet").filter("topic = 'api-logs'").collect()}
    alerts.sort(key=lambda a: (a["kafka_partition"], a["kafka_offset"]))
    of = list(range(len(alerts)))

    def root(i):
        while of[i] != i:
            i = of[i]
        return i

    for i, a in enumerate(alerts):
        a["at"], a["caller"] = (a["kafka_partition"], a["kafka_offset"]), keys[a["kafka_partition"], a["kafka_offset"]]
        a["route"] = a["endpoint"] if a["endpoint"] is None else pylogs.template(a["endpoint"])
        for j, b in enumerate(alerts[:i]):
            same = any(a[k] is not None and a[k] == b[k] for k in ("caller", "route"))
            if same and abs(a["broker_time"] - b["broker_time"]) <= HALF_HOUR:
                low, high = sorted((root(i), root(j)))
                of[high] = low
    groups = pylogs.group(range(len(alerts)), root)
    want = set()
    for first, members in groups.items():
        rows = [alerts[i] for i in members]
        times = [r["broker_time"] for r in rows]
        distinct = [len({r[k] for r in rows} - {None}) for k in ("caller", "route")]
        want.add((*alerts[first]["at"], min(times), max(times), len(rows), *distinct, max(r["error"] for r in rows)))
    out = str(tmp_path / "incidents")
    assert {tuple(r) for r in incidents.alert_incidents(spark, base, out=out).collect()} == want and len(want) > 1
    named = {(r[0], r[1]): (r[2], r[3]) for r in spark.read.parquet(f"{out}/alerts").collect()}
    assert named == {alerts[i]["at"]: alerts[first]["at"] for first, members in groups.items() for i in members}


def _recovered(payload):
    """The log of a rejected message when the case of keys doesn't matter and other keys are left out."""
    if payload is None or brute.decode_payload(payload)[0] != "rejected":
        return None
    decoder = json.JSONDecoder(object_pairs_hook=lambda pairs: pairs, parse_float=lambda x: ("float", x), strict=True)
    try:
        pairs, _ = decoder.raw_decode(payload.decode("utf-8", errors="replace").lstrip(" \t\n\r"))
    except ValueError:
        return None
    if not isinstance(pairs, list) or not all(isinstance(p, tuple) and len(p) == 2 for p in pairs):
        return None
    names = {n.lower(): n for n in LOG_FIELD_NAMES}
    known = {}
    for key, value in pairs:
        name = names.get("".join(c.lower() if c.isascii() else c for c in key))
        if name:
            known[name] = value
    text = ",".join(f'"{k}":{v[1] if isinstance(v, tuple) else json.dumps(v)}' for k, v in known.items())
    outcome, log = brute.decode_text("{" + text + "}")
    return log if outcome == "valid" else None


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_backtest_equals_a_fit_for_every_day(spark, folder):
    base = data_dir(folder)
    events = {(r["kafka_partition"], r["kafka_offset"]): r for r in pq.read_table(f"{base}/scored_events.parquet").to_pylist()}.values()
    number = lambda log, name: log[name] or 0
    x = np.array([
        [(number(e["log"], "status") - 200) / 256, number(e["log"], "responseTimeMs") / 256, number(e["log"], "queryParamCount") / 8,
         number(e["log"], "headerCount") / 16, number(e["log"], "responseSizeBytes") / 4096, float(e["log"]["method"] == "POST")]
        for e in events
    ])
    day, flag = np.array([e["published_at"].date() for e in events]), np.array([e["anomaly"] for e in events])
    got = {r.day: r for r in models.backtest_reconstruction_model(spark, base).collect()}
    assert sorted(got) == sorted(set(day))[1:]
    for d, r in got.items():
        past = x[day < d]
        sd = np.where(past.std(axis=0) == 0, 1, past.std(axis=0))
        z = (x - past.mean(axis=0)) / sd
        v = np.linalg.svd(z[day < d], full_matrices=False)[2][:3]
        error = ((z - z @ v.T @ v) ** 2).mean(axis=1)
        cut = np.sort(error[day < d])[math.ceil(0.99 * len(past) - 1e-9) - 1]
        assert (r.trained, r.logs, r.alerts) == (len(past), (day == d).sum(), flag[day == d].sum())
        assert r.threshold == pytest.approx(cut, rel=1e-6)
        over = (error > cut * (1 + 1e-9)) & (day == d)
        assert (r.flagged, r.both) == (over.sum(), (over & flag).sum())


@pytest.mark.parametrize(("folder", "slice_us"), [("sf0.01", 10_000_000), ("odd", 1_800_000_000)])
def test_session_path_surprise(spark, folder, slice_us):
    base, callers, sessions = data_dir(folder), defaultdict(list), {}
    for r in pylogs.decoded(base):
        if r["msg_key"] is not None and r["endpoint"] is not None:
            callers[bytes(r["msg_key"])].append((r["broker_time"], r["kafka_partition"], r["kafka_offset"], pylogs.template(r["endpoint"])))
    for key, rows in callers.items():
        last = None
        for time, _, _, route in sorted(rows):
            if last is None or time - last[0] > HALF_HOUR:
                start = time
            else:
                sessions.setdefault((key, start), []).append((last[1], route))
            last = (time, route)
    counts = Counter(s for steps in sessions.values() for s in steps)
    want = {k: (len(s), pytest.approx(sum(math.log(counts.total() / counts[x]) for x in s) / len(s))) for k, s in sessions.items()}
    got = clients.session_path_surprise(spark, base, slice_us=slice_us).withColumn("start", F.unix_micros("start")).collect()
    micros = lambda t: round(t.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6)
    assert {(bytes(r.msg_key), r.start): (r.steps, r.surprise) for r in got} == {(k, micros(t)): v for (k, t), v in want.items()}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_common_causes_equal_a_count_of_all_combinations(spark, folder):
    base, logs, alerts = data_dir(folder), Counter(), Counter()
    keys = {(m["kafka_partition"], m["kafka_offset"]): m["msg_key"] for m in pylogs.messages(base)}
    rows = [(r.log, keys[r.kafka_partition, r.kafka_offset], r.anomaly) for r in scoring.attach_verdict(spark, base).collect()]
    for log, key, flagged in rows:
        values = (None if log.endpoint is None else pylogs.template(log.endpoint), log.method, log.status, key)
        for used in range(1, 16):
            if all(v is not None for i, v in enumerate(values) if used >> i & 1):
                some = tuple(v if used >> i & 1 else None for i, v in enumerate(values))
                logs[some] += 1
                alerts[some] += flagged
    n, a = len(rows), sum(flagged for *_, flagged in rows)
    want = {}
    for some, hits in alerts.items():
        if hits >= 2 and 100 * hits >= a and hits * n >= 3 * a * logs[some]:
            parts = [tuple(v if used >> i & 1 else None for i, v in enumerate(some)) for used in range(1, 15)]
            if all(hits * logs[p] > alerts[p] * logs[some] for p in parts if p != some and any(v is not None for v in p)):
                want[some] = (hits, logs[some], pytest.approx(hits * n / logs[some] / a))
    got = {(r[0], r[1], r[2], None if r[3] is None else bytes(r[3])): tuple(r[4:]) for r in incidents.alert_common_causes(spark, base).collect()}
    assert got == want and len(want) > 3


def test_imitated_scores_find_what_the_service_scores_highest(spark, tmp_path):
    path = str(tmp_path / "model")
    rows = models.imitate_model_service(spark, data_dir("sf0.1"), model_path=path).collect()
    judged = [r for r in rows if r.judged and r.service_error is not None]
    assert len(judged) > 1000 and all(math.isfinite(r.predicted) for r in rows)
    highest = sorted(judged, key=lambda r: -r.service_error)[: len(judged) // 100]
    predicted = {tuple(r[:2]) for r in sorted(judged, key=lambda r: -r.predicted)[: len(judged) // 50]}
    assert sum(tuple(r[:2]) in predicted for r in highest) >= 0.9 * len(highest)
    assert models.ScoreImitator.load(spark, path).weights


def test_imitation_ignores_replies_to_judged_logs_and_needs_others(spark, tmp_path):
    source = data_dir("sf0.001")
    want = {tuple(r[:2]): r for r in models.imitate_model_service(spark, source).collect()}
    replies, messages = (spark.read.parquet(f"{source}/{name}.parquet") for name in ("model_replies", "log_messages"))
    judged = spark.createDataFrame([k for k, r in want.items() if r.judged], "kafka_partition int, kafka_offset long")
    for name, kept in (("rest", replies.join(judged, ["kafka_partition", "kafka_offset"], "left_anti")), ("none", replies.limit(0))):
        kept.select(*replies.columns).write.parquet(f"{tmp_path}/{name}/model_replies.parquet")
        messages.write.parquet(f"{tmp_path}/{name}/log_messages.parquet")
    rest = {tuple(r[:2]): r for r in models.imitate_model_service(spark, f"{tmp_path}/rest").collect()}
    assert all(rest[k].predicted == pytest.approx(r.predicted, rel=1e-6, abs=1e-9) and rest[k].judged == r.judged for k, r in want.items())
    assert all(r.predicted is None for r in models.imitate_model_service(spark, f"{tmp_path}/none").collect())
