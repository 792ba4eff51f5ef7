"""Reports over decoded logs, compared with plain-Python versions built on the plain decoder in brute.py."""

import json
import math

import pytest
from conftest import data_dir
from frames import assert_same_rows, rows_of, spark_rows

import brute
import pylogs
from logwarden.plans import clients, models, scoring, traffic

FOLDERS = ["sf0.01", "odd"]
H = 3_600_000


@pytest.fixture(scope="module", params=FOLDERS)
def case(request):
    base = data_dir(request.param)
    return base, pylogs.decoded(base)


def check(df, want_rows, key, rel=1e-9):
    cols = df.columns
    got = spark_rows(df, cols)
    want = rows_of(want_rows, cols)
    assert_same_rows(got, want, rel=rel, key_idx=[cols.index(k) for k in key])


def test_scoring_requests_parse_back(spark, case):
    base, logs = case
    by_pos = {(r["kafka_partition"], r["kafka_offset"]): r for r in logs}
    rows = scoring.scoring_requests(spark, base).collect()
    assert len(rows) == len(logs)
    for r in rows:
        body = r["body"]
        parsed = json.loads(body)
        assert list(parsed) == [n for n, _ in brute.LOG_FIELDS]
        want = by_pos[(r["kafka_partition"], r["kafka_offset"])]
        assert parsed == {n: want[n] for n in brute.NAMES}


def test_hourly_traffic_summary(spark, case):
    base, logs = case
    groups = pylogs.group(logs, lambda r: (pylogs.floor_to(r["timestamp"], H), r["endpoint"], r["method"]))
    want = [
        {
            "hour": pylogs.ms_ts(k[0]),
            "endpoint": k[1],
            "method": k[2],
            "requests": len(v),
            "avg_latency_ms": sum(x["responseTimeMs"] for x in v) / len(v),
            "bytes": sum(x["responseSizeBytes"] for x in v),
        }
        for k, v in groups.items()
    ]
    check(traffic.hourly_traffic_summary(spark, base), want, ["hour", "endpoint", "method"])


def test_status_class_counts(spark, case):
    base, logs = case
    groups = pylogs.group(
        logs, lambda r: (pylogs.floor_to(r["timestamp"], 600_000), r["endpoint"], int(r["status"] / 100))
    )
    want = [
        {"window_start": pylogs.ms_ts(k[0]), "endpoint": k[1], "status_class": k[2], "requests": len(v)}
        for k, v in groups.items()
    ]
    check(traffic.status_class_counts(spark, base), want, ["window_start", "endpoint", "status_class"])


def test_error_burst_windows(spark, case):
    base, logs = case
    groups = pylogs.group(
        [r for r in logs if r["endpoint"] is not None], lambda r: (pylogs.floor_to(r["timestamp"], 300_000), r["endpoint"])
    )
    want = []
    for k, v in groups.items():
        errors = sum(1 for x in v if 500 <= x["status"] <= 599)
        if len(v) >= 5 and errors * 2 >= len(v):
            want.append(
                {
                    "window_start": pylogs.ms_ts(k[0]),
                    "endpoint": k[1],
                    "requests": len(v),
                    "errors": errors,
                    "p95_ms": pylogs.disc([x["responseTimeMs"] for x in v], 95, 100),
                }
            )
    check(traffic.error_burst_windows(spark, base), want, ["window_start", "endpoint"])


def test_endpoint_latency_percentiles(spark, case):
    base, logs = case
    groups = pylogs.group(logs, lambda r: (r["endpoint"], r["method"]))
    want = []
    for (e, m), v in groups.items():
        lat = [x["responseTimeMs"] for x in v]
        want.append(
            {
                "endpoint": e,
                "method": m,
                "requests": len(v),
                "p50": pylogs.disc(lat, 1, 2),
                "p95": pylogs.disc(lat, 95, 100),
                "p99": pylogs.disc(lat, 99, 100),
            }
        )
    check(traffic.endpoint_latency_percentiles(spark, base), want, ["endpoint", "method"])


def test_approx_latency_quantiles_within_rank_error(spark, case):
    base, logs = case
    groups = pylogs.group(logs, lambda r: (r["endpoint"], r["method"]))
    rows = traffic.approx_latency_quantiles(spark, base).collect()
    assert len(rows) == len(groups)
    for r in rows:
        lat = sorted(x["responseTimeMs"] for x in groups[(r["endpoint"], r["method"])])
        n = len(lat)
        assert r["requests"] == n
        for name, p in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, v in enumerate(lat) if v == r[name]]
            assert ranks, (name, r[name])
            assert min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9


def test_response_size_histogram(spark, case):
    base, logs = case

    def bucket(s):
        return 0 if s <= 0 else s.bit_length()

    groups = pylogs.group(logs, lambda r: (r["endpoint"], bucket(r["responseSizeBytes"])))
    want = [{"endpoint": k[0], "bucket": k[1], "requests": len(v)} for k, v in groups.items()]
    check(traffic.response_size_histogram(spark, base), want, ["endpoint", "bucket"])


def test_latency_size_correlation(spark, case):
    base, logs = case
    groups = pylogs.group(logs, lambda r: r["endpoint"])
    want = []
    for e, v in groups.items():
        if len(v) < 2:
            continue
        q = [x["queryParamCount"] for x in v]
        want.append(
            {
                "endpoint": e,
                "requests": len(v),
                "corr_latency": pylogs.pearson(q, [x["responseTimeMs"] for x in v]),
                "corr_size": pylogs.pearson(q, [x["responseSizeBytes"] for x in v]),
            }
        )
    check(traffic.latency_size_correlation(spark, base), want, ["endpoint"], rel=1e-6)


def test_top_slowest_requests(spark, case):
    base, logs = case
    ordered = sorted(logs, key=lambda r: (-r["responseTimeMs"], r["kafka_partition"], r["kafka_offset"]))[:100]
    want = [dict(r, rank=i + 1) for i, r in enumerate(ordered)]
    check(traffic.top_slowest_requests(spark, base), want, ["rank"])


def test_distinct_requests_hourly(spark, case):
    base, logs = case
    groups = pylogs.group(logs, lambda r: pylogs.floor_to(r["timestamp"], H))
    want = [
        {
            "hour": pylogs.ms_ts(k),
            "requests": len(v),
            "distinct_ids": len({x["requestId"] for x in v if x["requestId"] is not None}),
        }
        for k, v in groups.items()
    ]
    check(traffic.distinct_requests_hourly(spark, base), want, ["hour"])
    approx = {r["hour"]: r for r in spark_rows_dicts(traffic.approx_distinct_requests_hourly(spark, base))}
    exact = {w["hour"]: w for w in want}
    assert approx.keys() == exact.keys()
    errs = []
    for h, w in exact.items():
        a = approx[h]
        assert a["requests"] == w["requests"]
        d = w["distinct_ids"]
        if d < 100:
            assert abs(a["distinct_ids"] - d) <= 5
        else:
            errs.append(abs(a["distinct_ids"] - d) / d)
            assert errs[-1] <= 0.15
    if errs:
        assert sorted(errs)[int(0.95 * (len(errs) - 1))] <= 0.05


def spark_rows_dicts(df):
    return [dict(zip(df.columns, r)) for r in spark_rows(df)]


def test_endpoint_templates(spark, case):
    base, logs = case
    groups = pylogs.group([r for r in logs if r["endpoint"] is not None], lambda r: (pylogs.template(r["endpoint"]), r["method"]))
    want = [
        {"template": k[0], "method": k[1], "requests": len(v), "distinct_paths": len({x["endpoint"] for x in v})}
        for k, v in groups.items()
    ]
    check(traffic.endpoint_templates(spark, base), want, ["template", "method"])


def test_endpoint_template_latency(spark, case):
    base, logs = case
    groups = pylogs.group(
        [r for r in logs if r["endpoint"] is not None], lambda r: (pylogs.template(r["endpoint"]), r["method"])
    )
    want = []
    for (t, m), v in groups.items():
        lat = [x["responseTimeMs"] for x in v]
        want.append(
            {
                "template": t,
                "method": m,
                "requests": len(v),
                "p50": pylogs.disc(lat, 1, 2),
                "p95": pylogs.disc(lat, 95, 100),
                "p99": pylogs.disc(lat, 99, 100),
            }
        )
    check(traffic.endpoint_template_latency(spark, base), want, ["template", "method"])


def test_late_arrivals_and_implausible_times(spark, case):
    base, logs = case
    late = {}
    weird = []
    for r in logs:
        b = pylogs.epoch_ms(r["broker_time"])
        lag = b - r["timestamp"]
        if lag > 3_600_000:
            day = (r["broker_time"].astimezone(pylogs.UTC) if r["broker_time"].tzinfo else r["broker_time"]).date()
            n, mx = late.get(day, (0, None))
            late[day] = (n + 1, lag if mx is None else max(mx, lag))
        skew = r["timestamp"] - b
        if skew > 300_000 or skew < -604_800_000:
            weird.append(
                {
                    "kafka_partition": r["kafka_partition"],
                    "kafka_offset": r["kafka_offset"],
                    "timestamp": r["timestamp"],
                    "skew_ms": skew,
                    "kind": "ahead" if skew > 300_000 else "behind",
                }
            )
    want = [{"day": d, "late": n, "max_lag_ms": m} for d, (n, m) in late.items()]
    check(traffic.late_arrivals(spark, base), want, ["day"])
    check(traffic.implausible_timestamps(spark, base), weird, ["kafka_partition", "kafka_offset"])


def test_latency_outliers(spark, case):
    base, logs = case
    groups = pylogs.group([r for r in logs if r["endpoint"] is not None], lambda r: r["endpoint"])
    want_z = []
    want_mad = []
    for e, v in groups.items():
        lat = [x["responseTimeMs"] for x in v]
        mean = sum(lat) / len(lat)
        sd = math.sqrt(sum((x - mean) ** 2 for x in lat) / len(lat))
        med = pylogs.disc(lat, 1, 2)
        mad = pylogs.disc([abs(x - med) for x in lat], 1, 2)
        for x in v:
            t = x["responseTimeMs"]
            if sd > 0 and abs(t - mean) > 3 * sd:
                want_z.append(dict(x, z=(t - mean) / sd))
            if mad > 0 and abs(t - med) > 5 * mad:
                want_mad.append(dict(x, median=med, mad=mad, score=abs(t - med) / mad))
    check(traffic.latency_zscore_outliers(spark, base), want_z, ["kafka_partition", "kafka_offset"], rel=1e-6)
    check(traffic.latency_mad_outliers(spark, base), want_mad, ["kafka_partition", "kafka_offset"])


def test_duplicate_request_ids(spark, case):
    base, logs = case
    groups = pylogs.group([r for r in logs if r["requestId"] is not None], lambda r: r["requestId"])
    want = []
    for rid, v in groups.items():
        if len(v) >= 2:
            first = min((x["kafka_partition"], x["kafka_offset"]) for x in v)
            want.append({"requestId": rid, "messages": len(v), "first_offset_partition": first[0], "first_offset": first[1]})
    check(clients.duplicate_request_ids(spark, base), want, ["requestId"])


def test_fixed_model_detection(spark, case):
    base, logs = case
    w1 = [[0, 0, 0.5, 0.5, 0.5, 0], [0.5, 0, 0, 0, 0, -0.5]]
    b1 = [-0.25, 0]
    w2 = [[0, 2], [0, 0], [0.5, 0], [0.5, 0], [1, 0], [0, 0]]
    b2 = [0, 0.1875, 0, 0.25, 0, 0.5]
    errs = []
    for r in logs:
        x = [
            (r["status"] - 200) / 256,
            r["responseTimeMs"] / 256,
            r["queryParamCount"] / 8,
            r["headerCount"] / 16,
            r["responseSizeBytes"] / 4096,
            1.0 if r["method"] == "POST" else 0.0,
        ]
        h = [max(0.0, sum(w * xi for w, xi in zip(row, x)) + b) for row, b in zip(w1, b1)]
        rec = [sum(w * hi for w, hi in zip(row, h)) + b for row, b in zip(w2, b2)]
        errs.append(sum((a - c) ** 2 for a, c in zip(x, rec)) / 6)
    t = pylogs.disc(errs, 99, 100)
    want = [
        {"kafka_partition": r["kafka_partition"], "kafka_offset": r["kafka_offset"], "error": e, "anomaly": e > t}
        for r, e in zip(logs, errs)
    ]
    check(models.detect_with_fixed_model(spark, base), want, ["kafka_partition", "kafka_offset"])


def _latest_replies(base):
    import pyarrow.parquet as pq

    latest = {}
    for c in pq.read_table(f"{base}/model_replies.parquet").to_pylist():
        if c["topic"] != "api-logs":
            continue
        k = (c["kafka_partition"], c["kafka_offset"])
        if k not in latest or c["call_id"] > latest[k]["call_id"]:
            latest[k] = c
    return latest


def test_scoring_outcomes(spark, case):
    base, logs = case
    latest = _latest_replies(base)
    causes = {}
    scored = []
    for r in logs:
        c = latest.get((r["kafka_partition"], r["kafka_offset"]))
        if c is None or c["http_status"] is None:
            cause = "no_reply"
        elif not 200 <= c["http_status"] <= 299:
            cause = "http_error"
        else:
            dec = brute.decode_reply(c["http_status"], c["body"])
            cause = "scored" if dec else "bad_body"
            if dec:
                scored.append((r, dec, c))
        causes[cause] = causes.get(cause, 0) + 1
    check(scoring.drop_unscored(spark, base), [{"cause": k, "logs": v} for k, v in causes.items()], ["cause"])
    verdicts = [
        {
            "kafka_partition": r["kafka_partition"],
            "kafka_offset": r["kafka_offset"],
            "log": {n: r[n] for n in brute.NAMES},
            "error": e,
            "anomaly": f,
        }
        for r, (e, f), _ in scored
    ]
    check(scoring.attach_verdict(spark, base), verdicts, ["kafka_partition", "kafka_offset"])
    alerts = [dict(r, error=e, broker_time=r["broker_time"]) for r, (e, f), _ in scored if f]
    check(scoring.replay_alerts_batch(spark, base), alerts, ["kafka_partition", "kafka_offset"])
    per_key = {}
    for r, (e, f), _ in scored:
        k = r["msg_key"]
        s, a = per_key.get(k, (0, 0))
        per_key[k] = (s + 1, a + int(f))
    want_rate = [{"msg_key": k, "scored": s, "alerts": a, "rate": a / s} for k, (s, a) in per_key.items()]
    check(scoring.client_alert_rate(spark, base), want_rate, ["msg_key"])


def test_score_remote_keeps_replies_on_their_rows(spark, case):
    base, logs = case
    latest = _latest_replies(base)
    want = []
    for r in logs:
        c = latest.get((r["kafka_partition"], r["kafka_offset"]))
        want.append(
            {
                "kafka_partition": r["kafka_partition"],
                "kafka_offset": r["kafka_offset"],
                "http_status": None if c is None else c["http_status"],
                "body": None if c is None else c["body"],
            }
        )
    check(scoring.score_remote_job(spark, base), want, ["kafka_partition", "kafka_offset"])
