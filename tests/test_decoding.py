"""Decoding of log payloads and model replies: table-driven cases and whole tables."""

import collections

import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import brute
import pylogs
from logwarden.functions.decode import decode_logs
from logwarden.functions.replies import decode_replies
from logwarden.schemas import LOG_FIELD_NAMES

# (payload, outcome, fields of a kept log; unlisted numbers 0 and strings null)
LOG_CASES = [
    ("{}", "valid", {}),
    ('{"status":null}', "valid", {"status": 0}),
    ('{"status":"200"}', "valid", {"status": 200}),
    ('{"status":""}', "valid", {"status": 0}),
    ('{"status":200.9}', "valid", {"status": 200}),
    ('{"responseTimeMs":-5.9}', "valid", {"responseTimeMs": -5}),
    ('{"timestamp":9223372036854775807}', "valid", {"timestamp": 9223372036854775807}),
    ('{"endpoint":12}', "valid", {"endpoint": "12"}),
    ('{"endpoint":"{id}"}', "valid", {"endpoint": "{id}"}),
    ('{"endpoint":1.50}', "valid", {"endpoint": "1.50"}),
    ('{"endpoint" : 1e3 , "method":-0} {"method":2.0}', "valid", {"endpoint": "1e3", "method": "-0"}),
    ('{"endpoint":"\\"method\\":7.0","method":5.0}', "valid", {"endpoint": '"method":7.0', "method": "5.0"}),
    ('{"endpoint":{"a":1,"a":2}}', "rejected", None),
    ('{"endpoint":[{"a":1,"a":2}]}', "rejected", None),
    ('{"endpoint":{"a":1,"a":2},"endpoint":"/x"}', "valid", {"endpoint": "/x"}),
    ('{"status":1,"status":2}', "valid", {"status": 2}),
    ('{"status":1} junk', "valid", {"status": 1}),
    ('  {"method":true}', "valid", {"method": "true"}),
    ('{"endpoint":"caf\\u00e9"}', "valid", {"endpoint": "café"}),
    ("null", "dropped", None),
    (" \n null \t", "dropped", None),
    ('{"status":1,"x":2}', "rejected", None),
    ('{"Status":1}', "rejected", None),
    ('{"status":"abc"}', "rejected", None),
    ('{"status":"200.9"}', "rejected", None),
    ('{"status":true}', "rejected", None),
    ('{"status":3000000000}', "rejected", None),
    ('{"timestamp":92233720368547758070}', "rejected", None),
    ('{"endpoint":{"a":1}}', "rejected", None),
    ('{"endpoint":[1]}', "rejected", None),
    ("{'status':1}", "rejected", None),
    ("{bad", "rejected", None),
    ('[{"status":1}]', "rejected", None),
    ("42", "rejected", None),
    ('{"status":NaN}', "rejected", None),
    ("", "rejected", None),
    (None, "rejected", None),
]


def _decode(spark, payloads):
    rows = [(i, None if p is None else p.encode("utf-8")) for i, p in enumerate(payloads)]
    df = spark.createDataFrame(rows, "i INT, payload BINARY")
    return {r["i"]: r for r in decode_logs(df).collect()}


def test_log_cases(spark):
    got = _decode(spark, [c[0] for c in LOG_CASES])
    for i, (payload, outcome, fields) in enumerate(LOG_CASES):
        row = got[i]
        assert row["outcome"] == outcome, (payload, row["outcome"], row["reason"])
        if outcome == "valid":
            want = {n: (None if n in ("endpoint", "method", "requestId") else 0) for n in LOG_FIELD_NAMES}
            want.update(fields)
            assert {n: row[n] for n in LOG_FIELD_NAMES} == want, payload
        if outcome == "rejected":
            assert row["reason"], payload
        else:
            assert row["reason"] is None


def test_invalid_utf8_is_replaced(spark):
    # Made-up payload with a stray 0xFF byte inside a string value.
    raw = b'{"endpoint":"/a\xffb"}'
    df = spark.createDataFrame([(raw,)], "payload BINARY")
    row = decode_logs(df).first()
    assert row["outcome"] == "valid"
    assert row["endpoint"] == "/a�b"


# (status, body, expected (error, flag) or None when the reply does not decode)
REPLY_CASES = [
    (200, '{"reconstruction_error":2.5,"is_anomaly":true}', (2.5, True)),
    (201, '{"reconstruction_error":0.001,"is_anomaly":true}', (0.001, True)),
    (200, '{"reconstruction_error":999,"is_anomaly":false}', (999.0, False)),
    (200, '{"is_anomaly":true}', (0.0, True)),
    (200, "{}", (0.0, False)),
    (200, '{"reconstruction_error":"0.5","is_anomaly":"true"}', (0.5, True)),
    (200, '{"reconstruction_error":1,"is_anomaly":1}', (1.0, True)),
    (200, '{"reconstruction_error":1,"is_anomaly":0}', (1.0, False)),
    (200, '{ "is_anomaly": false, "reconstruction_error": 0.25 }\n', (0.25, False)),
    (200, '{"is_anomaly":true,"threshold":1}', None),
    (200, '{"reconstruction_error":NaN,"is_anomaly":true}', None),
    (200, '{"reconstruction_error":"abc","is_anomaly":true}', None),
    (200, '{"reconstruction_error":1,"is_anomaly":"yes"}', None),
    (200, "null", None),
    (204, "", None),
    (503, '{"is_anomaly":true}', None),
    (None, None, None),
    (500, "Internal Server Error", None),
]


def test_reply_cases(spark):
    rows = [(i, s, b) for i, (s, b, _) in enumerate(REPLY_CASES)]
    df = decode_replies(spark.createDataFrame(rows, "i INT, http_status INT, body STRING"))
    got = {r["i"]: r for r in df.collect()}
    for i, (status, body, want) in enumerate(REPLY_CASES):
        r = got[i]
        if want is None:
            assert r["reply_cause"] != "scored", (status, body)
            assert r["reconstruction_error"] is None and r["is_anomaly"] is None
        else:
            assert r["reply_cause"] == "scored", (status, body)
            assert (r["reconstruction_error"], r["is_anomaly"]) == want
    causes = {i: got[i]["reply_cause"] for i in got}
    assert causes[len(REPLY_CASES) - 2] == "no_reply"
    assert causes[len(REPLY_CASES) - 1] == "http_error"
    assert causes[14] == "bad_body"


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_recorded_replies_match_plain_decoder(spark, folder):
    base = data_dir(folder)
    calls = spark.read.parquet(f"{base}/model_replies.parquet").select("call_id", "http_status", "body")
    got = {r["call_id"]: r for r in decode_replies(calls).collect()}
    for cid, r in got.items():
        want = brute.decode_reply(r["http_status"], r["body"])
        if want is None:
            assert r["reply_cause"] != "scored", (r["http_status"], r["body"])
        else:
            assert r["reply_cause"] == "scored", (r["http_status"], r["body"])
            assert (r["reconstruction_error"], r["is_anomaly"]) == want


def test_decode_parses_each_message_once_per_path(spark):
    df = spark.createDataFrame([(b'{"status":500}',)], "payload BINARY")
    plan = decode_logs(df).filter(F.col("outcome") == "valid").filter(F.col("status") >= 500)
    text = plan._jdf.queryExecution().executedPlan().toString()
    # One typed parse for every message and one exact parse inside a CASE
    # branch; filters above must not copy either.
    assert text.count("from_json") == 2
    assert text.count("CASE WHEN") >= 1
