"""Further reports checked against plain-Python versions."""

import pyarrow.parquet as pq
import pytest
from conftest import data_dir
from frames import assert_same_rows, rows_of, spark_rows

import brute
import pylogs
from logwarden.plans import scoring


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def base(request):
    return data_dir(request.param)


def test_rescore_disagreements(spark, base):
    groups = {}
    for c in pq.read_table(f"{base}/model_replies.parquet").to_pylist():
        dec = brute.decode_reply(c["http_status"], c["body"])
        if dec is not None:
            groups.setdefault((c["topic"], c["kafka_partition"], c["kafka_offset"]), []).append(dec)
    want = []
    for (t, p, o), calls in groups.items():
        flags = {f for _, f in calls}
        if len(calls) >= 2 and len(flags) > 1:
            errs = [e for e, _ in calls]
            want.append((t, p, o, len(calls), sum(f for _, f in calls), min(errs), max(errs)))
    got = spark_rows(scoring.rescore_disagreements(spark, base))
    assert_same_rows(got, want, key_idx=[0, 1, 2])


def test_enriched_alerts(spark, base):
    latest = {}
    for c in pq.read_table(f"{base}/model_replies.parquet").to_pylist():
        k = (c["kafka_partition"], c["kafka_offset"])
        if c["topic"] == "api-logs" and (k not in latest or c["call_id"] > latest[k]["call_id"]):
            latest[k] = c
    want = []
    for r in pylogs.decoded(base):
        c = latest.get((r["kafka_partition"], r["kafka_offset"]))
        dec = None if c is None else brute.decode_reply(c["http_status"], c["body"])
        if not dec or not dec[1]:
            continue
        trace = None
        for h in r["headers"] or []:
            if h["name"] == "trace-id" and h["value"] is not None:
                trace = h["value"].decode("utf-8", errors="replace")
                break
        want.append(
            {
                "kafka_partition": r["kafka_partition"],
                "kafka_offset": r["kafka_offset"],
                "account": None if r["msg_key"] is None else r["msg_key"].decode("utf-8", errors="replace"),
                "trace_id": trace,
                "broker_time": r["broker_time"],
                "endpoint": r["endpoint"],
                "requestId": r["requestId"],
                "error": dec[0],
            }
        )
    df = scoring.enriched_alerts(spark, base)
    assert_same_rows(spark_rows(df), rows_of(want, df.columns), key_idx=[0, 1])
