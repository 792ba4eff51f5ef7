"""Keyed tables updated by merges: final state and idempotent replays."""

import os
import tempfile

from conftest import data_dir, duck_for
from frames import assert_same_rows, duck_rows, spark_rows

import brute
import pylogs
from logwarden.operators.upsert import VersionedTable
from logwarden.plans import scoring, verdicts
from logwarden.streaming import jobs


def _expected_alert_table(base):
    import pyarrow.parquet as pq

    logs = {(r["kafka_partition"], r["kafka_offset"]): r for r in pylogs.decoded(base)}
    last = {}
    for c in pq.read_table(f"{base}/model_replies.parquet").to_pylist():
        k = (c["kafka_partition"], c["kafka_offset"])
        if c["topic"] != "api-logs" or k not in logs:
            continue
        dec = brute.decode_reply(c["http_status"], c["body"])
        if dec is None:
            continue
        if k not in last or c["call_id"] > last[k][0]:
            last[k] = (c["call_id"], dec)
    return [
        (k[0], k[1], cid, logs[k]["requestId"], err)
        for k, (cid, (err, flag)) in last.items()
        if flag
    ]


def test_merge_alerts_final_state_and_replay(spark):
    base = data_dir("sf0.01")
    out = tempfile.mkdtemp(prefix="alerts-")
    got = scoring.merge_alerts_idempotent(spark, base, out=out, chunks=3)
    cols = ["kafka_partition", "kafka_offset", "call_id", "request_id", "error"]
    want = _expected_alert_table(base)
    assert_same_rows(spark_rows(got, cols), want, key_idx=[0, 1])
    table = scoring.alert_table(spark, out)
    before = sorted(spark_rows(table.snapshot()))
    version = table.version()
    # Replaying every call again leaves the rows unchanged.
    scoring.merge_calls(table, scoring.alert_calls(spark, base))
    assert table.version() == version + 1
    assert sorted(spark_rows(table.snapshot())) == before


def test_versioned_table_deletes_and_keeps_newest(spark):
    from pyspark.sql import types as T

    schema = T.StructType([T.StructField("k", T.IntegerType()), T.StructField("v", T.LongType()), T.StructField("x", T.StringType())])
    table = VersionedTable(spark, os.path.join(tempfile.mkdtemp(), "t"), ["k"], "v", schema)
    rows = spark.createDataFrame([(1, 1, "a", False), (2, 1, "b", False), (2, 3, "c", True)], "k INT, v BIGINT, x STRING, deleted BOOLEAN")
    table.merge(rows)
    assert sorted(spark_rows(table.live())) == [(1, 1, "a")]
    older = spark.createDataFrame([(2, 2, "old", False), (1, 5, "new", False)], "k INT, v BIGINT, x STRING, deleted BOOLEAN")
    table.merge(older)
    # An older write to a deleted key does not bring it back; a newer one replaces.
    assert sorted(spark_rows(table.live())) == [(1, 5, "new")]


def test_latest_verdict_stream_matches_batch_and_sql(spark):
    base = data_dir("odd")
    out = tempfile.mkdtemp(prefix="verdicts-")
    got = jobs.latest_verdict_per_request(spark, base, out=out)
    cols = got.columns
    want = duck_rows(duck_for(base), verdicts.LATEST_VERDICT_PER_REQUEST_SQL, cols)
    assert_same_rows(spark_rows(got, cols), want, key_idx=[0])
    batch = verdicts.latest_verdict_per_request(spark, base)
    assert_same_rows(spark_rows(batch, cols), want, key_idx=[0])
    # A restart on the same checkpoint finds nothing new and changes nothing.
    again = jobs.latest_verdict_per_request(spark, base, out=out)
    assert_same_rows(spark_rows(again, cols), want, key_idx=[0])
