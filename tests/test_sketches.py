"""Bounded-memory estimates stay within their stated error."""

import math

import pytest
from conftest import data_dir

import pylogs
from logwarden.plans import clients, models, verdicts


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_heavy_hitters_bounds(spark, folder):
    base = data_dir(folder)
    msgs = pylogs.messages(base)
    total = len(msgs)
    counts = {}
    for m in msgs:
        if m["msg_key"] is not None:
            counts[m["msg_key"]] = counts.get(m["msg_key"], 0) + 1
    got = {bytes(r["msg_key"]): r for r in clients.approx_heavy_hitters(spark, base).collect()}
    for k, c in counts.items():
        if c >= 0.01 * total:
            assert k in got
        if c < 0.005 * total:
            assert k not in got
    for k, r in got.items():
        assert counts[k] <= r["messages"] <= counts[k] + 0.001 * total
        assert r["share"] == pytest.approx(r["messages"] / total)


def test_approx_heavy_hitters_with_small_summaries(spark):
    base = data_dir("sf0.01")
    msgs = pylogs.messages(base)
    total = len(msgs)
    counts = {}
    for m in msgs:
        if m["msg_key"] is not None:
            counts[m["msg_key"]] = counts.get(m["msg_key"], 0) + 1
    # A summary of 20 counters per task forces the reduction step to run.
    got = {bytes(r["msg_key"]): r for r in clients.approx_heavy_hitters(spark, base, max_overcount=0.05, min_share=0.1).collect()}
    for k, c in counts.items():
        if c >= 0.1 * total:
            assert k in got
    for k, r in got.items():
        assert counts[k] <= r["messages"] <= counts[k] + 0.05 * total


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_approx_threshold_rank(spark, folder):
    base = data_dir(folder)
    rows = verdicts.scored_events(spark, base).filter("model_version IS NOT NULL").select("model_version", "error").collect()
    by_version = {}
    for r in rows:
        by_version.setdefault(r["model_version"], []).append(r["error"])
    got = verdicts.approx_threshold(spark, base).collect()
    assert {r["model_version"] for r in got} == set(by_version)
    for r in got:
        errs = sorted(by_version[r["model_version"]])
        n = len(errs)
        assert r["rows"] == n
        target = math.ceil(0.99 * n)
        ranks = [i + 1 for i, e in enumerate(errs) if e == r["threshold"]]
        assert ranks and min(abs(k - target) for k in ranks) <= 0.001 * n + 1e-9


def test_training_sample_size_and_values(spark):
    base = data_dir("sf0.01")
    logs = {(r["kafka_partition"], r["kafka_offset"]): r for r in pylogs.decoded(base)}
    n = len(logs)
    got = models.training_sample(spark, base).collect()
    assert abs(len(got) - 0.1 * n) <= 4 * math.sqrt(0.09 * n)
    keys = [(r["kafka_partition"], r["kafka_offset"]) for r in got]
    assert len(set(keys)) == len(keys)
    for r in got:
        want = logs[(r["kafka_partition"], r["kafka_offset"])]
        assert (r["responseTimeMs"], r["responseSizeBytes"], r["queryParamCount"]) == (
            want["responseTimeMs"],
            want["responseSizeBytes"],
            want["queryParamCount"],
        )
