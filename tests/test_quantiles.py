"""Exact discrete percentiles: the split path equals a plain-Python definition."""

import random
from fractions import Fraction

import pytest

import logwarden.operators.quantiles as Q


def _plain(values, p):
    vs = sorted(v for v in values if v is not None)
    if not vs:
        return None
    f = Fraction(p)
    for i, v in enumerate(vs, start=1):
        if i * f.denominator >= f.numerator * len(vs):
            return v


@pytest.mark.parametrize("force_split", [False, True])
def test_percentiles_with_nulls_ties_and_a_dominant_group(spark, monkeypatch, force_split):
    if force_split:
        monkeypatch.setattr(Q, "SMALL_COUNTS", 0)
    rng = random.Random(4)
    rows = []
    # One group holds most rows; values repeat; some values and group keys are null.
    for i in range(3000):
        g = "hot" if i % 10 else rng.choice(["a", "b", None])
        v = None if i % 97 == 0 else rng.choice([round(rng.random(), 3), 0.5, 0.5, 1.0])
        rows.append((g, v))
    rows.append(("only-null", None))
    df = spark.createDataFrame(rows, "g STRING, v DOUBLE")
    fr = {"p0": "0", "p1": "0.01", "p50": "0.5", "p99": "0.99", "p100": "1"}
    got = {r["g"]: r for r in Q.discrete_percentiles(df, ["g"], "v", fr, count_as="n", split=8).collect()}
    groups = {}
    for g, v in rows:
        groups.setdefault(g, []).append(v)
    assert set(got) == set(groups)
    for g, vals in groups.items():
        assert got[g]["n"] == sum(v is not None for v in vals)
        for name, p in fr.items():
            want = _plain(vals, p)
            assert got[g][name] == want, (g, name)
