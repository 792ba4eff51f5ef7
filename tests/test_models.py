"""Models fitted on the cluster, checked against NumPy and planted anomalies."""

import numpy as np
import pytest
from conftest import data_dir
from pyspark.sql import functions as F

import pylogs
from logwarden.functions.features import feature_columns
from logwarden.plans import models, verdicts

FEATS = ["f_status", "f_latency", "f_params", "f_headers", "f_size", "f_post"]


def _verdict_features(spark, base):
    rows = verdicts.scored_events(spark, base).select(*feature_columns("log")).collect()
    return np.array([[r[c] for c in FEATS] for r in rows], dtype=float)


def _standardize(x):
    mean = x.mean(axis=0)
    sd = x.std(axis=0)
    sd[sd == 0] = 1.0
    return mean, sd


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_pca_explained_variance_matches_numpy(spark, folder):
    base = data_dir(folder)
    x = _verdict_features(spark, base)
    mean, sd = _standardize(x)
    z = (x - mean) / sd
    eig = np.sort(np.linalg.eigvalsh(np.cov(z, rowvar=False, bias=True)))[::-1]
    got = models.pca_explained_variance(spark, base).orderBy("component").collect()
    assert [r["component"] for r in got] == list(range(1, 7))
    np.testing.assert_allclose([r["variance"] for r in got], eig, rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose([r["share"] for r in got], eig / eig.sum(), rtol=1e-6, atol=1e-9)
    np.testing.assert_allclose(got[-1]["cumulative"], 1.0, rtol=1e-9)


def test_linear_model_errors_match_numpy_svd(spark):
    base = data_dir("sf0.01")
    x = _verdict_features(spark, base)
    mean, sd = _standardize(x)
    z = (x - mean) / sd
    _, _, vt = np.linalg.svd(z - z.mean(axis=0), full_matrices=False)
    basis = vt[:3]
    logs = pylogs.decoded(base)
    feats = np.array(
        [
            [
                (r["status"] - 200) / 256,
                r["responseTimeMs"] / 256,
                r["queryParamCount"] / 8,
                r["headerCount"] / 16,
                r["responseSizeBytes"] / 4096,
                1.0 if r["method"] == "POST" else 0.0,
            ]
            for r in logs
        ]
    )
    zl = (feats - mean) / sd
    resid = zl - zl @ basis.T @ basis
    want = {(r["kafka_partition"], r["kafka_offset"]): e for r, e in zip(logs, (resid**2).mean(axis=1))}
    got = {(r["kafka_partition"], r["kafka_offset"]): r["error"] for r in models.fit_reconstruction_model(spark, base).collect()}
    assert got.keys() == want.keys()
    np.testing.assert_allclose([got[k] for k in want], [want[k] for k in want], rtol=1e-5, atol=1e-8)


def _planted(spark, n=20000, seed=3):
    """Made-up correlated logs: latency and size grow with the parameter count; 1% break it."""
    rng = np.random.default_rng(seed)
    q = rng.integers(0, 8, n)
    lat = 20 + 30 * q + rng.normal(0, 3, n)
    size = 500 + 900 * q + rng.normal(0, 40, n)
    odd = rng.random(n) < 0.01
    # Broken rows keep each value inside its column's range but swap the relation.
    lat[odd] = 20 + 30 * (7 - q[odd])
    size[odd] = 500 + 900 * (7 - q[odd])
    rows = [
        (int(i), 200, int(lat[i]), int(q[i]), 12, int(size[i]), "GET", bool(odd[i]))
        for i in range(n)
    ]
    schema = "i INT, status INT, responseTimeMs BIGINT, queryParamCount INT, headerCount INT, responseSizeBytes INT, method STRING, planted BOOLEAN"
    return spark.createDataFrame(rows, schema)


def test_planted_anomalies_rank_highest(spark):
    df = _planted(spark)
    train = df.filter(~F.col("planted")).select(*feature_columns())
    model = models.fit_linear_model(train, k=2)
    scored = df.select("planted", model.error(feature_columns()).alias("e")).toPandas()
    planted = scored["planted"].sum()
    top = scored.sort_values("e", ascending=False).head(planted)
    assert top["planted"].mean() > 0.95
    assert model.threshold is not None


def test_autoencoder_learns_the_relation(spark):
    df = _planted(spark, n=4000)
    train = df.filter(~F.col("planted")).select(*feature_columns())
    model = models.train_autoencoder_model(train, hidden=2, steps=80)
    scored = df.select("planted", model.error(feature_columns()).alias("e")).toPandas()
    assert scored[scored.planted]["e"].median() > 3 * scored[~scored.planted]["e"].median()


def test_null_numbers_count_as_zero_and_a_broken_save_is_fitted_again(spark, tmp_path):
    """A third of the latencies is null; an interrupted save has left an empty folder."""
    events = spark.read.parquet(data_dir("sf0.001") + "/scored_events.parquet")
    for name, nothing in (("null", "CAST(NULL AS BIGINT)"), ("zero", "0L")):
        log = F.col("log").withField("responseTimeMs", F.expr(f"IF(kafka_offset % 3 = 0, {nothing}, log.responseTimeMs)"))
        events.withColumn("log", log).write.parquet(f"{tmp_path}/{name}/scored_events.parquet")
    (tmp_path / "model").mkdir()
    fitted = [models.saved_model(spark, f"{tmp_path}/{name}", str(path)) for name, path in (("null", tmp_path / "model"), ("zero", tmp_path / "other"))]
    assert fitted[0].threshold == pytest.approx(fitted[1].threshold)
    assert fitted[0].mean == pytest.approx(fitted[1].mean)
    assert models.saved_model(spark, "nowhere", str(tmp_path / "model")) == fitted[0]


def test_feature_vectors_of_decoded_logs(spark):
    base = data_dir("odd")
    want = {
        (r["kafka_partition"], r["kafka_offset"]): [
            (r["status"] - 200) / 256, r["responseTimeMs"] / 256, r["queryParamCount"] / 8,
            r["headerCount"] / 16, r["responseSizeBytes"] / 4096, float(r["method"] == "POST"),
        ]
        for r in pylogs.decoded(base)
    }
    assert {(r[0], r[1]): r[2] for r in models.feature_vectors(spark, base).collect()} == want


def test_cluster_tasks_hold_few_logs(spark, monkeypatch):
    """However many logs there are, a task that trains or scores gets about ``task_rows`` of them, each log once."""
    monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", property(lambda _: 2))
    clusters = models.kmeans_log_clusters(spark, data_dir("sf0.01"), task_rows=500)
    sizes = [r["count"] for r in clusters.groupBy(F.spark_partition_id()).count().collect()]
    assert max(sizes) < 750 and sum(sizes) == len(pylogs.decoded(data_dir("sf0.01")))
    assert clusters.filter("distance is null or cluster not between 0 and 7").isEmpty()


def test_backtest_leaves_logs_where_they_are(spark):
    """Joins by day would send all logs that a model judges to one task."""
    plan = models.backtest_reconstruction_model(spark, data_dir("sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan
