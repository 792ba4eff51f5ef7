"""Reconstruction-error models fitted and applied on the cluster.

Fitting reduces the data to small sufficient statistics with Spark
aggregates (means, deviations, a 6x6 covariance matrix, per-task gradient
sums); only those statistics reach the driver, where the small linear algebra
runs.  Scoring expands the fitted model into column arithmetic, so it runs in
generated JVM code on batches and streams alike.
"""

from __future__ import annotations

import json
import os
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from fractions import Fraction

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.functions.features import FEATURE_FIELDS, FIXED_AUTOENCODER, feature_array, feature_columns
from logwarden.functions.replies import SCORED, decode_replies
from logwarden.functions.timecols import utc_date
from logwarden.operators.quantiles import discrete_percentiles, sketched_then_exact
from logwarden.operators.remote import latest_calls
from logwarden.schemas import POSITION
from logwarden.session import checkpoint_root, is_directory, materialize, read_table, run_folder
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages

_F = ["f_status", "f_latency", "f_params", "f_headers", "f_size", "f_post"]


def _logs(spark: SparkSession, base: str, topic: str) -> DataFrame:
    return decoded_logs(read_messages(spark, base), topic, columns=FEATURE_FIELDS)


def feature_vectors(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The six-feature vector of every decoded log."""
    return _logs(spark, base, topic).select(*POSITION, feature_array().alias("features"))


def global_percentile(df: DataFrame, value: str, q: str) -> Column:
    """Discrete q-percentile of a column over the whole DataFrame, as a scalar subquery column."""
    one = discrete_percentiles(df.select(value), [], value, {"_q": q}, split=64)
    return one.select("_q").scalar()


def detect_with_fixed_model(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, q: str = "0.99"
) -> DataFrame:
    """Score decoded logs with the fixed 6-2-6 autoencoder; flag errors above the discrete q-percentile."""
    logs = _logs(spark, base, topic)
    scored = logs.select(*POSITION, FIXED_AUTOENCODER.reconstruction_error(feature_columns()).alias("error"))
    # The threshold and the flags both read the scores; cut the lineage once
    # so the logs are decoded and scored a single time.
    checkpoint_root(spark)
    scored = scored.checkpoint(eager=True)
    t = global_percentile(scored, "error", q)
    return scored.select(*POSITION, "error", (F.col("error") > t).alias("anomaly"))


# ---------------------------------------------------------------------------
# Standardization and principal components


def _moments(train: DataFrame) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Means, population deviations (zero -> 1) and the covariance of the
    standardized features, from one aggregate pass.

    ``covar_pop`` and ``stddev_pop`` use numerically stable co-moment updates;
    standardizing divides the raw covariance by the two deviations.
    """
    pairs = [(i, j) for i in range(6) for j in range(i, 6)]
    row = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(_F)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(_F)],
        *[F.covar_pop(_F[i], _F[j]).alias(f"c{i}_{j}") for i, j in pairs],
    ).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(6)], dtype=float)
    sd = np.array([row[f"s{i}"] or 0.0 for i in range(6)], dtype=float)
    sd[sd == 0] = 1.0
    cov = np.zeros((6, 6))
    for i, j in pairs:
        cov[i, j] = cov[j, i] = (row[f"c{i}_{j}"] or 0.0) / (sd[i] * sd[j])
    return mean, sd, cov


def _standardize_stats(train: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Training means and population deviations of the six features (zero deviation -> 1)."""
    row = train.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(_F)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(_F)],
    ).first()
    mean = np.array([row[f"m{i}"] or 0.0 for i in range(6)], dtype=float)
    sd = np.array([row[f"s{i}"] or 0.0 for i in range(6)], dtype=float)
    sd[sd == 0] = 1.0
    return mean, sd


def _standardized(df: DataFrame, mean: np.ndarray, sd: np.ndarray) -> list[Column]:
    return [((F.col(c) - float(m)) / float(s)).alias(f"z{i}") for i, (c, m, s) in enumerate(zip(_F, mean, sd))]


def past_features(spark: SparkSession, base: str, *columns: str | Column) -> DataFrame:
    """The six features of each published verdict's log, with further ``columns``; null numbers count as 0.

    Copies of a position are equal, so they are dropped after all but these columns are.
    """
    log = F.col("log")
    for name in FEATURE_FIELDS[:-1]:
        log = log.withField(name, F.coalesce(F.col(f"log.{name}"), F.lit(0)))
    events = read_table(spark, base, "scored_events").select(*POSITION, log.alias("log"), *columns)
    return events.select(*POSITION, *feature_columns("log"), *events.columns[3:]).distinct().drop(*POSITION)


def _training_features(spark: SparkSession, base: str) -> DataFrame:
    return past_features(spark, base)


def pca_explained_variance(spark: SparkSession, base: str) -> DataFrame:
    """Variance explained by each principal component of the standardized features."""
    _, _, cov = _moments(_training_features(spark, base))
    eig = np.sort(np.linalg.eigvalsh(cov))[::-1]
    eig = np.clip(eig, 0.0, None)
    total = float(eig.sum()) or 1.0
    rows = []
    cum = 0.0
    for k, v in enumerate(eig, start=1):
        cum += v / total
        rows.append((k, float(v), float(v / total), float(cum)))
    schema = "component int, variance double, share double, cumulative double"
    return spark.createDataFrame(rows, schema)


class SavedModel:
    """A model whose fields are plain numbers and lists."""

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one JSON document through Spark (any file system)."""
        spark.createDataFrame([(json.dumps(asdict(self)),)], "value STRING").coalesce(1).write.mode(
            "overwrite"
        ).text(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "SavedModel | None":
        """The model saved at ``path``; None if there is none, or only what an interrupted save has left."""
        saved = spark.read.text(path).first() if is_directory(spark, path) else None
        return cls(**json.loads(saved["value"])) if saved else None


@dataclass
class ReconstructionModel(SavedModel):
    """Standardize, project onto the top-k principal components, measure the residual.

    ``threshold`` is the discrete 0.99 percentile of the training errors.
    The model is saved as one JSON document, so streams score with the
    frozen model and never refit.
    """

    mean: list[float]
    scale: list[float]
    components: list[list[float]]
    threshold: float | None = None

    def error(self, features: list[Column]) -> Column:
        z = [(x - float(m)) / float(s) for x, m, s in zip(features, self.mean, self.scale)]
        v = np.array(self.components, dtype=float)  # k x 6
        proj = v.T @ v  # 6 x 6 projection onto the span
        total = None
        for i in range(len(z)):
            recon = None
            for j in range(len(z)):
                w = float(proj[i, j])
                if w != 0.0:
                    term = F.lit(w) * z[j]
                    recon = term if recon is None else recon + term
            diff = z[i] - (recon if recon is not None else F.lit(0.0))
            total = diff * diff if total is None else total + diff * diff
        return total / float(len(z))

    def score(self, logs: DataFrame) -> DataFrame:
        """Verdicts of decoded logs, for the ``scorer`` of the detection streams: flagged above the threshold."""
        scored = logs.withColumn("reconstruction_error", self.error(feature_columns()))
        flag = F.coalesce(F.col("reconstruction_error") > F.lit(self.threshold).cast("double"), F.lit(False))
        return scored.withColumn("is_anomaly", flag).withColumn("reply_cause", F.lit(SCORED))


def _principal_model(mean: np.ndarray, sd: np.ndarray, cov: np.ndarray, k: int) -> ReconstructionModel:
    """The model, without a threshold, for a covariance matrix of standardized features."""
    vals, vecs = np.linalg.eigh(cov)
    order = np.argsort(vals)[::-1][:k]
    return ReconstructionModel(mean.tolist(), sd.tolist(), vecs[:, order].T.tolist())


def fit_linear_model(train: DataFrame, k: int = 3, q: str = "0.99") -> ReconstructionModel:
    """Fit scaling and the top-k principal directions on a DataFrame of the six feature columns."""
    model = _principal_model(*_moments(train), k)
    errors = train.select(model.error([F.col(c) for c in _F]).alias("e"))
    t = discrete_percentiles(errors, [], "e", {"t": Fraction(q)}, split=64).first()
    model.threshold = None if t is None else t["t"]
    return model


def saved_model(spark: SparkSession, base: str, path: str, k: int = 3) -> ReconstructionModel:
    """The model saved at ``path``; fitted on past verdicts' logs and saved there first if there is none."""
    model = ReconstructionModel.load(spark, path)
    if model is None:
        fit_linear_model(_training_features(spark, base), k).save(spark, path)
        model = ReconstructionModel.load(spark, path)
    return model


def fit_reconstruction_model(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, k: int = 3, model_path: str | None = None
) -> DataFrame:
    """Fit on past verdicts' logs, save the model, score every decoded log of the topic with it."""
    model = fit_linear_model(_training_features(spark, base), k)
    path = model_path or os.path.join(run_folder(spark, "reconstruction_model"), "model")
    model.save(spark, path)
    frozen = ReconstructionModel.load(spark, path)
    logs = _logs(spark, base, topic)
    return logs.select(*POSITION, frozen.error(feature_columns()).alias("error"))


@dataclass
class Moments:
    """Count, means, co-moments and extremes of feature vectors; sums of two are those of all their vectors."""

    n: int
    mean: np.ndarray
    comoments: np.ndarray
    low: np.ndarray
    high: np.ndarray

    @staticmethod
    def per_group(features: DataFrame, key: str) -> dict:
        """The moments of each group's vectors, from one aggregate pass."""
        pairs = [(i, j) for i in range(len(_F)) for j in range(len(_F))]
        rows = features.groupBy(key).agg(
            F.count("*").alias("n"),
            F.array(*[F.avg(c) for c in _F]).alias("mean"),
            F.array(*[F.covar_pop(_F[min(p)], _F[max(p)]) for p in pairs]).alias("cov"),
            F.array(*[F.min(c) for c in _F]).alias("low"),
            F.array(*[F.max(c) for c in _F]).alias("high"),
        )
        return {
            r[key]: Moments(r["n"], np.array(r["mean"]), np.array(r["cov"]).reshape(len(_F), -1) * r["n"], np.array(r["low"]), np.array(r["high"]))
            for r in rows.collect()
        }

    def __add__(self, other: "Moments") -> "Moments":
        n, apart = self.n + other.n, other.mean - self.mean
        comoments = self.comoments + other.comoments + np.outer(apart, apart) * self.n * other.n / n
        low, high = np.minimum(self.low, other.low), np.maximum(self.high, other.high)
        return Moments(n, self.mean + apart * other.n / n, comoments, low, high)

    def model(self, k: int) -> ReconstructionModel:
        """The linear model for these vectors, without a threshold."""
        fixed = self.low == self.high  # rounding could give such a feature a tiny deviation
        sd = np.where(fixed, 1.0, np.sqrt(np.diag(self.comoments) / self.n))
        sd[sd == 0] = 1.0
        return _principal_model(np.where(fixed, self.low, self.mean), sd, self.comoments / self.n / np.outer(sd, sd), k)


def backtest_reconstruction_model(spark: SparkSession, base: str, k: int = 3, q: float = 0.99) -> DataFrame:
    """Replay past verdicts day by day, each day's logs judged by a model fitted on all earlier days.

    Per UTC day of publishing: the training logs and their q-percentile of
    errors, the day's logs, and how many of them the model, the service and both
    flag.  A day's model comes from running sums of daily moments, so no day
    reads its past to fit.  The logs meet each later day's model once, for its
    threshold.  Models and thresholds, one per day, are broadcast, so the logs stay
    where they are and no task gets all that one day's model judges.
    """
    day = utc_date(F.col("published_at")).alias("day")
    logs = materialize(past_features(spark, base, day, "anomaly"))
    moments = Moments.per_group(logs, "day")
    days, past, fitted = sorted(moments), None, []
    for before, current in zip(days, days[1:], strict=False):
        past = moments[before] if past is None else past + moments[before]
        model = past.model(k)
        v = np.array(model.components)
        fitted.append((current, model.mean, model.scale, (v.T @ v).tolist()))
    models = spark.createDataFrame(fitted, "judge date, mean array<double>, scale array<double>, onto array<array<double>>")

    judges = F.filter(F.array(*[F.lit(d) for d in days[1:]]).cast("array<date>"), lambda d: d >= F.col("day"))
    judged = logs.select("*", F.explode(judges).alias("judge")).join(F.broadcast(models), "judge")
    z = [(F.col(c) - F.col("mean")[i]) / F.col("scale")[i] for i, c in enumerate(_F)]
    judged = judged.select("judge", "day", "anomaly", F.array(*z).alias("z"), "onto")
    seen = [sum((F.col("onto")[i][j] * F.col("z")[j] for j in range(len(_F))), F.lit(0.0)) for i in range(len(_F))]
    missed = sum(((F.col("z")[i] - seen[i]) * (F.col("z")[i] - seen[i]) for i in range(len(_F))), F.lit(0.0)) / len(_F)
    judged = judged.select("judge", "day", "anomaly", missed.alias("error"))

    cuts = sketched_then_exact(judged.filter("day < judge"), ["judge"], "error", q, "threshold", "trained")
    flagged = F.col("error") > F.col("threshold")
    return judged.filter("day = judge").join(F.broadcast(cuts), "judge").groupBy(F.col("judge").alias("day"), "trained", "threshold").agg(
        F.count("*").alias("logs"),
        F.count_if(flagged).alias("flagged"),
        F.count_if("anomaly").alias("alerts"),
        F.count_if(flagged & F.col("anomaly")).alias("both"),
    )


@dataclass
class ScoreImitator(SavedModel):
    """A quadratic function of the standardized features, the shape that reconstruction errors have."""

    mean: list[float]
    scale: list[float]
    weights: list[float]

    def predict(self, features: list[Column]) -> Column:
        z = [(x - m) / s for x, m, s in zip(features, self.mean, self.scale, strict=True)]
        terms = [F.lit(1.0), *z, *[z[i] * z[j] for i, j in _SQUARES]]
        return sum((w * term for w, term in zip(self.weights, terms, strict=True)), F.lit(0.0))


_SQUARES = [(i, j) for i in range(len(_F)) for j in range(i, len(_F))]


def fit_imitator(scored: DataFrame) -> ScoreImitator | None:
    """Least squares over the six feature columns and ``service_error``; None without rows.

    Each task sums the products of its rows' terms, so the driver solves one
    small system, however many rows there are.
    """
    mean, sd = _standardize_stats(scored)

    def products(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = 0
        for batch in batches:
            z = (batch[_F].to_numpy(float) - mean) / sd
            terms = np.column_stack([np.ones(len(z)), z, *[z[:, i] * z[:, j] for i, j in _SQUARES], batch["service_error"]])
            total = total + terms.T @ terms
        yield pd.DataFrame({"v": np.ravel(total)}).reset_index(names="i") if np.ndim(total) else pd.DataFrame({"i": [], "v": []})

    sums = scored.select(*_F, "service_error").mapInPandas(products, "i long, v double").groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
    if not sums:
        return None
    total = np.array([r["v"] for r in sums]).reshape(len(_SQUARES) + len(_F) + 2, -1)
    size = np.sqrt(np.maximum(np.diag(total)[:-1], 1e-300))  # terms of one size keep the system well-conditioned
    weights = np.linalg.lstsq(total[:-1, :-1] / np.outer(size, size), total[:-1, -1] / size, rcond=1e-12)[0] / size
    return ScoreImitator(mean.tolist(), sd.tolist(), weights.tolist())


def imitate_model_service(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, held_out_days: int = 3, model_path: str | None = None
) -> DataFrame:
    """Learn the service's scores from its recorded replies and predict them for all logs.

    Logs of the last ``held_out_days`` UTC days with logs are ``judged``: nothing
    is learned from them, so they tell how good the predictions are.  The model
    is saved to ``model_path``; ``ScoreImitator.load`` scores later logs with it.
    """
    logs = decoded_logs(read_messages(spark, base), topic, columns=["broker_time", *FEATURE_FIELDS])
    replies = decode_replies(latest_calls(read_table(spark, base, "model_replies"), topic))
    replies = replies.select(*POSITION, F.col("reconstruction_error").alias("service_error"))
    day = utc_date(F.col("broker_time")).alias("day")
    logs = materialize(logs.join(replies, POSITION, "left").select(*POSITION, day, "service_error", *feature_columns()))
    last_days = [r["day"] for r in logs.select("day").distinct().orderBy(F.desc("day")).limit(held_out_days).collect()]
    judged = F.col("day").isin(last_days) if last_days else F.lit(False)

    model = fit_imitator(logs.filter(~judged & F.col("service_error").isNotNull()))
    predicted = F.lit(None).cast("double")
    if model is not None:
        path = model_path or os.path.join(run_folder(spark, "score_imitator"), "model")
        model.save(spark, path)
        predicted = ScoreImitator.load(spark, path).predict([F.col(c) for c in _F])
    return logs.select(*POSITION, "service_error", judged.alias("judged"), predicted.alias("predicted"))


def training_sample(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, fraction: float = 0.1, seed: int = 7
) -> DataFrame:
    """Bernoulli sample of decoded logs: each log kept with probability ``fraction``.

    The coin of a log is a hash of its position and the seed, so the choice is
    the same on every task attempt and in every run with that seed, whatever
    the order rows arrive in.
    """
    logs = _logs(spark, base, topic).select(*POSITION, "responseTimeMs", "responseSizeBytes", "queryParamCount")
    scale = 1 << 30
    coin = F.pmod(F.xxhash64(*[F.col(c) for c in POSITION], F.lit(seed)), F.lit(scale))
    return logs.filter(coin < F.lit(int(round(fraction * scale))))


def kmeans_log_clusters(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, k: int = 8, seed: int = 11, task_rows: int = 250_000
) -> DataFrame:
    """Cluster standardized feature vectors with k-means; score each log by distance to its centre.

    The vectors take far more room in memory than the shuffled logs do.  So where
    one task for each core would get more than ``task_rows`` logs, there are more tasks.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector

    logs, tasks = _logs(spark, base, topic).select(*POSITION, *feature_columns()), -(-read_messages(spark, base).count() // task_rows)
    logs = materialize(logs.repartition(tasks, *POSITION) if tasks > spark.sparkContext.defaultParallelism else logs)
    mean, sd = _standardize_stats(logs)
    z = logs.select(*POSITION, F.array(*_standardized(logs, mean, sd)).alias("_z"))
    data = z.select(*POSITION, "_z", array_to_vector("_z").alias("features"))
    model = KMeans(k=k, seed=seed, maxIter=30, featuresCol="features", predictionCol="cluster").fit(data)
    centres = model.clusterCenters()
    assigned = model.transform(data)
    centre = F.element_at(F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in centres]), F.col("cluster") + 1)
    dist = F.sqrt(
        F.aggregate(
            F.zip_with("_z", centre, lambda a, b: (a - b) * (a - b)), F.lit(0.0), lambda acc, x: acc + x
        )
    )
    return assigned.select(*POSITION, F.col("cluster").cast("int"), dist.alias("distance"))


# ---------------------------------------------------------------------------
# Nonlinear autoencoder trained by synchronous data-parallel gradient steps


@dataclass
class TanhAutoencoder:
    """x -> W2 tanh(W1 z + b1) + b2 on standardized features z."""

    mean: list[float]
    scale: list[float]
    w1: list[list[float]]
    b1: list[float]
    w2: list[list[float]]
    b2: list[float]

    def error(self, features: list[Column]) -> Column:
        z = [(x - float(m)) / float(s) for x, m, s in zip(features, self.mean, self.scale)]
        hidden = []
        for row, b in zip(self.w1, self.b1):
            acc = F.lit(float(b))
            for w, zi in zip(row, z):
                acc = acc + F.lit(float(w)) * zi
            hidden.append(F.tanh(acc))
        total = None
        for i, (row, b) in enumerate(zip(self.w2, self.b2)):
            acc = F.lit(float(b))
            for w, h in zip(row, hidden):
                acc = acc + F.lit(float(w)) * h
            diff = z[i] - acc
            total = diff * diff if total is None else total + diff * diff
        return total / float(len(z))


def _grad_fn(params: dict):
    w1 = np.array(params["w1"])
    b1 = np.array(params["b1"])
    w2 = np.array(params["w2"])
    b2 = np.array(params["b2"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        g = [np.zeros_like(w1), np.zeros_like(b1), np.zeros_like(w2), np.zeros_like(b2)]
        loss = 0.0
        n = 0
        for pdf in batches:
            z = pdf[[f"z{i}" for i in range(6)]].to_numpy(dtype=float)
            if len(z) == 0:
                continue
            h = np.tanh(z @ w1.T + b1)
            out = h @ w2.T + b2
            d = out - z  # dL/dout for L = sum((out - z)^2) / 2
            loss += float((d * d).sum())
            n += len(z)
            g[3] += d.sum(axis=0)
            g[2] += d.T @ h
            dh = (d @ w2) * (1 - h * h)
            g[1] += dh.sum(axis=0)
            g[0] += dh.T @ z
        flat = np.concatenate([x.ravel() for x in g] + [np.array([loss, n])])
        yield pd.DataFrame({"i": np.arange(len(flat)), "v": flat})

    return run


def train_autoencoder_model(
    train: DataFrame, hidden: int = 3, steps: int = 60, lr: float = 0.05, seed: int = 5
) -> TanhAutoencoder:
    """Fit a 6-h-6 tanh autoencoder by full-batch Adam; every step is one Spark job.

    Each task sums the loss gradient over its rows (NumPy on Arrow batches)
    and the per-task sums are added by a Spark aggregate, so only the
    parameter-sized gradient reaches the driver.  The standardized training
    set is checkpointed once so the steps do not re-read and re-decode input.
    """
    mean, sd = _standardize_stats(train)
    z = train.select(*_standardized(train, mean, sd))
    z = z.checkpoint(eager=True)
    rng = np.random.default_rng(seed)
    p = {
        "w1": rng.normal(0, 0.4, (hidden, 6)),
        "b1": np.zeros(hidden),
        "w2": rng.normal(0, 0.4, (6, hidden)),
        "b2": np.zeros(6),
    }
    shapes = [(k, p[k].shape) for k in ("w1", "b1", "w2", "b2")]
    m = {k: np.zeros_like(v) for k, v in p.items()}
    v2 = {k: np.zeros_like(v) for k, v in p.items()}
    schema = T.StructType([T.StructField("i", T.LongType()), T.StructField("v", T.DoubleType())])
    for step in range(1, steps + 1):
        parts = z.mapInPandas(_grad_fn({k: p[k].tolist() for k in p}), schema)
        sums = parts.groupBy("i").agg(F.sum("v").alias("v")).orderBy("i").collect()
        flat = np.array([r["v"] for r in sums])
        n = max(flat[-1], 1.0)
        off = 0
        for k, shape in shapes:
            size = int(np.prod(shape))
            grad = flat[off : off + size].reshape(shape) / n
            off += size
            m[k] = 0.9 * m[k] + 0.1 * grad
            v2[k] = 0.999 * v2[k] + 0.001 * grad * grad
            mhat = m[k] / (1 - 0.9**step)
            vhat = v2[k] / (1 - 0.999**step)
            p[k] = p[k] - lr * mhat / (np.sqrt(vhat) + 1e-8)
    return TanhAutoencoder(
        mean.tolist(), sd.tolist(), p["w1"].tolist(), p["b1"].tolist(), p["w2"].tolist(), p["b2"].tolist()
    )


def train_autoencoder(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, hidden: int = 3, steps: int = 60
) -> DataFrame:
    """Train a nonlinear autoencoder on past verdicts' logs and score every decoded log with it.

    Columns: position, reconstruction error, and whether the error exceeds the
    discrete 0.99 percentile of the training errors.
    """
    train = _training_features(spark, base)
    model = train_autoencoder_model(train, hidden=hidden, steps=steps)
    cut = global_percentile(train.select(model.error([F.col(c) for c in _F]).alias("e")), "e", "0.99")
    logs = _logs(spark, base, topic)
    scored = logs.select(*POSITION, model.error(feature_columns()).alias("error"))
    return scored.select(*POSITION, "error", (F.col("error") > cut).alias("anomaly"))

