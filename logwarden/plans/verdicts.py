"""Reports over published verdicts (the scored-events topic, landed as a table).

The landing is at-least-once, so every job first keeps one row per
(kafka_partition, kafka_offset); the copies are identical.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.features import FEATURE_FIELDS, FIXED_AUTOENCODER, feature_columns
from logwarden.functions.render import alert_json
from logwarden.functions.timecols import epoch_ms, utc_date
from logwarden.operators.dedup import once_per_position
from logwarden.operators.joins import join_groups
from logwarden.operators.quantiles import approx_percentiles, discrete_percentiles
from logwarden.schemas import POSITION
from logwarden.session import materialize, read_table, run_folder

# Value ranges per group for exact percentiles of scores and delays, whose
# values are nearly all distinct (see operators.quantiles).
SPLIT = 64

# Alert cut per model version used to audit flags against scores.
VERSION_THRESHOLDS = {"ae-2026.02.4": 0.8, "ae-2026.03.1": 0.65}


def scored_events(spark: SparkSession, base: str, *columns: str, log: list[str] | None = None) -> DataFrame:
    """Published verdicts, one row per position; all columns, or the position with these ``columns`` and fields of ``log``.

    Copies are identical, so a report that names what it reads only carries that
    through the removal of copies.
    """
    events = read_table(spark, base, "scored_events")
    if not columns and not log:
        return once_per_position(events)
    fields = [F.struct(*[F.col(f"log.{name}") for name in log]).alias("log")] if log else []
    return events.select(*POSITION, *columns, *fields).distinct()


def flagged_events(spark: SparkSession, base: str) -> DataFrame:
    """Flagged verdicts, one row per position; copies are identical, so the flag is read in the scan."""
    return once_per_position(read_table(spark, base, "scored_events").filter("anomaly"))


def keep_anomalies(spark: SparkSession, base: str) -> DataFrame:
    """Flagged verdicts only (by the flag; the score plays no part)."""
    ev = flagged_events(spark, base)
    return ev.select(*POSITION, "error", "model_version")


def render_alerts(spark: SparkSession, base: str) -> DataFrame:
    """Alert JSON of every flagged verdict: log, error, anomaly; nulls written out."""
    ev = flagged_events(spark, base)
    return ev.select(*POSITION, alert_json(F.col("log"), F.col("error"), F.col("anomaly")).alias("alert"))


def threshold_flags(spark: SparkSession, base: str, threshold: float = 0.8) -> DataFrame:
    """Whether each verdict's error exceeds a threshold; null for non-finite errors."""
    ev = scored_events(spark, base, "error")
    finite = ~F.isnan("error") & (F.abs("error") != F.lit(float("inf")))
    return ev.select(*POSITION, F.when(finite, F.col("error") > F.lit(threshold)).alias("flagged"))


def anomaly_rate_by_endpoint(spark: SparkSession, base: str) -> DataFrame:
    """Share of flagged verdicts per model version and endpoint."""
    ev = scored_events(spark, base, "model_version", "anomaly", "error", log=["endpoint"])
    agg = ev.groupBy("model_version", F.col("log.endpoint").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("scored"),
        F.sum(F.col("anomaly").cast("long")).alias("alerts"),
        F.avg("error").alias("mean_error"),
    )
    return agg.select(
        "model_version", "endpoint", "scored", "alerts", (F.col("alerts") / F.col("scored")).alias("rate"), "mean_error"
    )


def daily_error_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and model version: verdicts, error p50/p99 and alert rate."""
    ev = scored_events(spark, base, "published_at", "model_version", "error", "anomaly").filter(F.col("model_version").isNotNull())
    rows = ev.select(utc_date(F.col("published_at")).alias("day"), "model_version", "error", "anomaly")
    keys = ["day", "model_version"]
    counts = rows.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("scored"), F.avg(F.col("anomaly").cast("double")).alias("alert_rate")
    )
    pct = discrete_percentiles(rows, keys, "error", {"p50": "0.5", "p99": "0.99"}, split=SPLIT)
    return join_groups(counts, pct, keys).select(*keys, "scored", "p50", "p99", "alert_rate")


def flag_threshold_disagreement(spark: SparkSession, base: str, thresholds: dict | None = None) -> DataFrame:
    """Verdict counts per version, flag and whether the score is above the version's cut."""
    thresholds = thresholds or VERSION_THRESHOLDS
    cut = None
    for version, t in thresholds.items():
        cond = F.col("model_version") == F.lit(version)
        cut = F.when(cond, F.lit(t)) if cut is None else cut.when(cond, F.lit(t))
    ev = scored_events(spark, base, "model_version", "anomaly", "error").filter(F.col("model_version").isin(list(thresholds)))
    rows = ev.select("model_version", "anomaly", (F.col("error") > cut).alias("above"))
    return rows.groupBy("model_version", "anomaly", "above").agg(F.count(F.lit(1)).alias("rows"))


def detection_delay(spark: SparkSession, base: str) -> DataFrame:
    """Publish delay after the request, per UTC day and model version: p50, p99 and max."""
    ev = scored_events(spark, base, "published_at", "model_version", log=["timestamp"]).filter(F.col("log.timestamp") != 0)
    rows = ev.select(
        utc_date(F.col("published_at")).alias("day"),
        "model_version",
        (epoch_ms(F.col("published_at")) - F.col("log.timestamp")).alias("delay_ms"),
    )
    keys = ["day", "model_version"]
    pct = discrete_percentiles(rows, keys, "delay_ms", {"p50_ms": "0.5", "p99_ms": "0.99"}, split=SPLIT)
    mx = rows.groupBy(*keys).agg(F.max("delay_ms").alias("max_ms"))
    return join_groups(pct, mx, keys).select(*keys, "p50_ms", "p99_ms", "max_ms")


def daily_alert_digest(spark: SparkSession, base: str) -> DataFrame:
    """Per UTC day and endpoint: alerts, worst error and the request behind it."""
    ev = flagged_events(spark, base)
    rows = ev.select(
        utc_date(F.col("published_at")).alias("day"),
        F.col("log.endpoint").alias("endpoint"),
        "error",
        # Worst = greatest error, ties to the smallest position.
        F.struct(
            F.col("error"),
            (-F.col("kafka_partition")).alias("np"),
            (-F.col("kafka_offset")).alias("no"),
            F.col("log.requestId").alias("rid"),
        ).alias("_w"),
    )
    agg = rows.groupBy("day", "endpoint").agg(
        F.count(F.lit(1)).alias("alerts"), F.max("error").alias("worst_error"), F.max("_w").alias("_w")
    )
    return agg.select("day", "endpoint", "alerts", "worst_error", F.col("_w.rid").alias("worst_request"))


def top_alerting_endpoints(spark: SparkSession, base: str, top: int = 5, spread: int = 64) -> DataFrame:
    """The endpoints with most alerts on each UTC day, ranked (ties by endpoint).

    Daily counts are ranked in two steps so no day's endpoints meet in one
    task: the best ``top`` of each (day, hash bucket of the endpoint) first,
    then the best ``top`` among those few candidates per day.
    """
    ev = flagged_events(spark, base).filter(F.col("log.endpoint").isNotNull())
    counts = ev.groupBy(utc_date(F.col("published_at")).alias("day"), F.col("log.endpoint").alias("endpoint")).agg(
        F.count(F.lit(1)).alias("alerts")
    )
    order = [F.col("alerts").desc(), F.col("endpoint").cast("binary").asc()]
    bucket = F.pmod(F.xxhash64("endpoint"), F.lit(spread))
    local = Window.partitionBy("day", bucket).orderBy(*order)
    candidates = counts.withColumn("_k", F.row_number().over(local)).filter(F.col("_k") <= top)
    per_day = Window.partitionBy("day").orderBy(*order)
    ranked = candidates.withColumn("rank", F.row_number().over(per_day))
    return ranked.filter(F.col("rank") <= top).select("day", F.col("rank").cast("int"), "endpoint", "alerts")


def calibrate_threshold(spark: SparkSession, base: str, q: str = "0.99") -> DataFrame:
    """Per model version, the discrete q-percentile of past errors (the alert cut)."""
    ev = scored_events(spark, base, "model_version", "error").filter(F.col("model_version").isNotNull()).select("model_version", "error")
    return discrete_percentiles(ev, ["model_version"], "error", {"threshold": q}, count_as="rows", split=SPLIT).select(
        "model_version", "threshold", "rows"
    )


def alert_precision_vs_threshold(spark: SparkSession, base: str, q: str = "0.99") -> DataFrame:
    """Per UTC day and model version, the share of alerts whose error lies above the version's calibrated cut."""
    alerts = flagged_events(spark, base).select(utc_date(F.col("published_at")).alias("day"), "model_version", "error")
    cuts = calibrate_threshold(spark, base, q).drop("rows")
    above = (F.col("error") > F.col("threshold")).cast("long")
    per_day = alerts.join(cuts, on="model_version").groupBy("day", "model_version", "threshold").agg(
        F.count(F.lit(1)).alias("alerts"), F.coalesce(F.sum(above), F.lit(0)).alias("above")
    )
    return per_day.withColumn("share", F.col("above") / F.col("alerts"))


def approx_threshold(spark: SparkSession, base: str, q: float = 0.99, rank_error: float = 0.0001) -> DataFrame:
    """Per model version, a sketch estimate of the q-percentile of errors (rank error <= rank_error * n)."""
    ev = scored_events(spark, base, "model_version", "error").filter(F.col("model_version").isNotNull()).select("model_version", "error")
    est = approx_percentiles(ev, ["model_version"], "error", {"threshold": q}, rank_error, count_as="rows")
    return est.select("model_version", "threshold", "rows")


def store_daily_errors(spark: SparkSession, base: str, store: str, since: dt.date | None = None, k: int = 32768) -> None:
    """Write one small summary of errors per UTC day and model version into ``store``, for days from ``since`` on.

    A day's summary replaces an earlier one, so a day that is read again counts
    once.  With this ``k``, ranks in a merged sketch are off by less than 0.02%
    as a rule; days with fewer verdicts than ``k`` are exact.
    """
    day = utc_date(F.col("published_at")).alias("day")
    events = read_table(spark, base, "scored_events").filter("model_version IS NOT NULL")
    if since is not None:
        events = events.filter(F.col("published_at") >= F.timestamp_seconds(F.lit((since - dt.date(1970, 1, 1)).days * 86_400)))
    events = events.select(*POSITION, day, "model_version", "error").distinct()
    last = F.when(F.isnan("error"), float("inf")).otherwise(F.col("error"))  # sketches take no NaN, which comes last as well
    summaries = events.groupBy("day", "model_version").agg(
        F.kll_sketch_agg_double(last, F.lit(k)).alias("errors"), F.count("*").alias("rows"), F.count_if(F.isnan("error")).alias("nans")
    )
    summaries.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def rolling_alert_threshold(
    spark: SparkSession, base: str, out: str | None = None, since: dt.date | None = None, days: int = 7, q: float = 0.99
) -> DataFrame:
    """Per UTC day and model version, the q-percentile of its errors over the last ``days`` days, out of stored summaries.

    Only events from ``since`` on are read (all, if it is not given).  Earlier
    days take part through their summaries in ``<out>/daily_errors``, and
    thresholds are returned for the days from ``since`` on.
    """
    store = os.path.join(out or run_folder(spark, "rolling_alert_threshold"), "daily_errors")
    store_daily_errors(spark, base, store, since)
    schema = "model_version STRING, errors BINARY, rows BIGINT, nans BIGINT, day DATE"
    stored = spark.read.schema(schema).parquet(store)
    wanted = stored.select("day", "model_version")
    if since is not None:
        stored = stored.filter(F.col("day") > F.lit(since - dt.timedelta(days)))
        wanted = wanted.filter(F.col("day") >= F.lit(since))
    reach = F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("later")
    windows = stored.select("*", reach).withColumn("day", F.date_add("day", F.col("later"))).join(wanted, ["day", "model_version"])
    merged = windows.groupBy("day", "model_version").agg(
        F.kll_merge_agg_double("errors").alias("errors"), F.sum("rows").alias("rows"), F.sum("nans").alias("nans")
    )
    # A hair less than q, so that no rounding moves the rank up by one.
    found = F.kll_sketch_get_quantile_double("errors", F.lit(q - 1e-9))
    is_nan = F.ceil(F.col("rows") * (q - 1e-9)) > F.col("rows") - F.col("nans")
    return merged.select("day", "model_version", F.when(is_nan, float("nan")).otherwise(found).alias("threshold"), "rows")


def latest_verdict_per_request(spark: SparkSession, base: str) -> DataFrame:
    """Latest verdict per request id (greatest publish time, ties to the greater position)."""
    ev = scored_events(spark, base).filter(F.col("log.requestId").isNotNull())
    rows = ev.select(
        F.col("log.requestId").alias("requestId"),
        F.struct("published_at", "kafka_partition", "kafka_offset", "error", "anomaly", "model_version").alias("_v"),
    )
    agg = rows.groupBy("requestId").agg(F.max("_v").alias("_v"), F.count(F.lit(1)).alias("versions"))
    return agg.select(
        "requestId", "_v.published_at", "_v.error", "_v.anomaly", "_v.model_version", "versions"
    )


def sink_redelivery_report(spark: SparkSession, base: str) -> DataFrame:
    """Per partition of the scored-events sink: rows, distinct positions, positions landed twice or more."""
    raw = read_table(spark, base, "scored_events").select(*POSITION)
    per_pos = raw.groupBy(*POSITION).agg(F.count(F.lit(1)).alias("n"))
    return per_pos.groupBy("kafka_partition").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("positions"),
        F.sum((F.col("n") >= 2).cast("long")).alias("redelivered"),
    )


def category_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    """Vocabularies of methods and endpoints with counts and frequency rank.

    Distinct endpoints grow with traffic (paths carry ids), so the rank is not
    a window over a whole field.  The (field, value) counts are sorted
    globally, which splits any field over many tasks, and numbered within each
    partition.  A rank adds the field's rows in earlier partitions, from one
    count per field and partition.
    """
    ev = scored_events(spark, base, log=["method", "endpoint"])
    pairs = ev.select(
        F.explode(
            F.array(
                F.struct(F.lit("method").alias("field"), F.col("log.method").alias("value")),
                F.struct(F.lit("endpoint").alias("field"), F.col("log.endpoint").alias("value")),
            )
        ).alias("p")
    ).select("p.field", "p.value")
    counts = pairs.filter(F.col("value").isNotNull()).groupBy("field", "value").agg(F.count(F.lit(1)).alias("logs"))
    ordered = counts.orderBy(F.col("field"), F.col("logs").desc(), F.col("value").cast("binary").asc())
    # The id holds the partition above its lowest 33 bits, and counts the partition's rows in them.
    numbered = materialize(ordered.withColumn("_i", F.monotonically_increasing_id())).withColumn("_part", F.shiftright("_i", 33))
    parts = numbered.groupBy("field", "_part").agg(F.min("_i").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    earlier = Window.partitionBy("field").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)))
    rank = F.col("_before") + F.col("_i") - F.col("_first") + 1
    return numbered.join(parts, ["field", "_part"]).select("field", "value", "logs", rank.cast("int").alias("rank"))


def feature_scaling_stats(spark: SparkSession, base: str) -> DataFrame:
    """Mean, population standard deviation, min and max of the five numeric log fields."""
    names = ["status", "responseTimeMs", "queryParamCount", "headerCount", "responseSizeBytes"]
    ev = scored_events(spark, base, log=names)
    aggs = []
    for n in names:
        c = F.col(f"log.{n}")
        aggs += [
            F.avg(c).alias(f"mean_{n}"),
            F.stddev_pop(c).alias(f"sd_{n}"),
            F.min(c).cast("bigint").alias(f"min_{n}"),
            F.max(c).cast("bigint").alias(f"max_{n}"),
        ]
    stats = ev.agg(*aggs)
    stack = ", ".join(f"'{n}', mean_{n}, sd_{n}, min_{n}, max_{n}" for n in names)
    return stats.select(F.expr(f"stack({len(names)}, {stack}) AS (feature, mean, stddev, min, max)"))


def fixed_model_error(spark: SparkSession, base: str) -> DataFrame:
    """Reconstruction error of each verdict's log under the fixed 6-2-6 autoencoder."""
    ev = scored_events(spark, base, log=FEATURE_FIELDS)
    x = feature_columns("log")
    return ev.select(*POSITION, FIXED_AUTOENCODER.reconstruction_error(x).alias("error"))


def rescore_history(spark: SparkSession, base: str, q: str = "0.99") -> DataFrame:
    """Stored verdict versus the fixed model's verdict (cut at its q-percentile), counted."""
    ev = scored_events(spark, base, "model_version", "anomaly", log=FEATURE_FIELDS).filter(F.col("model_version").isNotNull())
    scored = ev.select(
        "model_version",
        F.col("anomaly").alias("old"),
        FIXED_AUTOENCODER.reconstruction_error(feature_columns("log")).alias("new_error"),
    )
    cut = discrete_percentiles(scored, [], "new_error", {"t": q}, split=SPLIT).select("t")
    rows = scored.select("model_version", "old", (F.col("new_error") > cut.scalar()).alias("new"))
    return rows.groupBy("model_version", "old", "new").agg(F.count(F.lit(1)).alias("logs"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) stating what several of these reports return; the
# test suite runs it over the same tables and compares.

_VERDICTS_ONCE = "WITH ev AS (SELECT DISTINCT * FROM scored_events)"
_UTC_DAY = "CAST(timezone('UTC', published_at) AS DATE)"

KEEP_ANOMALIES_SQL = f"""{_VERDICTS_ONCE}
SELECT kafka_partition, kafka_offset, error, model_version FROM ev WHERE anomaly"""

THRESHOLD_FLAGS_SQL = f"""{_VERDICTS_ONCE}
SELECT kafka_partition, kafka_offset, CASE WHEN isfinite(error) THEN error > 0.8 END AS flagged FROM ev"""

ANOMALY_RATE_BY_ENDPOINT_SQL = f"""{_VERDICTS_ONCE}
SELECT model_version, log.endpoint AS endpoint, count(*) AS scored,
       count(*) FILTER (WHERE anomaly) AS alerts,
       count(*) FILTER (WHERE anomaly) / count(*) AS rate, avg(error) AS mean_error
FROM ev GROUP BY model_version, log.endpoint"""

DAILY_ERROR_DRIFT_SQL = f"""{_VERDICTS_ONCE},
r AS (SELECT {_UTC_DAY} AS day, model_version, error, anomaly,
             row_number() OVER (PARTITION BY {_UTC_DAY}, model_version ORDER BY error) AS rn,
             count(*) OVER (PARTITION BY {_UTC_DAY}, model_version) AS n
      FROM ev WHERE model_version IS NOT NULL)
SELECT day, model_version, count(*) AS scored,
       min(error) FILTER (WHERE rn * 2 >= n) AS p50,
       min(error) FILTER (WHERE rn * 100 >= 99 * n) AS p99,
       avg(CASE WHEN anomaly THEN 1.0 ELSE 0.0 END) AS alert_rate
FROM r GROUP BY day, model_version"""

FLAG_THRESHOLD_DISAGREEMENT_SQL = f"""{_VERDICTS_ONCE}
SELECT model_version, anomaly,
       error > CASE model_version WHEN 'ae-2026.02.4' THEN 0.8 WHEN 'ae-2026.03.1' THEN 0.65 END AS above,
       count(*) AS rows
FROM ev WHERE model_version IN ('ae-2026.02.4', 'ae-2026.03.1') GROUP BY ALL"""

DETECTION_DELAY_SQL = f"""{_VERDICTS_ONCE},
d AS (SELECT {_UTC_DAY} AS day, model_version, epoch_us(published_at) // 1000 - log.timestamp AS delay_ms
      FROM ev WHERE log.timestamp <> 0),
r AS (SELECT *, row_number() OVER (PARTITION BY day, model_version ORDER BY delay_ms) AS rn,
             count(*) OVER (PARTITION BY day, model_version) AS n FROM d)
SELECT day, model_version, min(delay_ms) FILTER (WHERE rn * 2 >= n) AS p50_ms,
       min(delay_ms) FILTER (WHERE rn * 100 >= 99 * n) AS p99_ms, max(delay_ms) AS max_ms
FROM r GROUP BY day, model_version"""

DAILY_ALERT_DIGEST_SQL = f"""{_VERDICTS_ONCE},
a AS (SELECT {_UTC_DAY} AS day, log.endpoint AS endpoint, error, log.requestId AS rid,
             row_number() OVER (PARTITION BY {_UTC_DAY}, log.endpoint
                                ORDER BY error DESC, kafka_partition, kafka_offset) AS rn
      FROM ev WHERE anomaly)
SELECT day, endpoint, count(*) AS alerts, max(error) AS worst_error,
       max(rid) FILTER (WHERE rn = 1) AS worst_request
FROM a GROUP BY day, endpoint"""

TOP_ALERTING_ENDPOINTS_SQL = f"""{_VERDICTS_ONCE},
c AS (SELECT {_UTC_DAY} AS day, log.endpoint AS endpoint, count(*) AS alerts
      FROM ev WHERE anomaly AND log.endpoint IS NOT NULL GROUP BY ALL),
r AS (SELECT *, row_number() OVER (PARTITION BY day ORDER BY alerts DESC, endpoint) AS rank FROM c)
SELECT day, CAST(rank AS INTEGER) AS rank, endpoint, alerts FROM r WHERE rank <= 5"""

ALERT_PRECISION_VS_THRESHOLD_SQL = """
WITH ev AS (SELECT DISTINCT * FROM scored_events WHERE model_version IS NOT NULL),
ranked AS (SELECT model_version, error, row_number() OVER (PARTITION BY model_version ORDER BY error) AS n,
                  count(*) OVER (PARTITION BY model_version) AS total FROM ev WHERE error IS NOT NULL),
cut AS (SELECT model_version, min(error) AS threshold FROM ranked WHERE 100 * n >= 99 * total GROUP BY model_version)
SELECT CAST(timezone('UTC', published_at) AS DATE) AS day, model_version, threshold, count(*) AS alerts,
       count(*) FILTER (WHERE error > threshold) AS above, count(*) FILTER (WHERE error > threshold) / count(*) AS share
FROM ev JOIN cut USING (model_version) WHERE anomaly GROUP BY ALL"""

CALIBRATE_THRESHOLD_SQL = f"""{_VERDICTS_ONCE},
r AS (SELECT model_version, error, row_number() OVER (PARTITION BY model_version ORDER BY error) AS rn,
             count(*) OVER (PARTITION BY model_version) AS n
      FROM ev WHERE model_version IS NOT NULL)
SELECT model_version, min(error) FILTER (WHERE rn * 100 >= 99 * n) AS threshold, count(*) AS rows
FROM r GROUP BY model_version"""

LATEST_VERDICT_PER_REQUEST_SQL = f"""{_VERDICTS_ONCE},
r AS (SELECT log.requestId AS requestId, published_at, error, anomaly, model_version,
             row_number() OVER (PARTITION BY log.requestId
                                ORDER BY published_at DESC, kafka_partition DESC, kafka_offset DESC) AS rn,
             count(*) OVER (PARTITION BY log.requestId) AS versions
      FROM ev WHERE log.requestId IS NOT NULL)
SELECT requestId, published_at, error, anomaly, model_version, versions FROM r WHERE rn = 1"""

SINK_REDELIVERY_REPORT_SQL = """
WITH p AS (SELECT kafka_partition, kafka_offset, count(*) AS n FROM scored_events GROUP BY ALL)
SELECT kafka_partition, sum(n) AS rows, count(*) AS positions, count(*) FILTER (WHERE n >= 2) AS redelivered
FROM p GROUP BY kafka_partition"""

CATEGORY_VOCABULARY_SQL = f"""{_VERDICTS_ONCE},
v AS (SELECT 'method' AS field, log.method AS value FROM ev
      UNION ALL SELECT 'endpoint', log.endpoint FROM ev),
c AS (SELECT field, value, count(*) AS logs FROM v WHERE value IS NOT NULL GROUP BY ALL)
SELECT field, value, logs,
       CAST(row_number() OVER (PARTITION BY field ORDER BY logs DESC, value) AS INTEGER) AS rank FROM c"""

FEATURE_SCALING_STATS_SQL = f"""{_VERDICTS_ONCE},
f AS (SELECT 'status' AS feature, CAST(log.status AS BIGINT) AS v FROM ev
      UNION ALL SELECT 'responseTimeMs', log.responseTimeMs FROM ev
      UNION ALL SELECT 'queryParamCount', log.queryParamCount FROM ev
      UNION ALL SELECT 'headerCount', log.headerCount FROM ev
      UNION ALL SELECT 'responseSizeBytes', log.responseSizeBytes FROM ev)
SELECT feature, avg(v) AS mean, stddev_pop(v) AS stddev, min(v) AS min, max(v) AS max FROM f GROUP BY feature"""

# The fixed 6-2-6 autoencoder's error written out term by term:
# h0 = relu(x2/2 + x3/2 + x4/2 - 1/4), h1 = relu(x0/2 - x5/2),
# reconstruction = [2 h1, 3/16, h0/2, h0/2 + 1/4, h0, 1/2].
_FIXED_ERROR = """(
  power(x0 - 2 * greatest(0.0, 0.5 * x0 - 0.5 * x5), 2)
  + power(x1 - 0.1875, 2)
  + power(x2 - 0.5 * greatest(0.0, 0.5 * x2 + 0.5 * x3 + 0.5 * x4 - 0.25), 2)
  + power(x3 - (0.5 * greatest(0.0, 0.5 * x2 + 0.5 * x3 + 0.5 * x4 - 0.25) + 0.25), 2)
  + power(x4 - greatest(0.0, 0.5 * x2 + 0.5 * x3 + 0.5 * x4 - 0.25), 2)
  + power(x5 - 0.5, 2)
) / 6"""

_VERDICT_FEATURES = """SELECT *, CAST(log.status - 200 AS DOUBLE) / 256 AS x0,
       CAST(log.responseTimeMs AS DOUBLE) / 256 AS x1, CAST(log.queryParamCount AS DOUBLE) / 8 AS x2,
       CAST(log.headerCount AS DOUBLE) / 16 AS x3, CAST(log.responseSizeBytes AS DOUBLE) / 4096 AS x4,
       CASE WHEN log.method = 'POST' THEN 1.0 ELSE 0.0 END AS x5 FROM ev"""

FIXED_MODEL_ERROR_SQL = f"""{_VERDICTS_ONCE}, x AS ({_VERDICT_FEATURES})
SELECT kafka_partition, kafka_offset, {_FIXED_ERROR} AS error FROM x"""

RESCORE_HISTORY_SQL = f"""{_VERDICTS_ONCE}, x AS ({_VERDICT_FEATURES} WHERE model_version IS NOT NULL),
e AS (SELECT model_version, anomaly AS old, {_FIXED_ERROR} AS err FROM x),
r AS (SELECT err, row_number() OVER (ORDER BY err) AS rn, count(*) OVER () AS n FROM e),
t AS (SELECT min(err) FILTER (WHERE rn * 100 >= 99 * n) AS t FROM r)
SELECT model_version, old, err > t AS new, count(*) AS logs FROM e, t GROUP BY ALL"""
