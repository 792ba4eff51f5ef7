"""Traffic, latency and timing reports over decoded logs of one topic.

All windows and dates are UTC, computed from epoch milliseconds.  Group keys
compare values exactly (case, spaces and Unicode form count); a null endpoint
or method is a group of its own unless a job says otherwise.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.paths import route_template
from logwarden.functions.timecols import (
    MS_PER_HOUR,
    MS_PER_MINUTE,
    difference_ms,
    epoch_ms,
    utc_date,
    window_start_ms,
)
from logwarden.operators.joins import join_groups
from logwarden.operators.quantiles import approx_percentiles, discrete_percentiles, percentiles_from_counts
from logwarden.schemas import POSITION
from logwarden.session import materialize
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages


def _logs(spark: SparkSession, base: str, topic: str, *columns: str) -> DataFrame:
    """Decoded logs of the topic, one row per message, with the position and ``columns``."""
    return decoded_logs(read_messages(spark, base), topic, columns=list(columns))


def hourly_traffic_summary(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Requests, mean latency and bytes per request-time hour, endpoint and method."""
    logs = _logs(spark, base, topic, "timestamp", "endpoint", "method", "responseTimeMs", "responseSizeBytes")
    rows = logs.select(
        window_start_ms(F.col("timestamp"), MS_PER_HOUR).alias("hour"),
        "endpoint",
        "method",
        "responseTimeMs",
        "responseSizeBytes",
    )
    return rows.groupBy("hour", "endpoint", "method").agg(
        F.count(F.lit(1)).alias("requests"),
        F.avg("responseTimeMs").alias("avg_latency_ms"),
        F.sum("responseSizeBytes").cast("bigint").alias("bytes"),
    )


def status_class_counts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Requests per ten-minute window, endpoint and status class (status div 100)."""
    logs = _logs(spark, base, topic, "timestamp", "endpoint", "status")
    rows = logs.select(
        window_start_ms(F.col("timestamp"), 10 * MS_PER_MINUTE).alias("window_start"),
        "endpoint",
        F.expr("CAST(status DIV 100 AS INT)").alias("status_class"),
    )
    return rows.groupBy("window_start", "endpoint", "status_class").agg(F.count(F.lit(1)).alias("requests"))


def error_burst_windows(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, min_requests: int = 5, min_share: str = "0.5"
) -> DataFrame:
    """Five-minute windows where an endpoint mostly answers 5xx, with the window's p95 latency."""
    logs = _logs(spark, base, topic, "timestamp", "endpoint", "status", "responseTimeMs").filter(F.col("endpoint").isNotNull())
    rows = materialize(
        logs.select(
            window_start_ms(F.col("timestamp"), 5 * MS_PER_MINUTE).alias("window_start"),
            "endpoint",
            F.col("status").between(500, 599).cast("long").alias("is_error"),
            "responseTimeMs",
        )
    )
    keys = ["window_start", "endpoint"]
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("requests"), F.sum("is_error").alias("errors"))
    num, den = _fraction(min_share)
    hot = counts.filter((F.col("requests") >= min_requests) & (F.col("errors") * den >= F.col("requests") * num))
    hot_rows = join_groups(rows, hot.select(*keys), keys, how="left_semi")
    p95 = discrete_percentiles(hot_rows, keys, "responseTimeMs", {"p95_ms": "0.95"})
    return join_groups(hot, p95, keys).select(*keys, "requests", "errors", "p95_ms")


def _fraction(p: str) -> tuple[int, int]:
    from fractions import Fraction

    f = Fraction(p)
    return f.numerator, f.denominator


def endpoint_latency_percentiles(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Exact p50/p95/p99 latency per endpoint and method."""
    logs = _logs(spark, base, topic, "endpoint", "method", "responseTimeMs").select("endpoint", "method", "responseTimeMs")
    return discrete_percentiles(
        logs,
        ["endpoint", "method"],
        "responseTimeMs",
        {"p50": "0.5", "p95": "0.95", "p99": "0.99"},
        count_as="requests",
    ).select("endpoint", "method", "requests", "p50", "p95", "p99")


def approx_latency_quantiles(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, rank_error: float = 0.001
) -> DataFrame:
    """Sketch-based p50/p95/p99 latency per endpoint and method; request counts exact."""
    logs = _logs(spark, base, topic, "endpoint", "method", "responseTimeMs").select("endpoint", "method", "responseTimeMs")
    keys = ["endpoint", "method"]
    est = approx_percentiles(
        logs, keys, "responseTimeMs", {"p50": 0.5, "p95": 0.95, "p99": 0.99}, rank_error, count_as="requests"
    )
    return est.select(*keys, "requests", "p50", "p95", "p99")


def response_size_histogram(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Requests per endpoint and power-of-two size bucket (bit length of the size; 0 for <= 0)."""
    logs = _logs(spark, base, topic, "endpoint", "responseSizeBytes")
    size = F.col("responseSizeBytes").cast("long")
    bucket = F.when(size <= 0, F.lit(0)).otherwise(F.length(F.bin(size)))
    rows = logs.select("endpoint", bucket.cast("int").alias("bucket"))
    return rows.groupBy("endpoint", "bucket").agg(F.count(F.lit(1)).alias("requests"))


def latency_size_correlation(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Pearson correlation of query-parameter count with latency and with size, per endpoint."""
    logs = _logs(spark, base, topic, "endpoint", "queryParamCount", "responseTimeMs", "responseSizeBytes")
    q = F.col("queryParamCount").cast("double")
    lat = F.col("responseTimeMs").cast("double")
    size = F.col("responseSizeBytes").cast("double")
    agg = logs.groupBy("endpoint").agg(
        F.count(F.lit(1)).alias("requests"),
        F.covar_pop(q, lat).alias("_cl"),
        F.covar_pop(q, size).alias("_cs"),
        F.stddev_pop(q).alias("_sq"),
        F.stddev_pop(lat).alias("_sl"),
        F.stddev_pop(size).alias("_ss"),
    )
    # Pearson r = cov / (sd_x sd_y); a constant column gives null, not an error.
    return agg.filter(F.col("requests") >= 2).select(
        "endpoint",
        "requests",
        F.try_divide(F.col("_cl"), F.col("_sq") * F.col("_sl")).alias("corr_latency"),
        F.try_divide(F.col("_cs"), F.col("_sq") * F.col("_ss")).alias("corr_size"),
    )


def top_slowest_requests(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, top: int = 100) -> DataFrame:
    """The slowest requests, ranked by latency (ties by position).

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps
    its own n best rows and only those meet in the final merge.
    """
    logs = _logs(spark, base, topic, "endpoint", "responseTimeMs", "requestId").select(*POSITION, "endpoint", "responseTimeMs", "requestId")
    order = [F.col("responseTimeMs").desc(), F.col("kafka_partition").asc(), F.col("kafka_offset").asc()]
    best = logs.orderBy(*order).limit(top)
    w = Window.orderBy(*order)
    return best.select(
        F.row_number().over(w).cast("int").alias("rank"), *POSITION, "endpoint", "responseTimeMs", "requestId"
    )


def distinct_requests_hourly(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Logs and exact distinct request ids per request-time hour."""
    logs = _logs(spark, base, topic, "timestamp", "requestId")
    rows = logs.select(window_start_ms(F.col("timestamp"), MS_PER_HOUR).alias("hour"), "requestId")
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.count_distinct("requestId").alias("distinct_ids")
    )


def approx_distinct_requests_hourly(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, rsd: float = 0.01
) -> DataFrame:
    """Logs and HyperLogLog++ estimates of distinct request ids per hour (relative sd ``rsd``)."""
    logs = _logs(spark, base, topic, "timestamp", "requestId")
    rows = logs.select(window_start_ms(F.col("timestamp"), MS_PER_HOUR).alias("hour"), "requestId")
    return rows.groupBy("hour").agg(
        F.count(F.lit(1)).alias("requests"), F.approx_count_distinct("requestId", rsd).alias("distinct_ids")
    )


def endpoint_templates(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Requests and distinct raw paths per route template and method.

    Logs are first counted per raw (endpoint, method); the template, whose
    Unicode normalization runs in Python, is then computed once per distinct
    raw path rather than once per log.
    """
    logs = _logs(spark, base, topic, "endpoint", "method").filter(F.col("endpoint").isNotNull())
    per_path = materialize(logs.groupBy("endpoint", "method").agg(F.count(F.lit(1)).alias("n")))
    paths = per_path.select("endpoint").distinct()
    templ = paths.select("endpoint", route_template(F.col("endpoint")).alias("template"))
    joined = per_path.join(templ, on="endpoint")
    return joined.groupBy("template", "method").agg(
        F.sum("n").alias("requests"), F.count_distinct("endpoint").alias("distinct_paths")
    )


def endpoint_template_latency(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Exact p50/p95/p99 latency per route template and method.

    Raw paths carry ids, query strings and spelling variants, which scatter
    one route over thousands of groups; templates fold them together.
    Latencies are first counted per (raw path, method, latency), the template
    is computed once per distinct raw path, and the percentiles run over the
    counts of each (template, method).
    """
    logs = _logs(spark, base, topic, "endpoint", "method", "responseTimeMs").filter(F.col("endpoint").isNotNull())
    counted = materialize(logs.groupBy("endpoint", "method", "responseTimeMs").agg(F.count(F.lit(1)).alias("n")))
    templ = counted.select("endpoint").distinct().select("endpoint", route_template(F.col("endpoint")).alias("template"))
    rows = counted.join(templ, on="endpoint").select("template", "method", "responseTimeMs", "n")
    return percentiles_from_counts(
        rows,
        ["template", "method"],
        "responseTimeMs",
        "n",
        {"p50": "0.5", "p95": "0.95", "p99": "0.99"},
        count_as="requests",
    ).select("template", "method", "requests", "p50", "p95", "p99")


def late_arrivals(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, late_ms: int = 3_600_000) -> DataFrame:
    """Per UTC broker day: logs whose own time lags the broker time by more than an hour."""
    logs = _logs(spark, base, topic, "broker_time", "timestamp")
    rows = logs.select(
        utc_date(F.col("broker_time")).alias("day"),
        difference_ms(epoch_ms(F.col("broker_time")), F.col("timestamp")).alias("lag_ms"),
    ).filter(F.col("lag_ms") > late_ms)
    return rows.groupBy("day").agg(F.count(F.lit(1)).alias("late"), F.max("lag_ms").alias("max_lag_ms"))


def implausible_timestamps(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    ahead_ms: int = 300_000,
    behind_ms: int = 604_800_000,
) -> DataFrame:
    """Logs far ahead of (over 5 minutes) or behind (over 7 days) their broker time."""
    logs = _logs(spark, base, topic, "broker_time", "timestamp")
    skew = difference_ms(F.col("timestamp"), epoch_ms(F.col("broker_time")))
    rows = logs.select(*POSITION, "timestamp", skew.alias("skew_ms"))
    return rows.filter((F.col("skew_ms") > ahead_ms) | (F.col("skew_ms") < -behind_ms)).select(
        *POSITION,
        "timestamp",
        "skew_ms",
        F.when(F.col("skew_ms") > ahead_ms, F.lit("ahead")).otherwise(F.lit("behind")).alias("kind"),
    )


def latency_zscore_outliers(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, z: float = 3.0
) -> DataFrame:
    """Logs more than ``z`` population standard deviations from their endpoint's mean latency.

    Per-endpoint statistics are a partial aggregate joined back on the
    endpoint; Spark broadcasts them only when their measured size allows and
    AQE splits a hot endpoint's partition in a sort-merge join.
    """
    logs = materialize(
        _logs(spark, base, topic, "endpoint", "responseTimeMs").filter(F.col("endpoint").isNotNull()).select(*POSITION, "endpoint", "responseTimeMs")
    )
    stats = logs.groupBy("endpoint").agg(
        F.avg("responseTimeMs").alias("_mean"), F.stddev_pop("responseTimeMs").alias("_sd")
    ).filter(F.col("_sd") > 0)
    rows = logs.select(*POSITION, "endpoint", "responseTimeMs").join(stats, on="endpoint")
    zed = (F.col("responseTimeMs") - F.col("_mean")) / F.col("_sd")
    far = F.abs(F.col("responseTimeMs") - F.col("_mean")) > F.lit(z) * F.col("_sd")
    return rows.filter(far).select(*POSITION, "endpoint", "responseTimeMs", zed.alias("z"))


def latency_mad_outliers(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, k: int = 5
) -> DataFrame:
    """Logs whose latency is more than ``k`` median absolute deviations from the endpoint's median."""
    logs = materialize(
        _logs(spark, base, topic, "endpoint", "responseTimeMs").filter(F.col("endpoint").isNotNull()).select(*POSITION, "endpoint", "responseTimeMs")
    )
    med = discrete_percentiles(logs, ["endpoint"], "responseTimeMs", {"median": "0.5"})
    dev = logs.join(med, on="endpoint").withColumn("_dev", F.abs(F.col("responseTimeMs") - F.col("median")))
    mad = discrete_percentiles(dev.select("endpoint", "_dev"), ["endpoint"], "_dev", {"mad": "0.5"})
    out = dev.join(mad.filter(F.col("mad") > 0), on="endpoint")
    return out.filter(F.col("_dev") > F.lit(k) * F.col("mad")).select(
        *POSITION,
        "endpoint",
        F.col("median").cast("bigint"),
        F.col("mad").cast("bigint"),
        (F.col("_dev") / F.col("mad")).alias("score"),
    )
