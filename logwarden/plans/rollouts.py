"""Models by the time and partition they were live for."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.replies import SCORED, decode_replies
from logwarden.operators.joins import join_groups
from logwarden.operators.quantiles import discrete_percentiles
from logwarden.session import read_table
from logwarden.sources.topic import DEFAULT_TOPIC

WEIGHTS = 32
#: With up to this number of rollouts, all tasks get them.
FEW = 50_000


def is_valid(weights: Column) -> Column:
    """True for exactly 32 finite numbers; an upload that broke off has fewer."""
    finite = lambda w: w.isNotNull() & ~F.isnan(w) & (F.abs(w) != float("inf"))
    return F.coalesce((F.size(weights) == WEIGHTS) & F.forall(weights, finite), F.lit(False))


def with_live_model(rows: DataFrame, rollouts: DataFrame, time: str) -> DataFrame:
    """Add ``model``, the rollout that was live for each row's ``kafka_partition`` at its ``time``; null if none was.

    That is the valid one with the greatest ``live_from`` up to then; a later
    rollout with the same ``live_from`` corrects an earlier one.
    """
    columns = ["rollout_id", "model_version", "weights", "cut"]
    newest = rollouts.filter(is_valid(F.col("weights"))).groupBy(F.col("kafka_partition").alias("p"), "live_from").agg(
        F.max_by(F.struct(*columns), "rollout_id").alias("model")
    )
    until = F.lead("live_from").over(Window.partitionBy("p").orderBy("live_from"))
    periods = newest.withColumn("live_until", until)
    if rollouts.count() <= FEW:
        periods = F.broadcast(periods)
    live = (F.col("live_from") <= F.col(time)) & (F.col("live_until").isNull() | (F.col(time) < F.col("live_until")))
    return rows.join(periods, (F.col("kafka_partition") == F.col("p")) & live, "left").drop("p", "live_from", "live_until")


def compare_model_versions(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per model version behind the service: calls, scored and flagged ones, p99 latency and median error.

    Every call counts for the version that was live for its partition when it
    was sent; calls without one share a row without a version.
    """
    calls = read_table(spark, base, "model_replies").filter(F.col("topic") == topic)
    calls = decode_replies(calls.select("kafka_partition", "sent_at", "latency_ms", "http_status", "body"))
    calls = with_live_model(calls, read_table(spark, base, "model_rollouts"), "sent_at").select(
        "model.model_version", "latency_ms", F.col("reconstruction_error").alias("error"), "is_anomaly", "reply_cause"
    )
    keys = ["model_version"]
    counts = calls.groupBy(*keys).agg(
        F.count("*").alias("calls"), F.count_if(F.col("reply_cause") == SCORED).alias("scored"), F.count_if("is_anomaly").alias("flagged")
    )
    latency = discrete_percentiles(calls, keys, "latency_ms", {"p99_ms": "0.99"})
    error = discrete_percentiles(calls, keys, "error", {"median_error": "0.5"}, split=64)
    return join_groups(join_groups(counts, latency, keys), error, keys).select(*keys, "calls", "scored", "flagged", "p99_ms", "median_error")
