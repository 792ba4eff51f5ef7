"""Alerts seen together: incidents, and what their logs have in common."""

from __future__ import annotations

import os
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logwarden.functions.paths import route_templates
from logwarden.operators.components import components
from logwarden.operators.joins import join_groups
from logwarden.operators.sessions import with_session
from logwarden.plans.scoring import flagged_logs, verdicts_of_calls
from logwarden.schemas import POSITION
from logwarden.session import materialize, run_folder
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages


def alert_incidents(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, gap_us: int = 30 * 60 * 1_000_000
) -> DataFrame:
    """Alerts that share a caller or a route and lie close in time, grouped into incidents for one page each.

    Two alerts belong together if at most ``gap_us`` lies between them, directly
    or through others.  A caller's alerts without a longer silence are one
    session, and so are a route's; each alert ties its two sessions together,
    and tied sessions are an incident.  So the graph has a node for each session,
    not for each alert.  ``<out>/alerts`` names the incident of every alert by
    the position of the incident's first alert.
    """
    out = out or run_folder(spark, "alert_incidents")
    alerts = materialize(flagged_logs(spark, base, topic).select(*POSITION, "broker_time", "msg_key", "endpoint", "error"))
    alerts = alerts.join(route_templates(alerts.filter("endpoint IS NOT NULL")), "endpoint", "left").drop("endpoint")
    alerts = with_session(alerts, "msg_key", "broker_time", gap_us).withColumnRenamed("session", "caller_session")
    alerts = with_session(alerts, "template", "broker_time", gap_us).withColumnRenamed("session", "route_session")
    caller = F.concat(F.lit("caller "), F.hex("msg_key"), F.lit(" "), F.col("caller_session"))
    route = F.concat(F.lit("route "), F.col("template"), F.lit(" "), F.col("route_session"))
    alone = F.concat_ws(" ", F.lit("alert"), *POSITION)
    alerts = materialize(alerts.select("*", caller.alias("a"), route.alias("b"), F.coalesce(caller, route, alone).alias("node")))

    tied = components(alerts.filter("a IS NOT NULL AND b IS NOT NULL").select("a", "b"))
    alerts = alerts.join(tied, "node", "left").withColumn("incident", F.coalesce("component", "node"))
    incidents = materialize(
        alerts.groupBy("incident").agg(
            F.min(F.struct(*POSITION)).alias("first"),
            F.min("broker_time").alias("start"),
            F.max("broker_time").alias("last"),
            F.count("*").alias("alerts"),
            F.count_distinct("msg_key").alias("callers"),
            F.count_distinct("template").alias("routes"),
            F.max("error").alias("worst_error"),
        )
    )
    named = alerts.join(incidents.select("incident", "first"), "incident")
    named.select(*POSITION, *[F.col(f"first.{c}").alias(f"incident_{c}") for c in POSITION]).write.mode("overwrite").parquet(os.path.join(out, "alerts"))
    return incidents.select("first.*", "start", "last", "alerts", "callers", "routes", "worst_error")


VALUES = ["template", "method", "status", "msg_key"]


def _combinations(rows: DataFrame, *others: str) -> DataFrame:
    """Each row once for every combination of its non-null ``VALUES``; null stands for a value that is not set."""
    each = []
    for chosen in range(1, 2 ** len(VALUES)):
        used = [name for i, name in enumerate(VALUES) if chosen >> i & 1]
        values = F.struct(*[(F.col(name) if name in used else F.lit(None)).cast(rows.schema[name].dataType).alias(name) for name in VALUES])
        each.append(F.when(reduce(Column.__and__, [F.col(name).isNotNull() for name in used]), values))
    return rows.select(F.explode(F.array_compact(F.array(*each))).alias("set"), *others).select("set.*", *others)


def alert_common_causes(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, percent: int = 1, times: int = 3) -> DataFrame:
    """Combinations of route, method, status and caller that are far more frequent among alerts than among scored logs.

    A combination counts if it covers at least two alerts and ``percent`` of all
    of them, its rate of alerts is at least ``times`` that of all scored logs, and
    higher than that of every combination of fewer of its values.  At most
    100 / ``percent`` combinations of the same fields can cover enough alerts, so
    the scored logs meet a small table.
    """
    scored = decoded_logs(read_messages(spark, base), topic, columns=["endpoint", "method", "status", "msg_key"])
    scored = scored.join(verdicts_of_calls(spark, base, topic), POSITION).groupBy("endpoint", "method", "status", "msg_key")
    scored = materialize(scored.agg(F.count("*").alias("logs"), F.count_if("anomaly").alias("alerts")))
    scored = scored.join(route_templates(scored.filter("endpoint IS NOT NULL")), "endpoint", "left")
    total = scored.agg(F.sum("logs").alias("logs"), F.sum("alerts").alias("alerts")).first()

    frequent = _combinations(scored.filter("alerts > 0"), "alerts").groupBy(*VALUES).agg(F.sum("alerts").alias("alerts"))
    frequent = materialize(frequent.filter((F.col("alerts") >= 2) & (100 * F.col("alerts") >= percent * (total["alerts"] or 0))))
    covered = join_groups(_combinations(scored, "logs"), F.broadcast(frequent), VALUES).groupBy(*VALUES, "alerts").agg(F.sum("logs").alias("logs"))
    covered = materialize(covered)

    def higher(a: Column, b: Column, c: Column, d: Column) -> Column:
        """a / b > c / d, exactly."""
        return a.cast("decimal(19,0)") * d > c.cast("decimal(19,0)") * b

    wholes = covered.select(*VALUES, F.struct(*VALUES).alias("whole"), F.struct("alerts", "logs").alias("all"))
    parts = _combinations(wholes, "whole", "all")
    parts = join_groups(parts, F.broadcast(covered), VALUES).filter(~F.struct(*VALUES).eqNullSafe(F.col("whole")))
    no_better = parts.filter(~higher(F.col("all.alerts"), F.col("all.logs"), F.col("alerts"), F.col("logs"))).select("whole.*").distinct()
    rate = F.lit(total["alerts"] or 0), F.lit(total["logs"] or 1)
    kept = covered.filter(~higher(times * rate[0], rate[1], F.col("alerts"), F.col("logs")))
    same = [kept[name].eqNullSafe(no_better[name]) for name in VALUES]
    lift = (F.col("alerts") / F.col("logs")) / (rate[0] / rate[1])
    return kept.join(no_better, same, "left_anti").select(*VALUES, "alerts", "logs", lift.alias("lift"))
