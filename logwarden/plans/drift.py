"""Changes of live traffic against its own past and against the logs a model is trained on."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.functions.paths import route_templates
from logwarden.functions.timecols import utc_date
from logwarden.plans.scoring import replay_alerts
from logwarden.plans.verdicts import scored_events
from logwarden.schemas import POSITION
from logwarden.session import materialize
from logwarden.sources.topic import DEFAULT_TOPIC, decoded_logs, read_messages

FIELDS = ["status", "responseTimeMs", "queryParamCount", "headerCount", "responseSizeBytes"]


def _by_field(prefix: str = ""):
    """One row per numeric field (``f``: its name and value); a null counts as 0."""
    values = [F.struct(F.lit(n).alias("field"), F.coalesce(F.col(prefix + n).cast("long"), F.lit(0)).alias("value")) for n in FIELDS]
    return F.explode(F.array(*values)).alias("f")


def live_feature_drift(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Per UTC day and numeric field, the largest gap between the live and the training distribution.

    Both sides are counted per distinct value first.  Between two values of a
    day its own share doesn't change, so the largest gap lies at one of them or
    just below it, and each day meets only the training shares at its values.
    """
    logs = decoded_logs(read_messages(spark, base), topic, columns=["broker_time", *FIELDS])
    live = logs.select(utc_date(F.col("broker_time")).alias("day"), _by_field()).groupBy("day", "f.field", "f.value")
    live = materialize(live.agg(F.count("*").alias("n")))
    trained = scored_events(spark, base, log=FIELDS).select(_by_field("log.")).groupBy("f.field", "f.value").agg(F.count("*").alias("t"))

    values = live.select("field", "value", F.lit(0).cast("long").alias("t")).distinct().union(trained)
    field = Window.partitionBy("field")
    upto = values.groupBy("field", "value").agg(F.sum("t").alias("t")).select(
        "field", "value", "t", F.sum("t").over(field.orderBy("value")).alias("upto"), F.sum("t").over(field).alias("all")
    )
    day = Window.partitionBy("day", "field")
    shares = live.select(
        "day", "field", "value", "n", F.sum("n").over(day.orderBy("value")).alias("seen"), F.sum("n").over(day).alias("logs")
    ).join(upto, ["field", "value"])
    at = F.abs(F.col("seen") / F.col("logs") - F.try_divide("upto", "all"))
    below = F.abs((F.col("seen") - F.col("n")) / F.col("logs") - F.try_divide(F.col("upto") - F.col("t"), F.col("all")))
    return shares.groupBy("day", "field").agg(F.first("logs").alias("logs"), F.max(F.greatest(at, below)).alias("distance"))


def traffic_level_shifts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, hours: int = 168) -> DataFrame:
    """Hours in which a route's requests leave the range its past week suggests; silent hours count as 0.

    A route is followed from its first hour until a week after its last one,
    when nothing is expected of it any more.
    """
    logs = decoded_logs(read_messages(spark, base), topic, columns=["broker_time", "endpoint"]).filter("endpoint IS NOT NULL")
    hour = F.floor(F.unix_micros("broker_time") / F.lit(3_600_000_000)).alias("h")
    per_path = materialize(logs.groupBy("endpoint", hour).agg(F.count("*").alias("n")))
    counts = materialize(per_path.join(route_templates(per_path), "endpoint").groupBy("template", "h").agg(F.sum("n").alias("n")))
    span = counts.agg(F.min("h").alias("first"), F.max("h").alias("last"))
    first, last = span.select("first").scalar(), span.select("last").scalar()
    followed = counts.groupBy("template").agg(F.min("h").alias("since"), F.max("h").alias("until"))
    each = F.explode(F.sequence("since", F.least(F.col("until") + hours, F.col("last")))).alias("h")
    dense = followed.withColumn("last", last).select("template", each).join(counts, ["template", "h"], "left")
    past = Window.partitionBy("template").orderBy("h").rowsBetween(-hours, -1)
    rows = dense.withColumn("requests", F.coalesce("n", F.lit(0))).withColumn("expected", F.sum("requests").over(past) / hours)
    shifted = (F.col("expected") >= 1) & (F.abs(F.col("requests") - F.col("expected")) > 3 * F.sqrt("expected"))
    rows = rows.filter(shifted & (F.col("h") >= first + hours) & (F.col("h") < last))
    return rows.select(F.timestamp_seconds(F.col("h") * 3600).alias("hour"), "template", "requests", "expected")


def explain_alerts(spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """For each alert, where its numbers stand among all requests with the same route and method.

    Peers are counted per route, method, field and value, so an alert looks up
    five running sums and never meets its peers one by one.
    """
    logs = decoded_logs(read_messages(spark, base), topic, columns=["endpoint", "method", *FIELDS])
    per_path = materialize(logs.select("endpoint", "method", _by_field()).groupBy("endpoint", "method", "f.field", "f.value").agg(F.count("*").alias("n")))
    templates = materialize(route_templates(per_path))
    route = [F.coalesce(F.concat(F.lit("="), c), F.lit("")).alias(k) for c, k in (("template", "route"), ("method", "verb"))]

    def routed(rows: DataFrame) -> DataFrame:
        """``route`` and ``verb`` are never null, so they can be joined on."""
        return rows.join(templates, "endpoint", "left").select("*", *route)

    keys = ["route", "verb", "field"]
    counts = routed(per_path).groupBy(*keys, "value").agg(F.sum("n").alias("n"))
    group = Window.partitionBy(*keys)
    shares = counts.withColumn("peers", F.sum("n").over(group)).select(
        *keys, "value", "peers", (F.col("n") / F.col("peers")).alias("share"), (F.sum("n").over(group.orderBy("value")) / F.col("peers")).alias("rank")
    )
    alerts = routed(replay_alerts(spark, base, topic)).select(*POSITION, "template", "method", "route", "verb", _by_field())
    found = alerts.select(*POSITION, "template", "method", "route", "verb", "f.*").join(shares, [*keys, "value"])
    of = lambda field, what, name: F.max(F.when(F.col("field") == field, F.col(what))).alias(name)
    return found.groupBy(*POSITION, "template", "method").agg(
        F.first("peers").alias("peers"),
        of("responseTimeMs", "rank", "latency_rank"),
        of("responseSizeBytes", "rank", "size_rank"),
        of("queryParamCount", "rank", "params_rank"),
        of("headerCount", "rank", "headers_rank"),
        of("status", "share", "status_share"),
    )
