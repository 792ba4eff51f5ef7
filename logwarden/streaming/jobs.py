"""Structured Streaming jobs of the service.

Each job builds a streaming DataFrame with the same transforms the batch jobs
use, writes it to a sink with a checkpoint, and returns what the sink holds.
``trigger="available"`` processes everything present and stops (a bounded
backfill or a test); ``trigger="continuous"`` keeps running with a processing
interval.  A stopped job restarted on the same checkpoint resumes where it
left off: file sinks commit through their metadata log, and the
``foreachBatch`` writers overwrite a folder named by the batch id, so a
replayed batch replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.errors import AnalysisException

from logwarden.functions.decode import REJECTED, VALID, decode_logs
from logwarden.functions.features import autoencoder_error, feature_columns
from logwarden.functions.render import alert_json, log_struct_of
from logwarden.functions.replies import SCORED, decode_replies
from logwarden.functions.timecols import MS_PER_MINUTE, epoch_ms, ms_to_timestamp, utc_date
from logwarden.operators.remote import latest_calls
from logwarden.operators.snapshots import SeenPositions, Snapshots
from logwarden.plans.models import saved_model
from logwarden.plans.rollouts import is_valid, with_live_model
from logwarden.schemas import LOG_FIELD_NAMES, POSITION
from logwarden.session import read_table, run_folder, stream_table
from logwarden.sources.sinks import BatchWriter, folder_batches, folder_writer, kafka_writer
from logwarden.sources.topic import DEFAULT_TOPIC, landed_log_stream
from logwarden.streaming.account import RunAccount

SCORED_SCHEMA_DDL = (
    "kafka_partition INT, kafka_offset BIGINT, published_at TIMESTAMP, model_version STRING, "
    "log STRUCT<timestamp: BIGINT, endpoint: STRING, method: STRING, status: INT, responseTimeMs: BIGINT, "
    "queryParamCount: INT, headerCount: INT, responseSizeBytes: INT, requestId: STRING>, error DOUBLE, anomaly BOOLEAN"
)


def _start(writer, trigger: str, processing_time: str = "10 seconds"):
    if trigger == "available":
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime=processing_time)
    query = writer.start()
    if trigger == "available":
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def _read_or_empty(spark: SparkSession, folder: str, schema: str | T.StructType) -> DataFrame:
    """Parquet folder written by a job, or an empty DataFrame when nothing was written yet."""
    try:
        return spark.read.schema(schema).parquet(folder)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err):
            return spark.createDataFrame([], schema)
        raise


def read_batches(spark: SparkSession, folder: str, schema: str) -> DataFrame:
    """Union of all ``batch=<id>`` folders written under ``folder`` (empty if none yet)."""
    return _read_or_empty(spark, folder, schema)


def log_positions_once(stream: DataFrame, topic: str, dedup_within: str | None = None) -> DataFrame:
    """Messages of one topic, each position once over the life of the stream.

    Without ``dedup_within`` the dedup state keeps every position seen (exact
    for any landing delay; use a RocksDB state store at scale).  With it, state
    is kept for that long past the broker-time watermark only.
    """
    msgs = stream.filter(F.col("topic") == F.lit(topic))
    if dedup_within:
        return msgs.withWatermark("broker_time", dedup_within).dropDuplicatesWithinWatermark(POSITION)
    return msgs.dropDuplicates(POSITION)


def recorded_scorer(spark: SparkSession, base: str, topic: str) -> Callable[[DataFrame], DataFrame]:
    """Scorer answering from the recorded call log: adds ``http_status`` and ``body``."""
    calls = latest_calls(read_table(spark, base, "model_replies"), topic).drop("call_id")

    def score(logs: DataFrame) -> DataFrame:
        return logs.join(calls, on=POSITION, how="left")

    return score


def _replied(logs: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Logs with ``error``, ``anomaly`` and ``reply_cause``; a scorer gives replies to decode, or these verdicts itself."""
    replies = scorer(logs)
    if "reply_cause" not in replies.columns:
        replies = decode_replies(replies)
    return replies.withColumnRenamed("reconstruction_error", "error").withColumnRenamed("is_anomaly", "anomaly")


def _scored_alerts(valid: DataFrame, scorer: Callable[[DataFrame], DataFrame]) -> DataFrame:
    return _replied(valid, scorer).filter(F.col("reply_cause") == SCORED)


def on_messages(
    spark: SparkSession,
    base: str | None,
    topic: str,
    messages: DataFrame | None,
    out: str,
    trigger: str,
    handle: Callable[[DataFrame, int], None],
) -> None:
    """Give ``handle`` the decoded messages of each micro-batch, each position once over the life of the stream.

    They have their position, ``broker_time``, ``outcome`` and log fields, and
    rejected ones their payload as ``raw`` and a ``reason``.  Nothing else is
    kept, as all of a micro-batch is persisted until ``handle`` has returned.
    A landed topic can hold copies, so its positions are remembered in
    ``<out>/seen``; ``messages``, a subscription, gives each position once.
    """
    stream = messages if messages is not None else landed_log_stream(spark, base)
    raw = F.when(F.col("outcome") == REJECTED, F.col("payload")).alias("raw")
    seen = SeenPositions(spark, os.path.join(out, "seen")) if messages is None else None

    def once(batch: DataFrame, batch_id: int) -> None:
        decoded = decode_logs(seen.only_new(batch, batch_id) if seen else batch)
        decoded = decoded.select(*POSITION, "broker_time", "outcome", raw, "reason", *LOG_FIELD_NAMES).persist()
        try:
            handle(decoded, batch_id)
            if seen:
                seen.remember(decoded, batch_id)
        finally:
            decoded.unpersist()

    writer = stream.filter(F.col("topic") == F.lit(topic)).writeStream.foreachBatch(once)
    _start(writer.option("checkpointLocation", os.path.join(out, "_checkpoint")), trigger)


def detect_anomalies_stream(
    spark: SparkSession,
    base: str | None = None,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    scorer: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str = "available",
    messages: DataFrame | None = None,
    publish: BatchWriter | None = None,
) -> DataFrame:
    """The detection job: read the topic, decode, score once, keep flagged logs, publish JSON alerts.

    Reads the landed topic of ``base``, or ``messages``: a subscription such as
    ``kafka_log_stream``.  Each micro-batch is decoded and scored once.  Alerts
    (``value``) go to ``publish``, or else to ``<out>/alerts``; rejected messages
    with their raw payload and reason go to ``<out>/quarantine``.  What became of
    all messages is in the run's account (``RunAccount``) in ``<out>``.  Returns
    the alerts in ``<out>``.
    """
    out = out or run_folder(spark, "detect_anomalies_stream")
    scorer = scorer or recorded_scorer(spark, base, topic)
    publish = publish or folder_batches(os.path.join(out, "alerts"), [*POSITION, "value"])
    quarantine = folder_batches(os.path.join(out, "quarantine"), [*POSITION, "broker_time", "raw", "reason"])
    account = RunAccount(spark, out, topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        replied = _replied(batch.filter(F.col("outcome") == VALID).select(*POSITION, *LOG_FIELD_NAMES), scorer)
        is_alert = (F.col("reply_cause") == SCORED) & F.col("anomaly")
        value = F.when(is_alert, alert_json(log_struct_of(), F.col("error"), F.col("anomaly"))).alias("value")
        replied = replied.select(*POSITION, "reply_cause", "anomaly", value).persist()
        try:
            publish(replied.filter(is_alert).select(*POSITION, "value"), batch_id)
            quarantine(batch.filter(F.col("outcome") == REJECTED), batch_id)
            account.add(batch, replied, batch_id)
        finally:
            replied.unpersist()

    on_messages(spark, base, topic, messages, out, trigger, handle)
    alerts = read_batches(spark, os.path.join(out, "alerts"), "kafka_partition INT, kafka_offset BIGINT, value STRING")
    return alerts.select(*POSITION, F.col("value").alias("alert"))


def monitor_detection_run(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """Run the detection job and return its account: per partition its position and what became of each message.

    ``RunAccount(spark, out, topic).counts()`` gives the same from any session
    while the job runs, and ``positions()`` what it has committed.
    """
    out = out or run_folder(spark, "monitor_detection_run")
    detect_anomalies_stream(spark, base, topic, out, trigger=trigger)
    return RunAccount(spark, out, topic).counts()


def detect_with_saved_model(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """The detection job without a model service: fit on past logs once, then watch the topic with the saved model.

    The model lies in ``<out>/model``; a restart loads it and doesn't fit again.
    Returns the position, error and threshold of each published alert.
    """
    out = out or run_folder(spark, "detect_with_saved_model")
    model = saved_model(spark, base, os.path.join(out, "model"))
    alerts = detect_anomalies_stream(spark, base, topic, out, model.score, trigger)
    error = F.get_json_object("alert", "$.error").cast("double")
    return alerts.select(*POSITION, error.alias("error"), F.lit(model.threshold).cast("double").alias("threshold"))


def detect_with_live_models(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    trigger: str = "available",
    messages: DataFrame | None = None,
) -> DataFrame:
    """Score each log with the model that was live for its partition at its broker time.

    Every micro-batch reads the rollouts anew, so new models take effect without
    a restart.  It keeps those that it has used in ``<out>/rollouts``; if it is
    run again after a failure, it uses the same ones.  Verdicts go to
    ``<out>/verdicts``, alerts to ``<out>/alerts``, messages that don't decode to
    ``<out>/quarantine``, and rollouts that can't go live, with the number of
    weights they have, to ``<out>/invalid_rollouts``.
    """
    out = out or run_folder(spark, "detect_with_live_models")
    verdict_columns = [*POSITION, "rollout_id", "model_version", "error", "anomaly"]
    verdicts = folder_batches(os.path.join(out, "verdicts"), verdict_columns)
    alerts = folder_batches(os.path.join(out, "alerts"), [*POSITION, "value"])
    quarantine = folder_batches(os.path.join(out, "quarantine"), [*POSITION, "broker_time", "raw", "reason"])
    rollout_columns = "rollout_id BIGINT, kafka_partition INT, live_from TIMESTAMP, model_version STRING, weights ARRAY<DOUBLE>, cut DOUBLE"
    used = Snapshots(spark, os.path.join(out, "rollouts"), rollout_columns)
    invalid = Snapshots(spark, os.path.join(out, "invalid_rollouts"), "rollout_id BIGINT, kafka_partition INT, live_from TIMESTAMP, numbers INT")

    def handle(batch: DataFrame, batch_id: int) -> None:
        rollouts = used.fixed(batch_id, lambda: read_table(spark, base, "model_rollouts").select(*spark.createDataFrame([], rollout_columns).columns))
        invalid.write(rollouts.filter(~is_valid(F.col("weights"))).select("rollout_id", "kafka_partition", "live_from", F.size("weights").alias("numbers")), batch_id)
        logs = batch.filter(F.col("outcome") == VALID).select(*POSITION, "broker_time", *LOG_FIELD_NAMES)
        live = with_live_model(logs, rollouts, "broker_time").filter("model IS NOT NULL")
        live = live.withColumn("error", autoencoder_error(F.col("model.weights"), feature_columns()))
        scored = live.select("*", "model.rollout_id", "model.model_version", (F.col("error") > F.col("model.cut")).alias("anomaly")).persist()
        try:
            verdicts(scored, batch_id)
            value = alert_json(log_struct_of(), F.col("error"), F.col("anomaly"))
            alerts(scored.filter("anomaly").withColumn("value", value), batch_id)
            quarantine(batch.filter(F.col("outcome") == REJECTED), batch_id)
        finally:
            scored.unpersist()

    on_messages(spark, base, topic, messages, out, trigger, handle)
    schema = "kafka_partition INT, kafka_offset BIGINT, rollout_id BIGINT, model_version STRING, error DOUBLE, anomaly BOOLEAN"
    return read_batches(spark, os.path.join(out, "verdicts"), schema).select(*verdict_columns)


def publish_all_scored(
    spark: SparkSession,
    base: str | None = None,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    scorer: Callable[[DataFrame], DataFrame] | None = None,
    trigger: str = "available",
    messages: DataFrame | None = None,
    publish_scored: BatchWriter | None = None,
    publish: BatchWriter | None = None,
) -> DataFrame:
    """Publish every scored log with its verdict to one destination and the alerts to a second.

    Source and account are those of ``detect_anomalies_stream``.  The
    scored micro-batch is persisted before the writes, so each log is scored
    once for both outputs.  Both writers get the message text as ``value``;
    without them the outputs go to ``<out>/scored`` and ``<out>/alerts``.
    Returns the scored logs in ``<out>``.
    """
    out = out or run_folder(spark, "publish_all_scored")
    scorer = scorer or recorded_scorer(spark, base, topic)
    publish_scored = publish_scored or folder_batches(os.path.join(out, "scored"), [*POSITION, "log", "error", "anomaly"])
    publish = publish or folder_batches(os.path.join(out, "alerts"), [*POSITION, "value"])
    account = RunAccount(spark, out, topic)

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.col("outcome") == VALID).select(*POSITION, *LOG_FIELD_NAMES)
        replied = _replied(valid, scorer).select(*POSITION, log_struct_of().alias("log"), "error", "anomaly", "reply_cause").persist()
        try:
            scored = replied.filter(F.col("reply_cause") == SCORED)
            messages_out = scored.withColumn("value", alert_json(F.col("log"), F.col("error"), F.col("anomaly")))
            publish_scored(messages_out, batch_id)
            publish(messages_out.filter(F.col("anomaly")), batch_id)
            account.add(batch, replied, batch_id)
        finally:
            replied.unpersist()

    on_messages(spark, base, topic, messages, out, trigger, handle)
    schema = (
        "kafka_partition INT, kafka_offset BIGINT, log STRUCT<timestamp: BIGINT, endpoint: STRING, method: STRING, "
        "status: INT, responseTimeMs: BIGINT, queryParamCount: INT, headerCount: INT, responseSizeBytes: INT, "
        "requestId: STRING>, error DOUBLE, anomaly BOOLEAN"
    )
    return read_batches(spark, os.path.join(out, "scored"), schema).select(*POSITION, "log", "error", "anomaly")


def scored_event_stream(spark: SparkSession, base: str) -> DataFrame:
    """Stream the landed scored-events table."""
    return stream_table(spark, base, "scored_events", SCORED_SCHEMA_DDL)


def publish_alerts(
    spark: SparkSession,
    base: str,
    out: str | None = None,
    trigger: str = "available",
    kafka_servers: str | None = None,
    kafka_topic: str = "sink-topic",
) -> DataFrame:
    """Render flagged verdicts and publish them as message values (no key, no headers).

    By default the messages go to a folder through the text file sink, which
    commits each micro-batch through its metadata log, so a restart on the
    same checkpoint neither loses nor repeats alerts; the folder's messages
    are returned (``value`` and a null ``key``).  With ``kafka_servers`` they
    go to ``kafka_topic`` instead and nothing is read back.
    """
    out = out or run_folder(spark, "publish_alerts")
    ev = scored_event_stream(spark, base).filter(F.col("anomaly")).dropDuplicates(POSITION)
    values = ev.select(alert_json(F.col("log"), F.col("error"), F.col("anomaly")).alias("value"))
    checkpoint = os.path.join(out, "_checkpoint")
    if kafka_servers:
        _start(kafka_writer(values, kafka_servers, kafka_topic, checkpoint), trigger)
        return spark.createDataFrame([], "value STRING, key BINARY")
    sink = os.path.join(out, "topic")
    _start(folder_writer(values, sink, checkpoint), trigger)
    return spark.read.text(sink).select("value", F.lit(None).cast("binary").alias("key"))


def archive_decoded_logs(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """Append decoded logs to a Parquet folder partitioned by UTC broker date; report logs per date."""
    out = out or run_folder(spark, "archive_decoded_logs")
    archive = os.path.join(out, "archive")

    def handle(batch: DataFrame, batch_id: int) -> None:
        valid = batch.filter(F.col("outcome") == VALID)
        rows = valid.select(*POSITION, "broker_time", *LOG_FIELD_NAMES, utc_date(F.col("broker_time")).alias("day"))
        rows.write.mode("overwrite").partitionBy("day").parquet(os.path.join(archive, f"batch={batch_id}"))

    on_messages(spark, base, topic, None, out, trigger, handle)
    return _read_or_empty(spark, archive, "day DATE").groupBy("day").agg(F.count(F.lit(1)).alias("logs"))


def _complete_result(
    spark: SparkSession, agg: DataFrame, out: str, trigger: str, schema: str
) -> DataFrame:
    """Run an aggregating stream in complete mode; each batch replaces the result table."""
    target = os.path.join(out, "result")

    def replace(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(target)

    writer = agg.writeStream.outputMode("complete").foreachBatch(replace).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    _start(writer, trigger)
    return _read_or_empty(spark, target, schema)


def alert_counts_tumbling(
    spark: SparkSession, base: str, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """Alerts and worst error per endpoint in ten-minute windows of publish time (final result)."""
    out = out or run_folder(spark, "alert_counts_tumbling")
    ev = scored_event_stream(spark, base).filter(F.col("anomaly")).dropDuplicates(POSITION)
    agg = ev.groupBy(
        F.window("published_at", "10 minutes").start.alias("window_start"), F.col("log.endpoint").alias("endpoint")
    ).agg(F.count(F.lit(1)).alias("alerts"), F.max("error").alias("max_error"))
    schema = "window_start TIMESTAMP, endpoint STRING, alerts BIGINT, max_error DOUBLE"
    return _complete_result(spark, agg, out, trigger, schema)


def error_rate_sliding(
    spark: SparkSession, base: str, topic: str = DEFAULT_TOPIC, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """Server-error share per endpoint over five-minute windows sliding by a minute (final result)."""
    out = out or run_folder(spark, "error_rate_sliding")
    stream = log_positions_once(landed_log_stream(spark, base), topic)
    valid = decode_logs(stream).filter(F.col("outcome") == VALID)
    rows = valid.select(
        ms_to_timestamp(F.col("timestamp")).alias("ts"),
        "endpoint",
        F.col("status").between(500, 599).cast("long").alias("is_error"),
    )
    agg = rows.groupBy(F.window("ts", "5 minutes", "1 minute").start.alias("window_start"), "endpoint").agg(
        F.count(F.lit(1)).alias("requests"), F.sum("is_error").alias("errors")
    )
    schema = "window_start TIMESTAMP, endpoint STRING, requests BIGINT, errors BIGINT"
    result = _complete_result(spark, agg, out, trigger, schema)
    return result.select(
        "window_start", "endpoint", "requests", "errors", (F.col("errors") / F.col("requests")).alias("error_rate")
    )


def watermarked_window_counts(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    lateness: str = "10 minutes",
    trigger: str = "available",
) -> DataFrame:
    """Alerts per endpoint in one-minute windows of request time, emitted once the watermark passes.

    Logs later than ``lateness`` behind the greatest request time seen are
    dropped by the watermark; state is kept only for open windows.  A request
    time further ahead than a producer's clock may run (five minutes) counts as
    that long after the broker time, so one wrong clock closes no other window.
    """
    out = out or run_folder(spark, "watermarked_window_counts")
    scorer = recorded_scorer(spark, base, topic)
    stream = log_positions_once(landed_log_stream(spark, base), topic)
    valid = decode_logs(stream).filter(F.col("outcome") == VALID).select(*POSITION, "broker_time", *LOG_FIELD_NAMES)
    alerts = _scored_alerts(valid, scorer).filter(F.col("anomaly"))
    latest = epoch_ms(F.col("broker_time")) + 5 * MS_PER_MINUTE
    event_ms = F.when(F.col("timestamp") > latest, latest).otherwise(F.col("timestamp"))
    timed = alerts.select(ms_to_timestamp(event_ms).alias("ts"), "endpoint").filter(F.col("ts").isNotNull())
    agg = (
        timed.withWatermark("ts", lateness)
        .groupBy(F.window("ts", "1 minute").alias("w"), "endpoint")
        .agg(F.count(F.lit(1)).alias("alerts"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"), "endpoint", "alerts")
    )
    sink = os.path.join(out, "counts")
    writer = agg.writeStream.outputMode("append").format("parquet").option("path", sink).option(
        "checkpointLocation", os.path.join(out, "_checkpoint")
    )
    _start(writer, trigger)
    return spark.read.parquet(sink)


def stream_dedup_by_request(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    within_minutes: int = 10,
    trigger: str = "available",
) -> DataFrame:
    """Drop logs whose request id another log has carried within ``within_minutes`` of broker time.

    Only repeats are dropped: a log that lands late passes if its id is new.
    Logs without a request id pass, once per position.  Each micro-batch keeps
    the first log per id and period, and compares it with the periods of
    earlier batches.  Those are kept in ``<out>/seen`` by day, and a batch reads
    only the days it touches, so memory doesn't grow with the stream.
    """
    out = out or run_folder(spark, "stream_dedup_by_request")
    width = within_minutes * 60_000_000
    day = F.floor(F.col("period") * F.lit(within_minutes) / F.lit(1440)).cast("long")
    columns = [*POSITION, "broker_time", "requestId", "endpoint"]
    decoded = decode_logs(landed_log_stream(spark, base).filter(F.col("topic") == F.lit(topic)))
    rows = decoded.filter(F.col("outcome") == VALID).select(
        *columns,
        F.coalesce(F.concat(F.lit("id:"), "requestId"), F.concat_ws(":", F.lit("at"), *POSITION)).alias("key"),
        F.unix_micros("broker_time").alias("at"),
        F.floor(F.unix_micros("broker_time") / F.lit(width)).alias("period"),
    )
    seen_folder, kept_folder = os.path.join(out, "seen"), os.path.join(out, "kept")
    seen_schema = "key STRING, period BIGINT, since BIGINT, until BIGINT, batch BIGINT, day BIGINT"

    def keep_new(batch: DataFrame, batch_id: int) -> None:
        first = batch.groupBy("key", "period").agg(
            F.min_by(F.struct(*columns), F.struct("broker_time", *POSITION)).alias("log"),
            F.min("at").alias("since"),
            F.max("at").alias("until"),
        ).withColumn("day", day).persist()
        try:
            days = first.agg(F.min("day").alias("first"), F.max("day").alias("last")).first()
            if days["first"] is None:
                return
            before = F.lag("until").over(Window.partitionBy("key").orderBy("period"))
            fresh = first.withColumn("before", before).filter("before IS NULL OR since - before > " + str(width))
            seen = _read_or_empty(spark, seen_folder, seen_schema).filter(
                (F.col("batch") < batch_id) & F.col("day").between(days["first"] - 1, days["last"] + 1)
            )
            near = seen.select("key", F.explode(F.expr("array(period - 1, period, period + 1)")).alias("period"), "since", "until")
            f, n = fresh.alias("f"), near.alias("n")
            repeats = (
                (F.col("f.key") == F.col("n.key"))
                & (F.col("f.period") == F.col("n.period"))
                & (F.col("n.since") <= F.col("f.since") + width)
                & (F.col("n.until") >= F.col("f.since") - width)
            )
            folder_batches(kept_folder, columns)(f.join(n, repeats, "left_anti").select("log.*"), batch_id)
            first.select("key", "period", "since", "until", "day").write.mode("overwrite").partitionBy("day").parquet(
                os.path.join(seen_folder, f"batch={batch_id}")
            )
        finally:
            first.unpersist()

    _start(rows.writeStream.foreachBatch(keep_new).option("checkpointLocation", os.path.join(out, "_checkpoint")), trigger)
    schema = "kafka_partition INT, kafka_offset BIGINT, broker_time TIMESTAMP, requestId STRING, endpoint STRING"
    return read_batches(spark, kept_folder, schema).select(*columns)


def _minute_averages(logs: DataFrame, alpha: float) -> DataFrame:
    """Per endpoint and minute: the number of logs, the first latency, and the weighted sum that the minute adds."""
    newest_first = Window.partitionBy("endpoint", "minute").orderBy(*[F.desc(c) for c in ("broker_time", *POSITION)])
    age = F.row_number().over(newest_first) - 1
    return logs.withColumn("weight", alpha * F.pow(F.lit(1 - alpha), age)).groupBy("endpoint", "minute").agg(
        F.count(F.lit(1)).alias("logs"),
        F.min_by("responseTimeMs", F.struct("broker_time", *POSITION)).cast("double").alias("first_ms"),
        F.sum(F.col("weight") * F.col("responseTimeMs")).alias("weighted_ms"),
    )


def ewma_latency_baseline(
    spark: SparkSession,
    base: str,
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
    alpha: float = 0.1,
    trigger: str = "available",
) -> DataFrame:
    """Exponentially weighted latency baseline per endpoint, in append order however the logs land.

    The order is broker time, partition, offset.  The state is a summary per
    endpoint and minute: a micro-batch adds its logs to ``<out>/logs`` and
    summarizes the hours it touches anew, so late files take their place in the
    order, copies count once, and no task holds an endpoint's history.  The
    baseline weighs each minute by the number of logs after it.
    """
    out = out or run_folder(spark, "ewma_latency_baseline")
    decoded = decode_logs(landed_log_stream(spark, base).filter(F.col("topic") == F.lit(topic)))
    rows = decoded.filter((F.col("outcome") == VALID) & F.col("endpoint").isNotNull()).select(
        "endpoint",
        "broker_time",
        *POSITION,
        "responseTimeMs",
        F.floor(F.unix_micros("broker_time") / F.lit(60_000_000)).alias("minute"),
        F.floor(F.unix_micros("broker_time") / F.lit(3_600_000_000)).alias("hour"),
    )
    logs_folder, minutes_folder = os.path.join(out, "logs"), os.path.join(out, "minutes")
    log_schema = (
        "endpoint STRING, broker_time TIMESTAMP, kafka_partition INT, kafka_offset BIGINT, responseTimeMs BIGINT, "
        "minute BIGINT, batch BIGINT, hour BIGINT"
    )
    columns = ["endpoint", "minute", "logs", "first_ms", "weighted_ms"]

    def summarize(batch: DataFrame, batch_id: int) -> None:
        written = os.path.join(logs_folder, f"batch={batch_id}")
        batch.repartition("hour", "endpoint").write.mode("overwrite").partitionBy("hour").parquet(written)
        landed = _read_or_empty(spark, logs_folder, log_schema).filter(F.col("batch") <= batch_id)
        touched = landed.filter(F.col("batch") == batch_id).select("hour").distinct()
        once = landed.join(touched, "hour", "left_semi").drop("batch", "hour").distinct()
        folder_batches(minutes_folder, columns)(_minute_averages(once, alpha), batch_id)

    _start(rows.writeStream.foreachBatch(summarize).option("checkpointLocation", os.path.join(out, "_checkpoint")), trigger)
    schema = "endpoint STRING, minute BIGINT, logs BIGINT, first_ms DOUBLE, weighted_ms DOUBLE, batch BIGINT"
    minutes = read_batches(spark, minutes_folder, schema).groupBy("endpoint", "minute").agg(
        F.max_by(F.struct("logs", "first_ms", "weighted_ms"), "batch").alias("m")
    ).select("endpoint", "minute", "m.*")
    later = Window.partitionBy("endpoint").orderBy(F.desc("minute")).rowsBetween(Window.unboundedPreceding, -1)
    faded = F.pow(F.lit(1 - alpha), F.coalesce(F.sum("logs").over(later), F.lit(0)))
    total = minutes.withColumn("weighted_ms", F.col("weighted_ms") * faded).groupBy("endpoint").agg(
        F.sum("logs").alias("requests"), F.sum("weighted_ms").alias("sum_ms"), F.min_by("first_ms", "minute").alias("first_ms")
    )
    # The first log sets the baseline, so it carries the weight that all before it would have had.
    baseline = F.col("sum_ms") + F.pow(F.lit(1 - alpha), F.col("requests")) * F.col("first_ms")
    return total.select("endpoint", "requests", baseline.alias("baseline_ms"))


_VERDICT_POSITIONS = T.StructType(
    [
        T.StructField("kafka_partition", T.IntegerType()),
        T.StructField("kafka_offset", T.LongType()),
        T.StructField("requestId", T.StringType()),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("model_version", T.StringType()),
    ]
)
_VERDICT_BY_REQUEST = T.StructType(
    [
        T.StructField("requestId", T.StringType()),
        T.StructField("_order", T.StructType(
            [
                T.StructField("published_at", T.TimestampType()),
                T.StructField("kafka_partition", T.IntegerType()),
                T.StructField("kafka_offset", T.LongType()),
            ]
        )),
        T.StructField("published_at", T.TimestampType()),
        T.StructField("error", T.DoubleType()),
        T.StructField("anomaly", T.BooleanType()),
        T.StructField("model_version", T.StringType()),
        T.StructField("versions", T.LongType()),
    ]
)


def latest_verdict_per_request(
    spark: SparkSession, base: str, out: str | None = None, trigger: str = "available"
) -> DataFrame:
    """Keep a table of the latest verdict per request id, merged as scored events arrive.

    Each micro-batch is merged into a position-keyed table of verdicts (so
    redelivered rows count once), and the batch's request ids are upserted
    into a table keyed by request id: the verdict with the greatest
    (published_at, partition, offset) wins, and ``versions`` is the number of
    distinct positions seen for the id.  Both merges are idempotent, so a
    replayed batch leaves the tables unchanged.
    """
    from logwarden.operators.upsert import VersionedTable

    out = out or run_folder(spark, "latest_verdict_per_request")
    positions = VersionedTable(spark, os.path.join(out, "positions"), POSITION, "published_at", _VERDICT_POSITIONS)
    by_request = VersionedTable(
        spark, os.path.join(out, "by_request"), ["requestId"], "_order", _VERDICT_BY_REQUEST, grow_only=["versions"]
    )
    ev = scored_event_stream(spark, base).filter(F.col("log.requestId").isNotNull())
    rows = ev.select(
        *POSITION, F.col("log.requestId").alias("requestId"), "published_at", "error", "anomaly", "model_version"
    )

    def merge(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            positions.merge(batch.withColumn("deleted", F.lit(False)))
            ids = batch.select("requestId").distinct()
            counts = (
                positions.live()
                .join(ids, on="requestId", how="left_semi")
                .groupBy("requestId")
                .agg(F.count(F.lit(1)).alias("versions"))
            )
            order = F.struct("published_at", "kafka_partition", "kafka_offset")
            latest = batch.groupBy("requestId").agg(
                F.max_by(F.struct(order.alias("_order"), "published_at", "error", "anomaly", "model_version"), order).alias(
                    "_l"
                )
            )
            updates = latest.select("requestId", "_l.*").join(counts, on="requestId")
            by_request.merge(updates.withColumn("deleted", F.lit(False)))
        finally:
            batch.unpersist()

    writer = rows.writeStream.foreachBatch(merge).option("checkpointLocation", os.path.join(out, "_checkpoint"))
    _start(writer, trigger)
    return by_request.live().select("requestId", "published_at", "error", "anomaly", "model_version", "versions")

