"""Topic positions and consumer-group commits.

Partitions of a topic can be very large, so no job orders a whole partition
inside one task: gaps are found by an anti-join of each offset with its
successor, and lag counts combine per-bucket counts with an exact count of
the one bucket a commit falls into.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from logwarden.operators.dedup import distinct_rows
from logwarden.schemas import POSITION
from logwarden.session import is_directory, materialize, read_table, run_folder
from logwarden.sources.topic import DEFAULT_TOPIC, read_messages

SERIES = ["group_id", "topic", "kafka_partition"]
OFFSET_BUCKET = 1 << 16


def commits(spark: SparkSession, base: str) -> DataFrame:
    """Commit history with repeated identical records once."""
    return distinct_rows(read_table(spark, base, "consumer_offsets"))


def latest_commits(history: DataFrame) -> DataFrame:
    """Latest commit per (group, topic, partition): greatest commit time, ties to the greater offset."""
    agg = history.groupBy(*SERIES).agg(
        F.max(F.struct("committed_at", "committed_offset")).alias("_last"), F.count(F.lit(1)).alias("commits")
    )
    return agg.select(
        *SERIES, F.col("_last.committed_offset").alias("committed_offset"), F.col("_last.committed_at").alias("committed_at"), "commits"
    )


def latest_committed_offsets(spark: SparkSession, base: str) -> DataFrame:
    """Current committed position of every consumer group on every partition."""
    return latest_commits(commits(spark, base))


def positions(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (topic, partition, offset) of the landed messages."""
    return read_messages(spark, base).select("topic", *POSITION).distinct()


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    """Per group and partition: latest commit, partition end and messages not yet consumed."""
    pos = positions(spark, base)
    bucket = F.floor(F.col("kafka_offset") / OFFSET_BUCKET)
    # Offsets counted per bucket: a small table (partitions x buckets) that
    # also gives each partition's end, so positions are aggregated once here.
    per_bucket = materialize(
        pos.groupBy("topic", "kafka_partition", bucket.alias("_b")).agg(
            F.count(F.lit(1)).alias("_n"), F.max("kafka_offset").alias("_last")
        )
    )
    ends = per_bucket.groupBy("topic", "kafka_partition").agg((F.max("_last") + 1).alias("end_offset"))
    latest = latest_commits(commits(spark, base)).join(ends, on=["topic", "kafka_partition"])
    start = F.when(F.col("committed_offset") < 0, F.lit(None).cast("bigint")).otherwise(F.col("committed_offset"))
    series = latest.select(*SERIES, "committed_offset", "end_offset", start.alias("_from"))

    # Buckets entirely at or after the commit.
    whole = series.join(per_bucket, on=["topic", "kafka_partition"]).filter(
        F.col("_from").isNull() | (F.col("_b") * OFFSET_BUCKET >= F.col("_from"))
    )
    whole = whole.groupBy(*SERIES).agg(F.sum("_n").alias("_whole"))
    # The bucket holding the commit: count its offsets exactly.
    edge = series.filter(F.col("_from").isNotNull()).withColumn("_b", F.floor(F.col("_from") / OFFSET_BUCKET))
    edge = edge.filter(F.col("_b") * OFFSET_BUCKET < F.col("_from"))
    edge_pos = pos.withColumn("_b", bucket)
    part = edge.join(edge_pos, on=["topic", "kafka_partition", "_b"]).filter(F.col("kafka_offset") >= F.col("_from"))
    part = part.groupBy(*SERIES).agg(F.count(F.lit(1)).alias("_part"))
    out = series.join(whole, on=SERIES, how="left").join(part, on=SERIES, how="left")
    lag = F.coalesce(F.col("_whole"), F.lit(0)) + F.coalesce(F.col("_part"), F.lit(0))
    return out.select(*SERIES, "committed_offset", "end_offset", lag.cast("bigint").alias("lag"))


def offset_resets(spark: SparkSession, base: str) -> DataFrame:
    """Commits that move a group's position backwards, with the position before them."""
    hist = commits(spark, base).filter(F.col("committed_offset") != -1)
    w = Window.partitionBy(*SERIES).orderBy("committed_at", "committed_offset")
    prev = hist.select(*SERIES, "committed_at", "committed_offset", F.lag("committed_offset").over(w).alias("previous_offset"))
    return prev.filter(F.col("committed_offset") < F.col("previous_offset"))


def offset_gaps(spark: SparkSession, base: str) -> DataFrame:
    """Per partition: first and last offset, missing offsets between them and runs of missing offsets."""
    pos = positions(spark, base)
    span = pos.groupBy("topic", "kafka_partition").agg(
        F.min("kafka_offset").alias("first_offset"),
        F.max("kafka_offset").alias("last_offset"),
        F.count(F.lit(1)).alias("_present"),
    )
    # A run of missing offsets starts right after every present offset whose
    # successor is absent, except after the last offset.
    succ = pos.select("topic", "kafka_partition", (F.col("kafka_offset") + 1).alias("kafka_offset"))
    run_starts = succ.join(pos, on=["topic", *POSITION], how="left_anti")
    run_starts = run_starts.groupBy("topic", "kafka_partition").agg(F.count(F.lit(1)).alias("_ends"))
    out = span.join(run_starts, on=["topic", "kafka_partition"], how="left")
    return out.select(
        "topic",
        "kafka_partition",
        "first_offset",
        "last_offset",
        (F.col("last_offset") - F.col("first_offset") + 1 - F.col("_present")).alias("missing"),
        (F.coalesce(F.col("_ends"), F.lit(0)) - 1).alias("gaps"),
    )


def dedupe_landed_messages(spark: SparkSession, base: str, out: str | None = None) -> DataFrame:
    """Write the messages once per position and report copies per partition.

    One aggregate keyed by position both removes copies and counts how many
    rows landed; the deduplicated table is written with that count and the
    report is computed from the written table.
    """
    out = out or run_folder(spark, "dedupe_landed_messages")
    raw = read_messages(spark, base)
    others = [c for c in raw.columns if c not in ("topic", *POSITION)]
    once = raw.groupBy("topic", *POSITION).agg(
        *[F.first(c).alias(c) for c in others], F.count(F.lit(1)).alias("landed_rows")
    )
    once.write.mode("overwrite").parquet(out)
    back = spark.read.parquet(out)
    report = back.groupBy("topic", "kafka_partition").agg(
        F.count(F.lit(1)).alias("messages"), F.sum("landed_rows").alias("rows")
    )
    return report.select("topic", "kafka_partition", "messages", "rows", (F.col("rows") - F.col("messages")).alias("copies"))


def resume_positions(
    spark: SparkSession,
    base: str,
    group: str = "log-consumer",
    topic: str = DEFAULT_TOPIC,
    own_commits: DataFrame | None = None,
) -> DataFrame:
    """Messages a consumer group must still read after a restart, per partition from its latest commit.

    ``own_commits`` are later commits to count with those of the landed table.

    A partition without a commit, or whose latest commit is -1, resumes at its
    earliest offset.
    """
    pos = positions(spark, base).filter(F.col("topic") == F.lit(topic))
    earliest = pos.groupBy("kafka_partition").agg(F.min("kafka_offset").alias("_earliest"))
    history = commits(spark, base)
    if own_commits is not None:
        columns = [*SERIES, "committed_offset", "committed_at"]
        history = history.select(*columns).unionByName(own_commits.select(*columns))
    of_group = history.filter((F.col("group_id") == F.lit(group)) & (F.col("topic") == F.lit(topic)))
    latest = latest_commits(of_group).select("kafka_partition", "committed_offset")
    start = earliest.join(latest, on="kafka_partition", how="left").select(
        "kafka_partition",
        F.when(F.col("committed_offset").isNull() | (F.col("committed_offset") == -1), F.col("_earliest"))
        .otherwise(F.col("committed_offset"))
        .alias("resumed_at"),
    )
    return pos.join(start, on="kafka_partition").filter(F.col("kafka_offset") >= F.col("resumed_at")).select(
        *POSITION, "resumed_at"
    )


def resume_from_committed(
    spark: SparkSession,
    base: str,
    group: str = "log-consumer",
    topic: str = DEFAULT_TOPIC,
    out: str | None = None,
) -> DataFrame:
    """Consume what a group has not read yet, committing only after the output is written.

    The messages from each partition's resume offset on are written to a new
    folder in ``<out>/messages``; only then are the new positions (one past the last
    offset written, per partition) appended to ``<out>/commits``.  A failure
    between the two steps re-reads the same messages on the next run instead
    of losing them.  A later run with the same ``out`` goes on from the commits
    there.  Returns the messages that this run has written.
    """
    out = out or run_folder(spark, "resume_from_committed")
    done = os.path.join(out, "commits")
    own = spark.read.parquet(done) if is_directory(spark, done) else None
    folder = os.path.join(out, "messages", uuid.uuid4().hex)
    resume_positions(spark, base, group, topic, own).write.parquet(folder)
    written = spark.read.parquet(folder)
    write_commits(written.withColumn("topic", F.lit(topic)), group, out)
    return written


def write_commits(positions_done: DataFrame, group: str, folder: str) -> None:
    """Record new commit positions for a group after its output is written.

    The next offset to read per partition is one past the greatest offset
    processed; the commit records are appended to ``folder``.
    """
    done = positions_done.groupBy("topic", "kafka_partition").agg((F.max("kafka_offset") + 1).alias("committed_offset"))
    rows = done.select(
        F.lit(group).alias("group_id"),
        "topic",
        "kafka_partition",
        "committed_offset",
        F.current_timestamp().alias("committed_at"),
    )
    rows.write.mode("append").parquet(os.path.join(folder, "commits"))


# ---------------------------------------------------------------------------
# Expected-result SQL (DuckDB) for the test suite.

_COMMITS_ONCE = "WITH c AS (SELECT DISTINCT * FROM consumer_offsets)"

LATEST_COMMITTED_OFFSETS_SQL = f"""{_COMMITS_ONCE},
r AS (SELECT *, row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn,
             count(*) OVER (PARTITION BY group_id, topic, kafka_partition) AS commits FROM c)
SELECT group_id, topic, kafka_partition, committed_offset, committed_at, commits FROM r WHERE rn = 1"""

OFFSET_RESETS_SQL = f"""{_COMMITS_ONCE},
r AS (SELECT group_id, topic, kafka_partition, committed_at, committed_offset,
             lag(committed_offset) OVER (PARTITION BY group_id, topic, kafka_partition
                                         ORDER BY committed_at, committed_offset) AS previous_offset
      FROM c WHERE committed_offset <> -1)
SELECT * FROM r WHERE committed_offset < previous_offset"""

CONSUMER_LAG_SQL = f"""{_COMMITS_ONCE},
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY group_id, topic, kafka_partition
                                   ORDER BY committed_at DESC, committed_offset DESC) AS rn FROM c) WHERE rn = 1),
pos AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_messages),
ends AS (SELECT topic, kafka_partition, max(kafka_offset) + 1 AS end_offset FROM pos GROUP BY ALL)
SELECT l.group_id, l.topic, l.kafka_partition, l.committed_offset, e.end_offset,
       (SELECT count(*) FROM pos p WHERE p.topic = l.topic AND p.kafka_partition = l.kafka_partition
          AND (l.committed_offset = -1 OR p.kafka_offset >= l.committed_offset)) AS lag
FROM latest l JOIN ends e ON l.topic = e.topic AND l.kafka_partition = e.kafka_partition"""

OFFSET_GAPS_SQL = """
WITH pos AS (SELECT DISTINCT topic, kafka_partition, kafka_offset FROM log_messages),
n AS (SELECT *, lead(kafka_offset) OVER (PARTITION BY topic, kafka_partition ORDER BY kafka_offset) AS nxt FROM pos)
SELECT topic, kafka_partition, min(kafka_offset) AS first_offset, max(kafka_offset) AS last_offset,
       max(kafka_offset) - min(kafka_offset) + 1 - count(*) AS missing,
       count(*) FILTER (WHERE nxt > kafka_offset + 1) AS gaps
FROM n GROUP BY topic, kafka_partition"""

DEDUPE_LANDED_MESSAGES_SQL = """
SELECT topic, kafka_partition, count(DISTINCT kafka_offset) AS messages, count(*) AS rows,
       count(*) - count(DISTINCT kafka_offset) AS copies
FROM log_messages GROUP BY topic, kafka_partition"""

RESUME_FROM_COMMITTED_SQL = f"""{_COMMITS_ONCE},
pos AS (SELECT DISTINCT kafka_partition, kafka_offset FROM log_messages WHERE topic = 'api-logs'),
latest AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY kafka_partition
                          ORDER BY committed_at DESC, committed_offset DESC) AS rn
                          FROM c WHERE group_id = 'log-consumer' AND topic = 'api-logs') WHERE rn = 1),
start AS (SELECT p.kafka_partition,
                 CASE WHEN l.committed_offset IS NULL OR l.committed_offset = -1 THEN min(p.kafka_offset)
                      ELSE any_value(l.committed_offset) END AS resumed_at
          FROM pos p LEFT JOIN latest l ON p.kafka_partition = l.kafka_partition
          GROUP BY p.kafka_partition, l.committed_offset)
SELECT p.kafka_partition, p.kafka_offset, s.resumed_at
FROM pos p JOIN start s ON p.kafka_partition = s.kafka_partition WHERE p.kafka_offset >= s.resumed_at"""
