"""Session helpers: where jobs keep checkpoints and intermediate tables.

Jobs that write (stream sinks, archives, upsert tables) put their files under the
shared folder the cluster names in ``spark.checkpoint.dir``.  Only when that
setting is absent (a laptop or a test session) is a private scratch folder made
and registered, so the same code runs unchanged on a cluster.
"""

from __future__ import annotations

import logging
import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

_log = logging.getLogger(__name__)

CHECKPOINT_CONF = "spark.checkpoint.dir"
CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, registering a scratch one only if unset."""
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root and not spark.sparkContext.master.startswith("local"):
        raise ValueError(f"set {CHECKPOINT_CONF} to a folder that the whole cluster shares")
    if not root:
        root = tempfile.mkdtemp(prefix="logwarden-")
        _log.warning("%s is unset; using scratch folder %s (not for clusters)", CHECKPOINT_CONF, root)
        try:
            spark.conf.set(CHECKPOINT_CONF, root)
        except Exception:
            # Some deployments refuse runtime changes of core settings; the
            # context's checkpoint folder below is what jobs rely on.
            _log.debug("could not record %s in the session conf", CHECKPOINT_CONF)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root


def run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the checkpoint root."""
    return os.path.join(checkpoint_root(spark), job, uuid.uuid4().hex)


def table_path(base: str, name: str) -> str:
    """Location of a landed Parquet table inside a data folder."""
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str):
    """Read one landed Parquet table of a data folder."""
    return spark.read.parquet(table_path(base, name))


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a directory on its file system (local, HDFS, object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def stream_table(spark: SparkSession, base: str, name: str, schema, options: dict | None = None):
    """Stream a landed Parquet table: a folder of files, or a single file inside ``base``."""
    reader = spark.readStream.schema(schema)
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    path = table_path(base, name)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(base)


def materialize(df):
    """Write an intermediate result read by several branches of one job, and read it back.

    A reliable checkpoint in the shared checkpoint folder: the branches then
    read the written rows instead of each recomputing (and re-decoding) the
    input, and a lost executor does not send the job back to the source.
    Callers keep only the columns the branches need.
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


@contextmanager
def shuffles_removed(spark: SparkSession) -> Iterator[None]:
    """Have Spark remove the shuffle files of each query as soon as it ends.

    Otherwise they stay until the driver's JVM collects its garbage, which can
    take longer than a whole job.  For jobs that write each intermediate result.
    """
    before = spark.conf.get(CLEANUP_CONF, None)
    spark.conf.set(CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(CLEANUP_CONF)
        else:
            spark.conf.set(CLEANUP_CONF, before)
