"""A keyed table on plain Parquet, updated by merges (upserts and deletes).

Keys are spread over buckets by their hash.  A merge only writes its own rows,
as changes, and readers take the newest row of each key (by an order column,
e.g. a call id or publish time) from the buckets and the changes since.  After
a few merges the changed buckets, and no others, are written anew.

Each version has a manifest that says which folders make up the table, and is
written last, so an interrupted merge leaves the table as it was.  Applying
updates again gives the same rows: deletes are kept as rows with ``deleted =
true`` and hidden by ``live()``, so a replay never brings anything back.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from logwarden.operators.snapshots import numbered_folders


class VersionedTable:
    def __init__(
        self,
        spark: SparkSession,
        path: str,
        keys: list[str],
        order: str,
        schema: T.StructType,
        grow_only: list[str] | None = None,
        buckets: int = 64,
        merges_per_rewrite: int = 8,
    ):
        """``order`` picks the newest row per key; ``grow_only`` columns (counters that
        never shrink) take their greatest value across old and new rows instead.
        A table keeps the number of ``buckets`` that it was made with."""
        self.spark = spark
        self.path = path
        self.keys = keys
        self.order = order
        self.grow_only = grow_only or []
        self.schema = T.StructType(list(schema.fields) + [T.StructField("deleted", T.BooleanType(), False)])
        self.buckets = buckets
        self.merges_per_rewrite = merges_per_rewrite

    def manifest(self) -> dict:
        """The newest version, the version that holds each bucket, and the versions with changes since."""
        for version in reversed(numbered_folders(self.spark, self.path, "manifest")):
            written = self.spark.read.text(os.path.join(self.path, f"manifest={version}")).first()
            if written:
                return json.loads(written["value"])
        return {"version": 0, "buckets": self.buckets, "merged": {}, "changes": []}

    def version(self) -> int:
        return self.manifest()["version"]

    def _read(self, folders: list[str]) -> DataFrame:
        if not folders:
            return self.spark.createDataFrame([], self.schema)
        reader = self.spark.read.schema(self.schema).option("recursiveFileLookup", "true")  # folder names are no columns here
        return reader.parquet(*[os.path.join(self.path, f) for f in folders])

    def _newest(self, rows: DataFrame) -> DataFrame:
        others = [f.name for f in self.schema.fields if f.name not in self.keys and f.name not in self.grow_only]
        newest = rows.groupBy(*self.keys).agg(F.max_by(F.struct(*others), self.order).alias("_n"), *[F.max(c).alias(c) for c in self.grow_only])
        return newest.select(*self.keys, "_n.*", *self.grow_only).select(*self.schema.names)

    def snapshot(self) -> DataFrame:
        """The newest row of every key, deleted ones included."""
        now = self.manifest()
        merged = self._read([f"version={v}/bucket={b}" for b, v in now["merged"].items()])
        return self._newest(merged.union(self._read([f"version={v}" for v in now["changes"]]))) if now["changes"] else merged

    def live(self) -> DataFrame:
        """Rows present in the table (deletes hidden)."""
        return self.snapshot().filter(~F.col("deleted")).drop("deleted")

    def merge(self, updates: DataFrame) -> int:
        """Upsert ``updates`` (table columns plus ``deleted``); returns the new version."""
        now = self.manifest()
        version = now["version"] + 1
        self._write(updates.select(*self.schema.names), version, now["buckets"])
        now |= {"version": version, "changes": [*now["changes"], version]}
        if len(now["changes"]) >= self.merges_per_rewrite:
            self._rewrite(now)
        self.spark.createDataFrame([(json.dumps(now),)], "value string").coalesce(1).write.mode("overwrite").text(
            os.path.join(self.path, f"manifest={now['version']}")
        )
        return version

    def _write(self, rows: DataFrame, version: int, buckets: int) -> None:
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(buckets))
        rows = self._newest(rows).withColumn("bucket", bucket).repartition("bucket")
        rows.write.mode("overwrite").partitionBy("bucket").parquet(os.path.join(self.path, f"version={version}"))

    def _rewrite(self, now: dict) -> None:
        """Write the buckets that have changes anew; the others stay where they are."""
        changed = {str(b) for v in now["changes"] for b in numbered_folders(self.spark, os.path.join(self.path, f"version={v}"), "bucket")}
        before = self._read([f"version={v}/bucket={b}" for b, v in now["merged"].items() if b in changed])
        rows = before.union(self._read([f"version={v}" for v in now["changes"]]))
        now["rewritten"] = now.get("rewritten", 0) + 1
        folder = -now["rewritten"]  # versions count merges, so rewritten buckets have numbers of their own
        self._write(rows, folder, now["buckets"])
        now["merged"] |= dict.fromkeys(sorted(changed), folder)
        now["changes"] = []
