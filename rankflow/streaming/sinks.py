"""Idempotent table sinks for Structured Streaming ``foreachBatch``.

Without a transactional table format, an upsert is written as a new table
*version*.  Rows are dealt over hash buckets of their keys, and a version
writes only the buckets that its batch touched: ``<table>/v=<batch id>/bucket=<n>``.
Its ``_buckets.json``, written last, says for every bucket which version holds it.

A batch builds its version from the newest complete version with a
*smaller* batch id, so replaying a batch after a restart rebuilds exactly
the same version instead of applying its changes twice.  Of the files written
in this run, those that neither of the last two versions needs are deleted.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.sources import fs
from rankflow.workspace import shuffle_partitions


class VersionedTable:
    """A table stored in hash buckets, upserted once per micro-batch.

    The number of buckets is the session's shuffle partition count when the
    first version is written, and stays.
    """

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, keys: list[str]):
        self.spark, self.path, self.schema, self.keys = spark, path.rstrip("/"), schema, keys
        self._written: set[int] = set()

    def version_path(self, version: int) -> str:
        return f"{self.path}/v={version}"

    def _manifest(self, version: int) -> dict | None:
        """``buckets``, their number, and ``held_by``, the version of each one that has rows; None if the write did not end."""
        try:
            return json.loads(fs.read_text(self.spark, f"{self.version_path(version)}/_buckets.json") or "")
        except json.JSONDecodeError:
            return None

    def versions(self) -> list[int]:
        """Complete versions, oldest first."""
        numbers = [int(name[2:]) for name in fs.list_children(self.spark, self.path) if name.startswith("v=")]
        return sorted(v for v in numbers if self._manifest(v) is not None)

    def _rows(self, held_by: dict[str, int]) -> DataFrame:
        if not held_by:
            return self.spark.createDataFrame([], self.schema)
        return self.spark.read.schema(self.schema).parquet(*[f"{self.version_path(v)}/bucket={b}" for b, v in held_by.items()])

    def read(self, before: int | None = None) -> DataFrame:
        """The newest complete version (older than ``before`` if given)."""
        versions = [v for v in self.versions() if before is None or v < before]
        return self._rows(self._manifest(versions[-1])["held_by"] if versions else {})

    def upsert(self, batch_id: int, updates: DataFrame, keep: F.Column | None = None) -> None:
        """Replace the rows whose keys appear in ``updates``; rows failing ``keep`` are deleted."""
        older = [v for v in self.versions() if v < batch_id]
        last = self._manifest(older[-1]) if older else {"buckets": shuffle_partitions(self.spark), "held_by": {}}
        bucket = F.pmod(F.xxhash64(*self.keys), F.lit(last["buckets"])).cast("int")
        # Used three times, for the buckets touched, the keys replaced and the new rows, but computed once.
        saved = f"{self.path}/updates-{batch_id}"
        updates.write.mode("overwrite").parquet(saved)
        updates = self.spark.read.schema(updates.schema).parquet(saved)
        touched = {str(r[0]) for r in updates.select(bucket).distinct().collect()}
        previous = self._rows({b: v for b, v in last["held_by"].items() if b in touched})
        untouched = previous.join(updates.select(*self.keys), self.keys, "left_anti")
        incoming = updates if keep is None else updates.where(keep)
        names = self.schema.fieldNames()
        merged = untouched.select(*names).unionByName(incoming.select(*names)).withColumn("bucket", bucket)
        merged.repartition("bucket").write.mode("overwrite").partitionBy("bucket").parquet(self.version_path(batch_id))
        fs.delete_own(self.spark, saved)
        written = [name[7:] for name in fs.list_children(self.spark, self.version_path(batch_id)) if name.startswith("bucket=")]
        held_by = {b: v for b, v in last["held_by"].items() if b not in touched} | dict.fromkeys(written, batch_id)
        fs.write_text(self.spark, f"{self.version_path(batch_id)}/_buckets.json", json.dumps({"buckets": last["buckets"], "held_by": held_by}))
        self._written.add(batch_id)
        self._delete_unused()

    def _delete_unused(self) -> None:
        versions = self.versions()
        needed = {(v, b) for kept in versions[-2:] for b, v in self._manifest(kept)["held_by"].items()}
        for old in self._written.difference(versions[-2:]):
            path = self.version_path(old)
            fs.delete_own(self.spark, f"{path}/_buckets.json")
            for name in fs.list_children(self.spark, path):
                if name.startswith("bucket=") and (old, name[7:]) not in needed:
                    fs.delete_own(self.spark, f"{path}/{name}")


def ddl_schema(spark: SparkSession, ddl: str) -> T.StructType:
    """A ``StructType`` from a DDL column list such as ``"a STRING, b BIGINT"``."""
    return spark.createDataFrame([], ddl).schema
