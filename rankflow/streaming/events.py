"""Streaming jobs over the follow-event log.

Stage 1 turns the raw event stream into a clean event table: each
``event_id`` once, actions normalized, unknown actions quarantined.  Both outputs are
Spark's file sink, which commits each micro-batch exactly once through its
metadata log.

Stage 2 jobs read the clean table as a stream and keep their results in
streaming state (per account, per account and day, per pair), publishing
every micro-batch to a :class:`VersionedTable` with an idempotent upsert.
Every query has its own checkpoint under the job folder, so a stopped job
restarts where it was without losing or repeating events.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.functions.events import FOLLOW, UNFOLLOW
from rankflow.operators import events as E
from rankflow.streaming.sinks import VersionedTable, ddl_schema

EVENT_SCHEMA = T.StructType(
    [
        T.StructField("event_id", T.LongType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("src", T.StringType()),
        T.StructField("dst", T.StringType()),
        T.StructField("action", T.StringType()),
        T.StructField("client", T.StringType()),
    ]
)

#: Files read together.  Each batch rewrites the buckets that it touches, so few large batches cost less.
FILES_PER_BATCH = 1000


def event_stream(
    spark: SparkSession, directory: str, file_glob: str = "*.parquet", files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """The event files landing in ``directory`` as a stream."""
    return (
        spark.readStream.schema(EVENT_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("pathGlobFilter", file_glob)
        .parquet(directory)
    )


def _run(query) -> None:
    query.awaitTermination()


@dataclass
class CleanEvents:
    """Locations written by :func:`clean_event_table`."""

    clean: str
    quarantine: str


def clean_event_table(spark: SparkSession, events: DataFrame, out: str) -> CleanEvents:
    """Stage 1: deduplicate the stream into ``<out>/clean`` and ``<out>/quarantine``.

    Files may land in any order and events count however late they come, so
    the state keeps every event id seen: there is no watermark to drop them.
    """
    deduped = E.normalize_events(events.dropDuplicates(["event_id"]))
    queries = [
        part.writeStream.format("parquet")
        .option("checkpointLocation", f"{out}/checkpoints/{name}")
        .trigger(availableNow=True)
        .start(f"{out}/{name}")
        for name, part in (("clean", E.valid(deduped)), ("quarantine", E.invalid(deduped)))
    ]
    for query in queries:
        _run(query)
    return CleanEvents(f"{out}/clean", f"{out}/quarantine")


def clean_stream(spark: SparkSession, clean: CleanEvents) -> DataFrame:
    return spark.readStream.schema(EVENT_SCHEMA).parquet(clean.clean)


def _publish(stream: DataFrame, table: VersionedTable, checkpoint: str, keep=None) -> None:
    def write(batch: DataFrame, batch_id: int) -> None:
        table.upsert(batch_id, batch, keep)

    _run(
        stream.writeStream.outputMode("update")
        .foreachBatch(write)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def follower_count_changes(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """``(dst, follows, unfollows, net)`` per followed account, kept current per batch."""
    clean = clean_event_table(spark, events, f"{out}/events")
    counts = clean_stream(spark, clean).groupBy("dst").agg(
        F.count(F.when(F.col("action") == FOLLOW, 1)).alias("follows"),
        F.count(F.when(F.col("action") == UNFOLLOW, 1)).alias("unfollows"),
    ).withColumn("net", F.col("follows") - F.col("unfollows"))
    schema = "dst STRING, follows BIGINT, unfollows BIGINT, net BIGINT"
    table = VersionedTable(spark, f"{out}/counts", ddl_schema(spark, schema), ["dst"])
    _publish(counts, table, f"{out}/checkpoints/counts")
    return table.read()


def windowed_follow_counts(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """``(dst, day, follows, unfollows)`` per UTC day of event time, late events included."""
    clean = clean_event_table(spark, events, f"{out}/events")
    counts = (
        clean_stream(spark, clean)
        .groupBy("dst", F.window("event_time", "1 day").alias("w"))
        .agg(
            F.count(F.when(F.col("action") == FOLLOW, 1)).alias("follows"),
            F.count(F.when(F.col("action") == UNFOLLOW, 1)).alias("unfollows"),
        )
        .select("dst", F.col("w.start").alias("day"), "follows", "unfollows")
    )
    schema = "dst STRING, day TIMESTAMP, follows BIGINT, unfollows BIGINT"
    table = VersionedTable(spark, f"{out}/daily", ddl_schema(spark, schema), ["dst", "day"])
    _publish(counts, table, f"{out}/checkpoints/daily")
    return table.read()


def last_events_stream(spark: SparkSession, clean: CleanEvents) -> DataFrame:
    """Each pair's deciding event so far, as an updating streaming aggregate."""
    return E.last_event_per_pair(clean_stream(spark, clean))


def current_follows(spark: SparkSession, events: DataFrame, out: str) -> DataFrame:
    """``(src, dst, since)`` for every pair whose last event is a follow."""
    clean = clean_event_table(spark, events, f"{out}/events")
    last = last_events_stream(spark, clean).select("src", "dst", F.col("event_time").alias("since"), "action")
    schema = "src STRING, dst STRING, since TIMESTAMP, action STRING"
    table = VersionedTable(spark, f"{out}/current", ddl_schema(spark, schema), ["src", "dst"])
    _publish(last, table, f"{out}/checkpoints/current", keep=F.col("action") == FOLLOW)
    return table.read().select("src", "dst", "since")
