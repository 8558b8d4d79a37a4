"""Merging the follow-event stream into the follow graph, and re-ranking it.

Each micro-batch of clean events updates a table holding every pair's
deciding event.  The update is an order-insensitive max over
``(event_time, event_id)``, so late and redelivered events are safe.  The
batch then upserts the edge table: the pairs it touched are inserted when
their deciding event is a follow and deleted when it is an unfollow; every
other pair is left as it was.  The loaded follow pairs form the table's
first version.  Both tables are :class:`VersionedTable` s named by batch id,
so a batch replayed after a restart rewrites the same versions.
``continuous_rank_refresh`` also re-ranks the new edge version after each
batch and publishes the ranking as a version of its own.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.events import FOLLOW
from rankflow.operators import events as E
from rankflow.operators.engine import rank_to_convergence
from rankflow.sources import fs
from rankflow.streaming.events import clean_event_table, clean_stream
from rankflow.streaming.sinks import VersionedTable, ddl_schema

LAST_EVENT_DDL = "src STRING, dst STRING, event_time TIMESTAMP, event_id BIGINT, action STRING"
PAIR_DDL = "src STRING, dst STRING"
BASE_VERSION = -1


def merge_event_stream(
    spark: SparkSession,
    base_pairs: DataFrame,
    events: DataFrame,
    out: str,
    on_version: Callable[[DataFrame, int], None] | None = None,
) -> VersionedTable:
    """Upsert the event stream into ``<out>/follow_pairs``; returns that table."""
    clean = clean_event_table(spark, events, f"{out}/events")
    last_events = VersionedTable(spark, f"{out}/last_events", ddl_schema(spark, LAST_EVENT_DDL), ["src", "dst"])
    pairs = VersionedTable(spark, f"{out}/follow_pairs", ddl_schema(spark, PAIR_DDL), ["src", "dst"])
    if not pairs.versions():
        pairs.upsert(BASE_VERSION, base_pairs.select("src", "dst"))

    def merge(batch: DataFrame, batch_id: int) -> None:
        touched = batch.select("src", "dst").distinct()
        earlier = last_events.read(before=batch_id).join(touched, ["src", "dst"], "left_semi")
        deciding = E.last_event_per_pair(earlier.unionByName(batch.select(*earlier.columns)))
        # Both upserts read the batch's deciding events; keep them for this batch only.
        deciding = deciding.persist()
        last_events.upsert(batch_id, deciding)
        pairs.upsert(batch_id, deciding, keep=F.col("action") == FOLLOW)
        deciding.unpersist()
        if on_version is not None:
            on_version(pairs.read(), batch_id)

    (
        clean_stream(spark, clean)
        .select("event_id", "event_time", "src", "dst", "action")
        .writeStream.foreachBatch(merge)
        .option("checkpointLocation", f"{out}/checkpoints/merge")
        .trigger(availableNow=True)
        .start()
        .awaitTermination()
    )
    return pairs


def continuous_rank_refresh(spark: SparkSession, base_pairs: DataFrame, events: DataFrame, out: str) -> DataFrame:
    """Re-rank after every micro-batch of events; returns the last published ranking."""
    rankings = f"{out}/rankings"

    def publish(present: DataFrame, batch_id: int) -> None:
        ranks, _ = rank_to_convergence(present, work_dir=f"{out}/rounds/batch-{batch_id}")
        ranks.write.mode("overwrite").parquet(f"{rankings}/v={batch_id}")

    pairs = merge_event_stream(spark, base_pairs, events, out, on_version=publish)
    versions = sorted(int(n[2:]) for n in fs.list_children(spark, rankings) if n.startswith("v="))
    if not versions:
        ranks, _ = rank_to_convergence(pairs.read(), work_dir=f"{out}/rounds/base")
        return ranks
    return spark.read.parquet(f"{rankings}/v={versions[-1]}")
