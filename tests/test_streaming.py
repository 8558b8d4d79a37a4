import datetime as dt
import os

from pyspark.sql import functions as F
from rankflow.streaming import events as SE
from rankflow.streaming.refresh import merge_event_stream
from rankflow.streaming.sinks import VersionedTable, ddl_schema

SCHEMA = "event_id BIGINT, event_time TIMESTAMP, ingest_time TIMESTAMP, src STRING, dst STRING, action STRING, client STRING"


def t(hour):
    return dt.datetime(2026, 3, 1, hour)


def land(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(f"{folder}/{name}")


def stream(spark, folder):
    # Each landed batch is a folder of parquet files; read them all as one stream.
    return SE.event_stream(spark, f"{folder}/*", "*.parquet")


def test_events_counted_once_across_files_and_restarts(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/job"
    # Made-up event log split over two arrival files; event 2 is redelivered in the second.
    land(spark, landing, "batch-1", [
        (1, t(1), t(1), "a", "x", "follow", "ios"),
        (2, t(2), t(2), "b", "x", " Follow", "web"),
        (3, t(3), t(3), "c", "x", "wave", "web"),
    ])
    first = SE.follower_count_changes(spark, stream(spark, landing), out)
    assert [tuple(r) for r in first.collect()] == [("x", 2, 0, 2)]

    land(spark, landing, "batch-2", [
        (2, t(2), t(2), "b", "x", " Follow", "web"),
        (4, t(0), t(5), "a", "x", "UNFOLLOW", "ios"),
        (5, t(6), t(6), "a", "y", "follow", None),
    ])
    second = SE.follower_count_changes(spark, stream(spark, landing), out)
    assert sorted(tuple(r) for r in second.collect()) == [("x", 2, 1, 1), ("y", 1, 0, 1)]

    clean = spark.read.parquet(f"{out}/events/clean")
    assert sorted(r["event_id"] for r in clean.collect()) == [1, 2, 4, 5]
    assert [r["event_id"] for r in spark.read.parquet(f"{out}/events/quarantine").collect()] == [3]

    # A third run with nothing new changes nothing.
    third = SE.follower_count_changes(spark, stream(spark, landing), out)
    assert sorted(tuple(r) for r in third.collect()) == sorted(tuple(r) for r in second.collect())


def test_merge_stream_keeps_newest_event_across_batches(spark, scratch):
    landing, out = f"{scratch}/landing", f"{scratch}/job"
    base = spark.createDataFrame([("a", "x"), ("b", "x")], "src STRING, dst STRING")
    land(spark, landing, "batch-1", [(1, t(5), t(5), "a", "x", "unfollow", "ios")])
    pairs = merge_event_stream(spark, base, stream(spark, landing), out)
    assert sorted(tuple(r) for r in pairs.read().collect()) == [("b", "x")]
    # A late, older follow must not undo the newer unfollow; a new follow is inserted.
    land(spark, landing, "batch-2", [
        (2, t(1), t(9), "a", "x", "follow", "ios"),
        (3, t(9), t(9), "c", "x", "follow", "web"),
    ])
    pairs = merge_event_stream(spark, base, stream(spark, landing), out)
    assert sorted(tuple(r) for r in pairs.read().collect()) == [("b", "x"), ("c", "x")]
    assert pairs.read().where(F.col("src") == "a").count() == 0


def test_current_follows_drop_pairs_that_unfollowed(spark, scratch):
    # Made up for the test.
    land(spark, f"{scratch}/landing", "batch-1", [(1, t(1), t(1), "a", "x", "follow", "ios"), (2, t(2), t(2), "b", "x", "follow", "ios"), (3, t(3), t(3), "b", "x", "unfollow", "ios")])
    got = SE.current_follows(spark, stream(spark, f"{scratch}/landing"), f"{scratch}/job")
    assert [(r["src"], r["dst"]) for r in got.collect()] == [("a", "x")]


def test_an_upsert_rewrites_only_the_buckets_it_touches(spark, scratch):
    table = VersionedTable(spark, f"{scratch}/table", ddl_schema(spark, "k STRING, n BIGINT"), ["k"])
    frame = lambda rows: spark.createDataFrame(rows, "k STRING, n BIGINT")
    rows = lambda: sorted(tuple(r) for r in table.read().collect())
    table.upsert(0, frame([(f"k{i}", i) for i in range(100)]))
    before = set(table.read().inputFiles())
    table.upsert(1, frame([("k7", 70)]))
    want = sorted((f"k{i}", 70 if i == 7 else i) for i in range(100))
    after = set(table.read().inputFiles())
    assert rows() == want and len(after - before) == 1 and len(before - after) == 1
    # Replaying a batch gives the same version, also from a new process.
    table = VersionedTable(spark, table.path, table.schema, ["k"])
    table.upsert(1, frame([("k7", 70)]))
    assert rows() == want
    # Rows that are not kept go, and files that older versions hold stay while they are needed.
    for batch in (2, 3, 4):
        table.upsert(batch, frame([("k7", 0), (f"new{batch}", batch)]), keep=F.col("n") > 0)
    assert rows() == sorted([r for r in want if r[0] != "k7"] + [(f"new{b}", b) for b in (2, 3, 4)])
    # A version whose write was cut off does not count.
    frame([("half", 1)]).write.parquet(f"{table.path}/v=5/bucket=0")
    assert table.versions()[-1] == 4
