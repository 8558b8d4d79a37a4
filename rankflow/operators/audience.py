"""Who reaches whom: shared followers, joint reach, spread by hops, hubs and authorities.

Every function takes ``(src, dst)`` edges.  Except for the hub scores, repeated
edges count once and self-loops are ignored.  Loops write each round to the job
folder, which cuts the lineage; only single rows reach Spark's driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from rankflow.operators.engine import ConvergenceError, RankGraph, prepare_graph, save_in_buckets, save_in_order, sums_received
from rankflow.operators.graph import distinct_pairs
from rankflow.operators.topk import top_k_per_group
from rankflow.sources import fs
from rankflow.workspace import new_job_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _pairs_within(items: Column) -> Column:
    """Every pair ``(a, b)`` of a sorted array, ``a`` before ``b``."""
    return F.flatten(
        F.transform(
            items,
            lambda a, i: F.transform(F.slice(items, i + 2, F.size(items)), lambda b: F.struct(a.alias("a"), b.alias("b"))),
        )
    )


def follower_overlap(edges: DataFrame, top: int = 100) -> DataFrame:
    """``(a, b, shared)``: how many accounts follow both, for each pair of the ``top`` most-followed accounts.

    Followers of the same selection of top accounts are counted together
    before pairs are formed, so the pairs grow with the number of different
    selections and not with the number of followers.
    """
    pairs = distinct_pairs(edges, drop_self_loops=True)
    most = pairs.groupBy("dst").agg(F.count(F.lit(1)).alias("n")).orderBy(F.col("n").desc(), "dst").limit(top).select("dst")
    selections = (
        pairs.join(F.broadcast(most), "dst")
        .groupBy("src").agg(F.sort_array(F.collect_list("dst")).alias("followed"))
        .groupBy("followed").agg(F.count(F.lit(1)).alias("n"))
    )
    # Followed by nobody together, so that pairs without a shared follower appear too.
    everyone = most.agg(F.sort_array(F.collect_list("dst")).alias("followed")).withColumn("n", F.lit(0).cast("long"))
    return (
        selections.unionByName(everyone)
        .select("n", F.inline(_pairs_within(F.col("followed"))))
        .groupBy("a", "b").agg(F.sum("n").alias("shared"))
    )


def joint_audience(edges: DataFrame, picks: int = 20, work_dir: str | None = None) -> DataFrame:
    """``(place, vertex, new_followers, reached)``: accounts chosen one by one for the most followers not yet reached.

    After each pick the followers it reached leave the table with all their
    follows, so every round reads less than the one before.
    """
    spark = edges.sparkSession
    work_dir = work_dir or new_job_dir(spark, "joint_audience")
    left = _written(distinct_pairs(edges, drop_self_loops=True), f"{work_dir}/left-00")
    chosen, reached = [], 0
    for place in range(1, picks + 1):
        gains = left.groupBy("dst").agg(F.count(F.lit(1)).alias("n"))
        best = gains.orderBy(F.col("n").desc(), "dst").first()
        if best is None:
            break
        reached += best["n"]
        chosen.append((place, best["dst"], best["n"], reached))
        if place < picks:
            covered = left.where(F.col("dst") == best["dst"]).select("src")
            left = _written(left.join(covered, "src", "left_anti").select("src", "dst"), f"{work_dir}/left-{place:02d}")
            fs.delete_own(spark, f"{work_dir}/left-{place - 1:02d}")
    return spark.createDataFrame(chosen, "place INT, vertex STRING, new_followers BIGINT, reached BIGINT")


def reach_by_hops(edges: DataFrame, seeds: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(seed, hops, accounts)``: how many accounts are that many follows away from each of ``seeds (seed)``.

    One round per hop, for all seeds at once; an account is kept at its first
    hop only.
    """
    spark = edges.sparkSession
    work_dir = work_dir or new_job_dir(spark, "reach_by_hops")
    links = _written(distinct_pairs(edges, drop_self_loops=True), f"{work_dir}/links")
    start = seeds.where(F.col("seed").isNotNull()).distinct()
    frontier = _written(start.select("seed", F.col("seed").alias("vertex"), F.lit(0).alias("hops")), f"{work_dir}/hops/0")
    seen, hops = frontier, 0
    while not frontier.isEmpty():
        hops += 1
        nearer = frontier.select("seed", F.col("vertex").alias("dst"))
        found = links.join(nearer, "dst").select("seed", F.col("src").alias("vertex")).distinct()
        fresh = found.join(seen, ["seed", "vertex"], "left_anti").withColumn("hops", F.lit(hops))
        frontier = _written(fresh, f"{work_dir}/hops/{hops}")
        # All hops so far in one scan, so that the plan does not grow with their number.
        seen = spark.read.schema(fresh.schema).option("recursiveFileLookup", True).parquet(f"{work_dir}/hops")
    return seen.where("hops > 0").groupBy("seed", "hops").agg(F.count(F.lit(1)).alias("accounts"))


def rank_sources(edges: DataFrame, ranks: DataFrame, top: int = 100, n: int = 10, damping: float = 0.85) -> DataFrame:
    """``(vertex, place, follower, share)``: the followers that pass most rank to each of the ``top`` ranked accounts."""
    leaders = ranks.orderBy(F.col("rank").desc(), "vertex").limit(top).select(F.col("vertex").alias("dst"))
    into = edges.join(F.broadcast(leaders), "dst").groupBy("dst", "src").agg(F.count(F.lit(1)).alias("n"))
    out = edges.groupBy("src").agg(F.count(F.lit(1)).alias("out_degree"))
    senders = out.join(ranks.withColumnRenamed("vertex", "src"), "src")
    shares = into.join(senders, "src").select(
        F.col("dst").alias("vertex"), F.col("src").alias("follower"), (damping * F.col("rank") * F.col("n") / F.col("out_degree")).alias("share")
    )
    # Equal shares can differ in their last bits, by the order of summation.
    order = [F.round("share", 12).desc(), F.col("follower").asc()]
    placed = top_k_per_group(shares, ["vertex"], order, n, key="follower")
    return placed.select("vertex", F.col("place").cast("int"), "follower", "share")


def hubs_and_authorities(edges: DataFrame, tolerance: float = 1e-6, max_rounds: int = 200, work_dir: str | None = None) -> DataFrame:
    """``(vertex, hub, authority)``, each scaled to a largest score of 1; every edge counts.

    A good authority is followed by good hubs, and a good hub follows good
    authorities.  Raises :class:`ConvergenceError` if scores still change by
    ``tolerance`` or more after ``max_rounds``.
    """
    spark = edges.sparkSession
    work_dir = f"{work_dir or new_job_dir(spark, 'hubs')}/{uuid.uuid4().hex[:8]}"
    # Links lie in buckets by follower and again by the account followed, so that only sums are shuffled.
    forward = prepare_graph(edges, shares=False)
    backward = prepare_graph(edges.select(F.col("src").alias("dst"), F.col("dst").alias("src")), partitions=forward.buckets, shares=False)
    engine, tables = forward.engine, []

    def save(how: Callable[..., str], scores: DataFrame, name: str) -> None:
        tables.append((how(scores, "id", forward.buckets, f"{work_dir}/{name}"), f"{work_dir}/{name}"))
        if len(tables) > 2:
            drop(*tables.pop(0))

    def drop(table: str, path: str) -> None:
        engine.sql(f"DROP TABLE {table}")
        fs.delete_own(spark, path)

    def scored(scores: DataFrame, graph: RankGraph, giver: str, taker: str, name: str) -> tuple[DataFrame, float]:
        """``scores`` with new ones for ``taker``, scaled by the largest, and their largest change."""
        given = sums_received(scores.where(f"{giver} != 0").selectExpr("id AS src", f"{giver} AS sent_0"), graph, {0: 0})
        merged = scores.join(given, scores["id"] == given["dst"], "left")
        raw = merged.selectExpr("id", giver, f"{taker} AS old", f"coalesce(received_0, 0D) AS {taker}")
        seen = Observation()
        save(save_in_order, raw.observe(seen, F.max(taker).alias("largest")), name)
        scaled = engine.table(tables[-1][0]).selectExpr("id", giver, "old", f"{taker} / {seen.get['largest'] or 1.0!r}D AS {taker}")
        return scaled, scaled.agg(F.max(F.abs(F.col(taker) - F.col("old")))).first()[0] or 0.0

    start = forward.vertices.selectExpr("id", "IF(source_in != 0, 1D, 0D) AS hub", "0D AS authority")
    save(save_in_buckets, start.repartition(forward.buckets, "id"), "start")
    scores = engine.table(tables[-1][0])
    for k in range(1, max_rounds + 1):
        scores, a_change = scored(scores, forward, "hub", "authority", f"authorities-{k}")
        scores, h_change = scored(scores, backward, "authority", "hub", f"hubs-{k}")
        if max(a_change, h_change) < tolerance:
            scores = _written(scores.select("id", "hub", "authority"), f"{work_dir}/last")
            break
    else:
        raise ConvergenceError(f"hub and authority scores did not converge within {max_rounds} rounds")
    last = spark.read.schema(scores.schema).parquet(f"{work_dir}/last")
    result = _written(forward.vertices.join(last, "id").select("vertex", "hub", "authority"), f"{work_dir}/scores")
    for table in tables:
        drop(*table)
    forward.release()
    backward.release()
    return result
