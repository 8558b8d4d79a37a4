import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from brute import brute_rank
from rankflow.operators import components
from rankflow.operators.components import component_links, weakly_connected_components
from rankflow.operators.ordering import with_global_position
from rankflow.operators.topk import top_k_per_group
from rankflow.plans import approx, bots
from rankflow.sources import tables


def brute_components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in parent}


def test_components_match_union_find(spark, scratch):
    rng = random.Random(3)
    ids = [f"{i:03d}" for i in range(60)] + ["07", " 7", "7"]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(45)] + [("solo", "solo")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r["vertex"]: r["component"] for r in weakly_connected_components(df, f"{scratch}/wcc").collect()}
    want = brute_components(edges)
    assert got == want


def test_components_with_a_hub_and_nulls(spark, scratch):
    edges = [("hub", f"x{i}") for i in range(40)] + [("a", "b"), ("c", "a"), ("c", "a")]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    got = {r["vertex"]: r["component"] for r in weakly_connected_components(df, f"{scratch}/wcc").collect()}
    assert got == brute_components(edges)


def test_components_are_searched_over_numbers_and_named_by_their_smallest_vertex(spark, scratch, monkeypatch):
    search, types = components.component_links, []
    monkeypatch.setattr(components, "component_links", lambda links, *args: types.extend(t for _, t in links.dtypes) or search(links, *args))
    df = spark.createDataFrame([("b", "c"), ("c", "a10"), ("a9", "a9"), ("x", None), (None, "y")], "src STRING, dst STRING")
    got = {r["vertex"]: r["component"] for r in weakly_connected_components(df, f"{scratch}/wcc").collect()}
    assert got == {"a10": "a10", "b": "a10", "c": "a10", "a9": "a9", "x": "x", "y": "y", None: None}
    assert types == ["bigint", "bigint"]


def test_a_long_chain_settles_in_few_rounds(spark, scratch):
    ids = list(range(100_000))
    random.Random(1).shuffle(ids)
    chain = spark.createDataFrame(list(zip(ids[:-1], ids[1:])), "a LONG, b LONG")
    linked, rounds = component_links(chain, f"{scratch}/chain")
    assert rounds < 40
    assert linked.count() == 99_999
    assert [r["component"] for r in linked.select("component").distinct().collect()] == [0]


def test_links_without_two_ends_connect_nothing(spark, scratch):
    rows = [("a", None), (None, "b"), ("c", "c")]
    linked, _ = component_links(spark.createDataFrame(rows, "a STRING, b STRING"), f"{scratch}/odd")
    assert linked.count() == 0


def test_global_position_and_running_sum(spark):
    rows = [(f"v{i}", float(i % 5)) for i in range(200)]
    df = spark.createDataFrame(rows, "vertex STRING, rank DOUBLE")
    placed = with_global_position(df, [F.col("rank").desc(), F.col("vertex").asc()], "place", "rank", "upto", partitions=7)
    got = sorted((r["place"], r["vertex"], r["upto"]) for r in placed.collect())
    order = sorted(rows, key=lambda t: (-t[1], t[0]))
    running, want = 0.0, []
    for i, (v, r) in enumerate(order):
        running += r
        want.append((i + 1, v, running))
    assert [(p, v) for p, v, _ in got] == [(p, v) for p, v, _ in want]
    assert [u for _, _, u in got] == pytest.approx([u for _, _, u in want])


def test_top_k_per_group_with_one_huge_group(spark):
    rows = [("big", f"v{i:04d}", float(i % 97)) for i in range(2000)] + [("small", "s1", 1.0), ("small", "s2", 1.0)]
    df = spark.createDataFrame(rows, "country STRING, vertex STRING, rank DOUBLE")
    got = top_k_per_group(df, ["country"], [F.col("rank").desc(), F.col("vertex").asc()], 10, buckets=8).collect()
    big = sorted((r["place"], r["vertex"]) for r in got if r["country"] == "big")
    want = sorted((r for r in rows if r[0] == "big"), key=lambda t: (-t[2], t[1]))[:10]
    assert [v for _, v in big] == [t[1] for t in want]
    assert sorted((r["place"], r["vertex"]) for r in got if r["country"] == "small") == [(1, "s1"), (2, "s2")]


def t(day, sec=0):
    return dt.datetime(2026, 1, day, 0, 0, sec)


def test_approx_rank_close_to_exact(spark, data_dir):
    from rankflow.plans.follow_graph import follow_graph_ranks

    tables = os.path.join(data_dir, "sf0.01")
    exact = {r["vertex"]: r["rank"] for r in follow_graph_ranks(spark, tables)[0].collect()}
    est = {r["vertex"]: r["rank"] for r in approx.approx_follow_graph_rank(spark, tables).collect()}
    assert set(est) == set(exact)
    big = [v for v, r in exact.items() if r >= 1.0]
    close = sum(1 for v in big if abs(est[v] - exact[v]) <= 0.1 * exact[v])
    assert close >= 0.99 * len(big)

    def top(d):
        return set(sorted(d, key=lambda v: (-d[v], v))[:100])

    assert len(top(est) & top(exact)) >= 90


def test_approx_distinct_followers_error(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.01")
    est = {r["vertex"]: r["distinct_followers"] for r in approx.approx_distinct_followers(spark, tables).collect()}
    edges = spark.read.parquet(f"{tables}/follow_edges.parquet").where("src IS NOT NULL AND dst IS NOT NULL")
    exact = {r["dst"]: r["n"] for r in edges.groupBy("dst").agg(F.count_distinct("src").alias("n")).collect()}
    assert set(est) == set(exact)
    within = sum(1 for v, n in exact.items() if abs(est[v] - n) <= max(2, 0.05 * n))
    assert within >= 0.999 * len(exact)
    assert all(abs(est[v] - n) <= max(3, 0.10 * n) for v, n in exact.items())


def test_bot_classifier_held_out_auc(spark, data_dir):
    tables = os.path.join(data_dir, "sf0.1")
    features = bots.account_features(spark, tables).persist()
    model = bots.train(features)
    assert bots.held_out_auc(model, features) >= 0.80
    scores = bots.score(model, features)
    assert scores.count() == spark.read.parquet(f"{tables}/accounts.parquet").count()
    assert scores.where((F.col("bot_score") < 0) | (F.col("bot_score") > 1)).count() == 0
    features.unpersist()


def test_personalized_matches_brute_force(spark, scratch):
    from rankflow.operators.engine import RankConfig, RankingJob, prepare_graph

    rng = random.Random(9)
    ids = [f"v{i}" for i in range(10)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(35)]
    graph = prepare_graph(spark.createDataFrame(edges, "src STRING, dst STRING"))
    job = RankingJob(graph, {8: RankConfig(seeds=("v1", "missing"))}, f"{scratch}/run").start()
    outcome = job.run()[8]
    want, stop = brute_rank(edges, seeds={"v1", "missing"})
    assert outcome.stop_round == stop
    got = {r["vertex"]: r["rank"] for r in job.ranks(8).collect()}
    assert got == pytest.approx(want, abs=1e-9)


def test_more_order_lines_make_more_tasks(spark, scratch, monkeypatch):
    monkeypatch.setattr(tables, "LINES_PER_TASK", 10)
    spark.range(100).selectExpr("id AS o_orderkey", "id % 5 AS o_custkey").write.parquet(f"{scratch}/orders.parquet")
    spark.range(400).selectExpr("id % 100 AS l_orderkey", "id % 3 AS l_suppkey").write.parquet(f"{scratch}/lineitem.parquet")
    edges = tables.customer_supplier_edges(spark, scratch)
    assert edges.rdd.getNumPartitions() == 40
    want = {}
    for i in range(400):
        pair = (f"c{i % 100 % 5}", f"s{i % 3}")
        want[pair] = want.get(pair, 0) + 1
    assert {(r["src"], r["dst"]): r["mult"] for r in edges.collect()} == want
