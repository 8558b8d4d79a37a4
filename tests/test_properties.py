import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rankflow.operators.engine import RankConfig, RankingJob, prepare_graph, rank_to_convergence

IDS = ["a", "b", "c", "d", "e", "0", "00", " a"]  # includes ids that differ only by zeros or spaces
edge_lists = st.lists(st.tuples(st.sampled_from(IDS), st.sampled_from(IDS)), min_size=1, max_size=25)


@settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(edges=edge_lists)
def test_rank_sum_law(spark, tmp_path_factory, edges):
    """sum(r') = 0.15 * V + 0.85 * sum(r over vertices with out-edges), and every rank >= 0.15."""
    work = str(tmp_path_factory.mktemp("law"))
    graph = prepare_graph(spark.createDataFrame(edges, "src STRING, dst STRING"))
    job = RankingJob(graph, {0: RankConfig.fixed(3)}, work).start()
    for _ in range(3):
        job.step()
    senders = {s for s, _ in edges}
    vertices = {v for e in edges for v in e}
    before = {r["vertex"]: r["rank"] for r in job.read_round(2).collect()}
    after = {r["vertex"]: r["rank"] for r in job.read_round(3).collect()}
    assert set(after) == vertices
    expected = 0.15 * len(vertices) + 0.85 * sum(before[v] for v in senders)
    assert sum(after.values()) == pytest.approx(expected)
    assert min(after.values()) >= 0.15 - 1e-12
    graph.release()


def test_row_order_and_partitioning_do_not_matter(spark, scratch):
    rng = random.Random(17)
    edges = [(rng.choice(IDS), rng.choice(IDS)) for _ in range(60)]
    df = spark.createDataFrame(edges, "src STRING, dst STRING")
    a, _ = rank_to_convergence(df, work_dir=f"{scratch}/a")
    shuffled = df.orderBy(F.rand(3)).repartition(5)
    b, _ = rank_to_convergence(shuffled, work_dir=f"{scratch}/b")
    ra = {r["vertex"]: r["rank"] for r in a.collect()}
    rb = {r["vertex"]: r["rank"] for r in b.collect()}
    assert ra.keys() == rb.keys()
    assert all(ra[v] == pytest.approx(rb[v], abs=1e-12) for v in ra)


def test_plan_depth_does_not_grow_with_rounds(spark, scratch):
    rng = random.Random(5)
    edges = [(rng.choice(IDS), rng.choice(IDS)) for _ in range(30)]
    graph = prepare_graph(spark.createDataFrame(edges, "src STRING, dst STRING"))
    job = RankingJob(graph, {0: RankConfig.fixed(13)}, f"{scratch}/run").start()
    sizes = []
    job.step()
    for _ in range(11):
        job.step()
        nxt = job.next_round()
        sizes.append(len(nxt._jdf.queryExecution().optimizedPlan().toString().splitlines()))
    assert len(set(sizes)) == 1
