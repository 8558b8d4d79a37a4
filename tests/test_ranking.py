import random
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from brute import brute_rank
from rankflow.operators import engine
from rankflow.operators import state as ST
from rankflow.operators.engine import (
    ConvergenceError,
    RankConfig,
    RankingJob,
    prepare_graph,
    rank_to_convergence,
)

# A five-vertex sample graph (a dangling vertex, cycles, a tie) and its ranks at round 12.
SAMPLE = [("1", "2"), ("1", "3"), ("2", "4"), ("3", "1"), ("3", "4"), ("3", "5"), ("5", "1"), ("5", "4")]
SAMPLE_RANKS = {"4": 0.5785663, "1": 0.33125407, "3": 0.29083967, "2": 0.29083967, "5": 0.23243742}
SAMPLE_TRACE = [0.7225, 0.181252170, 0.027937001, 0.005992268, 0.001512763, 0.000350604]


def edges_df(spark, edges):
    return spark.createDataFrame(edges, "src STRING, dst STRING")


def as_dict(df):
    return {r["vertex"]: r["rank"] for r in df.collect()}


def test_sample_graph(spark, scratch):
    ranks, outcome = rank_to_convergence(edges_df(spark, SAMPLE), work_dir=f"{scratch}/run")
    got = as_dict(ranks)
    assert set(got) == set(SAMPLE_RANKS)
    for v, r in SAMPLE_RANKS.items():
        assert got[v] == pytest.approx(r, abs=1e-6)
    assert outcome.stop_round == 12
    assert [round(c, 6) for _, c, _ in outcome.trace] == [round(c, 6) for c in SAMPLE_TRACE]
    assert all(v == "4" for _, _, v in outcome.trace)


@pytest.mark.parametrize(
    "edges, stop, expected",
    [
        ([("a", "b")], 4, {"a": 0.15, "b": 0.2775}),
        ([("a", "b"), ("b", "c"), ("c", "a")], 2, {"a": 1.0, "b": 1.0, "c": 1.0}),
        ([("a", "b"), ("b", "c")], 4, {"a": 0.15, "b": 0.2775, "c": 0.385875}),
        ([("a", "b"), ("a", "b"), ("a", "c")], 4, {"a": 0.15, "b": 0.235, "c": 0.1925}),
        ([("a", "a"), ("a", "b")], 10, {"a": 0.261011671, "b": 0.261011671}),
        ([("a", "h"), ("b", "h"), ("c", "h")], 4, {"a": 0.15, "b": 0.15, "c": 0.15, "h": 0.5325}),
        ([("a", "b"), ("b", "a"), ("c", "d")], 4, {"a": 1.0, "b": 1.0, "c": 0.15, "d": 0.2775}),
        ([("1", "x"), ("01", "x"), ("x", "1")], 44, {"01": 0.15, "1": 1.390900854, "x": 1.459099146}),
    ],
    ids=["single", "cycle", "chain", "duplicate", "self-loop", "star", "components", "string-ids"],
)
def test_graph_shapes(spark, scratch, edges, stop, expected):
    ranks, outcome = rank_to_convergence(edges_df(spark, edges), work_dir=f"{scratch}/run")
    got = as_dict(ranks)
    assert outcome.stop_round == stop
    assert set(got) == set(expected)
    for v, r in expected.items():
        assert got[v] == pytest.approx(r, abs=1e-6)


def test_round_limit_raises(spark, scratch):
    edges = edges_df(spark, [("1", "x"), ("01", "x"), ("x", "1")])
    with pytest.raises(ConvergenceError):
        rank_to_convergence(edges, RankConfig(max_rounds=10), work_dir=f"{scratch}/run")


def test_empty_graph(spark, scratch):
    ranks, outcome = rank_to_convergence(edges_df(spark, []), work_dir=f"{scratch}/run")
    assert ranks.count() == 0
    assert outcome.stop_round == 2


def random_graph(seed, n_vertices=12, n_edges=40):
    rng = random.Random(seed)
    ids = [f"v{i}" for i in range(n_vertices)] + ["0", "00", " 0"]  # ids that differ only in text
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(n_edges)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_matches_brute_force(spark, scratch, seed):
    edges = random_graph(seed)
    want, stop = brute_rank(edges)
    ranks, outcome = rank_to_convergence(edges_df(spark, edges), work_dir=f"{scratch}/run")
    got = as_dict(ranks)
    assert outcome.stop_round == stop
    assert set(got) == set(want)
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)
        assert got[v] >= 0.15 - 1e-12


def test_salted_hot_sources_give_same_ranks(spark, scratch):
    edges = random_graph(7, n_vertices=30, n_edges=300) + [("hub", f"v{i}") for i in range(30)] * 3
    plain, _ = rank_to_convergence(edges_df(spark, edges), work_dir=f"{scratch}/a")
    salted, _ = rank_to_convergence(edges_df(spark, edges), work_dir=f"{scratch}/b", max_links_per_key=4)
    a, b = as_dict(plain), as_dict(salted)
    assert set(a) == set(b)
    for v in a:
        assert a[v] == pytest.approx(b[v], abs=1e-12)


def test_multiple_configs_in_one_job(spark, scratch):
    edges = random_graph(11)
    configs = {
        1: RankConfig(),
        2: RankConfig(damping=0.5, tolerance=0.01),
        3: RankConfig(check_every=1, initial_rank=0.5),
        4: RankConfig(seeds=("v1", "v2")),
    }
    graph = prepare_graph(edges_df(spark, edges))
    job = RankingJob(graph, configs, f"{scratch}/run").start()
    outcomes = job.run()
    for run, c in configs.items():
        want, stop = brute_rank(
            edges, c.damping, c.tolerance, c.check_every, c.initial_rank, seeds=set(c.seeds) if c.seeds else None
        )
        assert outcomes[run].stop_round == stop
        got = as_dict(job.ranks(run))
        for v in want:
            assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_eight_configs_in_one_job_share_their_rounds(spark, scratch):
    """A condition for each run once kept the optimizer busy for minutes."""
    edges = random_graph(12)
    configs = {i: RankConfig(damping=0.5 + i / 20, tolerance=0.01) for i in range(7)} | {7: RankConfig(damping=0.5, tolerance=0.0001, check_every=1)}
    job = RankingJob(prepare_graph(edges_df(spark, edges)), configs, f"{scratch}/run").start()
    assert job.column[7] == job.column[0] and len(set(job.column.values())) == 7
    outcomes = job.run()
    got = {}
    for r in job.all_ranks().collect():
        got.setdefault(r["run"], {})[r["vertex"]] = r["rank"]
    for run, c in configs.items():
        want, stop = brute_rank(edges, c.damping, c.tolerance, c.check_every)
        assert outcomes[run].stop_round == stop and got[run] == pytest.approx(want, abs=1e-9)


def test_graphs_prepared_together_are_ranked_in_the_same_rounds(spark, scratch):
    """Each has its own edges, vertices and stopping round, as if it were alone."""
    graphs = random_graph(21) + [("only", "here")], random_graph(22, n_vertices=20) + [("v1", "there")]
    rows = [(s, d, int(g == 0), int(g == 1)) for g, edges in enumerate(graphs) for s, d in edges]
    edges = spark.createDataFrame(rows, "src STRING, dst STRING, one INT, two INT")
    for links_per_key in (1000, 4):
        graph = prepare_graph(edges, mult_col=["one", "two"], max_links_per_key=links_per_key)
        job = RankingJob(graph, {g: RankConfig(graph=g, check_every=1) for g in (0, 1)}, f"{scratch}/{links_per_key}", keep_previous=True).start()
        outcomes = job.run()
        for g, alone in enumerate(graphs):
            want, stop = brute_rank(alone, check_every=1)
            before, _ = brute_rank(alone, fixed=stop - 1)
            members = {r["vertex"] for r in graph.members(g).collect()}
            assert outcomes[g].stop_round == stop and members == set(want)
            for ranks, expected in ((job.ranks(g), want), (job.read_round(stop - 1, [g]), before)):
                assert {v: r for v, r in as_dict(ranks).items() if v in members} == pytest.approx(expected, abs=1e-9)


def test_plain_runs_send_the_same_numbers_once(spark, scratch):
    """However many parameter sets there are, a target gets one sum; a stopped job goes on with it."""
    edges = random_graph(13)
    configs = {1: RankConfig(), 2: RankConfig(damping=0.9, max_rounds=300), 3: RankConfig(initial_rank=0.5), 4: RankConfig.fixed(5, damping=0.5, initial_rank=3.0)}
    graph = prepare_graph(edges_df(spark, edges))
    job = RankingJob(graph, configs, f"{scratch}/run").start()
    for _ in range(3):
        plan = job.next_round()._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("sum(") == 1
        job.step()
    job = RankingJob.resume(graph, f"{scratch}/run")
    outcomes = job.run()
    for run, c in configs.items():
        fixed = c.max_rounds if c.tolerance is None else None
        want, stop = brute_rank(edges, c.damping, c.tolerance, c.check_every, c.initial_rank, c.max_rounds, fixed=fixed)
        assert outcomes[run].stop_round == stop and as_dict(job.ranks(run)) == pytest.approx(want, abs=1e-9)


@pytest.mark.parametrize("links, buckets", [(0, 1), (250_000, 3), (8_000_000, 8), (8_000_001, 16), (35_000_000, 40)])
def test_buckets_keep_every_core_busy(links, buckets):
    """Eighteen buckets on eight cores would take as long as twenty-four, with more memory each."""
    eight_cores = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert engine.bucket_count(eight_cores, links) == buckets


def test_vertices_whose_hashes_meet_get_other_ids(spark, scratch, monkeypatch):
    """With the first salt all names of one length share an id."""
    proper = engine.vertex_id
    monkeypatch.setattr(engine, "vertex_id", lambda name, salt: F.length(name).cast("long") if salt == 0 else proper(name, salt))
    ranks, outcome = rank_to_convergence(edges_df(spark, SAMPLE), work_dir=f"{scratch}/run")
    assert outcome.stop_round == 12 and as_dict(ranks) == pytest.approx(SAMPLE_RANKS, abs=1e-6)


def test_rounds_then_more_rounds_equal_all_rounds(spark, scratch):
    edges = random_graph(5)
    graph = prepare_graph(edges_df(spark, edges))
    job = RankingJob(graph, {0: RankConfig.fixed(3)}, f"{scratch}/run").start()
    job.run()
    resumed = RankingJob.resume(graph, f"{scratch}/run")
    resumed.configs[0] = RankConfig.fixed(7)
    resumed.outcomes[0].stop_round = None
    resumed.run()
    want, _ = brute_rank(edges, fixed=7)
    got = as_dict(resumed.ranks(0))
    for v in want:
        assert got[v] == pytest.approx(want[v], abs=1e-9)


def test_resume_after_stop_reaches_same_result(spark, scratch):
    edges = edges_df(spark, SAMPLE)
    graph = prepare_graph(edges)
    job = RankingJob(graph, {0: RankConfig()}, f"{scratch}/run").start()
    for _ in range(3):
        job.step()
    ranks, outcome = rank_to_convergence(edges, work_dir=f"{scratch}/run", resume=True)
    assert outcome.stop_round == 12
    got = as_dict(ranks)
    for v, r in SAMPLE_RANKS.items():
        assert got[v] == pytest.approx(r, abs=1e-6)


def test_state_round_from_lines(spark):
    # The sample after round 1, with a vertex split over two lines.
    lines = spark.createDataFrame(
        [("1", 1.0, ["2", "3"]), ("3", 1.0, ["1", "4"]), ("3", 1.0, ["5"]), ("5", 1.0, ["1", "4"]), ("2", 1.0, ["4"])],
        "vertex STRING, rank DOUBLE, neighbors ARRAY<STRING>",
    )
    got = {r["vertex"]: (r["rank"], r["neighbors"]) for r in ST.rank_step_with_neighbors(lines).collect()}
    assert got["3"][1] == ["1", "4", "5"]
    assert got["4"][1] == []
    # vertex 4 receives 1/2 (from 3's first line) + 1/2 (from 5) + 1 (from 2)
    assert got["4"][0] == pytest.approx(0.15 + 0.85 * 2.0)
    shares = ST.rank_contributions(lines).groupBy("src").agg(F.sum("share")).collect()
    assert {r[0]: r[1] for r in shares} == {"1": 1.0, "3": 2.0, "5": 1.0, "2": 1.0}


def test_a_round_merges_sorted_buckets_and_shuffles_only_shares(spark, scratch):
    graph = prepare_graph(edges_df(spark, random_graph(3)), partitions=4)
    job = RankingJob(graph, {0: RankConfig()}, f"{scratch}/run").start()
    job.step()
    plan = job.next_round()._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan and "Broadcast" not in plan
    # Links and ranks are read in columns, where they lie.
    assert plan.count("Bucketed: true") == 3 and "ExistingRDD" not in plan
    assert plan.count("Exchange") == 1 and "Exchange hashpartitioning(dst" in plan
    # Neither join builds a table in memory, and only the sums are sorted.
    assert plan.count("SortMergeJoin") == 2 and plan.count("Sort [") == 1


def test_settled_vertices_send_nothing(spark, scratch):
    """On a chain with a cycle at its end, one more vertex settles with every round."""
    chain = [(f"c{i:02}", f"c{i + 1:02}") for i in range(12)] + [("c12", "x"), ("x", "y"), ("y", "x")]
    graph = prepare_graph(edges_df(spark, chain))
    job = RankingJob(graph, {0: RankConfig.fixed(14, initial_rank=2.0)}, f"{scratch}/run").start()
    job.run()
    sending = [job.sending[k] for k in range(1, 15)]
    assert sending == sorted(sending, reverse=True) and sending[-1] <= 3 < sending[0]
    want, _ = brute_rank(chain, initial=2.0, fixed=14)
    assert as_dict(job.ranks(0)) == pytest.approx(want, abs=1e-9)


def test_withheld_changes_stay_within_the_accuracy(spark, scratch):
    edges = random_graph(4, n_vertices=40, n_edges=160)
    want, _ = brute_rank(edges, fixed=25)
    for accuracy in (0.0, 0.05):
        graph = prepare_graph(edges_df(spark, edges))
        config = RankConfig(tolerance=None, max_rounds=25, accuracy=accuracy)
        job = RankingJob(graph, {0: config}, f"{scratch}/{accuracy}").start()
        job.run()
        got = as_dict(job.ranks(0))
        assert sum(abs(got[v] - want[v]) for v in want) <= accuracy + 1e-9
        assert set(got) == set(want)


def test_each_rank_keeps_to_its_relative_accuracy(spark, scratch):
    """Popular and unpopular vertices alike."""
    edges = random_graph(6, n_vertices=60, n_edges=240) + [(f"v{i}", "popular") for i in range(60)] + [("popular", "v1")]
    want, _ = brute_rank(edges, fixed=16)
    for relative in (0.0, 0.02):
        job = RankingJob(prepare_graph(edges_df(spark, edges)), {0: RankConfig(tolerance=None, max_rounds=16, relative=relative)}, f"{scratch}/{relative}").start()
        job.run()
        got = as_dict(job.ranks(0))
        assert set(got) == set(want) and all(abs(got[v] - want[v]) <= (relative + 1e-9) * want[v] for v in want)
        # Small changes were withheld only where that was allowed.
        assert any(abs(got[v] - want[v]) > 1e-6 for v in want) == (relative > 0)


def test_run_ids_beyond_32_bits(spark, scratch):
    graph = prepare_graph(edges_df(spark, SAMPLE))
    job = RankingJob(graph, {3_000_000_000: RankConfig()}, f"{scratch}/run").start()
    job.run()
    assert {r["run"] for r in job.all_ranks().collect()} == {3_000_000_000}


def test_state_operators_chain_to_the_sample_result(spark, scratch):
    edges = edges_df(spark, SAMPLE)
    state = ST.init_ranks(edges)
    degrees = {r["vertex"]: r["out_degree"] for r in ST.state_out_degrees(state).collect()}
    assert degrees == {"1": 2, "2": 1, "3": 3, "5": 2}
    one = ST.update_ranks(state, ST.incoming_rank(ST.rank_contributions(state)))
    got = {r["vertex"]: (r["rank"], r["neighbors"]) for r in one.collect()}
    assert got["4"] == (pytest.approx(0.15 + 0.85 * 11 / 6), [])
    assert got["1"][0] == pytest.approx(0.858333333, abs=1e-9)
    twelve = ST.iterate_ranks(state, 12, work_dir=f"{scratch}/run")
    final = ST.final_ranking(twelve).collect()
    assert [r["vertex"] for r in final] == ["4", "1", "2", "3", "5"]
    for r in final:
        assert r["rank"] == pytest.approx(SAMPLE_RANKS[r["vertex"]], abs=1e-6)


def test_saved_rounds_are_not_taken_for_other_edges_or_parameters(spark, scratch):
    run = f"{scratch}/run"
    first, _ = rank_to_convergence(edges_df(spark, [("a", "b"), ("b", "a")]), work_dir=run, resume=True)
    assert set(as_dict(first)) == {"a", "b"}
    other = edges_df(spark, [("x", "y"), ("y", "z")])
    ranks, _ = rank_to_convergence(other, work_dir=run, resume=True)
    assert set(as_dict(ranks)) == {"x", "y", "z"}
    fresh, _ = rank_to_convergence(other, RankConfig(damping=0.5), work_dir=f"{scratch}/fresh")
    again, _ = rank_to_convergence(other, RankConfig(damping=0.5), work_dir=run, resume=True)
    assert as_dict(again) == pytest.approx(as_dict(fresh))


def test_a_run_at_its_limit_goes_on_under_a_higher_one(spark, scratch):
    edges = edges_df(spark, SAMPLE)
    with pytest.raises(ConvergenceError):
        rank_to_convergence(edges, RankConfig(max_rounds=4), work_dir=f"{scratch}/run", resume=True)
    _, outcome = rank_to_convergence(edges, RankConfig(), work_dir=f"{scratch}/run", resume=True)
    assert outcome.stop_round == 12


def test_edges_are_numbered_in_blocks(spark, scratch, monkeypatch):
    """A task may hold every vertex of the edges it reads, so one large input file must not be one task."""
    monkeypatch.setattr(engine, "EDGE_BLOCK_BYTES", 1 << 16)
    number, blocks = engine.number_vertices, []
    monkeypatch.setattr(engine, "number_vertices", lambda edges, *args: blocks.append(edges.rdd.getNumPartitions()) or number(edges, *args))
    edges = spark.range(60_000, numPartitions=1).selectExpr("sha(string(id)) AS src", "sha(string(id + 1)) AS dst")
    assert prepare_graph(edges).n_links == 60_000 and blocks[0] > 8


def test_rows_are_stored_in_order_whatever_their_order_was(spark, scratch):
    """Merge joins rely on it without sorting again."""
    session = engine.engine_session(spark, 4)
    rows = session.range(1000).selectExpr("(id * 37) % 1000 AS id", "id AS place").repartition(4, "id")
    table = session.table(engine.save_in_order(rows, "id", 4, f"{scratch}/it's a table"))
    joined = table.join(table.selectExpr("id AS other", "place AS there"), F.col("id") == F.col("other"))
    plan = joined._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Sort [" not in plan and "Exchange" not in plan
    assert joined.where("place = there").count() == 1000
