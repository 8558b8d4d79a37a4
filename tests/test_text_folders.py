import pytest

from brute import brute_rank
from rankflow.operators.engine import ConvergenceError, RankConfig
from rankflow.plans import text_folders as T
from rankflow.sources import fs
from rankflow.sources.sinks import OutputHoldsInputError
from rankflow.sources.text import read_ranks

# Made up for the test: edge-list lines, one of them malformed and one blank.
LINES = ["1 2", "2 3\t3 1", "  1 3 ", "", "4 1 4 4", "5 6 7", "1 2"]
EDGES = [("1", "2"), ("2", "3"), ("3", "1"), ("1", "3"), ("4", "1"), ("4", "4"), ("1", "2")]


@pytest.fixture()
def edges(spark, scratch):
    spark.createDataFrame([(x,) for x in LINES], "value STRING").repartition(2).write.text(f"{scratch}/edges")
    return f"{scratch}/edges"


def test_commands_chain_through_text_folders(spark, scratch, edges):
    ranks = {r["vertex"]: r["rank"] for r in T.command_chain(spark, edges, f"{scratch}/run", rounds=4, num_files=3).collect()}
    want, before = brute_rank(EDGES, fixed=4)[0], brute_rank(EDGES, fixed=3)[0]
    assert ranks == {v: pytest.approx(r, abs=1e-12) for v, r in want.items()}
    vertex, change = spark.read.text(f"{scratch}/run/change").first()["value"].split("\t")
    assert (vertex, float(change)) == (max(want, key=lambda v: abs(want[v] - before[v])), pytest.approx(max(abs(want[v] - before[v]) for v in want)))
    assert [r["line"] for r in spark.read.parquet(f"{scratch}/run/state-00/_quarantine").collect()] == ["5 6 7"]
    assert len(fs.list_files(spark, f"{scratch}/run/state-04")) == 3
    assert len(fs.list_files(spark, f"{scratch}/run/change")) == 1


def test_composite_on_a_text_folder(spark, scratch, edges):
    outcome = T.composite(spark, edges, f"{scratch}/ranking", num_files=2)
    want, stop = brute_rank(EDGES)
    assert outcome.stop_round == stop
    assert {r["vertex"]: r["rank"] for r in read_ranks(spark, f"{scratch}/ranking").collect()} == {v: pytest.approx(r) for v, r in want.items()}


def test_going_on_from_the_last_two_states_equals_one_run(spark, scratch, edges):
    first = T.composite(spark, edges, f"{scratch}/ranking", num_files=2, states=f"{scratch}/states")
    (k, before), (last, after) = T.last_states(spark, f"{scratch}/states")
    assert (k, last) == (first.stop_round - 1, first.stop_round)
    T.diff(spark, before, after, f"{scratch}/change")
    assert float(spark.read.text(f"{scratch}/change").first()["value"].split("\t")[1]) == pytest.approx(first.max_change)
    settled = T.go_on(spark, f"{scratch}/states", f"{scratch}/settled", f"{scratch}/later", num_files=2)
    want, stop = brute_rank(EDGES, tolerance=0.00001)
    assert settled.stop_round == stop > last
    assert {r["vertex"]: r["rank"] for r in read_ranks(spark, f"{scratch}/settled").collect()} == {v: pytest.approx(r) for v, r in want.items()}


def test_a_stopped_composite_run_resumes_from_its_folder(spark, scratch, edges):
    with pytest.raises(ConvergenceError):
        T.composite(spark, edges, f"{scratch}/ranking", 1, RankConfig(max_rounds=4), states=f"{scratch}/states")
    outcome = T.composite(spark, edges, f"{scratch}/ranking", 1, states=f"{scratch}/states")
    want, stop = brute_rank(EDGES)
    assert outcome.stop_round == stop and [k for k, *_ in outcome.trace] == list(range(2, stop + 1, 2))
    assert {r["vertex"]: r["rank"] for r in read_ranks(spark, f"{scratch}/ranking").collect()} == {v: pytest.approx(r) for v, r in want.items()}


def test_commands_refuse_to_write_over_their_input(spark, scratch, edges):
    commands = [
        lambda out: T.init(spark, edges, out, 1), lambda out: T.iterate(spark, edges, out, 1), lambda out: T.finish(spark, edges, out, 1),
        lambda out: T.diff(spark, f"{scratch}/other", edges, out), lambda out: T.composite(spark, edges, out, 1),
    ]
    for command in commands:
        for out in (edges, scratch):
            with pytest.raises(OutputHoldsInputError):
                command(out)
    assert spark.read.text(edges).count() == len(LINES)
