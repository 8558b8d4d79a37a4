"""The ranking commands on text folders: each reads the folder that an earlier one wrote.

``init`` turns edge-list text into a rank state, ``iterate`` computes the next
state from a state, ``diff`` compares two states, ``finish`` turns a state into
a sorted ranking, and ``composite`` does it all until the ranks converge.
``composite`` can leave its last two states as text, from which ``go_on``
continues under a stricter tolerance.

Every command writes its result as text in ``num_files`` files to ``out`` and
malformed input lines, with their file and line number, to ``out/_quarantine``,
which Spark skips when it reads ``out`` as text.  An output folder that holds the command's
input is refused before anything is written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import state as ST
from rankflow.operators.compare import clean_ranks, max_rank_delta, rank_deltas
from rankflow.operators.engine import RankConfig, RankingJob, RunOutcome, converged_job
from rankflow.sources import fs
from rankflow.sources.sinks import OutputHoldsInputError, write_rank_state, write_ranking
from rankflow.sources.text import (
    PLACE, ParsedEdgeLines, ParsedStateLines, parse_edge_lines, parse_state_lines, read_ranks, read_text_lines, with_line_numbers,
)


def _refuse(spark: SparkSession, out: str, *inputs: str) -> None:
    target = fs.qualify(spark, out)
    for path in inputs:
        source = fs.qualify(spark, path)
        if f"{source}/".startswith(f"{target}/"):
            raise OutputHoldsInputError(f"refusing to write to {out}: it holds the command's input {path}")


def _quarantine(parsed: ParsedEdgeLines | ParsedStateLines) -> DataFrame:
    return with_line_numbers(parsed.quarantine(), parsed.lines)


def _write_quarantine(bad: DataFrame, out: str) -> None:
    bad.write.mode("overwrite").parquet(f"{out}/_quarantine")


def _edges(spark: SparkSession, path: str) -> ParsedEdgeLines:
    return parse_edge_lines(read_text_lines(spark, path), keys=PLACE)


def _state(spark: SparkSession, path: str) -> ParsedStateLines:
    return parse_state_lines(read_text_lines(spark, path), keys=PLACE)


def init(spark: SparkSession, edges: str, out: str, num_files: int) -> None:
    """Edge-list text to the starting state: rank 1 for each vertex with an out-edge."""
    _refuse(spark, out, edges)
    parsed = _edges(spark, edges)
    write_rank_state(ST.init_ranks(parsed.edges()), out, num_files)
    _write_quarantine(_quarantine(parsed), out)


def iterate(spark: SparkSession, state: str, out: str, num_files: int) -> None:
    """One ranking round: a state to the next state."""
    _refuse(spark, out, state)
    parsed = _state(spark, state)
    write_rank_state(ST.rank_step_with_neighbors(parsed.good()), out, num_files)
    _write_quarantine(_quarantine(parsed), out)


def diff(spark: SparkSession, before: str, after: str, out: str) -> None:
    """The vertex whose rank changed most between two states, and by how much, as one line in one file."""
    _refuse(spark, out, before, after)
    old, new = _state(spark, before), _state(spark, after)
    changes = rank_deltas(clean_ranks(old.good()), clean_ranks(new.good()))
    write_ranking(max_rank_delta(changes), out, num_files=1, value_col="delta")
    _write_quarantine(_quarantine(old).unionByName(_quarantine(new)), out)


def finish(spark: SparkSession, state: str, out: str, num_files: int) -> None:
    """A state to its ranking, sorted over all files: highest rank first, then by vertex."""
    _refuse(spark, out, state)
    parsed = _state(spark, state)
    write_ranking(parsed.good().select("vertex", "rank"), out, num_files)
    _write_quarantine(_quarantine(parsed), out)


def _finish_job(job: RankingJob, neighbors: DataFrame, out: str, states: str | None, num_files: int) -> RunOutcome:
    """Write the ranking of a finished job and, if asked for, its last two rounds as ``states/round-NNN``."""
    ranks, outcome = job.ranks(0), job.outcomes[0]
    if states:
        empty = F.array().cast("array<string>")
        for k in (outcome.stop_round - 1, outcome.stop_round):
            state = job.read_round(k, [0]).join(neighbors, "vertex", "left")
            write_rank_state(state.select("vertex", "rank", F.coalesce("neighbors", empty).alias("neighbors")), f"{states}/round-{k:03d}", num_files)
    write_ranking(ranks, out, num_files)
    return outcome


def composite(
    spark: SparkSession, edges: str, out: str, num_files: int, config: RankConfig = RankConfig(), states: str | None = None
) -> RunOutcome:
    """Edge-list text to the converged, sorted ranking; returns where the run stopped.

    With ``states``, the last two states stay there as text folders named after
    their rounds.  A run that was stopped goes on from what it left there when
    it is started again.
    """
    _refuse(spark, out, edges)
    if states:
        _refuse(spark, states, edges)
    parsed = _edges(spark, edges)
    pairs = parsed.edges().select("src", "dst")
    job = converged_job(pairs, config, work_dir=states and f"{states}/_rounds", resume=bool(states))
    outcome = _finish_job(job, ST.init_ranks(pairs).select("vertex", "neighbors"), out, states, num_files)
    _write_quarantine(_quarantine(parsed), out)
    return outcome


def last_states(spark: SparkSession, states: str) -> list[tuple[int, str]]:
    """Round and folder of each state that ``composite`` or ``go_on`` left in ``states``, the latest last."""
    return sorted((int(n[6:]), f"{states}/{n}") for n in fs.list_children(spark, states) if n.startswith("round-"))


def go_on(spark: SparkSession, states: str, out: str, new_states: str, num_files: int, config: RankConfig = RankConfig(tolerance=0.00001)) -> RunOutcome:
    """Continue from the latest state in ``states`` until ``config`` is met; writes what ``composite`` writes.

    The ranks are those of one uninterrupted run.
    """
    round_, latest = last_states(spark, states)[-1]
    _refuse(spark, out, latest)
    _refuse(spark, new_states, latest)
    parsed = _state(spark, latest)
    good = parsed.good()
    graph = ST.graph_from_state(good)
    job = ST.start_after_state(good, graph, config, round_, work_dir=f"{new_states}/_rounds")
    job.run()
    graph.release()
    # A run that stops at once has one round of its own; the one before it is the state it began with.
    outcome = _finish_job(job, ST.merged_adjacency(good), out, new_states if job.outcomes[0].stop_round > round_ + 1 else None, num_files)
    _write_quarantine(_quarantine(parsed), out)
    return outcome


def command_chain(spark: SparkSession, edges: str, out: str, rounds: int = 12, num_files: int = 8) -> DataFrame:
    """``init``, ``rounds`` times ``iterate``, ``diff`` of the last two states and ``finish``.

    The states are at ``out/state-NN``, the largest change of the last round at
    ``out/change`` and the ranking at ``out/ranking``, from where it is read back.
    """
    outputs = [f"{out}/state-{k:02d}" for k in range(rounds + 1)] + [f"{out}/change", f"{out}/ranking"]
    for path in outputs:
        _refuse(spark, path, edges)
    init(spark, edges, outputs[0], num_files)
    for k in range(rounds):
        iterate(spark, outputs[k], outputs[k + 1], num_files)
    diff(spark, outputs[rounds - 1], outputs[rounds], outputs[-2])
    finish(spark, outputs[rounds], outputs[-1], num_files)
    return read_ranks(spark, outputs[-1])
