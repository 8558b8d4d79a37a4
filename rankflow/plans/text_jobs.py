"""Jobs over raw edge-list text and saved rank-state text.

These are the command-line style jobs of a ranking deployment: ``init``
(edge text to starting state), ``iter`` (one round on a saved state),
``diff`` (largest change between two saved states), ``finish`` (saved state
to sorted ranking) and ``composite`` (edge text to converged, sorted
ranking), plus parsing, validation and export jobs.  The text arrives as
line tables: ``edge_lines (file, line_no, line)`` and
``state_lines (snapshot, line_no, line)``; malformed lines are quarantined
to the job folder instead of failing the job.
"""

from __future__ import annotations

import json
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import state as ST
from rankflow.operators.compare import max_rank_delta, rank_deltas
from rankflow.operators.engine import RankConfig, rank_to_convergence
from rankflow.sources import fs
from rankflow.sources import tables as S
from rankflow.sources.sinks import OutputHoldsInputError, read_lines_in_order, write_rank_state, write_ranking
from rankflow.sources.text import parse_edge_lines as classify_edge_lines
from rankflow.sources.text import parse_state_lines as classify_state_lines
from rankflow.workspace import new_job_dir, shuffle_partitions

#: Everything that jobs write inside their output folder.
OUTPUTS = (
    "quarantine", "counts", "state", "state_table", "next_state", "next_table", "rounds", "ranking", "ranking_text", "deltas",
    "deltas_table", "max_change",
)


def _out(spark: SparkSession, out_dir: str | None, job: str, tables_dir: str) -> str:
    """The job's output folder; refused, before anything is written, if one of its outputs would replace the tables."""
    if out_dir is None:
        return new_job_dir(spark, job)
    out, tables = out_dir.rstrip("/"), fs.qualify(spark, tables_dir)
    for name in OUTPUTS:
        target = fs.qualify(spark, f"{out}/{name}")
        if tables == target or tables.startswith(target + "/"):
            raise OutputHoldsInputError(f"refusing to overwrite {target}: it holds the job's tables")
    return out


def _files(spark: SparkSession, num_files: int | None) -> int:
    """As many output files as asked for, else as many as the session's shuffle has partitions."""
    return num_files or shuffle_partitions(spark)


def _report(spark: SparkSession, path: str, doc: dict) -> None:
    fs.write_text(spark, path, json.dumps(doc, indent=2))


# -- choosing snapshots ---------------------------------------------------------


def latest_snapshots(lines: DataFrame, n: int = 2) -> list[str]:
    """The ``n`` latest snapshots, latest last (a small aggregate); by the numbers of run and round, then by name."""
    number = lambda part: F.regexp_extract("snapshot", rf"{part}-(\d+)", 1).try_cast("decimal(38,0)").desc_nulls_last()
    names = lines.select("snapshot").distinct().orderBy(number("run"), number("round"), F.desc("snapshot")).limit(n).collect()
    return [row["snapshot"] for row in reversed(names)]


def snapshot_round(snapshot: str | None) -> int:
    """The round number a ``run-X/round-R`` snapshot name carries; 0 if there is no snapshot."""
    if snapshot is None:
        return 0
    match = re.search(r"round-(\d+)$", snapshot)
    if not match:
        raise ValueError(f"snapshot name {snapshot!r} does not end in round-<number>")
    return int(match.group(1))


def _state_of(spark: SparkSession, tables_dir: str, snapshot: str | None):
    """The snapshot asked for, or the latest, and its lines; without any snapshot, no lines."""
    lines = S.state_lines(spark, tables_dir)
    snapshot = snapshot or next(iter(latest_snapshots(lines, 1)), None)
    parsed = classify_state_lines(lines.where(F.col("snapshot") == snapshot))
    return snapshot, parsed


def _quarantine(parsed, path: str) -> None:
    parsed.quarantine().write.mode("overwrite").parquet(path)


# -- edge-list text -------------------------------------------------------------


def parse_edge_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(file, line_no, pair_no, src, dst)`` edges from edge-list lines.

    Malformed lines go to ``<out>/quarantine`` and the line counts to
    ``<out>/counts``.
    """
    out = _out(spark, out_dir, "parse_edge_lines", tables_dir)
    parsed = classify_edge_lines(S.edge_lines(spark, tables_dir))
    _quarantine(parsed, f"{out}/quarantine")
    parsed.counts().write.mode("overwrite").parquet(f"{out}/counts")
    return parsed.edges().select("file", "line_no", F.col("pair_no").cast("int"), "src", "dst")


def edge_file_load_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per edge-list file: lines read, blank, bad, edges produced and most pairs on a line."""
    parsed = classify_edge_lines(S.edge_lines(spark, tables_dir))
    return parsed.counts(["file"]).select("file", "lines", "blank_lines", "bad_lines", "edges", "max_pairs")


def init_rank_state(
    spark: SparkSession, tables_dir: str, num_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """The ``init`` job: edge-list lines to the starting rank state, written as text."""
    out = _out(spark, out_dir, "init_rank_state", tables_dir)
    parsed = classify_edge_lines(S.edge_lines(spark, tables_dir))
    _quarantine(parsed, f"{out}/quarantine")
    state = ST.init_ranks(parsed.edges()).withColumn("out_degree", F.size("neighbors").cast("long"))
    state.write.mode("overwrite").parquet(f"{out}/state_table")
    written = spark.read.parquet(f"{out}/state_table")
    write_rank_state(written, f"{out}/state", _files(spark, num_files))
    return written


def composite_rank_from_edge_files(spark: SparkSession, tables_dir: str, out_dir: str | None = None, num_files: int | None = None) -> DataFrame:
    """The ``composite`` job: edge-list lines to the converged ranking, written sorted as text.

    ``<out>/rounds`` keeps the last two round states (so a stopped run can
    resume), ``<out>/report.json`` the stopping round, ``<out>/ranking`` the
    globally sorted text.
    """
    out = _out(spark, out_dir, "composite_rank", tables_dir)
    parsed = classify_edge_lines(S.edge_lines(spark, tables_dir))
    _quarantine(parsed, f"{out}/quarantine")
    ranks, outcome = rank_to_convergence(parsed.edges().select("src", "dst"), work_dir=f"{out}/rounds", resume=True)
    write_ranking(ranks, f"{out}/ranking", num_files=_files(spark, num_files))
    _report(spark, f"{out}/report.json", {"stop_round": outcome.stop_round, "max_change": outcome.max_change})
    return ranks


# -- rank-state text ------------------------------------------------------------


def parse_state_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Typed ``(snapshot, line_no, vertex, rank, neighbors)`` rows from saved state lines."""
    out = _out(spark, out_dir, "parse_state_lines", tables_dir)
    parsed = classify_state_lines(S.state_lines(spark, tables_dir))
    _quarantine(parsed, f"{out}/quarantine")
    return parsed.good()


def parse_rank_lines(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(snapshot, line_no, vertex, rank)`` from state or ranking lines; extra tokens ignored."""
    return parse_state_lines(spark, tables_dir, out_dir).select("snapshot", "line_no", "vertex", "rank")


def state_snapshot_validation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per snapshot: lines, blank and bad lines, vertices, repeated vertices, missing targets."""
    parsed = classify_state_lines(S.state_lines(spark, tables_dir))
    counts = parsed.counts(["snapshot"])
    good = parsed.good()
    heads = good.groupBy("snapshot", "vertex").agg(F.count(F.lit(1)).alias("n"))
    head_stats = heads.groupBy("snapshot").agg(
        F.count(F.lit(1)).alias("vertices"), F.count(F.when(F.col("n") > 1, 1)).alias("repeated_vertices")
    )
    targets = good.select("snapshot", F.explode("neighbors").alias("vertex")).distinct()
    missing = (
        targets.join(heads.select("snapshot", "vertex"), ["snapshot", "vertex"], "left_anti")
        .groupBy("snapshot")
        .agg(F.count(F.lit(1)).alias("missing_targets"))
    )
    return (
        counts.join(head_stats, "snapshot", "left")
        .join(missing, "snapshot", "left")
        .select(
            "snapshot",
            "lines",
            "blank_lines",
            "bad_lines",
            F.coalesce("vertices", F.lit(0)).cast("long").alias("vertices"),
            F.coalesce("repeated_vertices", F.lit(0)).cast("long").alias("repeated_vertices"),
            F.coalesce("missing_targets", F.lit(0)).cast("long").alias("missing_targets"),
        )
    )


def rank_contributions(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """Each good line's rank split evenly over its neighbour tokens: ``(src, dst, share)``."""
    out = _out(spark, out_dir, "rank_contributions", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    return ST.rank_contributions(parsed.good())


def incoming_rank(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, out_dir: str | None = None
) -> DataFrame:
    """``(vertex, incoming)``: the rank shares reaching each vertex from a saved state."""
    out = _out(spark, out_dir, "incoming_rank", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    return ST.incoming_rank(ST.rank_contributions(parsed.good()))


def rank_one_round(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, out_dir: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """The ``iter`` job: one round from a saved state to the next state, written as text."""
    out = _out(spark, out_dir, "rank_one_round", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    nxt = ST.rank_step_with_neighbors(parsed.good())
    nxt.write.mode("overwrite").parquet(f"{out}/next_table")
    written = spark.read.parquet(f"{out}/next_table")
    write_rank_state(written, f"{out}/next_state", _files(spark, num_files))
    return written


def iterate_state_rounds(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, rounds: int = 2, out_dir: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """``rounds`` chained rounds from a saved state; the last state is written as text."""
    out = _out(spark, out_dir, "iterate_state_rounds", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    good = parsed.good().persist()
    ST.iterate_ranks(good, rounds, work_dir=f"{out}/rounds").write.mode("overwrite").parquet(f"{out}/state_table")
    good.unpersist()
    written = spark.read.parquet(f"{out}/state_table")
    write_rank_state(written, f"{out}/state", _files(spark, num_files))
    return written


def resume_rank_from_state(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, out_dir: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """Continue a stopped run from a saved ``run-X/round-R`` state to convergence."""
    out = _out(spark, out_dir, "resume_rank", tables_dir)
    snapshot, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    good = parsed.good().persist()
    graph = ST.graph_from_state(good)
    job = ST.start_after_state(good, graph, RankConfig(), snapshot_round(snapshot), work_dir=f"{out}/rounds")
    job.run()
    graph.release()
    good.unpersist()
    ranks = job.ranks(0)
    ranks.write.mode("overwrite").parquet(f"{out}/ranking")
    write_ranking(spark.read.parquet(f"{out}/ranking"), f"{out}/ranking_text", num_files=_files(spark, num_files))
    return spark.read.parquet(f"{out}/ranking")


def finish_ranking(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, out_dir: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """The ``finish`` job: a saved state to its ranking, written as globally sorted text."""
    out = _out(spark, out_dir, "finish_ranking", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    ranks = ST.final_ranking(parsed.good())
    write_ranking(ranks, f"{out}/ranking", num_files=_files(spark, num_files))
    return ranks


def compare_snapshots_max_change(
    spark: SparkSession,
    tables_dir: str,
    snapshot_a: str | None = None,
    snapshot_b: str | None = None,
    out_dir: str | None = None,
    num_files: int | None = None,
) -> DataFrame:
    """The ``diff`` job: the vertex whose rank changed most between two saved states.

    By default it compares the two latest snapshots.  Writes the per-vertex
    deltas as an interim report and the one-line ``vertex<TAB>delta`` report.
    """
    out = _out(spark, out_dir, "compare_snapshots", tables_dir)
    lines = S.state_lines(spark, tables_dir)
    if snapshot_a is None or snapshot_b is None:
        names = latest_snapshots(lines, 2) or [None]
        snapshot_a, snapshot_b = names[0], names[-1]
    parsed = classify_state_lines(lines.where(F.col("snapshot").isin(snapshot_a, snapshot_b)))
    _quarantine(parsed, f"{out}/quarantine")
    good = parsed.good()

    def side(name):
        return good.where(F.col("snapshot") == name).groupBy("vertex").agg(F.max("rank").alias("rank"))

    rank_deltas(side(snapshot_a), side(snapshot_b)).write.mode("overwrite").parquet(f"{out}/deltas_table")
    deltas = spark.read.parquet(f"{out}/deltas_table")
    write_ranking(deltas, f"{out}/deltas", num_files=_files(spark, num_files), value_col="delta")
    write_ranking(max_rank_delta(deltas), f"{out}/max_change", num_files=1, value_col="delta")
    return spark.read.text(f"{out}/max_change").select(
        F.split("value", "\t").getItem(0).alias("vertex"), F.split("value", "\t").getItem(1).cast("double").alias("delta")
    )


def export_rank_state_text(
    spark: SparkSession, tables_dir: str, snapshot: str | None = None, num_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a saved state's good lines as tab-separated text and read the files back."""
    out = _out(spark, out_dir, "export_state", tables_dir)
    _, parsed = _state_of(spark, tables_dir, snapshot)
    _quarantine(parsed, f"{out}/quarantine")
    write_rank_state(parsed.good().select("vertex", "rank", "neighbors"), f"{out}/state", _files(spark, num_files))
    reread = classify_state_lines(
        spark.read.text(f"{out}/state").select(F.lit("export").alias("file"), F.col("value").alias("line")),
        keys=("file",),
    )
    return reread.good().select("vertex", "rank", "neighbors")


def export_ranking_text(
    spark: SparkSession, tables_dir: str, snapshot_id: int | None = None, num_files: int | None = None, out_dir: str | None = None
) -> DataFrame:
    """Write a stored ranking snapshot as globally sorted text and read it back with places."""
    from rankflow.operators.compare import snapshot_ranks

    out = _out(spark, out_dir, "export_ranking", tables_dir)
    snaps = S.rank_snapshots(spark, tables_dir)
    if snapshot_id is None:
        snapshot_id = snaps.agg(F.min("snapshot_id")).first()[0]
    write_ranking(snapshot_ranks(snaps, snapshot_id), f"{out}/ranking", _files(spark, num_files))
    lines = read_lines_in_order(spark, f"{out}/ranking")
    parts = F.split("line", "\t")
    return lines.select(
        F.col("place").cast("long"), parts.getItem(0).alias("vertex"), parts.getItem(1).cast("double").alias("rank")
    )

