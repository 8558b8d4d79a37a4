"""Ranking the follow graph under several parameter sets at once.

``run_configs`` holds a handful of parameter sets.  They are ranked side by
side, so that each round reads and joins the links once for all of them.  A run
that reaches its round limit without converging gives no rows and is listed in
the job's ``failed.json`` report.
"""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.engine import RankConfig, RankingJob, prepare_graph
from rankflow.sources import fs
from rankflow.sources import tables as S
from rankflow.workspace import new_job_dir

#: Parameter sets that are ranked side by side; their columns make the rows of a round wider.
RUNS_PER_JOB = 8


def load_configs(configs: DataFrame, personalized: bool) -> dict[int, RankConfig]:
    """Parameter sets keyed by ``config_id`` (the table has about ten rows)."""
    wanted = configs.where(F.col("seeds").isNotNull() if personalized else F.col("seeds").isNull())
    out = {}
    for row in wanted.collect():
        out[int(row["config_id"])] = RankConfig(
            damping=float(row["damping"]),
            tolerance=float(row["tolerance"]),
            check_every=int(row["check_every"]),
            initial_rank=float(row["initial_rank"]),
            max_rounds=int(row["max_rounds"]),
            seeds=tuple(row["seeds"]) if personalized else None,
        )
    return out


def _run_all(spark: SparkSession, tables_dir: str, personalized: bool, job: str, out_dir: str | None):
    out = (out_dir or new_job_dir(spark, job)).rstrip("/")
    configs = load_configs(S.run_configs(spark, tables_dir), personalized)
    schema = "run BIGINT, vertex STRING, rank DOUBLE, rounds INT"
    if not configs:
        return spark.createDataFrame([], schema), out
    graph = prepare_graph(S.follow_edges(spark, tables_dir))

    runs, jobs = sorted(configs), []
    for k in range(0, len(runs), RUNS_PER_JOB):
        jobs.append(RankingJob(graph, {r: configs[r] for r in runs[k : k + RUNS_PER_JOB]}, f"{out}/rounds/{k}").start())
        jobs[-1].run()
    graph.release()
    outcomes = {r: o for job in jobs for r, o in job.outcomes.items()}
    failed = sorted(r for r, o in outcomes.items() if o.failed)
    fs.write_text(
        spark,
        f"{out}/failed.json",
        json.dumps({"failed": failed, "rounds": {str(r): o.stop_round for r, o in outcomes.items()}}),
    )
    return reduce(DataFrame.unionByName, [job.all_ranks() for job in jobs]), out


def parameter_sweep_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(config_id, vertex, rank, rounds)`` for every plain parameter set that converged."""
    ranks, _ = _run_all(spark, tables_dir, False, "parameter_sweep", out_dir)
    return ranks.select(F.col("run").alias("config_id"), "vertex", "rank", "rounds")


def personalized_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """``(config_id, vertex, rank)`` for every seeded parameter set that converged."""
    ranks, _ = _run_all(spark, tables_dir, True, "personalized_rank", out_dir)
    return ranks.select(F.col("run").alias("config_id"), "vertex", "rank")
