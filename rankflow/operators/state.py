"""Ranking rounds on saved rank state: ``(vertex, rank, neighbors)`` rows.

These operators take the good lines of a saved state snapshot as they are
(a vertex may head several lines), which is what resuming a stopped run or
chaining rounds onto a saved snapshot needs.  The first round sends from
every line; from then on the engine iterates one row per vertex over the
links that the lines describe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.operators.engine import RankConfig, RankGraph, RankingJob, prepare_graph


def rank_contributions(state: DataFrame) -> DataFrame:
    """``(src, dst, share)``: each line's rank split evenly over its neighbour tokens."""
    has_out = state.where(F.size("neighbors") > 0)
    return has_out.select(
        F.col("vertex").alias("src"),
        F.explode("neighbors").alias("dst"),
        (F.col("rank") / F.size("neighbors")).alias("share"),
    )


def incoming_rank(contributions: DataFrame) -> DataFrame:
    """``(vertex, incoming)``: the sum of the shares reaching each vertex."""
    return contributions.groupBy(F.col("dst").alias("vertex")).agg(F.sum("share").alias("incoming"))


def merged_adjacency(state: DataFrame) -> DataFrame:
    """``(vertex, neighbors)``: all neighbour tokens of a vertex's lines, sorted."""
    return (
        state.select("vertex", F.explode("neighbors").alias("n"))
        .groupBy("vertex")
        .agg(F.sort_array(F.collect_list("n")).alias("neighbors"))
    )


def rank_step(state: DataFrame, damping: float = 0.85) -> DataFrame:
    """One synchronous round from state lines to ``(vertex, rank)``.

    Every vertex that heads a line or is named in one gets
    ``(1 - d) + d * incoming`` (0 incoming if none).
    """
    shares = incoming_rank(rank_contributions(state)).select("vertex", F.col("incoming").alias("s"))
    heads = state.select("vertex", F.lit(0.0).alias("s"))
    named = state.select(F.explode("neighbors").alias("vertex"), F.lit(0.0).alias("s"))
    return (
        shares.unionByName(heads)
        .unionByName(named)
        .groupBy("vertex")
        .agg(F.sum("s").alias("s"))
        .select("vertex", (F.lit(1.0 - damping) + F.lit(damping) * F.col("s")).alias("rank"))
    )


def rank_step_with_neighbors(state: DataFrame, damping: float = 0.85) -> DataFrame:
    """:func:`rank_step` plus each vertex's merged, sorted neighbour list (empty if none).

    Each line is read once: it sends its neighbours to its own vertex and a
    share of its rank to every neighbour, and one aggregation adds both up.
    """
    no_list = F.lit(None).cast("array<string>")
    own = F.array(F.struct(F.col("vertex").alias("vertex"), F.lit(0.0).alias("share"), F.col("neighbors").alias("list")))
    share = F.col("rank") / F.size("neighbors")
    sent = F.transform("neighbors", lambda n: F.struct(n.alias("vertex"), share.alias("share"), no_list.alias("list")))
    return (
        state.select(F.inline(F.concat(own, sent)))
        .groupBy("vertex")
        .agg(F.sum("share").alias("received"), F.sort_array(F.flatten(F.collect_list("list"))).alias("neighbors"))
        .select("vertex", (F.lit(1.0 - damping) + F.lit(damping) * F.col("received")).alias("rank"), "neighbors")
    )


def graph_from_state(state: DataFrame, **kwargs) -> RankGraph:
    """The engine graph described by state lines: one edge per neighbour token."""
    edges = state.select(F.col("vertex").alias("src"), F.explode("neighbors").alias("dst"))
    return prepare_graph(edges, **kwargs)


def start_after_state(
    state: DataFrame, graph: RankGraph, config: RankConfig, saved_round: int, work_dir: str
) -> RankingJob:
    """A ranking job positioned at round ``saved_round + 1``, computed from the lines.

    ``prev`` holds the saved ranks (the largest when a vertex heads several
    lines), so the job can test the first round it computes.
    """
    first = rank_step(state, config.damping)
    saved = state.groupBy("vertex").agg(F.max("rank").alias("prev"))
    job = RankingJob(graph, {0: config}, work_dir)
    return job.start(first.join(saved, "vertex", "left"), start_round=saved_round + 1, test_start=True)


def init_ranks(edges: DataFrame, initial_rank: float = 1.0) -> DataFrame:
    """Starting state from ``(src, dst)`` edges: one row per source, its sorted targets and ``initial_rank``.

    Vertices that are only targets get no row yet; they appear after the
    first round.
    """
    return (
        edges.groupBy(F.col("src").alias("vertex"))
        .agg(F.sort_array(F.collect_list("dst")).alias("neighbors"))
        .select("vertex", F.lit(float(initial_rank)).alias("rank"), "neighbors")
    )


def state_out_degrees(state: DataFrame) -> DataFrame:
    """``(vertex, out_degree)``: neighbour count of each state row, 0 for a vertex that follows nobody."""
    return state.select("vertex", F.size("neighbors").cast("long").alias("out_degree"))


def update_ranks(state: DataFrame, incoming: DataFrame, damping: float = 0.85) -> DataFrame:
    """Apply damping to the summed shares and reattach each vertex's neighbours.

    A vertex that only receives gets an empty neighbour list; a vertex that
    receives nothing gets ``1 - damping``.
    """
    joined = state.select("vertex", "neighbors").join(incoming, "vertex", "full")
    return joined.select(
        "vertex",
        (F.lit(1.0 - damping) + F.lit(damping) * F.coalesce("incoming", F.lit(0.0))).alias("rank"),
        F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors"),
    )


def iterate_ranks(state: DataFrame, rounds: int, work_dir: str, damping: float = 0.85) -> DataFrame:
    """Chain ``rounds`` synchronous rounds onto a state; returns ``(vertex, rank, neighbors)``.

    The first round sends from every state row as given; the rest run on the
    engine's pre-partitioned links, writing each round to ``work_dir``.
    """
    graph = graph_from_state(state)
    job = start_after_state(state, graph, RankConfig.fixed(rounds, damping), saved_round=0, work_dir=work_dir)
    job.run()
    graph.release()
    return job.ranks(0).join(merged_adjacency(state), "vertex", "left").select(
        "vertex", "rank", F.coalesce("neighbors", F.array().cast("array<string>")).alias("neighbors")
    )


def final_ranking(state: DataFrame) -> DataFrame:
    """``(vertex, rank)`` of every state row, highest rank first, ties by vertex id."""
    return state.select("vertex", "rank").orderBy(F.col("rank").desc(), F.col("vertex").asc())
