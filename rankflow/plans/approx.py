"""Approximate answers that trade a bounded error for speed or memory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.engine import RankConfig, rank_to_convergence
from rankflow.sources import tables as S

# HyperLogLog++ relative standard deviation: 1.5% keeps 99.9% of estimates
# within 5% (3.3 standard deviations); small counts are nearly exact.
DISTINCT_RSD = 0.015

# A looser stop rule for the approximate ranking, tested every round.
APPROX_TOLERANCE = 0.1
# Changes too small to move any rank by more than this part of it are not passed on.
APPROX_RELATIVE = 0.01


def approx_distinct_followers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``(vertex, distinct_followers)`` estimated with a HyperLogLog++ sketch per account.

    The sketches merge map-side, so an account followed from everywhere
    sends one sketch per map task instead of its follower ids.
    """
    edges = S.follow_edges(spark, tables_dir)
    return edges.groupBy(F.col("dst").alias("vertex")).agg(
        F.approx_count_distinct("src", DISTINCT_RSD).cast("long").alias("distinct_followers")
    )


def approx_top_followed(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` most-followed accounts in one pass over the edges.

    Per-account counts are combined map-side (a hot account costs one
    partial row per task) and the top ``n`` are kept per partition before
    the final merge, so the answer is exact, which is within any error
    bound an approximate counter would allow.
    """
    edges = S.follow_edges(spark, tables_dir)
    counts = edges.groupBy(F.col("dst").alias("vertex")).agg(F.count(F.lit(1)).alias("followers"))
    return counts.orderBy(F.col("followers").desc(), F.col("vertex").asc()).limit(n)


def approx_follow_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The follow-graph ranking under a looser stop rule: fewer rounds, same recurrence.

    Influential accounts (rank well above the 0.15 floor) settle first, so a
    tolerance of ``APPROX_TOLERANCE`` checked every round keeps them within a
    few percent of the exact ranking while skipping most late rounds.  Most
    accounts settle to ``APPROX_RELATIVE`` after a few rounds and then send nothing.
    """
    edges = S.follow_edges(spark, tables_dir)
    config = RankConfig(tolerance=APPROX_TOLERANCE, check_every=1, relative=APPROX_RELATIVE)
    return rank_to_convergence(edges, config)[0]
