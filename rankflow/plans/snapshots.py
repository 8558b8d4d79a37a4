"""Jobs comparing stored ranking snapshots (``rank_snapshots``).

Unless given, snapshot ``A`` is the oldest stored snapshot and ``B`` the
newest, found with one small aggregate.  Each snapshot is cleaned the same
way: null and NaN ranks are ignored and a vertex listed several times takes
its largest rank.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators import compare as C
from rankflow.sources import tables as S


def oldest_and_newest(snapshots: DataFrame) -> tuple[int, int]:
    row = snapshots.agg(F.min("snapshot_id").alias("a"), F.max("snapshot_id").alias("b")).first()
    return row["a"], row["b"]


def _pair(spark: SparkSession, tables_dir: str, a: int | None, b: int | None):
    snaps = S.rank_snapshots(spark, tables_dir)
    if a is None or b is None:
        first, last = oldest_and_newest(snaps)
        a = first if a is None else a
        b = last if b is None else b
    return C.snapshot_ranks(snaps, a), C.snapshot_ranks(snaps, b)


def rank_deltas(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """``(vertex, delta)``: absolute rank change between two snapshots."""
    return C.rank_deltas(*_pair(spark, tables_dir, a, b))


def max_rank_delta(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """The vertex whose rank moved most between two snapshots, and by how much."""
    return C.max_rank_delta(C.rank_deltas(*_pair(spark, tables_dir, a, b)))


def rank_movers(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """The twenty biggest risers and fallers from snapshot ``a`` to ``b``."""
    return C.rank_movers(*_pair(spark, tables_dir, a, b))


def top_k_overlap(spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None) -> DataFrame:
    """Overlap and Jaccard index of the top 10, 100 and 1000 of two snapshots."""
    return C.top_k_overlap(*_pair(spark, tables_dir, a, b))


def snapshot_rank_correlation(
    spark: SparkSession, tables_dir: str, a: int | None = None, b: int | None = None
) -> DataFrame:
    """Spearman rank correlation over the vertices two snapshots share."""
    return C.spearman(*_pair(spark, tables_dir, a, b))


def rank_deciles(spark: SparkSession, tables_dir: str, a: int | None = None) -> DataFrame:
    """Ten equal-count tiers of a snapshot's vertices, tier 1 holding the highest ranks."""
    snaps = S.rank_snapshots(spark, tables_dir)
    if a is None:
        a = oldest_and_newest(snaps)[0]
    return C.deciles(C.snapshot_ranks(snaps, a))


def rank_stability(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per vertex, how much its rank moves across all stored ranking snapshots.

    Each snapshot is cleaned as the other snapshot jobs do (null and NaN
    ranks ignored, the largest of repeated ranks kept).  One row per vertex:
    the number of snapshots ranking it, its lowest, highest and mean rank,
    the spread (highest minus lowest) and the population standard deviation.
    """
    snaps = S.rank_snapshots(spark, tables_dir)
    cleaned = (
        snaps.where(F.col("rank").isNotNull() & ~F.isnan("rank"))
        .groupBy("snapshot_id", "vertex")
        .agg(F.max("rank").alias("rank"))
    )
    return cleaned.groupBy("vertex").agg(
        F.count(F.lit(1)).alias("snapshots"),
        F.min("rank").alias("min_rank"),
        F.max("rank").alias("max_rank"),
        F.avg("rank").alias("mean_rank"),
        (F.max("rank") - F.min("rank")).alias("spread"),
        F.stddev_pop("rank").alias("stddev"),
    )


def approx_rank_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate 50/90/99/99.9% rank quantiles of every snapshot."""
    snaps = S.rank_snapshots(spark, tables_dir)
    cleaned = (
        snaps.where(F.col("rank").isNotNull() & ~F.isnan("rank"))
        .groupBy("snapshot_id", "vertex")
        .agg(F.max("rank").alias("rank"))
    )
    return C.quantiles(cleaned, "snapshot_id").select("snapshot_id", F.col("q").cast("double"), F.col("value").cast("double"))


# -- reference SQL (DuckDB) for testing the jobs above ----------------------------

_SNAPSHOTS = """
ids AS (SELECT min(snapshot_id) AS a, max(snapshot_id) AS b FROM rank_snapshots),
clean AS (SELECT snapshot_id, vertex, max(rank) AS rank FROM rank_snapshots
          WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, vertex),
sa AS (SELECT vertex, rank FROM clean WHERE snapshot_id = (SELECT a FROM ids)),
sb AS (SELECT vertex, rank FROM clean WHERE snapshot_id = (SELECT b FROM ids))"""

RANK_DELTAS_SQL = f"""
WITH {_SNAPSHOTS}
SELECT coalesce(sa.vertex, sb.vertex) AS vertex, abs(coalesce(sa.rank, 0) - coalesce(sb.rank, 0)) AS delta
FROM sa FULL JOIN sb ON sa.vertex = sb.vertex"""

MAX_RANK_DELTA_SQL = f"SELECT * FROM ({RANK_DELTAS_SQL}) d ORDER BY delta DESC, vertex LIMIT 1"

RANK_MOVERS_SQL = f"""
WITH {_SNAPSHOTS},
both_ AS (SELECT sa.vertex, sa.rank AS rank_a, sb.rank AS rank_b, sb.rank - sa.rank AS change
          FROM sa JOIN sb ON sa.vertex = sb.vertex)
SELECT * FROM (
  SELECT 'up' AS direction, CAST(row_number() OVER (ORDER BY change DESC, vertex) AS INTEGER) AS place,
         vertex, rank_a, rank_b, change FROM both_ WHERE change > 0
) WHERE place <= 20
UNION ALL
SELECT * FROM (
  SELECT 'down' AS direction, CAST(row_number() OVER (ORDER BY change ASC, vertex) AS INTEGER) AS place,
         vertex, rank_a, rank_b, change FROM both_ WHERE change < 0
) WHERE place <= 20"""

TOP_K_OVERLAP_SQL = f"""
WITH {_SNAPSHOTS},
ks AS (SELECT unnest([10, 100, 1000]) AS k),
ta AS (SELECT vertex, row_number() OVER (ORDER BY rank DESC, vertex) AS p FROM sa),
tb AS (SELECT vertex, row_number() OVER (ORDER BY rank DESC, vertex) AS p FROM sb)
SELECT CAST(k AS INTEGER) AS k,
  (SELECT count(*) FROM ta JOIN tb USING (vertex) WHERE ta.p <= k AND tb.p <= k) AS overlap,
  (SELECT count(*) FROM ta JOIN tb USING (vertex) WHERE ta.p <= k AND tb.p <= k)
    / (SELECT count(*) FROM (SELECT vertex FROM ta WHERE p <= k UNION SELECT vertex FROM tb WHERE p <= k)) AS jaccard
FROM ks"""

SNAPSHOT_RANK_CORRELATION_SQL = f"""
WITH {_SNAPSHOTS},
both_ AS (SELECT sa.vertex, sa.rank AS ra, sb.rank AS rb FROM sa JOIN sb ON sa.vertex = sb.vertex),
pos AS (SELECT rank() OVER (ORDER BY ra) + (count(*) OVER (PARTITION BY ra) - 1) / 2.0 AS pa,
               rank() OVER (ORDER BY rb) + (count(*) OVER (PARTITION BY rb) - 1) / 2.0 AS pb FROM both_)
SELECT count(*) AS vertices,
       CASE WHEN count(*) >= 2 AND stddev_pop(pa) > 0 AND stddev_pop(pb) > 0 THEN corr(pa, pb) END AS spearman
FROM pos"""

RANK_DECILES_SQL = f"""
WITH {_SNAPSHOTS},
n AS (SELECT count(*) AS n FROM sa),
p AS (SELECT vertex, rank, row_number() OVER (ORDER BY rank DESC, vertex) AS pos FROM sa)
SELECT vertex, rank, CAST(CASE
    WHEN pos <= (n % 10) * (n // 10 + 1) THEN ceil(pos / (n // 10 + 1))
    ELSE (n % 10) + ceil((pos - (n % 10) * (n // 10 + 1)) / greatest(n // 10, 1)) END AS INTEGER) AS decile
FROM p, n"""

RANK_STABILITY_SQL = """
WITH clean AS (SELECT snapshot_id, vertex, max(rank) AS rank FROM rank_snapshots
               WHERE rank IS NOT NULL AND NOT isnan(rank) GROUP BY snapshot_id, vertex)
SELECT vertex, count(*) AS snapshots, min(rank) AS min_rank, max(rank) AS max_rank, avg(rank) AS mean_rank,
       max(rank) - min(rank) AS spread, stddev_pop(rank) AS stddev
FROM clean GROUP BY vertex"""
