"""Jobs over the loaded follow graph (``follow_edges``) and its ranking.

Each job takes the folder of tables and returns its result DataFrame.  Jobs
that must leave a table behind write it under ``out_dir`` (by default a
fresh folder under the session's work root) and return what they wrote.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankflow.operators import graph as G
from rankflow.operators.components import weakly_connected_components as wcc
from rankflow.operators.engine import RankConfig, RankingJob, prepare_graph, rank_to_convergence
from rankflow.operators.ordering import with_global_position
from rankflow.operators.skew import spread_join
from rankflow.operators.topk import top_k_per_group
from rankflow.plans.reference_sql import FOLLOW_EDGES_SQL, converged_ranks, fixed_round_ranks
from rankflow.sources import fs
from rankflow.sources import tables as S
from rankflow.workspace import new_job_dir

def rank_order() -> list:
    """Rank descending, then vertex id ascending (code point order)."""
    return [F.col("rank").desc(), F.col("vertex").asc()]


def _out(spark: SparkSession, out_dir: str | None, job: str) -> str:
    return (out_dir or new_job_dir(spark, job)).rstrip("/")


def _write_report(spark: SparkSession, path: str, doc: dict) -> None:
    fs.write_text(spark, path, json.dumps(doc, indent=2))


def follow_graph_ranks(spark: SparkSession, tables_dir: str, work_dir: str | None = None, resume: bool = False):
    """The follow-graph ranking at its stopping round and the run's outcome."""
    edges = S.follow_edges(spark, tables_dir)
    return rank_to_convergence(edges, RankConfig(), work_dir=work_dir, resume=resume)


# -- ranking jobs -------------------------------------------------------------


def follow_graph_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Rank every account of the follow graph to convergence and write the ranking table.

    The job folder holds the round states (so a stopped run resumes from its
    last round when started again with the same ``out_dir``), the ranking
    table and a report with the stopping round and its largest change.
    """
    out = _out(spark, out_dir, "follow_graph_rank")
    ranks, outcome = follow_graph_ranks(spark, tables_dir, work_dir=f"{out}/rounds", resume=True)
    ranks.write.mode("overwrite").parquet(f"{out}/ranking")
    _write_report(spark, f"{out}/report.json", {"stop_round": outcome.stop_round, "max_change": outcome.max_change})
    return spark.read.parquet(f"{out}/ranking")


def convergence_trace(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Largest rank change (and the vertex holding it) at every convergence test."""
    out = _out(spark, out_dir, "convergence_trace")
    _, outcome = follow_graph_ranks(spark, tables_dir, work_dir=f"{out}/rounds")
    trace = spark.createDataFrame(
        [(int(k), float(c), v) for k, c, v in outcome.trace], "round INT, max_change DOUBLE, vertex STRING"
    )
    trace.coalesce(1).write.mode("overwrite").parquet(f"{out}/trace")
    return spark.read.parquet(f"{out}/trace")


def iterate_fixed_rounds(
    spark: SparkSession, tables_dir: str, rounds: int = 10, out_dir: str | None = None
) -> DataFrame:
    """Exactly ``rounds`` ranking rounds with no convergence test; the state is kept for continuation."""
    out = _out(spark, out_dir, "iterate_fixed_rounds")
    edges = S.follow_edges(spark, tables_dir)
    graph = prepare_graph(edges)
    job = RankingJob(graph, {0: RankConfig.fixed(rounds)}, f"{out}/rounds").start()
    job.run()
    graph.release()
    return job.ranks(0)


def continue_fixed_rounds(spark: SparkSession, tables_dir: str, work_dir: str, more_rounds: int) -> DataFrame:
    """Continue a saved fixed-round job for ``more_rounds`` further rounds."""
    graph = prepare_graph(S.follow_edges(spark, tables_dir))
    job = RankingJob.resume(graph, work_dir)
    target = job.round + more_rounds
    job.configs[0] = RankConfig.fixed(target, job.configs[0].damping, job.configs[0].initial_rank)
    job.outcomes[0].stop_round = None
    job.run()
    graph.release()
    return job.ranks(0)


def simple_graph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking after collapsing repeated follows to one edge and dropping self-follows."""
    edges = G.distinct_pairs(S.follow_edges(spark, tables_dir), drop_self_loops=True)
    return rank_to_convergence(edges)[0]


def active_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follow edges whose two ends are not suspended or deactivated accounts."""
    inactive = (
        S.accounts(spark, tables_dir, "account_id", "status")
        .where(F.lower(F.trim("status")) != "active")
        .select("account_id")
    )
    edges = S.follow_edges(spark, tables_dir)
    edges = spread_join(edges, inactive.withColumnRenamed("account_id", "src"), "src", spread_by="dst", how="left_anti")
    return spread_join(edges, inactive.withColumnRenamed("account_id", "dst"), "dst", spread_by="src", how="left_anti").select("src", "dst")


def active_subgraph_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ranking of the graph without edges that touch suspended or deactivated accounts."""
    return rank_to_convergence(active_edges(spark, tables_dir))[0]


# -- reports over the ranking ---------------------------------------------------


def top_influencers(spark: SparkSession, tables_dir: str, n: int = 100) -> DataFrame:
    """The ``n`` highest-ranked vertices with their place."""
    ranks, _ = follow_graph_ranks(spark, tables_dir)
    top = ranks.orderBy(*rank_order()).limit(n)
    # At most n rows reach this window.
    return top.select(F.row_number().over(Window.orderBy(*rank_order())).cast("int").alias("place"), "vertex", "rank")


def top_influencers_per_country(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    """The ``n`` highest-ranked accounts of each country."""
    ranks, _ = follow_graph_ranks(spark, tables_dir)
    countries = (
        S.accounts(spark, tables_dir, "account_id", "country")
        .select(F.col("account_id").alias("vertex"), F.upper(F.trim("country")).alias("country"))
        .where(F.col("country").isNotNull())
    )
    placed = top_k_per_group(ranks.join(countries, "vertex"), ["country"], rank_order(), n)
    return placed.select("country", F.col("place").cast("int"), "vertex", "rank")


def ranked_account_directory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full ranking with each account's handle, display name and status."""
    ranks, _ = follow_graph_ranks(spark, tables_dir)
    profile = S.accounts(spark, tables_dir, "account_id", "handle", "display_name", "status")
    joined = ranks.join(profile, ranks.vertex == profile.account_id, "left")
    return joined.select("vertex", "rank", "handle", "display_name", "status")


def rank_share_of_total(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each vertex's share of all rank and the cumulative share from the top."""
    ranks, _ = follow_graph_ranks(spark, tables_dir)
    total = ranks.agg(F.sum("rank")).first()[0] or 0.0
    placed = with_global_position(ranks, rank_order(), "_place", running_sum="rank", running_col="_upto")
    share = F.col("rank") / F.lit(total) if total else F.lit(None).cast("double")
    cumulative = F.col("_upto") / F.lit(total) if total else F.lit(None).cast("double")
    return placed.select("vertex", "rank", share.alias("share"), cumulative.alias("cumulative"))


def dangling_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Vertices that are followed but follow nobody, with follower count and rank."""
    edges = S.follow_edges(spark, tables_dir)
    ranks, _ = rank_to_convergence(edges)
    return G.dangling(edges).join(ranks, "vertex").select("vertex", "followers", "rank")


def component_rank_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per weakly connected component: size, total converged rank and top vertex."""
    edges = S.follow_edges(spark, tables_dir)
    ranks, _ = rank_to_convergence(edges)
    labels = wcc(edges)
    return (
        labels.join(ranks, "vertex")
        .groupBy("component")
        .agg(
            F.count(F.lit(1)).alias("vertices"),
            F.sum("rank").alias("total_rank"),
            F.min_by("vertex", F.struct((-F.col("rank")).alias("r"), F.col("vertex"))).alias("top_vertex"),
        )
    )


# -- graph statistics -----------------------------------------------------------


def weakly_connected_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vertex with the smallest vertex id of its weakly connected component."""
    return wcc(S.follow_edges(spark, tables_dir))


def adjacency_lists(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.adjacency_lists(S.follow_edges(spark, tables_dir))


def out_degrees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.out_degrees(S.follow_edges(spark, tables_dir))


def follower_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.follower_counts(S.follow_edges(spark, tables_dir))


def degree_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.degree_distribution(S.follow_edges(spark, tables_dir))


def source_only_accounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.source_only(S.follow_edges(spark, tables_dir))


def reciprocal_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.reciprocal_pairs(S.follow_edges(spark, tables_dir))


def follow_back_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    return G.follow_back(S.follow_edges(spark, tables_dir))


def vertices_without_account(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Graph vertices with no account row, with their in- and out-edge counts."""
    known = S.accounts(spark, tables_dir, "account_id")
    deg = G.degrees(S.follow_edges(spark, tables_dir))
    return deg.join(known, deg.vertex == known.account_id, "left_anti").select(
        "vertex", F.col("in_degree").alias("in_edges"), F.col("out_degree").alias("out_edges")
    )


def dedupe_follow_edges(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per distinct follow pair with its first follow time and copy count; written out."""
    out = _out(spark, out_dir, "dedupe_follow_edges")
    deduped = (
        S.follow_edges(spark, tables_dir, "followed_at")
        .groupBy("src", "dst")
        .agg(F.min("followed_at").alias("first_followed_at"), F.count(F.lit(1)).alias("copies"))
    )
    deduped.write.mode("overwrite").parquet(f"{out}/follow_pairs")
    return spark.read.parquet(f"{out}/follow_pairs")


def daily_new_follows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Follows made per UTC day: rows as loaded and distinct non-null pairs."""
    from rankflow.functions.events import utc_day

    rows = S.read_table(spark, tables_dir, "follow_edges").where(F.col("followed_at").isNotNull())
    pair = F.when(F.col("src").isNotNull() & F.col("dst").isNotNull(), F.struct("src", "dst"))
    return rows.groupBy(utc_day(F.col("followed_at")).alias("day")).agg(
        F.count(F.lit(1)).alias("rows"), F.count_distinct(pair).alias("distinct_pairs")
    )


def edge_quality_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Data-quality counts of the loaded follow table per load origin."""
    rows = S.read_table(spark, tables_dir, "follow_edges")
    both = F.col("src").isNotNull() & F.col("dst").isNotNull()
    per_row = rows.groupBy("origin", "src", "dst", "followed_at").agg(F.count(F.lit(1)).alias("n"))
    per_pair = (
        per_row.where(both)
        .groupBy("origin", "src", "dst")
        .agg(F.sum("n").alias("n"))
        .groupBy("origin")
        .agg((F.sum("n") - F.count(F.lit(1))).alias("repeated_pairs"))
    )
    base = per_row.groupBy("origin").agg(
        F.sum("n").cast("long").alias("rows"),
        F.coalesce(F.sum(F.when(~both, F.col("n"))), F.lit(0)).cast("long").alias("null_endpoints"),
        F.coalesce(F.sum(F.when(both & (F.col("src") == F.col("dst")), F.col("n"))), F.lit(0)).cast("long").alias("self_loops"),
        (F.sum("n") - F.count(F.lit(1))).cast("long").alias("repeated_rows"),
        F.coalesce(F.sum(F.when(F.col("followed_at").isNull(), F.col("n"))), F.lit(0)).cast("long").alias("null_times"),
    )
    return base.join(per_pair, "origin", "left").select(
        "origin", "rows", "null_endpoints", "self_loops", "repeated_rows",
        F.coalesce("repeated_pairs", F.lit(0)).cast("long").alias("repeated_pairs"), "null_times",
    )


def lookalike_vertex_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct ids that share a canonical form (trimmed, leading zeros dropped) with another id."""
    from rankflow.functions.ids import canonical_id

    edges = S.follow_edges(spark, tables_dir)
    ends = edges.select(F.col("src").alias("id"), F.lit(1).alias("e")).unionByName(
        edges.where(F.col("src") != F.col("dst")).select(F.col("dst").alias("id"), F.lit(1).alias("e"))
    )
    per_id = ends.groupBy("id").agg(F.count(F.lit(1)).alias("edges")).withColumn("canonical", canonical_id(F.col("id")))
    shared = per_id.groupBy("canonical").agg(F.count(F.lit(1)).alias("ids")).where(F.col("ids") > 1)
    return per_id.join(shared, "canonical", "left_semi").select("id", "canonical", "edges")


# -- reference SQL (DuckDB) for testing the jobs above ----------------------------


_E = f"({FOLLOW_EDGES_SQL})"

FOLLOW_GRAPH_RANK_SQL = converged_ranks(FOLLOW_EDGES_SQL) + "SELECT vertex, rank FROM ranks"

ITERATE_TEN_ROUNDS_SQL = fixed_round_ranks(FOLLOW_EDGES_SQL, 10) + "SELECT vertex, rank FROM ranks"

SIMPLE_GRAPH_RANK_SQL = (
    converged_ranks(f"SELECT DISTINCT src, dst FROM {_E} e WHERE src <> dst") + "SELECT vertex, rank FROM ranks"
)

ACTIVE_SUBGRAPH_RANK_SQL = (
    converged_ranks(
        f"""SELECT src, dst FROM {_E} e
        WHERE NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.src AND lower(trim(a.status)) <> 'active')
          AND NOT EXISTS (SELECT 1 FROM accounts a WHERE a.account_id = e.dst AND lower(trim(a.status)) <> 'active')"""
    )
    + "SELECT vertex, rank FROM ranks"
)

TOP_INFLUENCERS_SQL = converged_ranks(FOLLOW_EDGES_SQL) + """
SELECT CAST(row_number() OVER (ORDER BY rank DESC, vertex) AS INTEGER) AS place, vertex, rank
FROM ranks ORDER BY rank DESC, vertex LIMIT 100"""

TOP_INFLUENCERS_PER_COUNTRY_SQL = converged_ranks(FOLLOW_EDGES_SQL) + """
SELECT country, place, vertex, rank FROM (
  SELECT upper(trim(a.country)) AS country, r.vertex, r.rank,
         CAST(row_number() OVER (PARTITION BY upper(trim(a.country)) ORDER BY r.rank DESC, r.vertex) AS INTEGER) AS place
  FROM ranks r JOIN accounts a ON a.account_id = r.vertex
  WHERE a.country IS NOT NULL
) WHERE place <= 10"""

RANKED_ACCOUNT_DIRECTORY_SQL = converged_ranks(FOLLOW_EDGES_SQL) + """
SELECT r.vertex, r.rank, a.handle, a.display_name, a.status
FROM ranks r LEFT JOIN accounts a ON a.account_id = r.vertex"""

RANK_SHARE_OF_TOTAL_SQL = converged_ranks(FOLLOW_EDGES_SQL) + """
SELECT vertex, rank, rank / sum(rank) OVER () AS share,
       sum(rank) OVER (ORDER BY rank DESC, vertex ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
         / sum(rank) OVER () AS cumulative
FROM ranks"""

DANGLING_ACCOUNTS_SQL = converged_ranks(FOLLOW_EDGES_SQL) + f"""
SELECT d.vertex, d.followers, r.rank FROM (
  SELECT dst AS vertex, count(*) AS followers FROM {_E} e
  WHERE dst NOT IN (SELECT src FROM {_E} s) GROUP BY dst
) d JOIN ranks r USING (vertex)"""

ADJACENCY_LISTS_SQL = f"SELECT src AS vertex, list_sort(list(dst)) AS neighbors FROM {_E} e GROUP BY src"

OUT_DEGREES_SQL = f"""
SELECT vertex, CAST(count(e.src) AS BIGINT) AS out_degree
FROM (SELECT src AS vertex FROM {_E} a UNION SELECT dst FROM {_E} b) v
LEFT JOIN {_E} e ON e.src = v.vertex GROUP BY vertex"""

FOLLOWER_COUNTS_SQL = f"""
SELECT dst AS vertex, count(*) AS followers, count(DISTINCT src) AS distinct_followers
FROM {_E} e GROUP BY dst"""

DEGREE_DISTRIBUTION_SQL = f"""
WITH v AS (SELECT src AS vertex FROM {_E} a UNION SELECT dst FROM {_E} b),
d AS (SELECT vertex,
        (SELECT count(*) FROM {_E} e WHERE e.dst = v.vertex) AS indeg,
        (SELECT count(*) FROM {_E} e WHERE e.src = v.vertex) AS outdeg FROM v)
SELECT 'in' AS direction, CAST(indeg AS BIGINT) AS degree, count(*) AS vertices FROM d GROUP BY indeg
UNION ALL
SELECT 'out', CAST(outdeg AS BIGINT), count(*) FROM d GROUP BY outdeg"""

SOURCE_ONLY_ACCOUNTS_SQL = f"""
SELECT src AS vertex, count(*) AS following FROM {_E} e
WHERE src NOT IN (SELECT dst FROM {_E} d) GROUP BY src"""

RECIPROCAL_FOLLOWS_SQL = f"""
SELECT DISTINCT e.src AS a, e.dst AS b FROM {_E} e JOIN {_E} f ON e.src = f.dst AND e.dst = f.src
WHERE e.src < e.dst"""

FOLLOW_BACK_RATE_SQL = f"""
WITH p AS (SELECT DISTINCT src, dst FROM {_E} e WHERE src <> dst)
SELECT p.dst AS vertex, count(*) AS followers,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) AS followed_back,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM p q WHERE q.src = p.dst AND q.dst = p.src)) / count(*) AS rate
FROM p GROUP BY p.dst"""

VERTICES_WITHOUT_ACCOUNT_SQL = f"""
WITH v AS (SELECT src AS vertex FROM {_E} a UNION SELECT dst FROM {_E} b)
SELECT vertex,
       (SELECT count(*) FROM {_E} e WHERE e.dst = v.vertex) AS in_edges,
       (SELECT count(*) FROM {_E} e WHERE e.src = v.vertex) AS out_edges
FROM v WHERE vertex NOT IN (SELECT account_id FROM accounts WHERE account_id IS NOT NULL)"""

DEDUPE_FOLLOW_EDGES_SQL = """
SELECT src, dst, min(followed_at) AS first_followed_at, count(*) AS copies
FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL GROUP BY src, dst"""

DAILY_NEW_FOLLOWS_SQL = """
SELECT CAST(timezone('UTC', followed_at) AS DATE) AS day, count(*) AS rows,
       count(DISTINCT CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN (src, dst) END) AS distinct_pairs
FROM follow_edges WHERE followed_at IS NOT NULL GROUP BY 1"""

EDGE_QUALITY_REPORT_SQL = """
SELECT origin, count(*) AS rows,
  count(*) FILTER (WHERE src IS NULL OR dst IS NULL) AS null_endpoints,
  count(*) FILTER (WHERE src = dst) AS self_loops,
  count(*) - (SELECT count(*) FROM (SELECT DISTINCT src, dst, followed_at, origin FROM follow_edges g WHERE g.origin IS NOT DISTINCT FROM f.origin)) AS repeated_rows,
  count(*) FILTER (WHERE src IS NOT NULL AND dst IS NOT NULL)
    - count(DISTINCT CASE WHEN src IS NOT NULL AND dst IS NOT NULL THEN (src, dst) END) AS repeated_pairs,
  count(*) FILTER (WHERE followed_at IS NULL) AS null_times
FROM follow_edges f GROUP BY origin"""

LOOKALIKE_VERTEX_IDS_SQL = f"""
WITH ends AS (SELECT src AS id FROM {_E} a UNION ALL SELECT dst FROM {_E} b WHERE src <> dst),
ids AS (SELECT id, count(*) AS edges,
          CASE WHEN regexp_replace(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '^0+', '') = ''
                AND regexp_replace(id, '^\\s+|\\s+$', '', 'g') <> '' THEN '0'
               ELSE regexp_replace(regexp_replace(id, '^\\s+|\\s+$', '', 'g'), '^0+', '') END AS canonical
        FROM ends GROUP BY id)
SELECT id, canonical, edges FROM ids
WHERE canonical IN (SELECT canonical FROM ids GROUP BY canonical HAVING count(*) > 1)"""
