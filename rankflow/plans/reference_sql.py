"""Reference SQL for the ranking recurrence, used to test the Spark jobs.

The statements are plain SQL over tables registered under their own names
(``follow_edges``, ``lineitem``, ...), written for DuckDB.  They compute the
same answers as the jobs by a different route: a recursive query that keeps
every round, so they are only suitable for small tables.

``converged_ranks(edges_sql)`` yields a ``WITH RECURSIVE`` prefix that ends in
a CTE named ``ranks (vertex, rank)``: the ranking of the edges selected by
``edges_sql`` (columns ``src, dst``; one row per edge) at the first even
round whose largest change is below 0.001.  Append a final ``SELECT``.
"""

from __future__ import annotations

FOLLOW_EDGES_SQL = "SELECT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL"

PART_SUCCESSION_EDGES_SQL = """
SELECT CAST(a.l_partkey AS VARCHAR) AS src, CAST(b.l_partkey AS VARCHAR) AS dst
FROM lineitem a JOIN lineitem b
  ON a.l_orderkey = b.l_orderkey AND b.l_linenumber = a.l_linenumber + 1
WHERE a.l_partkey IS NOT NULL AND b.l_partkey IS NOT NULL"""

SMALL_LINE_EDGES_SQL = PART_SUCCESSION_EDGES_SQL + " AND a.l_quantity <= 5"

CUSTOMER_SUPPLIER_EDGES_SQL = """
SELECT 'c' || CAST(o_custkey AS VARCHAR) AS src, 's' || CAST(l_suppkey AS VARCHAR) AS dst
FROM orders JOIN lineitem ON o_orderkey = l_orderkey
WHERE o_custkey IS NOT NULL AND l_suppkey IS NOT NULL"""

MERGED_PAIRS_SQL = """
SELECT src, dst FROM (
  SELECT DISTINCT src, dst FROM follow_edges WHERE src IS NOT NULL AND dst IS NOT NULL
) b
WHERE NOT EXISTS (SELECT 1 FROM ev_last l WHERE l.src = b.src AND l.dst = b.dst)
UNION
SELECT src, dst FROM ev_last WHERE action = 'follow'"""

LAST_EVENTS_CTE = """
ev_clean AS (
  SELECT DISTINCT ON (event_id) event_id, event_time, src, dst, lower(trim(action)) AS action
  FROM follow_events WHERE lower(trim(action)) IN ('follow', 'unfollow')
),
ev_last AS (
  SELECT src, dst, arg_max(action, (event_time, event_id)) AS action
  FROM ev_clean GROUP BY src, dst
)"""


def converged_ranks(edges_sql: str, max_rounds: int = 200, extra_ctes: str = "") -> str:
    extra = f"{extra_ctes}," if extra_ctes else ""
    return f"""
WITH RECURSIVE
{extra}
edges AS ({edges_sql}),
deg AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
verts AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges),
links AS (SELECT src, dst, n FROM edges JOIN deg USING (src)
          UNION ALL SELECT vertex, vertex, NULL FROM verts),
r(k, vertex, rank) AS (
  SELECT 0, vertex, 1.0::DOUBLE FROM verts
  UNION ALL
  SELECT k + 1, dst, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(rank / n), 0)
  FROM r JOIN links ON vertex = src WHERE k < {max_rounds} GROUP BY k, dst),
moves AS (SELECT a.k, max(abs(a.rank - b.rank)) AS delta
          FROM r a JOIN r b ON a.vertex = b.vertex AND a.k = b.k + 1
          WHERE a.k % 2 = 0 GROUP BY a.k),
ranks AS (SELECT vertex, rank FROM r WHERE k = (SELECT min(k) FROM moves WHERE delta < 0.001))
"""


def fixed_round_ranks(edges_sql: str, rounds: int) -> str:
    """Like :func:`converged_ranks`, but ``ranks`` holds round ``rounds``."""
    return f"""
WITH RECURSIVE
edges AS ({edges_sql}),
deg AS (SELECT src, count(*) AS n FROM edges GROUP BY src),
verts AS (SELECT src AS vertex FROM edges UNION SELECT dst FROM edges),
links AS (SELECT src, dst, n FROM edges JOIN deg USING (src)
          UNION ALL SELECT vertex, vertex, NULL FROM verts),
r(k, vertex, rank) AS (
  SELECT 0, vertex, 1.0::DOUBLE FROM verts
  UNION ALL
  SELECT k + 1, dst, 0.15::DOUBLE + 0.85::DOUBLE * coalesce(sum(rank / n), 0)
  FROM r JOIN links ON vertex = src WHERE k < {rounds} GROUP BY k, dst),
ranks AS (SELECT vertex, rank FROM r WHERE k = {rounds})
"""
