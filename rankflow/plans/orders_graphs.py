"""Ranking jobs on graphs derived from the order tables.

* ``basket``: part ``a`` -> part ``b`` when line ``b`` directly follows line
  ``a`` in the same order (repeats included);
* ``sparse``: the same, only for lines ``a`` of quantity 5 or less;
* ``trade``: customer ``c<custkey>`` -> supplier ``s<suppkey>`` for every
  line item of the customer's orders.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.engine import rank_to_convergence
from rankflow.operators.graph import edge_profile
from rankflow.plans.reference_sql import (
    CUSTOMER_SUPPLIER_EDGES_SQL,
    PART_SUCCESSION_EDGES_SQL,
    SMALL_LINE_EDGES_SQL,
    converged_ranks,
)
from rankflow.sources import fs
from rankflow.sources import tables as S
from rankflow.workspace import new_job_dir

SMALL_QUANTITY = 5


def _rank_recorded(spark: SparkSession, edges: DataFrame, job: str, out_dir: str | None) -> DataFrame:
    out = (out_dir or new_job_dir(spark, job)).rstrip("/")
    ranks, outcome = rank_to_convergence(edges, mult_col="mult", work_dir=f"{out}/rounds")
    fs.write_text(spark, f"{out}/report.json", json.dumps({"stop_round": outcome.stop_round, "max_change": outcome.max_change}))
    return ranks


def part_succession_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parts ranked on the next-line graph of small-quantity lines; records the stopping round."""
    edges = S.part_succession_edges(spark, tables_dir, max_quantity=SMALL_QUANTITY)
    return _rank_recorded(spark, edges, "part_succession_rank", out_dir)


def part_basket_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Parts ranked on the next-line graph of all lines; records the stopping round."""
    return _rank_recorded(spark, S.part_succession_edges(spark, tables_dir), "part_basket_rank", out_dir)


def customer_supplier_rank(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Customers and suppliers ranked on the order-line graph; records the stopping round."""
    return _rank_recorded(spark, S.customer_supplier_edges(spark, tables_dir), "customer_supplier_rank", out_dir)


def derived_graph_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Edge, duplicate, self-loop, vertex, dangling and source-only counts of the three graphs."""
    graphs = {
        "basket": S.part_succession_edges(spark, tables_dir),
        "sparse": S.part_succession_edges(spark, tables_dir, max_quantity=SMALL_QUANTITY),
        "trade": S.customer_supplier_edges(spark, tables_dir),
    }
    parts = [edge_profile(edges).select(F.lit(name).alias("graph"), "*") for name, edges in graphs.items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# -- reference SQL (DuckDB) for testing the jobs above ----------------------------

PART_SUCCESSION_RANK_SQL = converged_ranks(SMALL_LINE_EDGES_SQL) + "SELECT vertex, rank FROM ranks"

PART_BASKET_RANK_SQL = converged_ranks(PART_SUCCESSION_EDGES_SQL) + "SELECT vertex, rank FROM ranks"

CUSTOMER_SUPPLIER_RANK_SQL = converged_ranks(CUSTOMER_SUPPLIER_EDGES_SQL) + "SELECT vertex, rank FROM ranks"


def _profile_sql(name: str, edges_sql: str) -> str:
    return f"""
SELECT '{name}' AS graph,
  (SELECT count(*) FROM ({edges_sql}) e) AS edges,
  (SELECT count(*) FROM ({edges_sql}) e) - (SELECT count(*) FROM (SELECT DISTINCT src, dst FROM ({edges_sql}) e)) AS duplicates,
  (SELECT count(*) FROM ({edges_sql}) e WHERE src = dst) AS self_loops,
  (SELECT count(*) FROM (SELECT src FROM ({edges_sql}) a UNION SELECT dst FROM ({edges_sql}) b)) AS vertices,
  (SELECT count(*) FROM (SELECT dst FROM ({edges_sql}) a EXCEPT SELECT src FROM ({edges_sql}) b)) AS dangling,
  (SELECT count(*) FROM (SELECT src FROM ({edges_sql}) a EXCEPT SELECT dst FROM ({edges_sql}) b)) AS no_in_edges"""


DERIVED_GRAPH_PROFILE_SQL = " UNION ALL ".join(
    [
        _profile_sql("basket", PART_SUCCESSION_EDGES_SQL),
        _profile_sql("sparse", SMALL_LINE_EDGES_SQL),
        _profile_sql("trade", CUSTOMER_SUPPLIER_EDGES_SQL),
    ]
)
