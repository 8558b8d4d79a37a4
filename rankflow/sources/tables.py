"""Readers for the parquet tables a ranking deployment receives.

Every reader takes the folder that holds the tables; a table ``name`` lives
at ``<folder>/<name>.parquet``.  Readers only select and filter, so Spark
pushes the projection and the null filters into the parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Order lines that one task joins and sums at a time, which bounds its memory.
LINES_PER_TASK = 500_000


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def follow_edges(spark: SparkSession, tables_dir: str, *extra: str) -> DataFrame:
    """The follow graph: one ``(src, dst)`` row per loaded follow with both ids present.

    Repeated rows are repeated edges and self-loops are kept; ids are kept as
    exact text.  ``extra`` names further ``follow_edges`` columns to carry.
    """
    return (
        read_table(spark, tables_dir, "follow_edges")
        .where(F.col("src").isNotNull() & F.col("dst").isNotNull())
        .select("src", "dst", *extra)
    )


def accounts(spark: SparkSession, tables_dir: str, *columns: str) -> DataFrame:
    df = read_table(spark, tables_dir, "accounts")
    return df.select(*columns) if columns else df


def follow_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "follow_events")


def run_configs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "run_configs")


def rank_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rank_snapshots")


def edge_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "edge_lines")


def state_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "state_lines")


# ---------------------------------------------------------------------------
# Graphs derived from the order tables.
#
# Each returns weighted edges ``(src, dst, mult)``: ``mult`` repeated edges
# between the same pair.  Building the multiplicity before the self-join keeps
# repeated order lines from multiplying rows.
# ---------------------------------------------------------------------------


def _line_parts(lineitem: DataFrame, max_quantity: float | None) -> DataFrame:
    rows = lineitem.where(
        F.col("l_orderkey").isNotNull()
        & F.col("l_linenumber").isNotNull()
        & F.col("l_partkey").isNotNull()
    )
    if max_quantity is not None:
        rows = rows.where(F.col("l_quantity") <= F.lit(max_quantity))
    return rows.groupBy("l_orderkey", "l_linenumber", "l_partkey").agg(F.count(F.lit(1)).alias("n"))


def part_succession_edges(
    spark: SparkSession, tables_dir: str, max_quantity: float | None = None
) -> DataFrame:
    """Part ``a`` -> part ``b`` for each line ``b`` that directly follows line ``a`` of an order.

    With ``max_quantity`` only lines ``a`` with ``l_quantity <= max_quantity``
    give edges.  Ids are the part keys as decimal text.
    """
    lineitem = read_table(spark, tables_dir, "lineitem").select(
        "l_orderkey", "l_linenumber", "l_partkey", "l_quantity"
    )
    a = _line_parts(lineitem, max_quantity).alias("a")
    b = _line_parts(lineitem, None).alias("b")
    pairs = a.join(
        b,
        (F.col("a.l_orderkey") == F.col("b.l_orderkey"))
        & (F.col("b.l_linenumber") == F.col("a.l_linenumber") + 1),
    )
    return pairs.groupBy(
        F.col("a.l_partkey").cast("string").alias("src"),
        F.col("b.l_partkey").cast("string").alias("dst"),
    ).agg(F.sum(F.col("a.n") * F.col("b.n")).alias("mult"))


def customer_supplier_edges(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``'c' || o_custkey`` -> ``'s' || l_suppkey`` for every line item of an order."""
    items = read_table(spark, tables_dir, "lineitem")
    # More lines make more tasks, not larger ones.
    parts = max(-(-items.count() // LINES_PER_TASK), spark.sparkContext.defaultParallelism)
    lines = (
        items.where(F.col("l_orderkey").isNotNull() & F.col("l_suppkey").isNotNull())
        .select("l_orderkey", "l_suppkey")
        .repartition(parts, "l_orderkey")
        .groupBy("l_orderkey", "l_suppkey")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    orders = (
        read_table(spark, tables_dir, "orders")
        .where(F.col("o_orderkey").isNotNull() & F.col("o_custkey").isNotNull())
        .select("o_orderkey", "o_custkey")
        .repartition(parts, "o_orderkey")
    )
    joined = lines.join(orders, F.col("l_orderkey") == F.col("o_orderkey"))
    pairs = joined.select(
        F.concat(F.lit("c"), F.col("o_custkey").cast("string")).alias("src"),
        F.concat(F.lit("s"), F.col("l_suppkey").cast("string")).alias("dst"),
        "n",
    )
    return pairs.repartition(parts, "src", "dst").groupBy("src", "dst").agg(F.sum("n").alias("mult"))
