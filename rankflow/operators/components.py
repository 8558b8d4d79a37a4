"""Connected components in about log(n) rounds, by alternating star contractions.

The graph is repeatedly rewritten into an equivalent one with shorter paths:

* *large star*: every vertex links its larger neighbours to the smallest
  vertex it knows;
* *small star*: every vertex links itself and its smaller neighbours to the
  smallest of them.

Both keep the components and the number of links, and the distance to the
smallest vertex of a component shrinks geometrically, so a long chain takes no
more rounds than a few dozen.  When a round changes nothing, every vertex is
linked straight to the smallest vertex of its component.

The smallest neighbour is a partial aggregate, so a hub adjacent to a tenth of
the graph is combined before the shuffle, and the join that hands it out is a
plain equi-join whose large partitions adaptive execution can split.  Each
round is written to the job folder, which cuts the lineage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rankflow.operators.engine import number_vertices, vertex_id
from rankflow.sources import fs
from rankflow.workspace import new_job_dir


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` holds each link once as (high, low); returns the same form."""
    both = links.select(F.col("high").alias("u"), F.col("low").alias("v")).unionAll(
        links.select(F.col("low").alias("u"), F.col("high").alias("v"))
    )
    smallest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.where("v > u").join(smallest, "u").select(F.col("v").alias("high"), F.col("m").alias("low")).distinct()


def _small_star(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("m"))
    moved = links.join(smallest, "high").where("low > m").select(F.col("low").alias("high"), F.col("m").alias("low"))
    return moved.unionAll(smallest.select("high", F.col("m").alias("low"))).distinct()


def component_links(links: DataFrame, work_dir: str | None = None) -> tuple[DataFrame, int]:
    """Link every vertex straight to the smallest vertex of its component.

    ``links`` has two columns of one orderable type.  Returns ``(vertex,
    component)`` for each vertex that is not itself the smallest of its
    component, and the number of rounds taken.  Links with a null end and
    self-links connect nothing and are ignored; no links give an empty result.
    """
    spark: SparkSession = links.sparkSession
    work_dir = (work_dir or new_job_dir(spark, "components")).rstrip("/")
    a, b = (F.col(f"`{c}`") for c in links.columns)
    current = links.where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()
    last, rounds = None, 0
    while True:
        path = f"{work_dir}/links-{rounds:04d}"
        seen = Observation(f"links-{rounds}")
        current.observe(
            seen, F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("high", "low")).alias("digest")
        ).write.mode("overwrite").parquet(path)
        state = (seen.get["n"], seen.get["digest"])
        if rounds:
            fs.delete_own(spark, f"{work_dir}/links-{rounds - 1:04d}")
        written = spark.read.schema(current.schema).parquet(path)
        if state == last or not state[0]:
            return written.select(F.col("high").alias("vertex"), F.col("low").alias("component")), rounds
        last, rounds = state, rounds + 1
        current = _small_star(_large_star(written))


def weakly_connected_components(edges: DataFrame, work_dir: str | None = None) -> DataFrame:
    """``(vertex, component)`` for every vertex of ``edges (src, dst)``; direction is ignored.

    A component is named by its smallest vertex id, in code point order.
    """
    work_dir = (work_dir or new_job_dir(edges.sparkSession, "components")).rstrip("/")
    # Rounds handle numbers, which are shorter and faster to compare than names.
    vertices, salt = number_vertices(edges.select("src", "dst", F.lit(1).alias("mult_0")), f"{work_dir}/vertices/{uuid.uuid4().hex[:8]}")
    named = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    linked, _ = component_links(named.select(vertex_id("src", salt).alias("src"), vertex_id("dst", salt).alias("dst")), work_dir)
    labels = vertices.join(linked.withColumnRenamed("vertex", "id"), "id", "left").select("vertex", F.coalesce("component", "id").alias("label"))
    smallest = labels.groupBy("label").agg(F.min("vertex").alias("component"))
    return labels.join(smallest, "label").select("vertex", "component")
