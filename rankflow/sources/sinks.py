"""Text sinks for rank state and rankings.

* Rank state is written as ``vertex<TAB>rank<TAB>n1<TAB>n2...`` lines,
  hash-partitioned by vertex into a fixed number of files, so every line of
  a vertex lands in one file.
* Rankings (and other two-column reports) are written as headerless
  ``vertex<TAB>value`` lines, range-partitioned on the value so that the
  files, read in name order, are one globally sorted list.

Both replace older output at the target and refuse a target that holds any
of the plan's own input files, because overwriting would delete the input
before it is read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankflow.functions.text import format_rank
from rankflow.operators.ordering import with_global_position
from rankflow.sources import fs
from rankflow.workspace import new_job_dir


class OutputHoldsInputError(ValueError):
    """The output path contains files that the plan reads."""


def refuse_own_input(df: DataFrame, path: str) -> None:
    """Raise if ``path`` equals or contains any input file of ``df``."""
    target = fs.qualify(df.sparkSession, path)
    for f in df.inputFiles():
        qualified = fs.qualify(df.sparkSession, f)
        if qualified == target or qualified.startswith(target + "/"):
            raise OutputHoldsInputError(f"refusing to overwrite {path}: it holds the job's input {f}")


def state_text(state: DataFrame) -> DataFrame:
    """One text line per state row: vertex, rank and each neighbour, tab-separated."""
    return state.select(
        F.concat_ws("\t", F.col("vertex"), format_rank(F.col("rank")), F.coalesce(F.col("neighbors"), F.array()))
        .alias("value")
    )


def write_rank_state(state: DataFrame, path: str, num_files: int) -> None:
    """Write ``(vertex, rank, neighbors)`` as tab-separated text in ``num_files`` files."""
    refuse_own_input(state, path)
    state_text(state.repartition(num_files, "vertex")).write.mode("overwrite").text(path)


def write_ranking(ranks: DataFrame, path: str, num_files: int, value_col: str = "rank") -> None:
    """Write ``(vertex, value)`` as ``vertex<TAB>value`` lines, highest value first.

    Files in name order hold one globally sorted list: value descending, then
    vertex ascending.  The rows are computed once and kept until they are
    sorted, because finding the ranges reads them a second time.
    """
    refuse_own_input(ranks, path)
    spark, kept = ranks.sparkSession, new_job_dir(ranks.sparkSession, "unsorted")
    rows = ranks.select("vertex", value_col)
    rows.write.parquet(kept)
    order = [F.col(value_col).desc(), F.col("vertex").asc()]
    (
        spark.read.schema(rows.schema).parquet(kept).repartitionByRange(num_files, *order)
        .sortWithinPartitions(*order)
        .select(F.concat_ws("\t", F.col("vertex"), format_rank(F.col(value_col))).alias("value"))
        .write.mode("overwrite")
        .text(path)
    )
    fs.delete_own(spark, kept)


def read_lines_in_order(spark: SparkSession, path: str) -> DataFrame:
    """Lines of the text files in ``path`` with their 1-based position over all files.

    The position follows file-name order, then order within each file; it is
    computed from each line's file, block offset and scan order, not by
    sorting on the content.
    """
    raw = spark.read.text(path).select(
        F.input_file_name().alias("_file"),
        F.input_file_block_start().alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.col("value").alias("line"),
    )
    ordered = with_global_position(raw, [F.col("_file"), F.col("_block"), F.col("_seq")], "place")
    return ordered.drop("_file", "_block", "_seq")
