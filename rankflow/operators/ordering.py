"""Global order statistics without funnelling rows through one task.

A global row number or running total (``place``, cumulative share, equal
count tiers) is the classic case where a window without ``PARTITION BY``
would move every row to a single task.  Instead the rows are range-partitioned
on the sort key, each partition is sorted locally, and a tiny table of
per-partition counts and sums (one row per partition) gives each partition
its starting offset.  The local running values are then computed per
partition with an Arrow-batched ``mapInPandas`` that keeps a carry across
batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankflow.workspace import ensure_checkpoint_dir, shuffle_partitions


def with_global_position(
    df: DataFrame,
    order: list[Column],
    position_col: str = "place",
    running_sum: str | None = None,
    running_col: str = "running",
    partitions: int | None = None,
) -> DataFrame:
    """Add a 1-based ``position_col`` in ``order`` (and optionally a running sum).

    ``order`` must be a total order (end it with a unique column) for the
    positions to be deterministic.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    nparts = partitions or shuffle_partitions(spark)
    ranged = (
        df.repartitionByRange(nparts, *order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .checkpoint(eager=True)
    )
    aggs = [F.count(F.lit(1)).alias("n")]
    if running_sum is not None:
        aggs.append(F.sum(F.col(running_sum).cast("double")).alias("s"))
    sizes = {row["_pid"]: row for row in ranged.groupBy("_pid").agg(*aggs).collect()}
    count_offset, sum_offset = {}, {}
    total_n, total_s = 0, 0.0
    for pid in sorted(sizes):
        count_offset[pid], sum_offset[pid] = total_n, total_s
        total_n += sizes[pid]["n"]
        if running_sum is not None:
            total_s += sizes[pid]["s"] or 0.0

    out_fields = list(ranged.schema.fields) + [T.StructField(position_col, T.LongType(), False)]
    if running_sum is not None:
        out_fields.append(T.StructField(running_col, T.DoubleType(), True))
    out_schema = T.StructType(out_fields)

    def number(batches):
        next_pos, carry = None, 0.0
        for pdf in batches:
            if pdf.empty:
                continue
            if next_pos is None:
                pid = int(pdf["_pid"].iloc[0])
                next_pos = count_offset[pid] + 1
                carry = sum_offset.get(pid, 0.0)
            n = len(pdf)
            pdf[position_col] = range(next_pos, next_pos + n)
            next_pos += n
            if running_sum is not None:
                local = pdf[running_sum].astype("float64").fillna(0.0).cumsum() + carry
                carry = float(local.iloc[-1])
                pdf[running_col] = local
            yield pdf

    return ranged.mapInPandas(number, out_schema).drop("_pid")
