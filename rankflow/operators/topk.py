"""Top-k per group that stays balanced when one group holds most rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k_per_group(
    df: DataFrame, group_cols: list[str], order: list[Column], k: int, buckets: int = 64, key: str = "vertex"
) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered ``place`` 1..k.

    Two phases: first the top ``k`` inside each (group, hash bucket of
    ``key``), then the top ``k`` of each group among at most ``buckets * k``
    survivors.  A window over one huge group therefore never sorts the whole
    group in a single task.
    """
    salted = df.withColumn("_bucket", F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)))
    local = Window.partitionBy(*group_cols, "_bucket").orderBy(*order)
    survivors = salted.withColumn("_local", F.row_number().over(local)).where(F.col("_local") <= k)
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return (
        survivors.withColumn("place", F.row_number().over(final))
        .where(F.col("place") <= k)
        .drop("_bucket", "_local")
    )
