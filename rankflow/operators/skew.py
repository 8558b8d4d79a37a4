"""Joins whose large side may have one key on a large part of its rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def spread_join(rows: DataFrame, lookup: DataFrame, key: str, spread_by: str, how: str = "inner", parts: int = 16) -> DataFrame:
    """Join ``rows`` to ``lookup`` on ``key``, the rows of one key dealt over ``parts`` tasks by their ``spread_by``.

    Each lookup row is repeated once a part, so ``lookup`` should be much
    smaller than ``rows``.
    """
    dealt = rows.withColumn("_part", F.pmod(F.xxhash64(spread_by), F.lit(parts)).cast("int"))
    repeated = lookup.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    return dealt.join(repeated, [key, "_part"], how).drop("_part")
