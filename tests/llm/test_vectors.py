import math
import random

import pytest
from pyspark.sql import functions as F

from rankflow.llm import vectors as V


def expected(rows, k=10):
    usable = [
        (n, i, [math.floor(1024 * x) for x in v])
        for n, (i, v) in enumerate(rows)
        if i is not None and v and all(x is not None and math.isfinite(x) for x in v)
    ]
    out = []
    for n, i, q in usable:
        if i % 10 == 0:
            scored = sorted((-sum(a * b for a, b in zip(q, v)), j) for m, j, v in usable if m != n and len(v) == len(q))
            out += [(i, r + 1, j, -s) for r, (s, j) in enumerate(scored[:k])]
    return sorted(out)


@pytest.mark.parametrize("shard,leaf,block", [(4096, 64, 1024), (40, 4, 7), (7, 1, 1)])
def test_matches_brute_force(spark, monkeypatch, shard, leaf, block):
    monkeypatch.setattr(V, "SHARD_ROWS", shard)
    monkeypatch.setattr(V, "LEAF_ROWS", leaf)
    monkeypatch.setattr(V, "QUERY_BLOCK", block)
    rng = random.Random(shard)
    # Coarse components give many equal scores.
    rows = [(i, [rng.randint(-3, 3) / 4 for _ in range(5)]) for i in range(300)]
    rows += [(20, rows[20][1]), (None, [1.0] * 5), (400, None), (410, []), (420, [1.0, None, 0, 0, 0]), (430, [float("nan")] * 5)]
    rows += [(440, [float("inf")] * 5), (450, [0.5, -0.25]), (451, [3.0, 1.0]), (460, [1e9, -1e9, 0.0, 0.0, 0.0]), (470, [0.0])]
    table = spark.createDataFrame([(i, v and [None if x is None else float(x) for x in v], 1) for i, v in rows], "vec_id LONG, embedding ARRAY<DOUBLE>, id INT")
    got = sorted(tuple(r) for r in V.top_k(table, F.col("vec_id") % 10 == 0).collect())
    assert got == expected(rows)


def test_no_vectors(spark):
    table = spark.createDataFrame([], "vec_id LONG, embedding ARRAY<FLOAT>")
    assert V.top_k(table, F.col("vec_id") % 100 == 0).collect() == []
