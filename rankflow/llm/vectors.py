"""Exact top-k search by inner product with a KD-tree per shard.

Vectors are dealt into shards of bounded size, and each shard gets a KD-tree:
median splits along the widest side, with a tight bounding box at every node.
The best inner product a box can offer a query is a sum over dimensions, so a
query visits the nodes best first and stops at the first whose bound is below
its k-th best score so far.

Queries travel in blocks of bounded size.  A block visits the shards of a lane
one after another and takes its k-th best scores along, so later shards are cut
off sooner.  Lanes run in parallel, and the best of each lane are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tables import saved

SCALE = 1024
SHARD_ROWS = 4096
LEAF_ROWS = 64
QUERY_BLOCK = 1024
SHARDS_PER_LANE = 4


def _tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the rows, nodes as (first row, end row, left child, right child) and their boxes."""
    order, nodes, boxes = np.arange(len(vectors)), [[0, len(vectors), -1, -1]], []
    for at, node in enumerate(nodes):  # grows while it is read
        start, end = node[:2]
        rows = vectors[order[start:end]]
        low, high = rows.min(0), rows.max(0)
        boxes.append((low, high))
        side = int(np.argmax(high - low))
        if end - start > LEAF_ROWS and high[side] > low[side]:
            middle = (end - start) // 2
            order[start:end] = order[start:end][np.argpartition(rows[:, side], middle)]
            node[2:] = len(nodes), len(nodes) + 1
            nodes += [[start, start + middle, -1, -1], [start + middle, end, -1, -1]]
    return order, np.array(nodes, np.int32), np.array(boxes, np.int64)


def _largest(a: np.ndarray, b: np.ndarray) -> float:
    """No product, nor any sum on the way to it, is larger than this."""
    return float(np.abs(a).max(initial=0)) * float(np.abs(b).max(initial=0)) * a.shape[-1]


def _exact(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``a @ b`` of whole numbers, by floating point where that is exact."""
    return (a.astype(float) @ b.astype(float)).astype(np.int64) if _largest(a, b) < 2**53 else a @ b


def _bounds(queries: np.ndarray, boxes: np.ndarray) -> np.ndarray:
    """The most that a vector in each box can score for each query; above it where rounding may matter."""
    up, down = np.maximum(queries, 0).astype(float), np.minimum(queries, 0).astype(float)
    most = _largest(queries, boxes)
    return up @ boxes[:, 1].T + down @ boxes[:, 0].T + (most * 1e-12 if most >= 2**53 else 0)


class _Block:
    """A block of queries with the k best ``(score, -id, row)`` found so far for each."""

    def __init__(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, k: int):
        self.rows, self.ids, self.vectors, self.k = rows, ids, vectors, k
        self.best: list[list[tuple]] = [[] for _ in rows]

    def search(self, rows: np.ndarray, ids: np.ndarray, vectors: np.ndarray, nodes: np.ndarray, boxes: np.ndarray) -> None:
        bounds = _bounds(self.vectors, boxes)
        spans = nodes.tolist()
        for q, (bound, best) in enumerate(zip(bounds.tolist(), self.best)):
            queue = [(-bound[0], 0)]
            while queue:
                limit, at = heapq.heappop(queue)
                if len(best) == self.k and -limit < best[0][0]:
                    break
                start, end, left, right = spans[at]
                if left >= 0:
                    heapq.heappush(queue, (-bound[left], left))
                    heapq.heappush(queue, (-bound[right], right))
                    continue
                scores = _exact(vectors[start:end], self.vectors[q])
                near = np.flatnonzero(scores >= best[0][0]) if len(best) == self.k else range(end - start)
                for i in near:
                    if rows[start + i] != self.rows[q]:
                        found = (int(scores[i]), -int(ids[start + i]), int(rows[start + i]))
                        (heapq.heappush if len(best) < self.k else heapq.heappushpop)(best, found)

    def result(self) -> pa.RecordBatch:
        out = [(int(r), int(i), -v, s) for r, i, best in zip(self.rows, self.ids, self.best) for s, v, _ in best]
        names = ["query_row", "query_id", "vec_id", "score"]
        return pa.RecordBatch.from_arrays([pa.array([x[c] for x in out], pa.int64()) for c in range(4)], names=names)


_PACKED = "row BINARY, id BINARY, vector BINARY, nodes BINARY, boxes BINARY"


def _pack(with_tree: bool):
    def run(table: pa.Table) -> pa.Table:
        group = table.column("part")[0].as_py()
        width = table.column("width")[0].as_py()
        rows, ids = (table.column(c).to_numpy() for c in ("row", "id"))
        vectors = table.column("vector").combine_chunks().flatten().to_numpy().reshape(-1, width)
        nodes = boxes = np.empty(0, np.int64)
        if with_tree:
            order, nodes, boxes = _tree(vectors)
            rows, ids, vectors = rows[order], ids[order], vectors[order]
        parts = [np.ascontiguousarray(x).tobytes() for x in (rows, ids, vectors, nodes, boxes)]
        return pa.table({"width": pa.array([width], pa.int32()), "part": pa.array([group], pa.int64())}
                        | {n: pa.array([p], pa.binary()) for n, p in zip(("row", "id", "vector", "nodes", "boxes"), parts)})

    return run


def _visit(k: int):
    def run(batches):
        block = None
        for batch in batches:
            for r in batch.to_pylist():
                whole = lambda name, kind=np.int64: np.frombuffer(r[name], kind)
                vectors = whole("vector").reshape(-1, r["width"])
                if r["is_block"]:
                    if block:
                        yield block.result()
                    block = _Block(whole("row"), whole("id"), vectors, k)
                else:
                    boxes = whole("boxes").reshape(-1, 2, r["width"])
                    block.search(whole("row"), whole("id"), vectors, whole("nodes", np.int32).reshape(-1, 4), boxes)
        if block:
            yield block.result()

    return run


def top_k(vectors: DataFrame, is_query, k: int = 10, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``(query_id, rank, vec_id, score)``: the ``k`` rows with the highest inner product for each query row.

    Components count as ``floor(1024 * x)``.  ``is_query`` is a condition on
    ``vectors``.  A row is no neighbour of itself; a repeated row is one of its
    twin.  Equal scores go to the smaller id.  Rows without an id, and vectors
    that are null, empty, or hold null or non-finite components take no part;
    vectors of different lengths are never compared.  Scores must fit 64 bits.
    """
    raw, v = F.col(vector_col), F.col("vector")
    finite = F.forall(raw, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    table = saved(
        vectors.where(F.col(id_col).isNotNull() & (F.size(raw) > 0) & finite).select(
            F.monotonically_increasing_id().alias("row"), F.col(id_col).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("asks"),
            F.transform(raw, lambda x: F.floor(SCALE * x.cast("double")).cast("long")).alias("vector"),
        ),
        "vectors",
    ).withColumn("width", F.size(v))
    n, asking = table.agg(F.count(F.lit(1)), F.count_if("asks")).first()
    shards, n_blocks = max(1, math.ceil(n / SHARD_ROWS)), max(1, math.ceil(asking / QUERY_BLOCK))
    lanes = math.ceil(shards / SHARDS_PER_LANE)

    def packed(rows: DataFrame, parts: int, with_tree: bool) -> DataFrame:
        dealt = rows.select("width", F.pmod(F.xxhash64("row"), F.lit(parts)).alias("part"), "row", "id", "vector")
        return dealt.groupBy("width", "part").applyInArrow(_pack(with_tree), f"width INT, part BIGINT, {_PACKED}")

    content = ["width", "row", "id", "vector", "nodes", "boxes"]
    trees = packed(table, shards, True).select(
        F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("block"), F.pmod("part", F.lit(lanes)).alias("lane"), F.lit(False).alias("is_block"), *content
    )
    queries = packed(table.where("asks"), n_blocks, False).select(
        F.col("part").alias("block"), F.explode(F.sequence(F.lit(0), F.lit(lanes - 1))).alias("lane"), F.lit(True).alias("is_block"), *content
    )
    blocks = queries.select("block", "width").distinct()
    meeting = (
        trees.join(blocks, ["block", "width"], "left_semi").unionByName(queries)
        .repartition("width", "block", "lane").sortWithinPartitions("width", "block", "lane", F.col("is_block").desc())
    )
    found = meeting.select("is_block", *content).mapInArrow(_visit(k), "query_row BIGINT, query_id BIGINT, vec_id BIGINT, score BIGINT")
    ranked = Window.partitionBy("query_row").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(ranked)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def neighbours_report(spark, tables_dir: str) -> DataFrame:
    """The ten best matches in the ``embeddings`` table for every hundredth id."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet").select("vec_id", "embedding")
    return top_k(vectors, F.col("vec_id") % 100 == 0)
