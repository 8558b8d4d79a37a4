"""Drawing the documents that look most like a target collection, by importance resampling.

Words, or runs of them, are hashed into buckets.  A bucket's gain is the
logarithm of how much more frequent it is in the target than in the documents;
a document's weight is the sum over its features.  Noise from a Gumbel
distribution on top turns "the highest scores" into a draw without replacement
with probabilities that follow the weights.

The highest scores are found without sorting all documents: exact counts over
the stored scores narrow down the last score that is drawn, and then, among
the documents that have it, the last id.  Only the drawn rows are sorted, over
many tasks.
"""

from __future__ import annotations

import math
from hashlib import sha256
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import saved

#: A-Z count as a-z; ASCII characters other than letters and digits separate words.
_AS_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or 48 <= b <= 57 or 97 <= b <= 122 else 32 for b in range(256))
REMEMBERED = 500_000
#: Places at which one job counts the rows below; each job narrows the range down by so much.
CUTS = 16


class Buckets(dict):
    """The bucket of each feature."""

    def __init__(self, n: int, longest: int):
        super().__init__()
        self.n, self.longest = n, longest

    def __missing__(self, feature: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        self[feature] = bucket = crc32(feature) % self.n
        return bucket

    def of(self, text: bytes | None) -> tuple[int, np.ndarray]:
        """How many words a text has, and the buckets of all runs of up to ``longest`` words."""
        words = (text or b"").translate(_AS_WORDS).split()
        found = [np.fromiter(map(self.__getitem__, words), np.int64, len(words))]
        for size in range(2, self.longest + 1):
            runs = [b" ".join(run) for run in zip(*(words[i:] for i in range(size)))]
            found.append(np.fromiter(map(self.__getitem__, runs), np.int64, len(runs)))
        return len(words), np.concatenate(found)


def bucket_counts(texts: DataFrame, text_col: str, buckets: int, longest: int) -> np.ndarray:
    """How many features of all texts fall into each bucket; one row per bucket reaches the driver."""

    def run(batches):
        known, total = Buckets(buckets, longest), np.zeros(buckets, np.int64)
        for batch in batches:
            for text in batch.column(0).cast(pa.binary()):
                total += np.bincount(known.of(text.as_py())[1], minlength=buckets)
        filled = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(filled), pa.array(total[filled])], names=["bucket", "n"])

    out = np.zeros(buckets, np.int64)
    for row in texts.select(text_col).mapInArrow(run, "bucket BIGINT, n BIGINT").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        out[row["bucket"]] = row["n"]
    return out


def gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the log ratio of each bucket's smoothed shares, rounded down."""
    n, all_documents, all_target = len(documents), int(documents.sum()), int(target.sum())
    ratios = [(t + 1) * (all_documents + n) / ((s + 1) * (all_target + n)) for s, t in zip(documents.tolist(), target.tolist())]
    return np.array([math.floor(1000 * math.log(r)) for r in ratios], np.int64)


def gumbel(seed: int, doc_id) -> int:
    """A thousand times a standard Gumbel variate, rounded down, fixed by the seed and the id."""
    h = int(sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))


def smallest_reaching(rows: DataFrame, value: Column, wanted: int) -> int:
    """The smallest ``v`` such that at least ``wanted`` rows have ``value <= v``; there must be as many rows."""
    rows = rows.select(value.alias("v"))
    low, high = rows.agg(F.min("v"), F.max("v")).first()
    low -= 1
    while high - low > 1:
        cuts = sorted({low + (high - low) * i // CUTS for i in range(1, CUTS)} - {low})
        below = rows.agg(*[F.count(F.when(F.col("v") <= c, 1)) for c in cuts]).first()
        enough = [c for c, n in zip(cuts, below) if n >= wanted]
        low, high = max([low] + [c for c, n in zip(cuts, below) if n < wanted]), min([high] + enough)
    return high


def numbered(rows: DataFrame, order: list[Column], name: str) -> DataFrame:
    """``rows`` with their place in ``order``, from 1; sorted in ranges, so that no task gets them all."""
    at = F.monotonically_increasing_id()
    placed = saved(rows.repartitionByRange(*order).sortWithinPartitions(*order).withColumn("_at", at), "placed")
    part = F.shiftright("_at", 33)
    sizes = sorted(placed.groupBy(part.alias("part")).count().collect())
    before, starts = 0, []
    for number, n in sizes:
        starts.append((number, before))
        before += n
    offsets = rows.sparkSession.createDataFrame(starts, "_part LONG, _before LONG")
    index = F.col("_at") - F.shiftleft("_part", 33)
    return (
        placed.join(F.broadcast(offsets), part == F.col("_part"))
        .withColumn(name, F.col("_before") + index + 1).drop("_at", "_part", "_before")
    )


def resampled(
    docs: DataFrame, target: DataFrame, percent: int = 10, min_words: int = 20, longest: int = 1, buckets: int = 10_000,
    seed: int = 2024, id_col: str = "doc_id", text_col: str = "text", target_text_col: str = "text",
) -> DataFrame:
    """``(<id_col>, n_features, weight, score, rank)`` for every row of ``docs``.

    ``percent`` of the documents with at least ``min_words`` words are drawn,
    rounded down; ``rank`` is their place by score, ties by the smaller id, and
    null for all others.  Features are runs of 1 to ``longest`` words.  Ids are
    whole numbers; a null id comes last among ties.  Null texts have no words
    and weigh nothing.  Repeated rows count each for itself; where only some of
    several equal rows can be drawn, any of them are.
    """
    docs = docs.select(F.col(f"`{id_col}`").cast("bigint").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    gain = gains(
        bucket_counts(docs, "text", buckets, longest),
        bucket_counts(target.select(F.col(f"`{target_text_col}`").alias("text")), "text", buckets, longest),
    )
    shared = docs.sparkSession.sparkContext.broadcast(gain)

    def score(batches):
        known, gain = Buckets(buckets, longest), shared.value
        for batch in batches:
            ids, rows = batch.column(0).to_pylist(), []
            for doc_id, text in zip(ids, batch.column(1).cast(pa.binary())):
                words, found = known.of(text.as_py())
                weight = int(gain[found].sum())
                rows.append((words, len(found), weight, weight + gumbel(seed, doc_id)))
            columns = [pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 4
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], names=["doc_id", "n_words", "n_features", "weight", "score"])

    fields = "doc_id BIGINT, n_words BIGINT, n_features BIGINT, weight BIGINT, score BIGINT"
    scores = saved(docs.mapInArrow(score, fields).withColumn("row", F.monotonically_increasing_id()), "scores")
    able = scores.where(F.col("n_words") >= min_words)
    quota = able.count() * percent // 100
    out = [F.col("doc_id").alias(id_col), "n_features", "weight", "score"]
    if not quota:
        return scores.select(*out, F.lit(None).cast("bigint").alias("rank"))
    last_score = -smallest_reaching(able, -F.col("score"), quota)
    left = quota - able.where(F.col("score") > last_score).count()
    id_or_last = F.coalesce("doc_id", F.lit(2**63 - 1))
    last_id = smallest_reaching(able.where(F.col("score") == last_score), id_or_last, left)
    drawn = (F.col("n_words") >= min_words) & ((F.col("score") > last_score) | ((F.col("score") == last_score) & (id_or_last <= last_id)))
    ranked = numbered(scores.where(drawn), [F.desc("score"), id_or_last.asc(), F.asc("row")], "rank")
    # Equal rows at the very end can be more than are wanted.
    rank = F.when(F.col("rank") <= quota, F.col("rank"))
    return ranked.select(*out, rank.alias("rank")).unionByName(scores.where(~drawn).select(*out, F.lit(None).cast("bigint").alias("rank")))


def resampling_report(spark, tables_dir: str) -> DataFrame:
    """A tenth of the documents, drawn for their likeness to the benchmark's texts."""
    docs, target = (spark.read.parquet(f"{tables_dir}/{name}.parquet") for name in ("documents", "benchmark"))
    return resampled(docs, target)
