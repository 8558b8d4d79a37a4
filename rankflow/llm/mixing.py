"""Mixing sources to target weights by entropy balancing.

Each source is to give a set number of words.  Among all document rates that
give it, balancing takes those closest to one copy each, in relative entropy
weighted towards long texts.  Those rates tilt exponentially with the logarithm
of a text's length; with at most ``max_copies`` copies they are

    rate(size) = max_copies * sigmoid(logit(1 / max_copies) + tilt * log(1 + size))

The one unknown per source, the tilt, is the root of a convex dual's gradient.
Newton's method finds it for all sources at once, with one distributed sum per
step over a table of (source, size, count).  Rates are then rounded to whole
copies so that a source's rounding errors cancel.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import saved
from rankflow.operators.ordering import with_global_position

WORDS = r"[^\x20\x09-\x0D]+"
#: Steps until a tilt is settled; each halves its bracket at least.
MAX_STEPS = 60


@dataclass
class Source:
    """A source's size in words, its target, and the search for its tilt."""

    size: int
    target: float
    tilt: float = 0.0
    low: float = -64.0
    high: float = 64.0
    settled: bool = False
    #: Every document is taken as often as allowed.
    full: bool = False


def target_words(sizes: list[int], weights: tuple[float, ...], max_copies: int) -> list[float]:
    """Shares of the total by weight; what exceeds ``max_copies`` times a source's size is shared out again."""
    weight = [weights[i % len(weights)] for i in range(len(sizes))]
    targets, open_, left = [0.0] * len(sizes), set(range(len(sizes))), float(sum(sizes))
    while open_:
        unit = left / sum(weight[i] for i in open_)
        full = {i for i in open_ if weight[i] * unit > max_copies * sizes[i]}
        for i in full or open_:
            targets[i] = float(max_copies * sizes[i]) if full else weight[i] * unit
            left -= targets[i]
        open_ = open_ - full if full else set()
    return targets


def _rate(size: Column, tilt: Column, max_copies: int) -> Column:
    odds = -math.log(max_copies - 1) + tilt * F.log1p(size)
    return max_copies / (1 + F.exp(-odds))


def _tilts(spark, sources: dict) -> DataFrame:
    rows = [(name, s.size, s.target, s.tilt, s.full) for name, s in sources.items()]
    return spark.createDataFrame(rows, "name STRING, source_size LONG, target DOUBLE, tilt DOUBLE, full BOOLEAN")


def _balanced(groups: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """The settled tilt and the target of each source; ``groups`` is ``(source, size, n)``."""
    spark = groups.sparkSession
    rows = groups.groupBy("source").agg(F.sum(F.col("size") * F.col("n")).alias("size")).collect()
    rows.sort(key=lambda r: (r["source"] is None, (r["source"] or "").encode("utf-32-be", "surrogatepass")))
    targets = target_words([r["size"] for r in rows], weights, max_copies)
    sources = {r["source"]: Source(r["size"], t) for r, t in zip(rows, targets)}
    for s in sources.values():
        if s.target >= max_copies * s.size:
            s.full = s.settled = True
    for _ in range(MAX_STEPS):
        if all(s.settled for s in sources.values()):
            break
        rate, words = _rate(F.col("size"), F.col("tilt"), max_copies), F.col("n") * F.col("size")
        sums = (
            groups.join(_tilts(spark, sources), F.col("source").eqNullSafe(F.col("name")))
            .groupBy("source")
            .agg(F.sum(words * rate).alias("words"), F.sum(words * F.log1p("size") * rate * (1 - rate / max_copies)).alias("slope"))
        )
        for r in sums.collect():
            s = sources[r["source"]]
            excess = r["words"] - s.target
            s.settled = s.settled or abs(excess) <= 1e-6 * s.target + 0.5
            if s.settled:
                continue
            s.low, s.high = (s.low, s.tilt) if excess > 0 else (s.tilt, s.high)
            step = s.tilt - excess / r["slope"] if r["slope"] > 0 else s.low
            s.tilt = step if s.low < step < s.high else (s.low + s.high) / 2
    return _tilts(spark, sources)


def _whole_copies(max_copies: int):
    """Copies for each group of equal texts' sizes; what rounding adds or drops is made up by the next size."""

    def run(pdf):
        pdf = pdf.sort_values("size", ascending=False)
        copies, owed = [], 0.0
        for size, n, rate in zip(pdf["size"], pdf["n"], pdf["rate"]):
            owed += size * n * rate
            c = min(max(round(owed / size), 0), max_copies * n) if size else n
            copies.append(c)
            owed -= c * size
        return pdf.assign(copies=copies)[["source", "size", "copies"]]

    return run


def copies_by_size(sized: DataFrame, weights: tuple[float, ...], max_copies: int) -> DataFrame:
    """How often to take the documents of each source and size.

    ``sized`` is ``(source, size, h)``.  Returns ``(source, size, base, last,
    source_size, target)``: ``base`` copies of each, and one more where ``h <=
    last``.
    """
    groups = saved(sized.groupBy("source", "size").agg(F.count(F.lit(1)).alias("n")), "mix-sizes")
    tilts = _balanced(groups, weights, max_copies)
    rate = F.when(F.col("full"), F.lit(float(max_copies))).otherwise(_rate(F.col("size"), F.col("tilt"), max_copies))
    rated = groups.join(tilts, F.col("source").eqNullSafe(F.col("name"))).withColumn("rate", rate)
    whole = rated.groupBy("source").applyInPandas(_whole_copies(max_copies), "source STRING, size LONG, copies LONG")
    same = lambda a, b: a["source"].eqNullSafe(b["source"]) & (a["size"] == b["size"])
    counted = rated.join(whole, same(rated, whole)).select(
        rated["source"], rated["size"], "source_size", "target",
        F.floor(F.col("copies") / F.col("n")).alias("base"), (F.col("copies") % F.col("n")).alias("more"),
    )
    counted = saved(counted, "mix-copies")
    # The documents that get one more copy are those with the smallest hashes.
    placed = with_global_position(sized, [F.col("source"), F.col("size"), F.col("h")])
    first = placed.groupBy("source", "size").agg(F.min("place").alias("first"))
    limits = counted.where("more > 0").join(first, same(counted, first)).select(
        (F.col("first") + F.col("more") - 1).alias("place")
    )
    last = placed.join(limits, "place").select("source", "size", F.col("h").alias("last"))
    return counted.join(last, same(counted, last), "left").select(
        counted["source"], counted["size"], "base", "last", "source_size", "target"
    )


def with_copies(
    docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), max_copies: int = 3,
    id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
) -> DataFrame:
    """``docs`` with one column ``mix``: ``size``, ``source_size``, ``target`` and ``copies``.

    Sources, in code point order with null last, take ``weights`` in turn.
    Together they give as many words as there are; none gives more than
    ``max_copies`` times its own.  Texts without words are taken once.
    Documents are chosen by a hash, so reruns agree and repeated rows fare alike.
    """
    size = F.coalesce(F.regexp_count(F.col(text_col), F.lit(WORDS)), F.lit(0)).cast("long")
    chosen = F.xxhash64(F.col(id_col), F.col(text_col))
    sized = saved(docs.select(F.col(source_col).cast("string").alias("source"), size.alias("size"), chosen.alias("h")), "mix-documents")
    plan = copies_by_size(sized, weights, max_copies).select(
        F.col("source").alias("_source"), F.col("size").alias("_size"), F.struct("base", "last", "source_size", "target").alias("_plan")
    )
    names = [F.col(f"`{c}`") for c in docs.columns if c != "mix"]
    keyed = docs.withColumn("_words", size).withColumn("_hash", chosen)
    p = F.col("_plan")
    copies = p["base"] + F.when(F.col("_hash") <= p["last"], 1).otherwise(0)
    mix = F.struct(F.col("_size").alias("size"), p["source_size"].alias("source_size"), p["target"].alias("target"), copies.cast("long").alias("copies"))
    return keyed.join(plan, keyed[source_col].eqNullSafe(plan["_source"]) & (keyed["_words"] == plan["_size"])).select(
        *names, mix.alias("mix")
    )


def mixed(docs: DataFrame, **how) -> DataFrame:
    """``docs`` with each row repeated as often as the mix takes it."""
    taken = with_copies(docs, **how).where("mix.copies > 0")
    return taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("mix.copies")))).select(*[f"`{c}`" for c in docs.columns])


def mixing_report(spark, tables_dir: str) -> DataFrame:
    """How many words the mix takes of each document, and its source's target."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "source", "text")
    m = F.col("mix")
    return with_copies(docs).select(
        "doc_id", m["size"].alias("size"), m["source_size"].alias("source_size"), m["target"].alias("target"),
        (m["size"] * m["copies"]).alias("taken"),
    )
