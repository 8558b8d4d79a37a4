"""Near-duplicate detection by SimHash with covering locality-sensitive hashing.

Each text gets a 64-bit fingerprint: bit ``i`` is the majority of bit ``i``
over the hashes of its word shingles.  Texts are near-duplicates when their
fingerprints differ in few bits.

Candidate search uses a covering family of bit masks.  For radius ``r``, every
bit position gets a vector of ``r + 1`` bits; each of the ``2**(r+1) - 1``
non-zero vectors gives one mask, which keeps the positions whose vector has an
odd product with it.  Two fingerprints that differ in at most ``r`` positions
agree under at least one mask: ``r`` vectors cannot span ``r + 1`` dimensions,
so some mask leaves out all positions where they differ.  So no pair within the radius is missed, whatever the data.

A bucket (mask, masked bits) may hold very many fingerprints.  No bucket emits
its pairs: a small one is linked into trees inside its task, and a large one
links through midpoints.  Two fingerprints within an even number ``r`` of bits
have a value at most ``r/2`` bits from both, and any two fingerprints with such
a value are within ``r`` bits.  So each member emits all values that near, and
members that share one are linked to the smallest of them.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.tables import saved
from rankflow.operators.components import component_links

BITS = 64
SHINGLE_SEED = 42
#: Members of a bucket that are compared with each other inside one task.
DENSE_BUCKET = 16384
_HASHES_AT_ONCE = 1 << 16


def covering_masks(radius: int) -> list[int]:
    """Bit masks such that any ``radius`` positions are left out by one of them together."""
    n = 2 ** (radius + 1)
    vectors = [1 + (i * 11) % (n - 1) for i in range(BITS)] if n > 2 else [1] * BITS
    return [sum(1 << i for i, v in enumerate(vectors) if (v & m).bit_count() % 2) for m in range(1, n)]


def text_fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of one text; 0 for a text without words.  A-Z count as a-z."""
    words = (text or "").encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = memoryview(b" ".join(words))
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    width = min(shingle_words, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest, total, set_bits = xxhash.xxh64_intdigest, 0, np.zeros(BITS, np.int64)
    hashes = np.fromiter((digest(joined[a:b], SHINGLE_SEED) for a, b in spans), np.uint64)
    for at in range(0, len(hashes), _HASHES_AT_ONCE):
        part = hashes[at : at + _HASHES_AT_ONCE]
        set_bits += np.unpackbits(part.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
        total += len(part)
    return int(np.packbits(set_bits * 2 > total, bitorder="little").view("<u8")[0])


def with_fingerprints(docs: DataFrame, columns: list[str], shingle_words: int = 4, text_col: str = "text") -> DataFrame:
    """``columns`` of every row and ``fp``, the fingerprint of its text as a signed 64-bit number."""
    rows = docs.select(*[F.col(f"`{c}`") for c in columns], F.col(text_col).alias("_text"))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields[:-1])

    def run(batches):
        for batch in batches:
            prints = np.array([text_fingerprint(t.as_py(), shingle_words) for t in batch.column(len(columns))], np.uint64)
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:-1], pa.array(prints.view(np.int64))], names=[*columns, "fp"]
            )

    return rows.mapInArrow(run, f"{fields}, fp BIGINT")


def _tree_links(members: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links within ``radius`` that join ``members`` as all such links would."""
    left, out = members, []
    while len(left):
        frontier, left = left[:1], left[1:]
        while len(frontier) and len(left):
            near = np.bitwise_count(frontier[:1] ^ left) <= radius
            out += [(int(frontier[0]), int(x)) for x in left[near]]
            frontier, left = np.concatenate((frontier[1:], left[near])), left[~near]
    return out


def fingerprint_links(prints: DataFrame, radius: int = 4, dense_bucket: int = DENSE_BUCKET) -> DataFrame:
    """Links ``(a, b)`` between distinct values of ``prints.fp`` within ``radius`` bits.

    Not every such pair is listed, but the links connect exactly what all pairs
    would connect.
    """
    if radius < 2 or radius % 2:
        raise ValueError("the radius must be an even number of bits, 2 or more")
    masks = covering_masks(radius)
    signed = [m - 2**64 if m >= 2**63 else m for m in masks]
    buckets = prints.select(
        "fp", F.posexplode(F.array(*[F.col("fp").bitwiseAND(F.lit(m).cast("bigint")) for m in signed])).alias("mask", "key")
    )

    def link(batches):
        """Buckets arrive one after another; a large one is passed on row by row."""
        current, members, large = None, [], False
        for batch in batches:
            mask, key, fp = (batch.column(i).to_numpy() for i in range(3))
            change = np.flatnonzero((mask[1:] != mask[:-1]) | (key[1:] != key[:-1])) + 1
            links, passed = [], []
            for a, b in zip([0, *change.tolist()], [*change.tolist(), len(fp)]):
                if a == b:
                    continue
                if (mask[a], key[a]) != current:
                    if len(members) > 1:
                        links += _tree_links(np.array(members, np.int64).view(np.uint64), radius)
                    current, members, large = (mask[a], key[a]), [], False
                if b - a == 1 and not large:
                    members.append(fp[a])
                else:
                    members.extend(fp[a:b].tolist())
                if large or len(members) > dense_bucket:
                    passed += [(int(current[0]), int(x)) for x in members]
                    members, large = [], True
            yield _link_batch(links, passed)
        if len(members) > 1:
            yield _link_batch(_tree_links(np.array(members, np.int64).view(np.uint64), radius), [])

    found = saved(
        buckets.repartition("mask", "key").sortWithinPartitions("mask", "key").select("mask", "key", "fp")
        .mapInArrow(link, "mask INT, a BIGINT, b BIGINT"),
        "simhash-links",
    )
    direct = found.where("mask IS NULL").select("a", "b")

    half = radius // 2
    flips = [[0, *(sum(1 << i for i in c) for n in range(1, half + 1) for c in combinations(_zeros(m), n))] for m in masks]

    def midpoints(batches):
        tables = [np.array(f, np.uint64) for f in flips]
        for batch in batches:
            mask, fp = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            for a in range(0, len(fp), 256):
                near = [np.uint64(int(x) % 2**64) ^ tables[m] for m, x in zip(mask[a : a + 256], fp[a : a + 256])]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.concatenate(near).view(np.int64)),
                        pa.array(np.repeat(fp[a : a + 256], [len(x) for x in near])),
                    ],
                    names=["mid", "fp"],
                )

    large = found.where("mask IS NOT NULL").select("mask", F.col("a").alias("fp"))
    if large.isEmpty():
        return direct
    through = large.repartition(F.col("fp")).mapInArrow(midpoints, "mid BIGINT, fp BIGINT")
    smallest = saved(through.groupBy("mid").agg(F.min("fp").alias("a"), F.max("fp").alias("b")).where("a < b"), "midpoints")
    via = through.join(smallest.select("mid", "a"), "mid").where("fp > a").select("a", F.col("fp").alias("b")).distinct()
    return direct.unionAll(via)


def _zeros(mask: int) -> list[int]:
    return [i for i in range(BITS) if not mask >> i & 1]


def _link_batch(links: list, passed: list) -> pa.RecordBatch:
    masks = [None] * len(links) + [m for m, _ in passed]
    a = [x - 2**64 if x >= 2**63 else x for x, _ in links] + [x for _, x in passed]
    b = [x - 2**64 if x >= 2**63 else x for _, x in links] + [None] * len(passed)
    return pa.RecordBatch.from_arrays(
        [pa.array(masks, pa.int32()), pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["mask", "a", "b"]
    )


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, radius: int = 4, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """``(<id_col>, text_hash, fp, group_fp, component_id)`` for every row of ``docs``.

    ``component_id`` is the smallest id reachable over fingerprints at most
    ``radius`` bits apart.  Texts without words share the fingerprint 0 and are
    linked like any other.  Repeated rows stay; rows without an id are grouped,
    but name a component only if it has no other id (then it is null).
    ``text_hash`` tells apart texts that share an id, and ``group_fp``, the
    smallest fingerprint of the group, tells apart groups whose texts do.
    """
    keyed = docs.select(
        F.col(id_col).alias("_id"), F.xxhash64(F.col(text_col)).alias("text_hash"), F.col(text_col).alias("text")
    )
    prints = saved(with_fingerprints(keyed, ["_id", "text_hash"], shingle_words), "simhash-prints")
    distinct = prints.groupBy("fp").agg(F.min("_id").alias("first"))
    linked, _ = component_links(fingerprint_links(distinct.select("fp"), radius))
    rooted = distinct.join(linked, distinct["fp"] == linked["vertex"], "left").select(
        "fp", "first", F.coalesce("component", "fp").alias("root")
    )
    smallest = rooted.groupBy("root").agg(F.min("first").alias("component_id"))
    named = rooted.select("fp", "root").join(smallest, "root").select(
        "fp", F.col("root").alias("group_fp"), "component_id"
    )
    return prints.join(named, "fp").select(F.col("_id").alias(id_col), "text_hash", "fp", "group_fp", "component_id")


def one_per_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **how) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the smallest id, then the smallest text hash."""
    groups = near_duplicate_groups(docs, id_col=id_col, text_col=text_col, **how)
    row = F.struct(F.col(id_col).isNull().alias("no_id"), F.col(id_col).alias("id"), F.col("text_hash").alias("h"))
    winners = (
        groups.groupBy("group_fp")
        .agg(F.min(row).alias("w"))
        .select(F.col("w.id").alias("_id"), F.col("w.h").alias("_hash"))
    )
    names = [f"`{c}`" for c in docs.columns]
    kept = docs.withColumn("_key", F.xxhash64(F.col(text_col))).join(
        winners, F.col(id_col).eqNullSafe(F.col("_id")) & (F.col("_key") == F.col("_hash")), "left_semi"
    )
    return kept.dropDuplicates([id_col, "_key"]).select(*names)


def simhash_report(spark, tables_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate component of every document of the ``documents`` table."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs).select(
        "doc_id", F.lower(F.lpad(F.hex("fp"), 16, "0")).alias("fingerprint"), "component_id"
    )
