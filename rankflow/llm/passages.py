"""Removal of passages that repeat an earlier passage, within or across documents.

A passage is ``length`` consecutive words.  Repeats are found level by level:
passages of half the length first, and only those that occur again are extended
to twice that length and compared anew.

* Every passage is represented at the lower level by one of the half-length
  windows inside it, the one with the smallest hash.  Equal passages choose
  equal windows, so nothing is missed, and neighbouring passages mostly choose
  the same window, so few rows are shuffled: one per window, which also carries
  short hashes of its passages.
* Rows are dealt out by the window.  A window that occurs once ends there.  The
  passages of the others are told apart by the hashes that came along.

Passages that repeat inside a block of texts are settled in the task that reads
the block.  So a passage that a third of all documents share reaches the
shuffle once per block, not once per document.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankflow.llm.wordhash import blocks, span_hashes, word_block

#: Text that one task compares at once.
BLOCK_BYTES = 4 << 20
#: Bytes of a passage's hash that go with its window's 64-bit hash.
_CODE = 5


def _sliding_min(x: np.ndarray, width: int) -> np.ndarray:
    done = 1
    while done < width:
        step = min(done, width - done)
        x = np.minimum(x[:-step], x[step:])
        done += step
    return x


def _later(group: np.ndarray, doc: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Which entries start after the earliest one (by document, then position) of their group."""
    out = np.zeros(len(group), bool)
    order = np.argsort(group)
    equal = np.diff(group[order]) == 0
    order = order[np.concatenate(([False], equal)) | np.concatenate((equal, [False]))]
    if not len(order):
        return out
    order = order[np.lexsort((at[order], doc[order], group[order]))]
    g, d, p = group[order], doc[order], at[order]
    first = np.flatnonzero(np.concatenate(([True], g[1:] != g[:-1])))
    lead = np.repeat(first, np.diff(np.append(first, len(g))))
    out[order] = (d != d[lead]) | (p != p[lead])
    return out


def _runs(*keys: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Starts and lengths of runs of consecutive positions with equal keys."""
    if not len(at):
        return np.empty(0, np.int64), np.empty(0, np.int64)
    same = at[1:] == at[:-1] + 1
    for k in keys:
        same &= k[1:] == k[:-1]
    starts = np.flatnonzero(np.concatenate(([True], ~same)))
    return starts, np.diff(np.append(starts, len(at)))


_ROWS = "key BIGINT, doc BIGINT, tag INT, at INT, n INT, codes BINARY"


def _rows(key, doc, tag, at, n, codes) -> pa.RecordBatch:
    columns = [pa.array(key.view(np.int64)), pa.array(doc), pa.array(tag), pa.array(at.astype(np.int32)), pa.array(n.astype(np.int32)), codes]
    return pa.RecordBatch.from_arrays(columns, names=["key", "doc", "tag", "at", "n", "codes"])


def _block_rows(docs: np.ndarray, tags: np.ndarray, texts: list[bytes], length: int):
    """Rows for one block: windows with their passages' hashes, and runs of passages repeated in the block."""
    words = word_block(texts)
    if len(words.starts) < length:
        return
    hashes, half = words.hashes(), length // 2
    at = np.arange(len(hashes) - length + 1)
    passage = span_hashes(hashes, at, at + length)
    low = np.arange(len(hashes) - half + 1)
    window = _sliding_min(span_hashes(hashes, low, low + half), length - half + 1)
    whole = words.text_of[: len(at)] == words.text_of[length - 1 :]
    at, passage, window = at[whole], passage[whole], window[whole]
    text = words.text_of[at]
    at = at - np.searchsorted(words.text_of, np.arange(len(texts)))[text]
    later = _later(passage, docs[text], at)

    gone, gone_text = at[later], text[later]
    s, n = _runs(gone_text, at=gone)
    if len(s):
        owner = gone_text[s]
        spread = passage[later][s]
        yield _rows(spread, docs[owner], tags[owner], gone[s], n, pa.nulls(len(s), pa.binary()))
    at, text, window, passage = at[~later], text[~later], window[~later], passage[~later]
    s, n = _runs(text, window, at=at)
    if len(s):
        codes = np.ascontiguousarray(passage.astype("<u8").view(np.uint8).reshape(-1, 8)[:, :_CODE])
        offsets = np.append(s, len(at)).astype(np.int32) * _CODE
        packed = pa.Array.from_buffers(pa.binary(), len(s), [None, pa.py_buffer(offsets), pa.py_buffer(codes)])
        yield _rows(window[s], docs[text[s]], tags[text[s]], at[s], n, packed)


def _windows(length: int):
    def run(batches):
        for batch in batches:
            docs, tags = (batch.column(i).to_numpy() for i in (0, 1))
            texts = [t or b"" for t in batch.column(2).cast(pa.binary()).to_pylist()]
            for a, b in blocks(texts, BLOCK_BYTES):
                yield from _block_rows(docs[a:b], tags[a:b], texts[a:b], length)

    return run


def _repeats(batches):
    """Runs of repeated passages, from window rows sorted by window.

    The passages of the last window seen are carried over to the next batch.
    """
    names = ["doc", "tag", "at", "n"]
    held_key, held = None, None
    for batch in batches:
        settled = batch.filter(batch.column("codes").is_null()).select(names)
        if settled.num_rows:
            yield settled
        batch = batch.filter(batch.column("codes").is_valid())
        if not batch.num_rows:
            continue
        key, doc, tag, at, n = (batch.column(i).to_numpy() for i in range(5))
        raw = np.frombuffer(b"".join(batch.column("codes").to_pylist()), np.uint8).reshape(-1, _CODE)
        code = np.zeros((len(raw), 8), np.uint8)
        code[:, :_CODE] = raw
        code = code.view("<u8").ravel()
        row = np.repeat(np.arange(len(key)), n)
        place = at[row].astype(np.int64) + np.arange(len(row)) - np.repeat(np.cumsum(n) - n, n)
        change = np.concatenate(([False], key[1:] != key[:-1]))
        group = np.cumsum(change)
        again = np.bincount(group)[group] > 1
        again |= (key == held_key) | (group == group[-1])
        pick = again[row]
        row, place, code = row[pick], place[pick], code[pick]
        owner, kind = doc[row], (group[row].astype(np.uint64) << np.uint64(8 * _CODE)) | code
        before = 0
        if held_key is not None and key[0] == held_key:
            before = len(held[0])
            kind, owner, place = np.concatenate((held[0], kind)), np.concatenate((held[1], owner)), np.concatenate((held[2], place))
        later = _later(kind, owner, place)
        last = np.concatenate((np.full(before, group[-1] == 0), group[row] == group[-1])) & ~later
        held_key, held = key[-1], (kind[last] & np.uint64((1 << 8 * _CODE) - 1), owner[last], place[last])
        later, row, place = later[before:], row, place[before:]
        row, place = row[later], place[later]
        s, length = _runs(row, at=place)
        if len(s):
            r = row[s]
            yield pa.RecordBatch.from_arrays(
                [pa.array(doc[r]), pa.array(tag[r]), pa.array(place[s].astype(np.int32)), pa.array(length.astype(np.int32))], names=names
            )


def repeated_passages(docs: DataFrame, length: int = 20) -> DataFrame:
    """``(doc, tag, at, n)``: ``n`` passages from word ``at`` on that also start earlier.

    ``docs`` has ``doc`` (BIGINT), ``tag`` (INT) and ``text``.
    """
    if length < 2 or length % 2:
        raise ValueError("the passage length must be an even number of words")
    rows = docs.select("doc", "tag", "text").mapInArrow(_windows(length), _ROWS)
    return (
        rows.repartition("key").sortWithinPartitions("key", "doc", "at")
        .mapInArrow(_repeats, "doc BIGINT, tag INT, at INT, n INT")
    )


def without_repeats(docs: DataFrame, length: int = 20, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, n_removed, text)`` per row, without words of repeated passages.

    A word goes if a passage of ``length`` words that covers it also starts
    earlier: in a row with a smaller id, or at an earlier word under the same
    id.  Kept words are joined by one space.  All passages are judged on the
    input.  Null texts have no words; rows without an id come before all others;
    repeated rows do not count as earlier than each other.
    """
    keyed = docs.select(
        F.col(id_col).alias("_id"),
        F.coalesce(F.col(id_col).cast("bigint"), F.lit(-(2**63))).alias("doc"),
        F.hash(F.col(text_col)).alias("tag"),
        F.col(text_col).alias("text"),
    )
    runs = (
        repeated_passages(keyed, length)
        .groupBy("doc", "tag")
        .agg(F.collect_list("at").alias("at"), F.collect_list("n").alias("n"))
    )
    joined = keyed.join(runs, ["doc", "tag"], "left").select("_id", "text", "at", "n")

    def keep(batches):
        for batch in batches:
            ids, out = batch.column(0), []
            for text, at, n in zip(batch.column(1).cast(pa.binary()), batch.column(2), batch.column(3)):
                words = (text.as_py() or b"").split()
                covered = np.zeros(len(words) + 1, np.int64)
                if at.is_valid:
                    starts = at.values.to_numpy().astype(np.int64)
                    np.add.at(covered, starts, 1)
                    np.add.at(covered, starts + n.values.to_numpy() + length - 1, -1)
                gone = np.cumsum(covered)[:-1] > 0
                kept = [w for w, g in zip(words, gone.tolist()) if not g] if gone.any() else words
                out.append((len(words), len(words) - len(kept), b" ".join(kept).decode()))
            columns = [pa.array([o[i] for o in out], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([ids, *columns], names=["_id", "n_words", "n_removed", "text"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return joined.mapInArrow(keep, f"_id {id_type}, n_words BIGINT, n_removed BIGINT, text STRING").withColumnRenamed("_id", id_col)


def repeats_report(spark, tables_dir: str) -> DataFrame:
    """How much each document repeats of earlier ones, and a digest of what is left of it."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return without_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
