"""Language-model scores of documents from the corpus's own n-gram counts, with stupid backoff.

A word ``b`` after ``a`` scores ``count(a b) / count(a)`` if the pair occurs in
other documents too, else ``0.4 * count(b) / total``.  A document's own pairs do
not count for it, so it cannot vouch for itself.

Every word and pair counts as itself, however rare.  Those that make up at
least a fixed part of all words are a bounded number whatever the corpus, so
their counts go to every task.  The others are counted in tables partitioned
by word or pair, where none of them is frequent enough to hold up a task.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tables import saved
from rankflow.llm.wordhash import WordBlock, blocks, word_block

#: At most this many words can each make up 1/COMMON of all words; their ids fit ID_BITS.
#: Pairs of common words travel as short ids and the most common not at all, so a larger number makes for smaller shuffles.
COMMON = 1_000_000
ID_BITS = 20
#: Pairs are counted in advance only if each word makes up 1/PAIRED of all words; few others are common.
PAIRED = 65_000
#: Of those, the pairs that make up 1/(COMMON * RARER_PAIRS) of all words are known to every task and not sent.
RARER_PAIRS = 8
BACKOFF = 0.4
#: Ids of the beginning of a text and of the first common word; other words have their negative hash.
START, FIRST = 0, 2
#: Stands after a word in the row that holds its count.
COUNT = 1
BLOCK_BYTES = 4 << 20


def _each_block(column: int, make):
    """Apply ``make(batch, first text, end text, words)`` to blocks of the lower-cased texts of a batch."""

    def run(batches):
        for batch in batches:
            texts = [(t or "").lower().encode() for t in batch.column(column).to_pylist()]
            for a, b in blocks(texts, BLOCK_BYTES):
                yield make(batch, a, b, word_block(texts[a:b]))

    return run


def _record(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names=list(columns))


def _hashes(words: WordBlock) -> np.ndarray:
    return (words.hashes() | np.uint64(1 << 63)).view(np.int64)


def _find(table: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value is in the sorted ``table``, and whether it is there."""
    if not len(table):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(table, values), len(table) - 1)
    return at, table[at] == values


def _pairs(words: WordBlock, common: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The id of the word before each word, and its own."""
    hashes = _hashes(words)
    at, found = _find(common, hashes)
    ids = np.where(found, at + FIRST, hashes)
    before = np.concatenate(([START], ids[:-1]))[: len(ids)]
    before[np.concatenate(([True], np.diff(words.text_of) != 0))[: len(ids)]] = START
    return before, ids


def _most_common(counts: DataFrame, key: str, total: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """The keys that make up at least 1/``most`` of ``total``, in order, and their counts."""
    rows = counts.where(F.col("n") * most >= total).select(key, "n").toArrow().sort_by(key)
    return rows[key].to_numpy(), rows["n"].to_numpy()


def _count_words(batch, a, b, words):
    word, n = np.unique(_hashes(words), return_counts=True)
    return _record(word=word, n=n)


def _text_rows(words: WordBlock, common: np.ndarray, counts: np.ndarray, pairs: np.ndarray, pair_counts: np.ndarray, total: int):
    """``(text, a, b, own, score)``: the pairs of each text that are still to be scored, and how often it has them.

    A pair of common words is one number in ``a``, with START in ``b``, as the shuffle compresses that better.
    One more row a text, with START for both words, has its number of words and
    the summed score of those whose counts are all known here.
    """
    before, word = _pairs(words, common)
    order = np.lexsort((word, before, words.text_of))
    text, before, word = words.text_of[order].astype(np.int64), before[order], word[order]
    new = np.concatenate(([True], (np.diff(text) != 0) | (before[1:] != before[:-1]) | (word[1:] != word[:-1])))[: len(text)]
    first = np.flatnonzero(new)
    text, before, word, own = text[first], before[first], word[first], np.diff(np.append(first, len(text)))
    both = (before >= START) & (word >= FIRST)
    at, found = _find(pairs, np.where(both, before << ID_BITS | word, -1))
    here = both & (found | (before == START))
    t, a, b, n = text[here], before[here], word[here], own[here]
    others = np.where(a == START, 0, pair_counts[at[here]] - n if len(pairs) else 0)
    score = np.log(BACKOFF * counts[b - FIRST] / total) if len(b) else np.zeros(0)
    seen = others > 0
    score[seen] = np.log(others[seen] / counts[a[seen] - FIRST])
    every, rest = np.arange(words.n_texts), ~here
    before, word = np.where(both, before << ID_BITS | word, before), np.where(both, START, word)
    none = np.full(words.n_texts, START)
    return (
        np.concatenate((every, text[rest])), np.concatenate((none, before[rest])), np.concatenate((none, word[rest])),
        np.concatenate((words.counts(), own[rest])), np.concatenate((np.bincount(t, score * n, words.n_texts), np.zeros(rest.sum()))),
    )


def scored(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_words, log_score)``: the mean natural logarithm of the scores of a document's words.

    A text without words has no score (null).  The first word follows the
    beginning of the text, which only ever backs off.  Rows that repeat an id
    and text give one row with the words of all; other texts that share an id
    have their own.
    """
    spark = docs.sparkSession
    keyed = docs.select(F.col(id_col).cast("bigint").alias("doc"), F.hash(F.col(text_col)).alias("tag"), F.col(text_col).alias("text"))
    texts = keyed.select("text")
    word_counts = saved(texts.mapInArrow(_each_block(0, _count_words), "word BIGINT, n BIGINT").groupBy("word").agg(F.sum("n").alias("n")), "word-counts")
    total = word_counts.agg(F.sum("n")).first()[0] or 0
    common, counts = _most_common(word_counts, "word", total, COMMON)
    shared = spark.sparkContext.broadcast((common, counts))

    def count_pairs(batch, a, b, words):
        before, word = _pairs(words, shared.value[0])
        paired = np.concatenate((np.zeros(FIRST, bool), shared.value[1] * PAIRED >= total))
        both = paired[np.maximum(before, 0)] & paired[np.maximum(word, 0)]
        pair, n = np.unique(before[both] << ID_BITS | word[both], return_counts=True)
        return _record(pair=pair, n=n)

    pair_counts = texts.mapInArrow(_each_block(0, count_pairs), "pair BIGINT, n BIGINT").groupBy("pair").agg(F.sum("n").alias("n"))
    shared_pairs = spark.sparkContext.broadcast(_most_common(pair_counts, "pair", total, COMMON * RARER_PAIRS))

    def per_text(batch, a, b, words):
        text, before, word, own, score = _text_rows(words, *shared.value, *shared_pairs.value, total)
        doc, tag = (batch.column(i).slice(a, b - a).take(pa.array(text)) for i in (0, 1))
        return _record(doc=doc, tag=tag, a=before, b=word, own=own, score=score)

    rare = word_counts.where(F.col("n") * COMMON < total)
    rows = keyed.mapInArrow(_each_block(2, per_text), "doc BIGINT, tag INT, a BIGINT, b BIGINT, own BIGINT, score DOUBLE").unionByName(
        rare.select(F.col("word").alias("a"), F.lit(COUNT).cast("bigint").alias("b"), F.col("n").alias("own")), allowMissingColumns=True
    )
    a, b, own = F.col("a"), F.col("b"), F.col("own")
    # Pairs meet at their first rare word, where its count is too; without one, at the pair.
    text_key = F.shiftrightunsigned(F.xxhash64("doc", "tag"), 1)
    place = F.when(a < 0, a).when(b < 0, b).when(a == START, text_key).otherwise(a)
    in_one = (a > START) & (b == START)
    words = {"a": F.when(in_one, F.shiftright(a, ID_BITS)).otherwise(a), "b": F.when(in_one, a.bitwiseAND((1 << ID_BITS) - 1)).otherwise(b)}
    text_row = b == START
    at_place = Window.partitionBy("place")
    rows = (
        rows.repartition(place).withColumn("place", place).withColumns(words)
        .withColumn("n_pair", F.sum("own").over(Window.partitionBy("place", "a", "b")))
        .withColumn("n_place", F.max(F.when(b == COUNT, own)).over(at_place)).where(b != COUNT)
    )
    ids = spark.createDataFrame(pa.table({"id": np.arange(len(counts)) + FIRST, "n": counts}), "id LONG, n LONG")
    for side in ("a", "b"):
        rows = rows.join(F.broadcast(ids.select(F.col("id").alias(side), F.col("n").alias(f"n_{side}"))), side, "left")
    others = F.col("n_pair") - own
    backoff = lambda n: F.log(BACKOFF * n / F.lit(max(total, 1)))
    seen = (a != START) & (others > 0)
    pair_score = F.when(seen, F.log(others / F.when(a < 0, F.col("n_place")).otherwise(F.col("n_a")))).otherwise(
        backoff(F.when(b < 0, F.col("n_place")).otherwise(F.col("n_b")))
    )
    # A rare word that backs off after another rare word has its count elsewhere.
    away = (a < 0) & (b < 0) & ~seen
    parts = (
        rows.withColumn("word", F.when(away, b).otherwise(text_key)).groupBy("doc", "tag", "word")
        .agg(
            F.sum(F.when(text_row, own).otherwise(0)).alias("n_words"), F.sum(F.when(away, own).otherwise(0)).alias("own"),
            F.sum(F.when(text_row, F.col("score")).when(away, 0.0).otherwise(pair_score * own)).alias("score"),
        )
        .join(rare, "word", "left")
    )
    return (
        parts.groupBy("doc", "tag").agg(F.sum("n_words").alias("n_words"), F.sum(F.col("score") + F.coalesce(backoff(F.col("n")) * F.col("own"), F.lit(0.0))).alias("total"))
        .select(F.col("doc").alias(id_col), "n_words", F.when(F.col("n_words") > 0, F.col("total") / F.col("n_words")).alias("log_score"))
    )


def language_model_report(spark, tables_dir: str) -> DataFrame:
    """How usual each document's wording is among the others."""
    return scored(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
