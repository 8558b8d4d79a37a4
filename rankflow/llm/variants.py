"""Grouping spelling variants of words with a permuterm index.

Every word gets an end mark and is rotated: ``word$``, ``ord$w``, ``rd$wo`` and
so on.  In the rotation that ends with an edited character, everything before
that character is a prefix that the edit leaves alone.  So two words that differ
in one replaced character have a rotation each with the same prefix, and a word
that lacks the character has a rotation equal to that prefix.  Once all
rotations are sorted, neighbours in spelling stand together.

A group of rotations with one prefix is only scanned: its size and its two most
frequent words tell each member how many neighbours it has there and which is
the best, so no pairs are formed, however many words a group has.
"""

from __future__ import annotations

from collections import Counter
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankflow.llm.tables import saved

#: A-Z become a-z, and characters outside A-Z, a-z and U+00C0 to U+00FF become spaces.
_AS_RUNS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 0xC0 else 32 for b in range(256))
#: A character that no word has.
END = "\0"
#: Distinct words that a task counts before it sends them on.
HELD = 500_000


def letter_runs(text: bytes | None) -> list[bytes]:
    """Runs of Latin letters, one byte a character."""
    return (text or b"").decode("utf-8", "replace").encode("latin-1", "replace").translate(_AS_RUNS).split()


def word_counts(docs: DataFrame, min_length: int = 6, slip_every: int | None = None, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(word, n)``: how often each word of at least ``min_length`` characters occurs.

    With ``slip_every``, about one in so many words of a document loses a
    character, fixed by a checksum of the document's id and the word.  This
    gives misspellings whose right spelling is known.
    """

    def slips(doc_id, words):
        seed = crc32(f"{'' if doc_id is None else doc_id}:".encode())
        for word in words:
            h = crc32(word if word.isascii() else word.decode("latin-1").encode(), seed)
            if h % slip_every == 0:
                at = h % len(word)
                yield word, word[:at] + word[at + 1 :]

    def run(batches):
        total = Counter()

        def rows():
            kept = [(w.decode("latin-1"), n) for w, n in total.items() if n and len(w) >= min_length]
            total.clear()
            return pa.RecordBatch.from_arrays([pa.array([w for w, _ in kept], pa.string()), pa.array([n for _, n in kept], pa.int64())], names=["word", "n"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                # A shorter run cannot become long enough.
                words = [w for w in letter_runs(text.as_py()) if len(w) >= min_length]
                total.update(words)
                if slip_every:
                    own = Counter(words)
                    for word, slipped in slips(doc_id, own):
                        total[word] -= own[word]
                        total[slipped] += own[word]
                if len(total) >= HELD:
                    yield rows()
        yield rows()

    rows = docs.select(F.col(f"`{id_col}`").alias("doc_id"), F.col(f"`{text_col}`").alias("text"))
    return rows.mapInArrow(run, "word STRING, n BIGINT").groupBy("word").agg(F.sum("n").alias("n"))


def _rotations(words: DataFrame) -> DataFrame:
    """``(prefix, word, n, kind)``, where ``kind`` says how the rotation of ``word`` relates to ``prefix``.

    ``0``: it is the prefix.  ``1``: one more character follows.  ``2``: the
    same, but the character repeats the one before it, so that leaving out
    either gives the same word, which is counted for the first of them only.
    """
    word, length = F.col("word"), F.length("word")

    def turned(i, skipped):
        return F.concat(F.substr(word, i + skipped + 1), F.lit(END), F.substr(word, F.lit(1), i))

    whole = F.transform(F.sequence(F.lit(0), length), lambda i: F.struct(turned(i, 0).alias("prefix"), F.lit(0).alias("kind")))
    repeats = lambda i: (i > 0) & (F.substr(word, i, F.lit(1)) == F.substr(word, i + 1, F.lit(1)))
    longer = F.transform(
        F.sequence(F.lit(0), length - 1),
        lambda i: F.struct(turned(i, 1).alias("prefix"), F.when(repeats(i), 2).otherwise(1).alias("kind")),
    )
    return words.select("word", "n", F.inline(F.concat(whole, longer)))


def neighbours(words: DataFrame) -> DataFrame:
    """``(word, n_near, best)`` for each word with another one edit away; ``words`` has distinct ``word`` and its ``n``.

    ``best`` is the near word with the largest ``n`` (ties: the smallest), as a
    struct of ``n`` and ``word``.  An edit inserts, deletes or replaces one character.
    """
    words = words.where(F.length("word") > 0)
    group, ordered = Window.partitionBy("prefix"), Window.partitionBy("prefix").orderBy(F.desc("n"), "word")
    everyone = ordered.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    kind, top = F.col("kind"), F.struct("n", "word")
    scanned = (
        _rotations(words)
        .withColumn("size", F.count(F.lit(1)).over(group)).where("size > 1")
        .withColumn("shorter", F.count(F.when(kind == 0, 1)).over(group))
        .withColumn("first_of_run", F.count(F.when(kind == 1, 1)).over(group))
        .withColumn("first", F.first(top).over(everyone))
        .withColumn("second", F.nth_value(top, 2).over(everyone))
    )
    same_length = F.col("size") - F.col("shorter") - 1
    near = F.when(kind == 0, F.col("first_of_run")).when(kind == 1, same_length + F.col("shorter")).otherwise(same_length)
    best = F.when(F.col("first.word") == F.col("word"), F.col("second")).otherwise(F.col("first"))
    return (
        scanned.select("word", near.alias("near"), best.alias("best"))
        .groupBy("word").agg(F.sum("near").alias("n_near"), F.min_by("best", F.struct(-F.col("best.n"), F.col("best.word"))).alias("best"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where each chain of ``(word, form)`` ends.

    Each pass doubles the steps taken.  A form is several times as frequent as
    its word, so chains are short and end.
    """
    ways = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(ways.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        ways = longer.select("word", "root")
        if longer.where("moved").isEmpty():
            return ways


def variants(words: DataFrame, times: int = 5) -> DataFrame:
    """``(word, form, root, n, n_near, form_n)`` for every row of ``words (word, n)``.

    ``form`` is the most frequent word one edit away, if it is at least
    ``times`` as frequent; else null.  ``root`` is the end of the chain of
    forms, the word itself if it has none.  Words are distinct; null and empty
    ones are left out.
    """
    if times < 2:
        raise ValueError("a form must be more frequent than its word, or chains would not end")
    words = saved(words.where(F.length("word") > 0).select("word", "n"), "words")
    right = F.col("best.n") >= times * F.col("n")
    joined = words.join(neighbours(words), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).cast("bigint").alias("n_near"),
        F.when(right, F.col("best.word")).alias("form"), F.when(right, F.col("best.n")).alias("form_n"),
    )
    found = saved(joined, "forms")
    roots = _roots(found.where(F.col("form").isNotNull()))
    return found.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def variants_report(spark, tables_dir: str) -> DataFrame:
    """Spelling variants among the frequent longer words of all documents, some of them misspelt on purpose."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return variants(word_counts(docs, slip_every=199).where("n >= 5"))
