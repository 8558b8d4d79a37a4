import random

import pytest

from rankflow.llm import passages as P


def expected(rows, length):
    """Kept words by brute force; a row without an id comes before all others."""
    rows = [(-1 if i is None else i, (t or "").split()) for i, t in rows]
    first = {}
    for i, words in rows:
        for at in range(len(words) - length + 1):
            key = tuple(words[at : at + length])
            first[key] = min(first.get(key, (i, at)), (i, at))
    out = []
    for i, words in rows:
        gone = set()
        for at in range(len(words) - length + 1):
            if first[tuple(words[at : at + length])] != (i, at):
                gone.update(range(at, at + length))
        out.append((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    return sorted(out)


def got(spark, rows, length):
    docs = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id LONG, text STRING, tag STRING")
    result = P.without_repeats(docs, length).collect()
    return sorted((-1 if r["doc_id"] is None else r["doc_id"], r["n_words"], r["n_removed"], r["text"]) for r in result)


@pytest.mark.parametrize("length", [2, 6, 20])
@pytest.mark.parametrize("block_bytes", [1, 400, 1 << 22])
def test_matches_brute_force(spark, monkeypatch, length, block_bytes):
    monkeypatch.setattr(P, "BLOCK_BYTES", block_bytes)
    rng = random.Random(length)
    shared = [" ".join(rng.choice("abcdefgh") for _ in range(rng.randint(1, 40))) for _ in range(12)]
    rows = [(i, " ".join(rng.choice(shared) for _ in range(rng.randint(0, 6)))) for i in range(60)]
    rows += [(None, shared[0] + " z"), (3, rows[3][1]), (7, "another text under id seven " + shared[1]), (90, None), (91, "run " * 60)]
    rng.shuffle(rows)
    assert got(spark, rows, length) == expected(rows, length)


def test_a_window_over_several_batches_keeps_what_it_has_seen(spark):
    passage = " ".join(f"p{i}" for i in range(20))
    rows = [(i, f"{passage} own{i} {passage} tail") for i in range(300)]
    before = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        assert got(spark, rows, 20) == expected(rows, 20)
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", before)


def test_no_documents(spark):
    assert got(spark, [], 20) == []
