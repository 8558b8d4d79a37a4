import math
import random
from collections import Counter

import numpy as np
import pytest

from rankflow.llm import ngram_scores as N
from rankflow.llm.wordhash import word_block


def expected(rows):
    texts = {(i, t): (t or "").lower().split() for i, t in rows}
    size = sum(map(len, texts.values()))
    single = Counter(w for ws in texts.values() for w in ws)
    pairs = Counter(p for ws in texts.values() for p in zip(ws, ws[1:]))
    out = []
    for (i, _), ws in texts.items():
        own, score = Counter(zip(ws, ws[1:])), 0.0
        for n, w in enumerate(ws):
            others = pairs[ws[n - 1], w] - own[ws[n - 1], w] if n else 0
            score += math.log(others / single[ws[n - 1]] if others > 0 else 0.4 * single[w] / size)
        out.append((i, len(ws), round(score / len(ws), 6) if ws else None))
    return sorted(out, key=str)


@pytest.mark.parametrize("common", [65_000, 20, 3])
def test_matches_a_plain_count(spark, monkeypatch, common):
    monkeypatch.setattr(N, "COMMON", common)
    monkeypatch.setattr(N, "BLOCK_BYTES", 500)
    rng = random.Random(6)
    rows = [(i, " ".join(rng.choice("a b C d e f rare1 rare2 é".split()) for _ in range(rng.randint(1, 40)))) for i in range(80)]
    rows += [(100, None), (101, ""), (102, "one"), (5, "another text with id five"), (103, "long " * 20_000)]
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id LONG, text STRING, n INT")
    got = sorted(((r[0], r[1], None if r[2] is None else round(r[2], 6)) for r in N.scored(docs).collect()), key=str)
    assert got == expected(rows)


def test_pairs_of_less_common_words_count_too(spark, monkeypatch):
    monkeypatch.setattr(N, "PAIRED", 10)
    test_matches_a_plain_count(spark, monkeypatch, 20)


def test_a_pair_of_common_words_is_sent_as_one_number():
    """The second column stays empty, which the shuffle compresses away; rare words keep their hashes."""
    words = word_block([b"x y rare x", b""])
    common = np.sort(N._hashes(word_block([b"x y"])))
    none = np.zeros(0, np.int64)
    text, a, b, own, _ = N._text_rows(words, common, np.array([5, 5]), none, none, 100)
    x, y = (int(np.searchsorted(common, h)) + N.FIRST for h in N._hashes(word_block([b"x y"])))
    rare = int(N._hashes(word_block([b"rare"]))[0])
    rows = sorted(zip(text.tolist(), a.tolist(), b.tolist(), own.tolist()))
    assert rows == sorted([(0, 0, 0, 4), (1, 0, 0, 0), (0, x << N.ID_BITS | y, 0, 1), (0, y, rare, 1), (0, rare, x, 1)])


def test_rare_words_are_not_mistaken_for_each_other(spark):
    """Words never seen elsewhere score below a phrase that others share, in a corpus of more words than ids."""
    usual = [(i, "the usual words of a text " * 400) for i in range(60)]
    unseen = [(i, " ".join(f"w{i}x{n}" for n in range(20))) for i in range(100, 200)]
    docs = spark.createDataFrame(usual + unseen + [(300, "seldom seen phrase"), (301, "seldom seen phrase")], "doc_id LONG, text STRING")
    got = {r["doc_id"]: r["log_score"] for r in N.scored(docs).collect()}
    total = 60 * 2400 + 100 * 20 + 6
    assert all(math.isclose(got[i], math.log(0.4 / total)) for i in range(100, 200))
    assert math.isclose(got[300], (math.log(0.4 * 2 / total) + 2 * math.log(1 / 2)) / 3)


def test_ids_of_common_words_do_not_overlap():
    """A pair is one number made of two ids, so each id needs its own bits."""
    assert N.FIRST + N.COMMON <= 1 << N.ID_BITS and 2 * N.ID_BITS < 63


def test_no_documents(spark):
    assert N.scored(spark.createDataFrame([], "doc_id LONG, text STRING")).collect() == []
