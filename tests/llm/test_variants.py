import random
import re
import zlib
from collections import Counter

import pytest

from rankflow.llm import variants as V


def is_near(a, b):
    """One character inserted, deleted or replaced."""
    if a == b or abs(len(a) - len(b)) > 1:
        return False
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return any(long[:i] + long[i + 1 :] == short for i in range(len(long)))


def expected(counts, times):
    """Every word compared with every other."""
    forms, out = {}, []
    near = {w: sorted((o for o in counts if is_near(w, o)), key=lambda o: (-counts[o], o)) for w in counts}
    for w in counts:
        forms[w] = near[w][0] if near[w] and counts[near[w][0]] >= times * counts[w] else None
    for w in counts:
        root = w
        while forms[root]:
            root = forms[root]
        out.append((w, forms[w], root, counts[w], len(near[w]), counts.get(forms[w])))
    return sorted(out)


def test_matches_all_pairs(spark):
    rng = random.Random(8)
    counts = {"".join(rng.choice("aabÿÉ") for _ in range(rng.randint(1, 6))): rng.choice([1, 2, 5, 10, 50, 250, 1300]) for _ in range(600)}
    got = V.variants(spark.createDataFrame([*counts.items(), (None, 3), ("", 9)], "word STRING, n LONG"), times=5)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = sorted(map(tuple, got.collect()), key=lambda r: r[0])
    assert rows == expected(counts, 5) and any(r[1] and r[1] != r[2] for r in rows)


def test_long_chain_of_forms(spark):
    """Each word is five times as frequent as the one before it, and one letter longer."""
    counts = {"a" * i: 5**i for i in range(1, 20)}
    assert {r["root"] for r in V.variants(spark.createDataFrame(list(counts.items()), "word STRING, n LONG")).collect()} == {"a" * 19}


@pytest.mark.parametrize("slip_every", [None, 3])
def test_counts_and_slips(spark, monkeypatch, slip_every):
    monkeypatch.setattr(V, "HELD", 5)
    rng = random.Random(2)
    pieces = ["Nation", "ÉTÉété", "straße", "x", "abcdefg", "中", "don't", "l'été", "über×über", "\n", "İstanbul", "ſtraße", "👍nation"]
    rows = [(i, " ".join(rng.choice(pieces) for _ in range(rng.randint(0, 30)))) for i in range(60)] + [(60, None), (61, ""), (None, "Nation nation"), (62, "nations " * 40_000)]
    want = Counter()
    for i, text in rows:
        for run in re.findall(r"[A-Za-zÀ-ÿ]+", text or ""):
            run = re.sub("[A-Z]", lambda m: m[0].lower(), run)
            h = zlib.crc32(f"{'' if i is None else i}:{run}".encode())
            if slip_every and h % slip_every == 0:
                at = h % len(run)
                run = run[:at] + run[at + 1 :]
            if len(run) >= 6:
                want[run] += 1
    docs = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id LONG, text STRING, n INT")
    assert dict(map(tuple, V.word_counts(docs, slip_every=slip_every).collect())) == want


def test_no_words(spark):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert V.variants(V.word_counts(none)).collect() == []
    with pytest.raises(ValueError):
        V.variants(spark.createDataFrame([("a", 1)], "word STRING, n LONG"), times=1)
