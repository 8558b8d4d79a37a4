import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from rankflow.llm import importance as I


def features(text, longest=1):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [" ".join(words[i : i + n]) for n in range(1, longest + 1) for i in range(len(words) - n + 1)]


def expected(docs, target, percent, min_words, longest, buckets):
    """The same draw by sorting everything."""
    bucket = lambda f: zlib.crc32(f.encode()) % buckets
    s = Counter(bucket(f) for _, t in docs for f in features(t, longest)[1])
    t = Counter(bucket(f) for text in target for f in features(text, longest)[1])
    big_s, big_t = sum(s.values()), sum(t.values())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (big_s + buckets) / ((s[b] + 1) * (big_t + buckets)))) for b in range(buckets)]
    rows = []
    for i, text in docs:
        words, found = features(text, longest)
        weight = sum(gain[bucket(f)] for f in found)
        h = int(hashlib.sha256(f"2024:{i}".encode()).hexdigest()[:8], 16)
        rows.append((i, len(found), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296))), len(words)))
    able = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    ranks = {id(r): n for n, r in enumerate(able[: len(able) * percent // 100], 1)}
    return sorted((*r[:4], ranks.get(id(r))) for r in rows)


def corpus(n, seed):
    rng = random.Random(seed)
    vocabulary = "Alpha beta GAMMA delta-eps été Été 中文 don't x1 2024".split()
    rows = [(i, " ".join(rng.choice(vocabulary) for _ in range(rng.randint(0, 60)))) for i in range(n)]
    return rows + [(n, None), (n + 1, ""), (n + 2, "?! --"), (n + 3, "Long Text " * 50_000)]


@pytest.mark.parametrize("longest, buckets, percent", [(1, 10_000, 10), (2, 50, 33), (1, 7, 100), (1, 100, 0)])
def test_matches_a_full_sort(spark, longest, buckets, percent):
    rows, target = corpus(400, 3), ["alpha beta beta", "x1 2024 delta", None]
    docs = spark.createDataFrame([(i, t, 1) for i, t in rows], "doc_id LONG, text STRING, rank INT").repartition(6)
    got = I.resampled(docs, spark.createDataFrame([(t,) for t in target], "text STRING"), percent, 20, longest, buckets)
    assert sorted(map(tuple, got.collect())) == expected(rows, target, percent, 20, longest, buckets)


def test_repeated_rows_and_missing_ids(spark):
    """Equal rows tie in score and id, yet exactly the wanted number is drawn."""
    text = "one two three " * 10
    docs = spark.createDataFrame([(5, text)] * 40 + [(None, text)] * 20, "doc_id LONG, text STRING")
    got = I.resampled(docs, docs.limit(1), percent=25).collect()
    assert len(got) == 60 and sorted(r["rank"] for r in got if r["rank"]) == list(range(1, 16))


@pytest.mark.parametrize("values, wanted", [([5, 5, 5, 9], 1), ([5, 5, 5, 9], 3), ([5, 5, 5, 9], 4), ([-(10**12), 0, 3], 2), ([2**62, -(2**62)], 2)])
def test_cutoff_by_counting(spark, values, wanted):
    rows = spark.createDataFrame([(v,) for v in values], "v LONG")
    assert I.smallest_reaching(rows, rows["v"], wanted) == sorted(values)[wanted - 1]


def test_no_documents_and_no_target(spark):
    none = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert I.resampled(none, none).collect() == []
    assert I.resampled(spark.createDataFrame([(1, "word " * 30)], "doc_id LONG, text STRING"), none, percent=100).first()["rank"] == 1
