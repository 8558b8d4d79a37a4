import random
from itertools import combinations

import pytest
import xxhash

from rankflow.llm import simhash as S


def plain_fingerprint(text, width=4):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = [w for w in "".join(" " if c in "\t\n\x0b\f\r" else c for c in lowered).split(" ") if w]
    if not words:
        return 0
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + width]).encode(), 42) for i in range(max(1, len(words) - width + 1))]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def groups(values, links):
    parent = {v: v for v in values}

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for a, b in links:
        ra, rb = find(a), find(b)
        parent[max(ra, rb)] = min(ra, rb)
    return {v: find(v) for v in values}


def close_pairs(values, radius):
    return [(a, b) for a, b in combinations(values, 2) if (a ^ b).bit_count() <= radius]


def test_every_small_difference_is_left_out_by_some_mask():
    masks, rng = S.covering_masks(4), random.Random(2)
    assert len(masks) == 31
    for _ in range(3000):
        difference = sum(1 << b for b in rng.sample(range(64), 4))
        assert any(not m & difference for m in masks)


@pytest.mark.parametrize("text", [None, "", "One", "ÀB cd\x0be  F", "a b c d", "The end a b c d e", "x y " * 500])
def test_fingerprint_matches_its_definition(text):
    assert S.text_fingerprint(text, 4) == plain_fingerprint(text)


@pytest.mark.parametrize("dense_bucket", [16384, 8, 1])
def test_links_connect_what_all_pairs_connect(spark, dense_bucket):
    rng = random.Random(5)
    values = [rng.getrandbits(64)]
    while len(values) < 300:
        x = rng.choice(values)
        for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5, 7])):
            x ^= 1 << b
        values.append(x)
    values = sorted(set(values))
    prints = spark.createDataFrame([(v - 2**64 if v >= 2**63 else v,) for v in values], "fp LONG")
    links = [(r["a"] % 2**64, r["b"] % 2**64) for r in S.fingerprint_links(prints, 4, dense_bucket).collect()]
    assert all((a ^ b).bit_count() <= 4 for a, b in links)
    assert groups(values, links) == groups(values, close_pairs(values, 4))


def test_groups_and_survivors_with_odd_rows(spark):
    long_text = " ".join(f"word{i}" for i in range(3000))
    rows = [
        (5, long_text, "x"), (3, long_text + " end", "y"), (9, "something else entirely here", None), (7, None, "x"), (8, "", "x"),
        (None, long_text, "x"), (3, long_text + " end", "y"), (3, "the same id with other words", "z"),
    ]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, fp STRING")
    prints = {(i, t): S.text_fingerprint(t, 4) for i, t, _ in rows}
    values = sorted(set(prints.values()))
    root = groups(values, close_pairs(values, 4))
    smallest = {r: min(i for (i, _), v in prints.items() if i is not None and root[v] == r) for r in set(root.values())}
    got = sorted((r["doc_id"] or 0, r["fp"] % 2**64, r["component_id"]) for r in S.near_duplicate_groups(docs).collect())
    assert got == sorted((i or 0, prints[i, t], smallest[root[prints[i, t]]]) for i, t, _ in rows)
    kept = S.one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted((r["doc_id"], r["text"]) for r in kept.collect() if r["text"]) == [
        (3, "the same id with other words"), (3, long_text + " end"), (9, "something else entirely here")
    ]
    assert kept.count() == len(set(root.values()))


def test_no_documents(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert S.near_duplicate_groups(docs).collect() == [] and S.one_per_group(docs).collect() == []
