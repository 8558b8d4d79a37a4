import random
from collections import defaultdict

from rankflow.llm.mixing import mixed, target_words, with_copies


def test_targets_share_out_what_a_source_cannot_give():
    assert target_words([100, 100, 100], (5, 2, 1), 3) == [187.5, 75.0, 37.5]
    assert target_words([10, 100, 190], (5, 2, 1), 3) == [30.0, 180.0, 90.0]
    assert target_words([0, 8], (5, 2), 3) == [0.0, 8.0]
    assert target_words([], (5,), 3) == []


def test_sources_come_near_their_targets(spark):
    rng = random.Random(4)
    rows = [(i, "w " * rng.choice([1, 3, 20, 20, 400]), rng.choice(["a", "a", "a", "b", None, "ä"]), i) for i in range(600)]
    rows += [(1000, None, "a", 0), (1001, "", "empty", 0), (1002, "x y", "tiny", 0), (0, rows[0][1], rows[0][2], 0)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, source STRING, target INT")
    got = with_copies(docs).collect()
    assert len(got) == len(rows)
    taken, targets = defaultdict(int), {}
    for r in got:
        m = r["mix"]
        assert 0 <= m["copies"] <= 3 and m["size"] == len((r["text"] or "").split())
        taken[r["source"]] += m["copies"] * m["size"]
        targets[r["source"]] = m["target"]
    assert all(abs(taken[s] - targets[s]) <= 20 for s in targets), (taken, targets)
    again = with_copies(docs).collect()
    assert sorted(map(str, got)) == sorted(map(str, again))
    copies = mixed(docs)
    assert copies.columns == docs.columns
    assert copies.count() == sum(r["mix"]["copies"] for r in got)


def test_no_documents(spark):
    assert mixed(spark.createDataFrame([], "doc_id LONG, text STRING, source STRING")).collect() == []
