import random

import numpy as np

from rankflow.llm import language as L

VOCABULARY = {"a": "bak dok mik tok".split(), "b": "elia onia umea aria".split()}


def made_up_docs(n, seed):
    """Made up for the test: texts over two small vocabularies with common syllables."""
    rng = random.Random(seed)
    word = lambda lang: "".join(rng.choice(VOCABULARY[lang]) for _ in range(rng.randint(1, 3)))
    return [(i, " ".join(word(lang) for _ in range(rng.randint(5, 60))), lang) for i, lang in enumerate(rng.choices("ab", k=n))]


def test_marginals_match_a_loop_over_words(monkeypatch):
    monkeypatch.setattr(L, "SEGMENT", 4)
    rng = np.random.default_rng(0)
    counts = np.array([1, 0, 13, 4, 9, 12, 1])
    scores, moves = (rng.random(s).astype(np.float32) + 0.1 for s in ((40, 3), (3, 3)))
    got, start = L.marginals(scores, moves, counts)[0], 0
    for n in counts[counts > 0]:
        e = scores[start : start + n].astype(float)
        ahead, behind = [np.ones(3) @ moves * e[0]], [moves @ np.ones(3)]
        for t in range(1, n):
            ahead.append(ahead[-1] @ moves * e[t])
            behind.append(moves @ (e[n - t] * behind[-1]))
        want = np.array(ahead) * np.array(behind[::-1])
        assert np.allclose(got[start : start + n], want / want.sum(1, keepdims=True), atol=1e-4)
        start += n


def test_held_out_accuracy_and_word_runs(spark):
    columns = "doc_id LONG, text STRING, lang STRING"
    model = L.learned(spark.createDataFrame(made_up_docs(200, 1) + [(900, None, "a"), (901, "bak", None), (None, "x", "a")], columns))
    assert model.languages == ["a", "b"]
    fresh = made_up_docs(200, 2)
    got = L.identified(spark.createDataFrame(fresh, columns), model, ["text", "lang"]).collect()
    assert sorted(r["text"] for r in got) == sorted(t for _, t, _ in fresh)
    assert np.mean([r["lang"] == r["lang_pred"] for r in got]) > 0.98
    assert all(0 <= r["score"] <= 1 for r in got)
    mixed = spark.createDataFrame([(1, "bakdok tok mikbak dok tokmik onia ariaelia umea eliaonia aria", "x")], columns)
    runs = L.identified(mixed, model, ["doc_id"], word_runs=True).first()["runs"]
    assert [(r["lang"], r["start"], r["n"]) for r in runs] == [("a", 0, 5), ("b", 5, 5)]


def test_odd_texts_and_no_labels(spark):
    columns = "doc_id LONG, text STRING, score STRING"
    rows = [(1, None, ""), (2, "", ""), (3, "12 !? 3", ""), (3, "½ ② Ⅳ", ""), (4, "bak " * 30_000, ""), (4, "bak " * 30_000, "")]
    model = L.learned(spark.createDataFrame(made_up_docs(60, 3), "doc_id LONG, text STRING, lang STRING"))
    got = [(r["lang_pred"], r["score"] > 0.9) for r in L.identified(spark.createDataFrame(rows, columns), model, ["doc_id"]).collect()]
    assert got == [("und", False)] * 4 + [("a", True)] * 2
    nothing = L.learned(spark.createDataFrame([], "doc_id LONG, text STRING, lang STRING"))
    assert [r["lang_pred"] for r in L.identified(spark.createDataFrame(rows, columns), nothing, ["doc_id"]).collect()] == ["und"] * 6
    assert L.identified(spark.createDataFrame([], columns), model, ["doc_id"]).collect() == []
