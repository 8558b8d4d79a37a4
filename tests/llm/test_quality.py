import re

from rankflow.llm.quality import Rule, judged, words_of
from pyspark.sql import functions as F


def expected(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, covered = {}, set()
    for i in range(len(words) - 2):
        seen.setdefault(tuple(words[i : i + 3]), []).append(i)
    for starts in seen.values():
        if len(starts) > 1:
            covered.update(i + k for i in starts for k in range(3))
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return (
        len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)
    )


TEXTS = [
    None, "", " \n\t ", "one", "a b", "a b c", "a b c a b c", "a a a a a", "x y z", "ß # * | <b> é",
    "same line\nsame line\n\nsame line \nother", "the cat and the dog " * 30, "w" * 50_000, "  a\x0bb\x0cc\x85d",
    " ".join(f"w{i % 97}" for i in range(5000)),
]


def test_measures_match_a_plain_count(spark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)], "doc_id LONG, text STRING")
    for r in judged(docs).collect():
        q = r["quality"]
        got = (q["n_words"], q["word_chars"], q["n_symbols"], q["n_dup_lines"], q["n_repeat_words"])
        assert got == expected(r["text"]), r["text"]


def test_rules_decide_only_after_the_base_checks(spark):
    good = " ".join(f"the word{i} of day{i}" for i in range(30))
    rows = [(1, good, "x"), (2, good.replace("the", "###"), "x"), (3, "short the text", None), (4, None, "x"), (1, good, "x")]
    # A column named like an added one is replaced.
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, kept STRING")
    got = [(r["doc_id"], r["base_failed"], r["failed_rules"], r["kept"]) for r in judged(docs).collect()]
    assert got[0] == got[4] == (1, False, [], True)
    assert got[1] == (2, False, ["symbol_ratio"], False)
    assert got[2][1] and not got[2][3] and got[3][1] and not got[3][3]
    only_length = judged(docs, (Rule("mean_word_length", high=3.0),)).collect()
    assert only_length[0]["failed_rules"] == ["mean_word_length"]


def test_no_rows_and_no_python_in_the_plan(spark):
    docs = spark.createDataFrame([], "doc_id LONG, text STRING")
    assert judged(docs).collect() == []
    assert docs.select(words_of(F.col("text"))).collect() == []
    assert "Python" not in judged(docs)._jdf.queryExecution().toString()
