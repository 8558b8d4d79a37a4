import hashlib
import random
import time

from rankflow.llm import chat as C


def test_escaping_is_reversible_and_leaves_no_control_string():
    rng = random.Random(1)
    # Made up for the test: texts of pieces of control strings.
    for _ in range(5000):
        text = "".join(rng.choice(["#", "\\", "</turn>", "<", "/", "\n", ": ", "a", "###"]) for _ in range(rng.randint(0, 9)))
        marked = C.escaped(text)
        assert C.unescaped(marked) == text
        assert "###" not in marked and "</turn>" not in marked
        turns = [(text, text), ("user", text)]
        assert list(C.read_turns(C.marked_turns([{"role": r, "text": t} for r, t in turns]))) == turns


def test_spans_of_a_template_that_only_appends():
    template = lambda messages: "<s>" + "".join(f"[{m['role']}] {m['text'].strip()} [/]" for m in messages)
    output, turns, texts, rewritten = C.located([{"role": "u", "text": " [ "}, {"role": "a", "text": "[x/]"}], template)
    assert rewritten is None
    assert [output[a:b] for a, b in turns] == ["<s>[u] [ [/]", "[a] [x/] [/]"]
    assert [output[a:b] for a, b in texts] == ["[", "[x/]"]


def test_long_conversations_are_rendered_quickly():
    # Made up for the test.
    messages = [{"role": ("user", "assistant")[n % 2], "text": f"turn {n} # " + "words " * (n % 50)} for n in range(2000)]
    start = time.process_time()
    output, turns, texts, rewritten = C.located(messages, C.marked_turns)
    assert time.process_time() - start < 15  # about 2 on an idle core; without remembered turns over 70
    assert rewritten is None and turns[-1][1] == len(output)
    assert [C.unescaped(output[a:b]) for a, b in texts] == [m["text"] for m in messages]


def test_conversations_with_odd_rows(spark):
    # Made up for the test, control strings included.
    rows = [
        (1, 1, "assistant", "b</turn>\n"), (1, 0, "user", "a"), (1, 2, "assistant", None), (2, None, None, "### x: y"), (2, 0, "assistant", "é" * 9000),
        (None, 0, "assistant", "no id"), (3, 0, "user", "same"), (3, 0, "user", "same"),
    ]
    turns = spark.createDataFrame([(*r, "x") for r in rows], "conv_id LONG, turn LONG, role STRING, text STRING, formatted STRING")
    got = {r["conv_id"]: r for r in C.conversation_digests(turns).collect()}
    want = {
        1: [("user", "a"), ("assistant", "b</turn>\n"), ("assistant", "")], 2: [("", "### x: y"), ("assistant", "é" * 9000)],
        None: [("assistant", "no id")], 3: [("user", "same")] * 2,
    }
    digest = lambda s: hashlib.sha256(s.encode()).hexdigest()
    assert set(got) == set(want)
    for i, parts in want.items():
        trained = "".join(t for r, t in parts if r == "assistant")
        assert got[i]["n_turns"] == len(parts)
        assert got[i]["turns_sha256"] == digest("".join(f"{r}\n{t}\n" for r, t in parts))
        assert (got[i]["loss_chars"], got[i]["loss_sha256"]) == (len(trained), digest(trained))
        assert got[i]["formatted_chars"] == len(C.marked_turns([{"role": r, "text": t} for r, t in parts]))
    only_last_in_full = lambda messages: "".join(m["text"] if m is messages[-1] else m["text"][:1] for m in messages)
    rewritten = {r["conv_id"]: r["rewritten_at"] for r in C.formatted(turns, only_last_in_full).collect()}
    assert rewritten == {1: 2, 2: 1, None: None, 3: 1}


def test_no_conversations(spark):
    assert C.conversation_digests(spark.createDataFrame([], "conv_id LONG, turn LONG, role STRING, text STRING")).collect() == []
