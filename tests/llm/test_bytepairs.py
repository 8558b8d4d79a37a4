import os
import random

import numpy as np
import pytest
import tiktoken

from rankflow.llm import bytepairs as B

# Made-up scraps of text, among them characters of several tokens, control characters and every kind of white space.
SCRAPS = ["a", "b", "the", " ", "  ", "\n", "\r\n", "\t", "é", "ß", "中", "👍", "\u200d", "\u0300", "\u3000", "\u2009", "\x00", "\x1c", "\x85", "'s", "'", "1", "=", "!?", "<|endoftext|>"]


@pytest.fixture(scope="module")
def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def plain(ranks_path):
    return tiktoken.Encoding("plain", pat_str=B.SPLIT_PATTERN, mergeable_ranks=B.read_ranks(ranks_path), special_tokens={})


def ids_of(row):
    return np.frombuffer(row["tokens"], "<u4").tolist()


def test_matches_another_encoder_and_decodes_to_the_same_text(spark, ranks_path, plain):
    rng = random.Random(4)
    texts = ["".join(rng.choice(SCRAPS) for _ in range(rng.randint(0, 60))) for _ in range(1500)]
    texts += [None, "", " ", "same", "same", "x" * 50_000, " " * 30_000, "中" * 9_000, "many words " * 60_000]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id LONG, text STRING, tokens STRING").repartition(5)
    coded = B.encoded(docs, ranks_path)
    got = {r["doc_id"]: r for r in coded.collect()}
    back = {r["doc_id"]: r for r in B.decoded(coded, ranks_path).collect()}
    assert len(got) == len(back) == len(texts)
    for i, text in enumerate(texts):
        assert ids_of(got[i]) == plain.encode_ordinary(text or "")
        assert got[i]["n_tokens"] == len(ids_of(got[i]))
        assert back[i]["text"] == (text or "") and back[i]["bytes"] == (text or "").encode()


def test_offsets_name_the_character_of_each_token(spark, ranks_path, plain):
    texts = ["It's  the 👍中é end", "a\n\n b 👍👍"]
    rows = B.encoded(spark.createDataFrame(list(enumerate(texts)), "doc_id LONG, text STRING"), ranks_path).collect()
    for row in rows:
        text, at = texts[row["doc_id"]], 0
        character_of_byte = [i for i, c in enumerate(text) for _ in c.encode()]
        for token, start in zip(ids_of(row), np.frombuffer(row["starts"], "<u4").tolist()):
            assert start == character_of_byte[at]
            at += len(plain.decode_single_token_bytes(token))


def test_ids_cut_inside_a_character(spark, ranks_path, plain):
    whole = plain.encode_ordinary("a👍b")
    assert len(whole) > 3
    parts = [np.array(p, "<u4").tobytes() for p in (whole[:2], whole[2:])]
    rows = B.decoded(spark.createDataFrame([(i, bytearray(p)) for i, p in enumerate(parts)] + [(2, None)], "doc_id LONG, tokens BINARY"), ranks_path).collect()
    found = {r["doc_id"]: r for r in rows}
    assert (found[0]["bytes"] + found[1]["bytes"]).decode() == "a👍b"
    assert found[0]["text"].startswith("a") and "�" in found[0]["text"] and found[1]["text"].endswith("b") and found[2]["text"] == ""


def test_ranks_that_do_not_come_from_merges_are_refused(tmp_path):
    (tmp_path / "ranks").write_bytes(b"YQ== 0\nYg== 1\nYWJi 2\n")
    with pytest.raises(ValueError):
        B.tokenizer_json(str(tmp_path / "ranks"))


def test_report_and_no_documents(spark, ranks_path, plain, tmp_path):
    import hashlib

    docs = spark.createDataFrame([(7, "Some text, 👍"), (8, None)], "doc_id LONG, text STRING")
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    ids = plain.encode_ordinary("Some text, 👍")
    sha = lambda data: hashlib.sha256(data).hexdigest()
    assert sorted(map(tuple, B.encoding_report(spark, str(tmp_path)).collect())) == [
        (7, len(ids), sha(np.array(ids, "<u4").tobytes()), sha("Some text, 👍".encode())), (8, 0, sha(b""), sha(b"")),
    ]
    assert B.encoded(docs.limit(0), ranks_path).collect() == []
