import os
from collections import defaultdict

import numpy as np
import pytest

from rankflow.llm.packing import Packer, packed


@pytest.fixture(scope="module")
def tokenizer_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_every_token_lies_in_one_piece_and_nothing_is_padded(spark, tokenizer_path):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_path)
    texts = ["", None, "One word", "é́   it's <|endoftext|>x 12,5", "long text " * 900, "same", "same"]
    texts += [f"text number {i} " * (i % 37) for i in range(150)]
    rows = [(i // 2 if i < 2 else i, t, 0) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id LONG, text STRING, length INT").repartition(3)
    pieces = packed(docs, tokenizer_path, length=256).collect()
    documents, sequences = defaultdict(list), defaultdict(list)
    for p in pieces:
        assert len(p["tokens"]) == 4 * p["length"] > 0
        documents[p["doc_id"]].append((p["start"], np.frombuffer(p["tokens"], "<u4").tolist()))
        sequences[p["sequence_id"]].append((p["offset"], p["length"]))
    for i, text in enumerate(texts):
        if i > 1:
            ids = tokenizer.encode(text, add_special_tokens=False).ids + [1]
            assert [x for _, part in sorted(documents[i]) for x in part] == ids
    assert sorted(documents[0]) == [(0, [1]), (0, [1])]
    for spans in sequences.values():
        end = 0
        for offset, size in sorted(spans):
            assert offset == end
            end += size
        assert end <= 256 and end & (end - 1) == 0


def test_a_piece_goes_where_the_sum_of_squares_is_smallest():
    packer = Packer(10)
    for size in (6, 6, 3):
        assert list(packer.add("d", np.arange(size))) == []
    # Filling one of two sequences at level 6 up to 9 beats a third open one.
    assert [int(packer.level[i]) for i in (3, 6, 9)] == [0, 1, 1]
    done = list(packer.add("e", np.arange(4)))
    assert [sum(len(ids) for _, _, ids in pieces) for pieces in done] == [10]


def test_open_sequences_are_bounded():
    packer = Packer(8, max_open=3)
    done = [pieces for _ in range(20) for pieces in packer.add("d", np.arange(5))] + list(packer.close())
    assert packer.n_open == 0
    assert sum(len(ids) for pieces in done for _, _, ids in pieces) == 100


def test_no_documents(spark, tokenizer_path):
    assert packed(spark.createDataFrame([], "doc_id LONG, text STRING"), tokenizer_path).collect() == []
