"""Packing of tokenized documents into fixed-length training sequences.

Documents are packed online with the sum-of-squares rule.  A level array counts
the partly filled sequences at each fill level.  Every document goes to the
level that makes the sum of the squared counts smallest afterwards, which keeps
many different gaps open for the documents to come.  A document longer than a
sequence first fills whole sequences by itself.

At the end of a task the sequences still open are cut anew into full ones, and
what remains goes into sequences whose lengths are powers of two, so nothing is
padded.  Each task packs its own rows: no shuffle, and memory for one batch and
the open sequences only.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from unicodedata import is_normalized

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END_MARKS = b".,;:!?*#$%&|"
_TOKENIZERS: dict[str, WordTokenizer] = {}


class WordTokenizer(dict):
    """Token ids of texts, for a tokenizer that drops white space.

    Such a tokenizer gives a text the ids of its words, one after another, so
    each word is encoded once and remembered here, as little-endian unsigned
    32-bit numbers.  Where the tokenizer ignores case and splits off final
    punctuation, words that differ only in these are encoded together, and
    plain words go straight to its merge table.
    """

    def __init__(self, path: str, max_words: int = 250_000):
        from tokenizers import Tokenizer, pre_tokenizers

        super().__init__()
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer, self.max_words = Tokenizer.from_file(path), max_words
        self.byte_letters = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        self.special = [t.content.encode().lower() for t in self.tokenizer.get_added_tokens_decoder().values()]
        full = self._full
        self.ignores_case = full("Ab") == full("aB")
        self.splits_ends = all(full("ab" + end) == full("ab") + full(end) for end in (*_END_MARKS.decode(), "***", "!?"))
        self.direct = all(full(w) == self._merged(w) for w in ("the", "zebra", "q", "été", "größe"))

    @classmethod
    def shared(cls, path: str) -> WordTokenizer:
        """One per process: later tasks find the words of earlier ones."""
        return _TOKENIZERS.get(path) or _TOKENIZERS.setdefault(path, cls(path))

    def _full(self, word: str) -> bytes:
        return np.array(self.tokenizer.encode(word, add_special_tokens=False).ids, "<u4").tobytes()

    def _merged(self, word: str) -> bytes:
        letters = word if word.isascii() else self.byte_letters.pre_tokenize_str(word)[0][0]
        return b"".join([t.id.to_bytes(4, "little") for t in self.tokenizer.model.tokenize(letters)])

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= self.max_words:
            self.clear()
        text, body = word.decode(), word.rstrip(_END_MARKS)
        small = text.lower()
        if self.splits_ends and len(body) < len(word) and body.decode()[-1:].islower():
            ids = self[body] + self[word[len(body) :]]
        elif self.ignores_case and small != text and len(small) == len(text) and text.isalpha() and "Σ" not in text:
            ids = self[small.encode()]
        elif self.direct and small == text and text.isalpha() and is_normalized("NFC", text):
            ids = self._merged(text)
        else:
            ids = self._full(text)
        self[word] = ids
        return ids

    def encode(self, text: bytes) -> bytes:
        if self.ignores_case:
            lowered = text.lower()
            if not any(s in lowered for s in self.special):
                text = lowered
        return b"".join(map(self.__getitem__, text.split()))


class Packer:
    """Places pieces ``(doc, start, ids)`` into sequences of ``length`` tokens."""

    def __init__(self, length: int, max_open: int = 4096):
        self.length, self.max_open, self.n_open = length, max_open, 0
        #: Counts by fill level.  Halves at both ends price a new and a completed sequence.
        self.level = np.zeros(length + 1)
        self.level[0], self.level[length] = 0.5, -0.5
        self.open: list[list[list]] = [[] for _ in range(length)]

    def add(self, doc, ids: np.ndarray) -> Iterator[list]:
        """Yields the sequences, as lists of pieces, that ``ids`` complete."""
        full = len(ids) - len(ids) % self.length
        for at in range(0, full, self.length):
            yield [(doc, at, ids[at : at + self.length])]
        size = len(ids) - full
        if not size:
            return
        here, there = self.level[: self.length - size + 1], self.level[size:]
        fill = int(np.argmin(np.where(here > 0, there - here, np.inf)))
        pieces = []
        if fill:
            pieces = self.open[fill].pop()
            self.level[fill] -= 1
            self.n_open -= 1
        # A copy, so that an open sequence does not hold on to a whole long document.
        pieces.append((doc, full, ids[full:].copy()))
        if fill + size == self.length:
            yield pieces
            return
        self.open[fill + size].append(pieces)
        self.level[fill + size] += 1
        self.n_open += 1
        if self.n_open >= self.max_open:
            yield from self.close()

    def close(self) -> Iterator[list]:
        """Cuts the open sequences anew, so that none needs padding."""
        left = [piece for level in self.open for pieces in level for piece in pieces]
        total = sum(len(ids) for _, _, ids in left)
        self.__init__(self.length, self.max_open)
        pieces, room = [], self._next_length(total)
        for doc, start, ids in left:
            while len(ids):
                part, ids = ids[:room], ids[room:]
                pieces.append((doc, start, part))
                start, room, total = start + len(part), room - len(part), total - len(part)
                if not room:
                    yield pieces
                    pieces, room = [], self._next_length(total)

    def _next_length(self, total: int) -> int:
        return self.length if total >= self.length else 1 << max(total, 1).bit_length() - 1


def packed(
    docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """One row per piece of a document, with its place in a sequence.

    Columns: ``<id_col>``, ``start`` (tokens of the document before the piece),
    ``length``, ``tokens`` (ids as little-endian unsigned 32-bit numbers),
    ``doc_tokens``, ``sequence_id`` and ``offset`` (tokens of the sequence
    before the piece).  Every document ends with ``end_id``; a null or empty
    text is that id alone.  Repeated rows are packed each for itself.
    """
    rows = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("text"))
    fields = "start BIGINT, length BIGINT, tokens BINARY, doc_tokens BIGINT, sequence_id BIGINT, offset BIGINT"
    end = np.array([end_id], "<u4").tobytes()

    def run(batches):
        tokenizer, packer = WordTokenizer.shared(tokenizer_path), Packer(length)
        sequence, out, size = TaskContext.get().partitionId() << 40, [], 0

        def table() -> pa.RecordBatch:
            names = ["_id", "start", "length", "tokens", "doc_tokens", "sequence_id", "offset"]
            types = [id_type, pa.int64(), pa.int64(), pa.binary(), pa.int64(), pa.int64(), pa.int64()]
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), types)], names=names)

        def place(sequences):
            nonlocal sequence, size
            for pieces in sequences:
                offset = 0
                for (doc, total), start, ids in pieces:
                    out.append((doc, start, len(ids), ids.tobytes(), total, sequence, offset))
                    offset += len(ids)
                sequence, size = sequence + 1, size + offset

        id_type = pa.int64()
        for batch in batches:
            id_type = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = np.frombuffer(tokenizer.encode(text.as_py() or b"") + end, "<u4")
                place(packer.add((doc, len(ids)), ids))
                if size >= 1 << 20:
                    yield table()
                    out, size = [], 0
        place(packer.close())
        if out:
            yield table()

    id_field = f"_id {docs.schema[id_col].dataType.simpleString()}"
    return rows.mapInArrow(run, f"{id_field}, {fields}").withColumnRenamed("_id", id_col)


def packing_report(spark, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies, with a checksum of its token ids."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    pieces = packed(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("tokens")).select(
        "doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"
    )
