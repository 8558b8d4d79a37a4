"""Byte-level byte-pair encoding of texts, and decoding of the ids.

The vocabulary is a file of byte strings and their ranks.  Every byte stands as
one printable character, as the tokenizers library wants it, and the merges are
recovered from the ranks: a token's last merge joins the two parts that the
lower ranks leave of it.

No match of the split pattern goes on from another character into white space,
or from a letter into punctuation.  So a text falls into stretches, which are
encoded each by itself.  Frequent ones are encoded once per process.

A token may hold a part of a character.  Its offset is then that of the
character, and decoding joins the bytes before it reads characters.
"""

from __future__ import annotations

import base64
import os
import re
import struct

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: How a text is split before merging; no token crosses a match.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_WHITE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: Letters to every library; a run of them that ASCII punctuation ends is one match, or the end of one.
_LATIN = "A-Za-z\xc0-\xd6\xd8-\xf6\xf8-\u021f"
_LATIN_END = "\u0220"
_STRETCH = re.compile(f"[{_WHITE}]*[{_LATIN}]+(?=[!-/:-@])|[{_WHITE}]*[^{_WHITE}]+|[{_WHITE}]+")
#: Stretches remembered per process, and the longest of them in characters.
REMEMBERED, REMEMBERED_LENGTH = 300_000, 32
_OUT_BYTES = 1 << 22
_ENCODERS: dict[int, StretchEncoder] = {}


def byte_characters() -> list[str]:
    """The character that stands for each byte: itself if it is printable, else one from U+0100 on."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0x100)} - {0xAD}
    others = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(others)) for b in range(256)]


_CHARACTERS = dict(enumerate(byte_characters()))


def read_ranks(path: str) -> dict[bytes, int]:
    """Tokens and their ranks from lines of base64 text and a number."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, filter(bytes.strip, lines))}


def _last_merge(token: bytes, ranks: dict[bytes, int]) -> tuple[bytes, bytes]:
    parts = [token[i : i + 1] for i in range(len(token))]
    while len(parts) > 2:
        rank, at = min((ranks.get(a + b, len(ranks)), i) for i, (a, b) in enumerate(zip(parts, parts[1:])))
        if rank >= ranks[token]:
            raise ValueError(f"the ranks below {ranks[token]} do not lead to its token {token!r}")
        parts[at : at + 2] = [parts[at] + parts[at + 1]]
    return parts[0], parts[1]


def tokenizer_json(path: str) -> str:
    """The tokenizer of a rank file, as the tokenizers library stores it."""
    from tokenizers import Regex, Tokenizer, models, pre_tokenizers

    ranks, characters = read_ranks(path), byte_characters()
    written = lambda token: "".join([characters[b] for b in token])
    longer = sorted((t for t in ranks if len(t) > 1), key=ranks.get)
    merges = [tuple(map(written, _last_merge(t, ranks))) for t in longer]
    tokenizer = Tokenizer(models.BPE({written(t): r for t, r in ranks.items()}, merges, ignore_merges=True))
    split = pre_tokenizers.Split(Regex(SPLIT_PATTERN), "isolated")
    tokenizer.pre_tokenizer = pre_tokenizers.Sequence([split, pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)])
    return tokenizer.to_str()


class StretchEncoder(dict):
    """The ids of each stretch of text, as little-endian unsigned 32-bit numbers."""

    def __init__(self, tokenizer: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_str(tokenizer)
        self.merge = self.tokenizer.model.tokenize
        #: Bytes of each token; one character stands for each of them.
        self.sizes = np.zeros(self.tokenizer.get_vocab_size(), np.int64)
        for token, i in self.tokenizer.get_vocab().items():
            self.sizes[i] = len(token)

    @classmethod
    def shared(cls, tokenizer: str) -> StretchEncoder:
        """One per process and tokenizer: later tasks find the stretches of earlier ones."""
        key = hash(tokenizer)
        if key not in _ENCODERS:
            _ENCODERS[key] = cls(tokenizer)
        return _ENCODERS[key]

    def __missing__(self, stretch: str) -> bytes:
        word = stretch[1:] if stretch[0] == " " else stretch
        if word.isalpha() and max(word) < _LATIN_END:
            # One match of the split pattern, which only needs merging.
            ids = [t.id for t in self.merge(stretch.encode().decode("latin-1").translate(_CHARACTERS))]
        else:
            ids = self.tokenizer.encode(stretch, add_special_tokens=False).ids
        out = struct.pack(f"<{len(ids)}I", *ids)
        if len(stretch) <= REMEMBERED_LENGTH:
            if len(self) >= REMEMBERED:
                self.clear()
            self[stretch] = out
        return out

    def encode(self, text: str) -> tuple[bytes, bytes]:
        """The ids of a text and the character at which each token starts, as little-endian unsigned 32-bit numbers."""
        ids = b"".join(map(self.__getitem__, _STRETCH.findall(text)))
        sizes = self.sizes[np.frombuffer(ids, "<u4")]
        first_bytes = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        character_of_byte = np.cumsum(first_bytes, dtype="<u4") - np.uint32(1)
        return ids, character_of_byte[np.cumsum(sizes) - sizes].tobytes()


def _in_batches(make, n_columns: int):
    """Turn ``make(id, value) -> row`` into a function over Arrow batches that sends rows on before they grow large."""

    def run(batches):
        for batch in batches:
            rows, size, first = [], 0, 0
            values = batch.column(1).cast(pa.binary())
            for i in range(batch.num_rows):
                rows.append(make(values[i].as_py()))
                size += sum(len(v) for v in rows[-1] if isinstance(v, (bytes, str)))
                if size >= _OUT_BYTES or i + 1 == batch.num_rows:
                    columns = [pa.array(c) for c in zip(*rows)]
                    yield pa.RecordBatch.from_arrays([batch.column(0).slice(first, len(rows)), *columns], names=["_id", *"abc"[:n_columns]])
                    rows, size, first = [], 0, i + 1

    return run


def encoded(docs: DataFrame, ranks_path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(<id_col>, n_tokens, tokens, starts)`` for every row.

    ``tokens`` has the ids and ``starts`` the character at which each token
    starts, as little-endian unsigned 32-bit numbers.  Strings of special
    tokens are ordinary text.  A null text counts as empty and has no tokens;
    repeated rows are encoded each for itself.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json(ranks_path))

    def make(text):
        ids, starts = StretchEncoder.shared(shared.value).encode((text or b"").decode("utf-8", "replace"))
        return len(ids) // 4, ids, starts

    rows = docs.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{text_col}`").alias("_text"))
    id_type = rows.schema["_id"].dataType.simpleString()
    out = rows.mapInArrow(_in_batches(make, 3), f"_id {id_type}, a BIGINT, b BINARY, c BINARY")
    return out.toDF(id_col, "n_tokens", "tokens", "starts")


def decoded(rows: DataFrame, ranks_path: str, id_col: str = "doc_id", tokens_col: str = "tokens") -> DataFrame:
    """``(<id_col>, bytes, text)`` of ``tokens``, ids as little-endian unsigned 32-bit numbers.

    A character whose bytes are spread over several tokens is whole in
    ``text``.  Where the ids begin or end inside a character, its bytes are in
    ``bytes`` and U+FFFD is in ``text``.  Null tokens give an empty text, and an
    id that the vocabulary lacks is an error.
    """
    ranks = read_ranks(ranks_path)
    table = [None] * (max(ranks.values(), default=-1) + 1)
    for token, rank in ranks.items():
        table[rank] = token
    shared = rows.sparkSession.sparkContext.broadcast(table)

    def make(tokens):
        return (b"".join(map(shared.value.__getitem__, np.frombuffer(tokens or b"", "<u4").tolist())),)

    given = rows.select(F.col(f"`{id_col}`").alias("_id"), F.col(f"`{tokens_col}`").alias("_tokens"))
    id_type = given.schema["_id"].dataType.simpleString()
    out = given.mapInArrow(_in_batches(make, 1), f"_id {id_type}, a BINARY").toDF(id_col, "bytes")
    return out.withColumn("text", F.make_valid_utf8(F.col("bytes").cast("string")))


def encoding_report(spark, tables_dir: str) -> DataFrame:
    """The number of tokens of each document, with checksums of its ids and of the bytes they decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ids = encoded(spark.read.parquet(f"{tables_dir}/documents.parquet"), ranks)
    digest = ids.select(F.struct("doc_id", "n_tokens", F.sha2("tokens", 256).alias("ids_sha256")).alias("document"), "tokens")
    return decoded(digest, ranks, "document").select("document.*", F.sha2("bytes", 256).alias("decoded_sha256"))
