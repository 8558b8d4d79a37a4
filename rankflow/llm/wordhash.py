"""Words of many texts as arrays, for operators that work inside Arrow batches.

A word is a run of bytes other than the ASCII white space characters.  The
texts of one block are laid end to end, so finding and hashing words takes a
few array operations per block instead of a loop over words.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np

_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_BYTE_VALUES = np.random.default_rng(20240229).integers(1, 2**63, 256, np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C15)
#: Bytes hashed at once, which bounds the memory.
_SLICE = 1 << 20
_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers of the base and of its inverse, modulo 2**64."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, 1 << 16)
        inverse = np.uint64(pow(int(_BASE), -1, 2**64))
        for name, factor in (("up", _BASE), ("down", inverse)):
            steps = np.full(size, factor, np.uint64)
            steps[0] = 1
            _POWERS[name] = np.multiply.accumulate(steps)
    return _POWERS["up"][:n], _POWERS["down"][:n]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 bits; one-to-one."""
    x = x ^ (x >> np.uint64(31))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(27)
    x *= np.uint64(0x94D049BB133111EB)
    x ^= x >> np.uint64(31)
    return x


def span_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A hash of each span ``values[start:end]``, independent of where it lies."""
    up, down = _powers(len(values) + 1)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


@dataclass
class WordBlock:
    """Words of ``n_texts`` texts: byte spans in ``data``, and the text each belongs to."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    text_of: np.ndarray
    n_texts: int

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        out = np.empty(len(self.starts), np.uint64)
        cuts = np.searchsorted(self.starts, np.arange(0, len(self.data) + _SLICE, _SLICE))
        for a, b in zip(cuts[:-1], cuts[1:]):
            if a < b:
                at = self.starts[a]
                values = _BYTE_VALUES[self.data[at : self.ends[b - 1]]]
                out[a:b] = span_hashes(values, self.starts[a:b] - at, self.ends[a:b] - at)
        return out

    def counts(self) -> np.ndarray:
        return np.bincount(self.text_of, minlength=self.n_texts)


def word_block(texts: list[bytes]) -> WordBlock:
    data = np.frombuffer(b" ".join(texts) + b" ", np.uint8)
    filled = np.concatenate(([False], ~_SPACE[data]))
    edges = np.flatnonzero(filled[1:] != filled[:-1])
    starts, ends = edges[::2], edges[1::2]
    lengths = np.fromiter((len(t) + 1 for t in texts), np.int64, len(texts))
    text_of = np.searchsorted(np.cumsum(lengths), starts, side="right")
    return WordBlock(data, starts, ends, text_of, len(texts))


def blocks(texts: Iterable[bytes | str], max_bytes: int) -> Iterator[tuple[int, int]]:
    """Ranges of texts that together hold about ``max_bytes``; a longer text is alone in its range."""
    first, size, i = 0, 0, -1
    for i, text in enumerate(texts):
        if size and size + len(text) > max_bytes:
            yield first, i
            first, size = i, 0
        size += len(text)
    if i >= first:
        yield first, i + 1
