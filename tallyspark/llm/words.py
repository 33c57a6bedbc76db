"""Word fingerprints of whole Arrow text columns, computed with numpy inside Spark tasks.

Words are maximal runs of bytes outside ASCII white space (``[^\\x20\\x09-\\x0D]+``).
Each word gets a 64-bit fingerprint that depends on its bytes alone, so the same
word has the same fingerprint in every task. Texts are worked through in slices,
so memory follows the slice and not the text.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame

SLICE_BYTES = 1 << 20
GROUP_BYTES = 4 << 20

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BYTE_VALUES = np.random.default_rng(20).integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15


class _Powers:
    """Powers of an odd number modulo 2**64, and of its inverse, grown on demand."""

    def __init__(self, base: int):
        self.base, self.inverse = base, pow(base, -1, 2**64)
        self.up = self.down = np.ones(1, dtype=np.uint64)

    def upto(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.up) < n:
            size = max(n, 1 << 16)
            self.up, self.down = (self._table(x, size) for x in (self.base, self.inverse))
        return self.up[:n], self.down[:n]

    @staticmethod
    def _table(base: int, n: int) -> np.ndarray:
        steps = np.full(n, base, dtype=np.uint64)
        steps[0] = 1
        return np.multiply.accumulate(steps)


_BYTE_POWERS, _WORD_POWERS = _Powers(_BASE), _Powers(0xD6E8FEB86659FD93)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


@dataclass
class Words:
    """Words of several texts: text i has words bounds[i] to bounds[i + 1]."""

    prints: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)

    def grams(self, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Fingerprints of all runs of k consecutive words, with their texts; a text with 1 to k - 1 words is one run."""
        n, counts = len(self.prints), self.counts
        short = np.flatnonzero((counts > 0) & (counts < k))
        out = np.zeros(max(0, n - k + 1), dtype=np.uint64)
        for j in range(k):
            out = out * np.uint64(_BASE) + self.prints[j : j + len(out)]
        owners = self.owners()
        whole = owners[: len(out)] == owners[k - 1 :] if len(out) else np.zeros(0, dtype=bool)
        rest = [self.prints[self.bounds[i] : self.bounds[i + 1]] for i in short]
        extra = np.array([int(np.bitwise_xor.reduce(mix(r + np.arange(1, len(r) + 1, dtype=np.uint64)))) for r in rest], dtype=np.uint64)
        return mix(np.concatenate([out[whole], extra])), np.concatenate([owners[: len(out)][whole], short])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Fingerprints of the word runs [start, end)."""
        up, down = _WORD_POWERS.upto(len(self.prints) + 1)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(self.prints * up[:-1], dtype=np.uint64)])
        return mix((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def groups(texts: pa.Array, most_bytes: int = GROUP_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Slices of a text column with about most_bytes each (one text at least), nulls as empty texts, and their first rows."""
    texts = pc.fill_null(texts, "")
    ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
    at = 0
    while at < len(texts):
        done = ends[at - 1] if at else 0
        to = max(at + 1, int(np.searchsorted(ends, done + most_bytes, side="right")))
        yield at, texts.slice(at, to - at)
        at = to


def read_words(texts: pa.Array, lower: bool = False) -> Words:
    """The words of a text column without nulls; lower turns A-Z into a-z first."""
    wide = pa.types.is_large_string(texts.type)
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64 if wide else np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    if offsets[-1] == offsets[0]:
        return Words(np.zeros(0, dtype=np.uint64), np.zeros(len(texts) + 1, dtype=np.int64))
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    prints, begins, at = [], [], 0
    while at < len(data):
        to = _cut(data, at, offsets)
        part = data[at:to]
        breaks = _SPACE[part]
        fresh = np.zeros(len(part) + 1, dtype=bool)
        fresh[-1] = True
        edges = offsets[np.searchsorted(offsets, at) : np.searchsorted(offsets, to)] - at
        fresh[edges] = True
        before = np.concatenate([[True], breaks[:-1]]) | fresh[:-1]
        after = np.concatenate([breaks[1:], [True]]) | fresh[1:]
        starts, ends = np.flatnonzero(~breaks & before), np.flatnonzero(~breaks & after) + 1
        up, down = _BYTE_POWERS.upto(len(part) + 1)
        sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(_BYTE_VALUES[_LOWER[part] if lower else part] * up[:-1], dtype=np.uint64)])
        prints.append(mix((sums[ends] - sums[starts]) * down[starts]))
        begins.append(starts + at)
        at = to
    return Words(np.concatenate(prints), np.searchsorted(np.concatenate(begins), offsets).astype(np.int64))


def _cut(data: np.ndarray, at: int, offsets: np.ndarray) -> int:
    """End of the slice that begins at ``at``: never inside a word."""
    to = at + SLICE_BYTES
    if to >= len(data):
        return len(data)
    spaces = np.flatnonzero(_SPACE[data[at:to]])
    edge = int(offsets[np.searchsorted(offsets, to, side="right") - 1])
    last = max(at + int(spaces[-1]) + 1 if len(spaces) else 0, edge)
    if last > at:
        return last
    while to < len(data) and not _SPACE[data[to]]:
        to += 1
    return min(to, int(offsets[np.searchsorted(offsets, at, side="right")]))


def compress_texts(docs: DataFrame) -> DataFrame:
    """docs with ``text`` as zstandard frames, for jobs that shuffle whole texts: a third less than Spark's own compression."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = zstandard.ZstdCompressor(level=1)
        for batch in batches:
            packed = [packer.compress(x.as_py().encode()) if x.is_valid else None for x in batch.column("text")]
            yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(packed, pa.binary()))

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {'binary' if f.name == 'text' else f.dataType.simpleString()}" for f in docs.schema)
    return docs.mapInArrow(pack, schema)


def decompress_texts(column: pa.Array) -> pa.Array:
    """The texts of a column written by ``compress_texts``."""
    unpacker = zstandard.ZstdDecompressor()
    return pa.array([unpacker.decompress(x.as_py()).decode() if x.is_valid else None for x in column], pa.string())
