"""Packing tokenized documents into training sequences of a fixed length.

Only the lengths matter for packing, and there are at most as many different
lengths as tokens in a sequence. So the packing is worked out once on the
histogram of lengths, a table of fixed size for any number of documents. First,
Martello and Toth's dominance rules fix sets that are part of some best packing;
what is left goes in by best fit, longest pieces first. The result maps the n-th
piece of a length to a sequence and an offset, and Spark applies it to all pieces.
"""

from __future__ import annotations

import base64
import os
import zlib
from bisect import bisect_left, insort
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

LENGTH = 2048
SEPARATOR = 0
VOCABULARY = "byte_bpe_50k.tiktoken"
_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PLACED = "sequence_id long, offset long"


@cache
def _encoder(folder: str) -> tiktoken.Encoding:
    with open(os.path.join(folder, VOCABULARY), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding("byte_bpe", pat_str=_PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})


def token_ids(text: str | None, folder: str) -> np.ndarray:
    """The text's token ids and the separator after them."""
    ids = _encoder(folder).encode(text or "", allowed_special="all")
    return np.array([*ids, SEPARATOR], dtype="<u4")


def cuts(n: int, length: int = LENGTH) -> list[int]:
    """Starts of the pieces of n tokens: as few as possible, all full but the first."""
    first = (n - 1) % length + 1
    return [0, *range(first, n, length)]


class _Plan:
    """Places for all pieces: runs of equal places (length, first rank, first sequence, offset)."""

    def __init__(self, counts: np.ndarray):
        self.left = counts.astype(np.int64).copy()
        self.used = np.zeros_like(self.left)
        self.runs: list[tuple[int, int, int, int]] = []
        self.sequences = 0

    def place(self, length: int, times: int, sequence: int, offset: int) -> None:
        """One piece of this length at this offset of each of ``times`` sequences."""
        self.runs.append((length, int(self.used[length]), sequence, offset))
        self.used[length] += times
        self.left[length] -= times

    def fix(self, lengths: list[int], times: int) -> None:
        offset = 0
        for length in lengths:
            self.place(length, times, self.sequences, offset)
            offset += length
        self.sequences += times


def _dominating(left: np.ndarray, j: int) -> list[int] | None:
    """A set with j that is at least as good as any other that j fits in, if these rules find one."""
    capacity = len(left) - 1
    others = left.copy()
    others[j] -= 1
    fitting = np.flatnonzero(others[: capacity - j + 1])
    if not len(fitting):
        return [j]
    room, largest = capacity - j, int(fitting[-1])
    least = np.repeat(fitting[:3], np.minimum(others[fitting[:3]], 3))[:3]
    if largest == room or len(least) < 2 or least[:2].sum() > room:
        return [j, largest]
    if len(least) == 3 and least.sum() <= room:
        return None
    single = np.where(others[fitting] > 1, fitting, 0)
    at = np.searchsorted(fitting, room - fitting, side="right") - 1
    mates = np.where(at >= 0, fitting[np.maximum(at, 0)], 0)
    before = np.where(at >= 1, fitting[np.maximum(at - 1, 0)], 0)
    mates = np.where(mates == fitting, np.maximum(single, before), mates)
    best = np.where(mates > 0, mates + fitting, 0).max()
    return [j, largest] if best <= largest else None


def _reduce(plan: _Plan) -> None:
    """Fix dominating sets until no piece has one; each fixed set shrinks the instance."""
    changed = True
    while changed:
        changed = False
        for j in range(len(plan.left) - 1, 0, -1):
            while plan.left[j] and (chosen := _dominating(plan.left, j)):
                times = min(int(plan.left[x]) // chosen.count(x) for x in set(chosen))
                plan.fix(chosen, times)
                changed = True


def _best_fit(plan: _Plan) -> None:
    """Each remaining piece, longest first, into the fullest sequence that has room for it."""
    capacity = len(plan.left) - 1
    open_: list[tuple[int, int, int]] = []
    for length in range(capacity, 0, -1):
        while n := int(plan.left[length]):
            at = bisect_left(open_, (length,))
            if at < len(open_):
                room, sequence, many = open_.pop(at)
            else:
                each = capacity // length
                room, sequence, many = capacity, plan.sequences, -(-n // each)
                plan.sequences += many
            each = min(room // length, n)
            full = min(many, n // each)
            for k in range(each):
                plan.place(length, full, sequence, capacity - room + k * length)
            if room - each * length:
                insort(open_, (room - each * length, sequence, full))
            if many > full:
                insort(open_, (room, sequence + full, many - full))


def pack_lengths(counts: np.ndarray) -> tuple[np.ndarray, int]:
    """Places for counts[n] pieces of each length n, in sequences of len(counts) - 1 tokens, and the number of sequences."""
    plan = _Plan(counts)
    _reduce(plan)
    _best_fit(plan)
    return np.array(sorted(plan.runs), dtype=np.int64).reshape(-1, 4), plan.sequences


def _tokenize(folder: str, length: int):
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part, seen = TaskContext.get().partitionId(), np.zeros(length + 1, dtype=np.int64)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column("doc_id").to_pylist(), batch.column("text")):
                ids = token_ids(text.as_py(), folder)
                starts = cuts(len(ids), length)
                for k, (start, end) in enumerate(zip(starts, [*starts[1:], len(ids)])):
                    rows.append((doc_id, k, start, end - start, zlib.crc32(ids[start:end].tobytes()), part, int(seen[end - start])))
                    seen[end - start] += 1
            columns = list(zip(*rows)) or [()] * 7
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.int32(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names=["doc_id", "piece", "start", "length", "ids_crc32", "part", "rank"])

    return pieces


def pack_documents(docs: DataFrame, tokenizer_folder: str | None = None, length: int = LENGTH) -> DataFrame:
    """Where each piece of each document goes: one row per piece.

    A document is its token ids and one separator; a null text counts as empty.
    Only documents longer than a sequence are cut. Returns doc_id, piece, start
    (ids of the document before the piece), length, ids_crc32 (of the piece's
    little-endian 32-bit ids), sequence_id and offset. Sequences are filled from
    offset 0 without gaps. The tokenizer folder defaults to TOKENIZER_DIR.
    """
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]
    pieces = docs.select("doc_id", "text").mapInArrow(_tokenize(folder, length), "doc_id long, piece int, start long, length long, ids_crc32 long, part int, rank long").checkpoint()
    counts = pieces.groupBy("length", "part").agg(F.count("*").alias("n")).checkpoint()
    histogram = np.zeros(length + 1, dtype=np.int64)
    for row in counts.groupBy("length").agg(F.sum("n").alias("n")).collect():
        histogram[row["length"]] = row["n"]
    runs = docs.sparkSession.sparkContext.broadcast(pack_lengths(histogram)[0])

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = runs.value[:, 0] << 48 | runs.value[:, 1]
        for batch in batches:
            rank = batch.column("rank").to_numpy() + batch.column("before").to_numpy()
            at = np.searchsorted(first, batch.column("length").to_numpy() << 48 | rank, side="right") - 1
            sequence, offset = runs.value[at, 2] + rank - runs.value[at, 1], runs.value[at, 3]
            yield pa.RecordBatch.from_arrays([*batch.columns[:5], pa.array(sequence), pa.array(offset)], names=[*batch.schema.names[:5], "sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    ranked = pieces.join(before, ["length", "part"]).select("doc_id", "piece", "start", "length", "ids_crc32", "rank", "before")
    return ranked.mapInArrow(locate, f"doc_id long, piece int, start long, length long, ids_crc32 long, {_PLACED}")


def assemble_sequences(docs: DataFrame, placed: DataFrame, tokenizer_folder: str | None = None) -> DataFrame:
    """The packed sequences themselves: sequence_id and its token ids."""
    folder = tokenizer_folder or os.environ["TOKENIZER_DIR"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for text, places in zip(batch.column("text"), batch.column("places").to_pylist()):
                ids = token_ids(text.as_py(), folder)
                yield pa.RecordBatch.from_pydict({
                    "sequence_id": pa.array([p["sequence_id"] for p in places], pa.int64()),
                    "offset": pa.array([p["offset"] for p in places], pa.int64()),
                    "ids": pa.array([ids[p["start"] : p["start"] + p["length"]].astype(np.int32) for p in places], pa.list_(pa.int32())),
                })

    places = placed.groupBy("doc_id").agg(F.collect_list(F.struct("start", "length", "sequence_id", "offset")).alias("places"))
    parts = docs.select("doc_id", "text").join(places, "doc_id").select("text", "places").mapInArrow(cut, f"{_PLACED}, ids array<int>")
    ordered = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return parts.groupBy("sequence_id").agg(F.flatten(F.transform(ordered, lambda p: p["ids"])).alias("ids"))
