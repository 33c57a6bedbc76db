"""Counts of the letter runs in whole texts, for jobs that compare vocabularies.

Texts are read as bytes: one translation lower-cases A-Z and turns every byte that
belongs to no run into a space, and splitting at spaces gives the runs. Long
texts are split slice by slice, so that memory follows their vocabulary.
"""

from __future__ import annotations

from collections import Counter

SLICE_BYTES = 1 << 20
_LETTERS = range(ord("a"), ord("z") + 1)


def run_table(others: range) -> bytes:
    """A translation table whose runs hold A-Z, as a-z, a-z and the byte values ``others``."""
    table = bytearray(b" " * 256)
    for x in _LETTERS:
        table[x] = table[x - 32] = x
    for x in others:
        table[x] = x
    return bytes(table)


def count_runs(text: bytes, table: bytes) -> Counter[bytes]:
    """How often each run occurs in ``text``."""
    text = text.translate(table)
    counts: Counter[bytes] = Counter()
    at = 0
    while at < len(text):
        to = text.rfind(b" ", at, at + SLICE_BYTES)
        if to < 0:
            to = text.find(b" ", at + SLICE_BYTES)
        if to < 0 or len(text) - at <= SLICE_BYTES:
            to = len(text)
        counts.update(text[at:to].split())
        at = to + 1
    return counts
