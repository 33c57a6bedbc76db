"""Removing repeated deliveries of the same transaction.

The fact table can hold the same transaction more than once, and the stored
copies of an id are equal in every column, so reports count each id once.
Because copies are whole-row equal, ``distinct`` over the needed columns keeps
exactly one row per id. It plans as a hash aggregate with no buffers, combined
map-side before the shuffle, so even an id with a huge number of copies is
collapsed inside each map task and never lands whole in one reducer.
(``dropDuplicates(["id"])`` would carry ``first()`` buffers and fall back to a
sort-based aggregate.)
"""

from __future__ import annotations

from pyspark.sql import DataFrame


def distinct_txns(txns: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """One row per transaction id, keeping only ``columns`` (plus ``id``) when given.

    Selecting the needed columns first keeps the shuffle narrow.
    """
    if columns is not None:
        keep = ["id"] + [c for c in columns if c != "id"]
        txns = txns.select(*keep)
    return txns.distinct()
