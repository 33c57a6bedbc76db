"""Which batches may load when several ask for the same keys: the earliest ones that don't clash.

Batches that share keys, directly or through others, form a group, and groups
don't affect each other. A group is settled in one go: a task walks its batches in
order and keeps the keys claimed so far. Long chains of batches thus need no
round each. Groups with too many keys for a task are settled in rounds of joins.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Keys of a group that a task may hold.
MOST_KEYS = 1_000_000


def linked_groups(keys: DataFrame) -> DataFrame:
    """batch_id and group (the smallest batch of it) for batches linked by the ids in keys (batch_id, id).

    Every round a batch takes the smallest group among the batches that share a
    key with it, and then that group's own group, so the reach doubles.
    """
    groups = keys.select("batch_id", F.col("batch_id").alias("group")).distinct().checkpoint()
    while True:
        least = keys.join(groups, "batch_id").groupBy("id").agg(F.min("group").alias("group"))
        near = keys.join(least, "id").groupBy("batch_id").agg(F.min("group").alias("group"))
        further = groups.select(F.col("batch_id").alias("group"), F.col("group").alias("further"))
        reached = near.join(further, "group", "left").select("batch_id", F.least("group", "further").alias("reached"))
        moved = groups.join(reached, "batch_id").select("batch_id", F.least("group", "reached").alias("group"), (F.col("reached") < F.col("group")).alias("moved")).checkpoint()
        groups = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return groups


def _walk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Accepts each batch none of whose keys an accepted batch of its group has; rows come sorted by group and batch."""
    rows = (row for b in batches for row in zip(*(b.column(c).to_pylist() for c in ("group", "batch_id", "id"))))
    for _, group in groupby(rows, key=lambda row: row[0]):
        claimed: set[str] = set()
        decided = []
        for batch_id, lines in groupby(group, key=lambda row: row[1]):
            ids = {row[2] for row in lines}
            free = claimed.isdisjoint(ids)
            if free:
                claimed |= ids
            decided.append((batch_id, free))
        yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in decided], pa.int64()), pa.array([x[1] for x in decided], pa.bool_())], names=["batch_id", "free"])


def _in_rounds(keys: DataFrame) -> DataFrame:
    """The same decision for groups of any size: each round settles at least the earliest open batch of every key."""
    state = keys.select("batch_id", F.lit(None).cast("boolean").alias("free")).distinct().checkpoint()
    while not state.where("free IS NULL").isEmpty():
        live = keys.join(state.where("free IS NULL OR free"), "batch_id")
        first = live.groupBy("id").agg(F.min(F.when(F.col("free"), F.col("batch_id"))).alias("owner"), F.min("batch_id").alias("first"))
        votes = live.where("free IS NULL").join(first, "id").groupBy("batch_id").agg(
            F.max(F.coalesce(F.col("owner") < F.col("batch_id"), F.lit(False))).alias("taken"), F.min(F.col("first") == F.col("batch_id")).alias("is_first")
        )
        decided = votes.select("batch_id", F.when(F.col("taken"), F.lit(False)).when(F.col("is_first"), F.lit(True)).alias("now"))
        state = state.join(decided, "batch_id", "left").select("batch_id", F.coalesce("free", "now").alias("free")).checkpoint()
    return state


def resolve_shared_keys(line_keys: DataFrame, base_ok: DataFrame, most_keys: int = MOST_KEYS) -> DataFrame:
    """Which batches survive the "key of an earlier accepted batch" rule.

    ``line_keys``: ``batch_id, id`` of every line; ``base_ok``: ``batch_id, ok``
    for every batch, ``ok`` meaning no other violation. Null keys clash with
    nothing. Returns ``batch_id, accepted`` for every batch.
    """
    keys = line_keys.where(F.col("id").isNotNull()).join(base_ok.where("ok"), "batch_id", "left_semi").distinct()
    shared = keys.groupBy("id").agg(F.count(F.lit(1)).alias("_n")).where("_n > 1").select("id")
    contested = keys.join(shared, "id", "left_semi").select("batch_id", "id").checkpoint()
    groups = linked_groups(contested)
    grouped = contested.join(groups, "batch_id")
    large = grouped.groupBy("group").agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > most_keys).select("group").checkpoint()
    small = grouped.join(large, "group", "left_anti")
    free = small.select("group", "batch_id", "id").repartition("group").sortWithinPartitions("group", "batch_id").mapInArrow(_walk, "batch_id bigint, free boolean")
    if not large.isEmpty():
        free = free.unionByName(_in_rounds(grouped.join(large, "group", "left_semi").select("batch_id", "id").checkpoint()))
    return base_ok.join(free, "batch_id", "left").select("batch_id", (F.col("ok") & F.coalesce("free", F.lit(True))).alias("accepted")).checkpoint()
