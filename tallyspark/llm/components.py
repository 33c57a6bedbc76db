"""Connected components of a link table, as repeated Spark joins."""

from __future__ import annotations

import gc
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def free_shuffles(spark: SparkSession) -> None:
    """Lets Spark delete the shuffle files of finished steps, which it does only when the driver collects garbage."""
    gc.collect()
    spark.sparkContext._jvm.System.gc()


def connected_components(links: DataFrame) -> DataFrame:
    """The component (its smallest node) of every node in links (a, b).

    The links of each batch are first replaced by one from every node to the
    smallest it reaches there. Then two steps alternate until each node has one link, to a
    node without any: all larger neighbours of a node
    are linked to its smallest neighbour, then all smaller ones. The number of
    links never grows, and stars of any size need a logarithmic number of
    rounds. Each round is checkpointed, so lost executors cost one round at most.
    Returns node, component; nodes without links don't appear.
    """
    links = links.select("a", "b").mapInArrow(_shorten, "u long, v long").distinct().checkpoint()
    while not _settled(links):
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        links = _relink(_relink(both, larger=True), larger=False).distinct().checkpoint()
        free_shuffles(links.sparkSession)
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)


def _shorten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each batch of links, a link from every node to the smallest one that it reaches within the batch."""
    for batch in batches:
        leader: dict[int, int] = {}

        def top(i: int) -> int:
            while leader.setdefault(i, i) != i:
                leader[i] = leader[leader[i]]
                i = leader[i]
            return i

        for a, b in zip(*(c.to_pylist() for c in batch.columns)):
            low, high = sorted((top(a), top(b)))
            leader[high] = low
        found = [(i, top(i)) for i in leader if top(i) != i]
        yield pa.RecordBatch.from_arrays([pa.array([x[k] for x in found], pa.int64()) for k in (0, 1)], names=["u", "v"])


def _settled(links: DataFrame) -> bool:
    """Whether every u has one link and no v has any."""
    ends = F.explode(F.array(F.struct(F.col("u").alias("node"), F.lit(1).alias("up")), F.struct(F.col("v").alias("node"), F.lit(None).alias("up"))))
    nodes = links.select(ends.alias("end")).groupBy("end.node").agg(F.count("end.up").alias("up"), F.count("*").alias("all"))
    return not nodes.agg(F.max(F.expr("up > 1 OR up = 1 AND all > 1"))).first()[0]


def _relink(links: DataFrame, larger: bool) -> DataFrame:
    """Link the larger (or the not larger) neighbours v of each u, and u itself, to the smallest of u and them.

    The smallest neighbour is an aggregate joined back, not a window, so that a
    node with very many links is combined before it is shuffled.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    joined = links.join(least, "u")
    moved = joined.where(F.col("v") > F.col("u")) if larger else joined.where(F.col("v") != F.col("m"))
    out = moved.select(F.col("v").alias("u"), F.col("m").alias("v"))
    if not larger:
        out = out.unionByName(least.select("u", F.col("m").alias("v")))
    return out.where("u != v")
