"""Global positions and running sums without pulling all rows into one task.

A window with an ORDER BY and no PARTITION BY runs in a single task. For a
ranking over every merchant this is replaced by the usual distributed prefix
sum: range-partition by the order, number rows and sum values inside each range,
then add the counts and sums of all earlier ranges. The per-range totals are one
row per partition, so broadcasting them is bounded by the partition count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PART = "__range_part"


def global_positions(
    df: DataFrame,
    order: list[Column],
    value: str | None = None,
    position_col: str = "position",
    running_col: str = "running_total",
    partitions: int | None = None,
) -> DataFrame:
    """Adds ``position_col`` (1-based place in ``order``) and, with ``value``, ``running_col``.

    ``order`` must be a total order (end it with a unique key) so that positions
    are unique and repeatable. The running total sums ``value`` over all rows up
    to and including this one. The ranges are checkpointed, so that positions and
    offsets come from the same partitioning.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(n, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    local_w = Window.partitionBy(_PART).orderBy(*order)
    running_w = local_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.withColumn("_local_pos", F.row_number().over(local_w))
    totals = [F.count(F.lit(1)).alias("_part_rows")]
    if value is not None:
        local = local.withColumn("_local_sum", F.sum(value).over(running_w))
        totals.append(F.sum(value).alias("_part_sum"))
    per_part = ranged.groupBy(_PART).agg(*totals)
    before = Window.orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select(
        _PART,
        F.coalesce(F.sum("_part_rows").over(before), F.lit(0)).alias("_rows_before"),
        *(
            [F.coalesce(F.sum("_part_sum").over(before), F.lit(0)).alias("_sum_before")]
            if value is not None
            else []
        ),
    )
    out = local.join(F.broadcast(offsets), _PART).withColumn(
        position_col, (F.col("_local_pos") + F.col("_rows_before")).cast("bigint")
    )
    drop = [_PART, "_local_pos", "_rows_before"]
    if value is not None:
        out = out.withColumn(running_col, F.col("_local_sum") + F.col("_sum_before"))
        drop += ["_local_sum", "_sum_before"]
    return out.drop(*drop)


def running_within(
    df: DataFrame, group: list[str], order: list[str], sums: dict[str, Column] | None = None, latest: dict[str, Column] | None = None
) -> DataFrame:
    """Adds running sums (``sums``) and running maxima (``latest``) over the rows of each group up to and including each row.

    ``group`` and ``order`` together must be unique per row. A group may hold any
    share of all rows: rows are dealt to ranges of (group, order), and each range
    takes over the totals of its first group from the ranges before. No other
    group of a range began earlier, so at most one row per range is broadcast.
    """
    spark = df.sparkSession
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sums, latest = sums or {}, latest or {}
    ranged = df.repartitionByRange(n, *group, *order).withColumn(_PART, F.spark_partition_id()).checkpoint()
    totals = [F.sum(c).alias(k) for k, c in sums.items()] + [F.max(c).alias(k) for k, c in latest.items()]
    before = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    carried = (
        ranged.groupBy(_PART, *group)
        .agg(*totals)
        .select(
            _PART,
            *group,
            F.count(F.lit(1)).over(before).alias("_ranges_before"),
            *[F.sum(k).over(before).alias(f"_before_{k}") for k in sums],
            *[F.max(k).over(before).alias(f"_before_{k}") for k in latest],
        )
        .where("_ranges_before > 0")
        .drop("_ranges_before")
    )
    here = Window.partitionBy(_PART, *group).orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = ranged.select(
        "*", *[F.sum(c).over(here).alias(k) for k, c in sums.items()], *[F.max(c).over(here).alias(k) for k, c in latest.items()]
    )
    joined = local.join(F.broadcast(carried), [_PART, *group], "left")
    return joined.select(
        *df.columns,
        *[(F.col(k) + F.coalesce(f"_before_{k}", F.lit(0))).alias(k) for k in sums],
        *[F.greatest(k, f"_before_{k}").alias(k) for k in latest],
    )
