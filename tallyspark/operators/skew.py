"""Row-level joins that stay balanced when one key owns a large share of rows.

A single merchant can own a tenth or more of all transactions. A plain shuffle
join on ``merchant_id`` sends all of that merchant's rows to one task. Here the
most frequent keys of the large side are found first (at most ``hot_limit`` of
them, by construction), their rows are joined against a broadcast of just their
dimension rows, and every other row takes the ordinary shuffle join. The
broadcast side is bounded by ``hot_limit`` rows because the dimension must be
unique on its key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

HOT_LIMIT = 1000
#: Keys that may be broadcast whole, some 20 MB of ids.
FEW_KEYS = 300_000

_HOT = "__hot_key"


def hot_keys(df: DataFrame, key: str, limit: int = HOT_LIMIT) -> DataFrame:
    """The ``limit`` most frequent non-null values of ``key``: never more than ``limit`` rows.

    Counting is a partial aggregate, and the ordering keeps only a top-``limit``
    heap per task, so this pass is cheap and skew-proof.
    """
    return (
        df.where(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("_rows"))
        .orderBy(F.desc("_rows"), F.asc(key))
        .limit(limit)
        .select(F.col(key).alias(_HOT))
    )


def join_splitting_hot_keys(
    large: DataFrame,
    dim: DataFrame,
    key: str,
    how: str = "inner",
    hot_limit: int = HOT_LIMIT,
    hot: DataFrame | None = None,
) -> DataFrame:
    """``large.join(dim, key, how)`` with the heaviest keys of ``large`` broadcast-joined.

    ``dim`` must hold at most one row per ``key``. ``how`` is one of ``inner``,
    ``left``, ``left_semi`` or ``left_anti``; the result has the same rows as the
    plain join. A caller that already knows the heavy keys passes them as
    ``hot`` (one ``key`` column, distinct), which saves the counting pass. That
    list is used whole and broadcast, so the caller must bound it.
    """
    if how not in ("inner", "left", "left_outer", "left_semi", "left_anti"):
        raise ValueError(f"unsupported join type {how}")
    if hot is None:
        hot = hot_keys(large, key, hot_limit)
    else:
        hot = hot.select(F.col(key).alias(_HOT))
    hot = F.broadcast(hot)
    tagged = large.join(hot, large[key] == hot[_HOT], "left")
    # Rows without a key match nothing; beside the heavy keys they stay where they are instead of meeting in one task.
    apart = F.col(_HOT).isNotNull() | F.col(key).isNull()
    hot_rows = tagged.where(apart).drop(_HOT)
    cold_rows = tagged.where(~apart).drop(_HOT)
    hot_dim = dim.join(hot, dim[key] == hot[_HOT], "left_semi")
    hot_part = hot_rows.join(F.broadcast(hot_dim), key, how)
    cold_part = cold_rows.join(dim, key, how)
    return hot_part.unionByName(cold_part)


def join_few_keys(
    large: DataFrame, few: DataFrame, key: str, how: str = "left", hot: DataFrame | None = None, most: int = FEW_KEYS
) -> DataFrame:
    """``join_splitting_hot_keys`` for a ``few`` that is usually small against ``large``, such as broken keys.

    Up to ``most`` keys are broadcast, so the rows of ``large`` stay where they
    are. ``few`` is counted first, so it should be checkpointed.
    """
    if few.count() <= most:
        return large.join(F.broadcast(few), key, how)
    return join_splitting_hot_keys(large, few, key, how, hot=hot)
