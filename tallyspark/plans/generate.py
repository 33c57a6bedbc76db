"""Synthetic transactions for a merchants table of any size.

Every draw is a hash of (seed, merchant id, row number, purpose) scaled to
[0, 1), so the output depends only on the seed and the merchants, never on how
the merchants are partitioned. Rows are produced by exploding a per-merchant
row count, which runs inside each merchants partition with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, StringType

from ..functions.dates import as_date, as_timestamp, ts_literal
from ..schema import ACTIVE, CHURNED
from ..sources.batches import DEFAULT_LOAD_TIME, uuid_form

DEFAULT_END = "2026-04-30"

# Amount range (low, high) by exact business type; any other value or NULL uses DEFAULT_RANGE.
AMOUNT_RANGES = {
    "Restaurant": (50, 550),
    "Retail": (100, 1100),
    "SaaS": (500, 2500),
    "Healthcare": (150, 950),
    "Service": (200, 1700),
    "Fitness": (75, 375),
    "Hospitality": (300, 1500),
    "Education": (100, 700),
}
DEFAULT_RANGE = (100, 500)
CHURNED_RANGE = (50, 550)

# Rows per merchant (inclusive), commission rate ranges and the churned activity window.
ACTIVE_ROWS = (8, 15)
CHURNED_ROWS = (2, 5)
ACTIVE_RATE = (0.020, 0.035)
CHURNED_RATE = (0.020, 0.030)
CHURNED_DAYS = 60
# Type draws: payment below the first cut; otherwise refund below the second cut of a second draw.
PAYMENT_CUT = 0.90
REFUND_CUT = 0.97

_TWO_32 = float(2**32)


def uniform(seed: int, *parts: Column, purpose: str) -> Column:
    """A repeatable draw in [0, 1) from the row's key parts."""
    h = F.xxhash64(F.lit(seed), F.lit(purpose), *parts)
    return F.pmod(h, F.lit(2**32)).cast("double") / F.lit(_TWO_32)


def _between(u: Column, lo: float, hi: float, places: int) -> Column:
    """Uniform value in [lo, hi] rounded to ``places``."""
    return F.round(F.lit(lo) + u * F.lit(hi - lo), places)


def _int_between(u: Column, lo: int, hi: int) -> Column:
    return (F.lit(lo) + F.floor(u * F.lit(hi - lo + 1))).cast("int")


def generate_txns(merchants: DataFrame, seed: int, end=DEFAULT_END, load_time=DEFAULT_LOAD_TIME) -> DataFrame:
    """Active merchants get 8-15 rows from signup to ``end``; Churned merchants 2-5 payments
    within 60 days of signup; Suspended merchants none. Columns are those of txns."""
    end_date = as_date(end)
    created = as_timestamp(load_time)
    mid = F.col("id")
    status = F.col("status")
    active, churned = status == ACTIVE, status == CHURNED
    n = (
        F.when(active, _int_between(uniform(seed, mid, purpose="rows"), *ACTIVE_ROWS))
        .when(churned, _int_between(uniform(seed, mid, purpose="rows"), *CHURNED_ROWS))
    )
    rows = merchants.where(active | churned).select(
        "id", "business_type", "signup_date", "status", F.explode(F.sequence(F.lit(1), n)).alias("_k")
    )
    k = F.col("_k")

    def draw(purpose: str) -> Column:
        return uniform(seed, mid, k, purpose=purpose)

    span = F.greatest(F.datediff(F.lit(end_date), F.col("signup_date")), F.lit(0))
    day_active = F.floor(draw("day") * (span + 1)).cast("int")
    day_churned = F.floor(draw("day") * F.lit(CHURNED_DAYS + 1)).cast("int")
    day = F.when(active, day_active).otherwise(day_churned)
    lo = F.lit(float(DEFAULT_RANGE[0]))
    hi = F.lit(float(DEFAULT_RANGE[1]))
    for kind, (a, b) in AMOUNT_RANGES.items():
        lo = F.when(F.col("business_type") == kind, F.lit(float(a))).otherwise(lo)
        hi = F.when(F.col("business_type") == kind, F.lit(float(b))).otherwise(hi)
    lo = F.when(churned, F.lit(float(CHURNED_RANGE[0]))).otherwise(lo)
    hi = F.when(churned, F.lit(float(CHURNED_RANGE[1]))).otherwise(hi)
    amount = F.round(lo + draw("amount") * (hi - lo), 2)
    rate = F.when(active, _between(draw("rate"), *ACTIVE_RATE, 3)).otherwise(_between(draw("rate"), *CHURNED_RATE, 3))
    kind = (
        F.when(churned | (draw("type") < PAYMENT_CUT), F.lit("payment"))
        .when(draw("refund") < REFUND_CUT, F.lit("refund"))
        .otherwise(F.lit("chargeback"))
    )
    return rows.select(
        uuid_form(F.lit(seed), F.lit("txn"), mid, k).alias("id"),
        mid.alias("merchant_id"),
        F.date_add("signup_date", day).cast("timestamp").alias("transaction_date"),
        amount.cast(DecimalType(10, 2)).alias("amount"),
        rate.cast(DecimalType(4, 3)).alias("commission_rate"),
        kind.cast(StringType()).alias("transaction_type"),
        ts_literal(created).alias("created_at"),
    )

