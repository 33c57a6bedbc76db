"""Approximate aggregates for dashboards: distinct merchants and amount quantiles.

Both are mergeable sketches (HyperLogLog++ and a quantile summary) that Spark
combines map-side, so a dominant merchant or business type costs nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType

from ..functions.dates import month_label
from ..schema import PAYMENT
from .dedupe import distinct_txns
from .skew import join_splitting_hot_keys
from .summary import is_type

# A relative standard deviation of 0.5% keeps a 2% bound at four standard errors.
DISTINCT_RSD = 0.005
# Rank error of the quantile summary is 1 / accuracy of the group size.
QUANTILE_ACCURACY = 10000


def approx_monthly_active_merchants(txns: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct paying merchants and exact distinct payments per UTC month."""
    payments = distinct_txns(
        txns.where(is_type(PAYMENT)).select("id", "merchant_id", "transaction_date")
    )
    return payments.groupBy(month_label("transaction_date").alias("month_label")).agg(
        F.approx_count_distinct("merchant_id", rsd).cast(DoubleType()).alias("paying_merchants"),
        F.count(F.lit(1)).alias("payments"),
    )


def approx_amount_quantiles(
    merchants: DataFrame, txns: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Payment count and approximate median and 90th percentile amount per business type."""
    payments = distinct_txns(txns.where(is_type(PAYMENT)).select("id", "merchant_id", "amount"))
    types = merchants.select(F.col("id").alias("merchant_id"), "business_type")
    joined = join_splitting_hot_keys(payments, types, "merchant_id", "inner")
    q = F.percentile_approx("amount", [0.5, 0.9], accuracy)
    return joined.groupBy("business_type").agg(F.count(F.lit(1)).alias("payments"), q.alias("_q")).select(
        "business_type",
        "payments",
        F.col("_q")[0].cast(DecimalType(10, 2)).alias("median_amount"),
        F.col("_q")[1].cast(DecimalType(10, 2)).alias("p90_amount"),
    )
