"""Forecast of each merchant's payment volume in a coming month.

Payments before the month are summed up per merchant and day. From these come
monthly rates over windows of several lengths, corrected for merchants who signed
up within the window, and how recently the merchant was active. A linear model
learns from the last two known months how the rates of merchants like these carry
over. Its loss grows in proportion to the error, like the figure to be kept
small, so a few very large merchants don't decide the fit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.dates import as_date, ts_literal, utc_date
from ..operators.dedupe import distinct_txns
from ..operators.summary import is_type
from ..schema import PAYMENT

DEFAULT_MONTH = "2026-04-01"
#: Days over which rates are taken, days since the last payment and days since signup that tell merchants apart.
WINDOWS, RECENT, YOUNG = (30, 60, 90, 180), (10, 30, 60), (30, 90)
LEARNED_MONTHS = 2
MONTH_DAYS = 30.0
#: Rounds of the fit, and the error below which a smaller one makes no difference.
ROUNDS, LEAST_ERROR = 12, 20.0


def _month_before(month: dt.date) -> dt.date:
    return (month - dt.timedelta(days=1)).replace(day=1)


def _activity(merchants: DataFrame, daily: DataFrame, month: dt.date, following: dt.date | None = None) -> DataFrame:
    """Features of every merchant signed up before ``month`` from the days before it, and its ``volume`` up to ``following``."""
    start = F.lit(month)
    before = F.col("day") < start
    since = lambda days: before & (F.col("day") >= F.date_sub(start, days))
    total = lambda rows: F.coalesce(F.sum(F.when(rows, F.col("amount"))), F.lit(0.0))
    volume = total(~before & (F.col("day") < F.lit(following))) if following else F.lit(0.0)
    sums = daily.groupBy("merchant_id").agg(
        *[total(since(d)).alias(f"sum_{d}") for d in WINDOWS], total(before).alias("sum_all"), F.max(F.when(before, F.col("day"))).alias("last"), volume.alias("volume")
    )
    known = merchants.where(F.col("signup_date") < start).select(F.col("id").alias("merchant_id"), F.datediff(start, "signup_date").alias("age"))
    joined = known.join(sums, "merchant_id", "left").na.fill(0.0, [*(f"sum_{d}" for d in WINDOWS), "sum_all", "volume"])
    rates = {f"rate_{d}": F.col(f"sum_{d}") * MONTH_DAYS / F.least("age", F.lit(d)) for d in WINDOWS} | {"rate_all": F.col("sum_all") * MONTH_DAYS / F.col("age")}
    idle = F.coalesce(F.datediff(start, "last"), F.lit(9999))
    split = {f"{r}_idle_{d}": F.when(idle <= d, rates[r]).otherwise(0.0) for r in ("rate_30", "rate_180", "rate_all") for d in RECENT}
    split |= {f"{r}_young_{d}": F.when(F.col("age") <= d, rates[r]).otherwise(0.0) for r in ("rate_30", "rate_180") for d in YOUNG}
    columns = rates | split
    rows = joined.select("merchant_id", "volume", *[c.alias(name) for name, c in columns.items()])
    return VectorAssembler(inputCols=list(columns), outputCol="features").transform(rows).select("merchant_id", "volume", "rate_180", "features")


def _fit(known: DataFrame) -> LinearRegressionModel:
    """The weights with the least sum of absolute errors.

    Found by repeated least squares, in which a row counts the less the larger
    its error was before. Each round is one pass that adds up a small matrix.
    """
    learner = LinearRegression(labelCol="volume", weightCol="weight", solver="normal", fitIntercept=False, regParam=1e-6)
    model = learner.fit(known.withColumn("weight", 1 / F.greatest("volume", F.lit(LEAST_ERROR))))
    for _ in range(ROUNDS):
        error = F.abs(F.col("volume") - F.col("prediction"))
        model = learner.fit(model.transform(known).withColumn("weight", 1 / F.greatest(error, F.lit(LEAST_ERROR))).drop("prediction"))
    return model


def merchant_volume_forecast(merchants: DataFrame, txns: DataFrame, month=DEFAULT_MONTH) -> DataFrame:
    """``merchant_id, forecast_volume`` for every merchant signed up before ``month``, the first day of a month.

    Uses only transactions before the month and the signup date, so what happens
    later changes nothing. Without earlier payments to learn from, a merchant's
    rate over the last 180 days is its forecast.
    """
    month = as_date(month)
    past = txns.where(is_type(PAYMENT) & (F.col("transaction_date") < ts_literal(str(month))))
    rows = distinct_txns(past, ["merchant_id", "transaction_date", "amount"])
    daily = rows.groupBy("merchant_id", utc_date("transaction_date").alias("day")).agg(F.sum("amount").cast("double").alias("amount")).checkpoint()
    known, end = None, month
    for _ in range(LEARNED_MONTHS):
        part = _activity(merchants, daily, _month_before(end), end)
        known, end = part if known is None else known.unionByName(part), _month_before(end)
    known = known.checkpoint()
    coming = _activity(merchants, daily, month)
    forecast = F.col("rate_180")
    if not known.where("volume > 0").isEmpty():
        coming, forecast = _fit(known).transform(coming), F.col("prediction")
    return coming.select("merchant_id", F.greatest(forecast, F.lit(0.0)).alias("forecast_volume"))
