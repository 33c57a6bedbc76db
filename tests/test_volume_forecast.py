"""Forecasts against the month that came, and their independence of it."""

from __future__ import annotations

import os

from builders import frames, merchant, txn
from pyspark.sql import functions as F

from tallyspark.plans.volume_forecast import merchant_volume_forecast
from tallyspark.sources.tables import Tables


def test_forecast_beats_the_last_month_and_ignores_later_rows(spark):
    t = Tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1"))
    past = t.txns.where("transaction_date < '2026-04-01'")
    forecast = merchant_volume_forecast(t.merchants, t.txns).checkpoint()
    volume = lambda start, end, name: (
        t.txns.where(f"transaction_type = 'payment' AND transaction_date >= '{start}' AND transaction_date < '{end}'")
        .select("id", "merchant_id", "amount").distinct().groupBy("merchant_id").agg(F.sum("amount").cast("double").alias(name))
    )
    both = forecast.join(volume("2026-04-01", "2026-05-01", "came"), "merchant_id", "left").join(volume("2026-03-01", "2026-04-01", "last"), "merchant_id", "left").na.fill(0.0)
    error, plain = both.agg(F.sum(F.abs(F.col("forecast_volume") - F.col("came"))), F.sum(F.abs(F.col("last") - F.col("came")))).first()
    assert error <= 0.9 * plain
    assert forecast.count() == t.merchants.where("signup_date < '2026-04-01'").count()
    again = merchant_volume_forecast(t.merchants.withColumn("status", F.lit("Active")), past).withColumnRenamed("forecast_volume", "again")
    assert forecast.join(again, "merchant_id").where("abs(forecast_volume - again) > 1e-6 * (1 + forecast_volume)").isEmpty()


def test_merchants_without_history(spark):
    shops, rows = frames(spark, [merchant("m1"), merchant("m2", signup="2026-04-01"), merchant("m3")], [txn("m1", "9.00"), txn("m3", "5.00", kind="refund", when="2026-01-01 00:00:00")])
    assert {tuple(r) for r in merchant_volume_forecast(shops, rows).collect()} == {("m1", 0.0), ("m3", 0.0)}
