"""Typed scans apply the declared schema and refuse files that do not carry it."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tallyspark.plans.storage import write_parquet
from tallyspark.schema import MERCHANTS_SCHEMA, TXNS_SCHEMA
from tallyspark.sources.tables import SchemaMismatch, scan_merchants, scan_txns


def test_scans_keep_every_row_and_the_declared_types(spark, odd):
    t = scan_txns(spark, f"{odd}/txns.parquet")
    m = scan_merchants(spark, f"{odd}/merchants.parquet")
    assert t.schema == TXNS_SCHEMA and m.schema == MERCHANTS_SCHEMA
    raw = spark.read.parquet(f"{odd}/txns.parquet")
    assert t.count() == raw.count() and t.exceptAll(raw.select(*t.columns)).count() == 0


def test_missing_column_is_refused(spark, scratch, sf001):
    good = spark.read.parquet(f"{sf001}/txns.parquet")
    write_parquet(good.drop("commission_rate"), f"{scratch}/t")
    with pytest.raises(SchemaMismatch, match="missing column commission_rate"):
        scan_txns(spark, f"{scratch}/t")


def test_retyped_column_is_refused(spark, scratch, sf001):
    good = spark.read.parquet(f"{sf001}/merchants.parquet")
    write_parquet(good.withColumn("signup_date", F.col("signup_date").cast("string")), f"{scratch}/m")
    with pytest.raises(SchemaMismatch, match="signup_date"):
        scan_merchants(spark, f"{scratch}/m")


def test_files_that_disagree_are_refused(spark, scratch, sf001):
    good = spark.read.parquet(f"{sf001}/txns.parquet")
    write_parquet(good, f"{scratch}/t/part=a")
    write_parquet(good.withColumn("amount", F.col("amount").cast("double")), f"{scratch}/t/part=b")
    with pytest.raises(SchemaMismatch):
        scan_txns(spark, f"{scratch}/t")


def test_one_incomplete_file_is_refused_and_named(spark, scratch, sf001):
    good = spark.read.parquet(f"{sf001}/txns.parquet")
    write_parquet(good, f"{scratch}/t")
    write_parquet(good.drop("commission_rate"), f"{scratch}/t", mode="append")
    with pytest.raises(SchemaMismatch, match="missing column commission_rate in .*parquet"):
        scan_txns(spark, f"{scratch}/t")
