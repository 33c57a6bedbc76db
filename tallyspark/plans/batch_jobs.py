"""Batch validation jobs over a folder of payments tables.

Each takes a session and the folder holding the batch and stored tables and
returns one validation output. The load time is fixed by default so reruns
produce the same defaults and keys.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..sources.batches import DEFAULT_LOAD_TIME
from ..sources.tables import Tables
from .validate import BatchValidation


def validation(spark: SparkSession, tables_dir: str, load_time=DEFAULT_LOAD_TIME) -> BatchValidation:
    t = Tables(spark, tables_dir)
    return BatchValidation(t.merchant_batches, t.txn_batches, t.merchants, t.txns, load_time)


def apply_txn_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).txn_defaulted.drop("omitted")


def apply_merchant_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).merchant_defaulted.drop("omitted")


def assign_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).keyed


def conform_txn_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).txn_conformed


def conform_merchant_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).merchant_conformed


def check_not_null(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).not_null()


def check_domains(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).domains()


def check_positive_amount(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).positive_amount().drop("table_name")


def check_primary_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).primary_key()


def check_foreign_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).foreign_key().drop("table_name")


def integrity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return validation(spark, tables_dir).summary()
