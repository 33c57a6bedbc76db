"""Declared schemas, allowed values and column limits of the payments tables.

The stored tables are Parquet, which enforces none of the rules a relational
database would; the constants here are what the integrity jobs check against.
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

AMOUNT = DecimalType(10, 2)
RATE = DecimalType(4, 3)

MERCHANTS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("business_type", StringType()),
        StructField("signup_date", DateType()),
        StructField("channel", StringType()),
        StructField("status", StringType()),
        StructField("country", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

TXNS_SCHEMA = StructType(
    [
        StructField("id", StringType()),
        StructField("merchant_id", StringType()),
        StructField("transaction_date", TimestampType()),
        StructField("amount", AMOUNT),
        StructField("commission_rate", RATE),
        StructField("transaction_type", StringType()),
        StructField("created_at", TimestampType()),
    ]
)

MERCHANT_BATCHES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("id", StringType()),
        StructField("name", StringType()),
        StructField("business_type", StringType()),
        StructField("signup_date", StringType()),
        StructField("channel", StringType()),
        StructField("status", StringType()),
        StructField("country", StringType()),
        StructField("omitted", ArrayType(StringType())),
    ]
)

TXN_BATCHES_SCHEMA = StructType(
    [
        StructField("batch_id", LongType()),
        StructField("line_no", IntegerType()),
        StructField("id", StringType()),
        StructField("merchant_id", StringType()),
        StructField("transaction_date", StringType()),
        StructField("amount", StringType()),
        StructField("commission_rate", StringType()),
        StructField("transaction_type", StringType()),
        StructField("omitted", ArrayType(StringType())),
    ]
)

MERCHANT_DELETIONS_SCHEMA = StructType(
    [
        StructField("merchant_id", StringType()),
        StructField("requested_at", TimestampType()),
    ]
)

SCHEMAS = {
    "merchants": MERCHANTS_SCHEMA,
    "txns": TXNS_SCHEMA,
    "merchant_batches": MERCHANT_BATCHES_SCHEMA,
    "txn_batches": TXN_BATCHES_SCHEMA,
    "merchant_deletions": MERCHANT_DELETIONS_SCHEMA,
}

# Allowed values, compared as exact text.
CHANNELS = ["Direct Sales", "Digital", "Agency", "Partner Referral"]
STATUSES = ["Active", "Churned", "Suspended"]
TXN_TYPES = ["payment", "refund", "chargeback"]

PAYMENT, REFUND, CHARGEBACK = TXN_TYPES
ACTIVE, CHURNED, SUSPENDED = STATUSES

# Maximum lengths in characters of the merchants text columns.
MERCHANT_LENGTHS = {"name": 255, "business_type": 100, "channel": 50, "status": 20, "country": 2}

# Columns that must hold a value once defaults are applied.
MERCHANT_REQUIRED = ["name", "signup_date", "channel", "status"]
TXN_REQUIRED = ["merchant_id", "transaction_date", "amount", "commission_rate"]

# Defaults that apply to a column a sender omitted.
MERCHANT_DEFAULTS = {"status": "Active", "country": "US"}
TXN_DEFAULTS = {"commission_rate": "0.020", "transaction_type": "payment"}
