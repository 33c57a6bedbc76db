"""Small hand-built tables for edge cases; every row here is made up for the tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from tallyspark.schema import MERCHANTS_SCHEMA, TXNS_SCHEMA


def merchant(mid, status="Active", channel="Direct Sales", signup="2025-03-01", name=None, business_type="Retail"):
    return (mid, name or f"Shop {mid}", business_type, dt.date.fromisoformat(signup), channel, status, "US", None)


_seq = [0]


def txn(mid, amount, rate="0.020", kind="payment", when="2026-04-10 00:00:00", tid=None):
    _seq[0] += 1
    return (
        tid or f"t{_seq[0]:08d}",
        mid,
        dt.datetime.fromisoformat(when).replace(tzinfo=dt.timezone.utc),
        Decimal(amount),
        Decimal(rate),
        kind,
        None,
    )


def frames(spark, merchants, txns):
    return spark.createDataFrame(merchants, MERCHANTS_SCHEMA), spark.createDataFrame(txns, TXNS_SCHEMA)


def as_collected(*parts) -> dt.datetime:
    """The naive datetime PySpark returns for the UTC instant ``parts`` (it collects in local time)."""
    return dt.datetime(*parts, tzinfo=dt.timezone.utc).astimezone().replace(tzinfo=None)
