"""Defaults, keys, typed values and rule checks of insert batches.

Every batch line here is made up for the tests, including the deliberately
malformed values.
"""

from __future__ import annotations

import datetime as dt
import re
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from builders import as_collected, frames, merchant, txn
from tallyspark.plans.validate import BatchValidation
from tallyspark.schema import MERCHANT_BATCHES_SCHEMA, TXN_BATCHES_SCHEMA
from tallyspark.sources.batches import conform_txn_batch

M1 = "11111111-1111-4111-8111-111111111111"
T_OMIT = ["id", "created_at"]


def txn_line(batch, line, amount="10.00", rate="0.025", kind="payment", when="2026-04-11 23:53:58+00",
             mid=M1, tid=None, omitted=None):
    return (batch, line, tid, mid, when, amount, rate, kind, omitted if omitted is not None else (T_OMIT if tid is None else ["created_at"]))


def merchant_line(batch, line, name="Cafe", signup="2025-02-03", channel="Digital", status="Active",
                  country="US", mid=None, omitted=None, business_type="Restaurant"):
    return (batch, line, mid, name, business_type, signup, channel, status, country,
            omitted if omitted is not None else (["id", "created_at"] if mid is None else ["created_at"]))


def validation(spark, txn_lines=(), merchant_lines=(), stored_txns=()):
    m, t = frames(spark, [merchant(M1)], list(stored_txns))
    mb = spark.createDataFrame(list(merchant_lines), MERCHANT_BATCHES_SCHEMA)
    tb = spark.createDataFrame(list(txn_lines), TXN_BATCHES_SCHEMA)
    return BatchValidation(mb, tb, m, t)


def test_txn_defaults_only_for_omitted_columns(spark):
    lines = [
        txn_line(1, 1, rate=None, kind=None, when=None, omitted=["commission_rate", "transaction_type", "transaction_date", "created_at"]),
        txn_line(1, 2, rate=None, kind=None, omitted=["id"], tid=None),
    ]
    rows = {r.line_no: r for r in validation(spark, lines).txn_defaulted.collect()}
    assert (rows[1].commission_rate, rows[1].transaction_type, rows[1].transaction_date) == ("0.020", "payment", "2026-05-01 00:00:00+00")
    assert rows[1].created_at == as_collected(2026, 5, 1)
    assert (rows[2].commission_rate, rows[2].transaction_type, rows[2].created_at) == (None, None, None)


def test_merchant_defaults(spark):
    lines = [merchant_line(1, 1, status=None, country=None, omitted=["status", "country"]),
             merchant_line(1, 2, status=None, country=None, omitted=[])]
    rows = {r.line_no: r for r in validation(spark, merchant_lines=lines).merchant_defaulted.collect()}
    assert (rows[1].status, rows[1].country, rows[1].created_at) == ("Active", "US", None)
    assert (rows[2].status, rows[2].country) == (None, None)


@pytest.mark.parametrize(
    "amount,value,errors",
    [
        ("1.005", Decimal("1.01"), []),
        ("0.004", Decimal("0.00"), []),
        ("100000000", None, ["amount:overflow"]),
        ("99999999.994", Decimal("99999999.99"), []),
        ("99999999.995", None, ["amount:overflow"]),
        (" 207.56 ", Decimal("207.56"), []),
        ("-6.00", Decimal("-6.00"), []),
        ("n/a", None, ["amount:type"]),
        ("1e5", None, ["amount:type"]),
        (None, None, []),
    ],
)
def test_conform_amount(spark, amount, value, errors):
    r = validation(spark, [txn_line(1, 1, amount=amount)]).txn_conformed.collect()[0]
    assert (r.amount, r.errors) == (value, errors)


def test_conform_rate_and_time(spark):
    lines = [
        txn_line(1, 1, rate="0.0275"),
        txn_line(1, 2, rate="12.5"),
        txn_line(1, 3, when="2026-04-05T02:27:00Z"),
        txn_line(1, 4, when="2026-02-31 10:00:00+00"),
        txn_line(1, 5, when="yesterday"),
    ]
    rows = {r.line_no: r for r in validation(spark, lines).txn_conformed.collect()}
    assert rows[1].commission_rate == Decimal("0.028")
    assert (rows[2].commission_rate, rows[2].errors) == (None, ["commission_rate:overflow"])
    assert rows[3].transaction_date == as_collected(2026, 4, 5, 2, 27)
    assert rows[4].errors == ["transaction_date:type"]
    assert rows[5].errors == ["transaction_date:type"]


def test_conform_merchant(spark):
    lines = [
        merchant_line(1, 1, signup="2025/02/03"),
        merchant_line(1, 2, signup="2025-02-31"),
        merchant_line(1, 3, name="x" * 256, country="USA"),
        merchant_line(1, 4, name=" Ünïcode " + "é" * 240),
    ]
    rows = {r.line_no: r for r in validation(spark, merchant_lines=lines).merchant_conformed.collect()}
    assert rows[1].signup_date == dt.date(2025, 2, 3) and rows[1].errors == []
    assert rows[2].signup_date is None and rows[2].errors == ["signup_date:type"]
    assert rows[3].errors == ["country:length", "name:length"] and rows[3].name == "x" * 256
    assert rows[4].errors == []


def test_assigned_ids_are_uuid_form_unique_and_repeatable(spark):
    lines = [txn_line(1, i) for i in range(1, 40)] + [txn_line(1, 40, tid="given-key")]
    v1 = validation(spark, lines).keyed.collect()
    v2 = validation(spark, lines).keyed.collect()
    assert sorted(v1) == sorted(v2)
    new = [r.id for r in v1 if r.assigned]
    assert len(new) == 39 and len(set(new)) == 39
    assert all(re.fullmatch(r"[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}", x) for x in new)
    assert [r.id for r in v1 if not r.assigned] == ["given-key"]


def test_checks_find_one_violation_each(spark):
    stored = [txn(M1, "5.00", tid="stored-key")]
    tl = [
        txn_line(1, 1, tid="k1"),
        txn_line(1, 2, tid="k1"),
        txn_line(1, 3, tid="stored-key"),
        txn_line(1, 4, mid="nobody"),
        txn_line(1, 5, mid=None),
        txn_line(1, 6, kind="Payment"),
        txn_line(1, 7, kind="void"),
        txn_line(1, 8, amount="0.004"),
        txn_line(1, 9, amount="0.005"),
        txn_line(1, 10, amount="-3.00"),
        txn_line(1, 11, amount="n/a"),
        txn_line(1, 12, amount=None),
    ]
    ml = [merchant_line(2, 1, channel="digital"), merchant_line(2, 2, status="ACTIVE"), merchant_line(2, 3, name=None)]
    v = validation(spark, tl, ml, stored)
    got = sorted((r.table_name, r.line_no, r.column_name, r.rule) for r in v.violations().collect())
    assert got == sorted(
        [
            ("txn_batches", 1, "id", "primary_key"),
            ("txn_batches", 2, "id", "primary_key"),
            ("txn_batches", 3, "id", "primary_key"),
            ("txn_batches", 4, "merchant_id", "foreign_key"),
            ("txn_batches", 5, "merchant_id", "not_null"),
            ("txn_batches", 6, "transaction_type", "domain"),
            ("txn_batches", 7, "transaction_type", "domain"),
            ("txn_batches", 8, "amount", "positive"),
            ("txn_batches", 10, "amount", "positive"),
            ("txn_batches", 11, "amount", "type"),
            ("txn_batches", 12, "amount", "not_null"),
            ("merchant_batches", 1, "channel", "domain"),
            ("merchant_batches", 2, "status", "domain"),
            ("merchant_batches", 3, "name", "not_null"),
        ]
    )
    summary = {(r.table_name, r.column_name, r.rule): (r.violations, r.batches) for r in v.summary().collect()}
    assert summary[("txn_batches", "id", "primary_key")] == (3, 1)
    assert summary[("txn_batches", "transaction_type", "domain")] == (2, 1)


def test_batch_checks_on_given_tables_match_brute_force(spark, odd):
    """Each check against a plain pandas re-computation over the odd tables."""
    import pandas as pd

    from tallyspark.sources.tables import Tables

    t = Tables(spark, odd)
    v = BatchValidation(t.merchant_batches, t.txn_batches, t.merchants, t.txns)
    tb = pd.read_parquet(f"{odd}/txn_batches.parquet")
    merchants = set(pd.read_parquet(f"{odd}/merchants.parquet").id)
    expected_fk = {(r.batch_id, r.line_no) for r in tb.itertuples() if r.merchant_id is not None and r.merchant_id not in merchants}
    got_fk = {(r.batch_id, r.line_no) for r in v.foreign_key().collect()}
    assert got_fk == expected_fk

    def kind_of(r):
        om = list(r.omitted) if r.omitted is not None else []
        return "payment" if "transaction_type" in om else r.transaction_type

    allowed = {"payment", "refund", "chargeback"}
    expected_dom = {(r.batch_id, r.line_no) for r in tb.itertuples() if kind_of(r) is not None and kind_of(r) not in allowed}
    got_dom = {(r.batch_id, r.line_no) for r in v.domains().collect() if r.table_name == "txn_batches"}
    assert got_dom == expected_dom


def test_assigned_ids_on_given_tables_collide_with_nothing(spark, odd):
    from tallyspark.sources.tables import Tables

    t = Tables(spark, odd)
    keyed = BatchValidation(t.merchant_batches, t.txn_batches, t.merchants, t.txns).keyed
    assert keyed.count() == t.merchant_batches.count() + t.txn_batches.count()
    new = keyed.where("assigned")
    assert new.where("id IS NULL").count() == 0
    assert new.select("id").distinct().count() == new.count()
    taken = (
        t.merchants.select("id").unionByName(t.txns.select("id"))
        .unionByName(t.merchant_batches.select("id")).unionByName(t.txn_batches.select("id"))
    )
    assert new.join(taken, "id", "left_semi").count() == 0


def test_amounts_round_once_from_the_full_text(spark):
    texts = {"1.0049999999999999999": "1.00", "0.0049999999999999999999": "0.00", "1.005": "1.01", "-2.00500000000000000000001": "-2.01", "7": "7.00"}
    rows = [txn_line(1, n, amount=text) for n, text in enumerate(texts, 1)]
    df = spark.createDataFrame(rows, TXN_BATCHES_SCHEMA)
    got = [str(r.amount) for r in conform_txn_batch(df.withColumn("created_at", F.lit(None).cast("string"))).orderBy("line_no").collect()]
    assert got == list(texts.values())


def test_lines_whose_candidates_are_taken_still_get_keys(spark):
    from tallyspark.sources import batches

    line = txn_line(1, 1)
    lines = spark.createDataFrame([line], TXN_BATCHES_SCHEMA)
    none = spark.createDataFrame([], MERCHANT_BATCHES_SCHEMA)
    parts = [F.lit(batches.ID_SEED), F.lit("txn_batches"), F.lit(1).cast("bigint"), F.lit(1)]
    taken = spark.range(5).select(batches.uuid_form(*parts, F.col("id").cast("int")).alias("id")).checkpoint()
    (row,) = batches.assign_ids(none, lines, taken).collect()
    assert row.id is not None and row.id not in {r.id for r in taken.collect()}
