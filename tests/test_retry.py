"""Shared keys of insert batches, and sorting the lines of rejected ones."""

from __future__ import annotations

import random

import pytest
from sql_check import assert_same_rows, duck

from tallyspark.plans.retry import RETRY_REJECTED_LINES_SQL, retry_rejected_lines
from tallyspark.plans.shared_keys import resolve_shared_keys
from tallyspark.plans.validate import BatchValidation
from tallyspark.schema import MERCHANT_BATCHES_SCHEMA, TXN_BATCHES_SCHEMA
from tallyspark.sources.tables import Tables


@pytest.mark.parametrize("most_keys", [1_000_000, 5])
def test_batches_settle_as_if_walked_in_order(spark, most_keys):
    rng = random.Random(4)
    chain = 300 if most_keys > 5 else 6
    keys = [(b, f"c{b}") for b in range(chain)] + [(b, f"c{b - 1}") for b in range(1, chain)] + [(b, None) for b in range(5)]
    keys += [(1000 + rng.randrange(60), f"k{rng.randrange(50)}") for _ in range(120)]
    ok = {b: rng.random() > 0.1 for b in {b for b, _ in keys}}
    claimed, expected = set(), {}
    for b in sorted(ok):
        own = {k for x, k in keys if x == b and k}
        expected[b] = ok[b] and claimed.isdisjoint(own)
        claimed |= own if expected[b] else set()
    got = resolve_shared_keys(
        spark.createDataFrame(keys, "batch_id bigint, id string"), spark.createDataFrame(list(ok.items()), "batch_id bigint, ok boolean"), most_keys
    )
    assert {r.batch_id: r.accepted for r in got.collect()} == expected


def test_lines_are_sorted_as_sql_does_and_fit_ones_load(spark, odd, scratch):
    t = Tables(spark, odd)
    judged = retry_rejected_lines(BatchValidation(t.merchant_batches, t.txn_batches, t.merchants, t.txns), scratch)
    assert_same_rows(judged, duck(odd), RETRY_REJECTED_LINES_SQL)
    fit = judged.where("fit").count()
    requests = [spark.read.schema(s).parquet(f"{scratch}/{n}/requests") for n, s in (("merchant_batches", MERCHANT_BATCHES_SCHEMA), ("txn_batches", TXN_BATCHES_SCHEMA))]
    assert sum(r.count() for r in requests) == fit > 0
    assert BatchValidation(*requests, t.merchants, t.txns).violations().count() == 0
    returned = spark.read.parquet(f"{scratch}/txn_batches/returned")
    assert returned.where("size(reasons) = 0").count() == 0
