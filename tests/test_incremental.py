"""Incremental refresh against full reports, with late, repeated and missing rows."""

from __future__ import annotations

import uuid

import pytest
from builders import frames, merchant, txn

from tallyspark.plans import incremental, storage
from tallyspark.plans.maintenance import DASHBOARD_REPORTS, dashboard_reports
from tallyspark.sources.tables import Tables


def contents(frame) -> list[str]:
    return sorted(str(r) for r in frame.collect())


def test_two_runs_equal_full_reports_and_a_third_changes_nothing(spark, sf001):
    t, database = Tables(spark, sf001), f"trial_{uuid.uuid4().hex[:8]}"
    first = {r.report: r for r in incremental.incremental_refresh(t.merchants, t.txns, database, until="2026-04-30 00:00:00").collect()}
    before = {name: contents(spark.table(f"{database}.{name}")) for name in DASHBOARD_REPORTS}
    arrived = t.txns.where(incremental.arrival() < "2026-04-30 00:00:00")
    assert before == {name: contents(df) for name, df in dashboard_reports(spark, t.merchants, arrived).items()}

    second = {r.report: r for r in incremental.incremental_refresh(t.merchants, t.txns, database).collect()}
    full = dashboard_reports(spark, t.merchants, t.txns)
    for name, df in full.items():
        now = contents(df)
        assert contents(spark.table(f"{database}.{name}")) == now
        assert second[name].rows == len(now) == first[name].rows + second[name].added_rows - second[name].removed_rows
        assert second[name].added_rows == len(set(now) - set(before[name]))
    assert sum(r.added_rows for r in second.values()) > 0
    third = incremental.incremental_refresh(t.merchants, t.txns, database).collect()
    assert {(r.added_rows, r.removed_rows) for r in third} == {(0, 0)}


def test_failed_run_leaves_reports_and_is_repeated_without_counting_twice(spark, monkeypatch):
    database = f"trial_{uuid.uuid4().hex[:8]}"
    old, new = txn("m1", "10.00", tid="a"), txn("m1", "5.00", when="2026-04-12 00:00:00", tid="b")
    shops, first = frames(spark, [merchant("m1")], [old, old])
    incremental.incremental_refresh(shops, first, database)
    _, later = frames(spark, [merchant("m1")], [old, new, new])

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(storage, "_point_to", stop)
        with pytest.raises(RuntimeError):
            incremental.incremental_refresh(shops, later, database)
    assert float(spark.table(f"{database}.net_revenue_scorecard").first()[0]) == 10
    incremental.incremental_refresh(shops, later, database)
    assert float(spark.table(f"{database}.net_revenue_scorecard").first()[0]) == 15
    assert float(spark.table(f"{database}.monthly_revenue").first().gross_revenue) == 15


def test_first_run_without_rows(spark):
    database = f"trial_{uuid.uuid4().hex[:8]}"
    shops, none = frames(spark, [merchant("m1")], [])
    _, some = frames(spark, [], [txn("m1", "3.00")])
    incremental.incremental_refresh(shops, none, database)
    incremental.incremental_refresh(shops, some, database)
    assert float(spark.table(f"{database}.net_revenue_scorecard").first()[0]) == 3
