"""Edge cases the generated tables rarely reach: ties, NULL ranks, zero denominators, rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import functions as F

from builders import frames, merchant, txn
from tallyspark.functions.exact import ratio
from tallyspark.operators import cohorts, merchants as mreports, revenue


def D(x):
    return Decimal(x)


def test_ratio_rounds_once_half_away_from_zero(spark):
    rows = [(D(n) if n is not None else None, D(d)) for n, d in [(1, 8), (-1, 8), (3, 8), (2744996, 1000000), (5, 0), (None, 3)]]
    df = spark.createDataFrame(rows, "n decimal(20,2), d decimal(20,2)")
    got = [r[0] for r in df.select(ratio("n", "d", 2)).collect()]
    assert got == [D("0.13"), D("-0.13"), D("0.38"), D("2.74"), None, None]


def test_two_net_revenues(spark):
    m, t = frames(
        spark,
        [merchant("m1")],
        [txn("m1", "1000.00", "0.025"), txn("m1", "100.00", "0.020", "refund"), txn("m1", "50.00", "0.030", "chargeback")],
    )
    r = revenue.monthly_revenue(t).collect()[0]
    assert (r.net_revenue, r.net_commission, r.effective_commission_rate_pct) == (D("850.00"), D("21.50"), D("2.53"))
    assert revenue.net_revenue_scorecard(t).collect()[0].net_revenue == D("900.00")


def test_zero_net_gives_null_rate(spark):
    m, t = frames(spark, [merchant("m1")], [txn("m1", "100.00"), txn("m1", "100.00", kind="refund")])
    r = revenue.monthly_revenue(t).collect()[0]
    assert r.net_revenue == D("0.00") and r.effective_commission_rate_pct is None


def test_rate_rounds_once(spark):
    m, t = frames(spark, [merchant("m1")], [txn("m1", "55040.00", "0.027"), txn("m1", "44960.00", "0.028")])
    assert revenue.monthly_revenue(t).collect()[0].effective_commission_rate_pct == D("2.74")


def test_subtract_before_rounding(spark):
    m, t = frames(spark, [merchant("m1")], [txn("m1", "50.25"), txn("m1", "0.20", kind="refund")])
    r = revenue.monthly_revenue(t).collect()[0]
    assert (r.gross_commission, r.net_commission) == (D("1.01"), D("1.00"))


def test_start_boundary(spark):
    m, t = frames(
        spark,
        [merchant("m1")],
        [txn("m1", "10.00", when="2025-12-31 23:59:59"), txn("m1", "20.00", when="2026-01-01 00:00:00")],
    )
    rows = revenue.monthly_revenue(t).collect()
    assert [(r.month_label, r.gross_revenue) for r in rows] == [("2026-01", D("20.00"))]


def test_null_type_row(spark):
    m, t = frames(spark, [merchant("m1")], [txn("m1", "10.00", kind=None)])
    r = revenue.monthly_revenue(t).collect()[0]
    assert (r.gross_revenue, r.net_revenue, r.effective_commission_rate_pct) == (D("0.00"), D("0.00"), None)
    p = mreports.merchant_activity_profile(m, t).collect()[0]
    assert (p.total_transactions, p.payment_count, p.refund_count, p.chargeback_count) == (1, 0, 0, 0)


def test_empty_fact_table(spark):
    m, t = frames(spark, [merchant("m1")], [])
    assert revenue.monthly_revenue(t).count() == 0
    assert mreports.top_merchants(m, t).count() == 0
    assert revenue.net_revenue_scorecard(t).collect()[0].net_revenue is None
    assert revenue.monthly_revenue_growth(t).count() == 0


def test_month_boundary(spark):
    m, _ = frames(spark, [merchant("a", signup="2026-02-01"), merchant("b", signup="2026-02-02")], [])
    rows = {r.month: r for r in cohorts.monthly_churn(spark, m).collect()}
    assert "2026-01" not in rows
    assert (rows["2026-02"].active_merchants, rows["2026-02"].new_signups) == (1, 2)
    assert rows["2026-03"].active_merchants == 2


def test_tie_at_the_limit(spark):
    m, t = frames(
        spark,
        [merchant(x) for x in "abcd"],
        [txn("a", "500.00"), txn("b", "300.00"), txn("c", "300.00"), txn("d", "100.00")],
    )
    rows = mreports.top_merchants(m, t, k=2).collect()
    assert [r.cumulative_revenue_pct for r in rows] == [D("41.7"), D("91.7")]
    curve = {r.merchant_id: r for r in mreports.revenue_concentration_curve(m, t).collect()}
    assert [curve[x].revenue_rank for x in "abcd"] == [1, 2, 3, 4]
    assert [curve[x].cumulative_revenue_pct for x in "abcd"] == [D("41.7"), D("91.7"), D("91.7"), D("100.0")]


def test_same_name_gives_two_rows(spark):
    m, t = frames(spark, [merchant("a", name="Same"), merchant("b", name="Same")], [txn("a", "1.00"), txn("b", "2.00")])
    assert mreports.top_merchants(m, t).count() == 2


def test_repeated_rows_count_once(spark):
    row = txn("m1", "10.00", tid="dup")
    m, t = frames(spark, [merchant("m1")], [row, row, row])
    assert revenue.net_revenue_scorecard(t).collect()[0].net_revenue == D("10.00")
    assert mreports.merchant_activity_profile(m, t).collect()[0].total_transactions == 1


def test_cumulative_share_never_falls(spark, sf01):
    from tallyspark.sources.tables import Tables

    tables = Tables(spark, sf01)
    rows = sorted(mreports.revenue_concentration_curve(tables.merchants, tables.txns).collect(), key=lambda r: r.revenue_rank)
    shares = [r.cumulative_revenue_pct for r in rows]
    assert shares == sorted(shares)
    assert [r.revenue_rank for r in rows] == list(range(1, len(rows) + 1))


def test_scorecard_relates_to_monthly_revenue(spark, sf01):
    from tallyspark.sources.tables import Tables

    t = Tables(spark, sf01).txns
    monthly = revenue.monthly_revenue(t, since="1970-01-01").agg(F.sum("net_revenue"), F.sum("chargebacks")).collect()[0]
    score = revenue.net_revenue_scorecard(t).collect()[0].net_revenue
    assert score == monthly[0] + monthly[1]


def test_running_totals_of_a_group_that_spans_all_ranges(spark):
    from tallyspark.operators.ordering import running_within

    rows = spark.range(50_000).selectExpr("IF(id % 10 = 0, concat('g', id % 70), 'large') AS g", "id AS n", "id * 7919 % 101 AS v")
    got = running_within(rows, ["g"], ["n"], {"total": F.col("v")}, {"most": F.when(F.col("v") < 100, F.col("n"))})
    total, most, wrong = {}, {}, 0
    for r in sorted(got.collect(), key=lambda r: r.n):
        total[r.g] = total.get(r.g, 0) + r.v
        most[r.g] = r.n if r.v < 100 else most.get(r.g)
        wrong += (r.total, r.most) != (total[r.g], most[r.g])
    assert sum(1 for _ in total) == 8 and wrong == 0
