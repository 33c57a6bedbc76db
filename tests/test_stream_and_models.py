"""Streaming restarts, approximate aggregates, the churn model and the distributed operators."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from sql_check import assert_same_rows, duck
from tallyspark.operators import approx, revenue
from tallyspark.operators.ordering import global_positions
from tallyspark.operators.skew import join_splitting_hot_keys
from tallyspark.plans import churn_model
from tallyspark.plans.storage import write_parquet
from tallyspark.sources.tables import Tables
from tallyspark.streaming import txn_stream


def test_stream_restart_neither_loses_nor_double_counts(spark, scratch, sf01):
    t = Tables(spark, sf01).txns
    ordered = t.withColumn("_part", F.pmod(F.xxhash64("id"), F.lit(3)))
    landing = f"{scratch}/landing"
    write_parquet(ordered.where("_part = 0").drop("_part").coalesce(1), f"{landing}/a")
    write_parquet(ordered.where("_part = 1").drop("_part").coalesce(1), f"{landing}/b")
    ckpt, out = f"{scratch}/ckpt", f"{scratch}/out"
    q = txn_stream.start_monthly_type_totals(txn_stream.txn_stream(spark, f"{landing}/*", 1), ckpt, out)
    q.processAllAvailable()
    q.stop()
    # the third part, with every duplicate delivered again, lands after the stop
    write_parquet(ordered.where("_part = 2").drop("_part").unionByName(t.limit(200)).coalesce(1), f"{landing}/c")
    q = txn_stream.start_monthly_type_totals(txn_stream.txn_stream(spark, f"{landing}/*", 1), ckpt, out)
    q.processAllAvailable()
    q.stop()
    assert_same_rows(txn_stream.read_latest(spark, out), duck(sf01), revenue.MONTHLY_TYPE_TOTALS_SQL)


def test_stream_merchant_activity_matches_batch(spark, scratch, sf01):
    tables = Tables(spark, sf01)
    write_parquet(tables.txns, f"{scratch}/landing/a")
    q = txn_stream.start_merchant_activity(
        txn_stream.txn_stream(spark, f"{scratch}/landing/*"), f"{scratch}/ckpt", f"{scratch}/out", trigger_once=True
    )
    q.awaitTermination()
    streamed = txn_stream.read_merchant_activity(spark, f"{scratch}/out")
    from tallyspark.operators.merchants import merchant_activity_profile

    batch = merchant_activity_profile(tables.merchants, tables.txns).where("total_transactions > 0").select(
        "merchant_id", "total_transactions", "payment_count", "refund_count", "chargeback_count",
        "total_revenue", "total_refunds", "last_activity_date",
    )
    known = streamed.join(tables.merchants.select(F.col("id").alias("merchant_id")), "merchant_id", "left_semi")
    assert known.exceptAll(batch).count() == 0 and batch.exceptAll(known).count() == 0


def test_approx_distinct_within_two_percent(spark, sf01):
    t = Tables(spark, sf01).txns
    est = approx.approx_monthly_active_merchants(t)
    exact = t.where("transaction_type = 'payment'").groupBy(F.date_format("transaction_date", "yyyy-MM").alias("month_label")).agg(
        F.count_distinct("merchant_id").alias("exact"), F.count_distinct("id").alias("ids")
    )
    for r in est.join(exact, "month_label").collect():
        assert abs(r.paying_merchants - r.exact) <= 0.02 * r.exact
        assert r.payments == r.ids


def test_quantiles_rank_within_one_percent(spark, sf01):
    tables = Tables(spark, sf01)
    q = approx.approx_amount_quantiles(tables.merchants, tables.txns).collect()
    import pandas as pd

    t = pd.read_parquet(f"{sf01}/txns.parquet").drop_duplicates()
    m = pd.read_parquet(f"{sf01}/merchants.parquet")[["id", "business_type"]]
    pay = t[t.transaction_type == "payment"].merge(m, left_on="merchant_id", right_on="id")
    for r in q:
        grp = pay[pay.business_type.isna()] if r.business_type is None else pay[pay.business_type == r.business_type]
        amounts = sorted(grp.amount)
        n = len(amounts)
        assert r.payments == n
        for value, p in [(r.median_amount, 0.5), (r.p90_amount, 0.9)]:
            ranks = [i + 1 for i, a in enumerate(amounts) if a == value]
            assert ranks and min(abs(k - p * n) for k in ranks) <= 0.01 * n + 1


def test_churn_scores_are_held_out_and_accurate(spark, sf01):
    tables = Tables(spark, sf01)
    scores = churn_model.churn_propensity(tables.merchants, tables.txns)
    assert scores.count() == tables.merchants.count()
    assert scores.where("churn_score < 0 OR churn_score > 1").count() == 0
    labels = tables.merchants.select(F.col("id").alias("merchant_id"), (F.col("status") == "Churned").cast("double").alias("label"))
    assert churn_model.roc_auc(scores, labels) >= 0.80


def test_global_positions_match_a_single_window(spark):
    df = spark.range(0, 5000).select((F.col("id") % 97).alias("v"), F.col("id").cast("string").alias("k"))
    got = global_positions(df, [F.desc("v"), F.asc("k")], value="v", partitions=7)
    w = Window.orderBy(F.desc("v"), F.asc("k"))
    want = df.select("v", "k", F.row_number().over(w).alias("position"), F.sum("v").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("running_total"))
    assert got.select("v", "k", "position", "running_total").exceptAll(want).count() == 0


def test_hot_key_join_equals_plain_join(spark):
    facts = spark.range(0, 20000).select(
        F.when(F.col("id") % 3 == 0, F.lit("hot")).otherwise((F.col("id") % 500).cast("string")).alias("k"), "id"
    )
    dim = spark.range(0, 400).select(F.col("id").cast("string").alias("k"), (F.col("id") * 2).alias("attr")).unionByName(
        spark.createDataFrame([("hot", 1)], "k string, attr long")
    )
    for how in ["inner", "left", "left_semi", "left_anti"]:
        a = join_splitting_hot_keys(facts, dim, "k", how, hot_limit=5)
        b = facts.join(dim, "k", how)
        assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0, how


def test_plans_have_no_python_udf_or_cartesian(spark, sf01):
    from tallyspark.plans import reports

    for name in ["monthly_revenue", "channel_performance", "top_merchants", "revenue_leakage", "enrich_txns"]:
        plan = getattr(reports, name)(spark, sf01)._jdf.queryExecution().executedPlan().toString()
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan, name
        assert "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan, name


def test_filters_and_columns_reach_the_scan(spark, sf01):
    from tallyspark.plans import reports

    plan = reports.monthly_revenue(spark, sf01)._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(transaction_date), GreaterThanOrEqual(transaction_date" in plan
    read_schema = plan[plan.index("ReadSchema: ") :].split("\n")[0]
    assert read_schema.startswith("ReadSchema: struct<id:string,transaction_date:timestamp,amount:decimal(10,2)")
    assert "merchant_id" not in read_schema and "created_at" not in read_schema


def test_decimal_sums_are_exact(spark):
    df = spark.createDataFrame([(Decimal("0.10"),)] * 1000, "amount decimal(10,2)")
    assert df.agg(F.sum("amount")).collect()[0][0] == Decimal("100.00")


def test_stream_loader_replay_appends_nothing_twice(spark, scratch):
    from builders import frames, merchant
    from test_batches import M1, txn_line
    from tallyspark.schema import TXN_BATCHES_SCHEMA

    m, t = frames(spark, [merchant(M1)], [])
    write_parquet(m, f"{scratch}/merchants")
    write_parquet(t, f"{scratch}/txns")
    lines = spark.createDataFrame([txn_line(1, 1), txn_line(1, 2), txn_line(2, 1, amount="n/a"), txn_line(3, 1)], TXN_BATCHES_SCHEMA)
    # each landed file holds whole batches
    write_parquet(lines.where("batch_id < 3").coalesce(1), f"{scratch}/landing/a")
    write_parquet(lines.where("batch_id = 3").coalesce(1), f"{scratch}/landing/b")

    def run(checkpoint):
        q = txn_stream.start_batch_loader(
            spark,
            txn_stream.batch_line_stream(spark, f"{scratch}/landing/*", 1),
            f"{scratch}/merchants",
            f"{scratch}/txns",
            f"{scratch}/ledger",
            checkpoint,
            "2026-05-01 00:00:00",
            trigger_once=True,
        )
        q.awaitTermination()

    run(f"{scratch}/ckpt")
    # a lost checkpoint replays every file; the ledger keeps the target unchanged
    run(f"{scratch}/ckpt-lost")
    stored = spark.read.parquet(f"{scratch}/txns")
    assert stored.count() == 3 and stored.select("id").distinct().count() == 3
    decisions = {r.batch_id: r.accepted for r in spark.read.parquet(f"{scratch}/ledger/decisions").distinct().collect()}
    assert decisions == {1: True, 2: False, 3: True}
    # a line of an already decided batch is kept aside, not loaded and not lost
    write_parquet(spark.createDataFrame([txn_line(1, 3)], TXN_BATCHES_SCHEMA).coalesce(1), f"{scratch}/landing/c")
    run(f"{scratch}/ckpt")
    assert spark.read.parquet(f"{scratch}/txns").count() == 3
    late = spark.read.parquet(f"{scratch}/ledger/late_lines").collect()
    assert [(r.batch_id, r.line_no) for r in late] == [(1, 3)]


def test_positions_of_many_rows_with_a_carried_column(spark):
    df = spark.range(300_000).select(F.xxhash64("id").alias("v"), F.col("id").alias("k"), F.repeat(F.lit("x"), F.col("id").cast("int") % 50).alias("carried"))
    got = global_positions(df, [F.asc("v")], partitions=9).toPandas().sort_values("v")
    assert (got["position"].to_numpy() == range(1, 300_001)).all()


def test_every_listed_heavy_key_is_joined(spark):
    facts = spark.range(3_000).select(F.col("id").alias("k"))
    dim = facts.withColumn("name", F.col("k").cast("string"))
    assert join_splitting_hot_keys(facts, dim, "k", "inner", hot=facts).count() == 3_000
