"""Jobs that write: loads, generation, deletes, layout, enforcement and publication."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from builders import frames, merchant, txn
from test_batches import M1, txn_line
from tallyspark.operators import integrity
from tallyspark.operators.skew import join_few_keys
from tallyspark.plans import enforce, generate, maintenance
from tallyspark.plans.load import decide, load_batches
from tallyspark.plans.shared_keys import resolve_shared_keys
from tallyspark.plans.storage import write_parquet
from tallyspark.plans.validate import BatchValidation
from tallyspark.schema import MERCHANT_BATCHES_SCHEMA, MERCHANTS_SCHEMA, TXN_BATCHES_SCHEMA, TXNS_SCHEMA
from tallyspark.sources.tables import Tables, read_declared


def _stored(spark, scratch, txns_rows):
    m, t = frames(spark, [merchant(M1)], txns_rows)
    write_parquet(m, f"{scratch}/merchants")
    write_parquet(t, f"{scratch}/txns")
    return (read_declared(spark, f"{scratch}/merchants", MERCHANTS_SCHEMA), f"{scratch}/txns")


def test_load_is_all_or_nothing_and_restartable(spark, scratch):
    merchants, txns_path = _stored(spark, scratch, [txn(M1, "5.00", tid="old")])
    lines = [txn_line(1, 1), txn_line(1, 2), txn_line(2, 1), txn_line(2, 2, amount="n/a"), txn_line(3, 1, tid="old")]
    tb = spark.createDataFrame(lines, TXN_BATCHES_SCHEMA)
    mb = spark.createDataFrame([], MERCHANT_BATCHES_SCHEMA)

    def run():
        stored = read_declared(spark, txns_path, TXNS_SCHEMA)
        v = BatchValidation(mb, tb, merchants, stored)
        return {r.batch_id: (r.lines, r.violations, r.accepted) for r in load_batches(spark, "txn_batches", v, txns_path, f"{scratch}/ledger").collect()}

    first = run()
    assert first == {1: (2, 0, True), 2: (2, 1, False), 3: (1, 1, False)}
    after = read_declared(spark, txns_path, TXNS_SCHEMA)
    assert after.count() == 3
    assert run() == first
    assert read_declared(spark, txns_path, TXNS_SCHEMA).count() == 3
    violations = spark.read.parquet(f"{scratch}/ledger/violations").collect()
    assert sorted((r.batch_id, r.line_no, r.column, r.rule) for r in violations) == [
        (2, 2, "amount", "type"),
        (3, 1, "id", "primary_key"),
    ]


def test_shared_keys_go_to_the_earliest_accepted_batch(spark):
    # batch 1 is bad on its own; 2 and 3 share key k; 3 and 4 share key j
    keys = spark.createDataFrame(
        [(1, "k"), (2, "k"), (3, "k"), (3, "j"), (4, "j"), (5, "z")], "batch_id bigint, id string"
    )
    ok = spark.createDataFrame([(1, False), (2, True), (3, True), (4, True), (5, True)], "batch_id bigint, ok boolean")
    got = {r.batch_id: r.accepted for r in resolve_shared_keys(keys, ok).collect()}
    assert got == {1: False, 2: True, 3: False, 4: True, 5: True}
    lines = keys.withColumn("line_no", F.lit(1))
    violations = spark.createDataFrame([(1, 1, "amount", "type")], "batch_id bigint, line_no int, column_name string, rule string")
    summary, every = decide(lines, violations)
    assert {r.batch_id: r.violations for r in summary.collect()} == {1: 1, 2: 0, 3: 1, 4: 0, 5: 0}


def test_generated_rows_are_repeatable_and_pass_checks(spark, sf001):
    t = Tables(spark, sf001)
    a = generate.generate_txns(t.merchants, seed=7)
    b = generate.generate_txns(t.merchants.repartition(5), seed=7)
    assert sorted(a.collect()) == sorted(b.collect())
    assert generate.generate_txns(t.merchants, seed=8).exceptAll(a).count() > 0
    assert a.select("id").distinct().count() == a.count()
    assert integrity.orphan_txns(t.merchants, a).count() == 0
    outcomes = {r.outcome: r.rows for r in enforce.classify_txns(a, t.merchants).groupBy(F.coalesce("rule", F.lit("kept")).alias("outcome")).agg(F.sum("copies").alias("rows")).collect()}
    assert set(outcomes) == {"kept"}
    per = a.join(t.merchants.select(F.col("id").alias("merchant_id"), "status", "signup_date", "business_type"), "merchant_id")
    stats = per.groupBy("merchant_id", "status").count()
    assert stats.where("status = 'Active' AND (count < 8 OR count > 15)").count() == 0
    assert stats.where("status = 'Churned' AND (count < 2 OR count > 5)").count() == 0
    assert per.where("status = 'Suspended'").count() == 0
    churned = per.where("status = 'Churned'")
    assert churned.where("transaction_type <> 'payment' OR datediff(to_date(transaction_date), signup_date) NOT BETWEEN 0 AND 60").count() == 0
    assert per.where("business_type = 'SaaS' AND status = 'Active' AND (amount < 500 OR amount > 2500)").count() == 0
    assert a.where("commission_rate < 0.020 OR commission_rate > 0.035").count() == 0
    assert a.where("date_format(transaction_date, 'HH:mm:ss') <> '00:00:00'").count() == 0


def test_cascade_delete(spark, scratch):
    m, t = frames(
        spark,
        [merchant("a"), merchant("b")],
        [txn("a", "1.00", tid="x"), txn("a", "1.00", tid="x"), txn("b", "2.00", tid="y")],
    )
    requests = spark.createDataFrame([("a",), ("a",), ("ghost",)], "merchant_id string").withColumn("requested_at", F.current_timestamp())
    report = maintenance.cascade_delete(m, t, requests, f"{scratch}/m", f"{scratch}/t")
    assert sorted(tuple(r) for r in report.collect()) == [("a", True, 2), ("ghost", False, 0)]
    assert [r.id for r in spark.read.parquet(f"{scratch}/m").collect()] == ["b"]
    assert [r.id for r in spark.read.parquet(f"{scratch}/t").collect()] == ["y"]


def test_month_layout_round_trip(spark, scratch, odd):
    t = Tables(spark, odd).txns
    counts = maintenance.layout_by_month(t, f"{scratch}/laid")
    assert counts.agg(F.sum("rows")).collect()[0][0] == t.count()
    back = maintenance.read_month_layout(spark, f"{scratch}/laid")
    assert back.exceptAll(t).count() == 0 and t.exceptAll(back).count() == 0
    assert len([d for d in os.listdir(f"{scratch}/laid") if d.startswith("month=")]) == counts.count()
    recent = maintenance.read_month_layout(spark, f"{scratch}/laid", since="2026-03-15 00:00:00")
    plan = recent._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(month" in plan and "2026-03" in plan
    want = t.where(F.col("transaction_date") >= F.lit("2026-03-15 00:00:00").cast("timestamp"))
    assert recent.exceptAll(want).count() == 0 and want.exceptAll(recent).count() == 0


def test_enforce_outcomes_sum_to_rows(spark, scratch, odd):
    tables = Tables(spark, odd)
    out = enforce.enforce_txn_constraints(tables.txns, tables.merchants, f"{scratch}/clean", f"{scratch}/q")
    outcomes = {r.outcome: r.rows for r in out.collect()}
    assert sum(outcomes.values()) == tables.txns.count()
    clean = spark.read.parquet(f"{scratch}/clean")
    assert clean.count() == outcomes["kept"] == clean.select("id").distinct().count()


def test_enforce_rule_order(spark, scratch):
    m, t = frames(
        spark,
        [merchant("a")],
        [
            txn("a", "1.00", tid="ok"),
            txn("a", "1.00", tid="ok"),
            txn("a", "-1.00", tid="neg"),
            txn("a", "1.00", kind="void", tid="dom"),
            txn("zz", "1.00", tid="fk"),
            txn("a", "1.00", tid="pk"),
            txn("a", "2.00", tid="pk"),
        ],
    )
    out = {r.outcome: r.rows for r in enforce.enforce_txn_constraints(t, m, f"{scratch}/c", f"{scratch}/q").collect()}
    assert out == {"kept": 1, "duplicate": 1, "positive": 1, "domain": 1, "foreign_key": 1, "primary_key": 2}


def test_publish_replaces_previous_publication(spark, sf001):
    from tallyspark.plans import jobs

    first = {r.report: r.rows for r in jobs.publish_dashboard_tables(spark, sf001).collect()}
    second = {r.report: r.rows for r in jobs.publish_dashboard_tables(spark, sf001).collect()}
    assert first == second and len(first) == 6
    assert {name: spark.table(f"dashboard.{name}").count() for name in first} == first
    assert first["net_revenue_scorecard"] == 1


def test_nightly_refresh_publishes_clean_tables_and_reports(spark, sf001):
    from tallyspark.plans import jobs

    first = {r.table_name: r.rows for r in jobs.nightly_refresh(spark, sf001, "refreshed").collect()}
    merchants, txns = spark.table("refreshed.merchants"), spark.table("refreshed.transactions")
    before = merchants.collect()
    t = Tables(spark, sf001)
    assert len(first) == 10 and first["merchants"] == merchants.count() and first["transactions"] == txns.count()
    assert txns.select("id").distinct().count() == txns.count()
    assert txns.join(merchants, txns.merchant_id == merchants.id, "left_anti").count() == 0
    assert merchants.join(t.merchant_deletions, merchants.id == F.col("merchant_id"), "left_semi").count() == 0
    direct = maintenance.dashboard_reports(spark, merchants, txns)
    for name, report in direct.items():
        assert sorted(map(str, spark.table(f"refreshed.{name}").collect())) == sorted(map(str, report.collect())), name
    assert {r.table_name: r.rows for r in jobs.nightly_refresh(spark, sf001, "refreshed").collect()} == first
    assert sorted(map(str, spark.table("refreshed.merchants").collect())) == sorted(map(str, before))


def test_dashboard_reports_from_facts_equal_the_reports(spark, sf01):
    from tallyspark.plans import reports

    t = Tables(spark, sf01)
    built = maintenance.dashboard_reports(spark, t.merchants, t.txns)
    for name, df in built.items():
        direct = getattr(reports, name)(spark, sf01)
        assert df.collect() == direct.collect(), name


def test_load_recovers_from_a_stop_after_the_data_commit(spark, scratch):
    merchants, txns_path = _stored(spark, scratch, [txn(M1, "5.00", tid="old")])
    lines = [txn_line(1, 1), txn_line(1, 2), txn_line(2, 1, amount="n/a")]
    tb = spark.createDataFrame(lines, TXN_BATCHES_SCHEMA)
    mb = spark.createDataFrame([], MERCHANT_BATCHES_SCHEMA)

    def run(ledger):
        stored = read_declared(spark, txns_path, TXNS_SCHEMA)
        v = BatchValidation(mb, tb, merchants, stored)
        return sorted(tuple(r) for r in load_batches(spark, "txn_batches", v, txns_path, ledger).collect())

    first = run(f"{scratch}/ledger")
    assert read_declared(spark, txns_path, TXNS_SCHEMA).count() == 3
    # A ledger holding the decisions but not the "appended" marks is what a
    # stop between the data commit and the mark leaves behind.
    for part in ["decisions", "staged", "violations", "decided_lines"]:
        write_parquet(spark.read.parquet(f"{scratch}/ledger/{part}"), f"{scratch}/stopped/{part}")
    assert run(f"{scratch}/stopped") == first
    assert read_declared(spark, txns_path, TXNS_SCHEMA).count() == 3
    assert spark.read.parquet(f"{scratch}/stopped/appended").collect()[0].batch_id == 1


@pytest.mark.parametrize("stop_after", ["violations", "staged", "decided_lines", "decisions", "some rows"])
def test_load_is_exact_after_a_stop_at_any_write(spark, scratch, monkeypatch, stop_after):
    from tallyspark.plans import load

    merchants, txns_path = _stored(spark, scratch, [txn(M1, "5.00", tid="old")])
    lines = [txn_line(1, 1), txn_line(1, 2), txn_line(1, 3), txn_line(2, 1, amount="n/a"), txn_line(3, 1)]
    tb = spark.createDataFrame(lines, TXN_BATCHES_SCHEMA)
    mb = spark.createDataFrame([], MERCHANT_BATCHES_SCHEMA)
    write = load.write_parquet

    class Stopped(Exception):
        pass

    def run(load_time):
        stored = read_declared(spark, txns_path, TXNS_SCHEMA)
        v = BatchValidation(mb, tb, merchants, stored, load_time=load_time)
        return load_batches(spark, "txn_batches", v, txns_path, f"{scratch}/ledger").collect()

    def stopping(df, path, **options):
        if stop_after == "some rows" and path == txns_path:
            write(df.orderBy("id").limit(1), path, **options)
            raise Stopped
        write(df, path, **options)
        if path.endswith(f"/{stop_after}"):
            raise Stopped

    monkeypatch.setattr(load, "write_parquet", stopping)
    with pytest.raises(Stopped):
        run("2026-05-01 00:00:00")
    monkeypatch.setattr(load, "write_parquet", write)
    assert {r.batch_id: r.accepted for r in run("2026-05-02 00:00:00")} == {1: True, 2: False, 3: True}
    ids = [r.id for r in read_declared(spark, txns_path, TXNS_SCHEMA).collect()]
    assert len(ids) == len(set(ids)) == 5
    assert load.read_ledger(spark, f"{scratch}/ledger", "violations", "batch_id bigint, rule string").count() == 1


def test_failed_publication_leaves_the_previous_one(spark):
    from tallyspark.plans.storage import publish_tables

    good = spark.range(5).withColumnRenamed("id", "n")
    assert publish_tables({"first": good, "second": good}, "trial") == {"first": 5, "second": 5}
    failing = spark.range(5).select(F.when(F.col("id") >= 0, F.raise_error(F.lit("report failed"))).alias("n"))
    with pytest.raises(Exception, match="report failed"):
        publish_tables({"first": spark.range(2), "second": failing}, "trial")
    for name in ("first", "second"):
        assert sorted(r.n for r in spark.table(f"trial.{name}").collect()) == [0, 1, 2, 3, 4]
    publish_tables({"first": spark.range(2)}, "trial")
    assert spark.table("trial.first").columns == ["id"] and spark.table("trial.first").count() == 2


def test_merchant_load_appends_typed_rows(spark, scratch):
    from test_batches import merchant_line

    m, t = frames(spark, [merchant(M1)], [])
    write_parquet(m, f"{scratch}/merchants")
    write_parquet(t, f"{scratch}/txns")
    merchants = read_declared(spark, f"{scratch}/merchants", MERCHANTS_SCHEMA)
    mb = spark.createDataFrame(
        [merchant_line(1, 1), merchant_line(1, 2, signup="2025/07/09"), merchant_line(2, 1, channel="Web")],
        MERCHANT_BATCHES_SCHEMA,
    )
    tb = spark.createDataFrame([], TXN_BATCHES_SCHEMA)
    v = BatchValidation(mb, tb, merchants, read_declared(spark, f"{scratch}/txns", TXNS_SCHEMA))
    got = {r.batch_id: (r.lines, r.violations, r.accepted) for r in load_batches(spark, "merchant_batches", v, f"{scratch}/merchants", f"{scratch}/ledger").collect()}
    assert got == {1: (2, 0, True), 2: (1, 1, False)}
    stored = read_declared(spark, f"{scratch}/merchants", MERCHANTS_SCHEMA)
    assert stored.count() == 3
    new = stored.where(F.col("id") != M1).collect()
    assert {r.signup_date.isoformat() for r in new} == {"2025-02-03", "2025-07-09"}
    assert all(r.status == "Active" and r.country == "US" and len(r.id) == 36 for r in new)


def test_load_of_given_batches_matches_reference_sql(spark, scratch, odd):
    from sql_check import duck
    from tallyspark.plans.load import LOAD_TXN_BATCH_SQL

    t = Tables(spark, odd)
    write_parquet(t.merchants, f"{scratch}/merchants")
    write_parquet(t.txns, f"{scratch}/txns")
    merchants = read_declared(spark, f"{scratch}/merchants", MERCHANTS_SCHEMA)
    stored = read_declared(spark, f"{scratch}/txns", TXNS_SCHEMA)
    v = BatchValidation(t.merchant_batches, t.txn_batches, merchants, stored)
    got = sorted(tuple(r) for r in load_batches(spark, "txn_batches", v, f"{scratch}/txns", f"{scratch}/ledger").collect())
    assert got == sorted(duck(odd).execute(LOAD_TXN_BATCH_SQL).fetchall())


def test_load_reads_stored_rows_few_times_and_broadcasts_no_line_keys(spark, scratch, sf001):
    tables = Tables(spark, sf001)
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for b in batches:
            read.add(b.num_rows)
            yield b

    txns = tables.txns.mapInArrow(counted, TXNS_SCHEMA)
    v = BatchValidation(tables.merchant_batches, tables.txn_batches, tables.merchants, txns)
    plan = v.txn_lines._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "BroadcastHashJoin" not in plan
    read.value = 0
    load_batches(spark, "txn_batches", v, f"{scratch}/txns", f"{scratch}/ledger")
    assert 0 < read.value <= 2 * tables.txns.count()


def test_few_broken_keys_leave_the_other_rows_where_they_are(spark):
    gone = "no-such-merchant"
    m, t = frames(spark, [merchant(M1)], [txn(M1, "5.00", tid="a"), txn(M1, "6.00", tid="b"), txn(M1, "7.00", tid="b"), txn(gone, "8.00", tid="c")])
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        classified = enforce.classify_txns(t, m)
        assert "SortMergeJoin" not in classified._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert sorted((r.id, r.rule or "") for r in classified.collect()) == [("a", ""), ("b", "primary_key"), ("b", "primary_key"), ("c", "foreign_key")]
    missing = spark.createDataFrame([(gone,)], "merchant_id string")
    for most in (0, 1):
        assert sorted(r.id for r in join_few_keys(t, missing, "merchant_id", "left_anti", most=most).collect()) == ["a", "b", "b"]
