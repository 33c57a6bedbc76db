"""Every report against its reference SQL on DuckDB, on clean and on odd tables."""

from __future__ import annotations

import pytest

from sql_check import assert_same_rows, duck
from tallyspark.operators import batch_checks, merchants
from tallyspark.plans import batch_jobs, enforce, jobs, maintenance
from tallyspark.sources import batches as batch_sources
from tallyspark.sources import tables


BATCH_CASES = [
    ("apply_txn_defaults", batch_sources.APPLY_TXN_DEFAULTS_SQL),
    ("apply_merchant_defaults", batch_sources.APPLY_MERCHANT_DEFAULTS_SQL),
    ("conform_txn_batch", batch_sources.CONFORM_TXN_BATCH_SQL),
    ("conform_merchant_batch", batch_sources.CONFORM_MERCHANT_BATCH_SQL),
    ("check_not_null", batch_checks.CHECK_NOT_NULL_SQL),
    ("check_domains", batch_checks.CHECK_DOMAINS_SQL),
    ("check_positive_amount", batch_checks.CHECK_POSITIVE_AMOUNT_SQL),
    ("check_primary_key", batch_checks.CHECK_PRIMARY_KEY_SQL),
    ("check_foreign_key", batch_checks.CHECK_FOREIGN_KEY_SQL),
    ("integrity_summary", batch_checks.INTEGRITY_SUMMARY_SQL),
]


@pytest.mark.parametrize("name,sql", BATCH_CASES, ids=[c[0] for c in BATCH_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_batch_job_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(batch_jobs, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), sql)


JOB_CASES = [
    ("cascade_delete_merchants", maintenance.CASCADE_DELETE_SQL),
    ("layout_txns_by_month", maintenance.LAYOUT_BY_MONTH_SQL),
    ("enforce_txn_constraints", enforce.ENFORCE_OUTCOMES_SQL),
    ("publish_dashboard_tables", maintenance.PUBLISH_DASHBOARD_SQL),
]


@pytest.mark.parametrize("name,sql", JOB_CASES, ids=[c[0] for c in JOB_CASES])
@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_write_job_matches_sql(spark, request, folder, name, sql):
    tables_dir = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables_dir)
    assert_same_rows(df, duck(tables_dir), sql)
