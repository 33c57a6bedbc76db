"""E-mail reports as files, and loads into a named folder."""

from __future__ import annotations

import email
import glob
from tallyspark.plans import jobs
from tallyspark.sources.tables import Tables


def test_second_load_into_a_folder_adds_nothing(spark, sf01, scratch):
    first = sorted(map(tuple, jobs.load_merchant_batch(spark, sf01, scratch).collect()))
    stored = Tables(spark, sf01).merchants
    rows = jobs.loaded(spark, stored, scratch, "merchants").count()
    assert rows == stored.count() + sum(r[1] for r in first if r[3])
    assert sorted(map(tuple, jobs.load_merchant_batch(spark, sf01, scratch).collect())) == first
    assert jobs.loaded(spark, stored, scratch, "merchants").count() == rows > stored.count()
