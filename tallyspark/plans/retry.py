"""What to do with the lines of rejected insert batches: load the good ones again, return the others with reasons."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.skew import join_splitting_hot_keys
from ..sources.batches import MERCHANT_BATCHES, TXN_BATCHES
from .load import decide, retry_sql
from .storage import write_parquet
from .validate import BatchValidation

KEY_TAKEN = "id:primary_key"


def judge_rejected_lines(lines: DataFrame, violations: DataFrame) -> DataFrame:
    """Every line of the rejected batches with the reasons that keep it from loading.

    ``lines``: ``batch_id, line_no, id``; ``violations``: ``batch_id, line_no,
    column_name, rule``. A key belongs to the accepted batch that has it, else to
    the first line that is free of other faults. Returns ``batch_id, line_no, fit,
    reasons``; of a rejected batch, other lines' faults don't count.
    """
    summary, every = decide(lines, violations)
    summary = summary.checkpoint()
    taken = lines.join(summary.where("accepted"), "batch_id", "left_semi").where("id IS NOT NULL").select("id").distinct()
    own = every.groupBy("batch_id", "line_no").agg(F.collect_set(F.concat_ws(":", "column_name", "rule")).alias("own"))
    open_lines = lines.join(summary.where("NOT accepted"), "batch_id", "left_semi").join(own, ["batch_id", "line_no"], "left")
    open_lines = join_splitting_hot_keys(open_lines, taken.withColumn("taken", F.lit(True)), "id", "left").checkpoint()
    clean = open_lines.where("own IS NULL AND taken IS NULL AND id IS NOT NULL")
    first = clean.groupBy("id").agg(F.min(F.struct("batch_id", "line_no")).alias("first"))
    judged = join_splitting_hot_keys(open_lines, first, "id", "left")
    late = F.col("taken") | (F.col("first") < F.struct("batch_id", "line_no"))
    key = F.when(F.coalesce(late, F.lit(False)), F.array(F.lit(KEY_TAKEN))).otherwise(F.array().cast("array<string>"))
    reasons = F.sort_array(F.array_union(F.coalesce("own", F.array().cast("array<string>")), key))
    return judged.select("batch_id", "line_no", (F.size(reasons) == 0).alias("fit"), reasons.alias("reasons"))


def retry_rejected_lines(check: BatchValidation, folder: str) -> DataFrame:
    """Sorts the lines of all rejected batches and writes both kinds under ``folder``, per batch table.

    ``<table>/requests`` holds the fit lines as new insert requests, with the
    columns of the batch table and new batch ids above all given ones, so that
    they can be loaded as they are. ``<table>/returned`` holds the other lines as sent,
    with their reasons. Returns ``table_name, batch_id, line_no, fit, reasons``.
    """
    violations = check.violations().checkpoint()
    out = None
    for table, sent, lines in (
        (MERCHANT_BATCHES, check.merchant_batches, check.merchant_lines),
        (TXN_BATCHES, check.txn_batches, check.txn_lines),
    ):
        faults = violations.where(F.col("table_name") == table).drop("table_name")
        judged = judge_rejected_lines(lines.select("batch_id", "line_no", "id").checkpoint(), faults).checkpoint()
        whole = sent.join(judged, ["batch_id", "line_no"])
        lowest, highest = sent.agg(F.min("batch_id"), F.max("batch_id")).first()
        new_id = F.col("batch_id") + F.lit((highest or 0) - (lowest or 0) + 1)
        write_parquet(whole.where("fit").withColumn("batch_id", new_id).select(*sent.columns), f"{folder}/{table}/requests")
        write_parquet(whole.where("NOT fit").select(*sent.columns, "reasons"), f"{folder}/{table}/returned")
        part = judged.select(F.lit(table).alias("table_name"), "batch_id", "line_no", "fit", "reasons")
        out = part if out is None else out.unionByName(part)
    return out


#: Reference SQL (DuckDB, tables as views) for the sorted lines.
RETRY_REJECTED_LINES_SQL = f"{retry_sql(MERCHANT_BATCHES)}\nUNION ALL\n{retry_sql(TXN_BATCHES)}"
