"""How long merchants stay, by signup cohort and channel."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.dates import as_date, month_label, ts_literal, utc_date
from ..schema import CHURNED

DEFAULT_AS_OF = "2026-04-30"
ALL_COHORTS = "all"


def cohort_survival(merchants: DataFrame, txns: DataFrame, as_of=DEFAULT_AS_OF) -> DataFrame:
    """Share of merchants still with us by days since signup (the Kaplan-Meier estimate).

    A Churned merchant left on the day of its last transaction up to ``as_of``,
    or on its signup day without one since then. All others were still there on
    ``as_of`` and count only for as long as they could be watched, so recent
    cohorts aren't held to days they have not reached. One row per channel,
    signup month (and ``all`` months together) and day on which someone left;
    day 0 is always there.
    """
    day = F.lit(as_date(as_of))
    last = txns.where(F.col("transaction_date") < ts_literal(str(as_date(as_of))) + F.expr("INTERVAL 1 DAY")).groupBy("merchant_id").agg(utc_date(F.max("transaction_date")).alias("last"))
    known = merchants.where(F.col("signup_date") <= day).join(last, merchants["id"] == last["merchant_id"], "left")
    left = F.coalesce(F.col("status") == CHURNED, F.lit(False))
    end = F.when(left, F.greatest("last", "signup_date")).otherwise(day)
    cohorts = F.explode(F.array(month_label("signup_date"), F.lit(ALL_COHORTS)))
    stays = known.select("channel", F.datediff(end, "signup_date").alias("day"), left.cast("int").alias("left"), cohorts.alias("cohort_month"))
    group = ["channel", "cohort_month"]
    counts = stays.groupBy(*group, "day").agg(F.count("*").alias("merchants"), F.sum("left").alias("churned"))
    starts = counts.select(*group).distinct().select(*group, F.lit(0).alias("day"), F.lit(0).alias("merchants"), F.lit(0).alias("churned"))
    # From here on there is one row per group and day at most.
    counts = counts.unionByName(starts).groupBy(*group, "day").agg(F.sum("merchants").alias("merchants"), F.sum("churned").alias("churned"))
    days = Window.partitionBy(*group).orderBy("day")
    at_risk = F.sum("merchants").over(days.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rows = counts.select(*group, "day", at_risk.alias("at_risk"), "churned").where("day = 0 OR churned > 0")
    stayed = F.product(1 - F.col("churned") / F.col("at_risk")).over(days.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return rows.select(*group, "day", "at_risk", "churned", F.round(stayed, 12).alias("survival"))


#: Reference SQL (DuckDB, tables as views), straight from the definition.
COHORT_SURVIVAL_SQL = """
WITH m AS (
  SELECT m.channel, m.signup_date, m.status = 'Churned' AS gone,
         CASE WHEN m.status = 'Churned' THEN coalesce((
           SELECT max(CAST(timezone('UTC', t.transaction_date) AS DATE)) FROM txns t
           WHERE t.merchant_id = m.id AND CAST(timezone('UTC', t.transaction_date) AS DATE) BETWEEN m.signup_date AND DATE '2026-04-30'), m.signup_date)
         ELSE DATE '2026-04-30' END - m.signup_date AS duration
  FROM merchants m WHERE m.signup_date <= DATE '2026-04-30'),
g AS (
  SELECT channel, strftime(signup_date, '%Y-%m') AS cohort_month, gone, duration FROM m
  UNION ALL SELECT channel, 'all', gone, duration FROM m),
d AS (SELECT channel, cohort_month, duration AS day FROM g WHERE gone UNION SELECT channel, cohort_month, 0 FROM g),
r AS (
  SELECT d.channel, d.cohort_month, d.day, count(*) FILTER (WHERE g.duration >= d.day) AS at_risk,
         count(*) FILTER (WHERE g.gone AND g.duration = d.day) AS churned
  FROM d JOIN g USING (channel, cohort_month) GROUP BY ALL)
SELECT channel, cohort_month, CAST(day AS INTEGER) AS day, at_risk, churned,
       round(product(1 - churned / at_risk) OVER (PARTITION BY channel, cohort_month ORDER BY day ROWS UNBOUNDED PRECEDING), 12) AS survival
FROM r
"""
