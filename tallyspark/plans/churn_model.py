"""Churn propensity: a held-out score of how likely each merchant is to be Churned.

Features come from each merchant's transaction history (volume, mix, recency,
active span and months) and its channel, business type and tenure; status is
only the label. Merchants are split into folds by a hash of their id, and each
fold is scored by a logistic regression trained on the other folds, so no
merchant is scored by a model that saw its label. Features are one row per
merchant, built by one aggregate over the transactions; training and scoring
are Spark ML jobs.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.dedupe import distinct_txns
from ..operators.summary import SUMMARY_COLUMNS, txn_measures
from ..schema import CHURNED

FOLDS = 5
#: Width of the hashed channel and business type, however many free-text types there are.
HASHED_WIDTH = 256
NUMERIC = [
    "log_txns",
    "log_payments",
    "refund_share",
    "chargebacks",
    "days_since_last",
    "active_span_days",
    "tenure_days",
    "days_to_first",
    "active_months",
    "recent_90",
    "no_txns",
]


def merchant_features(merchants: DataFrame, txns: DataFrame) -> DataFrame:
    """One row per merchant with activity features, ``label`` and ``fold``.

    Recency is measured against the latest transaction in the table, so the
    features do not depend on the day the job runs. All transaction features
    come from one aggregate over the de-duplicated rows; the set of active
    months per merchant is bounded by the calendar span of the data.
    """
    latest = txns.agg(F.max("transaction_date")).scalar()
    rows = distinct_txns(txns.select("id", *SUMMARY_COLUMNS))
    recent = F.col("transaction_date") >= latest - F.expr("INTERVAL 90 DAYS")
    per_merchant = rows.groupBy("merchant_id").agg(
        *txn_measures(),
        F.min("transaction_date").alias("first_t"),
        F.size(F.collect_set(F.trunc(F.to_date("transaction_date"), "month"))).alias("active_months"),
        F.count(F.when(recent, F.lit(1))).alias("recent_90"),
    )
    m = merchants.select(F.col("id").alias("merchant_id"), "channel", "business_type", "signup_date", "status")
    joined = m.join(per_merchant, "merchant_id", "left").withColumn("_latest", F.to_date(latest))
    n = F.coalesce("total_transactions", F.lit(0)).cast("double")
    return joined.select(
        "merchant_id",
        F.coalesce("channel", F.lit("?")).alias("channel"),
        F.lower(F.trim(F.coalesce("business_type", F.lit("?")))).alias("business_kind"),
        F.log1p(n).alias("log_txns"),
        F.log1p(F.coalesce("payment_count", F.lit(0)).cast("double")).alias("log_payments"),
        F.when(n > 0, F.col("refund_count") / n).otherwise(F.lit(0.0)).alias("refund_share"),
        F.coalesce("chargeback_count", F.lit(0)).cast("double").alias("chargebacks"),
        F.coalesce(F.datediff("_latest", F.to_date("last_activity")), F.datediff("_latest", "signup_date"))
        .cast("double")
        .alias("days_since_last"),
        F.coalesce(F.datediff(F.to_date("last_activity"), F.to_date("first_t")), F.lit(0)).cast("double").alias("active_span_days"),
        F.datediff("_latest", "signup_date").cast("double").alias("tenure_days"),
        F.coalesce(F.datediff(F.to_date("first_t"), "signup_date"), F.lit(0)).cast("double").alias("days_to_first"),
        F.coalesce("active_months", F.lit(0)).cast("double").alias("active_months"),
        F.coalesce("recent_90", F.lit(0)).cast("double").alias("recent_90"),
        (n == 0).cast("double").alias("no_txns"),
        (F.col("status") == CHURNED).cast("double").alias("label"),
        F.pmod(F.xxhash64("merchant_id"), F.lit(FOLDS)).cast("int").alias("fold"),
    )


def _pipeline() -> Pipeline:
    stages = [
        FeatureHasher(inputCols=["channel", "business_kind"], outputCol="kinds", numFeatures=HASHED_WIDTH),
        VectorAssembler(inputCols=NUMERIC, outputCol="numeric"),
        StandardScaler(inputCol="numeric", outputCol="numeric_scaled", withMean=True, withStd=True),
        VectorAssembler(inputCols=["numeric_scaled", "kinds"], outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=100, regParam=0.01),
    ]
    return Pipeline(stages=stages)


def churn_propensity(merchants: DataFrame, txns: DataFrame, folds: int = FOLDS) -> DataFrame:
    """``merchant_id, churn_score`` for every merchant, each scored by a model that did not see it."""
    features = merchant_features(merchants, txns).checkpoint()
    scored = None
    for f in range(folds):
        model = _pipeline().fit(features.where(F.col("fold") != f))
        part = model.transform(features.where(F.col("fold") == f)).select(
            "merchant_id", vector_to_array("probability")[1].alias("churn_score")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored


def roc_auc(scores: DataFrame, labels: DataFrame) -> float:
    """Area under the ROC curve of ``churn_score`` against ``label`` (ties count half)."""
    from pyspark.ml.evaluation import BinaryClassificationEvaluator

    joined = scores.join(labels, "merchant_id")
    return BinaryClassificationEvaluator(rawPredictionCol="churn_score", labelCol="label").evaluate(joined)
