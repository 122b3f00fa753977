"""Fraud risk scores from card, account, client and terminal history (Spark ML).

Label: the transaction is flagged by either rule on the report day. The dates
and listings that the rules themselves compare are no features; the model has
to tell from the operation (amount, hour, type, result, lateness), the client's
age, and what the same card and terminal did in files loaded on earlier days:
volume, rejects, and findings as they were known then. A logistic regression is
trained on files before ``holdout_from`` and scores the later files.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nightledger.operators import fraud
from nightledger.plans.activity import is_reject
from nightledger.plans.defaults import REPORT_DAY
from nightledger.plans.replay import WarehouseReplay
from nightledger.session import new_work_dir, written_table

HOLDOUT_FROM = dt.date(2025, 5, 22)
HISTORY = ["volume", "reject_share", "flagged_share", "unknown"]
FEATURES = ["amt_size", "no_amt", "hour", "no_time", "rejected", "is_payment", "is_withdraw", "is_deposit", "lag_size", "no_account",
            "no_client", "client_age", "no_age", *[f"{who}_{what}" for who in ("card", "terminal") for what in HISTORY]]


def _size(c: Column) -> Column:
    """Signed logarithm: keeps the order of all values without letting a few far ones dominate; NULL becomes 0."""
    return F.coalesce(F.signum(c) * F.log1p(F.abs(c)), F.lit(0.0)).cast("double")


def earlier_history(rows: DataFrame, key: str, name: str) -> DataFrame:
    """Per key and load day, what the key's rows of earlier load days were: one row per key and day on which it appears.

    ``rows`` has ``rejected`` and ``known`` (flagged as of its own load day). Days are counted up first, so the
    window over a key holds one row per day however busy the key is.
    """
    days = rows.where(F.col(key).isNotNull()).groupBy(key, "load_dt").agg(
        F.count(F.lit(1)).alias("_n"), F.sum("rejected").alias("_r"), F.sum("known").alias("_k"))
    before = Window.partitionBy(key).orderBy("load_dt").rowsBetween(Window.unboundedPreceding, -1)
    n, r, k = (F.coalesce(F.sum(c).over(before), F.lit(0)) for c in ("_n", "_r", "_k"))
    some = F.greatest(n, F.lit(1))
    return days.select(key, "load_dt", F.log1p(n).alias(f"{name}_volume"), (r / some).alias(f"{name}_reject_share"),
                       (k / some).alias(f"{name}_flagged_share"))


def risk_features(wh: WarehouseReplay, day: dt.date) -> DataFrame:
    """One row per fact transaction through ``day`` with its features and label.

    The judged transactions are written once, with no more columns than the features need: they are read three times,
    by the histories of cards and terminals and by the rows that these are joined to.
    """
    flagged = lambda when: (fraud.passport_rule(when) | fraud.contract_rule()).cast("double")
    clients = wh.dimension("clients", day).select(F.col("client_id").alias("_cid"), "date_of_birth")
    profiles = wh.profiles(day).join(clients, F.col("client_id") == F.col("_cid"), "left")
    judged = fraud.enrich(wh.fact_transactions(day), profiles, wh.busy_cards).select(
        "trans_id", "trans_date", "card_num", "terminal", "load_dt", "amt", "oper_type", "date_of_birth",
        *[F.when(F.col(c).isNotNull(), F.lit(True)).alias(c) for c in ("account_num", "client_id")],
        flagged(day).alias("label"), flagged(F.col("load_dt")).alias("known"),
        F.coalesce(is_reject(F.col("oper_result")).cast("double"), F.lit(0.0)).alias("rejected"))
    rows = written_table(judged, new_work_dir(wh.spark, "judged-transactions"))
    joined = (rows.join(earlier_history(rows, "card_num", "card"), ["card_num", "load_dt"], "left")
              .join(earlier_history(rows, "terminal", "terminal"), ["terminal", "load_dt"], "left"))
    missing = lambda c: F.col(c).isNull().cast("double")
    age = F.datediff(F.col("load_dt"), F.col("date_of_birth")) / F.lit(365.25)
    history = [F.coalesce(F.col(f"{who}_{what}"), F.lit(0.0)).cast("double").alias(f"{who}_{what}")
               for who in ("card", "terminal") for what in HISTORY[:-1]]
    return joined.select(
        "trans_id", "trans_date", "card_num", "load_dt", "label", "rejected",
        _size(F.col("amt").cast("double")).alias("amt_size"), missing("amt").alias("no_amt"),
        F.coalesce(F.hour("trans_date"), F.lit(0)).cast("double").alias("hour"), missing("trans_date").alias("no_time"),
        *[F.coalesce((F.col("oper_type") == F.lit(t)).cast("double"), F.lit(0.0)).alias(n)
          for t, n in [("PAYMENT", "is_payment"), ("WITHDRAW", "is_withdraw"), ("DEPOSIT", "is_deposit")]],
        _size(F.datediff(F.col("load_dt"), F.to_date("trans_date"))).alias("lag_size"),
        missing("account_num").alias("no_account"), missing("client_id").alias("no_client"),
        F.coalesce(age, F.lit(0.0)).alias("client_age"), missing("date_of_birth").alias("no_age"), *history,
        *[(F.coalesce(F.col(f"{who}_volume"), F.lit(0.0)) == 0).cast("double").alias(f"{who}_unknown") for who in ("card", "terminal")])


def train_and_score(features: DataFrame, holdout_from: dt.date) -> DataFrame:
    """Fit on rows loaded before ``holdout_from``; return the later rows with their risk score.

    The features are written once (to the shared folder, by column), so the scaler,
    the regression's passes and the scoring do not recompute the joins.
    """
    features = written_table(features, new_work_dir(features.sparkSession, "risk-features"))
    train = features.where(F.col("load_dt") < F.lit(holdout_from))
    test = features.where(F.col("load_dt") >= F.lit(holdout_from))
    pipeline = Pipeline(stages=[
        VectorAssembler(inputCols=FEATURES, outputCol="raw_features"),
        StandardScaler(inputCol="raw_features", outputCol="features"),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.001),
    ])
    model = pipeline.fit(train)
    scored = model.transform(test)
    return scored.select("trans_id", "trans_date", "card_num", "load_dt", "label",
                         vector_to_array("probability")[1].alias("score"))


def fraud_risk_model(spark: SparkSession, source_dir: str, day: dt.date = REPORT_DAY,
                     holdout_from: dt.date = HOLDOUT_FROM) -> DataFrame:
    """Held-out transactions with the model's fraud risk score and their rule label."""
    return train_and_score(risk_features(WarehouseReplay(spark, source_dir), day), holdout_from)
