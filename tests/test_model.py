"""The fraud risk model separates flagged from clean transactions on held-out files."""

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from pyspark.sql import functions as F
from nightledger.plans.model import earlier_history, fraud_risk_model


def test_held_out_auc(spark, sf001):
    scored = fraud_risk_model(spark, sf001).cache()
    assert scored.count() > 1000
    assert scored.where("label = 1").count() > 0
    auc = BinaryClassificationEvaluator(rawPredictionCol="score", labelCol="label").evaluate(scored)
    assert auc > 0.9


def test_history_holds_earlier_load_days_only(spark):
    rows = spark.createDataFrame([("k", 1, 1.0, 0.0), ("k", 1, 0.0, 0.0), ("k", 2, 0.0, 1.0), ("k", 5, 1.0, 1.0), (None, 5, 1.0, 1.0)],
                                 "card string, load_dt int, rejected double, known double")
    found = {r.load_dt: tuple(r)[2:] for r in earlier_history(rows, "card", "c").withColumn("c_volume", F.round(F.expm1("c_volume"))).collect()}
    assert found == {1: (0.0, 0.0, 0.0), 2: (2.0, 0.5, 0.0), 5: (3.0, 1 / 3, 1 / 3)}
