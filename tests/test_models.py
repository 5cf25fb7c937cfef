"""Models recover a planted signal, score the same after reloading, and the metric
aggregates agree with Spark's evaluators."""

from __future__ import annotations

import math

from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator
from pyspark.sql import functions as F

from tessera.operators import metrics as met
from tessera.operators import models as mdl


def _planted(spark, n=2000):
    # Made-up rows: the label is 1 exactly when x > 0.5 or the colour is red.
    df = spark.range(n).select(
        F.col("id"), (F.rand(7)).alias("x"),
        F.when(F.col("id") % 3 == 0, "red").when(F.col("id") % 3 == 1, "blue").otherwise("green").alias("colour"))
    return df.withColumn("label", ((F.col("x") > 0.5) | (F.col("colour") == "red")).cast("int"))


def test_tree_pipeline_recovers_signal_and_reloads(spark, tmp_out):
    df = _planted(spark)
    model = mdl.fit_pipeline(df, ["colour"], ["x"], mdl.decision_tree(max_depth=4))
    reloaded = mdl.save_and_reload(model, f"{tmp_out}/model")
    a = model.transform(df).select("id", "prediction")
    b = reloaded.transform(df).select("id", F.col("prediction").alias("p2"))
    joined = a.join(b, "id")
    assert joined.where("prediction != p2").count() == 0
    acc = model.transform(df).select(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    assert acc > 0.97
    names = mdl.feature_names(model, df)
    assert set(names) == {"colour=red", "colour=blue", "colour=green", "x"}


def test_regression_metrics_match_evaluator(spark):
    df = spark.createDataFrame([(1.0, 1.5), (2.0, 1.0), (3.0, 3.5), (4.0, 3.0)], "label double, prediction double")
    ours = met.regression_metrics(df).first()
    for metric, value in [("rmse", ours.rmse), ("mae", ours.mae), ("r2", ours.r2)]:
        assert math.isclose(RegressionEvaluator(metricName=metric).evaluate(df), value, rel_tol=1e-9)


def test_classification_report_matches_evaluator(spark):
    rows = [(0.0, 0.0), (0.0, 1.0), (1.0, 1.0), (1.0, 1.0), (2.0, 0.0), (2.0, 2.0), (2.0, 2.0)]
    df = spark.createDataFrame(rows, "label double, prediction double")
    report = {r["class"]: r for r in met.classification_report(df).collect()}
    assert math.isclose(report["accuracy"].f1, MulticlassClassificationEvaluator(metricName="accuracy").evaluate(df))
    assert math.isclose(report["weighted_f1"].f1, MulticlassClassificationEvaluator(metricName="f1").evaluate(df))
    assert math.isclose(met.majority_baseline(df).first().majority_accuracy, 3 / 7)
