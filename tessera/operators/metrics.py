"""Model evaluation as aggregates over a scored table.

Every metric here is one or two aggregation passes over ``(label, prediction)``
or ``(label, score)`` columns, so it scales with the scored table and can be
checked against plain SQL. ROC points need cumulative counts in score order;
those come from :func:`tessera.operators.windows.global_running_sum`, which
avoids a single-task window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.operators.windows import global_running_sum


def regression_metrics(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """RMSE, MAE and R squared in one pass."""
    y, p = F.col(label).cast("double"), F.col(prediction).cast("double")
    s = scored.agg(F.count(y).alias("n"), F.sum((y - p) * (y - p)).alias("sse"), F.sum(F.abs(y - p)).alias("sae"),
                   F.sum(y).alias("sy"), F.sum(y * y).alias("syy"))
    sst = F.col("syy") - F.col("sy") * F.col("sy") / F.col("n")
    return s.select(F.sqrt(F.col("sse") / F.col("n")).alias("rmse"), (F.col("sae") / F.col("n")).alias("mae"),
                    (F.lit(1.0) - F.col("sse") / sst).alias("r2"), F.col("n").alias("n"))


def confusion_matrix(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Counts and shares by actual and predicted class."""
    counts = scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("count"))
    return counts.withColumn("share", F.col("count") / F.sum("count").over(Window.partitionBy()))


def classification_report(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """Per class precision, recall, F1 and support, plus rows for accuracy and weighted F1.

    The class table has one row per label value, so its windows are small.
    """
    counts = scored.groupBy(F.col(label).alias("actual"), F.col(prediction).alias("predicted")).agg(
        F.count(F.lit(1)).alias("n"))
    actual = counts.groupBy("actual").agg(F.sum("n").alias("support"))
    predicted = counts.groupBy(F.col("predicted").alias("actual")).agg(F.sum("n").alias("predicted_n"))
    hits = counts.where(F.col("actual") == F.col("predicted")).select("actual", F.col("n").alias("tp"))
    per = (actual.join(predicted, "actual", "full").join(hits, "actual", "left")
           .fillna(0, ["support", "predicted_n", "tp"]))
    per = per.select(F.col("actual").cast("string").alias("class"),
                     F.when(F.col("predicted_n") > 0, F.col("tp") / F.col("predicted_n")).alias("precision"),
                     F.when(F.col("support") > 0, F.col("tp") / F.col("support")).alias("recall"),
                     F.col("support").cast("bigint").alias("support"), F.col("tp"))
    per = per.withColumn("f1", F.when((F.col("precision") + F.col("recall")) > 0,
                                      2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall")))
                         .otherwise(F.lit(0.0)))
    total = F.sum("support").over(Window.partitionBy())
    per = per.withColumn("_total", total)
    summary = per.agg((F.sum("tp") / F.sum("support")).alias("accuracy"),
                      (F.sum(F.col("f1") * F.col("support")) / F.sum("support")).alias("weighted_f1"))
    acc = summary.select(F.lit("accuracy").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.lit(None).cast("bigint").alias("support"),
                         F.col("accuracy").alias("f1"))
    wf1 = summary.select(F.lit("weighted_f1").alias("class"), F.lit(None).cast("double").alias("precision"),
                         F.lit(None).cast("double").alias("recall"), F.lit(None).cast("bigint").alias("support"),
                         F.col("weighted_f1").alias("f1"))
    return per.select("class", "precision", "recall", "support", "f1").unionByName(acc).unionByName(wf1)


def majority_baseline(labels: DataFrame, label: str = "label") -> DataFrame:
    """Accuracy of always predicting the commonest class."""
    counts = labels.groupBy(label).agg(F.count(F.lit(1)).alias("n"))
    return counts.agg((F.max("n") / F.sum("n")).alias("majority_accuracy"),
                      F.max_by(label, "n").alias("majority_class"))


def roc_points(scored: DataFrame, label: str = "label", score: str = "probability") -> DataFrame:
    """One row per distinct score used as a threshold (score >= threshold predicts 1):
    threshold, tpr, fpr, precision, recall and f1, computed exactly."""
    per_score = scored.groupBy(F.col(score).alias("threshold")).agg(
        F.count_if(F.col(label) == 1).alias("pos"), F.count_if(F.col(label) != 1).alias("neg"))
    cum = global_running_sum(per_score, [F.col("threshold").desc()], ["pos", "neg"])
    totals_p = per_score.select(F.sum("pos")).scalar()
    totals_n = per_score.select(F.sum("neg")).scalar()
    tp, fp = F.col("pos_cum").cast("double"), F.col("neg_cum").cast("double")
    precision = F.when(tp + fp > 0, tp / (tp + fp))
    recall = F.when(totals_p > 0, tp / totals_p)
    out = cum.select("threshold", recall.alias("tpr"), F.when(totals_n > 0, fp / totals_n).alias("fpr"),
                     precision.alias("precision"), recall.alias("recall"), "pos", "neg", "pos_cum")
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))).otherwise(0.0)
    return out.withColumn("f1", f1)


def roc_summary(points: DataFrame) -> DataFrame:
    """Area under the ROC curve (ties counted half) and the F1-maximizing threshold, in one row.

    AUC = sum over thresholds of neg * (positives scored strictly higher + pos / 2) / (P * N).
    """
    auc_num = F.sum(F.col("neg") * (F.col("pos_cum") - F.col("pos") / 2.0))
    return points.agg((auc_num / (F.sum("pos") * F.sum("neg"))).alias("auc"),
                      F.max_by("threshold", F.struct("f1", F.col("threshold"))).alias("best_threshold"),
                      F.max("f1").alias("best_f1"))
