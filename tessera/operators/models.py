"""Model fitting with ``pyspark.ml``: pipelines, cross-validation, persistence.

Estimators are distributed Spark ML algorithms; the driver only coordinates
their iterations. Feature preparation (indexing, one-hot encoding, scaling) is
part of the fitted pipeline, so scaling statistics come from training rows only
and a saved model carries everything needed to score new rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (DecisionTreeClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.clustering import BisectingKMeans, GaussianMixture, KMeans
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import OneHotEncoder, StandardScaler, StringIndexer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def feature_stages(categorical: Sequence[str], numeric: Sequence[str], scale: bool = False,
                   one_hot: bool = True, on_unseen: str = "skip", out: str = "features") -> list:
    """Indexers (most frequent first), optional one-hot encoders and scaler, and the assembler."""
    stages: list = []
    cat_cols = []
    for c in categorical:
        stages.append(StringIndexer(inputCol=c, outputCol=f"{c}_idx", handleInvalid=on_unseen,
                                    stringOrderType="frequencyDesc"))
        cat_cols.append(f"{c}_idx")
    if one_hot and categorical:
        stages.append(OneHotEncoder(inputCols=cat_cols, outputCols=[f"{c}_ohe" for c in categorical],
                                    dropLast=False, handleInvalid="error"))
        cat_cols = [f"{c}_ohe" for c in categorical]
    num_cols = list(numeric)
    if scale and numeric:
        stages.append(VectorAssembler(inputCols=num_cols, outputCol="_num_raw", handleInvalid="skip"))
        stages.append(StandardScaler(inputCol="_num_raw", outputCol="_num_scaled", withMean=True, withStd=True))
        num_cols = ["_num_scaled"]
    stages.append(VectorAssembler(inputCols=cat_cols + num_cols, outputCol=out, handleInvalid="skip"))
    return stages


def fit_pipeline(df: DataFrame, categorical: Sequence[str], numeric: Sequence[str], estimator,
                 scale: bool = False, one_hot: bool = True) -> PipelineModel:
    """Indexes, encodes, scales, assembles and fits as one unit."""
    return Pipeline(stages=[*feature_stages(categorical, numeric, scale, one_hot), estimator]).fit(df)


def cross_validate(df: DataFrame, stages: list, estimator, grid: dict, folds: int = 3,
                   metric: str = "areaUnderROC", label: str = "label", seed: int = 42, parallelism: int = 4):
    """Grid search by k-fold cross-validation; returns the best pipeline model and a score table.

    Up to ``parallelism`` candidate fits are submitted at once; each fit is itself a
    distributed Spark job.
    """
    builder = ParamGridBuilder()
    for param, values in grid.items():
        builder = builder.addGrid(getattr(estimator, param), list(values))
    maps = builder.build()
    cv = CrossValidator(estimator=Pipeline(stages=[*stages, estimator]), estimatorParamMaps=maps,
                        evaluator=BinaryClassificationEvaluator(labelCol=label, metricName=metric),
                        numFolds=folds, seed=seed, parallelism=max(1, min(parallelism, len(maps))))
    model = cv.fit(df)
    rows = [(*[float(m[getattr(estimator, p)]) for p in grid], float(score))
            for m, score in zip(maps, model.avgMetrics)]
    scores = df.sparkSession.createDataFrame(rows, [*grid.keys(), f"avg_{metric}"])
    return model.bestModel, scores


def decision_tree(label: str = "label", max_depth: int = 6, seed: int = 42) -> DecisionTreeClassifier:
    return DecisionTreeClassifier(labelCol=label, featuresCol="features", maxDepth=max_depth, maxBins=64, seed=seed)


def random_forest(label: str = "label", trees: int = 60, depth: int = 10, bins: int = 25,
                  seed: int = 42) -> RandomForestClassifier:
    """60 trees of depth 10 with 25 bins and Gini impurity by default."""
    return RandomForestClassifier(labelCol=label, featuresCol="features", numTrees=trees, maxDepth=depth,
                                  maxBins=bins, impurity="gini", seed=seed)


def logistic(label: str = "label", weight: str | None = None, reg: float = 0.0, mix: float = 0.0,
             iterations: int = 100, family: str = "auto") -> LogisticRegression:
    lr = LogisticRegression(labelCol=label, featuresCol="features", regParam=reg, elasticNetParam=mix,
                            maxIter=iterations, family=family)
    if weight:
        lr = lr.setWeightCol(weight)
    return lr


def linear(label: str, reg: float = 0.3, mix: float = 0.8, iterations: int = 10) -> LinearRegression:
    """Elastic-net linear regression (0.3, 0.8, 10 iterations by default)."""
    return LinearRegression(labelCol=label, featuresCol="features", regParam=reg, elasticNetParam=mix,
                            maxIter=iterations)


def kmeans(k: int = 8, seed: int = 42, features: str = "features") -> KMeans:
    return KMeans(k=k, seed=seed, featuresCol=features)


def bisecting(k: int = 8, seed: int = 42, features: str = "features") -> BisectingKMeans:
    return BisectingKMeans(k=k, seed=seed, featuresCol=features)


def mixture(k: int = 8, seed: int = 42, features: str = "features") -> GaussianMixture:
    return GaussianMixture(k=k, seed=seed, featuresCol=features)


def save_and_reload(model: PipelineModel, path: str) -> PipelineModel:
    """Saves a fitted pipeline (replacing earlier output) and loads it back."""
    model.write().overwrite().save(path)
    return PipelineModel.load(path)


def transform_features(model: PipelineModel, df: DataFrame) -> DataFrame:
    """Applies a fitted pipeline without its last stage, leaving the model intact."""
    return PipelineModel(stages=model.stages[:-1]).transform(df)


def positive_probability(col: str = "probability") -> F.Column:
    """Probability of class 1 from a probability vector."""
    return vector_to_array(F.col(col)).getItem(1)


def probability_columns(scored: DataFrame, labels: Sequence[str], col: str = "probability",
                        prefix: str = "p_") -> DataFrame:
    """One named probability column per class, in index order of the fitted label indexer."""
    arr = vector_to_array(F.col(col))
    return scored.withColumns({f"{prefix}{lab}": arr.getItem(i) for i, lab in enumerate(labels)})


def feature_names(model: PipelineModel, df: DataFrame, features: str = "features") -> list[str]:
    """Readable names of the assembled features, read from the fitted encoders' metadata.

    One-hot slots become ``column=value``; scaled numeric slots take the input names.
    """
    sample = transform_features(model, df.limit(1))
    attrs = sample.schema[features].metadata.get("ml_attr", {}).get("attrs", {})
    slots: dict[int, str] = {}
    for group in attrs.values():
        for a in group:
            slots[a["idx"]] = a["name"]
    indexers = {s.getOutputCol(): s for s in model.stages if hasattr(s, "labelsArray")}
    scalers = [s for s in model.stages if isinstance(s, VectorAssembler) and s.getOutputCol() == "_num_raw"]
    scaled_inputs = scalers[0].getInputCols() if scalers else []
    names = []
    for i in range(len(slots)):
        raw = slots[i]
        name = raw
        for out_col in indexers:
            base = out_col[: -len("_idx")]
            for marker in (f"{base}_ohe_", f"{base}_idx_"):
                if raw.startswith(marker):
                    name = f"{base}={raw[len(marker):]}"
        if raw.startswith("_num_scaled_"):
            pos = int(raw.rsplit("_", 1)[1])
            name = scaled_inputs[pos] if pos < len(scaled_inputs) else raw
        names.append(name)
    return names


def rank_features(spark: SparkSession, names: Sequence[str], importances) -> DataFrame:
    """Features ranked by importance (descending, then name), positions from 1."""
    rows = [(n, float(importances[i])) for i, n in enumerate(names)]
    df = spark.createDataFrame(rows, "feature string, importance double")
    from pyspark.sql import Window
    w = Window.orderBy(F.col("importance").desc(), F.col("feature").asc())
    return df.select(F.row_number().over(w).alias("position"), "feature", "importance")
