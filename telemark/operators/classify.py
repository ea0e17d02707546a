"""Activity recognition from acceleration, trained with Spark ML.

A Gaussian naive Bayes model learns, per activity, the mean and variance of
x, y and z. Fitting is one distributed aggregation over the training rows,
so it scales with the table and needs no iterations; prediction is a
per-row expression. Labels are cleaned by trimming and lower-casing; rows
whose cleaned label is not a known activity do not train the model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import IndexToString, StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The activity labels of the accelerometer data set.
ACTIVITIES = ("sit", "stand", "walk", "bike", "stairsup", "stairsdown")

FEATURES = ("x", "y", "z")


def cleaned_label(col: str = "gt") -> Column:
    """``gt`` trimmed of white space and lower-cased, or null if not an activity."""
    label = F.lower(F.regexp_replace(F.col(col), r"^\s+|\s+$", ""))
    return F.when(label.isin(list(ACTIVITIES)), label)


def has_features(features: Sequence[str] = FEATURES) -> Column:
    cond = F.lit(True)
    for c in features:
        cond = cond & F.col(c).isNotNull()
    return cond


def fit_activity_model(train: DataFrame, features: Sequence[str] = FEATURES) -> PipelineModel:
    """Fit the pipeline on rows with a ``label`` column and non-null features."""
    indexer = StringIndexer(inputCol="label", outputCol="label_idx", stringOrderType="alphabetAsc")
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    bayes = NaiveBayes(featuresCol="features", labelCol="label_idx", modelType="gaussian")
    return Pipeline(stages=[indexer, assembler, bayes]).fit(train)


def predict_activity(model: PipelineModel, rows: DataFrame, out_col: str = "predicted") -> DataFrame:
    """Add ``out_col``, the predicted activity, to rows with non-null features."""
    labels = model.stages[0].labels
    to_label = IndexToString(inputCol="prediction", outputCol=out_col, labels=labels)
    scored = PipelineModel(stages=model.stages[1:] + [to_label]).transform(rows)
    return scored.drop("features", "rawPrediction", "probability", "prediction")
