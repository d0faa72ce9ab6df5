"""Train, save, apply and evaluate binary classifiers."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chainloom.files import Directory

logger = logging.getLogger(__name__)

REPORT_FILE = "report.json"

# Further digits are floating-point noise that depends on the summation order during training.
_SCORE_DIGITS = 8


def train(
    examples: DataFrame, feature_cols: Sequence[str], label_col: str, model_dir: str
) -> None:
    """Fit a logistic regression and save it in a new directory. Skip if there are no examples."""
    labelled = examples.select(
        *feature_cols, F.col(label_col).cast("double").alias("label")
    )
    if labelled.isEmpty():
        logger.warning("There are no examples to learn %s from.", label_col)
        return
    stages = [
        VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
        LogisticRegression(family="binomial", regParam=0.01, tol=1e-4),
    ]
    Pipeline(stages=stages).fit(labelled).save(f"{model_dir}/model")


def with_score(df: DataFrame, model_dir: str) -> DataFrame:
    """Add the saved model's predicted probability as `score`, or 0.5 if no model was saved."""
    if not Directory(df.sparkSession, model_dir).has("model"):
        return df.withColumn("score", F.lit(0.5))
    scored = PipelineModel.load(f"{model_dir}/model").transform(df)
    probability = vector_to_array(F.col("probability"))[1]
    return scored.select(
        *df.columns, F.round(probability, _SCORE_DIGITS).alias("score")
    )


def compute_roc_auc(df: DataFrame, score_col: str, label_col: str) -> float | None:
    """Return the ROC AUC with ties counted as half, or None unless both classes are present."""
    predictions = df.select(
        F.col(score_col).cast("double"), F.col(label_col).cast("double")
    )
    if predictions.select(label_col).distinct().count() < 2:
        return None
    evaluator = BinaryClassificationEvaluator(
        rawPredictionCol=score_col, labelCol=label_col, numBins=0
    )
    return evaluator.evaluate(predictions)


def write_report(
    spark: SparkSession, model_dir: str, metrics: Mapping[str, object]
) -> None:
    """Log the evaluation metrics and write them as JSON to the model directory."""
    logger.info("Model in %s: %s", model_dir, metrics)
    Directory(spark, model_dir).create_text(REPORT_FILE, json.dumps(metrics, indent=1))


def read_report(spark: SparkSession, model_dir: str) -> dict:
    """Read the metrics saved by `write_report`."""
    return json.loads(Directory(spark, model_dir).read_text(REPORT_FILE))
