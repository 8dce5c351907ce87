"""Standard single-model training with MLlib's VectorAssembler and LogisticRegression.

The objective is mean log loss plus ``reg_param / 2`` times the sum of squared weights, with each
weight scaled by its feature's sample standard deviation. Intercepts are not regularised.
"""

import math
import uuid
from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import DenseMatrix, DenseVector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.layout import LABEL, WINE, to_column_name
from cellargrade.model import MAX_ITER, REG_PARAM, Model

# Maximum number of partial gradients summed by one task or by the final merge.
MERGE_FAN_IN = 128


def feature_array(features: Sequence[str] = WINE.features) -> Column:
    """Combine the feature columns into a ``features`` array, preserving order and values."""
    return F.expr(f"array({', '.join(map(sql.name, features))})").alias("features")


def fit_pipeline(
    df: DataFrame,
    features: Sequence[str] = WINE.features,
    *,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
    family: str = "multinomial",
) -> PipelineModel:
    """Fit an assembler and classifier pipeline on rows with finite features and class labels.

    MLlib scans ``df`` twice before iterating on its own cache, so cache expensive inputs first.
    """
    df = df.select(*map(sql.name, features), LABEL)
    n_partitions = max(df.rdd.getNumPartitions(), 1)
    classifier = LogisticRegression(
        labelCol=LABEL,
        regParam=reg_param,
        maxIter=max_iter,
        family=family,
        aggregationDepth=max(2, math.ceil(math.log(n_partitions, MERGE_FAN_IN))),
    )
    assembler = VectorAssembler(
        inputCols=list(features), outputCol=classifier.getFeaturesCol()
    )
    return Pipeline(stages=[assembler, classifier]).fit(df)


def objective_history(pipeline: PipelineModel) -> list[float]:
    """Return a newly fitted pipeline's objective at the start and after each iteration."""
    return list(pipeline.stages[-1].summary.objectiveHistory)


def pipeline_to_model(pipeline: PipelineModel) -> Model:
    """Convert a fitted pipeline to a ``Model``.

    A binomial model becomes two classes, the first with all-zero coefficients.
    """
    if [type(stage) for stage in pipeline.stages] != [
        VectorAssembler,
        LogisticRegressionModel,
    ]:
        raise ValueError(
            "Expected a pipeline of a VectorAssembler and a logistic regression"
        )
    assembler, classifier = pipeline.stages
    if classifier.isSet("thresholds") or classifier.getOrDefault("threshold") != 0.5:
        raise ValueError(
            "A pipeline with its own class thresholds would predict differently here"
        )

    features = [to_column_name(name) for name in assembler.getInputCols()]
    intercepts = classifier.interceptVector.toArray().tolist()
    weights = classifier.coefficientMatrix.toArray().tolist()
    n_classes = classifier.numClasses
    if len(intercepts) < n_classes:
        intercepts = [0.0, *intercepts]
        weights = [[0.0] * len(features), *weights]
    if not all(map(math.isfinite, intercepts)):
        # When all rows have the same label, MLlib gives that class an infinite intercept.
        only_class = intercepts.index(max(intercepts))
        return Model.of_classes(
            features, [only_class], [0.0], [weights[only_class]], n_classes
        )
    return Model(features, intercepts, weights)


def model_to_pipeline(model: Model) -> PipelineModel:
    """Build an MLlib pipeline with the same predictions as ``model``, however it was trained."""
    flat_weights = [
        weight for class_weights in model.weights for weight in class_weights
    ]
    weights = DenseMatrix(
        model.n_classes, len(model.features), flat_weights, isTransposed=True
    )
    uid = f"LogisticRegression_{uuid.uuid4().hex[:12]}"
    is_multinomial = True
    # PySpark can only fit or load this model, so pass the coefficients to the JVM constructor.
    classifier = LogisticRegressionModel._create_from_java_class(
        "org.apache.spark.ml.classification.LogisticRegressionModel",
        uid,
        weights,
        DenseVector(model.intercepts),
        model.n_classes,
        is_multinomial,
    )
    features = list(model.features)
    assembler = VectorAssembler(
        inputCols=features, outputCol=classifier.getFeaturesCol()
    )
    return PipelineModel([assembler, classifier])
