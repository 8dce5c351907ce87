"""Single-model scoring. All operators run in the JVM without a shuffle and support streaming."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.functions.margins import (
    array_argmax,
    compute_margins,
    softmax_numerators_sql,
)
from cellargrade.functions.validity import all_finite
from cellargrade.model import Model


def predict(df: DataFrame, model: Model, output_col: str = "prediction") -> DataFrame:
    """Add the class with the largest margin as the prediction.

    Ties resolve to the lowest class. Features must be finite.
    """
    return df.withColumn(
        output_col, array_argmax(compute_margins(model)).cast("double")
    )


def score(df: DataFrame, model: Model) -> DataFrame:
    """Add ``margins``, ``probabilities``, ``prediction`` and its probability, ``confidence``.

    Features must be finite. Spark prunes any columns that are not selected downstream.
    """
    margins = compute_margins(model)
    numerators = softmax_numerators_sql("margins", "_top", model.n_classes)
    return (
        df.withColumns({"margins": margins, "_top": F.array_max(margins)})
        .withColumn("confidence", F.expr(f"1 / ({' + '.join(numerators)})"))
        .withColumns(
            {
                "probabilities": F.expr(
                    f"array({', '.join(f'{x} * confidence' for x in numerators)})"
                ),
                "prediction": array_argmax(F.col("margins")).cast("double"),
            }
        )
        .drop("_top")
    )


def prediction_log(
    df: DataFrame, model: Model, keep: Sequence[str | Column]
) -> DataFrame:
    """Build a prediction log entry for each row with finite features.

    Returns the ``keep`` columns, ``model_id``, ``prediction`` and ``confidence``.
    """
    model_id = F.lit(model.model_id).cast("bigint").alias("model_id")
    scored_df = score(df.filter(all_finite(model.features)), model)
    return scored_df.select(*keep, model_id, "prediction", "confidence")


def predict_or_null(df: DataFrame, model: Model, keep: Sequence[str]) -> DataFrame:
    """Return ``keep`` plus prediction and confidence, both null if any feature is not finite."""
    # Filling nulls removes null checks, keeping the generated scoring code small enough to compile.
    filled_cols = [
        F.coalesce(sql.name(name), F.lit(0.0)).alias(name) for name in model.features
    ]
    flagged_df = df.select(
        *keep, all_finite(model.features).alias("_scorable"), *filled_cols
    )
    output_cols = [
        F.when(F.col("_scorable"), F.col(c)).alias(c)
        for c in ("prediction", "confidence")
    ]
    return score(flagged_df, model).select(*keep, *output_cols)


def explain_predictions(
    df: DataFrame, model: Model, baseline: Mapping[str, float]
) -> DataFrame:
    """Add the prediction and the feature that contributes most to its margin over ``baseline``.

    A feature's contribution is its weight for the predicted class times its difference from the
    baseline value. On a tie, ``top_feature`` is the one listed first in ``baseline``.
    """
    feature_weights = zip(
        baseline.items(), zip(*model.in_order(list(baseline)).weights)
    )
    contributions_sql = ", ".join(
        f"get(array({', '.join(map(sql.double, weights))}), int(prediction))"
        f" * ({sql.name(feature)} - {sql.double(value)})"
        for (feature, value), weights in feature_weights
    )
    return (
        predict(df, model)
        .withColumn("_parts", F.expr(f"array({contributions_sql})"))
        .withColumn(
            "top_feature", F.get(F.lit(list(baseline)), array_argmax(F.col("_parts")))
        )
        .withColumn("contribution", F.array_max("_parts"))
        .drop("_parts")
    )
