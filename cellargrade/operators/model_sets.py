"""Score and evaluate multiple models in a single pass over the data.

With column expressions, each model would add a hundred terms to the query plan and generated code.
Instead, each Arrow batch is multiplied by the models' weight matrices.
"""

import math
from collections.abc import Sequence
from datetime import datetime

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import register_pickle_by_value
from cellargrade.functions import sql
from cellargrade.functions.dates import timestamp_ntz_sql
from cellargrade.layout import LABEL
from cellargrade.model import Model
from cellargrade.operators.blocks import model_to_arrays, as_block, shifted_margins
from cellargrade.operators.metrics import COUNT_COLUMNS, summarise_metrics

register_pickle_by_value(__name__)

# Probabilities are clipped to this minimum when computing log loss.
MIN_PROBABILITY = 1e-15


def _align_model_parameters(
    models: Sequence[Model],
) -> tuple[list[str], list[tuple[np.ndarray, np.ndarray]]]:
    """Return the first model's feature columns and every model's parameters in that order."""
    features = models[0].features
    return [sql.name(f) for f in features], [
        model_to_arrays(model, features) for model in models
    ]


def score_by_model_index(
    df: DataFrame, models: Sequence[Model], model_index: Column
) -> DataFrame:
    """Add ``prediction`` and ``confidence`` to each row, using the model at ``model_index``.

    Features must be finite. Both outputs are null where ``model_index`` is null.
    """
    features, model_params = _align_model_parameters(models)

    @F.arrow_udf("prediction double, confidence double")
    def score_batch(indices: pa.Array, *columns: pa.Array) -> pa.Array:
        indices = indices.fill_null(-1).to_numpy()
        feature_values = np.array([column.to_numpy() for column in columns])
        results = np.zeros((2, len(indices)))
        for index in np.unique(indices[indices >= 0]):
            row_mask = indices == index
            margins = shifted_margins(feature_values[:, row_mask], *model_params[index])
            results[:, row_mask] = margins.argmax(axis=0), 1 / np.exp(margins).sum(
                axis=0
            )
        fields = [pa.array(result, mask=indices < 0) for result in results]
        return pa.StructArray.from_arrays(fields, ["prediction", "confidence"])

    return df.withColumn("_scored", score_batch(model_index, *features)).select(
        *df.columns, "_scored.*"
    )


def score_with_active_model(
    df: DataFrame, time_col: str, schedule: Sequence[tuple[datetime, Model]]
) -> DataFrame:
    """Add ``model_id``, ``prediction`` and ``confidence`` from the model active at ``time_col``.

    ``schedule`` lists (activation time, model) pairs in chronological order. All three columns are
    null before the first activation. A CASE expression selects the model, which avoids a join.
    """
    if not schedule:
        output_types = {
            "model_id": "bigint",
            "prediction": "double",
            "confidence": "double",
        }
        return df.withColumns(
            {name: F.lit(None).cast(dtype) for name, dtype in output_types.items()}
        )
    start_times, models = zip(*schedule)
    cases = [
        f"WHEN {sql.name(time_col)} >= {timestamp_ntz_sql(ts)} THEN {i}"
        for i, ts in enumerate(start_times)
    ]
    model_index = F.expr(f"CASE {' '.join(reversed(cases))} END")
    return score_by_model_index(
        df.withColumn("model_id", model_id_at(models, model_index)), models, model_index
    )


def model_id_at(models: Sequence[Model], model_index: Column) -> Column:
    """Return the ID of the model at ``model_index``."""
    model_ids = F.lit([model.model_id for model in models]).cast("array<bigint>")
    return F.get(model_ids, model_index.cast("int"))


def _compute_class_totals(
    block: np.ndarray, intercepts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Sum the three class counts and log loss per class, with a final bin for unknown labels."""
    labels, n_classes = block[-1], len(intercepts)
    is_known = np.isin(labels, np.arange(n_classes))
    y_true = np.where(is_known, labels, n_classes).astype(int)
    margins = shifted_margins(block[:-1], intercepts, weights)
    y_pred = margins.argmax(axis=0)

    label_margin = np.where(
        is_known, margins[y_true % n_classes, np.arange(len(y_true))], -np.inf
    )
    loss = np.log(np.exp(margins).sum(axis=0)) - label_margin
    loss = np.minimum(loss, -math.log(MIN_PROBABILITY))
    bincount_args = (
        (y_true, None),
        (y_pred, None),
        (y_true, y_true == y_pred),
        (y_true, loss),
    )
    return np.array(
        [np.bincount(bins, weight, n_classes + 1) for bins, weight in bincount_args],
        float,
    )


def evaluate_models(df: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Compute ``n_rows``, ``accuracy``, ``f1`` and ``log_loss`` for each model.

    ``model_no`` is the model's index in ``models``. Features and labels must be finite. Empty
    input gives an empty result.
    """
    features, model_params = _align_model_parameters(models)
    column_names = ["model_no", LABEL, *COUNT_COLUMNS, "loss"]

    def aggregate_partition(batches):
        totals = [0] * len(model_params)
        for block in map(as_block, batches):
            totals = [
                total + _compute_class_totals(block, *params)
                for total, params in zip(totals, model_params)
            ]
        for model_no, total in enumerate(totals):
            if np.any(total):
                classes = np.arange(total.shape[1])
                keys = np.full_like(classes, model_no), classes
                yield pa.record_batch(
                    [*keys, *total[:-1].astype(np.int64), total[-1]], column_names
                )

    schema = ", ".join(f"{name} bigint" for name in column_names[:-1]) + ", loss double"
    partials_df = df.select(*features, LABEL).mapInArrow(aggregate_partition, schema)
    sum_cols = [F.sum(name).alias(name) for name in (*COUNT_COLUMNS, "loss")]
    counts = partials_df.groupBy("model_no", LABEL).agg(*sum_cols)
    log_loss = (F.sum("loss") / F.sum("n_labelled")).alias("log_loss")
    return summarise_metrics(counts, ["model_no"], [log_loss]).drop("baseline_f1")
