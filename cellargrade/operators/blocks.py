"""NumPy representation of samples within a task, and numeric routines shared by operators.

A block is a float matrix with one column per sample, one row per feature, and the label row last.
"""

import numpy as np
import pyarrow as pa

from cellargrade.frames import register_pickle_by_value
from cellargrade.model import Model

register_pickle_by_value(__name__)


def as_block(batch: pa.RecordBatch | pa.Table) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns], dtype=float)


def model_to_arrays(model: Model, features) -> tuple[np.ndarray, np.ndarray]:
    """Return the model's intercepts and weights, with the weights ordered by ``features``."""
    return np.array(model.intercepts), np.array(model.in_order(features).weights)


def shifted_margins(
    values: np.ndarray, intercepts: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Compute a class-by-sample margin matrix, shifted so that each sample's maximum is 0.

    Terms are summed in a fixed order, so classes with equal parameters tie exactly.
    """
    margins = np.repeat(intercepts[:, None], values.shape[1], axis=1)
    for feature_weights, feature_values in zip(weights.T, values):
        margins += feature_weights[:, None] * feature_values
    return margins - margins.max(axis=0)


def weighted_f1_from_confusion(matrices: np.ndarray) -> np.ndarray:
    """Compute weighted F1 for one or more square confusion matrices with true labels as rows."""
    support = matrices.sum(axis=-1)
    predicted = matrices.sum(axis=-2)
    class_f1 = (
        2 * matrices.diagonal(axis1=-2, axis2=-1) / np.maximum(support + predicted, 1)
    )
    return (support * class_f1).sum(axis=-1) / support.sum(axis=-1)
