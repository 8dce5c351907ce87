"""Brute-force reference implementations that share no code with the library."""

import math
import re

import numpy as np
import pyarrow.parquet as pq

from cellargrade import WINE


def read_rows(tables_dir, table_name) -> list[dict]:
    return pq.read_table(f"{tables_dir}/{table_name}.parquet").to_pylist()


def finite(row, columns=WINE.features) -> bool:
    return all(
        row[column] is not None and math.isfinite(row[column]) for column in columns
    )


def filter_fittable(rows, n_classes=11) -> list[dict]:
    return [row for row in rows if finite(row) and row["quality"] in range(n_classes)]


def filter_evaluable(rows) -> list[dict]:
    return [row for row in rows if finite(row, [*WINE.features, "quality"])]


def to_arrays(rows):
    values = np.array([[row[feature] for feature in WINE.features] for row in rows])
    return values, np.array([row["quality"] for row in rows])


def split_fields(text: str, delimiter: str = ";") -> list[str]:
    """Split a line on the delimiter, rejoining parts that form a complete quoted field."""
    parts = text.removesuffix("\r").split(delimiter)
    fields = []
    while parts:
        for count in range(1, len(parts) + 1 if parts[0].startswith('"') else 0):
            field = delimiter.join(parts[:count])
            if (
                len(field) > 1
                and field.endswith('"')
                and '"' not in field[1:-1].replace('""', "")
            ):
                fields.append(field[1:-1])
                parts = parts[count:]
                break
        else:
            fields.append(parts.pop(0))
    return fields


def numbers(text: str, delimiter: str = ";") -> list[float | None]:
    pattern = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN|Inf|-Inf"
    fields = [field.strip(" \t") for field in split_fields(text, delimiter)] + [""] * 12
    return [
        float(f) if re.fullmatch(pattern, f, re.ASCII) else None for f in fields[:12]
    ]


def read_archived_rows(tables_dir, dataset) -> list[dict]:
    lines = sorted(
        read_rows(tables_dir, "sample_lines"), key=lambda row: row["line_no"]
    )
    rows = []
    for file in read_rows(tables_dir, "sample_files"):
        if file["dataset"] == dataset:
            texts = [
                row["line_text"] for row in lines if row["file_id"] == file["file_id"]
            ]
            non_blank = [text for text in texts if text.removesuffix("\r").strip(" \t")]
            rows += [
                dict(zip([*WINE.features, "quality"], numbers(text)))
                for text in non_blank[1:]
            ]
    return rows


def weighted_f1(labels, predictions) -> float:
    labels = np.asarray(labels)
    predictions = np.asarray(predictions)
    total = 0.0
    for label in set(labels.tolist()):
        actual = labels == label
        predicted = predictions == label
        total += (
            actual.sum()
            * 2
            * (actual & predicted).sum()
            / (actual.sum() + predicted.sum())
        )
    return total / len(labels)


def log_probabilities(values, intercepts, weights):
    margins = np.asarray(intercepts) + values @ np.asarray(weights).T
    return margins - np.logaddexp.reduce(margins, axis=1, keepdims=True)


def objective(rows, intercepts, weights, classes=None, reg_param=0.05) -> float:
    values, labels = to_arrays(rows)
    class_indices = (
        labels.astype(int) if classes is None else np.searchsorted(classes, labels)
    )
    loss = -log_probabilities(values, intercepts, weights)[
        np.arange(len(rows)), class_indices
    ].mean()
    return (
        loss
        + reg_param
        / 2
        * np.square(np.asarray(weights) * values.std(axis=0, ddof=1)).sum()
    )


class Optimum:
    """Logistic regression on the observed classes, fit exactly by accelerated gradient descent."""

    def __init__(self, rows, reg_param=0.05):
        values, labels = to_arrays(rows)
        self.classes = np.unique(labels)
        self.mean = values.mean(axis=0)
        self.std_dev = values.std(axis=0, ddof=1)
        has_variance = np.ptp(values, axis=0) > 0
        scale = has_variance / np.where(has_variance, self.std_dev, 1)
        inputs = np.column_stack([(values - self.mean) * scale, np.ones(len(rows))])
        one_hot = labels[:, None] == self.classes
        penalty = np.array([reg_param] * len(scale) + [0])
        step_size = 1 / (np.linalg.norm(inputs, 2) ** 2 / len(rows) / 2 + reg_param)

        params = lookahead = np.zeros((len(self.classes), inputs.shape[1]))
        momentum_steps, gradient = 0, np.ones(1)
        while np.abs(gradient).max() > 1e-11:
            errors = np.exp(log_probabilities(inputs, 0, lookahead)) - one_hot
            gradient = errors.T @ inputs / len(rows) + penalty * lookahead
            update = lookahead - step_size * gradient - params
            momentum_steps = 0 if (gradient * update).sum() > 0 else momentum_steps + 1
            params = params + update
            lookahead = params + momentum_steps / (momentum_steps + 3) * update

        self.weights = params[:, :-1] * scale
        self.intercepts = params[:, -1] - self.weights @ self.mean
        self.objective = objective(
            rows, self.intercepts, self.weights, self.classes, reg_param
        )

    def probabilities(self, values):
        return np.exp(log_probabilities(values, self.intercepts, self.weights))

    def f1(self, rows) -> float:
        values, labels = to_arrays(rows)
        return weighted_f1(
            labels, self.classes[self.probabilities(values).argmax(axis=1)]
        )


def predictions(model, values):
    ordered = values[:, [WINE.features.index(feature) for feature in model.features]]
    return (np.array(model.intercepts) + ordered @ np.array(model.weights).T).argmax(
        axis=1
    )


def model_f1(model, rows) -> float:
    values, labels = to_arrays(rows)
    return weighted_f1(labels, predictions(model, values))
