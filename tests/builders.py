"""Builders for small test tables and files. All measurements, labs and names are synthetic."""

import uuid
from datetime import datetime, timedelta
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from cellargrade import WINE, Model
from cellargrade.sources.tables import SCHEMAS, table_path

NAN, INF = float("nan"), float("inf")
HEADER = ";".join(WINE.headers)
START = datetime(2025, 1, 1)

MEANS = np.array([8.0, 0.5, 0.3, 2.5, 0.08, 15.0, 45.0, 0.997, 3.3, 0.65, 10.4])
STD_DEVS = np.array([1.5, 0.15, 0.15, 1.0, 0.02, 8.0, 25.0, 0.002, 0.15, 0.15, 1.0])

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
    "array<double>": pa.list_(pa.float64()),
    "array<array<double>>": pa.list_(pa.list_(pa.float64())),
}


def day(days: float) -> datetime:
    return START + timedelta(days=days)


def add_rows(tables_dir, table_name: str, rows) -> None:
    """Atomically append one Parquet file to a table. Columns missing from a row are null."""
    columns = (column.split() for column in SCHEMAS[table_name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    output_dir = Path(table_path(str(tables_dir), table_name))
    output_dir.mkdir(parents=True, exist_ok=True)
    temp_path = output_dir / f"_{uuid.uuid4().hex}"
    pq.write_table(pa.Table.from_pylist(list(rows), schema), temp_path)
    temp_path.rename(output_dir / f"{temp_path.name[1:]}.parquet")


def write_tables(tables_dir, **tables) -> str:
    """Write the given tables, and create all others empty."""
    for name in SCHEMAS:
        add_rows(tables_dir, name, tables.get(name, []))
    return str(tables_dir)


def make_measurements(n: int, seed: int = 0) -> list[dict]:
    """Generate samples whose grade (3 to 8) is a noisy function of alcohol and volatile acidity."""
    rng = np.random.default_rng(seed)
    z_scores = rng.normal(size=(n, len(MEANS)))
    raw_grades = (
        5.6 + 0.6 * z_scores[:, 10] - 0.4 * z_scores[:, 1] + rng.normal(0, 0.6, n)
    )
    values = (MEANS + STD_DEVS * z_scores).round(5)
    grades = raw_grades.round().clip(3, 8)
    return [
        {**dict(zip(WINE.features, row)), "quality": grade}
        for row, grade in zip(values.tolist(), grades.tolist())
    ]


def make_labelled_samples(n: int, seed: int = 0, **overrides) -> list[dict]:
    return [
        {
            "sample_id": i,
            "lab_id": i % 4,
            "measured_at": day(i % 360),
            **row,
            **overrides,
        }
        for i, row in enumerate(make_measurements(n, seed))
    ]


def make_reading(
    reading_id: int, sample_id: int, measured_ts, received_ts=None, **overrides
) -> dict:
    return {
        **make_measurements(1, seed=abs(reading_id))[0],
        "reading_id": reading_id,
        "sample_id": sample_id,
        "lab_id": reading_id % 3,
        "measured_at": measured_ts,
        "received_at": received_ts or measured_ts or START,
        **overrides,
    }


def make_tasting(tasting_id: int, sample_id, tasted_ts, quality=6.0) -> dict:
    return {
        "tasting_id": tasting_id,
        "sample_id": sample_id,
        "tasted_at": tasted_ts,
        "received_at": tasted_ts or START,
        "quality": quality,
    }


def line(row: dict, delimiter: str = ";") -> str:
    return delimiter.join(str(row[column]) for column in (*WINE.features, "quality"))


def write_file(path: Path, rows, delimiter: str = ";") -> str:
    path.parent.mkdir(parents=True, exist_ok=True)
    lines = [HEADER.replace(";", delimiter), *(line(row, delimiter) for row in rows)]
    path.write_text("\n".join(lines) + "\n")
    return str(path)


def make_archived_file(file_id: int, lines, dataset: str = "scoring", delivered=START):
    """Return the ``sample_files`` row and the ``sample_lines`` rows for one file."""
    file_row = {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": f"cuvée {file_id % 3}.csv",
        "delivered_at": delivered,
    }
    return file_row, [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for line_no, text in enumerate(lines, 1)
    ]


def model(model_id: int = 1, n_classes: int = 9, seed: int = 0) -> Model:
    """Build a model biased towards grades 5 and 6 that predicts higher grades for more alcohol."""
    grades = np.arange(n_classes)
    weights = np.random.default_rng(seed).normal(0, 0.2, (n_classes, len(MEANS)))
    weights[:, 10] += grades - 5.5
    weights /= STD_DEVS
    return Model(
        WINE.features, -((grades - 5.5) ** 2) / 2 - weights @ MEANS, weights, model_id
    )


def make_registry_row(saved_model: Model, saved_at: datetime = START) -> dict:
    return {
        "model_id": saved_model.model_id,
        "saved_at": saved_at,
        "feature_names": saved_model.features,
        "intercepts": saved_model.intercepts,
        "weights": saved_model.weights,
    }
