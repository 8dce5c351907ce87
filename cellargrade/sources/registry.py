"""Model registry backed by the ``saved_models`` table, with one row per model ever deployed."""

from collections.abc import Iterator

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cellargrade.errors import ModelNotFoundError
from cellargrade.model import Model
from cellargrade.sources.tables import read_table

# Maximum number of models per pass over the data. Larger registries require multiple passes.
MODELS_PER_PASS = 128


def read_registry(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "saved_models")


def model_from_row(row: Row) -> Model:
    return Model(row.feature_names, row.intercepts, row.weights, row.model_id)


def load_latest_models(spark: SparkSession, tables_dir: str, limit: int) -> list[Model]:
    """Load up to ``limit`` models in descending order of model ID."""
    rows = read_registry(spark, tables_dir).orderBy(F.desc("model_id")).take(limit)
    return [model_from_row(row) for row in rows]


def load_current_model(spark: SparkSession, tables_dir: str) -> Model:
    """Load the model with the highest ID. Raise ``ModelNotFoundError`` if the registry is empty."""
    models = load_latest_models(spark, tables_dir, 1)
    if not models:
        raise ModelNotFoundError(f"The registry in {tables_dir} is empty")
    return models[0]


def paginate_registry(registry_df: DataFrame, *sort_cols: str) -> Iterator[list[Row]]:
    """Yield pages of up to ``MODELS_PER_PASS`` registry rows in ascending ``sort_cols`` order."""
    sorted_df = registry_df.orderBy(*sort_cols, "model_id")
    offset = 0
    while page := sorted_df.offset(offset).take(MODELS_PER_PASS):
        yield page
        if len(page) < MODELS_PER_PASS:
            return
        offset += len(page)
