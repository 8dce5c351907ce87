"""Filter rows for counting, training, scoring or evaluation. Duplicates are always kept."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame

from cellargrade.errors import EmptyInputError
from cellargrade.functions.validity import all_finite, all_present, is_valid_label
from cellargrade.layout import LABEL, WINE, Layout, to_column_name


def rename_label(df: DataFrame, layout: Layout = WINE) -> DataFrame:
    """Rename the layout's target column to the name that training and evaluation expect."""
    return df.withColumnRenamed(to_column_name(layout.label_header), LABEL)


def drop_incomplete(df: DataFrame, columns: Sequence[str] = WINE.columns) -> DataFrame:
    """Remove rows with a null or NaN in any of ``columns``. Infinite values are kept."""
    return df.filter(all_present(columns))


def keep_finite(df: DataFrame, columns: Sequence[str] = WINE.columns) -> DataFrame:
    """Remove rows with a null, NaN or infinite value in any of ``columns``."""
    return df.filter(all_finite(columns))


def is_fittable(layout: Layout = WINE) -> Column:
    """Return a predicate for valid training rows: finite features and a valid grade label."""
    return all_finite(layout.features) & is_valid_label(LABEL, layout.n_classes)


def keep_fittable(df: DataFrame, layout: Layout = WINE) -> DataFrame:
    """Remove rows that would make training fail or add classes outside the grade scale."""
    return df.filter(is_fittable(layout))


def require_min_rows(
    counts: Mapping[str, int], at_least: int = 1, hint: str = ""
) -> None:
    """Raise ``EmptyInputError`` if any of the named counts is below ``at_least``."""
    errors = [f"{name}: {count}" for name, count in counts.items() if count < at_least]
    if errors:
        raise EmptyInputError(
            f"Needed at least {at_least}, but found {'; '.join(errors)}. {hint}"
        )


def require_non_empty(df: DataFrame, description: str) -> None:
    """Raise ``EmptyInputError`` if ``df`` is empty. The scan stops at the first row."""
    if df.isEmpty():
        raise EmptyInputError(f"Found no {description}")
