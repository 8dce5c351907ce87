"""Validity checks for values used in counts, training and prediction."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from cellargrade.functions import sql


def finite_sql(column: str) -> str:
    """Return a SQL finiteness check. Spark sorts NaN above infinity, so one comparison suffices."""
    return f"abs({sql.name(column)}) < double('Infinity')"


def is_missing_sql(column: str) -> str:
    """Return a SQL predicate that matches null or NaN."""
    return f"({sql.name(column)} IS NULL OR isnan({sql.name(column)}))"


def all_finite(columns: Iterable[str]) -> Column:
    """Return true where no column is null, NaN or infinite, otherwise false or null."""
    return F.expr(" AND ".join(map(finite_sql, columns)))


def all_present(columns: Iterable[str]) -> Column:
    """Return true where no column is null or NaN, otherwise false. Infinity counts as present."""
    return F.expr(" AND ".join(f"NOT {is_missing_sql(column)}" for column in columns))


def is_valid_label(column: str, n_classes: int) -> Column:
    """Return true where the value is an integer from 0 to ``n_classes - 1``."""
    value = sql.name(column)
    return F.expr(
        f"{value} >= 0 AND {value} < {n_classes:d} AND {value} = rint({value})"
    )


def finite_or_null(column: str) -> Column:
    """Replace non-finite values with null."""
    return F.expr(f"if({finite_sql(column)}, {sql.name(column)}, NULL)")
