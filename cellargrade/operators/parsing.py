"""Parse data lines into typed samples, and validate file headers against the layout."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import evaluate_once
from cellargrade.functions import sql, text
from cellargrade.functions.validity import is_missing_sql
from cellargrade.layout import DELIMITER, WINE, Layout
from cellargrade.operators.lines import extract_data_lines, extract_file_headers


def _with_numeric_columns(
    lines: DataFrame, fields: Column, index_exprs: Sequence[str], layout: Layout
):
    """Add the layout's columns as doubles, indexing ``fields`` with the SQL in ``index_exprs``."""
    numeric_cols = [
        F.expr(
            f"try_cast(nullif(get(fields, {index_expr}), '') AS double) AS {sql.name(column)}"
        )
        for index_expr, column in zip(index_exprs, layout.columns)
    ]
    return lines.withColumn("fields", fields).select(
        *lines.columns, evaluate_once(*numeric_cols)
    )


def parse_by_position(
    lines: DataFrame, layout: Layout = WINE, delimiter: str = DELIMITER
) -> DataFrame:
    """Parse the leading fields of ``line_text`` into the layout's columns.

    Extra fields are ignored. A missing or malformed field becomes null without affecting the rest.
    """
    n_columns = len(layout.columns)
    fields = text.split_numeric_fields(
        F.col("line_text"), delimiter, limit=n_columns + 1
    )
    return _with_numeric_columns(
        lines, fields, [str(index) for index in range(n_columns)], layout
    )


def _with_header_names(headers: DataFrame) -> DataFrame:
    headers = headers.withColumn("delimiter", text.detect_delimiter(F.col("header")))
    names = text.parse_header_names(F.col("header"), F.col("delimiter"))
    return headers.select("*", evaluate_once(names.alias("names")))


def _expected_header_names(headers: Sequence[str]) -> Column:
    return F.lit([text.normalize_header_name(header) for header in headers])


def check_headers(
    files: DataFrame, lines: DataFrame, layout: Layout = WINE
) -> DataFrame:
    """Detect each file's delimiter and validate its header against the layout.

    ``ok`` means that parsing by position with the default delimiter maps every column correctly.
    """
    expected_names = _expected_header_names(layout.headers)
    actual_names = F.coalesce("names", F.array())
    matches_layout = F.slice(actual_names, 1, len(layout.headers)) == expected_names
    return _with_header_names(extract_file_headers(files, lines)).select(
        *files.columns,
        "delimiter",
        F.size(actual_names).alias("n_names"),
        F.size(F.array_except(expected_names, actual_names)).alias("n_missing"),
        (F.col("delimiter").eqNullSafe(DELIMITER) & matches_layout).alias("ok"),
    )


def parse_by_header(
    files: DataFrame, lines: DataFrame, layout: Layout = WINE
) -> DataFrame:
    """Parse data lines into typed columns using each file's delimiter and header names.

    Files missing any feature column are skipped. Files without a label column get null labels.
    """

    def locate_columns(headers: DataFrame) -> DataFrame:
        missing_features = F.array_except(
            _expected_header_names(layout.feature_headers), "names"
        )
        field_indices = F.transform(
            _expected_header_names(layout.headers),
            lambda name: (F.array_position("names", name) - 1).cast("int"),
        )
        valid_headers = _with_header_names(headers).filter(
            F.size(missing_features) == 0
        )
        return valid_headers.withColumn("places", field_indices).drop("names")

    fields = text.dispatch_by_delimiter(
        F.col("delimiter"),
        lambda delimiter: text.split_numeric_fields(F.col("line_text"), delimiter),
    )
    index_exprs = [f"places[{index}]" for index in range(len(layout.columns))]
    samples = _with_numeric_columns(
        extract_data_lines(files, lines, locate_columns), fields, index_exprs, layout
    )
    return samples.drop("line_text", "delimiter", "places")


def with_rejection_reason(
    samples: DataFrame, layout: Layout = WINE, delimiter: str = DELIMITER
) -> DataFrame:
    """Add the reason that cleaning would reject each line parsed by position.

    ``field_no`` is the index of the first null or NaN field. ``reason`` is ``missing`` (absent or
    empty), ``nan`` or otherwise ``unreadable``. Both columns are null for accepted lines.
    """
    checks = [
        (index, column, is_missing_sql(column))
        for index, column in enumerate(layout.columns)
    ]
    index_cases = " ".join(
        f"WHEN {is_missing} THEN {index}" for index, _, is_missing in checks
    )
    value_cases = " ".join(
        f"WHEN {index} THEN {sql.name(column)}" for index, column, _ in checks
    )
    raw_field = F.get(
        text.split_text_fields(F.col("line_text"), delimiter), F.col("field_no")
    )
    reason = (
        F.when(F.col("field_no").isNull(), None)
        .when(F.isnan(F.expr(f"CASE field_no {value_cases} END")), "nan")
        .when(raw_field.rlike(r"[^ \t]"), "unreadable")
        .otherwise("missing")
    )
    checked_df = samples.withColumn("field_no", F.expr(f"CASE {index_cases} END"))
    return checked_df.withColumn("reason", reason)
