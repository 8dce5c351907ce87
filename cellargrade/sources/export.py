"""Export typed samples as delimited files, the input format of the training and prediction jobs.

Each export is written to a new directory and committed by atomically updating a manifest. Readers
see all datasets of one complete export even if a job fails. Data is never deleted or overwritten.
"""

import math
import uuid
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.layout import DELIMITER, WINE, Layout
from cellargrade.sources.documents import read_document, write_document
from cellargrade.sources.samples import DelimitedFiles

MANIFEST = "_manifest.json"


def write_delimited(df: DataFrame, path: str, layout: Layout = WINE) -> None:
    """Write the layout's columns to a new directory as CSV files with headers, without a shuffle.

    Values round-trip exactly: nulls are written as empty fields and numbers keep full precision.
    """
    fields = [
        _format_number(name).alias(header)
        for name, header in zip(layout.columns, layout.headers)
    ]
    df.select(*fields).write.csv(path, sep=DELIMITER, header=True)


def export_datasets(
    spark: SparkSession,
    datasets: Mapping[str, DataFrame],
    folder: str,
    layout: Layout = WINE,
) -> None:
    """Write one subdirectory per dataset, then commit them as the current export in ``folder``."""
    version = f"export-{uuid.uuid4().hex}"
    for name, df in datasets.items():
        write_delimited(df, f"{folder}/{version}/{name}", layout)
    write_document(
        spark, f"{folder}/{MANIFEST}", {name: f"{version}/{name}" for name in datasets}
    )


def get_current_export(
    spark: SparkSession, folder: str, layout: Layout = WINE
) -> dict[str, DelimitedFiles]:
    """Return a source for each dataset in the latest committed export. Raise if there is none."""
    manifest = read_document(spark, f"{folder}/{MANIFEST}")
    if manifest is None:
        raise FileNotFoundError(f"No finished export in {folder}")
    return {
        name: DelimitedFiles(
            f"{folder}/{relative_path}", layout=layout, check_header=True
        )
        for name, relative_path in manifest.items()
    }


def _format_number(col_name: str) -> Column:
    value = F.col(sql.name(col_name))
    infinity_text = F.when(value == math.inf, "Inf").when(value == -math.inf, "-Inf")
    return infinity_text.otherwise(value.cast("string"))
