"""Data sources for delivered samples: raw delimited files or the archive tables."""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from functools import reduce
from typing import Protocol

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from cellargrade.functions import sql
from cellargrade.functions.text import number_of
from cellargrade.layout import DELIMITER, WINE, Layout
from cellargrade.operators.lines import extract_data_lines
from cellargrade.operators.parsing import parse_by_position
from cellargrade.sources.tables import read_table


class SampleSource(Protocol):
    def read(self, spark: SparkSession) -> DataFrame:
        """Return one uncleaned row per data line, with the layout's columns as nullable doubles."""


@dataclass(frozen=True)
class DelimitedFiles:
    """A source backed by a file, directory or glob of delimited files, each with a header row.

    Columns are mapped by position, regardless of header names. With ``check_header``, the job fails
    if a header does not match the layout. Parsing uses Spark's CSV reader, which also accepts Java
    number formats such as ``1d``, ``0x1p3`` and ``Infinity``. With ``strict_numbers``, these are
    parsed as null, consistent with the archive.
    """

    path: str
    delimiter: str = DELIMITER
    layout: Layout = WINE
    check_header: bool = False
    strict_numbers: bool = False

    def read(self, spark: SparkSession) -> DataFrame:
        return self.load(spark.read)

    def load(
        self, reader: DataFrameReader | DataStreamReader, *extra_cols: Column
    ) -> DataFrame:
        """Load samples with a batch or streaming reader, appending any ``extra_cols``."""
        headers = self.layout.headers
        data_type = StringType() if self.strict_numbers else DoubleType()
        samples = reader.csv(
            self.path,
            schema=StructType([StructField(header, data_type) for header in headers]),
            sep=self.delimiter,
            header=True,
            enforceSchema=not self.check_header,
        )
        fields = [F.col(sql.name(header)) for header in headers]
        values = map(number_of, fields) if self.strict_numbers else fields
        aliased_cols = [
            value.alias(name) for value, name in zip(values, self.layout.columns)
        ]
        return samples.select(*aliased_cols, *extra_cols)


@dataclass(frozen=True)
class ArchivedFiles:
    """A source that reads one or all datasets from ``sample_files`` and ``sample_lines``.

    Rows include the lineage columns ``file_id``, ``line_no``, ``line_text`` and ``dataset``.
    """

    tables_dir: str
    dataset: str | None = None
    delimiter: str = DELIMITER
    layout: Layout = WINE

    def among(self, files: DataFrame) -> DataFrame:
        """Filter a file listing to this source's dataset, if one is set."""
        return (
            files
            if self.dataset is None
            else files.filter(F.col("dataset") == self.dataset)
        )

    def files(self, spark: SparkSession) -> DataFrame:
        return self.among(read_table(spark, self.tables_dir, "sample_files"))

    def lines(self, spark: SparkSession) -> DataFrame:
        return read_table(spark, self.tables_dir, "sample_lines")

    def samples_of(self, files: DataFrame, lines: DataFrame) -> DataFrame:
        """Parse the data lines of ``files``, keeping the raw text and file metadata columns."""
        return parse_by_position(
            extract_data_lines(files, lines), self.layout, self.delimiter
        )

    def read(self, spark: SparkSession) -> DataFrame:
        return self.samples_of(
            self.files(spark).select("file_id", "dataset"), self.lines(spark)
        )


def as_source(
    path_or_source: str | SampleSource, layout: Layout = WINE
) -> SampleSource:
    """Wrap a path in ``DelimitedFiles`` with the default delimiter, or return a source as is."""
    return (
        DelimitedFiles(path_or_source, layout=layout)
        if isinstance(path_or_source, str)
        else path_or_source
    )


def read_inputs(
    spark: SparkSession, inputs: Mapping[str, SampleSource], layout: Layout = WINE
) -> DataFrame:
    """Union the layout's columns from multiple sources, with each source's name in ``input``.

    If all inputs are distinct datasets of the same archive, they share one scan of its lines.
    """
    sources_by_dataset = {
        s.dataset: s
        for s in inputs.values()
        if isinstance(s, ArchivedFiles) and s.dataset
    }
    archives = {replace(source, dataset=None) for source in sources_by_dataset.values()}
    if len(sources_by_dataset) == len(inputs) and len(archives) == 1:
        (archive,) = archives
        input_by_dataset = F.create_map(
            *[F.lit(text) for pair in zip(sources_by_dataset, inputs) for text in pair]
        )
        files = archive.files(spark).filter(F.col("dataset").isin(*sources_by_dataset))
        files = files.select(
            "file_id", input_by_dataset[F.col("dataset")].alias("input")
        )
        return archive.samples_of(files, archive.lines(spark)).select(
            "input", *layout.columns
        )
    source_dfs = (
        source.read(spark).select(F.lit(name).alias("input"), *layout.columns)
        for name, source in inputs.items()
    )
    return reduce(DataFrame.union, source_dfs)
