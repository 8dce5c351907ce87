"""Evaluate labelled files as they arrive and compute daily and running F1.

The only state carried between batches is the daily class counts, so no file is evaluated twice.
The counts are committed together with the batch count, which makes batch replays idempotent.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellargrade.functions.dates import truncate_to_day, to_utc_ntz
from cellargrade.layout import LABEL
from cellargrade.model import Model
from cellargrade.operators.cleaning import keep_finite
from cellargrade.operators.metrics import sum_class_counts, class_counts, running_f1
from cellargrade.operators.scoring import predict
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.samples import ArchivedFiles, DelimitedFiles
from cellargrade.sources.stored import SnapshotTable
from cellargrade.streaming.feeds import file_stream_reader, start, stream_table
from cellargrade.workspace import resolve_job_folder

_DATE_COLUMN = "delivered_on"
_COUNTS_SCHEMA = f"{_DATE_COLUMN} date, label double, n_labelled bigint, n_predicted bigint, n_correct bigint"
_METRICS_SCHEMA = f"{_DATE_COLUMN} date, n_rows bigint, f1 double, running_rows bigint, running_f1 double"


def metrics_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the daily and running F1 table that either evaluation query writes to ``folder``."""
    return SnapshotTable(spark, f"{folder}/metrics", _METRICS_SCHEMA)


def _start_evaluating(
    stream_df: DataFrame,
    extract_samples: Callable[[DataFrame], DataFrame],
    model: Model,
    folder: str,
    trigger_interval: str | None,
) -> StreamingQuery:
    spark = stream_df.sparkSession
    counts_table = SnapshotTable(spark, f"{folder}/counts", _COUNTS_SCHEMA)
    f1_table = metrics_table(spark, folder)

    def evaluate_batch(batch_df: DataFrame, batch_id: int) -> None:
        if counts_table.lacks_batch(batch_id):
            samples = keep_finite(extract_samples(batch_df), [*model.features, LABEL])
            counts = class_counts(predict(samples, model), [_DATE_COLUMN])
            counts_table.replace(
                sum_class_counts(counts.union(counts_table.read()), [_DATE_COLUMN]),
                progress=batch_id + 1,
            )
        f1_table.replace(running_f1(counts_table.read(), _DATE_COLUMN))

    return start(
        spark,
        stream_df.writeStream.foreachBatch(evaluate_batch),
        folder,
        trigger_interval,
    )


def start_folder_evaluation(
    spark: SparkSession,
    files: DelimitedFiles,
    model: Model,
    folder: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Evaluate files as they are moved into a landing folder, dated by modification time."""
    delivery_date = (
        to_utc_ntz("_metadata.file_modification_time").cast("date").alias(_DATE_COLUMN)
    )
    samples = files.load(file_stream_reader(spark, files_per_batch), delivery_date)
    return _start_evaluating(samples, lambda df: df, model, folder, trigger_interval)


def start_archive_evaluation(
    spark: SparkSession,
    archive: ArchivedFiles,
    model: Model,
    folder: str,
    trigger_interval: str | None = None,
    files_per_batch: int | None = None,
) -> StreamingQuery:
    """Evaluate files as they are listed in the archive. Their lines must already be stored."""
    sample_files = stream_table(
        spark, archive.tables_dir, "sample_files", files_per_batch
    )

    def extract_samples(files_df: DataFrame) -> DataFrame:
        # Filter on the file ID range so the scan can skip data from earlier files.
        min_file_id, max_file_id = files_df.agg(
            F.min("file_id"), F.max("file_id")
        ).first()
        lines = archive.lines(spark).filter(
            F.col("file_id").between(min_file_id, max_file_id)
        )
        return archive.samples_of(files_df, lines)

    stream_df = archive.among(sample_files).select(
        "file_id", truncate_to_day("delivered_at").alias(_DATE_COLUMN)
    )
    return _start_evaluating(
        stream_df, extract_samples, model, folder, trigger_interval
    )


def stream_evaluate_files(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Evaluate the scoring files delivered since the last run and return daily and running F1."""
    folder = resolve_job_folder(spark, "stream-evaluate", work_dir)
    archive = ArchivedFiles(tables_dir, "scoring")
    model = load_current_model(spark, tables_dir)
    start_archive_evaluation(spark, archive, model, folder).awaitTermination()
    return metrics_table(spark, folder).read()
