"""Score readings as they arrive and maintain the daily distribution of predictions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellargrade.functions.dates import truncate_to_day
from cellargrade.model import Model
from cellargrade.operators.scoring import prediction_log, predict_or_null
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.stored import SnapshotTable
from cellargrade.streaming.feeds import deduplicate_stream, start, stream_table
from cellargrade.workspace import resolve_job_folder

PREDICTIONS_SCHEMA = "reading_id bigint, sample_id bigint, model_id bigint, prediction double, confidence double"
_DAILY_DISTRIBUTION_SCHEMA = (
    "measured_on date, prediction double, n_readings bigint, mean_confidence double"
)


def start_scoring(
    readings: DataFrame, model: Model, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Append one prediction per scorable reading to ``<folder>/predictions``, exactly once.

    The state holds one id per reading, which is what recognising a copy at any later time takes.
    """
    predictions = prediction_log(readings, model, keep=["reading_id", "sample_id"])
    writer = deduplicate_stream(predictions, "reading_id").writeStream.format("parquet")
    writer = writer.option("path", f"{folder}/predictions")
    return start(readings.sparkSession, writer, folder, trigger_interval)


def read_predictions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all predictions that ``start_scoring`` has committed to ``folder``."""
    return spark.read.schema(PREDICTIONS_SCHEMA).parquet(f"{folder}/predictions")


def stream_score_readings(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the readings that have arrived since the last run, and return all predictions."""
    folder = resolve_job_folder(spark, "stream-score", work_dir)
    readings = stream_table(spark, tables_dir, "incoming_samples")
    start_scoring(
        readings, load_current_model(spark, tables_dir), folder
    ).awaitTermination()
    return read_predictions(spark, folder)


def daily_distribution_table(spark: SparkSession, folder: str) -> SnapshotTable:
    """Return the table that ``start_daily_distribution`` maintains in ``folder``."""
    return SnapshotTable(spark, f"{folder}/daily_mix", _DAILY_DISTRIBUTION_SCHEMA)


def start_daily_distribution(
    readings: DataFrame, model: Model, folder: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Maintain reading counts by measurement date and predicted grade (null if unscorable).

    The table has only a few rows per day. Each batch replaces it, which also updates earlier days.
    """
    dated_df = readings.withColumn("measured_on", truncate_to_day("measured_at"))
    dated_df = dated_df.filter(F.col("measured_on").isNotNull())
    scored_df = predict_or_null(dated_df, model, keep=["reading_id", "measured_on"])
    distribution_df = (
        deduplicate_stream(scored_df, "reading_id")
        .groupBy("measured_on", "prediction")
        .agg(
            F.count("*").alias("n_readings"),
            F.avg("confidence").alias("mean_confidence"),
        )
    )
    table = daily_distribution_table(readings.sparkSession, folder)
    writer = distribution_df.writeStream.foreachBatch(
        lambda batch_df, _: table.replace(batch_df)
    )
    return start(
        readings.sparkSession, writer.outputMode("complete"), folder, trigger_interval
    )


def stream_daily_prediction_mix(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Update the daily distribution of predicted grades with new readings and return it."""
    folder = resolve_job_folder(spark, "stream-mix", work_dir)
    readings = stream_table(spark, tables_dir, "incoming_samples")
    start_daily_distribution(
        readings, load_current_model(spark, tables_dir), folder
    ).awaitTermination()
    return daily_distribution_table(spark, folder).read()
