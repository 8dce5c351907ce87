"""Jobs that score samples with models from the registry."""

from functools import reduce
from itertools import pairwise, zip_longest

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellargrade.functions.dates import timestamp_ntz_lit
from cellargrade.functions.validity import finite_or_null
from cellargrade.layout import LABEL
from cellargrade.model import Model
from cellargrade.operators.fitting import feature_array
from cellargrade.operators.model_sets import score_with_active_model
from cellargrade.operators.profiling import feature_means
from cellargrade.operators.scoring import (
    explain_predictions,
    predict,
    prediction_log,
    score,
)
from cellargrade.operators.selection import (
    READING_ORDER,
    get_latest_records,
    bottom_n_per_group,
)
from cellargrade.plans.inputs import read_finite_validation, read_scorable
from cellargrade.sources import registry
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.samples import ArchivedFiles
from cellargrade.sources.stored import BucketedTable, replace_table
from cellargrade.sources.tables import read_table
from cellargrade.workspace import resolve_job_folder

REPORT_ROWS = 20

# Contiguous ranges of sample ids share a bucket, so a batch of recent samples touches few buckets.
IDS_PER_RUN = 1 << 22
N_BUCKETS = 256


def batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute margins, probabilities and a prediction for each scorable validation sample."""
    samples = read_scorable(spark, tables_dir, "validation_samples")
    scored = score(samples, load_current_model(spark, tables_dir))
    return scored.select("sample_id", "margins", "probabilities", "prediction")


def prediction_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the features, label and prediction for each labelled validation sample."""
    predictions = predict(
        read_finite_validation(spark, tables_dir), load_current_model(spark, tables_dir)
    )
    return predictions.select("sample_id", feature_array(), LABEL, "prediction")


def prediction_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Preview the predictions for the twenty validation samples with the lowest ids."""
    samples = (
        read_finite_validation(spark, tables_dir)
        .orderBy("sample_id")
        .limit(REPORT_ROWS)
    )
    predictions = predict(samples, load_current_model(spark, tables_dir))
    return predictions.select("sample_id", feature_array(), LABEL, "prediction")


def prediction_drivers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each prediction's top contributing feature, relative to the training means."""
    training_means = feature_means(read_table(spark, tables_dir, "training_samples"))
    samples = read_scorable(spark, tables_dir, "validation_samples")
    explanations = explain_predictions(
        samples, load_current_model(spark, tables_dir), training_means
    )
    return explanations.select("sample_id", "prediction", "top_feature", "contribution")


def score_files_to_table(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the scoring files, labelled or not, replacing the table ``<work_dir>/predictions``."""
    samples = ArchivedFiles(tables_dir, "scoring").read(spark)
    passthrough_columns = ["file_id", "line_no", finite_or_null(LABEL).alias(LABEL)]
    scored = prediction_log(
        samples, load_current_model(spark, tables_dir), passthrough_columns
    )
    predictions = scored.select(
        "file_id", "line_no", "model_id", LABEL, "prediction", "confidence"
    )
    return replace_table(
        predictions, f"{resolve_job_folder(spark, 'score-files', work_dir)}/predictions"
    )


def latest_predictions_table(spark: SparkSession, path: str) -> BucketedTable:
    """Return the bucketed table that stores the latest prediction for each sample."""
    return BucketedTable(
        spark,
        path,
        "sample_id bigint, measured_at timestamp_ntz, reading_id bigint, model_id bigint, "
        "prediction double, confidence double",
        bucket=F.expr(f"pmod(sample_id div {IDS_PER_RUN}, {N_BUCKETS})"),
    )


def merge_readings(
    table: BucketedTable, readings: DataFrame, model: Model, progress=None
) -> None:
    """Score readings and upsert them by sample id. The merge is idempotent and order-independent.

    If the same reading is merged with two models, the prediction with the higher model id is kept.
    """
    scored = prediction_log(readings, model, keep=["sample_id", *READING_ORDER])
    order_columns = [*READING_ORDER, "model_id"]
    table.merge(
        scored, lambda df: get_latest_records(df, "sample_id", order_columns), progress
    )


def upsert_latest_predictions(
    spark: SparkSession,
    tables_dir: str,
    work_dir: str | None = None,
    n_batches: int = 3,
) -> DataFrame:
    """Upsert each sample's latest prediction into ``<work_dir>/latest``, in batches of readings.

    Batches cover equal intervals of arrival time. An interrupted run resumes at the unfinished
    batch if the feed and model are unchanged. Otherwise all batches are merged again, which is
    safe because the merge is idempotent.
    """
    model = load_current_model(spark, tables_dir)
    readings = read_table(spark, tables_dir, "incoming_samples")
    table = latest_predictions_table(
        spark, f"{resolve_job_folder(spark, 'upsert', work_dir)}/latest"
    )

    received_at = F.col("received_at")
    min_ts, max_ts, n_rows = readings.agg(
        F.min(received_at), F.max(received_at), F.count("*")
    ).first()
    if n_rows:
        fingerprint = [
            min_ts.isoformat(),
            max_ts.isoformat(),
            n_rows,
            n_batches,
            model.model_id,
        ]
        progress = table.progress()
        n_completed = (
            progress["batches"] if progress and progress["feed"] == fingerprint else 0
        )
        boundaries = [
            timestamp_ntz_lit(min_ts + (max_ts - min_ts) * n / n_batches)
            for n in range(n_batches + 1)
        ]
        for batch_no, (start, end) in list(enumerate(pairwise(boundaries), 1))[
            n_completed:
        ]:
            next_progress = (
                {"feed": fingerprint, "batches": batch_no}
                if batch_no < n_batches
                else None
            )
            merge_readings(
                table,
                readings.filter(received_at.between(start, end)),
                model,
                next_progress,
            )
    return table.read().drop("measured_at", "model_id")


def backfill_model_in_force(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each reading with the latest model as of its arrival, or return nulls if none existed."""
    readings = read_scorable(spark, tables_dir, "incoming_samples")
    pages = list(
        registry.paginate_registry(
            registry.read_registry(spark, tables_dir), "saved_at"
        )
    ) or [[]]

    # Each page of models scores the readings that arrived before the next page's first model.
    received_at, scored_dfs = F.col("received_at"), []
    for page, next_page in zip_longest(pages, pages[1:]):
        page_readings = readings
        if next_page:
            cutoff = timestamp_ntz_lit(next_page[0].saved_at)
            page_readings = readings.filter(received_at < cutoff)
            readings = readings.filter(received_at >= cutoff)
        schedule = [(row.saved_at, registry.model_from_row(row)) for row in page]
        scored_dfs.append(
            score_with_active_model(page_readings, "received_at", schedule)
        )

    predictions = reduce(DataFrame.union, scored_dfs)
    columns = ("reading_id", "model_id", "prediction", "confidence")
    return predictions.select(*columns).dropDuplicates(["reading_id"])


def model_change_impact(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count incoming readings by their predictions under the previous and latest models."""
    readings = read_scorable(spark, tables_dir, "incoming_samples")
    prediction_columns = ("old_prediction", "new_prediction")
    models = registry.load_latest_models(spark, tables_dir, 2)
    if len(models) == 2:
        transitions = predict(
            predict(readings, models[1], prediction_columns[0]),
            models[0],
            prediction_columns[1],
        )
    else:
        transitions = readings.limit(0).withColumns(
            {name: F.lit(None).cast("double") for name in prediction_columns}
        )

    counts = (
        transitions.select("reading_id", "sample_id", *prediction_columns)
        .distinct()
        .groupBy(*prediction_columns)
        .agg(
            F.count("*").alias("n_readings"),
            F.count_distinct("sample_id").alias("n_samples"),
        )
    )
    old_prediction_total = F.sum("n_readings").over(
        Window.partitionBy("old_prediction")
    )
    return counts.withColumn("share", F.col("n_readings") / old_prediction_total)


def least_confident_readings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """List each lab's twenty lowest-confidence readings under the current model, for review.

    Confidence is compared to nine decimals so that floating-point noise does not affect the ranking.
    """
    readings = read_scorable(spark, tables_dir, "incoming_samples")
    scored = score(readings, load_current_model(spark, tables_dir))
    scored = scored.select("reading_id", "lab_id", "prediction", "confidence")
    sort_key = F.rint(F.col("confidence") * 1e9)
    least_confident = bottom_n_per_group(
        scored, "lab_id", sort_key, "reading_id", REPORT_ROWS
    )
    return least_confident.select(
        "reading_id", "lab_id", "place", "prediction", "confidence"
    )
