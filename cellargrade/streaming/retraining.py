"""Score a live feed while the model is retrained and hot-swapped.

Two queries run concurrently and share the deployed model's folder. One scores each batch of
readings with the currently deployed model. The other retrains whenever tastings arrive and deploys
the result. Scoring never blocks on training, and either query can restart independently.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from cellargrade.layout import WINE
from cellargrade.model import Model
from cellargrade.operators.cleaning import keep_finite, rename_label
from cellargrade.operators.joint_fit import FitSpec, training_set
from cellargrade.operators.scoring import prediction_log
from cellargrade.plans.inputs import read_fittable_training, build_training_samples
from cellargrade.sources.documents import read_document, write_document
from cellargrade.sources.model_folder import load_model, save_model
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.stored import BatchLog
from cellargrade.sources.tables import MEASUREMENTS_SCHEMA
from cellargrade.streaming.feeds import deduplicate_stream, start, stream_table
from cellargrade.streaming.readings import PREDICTIONS_SCHEMA
from cellargrade.workspace import resolve_job_folder

_SCORED_SCHEMA = (
    f"{PREDICTIONS_SCHEMA}, measured_at timestamp_ntz, {MEASUREMENTS_SCHEMA}"
)
_TASTINGS_SCHEMA = (
    "tasting_id bigint, sample_id bigint, tasted_at timestamp_ntz, label double"
)


class ModelDeployment:
    """Manages the deployed model, both feed logs and the query checkpoints in one folder.

    ``initial_model`` is deployed when the folder is first used. Retrained model IDs increment from
    its ID, and each model is also saved to ``models/<id>`` so predictions can be traced back to it.
    """

    def __init__(self, spark: SparkSession, folder: str, initial_model: Model):
        self.spark, self.folder = spark, folder
        self.deployed_path = f"{folder}/deployed"
        self._scored = BatchLog(spark, f"{folder}/scoring/readings", _SCORED_SCHEMA)
        self._tastings = BatchLog(
            spark, f"{folder}/refitting/tastings", _TASTINGS_SCHEMA
        )
        origin = read_document(spark, f"{folder}/origin.json")
        if origin is None:
            origin = {"model_id": initial_model.model_id or 0}
            self._deploy(replace(initial_model, **origin))
            write_document(spark, f"{folder}/origin.json", origin)
        self._first_id = origin["model_id"]

    def _deploy(self, model: Model) -> None:
        save_model(self.spark, model, f"{self.folder}/models/{model.model_id}")
        save_model(self.spark, model, self.deployed_path)

    def predictions(self) -> DataFrame:
        """Return one row per reading scored so far, with the ID of the model that scored it."""
        return self._scored.read().drop("measured_at", *WINE.features)

    def start_scoring(
        self, readings: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Score each scorable reading once, using the model deployed at the start of its batch."""

        def score_batch(batch_df: DataFrame, batch_id: int) -> None:
            model = load_model(self.spark, self.deployed_path)
            self._scored.append(
                prediction_log(batch_df, model, keep=batch_df.columns), batch_id
            )

        valid_readings = keep_finite(readings, WINE.features).drop(
            "lab_id", "received_at"
        )
        writer = deduplicate_stream(
            valid_readings, "reading_id"
        ).writeStream.foreachBatch(score_batch)
        return start(self.spark, writer, f"{self.folder}/scoring", trigger_interval)

    def start_refitting(
        self,
        tastings: DataFrame,
        training_df: DataFrame,
        trigger_interval: str | None = None,
    ) -> StreamingQuery:
        """Retrain on ``training_df`` plus every sample that has been both scored and tasted.

        ``training_df`` must contain only rows valid for training. Each fit warm-starts from the
        deployed model, so it usually needs only a few passes.
        """

        def retrain(batch_df: DataFrame, batch_id: int) -> None:
            self._tastings.append(batch_df, batch_id)
            deployed_model = load_model(self.spark, self.deployed_path)
            model_id = self._first_id + batch_id + 1
            if deployed_model.model_id == model_id:
                return
            labelled_samples = build_training_samples(
                self._scored.read(), self._tastings.read()
            )
            with training_set(
                training_df.select(*WINE.columns).union(labelled_samples)
            ) as dataset:
                fits = dataset.fit({"all": FitSpec(start=deployed_model)})
            if fits:
                self._deploy(replace(dataset.model(fits["all"]), model_id=model_id))

        writer = rename_label(tastings).writeStream.foreachBatch(retrain)
        return start(self.spark, writer, f"{self.folder}/refitting", trigger_interval)


def stream_retrain_and_swap(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the new readings with the deployed model, then retrain it with the new tastings.

    Runs one ``ModelDeployment`` cycle, intended for a scheduler. Returns all predictions so far.
    """
    folder = resolve_job_folder(spark, "stream-retrain", work_dir)
    deployment = ModelDeployment(spark, folder, load_current_model(spark, tables_dir))
    deployment.start_scoring(
        stream_table(spark, tables_dir, "incoming_samples")
    ).awaitTermination()
    tastings = stream_table(spark, tables_dir, "tastings")
    deployment.start_refitting(
        tastings, read_fittable_training(spark, tables_dir)
    ).awaitTermination()
    return deployment.predictions()
