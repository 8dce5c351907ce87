"""Registry of jobs that can be run by name against a directory of tables."""

from cellargrade.plans import (
    audits,
    evaluation,
    experiments,
    ingest,
    jobs,
    monitoring,
    persistence,
    predictions,
    preparation,
    training,
)
from cellargrade.streaming import deliveries, outcomes, readings, retraining

JOBS = {
    job.__name__: job
    for job in (
        jobs.train_validate_save,
        jobs.load_score_evaluate,
        jobs.train_then_predict,
        ingest.csv_scan,
        ingest.csv_scan_by_header,
        ingest.header_check,
        ingest.schema_report,
        ingest.row_count,
        ingest.nonempty_gate,
        ingest.row_count_gate,
        ingest.load_with_quarantine,
        ingest.export_sample_files,
        preparation.label_rename,
        preparation.drop_incomplete,
        preparation.assemble_features,
        preparation.label_histogram,
        preparation.feature_summary,
        training.logreg_fit,
        training.fit_and_predict,
        training.fit_and_score,
        training.fit_loss_curve,
        training.binary_logreg_fit,
        training.fit_to_convergence,
        training.warm_start_refit,
        training.retrain_promote_if_better,
        experiments.reg_param_sweep,
        experiments.cross_validated_f1,
        experiments.rolling_retrain_backtest,
        experiments.fit_per_lab,
        persistence.model_save,
        persistence.model_load,
        persistence.model_overwrite_reload,
        persistence.model_rollback,
        persistence.restore_best_save,
        predictions.batch_score,
        predictions.prediction_project,
        predictions.prediction_sample,
        predictions.prediction_drivers,
        predictions.score_files_to_table,
        predictions.upsert_latest_predictions,
        predictions.backfill_model_in_force,
        predictions.model_change_impact,
        predictions.least_confident_readings,
        evaluation.weighted_f1,
        evaluation.confusion_matrix,
        evaluation.per_class_metrics,
        evaluation.probability_calibration,
        evaluation.f1_by_lab,
        evaluation.f1_by_file,
        evaluation.compare_saved_models,
        evaluation.f1_bootstrap_interval,
        evaluation.permutation_importance,
        audits.f1_without_repeats,
        audits.taster_agreement,
        audits.retest_stability,
        monitoring.feature_quantiles_approx,
        monitoring.feature_drift,
        monitoring.late_label_f1,
        readings.stream_score_readings,
        readings.stream_daily_prediction_mix,
        outcomes.stream_match_tastings,
        deliveries.stream_evaluate_files,
        retraining.stream_retrain_and_swap,
    )
}
