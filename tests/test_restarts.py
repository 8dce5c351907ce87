"""Tests that batch boundaries, arrival order and restarts do not affect table or stream results."""

import os
import random
from datetime import timezone

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from cellargrade import WINE, Model
from cellargrade.frames import create_small_df
from cellargrade.operators import tiled_join
from cellargrade.operators.selection import get_latest_records
from cellargrade.plans import predictions, predictions_sql
from cellargrade.plans.inputs import read_fittable_training
from cellargrade.sources import stored
from cellargrade.sources.model_folder import load_model
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.samples import DelimitedFiles
from cellargrade.sources.stored import (
    BatchLog,
    BucketedTable,
    PartitionedLog,
    SnapshotTable,
)
from cellargrade.streaming import (
    deliveries,
    outcomes,
    readings,
    results_sql,
    retraining,
)
from cellargrade.streaming.feeds import stream_table
from tests import awkward_tables, brute_force, builders
from tests.builders import add_rows, day, make_reading, make_tasting
from tests.compare import assert_matches_sql


class SimulatedCrash(Exception):
    pass


@pytest.fixture(autouse=True)
def few_partitions(settings):
    settings({"spark.sql.shuffle.partitions": "2"})


@pytest.fixture
def stop_at(monkeypatch):
    """Return a function that fails a table's next commit, leaving its written rows uncommitted."""

    def inject_crash(table_name, skip=0):
        original_write = stored.write_document
        attempted_paths = []

        def write_or_crash(spark, path, document):
            if f"/{table_name}/" in path:
                attempted_paths.append(path)
                if len(attempted_paths) == skip + 1:
                    raise SimulatedCrash
            original_write(spark, path, document)

        monkeypatch.setattr(stored, "write_document", write_or_crash)

    return inject_crash


def delete_last_commit(folder):
    """Delete the last checkpoint commit to simulate a crash between a batch's write and commit."""
    commits_dir = folder / "checkpoint" / "commits"
    last_batch_id = max(
        int(path.name) for path in commits_dir.iterdir() if path.name.isdigit()
    )
    for name in (str(last_batch_id), f".{last_batch_id}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def split_rows(rows, n_parts, seed):
    rows = random.Random(seed).sample(rows, len(rows))
    return [rows[part::n_parts] for part in range(n_parts)]


@pytest.fixture
def feeds(tmp_path):
    """Return a tables folder with only models and a function that appends a third of each feed."""
    tables = tmp_path / "tables"
    add_rows(tables, "saved_models", awkward_tables.make_models())
    batches_by_table = {
        "incoming_samples": split_rows(awkward_tables.make_readings(), 3, seed=1),
        "tastings": split_rows(awkward_tables.make_tastings(), 3, seed=2),
    }

    def append_batch():
        for name, remaining in batches_by_table.items():
            add_rows(tables, name, remaining.pop())

    return str(tables), append_batch


def test_snapshot_changes_only_on_commit(spark, tmp_path, stop_at):
    table = SnapshotTable(spark, str(tmp_path / "totals"), "id bigint")
    assert (table.read().count(), table.progress()) == (0, None)
    table.replace(spark.range(3), progress="first")
    stop_at("totals")
    with pytest.raises(SimulatedCrash):
        table.replace(spark.range(50), progress="second")
    assert (table.read().count(), table.progress()) == (3, "first")
    for _ in range(2):
        table.replace(table.read().union(table.read()))
    assert table.read().count() == 12


def test_snapshot_cleanup_preserves_preexisting_files(spark, tmp_path):
    (tmp_path / "notes.txt").touch()
    SnapshotTable(spark, str(tmp_path), "id bigint").replace(spark.range(1))
    preexisting = set(tmp_path.rglob("*"))
    table = SnapshotTable(spark, str(tmp_path), "id bigint")
    for size in range(2, 6):
        table.replace(spark.range(size))
    assert table.read().count() == 5
    assert (
        preexisting <= set(tmp_path.rglob("*"))
        and len(list(tmp_path.glob("version-*"))) == 3
    )


def test_partitioned_log_hides_uncommitted_writes(spark, tmp_path, stop_at):
    log = PartitionedLog(spark, str(tmp_path / "events"), "id bigint, part int", "part")
    df = spark.range(6).withColumn("part", F.expr("int(id % 3)"))
    for batch_id in range(2):
        stop_at("events", skip=1)
        with pytest.raises(SimulatedCrash):
            log.append(df, batch_id)
        assert log.read([0, 1, 2], F.lit(True)).count() == 6 * batch_id
        for _ in range(2):
            log.append(df, batch_id)
    assert sorted(log.read([1, 7], F.col("batch") == 1).collect()) == [(1, 1), (4, 1)]
    assert log.read([0, 1, 2], F.lit(True)).count() == 12


def test_batch_log_is_idempotent_and_rejects_out_of_order_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), "id bigint")
    for batch_id, size in [(0, 1), (1, 10), (1, 99), (2, 100)]:
        log.append(spark.range(size), batch_id)
    assert [log.read().count(), log.read(1, 2).count(), log.read(end=0).count()] == [
        111,
        10,
        0,
    ]
    for batch_id in (0, 4):
        with pytest.raises(RuntimeError):
            log.append(spark.range(1), batch_id)


def test_merge_rewrites_only_affected_buckets(spark, tmp_path):
    table = BucketedTable(
        spark, str(tmp_path), "key int, version int", F.col("key") % 3
    )

    def merge(*rows):
        table.merge(
            create_small_df(spark, rows, table.schema),
            lambda df: get_latest_records(df, "key", ["version"]),
        )
        return {path for path in table.read().inputFiles() if "bucket=1" not in path}

    unaffected_files = merge((0, 1), (1, 1), (2, 1), (4, 5))
    assert merge((1, 2), (4, 2)) == merge((7, 1)) == merge() == unaffected_files
    assert sorted(table.read().collect()) == [(0, 1), (1, 2), (2, 1), (4, 5), (7, 1)]


def test_upsert_resumes_from_failed_batch(
    spark, awkward, tmp_path, stop_at, monkeypatch
):
    monkeypatch.setattr(predictions, "IDS_PER_RUN", 200)
    stop_at("latest", skip=2)
    with pytest.raises(SimulatedCrash):
        predictions.upsert_latest_predictions(
            spark, awkward, str(tmp_path), n_batches=4
        )

    calls = []
    original_merge = predictions.merge_readings
    monkeypatch.setattr(
        predictions, "merge_readings", lambda *args: calls.append(original_merge(*args))
    )
    result = predictions.upsert_latest_predictions(
        spark, awkward, str(tmp_path), n_batches=4
    )
    assert len(calls) == 2
    assert_matches_sql(result, predictions_sql.LATEST_PREDICTIONS, awkward)


def test_upsert_is_idempotent_and_order_independent(spark, feeds, tmp_path):
    tables, append_batch = feeds
    for _ in range(3):
        append_batch()
        result = predictions.upsert_latest_predictions(
            spark, tables, str(tmp_path), n_batches=1
        )
        assert_matches_sql(result, predictions_sql.LATEST_PREDICTIONS, tables)


def test_rerun_with_newer_model_replaces_all_predictions(spark, feeds, tmp_path):
    tables, append_batch = feeds
    append_batch()
    predictions.upsert_latest_predictions(spark, tables, str(tmp_path), n_batches=1)
    add_rows(
        tables,
        "saved_models",
        [builders.make_registry_row(builders.model(2**34, seed=9))],
    )
    result = predictions.upsert_latest_predictions(
        spark, tables, str(tmp_path), n_batches=1
    )
    assert_matches_sql(result, predictions_sql.LATEST_PREDICTIONS, tables)


@pytest.mark.parametrize(
    "job, expected",
    [
        (readings.stream_score_readings, results_sql.SCORED_READINGS),
        (
            readings.stream_daily_prediction_mix,
            results_sql.DAILY_PREDICTION_DISTRIBUTION,
        ),
        (outcomes.stream_match_tastings, results_sql.READINGS_WITH_TASTINGS),
    ],
    ids=["predictions", "daily mix", "pairs"],
)
def test_stream_matches_sql_after_new_and_replayed_batches(
    spark, feeds, tmp_path, job, expected
):
    tables, append_batch = feeds
    for _ in range(3):
        append_batch()
        assert_matches_sql(job(spark, tables, str(tmp_path)), expected, tables)
        delete_last_commit(tmp_path)
    assert_matches_sql(job(spark, tables, str(tmp_path)), expected, tables)


@pytest.mark.parametrize("rows_per_band", [2000, 2])
def test_matching_recovers_from_crash(
    spark, feeds, tmp_path, stop_at, monkeypatch, rows_per_band
):
    monkeypatch.setattr(tiled_join, "ROWS_PER_BAND", rows_per_band)
    tables, append_batch = feeds
    for _ in range(3):
        append_batch()
    streams = [
        stream_table(spark, tables, name, 1)
        for name in ("incoming_samples", "tastings")
    ]
    stop_at("pairs", skip=1)
    query = outcomes.start_matching(
        *streams, load_current_model(spark, tables), str(tmp_path)
    )
    with pytest.raises(StreamingQueryException):
        query.awaitTermination()
    result = outcomes.stream_match_tastings(spark, tables, str(tmp_path))
    assert_matches_sql(result, results_sql.READINGS_WITH_TASTINGS, tables)


def test_stream_reads_late_file_with_old_modification_time(spark, feeds, tmp_path):
    tables, append_batch = feeds
    append_batch()
    readings.stream_score_readings(spark, tables, str(tmp_path))
    folder = tmp_path / "tables" / "incoming_samples.parquet"
    processed_files = set(folder.iterdir())
    append_batch()
    for path in set(folder.iterdir()) - processed_files:
        os.utime(path, (1e9, 1e9))
    result = readings.stream_score_readings(spark, tables, str(tmp_path))
    assert_matches_sql(result, results_sql.SCORED_READINGS, tables)


def test_stream_uses_rocksdb_state_store_without_changing_session_conf(
    spark, small, tmp_path
):
    original_conf = spark.conf.getAll
    readings.stream_score_readings(spark, small, str(tmp_path))
    assert (
        "RocksDBStateStoreProvider"
        in (tmp_path / "checkpoint" / "offsets" / "0").read_text()
    )
    assert spark.conf.getAll == original_conf


def test_stream_table_raises_for_missing_table(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        stream_table(spark, str(tmp_path), "tastings")


def make_out_of_order_files():
    """Return six files spanning three dates, with out-of-order delivery times."""
    days = [9.99, 2.0, 9.0, 5.5, 2.5, 5.0]
    return [
        (n, day(offset), builders.make_measurements(20 + n, seed=n))
        for n, offset in enumerate(days)
    ]


def archive_file(tables, file_id, delivered_at, rows):
    lines = ["", "header", *map(builders.line, rows)]
    file_row, line_rows = builders.make_archived_file(
        file_id, lines, delivered=delivered_at
    )
    add_rows(tables, "sample_lines", line_rows)
    add_rows(tables, "sample_files", [file_row])


@pytest.mark.parametrize("table", ["counts", "metrics"])
def test_archived_file_evaluation_recovers_from_crash(
    spark, feeds, tmp_path, stop_at, table
):
    tables = feeds[0]
    files = make_out_of_order_files()
    for file in files[:3]:
        archive_file(tables, *file)
    deliveries.stream_evaluate_files(spark, tables, str(tmp_path))

    for file in files[3:]:
        archive_file(tables, *file)
    stop_at(table)
    with pytest.raises(StreamingQueryException):
        deliveries.stream_evaluate_files(spark, tables, str(tmp_path))
    result = deliveries.stream_evaluate_files(spark, tables, str(tmp_path))
    assert_matches_sql(result, results_sql.DAILY_AND_RUNNING_F1, tables)


def test_landing_folder_evaluation_does_not_reprocess_files(spark, feeds, tmp_path):
    tables = feeds[0]
    landing = DelimitedFiles(str(tmp_path / "landing"))
    model = load_current_model(spark, tables)
    for files in (make_out_of_order_files()[:3], make_out_of_order_files()[3:]):
        paths = []
        for file_id, delivered_at, rows in files:
            archive_file(tables, file_id, delivered_at, rows)
            paths.append(
                builders.write_file(tmp_path / "landing" / f"{file_id}.csv", rows)
            )
            os.utime(
                paths[-1], (delivered_at.replace(tzinfo=timezone.utc).timestamp(),) * 2
            )
        deliveries.start_folder_evaluation(
            spark, landing, model, str(tmp_path), None, 2
        ).awaitTermination()
        result = deliveries.metrics_table(spark, str(tmp_path)).read()
        assert_matches_sql(result, results_sql.DAILY_AND_RUNNING_F1, tables)
        for path in paths:
            os.truncate(path, 0)


def make_labeled_readings(first_id, n):
    """Return `n` readings and the matching tastings that hold their ground-truth labels."""
    rows = list(enumerate(builders.make_measurements(n, seed=first_id), first_id))
    reading_rows = [{**make_reading(i, i, day(1)), **row} for i, row in rows]
    return reading_rows, [make_tasting(i, i, day(2), row["quality"]) for i, row in rows]


def test_live_scoring_switches_to_each_retrained_model(spark, tmp_path):
    baseline = Model(WINE.features, [0, 1, 0], [[0] * 11] * 3, model_id=40)
    initial_rows = builders.make_labelled_samples(30)
    tables = tmp_path / "tables"
    add_rows(tables, "training_samples", initial_rows)
    add_rows(tables, "saved_models", [builders.make_registry_row(baseline)])
    for name in ("incoming_samples", "tastings"):
        (tables / f"{name}.parquet").mkdir()

    deployment = retraining.ModelDeployment(spark, str(tmp_path / "live"), baseline)
    interval = "50 milliseconds"
    scoring_query = deployment.start_scoring(
        stream_table(spark, str(tables), "incoming_samples"), interval
    )
    tastings_df = stream_table(spark, str(tables), "tastings")
    refit_query = deployment.start_refitting(
        tastings_df, read_fittable_training(spark, str(tables)), interval
    )
    batches = [make_labeled_readings(first_id, 100) for first_id in (1000, 2000, 3000)]
    try:
        for reading_rows, tasting_rows in batches[:2]:
            add_rows(tables, "incoming_samples", reading_rows + batches[0][0][:5])
            scoring_query.processAllAvailable()
            add_rows(tables, "tastings", tasting_rows)
            refit_query.processAllAvailable()
    finally:
        scoring_query.stop()
        refit_query.stop()

    # Simulate both queries crashing just before their last commit, then resume as a scheduled run.
    for query_name in ("scoring", "refitting"):
        delete_last_commit(tmp_path / "live" / query_name)
    add_rows(tables, "incoming_samples", batches[2][0])
    scored = retraining.stream_retrain_and_swap(
        spark, str(tables), deployment.folder
    ).collect()

    assert (
        len(scored) == 300
        and load_model(spark, deployment.deployed_path).model_id == 42
    )
    scored_by_id = {row.reading_id: row for row in scored}
    train_rows = initial_rows
    for model_id, (reading_rows, _) in enumerate(batches, 40):
        model = load_model(spark, f"{deployment.folder}/models/{model_id}")
        expected = brute_force.predictions(
            model, brute_force.to_arrays(reading_rows)[0]
        )
        actual = [scored_by_id[row["reading_id"]][2:4] for row in reading_rows]
        assert actual == [(model_id, prediction) for prediction in expected]
        if model_id > 40:
            loss = brute_force.objective(train_rows, model.intercepts, model.weights)
            assert loss == pytest.approx(
                brute_force.Optimum(train_rows).objective, abs=1e-5
            )
        train_rows = train_rows + reading_rows
