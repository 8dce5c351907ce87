"""Tests for the query plan properties that jobs need to scale to a large cluster."""

import re
from collections import Counter
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from cellargrade import frames, workspace
from cellargrade.operators import lines, tiled_join
from cellargrade.operators.selection import bottom_n_per_group
from cellargrade.plans import evaluation, ingest, monitoring, predictions, preparation
from tests.compare import assert_same_rows

# The JVM does not JIT-compile methods whose bytecode exceeds this many bytes.
JIT_LIMIT = 8000

SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
}


def get_executed_plan(df) -> str:
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def parametrize_jobs(*jobs):
    return pytest.mark.parametrize("job", jobs, ids=lambda job: job.__name__)


@parametrize_jobs(
    preparation.drop_incomplete,
    preparation.assemble_features,
    predictions.batch_score,
    predictions.prediction_project,
    predictions.prediction_drivers,
)
def test_row_level_jobs_avoid_shuffles_and_python_udfs(spark, small, job):
    plan = get_executed_plan(job(spark, small))
    assert not re.search("Exchange|Python|Arrow|Join", plan)
    assert "PushedFilters: [IsNotNull(" in plan


@parametrize_jobs(
    ingest.csv_scan,
    ingest.csv_scan_by_header,
    ingest.schema_report,
    predictions.batch_score,
    predictions.model_change_impact,
    predictions.backfill_model_in_force,
    predictions.least_confident_readings,
    evaluation.f1_by_file,
    evaluation.compare_saved_models,
    evaluation.permutation_importance,
    monitoring.feature_drift,
    monitoring.late_label_f1,
)
def test_jobs_use_equi_joins_and_codegen_stays_under_jit_limit(spark, small, job):
    result = job(spark, small)
    assert not re.search(
        "Cartesian|NestedLoop|BatchEvalPython", get_executed_plan(result)
    )
    stages = result._jdf.queryExecution().debug().codegenToSeq()
    assert (
        max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))
        < JIT_LIMIT
    )


def test_each_line_is_split_only_once(spark, small):
    assert get_executed_plan(evaluation.f1_by_file(spark, small)).count("split(") == 1


def test_scan_prunes_unused_columns(spark, small, settings):
    settings({"spark.sql.maxMetadataStringLength": "2000"})
    read_schema = re.search(
        "ReadSchema: (.*)", get_executed_plan(evaluation.weighted_f1(spark, small))
    )[1]
    assert "quality" in read_schema and not re.search(
        "sample_id|lab_id|measured_at", read_schema
    )


def test_skewed_file_is_distributed_across_partitions(spark, monkeypatch, settings):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    monkeypatch.setattr(lines, "LINES_PER_SLICE", 100)
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    lines_df = spark.range(20_000).selectExpr(
        "if(id < 18000, 0, id % 50) AS file_id",
        "id AS line_no",
        "string(id) AS line_text",
    )
    data_lines_df = lines.extract_data_lines(spark.range(50).toDF("file_id"), lines_df)
    sizes = [
        row["count"]
        for row in data_lines_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(sizes) == 20_000 - 50 and max(sizes) < 20_000 / 4


def test_large_lookup_uses_adaptive_skew_join(spark, monkeypatch, settings):
    monkeypatch.setattr(frames, "BROADCAST_ROWS", 1)
    settings(SKEW_JOIN_CONF)
    df = spark.range(30_000).selectExpr("if(id % 2 = 0, 0, id % 999) AS key", "id")
    joined_df = frames.join_lookup(df, df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(joined_df) and joined_df.count() == 30_000


@pytest.mark.parametrize("broadcast_rows", [1000, 0])
def test_join_with_hot_key_on_both_sides_is_correct_and_balanced(
    spark, monkeypatch, broadcast_rows
):
    monkeypatch.setattr(tiled_join, "ROWS_PER_BAND", 10)
    monkeypatch.setattr(tiled_join, "SAMPLED_PER_BAND", 5)
    monkeypatch.setattr(tiled_join, "MAX_BANDS", 15)
    monkeypatch.setattr(frames, "BROADCAST_ROWS", broadcast_rows)
    left = spark.range(600).selectExpr(
        "if(id % 3 = 0, 0, nullif(id % 40, 1)) AS key", "id AS a"
    )
    right = spark.range(300).selectExpr("if(id % 3 = 0, 0, id) AS key", "id AS b")

    joined_df = tiled_join.SkewJoinTiling(left, right, ["key"]).join(left, right)
    rows = joined_df.select(
        "key", "a", "b", F.spark_partition_id().alias("task")
    ).collect()
    assert_same_rows([row[:3] for row in rows], left.join(right, "key").collect())
    assert max(Counter(row.task for row in rows).values()) < len(rows) / 4


def test_bottom_n_applies_group_limit_before_shuffle(spark):
    df = spark.range(0, 9000, 1, 4).selectExpr(
        "0 AS lab", "if(id % 3 = 0, 0, id) AS id"
    )
    bottom_df = bottom_n_per_group(df, "lab", F.col("id"), "id", 3)
    assert re.search(
        r"WindowGroupLimit .*dense_rank.*, 3, Partial", get_executed_plan(bottom_df)
    )
    assert sorted(bottom_df.select("place", "id").collect()) == [(1, 0), (2, 1), (3, 2)]


def test_outputs_and_checkpoints_use_shared_folder(spark):
    shared_folder = spark.conf.get(workspace.CHECKPOINT_DIR_KEY)
    first, second = (workspace.resolve_job_folder(spark, "job") for _ in range(2))
    assert first != second and first.startswith(shared_folder)
    assert shared_folder in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_configured_shared_folder():
    def make_fake_session(master):
        dirs = [None]
        context = SimpleNamespace(
            master=master,
            getCheckpointDir=lambda: dirs[-1],
            setCheckpointDir=dirs.append,
        )
        return SimpleNamespace(sparkContext=context, conf={})

    for master in ("yarn", "local-cluster[2,1,1024]"):
        with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_DIR_KEY):
            workspace.get_shared_folder(make_fake_session(master))
    local_session = make_fake_session("local[2]")
    assert workspace.get_shared_folder(local_session) == workspace.get_shared_folder(
        local_session
    )
