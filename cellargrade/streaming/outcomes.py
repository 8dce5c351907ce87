"""Join streaming predictions to subsequent tasting grades.

Either side may be arbitrarily late, so a stream-stream join could never evict state, and would
send all rows of a frequently retested sample to one task. Instead, both feeds are logged to a
table, and each micro-batch is joined with the log partitions close to it in time. These are batch
joins, which spread the rows of a skewed sample across many tasks.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from cellargrade.frames import cached
from cellargrade.functions.dates import truncate_to_day
from cellargrade.layout import LABEL
from cellargrade.model import Model
from cellargrade.operators.cleaning import keep_finite, rename_label
from cellargrade.operators.scoring import predict
from cellargrade.operators.tiled_join import SkewJoinTiling
from cellargrade.sources.registry import load_current_model
from cellargrade.sources.stored import BatchLog, PartitionedLog
from cellargrade.streaming.feeds import start, stream_table
from cellargrade.workspace import resolve_job_folder

# A tasting matches a reading if it follows within this many days (both bounds inclusive).
MATCH_WINDOW_DAYS = 30

# `grade` is a reading's prediction or a tasting's label. Each `period` spans MATCH_WINDOW_DAYS.
_EVENTS_SCHEMA = "is_tasting boolean, id bigint, sample_id bigint, at timestamp_ntz, grade double, period int"
_DEDUP_KEYS = ["is_tasting", "id"]
_JOIN_KEYS = ["sample_id", "period"]
_PAIRS_SCHEMA = "reading_id bigint, tasting_id bigint, sample_id bigint, label double, prediction double"


def _to_events(
    df: DataFrame, is_tasting: bool, id_column: str, time_column: str, grade_column: str
) -> DataFrame:
    return df.filter(
        F.col("sample_id").isNotNull() & F.col(time_column).isNotNull()
    ).select(
        F.lit(is_tasting).alias("is_tasting"),
        F.col(id_column).alias("id"),
        "sample_id",
        F.col(time_column).alias("at"),
        F.col(grade_column).alias("grade"),
        F.floor(F.unix_date(truncate_to_day(time_column)) / MATCH_WINDOW_DAYS)
        .cast("int")
        .alias("period"),
    )


def _select_readings(events: DataFrame) -> DataFrame:
    return events.filter(~F.col("is_tasting")).select(
        *_JOIN_KEYS,
        F.col("id").alias("reading_id"),
        F.col("at").alias("measured_at"),
        F.col("grade").alias("prediction"),
    )


def _explode_tastings_by_period(events: DataFrame) -> DataFrame:
    """Emit each tasting for its own and the previous period, as either may hold its readings."""
    period = F.col("period")
    return events.filter("is_tasting").select(
        "sample_id",
        F.explode(F.array(period, period - 1)).alias("period"),
        F.col("id").alias("tasting_id"),
        F.col("at").alias("tasted_at"),
        F.col("grade").alias(LABEL),
    )


def find_new_pairs(new_events: DataFrame, prior_events: DataFrame) -> DataFrame:
    """Return the reading-tasting pairs with at least one side in ``new_events``.

    Including the period in the join key limits comparisons to rows that are close in time.
    """
    all_events = prior_events.union(new_events)
    tiling = SkewJoinTiling(
        _select_readings(all_events),
        _explode_tastings_by_period(all_events),
        _JOIN_KEYS,
    )
    new_reading_pairs = tiling.join(
        _select_readings(new_events), _explode_tastings_by_period(all_events)
    )
    prior_reading_pairs = tiling.join(
        _select_readings(prior_events), _explode_tastings_by_period(new_events)
    )
    window_end = F.col("measured_at") + F.expr(f"INTERVAL {MATCH_WINDOW_DAYS} DAYS")
    is_in_window = F.col("tasted_at").between(F.col("measured_at"), window_end)
    return new_reading_pairs.union(prior_reading_pairs).filter(is_in_window)


def pairs_table(spark: SparkSession, folder: str) -> BatchLog:
    """Return the table that ``start_matching`` appends to in ``folder``."""
    return BatchLog(spark, f"{folder}/pairs", _PAIRS_SCHEMA)


def start_matching(
    readings: DataFrame,
    tastings: DataFrame,
    model: Model,
    folder: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append each reading-tasting pair to ``<folder>/pairs`` once both sides have arrived."""
    spark = readings.sparkSession
    predictions = predict(keep_finite(readings, model.features), model)
    labels = keep_finite(rename_label(tastings), [LABEL])
    events = _to_events(
        predictions, False, "reading_id", "measured_at", "prediction"
    ).union(_to_events(labels, True, "tasting_id", "tasted_at", LABEL))
    event_log = PartitionedLog(spark, f"{folder}/events", _EVENTS_SCHEMA, "period")
    pair_log = pairs_table(spark, folder)

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            periods = {
                row.period for row in batch_df.select("period").distinct().collect()
            }
            candidate_periods = {
                period + offset for period in periods for offset in (-1, 0, 1)
            }
            prior_events = event_log.read(candidate_periods, F.col("batch") < batch_id)
            # Duplicates share a period, so these partitions are enough to deduplicate against.
            deduplicated_df = batch_df.dropDuplicates(_DEDUP_KEYS).join(
                prior_events, _DEDUP_KEYS, "left_anti"
            )
            event_log.append(deduplicated_df, batch_id)

        new_events = event_log.read(periods, F.col("batch") == batch_id)
        pair_log.append(find_new_pairs(new_events, prior_events), batch_id)

    return start(
        spark, events.writeStream.foreachBatch(match_batch), folder, trigger_interval
    )


def stream_match_tastings(
    spark: SparkSession, tables_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Match predictions to tastings in the following 30 days and return all pairs so far."""
    folder = resolve_job_folder(spark, "stream-match", work_dir)
    streams = [
        stream_table(spark, tables_dir, name)
        for name in ("incoming_samples", "tastings")
    ]
    start_matching(
        *streams, load_current_model(spark, tables_dir), folder
    ).awaitTermination()
    return pairs_table(spark, folder).read()
