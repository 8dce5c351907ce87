"""Data profiling reports, each computed in a single aggregation pass over the input."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.errors import EmptyInputError
from cellargrade.frames import create_small_df, join_lookup
from cellargrade.functions import sql
from cellargrade.functions.validity import (
    all_finite,
    all_present,
    is_valid_label,
    is_missing_sql,
)
from cellargrade.layout import LABEL, WINE, Layout
from cellargrade.workspace import checkpoint


def unpivot_features(
    df: DataFrame, features: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per finite feature value, with ``keep``, ``feature_no`` and ``value``."""
    stack_args = ", ".join(
        f"{idx}, {sql.name(feature)}" for idx, feature in enumerate(features)
    )
    stack_expr = F.expr(f"stack({len(features)}, {stack_args}) AS (feature_no, value)")
    return df.select(*keep, stack_expr).filter(all_finite(["value"]))


def feature_name(features: Sequence[str]) -> Column:
    """Return a column that maps ``feature_no`` to the feature name."""
    return F.get(F.lit(list(features)), F.col("feature_no")).alias("feature")


def schema_report(
    samples_df: DataFrame, datasets_df: DataFrame, layout: Layout = WINE
) -> DataFrame:
    """Report each declared column's type and missing and infinite counts per listed ``dataset``."""
    agg_exprs = ["count(*) AS n_rows"]
    column_stats = []
    for idx, (column, display_name) in enumerate(
        zip(layout.columns, (*layout.feature_headers, LABEL))
    ):
        agg_exprs.append(f"count_if({is_missing_sql(column)}) AS missing_{idx}")
        agg_exprs.append(
            f"count_if(abs({sql.name(column)}) = double('Infinity')) AS infinite_{idx}"
        )
        field = samples_df.schema[column]
        column_stats.append(
            F.struct(
                F.lit(idx).alias("field_no"),
                F.lit(display_name).alias("column_name"),
                F.lit(field.dataType.simpleString()).alias("data_type"),
                F.lit(field.nullable).alias("nullable"),
                F.expr("coalesce(n_rows, 0) AS n_rows"),
                F.expr(f"coalesce(missing_{idx}, 0) AS n_missing"),
                F.expr(f"coalesce(infinite_{idx}, 0) AS n_infinite"),
            )
        )
    totals_df = samples_df.groupBy("dataset").agg(*map(F.expr, agg_exprs))
    report_df = (
        datasets_df.select("dataset").distinct().join(totals_df, "dataset", "left")
    )
    return report_df.select("dataset", F.inline(F.array(*column_stats)))


def count_rows(
    samples_df: DataFrame, groups_df: DataFrame, key: str, layout: Layout = WINE
) -> DataFrame:
    """Add ``data_rows`` and ``complete_rows`` to ``groups_df``, which has one row per ``key``."""
    counts_df = samples_df.groupBy(key).agg(
        F.count("*").alias("data_rows"),
        F.count_if(all_present(layout.columns)).alias("complete_rows"),
    )
    return groups_df.join(counts_df, key, "left").fillna(
        0, ["data_rows", "complete_rows"]
    )


def check_file_completeness(
    samples_df: DataFrame, files_df: DataFrame, layout: Layout = WINE
) -> DataFrame:
    """Check that each file has at least one complete row.

    The result includes the file's row counts and the total number of complete rows in its dataset.
    """
    counts_df = checkpoint(
        count_rows(samples_df, files_df.select("file_id", "dataset"), "file_id", layout)
    )
    totals_df = counts_df.groupBy("dataset").agg(
        F.sum("complete_rows").alias("dataset_rows")
    )
    checked_df = counts_df.withColumn("passed", F.col("complete_rows") > 0)
    return join_lookup(checked_df, totals_df, "dataset").select(
        *checked_df.columns, "dataset_rows"
    )


def label_histogram(complete_df: DataFrame, layout: Layout = WINE) -> DataFrame:
    """Count rows per label, flagging empty classes and invalid labels.

    Training includes the empty classes in the model and rejects the invalid labels.
    """
    is_valid = is_valid_label(LABEL, layout.n_classes)
    # Checkpoint rather than collect, since the number of invalid labels is unbounded.
    counts_df = checkpoint(
        complete_df.groupBy(LABEL).agg(
            F.count("*").alias("n_rows"),
            F.count_if(~all_finite(layout.features)).alias("n_infinite"),
        )
    )
    total_rows, observed_labels = counts_df.agg(
        F.sum("n_rows"), F.collect_set(F.when(is_valid, F.col(LABEL)))
    ).first()
    histogram_df = counts_df.withColumns(
        {
            "share": F.col("n_rows") / (total_rows or 1),
            "status": F.when(is_valid, "ok").otherwise("invalid"),
        }
    )
    missing_labels = set(map(float, range(int(max(observed_labels, default=0))))) - set(
        observed_labels
    )
    empty_class_rows = [(label, 0, 0, 0.0, "empty") for label in sorted(missing_labels)]
    return histogram_df.union(
        create_small_df(
            complete_df.sparkSession, empty_class_rows, histogram_df.schema.toDDL()
        )
    )


def feature_summary(
    df: DataFrame, features: Sequence[str] = WINE.features
) -> DataFrame:
    """Compute count, mean, sample standard deviation, range and label correlation per feature."""
    # Compute correlation manually because Spark's corr fails on a constant column in ANSI mode.
    stddev_product = F.stddev_samp("value") * F.stddev_samp(LABEL)
    summary_df = (
        unpivot_features(df, features, [LABEL])
        .groupBy("feature_no")
        .agg(
            F.count("*").alias("n_rows"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("std_dev"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.try_divide(F.covar_samp("value", LABEL), stddev_product).alias(
                "label_corr"
            ),
        )
    )
    index_rows = [(idx,) for idx in range(len(features))]
    features_df = create_small_df(df.sparkSession, index_rows, "feature_no int")
    report_df = features_df.join(summary_df, "feature_no", "left").fillna(0, ["n_rows"])
    return report_df.select(feature_name(features), *summary_df.columns[1:])


def feature_means(
    df: DataFrame, features: Sequence[str] = WINE.features
) -> dict[str, float]:
    """Return the mean of each feature over the rows where all features are finite.

    Raises ``EmptyInputError`` if there are no such rows.
    """
    means_df = df.filter(all_finite(features)).selectExpr(
        *[f"avg({sql.name(f)})" for f in features]
    )
    means = means_df.first()
    if means[0] is None:
        raise EmptyInputError("No row has finite values for all features")
    return dict(zip(features, means))
