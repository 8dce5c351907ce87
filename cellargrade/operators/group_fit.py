"""Train one classifier per group, scaling to many small groups or a few very large ones.

Groups are split by row count. Each small group is fitted in a single task. Large groups are
fitted together in shared distributed passes, without shuffling their rows.
"""

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from cellargrade import frames
from cellargrade.layout import LABEL, WINE, Layout
from cellargrade.model import MAX_ITER, REG_PARAM
from cellargrade.operators.blocks import as_block
from cellargrade.operators.joint_fit import FitSpec, training_set
from cellargrade.operators.newton import Moments, Search
from cellargrade.workspace import checkpoint

frames.register_pickle_by_value(__name__)

# Maximum group size for a single-task fit (about 10 MB), and maximum large groups per pass.
ROWS_IN_ONE_TASK = 100_000
GROUPS_PER_PASS = 512

_RESULT_SCHEMA = (
    "key bigint, fitted_rows bigint, classes array<int>, intercepts array<double>, "
    "weights array<array<double>>, objective double"
)


def _to_result_row(key: int, solver: Search) -> tuple:
    model_params = solver.classes, solver.intercepts.tolist(), solver.weights.tolist()
    return key, solver.moments.n_rows, *model_params, solver.objective


def _fit_small_groups(
    df: DataFrame, layout: Layout, reg_param: float, max_iter: int
) -> DataFrame:
    schema = to_arrow_schema(StructType.fromDDL(_RESULT_SCHEMA))
    n_classes = layout.n_classes

    def fit_group(key: tuple, group: pa.Table) -> pa.Table:
        block = as_block(group.drop_columns("key"))
        solver = Search(Moments.of(block, n_classes), reg_param, max_iter)
        while not solver.done:
            solver.advance(solver.trial.sums(block))
        return pa.table(
            [[value] for value in _to_result_row(key[0].as_py(), solver)], schema=schema
        )

    return df.groupBy("key").applyInArrow(fit_group, _RESULT_SCHEMA)


def _fit_large_groups(
    df: DataFrame, keys: list[int], layout: Layout, reg_param: float, max_iter: int
):
    groups_df = df.where(F.col("key").isin(keys))
    with training_set(
        groups_df, layout.features, layout.n_classes, F.col("key"), len(keys)
    ) as dataset:
        solvers = dataset.fit(
            {key: FitSpec([key], reg_param) for key in keys}, max_iter
        )
    results = [_to_result_row(key, solver) for key, solver in solvers.items()]
    return frames.create_small_df(df.sparkSession, results, _RESULT_SCHEMA)


def _paginate_keys(keys_df: DataFrame) -> Iterator[list[int]]:
    remaining_df = keys_df
    while page := [
        row.key for row in remaining_df.orderBy("key").take(GROUPS_PER_PASS)
    ]:
        yield page
        remaining_df = keys_df.where(F.col("key") > page[-1])


def fit_per_group(
    df: DataFrame,
    group: str,
    layout: Layout = WINE,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
) -> DataFrame:
    """Fit one model per non-null value of the integer column ``group``, on valid training rows.

    Each model covers the ``classes`` present in its group. Single-class groups are omitted.
    """
    df = df.where(F.col(group).isNotNull())
    df = df.select(F.col(group).cast("bigint").alias("key"), *layout.features, LABEL)
    group_sizes = df.groupBy("key").count()
    large_keys = checkpoint(
        group_sizes.where(F.col("count") > ROWS_IN_ONE_TASK).select("key")
    )

    model_dfs, n_large_groups = [], 0
    for keys in _paginate_keys(large_keys):
        model_dfs.append(_fit_large_groups(df, keys, layout, reg_param, max_iter))
        n_large_groups += len(keys)
    if n_large_groups:
        excluded_keys = (
            F.broadcast(large_keys)
            if n_large_groups <= frames.BROADCAST_ROWS
            else large_keys
        )
        df = df.join(excluded_keys, "key", "left_anti")
    models = reduce(
        DataFrame.union, model_dfs, _fit_small_groups(df, layout, reg_param, max_iter)
    )
    return models.where(F.size("classes") > 1).withColumnRenamed("key", group)
