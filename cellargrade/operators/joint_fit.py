"""Fit multiple models in shared passes over one cached copy of the training data.

Each row belongs to a numbered segment, such as a fold, quarter or lab, and each model trains on a
set of segments. Rows are never shuffled, so segment skew has no effect. Tasks return only
fixed-size partial sums per model, which are merged by a tree aggregation as deep as needed.
"""

import operator
from collections import defaultdict
from collections.abc import (
    Callable,
    Collection,
    Hashable,
    Iterable,
    Iterator,
    Mapping,
    Sequence,
)
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.frames import cached, register_pickle_by_value
from cellargrade.functions import sql
from cellargrade.layout import LABEL, WINE, Layout
from cellargrade.model import MAX_ITER, REG_PARAM, Model
from cellargrade.operators.blocks import (
    model_to_arrays,
    as_block,
    weighted_f1_from_confusion,
    shifted_margins,
)
from cellargrade.operators.cleaning import require_min_rows
from cellargrade.operators.newton import TOLERANCE, Moments, Search, TrialParameters
from cellargrade.workspace import preferred_settings

register_pickle_by_value(__name__)

# Number of rows a task buffers and sorts by segment at a time. This also bounds the block size.
ROWS_PER_BUFFER = 100_000

# Flush packed rows to the JVM about 250 MB at a time, so most partitions consume all their input
# first. Heavy traffic in both directions at once can stall a worker's loopback socket.
BUFFERS_PER_FLUSH = 25

# Maximum number of partial sums collected to the driver, and merged by one task, respectively.
COLLECTED_SUMS = 4096
MERGE_FAN_IN = 256

# By default Spark groups blocks into 64 MB batches, and copying those makes a pass a third slower.
_SMALL_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "4m"}

_BLOCKS_SCHEMA = "segment bigint, block binary"
_PARTIAL_SUMS_SCHEMA = "key bigint, source bigint, total binary"


@dataclass(frozen=True)
class FitSpec:
    """Settings for one fit: segments (all by default), regularisation and optional warm start."""

    segments: Collection[int] | None = None
    reg_param: float = REG_PARAM
    start: Model | None = None


def _buffer_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.num_rows for buffered in buffer) >= ROWS_PER_BUFFER:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _pack_blocks_by_segment(table: pa.Table) -> pa.RecordBatch:
    table = table.sort_by("segment")
    segments, offsets = np.unique(table["segment"].to_numpy(), return_index=True)
    blocks = np.split(as_block(table.drop_columns("segment")), offsets[1:], axis=1)
    return pa.record_batch(
        {"segment": segments, "block": [block.tobytes() for block in blocks]}
    )


def _pack(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    packed_batches = map(_pack_blocks_by_segment, _buffer_batches(batches))
    while pending_batches := list(islice(packed_batches, BUFFERS_PER_FLUSH)):
        yield from pending_batches


def _serialize_partial_sums(
    totals: Mapping[int, np.ndarray], source: int
) -> pa.RecordBatch:
    return pa.record_batch(
        {
            "key": list(totals),
            "source": [source] * len(totals),
            "total": [total.tobytes() for total in totals.values()],
        }
    )


def _merge_partial_sums(partials: pa.Table, add: Callable) -> dict[int, np.ndarray]:
    """Merge partial sums by key, in a fixed order so that results are bitwise reproducible."""
    partials_by_key = defaultdict(list)
    for row in partials.sort_by("source").to_pylist():
        partials_by_key[row["key"]].append(np.frombuffer(row["total"]))
    return {key: reduce(add, values) for key, values in partials_by_key.items()}


class TrainingSet:
    """Training rows packed into cached numeric blocks. Create one with ``training_set``."""

    def __init__(
        self,
        blocks: DataFrame,
        features: Sequence[str],
        n_classes: int,
        n_segments: int,
    ):
        self.features = tuple(features)
        self.n_classes = n_classes
        self._blocks = blocks
        self._partitions = blocks.rdd.getNumPartitions()

        unpack = partial(Moments.from_vector, n_features=len(features))
        moment_vectors = self._sum_blocks(
            lambda segment, block: [
                (segment, Moments.of(block, n_classes).to_vector())
            ],
            n_segments,
            add=lambda left, right: (unpack(left) + unpack(right)).to_vector(),
        )
        self.moments = {
            segment: unpack(vector) for segment, vector in moment_vectors.items()
        }

    def _sum_blocks(
        self, map_block: Callable, n_keys: int, add=np.add
    ) -> dict[int, np.ndarray]:
        """Sum the float vectors emitted by ``map_block(segment, block)`` by key, in one pass."""
        n_columns = len(self.features) + 1

        def sum_partition(batches):
            totals = {}
            for batch in batches:
                for segment, packed_block in zip(
                    batch["segment"].to_pylist(), batch["block"]
                ):
                    block = np.frombuffer(packed_block.as_buffer()).reshape(
                        n_columns, -1
                    )
                    for key, value in map_block(segment, block):
                        totals[key] = (
                            add(totals[key], value) if key in totals else value
                        )
            if totals:
                yield _serialize_partial_sums(totals, TaskContext.get().partitionId())

        def merge_group(group_key: tuple, partials: pa.Table) -> pa.Table:
            return pa.table(
                _serialize_partial_sums(
                    _merge_partial_sums(partials, add), source=group_key[1].as_py()
                )
            )

        partials_df = self._blocks.mapInArrow(sum_partition, _PARTIAL_SUMS_SCHEMA)
        n_sources = self._partitions
        while n_sources > 1 and n_sources * n_keys > COLLECTED_SUMS:
            merge_bucket = F.expr(f"source div {MERGE_FAN_IN}").alias("merger")
            partials_df = partials_df.groupBy("key", merge_bucket).applyInArrow(
                merge_group, _PARTIAL_SUMS_SCHEMA
            )
            n_sources = -(-n_sources // MERGE_FAN_IN)
        return _merge_partial_sums(partials_df.toArrow(), add)

    def _evaluate(
        self, trials: Sequence[tuple[Collection[int], TrialParameters]]
    ) -> dict[int, np.ndarray]:
        def evaluate_block(segment, block):
            for index, (segments, trial) in enumerate(trials):
                if segment in segments:
                    yield index, trial.sums(block)

        return self._sum_blocks(evaluate_block, len(trials))

    def _segments(self, segments: Collection[int] | None) -> frozenset[int]:
        return frozenset(
            self.moments if segments is None else self.moments.keys() & set(segments)
        )

    def _pooled(self, segments: Collection[int]) -> Moments:
        return reduce(
            operator.add, (self.moments[segment] for segment in sorted(segments))
        )

    def n_rows(self, segments: Collection[int] | None = None) -> int:
        """Return the row count of the given segments (all by default)."""
        return sum(self.moments[segment].n_rows for segment in self._segments(segments))

    def objective(self, model: Model, reg_param: float = REG_PARAM) -> float:
        """Compute the regularised objective of ``model`` over all rows."""
        moments, (intercepts, weights) = self._pooled(self.moments), model_to_arrays(
            model, self.features
        )
        identity_scaling = np.zeros(len(self.features)), np.ones(len(self.features))
        trial = TrialParameters(
            list(range(model.n_classes)), *identity_scaling, np.c_[weights, intercepts]
        )
        loss = self._evaluate([(self._segments(None), trial)])[0][0] / moments.n_rows
        return float(loss + reg_param / 2 * np.square(weights * moments.std_dev).sum())

    def f1_per_segment(self, models: Mapping[int, Model]) -> dict[int, float]:
        """Compute each model's weighted F1 on the segment it is keyed by."""
        model_params = {
            segment: model_to_arrays(model, self.features)
            for segment, model in models.items()
        }
        n_classes = max(
            [self.n_classes, *(model.n_classes for model in models.values())]
        )

        def compute_confusion_counts(segment, block):
            if segment in model_params:
                predictions = shifted_margins(
                    block[:-1], *model_params[segment]
                ).argmax(axis=0)
                cell_indices = block[-1].astype(int) * n_classes + predictions
                yield segment, np.bincount(
                    cell_indices, minlength=n_classes * n_classes
                ).astype(float)

        counts = self._sum_blocks(compute_confusion_counts, len(models))
        return {
            key: float(weighted_f1_from_confusion(n.reshape(n_classes, n_classes)))
            for key, n in counts.items()
        }

    def fit(
        self,
        specs: Mapping[Hashable, FitSpec],
        max_iter: int | None = MAX_ITER,
        tolerance: float = TOLERANCE,
        after_pass: Callable[[Mapping[Hashable, Search]], None] | None = None,
    ) -> dict[Hashable, Search]:
        """Fit every spec that has training rows. Each pass advances all unfinished solvers."""
        segments = {key: self._segments(spec.segments) for key, spec in specs.items()}
        solvers = {}
        for key, spec in specs.items():
            if segments[key]:
                moments = self._pooled(segments[key])
                warm_start = None
                if spec.start:
                    warm_start = spec.start.in_order(self.features).for_classes(
                        moments.classes
                    )
                solvers[key] = Search(
                    moments, spec.reg_param, max_iter, tolerance, warm_start
                )
        while active_keys := [
            key for key, solver in solvers.items() if not solver.done
        ]:
            sums = self._evaluate(
                [(segments[key], solvers[key].trial) for key in active_keys]
            )
            for index, key in enumerate(active_keys):
                solvers[key].advance(sums[index])
            if after_pass:
                after_pass(solvers)
        return solvers

    def model(self, solver: Search, n_classes: int | None = None) -> Model:
        """Return the best model the solver has found so far."""
        model_params = solver.classes, solver.intercepts, solver.weights
        return Model.of_classes(self.features, *model_params, n_classes)


@contextmanager
def training_set(
    rows: DataFrame,
    features: Sequence[str] = WINE.features,
    n_classes: int = WINE.n_classes,
    segment: Column | None = None,
    n_segments: int = 1,
) -> Iterator[TrainingSet]:
    """Scan rows with finite features and class labels once, and cache them for training.

    ``segment`` must never be null. ``n_segments`` is its maximum expected cardinality.
    """
    segment = F.lit(0) if segment is None else segment
    training_df = rows.select(
        *map(sql.name, features), LABEL, segment.cast("bigint").alias("segment")
    )
    with (
        preferred_settings(rows.sparkSession, _SMALL_ARROW_BATCH_CONF),
        cached(training_df.mapInArrow(_pack, _BLOCKS_SCHEMA)) as blocks,
    ):
        yield TrainingSet(blocks, features, n_classes, n_segments)


def fit_newton(
    rows: DataFrame,
    layout: Layout = WINE,
    reg_param: float = REG_PARAM,
    max_iter: int = MAX_ITER,
) -> tuple[Model, int]:
    """Fit one model on valid training rows and return it with the row count. Raise if empty."""
    with training_set(rows, layout.features, layout.n_classes) as dataset:
        require_min_rows({"rows to fit": dataset.n_rows()})
        solver = dataset.fit({"all": FitSpec(reg_param=reg_param)}, max_iter)["all"]
    return dataset.model(solver), dataset.n_rows()
