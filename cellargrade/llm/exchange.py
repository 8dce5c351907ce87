"""Group large numbers of small records, such as one per word, by shuffling them in binary blocks."""

import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, SparkSession

from cellargrade.llm.rows import get_shuffle_partitions
from cellargrade.llm.words import mix64

BLOCK_SCHEMA = "bucket long, block binary"
RECORDS_PER_BUCKET = 1 << 20
MIN_RECORDS_PER_BUCKET = 1 << 16
FAN_OUT = 2048

Combiner = Callable[[np.ndarray], np.ndarray]


@dataclass(frozen=True)
class Exchange:
    """Hash-partitions NumPy records into buckets, using the first field as the key.

    One Spark row per record would take several times the record's size. Instead, each row packs a
    chunk's records for one bucket, byte-transposed so that unused high bytes compress well. A chunk
    is split into at most ``fan_out`` blocks; more buckets require an additional shuffle.
    """

    record: np.dtype
    buckets: int
    fan_out: int

    @classmethod
    def sized(cls, spark: SparkSession, record: np.dtype, n_records: int) -> "Exchange":
        """Create an exchange sized to fit task memory and, given enough data, use the full cluster."""
        min_buckets = math.ceil(n_records / RECORDS_PER_BUCKET)
        parallelism = min(
            2 * get_shuffle_partitions(spark),
            FAN_OUT,
            n_records // MIN_RECORDS_PER_BUCKET,
        )
        return cls(record, max(min_buckets, parallelism, 1), FAN_OUT)

    def records(self, *fields: np.ndarray) -> np.ndarray:
        records = np.empty(len(fields[0]), self.record)
        for name, values in zip(self.record.names, fields, strict=True):
            records[name] = values
        return records

    def pack(self, records: np.ndarray, stride: int | None = None) -> pa.RecordBatch:
        """Serialize records into ``BLOCK_SCHEMA`` rows.

        Before the final shuffle, each block covers ``stride`` consecutive buckets.
        """
        stride = stride or self._strides()[0]
        buckets = (mix64(records[self.record.names[0]]) % self.buckets).astype(
            np.int64
        ) // stride
        order = np.argsort(
            buckets.astype(np.min_scalar_type(self.buckets)), kind="stable"
        )
        buckets = buckets[order]
        record_bytes = (
            records.take(order).view(np.uint8).reshape(-1, self.record.itemsize)
        )
        bucket_starts = np.flatnonzero(np.diff(buckets, prepend=-1))
        blocks = [
            block.T.tobytes() for block in np.split(record_bytes, bucket_starts)[1:]
        ]
        return pa.record_batch(
            {"bucket": buckets[bucket_starts], "block": pa.array(blocks, pa.binary())}
        )

    def unpack(self, blocks: pa.Table | pa.RecordBatch) -> np.ndarray:
        record_size = self.record.itemsize
        raw_blocks = blocks["block"].to_pylist()
        byte_planes = [
            np.frombuffer(block, np.uint8).reshape(record_size, -1)
            for block in raw_blocks
        ]
        record_bytes = np.empty(
            (sum(plane.shape[1] for plane in byte_planes), record_size), np.uint8
        )
        if byte_planes:
            np.concatenate([plane.T for plane in byte_planes], out=record_bytes)
        return record_bytes.reshape(-1).view(self.record)

    def grouped(self, blocks: DataFrame, combine: Combiner = np.asarray) -> GroupedData:
        """Shuffle packed blocks and group them by bucket.

        Between shuffles, ``combine`` may pre-aggregate a batch's records by key. Blocks are sorted
        first so that a retried task sees the same batches.
        """
        for stride in self._strides()[1:]:
            rebalanced = blocks.hint("rebalance", "bucket").sortWithinPartitions(
                "bucket", "block"
            )
            blocks = rebalanced.mapInArrow(
                partial(self._repack, stride, combine), BLOCK_SCHEMA
            )
        return blocks.groupBy("bucket")

    def _strides(self) -> list[int]:
        strides = [1]
        while strides[0] * self.fan_out < self.buckets:
            strides.insert(0, strides[0] * self.fan_out)
        return strides

    def _repack(
        self, stride: int, combine: Combiner, batches: Iterable[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield self.pack(combine(self.unpack(batch)), stride)
