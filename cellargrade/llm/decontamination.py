"""Detect and remove benchmark contamination in training text.

The benchmark's word n-grams are indexed by hash and broadcast, so document n-grams can be looked up
without a shuffle. Matches are verified against the actual words to rule out hash collisions. A
benchmark too large to broadcast is partitioned, with one scan of the documents per partition.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import (
    broadcast,
    stored,
    temp_column_name,
    with_struct_fields,
    join_as_struct,
)
from cellargrade.llm.spans import (
    SPANS_TYPE,
    remove_word_spans,
    flatten_spans,
    merge_spans,
)
from cellargrade.llm.words import ALPHANUMERIC, Words, chunk_slices, window_hashes

WINDOW_WORDS = 10
# Maximum benchmark text per broadcast, excluding its longest item. The index is ten times larger.
BROADCAST_BYTES = 8 << 20

_HITS_SCHEMA = f"n_words long, n_hit long, hits {SPANS_TYPE}, item_ids array<string>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each row with its overlap with the ``benchmark`` items (``item_id``, ``text``).

    Words are runs of digits, ASCII letters and non-ASCII characters, with A-Z lowercased. A window
    is ``window_words`` consecutive words of an item, or the entire item if it is shorter. Adds the
    columns ``n_words``, ``n_hit`` (number of words covered by a matching window), ``hits`` (matched
    spans, as word positions) and ``item_ids`` (distinct and sorted, as strings).

    Null or empty text has no words in either input. Items with the same id count as one, and an
    item with a null id can match but is not listed. An empty benchmark produces no hits.
    """
    if window_words < 1:
        raise ValueError("window_words must be at least 1")
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_partitions = _choose_num_partitions(items, broadcast_bytes)

    def scan_partition(partition_id: int, spans: Column, item_ids: Column) -> Column:
        index = WindowIndex(
            items.filter(_item_partition_id(n_partitions) == partition_id).toArrow(),
            window_words,
        )
        return _scan_for_hits(broadcast(docs.sparkSession, index), spans, item_ids)

    spans = F.lit(None).cast(SPANS_TYPE)
    item_ids = F.lit(None).cast("array<string>")
    if n_partitions == 1:
        return with_struct_fields(docs, scan_partition(0, spans, item_ids))

    # Join hits from earlier partitions back on the text digest, so no unique id is required.
    join_key = temp_column_name()
    digest = F.unhex(F.sha2("text", 256))
    texts = docs.select(digest.alias(join_key), "text")
    prior_hits = None
    for partition_id in range(n_partitions - 1):
        hits = with_struct_fields(
            texts, scan_partition(partition_id, spans, item_ids)
        ).filter("n_hit > 0")
        hits = stored(
            hits.select(join_key, "hits", "item_ids").dropDuplicates([join_key])
        )
        prior_hits = hits if prior_hits is None else prior_hits.union(hits)
    agg_exprs = [
        F.flatten(F.collect_list(name)).alias(name) for name in ("hits", "item_ids")
    ]
    prior_hits = stored(prior_hits.groupBy(join_key).agg(*agg_exprs))
    docs, match_col = join_as_struct(
        docs.withColumn(join_key, digest), prior_hits, join_key
    )
    final_hits = scan_partition(
        n_partitions - 1, F.col(match_col).hits, F.col(match_col).item_ids
    )
    return with_struct_fields(docs, final_hits).drop(join_key, match_col)


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows of ``docs`` that have no benchmark hits, unchanged."""
    row_col = temp_column_name()
    annotated = find_contamination(
        docs.select(F.struct("*").alias(row_col), "text"), benchmark, **options
    )
    return annotated.filter("n_hit = 0").select(f"{row_col}.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``find_contamination`` and remove the matched words from ``text``."""
    annotated = find_contamination(docs, benchmark, **options)
    return annotated.withColumn(
        "text", remove_word_spans(F.col("text"), F.col("hits"), ALPHANUMERIC).text
    )


def _item_partition_id(n_partitions: int) -> Column:
    return F.pmod(F.xxhash64("item_id", "text"), F.lit(n_partitions))


def _choose_num_partitions(items: DataFrame, broadcast_bytes: int) -> int:
    """Return a partition count at which each partition's measured size fits the broadcast limit."""
    item_bytes = F.octet_length(F.concat_ws(" ", "item_id", "text"))
    n_partitions = 1
    while True:
        sizes = items.groupBy(_item_partition_id(n_partitions)).agg(
            (F.sum(item_bytes) - F.max(item_bytes)).alias("size")
        )
        max_size = sizes.select(F.max("size")).first()[0] or 0
        if max_size <= broadcast_bytes:
            return n_partitions
        n_partitions = math.ceil(n_partitions * max_size / broadcast_bytes)


class WindowIndex:
    """Benchmark windows sorted by hash, with a bitmap prefilter that rejects most non-matches."""

    def __init__(self, items: pa.Table, window_words: int):
        self.item_ids = items["item_id"].to_pylist()
        self.words = words = Words(items["text"], ALPHANUMERIC, fold_case=True)
        self.window_lengths = np.minimum(words.counts, window_words)
        self.lengths = sorted(set(self.window_lengths.tolist()) - {0})
        word_hashes = words.hashes()
        starts = [np.empty(0, np.int64)]
        hashes = [np.empty(0, np.uint64)]
        for length in self.lengths:
            positions = words.window_starts(length)
            starts.append(
                positions[self.window_lengths[words.owner[positions]] == length]
            )
            hashes.append(window_hashes(word_hashes, length)[starts[-1]])
        order = np.argsort(np.concatenate(hashes))
        self.starts = np.concatenate(starts)[order]
        self.hashes = np.concatenate(hashes)[order]
        self.shift = 64 - min(max(len(order).bit_length() + 6, 16), 25)
        self.present = np.zeros(1 << (64 - self.shift), bool)
        self.present[self.hashes >> self.shift] = True

    def holds(self, hashes: np.ndarray) -> np.ndarray:
        """Return the positions in ``hashes`` whose values are in the index."""
        candidates = np.flatnonzero(self.present[(hashes >> self.shift).view(np.int64)])
        nearest = np.minimum(
            np.searchsorted(self.hashes, hashes[candidates]), len(self.hashes) - 1
        )
        return candidates[self.hashes[nearest] == hashes[candidates]]

    def items_with(self, window_hash: np.uint64, phrase: bytes) -> set[str | None]:
        """Return the ids of items with a window that exactly matches ``phrase``."""
        lo, hi = (
            self.hashes.searchsorted(window_hash, side) for side in ("left", "right")
        )
        starts = self.starts[lo:hi]
        return {
            self.item_ids[item_idx]
            for start, item_idx in zip(starts, self.words.owner[starts], strict=True)
            if self.words.phrase(start, start + self.window_lengths[item_idx]) == phrase
        }


def _scan_for_hits(
    load_index: Callable[[], WindowIndex], prior_spans: Column, prior_item_ids: Column
) -> Column:
    @F.arrow_udf(_HITS_SCHEMA)
    def scan_batches(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        index = load_index()
        for texts, spans, item_ids in batches:
            results = [
                _find_and_merge_hits(index, texts[chunk], spans[chunk], item_ids[chunk])
                for chunk in chunk_slices(texts)
            ]
            yield pa.concat_arrays(results)

    return scan_batches("text", prior_spans, prior_item_ids)


def _find_and_merge_hits(
    index: WindowIndex, texts: pa.Array, spans: pa.Array, item_ids: pa.Array
) -> pa.Array:
    """Find hits in ``texts`` and merge them with the existing ``spans`` and ``item_ids``."""
    words = Words(texts, ALPHANUMERIC, fold_case=True)
    word_hashes = words.hashes()
    matched_ids = [set(ids or ()) for ids in item_ids.to_pylist()]
    hits, ids_by_phrase = [], {}
    for length in index.lengths:
        hashes = window_hashes(word_hashes, length)
        starts = index.holds(hashes)
        doc_indices = np.searchsorted(words.first, starts, "right") - 1
        in_bounds = starts + length <= words.first[doc_indices + 1]
        for start, doc_idx in zip(
            starts[in_bounds].tolist(), doc_indices[in_bounds].tolist(), strict=True
        ):
            phrase = words.phrase(start, start + length)
            if phrase not in ids_by_phrase:
                ids_by_phrase[phrase] = index.items_with(hashes[start], phrase)
            if ids_by_phrase[phrase]:
                matched_ids[doc_idx] |= ids_by_phrase[phrase]
                position = start - words.first[doc_idx]
                hits.append((doc_idx, position, position + length))
    all_spans = np.hstack(
        [np.array(hits, np.int64).reshape(-1, 3).T, flatten_spans(spans)]
    )
    merged_spans = merge_spans(*all_spans, len(texts))
    doc_indices, starts, ends = flatten_spans(merged_spans)
    columns = {
        "n_words": words.counts,
        "n_hit": np.bincount(doc_indices, ends - starts, len(texts)).astype(np.int64),
        "hits": merged_spans,
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
