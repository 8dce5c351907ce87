"""Substring deduplication: remove passages that occur earlier in the corpus, by window doubling.

The first pass checks every short word window for duplicates. A longer window can only repeat if
all of its subwindows do, so only the repeated spans are rechecked at twice the length. These
prefilter passes use truncated hashes, since a collision only retains an extra candidate. The final
pass verifies removals with 128-bit hashes.

Frequent passages do not cause skew: a task sends each distinct window to its hash bucket once and
resolves its remaining occurrences locally.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.exchange import BLOCK_SCHEMA, Exchange
from cellargrade.llm.rows import (
    deduplicate_by_id,
    stored,
    total_text_bytes,
    with_struct_fields,
    join_as_struct,
)
from cellargrade.llm.spans import (
    SPANS_TYPE,
    remove_word_spans,
    flatten_spans,
    merge_spans,
)
from cellargrade.llm.words import (
    NOT_SPACE,
    Words,
    chunk_batches,
    mix64,
    concat_ranges,
    window_hashes,
)

MIN_WINDOW_WORDS = 4
_BYTES_PER_WORD = 5

_POSITION_FIELDS = [("doc_id", "<i8"), ("start", "<i4")]
_PREFILTER_DTYPE = np.dtype([("key", "<u8"), *_POSITION_FIELDS, ("settled", "?")])
_VERIFICATION_DTYPE = np.dtype(
    [("key", "<u8"), ("check", "<u8"), *_POSITION_FIELDS, ("settled", "?")]
)


def remove_repeated_passages(docs: DataFrame, min_words: int = 20) -> DataFrame:
    """Remove every word covered by a window of ``min_words`` words that also occurs earlier.

    Occurrences are ordered by document id, then by word position. Words are split on ASCII
    whitespace and compared without normalization. All windows are evaluated against the original
    input, so the first occurrence of a passage is treated like any other text.

    Returns ``docs`` with the deduplicated ``text``, ``n_words`` (before removal), ``n_removed`` and
    ``removed``, the spans of removed word positions. Null texts and texts with fewer than
    ``min_words`` words are unchanged. Among identical texts, the smallest id counts as the first.
    """
    docs = deduplicate_by_id(docs)
    docs, match = join_as_struct(docs, find_repeated_passages(docs, min_words))
    docs = docs.withColumn(
        "removed", F.coalesce(F.col(match).spans, F.array().cast(SPANS_TYPE))
    )
    return with_struct_fields(
        docs.drop(match), remove_word_spans(F.col("text"), F.col("removed"), NOT_SPACE)
    )


def find_repeated_passages(docs: DataFrame, min_words: int) -> DataFrame:
    """Return ``doc_id`` and word ``spans`` of occurrences after the first. Ids must be unique."""
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    lengths = [min_words]
    while lengths[0] >= 2 * MIN_WINDOW_WORDS:
        lengths.insert(0, math.ceil(lengths[0] / 2))
    search = _RepeatSearch(docs)
    for length, next_length in zip(lengths, lengths[1:], strict=False):
        if not search.keep_candidates(search.repeats(length), next_length - length):
            return search.candidates
    return stored(search.repeats(min_words, decide=True))


def find_longest_repeats(docs: DataFrame, min_length: int = 5) -> DataFrame:
    """Estimate each document's longest repeat by doubling the window from ``min_length`` words.

    Returns ``doc_id`` and ``repeat_words`` for documents that contain a repeated window, including
    its first occurrence. The longest repeat has at least ``repeat_words`` words and fewer than
    twice as many. Use this to assess the impact of a ``min_words`` setting.
    """
    search = _RepeatSearch(deduplicate_by_id(docs))
    length = min_length
    levels = []
    while True:
        repeats = stored(search.repeats(length, exact=True))
        levels.append(repeats.select("doc_id", F.lit(length).alias("words")))
        if not search.keep_candidates(repeats, length):
            break
        length *= 2
    all_repeats = reduce(DataFrame.union, levels)
    return all_repeats.groupBy("doc_id").agg(F.max("words").alias("repeat_words"))


class _RepeatSearch:
    """Tracks candidate window starts as spans per document. Initially all starts are candidates."""

    def __init__(self, docs: DataFrame):
        self.texts = docs.select(F.col("doc_id").cast("long"), "text")
        self.candidates = None
        self.n_windows = total_text_bytes(docs) // _BYTES_PER_WORD

    def repeats(
        self, length: int, decide: bool = False, exact: bool = False
    ) -> DataFrame:
        """Return spans of the candidate start positions whose window repeats.

        The result may include false positives unless ``exact`` is set. With ``decide``, the spans
        instead cover the words of every verified occurrence after the first.
        """
        spark = self.texts.sparkSession
        by_window = Exchange.sized(
            spark, _VERIFICATION_DTYPE if decide else _PREFILTER_DTYPE, self.n_windows
        )
        by_doc = Exchange.sized(spark, np.dtype(_POSITION_FIELDS), self.n_windows)
        key_bytes = (
            8 if decide or exact else min(8, self.n_windows.bit_length() // 8 + 2)
        )
        mask = np.uint64((1 << 8 * key_bytes) - 1)

        def find_duplicates(blocks: pa.Table) -> pa.Table:
            windows = _mark_local_duplicates(by_window.unpack(blocks), mask)
            is_repeat = windows["settled"]
            positions = by_doc.records(
                windows["doc_id"][is_repeat], windows["start"][is_repeat]
            )
            return pa.table(by_doc.pack(positions))

        def build_spans(blocks: pa.Table) -> pa.Table:
            positions = by_doc.unpack(blocks)
            doc_ids, text_indices = np.unique(positions["doc_id"], return_inverse=True)
            ends = positions["start"] + (length if decide else 1)
            spans = merge_spans(text_indices, positions["start"], ends, len(doc_ids))
            return pa.table({"doc_id": doc_ids, "spans": spans})

        texts = self.texts
        if self.candidates is not None:
            texts = texts.join(self.candidates.hint("merge"), "doc_id")
        # A window's bucket depends on its chunk, so chunking must be deterministic on task retry.
        texts = texts.sortWithinPartitions("doc_id")
        windows = texts.mapInArrow(
            partial(_hash_windows, by_window, length, mask), BLOCK_SCHEMA
        )
        positions = by_window.grouped(
            windows, partial(_mark_local_duplicates, mask=mask)
        ).applyInArrow(find_duplicates, BLOCK_SCHEMA)
        return by_doc.grouped(positions).applyInArrow(
            build_spans, f"doc_id long, spans {SPANS_TYPE}"
        )

    def keep_candidates(self, repeats: DataFrame, extra_words: int) -> bool:
        """Keep starts followed by ``extra_words`` repeated starts. Return whether any remain."""
        trimmed = F.transform(
            F.filter("spans", lambda span: span.end - span.start > extra_words),
            lambda span: span.withField("end", span.end - extra_words),
        )
        self.candidates = stored(
            repeats.withColumn("spans", trimmed).filter(F.size("spans") > 0)
        )
        spans = self.candidates.select(F.inline("spans"))
        self.n_windows = spans.select(F.sum(spans.end - spans.start)).first()[0] or 0
        return self.n_windows > 0


def _hash_windows(
    exchange: Exchange, length: int, mask: np.uint64, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Hash the candidate windows and mark the duplicates within each chunk."""
    decide = exchange.record == _VERIFICATION_DTYPE
    for chunk in chunk_batches(batches):
        words = Words(chunk["text"])
        if "spans" in chunk.column_names:
            text_indices, starts, ends = flatten_spans(chunk["spans"])
            pos = concat_ranges(
                words.first[text_indices] + starts, words.first[text_indices] + ends
            )
        else:
            pos = words.window_starts(length)
        text_indices = words.owner[pos]
        keys = [
            window_hashes(words.hashes(seed), length)[pos] & mask
            for seed in range(1 + decide)
        ]
        doc_ids = chunk["doc_id"].to_numpy()[text_indices]
        windows = exchange.records(
            *keys, doc_ids, pos - words.first[text_indices], False
        )
        yield exchange.pack(_mark_local_duplicates(windows, mask))


def _mark_local_duplicates(windows: np.ndarray, mask: np.uint64) -> np.ndarray:
    """Mark the windows that can be identified as duplicates from these records alone.

    Among equal windows, only the earliest keeps its key. The rest are rekeyed by document id and
    just pass through the resulting bucket.
    """
    has_prev, has_next = _duplicate_masks(windows)
    windows["settled"] |= (
        has_prev if windows.dtype == _VERIFICATION_DTYPE else has_prev | has_next
    )
    windows["key"][has_prev] = mix64(windows["doc_id"][has_prev]) & mask
    return windows


def _duplicate_masks(windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two masks: windows with an earlier duplicate, and windows with a later duplicate."""
    keys = windows.dtype.names[: windows.dtype.names.index("doc_id")]
    key_order = np.argsort(windows["key"])
    same_key = np.diff(windows["key"][key_order]) == 0
    is_candidate = np.zeros(len(windows), bool)
    is_candidate[key_order[1:][same_key]] = is_candidate[key_order[:-1][same_key]] = (
        True
    )
    indices = np.flatnonzero(is_candidate)
    candidates = windows.take(indices)
    sort_order = np.lexsort(
        [candidates[field] for field in ("start", "doc_id", *keys[::-1])]
    )
    indices, candidates = indices[sort_order], candidates.take(sort_order)
    same_key = np.all([np.diff(candidates[key]) == 0 for key in keys], axis=0)
    has_prev, has_next = np.zeros((2, len(windows)), bool)
    has_prev[indices[1:][same_key]] = has_next[indices[:-1][same_key]] = True
    return has_prev, has_next
