"""Corpus-wide deduplication of repeated line sequences, such as notices and menus.

The first occurrence of each sliding window is found with an aggregation that is combined map-side
before the shuffle. All other windows in a document are duplicates by elimination, so a window that
appears in a third of the corpus causes no skew.
"""

from collections.abc import Iterable, Iterator

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import (
    deduplicate_by_id,
    bloom_prefilter,
    stored,
    with_struct_fields,
    join_as_struct,
)
from cellargrade.llm.words import chunk_batches

_WINDOW_SCHEMA = pa.schema(
    {"window": pa.binary(), "doc_id": pa.int64(), "start": pa.int32()}
)
_RESULT_TYPE = pa.struct(
    {"text": pa.binary(), "n_lines": pa.int64(), "n_removed": pa.int64()}
)


def remove_repeated_lines(docs: DataFrame, window_lines: int = 3) -> DataFrame:
    """Remove all lines in any window of ``window_lines`` lines that also occurs earlier.

    Occurrences are ordered by document id, then by starting line. Texts are split on line feeds,
    stripped of ASCII whitespace around each line, and compared by 128-bit hash. Blank lines are not
    counted and are removed only when they fall inside a removed span.

    Returns ``docs`` with the deduplicated ``text``, ``n_lines`` (before removal) and ``n_removed``.
    Null texts and texts with fewer than ``window_lines`` lines are unchanged. Among identical
    texts, the one with the smallest id is the first occurrence.
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")

    def hash_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            hashes, doc_ids, starts = [], [], []
            for doc_id, text in zip(
                chunk["doc_id"].to_pylist(), _to_bytes_list(chunk["text"]), strict=True
            ):
                lines = [
                    line
                    for line in map(bytes.strip, (text or b"").split(b"\n"))
                    if line
                ]
                for start in range(len(lines) - window_lines + 1):
                    window = b"\n".join(lines[start : start + window_lines])
                    hashes.append(xxhash.xxh3_128_digest(window))
                    doc_ids.append(doc_id)
                    starts.append(start)
            yield pa.record_batch([hashes, doc_ids, starts], _WINDOW_SCHEMA)

    @F.arrow_udf("text string, n_lines long, n_removed long")
    def deduplicate_lines(texts: pa.Array, first_starts: pa.Array) -> pa.Array:
        pairs = zip(_to_bytes_list(texts), first_starts.to_pylist(), strict=True)
        results = [
            _remove_duplicate_windows(text, set(starts or ()), window_lines)
            for text, starts in pairs
        ]
        deduped_texts, *counts = pa.array(results, _RESULT_TYPE).flatten()
        return pa.StructArray.from_arrays(
            [deduped_texts.view(pa.string()), *counts], _RESULT_TYPE.names
        )

    docs = deduplicate_by_id(docs)
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    windows = texts.mapInArrow(hash_windows, "window binary, doc_id long, start int")
    first_occurrences = windows.groupBy("window").agg(
        F.min(F.struct("doc_id", "start")).alias("place")
    )
    starts_by_doc = first_occurrences.groupBy("place.doc_id").agg(
        F.collect_list("place.start").alias("starts")
    )
    docs, match_col = join_as_struct(docs, stored(starts_by_doc))
    return with_struct_fields(
        docs, deduplicate_lines("text", F.col(match_col).starts)
    ).drop(match_col)


def get_original_texts(docs: DataFrame, originals: DataFrame) -> DataFrame:
    """Return the ``doc_id`` and original ``text`` of the documents that had lines removed.

    A document qualifies if it is shorter than the original with the same id and starts with one of
    the original's lines, which excludes null and unrelated texts. Only sizes and hashes are
    shuffled for unchanged documents.
    """
    size = F.octet_length("text")
    first_line_hash = F.xxhash64(F.substring_index("text", "\n", 1))
    current = docs.select(
        "doc_id", size.alias("size"), first_line_hash.alias("first_line")
    )
    original_sizes = originals.select("doc_id", size.alias("full_size")).hint("merge")
    shortened = current.join(original_sizes, "doc_id").filter("size < full_size")
    shortened = stored(shortened.select("doc_id", "first_line").distinct())
    texts = bloom_prefilter(originals.select("doc_id", "text"), shortened)
    line_hashes = F.transform(F.split("text", "\n"), lambda line: F.xxhash64(line))
    candidates = texts.join(shortened.hint("merge"), "doc_id")
    return stored(
        candidates.filter(F.array_contains(line_hashes, F.col("first_line"))).drop(
            "first_line"
        )
    )


def _to_bytes_list(texts: pa.Array) -> list[bytes | None]:
    return texts.cast(pa.large_binary()).to_pylist()


def _remove_duplicate_windows(
    text: bytes | None, first_starts: set[int], window_lines: int
) -> tuple:
    """Remove windows not listed in ``first_starts`` and return ``(text, n_lines, n_removed)``."""
    if text is None:
        return None, 0, 0
    lines = text.split(b"\n")
    nonblank_indices = [idx for idx, line in enumerate(lines) if line.strip()]
    duplicate_spans = []
    for start in range(len(nonblank_indices) - window_lines + 1):
        if start in first_starts:
            continue
        if duplicate_spans and start <= duplicate_spans[-1][1]:
            duplicate_spans[-1][1] = start + window_lines
        else:
            duplicate_spans.append([start, start + window_lines])
    output_lines, cursor = [], 0
    for start, end in duplicate_spans:
        output_lines += lines[cursor : nonblank_indices[start]]
        cursor = nonblank_indices[end - 1] + 1
    n_removed = sum(end - start for start, end in duplicate_spans)
    return b"\n".join(output_lines + lines[cursor:]), len(nonblank_indices), n_removed
