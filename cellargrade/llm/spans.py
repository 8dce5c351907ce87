"""Utilities for merging half-open text spans and removing the words they cover."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from cellargrade.llm.words import Words, chunk_slices

SPANS_TYPE = "array<struct<start: int, end: int>>"


def merge_spans(
    text_indices: np.ndarray, starts: np.ndarray, ends: np.ndarray, n_texts: int
) -> pa.ListArray:
    """Return sorted spans for each of ``n_texts`` texts, merging overlapping or adjacent ones."""
    base = text_indices.astype(np.int64) << 32
    starts = np.sort(base + starts)
    ends = np.sort(base + ends)
    gaps = starts[1:] > ends[:-1]
    starts = np.concatenate([starts[:1], starts[1:][gaps]])
    ends = np.concatenate([ends[:-1][gaps], ends[-1:]])
    offsets = np.searchsorted(starts >> 32, np.arange(n_texts + 1)).astype(np.int32)
    spans = [starts.astype(np.int32), ends.astype(np.int32)]
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(spans, ["start", "end"])
    )


def flatten_spans(spans: pa.ListArray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the row index, start and end of every span. Null lists are treated as empty."""
    sizes = spans.value_lengths().fill_null(0).to_numpy()
    starts, ends = (
        field.to_numpy().astype(np.int64) for field in spans.flatten().flatten()
    )
    return np.repeat(np.arange(len(spans)), sizes), starts, ends


def remove_word_spans(text: Column, spans: Column, word_bytes: bytes) -> Column:
    """Remove the words in ``spans`` and return a struct of ``text``, ``n_words``, ``n_removed``.

    Spans must already be merged. Each is removed along with its trailing separator. All other
    text is preserved, and null text remains null.
    """

    @F.arrow_udf("text string, n_words long, n_removed long")
    def remove_spans(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        parts = [
            _remove_chunk_spans(texts[chunk], span_lists[chunk], word_bytes)
            for chunk in chunk_slices(texts)
        ]
        return pa.concat_arrays(parts)

    return remove_spans(text, spans)


def _remove_chunk_spans(
    texts: pa.Array, spans: pa.ListArray, word_bytes: bytes
) -> pa.StructArray:
    words = Words(texts, word_bytes)
    text_indices, starts, ends = flatten_spans(spans)
    text_ends = words.offsets[1:] - 1
    word_starts = np.append(words.starts, len(words.data))
    remove_from = word_starts[words.first[text_indices] + starts]
    remove_to = np.minimum(
        word_starts[words.first[text_indices] + ends], text_ends[text_indices]
    )
    keep_from = np.sort(np.concatenate([words.offsets[:-1], remove_to]))
    keep_to = np.sort(np.concatenate([remove_from, text_ends]))
    segments = [
        words.data[a:b]
        for a, b in zip(keep_from.tolist(), keep_to.tolist(), strict=True)
    ]
    offsets = np.searchsorted(keep_from, words.offsets).tolist()
    cleaned_texts = [
        b"".join(segments[a:b]) for a, b in zip(offsets, offsets[1:], strict=False)
    ]
    null_mask = texts.is_null().to_numpy(zero_copy_only=False)
    columns = {
        "text": pa.array(cleaned_texts, pa.binary(), mask=null_mask).view(pa.string()),
        "n_words": words.counts,
        "n_removed": np.bincount(text_indices, ends - starts, len(texts)).astype(
            np.int64
        ),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))
