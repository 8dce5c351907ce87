"""Exact BPE token counts per text, in less than half the time of full encoding.

Most pre-tokenized pieces are short and have been seen before. Their counts come from vectorized
lookups in a fixed-size cache keyed by the piece's bytes. All other pieces are encoded by tiktoken
in batches.
"""

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from cellargrade.llm.pieces import character_kinds, flatten_bytes, read_ranks, split
from cellargrade.llm.rows import broadcast
from cellargrade.llm.words import LOW_BYTE_MASKS, Measure, chunk_slices, mix64

RANK_FILE = "byte_bpe_50k.tiktoken"
SLOTS = 1 << 20

# A cache key is two 64-bit words: up to this many bytes of the piece, plus its length.
_KEY_BYTES = 15
# Safe as a separator because no piece contains a letter next to a digit.
_SEPARATOR = b"q0"


class TokenCounter:
    """Counts the tokens in whole texts, splitting only at the tokenizer's pattern boundaries."""

    def __init__(self, ranks: Mapping[bytes, int], char_kinds: np.ndarray):
        self._kinds = char_kinds
        self._separator = max(ranks.values()) + 1
        self._encoding = tiktoken.Encoding(
            "whole pieces",
            pat_str=r"(?s)\A.+\z",
            mergeable_ranks=ranks,
            special_tokens={_SEPARATOR.decode(): self._separator},
        )
        self._keys = np.zeros((SLOTS, 2), np.uint64)
        self._counts = np.zeros(SLOTS, np.uint8)

    def __call__(self, texts: pa.Array) -> np.ndarray:
        pieces, text_offsets = split(texts, self._kinds)
        low, high = _keys(pieces)
        slots = (mix64(low + 31 * high) & (SLOTS - 1)).view(np.int64)

        def is_miss(indices: np.ndarray | slice) -> np.ndarray:
            cached_keys = self._keys.take(slots[indices], axis=0)
            return (cached_keys[:, 0] != low[indices]) | (
                cached_keys[:, 1] != high[indices]
            )

        counts = self._counts.take(slots).astype(np.int64)
        misses = np.flatnonzero(is_miss(np.s_[:]))
        cacheable = misses[high[misses] >> 56 <= _KEY_BYTES]
        slot_entries = np.sort((slots[cacheable] << 32) | cacheable)
        to_insert = (
            slot_entries[np.diff(slot_entries >> 32, prepend=-1) > 0] & 0xFFFFFFFF
        )
        self._keys[slots[to_insert]] = np.column_stack(
            [low[to_insert], high[to_insert]]
        )
        self._counts[slots[to_insert]] = self._merged(pieces.take(to_insert))
        counts[misses] = self._counts.take(slots[misses])
        uncached = misses[is_miss(misses)]
        counts[uncached] = self._merged(pieces.take(uncached))
        return np.diff(np.concatenate([[0], np.cumsum(counts)])[text_offsets])

    def _merged(self, pieces: pa.Array) -> np.ndarray:
        """Count the tokens per piece in one encoder call, using a special token as a delimiter."""
        data, _ = flatten_bytes(
            pc.binary_join_element_wise(pieces.cast(pa.binary()), b"", _SEPARATOR)
        )
        joined = data.tobytes().decode(errors="replace")
        tokens = self._encoding.encode_to_numpy(joined, allowed_special="all")
        return np.diff(np.flatnonzero(tokens == self._separator), prepend=-1) - 1


def token_measure(spark: SparkSession, rank_file: str = RANK_FILE) -> Measure:
    """Load and broadcast a tiktoken vocabulary and return a counter factory. Nulls count as 0."""
    load = broadcast(spark, (read_ranks(rank_file), character_kinds()))
    return lambda: TokenCounter(*load())


def token_count(
    spark: SparkSession, text: Column | str, rank_file: str = RANK_FILE
) -> Column:
    """Return a column of token counts computed with ``token_measure``."""
    create_counter = token_measure(spark, rank_file)

    @F.arrow_udf("long")
    def count_tokens(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        counter = create_counter()
        for texts in batches:
            yield from (
                pa.array(counter(texts[chunk])) for chunk in chunk_slices(texts)
            )

    return count_tokens(text)


def _keys(pieces: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's low and high words. Oversized pieces get a length that is never cached."""
    data, offsets = flatten_bytes(pieces)
    u64_view = np.ndarray(
        len(data) + 8, "<u8", data.tobytes() + bytes(16), strides=(1,)
    )
    starts = offsets[:-1]
    sizes = np.minimum(np.diff(offsets), _KEY_BYTES + 1)
    low = u64_view[starts] & LOW_BYTE_MASKS.take(sizes, mode="clip")
    high = sizes.view(np.uint64) << 56
    long_idx = np.flatnonzero(sizes > 8)
    high[long_idx] |= (
        u64_view[starts[long_idx] + 8]
        & LOW_BYTE_MASKS[np.minimum(sizes[long_idx] - 8, 7)]
    )
    return low, high
