"""Word tokenization and hashing for Arrow string columns, in chunks of a few megabytes."""

from collections.abc import Callable, Iterable, Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

CHUNK_BYTES = 1 << 21

# A factory called once per task. Its result maps each chunk of texts to one integer per text.
Measure = Callable[[], Callable[[pa.Array], np.ndarray]]

# Lookup tables marking which bytes are part of a word. All non-ASCII bytes count as word bytes.
NOT_SPACE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

# Bit masks that select the low 0 to 8 bytes of a 64-bit word.
LOW_BYTE_MASKS = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LONG_WORD_BYTES = 32


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix 64-bit values with the bijective SplitMix64 finalizer."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def chunk_slices(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return row slices of about ``chunk_bytes`` bytes each. An oversized text ends its chunk."""
    lengths = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64) + 1
    offsets = np.cumsum(lengths) - lengths
    bounds = [
        *np.flatnonzero(np.diff(offsets // chunk_bytes, prepend=-1)).tolist(),
        len(texts),
    ]
    return map(slice, bounds[:-1], bounds[1:])


def chunk_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split record batches into chunks by the size of their ``text`` column."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            yield batch[chunk]


def concat_texts(texts: pa.Array) -> tuple[bytes, np.ndarray]:
    """Return one buffer of space-terminated texts, and their start offsets plus the end offset."""
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return b" ".join([*encoded, b""]), np.cumsum(
        [0, *(len(text) + 1 for text in encoded)]
    )


def concat_ranges(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Concatenate half-open integer ranges into one array."""
    sizes = ends - starts
    return np.arange(sizes.sum()) + np.repeat(
        starts - (np.cumsum(sizes) - sizes), sizes
    )


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash the window of ``length`` values starting at each position, zero-padded at the end."""
    if length == 1:
        return hashes
    half = length // 2
    half_hashes = window_hashes(hashes, half)
    windows = _combine_hashes(half_hashes, half_hashes, half)
    return _combine_hashes(windows, hashes, length - 1) if length % 2 else windows


def _combine_hashes(left: np.ndarray, right: np.ndarray, offset: int) -> np.ndarray:
    combined = left * _HASH_MULTIPLIER
    combined[: max(len(left) - offset, 0)] += right[offset:]
    return mix64(combined)


class Words:
    """Consecutively indexed words of a batch of texts. Text ``i`` spans ``first[i]:first[i + 1]``.

    ``fold_case`` lowercases ASCII letters only.
    """

    def __init__(
        self, texts: pa.Array, word_bytes: bytes = NOT_SPACE, fold_case: bool = False
    ):
        self.data, self.offsets = concat_texts(texts)
        if fold_case:
            self.data = self.data.lower()
        is_word_byte = np.frombuffer(self.data.translate(word_bytes), bool)
        bounds = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        self.starts = bounds[0::2].copy()
        self.ends = bounds[1::2].copy()
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def owner(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def window_starts(self, length: int) -> np.ndarray:
        """Return the start index of every ``length``-word window that fits within one text."""
        return concat_ranges(
            self.first[:-1], np.maximum(self.first[1:] - length + 1, self.first[:-1])
        )

    def hashes(self, seed: int = 0) -> np.ndarray:
        """Return a 64-bit hash per word. Short words use a vectorized path, 8 bytes per step."""
        u64_view = np.ndarray(len(self.data), "<u8", self.data + bytes(8), strides=(1,))
        lengths = self.ends - self.starts
        hashes = (lengths.astype(np.uint64) + np.uint64(seed << 32)) * _HASH_MULTIPLIER
        pending = np.arange(len(lengths))
        for offset in range(0, _LONG_WORD_BYTES, 8):
            remaining = lengths[pending] - offset
            block = (
                u64_view[self.starts[pending] + offset]
                & LOW_BYTE_MASKS[np.minimum(remaining, 8)]
            )
            hashes[pending] = mix64(hashes[pending] ^ block)
            pending = pending[remaining > 8]
        for index in pending:
            word = self.data[self.starts[index] : self.ends[index]]
            hashes[index] = xxhash.xxh3_64_intdigest(word, seed)
        return hashes

    def phrase(self, start: int, end: int) -> bytes:
        """Return words ``start:end`` joined by single spaces."""
        spans = zip(
            self.starts[start:end].tolist(), self.ends[start:end].tolist(), strict=True
        )
        return b" ".join([self.data[a:b] for a, b in spans])
