"""Similarity digests based on Roussev's "Data Fingerprinting" (2010).

To select statistically improbable features, each 32-byte window is ranked by how unusual its
entropy is for prose. A window becomes a feature if it ranks best in enough of the surrounding
neighbourhoods, so selection depends only on nearby bytes and is robust to edits elsewhere. Features
are inserted into a sequence of small Bloom filters, and two digests are scored by how far their
filters' bit overlap exceeds what is expected by chance.

A fingerprint depends only on its text, so fingerprints are comparable across runs and corpora.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.words import chunk_slices, concat_texts

WINDOW = 32
MIN_POPULARITY = 8
FILTER_BITS = 2048
FEATURES_PER_FILTER = 128
BITS_PER_FEATURE = 5
# Shorter texts have so few windows that one edit can change them all, so they also use small ones.
SHORT_TEXT_BYTES = 4 * WINDOW
SMALL_WINDOW = 4

# Entropy is quantized to steps of 1/1024 bit per byte. A prose window has about 3.5 bits. Windows
# below 1.5 are mostly padding or separator lines, common to unrelated texts, so they rank last.
_STEPS = 1024
_TYPICAL_ENTROPY, _WEAK_ENTROPY = 3.5, 1.5
_CACHED_BYTES = 1 << 17
_NO_WINDOW = 1 << 14


def fingerprint(text: Column | str) -> Column:
    """Compute a text's binary digest, using 256 bytes per 128 features (about 3.5 KB of text).

    Texts under 128 bytes also use 4-byte features, and a text under 4 bytes is treated as a single
    feature. Null or empty text produces an empty digest.
    """

    @F.arrow_udf("binary")
    def digest(texts: pa.Array) -> pa.Array:
        return _compute_digests(texts)

    return digest(text)


def likeness(left: Column | str, right: Column | str) -> Column:
    """Compute a symmetric similarity score between two digests, from 0 to 1.

    Equal digests score 1, even if both are empty or null. If only one is empty, the score is 0.
    Filters are compared pairwise, so runtime grows with the product of the digest lengths: a few
    milliseconds for two 1 MB texts. Memory use is bounded.
    """

    @F.arrow_udf("double")
    def compare(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
        return _compute_similarities(left_digests, right_digests)

    return compare(left, right)


def match(text: Column | str, reference_digest: Column | str) -> Column:
    """Compute a text's ``fingerprint`` and its ``likeness`` to a digest, e.g. of a prior version.

    This uses one Python worker per task, whereas nesting the two functions would use two.
    """

    @F.arrow_udf("fingerprint binary, likeness double")
    def digest_and_compare(texts: pa.Array, reference_digests: pa.Array) -> pa.Array:
        digests = _compute_digests(texts)
        fields = [digests, _compute_similarities(digests, reference_digests)]
        return pa.StructArray.from_arrays(fields, ["fingerprint", "likeness"])

    return digest_and_compare(text, reference_digest)


def with_fingerprints(docs: DataFrame) -> DataFrame:
    """Add a ``fingerprint`` column computed from ``text``."""
    return docs.withColumn("fingerprint", fingerprint("text"))


def _compute_digests(texts: pa.Array) -> pa.Array:
    chunks = chunk_slices(texts, _CACHED_BYTES)
    return pa.array(
        [digest for chunk in chunks for digest in _compute_chunk_digests(texts[chunk])],
        pa.binary(),
    )


def _compute_similarities(left_digests: pa.Array, right_digests: pa.Array) -> pa.Array:
    pairs = zip(left_digests.to_pylist(), right_digests.to_pylist(), strict=True)
    return pa.array(
        [_digest_similarity(left or b"", right or b"") for left, right in pairs],
        pa.float64(),
    )


def _rolling_entropies(data: np.ndarray) -> np.ndarray:
    """Compute the window entropy at each offset, updating incrementally as the window slides."""
    padded = np.concatenate(
        [np.zeros(WINDOW, np.uint8), data, np.zeros(WINDOW, np.uint8)]
    )
    equal_ahead, equal_behind = np.zeros((2, len(padded)), np.uint8)
    for distance in range(1, WINDOW):
        equal = (padded[:-distance] == padded[distance:]).view(np.uint8)
        equal_ahead[:-distance] += equal
        equal_behind[distance:] += equal
    counts = np.arange(WINDOW + 1)
    terms = np.round(counts * np.log2(np.maximum(counts, 1)) * _STEPS / WINDOW).astype(
        np.int16
    )
    term_deltas = np.diff(terms)
    window_deltas = term_deltas.take(equal_behind[WINDOW:]) - term_deltas.take(
        equal_ahead[:-WINDOW]
    )
    return -np.cumsum(window_deltas, dtype=np.int16)[
        WINDOW - 1 : WINDOW - 1 + len(data)
    ]


def _select_features(data: bytes, offsets: np.ndarray) -> np.ndarray:
    """Return the offsets of the windows in ``data`` that reach ``MIN_POPULARITY``."""
    entropies = _rolling_entropies(np.frombuffer(data, np.uint8))
    ranks = _TYPICAL_ENTROPY * _STEPS - np.abs(
        entropies - np.float32(_TYPICAL_ENTROPY * _STEPS)
    )
    ranks[entropies < _WEAK_ENTROPY * _STEPS] = _NO_WINDOW - 1
    # Mask windows that cross a text boundary, which isolates the neighbourhoods of adjacent texts.
    ranks[np.maximum(offsets[1:, None] - np.arange(1, WINDOW + 1), 0)] = _NO_WINDOW
    rolling_min = (ranks.astype(np.int64) << 32) | np.arange(len(ranks))
    rolling_min = np.concatenate([np.full(WINDOW - 1, _NO_WINDOW << 32), rolling_min])
    for level in range(WINDOW.bit_length() - 1):
        rolling_min = np.minimum(
            rolling_min[: -(1 << level)], rolling_min[1 << level :]
        )
    # A window is the minimum of consecutive neighbourhoods, so its popularity is its run length.
    run_bounds = np.flatnonzero(
        np.concatenate([[True], rolling_min[1:] != rolling_min[:-1], [True]])
    )
    selected = rolling_min[run_bounds[:-1][np.diff(run_bounds) >= MIN_POPULARITY]]
    return selected[selected >> 32 < _NO_WINDOW] & 0xFFFFFFFF


def _select_short_text_features(text: bytes) -> list[bytes]:
    """Sample a short text's small windows by hash.

    The sampling rate falls from 1 at ``WINDOW`` bytes to 0 at ``SHORT_TEXT_BYTES``, so texts of
    similar length are sampled consistently, even on opposite sides of that threshold.
    """
    if len(text) >= SHORT_TEXT_BYTES:
        return []
    cutoff = ((SHORT_TEXT_BYTES - len(text)) << 32) // (SHORT_TEXT_BYTES - WINDOW)
    windows = (
        text[start : start + SMALL_WINDOW]
        for start in range(len(text) - SMALL_WINDOW + 1)
    )
    return [window for window in windows if xxhash.xxh32_intdigest(window) < cutoff]


def _compute_chunk_digests(texts: pa.Array) -> list[bytes]:
    data, offsets = concat_texts(texts)
    positions = _select_features(data, offsets)
    feature_bounds = np.searchsorted(positions, offsets).tolist()
    positions, offsets = positions.tolist(), offsets.tolist()
    hashes = []
    filter_indices = []
    filter_bounds = [0]
    for i in range(len(texts)):
        features = [
            data[start : start + WINDOW]
            for start in positions[feature_bounds[i] : feature_bounds[i + 1]]
        ]
        text = data[offsets[i] : offsets[i + 1] - 1]
        unique_features = dict.fromkeys(
            features + _select_short_text_features(text) or [text] * bool(text)
        )
        hashes += map(xxhash.xxh3_64_intdigest, unique_features)
        filter_indices.append(
            filter_bounds[-1] + np.arange(len(unique_features)) // FEATURES_PER_FILTER
        )
        filter_bounds.append(
            filter_bounds[-1] - (-len(unique_features) // FEATURES_PER_FILTER)
        )
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (
        FILTER_BITS.bit_length() - 1
    )
    bits = np.zeros((filter_bounds[-1], FILTER_BITS), bool)
    bit_indices = (np.array(hashes, np.uint64) >> shifts[:, None]) % FILTER_BITS
    bits[np.concatenate(filter_indices), bit_indices] = True
    packed = np.packbits(bits, axis=1)
    return [
        packed[start:end].tobytes()
        for start, end in zip(filter_bounds, filter_bounds[1:], strict=False)
    ]


def _digest_similarity(left: bytes, right: bytes) -> float:
    if left == right or not (left and right):
        return float(left == right)
    filter_arrays = [
        np.frombuffer(digest, np.uint64).reshape(-1, FILTER_BITS // 64)
        for digest in (left, right)
    ]
    popcounts = [np.bitwise_count(filters).sum(axis=1) for filters in filter_arrays]
    matching_bits = _count_matching_bits(
        *filter_arrays, *popcounts
    ) + _count_matching_bits(*filter_arrays[::-1], *popcounts[::-1])
    return min(1.0, matching_bits / float(popcounts[0].sum() + popcounts[1].sum()))


def _count_matching_bits(
    left_filters: np.ndarray,
    right_filters: np.ndarray,
    left_popcounts: np.ndarray,
    right_popcounts: np.ndarray,
) -> float:
    """Sum the bit overlap of each filter in ``left_filters`` with its best match in ``right_filters``.

    The overlap expected between unrelated filters with these popcounts is subtracted, and an
    overlap within four standard deviations of that baseline counts as zero.
    """
    density = right_popcounts / FILTER_BITS
    matching_bits = 0.0
    batch_size = max(1, 4096 // len(right_filters))
    for start in range(0, len(left_filters), batch_size):
        popcounts = left_popcounts[start : start + batch_size, None]
        overlap = np.bitwise_count(
            left_filters[start : start + batch_size, None] & right_filters
        ).sum(axis=2)
        expected = popcounts * density
        is_significant = overlap >= np.minimum(
            expected + 4 * np.sqrt(expected * (1 - density)), popcounts
        )
        matching_bits += float(
            (is_significant * (overlap - expected) / (1 - density)).max(axis=1).sum()
        )
    return matching_bits
