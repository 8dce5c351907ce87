"""Word shingle sets as sorted arrays, bitmap signatures, and pairwise comparison within a tile."""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import xxhash

from cellargrade.llm.words import Words, chunk_slices, window_hashes

_BITS_PER_SHINGLE = 2


@dataclass(frozen=True)
class Similarity:
    """Two texts are similar if their sets of ``words``-word shingles reach a Jaccard threshold."""

    words: int
    threshold: Fraction

    def __post_init__(self):
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "Shingles need a word at least, and a threshold above 0 and up to 1"
            )

    def reached(self, overlap, size, other_size):
        union = size + other_size - overlap
        return overlap * self.threshold.denominator >= union * self.threshold.numerator

    def prefix_length(self, size: int) -> int:
        """Return the prefix filter length. Similar sets' prefixes overlap in any global order."""
        return (
            size + (-size * self.threshold.numerator) // self.threshold.denominator + 1
        )

    def band(self, size: int) -> int:
        """Return the size band of a set. Similar sets fall in the same or adjacent bands."""
        if self.threshold == 1:
            return 2 * size
        band, limit = 0, 1
        while limit < size:
            band += 1
            limit = (limit + 1) * self.threshold.denominator // self.threshold.numerator
        return band

    def sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's distinct shingles in ascending order, which puts the longest first.

        A shingle is encoded as its inverted length in the top byte plus a 56-bit hash. Long
        shingles tend to be rare.
        """
        for chunk in chunk_slices(texts):
            words = Words(texts[chunk], fold_case=True)
            word_hashes = words.hashes()
            offsets = np.cumsum(
                np.concatenate([[0], words.ends - words.starts, [0] * self.words])
            )
            lengths = (offsets[self.words :] - offsets[: -self.words])[
                : len(word_hashes)
            ]
            inverted_lengths = (255 - np.minimum(lengths, 255)).astype(np.uint64)
            shingles = (inverted_lengths << 56) | (
                window_hashes(word_hashes, self.words) >> 8
            )
            for start, end in zip(
                words.first.tolist(), words.first[1:].tolist(), strict=False
            ):
                if 0 < end - start < self.words:
                    text_hash = xxhash.xxh3_64_intdigest(
                        word_hashes[start:end].tobytes()
                    )
                    yield np.array([text_hash], np.uint64)
                else:
                    ordered = np.sort(
                        shingles[start : max(start, end - self.words + 1)]
                    )
                    yield np.concatenate(
                        [ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]]
                    )


def parity_bitmap(shingles: np.ndarray) -> bytes:
    """Build a bitmap signature in which each shingle flips one bit. Its width is a power of two.

    Shared shingles flip the same bits, so the Hamming distance between two bitmaps is at most the
    size of their sets' symmetric difference. This still holds when the wider bitmap is XOR-folded
    to the width of the narrower.
    """
    width = max(64, 1 << (_BITS_PER_SHINGLE * len(shingles)).bit_length())
    flip_counts = np.bincount((shingles % width).astype(np.int64), minlength=width)
    return np.packbits(flip_counts & 1).tobytes()


def fold_bitmaps(bitmaps: list[bytes]) -> np.ndarray:
    """XOR-fold all bitmaps to the narrowest width and return a row of 64-bit words for each."""
    n_words = min(map(len, bitmaps)) // 8
    parts = (
        np.frombuffer(bitmap, np.uint64).reshape(-1, n_words) for bitmap in bitmaps
    )
    return np.stack([np.bitwise_xor.reduce(part) for part in parts])


def any_candidates(
    similarity: Similarity, sizes: list[int], bitmaps: list[bytes]
) -> bool:
    """Check if any pair passes the bitmap filter. For a few sets, ints are faster than arrays."""
    width, signatures = 8 * min(map(len, bitmaps)), []
    for size, bitmap in zip(sizes, bitmaps, strict=True):
        bits = int.from_bytes(bitmap, "little")
        half = 4 * len(bitmap)
        while half >= width:
            bits = (bits >> half) ^ (bits & ((1 << half) - 1))
            half = half // 2
        signatures.append((size, bits))
    return any(
        similarity.reached(
            (size_a + size_b - (bits_a ^ bits_b).bit_count()) // 2, size_a, size_b
        )
        for (size_a, bits_a), (size_b, bits_b) in itertools.combinations(signatures, 2)
    )


def candidates_in_tile(
    similarity: Similarity, tile: pa.Table, labels: np.ndarray
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each ``probe`` row with the ``target`` rows that pass the size and bitmap filters.

    Rows with equal ``labels`` are not compared. The caller may merge labels between iterations.
    """
    sizes = tile["n_shingles"].to_numpy()
    bitmaps = fold_bitmaps(tile["bitmap"].to_pylist())
    is_pending = tile["target"].to_numpy().copy()
    for probe in np.flatnonzero(tile["probe"].to_numpy()):
        is_pending[probe] = False
        targets = np.flatnonzero(is_pending & (labels != labels[probe]))
        if len(targets):
            size, target_sizes = sizes[probe], sizes[targets]
            dists = np.bitwise_count(bitmaps[targets] ^ bitmaps[probe]).sum(
                axis=1, dtype=np.int64
            )
            max_overlap = (
                size + target_sizes - np.maximum(dists, abs(size - target_sizes))
            ) // 2
            yield probe, targets[similarity.reached(max_overlap, size, target_sizes)]


def similar_in_tile(
    similarity: Similarity,
    tile: pa.Table,
    shingle_sets: list[np.ndarray],
    labels: np.ndarray,
) -> Iterator[tuple[int, int, float]]:
    """Verify candidate pairs and yield the row indices and Jaccard similarity of each match."""
    for probe, targets in candidates_in_tile(similarity, tile, labels):
        for target in targets:
            if labels[target] != labels[probe]:
                left = shingle_sets[probe]
                right = shingle_sets[target]
                overlap = np.count_nonzero(
                    left.take(left.searchsorted(right), mode="clip") == right
                )
                if similarity.reached(overlap, len(left), len(right)):
                    yield probe, target, overlap / (len(left) + len(right) - overlap)
