"""Vectorized pre-tokenization of Arrow columns for byte-level BPE.

Text is split into pieces before BPE merges are applied, and no token crosses a piece boundary.
Splitting uses array operations, and the pieces share the column's data buffer.
"""

import base64
import os
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken

# Pre-tokenization pattern: each match is one piece.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")
_OTHER, _LETTER, _NUMBER, _SPACE = range(4)

# The vocabulary is broadcast, so its file size is capped.
MAX_RANK_FILE_BYTES = 1 << 24


def read_ranks(path: str) -> dict[bytes, int]:
    """Load token ranks from a tiktoken file. Bare filenames resolve against ``TOKENIZER_DIR``."""
    if not os.path.dirname(path):
        path = os.path.join(os.environ["TOKENIZER_DIR"], path)
    if os.path.getsize(path) > MAX_RANK_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as rank_file:
        entries = filter(None, map(bytes.split, rank_file))
        return {base64.b64decode(token): int(rank) for token, rank in entries}


@cache
def character_kinds() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other.

    Unicode versions differ between libraries, so the classes are derived from tiktoken itself,
    which drops any character its pattern does not match.
    """
    all_chars = (
        np.r_[:0xD800, 0xE000:0x110000].astype("<u4").tobytes().decode("utf-32-le")
    )
    byte_ranks = {bytes([byte]): byte for byte in range(256)}
    char_classes = np.full(0x110000, _OTHER, np.uint8)
    for char_class, pattern in {
        _LETTER: r"\p{L}+",
        _NUMBER: r"\p{N}+",
        _SPACE: r"\s+",
    }.items():
        encoding = tiktoken.Encoding(
            "sieve", pat_str=pattern, mergeable_ranks=byte_ranks, special_tokens={}
        )
        matched = bytes(encoding.encode_ordinary(all_chars)).decode()
        char_classes[np.frombuffer(matched.encode("utf-32-le"), "<u4")] = char_class
    return char_classes


def split(texts: pa.Array, char_classes: np.ndarray) -> tuple[pa.Array, np.ndarray]:
    """Split whole texts into ``SPLIT_PATTERN`` matches in linear time. Nulls produce no pieces.

    Also returns the index of each text's first piece, followed by the total piece count.
    """
    data, offsets = flatten_bytes(texts)
    boundaries = np.flatnonzero(_piece_boundaries(data, offsets, char_classes))
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    pieces = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    return pieces, np.searchsorted(boundaries, offsets)


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a string or binary array's concatenated bytes and its offsets, including the end."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def _classify_bytes(data: np.ndarray, char_classes: np.ndarray) -> np.ndarray:
    """Return the character class of each UTF-8 byte. Bytes outside a sequence are ``_OTHER``."""
    ascii_lookup = char_classes[:0x80].tobytes() + bytes([_OTHER]) * 0x80
    byte_classes = np.frombuffer(bytearray(data).translate(ascii_lookup), np.uint8)
    lead_offsets = np.flatnonzero(data >= 0xC0)
    widths = 2 + (data[lead_offsets] >= 0xE0) + (data[lead_offsets] >= 0xF0)
    for width in (2, 3, 4):
        starts = lead_offsets[widths == width]
        code_points = data[starts].astype(np.int32) & (0x7F >> width)
        for i in range(1, width):
            next_bytes = data.take(starts + i, mode="clip")
            is_valid = _is_continuation_byte(next_bytes) & (starts + i < len(data))
            starts = starts[is_valid]
            code_points = ((code_points << 6) | (next_bytes & 0x3F))[is_valid]
        byte_classes[starts + np.arange(width)[:, None]] = char_classes.take(
            code_points, mode="clip"
        )
    return byte_classes


def _is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return (data & 0xC0) == 0x80


def _piece_boundaries(
    data: np.ndarray, offsets: np.ndarray, char_classes: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of piece boundaries, with one entry per byte plus one for the end."""
    byte_classes = _classify_bytes(data, char_classes)
    is_text_start = np.zeros(len(data) + 1, bool)
    is_text_start[offsets] = True
    is_boundary = is_text_start.copy()
    is_boundary[1:-1] |= byte_classes[1:] != byte_classes[:-1]

    # Split off the last character of a whitespace run. An ASCII space attaches to the next piece.
    is_space = byte_classes == _SPACE
    last_spaces = np.flatnonzero(is_space[:-1] & ~is_space[1:] & ~is_text_start[1:-1])
    is_boundary[last_spaces[data[last_spaces] == ord(" ")] + 1] = False
    for _ in range(2):
        last_spaces -= _is_continuation_byte(data[last_spaces])
    is_boundary[last_spaces] = True

    apostrophes = np.flatnonzero((data == ord("'")) & is_boundary[:-1])
    for suffix in _CONTRACTIONS:
        starts = apostrophes
        for i, letter in enumerate(suffix, 1):
            starts = starts[~is_text_start[starts + i]]
            starts = starts[data[starts + i] == letter]
        is_boundary[starts + 1] = False
        is_boundary[starts + 1 + len(suffix)] = True
    return is_boundary
