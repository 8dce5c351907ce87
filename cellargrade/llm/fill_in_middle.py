"""Apply the fill-in-the-middle (FIM) transformation of Bavarian et al. (2022) to training text.

Each text is split into prefix, middle and suffix, and the middle is moved to the end. This is done
in a single byte array: a sentinel is inserted before each segment, then one three-reversal rotation
moves the suffix ahead of the middle (``psm``) or of both other segments (``spm``). The inverse
rotation restores the text exactly. No shuffle is needed, and all random choices derive from a hash
of the id, so task retries produce the same output.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import with_struct_fields
from cellargrade.llm.words import NOT_SPACE, chunk_slices

PLAIN, PSM, SPM = "plain", "psm", "spm"

# Maximum bytes swapped from each end per reversal step, which bounds the extra memory used.
_SWAP_BYTES = 1 << 16
_IS_UTF8_START_BYTE = bytes(byte & 0xC0 != 0x80 for byte in range(256))
_RESULT_TYPE = pa.struct(
    {
        "text": pa.binary(),
        "n_units": pa.int64(),
        "form": pa.string(),
        "prefix_chars": pa.int64(),
        "middle_chars": pa.int64(),
    }
)


@dataclass(frozen=True)
class Sentinels:
    """Sentinel tokens that precede the three segments. No token may overlap itself or another.

    This prevents sentinel-free text from forming a spurious token with an adjacent sentinel.
    """

    prefix: str = "<P>"
    middle: str = "<M>"
    suffix: str = "<S>"

    def __post_init__(self):
        tokens = self.encoded()
        suffixes = [token[start:] for token in tokens for start in range(1, len(token))]
        has_nested = sum(inner in outer for inner in tokens for outer in tokens) > len(
            tokens
        )
        if has_nested or any(
            token.startswith(suffix) for token in tokens for suffix in suffixes
        ):
            raise ValueError(
                "Sentinels must differ, and must not contain or overlap each other"
            )

    def encoded(self) -> tuple[bytes, bytes, bytes]:
        return self.prefix.encode(), self.middle.encode(), self.suffix.encode()


def rearrange(
    docs: DataFrame,
    percent: int = 50,
    spm_percent: int = 80,
    seed: int = 42,
    by_character: bool = False,
    sentinels: Sentinels = Sentinels(),
) -> DataFrame:
    """Apply FIM to ``text`` in ``percent`` of rows, using SPM order for ``spm_percent`` of those.

    Both split points fall on unit boundaries. A unit is a word with its leading ASCII whitespace,
    or the text's trailing whitespace; with ``by_character``, it is a code point. Any segment may be
    empty.

    Adds ``n_units``, ``form``, and the segment lengths ``prefix_chars`` and ``middle_chars`` (in
    code points, null when the form is ``plain``). Empty texts, texts containing a sentinel and rows
    with a null id are always ``plain``. Null text becomes empty. Rows with duplicate ids are all
    kept and get the same random draws. Runtime is linear in the text length.
    """
    if not (0 <= percent <= 100 and 0 <= spm_percent <= 100):
        raise ValueError("Percentages must lie between 0 and 100")
    sentinel_tokens = sentinels.encoded()

    @F.arrow_udf(
        "text string, n_units long, form string, prefix_chars long, middle_chars long"
    )
    def apply_fim(texts: pa.Array, forms: pa.Array, split_draws: pa.Array) -> pa.Array:
        rows = zip(
            _iter_buffers(texts),
            forms.to_pylist(),
            split_draws.to_pylist(),
            strict=True,
        )
        results = (
            _rearrange_buffer(*row, by_character, sentinel_tokens) for row in rows
        )
        output, *metadata = pa.array(results, _RESULT_TYPE, size=len(texts)).flatten()
        return pa.StructArray.from_arrays(
            [output.view(pa.string()), *metadata], _RESULT_TYPE.names
        )

    split_draw_a, split_draw_b, fim_draw, spm_draw = _seeded_random_columns(seed)
    fim_order = F.when(spm_draw % 100 < spm_percent, SPM).otherwise(PSM)
    form = F.when(fim_draw % 100 < percent, fim_order).otherwise(PLAIN)
    return with_struct_fields(
        docs, apply_fim("text", form, F.array(split_draw_a, split_draw_b))
    )


def restore_text(
    text: Column | str, form: Column | str, sentinels: Sentinels = Sentinels()
) -> Column:
    """Invert ``rearrange`` using only its output text and ``form``.

    Returns null if the text is null, the form is unknown, or the sentinels do not match the form.
    """
    sentinel_tokens = sentinels.encoded()

    @F.arrow_udf("string")
    def restore(texts: pa.Array, forms: pa.Array) -> pa.Array:
        rows = zip(
            _iter_buffers(texts),
            forms.to_pylist(),
            texts.is_valid().to_pylist(),
            strict=True,
        )
        results = (
            _restore_buffer(text, form, sentinel_tokens) if valid else None
            for text, form, valid in rows
        )
        return pa.array(results, pa.binary(), size=len(texts)).view(pa.string())

    return restore(text, form)


def rotate(buffer: bytearray, start: int, pivot: int) -> None:
    """Swap ``buffer[start:pivot]`` and ``buffer[pivot:]`` in place."""
    _reverse(buffer, start, pivot)
    _reverse(buffer, pivot, len(buffer))
    _reverse(buffer, start, len(buffer))


def _reverse(buffer: bytearray, start: int, end: int) -> None:
    while size := min((end - start) // 2, _SWAP_BYTES):
        left = slice(start, start + size)
        right = slice(end - size, end)
        buffer[left], buffer[right] = buffer[right][::-1], buffer[left][::-1]
        start, end = start + size, end - size


def _seeded_random_columns(seed: int) -> list[Column]:
    """Return four unsigned 32-bit values from the start of the SHA-256 of the seed and ``doc_id``."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("doc_id").cast("string")), 256)
    return [
        F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)
    ]


def _iter_buffers(texts: pa.Array) -> Iterator[bytearray]:
    for chunk in chunk_slices(texts):
        yield from map(
            bytearray, texts[chunk].cast(pa.large_binary()).fill_null(b"").to_pylist()
        )


def _unit_offsets(buffer: bytearray, by_character: bool) -> np.ndarray:
    """Return the starting byte offset of each unit, followed by the text's end offset."""
    is_boundary = np.ones(len(buffer) + 1, bool)
    if by_character:
        is_boundary[1:-1] = np.frombuffer(buffer.translate(_IS_UTF8_START_BYTE), bool)[
            1:
        ]
    else:
        in_word = np.frombuffer(buffer.translate(NOT_SPACE), bool)
        is_boundary[1:-1] = in_word[:-1] > in_word[1:]
    return np.flatnonzero(is_boundary)


def _rearrange_buffer(
    buffer: bytearray,
    form: str,
    split_draws: list[int],
    by_character: bool,
    sentinel_tokens: tuple[bytes, ...],
) -> tuple:
    offsets = _unit_offsets(buffer, by_character)
    if form == PLAIN or not buffer or any(token in buffer for token in sentinel_tokens):
        return buffer, len(offsets) - 1, PLAIN, None, None
    middle, suffix = sorted(int(offsets[draw % len(offsets)]) for draw in split_draws)
    is_char_start = buffer.translate(_IS_UTF8_START_BYTE)
    char_counts = is_char_start.count(1, 0, middle), is_char_start.count(
        1, middle, suffix
    )
    for offset, token in zip(
        (suffix, middle, 0), reversed(sentinel_tokens), strict=True
    ):
        buffer[offset:offset] = token
    middle = middle + len(sentinel_tokens[0])
    suffix = suffix + len(sentinel_tokens[0]) + len(sentinel_tokens[1])
    rotate(buffer, middle if form == PSM else 0, suffix)
    return buffer, len(offsets) - 1, form, *char_counts


def _restore_buffer(
    buffer: bytearray, form: str | None, sentinel_tokens: tuple[bytes, ...]
) -> bytearray | None:
    if form == PLAIN:
        return buffer
    if any(buffer.count(token) != 1 for token in sentinel_tokens):
        return None
    prefix, middle, suffix = map(buffer.index, sentinel_tokens)
    if form == PSM and 0 == prefix < suffix < middle:
        rotate(buffer, suffix, middle)
    elif form == SPM and 0 == suffix < prefix < middle:
        rotate(buffer, 0, prefix)
    else:
        return None
    for offset, token in sorted(
        ((buffer.index(token), token) for token in sentinel_tokens), reverse=True
    ):
        del buffer[offset : offset + len(token)]
    return buffer
