"""Linear-time byte-level BPE encoding that exactly matches tiktoken, plus decoding.

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is the BPE
encoding of that pair's bytes (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023), so
no merges need to be applied. An Aho-Corasick automaton finds the longest token at each byte offset,
and the encoder tries shorter tokens and backtracks until all adjacent pairs are compatible. Only
one such sequence ends at any offset, so no offset is reached twice.

The automaton operates on strings, so bytes are represented as Latin-1 characters. No shuffle is
required. Each task holds the vocabulary and two bounded caches.
"""

import re
from array import array
from collections.abc import Iterator, Mapping, Sequence

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.llm.pieces import character_kinds, flatten_bytes, read_ranks, split
from cellargrade.llm.rows import broadcast
from cellargrade.llm.words import chunk_slices

MAX_IDS = 1 << 20
MEMO_PAIRS = 1 << 19
MEMO_PIECE_BYTES = 1 << 26

# Sentinel that precedes a piece's first token and marks a single byte as having no shorter prefix.
_NO_TOKEN = -1
# Python memory overhead per cached piece, excluding its bytes and token ids.
_BYTES_PER_ENTRY = 130


class Vocabulary:
    """A tiktoken vocabulary with precomputed merge metadata for the encoder.

    ``halves`` maps each token to the pair of tokens in its final merge. Multi-byte tokens that are
    unreachable by merging are omitted, and are used only when they match a whole piece.
    ``irregular`` contains the tokens whose merges do not occur in rank order.

    ``special`` tokens, such as sentinels, are assigned ids after the highest rank, in the order
    given. They are never produced by a merge.
    """

    def __init__(self, ranks: Mapping[bytes, int], special: Sequence[bytes] = ()):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("A byte-level vocabulary needs a token for every byte")
        ids = set(ranks.values())
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) + len(special) >= MAX_IDS:
            raise ValueError(f"Ranks must differ, and lie between 0 and {MAX_IDS - 1}")
        if not all(special) or len(set(special)) < len(special):
            raise ValueError("Special tokens must differ, and none may be empty")
        self.special = {
            token_bytes: token
            for token, token_bytes in enumerate(special, max(ids) + 1)
        }
        self.ranks = {token.decode("latin-1"): rank for token, rank in ranks.items()}
        self.spellings = {rank: token for token, rank in self.ranks.items()}
        self.spellings |= {
            token: token_bytes.decode("latin-1")
            for token_bytes, token in self.special.items()
        }
        self.halves, self.irregular = {}, set()
        for token_str, token in self.ranks.items():
            merges = self._merges(token_str)
            if merges and merges[-1][0] == token:
                self.halves[token] = merges[-1][2:]
                if any(
                    merge[0] > next_merge[0]
                    for merge, next_merge in zip(merges, merges[1:], strict=False)
                ):
                    self.irregular.add(token)

    @classmethod
    def read(cls, rank_file: str, special: Sequence[bytes] = ()) -> "Vocabulary":
        return cls(read_ranks(rank_file), special)

    def compatible(self, left: int, right: int) -> bool:
        """Return whether BPE encodes the pair's concatenated bytes as these same two tokens.

        Undo their merges in reverse order, checking at each step that no merge across the boundary
        would take priority.
        """
        token_strings = self.spellings
        merge_pairs = self.halves
        if left in self.irregular or right in self.irregular:
            merges = self._merges(token_strings[left] + token_strings[right])
            return all(merge[1] != len(token_strings[left]) for merge in merges)
        rank_limit = MAX_IDS
        while (
            self.ranks.get(token_strings[left] + token_strings[right], MAX_IDS)
            >= rank_limit
        ):
            # Merges of equal rank are applied left to right.
            if right in merge_pairs and (right >= left or left not in merge_pairs):
                rank_limit = right + 1
                right = merge_pairs[right][0]
            elif left in merge_pairs:
                rank_limit, left = left, merge_pairs[left][1]
            else:
                return True
        return False

    def _merges(self, text: str) -> list[tuple[int, int, int, int]]:
        """Run naive BPE on a short string, returning (token, boundary, left, right) per merge."""
        ranks = self.ranks
        boundaries = list(range(len(text) + 1))
        merges = []
        while True:
            spans = zip(boundaries, boundaries[1:], boundaries[2:], strict=False)
            candidates = [(ranks.get(text[a:c], MAX_IDS), b, a, c) for a, b, c in spans]
            token, boundary, start, end = min(candidates, default=[MAX_IDS] * 4)
            if token == MAX_IDS:
                return merges
            pair = ranks[text[start:boundary]], ranks[text[boundary:end]]
            merges.append((token, boundary, *pair))
            boundaries.remove(boundary)


class Encoder:
    """BPE encoder that caches encoded pieces and token pair compatibility."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._compatible = {}
        self._packed, self._packed_bytes = {}, 0
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        self._sizes = [0] * (max(vocabulary.spellings) + 1)
        self._next_shorter = [_NO_TOKEN] * len(self._sizes)
        reachable_tokens = {
            token_str: token
            for token_str, token in vocabulary.ranks.items()
            if len(token_str) == 1 or token in vocabulary.halves
        }
        for token_str, token in reachable_tokens.items():
            self._automaton.add_word(token_str, token)
            self._sizes[token] = len(token_str)
            prefix = token_str[:-1]
            while prefix and prefix not in reachable_tokens:
                prefix = prefix[:-1]
            self._next_shorter[token] = reachable_tokens.get(prefix, _NO_TOKEN)
        self._automaton.make_automaton()

    def lists(self, pieces: pa.Array, first: np.ndarray) -> pa.ListArray:
        """Encode the output of ``pieces.split`` into one list of token ids per text."""
        dict_encoded = pieces.dictionary_encode()
        distinct = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        get_cached = self._packed.get
        packed = pa.array(
            [get_cached(piece) or self._pack(piece) for piece in distinct], pieces.type
        )
        data, offsets = flatten_bytes(packed.take(dict_encoded.indices))
        return pa.ListArray.from_arrays(
            (offsets[first] // 4).astype(np.int32), data.view(np.int32)
        )

    def tokens(self, piece: bytes) -> list[int]:
        piece_str = piece.decode("latin-1")
        sizes = self._sizes
        next_shorter = self._next_shorter
        if piece_str in self._vocabulary.ranks:
            return [self._vocabulary.ranks[piece_str]]
        # Matches are ordered by end offset, so the longest match at each start is written last.
        longest_match = [_NO_TOKEN] * (len(piece) + 1)
        for end_index, token in self._automaton.iter(piece_str):
            longest_match[end_index + 1 - sizes[token]] = token

        ids = [_NO_TOKEN]
        offset = 0
        token = longest_match[0]
        pair_cache = self._compatible
        while token != _NO_TOKEN:
            is_compatible = pair_cache.get(ids[-1] * MAX_IDS + token)
            if is_compatible or (is_compatible is None and self._judge(ids[-1], token)):
                ids.append(token)
                offset += sizes[token]
                token = longest_match[offset]
            else:
                while next_shorter[token] == _NO_TOKEN:
                    token = ids.pop()
                    offset -= sizes[token]
                token = next_shorter[token]
        return ids[1:]

    def _pack(self, piece: bytes) -> bytes:
        if self._packed_bytes >= MEMO_PIECE_BYTES:
            self._packed.clear()
            self._packed_bytes = 0
        packed = self._packed[piece] = array("i", self.tokens(piece)).tobytes()
        self._packed_bytes += _BYTES_PER_ENTRY + len(piece) + len(packed)
        return packed

    def _judge(self, left: int, right: int) -> bool:
        if len(self._compatible) >= MEMO_PAIRS:
            self._compatible.clear()
        is_compatible = left == _NO_TOKEN or self._vocabulary.compatible(left, right)
        self._compatible[left * MAX_IDS + right] = is_compatible
        return is_compatible


def encode(
    docs: DataFrame, vocabulary: Vocabulary, special: Column | bool = False
) -> DataFrame:
    """Tokenize the ``text`` column with ``token_ids`` and add the result as ``ids``."""
    return docs.withColumn(
        "ids", token_ids(docs.sparkSession, "text", vocabulary, special)
    )


def token_ids(
    spark: SparkSession,
    text: Column | str,
    vocabulary: Vocabulary,
    special: Column | bool = False,
) -> Column:
    """Encode text as an array of token ids. Null or empty text produces an empty array.

    Each match of ``pieces.SPLIT_PATTERN`` is encoded independently, regardless of length. In rows
    where ``special`` is true, special tokens map to their ids and the segments between them are
    encoded as separate texts. If two start at the same offset, the longer one is used. Where
    ``special`` is false or null, they are encoded as plain text to prevent special token injection.
    """
    load_broadcast = broadcast(spark, (vocabulary, character_kinds()))

    @F.arrow_udf("array<int>")
    def encode_texts(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        vocabulary, char_classes = load_broadcast()
        encoder = Encoder(vocabulary)
        for texts, allow_special in batches:
            for chunk in chunk_slices(texts):
                if vocabulary.special and allow_special[chunk].true_count:
                    segments, separator_ids = _split_on_special_tokens(
                        texts[chunk], allow_special[chunk], vocabulary.special
                    )
                    yield _concat_segment_ids(
                        encoder.lists(*split(segments, char_classes)), separator_ids
                    )
                else:
                    yield encoder.lists(*split(texts[chunk], char_classes))

    return encode_texts(text, F.lit(special))


def to_bytes(spark: SparkSession, ids: Column | str, vocabulary: Vocabulary) -> Column:
    """Convert token ids to a struct of ``decoded`` bytes and ``packed`` ids for a data loader.

    Ids are packed as little-endian 32-bit integers. A partial sequence may decode to invalid UTF-8.
    A null list is treated as empty. A list containing a null or out-of-vocabulary id decodes to
    null, and a null id is packed with all bits set.

    When applied directly to ``token_ids``, both UDFs run in the same Python worker.
    """
    token_strings = map(vocabulary.spellings.get, range(max(vocabulary.spellings) + 1))
    decode_table = pa.array(
        [token and token.encode("latin-1") for token in token_strings], pa.binary()
    )
    load_decode_table = broadcast(spark, decode_table)

    @F.arrow_udf("decoded binary, packed binary")
    def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        decode_table = load_decode_table()
        for id_lists in batches:
            packed = _packed(id_lists)
            for chunk in chunk_slices(packed):
                fields = [
                    _decode_packed_ids(packed[chunk], decode_table),
                    packed[chunk],
                ]
                yield pa.StructArray.from_arrays(fields, ["decoded", "packed"])

    return decode_ids(ids)


def _split_on_special_tokens(
    texts: pa.Array, allow_special: pa.Array, special: Mapping[bytes, int]
) -> tuple[pa.Array, np.ndarray]:
    """Split texts on special tokens. Return the segments and the token id after each, if any."""
    special_pattern = re.compile(
        b"(%s)" % b"|".join(map(re.escape, sorted(special, key=len, reverse=True)))
    )
    raw_texts = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    segments, separator_ids = [], []
    for raw_text, is_allowed in zip(raw_texts, allow_special.to_pylist(), strict=True):
        parts = special_pattern.split(raw_text) if is_allowed else [raw_text]
        segments += parts[::2]
        separator_ids += [*map(special.get, parts[1::2]), _NO_TOKEN]
    return pa.array(segments, pa.large_binary()), np.array(separator_ids, np.int32)


def _concat_segment_ids(
    segments: pa.ListArray, separator_ids: np.ndarray
) -> pa.ListArray:
    """Concatenate each text's encoded segments, inserting the special token ids between them."""
    ends = segments.offsets.to_numpy()[1:]
    has_separator = separator_ids != _NO_TOKEN
    ids = np.insert(
        segments.values.to_numpy(), ends[has_separator], separator_ids[has_separator]
    )
    offsets = np.concatenate([[0], (ends + np.cumsum(has_separator))[~has_separator]])
    return pa.ListArray.from_arrays(offsets.astype(np.int32), ids)


def _packed(id_lists: pa.ListArray) -> pa.BinaryArray:
    sizes = 4 * id_lists.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    data = id_lists.flatten().fill_null(-1).to_numpy().astype("<i4", copy=False)
    buffers = [
        None,
        pa.py_buffer(np.concatenate([[0], np.cumsum(sizes)])),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(id_lists), buffers).cast(
        pa.binary()
    )


def _decode_packed_ids(
    packed: pa.BinaryArray, decode_table: pa.BinaryArray
) -> pa.BinaryArray:
    data, offsets = flatten_bytes(packed)
    ids = data.view("<u4")
    tokens = decode_table.take(pa.array(ids, mask=ids >= len(decode_table)))
    return pc.binary_join(
        pa.ListArray.from_arrays((offsets // 4).astype(np.int32), tokens), b""
    )
