"""Tokenisation of texts into bigrams of token ids, for a vocabulary of any size.

The most frequent words (the head) are broadcast. Any remaining words (the tail) are resolved with a
single join. Each block of texts looks up each distinct word only once, which avoids hot join keys,
and head words never enter the join.
"""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import Scratch, broadcast, bloom_prefilter
from cellargrade.llm.words import Words, chunk_batches

# Special token ids. BOUNDARY ends each text and also serves as the context of its first word.
BOUNDARY, UNKNOWN, FIRST_WORD = 0, 1, 2


class Bigrams(NamedTuple):
    """Concatenated tokens for a chunk of texts.

    ``owners`` maps each token to the index of its text in ``labels``. ``brought`` holds the extra
    values joined from the tail table, with one column per tail token in order of occurrence.
    """

    labels: np.ndarray
    owners: np.ndarray
    tokens: np.ndarray
    brought: np.ndarray | None = None

    def keys(self) -> np.ndarray:
        """Return bigram keys with the context in the high 32 bits and the token in the low 32."""
        return (np.roll(self.tokens, 1) << 32) | self.tokens


BigramMapper = Callable[[Bigrams], pa.RecordBatch]


class TokenisedTexts:
    """Exposes a DataFrame with ``label`` (long) and ``text`` columns as chunks of ``Bigrams``.

    ``head`` holds the hashes of the broadcast words in token id order. ``tail`` maps each remaining
    ``word`` hash to its ``token`` id, optionally followed by extra integer columns.
    """

    def __init__(
        self,
        texts: DataFrame,
        head: np.ndarray,
        tail: DataFrame | None,
        scratch: Scratch,
    ):
        self._texts = texts
        self._load_head = broadcast(texts.sparkSession, head)
        self._answered = None
        if tail is not None:
            blocks = scratch.stored(_blocks(texts, self._load_head))
            lookups = blocks.select(
                "block", F.posexplode("outside").alias("slot", "word")
            )
            matches = bloom_prefilter(lookups, tail, "word").join(
                tail.hint("merge"), "word"
            )
            matches = (
                matches.drop("word")
                .withColumnRenamed("block", "asker")
                .groupBy("asker")
            )
            self._answered = blocks.drop("outside").groupBy("block").cogroup(matches)

    def map(self, mapper_factory: Callable[[], BigramMapper], schema: str) -> DataFrame:
        """Call ``mapper_factory`` once per task and apply the resulting mapper to each chunk."""
        load_head, mapper_cache = self._load_head, []

        def map_head_only(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            head = pd.Index(load_head())
            mapper = mapper_factory()
            for chunk in chunk_batches(batches):
                lengths, tokens, _ = _tokenise(chunk["text"], head)
                yield mapper(
                    Bigrams(chunk["label"].to_numpy(), _text_indices(lengths), tokens)
                )

        def map_with_tail(block: pa.Table, matches: pa.Table) -> pa.Table:
            if not mapper_cache:
                mapper_cache.append(mapper_factory())
            return pa.table(mapper_cache[0](_resolve_tail_tokens(block, matches)))

        if self._answered is None:
            return self._texts.mapInArrow(map_head_only, schema)
        return self._answered.applyInArrow(map_with_tail, schema)


def _tokenise(
    texts: pa.Array, head: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return per-text token counts, concatenated token ids, and the hashes of ``UNKNOWN`` words."""
    words = Words(texts, fold_case=True)
    hashes = words.hashes().view(np.int64)
    head_indices = head.get_indexer(hashes)
    has_words = words.counts > 0
    tokens = np.where(head_indices < 0, UNKNOWN, head_indices + FIRST_WORD)
    tokens = np.insert(tokens, words.first[1:][has_words], BOUNDARY)
    return words.counts + has_words, tokens, hashes[head_indices < 0]


def _text_indices(lengths: np.ndarray) -> np.ndarray:
    return np.repeat(np.arange(len(lengths)), lengths)


def _blocks(texts: DataFrame, load_head: Callable[[], np.ndarray]) -> DataFrame:
    """Tokenise texts in blocks, storing each text's ``tokens`` as byte-transposed int32 values.

    A negative token is the bitwise complement of a ``slot``: an index into the block's distinct
    non-head words, which are listed in the ``outside`` column of the block's first row.
    """

    def tokenise(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head = pd.Index(load_head())
        for block_id, chunk in enumerate(
            chunk_batches(batches), TaskContext.get().partitionId() << 32
        ):
            lengths, tokens, unknown_hashes = _tokenise(chunk["text"], head)
            slots, unique_hashes = pd.factorize(unknown_hashes)
            tokens[tokens == UNKNOWN] = ~slots
            bytes_by_text = np.split(
                tokens.astype("<i4").view(np.uint8).reshape(-1, 4), np.cumsum(lengths)
            )
            offsets = np.array([0] + [len(unique_hashes)] * len(chunk), np.int32)
            columns = {
                "block": np.full(len(chunk), block_id),
                "label": chunk["label"],
                "tokens": [
                    token_bytes.T.tobytes() for token_bytes in bytes_by_text[:-1]
                ],
                "outside": pa.ListArray.from_arrays(offsets, unique_hashes),
            }
            yield pa.record_batch(columns)

    return texts.mapInArrow(
        tokenise, "block long, label long, tokens binary, outside array<long>"
    )


def _resolve_tail_tokens(block: pa.Table, matches: pa.Table) -> Bigrams:
    """Decode a block, replacing slots with tail token ids. Unmatched slots become ``UNKNOWN``."""
    bytes_by_text = [
        np.frombuffer(raw, np.uint8).reshape(4, -1).T
        for raw in block["tokens"].to_pylist()
    ]
    tokens = np.frombuffer(np.concatenate(bytes_by_text).tobytes(), "<i4").astype(
        np.int64
    )
    _, slots, tail_tokens, *extra_cols = (
        column.to_numpy() for column in matches.columns
    )
    indices = pd.Index(slots).get_indexer(~tokens[tokens < 0])
    tokens[tokens < 0] = np.append(tail_tokens, UNKNOWN)[indices]
    tail_values = np.array([values[indices[indices >= 0]] for values in extra_cols])
    return Bigrams(
        block["label"].to_numpy(),
        _text_indices(list(map(len, bytes_by_text))),
        tokens,
        tail_values,
    )
