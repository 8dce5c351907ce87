"""Document scoring by cross-entropy difference, following Moore and Lewis (2010).

Trains two bigram models with the same vocabulary and effective size: a target model on the target
documents and a background model on the whole corpus. The lower a document's target loss relative
to its background loss, the more similar it is to the target.

Both models use interpolated absolute discounting. The target discount is one, so a document gains
nothing just from being in the training data. The background discount is scaled by the ratio of
corpus size to target size, giving it the resolution of a target-sized sample while still using
every document.

Each token is first scored as if its bigram were unseen, which needs only unigram statistics. The
corrections for observed bigrams are stored in a table. Only the most frequent are broadcast and
looked up map-side, which keeps hot keys out of the shuffle join used for the rest. The vocabulary
is split the same way (see ``lm_tokens``). Neither broadcast limit affects the scores.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.exchange import BLOCK_SCHEMA, Exchange
from cellargrade.llm.lm_tokens import FIRST_WORD, Bigrams, TokenisedTexts, BigramMapper
from cellargrade.llm.ranks import with_rank
from cellargrade.llm.rows import (
    Scratch,
    broadcast,
    most_frequent,
    deduplicate_by_id,
    stored,
    total_text_bytes,
)
from cellargrade.llm.words import Words, chunk_batches

BROADCAST_WORDS = 1 << 20
BROADCAST_BIGRAMS = 1 << 19

_MAX_TOKENS = 1 << 31
_BYTES_PER_WORD = 5
_MODELS = ("target", "background")
_BIGRAM_PART_EXPRS = {
    "context": "shiftright(bigram, 32)",
    "token": "bigram & 4294967295",
}
_STATISTICS = (*_MODELS, *(f"{model}_discounted" for model in _MODELS))
_BIGRAM_COUNTS_DTYPE = np.dtype(
    [("bigram", "<i8"), ("target", "<i8"), ("background", "<i8")]
)
_DOC_BIGRAM_DTYPE = np.dtype([("bigram", "<i8"), ("doc_id", "<i8")])
_DOC_LOSS_DTYPE = np.dtype([(name, "<i8") for name in ("doc_id", "n_tokens", *_MODELS)])
# Losses are summed as fixed-point integers so that scores do not depend on summation order.
_UNITS_PER_BIT = 1 << 24


class Smoothing:
    """Discounts and unigram statistics for both models. Row 0 belongs to the target model.

    ``statistics`` has one row per entry in ``_STATISTICS`` and one column per non-tail token.
    """

    def __init__(
        self,
        discounts: list[int],
        corpus_sizes: list[int],
        n_words: int,
        statistics: np.ndarray,
    ):
        self.discounts = np.array(discounts)[:, None]
        self.padded_sizes = np.array(corpus_sizes)[:, None] + self.discounts * (
            FIRST_WORD + n_words
        )
        self.statistics = statistics

    def statistics_of(
        self, tokens: np.ndarray, tail_stats: np.ndarray | None
    ) -> np.ndarray:
        """Return one column of statistics per token, using ``tail_stats`` for tail tokens."""
        stats = self.statistics.take(tokens, axis=1, mode="clip")
        if tail_stats is not None:
            stats[:, tokens >= self.statistics.shape[1]] = tail_stats
        return stats

    def losses(
        self,
        context_stats: np.ndarray,
        token_stats: np.ndarray,
        counts: np.ndarray | int = 0,
    ):
        """Compute each token's fixed-point loss under both models."""
        context_counts, discount_mass = np.split(np.maximum(context_stats, 1), 2)
        discounted_counts = np.maximum(counts - self.discounts, 0)
        backoff_mass = discount_mass * (
            (token_stats[:2] + self.discounts) / self.padded_sizes
        )
        return np.round(
            np.log2(context_counts / (discounted_counts + backoff_mass))
            * _UNITS_PER_BIT
        )


@dataclass(frozen=True)
class LanguageModels:
    """The fitted target and background models.

    ``head`` and ``tail`` hold the vocabulary in the format ``TokenisedTexts`` expects. ``tail`` is
    ``None`` if the whole vocabulary fits in the head. ``bigrams`` holds each ``bigram``, its count
    ``n``, and one column per model with the fixed-point loss reduction over an unseen bigram.
    """

    head: np.ndarray
    smoothing: Smoothing
    bigrams: DataFrame
    tail: DataFrame | None


def fit_models(
    docs: DataFrame, is_target: Column, broadcast_words: int = BROADCAST_WORDS
) -> LanguageModels:
    """Fit the background model on all ``docs`` and the target model on rows matching ``is_target``.

    Texts are split on ASCII whitespace, and only A to Z are lowercased. The vocabulary contains
    words that occur at least twice in the target; all others map to a single unknown token. Null
    texts and texts without words are ignored, and a null ``is_target`` is treated as false. A model
    with no training text assigns uniform probabilities.
    """
    spark = docs.sparkSession
    texts = docs.select(is_target.eqNullSafe(True).cast("long").alias("label"), "text")
    head, tail, n_words = _vocabulary(texts.where("label = 1"), broadcast_words)
    exchange = Exchange.sized(
        spark, _BIGRAM_COUNTS_DTYPE, total_text_bytes(docs) // _BYTES_PER_WORD
    )

    def count_bigrams(chunk: Bigrams) -> pa.RecordBatch:
        sums = _sum_by_key(
            chunk.keys(), chunk.labels[chunk.owners], np.ones(len(chunk.owners))
        )
        return exchange.pack(exchange.records(*sums))

    with Scratch(spark) as scratch:
        blocks = TokenisedTexts(texts, head, tail, scratch).map(
            lambda: count_bigrams, BLOCK_SCHEMA
        )
        counts = scratch.superseding(_aggregate_blocks(exchange, blocks))
        n_target, n_total = corpus_sizes = [
            n or 0 for n in counts.select(*map(F.sum, _MODELS)).first()
        ]
        discounts = [1, round(n_total / n_target) if n_target else 1]
        stat_exprs = [
            *_MODELS,
            *(F.least(m, F.lit(d)) for m, d in zip(_MODELS, discounts)),
        ]
        token_stats = counts.groupBy(
            F.expr(_BIGRAM_PART_EXPRS["context"]).alias("token")
        ).agg(
            *(
                F.sum(expr).alias(name)
                for expr, name in zip(stat_exprs, _STATISTICS, strict=True)
            )
        )
        if tail is not None:
            token_stats = scratch.stored(token_stats)
            tail = stored(tail.join(token_stats.hint("merge"), "token"))
        statistics = np.zeros((len(_STATISTICS), FIRST_WORD + len(head)))
        head_stats = token_stats.where(F.col("token") < statistics.shape[1]).toArrow()
        statistics[:, head_stats["token"].to_numpy()] = [
            head_stats[n].to_numpy() for n in _STATISTICS
        ]
        smoothing = Smoothing(discounts, corpus_sizes, n_words, statistics)
        # Prune bigrams discounted to zero in both models, since they score the same as unseen ones.
        pruned = counts.where(f"target > 1 OR background > {discounts[1]}")
        return LanguageModels(
            head, smoothing, stored(_build_bigram_table(pruned, smoothing, tail)), tail
        )


def score_documents(
    docs: DataFrame, models: LanguageModels, broadcast_bigrams: int = BROADCAST_BIGRAMS
) -> DataFrame:
    """Score each document by its cross-entropy difference.

    Returns ``doc_id``, ``n_tokens``, ``target_loss``, ``background_loss`` and ``score``. Losses are
    mean bits per token, counting each word and the end-of-text token. ``score`` is the target loss
    minus the background loss, so lower is more similar to the target. Null texts and texts without
    words have zero tokens and null losses and score. Identical texts get identical scores.
    """
    spark = docs.sparkSession
    texts = deduplicate_by_id(docs).select(
        F.col("doc_id").cast("long").alias("label"), "text"
    )
    frequent = most_frequent(models.bigrams, "n", broadcast_bigrams)
    load_frequent = broadcast(
        spark, {name: frequent[name].to_numpy() for name in _BIGRAM_COUNTS_DTYPE.names}
    )
    load_smoothing = broadcast(spark, models.smoothing)
    n_records = max(total_text_bytes(texts) // _BYTES_PER_WORD, models.bigrams.count())
    doc_exchange, model_exchange, loss_exchange = (
        Exchange.sized(spark, dtype, n_records)
        for dtype in (_DOC_BIGRAM_DTYPE, _BIGRAM_COUNTS_DTYPE, _DOC_LOSS_DTYPE)
    )

    def make_broadcast_scorer() -> BigramMapper:
        lookup = load_frequent()
        smoothing = load_smoothing()
        index = pd.Index(lookup["bigram"])
        corrections = np.array([np.append(lookup[model], 0) for model in _MODELS])

        def score_chunk(chunk: Bigrams) -> pa.RecordBatch:
            token_stats = smoothing.statistics_of(chunk.tokens, chunk.brought)
            losses = smoothing.losses(np.roll(token_stats, 1, axis=1), token_stats)
            losses -= corrections.take(index.get_indexer(chunk.keys()), axis=1)
            sums = [
                np.bincount(chunk.owners, weights, len(chunk.labels))
                for weights in (None, *losses)
            ]
            return loss_exchange.pack(loss_exchange.records(chunk.labels, *sums))

        return score_chunk

    def make_rare_bigram_packer() -> BigramMapper:
        index = pd.Index(load_frequent()["bigram"])

        def pack_rare_bigrams(chunk: Bigrams) -> pa.RecordBatch:
            bigrams = chunk.keys()
            is_rare = index.get_indexer(bigrams) < 0
            return doc_exchange.pack(
                doc_exchange.records(
                    bigrams[is_rare], chunk.labels[chunk.owners[is_rare]]
                )
            )

        return pack_rare_bigrams

    def pack_corrections(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield model_exchange.pack(
                model_exchange.records(
                    *(batch[name].to_numpy() for name in _BIGRAM_COUNTS_DTYPE.names)
                )
            )

    def score_rare(doc_blocks: pa.Table, model_blocks: pa.Table) -> pa.Table:
        occurrences = doc_exchange.unpack(doc_blocks)
        lookup = model_exchange.unpack(model_blocks)
        indices = pd.Index(lookup["bigram"]).get_indexer(occurrences["bigram"])
        doc_ids = occurrences["doc_id"][indices >= 0]
        corrections = lookup.take(indices[indices >= 0])
        sums = _sum_by_key(
            doc_ids, np.zeros(len(doc_ids)), *(-corrections[model] for model in _MODELS)
        )
        return pa.table(loss_exchange.pack(loss_exchange.records(*sums)))

    tokenised = TokenisedTexts(texts, models.head, models.tail, Scratch(spark))
    rare = doc_exchange.grouped(tokenised.map(make_rare_bigram_packer, BLOCK_SCHEMA))
    rare = rare.cogroup(
        model_exchange.grouped(
            models.bigrams.drop("n").mapInArrow(pack_corrections, BLOCK_SCHEMA)
        )
    )
    partials = tokenised.map(make_broadcast_scorer, BLOCK_SCHEMA).union(
        rare.applyInArrow(score_rare, BLOCK_SCHEMA)
    )
    divisor = F.col("n_tokens") * _UNITS_PER_BIT
    mean_losses = [
        F.try_divide(model, divisor).alias(f"{model}_loss") for model in _MODELS
    ]
    losses = _aggregate_blocks(loss_exchange, partials).select(
        "doc_id", "n_tokens", *mean_losses
    )
    return losses.withColumn("score", F.col("target_loss") - F.col("background_loss"))


def _count_words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        hashes = Words(chunk["text"], fold_case=True).hashes().view(np.int64)
        yield pa.record_batch(
            list(np.unique(hashes, return_counts=True)), ["word", "n"]
        )


def _vocabulary(
    target: DataFrame, max_head_size: int
) -> tuple[np.ndarray, DataFrame | None, int]:
    """Return ``(head, tail, n_words)`` for the words that occur at least twice in ``target``."""
    partial_counts = target.mapInArrow(_count_words, "word long, n long")
    with Scratch(target.sparkSession) as scratch:
        words = scratch.stored(
            partial_counts.groupBy("word").agg(F.sum("n").alias("n")).where("n > 1")
        )
        frequent = most_frequent(words, "n", max_head_size)
        n_words = words.count()
        head = np.sort(frequent["word"].to_numpy())
        if n_words == len(head):
            return head, None, n_words
        if FIRST_WORD + n_words > _MAX_TOKENS:
            raise ValueError(f"{n_words} words are more than 32-bit tokens can number")
        tail_words = (
            words.where(F.col("n") < min(frequent["n"].to_pylist()))
            if len(head)
            else words
        )
        ranked, _ = with_rank(tail_words.selectExpr("'' AS group", "word"), "word")
    return (
        head,
        ranked.selectExpr("word", f"rank + {FIRST_WORD + len(head)} AS token"),
        n_words,
    )


def _build_bigram_table(
    counts: DataFrame, smoothing: Smoothing, tail: DataFrame | None
) -> DataFrame:
    """Build ``LanguageModels.bigrams``, joining statistics only for tail contexts and tokens."""
    load_smoothing = broadcast(counts.sparkSession, smoothing)
    has_tail = tail is not None
    n_head = smoothing.statistics.shape[1]
    for part, token_expr in _BIGRAM_PART_EXPRS.items() if has_tail else ():
        prefixed_tail = tail.selectExpr(
            f"token AS {part}", *(f"{s} AS {part}_{s}" for s in _STATISTICS)
        )
        tail_counts = counts.withColumn(part, F.expr(token_expr)).where(
            F.col(part) >= n_head
        )
        joined = tail_counts.join(prefixed_tail.hint("merge"), part).drop(part)
        counts = counts.where(F.expr(token_expr) < n_head).unionByName(joined, True)

    def compute_corrections(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        smoothing = load_smoothing()
        for batch in batches:
            bigrams = batch["bigram"].to_numpy()
            part_stats = []
            for part, tokens in zip(
                _BIGRAM_PART_EXPRS, (bigrams >> 32, bigrams & 0xFFFFFFFF), strict=True
            ):
                stat_cols = [f"{part}_{name}" for name in _STATISTICS]
                in_tail = tokens >= n_head
                tail_stats = (
                    _batch_to_matrix(batch.select(stat_cols).filter(in_tail))
                    if has_tail
                    else None
                )
                part_stats.append(smoothing.statistics_of(tokens, tail_stats))
            observed_losses = smoothing.losses(
                *part_stats, _batch_to_matrix(batch.select(_MODELS))
            )
            corrections = (smoothing.losses(*part_stats) - observed_losses).astype(
                np.int64
            )
            yield pa.record_batch(
                [bigrams, *corrections, batch["background"]],
                [*_BIGRAM_COUNTS_DTYPE.names, "n"],
            )

    return counts.mapInArrow(
        compute_corrections, "bigram long, target long, background long, n long"
    )


def _batch_to_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return np.array([column.to_numpy() for column in batch.columns])


def _sum_by_key(keys: np.ndarray, *values: np.ndarray) -> list[np.ndarray]:
    """Return the sorted unique keys, followed by the per-key sums of each array in ``values``."""
    unique_keys, group_ids = np.unique(keys, return_inverse=True)
    return [
        unique_keys,
        *(np.bincount(group_ids, column, len(unique_keys)) for column in values),
    ]


def _aggregate_blocks(exchange: Exchange, blocks: DataFrame) -> DataFrame:
    """Group the packed records by their first field and sum the remaining fields."""
    field_names = exchange.record.names

    def combine(records: np.ndarray) -> np.ndarray:
        return exchange.records(*_sum_by_key(*(records[name] for name in field_names)))

    def aggregate_bucket(bucket: pa.Table) -> pa.Table:
        sums = combine(exchange.unpack(bucket))
        return pa.table({name: sums[name] for name in field_names})

    return exchange.grouped(blocks, combine).applyInArrow(
        aggregate_bucket, ", ".join(f"{n} long" for n in field_names)
    )
