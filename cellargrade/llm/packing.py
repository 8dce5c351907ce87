"""Pack documents into training sequences using best-fit bin packing with conflict constraints.

Each sequence (bin) holds at most one document per source and per duplicate cluster, so a model
cannot predict a document from a duplicate in the same context. Documents are hash-partitioned into
shards of a few thousand, which spreads skewed sources and clusters evenly, and each shard is packed
with best-fit decreasing. The shard's most frequent source is packed first: those documents each
need their own bin, which the others then fill. Only token counts are shuffled, never text.
"""

import bisect
import math
from collections import Counter
from collections.abc import Hashable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cellargrade.llm.rows import deduplicate_by_id

SEQUENCE_TOKENS = 2048
DOCS_PER_SHARD = 4096

_PLACEMENT_FIELDS = {
    "doc_id": pa.int64(),
    "piece": pa.int32(),
    "token_start": pa.int64(),
    "n_tokens": pa.int64(),
    "bin_id": pa.int64(),
    "bin_offset": pa.int64(),
    "source": pa.string(),
    "cluster": pa.string(),
}


def pack_documents(
    docs: DataFrame,
    n_tokens: Column,
    source: Column,
    cluster: Column,
    capacity: int = SEQUENCE_TOKENS,
    docs_per_shard: int = DOCS_PER_SHARD,
    unique_ids: bool = False,
) -> DataFrame:
    """Assign every token of every document to a bin of ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``piece``, ``token_start`` and ``n_tokens`` within the
    document, ``bin_id`` and ``bin_offset``, and ``source`` and ``cluster`` as strings. Only
    documents longer than a bin are split, into full bins and a remainder. A document with no tokens
    gets one row with a null bin. A null source or cluster never conflicts. Ties are broken by the
    smaller ``doc_id`` and the older bin, so the result is independent of row order. Set
    ``unique_ids`` to skip deduplication when ids are known to be unique and non-null.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    docs = docs if unique_ids else deduplicate_by_id(docs)
    n_shards = max(1, math.ceil(docs.count() / docs_per_shard))
    doc_sizes = docs.select(
        F.pmod(F.xxhash64(F.col("doc_id").cast("long")), n_shards).alias("shard"),
        F.col("doc_id").cast("long"),
        F.greatest(n_tokens, F.lit(0)).cast("long").alias("n_tokens"),
        source.cast("string").alias("source"),
        cluster.cast("string").alias("cluster"),
    )

    def pack_shard(shard: pa.Table) -> pa.Table:
        shard_id = shard["shard"][0].as_py()
        records = zip(
            *(column.to_pylist() for column in shard.columns[1:]), strict=True
        )
        pieces = [
            (
                doc_id,
                start // capacity,
                start,
                min(capacity, size - start),
                *conflict_keys,
            )
            for doc_id, size, *conflict_keys in records
            for start in range(0, max(size, 1), capacity)
        ]
        source_counts = Counter(piece[4] for piece in pieces if piece[4] is not None)
        top_source = max(sorted(source_counts), key=source_counts.get, default="")
        pieces.sort(key=lambda piece: (piece[4] != top_source, -piece[3], piece[:2]))
        placements = best_fit([piece[3:] for piece in pieces], capacity)
        rows = [
            (
                *piece[:4],
                None if bin_id is None else bin_id * n_shards + shard_id,
                offset,
                *piece[4:],
            )
            for piece, (bin_id, offset) in zip(pieces, placements, strict=True)
        ]
        return pa.Table.from_struct_array(pa.array(rows, pa.struct(_PLACEMENT_FIELDS)))

    schema = (
        "doc_id long, piece int, token_start long, n_tokens long, bin_id long, bin_offset long, "
        "source string, cluster string"
    )
    return doc_sizes.groupBy("shard").applyInArrow(pack_shard, schema)


def best_fit(
    items: Sequence[tuple[int, Hashable, Hashable]], capacity: int
) -> Iterator[tuple[int | None, int | None]]:
    """Yield the tightest conflict-free bin and the offset in it for each (size, source, cluster).

    Open bins are sorted by remaining capacity. The search starts at the first bin with enough
    space and skips bins whose bitmasks already contain the item's source or cluster.
    """
    source_bits, cluster_bits = {None: 0}, {None: 0}
    open_bins, n_bins = [], 0
    for size, source, cluster in items:
        if size == 0:
            yield None, None
            continue
        source_bit = source_bits.setdefault(source, 1 << len(source_bits))
        cluster_bit = cluster_bits.setdefault(cluster, 1 << len(cluster_bits))
        for position in range(bisect.bisect_left(open_bins, (size,)), len(open_bins)):
            remaining, bin_id, source_mask, cluster_mask = open_bins[position]
            if not (source_mask & source_bit or cluster_mask & cluster_bit):
                del open_bins[position]
                break
        else:
            remaining = capacity
            bin_id = n_bins
            source_mask = 0
            cluster_mask = 0
            n_bins += 1
        if remaining > size:
            updated_bin = (
                remaining - size,
                bin_id,
                source_mask | source_bit,
                cluster_mask | cluster_bit,
            )
            bisect.insort(open_bins, updated_bin)
        yield bin_id, capacity - remaining


def _segments(text: str) -> Iterator[str]:
    """Split text into segments small enough to tokenize. No token crosses the end of a word."""
    start = 0
    while len(text) - start > _SEGMENT_CHARS:
        match = _TO_LAST_WORD_END.match(text, start, start + _SEGMENT_CHARS + 1)
        end = match.end() if match else start + _SEGMENT_CHARS
        yield text[start:end]
        start = end
    yield text[start:]
