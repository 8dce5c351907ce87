"""Grouping of documents by shared key, where each document has many keys and few are shared."""

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cellargrade.llm.exchange import BLOCK_SCHEMA, Exchange
from cellargrade.llm.rows import stored

_POSTING_DTYPE = np.dtype([("route", "<i8"), ("doc_id", "<i8"), ("role", "u1")])
# A document's role for a key within one batch: the only id, the smallest of several, or any other.
_ONLY, _SMALLEST, _FOLLOWER = range(3)


def find_group_leaders(doc_keys: DataFrame, n_keys: int) -> DataFrame:
    """Return distinct pairs of ``doc_id`` and ``leader``, the smallest id for each key it shares.

    ``doc_keys`` has an id and an array of distinct long keys, about ``n_keys`` in total. Keys are
    shuffled in packed blocks, and only shared keys are expanded into rows. Each batch sends one
    document per key to that key's bucket. The rest are salted and get their leader through a join,
    so a hot key shared by a third of all documents does not send them all to one task.
    """
    exchange = Exchange.sized(doc_keys.sparkSession, _POSTING_DTYPE, n_keys)

    def pack_postings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, key_lists in (batch.columns for batch in batches):
            keys = key_lists.flatten().to_numpy()
            ids = np.repeat(ids.to_numpy(), key_lists.value_lengths().to_numpy())
            min_ids, is_shared = _min_id_per_key(keys, ids)
            is_follower = ids != min_ids
            roles = np.select([is_follower, is_shared], [_FOLLOWER, _SMALLEST], _ONLY)
            yield exchange.pack(
                exchange.records(np.where(is_follower, keys ^ ids, keys), ids, roles)
            )

    def assign_leaders(bucket: pa.Table) -> pa.Table:
        records = exchange.unpack(bucket)
        candidates, followers = (
            records[(records["role"] == _FOLLOWER) == b] for b in (False, True)
        )
        leaders, is_shared = _min_id_per_key(candidates["route"], candidates["doc_id"])
        is_shared |= candidates["role"] == _SMALLEST
        keys = np.concatenate(
            [candidates["route"][is_shared], followers["route"] ^ followers["doc_id"]]
        )
        ids = np.concatenate([candidates["doc_id"][is_shared], followers["doc_id"]])
        leader_ids = pa.concat_arrays(
            [pa.array(leaders[is_shared]), pa.nulls(len(followers), pa.int64())]
        )
        return pa.table({"key": keys, "leader": leader_ids, "doc_id": ids})

    # Sort so that a retried task produces the same batches and assigns the same roles.
    blocks = doc_keys.sortWithinPartitions(doc_keys.columns[0]).mapInArrow(
        pack_postings, BLOCK_SCHEMA
    )
    postings = stored(
        exchange.grouped(blocks).applyInArrow(
            assign_leaders, "key long, leader long, doc_id long"
        )
    )
    leaders = postings.filter("doc_id = leader").select("key", "leader")
    followers = (
        postings.filter("leader IS NULL")
        .drop("leader")
        .join(leaders.hint("merge"), "key")
    )
    return (
        postings.filter("leader IS NOT NULL")
        .unionByName(followers)
        .drop("key")
        .distinct()
    )


def _min_id_per_key(keys: np.ndarray, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each record, the minimum id for its key and whether the key is shared."""
    _, group_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
    min_ids = np.full(len(counts), np.iinfo(np.int64).max)
    np.minimum.at(min_ids, group_ids, np.ascontiguousarray(ids))
    return min_ids[group_ids], (counts > 1)[group_ids]
