"""An exact self-join of documents on the Jaccard similarity of their word shingles.

Documents are compared in tiles of similar size. Within a tile, a popcount over two hashed bitmaps
gives an upper bound on the overlap. Only documents that still have a candidate after this prefilter
have their text fetched and their sorted shingle arrays intersected (see ``shingles``).

Size bands alone would leave a quadratic number of pairs, so tiles are built from neighbourhoods
found by prefix filtering. This is also lossless: similar sets share one of their rarest few
shingles, and all documents with such a shingle join the neighbourhood of the smallest of them.
Identical sets are deduplicated first and represented by their smallest id.
"""

import random
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from fractions import Fraction
from functools import partial
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from cellargrade.llm.components import connected_components
from cellargrade.llm.neighbourhoods import find_group_leaders
from cellargrade.llm.rows import (
    broadcast,
    map_groups,
    most_frequent,
    deduplicate_by_id,
    bloom_prefilter,
    stored,
    join_aggregate,
)
from cellargrade.llm.shingles import (
    Similarity,
    any_candidates,
    candidates_in_tile,
    parity_bitmap,
    similar_in_tile,
)
from cellargrade.llm.words import Measure, chunk_batches, mix64

# Shingle budget for one side of a tile. A per-document overhead also bounds the row count.
TILE_SHINGLES = 500_000
_SHINGLES_PER_ROW = 200
# Groups larger than this are split across several tasks, even if they would fit in one.
_SMALL_GROUP_SIZE = 100
# Maximum number of frequent shingles sorted last when building prefixes. Affects performance only.
_MAX_COMMON_SHINGLES = 1 << 19
# Most tiles are a few unrelated documents sharing one shingle. Up to this size, check that first.
_TINY_TILE_SIZE = 24

_GROUP_KEYS = ["leader", "band"]
_PREFILTER_SCHEMA = (
    "tile long, doc_id long, label long, probe boolean, target boolean, n_shingles long, "
    "bitmap binary"
)
_EDGE_TYPE = pa.struct(
    {"doc_id": pa.int64(), "other_id": pa.int64(), "jaccard": pa.float64()}
)
_PROFILE_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "n_shingles": pa.int64(),
        "band": pa.int64(),
        "digest": pa.binary(),
        "bitmap": pa.binary(),
        "prefix": pa.list_(pa.int64()),
    }
)


class JaccardJoin:
    """Match documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A text that is null or has no words has no shingles
    and never matches. The threshold is inclusive.

    ``members`` has one row per document: ``doc_id``, ``n_shingles``, and ``representative``, the
    smallest id with the same non-empty set. Like ``components``, it also includes the passthrough
    columns in ``keep`` and the text ``measures``, which are computed in the shingling pass.
    """

    def __init__(
        self,
        docs: DataFrame,
        shingle_words: int = 5,
        threshold: float = 0.8,
        tile_shingles: int = TILE_SHINGLES,
        keep: Sequence[Column | str] = (),
        measures: Mapping[str, Measure] | None = None,
    ):
        self._rule = Similarity(
            shingle_words, Fraction(threshold).limit_denominator(10**6)
        )
        self._tile_shingles = tile_shingles
        texts = deduplicate_by_id(docs).select(
            F.col("doc_id").cast("long"), "text", *keep
        )
        profiles = stored(_compute_profiles(texts, self._rule, measures or {}))
        self._texts = texts.select("doc_id", "text")
        self._bitmaps = profiles.select("doc_id", "n_shingles", "bitmap")
        self._extras = profiles.columns[len(_PROFILE_SCHEMA) :]
        min_ids = profiles.groupBy("digest").agg(F.min("doc_id").alias("first"))
        representative = F.expr("if(n_shingles > 0, first, doc_id) AS representative")
        with_min_id = join_aggregate(profiles, min_ids, "digest")
        self.members = stored(
            with_min_id.select("doc_id", "n_shingles", representative, *self._extras)
        )
        self._seats = self._seat(profiles)

    def pairs(self) -> DataFrame:
        """Return all matching representatives as ``doc_id``, a larger ``other_id`` and ``jaccard``."""
        rule = self._rule

        def find_pairs(tile: pa.Table, shingle_sets: list[np.ndarray]) -> pa.Table:
            ids = tile["doc_id"].to_numpy()
            matches = similar_in_tile(rule, tile, shingle_sets, ids)
            edges = [(*sorted(ids[pair]), jaccard) for *pair, jaccard in matches]
            return pa.Table.from_struct_array(pa.array(edges, _EDGE_TYPE))

        tiles = self._crossed(
            self._seats.withColumn("label", F.col("doc_id")), F.col("home")
        )
        schema = "doc_id long, other_id long, jaccard double"
        return self._intersected(tiles, find_pairs, schema).distinct()

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (smallest connected id) per document.

        Already connected pairs are skipped, so a huge cluster of near-duplicates takes linear time.
        Each block of a neighbourhood is self-joined first. If there are several blocks, only the
        documents outside the largest component are then compared with the other blocks.
        """
        assignments = self._seats
        anchor_blocks = F.when(
            F.col("doc_id") == F.col("anchor"), _all_block_ids("columns")
        )
        diagonal_tiles = assignments.select(
            *_GROUP_KEYS,
            F.lit(0).alias("row"),
            F.explode(anchor_blocks.otherwise(F.array(_block_id("columns")))).alias(
                "column"
            ),
            "doc_id",
            F.col("doc_id").alias("label"),
            F.col("home").alias("probe"),
            F.lit(True).alias("target"),
        )
        components = connected_components(self._spanning_links(diagonal_tiles))

        large_groups = assignments.where("columns > 1")
        if not large_groups.isEmpty():
            label = F.coalesce("component_id", "doc_id")
            large_groups = large_groups.join(components, "doc_id", "left").withColumn(
                "label", label
            )
            sizes = large_groups.groupBy(*_GROUP_KEYS, "label").count()
            largest = sizes.groupBy(*_GROUP_KEYS).agg(
                F.max(F.struct("count", "label")).label.alias("main")
            )
            large_groups = stored(join_aggregate(large_groups, largest, _GROUP_KEYS))
            outside_largest = F.expr("label != main")
            if not large_groups.where(outside_largest).isEmpty():
                edges = self._spanning_links(
                    self._crossed(large_groups, outside_largest)
                )
                components = connected_components(edges.union(components))

        joined = self.members.join(
            components.toDF("representative", "root"), "representative", "left"
        )
        component_id = F.coalesce("root", "representative").alias("component_id")
        return joined.select("doc_id", "n_shingles", component_id, *self._extras)

    def _seat(self, profiles: DataFrame) -> DataFrame:
        """Assign documents to (neighbourhood, size band) groups, dropping singleton groups.

        Each document is placed in its own band (``home`` is true) and replicated to the next band.
        """
        representatives = self.members.where("doc_id = representative")
        n_sets, n_shingles = representatives.select(
            F.count("*"), F.sum("n_shingles")
        ).first()
        prefixes = profiles.join(representatives.hint("merge"), "doc_id", "left_semi")
        n_keys = n_sets + self._rule.prefix_length(n_shingles or 0)
        leaders = find_group_leaders(prefixes.select("doc_id", "prefix"), n_keys)
        sizes = profiles.select("doc_id", "n_shingles", "band")
        assignments = stored(leaders.join(sizes.hint("merge"), "doc_id")).selectExpr(
            "leader",
            "doc_id",
            f"n_shingles + {_SHINGLES_PER_ROW} AS weight",
            "stack(2, band, true, band + 1, false) AS (band, home)",
        )
        group_stats = assignments.groupBy(*_GROUP_KEYS).agg(
            F.count("*").alias("n"),
            F.min(F.when(F.col("home"), F.col("doc_id"))).alias("anchor"),
            self._block_count().alias("columns"),
        )
        return stored(
            join_aggregate(
                assignments,
                group_stats.where("n > 1 AND anchor IS NOT NULL"),
                _GROUP_KEYS,
            )
        )

    def _block_count(self) -> Column:
        n = F.count("*")
        blocks_for_memory = F.least(F.sum("weight") / self._tile_shingles, n)
        return F.ceil(
            F.greatest(blocks_for_memory, F.least(n / _SMALL_GROUP_SIZE, F.sqrt(n) / 2))
        ).cast("int")

    def _crossed(self, assignments: DataFrame, is_probe: Column) -> DataFrame:
        """Build tiles that pair each block of a group's probes with each block of the whole group."""
        probe_block_counts = (
            assignments.where(is_probe)
            .groupBy(*_GROUP_KEYS)
            .agg(self._block_count().alias("rows"))
        )
        assignments = join_aggregate(assignments, probe_block_counts, _GROUP_KEYS)

        def select_side(
            members: DataFrame, row: Column, column: Column, probe: bool
        ) -> DataFrame:
            tile_cols = [row.alias("row"), column.alias("column")]
            role_cols = [F.lit(probe).alias("probe"), F.lit(not probe).alias("target")]
            return members.select(
                *_GROUP_KEYS, *tile_cols, "doc_id", "label", *role_cols
            )

        all_rows = F.explode(_all_block_ids("rows"))
        all_columns = F.explode(_all_block_ids("columns"))
        probes = select_side(
            assignments.where(is_probe), _block_id("rows"), all_columns, probe=True
        )
        return probes.union(
            select_side(assignments, all_rows, _block_id("columns"), probe=False)
        )

    def _screened(self, tiles: DataFrame) -> DataFrame:
        """Split tiles into subtiles connected by the bitmap prefilter, and deduplicate the subtiles."""
        rule = self._rule

        def prefilter_tile(tile: pa.Table) -> pa.Table:
            subtiles = np.arange(len(tile))
            for probe, candidates in candidates_in_tile(
                rule, tile, tile["label"].to_numpy()
            ):
                if (subtiles[candidates] != subtiles[probe]).any():
                    subtiles[np.isin(subtiles, subtiles[candidates])] = subtiles[probe]
            ids, probes, targets = (
                tile[name].to_numpy() for name in ("doc_id", "probe", "target")
            )
            subtile_hashes = np.zeros(len(tile), np.uint64)
            np.add.at(
                subtile_hashes,
                subtiles,
                mix64(mix64(ids) ^ (2 * probes + targets).astype(np.uint64)),
            )
            rekeyed = tile.drop_columns(tile_keys).add_column(
                0, "tile", [subtile_hashes[subtiles].view(np.int64)]
            )
            return rekeyed.filter(np.bincount(subtiles)[subtiles] > 1)

        def prefilter_tiles(
            table: pa.Table, tile_slices: list[slice]
        ) -> Iterator[pa.Table]:
            sizes = table["n_shingles"].to_pylist()
            bitmaps = table["bitmap"].to_pylist()
            for rows in tile_slices:
                is_tiny = rows.stop - rows.start <= _TINY_TILE_SIZE
                if not is_tiny or any_candidates(rule, sizes[rows], bitmaps[rows]):
                    yield prefilter_tile(table[rows])

        tile_keys = [*_GROUP_KEYS, "row", "column"]
        with_bitmaps = tiles.hint("merge").join(self._bitmaps, "doc_id")
        return stored(
            map_groups(
                with_bitmaps, tile_keys, prefilter_tiles, _PREFILTER_SCHEMA
            ).distinct()
        )

    def _intersected(
        self,
        tiles: DataFrame,
        compare_fn: Callable[[pa.Table, list[np.ndarray]], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``compare_fn`` to each prefiltered subtile and its documents' shingle sets.

        A sort-merge join is forced at any size. The side Spark might broadcast grows with the corpus,
        and a broadcast join would produce every copy of a text in the single task that reads it.
        """
        rule, subtiles = self._rule, self._screened(tiles)

        def compare_subtiles(
            table: pa.Table, subtile_slices: list[slice]
        ) -> Iterator[pa.Table]:
            shingle_sets = rule.sets(table["text"])
            for rows in subtile_slices:
                yield compare_fn(
                    table[rows], list(islice(shingle_sets, rows.stop - rows.start))
                )

        with_texts = subtiles.hint("merge").join(
            bloom_prefilter(self._texts, subtiles), "doc_id"
        )
        return map_groups(with_texts, ["tile"], compare_subtiles, schema)

    def _spanning_links(self, tiles: DataFrame) -> DataFrame:
        """Return edges between labels that span the connected components of each tile."""
        rule = self._rule

        def merge_labels(tile: pa.Table, shingle_sets: list[np.ndarray]) -> pa.Table:
            old_labels = tile["label"].to_numpy()
            labels = old_labels.copy()
            for left, right, _ in similar_in_tile(rule, tile, shingle_sets, labels):
                low, high = sorted(labels[[left, right]])
                labels[labels == high] = low
            return pa.table(
                {
                    "high": old_labels[old_labels != labels],
                    "low": labels[old_labels != labels],
                }
            )

        return self._intersected(tiles, merge_labels, "high long, low long")


def keep_one_per_group(
    docs: DataFrame,
    shingle_words: int = 5,
    threshold: float = 0.8,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Remove near-duplicates from ``docs``, keeping each cluster's smallest-id row unchanged.

    ``earlier`` holds the ``text`` of some documents from before truncation or cleaning. If given, two
    documents match when any version of one is similar to any version of the other. Ids that are not
    in ``docs`` are ignored.
    """
    docs = deduplicate_by_id(docs)
    if earlier is None:
        components = JaccardJoin(docs, shingle_words, threshold).components()
        duplicate_ids = stored(
            components.where("doc_id != component_id").select("doc_id")
        )
    else:
        join = JaccardJoin(
            _versions(docs, earlier), shingle_words, threshold, keep=["owner"]
        )
        components = stored(join.components().select("component_id", "owner"))
        min_owners = components.groupBy("component_id").agg(
            F.min("owner").alias("first")
        )
        edges = join_aggregate(components, min_owners, "component_id").select(
            "owner", "first"
        )
        duplicate_ids = connected_components(edges).select("doc_id")
    return docs.join(duplicate_ids.hint("merge"), "doc_id", "left_anti").select(
        docs["*"]
    )


def _versions(docs: DataFrame, earlier: DataFrame) -> DataFrame:
    """Union current and earlier texts, each with its own ``doc_id`` and the source id as ``owner``."""
    current = docs.selectExpr(
        "bigint(doc_id) AS doc_id", "bigint(doc_id) AS owner", "text"
    )
    earlier = earlier.selectExpr("bigint(doc_id) AS owner", "text")
    owners = current.select("owner").join(earlier.hint("merge"), "owner", "left_semi")
    rekeyed = _generate_unused_ids(owners, current.select("doc_id")).join(
        earlier.hint("merge"), "owner"
    )
    return current.unionByName(stored(rekeyed))


def _generate_unused_ids(
    owners: DataFrame, used_ids: DataFrame, attempt: int = 0
) -> DataFrame:
    """Generate an unused ``doc_id`` for each distinct ``owner``, retrying on rare collisions."""
    candidate_id = F.col("owner").bitwiseXOR(random.Random(attempt).getrandbits(63))
    flagged_ids = used_ids.withColumn("clashes", F.lit(True)).hint("merge")
    candidates = stored(
        owners.select(candidate_id.alias("doc_id"), "owner").join(
            flagged_ids, "doc_id", "left"
        )
    )
    assigned = candidates.where("clashes IS NULL").drop("clashes")
    collisions = candidates.where("clashes")
    if collisions.isEmpty():
        return assigned
    return assigned.union(
        _generate_unused_ids(
            collisions, used_ids.union(assigned.select("doc_id")), attempt + 1
        )
    )


def _block_id(count_col: str) -> Column:
    return F.pmod(F.xxhash64("doc_id", "leader"), F.col(count_col)).cast("int")


def _all_block_ids(count_col: str) -> Column:
    return F.sequence(F.lit(0), F.col(count_col) - 1)


def _compute_profiles(
    texts: DataFrame, rule: Similarity, measures: Mapping[str, Measure]
) -> DataFrame:
    """Compute each set's size, band, digest, bitmap and rarest shingles, then append extra columns."""
    repeats = texts.select("text").mapInArrow(
        partial(_find_repeated_shingles, rule), "shingle long, n long"
    )
    counts = stored(repeats.groupBy("shingle").agg(F.sum("n").alias("n")))
    common = most_frequent(counts, "n", _MAX_COMMON_SHINGLES)
    load_common = broadcast(
        texts.sparkSession, [column.to_numpy() for column in common.columns]
    )

    def profile_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingles, counts = load_common()
        index = pd.Index(shingles)
        counts = np.append(counts, 0)
        measure_fns = [factory() for factory in measures.values()]
        for chunk in chunk_batches(batches):
            shingle_sets = [
                hashes.view(np.int64) for hashes in rule.sets(chunk["text"])
            ]
            sizes = [len(hashes) for hashes in shingle_sets]
            positions = index.get_indexer(np.concatenate(shingle_sets))
            frequencies = np.split(counts[positions], np.cumsum(sizes))
            prefixes = [
                hashes[
                    np.argsort(frequency, kind="stable")[
                        : rule.prefix_length(len(hashes))
                    ]
                ]
                for hashes, frequency in zip(shingle_sets, frequencies, strict=False)
            ]
            digests = [
                xxhash.xxh3_128_digest(hashes.tobytes()) for hashes in shingle_sets
            ]
            bands = list(map(rule.band, sizes))
            bitmaps = list(map(parity_bitmap, shingle_sets))
            columns = [chunk["doc_id"], sizes, bands, digests, bitmaps, prefixes]
            columns += [measure(chunk["text"]) for measure in measure_fns]
            passthrough = chunk.drop_columns(["doc_id", "text"])
            yield pa.record_batch(
                columns + passthrough.columns,
                pa.schema([*computed_schema, *passthrough.schema]),
            )

    computed_schema = pa.schema(
        [*_PROFILE_SCHEMA, *((name, pa.int64()) for name in measures)]
    )
    schema = StructType(
        [*from_arrow_schema(computed_schema), *texts.drop("doc_id", "text").schema]
    )
    return texts.mapInArrow(profile_batches, schema)


def _find_repeated_shingles(
    rule: Similarity, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Count shingles shared by documents within a chunk, since frequent ones repeat in some chunk."""
    for chunk in chunk_batches(batches):
        all_shingles = np.concatenate(list(rule.sets(chunk["text"]))).view(np.int64)
        shingles, counts = np.unique(all_shingles, return_counts=True)
        yield pa.record_batch(
            {"shingle": shingles[counts > 1], "n": counts[counts > 1]}
        )
