"""Find each page's nearest non-duplicate neighbours within its host, in URL order.

Two pages are versions of each other if one's distinctive lines are a subset of the other's. A search
scans outward from a page while all pages seen are versions of each other, and stops at the first
page that violates this. It therefore skips any number of duplicates, including ones with added lines.

The sorted pages are split into ranges that are searched independently, in two passes. Distinct
versions differ in size, so even a long search sees few of them. The first pass finds those at each
range boundary and replicates them to nearby ranges as a halo. The second is local to each range.
"""

import itertools
import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from cellargrade.llm.rows import with_range_id

# Range size scales with the square root of the page count, keeping ranges both few and small.
FEWEST_PER_RANGE = 512

_HALO_COLUMNS = ("range", "host", "key", "page_id", "hashes", "marks")

Marks = frozenset[int]


def group_ranges_with_halo(pages: DataFrame) -> GroupedData:
    """Group pages by key range, adding the halo rows (``borrowed``) at which searches may stop.

    ``pages`` needs a ``page_id``, a ``host``, a unique binary ``key`` that sorts by host first, line
    ``hashes``, and ``marks`` (hashes of the distinctive lines). Halo rows carry only these columns.
    """
    n_pages = pages.count()
    ranged_df = with_range_id(
        pages, "key", max(FEWEST_PER_RANGE, math.isqrt(n_pages) // 4)
    )
    searchable_df = ranged_df.filter("host != ''").select(*_HALO_COLUMNS)
    boundary_df = searchable_df.groupBy("range").applyInArrow(
        _find_boundary_pages, searchable_df.schema
    )
    halo_df = boundary_df.groupBy("host").applyInArrow(
        _assign_halo_pages, searchable_df.schema
    )
    local_df = ranged_df.withColumn("borrowed", F.lit(False))
    return local_df.unionByName(
        halo_df.withColumn("borrowed", F.lit(True)), True
    ).groupBy("range")


def find_neighbours(pages: pa.Table) -> Iterator[tuple[int, int]]:
    """Yield (row, neighbour row) index pairs, searching a key-sorted range in both directions."""
    for rows, marks in _group_by_host(pages):
        for step in (1, -1):
            ends = _find_search_ends(marks[::step])
            yield from zip(
                rows[::step], map(rows[::step].__getitem__, ends), strict=False
            )


def _neither_is_subset(left: Marks, right: Marks) -> bool:
    return not (left <= right or right <= left)


def _find_search_ends(marks: list[Marks]) -> list[int]:
    """Return the stop index of each page's forward search, omitting trailing pages without one."""
    ends, last_seen = [], {}
    for index, current in enumerate(marks):
        if current not in last_seen:
            last_conflict = max(
                [
                    -1,
                    *(
                        last
                        for seen, last in last_seen.items()
                        if _neither_is_subset(current, seen)
                    ),
                ]
            )
            ends += [index] * (last_conflict + 1 - len(ends))
            last_seen = {
                seen: last for seen, last in last_seen.items() if last > last_conflict
            }
        last_seen[current] = index
    return ends


def _first_distinct_versions(
    scan_order: Iterable[int], marks: list[Marks]
) -> list[int]:
    """Return the first index of each distinct mark set, up to and including one that ends a search."""
    first_seen = {}
    for index in scan_order:
        if marks[index] not in first_seen:
            first_seen[marks[index]] = index
            if any(_neither_is_subset(marks[index], seen) for seen in first_seen):
                break
    return list(first_seen.values())


def _group_by_host(pages: pa.Table) -> Iterator[tuple[list[int], list[Marks]]]:
    """Yield the row indices and marks of each host, skipping pages with no host or no marks."""
    hosts = pages["host"].to_pylist()
    marks = pages["marks"].to_numpy()
    valid_rows = (row for row, host in enumerate(hosts) if host and len(marks[row]))
    for _, group in itertools.groupby(valid_rows, hosts.__getitem__):
        rows = list(group)
        yield rows, [frozenset(marks[row].tolist()) for row in rows]


def _find_boundary_pages(pages: pa.Table) -> pa.Table:
    """Return the distinct pages at either end of a range that a search from outside can reach."""
    pages, boundary_rows = pages.sort_by("key"), set()
    host_groups = list(_group_by_host(pages))
    for rows, marks in host_groups[:1] + host_groups[-1:]:
        for step in (1, -1):
            boundary_rows.update(
                rows[index]
                for index in _first_distinct_versions(range(len(rows))[::step], marks)
            )
    return pages.take(np.fromiter(boundary_rows, np.int64))


def _assign_halo_pages(offers: pa.Table) -> pa.Table:
    """Replicate one host's boundary pages (``offers``) to the ranges whose searches can reach them."""
    offers = offers.sort_by("key")
    ((rows, marks),), range_ids = _group_by_host(offers), offers["range"].to_pylist()
    halo_rows, target_ranges = [], []
    for step in (1, -1):
        reachable_rows = []
        for range_id, range_rows in itertools.groupby(
            rows[::step], range_ids.__getitem__
        ):
            halo_rows += reachable_rows
            target_ranges += [range_id] * len(reachable_rows)
            reachable_rows = _first_distinct_versions(
                [*reversed(list(range_rows)), *reachable_rows], marks
            )
    halo_pages = offers.take(np.array(halo_rows, np.int64))
    return halo_pages.set_column(0, "range", pa.array(target_ranges, pa.int32()))
