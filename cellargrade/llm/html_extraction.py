"""Extract the main text of web pages by diffing each against the page with the nearest URL.

Adjacent pages on a site share a template. Their lines are aligned by longest common subsequence
and shared lines are removed as boilerplate, which requires no knowledge of the site's markup.

Diffing misses boilerplate that varies between pages, such as ads and comments, and cannot tell a
template from a paragraph quoted by two articles. ``html_regions`` corrects for these cases.

Each page is parsed once into a text-free outline. Pairing and line selection use only outlines, and
large hosts are distributed across tasks. The HTML is shuffled once, to extract the selected lines.
"""

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from cellargrade.llm import urls
from cellargrade.llm.html_lines import OUTLINE_TYPE, Outline, line_text, outline_of
from cellargrade.llm.html_pairing import find_neighbours, group_ranges_with_halo
from cellargrade.llm.html_regions import select_main_lines, select_distinctive_lines
from cellargrade.llm.rows import Scratch, deduplicate_by_id, stored, join_as_struct
from cellargrade.llm.words import chunk_slices

_PARSED_PAGE_TYPE = pa.struct(
    {"outline": OUTLINE_TYPE, "telling": pa.list_(pa.int32())}
)
_EXTRACTION_TYPE = pa.struct(
    {
        "page_id": pa.int64(),
        "partner_id": pa.int64(),
        "n_lines": pa.int64(),
        "n_shared": pa.int64(),
        "kept": OUTLINE_TYPE["spans"].type,
    }
)
_OUTLINE_BATCH_SIZE = 256


def extract_main_text(pages: DataFrame, use_markup: bool = True) -> DataFrame:
    """Replace ``html`` with a ``text`` column holding the main content, one line per block.

    Also adds ``partner_id`` (the page diffed against), ``n_lines`` and ``n_shared``. Candidates are
    the nearest preceding and following pages on the host, in path order, that are not near
    duplicates (see ``html_pairing``). The one with the longer common path prefix is chosen, with
    ties broken by the higher id. Pages with no host or partner are extracted using markup alone, so
    duplicates keep their text. Null or empty ``html`` produces empty text. If ``use_markup`` is
    false, only shared lines are removed.
    """

    @F.arrow_udf("string")
    def extract_text(htmls: pa.Array, content_spans: pa.Array) -> pa.Array:
        texts = [
            "\n".join(line_text(html, spans) for spans in lines)
            for chunk in chunk_slices(htmls)
            for html, lines in zip(
                htmls[chunk].to_pylist(), content_spans[chunk].to_pylist(), strict=True
            )
        ]
        return pa.array(texts, pa.string())

    def select_spans(page_range: pa.Table) -> pa.Table:
        return _select_content_spans(page_range.sort_by("key"), use_markup)

    pages = deduplicate_by_id(pages, "page_id", "html")
    with Scratch(pages.sparkSession) as scratch:
        parsed = scratch.stored(_parse_pages(pages, use_markup))
        distinctive_hashes = F.transform(
            "telling", lambda line_idx: F.col("hashes")[line_idx]
        )
        ranges = group_ranges_with_halo(
            parsed.withColumn("marks", distinctive_hashes).drop("telling")
        )
        extractions = stored(
            ranges.applyInArrow(select_spans, from_arrow_type(_EXTRACTION_TYPE))
        )
    pages, match_col = join_as_struct(pages, extractions, "page_id")
    new_columns = {"text": extract_text("html", F.col(match_col).kept)}
    new_columns |= {
        name: F.col(match_col)[name] for name in ("n_lines", "n_shared", "partner_id")
    }
    return pages.withColumns(new_columns).drop(match_col, "html")


def longest_common_subsequence(
    left: np.ndarray, right: np.ndarray
) -> list[tuple[int, int]]:
    """Return the index pairs of an LCS, computed in linear space with Hirschberg's algorithm."""
    if set(left.tolist()).isdisjoint(right.tolist()):
        return []
    left_indices = np.flatnonzero(np.isin(left, right))
    right_indices = np.flatnonzero(np.isin(right, left))
    if np.array_equal(left[left_indices], right[right_indices]):
        return list(zip(left_indices.tolist(), right_indices.tolist(), strict=True))
    left, right = left[left_indices], right[right_indices]
    if len(left) == 1:
        return [(int(left_indices[0]), int(right_indices[0]))]
    mid = len(left) // 2
    lengths = (
        _lcs_lengths(left[:mid], right)
        + _lcs_lengths(left[mid:][::-1], right[::-1])[::-1]
    )
    split = int(lengths.argmax())
    pairs = longest_common_subsequence(left[:mid], right[:split])
    pairs += [
        (mid + i, split + j)
        for i, j in longest_common_subsequence(left[mid:], right[split:])
    ]
    return [(int(left_indices[i]), int(right_indices[j])) for i, j in pairs]


def _lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the LCS length between ``left`` and each prefix of ``right``."""
    row = np.zeros(len(right) + 1, np.int32)
    for value in left:
        row[1:] = np.maximum.accumulate(
            np.maximum(row[1:], row[:-1] + (right == value))
        )
    return row


def _parse_pages(pages: DataFrame, use_markup: bool) -> DataFrame:
    """Return each page's URL sort key, outline and distinctive line indices (``telling``)."""

    @F.arrow_udf(from_arrow_type(_PARSED_PAGE_TYPE))
    def parse(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for htmls in (
            batch[chunk] for batch in batches for chunk in chunk_slices(batch)
        ):
            parsed = [
                (
                    outline,
                    (
                        select_distinctive_lines(outline)
                        if use_markup
                        else range(len(outline.hashes))
                    ),
                )
                for outline in map(outline_of, htmls.to_pylist())
            ]
            yield pa.array(parsed, _PARSED_PAGE_TYPE)

    page_id = F.col("page_id").cast("long")
    host = urls.host(F.col("url"))
    sort_key = F.concat_ws(
        "\0", host, urls.path(F.col("url")), page_id.cast("string")
    ).cast("binary")
    parsed = pages.select(page_id, host, sort_key, parse("html")).toDF(
        "page_id", "host", "key", "page"
    )
    return parsed.select("page_id", "host", "key", "page.outline.*", "page.telling")


def _select_content_spans(pages: pa.Table, use_markup: bool) -> pa.Table:
    """Return the partner and content line spans for each non-halo page in a sorted range."""
    page_ids = pages["page_id"].to_pylist()
    is_halo = pages["borrowed"].to_pylist()
    paths = [key.rpartition(b"\0")[0] for key in pages["key"].to_pylist()]
    hashes = pages["hashes"].to_numpy()
    best_partners = {}
    results = []
    for row, neighbour in find_neighbours(pages):
        prefix_length = len(os.path.commonprefix([paths[row], paths[neighbour]]))
        best_partners[row] = max(
            best_partners.get(row, ()), (prefix_length, page_ids[neighbour], neighbour)
        )

    def select_page_content(row: int, outline: Outline) -> tuple:
        partner_id, shared_lines, lines = None, set(), range(len(outline.hashes))
        if row in best_partners:
            _, partner_id, partner_row = best_partners[row]
            shared_lines = {
                i
                for i, _ in longest_common_subsequence(hashes[row], hashes[partner_row])
            }
        content_lines = (
            select_main_lines(outline, shared_lines)
            if use_markup
            else [i for i in lines if i not in shared_lines]
        )
        return (
            page_ids[row],
            partner_id,
            len(lines),
            len(shared_lines),
            [outline.spans[i] for i in content_lines],
        )

    for start in range(0, len(pages), _OUTLINE_BATCH_SIZE):
        outlines = (
            pages.select(Outline._fields).slice(start, _OUTLINE_BATCH_SIZE).to_pylist()
        )
        non_halo = (
            entry for entry in enumerate(outlines, start) if not is_halo[entry[0]]
        )
        results.append(
            pa.array(
                [
                    select_page_content(row, Outline(**fields))
                    for row, fields in non_halo
                ],
                _EXTRACTION_TYPE,
            )
        )
    return pa.Table.from_struct_array(pa.concat_arrays(results))
