from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellargrade.llm import queries, queries_sql
from cellargrade.llm.jaccard_join import JaccardJoin
from cellargrade.llm.shingles import (
    Similarity,
    any_candidates,
    fold_bitmaps,
    parity_bitmap,
)
from tests.compare import assert_matches_sql
from tests.llm import corpus
from tests.llm.corpus import find_similar_pairs, shingles


@pytest.fixture(scope="module")
def texts():
    base = corpus.prose(1, 200)
    edit_chain = [corpus.prose(2, 150)]
    for step in range(12):
        edit_chain.append(corpus.apply_random_edits(edit_chain[-1], step, 2))
    words = corpus.prose(3, 130).split()
    return corpus.assign_ids(
        [
            *corpus.EDGE_CASE_TEXTS * 2,
            *[base] * 5,
            base.upper().replace(" ", "\n"),
            *(corpus.apply_random_edits(base, n, 1 + n % 7) for n in range(70)),
            *edit_chain,
            # With three-word shingles, 90/100 is exactly at the threshold and 89/100 is below it.
            *(" ".join(words[:n]) for n in (81, 91, 92, 102, 114, 130)),
            *(f"{base[:500]} {corpus.prose(n, 40)}" for n in range(10, 30)),
            *(corpus.prose(n, 60, vocabulary=3) for n in range(30, 50)),
            *("two words", "Two  WORDS", "two words two"),
        ]
    )


@pytest.mark.parametrize(
    ("n", "threshold", "tile_shingles"),
    [(3, 0.9, 500_000), (3, 0.9, 2500), (5, 0.8, 4000)],
)
def test_pairs_and_components_match_brute_force(
    spark, texts, n, threshold, tile_shingles
):
    sets = {doc_id: shingles(text, n) for doc_id, text in texts.items()}
    edges, component = find_similar_pairs(sets, threshold), {
        doc_id: doc_id for doc_id in sets
    }
    for edge in edges:
        low, high = sorted(component[node] for node in edge)
        component = {
            doc_id: low if label == high else label
            for doc_id, label in component.items()
        }
    min_id = {
        d: min(e for e in sets if sets[e] == sets[d]) if sets[d] else d for d in sets
    }

    join = JaccardJoin(corpus.make_documents(spark, texts), n, threshold, tile_shingles)
    assert sorted(join.components().collect()) == [
        (doc_id, len(sets[doc_id]), component[doc_id]) for doc_id in sorted(sets)
    ]
    assert dict(join.members.select("doc_id", "representative").collect()) == min_id
    assert sorted(join.pairs().collect()) == [
        (a, b, float(score))
        for (a, b), score in edges.items()
        if (min_id[a], min_id[b]) == (a, b)
    ]


@given(
    st.sets(st.integers(0, 300), min_size=1), st.sets(st.integers(0, 300), min_size=1)
)
def test_bitmap_hamming_distance_is_bounded_by_symmetric_difference(left, right):
    bitmaps = fold_bitmaps(
        [parity_bitmap(np.array(sorted(s), np.uint64)) for s in (left, right)]
    )
    assert np.bitwise_count(bitmaps[0] ^ bitmaps[1]).sum() <= len(left ^ right)


@given(st.sets(st.integers(0, 10**6), min_size=1), st.sets(st.integers(0, 10**6)))
def test_small_tile_prefilter_has_no_false_negatives(base, extra):
    sets = [np.array(sorted(s), np.uint64) for s in (base, base | extra)]
    rule = Similarity(3, Fraction(len(base), len(base | extra)))
    assert any_candidates(rule, list(map(len, sets)), list(map(parity_bitmap, sets)))


@given(st.integers(1, 10**6), st.integers(1, 100))
def test_compatible_set_sizes_fall_in_same_or_adjacent_bands(size, percent):
    rule = Similarity(3, Fraction(percent, 100))
    assert rule.band(size * 100 // percent) - rule.band(size) in (0, 1)
    assert not rule.reached(
        size - rule.prefix_length(size), size, size - rule.prefix_length(size)
    )


def test_component_report_matches_sql(spark, medium):
    report_df = queries.jaccard_components(spark, medium)
    assert_matches_sql(report_df, queries_sql.SHINGLE_COMPONENTS_SQL, medium)
