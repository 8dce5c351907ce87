import re

import numpy as np
import pyarrow as pa
import pytest

from cellargrade.llm import decontamination, queries, queries_sql
from tests.compare import assert_matches_sql
from tests.llm import corpus

QUESTION = corpus.prose(1, 30)
BENCHMARK_ITEMS = [
    (10, QUESTION),
    (9, " ".join(QUESTION.split()[5:17])),
    (9, corpus.prose(2, 10)),
    (9, corpus.prose(2, 10)),
    (3, "Short, ITEM: été"),
    (None, corpus.prose(3, 14)),
    (4, None),
    (5, "?!"),
]
TEXTS = corpus.assign_ids(
    [
        *corpus.EDGE_CASE_TEXTS,
        f"before {QUESTION} after {QUESTION}",
        QUESTION.upper().replace(" ", "_-\n"),
        *(" ".join(QUESTION.split()[:n]) for n in (9, 10, 16)),
        " ".join(QUESTION.split()[9:18]),
        *("a short item été!", "a short item ÉTÉ", "a short item", "été alone"),
        f"{corpus.prose(2, 10)} {corpus.prose(3, 14)}",
        f"{corpus.prose(4, 450_000)} {QUESTION}",
    ]
)


def reference_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", corpus.lower_ascii(text))


def reference_hits(text):
    """Return a text's contaminated word positions and the ids of the matching benchmark items."""
    words, windows = reference_words(text), {}
    for item_id, item_text in BENCHMARK_ITEMS:
        item_words = reference_words(item_text)
        for start in range(max(len(item_words) - 9, bool(item_words))):
            windows.setdefault(tuple(item_words[start : start + 10]), set()).add(
                item_id
            )
    hit_positions, item_ids = set(), set()
    for size in set(map(len, windows)):
        for start in range(len(words) - size + 1):
            if matched_ids := windows.get(tuple(words[start : start + size])):
                hit_positions.update(range(start, start + size))
                item_ids |= matched_ids
    return hit_positions, sorted(str(matched_id) for matched_id in item_ids - {None})


@pytest.fixture(scope="module")
def inputs(spark):
    return corpus.make_documents(spark, TEXTS), spark.createDataFrame(
        BENCHMARK_ITEMS, "item_id long, text string"
    )


@pytest.mark.parametrize("broadcast_bytes", [1 << 20, 70])
def test_span_removal_matches_brute_force_across_broadcast_sizes(
    inputs, broadcast_bytes
):
    actual = decontamination.remove_contaminated_spans(
        *inputs, broadcast_bytes=broadcast_bytes
    )
    actual = corpus.index_by_id(actual)
    for doc_id, text in TEXTS.items():
        row, words, (hit_positions, item_ids) = (
            actual[doc_id],
            reference_words(text),
            reference_hits(text),
        )
        assert (row.n_words, row.n_hit, row.item_ids) == (
            len(words),
            len(hit_positions),
            item_ids,
        )
        assert [position for span in row.hits for position in range(*span)] == sorted(
            hit_positions
        )
        assert reference_words(row.text) == [
            word for n, word in enumerate(words) if n not in hit_positions
        ]
        assert hit_positions or row.text == text


def test_drop_contaminated_keeps_exactly_the_clean_rows(inputs):
    docs_df, benchmark_df = inputs
    clean_texts = {
        doc_id: text for doc_id, text in TEXTS.items() if not reference_hits(text)[0]
    }
    assert (
        dict(decontamination.drop_contaminated(docs_df, benchmark_df).collect())
        == clean_texts
    )
    assert decontamination.drop_contaminated(
        docs_df, benchmark_df.limit(0)
    ).count() == len(TEXTS)


def test_hash_collision_is_not_a_match(monkeypatch):
    monkeypatch.setattr(
        decontamination, "window_hashes", lambda hashes, _: np.zeros_like(hashes)
    )
    index = decontamination.WindowIndex(
        pa.table({"item_id": ["1"], "text": ["a b"]}), 10
    )
    assert index.holds(np.zeros(1, np.uint64)).tolist() == [0]
    assert index.items_with(np.uint64(0), b"a c") == set()
    assert index.items_with(np.uint64(0), b"a b") == {"1"}


def test_contamination_report_matches_sql_without_shuffle(spark, medium):
    report_df = queries.contamination_report(spark, medium)
    assert_matches_sql(report_df, queries_sql.BENCHMARK_HITS_SQL, medium)
    assert "Exchange" not in report_df._jdf.queryExecution().executedPlan().toString()
