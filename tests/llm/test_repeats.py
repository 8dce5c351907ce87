import random

import pytest

from cellargrade.llm import queries, queries_sql
from cellargrade.llm.line_dedup import remove_repeated_lines
from cellargrade.llm.substring_dedup import (
    find_longest_repeats,
    remove_repeated_passages,
)
from cellargrade.llm.tables import read_table
from tests.compare import assert_matches_sql
from tests.llm import corpus


def reference_remove_repeats(sequences, window_size):
    """Remove items covered by a previously seen window, scanning sequences in doc_id order."""
    seen, deduplicated = set(), {}
    for doc_id, items in sorted(sequences.items()):
        removed_positions = set()
        for start in range(len(items) - window_size + 1):
            window = tuple(items[start : start + window_size])
            if window in seen:
                removed_positions.update(range(start, start + window_size))
            seen.add(window)
        deduplicated[doc_id] = [
            item
            for position, item in enumerate(items)
            if position not in removed_positions
        ]
    return deduplicated


@pytest.fixture(scope="module")
def passages():
    shared = corpus.prose(1, 120)
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        *(f"{corpus.prose(n, n)} {shared} {corpus.prose(-n, 9)}" for n in range(2, 12)),
        *(" ".join(shared.split()[30 : 30 + n]) for n in (19, 20, 21)),
        *(corpus.apply_random_edits(shared, n, 5) for n in range(8)),
        *(corpus.prose(n, 300, vocabulary=2) for n in range(20, 30)),
        shared.replace(" ", "\n\t"),
        shared.upper(),
        f"{corpus.prose(40, 25)} then {corpus.prose(40, 25)}",
        corpus.prose(41, 450_000) + " " + shared,
    ]
    return corpus.assign_ids(texts)


@pytest.mark.parametrize(
    ("min_words", "huge"), [(3, False), (20, False), (20, True), (50, False)]
)
def test_passage_dedup_matches_reference(spark, passages, min_words, huge, request):
    if huge:
        request.getfixturevalue("two_shuffles")
    actual = corpus.index_by_id(
        remove_repeated_passages(corpus.make_documents(spark, passages), min_words)
    )
    words_by_id = {
        doc_id: corpus.split_on_whitespace(text) for doc_id, text in passages.items()
    }
    for doc_id, expected_words in reference_remove_repeats(
        words_by_id, min_words
    ).items():
        row, n_words = actual[doc_id], len(words_by_id[doc_id])
        assert corpus.split_on_whitespace(row.text) == expected_words
        assert (row.n_words, row.n_removed) == (n_words, n_words - len(expected_words))
        assert row.n_removed == sum(span.end - span.start for span in row.removed)
        assert row.n_removed or row.text == passages[doc_id]


def test_passage_dedup_leaves_texts_without_repeats_unchanged(spark):
    texts = {n: corpus.prose(n, 60) for n in range(5)}
    deduplicated_df = remove_repeated_passages(corpus.make_documents(spark, texts))
    assert dict(deduplicated_df.select("doc_id", "text").collect()) == texts


def test_window_size_doubles_until_no_candidates_remain(spark):
    texts = {
        10 * size + copy: f"a{size}{copy} {corpus.prose(size, size)} z{size}{copy}"
        for size in (4, 5, 19, 20, 45)
        for copy in (0, 1)
    }
    actual = dict(find_longest_repeats(corpus.make_documents(spark, texts)).collect())
    assert actual == {
        50: 5,
        51: 5,
        190: 10,
        191: 10,
        200: 20,
        201: 20,
        450: 40,
        451: 40,
    }


def test_substring_dedup_report_matches_sql(spark, medium):
    report = queries.substring_dedup_report(spark, medium)
    assert_matches_sql(report, queries_sql.SUBSTRING_DEDUP_SQL, medium)


def non_blank_lines(text):
    return [line.strip() for line in (text or "").encode().split(b"\n") if line.strip()]


@pytest.mark.parametrize("window_lines", [1, 3])
def test_line_dedup_matches_reference(spark, window_lines):
    rng = random.Random(3)
    line_pool = ["a", "b", " b\r", "c d", "C d", "", "  ", "é", "f", "g"]
    texts = ["\n".join(rng.choices(line_pool, k=rng.randrange(14))) for _ in range(120)]
    texts = corpus.assign_ids(
        [*corpus.EDGE_CASE_TEXTS * 2, *texts, "p\nq\nr\n" * 20_000]
    )
    actual = corpus.index_by_id(
        remove_repeated_lines(corpus.make_documents(spark, texts), window_lines)
    )
    lines_by_id = {doc_id: non_blank_lines(text) for doc_id, text in texts.items()}
    for doc_id, expected_lines in reference_remove_repeats(
        lines_by_id, window_lines
    ).items():
        row = actual[doc_id]
        n_lines = len(lines_by_id[doc_id])
        assert non_blank_lines(row.text) == expected_lines
        assert (row.n_lines, row.n_removed) == (n_lines, n_lines - len(expected_lines))
        assert row.n_removed or row.text == texts[doc_id]


def test_blank_lines_are_dropped_only_inside_removed_spans(spark):
    texts = {1: "a\nb\nc", 2: "own\n\na\n\nb\nc\n\nend\n"}
    actual = corpus.index_by_id(
        remove_repeated_lines(corpus.make_documents(spark, texts))
    )
    assert (actual[1].text, actual[2].text) == ("a\nb\nc", "own\n\n\nend\n")


def test_line_dedup_query_matches_reference(spark, medium):
    docs = read_table(spark, medium, "documents").collect()
    lines_by_id = {doc.doc_id: non_blank_lines(doc.text) for doc in docs}
    actual = corpus.index_by_id(queries.deduplicated_lines(spark, medium))
    assert {
        n: non_blank_lines(row.text) for n, row in actual.items()
    } == reference_remove_repeats(lines_by_id, 3)
    for doc_id, row in actual.items():
        assert (
            row.n_lines
            == len(lines_by_id[doc_id])
            == row.n_removed + len(non_blank_lines(row.text))
        )
    assert any(row.n_removed for row in actual.values())
