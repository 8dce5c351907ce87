import hashlib
import random
import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from cellargrade.llm import queries, queries_sql
from cellargrade.llm.fill_in_middle import Sentinels, rearrange, restore_text, rotate
from tests.compare import assert_matches_sql
from tests.llm import corpus


def reference_fill_in_middle(
    doc_id, text, percent, spm_percent, seed, by_character, sentinels
):
    text = text or ""
    units = (
        list(text)
        if by_character
        else re.findall(r"[ \t-\r]*[^ \t-\r]+|[ \t-\r]+", text)
    )
    digest = hashlib.sha256(f"{seed}:{doc_id}".encode()).hexdigest()
    draws = [int(digest[offset : offset + 8], 16) for offset in range(0, 32, 8)]
    if (
        not text
        or any(sentinel in text for sentinel in sentinels)
        or draws[2] % 100 >= percent
    ):
        return text, len(units), "plain", None, None
    start, end = sorted(draw % (len(units) + 1) for draw in draws[:2])
    parts = ["".join(part) for part in (units[:start], units[start:end], units[end:])]
    segments = dict(zip("pms", map(str.__add__, sentinels, parts), strict=True))
    form = "spm" if draws[3] % 100 < spm_percent else "psm"
    return (
        "".join(segments[part] for part in form),
        len(units),
        form,
        len(parts[0]),
        len(parts[1]),
    )


@given(st.binary(max_size=20), st.binary(max_size=20), st.binary(max_size=20))
def test_rotate_swaps_adjacent_blocks(prefix, left, right):
    buffer = bytearray(prefix + left + right)
    rotate(buffer, len(prefix), len(prefix + left))
    assert buffer == prefix + right + left


@pytest.mark.parametrize(
    "options",
    [
        (50, 80, 42, False, ("<P>", "<M>", "<S>")),
        (100, 50, -7, True, ("<P>", "<M>", "<S>")),
        (100, 50, 1, False, ("<|pre|>", "é!", "\x01")),
    ],
)
def test_rearrange_matches_reference_and_round_trips(spark, options):
    rng = random.Random(1)
    fragments = [*"<>PSM é😀\n\t !", "<P", "S>", "word "]
    garbled = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(1500)
    ]
    long_texts = [corpus.generate_text("bb", 1, 60_000) + " \n"] * 6
    texts = corpus.assign_ids(
        [*corpus.EDGE_CASE_TEXTS * 8, "a <M> b", *garbled, *long_texts]
    )
    sentinels = Sentinels(*options[-1])
    result_df = rearrange(corpus.make_documents(spark, texts), *options[:-1], sentinels)
    rows_by_id = corpus.index_by_id(
        result_df.withColumn("back", restore_text("text", "form", sentinels))
    )
    for doc_id, text in texts.items():
        assert rows_by_id[doc_id][1:] == (
            *reference_fill_in_middle(doc_id, text, *options),
            text or "",
        )
    assert {row.form for row in rows_by_id.values()} == {"plain", "psm", "spm"}


def test_null_ids_stay_plain_and_duplicate_rows_get_same_output(spark):
    docs_df = spark.createDataFrame(
        [(None, "a b c"), *[(3, "a b c")] * 2], "doc_id long, text string"
    )
    null_id_row, first_row, duplicate_row = rearrange(docs_df, percent=100).collect()
    assert (null_id_row.text, null_id_row.form) == ("a b c", "plain")
    assert first_row == duplicate_row and first_row.form != "plain"


def test_restore_text_returns_null_for_malformed_input(spark):
    cases = [
        ("<P>a<S>c<M>b", "spm"),
        ("<P>a<S>c", "psm"),
        ("x<S>c<P>a<M>b", "spm"),
        ("<P>a<S>c<M>b<M>", "psm"),
        ("<P>a<S>c<M>b", None),
        (None, "plain"),
        ("<P>a<S>c<M>b", "psm"),
    ]
    df = spark.createDataFrame(cases, "text string, form string")
    rows = df.select(restore_text("text", "form")).collect()
    assert [row[0] for row in rows] == [None] * 6 + ["abc"]


@pytest.mark.parametrize(
    "marks", [("a", "a", "b"), ("", "a", "b"), ("##", "a", "b"), ("ab", "bc")]
)
def test_rejects_ambiguous_sentinels(marks):
    with pytest.raises(ValueError):
        Sentinels(*marks)


def test_infilling_report_matches_sql(spark, medium):
    assert_matches_sql(
        queries.infilling_report(spark, medium), queries_sql.INFILLING_FORMS_SQL, medium
    )
