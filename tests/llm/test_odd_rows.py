"""Tests for the edge-case row handling shared by all operators and pipeline stages."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cellargrade.llm import (
    byte_bpe,
    decontamination,
    fill_in_middle,
    fingerprints,
    html_extraction,
    language_id,
    line_dedup,
    lm_scoring,
    manifest,
    queries,
    substring_dedup,
    url_filter,
)
from cellargrade.llm.jaccard_join import JaccardJoin
from cellargrade.llm.tables import SCHEMAS
from tests.llm import corpus

PASSAGE = "\n".join(corpus.generate_text("aa", n, 12) for n in range(4))
ROWS = [
    *((n, text, "en", None, None) for n, text in enumerate(corpus.EDGE_CASE_TEXTS)),
    (20, PASSAGE, None, "a", 1),
    (20, PASSAGE, None, "a", 1),
    (21, PASSAGE, "en", "a", 1),
    (22, "a lesser text", "en", "a", 1),
    (22, "the greater text", "en", "b", 1),
    (None, "no id", "en", "a", 1),
    (None, None, None, None, None),
]
CONFLICTING_COLUMNS = (
    "spans removed n_words n_removed n_lines hits n_hit item_ids lang_pred score rejected count "
    "fingerprint digest band component_id shard n_tokens cluster host path token key next range "
    "partner_id n_shared rank draw is_target a.b form n_units ids leaf root proof group item owner "
    "label size first text_hash representative"
).split()
SINGLE_BYTE_VOCABULARY = byte_bpe.Vocabulary({bytes([n]): n for n in range(256)})


def as_pages(docs):
    return docs.withColumnsRenamed(
        {"doc_id": "page_id", "text": "html", "source": "url"}
    )


def judge_urls(docs):
    patterns_df = docs.sparkSession.createDataFrame([("a",)], "pattern string")
    return url_filter.apply_url_rules(
        as_pages(docs), url_filter.compile_pattern_rules(patterns_df)
    )


PER_ROW_OPERATORS = {
    "languages": lambda df: language_id.identify_languages(
        df, language_id.fit_dictionaries(df)
    ),
    "hits": lambda df: decontamination.remove_contaminated_spans(
        df, df.selectExpr("1 AS item_id", "text")
    ),
    "fingerprints": fingerprints.with_fingerprints,
    "infilling": fill_in_middle.rearrange,
    "tokens": lambda df: byte_bpe.encode(df, SINGLE_BYTE_VOCABULARY),
    "manifest": lambda df: manifest.build_manifest(
        df, ["text", "a.b"], group="lang", keep=CONFLICTING_COLUMNS
    ),
}
PER_ID_OPERATORS = {
    "passages": lambda docs: substring_dedup.remove_repeated_passages(
        docs, min_words=10
    ),
    "losses": lambda df: lm_scoring.score_documents(
        df, lm_scoring.fit_models(df, df.lang == "en")
    ),
    "bins": queries.pack_by_source_and_text,
    "bins without near copies": queries.pack_by_source_and_likeness,
    "urls": judge_urls,
    "components": lambda docs: JaccardJoin(docs).components(),
    "lines": line_dedup.remove_repeated_lines,
    "pages": lambda docs: html_extraction.extract_main_text(as_pages(docs)),
}


def with_conflicting_columns(docs):
    return docs.select(
        "*",
        *(F.create_map(F.lit(1), F.lit(2)).alias(name) for name in CONFLICTING_COLUMNS)
    )


@pytest.fixture(scope="module")
def docs(spark):
    return with_conflicting_columns(
        spark.createDataFrame(ROWS, SCHEMAS["documents"]).repartition(2)
    )


@pytest.mark.parametrize("name", [*PER_ROW_OPERATORS, *PER_ID_OPERATORS])
def test_handles_null_ids_duplicate_ids_and_conflicting_columns(docs, name):
    result_df = (PER_ROW_OPERATORS | PER_ID_OPERATORS)[name](docs)
    assert len(set(result_df.columns)) == len(result_df.columns)
    ids = [row[0] for row in result_df.collect()]
    if name in PER_ROW_OPERATORS:
        assert sorted(ids, key=str) == sorted((row[0] for row in ROWS), key=str)
    else:
        assert sorted(ids) == sorted({row[0] for row in ROWS} - {None})


@pytest.mark.parametrize("name", [*PER_ROW_OPERATORS, *PER_ID_OPERATORS])
def test_empty_input_returns_no_rows(docs, name):
    assert (PER_ROW_OPERATORS | PER_ID_OPERATORS)[name](
        docs.filter("doc_id < 0")
    ).collect() == []


def test_duplicate_ids_keep_row_with_max_text(docs):
    actual = corpus.index_by_id(line_dedup.remove_repeated_lines(docs))
    assert (actual[20].text, actual[21].text) == (PASSAGE, "")
    assert (actual[22].text, actual[22].source, actual[22]["a.b"]) == (
        "the greater text",
        "b",
        {1: 2},
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES[:-1])
def test_stage_preserves_input_schema(spark, docs, small, name, stage):
    result_df = stage(spark, docs, small)
    assert result_df.dtypes == docs.dtypes
    rows = result_df.collect()
    assert PASSAGE in [row.text for row in rows]
    assert all(row[column] == {1: 2} for row in rows for column in CONFLICTING_COLUMNS)
    assert stage(spark, docs.filter("doc_id < 0"), small).collect() == []
