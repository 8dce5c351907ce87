import re

import pytest
from pyspark.sql import functions as F

from cellargrade.llm import language_id, queries
from cellargrade.llm.language_id import fit_dictionaries, identify_languages
from cellargrade.llm.tables import read_table
from tests.llm import corpus
from tests.llm.corpus import SYLLABLES, generate_text


def make_labelled_texts(spark, rows):
    return spark.createDataFrame(rows, "lang string, text string")


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [(lang, generate_text(lang, n)) for lang in ("aa", "bb") for n in range(30)]
    bad_rows = [
        (None, generate_text("cc", 0)),
        ("cc", None),
        ("cc", "123 !"),
        ("bb", generate_text("aa", "wrong")),
    ]
    return fit_dictionaries(make_labelled_texts(spark, rows + bad_rows))


def test_accepts_known_languages_and_rejects_unknown(spark, dictionaries):
    assert list(dictionaries) == ["aa", "bb"]
    known_cases = {
        1: ("aa", generate_text("aa", "new")),
        2: ("bb", generate_text("bb", "new").upper().replace(" ", "!! ")),
        3: (
            "aa",
            generate_text("bb", "start", 700)
            + " "
            + generate_text("aa", "long", 200_000),
        ),
        4: ("bb", generate_text("bb", "short", 6)),
        5: ("aa", generate_text("aa", "wrong")),
    }
    texts = {n: text for n, (_, text) in known_cases.items()} | {
        6: generate_text("cc", "new")
    }
    actual = corpus.index_by_id(
        identify_languages(corpus.make_documents(spark, texts), dictionaries)
    )
    for doc_id, (lang, _) in known_cases.items():
        assert (actual[doc_id].lang_pred, actual[doc_id].rejected) == (lang, False)
    assert actual[6].rejected and actual[6].lang_pred in dictionaries
    assert all(0 <= row.score <= 1 for row in actual.values())


def reference_language_id(text, dictionaries):
    """Identify the language by compressing from scratch with each dictionary and with none."""
    if not any(map(str.isalpha, text or "")):
        return "und", 0.0, True
    data = (
        " " + " ".join(re.findall("[a-z\x80-\U0010ffff]+", text.lower())) + " " * 64
    ).encode()
    chunks = [data[start : start + 4096] for start in range(0, len(data), 4096)]
    sizes = {
        lang: sum(
            len(language_id._create_compressor(content).compress(chunk))
            for chunk in chunks
        )
        for lang, content in (dictionaries | {None: b""}).items()
    }
    best_lang = min(sorted(dictionaries), key=sizes.get)
    margin = max(0.0, 1 - sizes.pop(best_lang) / min(sizes.values()))
    return best_lang, margin, margin < 0.02


def test_predictions_match_reference(spark, dictionaries):
    mixed = [
        f"{generate_text('aa', n, n)}, 12 {generate_text('bb', n, 40 - n).upper()}!"
        for n in range(41)
    ]
    texts = [
        None,
        "",
        "12 ?",
        "x" * 5000,
        "語",
        generate_text("cc", 1),
        generate_text("bb", 2, 3000),
        *mixed,
    ]
    result_df = identify_languages(
        corpus.make_documents(spark, dict(enumerate(texts))), dictionaries
    )
    expected = [
        (n, text, *reference_language_id(text, dictionaries))
        for n, text in enumerate(texts)
    ]
    assert sorted(result_df.collect()) == expected


def test_language_is_undetermined_only_without_letters_or_dictionaries(
    spark, dictionaries
):
    texts = dict(enumerate([None, "", " 12 ?! 😀 ²", "語", "x"]))
    docs = corpus.make_documents(spark, texts)
    result_df = identify_languages(docs, dictionaries).filter("lang_pred = 'und'")
    assert sorted(result_df.drop("text").collect()) == [
        (n, "und", 0.0, True) for n in range(3)
    ]
    assert (
        identify_languages(docs, {}).filter("lang_pred = 'und' AND rejected").count()
        == 5
    )


def test_tie_is_broken_alphabetically_and_rejected(spark, dictionaries):
    tied_dicts = {"y": dictionaries["aa"], "x": dictionaries["aa"]}
    row = identify_languages(
        corpus.make_documents(spark, {1: generate_text("aa", "new")}), tied_dicts
    ).first()
    assert (row.lang_pred, row.score, row.rejected) == ("x", 0.0, True)


def test_sample_is_bounded_and_independent_of_row_order(spark):
    rows = [
        (lang, generate_text(lang, n, 400)) for lang in SYLLABLES for n in range(20)
    ]
    fitted = fit_dictionaries(
        make_labelled_texts(spark, rows), sample_docs=4, sample_chars=100
    )
    assert all(0 < len(content.decode()) <= 4 * 101 for content in fitted.values())
    assert fitted == fit_dictionaries(
        make_labelled_texts(spark, rows[::-1]).repartition(5), 4, 100
    )
    with pytest.raises(ValueError, match="more than 2 languages"):
        fit_dictionaries(
            make_labelled_texts(spark, rows), sample_docs=4, max_languages=2
        )


def test_sample_is_deduplicated(spark):
    rows = [(lang, generate_text(lang, n)) for lang in ("aa", "bb") for n in range(20)]
    expected = fit_dictionaries(make_labelled_texts(spark, rows), sample_docs=8)
    assert (
        fit_dictionaries(make_labelled_texts(spark, rows * 10), sample_docs=8)
        == expected
    )


def test_mislabelled_duplicates_do_not_reinforce_wrong_label(spark):
    rows = [(lang, generate_text(lang, n)) for lang in ("aa", "bb") for n in range(30)]
    mislabelled = generate_text("aa", "wrong")
    fitted = fit_dictionaries(
        make_labelled_texts(spark, rows + [("bb", mislabelled)] * 4)
    )
    assert (
        identify_languages(corpus.make_documents(spark, {1: mislabelled}), fitted)
        .first()
        .lang_pred
        == "aa"
    )


def test_predictions_are_accurate_on_held_out_documents(spark, medium):
    predictions_df = queries.language_predictions(spark, medium).filter("held_out")
    labelled_df = predictions_df.join(read_table(spark, medium, "documents"), "doc_id")
    accuracy, rejection_rate = labelled_df.select(
        F.avg(F.expr("int(lang = lang_pred)")), F.avg(F.expr("int(rejected)"))
    ).first()
    assert accuracy >= 0.95 and rejection_rate <= 0.03
