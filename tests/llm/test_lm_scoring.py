import math
from collections import Counter
from statistics import fmean

import pytest
from pyspark.sql import functions as F

from cellargrade.llm import queries
from cellargrade.llm.lm_scoring import fit_models, score_documents
from cellargrade.llm.tables import read_table
from tests.llm import corpus


def tokenize(text):
    return corpus.split_on_whitespace(corpus.lower_ascii(text))


def extract_bigrams(text, vocabulary):
    tokens = [word if word in vocabulary else "<unknown>" for word in tokenize(text)]
    return list(zip([None, *tokens], [*tokens, None], strict=True)) if tokens else []


def fit_reference_model(texts, vocabulary, discount):
    """Fit a bigram model with absolute discounting and return a function for P(token | context)."""
    bigrams = Counter(
        pair for text in texts for pair in extract_bigrams(text, vocabulary)
    )
    contexts = Counter(context for context, _ in bigrams.elements())
    backoff_mass = Counter(
        pair[0] for pair, n in bigrams.items() for _ in range(min(n, discount))
    )
    total = contexts.total() + discount * (len(vocabulary) + 2)

    def probability(context, token):
        unigram_prob = (contexts[token] + discount) / total
        if not contexts[context]:
            return unigram_prob
        discounted_count = max(bigrams[context, token] - discount, 0)
        return (discounted_count + backoff_mass[context] * unigram_prob) / contexts[
            context
        ]

    for context in (None, "<unknown>", *list(vocabulary)[:3]):
        total_prob = sum(
            probability(context, token) for token in (None, "<unknown>", *vocabulary)
        )
        assert total_prob == pytest.approx(1)
    return probability


def assert_losses_match_reference(actual, scored_texts, target, background):
    """Assert that each text's losses match the reference models; return the background discount."""
    target_counts = Counter(word for text in target for word in tokenize(text))
    vocabulary = {word for word, count in target_counts.items() if count > 1}
    sizes = [
        sum(len(extract_bigrams(text, ())) for text in texts)
        for texts in (target, background)
    ]
    discount = round(sizes[1] / sizes[0])
    models = [
        fit_reference_model(target, vocabulary, 1),
        fit_reference_model(background, vocabulary, discount),
    ]
    assert actual.keys() == scored_texts.keys()
    for doc_id, text in scored_texts.items():
        row, bigrams = actual[doc_id], extract_bigrams(text, vocabulary)
        if bigrams:
            losses = [
                -fmean(math.log2(model(*pair)) for pair in bigrams) for model in models
            ]
            assert row[1:] == pytest.approx(
                (len(bigrams), *losses, losses[0] - losses[1]), abs=1e-7
            )
        else:
            assert row[1:] == (0, None, None, None)
    return discount


@pytest.mark.parametrize(
    ("broadcast_bigrams", "huge"), [(0, False), (60, True), (10**6, False)]
)
def test_losses_match_reference_models(spark, broadcast_bigrams, huge, request):
    if huge:
        request.getfixturevalue("two_shuffles")
    target = [corpus.prose(n, 80, vocabulary=25) for n in range(12)] + [
        None,
        "W1 w1",
        "ha ha",
    ]
    others = [
        corpus.prose(n, 60, vocabulary=60) for n in range(20, 35)
    ] + corpus.EDGE_CASE_TEXTS * 2
    texts = dict(enumerate(target + others))
    docs = corpus.make_documents(spark, texts)
    models = fit_models(docs, F.when(F.col("doc_id") < len(target), True))
    scored_texts = texts | {-1: "w1 unseen w2 " * 200_000}
    actual = score_documents(
        corpus.make_documents(spark, scored_texts), models, broadcast_bigrams
    )
    actual = corpus.index_by_id(actual)

    assert (
        assert_losses_match_reference(actual, scored_texts, target, texts.values()) == 3
    )


@pytest.mark.parametrize("broadcast_words", [0, 10])
def test_scores_are_independent_of_broadcast_word_limit(spark, broadcast_words):
    target = [corpus.prose(n, 80, vocabulary=300) + " the end" * n for n in range(12)]
    others = [
        corpus.prose(n, 60, vocabulary=600) for n in range(20, 35)
    ] + corpus.EDGE_CASE_TEXTS
    texts = dict(enumerate(target + others))
    docs = corpus.make_documents(spark, texts)
    is_target = F.col("doc_id") < len(target)
    eval_df = corpus.make_documents(spark, texts | {-1: "w1 unseen words w2 the end"})
    expected = corpus.index_by_id(score_documents(eval_df, fit_models(docs, is_target)))
    models = fit_models(docs, is_target, broadcast_words)
    assert corpus.index_by_id(score_documents(eval_df, models)) == expected
    assert len(models.head) <= broadcast_words


def test_empty_target_gives_loss_of_one_bit_per_token(spark):
    docs = corpus.make_documents(spark, {1: "a b c", 2: "d"})
    scores_df = score_documents(docs, fit_models(docs, F.lit(False)))
    assert [row.target_loss for row in scores_df.collect()] == [1.0, 1.0]


def test_held_out_good_documents_score_lower_than_bad_ones(spark, medium):
    labelled_df = read_table(spark, medium, "documents").join(
        read_table(spark, medium, "labels"), "doc_id", "left"
    )
    models = fit_models(labelled_df, F.expr("quality = 1 AND doc_id % 2 = 0"))
    held_out_df = labelled_df.filter("quality IS NOT NULL AND doc_id % 2 = 1")
    rows = score_documents(held_out_df, models).join(held_out_df, "doc_id").collect()
    good, bad = (
        [row.score for row in rows if row.quality == label] for label in (1, 0)
    )
    assert sum(g < b for g in good for b in bad) / (len(good) * len(bad)) > 0.75


def test_query_scores_all_documents_with_good_documents_as_target(spark, small):
    texts = dict(
        read_table(spark, small, "documents").select("doc_id", "text").collect()
    )
    labels = read_table(spark, small, "labels").collect()
    target = [texts[label.doc_id] for label in labels if label.quality == 1]
    actual = corpus.index_by_id(queries.target_likeness(spark, small))
    assert_losses_match_reference(actual, texts, target, texts.values())
