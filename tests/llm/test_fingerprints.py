import hashlib
import math
import random
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from cellargrade.llm import fingerprints, queries
from cellargrade.llm.fingerprints import fingerprint, likeness, match, with_fingerprints
from cellargrade.llm.tables import SCHEMAS, read_table, table_path
from tests.llm import corpus


def plain_digest(text):
    """Compute a reference digest, ranking each window separately and scanning each span in full."""
    data, ranks = (text or "").encode(), []
    for start in range(len(data) - 31):
        counts = Counter(data[start : start + 32]).values()
        entropy = 5 * 1024 - sum(
            round(count * math.log2(count) * 32) for count in counts
        )
        ranks.append(3584 - abs(entropy - 3584) if entropy >= 1536 else 9999)
    spans = (
        range(max(0, end - 32), min(end, len(ranks)))
        for end in range(1, len(ranks) + 32)
    )
    votes = Counter(min(span, key=ranks.__getitem__) for span in spans if span)
    features = [
        data[start : start + 32] for start, count in sorted(votes.items()) if count >= 8
    ]
    ngrams = [data[start : start + 4] for start in range(len(data) - 3)]
    sample_rate = (128 - len(data)) / 96
    features += [
        ngram for ngram in ngrams if xxhash.xxh32_intdigest(ngram) / 2**32 < sample_rate
    ]
    features = list(dict.fromkeys(features or ([data] if data else [])))
    bits = np.zeros((math.ceil(len(features) / 128), 2048), bool)
    for index, feature in enumerate(features):
        for hash_index in range(5):
            bits[
                index // 128,
                (xxhash.xxh3_64_intdigest(feature) >> 11 * hash_index) % 2048,
            ] = True
    return np.packbits(bits).tobytes()


def reference_similarity(a, b):
    """Compute digest similarity from the bit overlap of every pair of Bloom filters."""
    if a == b or not (a and b):
        return float(a == b)
    filters = [
        [int.from_bytes(d[i : i + 256]) for i in range(0, len(d), 256)] for d in (a, b)
    ]

    def adjusted_overlap(query, target):
        size = query.bit_count()
        overlap = (query & target).bit_count()
        density = target.bit_count() / 2048
        threshold = min(
            size * density + 4 * math.sqrt(size * density * (1 - density)), size
        )
        return (overlap - size * density) / (1 - density) if overlap >= threshold else 0

    pairs = [
        (query, targets)
        for sources, targets in (filters, filters[::-1])
        for query in sources
    ]
    total_overlap = sum(
        max(adjusted_overlap(query, t) for t in targets) for query, targets in pairs
    )
    return min(1, total_overlap / sum(query.bit_count() for query, _ in pairs))


def test_similarity_report_compares_each_text_with_edited_and_next_text(
    spark, small, tmp_path
):
    docs = [tuple(doc) for doc in read_table(spark, small, "documents").head(40)]
    docs += [
        (-1 - n, text, None, None, None)
        for n, text in enumerate(corpus.EDGE_CASE_TEXTS)
    ]
    folder = str(tmp_path)
    spark.createDataFrame(docs, SCHEMAS["documents"]).write.parquet(
        table_path(folder, "documents")
    )
    quarter = "length(text) div 4"
    edited_col = F.expr(
        f"left(text, length(text) - {quarter}) || left(next.text, {quarter})"
    )
    paired_df = queries.pair_fingerprints_with_next(spark, folder)
    rows = sorted(
        queries.similarity_report(paired_df.withColumn("edited", edited_col)).collect()
    )

    ids, texts = zip(*sorted((doc[0], doc[1] or "") for doc in docs), strict=True)
    for row, doc_id, text, next_text in zip(
        rows, ids, texts, texts[1:] + texts[:1], strict=True
    ):
        edited = text[: len(text) - len(text) // 4] + next_text[: len(text) // 4]
        digest, *other_digests = map(plain_digest, (text, edited, next_text))
        assert row[:3] == (
            doc_id,
            len(text),
            hashlib.sha256(edited.encode()).hexdigest(),
        )
        assert row[3:5] == (digest.hex().upper(), other_digests[0].hex().upper())
        assert row[5:] == pytest.approx(
            [reference_similarity(digest, d) for d in other_digests]
        )


def test_digests_match_reference_regardless_of_partitioning(spark):
    rng = random.Random(1)
    noise = "".join(chr(rng.randrange(1, 2000)) for _ in range(600))
    short_texts = [
        corpus.prose(n, 40)[:n] for n in (1, 4, 31, 32, 33, 40, 63, 64, 65, 127, 128)
    ]
    long_texts = [corpus.prose(200, 40)[:200], corpus.prose(1, 2500)]
    texts = [*corpus.EDGE_CASE_TEXTS, *short_texts, noise, *long_texts, "\x00" * 90]
    texts = corpus.assign_ids(texts * 2)
    for partitions in (1, 5):
        actual = corpus.index_by_id(
            with_fingerprints(corpus.make_documents(spark, texts, partitions))
        )
        assert all(
            actual[n].fingerprint == plain_digest(text) for n, text in texts.items()
        )


def score_pairs(spark, pairs):
    rows = [(n, *pair) for n, pair in enumerate(pairs)]
    df = spark.createDataFrame(rows, "n int, a string, b string")
    left, right = fingerprint("a"), fingerprint("b")
    scores = sorted(
        df.select("n", likeness(left, right), match("b", left).likeness).collect()
    )
    assert all(row[1] == pytest.approx(row[2]) for row in scores)
    return [row[1] for row in scores]


@pytest.mark.parametrize("n_words", [300, 3000, 200_000])
def test_similarity_approximates_overlap_fraction(spark, n_words):
    base, other = (corpus.prose(seed, n_words, vocabulary=10**6) for seed in (1, 2))
    fractions = [1, 0.75, 0.5, 0.25, 0]
    offsets = [int(len(base) * fraction) for fraction in fractions]
    variants = [base[:offset] + other[offset : len(base)] for offset in offsets] + [
        f"moved {base}"
    ]
    scores = score_pairs(spark, [(base, variant) for variant in variants])
    assert scores[:5] == pytest.approx(fractions, abs=0.15)
    assert scores[0] == 1 and scores[4] < 0.03 and scores[5] > 0.9


def test_similarity_of_empty_and_tiny_texts(spark):
    pairs = [
        (None, ""),
        (None, "a"),
        ("a", "a"),
        ("a", "b"),
        ("a", corpus.prose(1, 5000)),
    ]
    assert score_pairs(spark, pairs) == pytest.approx([1, 0, 1, 0, 0], abs=0.01)


def test_short_texts_are_similar_to_edits_but_not_to_unrelated_texts(spark):
    texts = [corpus.generate_text("aa", n, 60)[:n] for n in range(8, 200)]
    unrelated_texts = [corpus.generate_text("bb", n, 60)[:n] for n in range(8, 200)]
    pairs = list(zip(texts, unrelated_texts, strict=True))
    edits = [
        (text, text[: len(text) * 3 // 4] + other[: len(text) // 4])
        for text, other in pairs
    ]
    assert min(score_pairs(spark, edits)) > 0.2
    assert max(score_pairs(spark, pairs)) < 0.1


def test_similarity_has_no_discontinuity_across_text_lengths(spark):
    text = corpus.generate_text("aa", 1, 60)
    assert (
        min(score_pairs(spark, [(text[:n], text[: n + 1]) for n in range(8, 200)]))
        > 0.6
    )


def test_digest_is_much_smaller_than_text(spark):
    text = corpus.prose(1, 20_000)
    digest = (
        with_fingerprints(corpus.make_documents(spark, {1: text})).first().fingerprint
    )
    assert (
        len(digest) % (fingerprints.FILTER_BITS // 8) == 0
        and len(digest) < len(text) / 8
    )
