import random
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellargrade.llm import packing, queries, token_counts
from cellargrade.llm.pieces import character_kinds, read_ranks
from cellargrade.llm.tables import SCHEMAS, read_table
from cellargrade.sources.tables import table_path
from tests.llm import corpus

LABELS = st.none() | st.integers(0, 4)


def reference_best_fit(items, capacity):
    bins = []
    for item in items:
        candidates = [
            (-sum(other[0] for other in members), bin_id)
            for bin_id, members in enumerate(bins)
            if sum(other[0] for other in members) + item[0] <= capacity
            and not any(
                item[k] is not None and item[k] == o[k] for o in members for k in (1, 2)
            )
        ]
        neg_load, bin_id = min(candidates, default=(0, len(bins)))
        yield bin_id, -neg_load
        if bin_id == len(bins):
            bins.append([])
        bins[bin_id].append(item)


@given(st.lists(st.tuples(st.integers(1, 12), LABELS, LABELS), max_size=40))
def test_best_fit_picks_fullest_bin_without_conflicts(items):
    assert list(packing.best_fit(items, 12)) == list(reference_best_fit(items, 12))


def test_packed_sequences_query_matches_reference(spark, small):
    docs = read_table(spark, small, "documents").collect()
    cluster_by_id = corpus.find_near_duplicate_groups(
        [(doc.doc_id, doc.text) for doc in docs]
    )
    encode = corpus.make_tokenizer(read_ranks(token_counts.RANK_FILE)).encode_ordinary
    chunks = [
        (
            doc.doc_id,
            n,
            start,
            min(2048, size - start),
            doc.source,
            str(cluster_by_id[doc.doc_id]),
        )
        for doc, size in ((doc, len(encode(doc.text))) for doc in docs)
        for n, start in enumerate(range(0, size, 2048))
    ]
    top_source = Counter(sorted(chunk[4] for chunk in chunks)).most_common(1)[0][0]
    chunks.sort(key=lambda chunk: (chunk[4] != top_source, -chunk[3], chunk[:2]))
    placements = reference_best_fit([chunk[3:] for chunk in chunks], 2048)
    expected = [(*c[:4], *p, *c[4:]) for c, p in zip(chunks, placements, strict=True)]
    assert sorted(queries.packed_sequences(spark, small).collect()) == sorted(expected)


def test_packs_each_token_exactly_once_without_conflicts(spark):
    rng = random.Random(1)
    sizes = [None, 0, 100, 200, 1234, *(rng.randint(1, 70) for _ in range(900))]
    sources = ["hot"] * 9 + [None, *"abcdefghijklmnopq"]
    clusters = [None, *range(300)]
    rows = [
        (n, size, rng.choice(sources), rng.choice(clusters))
        for n, size in enumerate(sizes)
    ]

    def pack(rows):
        docs = spark.createDataFrame(
            rows, "doc_id long, size int, source string, twin int"
        )
        columns = F.col("size"), F.col("source"), F.col("twin")
        return sorted(
            packing.pack_documents(docs, *columns, 100, docs_per_shard=300).collect()
        )

    chunks = pack(rows)
    assert chunks == pack(rows[::-1])
    token_positions = defaultdict(list)
    bins = defaultdict(list)
    for chunk in chunks:
        token_positions[chunk.doc_id] += range(
            chunk.token_start, chunk.token_start + chunk.n_tokens
        )
        bins[chunk.bin_id].append(chunk)
    assert token_positions == {
        n: list(range(size or 0)) for n, size in enumerate(sizes)
    }
    assert [chunk.doc_id for chunk in bins.pop(None)] == [0, 1]
    for members in bins.values():
        offsets = sorted(
            chunk.bin_offset + n for chunk in members for n in range(chunk.n_tokens)
        )
        assert offsets == list(range(len(offsets))) and len(offsets) <= 100
        for column in ("source", "cluster"):
            values = [chunk[column] for chunk in members if chunk[column] is not None]
            assert len(values) == len(set(values))
    assert sum(filter(None, sizes)) / (100 * len(bins)) > 0.85


def test_near_duplicates_from_different_sources_are_packed_separately(spark, tmp_path):
    text = corpus.prose(1, 150)
    texts = [
        text,
        corpus.apply_random_edits(text, 1, 1),
        text.upper(),
        "\n\n",
        "\n\n",
        corpus.prose(2, 50),
    ]
    rows = [(n, text, "en", f"source {n}", len(text)) for n, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, SCHEMAS["documents"]).coalesce(1)
    docs.write.parquet(table_path(str(tmp_path), "documents"))
    actual = corpus.index_by_id(queries.packed_sequences(spark, str(tmp_path)))
    bin_ids = [actual[n].bin_id for n in range(len(texts))]
    assert (
        len(set(bin_ids[:3])) == 3
        and bin_ids[3] != bin_ids[4]
        and bin_ids[5] in bin_ids[:3]
    )


def test_token_counts_match_tokenizer_on_full_texts(spark):
    tokenizer = corpus.make_tokenizer(read_ranks(token_counts.RANK_FILE))
    words = corpus.prose(1, 30_000)
    ideographs = "".join(random.Random(1).choices("語文字本日中国。", k=50_000))
    unspaced = [
        corpus.generate_text("bb", 1, 30_000).replace(" ", sep) for sep in ("\n", "")
    ]
    long_texts = [words.replace("1 ", "'s  \n "), ideographs, *unspaced]
    texts = dict(enumerate([*corpus.EDGE_CASE_TEXTS, "<|endoftext|>", *long_texts]))
    docs = corpus.make_documents(spark, texts | {-1: " " * 2_000_000})
    actual = dict(
        docs.select("doc_id", token_counts.token_count(spark, "text")).collect()
    )
    assert actual.pop(-1) == 2_000_000
    assert actual == {
        n: len(tokenizer.encode_ordinary(text or "")) for n, text in texts.items()
    }


@pytest.mark.parametrize("slots", [4, 1 << 12])
def test_token_counts_are_exact_under_cache_collisions(monkeypatch, slots):
    monkeypatch.setattr(token_counts, "SLOTS", slots)
    ranks = read_ranks(token_counts.RANK_FILE)
    rng = random.Random(slots)
    counter = token_counts.TokenCounter(ranks, character_kinds())
    tokenizer = corpus.make_tokenizer(ranks)
    fragments = [*"aé語 \n\x00.'s7", "international", "ization", "\x00" * 7]
    for size in range(200):
        texts = ["".join(rng.choices(fragments, k=size % 40)) for _ in range(5)]
        assert counter(pa.array(texts)).tolist() == [
            len(tokenizer.encode_ordinary(t)) for t in texts
        ]
