import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellargrade.llm import rows, spans, words
from cellargrade.llm.components import connected_components
from cellargrade.llm.exchange import BLOCK_SCHEMA, Exchange
from cellargrade.llm.neighbourhoods import find_group_leaders
from cellargrade.sources.documents import exists
from tests.llm.corpus import split_on_whitespace

TEXTS = st.lists(
    st.none() | st.text("ab É\t\n\x00", max_size=90), min_size=1, max_size=6
)


@given(TEXTS, st.integers(1, 7))
def test_window_hashes_match_iff_words_match(texts, length):
    parsed = words.Words(pa.array(texts, pa.string()))
    word_lists = [split_on_whitespace(text) for text in texts]
    windows = [
        tuple(tokens[i : i + length])
        for tokens in word_lists
        for i in range(len(tokens) - length + 1)
    ]
    hashes = words.window_hashes(parsed.hashes(), length)[
        parsed.window_starts(length)
    ].tolist()
    assert parsed.counts.tolist() == [len(tokens) for tokens in word_lists]
    assert (
        len(set(zip(windows, hashes, strict=True)))
        == len(set(windows))
        == len(set(hashes))
    )


def test_word_hash_depends_on_last_byte_at_every_length():
    tokens = [
        f"{'a' * size}{last}" for size in range(70) for last in ("b", "c", "\x00")
    ]
    assert len(set(words.Words(pa.array([" ".join(tokens)])).hashes())) == len(tokens)


@given(TEXTS, st.integers(1, 60))
def test_chunk_slices_cover_every_row_once(texts, size):
    array = pa.array(texts, pa.string())
    assert [
        text for chunk in words.chunk_slices(array, size) for text in texts[chunk]
    ] == texts


@given(
    st.lists(
        st.tuples(st.integers(0, 2), st.integers(0, 30), st.integers(1, 6)), max_size=12
    )
)
def test_merged_spans_preserve_coverage_and_are_not_adjacent(input_spans):
    text_indices, starts, sizes = np.array(input_spans, np.int64).reshape(-1, 3).T
    spans_per_text = spans.merge_spans(
        text_indices, starts, starts + sizes, 3
    ).to_pylist()
    for text_index, merged in enumerate(spans_per_text):
        expected = {
            p for i, a, n in input_spans if i == text_index for p in range(a, a + n)
        }
        assert [p for span in merged for p in range(*span.values())] == sorted(expected)
        assert all(
            a["end"] < b["start"] for a, b in zip(merged, merged[1:], strict=False)
        )


@pytest.mark.parametrize("fan_out", [3, 100])
def test_exchange_groups_by_key_in_one_or_more_shuffles(spark, fan_out):
    exchange = Exchange(np.dtype([("key", "<i8"), ("value", "<i4")]), 20, fan_out)

    def pack(batches):
        for batch in batches:
            ids = batch["id"].to_numpy()
            packed = exchange.pack(exchange.records(ids % 97 - 40, ids))
            assert len(packed) <= fan_out
            yield packed

    def sum_by_key(blocks):
        records = exchange.unpack(blocks)
        table = pa.table({name: records[name].copy() for name in ("key", "value")})
        return table.group_by("key").aggregate([("value", "sum")])

    groups = exchange.grouped(
        spark.range(5000, numPartitions=3).mapInArrow(pack, BLOCK_SCHEMA)
    )
    actual = groups.applyInArrow(sum_by_key, "key long, value_sum long").collect()
    assert sorted(actual) == [
        (key - 40, sum(range(key, 5000, 97))) for key in range(97)
    ]


@pytest.mark.parametrize("size", [0, 1, 2, 700])
def test_with_next_row_pairs_consecutive_rows_and_wraps_around(spark, size):
    keys = sorted(random.Random(1).sample(range(-(2**61), 2**61), size))
    df = spark.createDataFrame(zip(keys), "key long").repartition(3)
    actual = rows.with_next_row(df, "key").select("key", "next.key").collect()
    assert sorted(actual) == list(zip(keys, keys[1:] + keys[:1], strict=True))


def test_most_frequent_never_exceeds_limit(spark):
    counts_df = spark.range(1, 41).select(
        F.pow(F.lit(2), F.ceil(F.col("id") / 2)).alias("n")
    )
    assert [len(rows.most_frequent(counts_df, "n", n)) for n in (1, 2, 5, 99)] == [
        0,
        2,
        4,
        40,
    ]


def test_connected_components_of_chain_star_and_self_loop(spark):
    chain = random.Random(2).sample(range(100, 124), 24)
    edges = [
        *zip(chain, chain[1:], strict=False),
        *((9, n) for n in range(1, 9)),
        (50, 50),
    ]
    components_df = connected_components(
        spark.createDataFrame(edges + edges, "a long, b long")
    )
    expected = [(n, 1) for n in range(2, 10)] + [(n, 100) for n in range(101, 124)]
    assert sorted(components_df.collect()) == expected


def test_join_aggregate_uses_skew_join_for_hot_key(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8k",
            "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        }
    )
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "id", "if(id % 3 = 0, 0, id) AS key"
    )
    joined_df = rows.join_aggregate(df, df.groupBy("key").count(), "key")
    assert sum(row["count"] == 10_000 for row in joined_df.collect()) == 10_000
    assert "skew=true" in joined_df._jdf.queryExecution().executedPlan().toString()


def test_stored_writes_to_checkpoint_dir_without_changing_conf(spark):
    original_conf = dict(spark.conf.getAll)
    df = rows.stored(spark.range(100).groupBy(F.col("id") % 7).count().toDF("key", "n"))
    assert df.count() == 7 and dict(spark.conf.getAll) == original_conf
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path for path in df.inputFiles()
    )


def test_scratch_tables_are_deleted_when_superseded_or_on_exit(spark):
    with rows.Scratch(spark) as scratch:
        first_df = scratch.stored(spark.range(5))
        second_df = scratch.superseding(first_df.filter("id > 1"))
        files = [
            df.inputFiles()[0] for df in (first_df, second_df, rows.stored(second_df))
        ]
        assert [exists(spark, file) for file in files] == [False, True, True]
    assert [exists(spark, file) for file in files] == [False, False, True]


@pytest.mark.parametrize(
    ("most_words", "most_rows"), [(10**6, 500), (20, 4000), (1, 20_000)]
)
def test_bloom_prefilter_has_no_false_negatives(
    spark, monkeypatch, most_words, most_rows
):
    monkeypatch.setattr(rows, "BROADCAST_ROWS", most_words)
    df = spark.range(-10_000, 10_000).toDF("doc_id")
    keys_df = df.filter("doc_id % 80 = 0").selectExpr("int(doc_id)")
    retained_ids = {row.doc_id for row in rows.bloom_prefilter(df, keys_df).collect()}
    assert (
        retained_ids >= set(range(-10_000, 10_000, 80))
        and len(retained_ids) <= most_rows
    )


def test_map_groups_keeps_groups_intact_across_batches(spark, settings):
    def count_per_group(table, groups):
        for group in groups:
            yield table[group].group_by(["a", "b"]).aggregate([("id", "count")])

    settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"})
    df = spark.range(400).selectExpr(
        "id", "if(id < 200, 0, id % 31) AS a", "id % 2 AS b"
    )
    counts_df = rows.map_groups(
        df, ["a", "b"], count_per_group, "a long, b long, id_count long"
    )
    assert sorted(counts_df.collect()) == sorted(df.groupBy("a", "b").count().collect())


def test_group_leader_is_min_doc_id_per_shared_key(spark):
    rng = random.Random(3)
    keys_by_doc = {
        n: rng.sample(range(-900, 900), n % 5) + [7777] * (n % 3 == 1)
        for n in range(-9, 400)
    }
    groups = [
        [n for n in keys_by_doc if key in keys_by_doc[n]]
        for key in [7777, *range(-900, 900)]
    ]
    df = spark.createDataFrame(
        keys_by_doc.items(), "doc_id long, keys array<long>"
    ).repartition(5)
    expected = {(min(group), n) for group in groups if len(group) > 1 for n in group}
    assert sorted(find_group_leaders(df, 10**6).collect()) == sorted(expected)
