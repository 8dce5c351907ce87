import hashlib
import random

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from cellargrade.llm import byte_bpe, fill_in_middle, pieces, queries
from cellargrade.llm.byte_bpe import Encoder, Vocabulary
from cellargrade.llm.tables import read_table
from tests.llm import corpus

TEXT_FRAGMENTS = [
    *"'strevmldS x7²語é😀.\n\t\x1c\x00\u0085\u00a0\u2028\u3000",
    "  ",
    "'ll",
    "'re",
]
GARBLED_TEXTS = st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join)


@pytest.fixture(scope="module")
def ranks():
    return pieces.read_ranks(queries.MULTILINGUAL_RANK_FILE)


@pytest.fixture(scope="module")
def vocabulary(ranks):
    return Vocabulary(ranks)


@settings(max_examples=600)
@given(st.lists(st.none() | GARBLED_TEXTS, min_size=1, max_size=5))
def test_pretokenization_matches_split_pattern(texts):
    column = pa.array(["skipped", *texts], pa.string())[1:]
    flat_pieces, offsets = pieces.split(column, pieces.character_kinds())
    for text, start, end in zip(texts, offsets, offsets[1:], strict=False):
        actual = [piece.decode() for piece in flat_pieces[start:end].to_pylist()]
        assert actual == regex.findall(pieces.SPLIT_PATTERN, text or "")


@pytest.mark.parametrize("in_order", [True, False], ids=["short first", "any order"])
def test_encoder_matches_tiktoken_for_random_vocabularies(in_order):
    rng = random.Random(1)

    def make_word(max_length):
        return bytes(rng.choices(b"aab", k=rng.randint(1, max_length)))

    for _ in range(150):
        tokens = sorted(
            {*(bytes([n]) for n in range(256)), *(make_word(5) for _ in range(30))}
        )
        rng.shuffle(tokens)
        tokens.sort(key=len if in_order else bool)
        ranks = {token: 2 * index for index, token in enumerate(tokens)}
        encoder = Encoder(Vocabulary(ranks))
        reference = corpus.make_tokenizer(ranks)
        for piece in (make_word(25) for _ in range(100)):
            assert encoder.tokens(piece) == reference.encode_ordinary(piece.decode())


def test_token_ids_match_tiktoken_and_round_trip(spark, ranks, vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_PIECE_BYTES", 100_000)
    monkeypatch.setattr(byte_bpe, "MEMO_PAIRS", 1000)
    rng = random.Random(2)
    garbled = ["".join(rng.choices(TEXT_FRAGMENTS, k=40)) for _ in range(300)]
    every_character = "a".join(
        chr(n) for n in range(0x32000) if not 0xD800 <= n < 0xE000
    )
    long_texts = [
        corpus.generate_text("bb", 1, 40_000).replace(" ", sep)
        for sep in (" ", "", "\n")
    ]
    runs = [unit * 20_001 for unit in ("a", "ab", " ", ".", "語", "0")]
    texts = [
        *corpus.EDGE_CASE_TEXTS * 2,
        "<|endoftext|>",
        every_character,
        *garbled,
        *long_texts,
        *runs,
    ]
    encoded_df = byte_bpe.encode(
        corpus.make_documents(spark, corpus.assign_ids(texts)), vocabulary
    )
    rows = encoded_df.withColumn(
        "back", byte_bpe.to_bytes(spark, "ids", vocabulary).decoded
    ).toArrow()
    reference = corpus.make_tokenizer(ranks)
    assert len(rows) == len(texts)
    for row in rows.to_pylist():
        text = row["text"] or ""
        assert (
            row["ids"] == reference.encode_ordinary(text)
            and row["back"] == text.encode()
        )


def test_sentinels_encode_as_single_ids_and_cannot_be_injected(spark, ranks):
    vocabulary = Vocabulary(ranks, fill_in_middle.Sentinels().encoded())
    special_tokens = {
        sentinel.decode(): token for sentinel, token in vocabulary.special.items()
    }
    reference = tiktoken.Encoding(
        "marked",
        pat_str=pieces.SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    rng = random.Random(3)
    garbled = [
        "".join(rng.choices([*TEXT_FRAGMENTS, *"<P>"], k=n % 30)) for n in range(300)
    ]
    texts = corpus.assign_ids(
        [*corpus.EDGE_CASE_TEXTS, *["<P>a <S>b<M>"] * 4, *garbled]
    )
    rearranged_df = fill_in_middle.rearrange(
        corpus.make_documents(spark, texts), percent=80
    )
    encoded_df = byte_bpe.encode(
        rearranged_df, vocabulary, special=F.col("form") != "plain"
    )
    decoded = byte_bpe.to_bytes(spark, "ids", vocabulary).decoded.cast("string")
    rows = encoded_df.withColumn(
        "back", fill_in_middle.restore_text(decoded, "form")
    ).collect()
    assert len(rows) == len(texts) and {row.form for row in rows} == {
        "plain",
        "psm",
        "spm",
    }
    for row in rows:
        allowed = set() if row.form == "plain" else set(special_tokens)
        assert row.ids == reference.encode(
            row.text, allowed_special=allowed, disallowed_special=()
        )
        assert sum(token >= len(ranks) for token in row.ids) == len(allowed)
        assert row.back == (texts[row.doc_id] or "")


def test_special_tokens_use_longest_match_and_null_flag_disables_them(spark):
    byte_ranks = {bytes([n]): n for n in range(256)}
    cases = [
        ("a..b.", True),
        ("...", True),
        (".", False),
        (".", None),
        (None, True),
        ("", True),
    ]
    docs_df = spark.createDataFrame(cases, "text string, special boolean").coalesce(1)
    rows = byte_bpe.encode(
        docs_df, Vocabulary(byte_ranks, [b".", b".."]), docs_df.special
    ).collect()
    assert [row.ids for row in rows] == [
        [97, 257, 98, 256],
        [257, 256],
        [46],
        [46],
        [],
        [],
    ]
    for invalid_tokens in ([b""], [b".", b"."]):
        with pytest.raises(ValueError, match="Special tokens"):
            Vocabulary(byte_ranks, invalid_tokens)


def test_encoding_cost_is_linear_in_piece_length(vocabulary, monkeypatch):
    monkeypatch.setattr(byte_bpe, "MEMO_PAIRS", 1)
    calls, compatible = [], vocabulary.compatible
    monkeypatch.setattr(
        vocabulary, "compatible", lambda *pair: calls.append(1) or compatible(*pair)
    )
    for unit in (b"a", b"ab", b".", b"thein", b"\xe8\xaa\x9e"):
        calls.clear()
        Encoder(vocabulary).tokens(unit * 10_000)
        assert len(calls) <= 4 * len(unit) * 10_000


def test_unknown_ids_decode_to_null_and_partial_characters_to_bytes(
    spark, ranks, vocabulary
):
    id_lists = [
        None,
        [],
        [ranks[b"\xc3"]],
        [1, None],
        [-1],
        [len(ranks)],
        [ranks[b"a"]] * 2,
    ]
    df = spark.createDataFrame(zip(id_lists), "ids array<int>").coalesce(1)
    rows = df.select(byte_bpe.to_bytes(spark, "ids", vocabulary)).collect()
    decoded, packed = zip(*(row[0] for row in rows), strict=True)
    assert decoded == (b"", b"", b"\xc3", None, None, None, b"aa")
    assert packed[:2] == (b"", b"") and packed[3] == b"\1\0\0\0\xff\xff\xff\xff"


def test_invalid_utf8_round_trips(spark, vocabulary):
    raw = [b"\x85a", b"a\xff\xfe b", b"\xa0\xa0x", b"cut \xf0\x9f"]
    docs_df = spark.createDataFrame(zip(raw), "raw binary").selectExpr(
        "string(raw) AS text"
    )
    decoded_df = byte_bpe.encode(docs_df, vocabulary).select(
        byte_bpe.to_bytes(spark, "ids", vocabulary)
    )
    assert [row[0].decoded for row in decoded_df.collect()] == raw


def test_vocabulary_rejects_missing_bytes_and_invalid_ranks():
    byte_ranks = {bytes([n]): n for n in range(256)}
    for invalid_ranks in (
        {b"a": 0},
        byte_ranks | {b"ab": 0},
        byte_ranks | {b"ab": byte_bpe.MAX_IDS},
    ):
        with pytest.raises(ValueError):
            Vocabulary(invalid_ranks)


def test_token_report_matches_reference_digests_and_encodes_once(spark, medium, ranks):
    report_df = queries.token_report(spark, medium)
    reference = corpus.make_tokenizer(ranks)
    plan = report_df._jdf.queryExecution().executedPlan().toString()
    assert plan.count("encode_texts(") == plan.count("ArrowEvalPython") == 1
    rows_by_id = corpus.index_by_id(report_df)
    for doc in read_table(spark, medium, "documents").collect():
        ids = np.array(reference.encode_ordinary(doc.text), "<u4")
        digests = [
            hashlib.sha256(data).hexdigest() for data in (ids, doc.text.encode())
        ]
        assert rows_by_id.pop(doc.doc_id)[1:] == (len(ids), *digests)
    assert not rows_by_id
