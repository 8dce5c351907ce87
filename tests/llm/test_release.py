"""Tests for token id releases. All texts and data corruption are synthetic."""

import hashlib
import json
from dataclasses import asdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import tiktoken
from pyspark.sql import functions as F

from cellargrade.llm import byte_bpe, release
from cellargrade.llm.cli import main
from cellargrade.llm.pieces import SPLIT_PATTERN, read_ranks
from tests.compare import assert_same_rows
from tests.llm import corpus

RANKS = "byte_bpe_multi_50k.tiktoken"
OTHER_RANKS = "byte_bpe_50k.tiktoken"
TEXTS = [
    *corpus.EDGE_CASE_TEXTS,
    "forged <M> mark",
    *(corpus.generate_text("bb", n, 20) for n in range(20)),
]
ROWS = [(n, [None, "aa", "bb"][n % 3], text) for n, text in enumerate(TEXTS)]
ROWS += [ROWS[-1], (None, "aa", "no id")]


def make_documents(spark, rows):
    docs = spark.createDataFrame(
        rows, "doc_id long, lang string, text string"
    ).coalesce(2)
    return docs.withColumns(
        dict.fromkeys(["ids", "form", "group", "root"], F.lit("clash"))
    )


@pytest.fixture(scope="module")
def released(spark, tmp_path_factory):
    path = tmp_path_factory.mktemp("release")
    return path, release.write_release(
        make_documents(spark, ROWS), str(path), RANKS, "lang"
    )


def make_modified_copy(released, target, **transforms):
    """Copy the release, applying each transform to the rows of the table it is named after."""
    path, metadata = released
    for name in ("tokens", "manifest"):
        table = pq.read_table(path / metadata.folder / name)
        folder = target / metadata.folder / name
        rows = transforms.get(name, list)(table.to_pylist())
        folder.mkdir(parents=True)
        pq.write_table(pa.Table.from_pylist(rows, table.schema), folder / "all.parquet")
    (target / release.METADATA_FILE).write_text(json.dumps(asdict(metadata)))
    return str(target)


def sha256(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def merkle_root(nodes):
    while len(nodes) > 1:
        nodes = [sha256(*nodes[n : n + 2]) for n in range(0, len(nodes), 2)]
    return nodes[0]


def test_token_ids_match_tiktoken_and_root_matches_reference_merkle_tree(
    spark, released
):
    path, metadata = released
    ranks = read_ranks(RANKS)
    special_tokens = {"<P>": 50256, "<M>": 50257, "<S>": 50258}
    encoding = tiktoken.Encoding(
        "plain",
        pat_str=SPLIT_PATTERN,
        mergeable_ranks=ranks,
        special_tokens=special_tokens,
    )
    rows = release.read_tokens(spark, str(path)).collect()
    leaves = {None: [], "aa": [], "bb": []}
    for row in sorted(rows, key=lambda row: -1 if row.doc_id is None else row.doc_id):
        allowed = set() if row.form == "plain" else "all"
        text = encoding.decode(row.ids)
        assert row.ids == encoding.encode(
            text, allowed_special=allowed, disallowed_special=()
        )
        fields = [*row[:-1], " ".join(map(str, row.ids))]
        length_prefixed = (
            "-" if field is None else f"{len(str(field))}:{field}" for field in fields
        )
        leaves[row.group].append(sha256(*length_prefixed))
    assert {row.form for row in rows} == {"plain", "psm", "spm"}
    assert metadata.root == merkle_root(
        [merkle_root(nodes) for nodes in leaves.values()]
    )
    assert (metadata.n_rows, metadata.n_tokens) == (
        len(ROWS),
        sum(len(row.ids) for row in rows),
    )


def test_intact_release_passes_verification_and_restores_all_texts(
    spark, released, tmp_path
):
    (path, metadata), output = released, str(tmp_path / "texts")
    assert main(["verify", str(path), metadata.root]) == 0
    assert [
        main(["restore", str(path), file, output]) for file in (OTHER_RANKS, RANKS)
    ] == [1, 0]
    expected = [(doc_id, lang, text or "") for doc_id, lang, text in ROWS]
    assert_same_rows(spark.read.parquet(output).collect(), expected)
    assert main(["release", output, str(path), RANKS]) == 1


def test_verify_detects_every_corruption_type(spark, released, tmp_path):
    def corrupt_tokens(rows):
        by_id = {row["doc_id"]: row for row in rows}
        by_id[10]["ids"][3] += 1
        by_id[11]["ids"].append(None)
        return [row for row in rows if row["doc_id"] not in (12, 13)] + [
            by_id[14] | {"doc_id": 99}
        ]

    def drop_manifest_entry(entries):
        return [entry for entry in entries if entry["doc_id"] != 13]

    copy_path = make_modified_copy(
        released, tmp_path / "copy", tokens=corrupt_tokens, manifest=drop_manifest_entry
    )
    assert (
        main(
            [
                "verify",
                copy_path,
                released[1].root,
                "--output",
                str(tmp_path / "faults"),
            ]
        )
        == 1
    )
    actual = (
        spark.read.parquet(str(tmp_path / "faults"))
        .select("doc_id", "status")
        .collect()
    )
    expected = {
        10: "changed",
        11: "changed",
        12: "missing",
        99: "unproven",
        None: "unlisted",
    }
    assert_same_rows(actual, expected.items())
    unrestored_rows = (
        release.read_texts(spark, copy_path, RANKS).filter("text IS NULL").collect()
    )
    assert sorted(row.doc_id for row in unrestored_rows) == [10, 11]


def test_release_rejects_lossy_tokenization_but_accepts_empty_input(
    spark, tmp_path, monkeypatch
):
    path = str(tmp_path)
    token_ids = byte_bpe.token_ids
    with monkeypatch.context() as patch, pytest.raises(
        release.ReleaseError, match="1 of 2"
    ):
        patch.setattr(
            byte_bpe, "token_ids", lambda *args: F.slice(token_ids(*args), 1, 2)
        )
        release.write_release(make_documents(spark, [ROWS[1], ROWS[10]]), path, RANKS)
    with pytest.raises(FileNotFoundError):
        release.read_tokens(spark, path)

    metadata = release.write_release(make_documents(spark, []), path, RANKS)
    assert (metadata.root, metadata.n_rows, metadata.n_tokens) == (
        release.EMPTY_ROOT,
        0,
        0,
    )
    assert [
        release.find_integrity_errors(spark, path, root).count()
        for root in (metadata.root, "0" * 64)
    ] == [0, 1]
