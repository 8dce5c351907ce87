"""Publish a tokenized corpus that can be verified against a Merkle root and decoded back to text.

Texts are rearranged for infilling and encoded in one pass. Before the manifest is built, the
written table is decoded and restored, and every row must match its original text's digest.
``release.json`` is written last as the commit marker, so a release is atomic. Only digests are
shuffled, never texts or token ids.
"""

import hashlib
import json
import uuid
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.functions import sql
from cellargrade.llm import byte_bpe, fill_in_middle, manifest
from cellargrade.llm.byte_bpe import Vocabulary
from cellargrade.llm.fill_in_middle import PLAIN, Sentinels
from cellargrade.llm.rows import materialize_at
from cellargrade.sources.documents import exists, read_document, write_document

METADATA_FILE = "release.json"
# Columns of the token table. All are hashed into each row's Merkle leaf.
COLUMNS = ("doc_id", "group", "form", "text_sha256", "ids")
EMPTY_ROOT = hashlib.sha256().hexdigest()


class ReleaseError(ValueError):
    """Raised when token ids cannot be decoded back to the original texts."""


@dataclass(frozen=True)
class Release:
    """Metadata in ``release.json``. ``folder`` contains the ``tokens`` and ``manifest`` tables."""

    root: str
    n_rows: int
    n_tokens: int
    vocabulary_sha256: str
    sentinels: dict[str, str]
    folder: str

    @classmethod
    def read(cls, spark: SparkSession, path: str) -> "Release":
        metadata = read_document(spark, f"{path}/{METADATA_FILE}")
        if metadata is None:
            raise FileNotFoundError(f"No finished release in {path}")
        return cls(**metadata)


def write_release(
    docs: DataFrame,
    path: str,
    rank_file: str,
    group: str | None = None,
    sentinels: Sentinels = Sentinels(),
    **infilling,
) -> Release:
    """Write ``docs`` to a path with no existing release, with one Merkle subtree per ``group``.

    ``infilling`` options are passed to ``fill_in_middle.rearrange``. Every row is written,
    including duplicates and rows with a null id. Null text is treated as empty, and other columns
    are dropped. The same rows and settings produce the same root regardless of row order, and empty
    input produces ``EMPTY_ROOT``. An interrupted run is safe to retry: partially written tables
    remain on disk but are never read.
    """
    spark = docs.sparkSession
    folder = f"data-{uuid.uuid4().hex}"
    if exists(spark, f"{path}/{METADATA_FILE}"):
        raise FileExistsError(f"{path} holds a release already")
    vocabulary = Vocabulary.read(rank_file, sentinels.encoded())
    texts = docs.select(
        F.col("doc_id").cast("long"),
        (F.col(sql.name(group)) if group else F.lit(None))
        .cast("string")
        .alias("group"),
        F.sha2(F.coalesce("text", F.lit("")), 256).alias("text_sha256"),
        "text",
    )
    rearranged = fill_in_middle.rearrange(texts, sentinels=sentinels, **infilling)
    encoded = byte_bpe.encode(rearranged, vocabulary, special=F.col("form") != PLAIN)
    tokens = materialize_at(encoded.select(*COLUMNS), f"{path}/{folder}/tokens")

    agg_exprs = F.count("*"), F.count("text"), F.sum(F.size("ids"))
    n_rows, n_restored, n_tokens = (
        _with_decoded_text(tokens, vocabulary, sentinels).agg(*agg_exprs).first()
    )
    if n_restored < n_rows:
        raise ReleaseError(
            f"{n_rows - n_restored} of {n_rows} rows do not give their texts back"
        )

    entries = manifest.build_manifest(_stringify_ids(tokens), COLUMNS, group="group")
    root_row = (
        materialize_at(entries, f"{path}/{folder}/manifest").select("root").first()
    )
    root = root_row.root if root_row else EMPTY_ROOT
    release = Release(
        root,
        n_rows,
        n_tokens or 0,
        _vocabulary_digest(vocabulary),
        asdict(sentinels),
        folder,
    )
    write_document(spark, f"{path}/{METADATA_FILE}", asdict(release))
    return release


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """Read the token table of a committed release."""
    return spark.read.parquet(f"{path}/{Release.read(spark, path).folder}/tokens")


def read_texts(spark: SparkSession, path: str, rank_file: str) -> DataFrame:
    """Return each row's ``doc_id``, ``group`` and original ``text``, decoded from its token ids.

    ``text`` is null if it does not match the row's digest. Raises ``ReleaseError`` if the release
    was encoded with a different vocabulary.
    """
    release = Release.read(spark, path)
    sentinels = Sentinels(**release.sentinels)
    vocabulary = Vocabulary.read(rank_file, sentinels.encoded())
    if _vocabulary_digest(vocabulary) != release.vocabulary_sha256:
        raise ReleaseError(f"{path} was not encoded with {rank_file}")
    decoded = _with_decoded_text(read_tokens(spark, path), vocabulary, sentinels)
    return decoded.select("doc_id", "group", "text")


def find_integrity_errors(spark: SparkSession, path: str, root: str) -> DataFrame:
    """Verify an untrusted copy of a release against ``root`` and return every discrepancy.

    Each row has either a ``doc_id`` and its ``status`` from ``manifest.audit``, or the status
    ``unlisted`` and the digest of a ``subtree`` missing from the manifest. An intact copy returns
    no rows.
    """
    entries = spark.read.parquet(f"{path}/{Release.read(spark, path).folder}/manifest")
    audited = manifest.audit(
        _stringify_ids(read_tokens(spark, path)), entries, root, COLUMNS
    )
    missing = manifest.find_missing_subtrees(entries, root).filter(
        F.col("digest") != EMPTY_ROOT
    )
    unlisted = missing.selectExpr("'unlisted' AS status", "digest AS subtree")
    return audited.filter("status != 'intact'").unionByName(unlisted, True)


def _with_decoded_text(
    tokens: DataFrame, vocabulary: Vocabulary, sentinels: Sentinels
) -> DataFrame:
    decoded = byte_bpe.to_bytes(tokens.sparkSession, "ids", vocabulary).decoded
    text = fill_in_middle.restore_text(decoded, "form", sentinels)
    return tokens.withColumn(
        "text", F.when(F.sha2(text, 256) == F.col("text_sha256"), text)
    )


def _stringify_ids(tokens: DataFrame) -> DataFrame:
    """Serialize ``ids`` as space-separated decimals, the format used for leaf hashing."""
    return tokens.withColumn(
        "ids", F.array_join(F.col("ids").cast("array<string>"), " ", "-")
    )


def _vocabulary_digest(vocabulary: Vocabulary) -> str:
    return hashlib.sha256(
        json.dumps(sorted(vocabulary.spellings.items())).encode()
    ).hexdigest()
