"""Queries that run the operators with production parameters on a corpus directory's tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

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
    packing,
    substring_dedup,
    url_filter,
)
from cellargrade.llm.jaccard_join import JaccardJoin
from cellargrade.llm.rows import (
    deduplicate_by_id,
    stored,
    with_struct_fields,
    join_as_struct,
    with_next_row,
)
from cellargrade.llm.tables import read_table
from cellargrade.llm.token_counts import token_count, token_measure

# Explicit allow and block rules, as (host, path, verdict).
SITE_RULES = [
    ("net", "/", "block"),
    ("example.net", "/en/", "allow"),
    ("example.com", "/de/", "block"),
    ("org", "/fr/", "allow"),
]
# Blocklist of gambling, pharmacy, adult, spam and advertising hosts, and of non-content paths.
URL_PATTERNS = [
    "||casino-",
    "||casino.",
    "-casino.",
    "||poker-",
    "||bets.",
    "-bets.",
    "||pills.",
    "-pills.",
    "||viagra-",
    "||adult-",
    "||porn.",
    "||xxx.",
    "||spam-",
    "||ads-",
    "||ads.",
    "||tracker.",
    "/wp-login.php",
    "/cgi-bin/",
    "/checkout^",
    "/banners/*.gif|",
    ".exe|",
]
MULTILINGUAL_RANK_FILE = "byte_bpe_multi_50k.tiktoken"
# Columns covered by a document's Merkle leaf in the manifest, in hashing order.
MANIFEST_FIELDS = ("doc_id", "source", "lang", "n_chars", "text")


def substring_dedup_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count each document's words that repeat an earlier 20-word passage, and hash the rest."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    deduped = substring_dedup.remove_repeated_passages(docs, min_words=20)
    normalized_text = F.regexp_replace(
        F.coalesce("text", F.lit("")), r"[ \t-\r]{2,}|[\t-\r]", " "
    )
    digest = F.sha2(F.trim(normalized_text), 256).alias("kept_sha256")
    return deduped.select(
        "doc_id", "n_words", "n_removed", digest, F.size("removed").alias("n_spans")
    )


def is_held_out() -> Column:
    """Return a predicate for the 20% of documents held out from language ID training."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def language_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predict each document's language, training on labelled documents outside the holdout set."""
    docs = read_table(spark, tables_dir, "documents")
    dictionaries = language_id.fit_dictionaries(docs.filter(~is_held_out()))
    predictions = language_id.identify_languages(
        docs.select("doc_id", "text"), dictionaries
    )
    held_out = is_held_out().alias("held_out")
    return predictions.select("doc_id", held_out, "lang_pred", "score", "rejected")


def contamination_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's word overlap with benchmark items, using 10-word windows."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    overlaps = decontamination.find_contamination(
        docs, read_table(spark, tables_dir, "benchmark")
    )
    return overlaps.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's text with previously seen three-line windows removed."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return line_dedup.remove_repeated_lines(docs).select(
        "doc_id", "n_lines", "n_removed", "text"
    )


def target_likeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score documents by cross-entropy difference, using those labelled good as the target."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    good_ids = (
        read_table(spark, tables_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
        .distinct()
    )
    labelled, label_col = join_as_struct(
        docs, good_ids.withColumn("is_good", F.lit(True))
    )
    return lm_scoring.score_documents(
        docs, lm_scoring.fit_models(labelled, F.col(label_col).is_good)
    )


def pair_fingerprints_with_next(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pair each document's ``text`` and ``fingerprint`` with those of the ``next`` document by id.

    The last document wraps around to the first. Null text is treated as empty.
    """
    docs = deduplicate_by_id(read_table(spark, tables_dir, "documents"))
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    return with_next_row(fingerprints.with_fingerprints(texts), "doc_id")


def similarity_report(pairs: DataFrame) -> DataFrame:
    """Report each document's similarity to its ``edited`` text, with the next one as a baseline.

    ``pairs`` is the output of ``pair_fingerprints_with_next`` plus an ``edited`` column.
    """
    compared = pairs.select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        "fingerprint",
        fingerprints.match("edited", "fingerprint").alias("match"),
        fingerprints.likeness("fingerprint", "next.fingerprint").alias("near_next"),
    )
    return compared.select(
        "doc_id",
        "n_chars",
        "edited_sha256",
        F.hex("fingerprint").alias("fingerprint"),
        F.hex("match.fingerprint").alias("edited_fingerprint"),
        F.col("match.likeness").alias("near_edited"),
        "near_next",
    )


def pack_by_source_and_text(docs: DataFrame) -> DataFrame:
    """Pack documents into bins of 2,048 BPE tokens, with no repeated source or text in a bin."""
    n_tokens = token_count(docs.sparkSession, "text")
    return packing.pack_documents(docs, n_tokens, F.col("source"), F.xxhash64("text"))


def pack_by_source_and_likeness(docs: DataFrame) -> DataFrame:
    """Pack like ``pack_by_source_and_text``, but also keep near-duplicates in separate bins.

    Near-duplicates have a Jaccard similarity of at least 0.8 over 5-word shingles. Tokens are
    counted in the shingling pass. Null or empty text gets one row with a null bin, long text spans
    several bins, and a null source never conflicts. Rows with a null id are dropped, the rest are
    deduplicated by id, and empty input returns no rows.
    """
    passthrough_cols = ["source", F.xxhash64("text").alias("text_hash")]
    measures = {"n_tokens": token_measure(docs.sparkSession)}
    clustered = stored(
        JaccardJoin(docs, 5, 0.8, keep=passthrough_cols, measures=measures).components()
    )
    # Whitespace-only texts have tokens but no shingles, so cluster them by exact match.
    cluster = F.expr("if(n_shingles > 0, component_id, text_hash)")
    return packing.pack_documents(
        clustered, clustered.n_tokens, clustered.source, cluster, unique_ids=True
    )


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return pack_by_source_and_likeness(read_table(spark, tables_dir, "documents"))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked, with the matching site rule or pattern."""
    one_row = spark.range(1, numPartitions=1)
    rule_array = F.array(*(F.struct(*map(F.lit, rule)) for rule in SITE_RULES))
    sites = one_row.select(F.inline(rule_array).alias("host", "path", "verdict"))
    patterns = one_row.select(F.explode(F.lit(URL_PATTERNS)).alias("pattern"))
    rules = url_filter.compile_site_rules(sites).union(
        url_filter.compile_pattern_rules(patterns)
    )
    verdicts = url_filter.apply_url_rules(read_table(spark, tables_dir, "pages"), rules)
    return verdicts.select("page_id", "host", "path", "rule", "verdict", "pattern")


def jaccard_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find connected components of documents with Jaccard similarity >= 0.9 on 3-word shingles."""
    docs = read_table(spark, tables_dir, "documents")
    return JaccardJoin(docs, shingle_words=3, threshold=0.9).components()


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text as a single line."""
    pages = html_extraction.extract_main_text(read_table(spark, tables_dir, "pages"))
    text = F.replace("text", F.lit("\n"), F.lit(" ")).alias("text")
    n_chars = F.length("text").cast("long").alias("n_chars")
    return pages.select("page_id", "url", text, n_chars, "partner_id", "n_shared")


def infilling_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's fill-in-middle form, with digests of the output and restored text."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return fill_in_middle.rearrange(docs).select(
        "doc_id",
        F.col("n_units").alias("n"),
        "form",
        "prefix_chars",
        "middle_chars",
        F.sha2("text", 256).alias("output_sha256"),
        F.sha2(fill_in_middle.restore_text("text", "form"), 256).alias(
            "restored_sha256"
        ),
    )


def token_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Report each document's BPE token count, with digests of its token ids and decoded bytes."""
    vocabulary = byte_bpe.Vocabulary.read(MULTILINGUAL_RANK_FILE)
    ids = byte_bpe.token_ids(spark, "text", vocabulary)
    packed_and_decoded = byte_bpe.to_bytes(spark, ids, vocabulary)
    return with_struct_fields(
        read_table(spark, tables_dir, "documents"), packed_and_decoded
    ).select(
        "doc_id",
        F.expr("octet_length(packed) div 4").alias("n_tokens"),
        F.sha2("packed", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def corpus_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Build a Merkle proof for each document, with one subtree per language."""
    docs = read_table(spark, tables_dir, "documents")
    return manifest.build_manifest(docs, MANIFEST_FIELDS, group="lang")


def verification_report(docs: DataFrame) -> DataFrame:
    """Build the manifest of ``docs`` and verify each row's ``presented`` copy against its proof.

    ``presented`` is a struct of ``MANIFEST_FIELDS`` with the row from a mirror or downstream stage.
    """
    presented_digest = manifest.leaf_digest(
        *(F.col("presented")[name] for name in MANIFEST_FIELDS)
    )
    docs = docs.withColumn("presented", presented_digest)
    entries = manifest.build_manifest(
        docs, MANIFEST_FIELDS, group="lang", keep=["presented"]
    )
    siblings = F.transform("proof", lambda step: F.concat(step.before, step.after))
    report = entries.select(
        "doc_id",
        "leaf",
        "subroot",
        "root",
        F.sha2(F.array_join(siblings, ""), 256).alias("proof_sha256"),
        manifest.root_from_proof("presented", "proof").alias("folded_root"),
    )
    return report.withColumn("verified", F.col("folded_root") == F.col("root"))
