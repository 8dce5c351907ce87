"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the folder of the corpus tables. All
but the last preserve their input columns. Each stage's output is materialized as Parquet in the
shared folder and read back by the next, so executor loss never recomputes an earlier stage.

Every stage accepts full texts of any length, returns an empty result for empty input, and
tolerates extra columns with any name.
"""

import uuid
import warnings
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cellargrade.llm import (
    decontamination,
    jaccard_join,
    language_id,
    line_dedup,
    queries,
)
from cellargrade.llm.rows import (
    Scratch,
    deduplicate_by_id,
    materialize_at,
    temp_column_name,
)
from cellargrade.llm.tables import read_table
from cellargrade.sources.documents import read_document, write_document


def keep_known_languages(
    spark: SparkSession,
    docs: DataFrame,
    sf_dir: str,
    dictionaries: Mapping[str, bytes] | None = None,
) -> DataFrame:
    """Drop documents rejected by language identification, including those with null or empty text.

    The filter depends only on the text, so duplicate rows and rows with a null ID are kept. Unless
    ``dictionaries`` are given, they are fitted on the labelled rows of ``docs``. Without labelled
    rows, no language can be ruled out, so the stage warns and keeps every text containing a letter.
    """
    dictionaries = dictionaries or language_id.fit_dictionaries(docs)
    if not dictionaries:
        warnings.warn(
            "No document has a language to learn from, so none is dropped for its own"
        )
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    struct_column = temp_column_name()
    texts = docs.select(F.struct("*").alias(struct_column), "text")
    classified_df = language_id.identify_languages(texts, dictionaries)
    return classified_df.filter(~F.col("rejected")).select(f"{struct_column}.*")


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate three-line windows, update ``n_chars``, and drop documents left empty.

    Null texts and texts with fewer than three lines are unchanged. Among identical texts, the one
    with the smallest ID keeps its lines. Rows with a null ID are dropped, and rows with the same ID
    are deduplicated by keeping the maximum text.
    """
    struct_column = temp_column_name()
    metadata = F.struct("*").dropFields("text").alias(struct_column)
    deduplicated_df = line_dedup.remove_repeated_lines(
        deduplicate_by_id(docs).select(metadata, "doc_id", "text")
    )
    is_unchanged = F.col("n_removed") == 0
    columns = {name: F.col(struct_column)[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.when(is_unchanged, columns["n_chars"]).otherwise(
            F.length("text")
        )
    filtered_df = deduplicated_df.filter(
        is_unchanged | (F.col("n_removed") < F.col("n_lines"))
    )
    return filtered_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest ID in each cluster linked by Jaccard similarity >= 0.8 on 5-word shingles.

    The previous stage removes the very lines that identify a near-duplicate, so a document that has
    lost lines is compared using both its current text and its original in the ``documents`` table.

    Null texts and texts with no words never match and are kept. Rows with a null ID are dropped,
    and rows with the same ID are deduplicated by keeping the maximum text.
    """
    original_texts = line_dedup.get_original_texts(
        docs, read_table(spark, sf_dir, "documents")
    )
    return jaccard_join.keep_one_per_group(
        docs, shingle_words=5, threshold=0.8, earlier=original_texts
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a text window from a benchmark item.

    The filter depends only on the text, so duplicate rows and rows with a null ID are kept. Null or
    empty texts are also kept, and null or empty benchmark items match nothing.
    """
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all documents into 2,048-token sequences, returning one row per chunk.

    Longer texts span multiple sequences, and a null or empty text gets one row with a null bin. A
    null source never conflicts, and ties are broken by the smaller ID. Rows with a null ID are
    dropped, and rows with the same ID are deduplicated by keeping the maximum text.
    """
    return queries.pack_by_source_and_text(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("jaccard_join", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table and return the final stage's output."""
    docs = read_table(spark, sf_dir, "documents")
    scratch = Scratch(spark)
    for _, stage in STAGES:
        docs = scratch.superseding(stage(spark, docs, sf_dir))
    return docs


def run_resumably(spark: SparkSession, sf_dir: str, work_dir: str) -> DataFrame:
    """Like ``run``, but resume after the last completed stage when given the same ``work_dir``.

    Each stage's output is retained in ``work_dir``, which must be accessible to all executors. A
    stage is complete once ``_progress.json`` records it with its folder and row count. Partially
    written tables are never read. The corpus tables must not change between runs, and a
    ``work_dir`` created for different tables or stages raises ``FileExistsError``.
    """
    progress_path = f"{work_dir}/_progress.json"
    plan = [sf_dir.rstrip("/"), *dict(STAGES)]
    progress = read_document(spark, progress_path) or {"plan": plan, "finished": []}
    if progress["plan"] != plan:
        raise FileExistsError(
            f"{work_dir} holds a run over other tables or with other stages"
        )
    completed_stages = progress["finished"]
    if completed_stages:
        docs = spark.read.parquet(f"{work_dir}/{completed_stages[-1]['folder']}")
    else:
        docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[len(completed_stages) :]:
        folder = f"{name}-{uuid.uuid4().hex}"
        docs = materialize_at(stage(spark, docs, sf_dir), f"{work_dir}/{folder}")
        completed_stages.append(
            {"stage": name, "folder": folder, "n_rows": docs.count()}
        )
        write_document(spark, progress_path, progress)
    return docs
