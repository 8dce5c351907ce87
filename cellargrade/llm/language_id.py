"""Compression-based language identification using per-language zstandard dictionaries.

Each dictionary holds raw sample text for one language. A text is compressed with every dictionary,
and the language with the smallest output is predicted. Only the training sample and the hashes used
to select it are shuffled. Each task needs a few megabytes of memory per language.
"""

from collections.abc import Iterator, Mapping

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cellargrade.llm.rows import with_struct_fields
from cellargrade.llm.words import chunk_slices

UNDETERMINED = "und"
MIN_MARGIN = 0.02

# Compress long texts in pieces, otherwise matches within the text would outweigh the dictionary.
_PIECE_BYTES = 4096
# Without padding, short texts would be stored uncompressed regardless of the dictionary.
_PADDING = b" " * 64
# Shorter matches cost more to encode than the literals they replace.
_MIN_MATCH = 5
_COMPRESSION_LEVEL = 7
# Hash buckets per sampled text, enough to make collisions between selected texts rare.
_SLOTS_PER_TEXT = 8
_LETTERS_ONLY = bytes(
    b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)
)
_PREDICTION_TYPE = pa.struct(
    {"lang_pred": pa.string(), "score": pa.float64(), "rejected": pa.bool_()}
)


def fit_dictionaries(
    labelled_docs: DataFrame,
    sample_docs: int = 256,
    sample_chars: int = 2048,
    max_languages: int = 256,
) -> dict[str, bytes]:
    """Build a compression dictionary for each ``lang`` from a bounded sample of labelled texts.

    Samples the middle ``sample_chars`` characters of ``sample_docs`` texts per language. Sampling
    is by text hash, so it is independent of ids and row order, and duplicates count once. Rows with
    no language or no letters are ignored, as are rows whose label the rest of the sample
    contradicts. Raises ``ValueError`` if there are more than ``max_languages`` languages.
    """
    excerpt_start = (
        F.greatest(F.floor((F.length("text") - sample_chars) / 2), F.lit(0)).cast("int")
        + 1
    )
    excerpt = F.substring("text", excerpt_start, sample_chars)
    text_hash = F.xxhash64("text").alias("draw")
    texts = labelled_docs.where(F.col("lang").isNotNull()).select(
        "lang", text_hash, "text"
    )
    # Rank only the minimum hash per bucket. A second scan fetches the selected texts.
    bucket = F.pmod("draw", F.lit(_SLOTS_PER_TEXT * sample_docs))
    by_bucket = texts.where(excerpt.rlike(r"\p{L}")).groupBy("lang", bucket)
    min_hashes = by_bucket.agg(F.min("draw").alias("draw")).select("lang", "draw")
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    selected = min_hashes.withColumn("rank", rank).where(F.col("rank") <= sample_docs)
    selected = F.broadcast(selected.limit(max_languages * sample_docs + 1))
    sample_df = texts.join(selected, ["lang", "draw"]).select(
        "lang", excerpt.alias("text"), "rank"
    )
    sample = (
        sample_df.distinct()
        .toArrow()
        .sort_by([("lang", "ascending"), ("rank", "ascending")])
    )
    if pc.count_distinct(sample["lang"]).as_py() > max_languages:
        raise ValueError(
            f"The texts are labelled with more than {max_languages} languages"
        )
    return _build_dictionaries(_drop_mislabelled(labelled_docs.sparkSession, sample))


def identify_languages(
    docs: DataFrame, dictionaries: Mapping[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``rejected`` to each row, based only on its full ``text``.

    ``score`` is the margin: the fraction of bytes the best dictionary saves over the runner-up,
    which may be no dictionary. Rows scoring below ``min_margin`` are ``rejected``, which is typical
    of unknown languages, evenly mixed languages and very short texts. ``lang_pred`` still holds the
    best language, with ties broken alphabetically. Null texts and texts without letters are
    labelled ``und``, score 0 and are rejected, as are all texts if ``dictionaries`` is empty.
    """
    dictionaries_bc = docs.sparkSession.sparkContext.broadcast(
        dict(sorted(dictionaries.items()))
    )

    @F.arrow_udf("lang_pred string, score double, rejected boolean")
    def predict_language(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        languages = list(dictionaries_bc.value)
        compressors = [
            _create_compressor(content)
            for content in [*dictionaries_bc.value.values(), b""]
        ]
        for texts in batches:
            predictions = []
            for chunk in chunk_slices(texts):
                letter_mask = pc.match_substring_regex(texts[chunk], r"\pL").to_pylist()
                for text, has_letter in zip(
                    _normalize_texts(texts[chunk]), letter_mask, strict=True
                ):
                    if has_letter and languages:
                        best_idx, margin = _find_best_compressor(text, compressors)
                        predictions.append(
                            (languages[best_idx], margin, margin < min_margin)
                        )
                    else:
                        predictions.append((UNDETERMINED, 0.0, True))
            yield pa.array(predictions, _PREDICTION_TYPE)

    return with_struct_fields(docs, predict_language("text"))


def _build_dictionaries(sample: pa.Table) -> dict[str, bytes]:
    texts_by_lang = {}
    for lang, text in zip(
        sample["lang"].to_pylist(), _normalize_texts(sample["text"]), strict=True
    ):
        texts_by_lang.setdefault(lang, {})[text] = None
    return {
        lang: b" ".join(unique_texts) for lang, unique_texts in texts_by_lang.items()
    }


def _drop_mislabelled(spark: SparkSession, sample: pa.Table) -> pa.Table:
    """Drop texts that two-fold cross-validation confidently assigns to another language.

    A dictionary would memorize a mislabelled text and misclassify all its duplicates. A language
    that would lose at least half of its texts has too few samples to validate and is not filtered.
    """
    if not len(sample):
        return sample
    is_odd = sample["rank"].to_numpy() % 2 == 1
    sample_df = spark.createDataFrame(sample)
    even_fold = identify_languages(
        sample_df.where("rank % 2 = 0"), _build_dictionaries(sample.filter(is_odd))
    )
    odd_fold = identify_languages(
        sample_df.where("rank % 2 = 1"), _build_dictionaries(sample.filter(~is_odd))
    )
    predictions = even_fold.union(odd_fold)
    flags = predictions.select(
        "lang", "rank", F.expr("lang_pred != lang AND NOT rejected AS doubted")
    )
    flags = flags.toArrow().to_pandas().sort_values(["lang", "rank"])
    can_validate = flags.groupby("lang")["doubted"].transform("mean") < 0.5
    return sample.filter(~(flags["doubted"] & can_validate).to_numpy())


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Lowercase the texts and collapse each run of ASCII non-letters into a single space."""
    lowercased = pc.utf8_lower(texts).cast(pa.large_binary()).fill_null(b"").to_pylist()
    return [b" ".join(text.translate(_LETTERS_ONLY).split()) for text in lowercased]


def _create_compressor(content: bytes) -> zstandard.ZstdCompressor:
    """Create a compressor with minimal frame overhead, using ``content`` as its dictionary."""
    params = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_PIECE_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    if not content:
        return zstandard.ZstdCompressor(compression_params=params)
    dictionary = zstandard.ZstdCompressionDict(content, zstandard.DICT_TYPE_RAWCONTENT)
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)


def _find_best_compressor(
    text: bytes, compressors: list[zstandard.ZstdCompressor]
) -> tuple[int, float]:
    """Return the best compressor's index and margin. The last is only a no-dictionary baseline."""
    text = b" " + text + _PADDING
    pieces = [
        text[start : start + _PIECE_BYTES]
        for start in range(0, len(text), _PIECE_BYTES)
    ]
    sizes = [
        sum(map(len, map(compressor.compress, pieces))) for compressor in compressors
    ]
    best_idx = sizes.index(min(sizes[:-1]))
    runner_up_size = min(sizes[:best_idx] + sizes[best_idx + 1 :])
    return best_idx, max(0.0, 1 - sizes[best_idx] / runner_up_size)
