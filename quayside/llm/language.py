"""Compression-based language identification.

Each language has a zstandard raw-content dictionary built from passages in that language. A text is compressed
with each dictionary and assigned the language that produces the smallest output.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from itertools import groupby

import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.constants import constant_table
from quayside.llm.tables import select_id_and_text, sanitize_text
from quayside.llm.tasks import prepare_workers

UNDETERMINED = "und"
MIN_MARGIN = 0.01

SAMPLE_DOCUMENTS = 1000
DICTIONARY_CHARS = 2**17
MAX_LANGUAGES = 256

_PASSAGE_CHARS = 256
_COMPRESSION_LEVEL = 6

# Long texts quickly act as their own dictionary, so compress in blocks to keep margins independent of length.
_BLOCK_BYTES = 2048

# Digits, punctuation and whitespace type carry little information about the language.
_IGNORED_BYTES = (string.digits + string.punctuation.replace("'", "")).encode()
_WHITESPACE_TO_SPACE = bytes.maketrans(
    string.whitespace.encode(), b" " * len(string.whitespace)
)

_PREDICTION_TYPE = pa.struct(
    [("lang_pred", pa.string()), ("score", pa.float64()), ("rejected", pa.bool_())]
)


def fit_dictionaries(
    labelled: DataFrame,
    sample_documents: int = SAMPLE_DOCUMENTS,
    dictionary_chars: int = DICTIONARY_CHARS,
) -> dict[str, bytes]:
    """Build one compression dictionary per ``lang``, ignoring rows with a null language or no letters in the text.

    Samples about ``sample_documents`` rows per language by text hash, then ``dictionary_chars`` characters from
    those rows by passage hash. Together with ``MAX_LANGUAGES``, this bounds model size regardless of corpus size.
    """
    docs = labelled.select(F.col("lang").cast("string"), sanitize_text()).filter(
        F.col("lang").isNotNull()
    )
    docs = docs.filter(F.col("text").rlike(r"\p{L}")).withColumn(
        "draw", F.xxhash64("text") / 2.0**64 + 0.5
    )
    # Count distinct texts so that a large group of duplicates cannot exhaust a language's sample.
    doc_counts = (
        docs.groupBy("lang")
        .agg(F.approx_count_distinct("draw"))
        .take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(f"more than {MAX_LANGUAGES} languages")
    sampling_rates = ((lang, sample_documents / count) for lang, count in doc_counts)
    rate_table = constant_table(
        labelled.sparkSession, {"lang": "string", "rate": "double"}, sampling_rates
    )
    sample = docs.join(F.broadcast(rate_table), "lang").filter("draw <= rate")

    passage_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_PASSAGE_CHARS}}}"), 0
    )
    passages = sample.select(
        "lang", F.explode(passage_array).alias("passage")
    ).distinct()
    row_number = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("passage"), "passage")
    )
    ranked = passages.select("lang", row_number.alias("number"), "passage")
    passage_rows = sorted(
        ranked.filter(
            F.col("number") <= max(1, dictionary_chars // _PASSAGE_CHARS)
        ).collect()
    )
    return {
        lang: b"".join(_normalize_text(row.passage) for row in lang_rows)
        for lang, lang_rows in groupby(passage_rows, key=lambda row: row.lang)
    }


def identify_languages(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Predict the language of each row, returning ``doc_id``, ``lang_pred``, ``score`` and ``rejected``.

    ``score`` is the margin, from 0 to 1: the fraction of bytes the best dictionary saves over the second best, or
    over plain compression if there is only one dictionary. Rows below ``min_margin`` are marked as rejected, but
    ``lang_pred`` still holds the best language, with ties broken alphabetically. If the text is null or has no
    letters, or there are no dictionaries, the row is rejected with language ``und`` and score 0.

    Duplicate rows and null IDs are preserved. Texts are never truncated.
    """
    prediction = _predict_language(docs.sparkSession, dictionaries, min_margin)
    return (
        select_id_and_text(docs)
        .select("doc_id", prediction.alias("verdict"))
        .select("doc_id", "verdict.*")
    )


def filter_identified(
    docs: DataFrame, dictionaries: dict[str, bytes], min_margin: float = MIN_MARGIN
) -> DataFrame:
    """Drop the rows that ``identify_languages`` rejects and return the rest unchanged."""
    return docs.filter(
        ~_predict_language(docs.sparkSession, dictionaries, min_margin)["rejected"]
    )


def _predict_language(
    spark: SparkSession, dictionaries: dict[str, bytes], min_margin: float
) -> Column:
    prepare_workers(spark)
    broadcast_dictionaries = spark.sparkContext.broadcast(dictionaries)

    def predict_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compressors = {
            lang: _build_compressor(content)
            for lang, content in broadcast_dictionaries.value.items()
        }
        for texts in text_batches:
            predictions = []
            for text, has_letter in zip(
                texts, pc.match_substring_regex(texts, r"\pL").to_pylist(), strict=True
            ):
                if has_letter and compressors:
                    lang, margin = _select_best_language(
                        _normalize_text(text.as_py()), compressors
                    )
                    predictions.append((lang, margin, margin < min_margin))
                else:
                    predictions.append((UNDETERMINED, 0.0, True))
            yield pa.array(predictions, _PREDICTION_TYPE)

    return F.arrow_udf(
        predict_batches, "lang_pred string, score double, rejected boolean"
    )(sanitize_text())


def _normalize_text(text: str) -> bytes:
    return (
        b" "
        + text.casefold().encode().translate(_WHITESPACE_TO_SPACE, _IGNORED_BYTES)
        + b" "
    )


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    parameters = zstandard.ZstdCompressionParameters.from_level(
        _COMPRESSION_LEVEL,
        source_size=_BLOCK_BYTES,
        dict_size=len(content),
        min_match=4,
    )
    dictionary.precompute_compress(compression_params=parameters)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=parameters)


def _select_best_language(
    text: bytes, compressors: dict[str, zstandard.ZstdCompressor]
) -> tuple[str, float]:
    blocks = [
        text[start : start + _BLOCK_BYTES]
        for start in range(0, len(text), _BLOCK_BYTES)
    ]

    def compressed_size(compressor: zstandard.ZstdCompressor) -> int:
        return sum(len(compressor.compress(block)) for block in blocks)

    (best_size, lang), *alternatives = sorted(
        (compressed_size(compressor), lang) for lang, compressor in compressors.items()
    )
    baseline_size = (
        alternatives[0][0]
        if alternatives
        else compressed_size(zstandard.ZstdCompressor(_COMPRESSION_LEVEL))
    )
    return lang, max(0.0, 1 - best_size / baseline_size)
