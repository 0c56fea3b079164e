"""Filter documents against a table of IDs, using a bitmap prefilter to avoid shuffling the whole corpus.

The IDs are hashed into a fixed-size broadcast bitmap, and only documents whose bit is set reach the exact join.
More IDs raise the prefilter's false positive rate, but the result is always exact.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import unique_column_name
from quayside.sources.scratch import materialize

# Limits the broadcast to 2**21 rows of two longs.
ID_BITMAP_BITS = 27


def build_bitmap_words(df: DataFrame, bit_index: Column) -> DataFrame:
    """Build a bitmap with each row's ``bit_index`` set and return its non-zero 64-bit words as ``(word_no, word)``."""
    bits = df.select(bit_index.alias("bit"))
    return bits.groupBy(F.expr("shiftright(bit, 6) AS word_no")).agg(
        F.expr("bit_or(shiftleft(1L, int(bit & 63))) AS word")
    )


def filter_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, using null-safe equality."""
    candidates, _, distinct_ids, join_condition = _split_by_prefilter(docs, ids)
    return candidates.join(distinct_ids, join_condition, "left_semi")


def exclude_by_ids(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the rows whose ``doc_id`` is not in ``ids``, using null-safe equality."""
    candidates, unmatched, distinct_ids, join_condition = _split_by_prefilter(docs, ids)
    return unmatched.union(candidates.join(distinct_ids, join_condition, "left_anti"))


def _split_by_prefilter(
    docs: DataFrame, ids: DataFrame
) -> tuple[DataFrame, DataFrame, DataFrame, Column]:
    """Return the candidate matches, definite non-matches, materialized distinct IDs and join condition."""
    id_col, word_index_col, word_col = (
        unique_column_name(docs, name) for name in ("listed_id", "word_no", "word")
    )
    join_key = F.col("doc_id").cast("long")
    distinct_ids = materialize(ids.select(join_key.alias(id_col)).distinct())

    def hash_to_bit(doc_id: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(doc_id), 64 - ID_BITMAP_BITS)

    bitmap = build_bitmap_words(distinct_ids, hash_to_bit(F.col(id_col))).toDF(
        word_index_col, word_col
    )
    probed = docs.join(
        F.broadcast(bitmap),
        F.shiftright(hash_to_bit(join_key), 6) == F.col(word_index_col),
        "left",
    )
    is_set = (
        F.getbit(
            F.coalesce(word_col, F.lit(0)), (hash_to_bit(join_key) % 64).cast("int")
        )
        == 1
    )
    candidates, unmatched = (
        probed.filter(condition).drop(word_index_col, word_col)
        for condition in (is_set, ~is_set)
    )
    return candidates, unmatched, distinct_ids, join_key.eqNullSafe(F.col(id_col))
