"""Store a corpus as grammar-compressed token ids that can be read in full, by document or by offset.

The output directory contains two Parquet tables. ``shards`` has one row per group of consecutive documents,
with their ids, end offsets and serialized ``Grammar`` arrays. ``starts`` holds the global token offset of each
shard partition. It is written last, so a directory without it is incomplete.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.grammar import MAX_RULES, Grammar, compress
from quayside.llm.offsets import compute_partition_offsets, with_stream_offset
from quayside.llm.tables import LARGE_ROW_WRITE_OPTIONS, select_id_and_text
from quayside.llm.tasks import Batches, RaggedArray, map_batches, slice_batches
from quayside.llm.tokens import END_ID, Encoder, broadcast_encoder
from quayside.sources.files import escape_glob

SHARD_TEXT_BYTES = 8 * 2**20

_SHARD_SCHEMA = """part int, part_offset long, n_tokens long, first_doc_id long, last_doc_id long,
    doc_ids array<long>, doc_ends binary,
    terminals binary, rules binary, lengths binary, symbols binary, marks binary"""
_DOCUMENT_SCHEMA = "doc_id long, start long, n_tokens long, ids binary"


def write_token_files(
    docs_df: DataFrame,
    path: str,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
    shard_text_bytes: int = SHARD_TEXT_BYTES,
    max_rules: int = MAX_RULES,
) -> None:
    """Tokenize all documents and write them to a new directory in ascending ``doc_id`` order.

    Every row is written and terminated with ``end_id``; null or empty text produces only that token. Null
    document ids sort first, and ties are broken by a hash of the text. Each shard holds whole documents with about
    ``shard_text_bytes`` of text, or a single larger document. Empty input produces a valid directory with no shards.
    """
    spark = docs_df.sparkSession
    sort_keys = ["doc_id", "tie"]
    keyed_df = select_id_and_text(docs_df).withColumn("tie", F.xxhash64("text"))
    sorted_df = (
        keyed_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("tie")
    )
    encode = partial(
        _compress_shards,
        broadcast_encoder(spark, tokenizer_file, end_id),
        shard_text_bytes,
        max_rules,
    )
    map_batches(sorted_df, encode, _SHARD_SCHEMA).write.options(
        **LARGE_ROW_WRITE_OPTIONS
    ).parquet(f"{path}/shards")
    compute_partition_offsets(_read_shards(spark, path)).write.parquet(f"{path}/starts")


def read_documents(
    spark: SparkSession, path: str, doc_id_range: tuple[int, int] | None = None
) -> DataFrame:
    """Read documents as ``(doc_id, start, n_tokens, ids)``, optionally filtered to an inclusive id range.

    ``start`` is the document's global token offset; ``ids`` are little-endian unsigned 32-bit integers.
    """
    shards_df = _read_shards_with_offsets(spark, path)
    if doc_id_range:
        within_upper_bound = F.col("first_doc_id").isNull() | (
            F.col("first_doc_id") <= doc_id_range[1]
        )
        shards_df = shards_df.filter(
            within_upper_bound & (F.col("last_doc_id") >= doc_id_range[0])
        )
    return map_batches(
        shards_df, partial(_decode_documents, doc_id_range), _DOCUMENT_SCHEMA
    )


def read_token_range(
    spark: SparkSession, path: str, start: int, stop: int
) -> DataFrame:
    """Read the token ids at global offsets ``[start, stop)``, as one ``(start, ids)`` row per shard."""
    # Filter on literal partition ids so the scan can skip the files of all other partitions.
    bound_exprs = (
        f"coalesce(max(part) FILTER (WHERE part_start <= {offset}), 0)"
        for offset in (start, stop - 1)
    )
    pruned_df = _read_shards_with_offsets(spark, path).filter(
        F.col("part").between(
            *_read_partition_offsets(spark, path).selectExpr(*bound_exprs).first()
        )
    )
    shards_df = pruned_df.filter(
        f"greatest(stream_offset, {start}) < least(stream_offset + n_tokens, {stop})"
    )
    return map_batches(
        shards_df, partial(_decode_range, start, stop), "start long, ids binary"
    )


def _read_partition_offsets(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(escape_glob(f"{path}/starts"))


def _read_shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(_SHARD_SCHEMA).parquet(escape_glob(f"{path}/shards"))


def _read_shards_with_offsets(spark: SparkSession, path: str) -> DataFrame:
    return with_stream_offset(
        _read_shards(spark, path), _read_partition_offsets(spark, path)
    )


def _compress_shards(
    encoder: Broadcast[Encoder], text_bytes: int, max_rules: int, batches: Batches
) -> Batches:
    partition_id = TaskContext.get().partitionId()
    part_offset = 0
    for batch in slice_batches(batches, size=text_bytes):
        ids = encoder.value.encode(batch["text"])
        doc_ids = batch["doc_id"]
        arrays = {"doc_ends": ids.offsets[1:].astype("<u4").tobytes()} | compress(
            ids.values, max_rules
        ).to_bytes()
        header = {
            "part": pa.array([partition_id], pa.int32()),
            "part_offset": [part_offset],
            "n_tokens": [len(ids.values)],
            "first_doc_id": doc_ids[:1],
            "last_doc_id": doc_ids[-1:],
            "doc_ids": pa.ListArray.from_arrays([0, len(doc_ids)], doc_ids),
        }
        yield pa.record_batch(
            header | {name: [content] for name, content in arrays.items()}
        )
        part_offset += len(ids.values)


def _iter_shards(batches: Batches) -> Iterator[dict]:
    for batch in batches:
        for row_index in range(batch.num_rows):
            yield batch.slice(row_index, 1).to_pylist()[0]


def _decode_documents(wanted: tuple[int, int] | None, batches: Batches) -> Batches:
    for shard in _iter_shards(batches):
        doc_ids = shard["doc_ids"]
        start, stop = 0, len(doc_ids)
        if wanted:
            start = sum(doc_id is None or doc_id < wanted[0] for doc_id in doc_ids)
            stop = sum(doc_id is None or doc_id <= wanted[1] for doc_id in doc_ids)
        if start < stop:
            offsets = np.concatenate([[0], np.frombuffer(shard["doc_ends"], "<u4")])[
                start : stop + 1
            ]
            ids = RaggedArray(
                Grammar.from_bytes(shard).decode(offsets[0], offsets[-1]),
                offsets - offsets[0],
            )
            yield pa.record_batch(
                {
                    "doc_id": pa.array(doc_ids[start:stop], pa.int64()),
                    "start": shard["stream_offset"] + offsets[:-1],
                    "n_tokens": ids.lengths,
                    "ids": ids.as_binary(),
                }
            )


def _decode_range(start: int, stop: int, batches: Batches) -> Batches:
    for shard in _iter_shards(batches):
        shard_offset = shard["stream_offset"]
        local_start = max(start - shard_offset, 0)
        local_stop = min(stop - shard_offset, shard["n_tokens"])
        ids = Grammar.from_bytes(shard).decode(local_start, local_stop)
        yield pa.record_batch(
            {"start": [shard_offset + local_start], "ids": [ids.tobytes()]}
        )
