"""Pack documents into fixed-length training sequences by concatenating and chunking their token IDs."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.sql_text import bind
from quayside.llm.offsets import compute_partition_offsets, with_stream_offset
from quayside.llm.tables import select_id_and_text
from quayside.llm.tasks import Batches, map_batches, slice_batches
from quayside.llm.tokens import END_ID, Encoder, broadcast_encoder
from quayside.sources.scratch import materialize

SEQUENCE_LENGTH = 1024

_ID_BYTES = 4
_TOKENIZED_SCHEMA = "doc_id long, ids binary, n_tokens long, part int, part_offset long"


def pack_documents(
    docs: DataFrame,
    length: int = SEQUENCE_LENGTH,
    tokenizer_file: str | None = None,
    end_id: int = END_ID,
) -> DataFrame:
    """Tokenize documents and pack them into sequences of ``length`` tokens. Only the last may be shorter.

    Returns one row per document segment: ``doc_id``, ``start`` (token offset in the document), ``length``,
    ``ids`` (little-endian uint32), ``doc_tokens``, ``sequence_id`` and ``offset`` (token offset in the sequence).

    Documents are packed in input partition order, which avoids shuffling text or token IDs; sort or shuffle the
    input to change the order. Every row is packed, including duplicates and rows with a null ID. Null or empty
    text produces only ``end_id``, long documents span multiple sequences, and empty input returns no rows.
    """
    if length < 1:
        raise ValueError("length must be positive")
    encoder = broadcast_encoder(docs.sparkSession, tokenizer_file, end_id)
    tokenized = materialize(
        map_batches(
            select_id_and_text(docs), partial(_tokenize, encoder), _TOKENIZED_SCHEMA
        )
    )
    with_offsets = with_stream_offset(tokenized, compute_partition_offsets(tokenized))

    # Slice before exploding so that a long document is not copied once per segment.
    start_expr = f"greatest(stream_offset, number * {length})"
    length_expr = (
        f"least(stream_offset + n_tokens, (number + 1) * {length}) - {start_expr}"
    )
    segments_expr = f"""transform(
        sequence(stream_offset DIV {length}, (stream_offset + n_tokens - 1) DIV {length}),
        number -> named_struct(
            'start', {start_expr} - stream_offset,
            'length', {length_expr},
            'piece', substring(whole, int(({start_expr} - stream_offset) * {_ID_BYTES} + 1), int(({length_expr}) * {_ID_BYTES})),
            'sequence_id', number,
            'offset', {start_expr} - number * {length}))"""
    return with_offsets.selectExpr(
        "doc_id", "n_tokens", f"inline({bind('ids', 'whole', segments_expr)})"
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "piece AS ids",
        "n_tokens AS doc_tokens",
        "sequence_id",
        "offset",
    )


def assemble_sequences(
    segments: DataFrame, length: int = SEQUENCE_LENGTH, pad_id: int = END_ID
) -> DataFrame:
    """Return one row per sequence: ``sequence_id``, ``ids``, ``n_tokens`` (excluding padding) and ``boundaries``.

    A short final sequence is padded to ``length`` unless its token count is a power of two.
    """
    segment_struct = F.struct("offset", "length", "doc_id", "start", "ids")
    grouped = segments.groupBy("sequence_id").agg(
        F.sort_array(F.collect_list(segment_struct)).alias("pieces"),
        F.sum("length").alias("n_tokens"),
    )
    pad_count_expr = f"IF(bit_count(n_tokens) = 1, 0, int({length} - n_tokens))"
    pad_hex = pad_id.to_bytes(_ID_BYTES, "little").hex()
    return grouped.selectExpr(
        "sequence_id",
        f"unhex(array_join(transform(pieces, piece -> hex(piece.ids)), '') || repeat('{pad_hex}', {pad_count_expr})) AS ids",
        "n_tokens",
        "transform(pieces, piece -> struct(piece.offset, piece.length, piece.doc_id, piece.start)) AS boundaries",
    )


def _tokenize(encoder: Broadcast[Encoder], batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    token_offset = 0
    for batch in slice_batches(batches):
        token_ids = encoder.value.encode(batch["text"])
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "ids": token_ids.as_binary(),
                "n_tokens": token_ids.lengths,
                "part": np.full(batch.num_rows, partition_id, np.int32),
                "part_offset": token_offset + token_ids.offsets[:-1],
            }
        )
        token_offset += len(token_ids.values)
