"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

A target and a background bigram model share the same vocabulary and smoothing. The target model is trained on the
documents marked as examples. The background model is trained on all documents, with counts scaled down to the
target's size so that both are smoothed equally. A document scores high if its loss is lower under the target model.

The vocabulary and the exact, unpruned counts grow with the corpus, so neither is collected or broadcast. Documents
are grouped into blocks. Each block sends its distinct words and local counts to the shards that own them and
receives their vocabulary IDs (symbols). It then sends its distinct n-grams the same way and receives their global
counts. Each word or n-gram is therefore shuffled once per block, regardless of its frequency.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from itertools import count
from math import gcd, isqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.llm.tables import (
    LARGE_ROW_WRITE_OPTIONS,
    select_id_and_text,
    materialize_and_clean_up,
)
from quayside.llm.tasks import (
    Batches,
    RaggedArray,
    to_ragged_bytes,
    map_batches,
    lengths_to_offsets,
    slice_batches,
)
from quayside.llm.varints import (
    encode_varints,
    encode_delta_varints,
    decode_varints,
    decode_delta_varints,
)
from quayside.llm.words import hash_words, words_and_punctuation
from quayside.sources.scratch import materialize

PRIOR_WEIGHT = 1000.0
BLOCK_TEXT_BYTES = 6 * 2**20

_BOUNDARY, _UNKNOWN, _FIRST_WORD = 0, 1, 2

# A pair of word IDs must fit in a long, which limits the vocabulary to about three billion words.
_MAX_RADIX = isqrt(2**63)

_BLOCK_SCHEMA = (
    "block long, doc_ids array<long>, words binary, uses binary, tokens binary"
)
_WORD_REQUEST_SCHEMA = "shard long, asked_by long, words binary, uses binary"
_WORD_RESPONSE_SCHEMA = "block long, shard long, symbols binary, known_words long"
_NGRAM_REQUEST_SCHEMA = (
    "shard long, asked_by long, grams binary, background binary, target binary"
)
_NGRAM_RESPONSE_SCHEMA = "asked_by long, shard long, background binary, target binary"
_LOSS_SCHEMA = "doc_id long, n_tokens long, target_loss double, background_loss double"


def score_documents(
    docs: DataFrame,
    target_ids: DataFrame,
    vocabulary_size: int | None = None,
    prior_weight: float = PRIOR_WEIGHT,
    block_text_bytes: int = BLOCK_TEXT_BYTES,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_tokens``, both losses in bits per token, and their difference ``score``.

    ``target_ids(doc_id)`` identifies the examples; to use external examples, add them to ``docs``. Tokens are
    unnormalized words, runs of punctuation, and one end-of-document token. The vocabulary contains every token that
    occurs at least twice; the rest map to a single unknown token. For a smaller model, set ``vocabulary_size`` to
    keep only the most frequent tokens, with ties broken by hash. A bigram's probability is
    ``(bigram count + prior_weight * p) / (first word count + prior_weight)``, where ``p`` is the add-one smoothed
    probability of its second word. Scoring is leave-one-out, so a document gains nothing from being an example.
    Its duplicates are still counted, so deduplicate first.

    A null or empty text has only the end token, and long texts are not truncated. Duplicate rows and rows with a
    null ID are counted and scored like any other. With no examples, all scores are 0. Empty input returns no rows.
    """
    spark = docs.sparkSession
    texts = select_id_and_text(docs)

    def compute() -> DataFrame:
        encoded_blocks = materialize(
            map_batches(
                texts, partial(_encode_blocks, block_text_bytes), _BLOCK_SCHEMA
            ),
            options=LARGE_ROW_WRITE_OPTIONS,
        )
        word_shards = max(encoded_blocks.count(), 1)
        block_symbols, num_symbols, radix = _build_vocabulary(
            encoded_blocks, word_shards, vocabulary_size
        )
        # Shuffle the tokens once and reuse that shuffle for both the count requests and scoring.
        blocks = (
            encoded_blocks.drop("words")
            .repartition("block")
            .join(block_symbols, "block", "left")
        )
        blocks = blocks.join(
            _find_example_positions(encoded_blocks, target_ids), "block", "left"
        )

        shards = next(
            candidate for candidate in count(word_shards) if gcd(candidate, radix) == 1
        )
        models = _NgramModels(num_symbols, radix, shards, prior_weight)
        responses = (
            map_batches(blocks, models.requests, _NGRAM_REQUEST_SCHEMA)
            .groupBy("shard")
            .applyInArrow(_sum_ngram_counts, _NGRAM_RESPONSE_SCHEMA)
        )
        cogrouped = blocks.groupBy("block").cogroup(responses.groupBy("asked_by"))
        losses = cogrouped.applyInArrow(
            lambda block, counts: models.losses(block, counts), _LOSS_SCHEMA
        )
        return losses.withColumn(
            "score", F.col("background_loss") - F.col("target_loss")
        )

    return materialize_and_clean_up(spark, compute)


def _find_example_positions(blocks: DataFrame, target_ids: DataFrame) -> DataFrame:
    """Return the positions of the example documents, as ``examples``, for each block that has any."""
    block_docs = blocks.selectExpr("block", "posexplode(doc_ids) AS (place, doc_id)")
    examples = block_docs.join(
        target_ids.select(F.col("doc_id").cast("long")), "doc_id", "left_semi"
    )
    return materialize(
        examples.groupBy("block").agg(F.collect_list("place").alias("examples"))
    )


def _encode_blocks(text_bytes: int, batches: Batches) -> Batches:
    """Encode blocks as distinct ``words`` in hash order, their counts (``uses``), and ``tokens`` as 1-based ranks."""
    for block_index, batch in enumerate(slice_batches(batches, size=text_bytes)):
        hashes = hash_words(batch["text"], words_and_punctuation)
        words, counts = np.unique(hashes.values.view(np.int64), return_counts=True)
        word_indices = pc.index_in(
            pa.array(hashes.values.view(np.int64)), value_set=pa.array(words)
        ).to_numpy()
        tokens = np.insert(
            _rank_by_frequency(counts)[word_indices] + 1, hashes.offsets[1:], _BOUNDARY
        )
        yield pa.record_batch(
            {
                "block": [TaskContext.get().partitionId() << 32 | block_index],
                "doc_ids": pa.ListArray.from_arrays(
                    [0, batch.num_rows], batch["doc_id"]
                ),
                "words": RaggedArray(
                    words, lengths_to_offsets([len(words)])
                ).as_binary(),
                "uses": encode_varints(
                    RaggedArray(counts, lengths_to_offsets([len(counts)]))
                ),
                "tokens": encode_varints(
                    RaggedArray(tokens, lengths_to_offsets([len(tokens)]))
                ),
            }
        )


def _rank_by_frequency(counts: np.ndarray) -> np.ndarray:
    """Return each word's 0-based rank by descending count, so that frequent words get short varints."""
    ranks = np.empty(len(counts), np.int64)
    ranks[np.argsort(-counts, kind="stable")] = np.arange(len(counts))
    return ranks


def _build_vocabulary(
    blocks: DataFrame, shards: int, vocabulary_size: int | None
) -> tuple[DataFrame, int, int]:
    """Return each block's word ``symbols`` chunked by shard, the symbol count, and a radix above every symbol."""
    word_requests = map_batches(
        blocks.select("block", "words", "uses"),
        partial(_build_word_requests, shards),
        _WORD_REQUEST_SCHEMA,
    )
    requests_by_shard, cutoff = word_requests.groupBy("shard"), (1, -(2**63))
    if vocabulary_size is not None:
        repeated_words = requests_by_shard.applyInArrow(
            lambda rows: _sum_word_counts(rows)[0], "uses long, word long"
        ).filter("uses > 1")
        cutoff = (
            repeated_words.orderBy(F.desc("uses"), "word")
            .offset(vocabulary_size)
            .first()
            or cutoff
        )
    assigned_symbols = requests_by_shard.applyInArrow(
        lambda rows: _assign_word_symbols(rows, shards, cutoff), _WORD_RESPONSE_SCHEMA
    )
    responses = materialize(assigned_symbols, options=LARGE_ROW_WRITE_OPTIONS)

    shard_sizes = responses.select("shard", "known_words").distinct()
    num_words, max_shard_size = shard_sizes.selectExpr(
        "coalesce(sum(known_words), 0)", "coalesce(max(known_words), 0)"
    ).first()
    radix = max_shard_size * shards + _FIRST_WORD
    if radix > _MAX_RADIX:
        raise OverflowError(
            f"the pairs of {num_words} words cannot be numbered in 64 bits"
        )
    symbol_chunks = F.sort_array(F.collect_list(F.struct("shard", "symbols")))[
        "symbols"
    ]
    return (
        responses.groupBy("block").agg(symbol_chunks.alias("symbols")),
        num_words + _FIRST_WORD,
        radix,
    )


def _build_word_requests(shards: int, batches: Batches) -> Batches:
    """Range-partition each block's sorted word hashes, so that each shard's request is a contiguous slice."""
    for block in (
        batch.slice(row, 1) for batch in batches for row in range(batch.num_rows)
    ):
        words = to_ragged_bytes(block["words"]).values.view(np.int64)
        shard_ids, sizes = np.unique(
            ((words >> 32) + 2**31) * shards >> 32, return_counts=True
        )
        yield pa.record_batch(
            {
                "shard": shard_ids,
                "asked_by": np.full(len(shard_ids), block["block"][0].as_py()),
                "words": RaggedArray(words, lengths_to_offsets(sizes)).as_binary(),
                "uses": encode_varints(
                    RaggedArray(
                        decode_varints(block["uses"]).values, lengths_to_offsets(sizes)
                    )
                ),
            }
        )


def _sum_word_counts(requests: pa.Table) -> tuple[pa.Table, RaggedArray]:
    """Return one shard's distinct words with their global counts, and each request's indices into that table."""
    counts = decode_varints(requests["uses"])
    words, word_indices = np.unique(
        to_ragged_bytes(requests["words"]).values.view(np.int64), return_inverse=True
    )
    totals = np.bincount(word_indices, weights=counts.values).astype(np.int64)
    return pa.table({"uses": totals, "word": words}), RaggedArray(
        word_indices, counts.offsets
    )


def _assign_word_symbols(
    requests: pa.Table, shards: int, cutoff: tuple[int, int]
) -> pa.Table:
    """Return the word symbols for each block's request to one shard, in request order.

    A word is in the vocabulary if it ranks before ``cutoff``, a (count, hash) pair. Symbols are interleaved across
    shards, so no shard needs to know the vocabulary size of the others.
    """
    (totals, word_indices), (cutoff_count, cutoff_hash) = (
        _sum_word_counts(requests),
        cutoff,
    )
    counts = totals["uses"].to_numpy()
    words = totals["word"].to_numpy()
    is_known = (counts > cutoff_count) | (counts == cutoff_count) & (
        words < cutoff_hash
    )
    symbols = np.where(
        is_known,
        _rank_by_frequency(counts) * shards
        + requests["shard"][0].as_py()
        + _FIRST_WORD,
        _UNKNOWN,
    )
    return pa.table(
        {
            "block": requests["asked_by"],
            "shard": requests["shard"],
            "symbols": encode_varints(
                RaggedArray(symbols[word_indices.values], word_indices.offsets)
            ),
            "known_words": np.full(requests.num_rows, is_known.sum()),
        }
    )


def _decode_block(block: pa.RecordBatch | pa.Table) -> tuple[RaggedArray, np.ndarray]:
    """Decode a block into each document's token symbols and a mask of the example documents."""
    ranks = _rank_by_frequency(decode_varints(block["uses"]).values)
    symbols = np.full(len(ranks) + 1, _BOUNDARY)
    symbols[ranks + 1] = decode_varints(
        pa.array(block["symbols"][0].as_py() or [b""])
    ).values
    flat_tokens = symbols[decode_varints(block["tokens"]).values]
    tokens = RaggedArray(
        flat_tokens, np.concatenate([[0], np.flatnonzero(flat_tokens == _BOUNDARY) + 1])
    )
    return tokens, np.isin(
        np.arange(len(tokens.lengths)), block["examples"][0].as_py() or []
    )


def _sum_ngram_counts(requests: pa.Table) -> pa.Table:
    """Return the global n-gram counts for each block's request to one shard, in request order."""
    ngrams = decode_delta_varints(requests["grams"])
    _, ngram_indices = np.unique(ngrams.values, return_inverse=True)
    responses = {"asked_by": requests["asked_by"], "shard": requests["shard"]}
    for model in ("background", "target"):
        totals = np.bincount(
            ngram_indices, weights=decode_varints(requests[model]).values
        ).astype(np.int64)
        responses[model] = encode_varints(
            RaggedArray(totals[ngram_indices], ngrams.offsets)
        )
    return pa.table(responses)


@dataclass(frozen=True)
class _NgramOccurrences:
    """The n-gram occurrences in one block.

    Attributes:
        distinct: the block's distinct n-grams, sorted.
        gram: for each token, the index in ``distinct`` of the n-gram ending at that token.
        own: for each token, the count of that n-gram within the token's document.
    """

    distinct: np.ndarray
    gram: np.ndarray
    own: np.ndarray

    @classmethod
    def of(cls, ngrams: np.ndarray, lengths: np.ndarray) -> _NgramOccurrences:
        doc_indices = np.repeat(np.arange(len(lengths)), lengths)
        distinct, ngram_indices = np.unique(ngrams, return_inverse=True)
        _, inverse, in_doc_counts = np.unique(
            ngram_indices * len(lengths) + doc_indices,
            return_inverse=True,
            return_counts=True,
        )
        return cls(
            distinct,
            ngram_indices.astype(np.int32),
            in_doc_counts.astype(np.int32)[inverse],
        )


@dataclass(frozen=True)
class _NgramModels:
    """Encodes n-grams as integers, partitions them across shards, and computes losses from their counts.

    There are ``symbols`` IDs, non-contiguous and all below ``radix``. The bigram (a, b) is ``a * radix + b``.
    Unigrams follow as bigrams with ``a = radix``. The empty n-gram sorts last and holds the total token count.
    """

    symbols: int
    radix: int
    shards: int
    prior_weight: float

    def requests(self, batches: Batches) -> Batches:
        return (
            self._request(batch.slice(row, 1))
            for batch in batches
            for row in range(batch.num_rows)
        )

    def _request(self, block: pa.RecordBatch) -> pa.RecordBatch:
        tokens, is_example = _decode_block(block)
        ngrams = self._grams(tokens.values)
        in_target = np.repeat(is_example, tokens.lengths)
        distinct, background = self._counted(ngrams)
        target_ngrams, target_counts = self._counted(ngrams[:, in_target])
        target = np.zeros_like(background)
        target[np.searchsorted(distinct, target_ngrams)] = target_counts

        shard_ids, sizes = np.unique(distinct % self.shards, return_counts=True)
        order = self._by_shard(distinct)
        offsets = lengths_to_offsets(sizes)
        return pa.record_batch(
            {
                "shard": shard_ids,
                "asked_by": np.full(len(shard_ids), block["block"][0].as_py()),
                "grams": encode_delta_varints(
                    RaggedArray(distinct[order] // self.shards, offsets)
                ),
                "background": encode_varints(RaggedArray(background[order], offsets)),
                "target": encode_varints(RaggedArray(target[order], offsets)),
            }
        )

    def losses(self, block: pa.Table, responses: pa.Table) -> pa.Table:
        (tokens, is_example), responses = _decode_block(block), responses.sort_by(
            "shard"
        )
        bigrams, unigrams = (
            _NgramOccurrences.of(ngrams, tokens.lengths)
            for ngrams in self._grams(tokens.values)
        )
        order = self._by_shard(
            np.concatenate([bigrams.distinct, unigrams.distinct, [self._empty_gram]])
        )

        result = {"doc_id": block["doc_ids"][0].values, "n_tokens": tokens.lengths}
        target, background = np.empty((2, len(order)), np.int64)
        target[order], background[order] = (
            decode_varints(responses["target"]).values,
            decode_varints(responses["background"]).values,
        )
        models = {
            "target": (target, is_example),
            "background": (background, np.ones_like(is_example)),
        }
        for model, (counts, is_counted) in models.items():
            in_model = np.repeat(is_counted, tokens.lengths)
            scale = target[-1] / max(counts[-1], 1)
            bigram_counts = scale * (counts[bigrams.gram] - bigrams.own * in_model)
            unigram_counts = scale * (
                counts[len(bigrams.distinct) :][unigrams.gram] - unigrams.own * in_model
            )
            other_token_counts = scale * (counts[-1] - tokens.lengths * is_counted)
            prior = (unigram_counts + 1) / np.repeat(
                other_token_counts + self.symbols, tokens.lengths
            )
            # A word starts as many bigrams as it ends, and a document's first bigram uses the end token as context.
            context_counts = np.roll(unigram_counts, 1)
            context_counts[tokens.offsets[:-1]] = unigram_counts[tokens.offsets[1:] - 1]
            token_losses = -np.log2(
                (bigram_counts + self.prior_weight * prior)
                / (context_counts + self.prior_weight)
            )
            result[f"{model}_loss"] = (
                np.add.reduceat(token_losses, tokens.offsets[:-1]) / tokens.lengths
            )
        return pa.table(result)

    @property
    def _empty_gram(self) -> int:
        return self.radix**2 + self.radix

    def _grams(self, tokens: np.ndarray) -> np.ndarray:
        """Return a two-row array of the bigram and the unigram ending at each token."""
        return np.stack(
            [np.roll(tokens, 1) * self.radix + tokens, self.radix**2 + tokens]
        )

    def _counted(self, ngrams: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        distinct, counts = np.unique(ngrams, return_counts=True)
        return np.append(distinct, self._empty_gram), np.append(counts, ngrams.shape[1])

    def _by_shard(self, sorted_ngrams: np.ndarray) -> np.ndarray:
        return np.argsort(
            (sorted_ngrams % self.shards).astype(np.min_scalar_type(self.shards)),
            kind="stable",
        )
