"""Queries that run each operator on its full input table in a data directory, using production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm import (
    cross_entropy,
    decontamination,
    html_extraction,
    language,
    near_duplicates,
    neighbour_graph,
    neighbour_search,
    packing,
    secret_scan,
    sharding,
    token_files,
)
from quayside.llm.starter_findings import generate_starter_findings
from quayside.llm.starter_pages import generate_starter_pages
from quayside.llm.tables import read_table
from quayside.sources.files import escape_glob
from quayside.sources.scratch import scratch_path

SHARDS = 40


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences and return each segment's position and token ID checksum."""
    segments = packing.pack_documents(read_table(spark, sf_dir, "documents"))
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write documents to 40 shards whose row counts differ by at most one, then read back their assignments."""
    path = scratch_path(spark, "shards")
    assigned = sharding.assign_shards(read_table(spark, sf_dir, "documents"), SHARDS)
    sharding.write_shards(assigned, path, in_order=True)
    stored = spark.read.schema(assigned.schema).parquet(escape_glob(path))
    text_bytes = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    digests = stored.withColumns(
        {
            "size": F.length(text_bytes).cast("long") + 16,
            "text_crc32": F.crc32(text_bytes),
        }
    )
    return digests.selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS INT) AS grown_shard",
    )


def token_file_contents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip documents through compressed token files and return their offsets, token counts and checksums."""
    path = scratch_path(spark, "tokens")
    token_files.write_token_files(read_table(spark, sf_dir, "documents"), path)
    stored = token_files.read_documents(spark, path)
    return stored.select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language, training on a 75% split and flagging the rest as held out."""
    docs = read_table(spark, sf_dir, "documents")
    held_out = (F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4).eqNullSafe(
        2
    )
    predictions = language.identify_languages(
        docs, language.fit_dictionaries(docs.filter(~held_out))
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def secret_findings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Locate credentials in the documents, filtering out false positives with a random forest."""
    forest = secret_scan.fit_secret_filter(generate_starter_findings(spark))
    return secret_scan.find_secrets(read_table(spark, sf_dir, "documents"), forest)


def duplicate_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group exact and near-duplicate documents and flag the one to keep in each group."""
    return near_duplicates.group_near_duplicates(read_table(spark, sf_dir, "documents"))


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract each page's main text and add its character count."""
    extractor = html_extraction.fit_extractor(generate_starter_pages(spark))
    texts = html_extraction.extract_main_text(
        read_table(spark, sf_dir, "pages"), extractor
    )
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's similarity to high-quality, non-toxic examples relative to the whole corpus."""
    examples = read_table(spark, sf_dir, "labels").filter(
        "quality = 1 AND NOT toxic <=> 1"
    )
    return cross_entropy.score_documents(
        read_table(spark, sf_dir, "documents"), examples
    )


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Flag whether each document contains a benchmark passage."""
    docs = read_table(spark, sf_dir, "documents")
    benchmark = read_table(spark, sf_dir, "benchmark")
    return decontamination.mark_contaminated(docs, benchmark)


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose ID is divisible by 20."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return neighbour_search.search(
        neighbour_graph.build_index(vectors), vectors.filter("vec_id % 20 = 0")
    )
