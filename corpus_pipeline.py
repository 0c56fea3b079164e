"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory. All stages except the last
return the ``documents`` columns and pass extra columns through unchanged. Empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.llm import (
    decontamination,
    language,
    near_duplicates,
    packing,
    secret_scan,
)
from quayside.llm.starter_findings import generate_starter_findings
from quayside.llm.tables import read_table
from quayside.sources.files import HadoopFileSystem, TemporaryFolder, escape_glob
from quayside.sources.scratch import scratch_path, scratch_scope


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language dictionaries on ``lang`` and drop texts that are null, have no letters or have no clear match."""
    return language.filter_identified(docs, language.fit_dictionaries(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove exact and near duplicates, keeping one row per group with the lowest ``doc_id``. Null IDs are dropped."""
    return near_duplicates.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a passage from the ``benchmark`` table, even with a few words changed."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder. No documents are dropped."""
    return secret_scan.redact_secrets(
        docs, secret_scan.fit_secret_filter(generate_starter_findings(spark))
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 1,024-token sequences, returning one row per segment with its token IDs and position."""
    return packing.pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on ``documents``, checkpointing each to Parquet, and return the final output.

    Checkpoints go under ``output_dir``, or the shared scratch directory by default. Rerunning with the same
    ``output_dir`` resumes after the last completed stage; use a new directory for new input.
    """
    base_dir = output_dir or scratch_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = f"{base_dir}/{name}"
        fs = HadoopFileSystem(spark, path)
        if not fs.exists(path):
            staging_dir = TemporaryFolder(spark, base_dir, f"_{name}")
            with scratch_scope():
                stage(spark, docs, sf_dir).write.parquet(staging_dir.path)
            fs.move(staging_dir.path, path)
        docs = spark.read.parquet(escape_glob(path))
    return docs
