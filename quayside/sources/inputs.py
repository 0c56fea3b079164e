"""Readers for the jobs' input tables, each stored as a Parquet file or folder in a common data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import quoted
from quayside.schemas import control, crm, erp
from quayside.schemas.columns import to_ddl
from quayside.sources.files import escape_glob

INPUT_TABLES = {
    "crm_pages": crm.PAGES,
    "feed_switches": crm.FEED_SWITCHES,
    "wh_deals": crm.LOADED_DEALS,
    "staged_persons": crm.STAGED_PERSONS,
    "ap_aging_period_lines": erp.AGING_LINES.columns,
    "gl_code_combinations": erp.ACCOUNTS.columns,
    "ods_aging_period_lines": erp.AGING_LINES.columns,
    "landed_lines": erp.LANDED_LINES,
    "raw_files": erp.RAW_FILES,
    "hr_postings": erp.POSTINGS,
    "job_catalog": control.JOB_CATALOG,
    "batch_parameters": control.BATCH_PARAMETERS,
    "run_ledger": control.RUN_LEDGER,
    "task_logs": control.TASK_LOGS,
}

# With the default maxFileAge, a file stream skips new files modified over a week before the latest one it has seen.
STREAM_OPTIONS = {"recursiveFileLookup": True, "maxFileAge": "36500d"}


def get_input_path(data_dir: str, table_name: str) -> str:
    """Return the path of an input table."""
    return f"{data_dir}/{table_name}.parquet"


def read_input(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    columns = INPUT_TABLES[table_name]
    df = spark.read.schema(to_ddl(columns)).parquet(
        escape_glob(get_input_path(data_dir, table_name))
    )
    # Spark places partition columns last, so restore the declared column order.
    return df if df.columns == list(columns) else df.selectExpr(*map(quoted, columns))


def stream_input(
    spark: SparkSession, folder: str, table_name: str, max_files_per_trigger: int = 1000
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder, using the schema of an input table."""
    reader = spark.readStream.options(
        **STREAM_OPTIONS, maxFilesPerTrigger=max_files_per_trigger
    )
    return reader.schema(to_ddl(INPUT_TABLES[table_name])).parquet(folder)
