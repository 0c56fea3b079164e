"""Read the manually maintained job catalog, which may contain duplicate and conflicting rows."""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from quayside.functions.names import parse_merge_keys
from quayside.functions.sql_text import named
from quayside.plans.defaults import CHUNK_ROWS, LIVE_BATCH
from quayside.schemas.erp import KEY_EXTRACT_SUFFIX, SOURCE_TABLES, SourceTable
from quayside.sources.small import read_configuration

# The job that applies soft deletes.
DELETE_JOB = "DELETE_REC_UPD"

IS_LIVE = f"batch_name = '{LIVE_BATCH}'"

# A job at depth 0 loads the source table of the same name; jobs at greater depths build derived tables.
_IS_SOURCE_JOB = f"{IS_LIVE} AND depth = 0"


def source_jobs(catalog: DataFrame) -> DataFrame:
    """Return the active jobs that load a source table, one row per ``table_name``.

    ``is_ambiguous`` marks a job with conflicting catalog rows; its settings columns are then null.
    """
    setting_exprs = {
        name: f"IF(count(*) = 1, max({name}), NULL)"
        for name in ("tgt_table", "stg_table", "merge_condition")
    }
    jobs_df = catalog.filter(_IS_SOURCE_JOB).distinct()
    return jobs_df.groupBy(*named(table_name="job_name")).agg(
        *named(is_ambiguous="count(*) > 1", **setting_exprs)
    )


@dataclass(frozen=True)
class LoadJob:
    """A job from ``source_jobs``. ``has_own_target`` is true if ``tgt_table`` is set and no other job uses it."""

    name: str
    keys: tuple[str, ...]
    tgt_table: str | None
    has_own_target: bool
    is_ambiguous: bool

    @property
    def can_load(self) -> bool:
        return bool(self.keys) and not self.is_ambiguous

    @property
    def is_key_job(self) -> bool:
        return self.name.endswith(KEY_EXTRACT_SUFFIX)


def get_load_jobs(catalog: DataFrame) -> list[LoadJob]:
    """Return all source jobs, including those that are not loadable."""
    rows = read_configuration(
        source_jobs(catalog).select(
            "*", *named(keys=parse_merge_keys("merge_condition"))
        ),
        "jobs",
    )
    target_counts = Counter(row.tgt_table for row in rows if row.tgt_table is not None)
    return [
        LoadJob(
            row.table_name,
            tuple(row.keys or ()),
            row.tgt_table,
            target_counts[row.tgt_table] == 1,
            row.is_ambiguous,
        )
        for row in sorted(rows)
    ]


def get_derived_job_depths(catalog: DataFrame) -> dict[str, int | None]:
    """Map each active non-source job to its maximum depth, or to None if it has no positive depth."""
    grouped_jobs = catalog.filter(f"{IS_LIVE} AND NOT depth <=> 0").groupBy("job_name")
    return dict(
        sorted(
            read_configuration(
                grouped_jobs.agg(*named(depth="max(IF(depth > 0, depth, NULL))")),
                "jobs",
            )
        )
    )


def filter_configured_tables(df: DataFrame, catalog: DataFrame) -> DataFrame:
    """Keep the rows whose ``table_name`` matches a source job."""
    table_names_df = catalog.filter(_IS_SOURCE_JOB).selectExpr("job_name AS table_name")
    return df.join(table_names_df, "table_name", "left_semi").select(*df.columns)


def get_configured_tables(catalog: DataFrame) -> list[SourceTable]:
    """Return the declared tables that have a source job. Only these can be extracted; others arrive as files."""
    jobs = read_configuration(
        catalog.filter(_IS_SOURCE_JOB).select("job_name"), "source jobs"
    )
    return [
        table
        for table in SOURCE_TABLES
        if any(job.job_name == table.name for job in jobs)
    ]


def get_chunk_sizes(catalog: DataFrame) -> DataFrame:
    """Return the smallest positive ``chunk_size`` for each ``table_name`` that has one."""
    valid_sizes_df = catalog.filter("tbl_max_records > 0")
    return valid_sizes_df.groupBy(*named(table_name="job_name")).agg(
        *named(chunk_size="min(tbl_max_records)")
    )


def get_job_chunk_sizes(catalog: DataFrame, job_names: Sequence[str]) -> dict[str, int]:
    """Return the number of rows per extract file for each given job, defaulting to ``CHUNK_ROWS``."""
    chunk_sizes = dict(read_configuration(get_chunk_sizes(catalog), "chunk sizes"))
    return {name: chunk_sizes.get(name, CHUNK_ROWS) for name in job_names}
