"""Derived tables: warehouse tables that users define in Spark SQL on top of the loaded tables."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import quoted
from quayside.plans.runs.ledger import Batch
from quayside.schemas.erp import ACCOUNTS, AGING_LINES
from quayside.session import run_concurrently
from quayside.sources.files import HadoopFileSystem
from quayside.sources.inputs import read_input
from quayside.sources.warehouse import Warehouse

ACCOUNT_DIM = """
    SELECT code_combination_id, chart_of_accounts_id, segment1 AS company, segment2 AS cost_centre,
           segment3 AS account, account_type, description, enabled_flag = 'Y' AS is_enabled,
           summary_flag = 'Y' AS is_summary, start_date_active, end_date_active
    FROM gl_code_combinations
"""

AGING_BUCKET_DIM = """
    SELECT aging_period_line_id, aging_period_id, period_sequence_num, type, days_start, days_to,
           concat_ws(' ', report_heading1, report_heading2, report_heading3) AS heading
    FROM ap_aging_period_lines
"""


@dataclass(frozen=True)
class SqlJob:
    """A query whose result is stored as the table ``name``.

    The query can reference input tables and the outputs of lower-depth jobs by name. Values in ``parameters``
    are bound to ``:name`` markers, never interpolated into the SQL.
    """

    name: str
    depth: int
    sql: str
    parameters: Mapping[str, object] = field(default_factory=dict)


class DerivedTableError(RuntimeError):
    """Raised when a derived table cannot be built. ``job`` is the job that failed."""

    def __init__(self, job: SqlJob) -> None:
        super().__init__(f"derived table {job.name} (depth {job.depth}) failed")
        self.job = job


def read_queries(spark: SparkSession, sql_dir: str) -> dict[str, str]:
    """Read the ``<job name>.sql`` files in ``sql_dir``, keyed by job name. Returns ``{}`` if no directory is given."""
    if not sql_dir:
        return {}
    fs = HadoopFileSystem(spark, sql_dir)
    paths = fs.find(sql_dir, "*.sql")
    return {
        path.rpartition("/")[2].removesuffix(".sql"): fs.read_text(path)
        for path in paths
    }


def get_standard_queries(table_names: Collection[str]) -> dict[str, str]:
    """Return the queries for the catalog's dimension jobs that can be built from the given source tables."""
    by_source = {
        ACCOUNTS.name: ("ACCOUNT_DIM", ACCOUNT_DIM),
        AGING_LINES.name: ("AGING_BUCKET_DIM", AGING_BUCKET_DIM),
    }
    return dict(query for name, query in by_source.items() if name in table_names)


def build_derived_tables(
    jobs: Sequence[SqlJob],
    tables: Mapping[str, DataFrame],
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> dict[str, DataFrame]:
    """Run the jobs in depth order, concurrently within each depth, and return all tables by name.

    If a job fails, its existing table is left unchanged and no deeper jobs are started.
    """
    tables = dict(tables)

    def build_table(job: SqlJob) -> tuple[str, DataFrame]:
        target = warehouse.table("derived", job.name)
        try:
            with (
                batch.job(source="WAREHOUSE", target=job.name)
                if batch
                else nullcontext()
            ):
                target.overwrite(_run_job_query(job, tables, warehouse.spark))
        except Exception as error:
            raise DerivedTableError(job) from error
        return job.name, target.read()

    for depth in sorted({job.depth for job in jobs}):
        tables.update(
            run_concurrently(
                warehouse.spark,
                [partial(build_table, job) for job in jobs if job.depth == depth],
            )
        )
    return tables


def _run_job_query(
    job: SqlJob, tables: Mapping[str, DataFrame], spark: SparkSession
) -> DataFrame:
    """Run the job's query with ``tables`` exposed as CTEs, so that runs sharing a session stay isolated."""
    inputs = {f"input{index}": df for index, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quoted(name)} AS (SELECT * FROM {{{placeholder}}})"
        for name, placeholder in zip(tables, inputs)
    )
    query = job.sql.strip().removesuffix(";")
    if tables:
        query = f"WITH {ctes} SELECT * FROM (\n{query.replace('{', '{{').replace('}', '}}')}\n)"
    return spark.sql(query, args=dict(job.parameters), **inputs)


ACCOUNT_MIX_JOBS = (
    SqlJob(
        "posting_accounts",
        depth=1,
        sql="""
            SELECT code_combination_id, chart_of_accounts_id, account_type, last_update_date,
                   array_join(array(segment1, segment2, segment3, segment4), '-', '') AS account_code
            FROM gl_code_combinations
            WHERE enabled_flag = :enabled AND summary_flag = :summary
        """,
        parameters={"enabled": "Y", "summary": "N"},
    ),
    SqlJob(
        "account_types",
        depth=2,
        sql="""
            SELECT chart_of_accounts_id, account_type, count(*) AS accounts,
                   count(DISTINCT account_code) AS distinct_codes, max(last_update_date) AS last_change
            FROM posting_accounts
            GROUP BY chart_of_accounts_id, account_type
        """,
    ),
    SqlJob(
        "account_mix",
        depth=3,
        sql="""
            SELECT types.*, types.accounts / charts.accounts AS share
            FROM account_types AS types
            JOIN (
                SELECT chart_of_accounts_id, sum(accounts) AS accounts
                FROM account_types
                GROUP BY chart_of_accounts_id
            ) AS charts ON types.chart_of_accounts_id <=> charts.chart_of_accounts_id
        """,
    ),
)


def derived_tables_by_depth(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Build the account mix in three dependent jobs: each account type's share of its chart's posting accounts."""
    inputs = {ACCOUNTS.name: read_input(spark, data_dir, "gl_code_combinations")}
    return build_derived_tables(
        ACCOUNT_MIX_JOBS, inputs, Warehouse(spark, warehouse_dir)
    )["account_mix"]
