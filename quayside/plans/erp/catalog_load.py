"""Metadata-driven loading of landed tables, configured only by the job catalog.

No table schemas are hard-coded. Columns come from each file's header and remain strings, and the key comes
from the job's merge condition. All tables are parsed and deduplicated together in a single pass.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import nullcontext
from dataclasses import dataclass, field
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.csv_text import parse_record
from quayside.functions.names import parse_table_name
from quayside.functions.sql_text import literal, identifier_list, named
from quayside.operators.conform import compute_once
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import Lookup
from quayside.plans.erp.catalog import LoadJob, get_load_jobs
from quayside.plans.erp.commits import (
    FILE_KEY,
    get_committed_files_table,
    get_pending_lines,
)
from quayside.plans.erp.landing import (
    BAD_KEY,
    BAD_SHAPE,
    IS_BAD,
    IS_VALID,
    LINE_PLACE,
    LINEAGE,
    SENTINEL,
    VALID,
    get_file_headers,
    get_landed_files,
    header_positions_expr,
    quarantine_lines,
    read_landed_lines,
    route_files,
)
from quayside.plans.runs.ledger import Batch
from quayside.schemas.columns import parse_schema
from quayside.schemas.erp import SENTINEL_KEY
from quayside.session import run_concurrently
from quayside.sources.inputs import read_input
from quayside.sources.keyed_tables import KEY_RANGE, KeyRangeTable
from quayside.sources.scratch import materialize
from quayside.sources.small import create_dataframe, read_configuration
from quayside.sources.table import WRITE_ID
from quayside.sources.warehouse import Warehouse

LOADED_KEYS = parse_schema("""
    job_name string, tgt_table string, key_text string, versions bigint, source_file string, line_no bigint
""")

_OWN_COLUMNS = (*LINEAGE, "is_deleted", KEY_RANGE, WRITE_ID)


@dataclass(frozen=True)
class LoadResult:
    """Result of a load: one ``LOADED_KEYS`` row per key, and counts for each job that had new files."""

    keys: DataFrame
    counts: dict[str, dict[str, int]] = field(default_factory=dict)


def job_target(warehouse: Warehouse, job: LoadJob) -> KeyRangeTable:
    """Return a job's target table, named after the job itself if ``tgt_table`` is missing or shared."""
    location = ("targets", job.tgt_table) if job.has_own_target else ("jobs", job.name)
    return warehouse.keyed_table(
        *location, _disambiguate_column_names(list(dict.fromkeys(job.keys)))
    )


def store_routes(lines: DataFrame, catalog: DataFrame, warehouse: Warehouse) -> None:
    """Write each file's route to ``control/file_routes``, which surfaces unknown tables and ambiguous jobs."""
    warehouse.table("control", "file_routes").overwrite(
        route_files(get_landed_files(lines), catalog)
    )


def load_new_files(
    lines: DataFrame,
    jobs: Sequence[LoadJob],
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> LoadResult:
    """Load the jobs' files that no earlier run has committed. If there are none, nothing is parsed or written."""
    committed_files = get_committed_files_table(warehouse, "catalog")
    pending_df = get_pending_lines(_filter_job_lines(lines, jobs), committed_files)
    if pending_df is None:
        return LoadResult(create_dataframe(warehouse.spark, [], LOADED_KEYS))
    result = load_files(pending_df, jobs, warehouse, batch)
    committed_files.append(get_landed_files(pending_df).select(*FILE_KEY, "table_name"))
    return result


def load_files(
    lines: DataFrame,
    jobs: Sequence[LoadJob],
    warehouse: Warehouse,
    batch: Batch | None = None,
) -> LoadResult:
    """Upsert each loadable job's files into its target, keeping the most recently landed line per key.

    A key job's files are a full snapshot and overwrite its target. Invalid lines are quarantined. Each job is
    recorded in the batch, if given, and reports ``files``, ``rejected``, ``inserted`` and ``updated`` counts.
    """
    spark = warehouse.spark
    jobs_by_name = {job.name: job for job in jobs}
    settings = (
        {"table_name": job.name, "tgt_table": job.tgt_table, "keys": ",".join(job.keys)}
        for job in jobs
    )
    settings_df = create_dataframe(
        spark,
        settings,
        parse_schema("table_name string, tgt_table string, keys string"),
    )
    lines = _filter_job_lines(lines, jobs)
    files = materialize(
        get_file_headers(lines).join(
            settings_df.withColumn("keys", F.split("keys", ",")), "table_name"
        )
    )
    layouts_df = materialize(_get_job_layouts(files))
    deduped_df = materialize(
        _deduplicate_lines(_validate_lines(lines, files, layouts_df)),
        partition_by=["table_name"],
    )
    valid_df = deduped_df.filter(IS_VALID)
    totals_df = deduped_df.groupBy("table_name").agg(
        *named(rejected=f"count_if({IS_BAD})", won=f"count_if({IS_VALID})")
    )
    job_rows = read_configuration(
        layouts_df.join(totals_df, "table_name", "left").fillna(0), "jobs"
    )

    def load_table(
        name: str, columns: list[str], file_count: int, rejected: int, upserted: int
    ) -> tuple[str, dict[str, int]]:
        with batch.job(source="LANDING", target=name) if batch else nullcontext():
            inserted = _write_target(
                valid_df.filter(f"table_name = {literal(name)}"),
                columns,
                jobs_by_name[name],
                warehouse,
            )
        return name, {
            "files": file_count,
            "rejected": rejected,
            "inserted": inserted,
            "updated": upserted - inserted,
        }

    load_tasks = [partial(load_table, *row) for row in job_rows]
    *counts, _ = run_concurrently(
        spark, [*load_tasks, partial(quarantine_lines, deduped_df, warehouse)]
    )
    key_text_expr = "array_join(key_values, '|')"
    keys_df = valid_df.selectExpr(
        "table_name", "tgt_table", key_text_expr, "versions", "file_name", "line_no"
    )
    return LoadResult(keys_df.toDF(*LOADED_KEYS), dict(counts))


def _filter_job_lines(lines: DataFrame, jobs: Sequence[LoadJob]) -> DataFrame:
    return lines.filter(
        F.expr(parse_table_name("file_name")).isin(
            [job.name for job in jobs if job.can_load]
        )
    )


def _get_job_layouts(files: DataFrame) -> DataFrame:
    """Return each job's ``columns`` (keys first, then the other header columns) and its number of ``files``."""
    columns_df = files.selectExpr(
        "table_name",
        "posexplode(array_distinct(concat(keys, coalesce(header, array())))) AS (place, name)",
    )
    grouped_columns = columns_df.filter("name IS NOT NULL").groupBy(
        "table_name", "name"
    )
    return (
        grouped_columns.agg(*named(place="min(place)", files="count(*)"))
        .groupBy("table_name")
        .agg(
            *named(
                columns="sort_array(collect_list(struct(place, name))).name",
                files="max(files)",
            )
        )
    )


def _validate_lines(
    lines: DataFrame, files: DataFrame, layouts_df: DataFrame
) -> DataFrame:
    """Parse data lines, adding a ``verdict``, ``key_values``, and ``column_values`` in the job's column order."""
    position_cols = named(
        width="array_size(header)",
        key_places=header_positions_expr("keys"),
        places=header_positions_expr("columns"),
    )
    file_layouts_df = files.join(
        layouts_df.select("table_name", "columns"), "table_name"
    )
    file_lookup = Lookup(
        file_layouts_df.select("file_name", "table_name", "tgt_table", *position_cols),
        ["file_name"],
    )

    routed_df = file_lookup.join(
        lines.filter("line_no > 1"), "inner", spread_by=["line_no"]
    )
    value_cols = named(
        key_values="transform(key_places, place -> get(fields, place))",
        column_values="transform(places, place -> get(fields, place))",
    )
    verdict_expr = f"""CASE
        WHEN (array_size(fields) = width) IS NOT TRUE THEN '{BAD_SHAPE}'
        WHEN exists(key_values, value -> value IS NULL) THEN '{BAD_KEY}'
        WHEN key_values[0] = '{SENTINEL_KEY}' THEN '{SENTINEL}'
        ELSE '{VALID}'
    END"""
    parsed_df = compute_once(routed_df, "fields", parse_record("line"))
    return parsed_df.select("*", *value_cols).select("*", *named(verdict=verdict_expr))


def _deduplicate_lines(validated_df: DataFrame) -> DataFrame:
    """Keep the latest valid line per key and count its ``versions``. Invalid lines are not deduplicated."""
    position_expr = f"struct({identifier_list(LINE_PLACE)})"
    payload_expr = f"struct({identifier_list(LINE_PLACE)}, column_values, IF({IS_VALID}, NULL, line) AS line)"
    group_cols = ["table_name", "tgt_table", "verdict", "key_values"]
    return (
        validated_df.select(
            *group_cols,
            *named(
                place=position_expr,
                kept=payload_expr,
                bad_place=f"IF({IS_BAD}, {position_expr}, NULL)",
            ),
        )
        .groupBy(*group_cols, "bad_place")
        .agg(*named(versions="count(*)", kept="max_by(kept, place)"))
        .selectExpr(
            *group_cols, "versions", "kept.*", "CAST(NULL AS STRING) AS failing_column"
        )
    )


def _write_target(
    lines: DataFrame, columns: Sequence[str], job: LoadJob, warehouse: Warehouse
) -> int:
    """Write deduplicated lines to a job's target and return the number of inserted rows."""
    value_exprs = (f"get(column_values, {index})" for index in range(len(columns)))
    updates_df = lines.selectExpr(*value_exprs, *LINE_PLACE, "false").toDF(
        *_disambiguate_column_names(columns), *LINEAGE, "is_deleted"
    )
    target = job_target(warehouse, job)
    count_before = 0
    if target.exists() and not job.is_key_job:
        count_before = target.read().count()
        target.merge(
            updates_df,
            lambda combined_df: keep_latest(combined_df, target.group, LINEAGE),
        )
    else:
        target.overwrite(updates_df)
    return target.read().count() - count_before


def _disambiguate_column_names(names: Sequence[str]) -> list[str]:
    """Append underscores to resolve case-insensitive name collisions, including with the load's metadata columns."""
    used_names, unique_names = set(_OWN_COLUMNS), []
    for name in names:
        while name.lower() in used_names:
            name += "_"
        used_names.add(name.lower())
        unique_names.append(name)
    return unique_names


def load_all_landed_tables(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert every landed table into its target on the single or composite key configured in the catalog.

    Returns the keys loaded in this run, each with its version count and the file and line of its latest version.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    catalog = read_input(spark, data_dir, "job_catalog")
    lines = read_landed_lines(spark, data_dir)
    jobs = [job for job in get_load_jobs(catalog) if not job.is_key_job]
    tasks = [
        partial(load_new_files, lines, jobs, warehouse),
        partial(store_routes, lines, catalog, warehouse),
    ]
    return run_concurrently(spark, tasks)[0].keys
