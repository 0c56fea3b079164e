"""CSV staging jobs: write feeds to files, load them back and clean their nested fields."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from quayside.functions.python_literals import fill_missing_field, parse_contacts
from quayside.functions.sql_text import named, quoted
from quayside.operators.conform import conform_text
from quayside.schemas.columns import Columns
from quayside.schemas.crm import DEALS, FEED_KEY, TYPED_PERSONS
from quayside.session import run_concurrently
from quayside.sources.csv_files import (
    read_by_name,
    read_by_position,
    swap_in,
    write_staging,
)
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.table import Table
from quayside.sources.warehouse import Warehouse, read_current_table


def stage_files(
    df: DataFrame,
    warehouse: Warehouse,
    name: str,
    partition_by: Sequence[str] = (),
    gzip: bool = False,
) -> str:
    """Write ``df`` as the staging files for ``name``, archive the previous files and return the staging directory."""
    incoming_dir = warehouse.folder("incoming", uuid4().hex)
    staging_dir = warehouse.folder("staging", name)
    write_staging(df, incoming_dir, partition_by, gzip)
    swap_in(
        warehouse.spark, incoming_dir, staging_dir, warehouse.folder("archive", name)
    )
    return staging_dir


def stage_deals_csv(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the deals as CSV files partitioned by region and slice, in manifest column order, and read them back."""
    schema = dict.fromkeys(FEED_KEY, "string") | DEALS.manifest
    loaded_df = read_current_table(spark, data_dir, "wh_deals", warehouse_dir)
    deals_df = loaded_df.selectExpr(*map(quoted, schema))
    staging_dir = stage_files(
        deals_df, Warehouse(spark, warehouse_dir), "deals", partition_by=FEED_KEY
    )
    return read_by_name(spark, staging_dir, schema, partition_by=FEED_KEY)


def load_by_position(
    staging_dir: str, schema: Columns, key: str, target: Table, quarantine: Table
) -> None:
    """Append rows from staging files to a typed table, mapping fields to columns by position.

    A row with an unparsable field is quarantined in full, with the name of the failing column. A header
    mismatch fails the load without writing any rows. Rows whose ``key`` is already loaded are skipped.
    """
    typed_df = conform_text(
        read_by_position(target.spark, staging_dir, list(schema)), schema
    )
    valid_df = typed_df.filter("failing_column IS NULL").drop(
        "failing_column", "failing_text"
    )
    rejected_df = typed_df.filter("failing_column IS NOT NULL")
    run_concurrently(
        target.spark,
        [
            partial(target.append_missing, valid_df, [key]),
            partial(quarantine.append_missing, rejected_df, [key]),
        ],
    )


def positional_load(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Stage the person rows as gzipped files and load them by position into the typed persons table."""
    warehouse = Warehouse(spark, warehouse_dir)
    persons_df = read_input(spark, data_dir, "staged_persons")
    staging_dir = stage_files(persons_df, warehouse, "persons", gzip=True)
    target = warehouse.table("crm", "loaded_persons")
    load_by_position(
        staging_dir,
        TYPED_PERSONS,
        "staged_row_id",
        target,
        warehouse.table("quarantine", "loaded_persons"),
    )
    return target.read()


def nested_default(spark: SparkSession, data_dir: str) -> DataFrame:
    """Default ``file_size`` to 0 in each staged picture dictionary where it is None or missing."""
    pictures_df = read_input(spark, data_dir, "staged_persons").select(
        "staged_row_id",
        "picture_id",
        fill_missing_field("picture_id", "file_size", 0).alias("filled"),
    )
    return pictures_df.select(
        "staged_row_id",
        *named(
            picture_id="coalesce(filled.patched_text, picture_id)",
            patched="filled.patched_text IS NOT NULL",
            file_size="filled.value",
        ),
    )


def retype_nested_text(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Parse the staged email and phone strings into one typed row per contact.

    Parse failure counts per contact type are written to ``control/contact_parse_counts``.
    """
    persons_df = read_input(spark, data_dir, "staged_persons")
    raw_contacts_df = persons_df.unpivot(
        "staged_row_id", ["email", "phone"], "kind", "text"
    ).filter("text IS NOT NULL")
    parsed_df = materialize(
        raw_contacts_df.select(
            "staged_row_id", "kind", parse_contacts("text").alias("parsed")
        )
    )

    counts_df = parsed_df.groupBy("kind").agg(
        *named(texts="count(*)", unparsable_texts="count_if(parsed.unparsable)")
    )
    Warehouse(spark, warehouse_dir).table("control", "contact_parse_counts").overwrite(
        counts_df
    )
    return parsed_df.selectExpr("staged_row_id", "kind", "inline(parsed.contacts)")
