"""Parse and validate landed API response pages and extract their records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.json_values import (
    as_json,
    stringify_nested_objects,
    escape_lossy_numbers,
    is_object,
    get_json_field,
    members,
    nested_object_keys,
    read_json,
)
from quayside.functions.sql_text import literal_list, named
from quayside.operators.conform import compute_once
from quayside.schemas.crm import ENTITIES, IDENTITY
from quayside.sources.inputs import read_input
from quayside.sources.scratch import materialize
from quayside.sources.small import create_dataframe
from quayside.sources.warehouse import Warehouse

# A page is OK if it has a data array, and EMPTY if it is a feed's first page and its data is null.
# All other states are invalid: NOT_JSON, NO_DATA (an error response) or DATA_LOST (null data on a later page).
OK, EMPTY = "OK", "EMPTY"
IS_INVALID_PAGE = f"page_state NOT IN ('{OK}', '{EMPTY}')"

# Deduplication order: keep the latest update, breaking ties by the most recently received record.
VERSION_ORDER = ("update_time", "page_id", "position")

PAGINATION_COLUMNS = ("start_offset", "goes_on", "next_start")

_PAGE_METADATA_COLUMNS = (
    "page_id",
    "pull_id",
    "entity",
    "region",
    "slice",
    "status_filter",
    "page_state",
)


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the landed API response pages."""
    return read_input(spark, data_dir, "crm_pages")


def parse_pages(pages_df: DataFrame) -> DataFrame:
    """Add ``records`` (the data array, if any), ``page_state``, ``goes_on`` (has more pages) and ``next_start``.

    For duplicate JSON keys, the last value is used. The parser only accepts them through a session setting, so
    this enables ``spark.sql.variant.allowDuplicateKeys`` on the DataFrame's session.
    """
    pages_df.sparkSession.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    # The parser stops after the first JSON value, so wrap the body in an array to detect trailing text.
    wrapped_df = compute_once(
        pages_df,
        "_framed",
        f"try_parse_json(concat('[', {escape_lossy_numbers('body')}, ',null]'))",
    )
    is_json = "is_variant_null(variant_get(_framed, '$[1]')) AND variant_get(_framed, '$[2]') IS NULL"
    records_expr = (
        f"IF({is_json}, try_variant_get(_framed, '$[0].data', 'array<variant>'), NULL)"
    )
    state_expr = f"""CASE
        WHEN records IS NOT NULL THEN '{OK}'
        WHEN NOT ({is_json}) THEN 'NOT_JSON'
        WHEN NOT is_variant_null(variant_get(_framed, '$[0].data')) THEN 'NO_DATA'
        WHEN start_offset = 0 THEN '{EMPTY}'
        ELSE 'DATA_LOST'
    END"""
    metadata_cols = named(
        _links="variant_get(_framed, '$[0].additional_data.pagination')",
        page_state=state_expr,
    )
    has_more = read_json(
        get_json_field("_links", "more_items_in_collection"), "boolean"
    )
    pagination_cols = named(
        goes_on=f"records IS NOT NULL AND {has_more} IS TRUE",
        next_start=read_json(get_json_field("_links", "next_start"), "bigint"),
    )
    parsed_df = compute_once(wrapped_df, "records", records_expr).select(
        "*", *metadata_cols
    )
    return parsed_df.select("*", *pagination_cols).drop("_framed", "_links")


def explode_page_records(pages_df: DataFrame, keep_pages: bool = False) -> DataFrame:
    """Explode each page's data array into one row per element, with page metadata, ``position`` and ``record``.

    With ``keep_pages``, a page with no elements still produces one row with a null position and record.
    If that page is invalid, ``broken_body`` holds its response body.
    """
    page_cols = [*_PAGE_METADATA_COLUMNS, *PAGINATION_COLUMNS]
    parsed_df = parse_pages(pages_df).select(
        *page_cols, "records", *named(broken_body=f"IF({IS_INVALID_PAGE}, body, NULL)")
    )
    explode_func = "posexplode_outer" if keep_pages else "posexplode"
    return parsed_df.selectExpr(
        *page_cols, "broken_body", f"{explode_func}(records) AS (position, record)"
    )


def page_records(pages_df: DataFrame) -> DataFrame:
    """Return the rows of ``explode_page_records`` whose record is a JSON object."""
    return explode_page_records(pages_df).filter(is_object("record"))


def add_identity_columns(records_df: DataFrame) -> DataFrame:
    """Add each record's ``id`` and ``update_time``, using null for missing or unparsable values."""
    fields = {
        name: read_json(get_json_field("record", name), sql_type)
        for name, sql_type in IDENTITY.items()
    }
    return records_df.select("*", *named(**fields))


def page_explode(
    spark: SparkSession, data_dir: str, *, warehouse_dir: str | None = None
) -> DataFrame:
    """Explode landed responses into one row per record, with its feed, page and position.

    Error responses and malformed JSON produce no rows and are stored in full in ``quarantine/crm_pages``.
    """
    exploded_df = add_identity_columns(
        explode_page_records(read_pages(spark, data_dir), keep_pages=True)
    )
    serialized_df = materialize(
        exploded_df.withColumn("record", F.expr(as_json("record")))
    )
    invalid_pages_df = serialized_df.filter(IS_INVALID_PAGE).selectExpr(
        *_PAGE_METADATA_COLUMNS, "broken_body AS body"
    )
    Warehouse(spark, warehouse_dir).table("quarantine", "crm_pages").append_missing(
        invalid_pages_df, ["page_id"]
    )
    records_df = serialized_df.filter("position IS NOT NULL")
    return records_df.select(
        "page_id",
        "position",
        "entity",
        "region",
        "slice",
        "id",
        "update_time",
        "record",
    )


def json_encode_structs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten records for staging by serializing each object-valued field to a JSON string."""
    records_df = page_records(read_pages(spark, data_dir)).select(
        "*", *named(members=members("record"))
    )
    return records_df.select(
        "page_id",
        "position",
        "entity",
        *named(
            encoded_fields=f"array_join({nested_object_keys('members')}, ',')",
            record=as_json(stringify_nested_objects("members")),
        ),
    )


def manifest_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report schema drift by counting populated, null and missing values per entity and field.

    The sync drops fields that are not in the manifest. Manifest fields that are mostly missing
    have probably been renamed in the CRM.
    """
    records_df = page_records(
        read_pages(spark, data_dir).filter(f"entity IN ({literal_list(ENTITIES)})")
    )

    # Append a null field to every record to compute the per-entity totals in the same pass.
    field_struct_expr = (
        "named_struct('field', entry.key, 'is_null', is_variant_null(entry.value))"
    )
    present_fields_expr = (
        f"transform(map_entries({members('record')}), entry -> {field_struct_expr})"
    )
    counts_df = materialize(
        records_df.selectExpr(
            "entity", f"inline(array_append({present_fields_expr}, NULL))"
        )
        .groupBy("entity", "field")
        .agg(*named(present="count(*)", nulls="count_if(is_null)"))
    )
    totals_df = counts_df.filter("field IS NULL").selectExpr(
        "entity", "present AS total"
    )
    manifests = [
        {"entity": name, "fields": ",".join(entity.manifest)}
        for name, entity in ENTITIES.items()
    ]
    expected_fields_df = create_dataframe(
        spark, manifests, {"entity": "string", "fields": "string"}
    ).selectExpr("entity", "explode(split(fields, ',')) AS field", "true AS expected")

    fields_df = counts_df.filter("field IS NOT NULL").join(
        expected_fields_df, ["entity", "field"], "full"
    )
    return fields_df.join(totals_df, "entity").select(
        "entity",
        "field",
        *named(
            in_manifest="expected IS NOT NULL",
            filled_records="coalesce(present - nulls, 0)",
            null_records="coalesce(nulls, 0)",
            missing_records="total - coalesce(present, 0)",
        ),
    )
