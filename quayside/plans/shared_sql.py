"""DuckDB SQL fragments shared by the ``*_sql`` modules. They reimplement the job logic independently of Spark."""

from __future__ import annotations

from collections.abc import Iterable

from quayside.schemas.crm import Entity
from quayside.schemas.erp import SourceTable

WINDOW_END = "TIMESTAMP '2024-03-10'"
NOW = "TIMESTAMP '2024-03-10 00:15:00'"

_FORMATS = {
    "yyyy-MM-dd HH:mm:ss": "%Y-%m-%d %H:%M:%S",
    "MM-dd-yyyy HH:mm:ss": "%m-%d-%Y %H:%M:%S",
    "MM-dd-yyyy HH-mm-ss": "%m-%d-%Y %H-%M-%S",
    "yyyy-MM-dd": "%Y-%m-%d",
}


def format_timestamp_sql(timestamp_expr: str, time_format: str) -> str:
    return f"strftime({timestamp_expr}, '{_FORMATS[time_format]}')"


def cast_text_sql(
    text: str, sql_type: str, time_format: str = "yyyy-MM-dd HH:mm:ss"
) -> str:
    """Build SQL that casts text to ``sql_type``, or null if invalid. Timestamps must round-trip to the same text."""
    if sql_type in ("bigint", "int"):
        return (
            rf"TRY_CAST(regexp_extract({text}, '^(-?[0-9]+)(\.0)?$', 1) AS {sql_type})"
        )
    if sql_type.startswith("decimal"):
        return (
            rf"TRY_CAST(regexp_extract({text}, '^-?[0-9]+(\.[0-9]+)?$') AS {sql_type})"
        )
    if sql_type == "boolean":
        return f"CASE WHEN {text} IN ('True', 'False') THEN {text} = 'True' END"
    if sql_type == "date":
        return f"CAST({cast_text_sql(text, 'timestamp_ntz', 'yyyy-MM-dd')} AS DATE)"
    if sql_type == "timestamp_ntz":
        parsed = f"try_strptime({text}, '{_FORMATS[time_format]}')"
        return f"CASE WHEN {format_timestamp_sql(parsed, time_format)} = {text} AND year({parsed}) > 0 THEN {parsed} END"
    return text


def json_field_sql(record: str, path: str, sql_type: str) -> str:
    text = f"json_extract_string({record}, '$.{path}')"
    if sql_type == "boolean":
        return f"CASE WHEN json_type({record}, '$.{path}') = 'BOOLEAN' THEN {text} = 'true' END"
    return cast_text_sql(text, sql_type)


def normalize_json_sql(value: str) -> str:
    """Build SQL that normalizes JSON by sorting keys and stripping the trailing ``.0`` from whole numbers."""
    return rf"regexp_replace(json_normalize({value}), '([:,\[]-?[0-9]+)\.0([,}}\]])', '\1\2', 'g')"


def record_fields_sql(
    entity: Entity, field_names: Iterable[str] | None = None, **overrides: str
) -> str:
    """Build the select list that extracts manifest fields from the JSON column ``record``."""

    def field_expr(name: str) -> str:
        value = f"json_extract(record, '$.{name}')"
        sql_type = entity.manifest[name]
        if name in entity.links:
            nested_id = json_field_sql("record", f"{name}.value", sql_type)
            scalar_id = json_field_sql("record", name, sql_type)
            return f"CASE WHEN json_type({value}) = 'OBJECT' THEN {nested_id} ELSE {scalar_id} END"
        if name in entity.json_fields:
            return f"nullif({normalize_json_sql(value)}, 'null')"
        if name in entity.encoded_fields:
            return f"coalesce({normalize_json_sql(value)}, 'null')"
        return json_field_sql("record", name, sql_type)

    return ", ".join(
        f'{overrides.get(name) or field_expr(name)} AS "{name}"'
        for name in field_names or entity.manifest
    )


PAGES_CTE = f"""
landed_pages AS (
    SELECT *, coalesce(json_type(doc, '$.data') = 'ARRAY', false) AS has_data,
           coalesce(json_type(doc, '$.data') = 'NULL' AND start_offset = 0, false) AS is_empty
    FROM (SELECT *, CASE WHEN json_valid(body) THEN body END AS doc FROM crm_pages)
), page_items AS (
    SELECT *, {json_field_sql("record", "id", "bigint")} AS record_id,
           {json_field_sql("record", "update_time", "timestamp_ntz")} AS record_time
    FROM (
        SELECT page_id, pull_id, entity, region, slice, unnest(items) AS record,
               CAST(generate_subscripts(items, 1) - 1 AS INTEGER) AS position
        FROM (SELECT *, json_extract(doc, '$.data[*]') AS items FROM landed_pages WHERE has_data)
    )
), page_records AS (
    SELECT * FROM page_items WHERE json_type(record) = 'OBJECT'
), pull_records AS (
    SELECT * FROM page_records r
    WHERE NOT EXISTS (FROM landed_pages p WHERE p.pull_id = r.pull_id AND p.entity = r.entity AND NOT has_data)
)"""


def latest_record_sql(partition_keys: str) -> str:
    return f"""record_id IS NOT NULL QUALIFY 1 = row_number() OVER (
        PARTITION BY {partition_keys}, record_id ORDER BY record_time DESC NULLS LAST, page_id DESC, position DESC
    )"""


def is_feed_enabled_sql(feed_alias: str) -> str:
    return f"""EXISTS (
        FROM feed_switches s WHERE s.entity = {feed_alias}.entity AND s.disabled = 0 AND (
            {feed_alias}.region = 'US' AND region_code IN (1, 3) OR {feed_alias}.region = 'CANADA' AND region_code IN (2, 3)
        )
    )"""


CURRENT_DEALS_CTE = """
current_deals AS (
    SELECT * FROM wh_deals WHERE id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY region, id ORDER BY update_time DESC NULLS LAST, load_row_id DESC)
)"""

_CSV_FIELD_PATTERN = '"(?:[^"]|"")*"|[^",]*'


def split_lines(lines_relation: str) -> str:
    """Build a CTE that splits landed CSV lines into fields and derives the table name from the file name."""
    return rf"""split_lines AS (
    SELECT *, nullif(regexp_extract(file_name, '(?s)^(.+)_UCM\w+\.csv$', 1), '') AS table_name,
           CASE WHEN regexp_full_match(line || ',', '(?:(?:{_CSV_FIELD_PATTERN}),)+') THEN list_transform(
               regexp_extract_all(line || ',', '({_CSV_FIELD_PATTERN}),', 1),
               lambda f: nullif(CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
           ) END AS fields
    FROM {lines_relation}
)"""


LINES_CTE = split_lines("landed_lines")


def typed_lines_cte(table: SourceTable, cte_name: str) -> str:
    """Build a CTE that casts a table's landed lines, skipping the header, and adds a validation ``verdict``."""
    columns = list(enumerate(table.columns.items(), 1))
    cast_exprs = ", ".join(
        f'{cast_text_sql(f"fields[{n}]", sql_type, table.time_layout)} AS "{col}"'
        for n, (col, sql_type) in columns
    )
    has_cast_error = " OR ".join(
        f'fields[{n}] IS NOT NULL AND "{col}" IS NULL' for n, (col, _) in columns
    )
    return f"""{cte_name} AS (
        SELECT *, CASE WHEN coalesce(len(fields), 0) <> {len(columns)} THEN 'bad_shape'
                       WHEN {table.key} IS NULL THEN 'bad_key' WHEN {table.key} = -1 THEN 'sentinel'
                       WHEN {has_cast_error} THEN 'bad_value' ELSE 'valid' END AS verdict
        FROM (SELECT *, {cast_exprs} FROM split_lines WHERE table_name = '{table.name}' AND line_no > 1)
    )"""


def column_list_sql(table: SourceTable) -> str:
    return ", ".join(f'"{name}"' for name in table.columns)


def chunk_size(job_name: str) -> str:
    min_size_query = f"SELECT min(tbl_max_records) FROM job_catalog c WHERE c.job_name = {job_name} AND tbl_max_records > 0"
    return f"coalesce(({min_size_query}), 100000)"


SOURCE_JOBS_CTE = "source_jobs AS (SELECT DISTINCT * FROM job_catalog WHERE batch_name = 'DWH_LOAD' AND depth = 0)"


def _setting_sql(name: str, sql_type: str) -> str:
    return (
        cast_text_sql(
            f"max(CASE WHEN parameter_name = '{name.upper()}' THEN value END)", sql_type
        )
        + f" AS {name}"
    )


SETTINGS_CTE = f"""
settings AS (
    SELECT flow,
           CASE WHEN max(CASE WHEN parameter_name = 'LOAD_TYPE' THEN value END) = 'FULL' THEN 'FULL' ELSE 'INCR' END
               AS load_type,
           {_setting_sql("src_extract_start_date", "timestamp_ntz")}, {_setting_sql("prune_days", "int")},
           {_setting_sql("no_of_rows", "bigint")}, {_setting_sql("no_of_files", "int")}, {_setting_sql("source_app_id", "bigint")}
    FROM batch_parameters GROUP BY flow
)"""

BULK_ROWS = "coalesce((SELECT no_of_rows FROM settings WHERE flow = 'MAIN_INCR' AND no_of_rows > 0), 100000)"


def in_window_sql(flow: str) -> str:
    start_query = f"SELECT date_trunc('day', src_extract_start_date) FROM settings WHERE flow = '{flow}'"
    return f"last_update_date BETWEEN ({start_query}) AND {WINDOW_END}"


BATCHES_CTE = """
batches AS (
    SELECT * FROM run_ledger WHERE job_id IS NULL AND batch_id IS NOT NULL
    QUALIFY 1 = row_number() OVER (PARTITION BY flow, batch_name, batch_id ORDER BY event_seq DESC)
), extracted AS (
    SELECT flow, max(src_extr_end_date) AS extracted_to FROM batches
    WHERE batch_name = 'EXTRACT' AND status = 'COMPLETED' GROUP BY flow
)"""

ERROR_LINES_CTE = r"""
log_lines AS (
    SELECT attempt_id, unnest(lines) AS line, CAST(generate_subscripts(lines, 1) AS INTEGER) AS line_no
    FROM (
        SELECT attempt_id, regexp_split_to_array(regexp_replace(content, '(\r\n|\n|\r)$', ''), '\r\n|\n|\r') AS lines
        FROM task_logs
    )
), error_lines AS (
    SELECT attempt_id, line_no, line, lead(line) OVER log AS next_line, lead(line, 2) OVER log AS second_next_line
    FROM log_lines WINDOW log AS (PARTITION BY attempt_id ORDER BY line_no) QUALIFY contains(line, 'ERROR')
), error_summaries AS (
    SELECT attempt_id, CAST(count(line) AS INTEGER) AS error_blocks, replace(replace('[' || coalesce(
        string_agg('[' || concat_ws(', ', line, next_line, second_next_line) || ']', ', ' ORDER BY line_no)
            FILTER (WHERE line IS NOT NULL), '') || ']', '''', ''), ':,', '.') AS error_summary
    FROM task_logs LEFT JOIN error_lines USING (attempt_id) WHERE content IS NOT NULL GROUP BY attempt_id
)"""
