"""Schemas for the control tables that hold run configuration and history."""

from quayside.schemas.columns import parse_schema

EXTRACT, LOAD = "EXTRACT", "LOAD"
RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
FULL, INCR = "FULL", "INCR"

JOB_CATALOG = parse_schema("""
    job_name string, batch_name string, depth int, tbl_max_records bigint, tgt_table string,
    stg_table string, merge_condition string
""")

BATCH_PARAMETERS = parse_schema("flow string, parameter_name string, value string")

RUN_LEDGER = parse_schema("""
    event_seq bigint, event_time timestamp_ntz, flow string, batch_name string, batch_id bigint,
    job_id bigint, status string, start_date timestamp_ntz, end_date timestamp_ntz, load_type string,
    src_extr_start_date timestamp_ntz, src_extr_end_date timestamp_ntz, prune_days int,
    source_app_id bigint, job_source string, job_target string, job_type string
""")

TASK_LOGS = parse_schema("""
    attempt_id bigint, flow string, batch_name string, task_id string, execution_date timestamp_ntz,
    state string, log_path string, modified_at timestamp_ntz, content string
""")

ROW_COUNTS = parse_schema(
    "flow string, table_name string, window_start timestamp_ntz, row_count bigint"
)

LOADED_WINDOWS = parse_schema(
    "flow string, table_name string, window_start timestamp_ntz, window_end timestamp_ntz"
)

ERRORS = parse_schema("""
    flow string, batch_name string, attempt_id bigint, task_id string, error_summary string, batch_id bigint,
    running_job_id bigint, job_id bigint, last_event_seq bigint
""")
