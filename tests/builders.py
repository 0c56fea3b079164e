"""Builders for test input rows. All data is synthetic."""

from __future__ import annotations

import itertools
import json
from collections.abc import Iterable
from datetime import datetime

from quayside.schemas.erp import AGING_LINES, SourceTable

at = datetime.fromisoformat

# Strings that often get corrupted in a CSV round trip.
EDGE_CASE_STRINGS = (
    "plain",
    "",
    " padded\t",
    " ",
    'say "hi", twice',
    '"',
    '""',
    "back\\slash\\",
    'escaped \\" quote',
    "two\nlines",
    "windows\r\nlines",
    "carriage\rreturn",
    "ends in return\r",
    "\n",
    "#not a comment",
    "null",
    "\\N",
    "nul\x00byte",
    "\ufeffzero width, é, e\u0301 and 🚢",
    "${spark.app.name}",
    "long " * 5000,
)


def generate_all_strings(tokens: Iterable[str], max_tokens: int) -> list[str]:
    """Return every concatenation of up to ``max_tokens`` tokens, allowing repeats."""
    return [
        "".join(parts)
        for size in range(max_tokens + 1)
        for parts in itertools.product(tokens, repeat=size)
    ]


def body(records: object, next_start: object = None) -> str:
    """Build an API response body. Setting ``next_start`` indicates that more pages follow."""
    pagination = {
        "more_items_in_collection": next_start is not None,
        "next_start": next_start,
    }
    return json.dumps({"data": records, "additional_data": {"pagination": pagination}})


def page(
    page_id: int,
    content: str | list | None,
    feed: str = "DEALS/US/HIST",
    pull: int = 0,
    offset: int = 0,
) -> dict:
    """Build a landed page from a raw response body or a list of records. The pull ID defaults to ``page_id``."""
    entity, region, slice_name = feed.split("/", 2)
    return {
        "page_id": page_id,
        "pull_id": pull or page_id,
        "entity": entity,
        "region": region,
        "slice": slice_name,
        "start_offset": offset,
        "fetched_at": at("2024-03-09"),
        "body": content if isinstance(content, str) else body(content),
    }


def make_feed_switch(
    number: int,
    entity: str | None,
    region_code: int | None = 3,
    disabled: int | None = 0,
    **fields,
) -> dict:
    return {
        "switch_no": number,
        "disabled": disabled,
        "entity": entity,
        "region_code": region_code,
        **fields,
    }


def make_deal(
    row_id: int,
    deal_id: int | None,
    updated_at: str | None = None,
    feed: str = "US/HIST",
    **fields,
) -> dict:
    """Build a row of the loaded deals table."""
    region, slice_name = feed.split("/", 1)
    row = {
        "load_row_id": row_id,
        "region": region,
        "slice": slice_name,
        "loaded_at": at("2024-03-01"),
    }
    return row | {"id": deal_id, "update_time": updated_at and at(updated_at), **fields}


def aging(key: int, updated_at: str | None, **fields) -> dict:
    """Build a row of the aging table or its copy."""
    return {
        AGING_LINES.key: key,
        "last_update_date": updated_at and at(updated_at),
        **fields,
    }


def header(table: SourceTable) -> str:
    return ",".join(table.columns).upper()


def make_extract_line(
    key: object, updated_at: str = "", table: SourceTable = AGING_LINES, **fields: str
) -> str:
    """Build a CSV line for an extract file, without quoting or escaping the fields."""
    fields |= {table.key: str(key), "last_update_date": updated_at}
    return ",".join(fields.get(name, "") for name in table.columns)


def make_landed_rows(
    file_name: str, modified_at: str, lines: Iterable[str]
) -> list[tuple]:
    """Build the rows of one landed file. The first line is the header."""
    return [
        (file_name, line_no, at(modified_at), line)
        for line_no, line in enumerate(lines, 1)
    ]


def make_aging_file(
    token: object, modified_at: str, lines: Iterable[str]
) -> list[tuple]:
    """Build a complete aging extract: header, data lines and sentinel row."""
    return make_landed_rows(
        f"{AGING_LINES.name}_UCM{token}.csv",
        modified_at,
        [header(AGING_LINES), *lines, make_extract_line(-1)],
    )


def job(name: str, *keys: str, size: int | None = None, **fields) -> dict:
    """Build a catalog row for an active source job."""
    condition = " AND ".join(f"TGT.{key} = SRC.{key}" for key in keys)
    row = {
        "job_name": name,
        "batch_name": "DWH_LOAD",
        "depth": 0,
        "tbl_max_records": size,
    }
    return row | {
        "tgt_table": f"ODS.{name}",
        "merge_condition": condition or None,
        **fields,
    }


def parameters(flow: str, **values: str | None) -> list[tuple]:
    return [(flow, name, value) for name, value in values.items()]


def make_ledger_event(
    seq: int,
    run_key: str,
    status: str,
    start: str = "2024-03-01",
    window: tuple = (None, None),
    **fields,
) -> dict:
    """Build a ledger event. ``run_key`` is ``flow/batch_name/batch_id[/job_id]``; empty IDs become null."""
    flow, batch_name, batch_id, job_id = (*run_key.split("/"), "")[:4]
    return {
        "event_seq": seq,
        "event_time": at(start),
        "flow": flow,
        "batch_name": batch_name,
        "batch_id": int(batch_id) if batch_id else None,
        "job_id": int(job_id) if job_id else None,
        "status": status,
        "start_date": at(start),
        "src_extr_start_date": window[0] and at(window[0]),
        "src_extr_end_date": window[1] and at(window[1]),
        **fields,
    }


def make_task_attempt(
    number: int,
    content: str | None,
    task_key: str = "MAIN_INCR/LOAD/T",
    state: str | None = "failed",
    **fields,
):
    """Build a task attempt row with its log content."""
    flow, batch_name, task_id = task_key.split("/")
    row = {
        "attempt_id": number,
        "flow": flow,
        "batch_name": batch_name,
        "task_id": task_id,
        "state": state,
    }
    return row | {
        "execution_date": at("2024-03-01"),
        "log_path": f"{number}.log",
        "content": content,
        **fields,
    }


def make_posting(
    row_id: int, worker: int | None, start: str | None, end: str | None, **fields
) -> dict:
    """Build a posting step. By default, each row is a separate single-step posting."""
    row = {
        "load_row_id": row_id,
        "loaded_at": at("2024-03-01"),
        "posting_id": row_id,
        "sequence_no": 1,
    }
    dates = {
        "start_date": start and at(start).date(),
        "end_date": end and at(end).date(),
    }
    return row | dates | {"worker_id": worker, "department": "Sales", **fields}


def pieces(file_name: str, text: str, size: int) -> list[tuple]:
    """Build the rows of an incoming file, split into chunks of ``size`` characters."""
    starts = range(0, max(len(text), 1), size)
    return [
        (file_name, chunk_no, at("2024-03-10"), text[start : start + size])
        for chunk_no, start in enumerate(starts, 1)
    ]
