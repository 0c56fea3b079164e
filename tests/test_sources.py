import io
import json
import os
import random
import re
from functools import reduce
from urllib.error import HTTPError
from urllib.parse import parse_qs, urlsplit

import pytest
from pyspark.sql import DataFrame

from quayside.operators.records import pieces_to_line_blocks, line_blocks_to_records
from quayside.plans.erp.load import get_target_table
from quayside.schemas.columns import parse_schema
from quayside.schemas.erp import RAW_FILES
from quayside.sources import csv_files
from quayside.sources.folders import attach_logs, read_landed_files
from quayside.sources.rest import HttpPageSource, Pull, fetch_pages
from tests.builders import (
    EDGE_CASE_STRINGS,
    generate_all_strings,
    at,
    body,
    parameters,
    pieces,
)
from tests.support import make_df, collect_sorted_rows

NOW = at("2024-03-10 00:15")

# Dummy token for tests, not a real credential.
SECRET = "made-up-token-123"


@pytest.mark.parametrize("gzip", [False, True])
def test_staging_files_round_trip_strings_by_name_and_by_position(
    spark, tmp_path, gzip
):
    path = str(tmp_path / "staged")
    texts = [
        *EDGE_CASE_STRINGS,
        *generate_all_strings('a,"\n\r \t\\#\x00\x1a\ufeff\uffff\u2028', 4),
    ]
    rows = [(text, n, text) for n, text in enumerate(texts)]
    csv_files.write_staging(
        make_df(spark, "first string, n int, last string", rows), path, gzip=gzip
    )
    expected = [(n, text or None, text or None) for text, n, _ in rows]
    assert (
        collect_sorted_rows(
            csv_files.read_by_name(
                spark, path, parse_schema("n int, last string, first string")
            )
        )
        == expected
    )
    by_position_df = csv_files.read_by_position(spark, path, ["first", "n", "last"])
    assert (
        collect_sorted_rows(by_position_df, "CAST(n AS INT)", "first", "last")
        == expected
    )


def test_empty_dataframe_is_staged_as_header_only_file(spark, tmp_path):
    csv_files.write_staging(
        make_df(spark, "region string, id int, name string", []),
        str(tmp_path / "s"),
        ["region"],
    )
    assert [file.read_text() for file in tmp_path.rglob("*.csv")] == ["id,name\n"]


def test_files_with_mismatched_header_are_rejected(spark, tmp_path):
    (tmp_path / "right.csv").write_text("id,name\n1,a\n")
    (tmp_path / "wrong.csv").write_text("name,id\nb,2\n")
    with pytest.raises(Exception, match="wrong.csv"):
        csv_files.read_by_position(spark, str(tmp_path), ["id", "name"]).collect()
    with pytest.raises(ValueError, match="lack the columns title"):
        csv_files.read_by_name(
            spark, str(tmp_path), parse_schema("id int, title string")
        )


@pytest.mark.parametrize("block_bytes", [2**27, 64], ids=["whole files", "split files"])
def test_read_landed_files_returns_one_row_per_record(
    spark, request, tmp_path, block_bytes
):
    # The stray and unclosed quotes are deliberately malformed test data.
    records = [
        "ID,TEXT",
        '1,"a\nb"',
        "",
        '2,stray"quote',
        '3,"x,""\n\n"",","\n"',
        '4,"\r\n",z',
        '5,"a,\n,"',
    ] * 4
    records += [
        '6,"never closed',
        *(f"{number},good" for number in range(100)),
        '7,"quoted"',
        '8,"cut',
        "short",
    ]
    (tmp_path / "sub").mkdir()
    (tmp_path / "sub" / "T a+b_UCM1.csv").write_bytes("\n".join(records).encode())
    (tmp_path / "T_UCM2.csv").write_bytes(b"ID\r\n7\r\n")
    if block_bytes == 64:
        request.getfixturevalue("as_if_large")
    request.addfinalizer(lambda: spark.conf.unset("spark.sql.files.maxPartitionBytes"))
    spark.conf.set("spark.sql.files.maxPartitionBytes", block_bytes)

    assert collect_sorted_rows(
        read_landed_files(spark, str(tmp_path)), "file_name", "line_no", "line"
    ) == [
        *(
            ("T a+b_UCM1.csv", line_no, record)
            for line_no, record in enumerate(records, 1)
        ),
        ("T_UCM2.csv", 1, "ID"),
        ("T_UCM2.csv", 2, "7"),
    ]


def test_landed_records_preserve_all_short_quoted_fields(spark, tmp_path):
    fields = [
        '"' + text.replace('"', '""') + '"'
        for text in generate_all_strings('a,"\n\r', 5)
    ]
    records = [f"{first},x,{second}" for first, second in zip(fields, reversed(fields))]
    (tmp_path / "T_UCM1.csv").write_bytes(
        "".join(f"{record}\r\n" for record in records).encode()
    )
    assert collect_sorted_rows(
        read_landed_files(spark, str(tmp_path)), "line_no", "line"
    ) == list(enumerate(records, 1))


def records_by_hand(text: str) -> list[str]:
    """Split text by repeatedly taking the fewest leading lines that form a valid CSV record, or one line if none do."""
    field_pattern, lines, records = (
        r'(?:"(?:[^"]|"")*"|[^",\n]*)',
        re.findall(r"[^\n]*\n|[^\n]+", text),
        [],
    )
    while lines:
        candidates = [
            re.sub(r"\r?\n\Z", "", "".join(lines[:size]))
            for size in range(1, len(lines) + 1)
        ]
        end_index = next(
            (
                index
                for index, candidate in enumerate(candidates)
                if re.fullmatch(f"{field_pattern}(?:,{field_pattern})*", candidate)
            ),
            0,
        )
        records.append(candidates[end_index])
        lines = lines[end_index + 1 :]
    return records


def test_records_from_file_pieces_match_reference_parser(spark):
    rng = random.Random(7)
    texts = generate_all_strings('a,"\n\r', 5) + [
        "".join(rng.choices('a,""\n\n', k=500)) for _ in range(20)
    ]
    texts += [
        "h\n" * prefix_lines + '"' + "long\r\n" * 130 + '"\nlast'
        for prefix_lines in (61, 62, 63, 64)
    ]
    file_pieces = [
        piece
        for file_id, text in enumerate(texts)
        for piece in pieces(str(file_id), text, rng.randint(1, 9))
    ]
    records_df = line_blocks_to_records(
        pieces_to_line_blocks(make_df(spark, RAW_FILES, file_pieces))
    )
    assert collect_sorted_rows(records_df, "int(file_name)", "line_no", "line") == [
        (file_id, *record)
        for file_id, text in enumerate(texts)
        for record in enumerate(records_by_hand(text), 1)
    ]


@pytest.mark.usefixtures("as_if_large")
def test_quote_state_is_tracked_across_multiline_pieces_and_partitions(spark):
    rng = random.Random(11)
    # The stray and unclosed quotes are deliberately malformed test data.
    alphabets = 'é,""\n\n\r', 'a😀,"' + "\n" * 12, ['"\n', '","\n', ',"\r\n', "a\n"]
    texts = [
        "".join(rng.choices(alphabet, k=200))
        for alphabet in alphabets
        for _ in range(20)
    ]
    texts += [
        'h\n"' + "long\n" * 150 + suffix for suffix in ('"', '"\r', 'x"x\n"a\nb"\n', "")
    ]
    file_pieces = [
        piece
        for file_id, text in enumerate(texts)
        for size in (7, 30, 90)
        for piece in pieces(
            f"{file_id:02} {size:02}", "\ufeff" * (file_id % 2) + text, size
        )
    ]
    rng.shuffle(file_pieces)
    records_df = line_blocks_to_records(
        pieces_to_line_blocks(make_df(spark, RAW_FILES, file_pieces))
    )
    assert collect_sorted_rows(records_df, "file_name", "line_no", "line") == [
        (f"{file_id:02} {size:02}", *record)
        for file_id, expected in enumerate(map(records_by_hand, texts))
        for size in (7, 30, 90)
        for record in enumerate(expected, 1)
    ]


def test_landed_records_preserve_bytes_in_any_encoding(spark, tmp_path):
    # The invalid UTF-8 bytes are deliberately malformed test data.
    records = [
        b"ID,TEXT",
        '1,"Å\n😀\u2028"'.encode(),
        b'2,"caf\xe9\n\xff\x85"',
        b"3,\xf0",
    ]
    (tmp_path / "T_UCM1.csv").write_bytes(b"\n".join(records))
    assert collect_sorted_rows(
        read_landed_files(spark, str(tmp_path)), "line_no", "binary(line)"
    ) == list(enumerate(records, 1))


def test_attach_logs_adds_content_and_modification_time(spark, tmp_path):
    log_path = tmp_path / "flow a" / "1.log"
    log_path.parent.mkdir()
    log_path.write_bytes(b"ERROR \xff\r\nnext")
    os.utime(log_path, (1_700_000_000, 1_700_000_000))
    schema = "attempt_id bigint, log_path string, flow string, batch_name string, task_id string, state string"
    rows = [
        {"attempt_id": 1, "log_path": "flow a/1.log"},
        {"attempt_id": 2, "log_path": "gone.log"},
    ]
    attempts_df = make_df(spark, f"{schema}, execution_date timestamp_ntz", rows)
    assert collect_sorted_rows(
        attach_logs(attempts_df, str(tmp_path)),
        "attempt_id",
        "year(modified_at)",
        "content",
    ) == [
        (1, 2023, "ERROR \ufffd\r\nnext"),
        (2, None, None),
    ]


def test_pagination_follows_next_start_and_returns_each_page_once(spark):
    responses = {
        **{
            (1, start): body([{"id": start}], start + 10 if start < 190 else None)
            for start in range(0, 200, 10)
        },
        **{
            (2, start): body([{"id": start}], start + 5 if start < 30 else None)
            for start in range(0, 35, 5)
        },
        (2, 50): body([{"id": "never announced"}]),
        (3, 0): body(None),
        (4, 0): body([], 10),
        (4, 10): '{"cut',
        (5, 0): body([], 10),
        (6, 0): body([], 10),
        (6, 10): body([], 0),
    }
    pulls = [
        Pull(pull_id, "DEALS", "US", "HIST", status="deleted")
        for pull_id in range(1, 8)
    ]

    def fetch_fake_page(pull, start, limit):
        return responses.get((pull.pull_id, start)) if limit == 10 else None

    page_batches = fetch_pages(
        spark,
        fetch_fake_page,
        pulls,
        NOW,
        first_page_id=100,
        page_size=10,
        pages_per_task=2,
        max_connections=4,
    )
    pages_df = reduce(DataFrame.union, page_batches)
    expected = {
        page_key: text for page_key, text in responses.items() if page_key != (2, 50)
    }
    assert collect_sorted_rows(pages_df, "pull_id", "start_offset", "body") == sorted(
        (*page_key, expected[page_key]) for page_key in expected
    )
    assert collect_sorted_rows(
        pages_df, "count(DISTINCT page_id)", "min(page_id)", "min(status_filter)"
    ) == [(len(expected), 100, "deleted")]


def test_http_requests_include_page_size_filter_status_and_region_token():
    requested_urls = []

    def open_url(url, timeout):
        requested_urls.append(url)
        if len(requested_urls) == 1:
            raise HTTPError(url, 429, "busy", None, None)
        return io.BytesIO(b"{}")

    source = HttpPageSource(
        "https://crm.example.test/v1/",
        {"US": SECRET},
        pause_seconds=0,
        open_url=open_url,
    )
    assert source(Pull(1, "DEALS", "US", "HIST", "7", "deleted"), 1000, 500) == "{}"
    assert len(requested_urls) == 2 and urlsplit(requested_urls[1]).path == "/v1/deals"
    assert parse_qs(urlsplit(requested_urls[1]).query) == {
        "start": ["1000"],
        "limit": ["500"],
        "filter_id": ["7"],
        "status": ["deleted"],
        "api_token": [SECRET],
    }


def test_failed_request_returns_error_body_without_leaking_token():
    def open_url(url, timeout):
        raise OSError(f"cannot reach {url}")

    source = HttpPageSource(
        "https://crm.example.test", {"US": SECRET}, pause_seconds=0, open_url=open_url
    )
    assert json.loads(source(Pull(1, "PRODUCTS", "US", "HIST"), 0, 500)) == {
        "success": False,
        "error": "OSError",
    }
    assert SECRET not in repr(source)
