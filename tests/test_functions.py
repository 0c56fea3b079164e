import csv
import io
import json
import re
from datetime import date
from decimal import Decimal

import pytest

from quayside.functions import json_values, log_text, names, times
from quayside.functions.csv_text import parse_record
from quayside.functions.readable import read_text
from quayside.functions.sql_text import ceil_divide, literal
from tests.builders import EDGE_CASE_STRINGS, generate_all_strings, at
from tests.support import make_df


def evaluate(spark, expression: str, inputs, sql_type: str = "string") -> list:
    """Evaluate a SQL expression for each input, exposed as column ``x``."""
    rows = (
        make_df(spark, f"n bigint, x {sql_type}", enumerate(inputs))
        .selectExpr("n", expression)
        .collect()
    )
    return [value for _, value in sorted(rows, key=lambda row: row[0])]


def assert_maps(
    spark, expression: str, expected: dict, sql_type: str = "string"
) -> None:
    assert (
        dict(zip(expected, evaluate(spark, expression, expected, sql_type))) == expected
    )


@pytest.mark.parametrize(
    ("sql_type", "readable", "unreadable"),
    [
        (
            "bigint",
            {"923.0": 923, "-7": -7, "007": 7, str(-(2**63)): -(2**63)},
            [None, "", " 1", "1\n", "+1", "1.00", "1.", "1e3", "١", str(2**63)],
        ),
        ("int", {"2147483647": 2**31 - 1}, ["2147483648"]),
        (
            "decimal(18,4)",
            {
                "1.00005": Decimal("1.0001"),
                "-1.00005": Decimal("-1.0001"),
                "0." + "4" * 60: Decimal("0.4444"),
            },
            [".5", "1,5", "NaN", "99999999999999.99995"],
        ),
        ("boolean", {"True": True, "False": False}, ["true", "1", "True "]),
        (
            "date",
            {"2024-02-29": date(2024, 2, 29)},
            ["2023-02-29", "2024-2-09", "2024-02-09 00:00:00", "0000-01-01"],
        ),
        (
            "timestamp_ntz",
            {"2024-03-10 02:30:00": at("2024-03-10 02:30")},
            [
                "2024-03-10",
                "2024-03-10T02:30:00",
                "2024-03-10 24:00:00",
                "2024-03-10 23:59:60",
                "2024-03-10 2:30:00",
            ],
        ),
    ],
)
def test_read_text_accepts_only_expected_format(spark, sql_type, readable, unreadable):
    assert_maps(spark, read_text("x", sql_type), readable | dict.fromkeys(unreadable))


@pytest.mark.parametrize(
    ("sql_type", "expected"),
    [
        (
            "bigint",
            {
                "7": 7,
                '"7"': 7,
                "7.0": 7,
                '"7.0"': 7,
                "7.5": None,
                "1e3": None,
                "true": None,
                "[7]": None,
            },
        ),
        (
            "decimal(18,4)",
            {
                "12345678901234.56785": Decimal("12345678901234.5679"),
                "1.5e0": None,
                '"n/a"': None,
            },
        ),
        (
            "boolean",
            {"true": True, "false": False, '"true"': None, "1": None, "null": None},
        ),
        (
            "string",
            {
                '"a\\"b"': 'a"b',
                "12": "12",
                '{"a": [null]}': '{"a":[null]}',
                "null": None,
            },
        ),
    ],
)
def test_read_json_casts_strictly(spark, sql_type, expected):
    assert_maps(spark, json_values.read_json("parse_json(x)", sql_type), expected)


def test_unwrap_link_extracts_id(spark):
    link_id_expr = json_values.read_json(
        json_values.unwrap_link("parse_json(x)"), "bigint"
    )
    assert_maps(
        spark,
        link_id_expr,
        {'{"value": 7, "name": "x"}': 7, "8": 8, "null": None, "{}": None},
    )


def test_default_fills_only_missing_or_null_field(spark):
    values = ['{"size": null, "a": 1}', "{}", '{"size": 9}', "12", "[{}]"]
    filled = evaluate(
        spark,
        f"to_json({json_values.with_field_default('parse_json(x)', 'size', 0)})",
        values,
    )
    assert list(map(json.loads, filled)) == [
        {"size": 0, "a": 1},
        {"size": 0},
        {"size": 9},
        12,
        [{}],
    ]


def test_time_functions_preserve_wall_clock_time_in_dst_gap(spark):
    timestamp = at("2024-03-10 02:30:59.999999")
    time_format = "MM-dd-yyyy HH-mm-ss"
    assert_maps(
        spark,
        times.format_time("x", time_format),
        {timestamp: "03-10-2024 02-30-59", None: None},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.truncate_to_second("x"),
        {timestamp: at("2024-03-10 02:30:59")},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.subtract_days("x", 1),
        {at("2024-03-11 02:30"): at("2024-03-10 02:30")},
        "timestamp_ntz",
    )
    assert_maps(
        spark,
        times.duration_seconds(literal(at("2024-03-10")), "x"),
        {timestamp: 9059},
        "timestamp_ntz",
    )


def test_literals_round_trip(spark):
    values = [
        *EDGE_CASE_STRINGS,
        "it's",
        None,
        True,
        -(2**63),
        0.1,
        date(1, 1, 1),
        at("2024-03-10 02:30:00.5"),
    ]
    assert list(spark.range(1).selectExpr(*map(literal, values)).first()) == values


def test_division_rounds_up_without_overflow(spark):
    assert_maps(
        spark,
        ceil_divide("x", "10"),
        {0: 0, 20: 2, 21: 3, 2**63 - 1: 2**63 // 10 + 1},
        "bigint",
    )


def split_by_hand(line: str) -> list[str | None] | None:
    fields, text, state = [], "", "start"
    for character in line + ",":
        if state == "quoted":
            text, state = (
                (text, "closed") if character == '"' else (text + character, "quoted")
            )
        elif character == ",":
            fields = [*fields, text or None]
            text = ""
            state = "start"
        elif character == '"' and state != "plain":
            text = text + '"' * (state == "closed")
            state = "quoted"
        elif character == '"' or state == "closed":
            return None
        else:
            text, state = text + character, "plain"
    return fields if state == "start" else None


def test_parse_record_matches_reference_parser_on_all_short_records(spark):
    lines = generate_all_strings(["a", ",", '"', "\n", "\\"], 6)
    assert evaluate(spark, parse_record("x"), lines) == list(map(split_by_hand, lines))


def test_parse_record_parses_csv_writer_output(spark):
    values = [*EDGE_CASE_STRINGS, '"",' * 50_000]
    buffer = io.StringIO()
    csv.writer(buffer).writerow(values)
    assert evaluate(spark, parse_record("x"), [buffer.getvalue()[:-2]]) == [
        [value or None for value in values]
    ]


def test_file_names_resolve_to_longest_matching_table_name(spark):
    expected = {
        "DOC_UCM_LINKS_UCM7.csv": "DOC_UCM_LINKS",
        "T_UCM1_again.csv": "T",
        "A_UCM1_UCM.csv": "A",
    }
    invalid_names = [
        "T_UCM.csv",
        "_UCM1.csv",
        "T_UCM1.csv.tmp",
        "T_UCM1.CSV",
        "T_UCMé.csv",
        "T_UCM1.csv\n",
    ]
    assert_maps(
        spark, names.parse_table_name("x"), expected | dict.fromkeys(invalid_names)
    )
    assert_maps(
        spark,
        names.parse_chunk_number("x"),
        {names.chunk_file_name("T", "20240310", 12): 12},
    )


def test_error_blocks_match_reference_search_on_all_short_logs(spark):
    logs = generate_all_strings(["ERROR", "a", "\n", "\r"], 6)

    def find_error_blocks(log: str) -> list[tuple]:
        lines = [
            line.rstrip("\r\n")
            for line in re.findall(r"[^\r\n]*(?:\r\n|\n|\r)|[^\r\n]+", log)
        ]
        return [
            (index + 1, lines[index : index + 3])
            for index, line in enumerate(lines)
            if "ERROR" in line
        ]

    assert evaluate(spark, log_text.error_blocks("x"), logs) == list(
        map(find_error_blocks, logs)
    )
    assert evaluate(spark, log_text.error_line_count("x"), logs) == [
        len(find_error_blocks(log)) for log in logs
    ]


def test_error_summary_strips_quotes_before_replacing_colons(spark):
    summary = log_text.error_summary(log_text.error_blocks("x"))
    assert_maps(
        spark,
        summary,
        {
            "ERROR:'\nERROR 'b'\n": "[[ERROR. ERROR b], [ERROR b]]",
            "fine": "[]",
            "": "[]",
        },
    )
