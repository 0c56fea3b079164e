"""Small synthetic input tables in which nearly every row covers an edge case."""

from decimal import Decimal

from quayside.schemas.erp import ACCOUNTS, AGING_LINES
from tests.builders import (
    EDGE_CASE_STRINGS,
    aging,
    make_aging_file,
    at,
    make_task_attempt,
    body,
    make_deal,
    make_ledger_event,
    make_extract_line,
    header,
    job,
    make_landed_rows,
    page,
    parameters,
    pieces,
    make_posting,
    make_feed_switch,
)

# This local time does not exist in the test session's time zone because of the DST transition.
DST_GAP_TIMESTAMP = "2023-03-12 02:30:00"
EARLY = "2024-01-01 00:00:00"
LATE = "2024-02-01 00:00:00"

CRM_PAGES = [
    page(
        1,
        body(
            [
                {"id": 1, "update_time": LATE, "title": "first"},
                {"id": 1, "update_time": LATE},
            ],
            2,
        ),
        pull=1,
    ),
    page(
        2,
        [
            {"id": "1", "update_time": EARLY},
            {"id": 2.0, "update_time": "2023-02-30 00:00:00"},
        ],
        pull=1,
        offset=2,
    ),
    page(
        3,
        [
            7,
            None,
            "text",
            [1],
            {},
            {"id": None},
            {"id": " 3"},
            {"id": 2**63},
            {"ID": 4, "extra": {"a": {}}},
        ],
    ),
    page(
        4,
        [
            {
                "id": 5,
                "org_id": {},
                "user_id": {"value": "8"},
                "person_id": 9,
                "value": "12345678.00005",
            }
        ],
    ),
    page(
        5,
        [
            {
                "id": 6,
                "active": "true",
                "deleted": True,
                "value": "1,5",
                "title": 7,
                "add_time": DST_GAP_TIMESTAMP,
            }
        ],
    ),
    page(
        6,
        [
            {"id": 10 + number, "title": text}
            for number, text in enumerate(EDGE_CASE_STRINGS)
        ],
        "DEALS/CANADA/HIST",
    ),
    page(
        7,
        body([{"id": 1, "update_time": "2024-03-01 00:00:00"}], 1),
        "DEALS/US/ACTIVE",
        pull=7,
    ),
    page(8, None, "DEALS/US/ACTIVE", pull=7, offset=1),
    page(9, body([{"id": 1}])[:-9], "DEALS/CANADA/ACTIVE"),
    page(10, body([{"id": 1}]) + " trailing", "DEALS/CANADA/ACTIVE"),
    page(11, '{"success": false}', "DEALS/CANADA/ACTIVE"),
    page(12, '{"data": {"id": 1}}', "DEALS/CANADA/ACTIVE"),
    page(13, "", "DEALS/CANADA/ACTIVE"),
    page(14, None, "DEALS/US/INACTIVE"),
    page(15, [{"id": 1}], "DEALS/US/"),
    page(16, [{"id": 1}], "DEALS/US/a b/c=%41{}*"),
    page(17, [{"id": 1}], "DEALS/MEXICO/HIST"),
    page(18, body([{"id": 1}, {"id": 1}], 0), "NOTES/US/HIST"),
    page(19, body([], "soon"), "deals/US/HIST"),
    page(
        20,
        [{"id": 1, "name": "Acme", "owner_id": {"value": 1, "x": None}}, {"id": 2}],
        "ORGANIZATIONS/US/HIST",
    ),
    page(
        21,
        [{"id": 1, "owner_id": 5, "picture_id": {"file_size": None}}],
        "ORGANIZATIONS/CANADA/HIST",
        offset=5,
    ),
    page(
        22,
        [
            {
                "id": 1,
                "picture_id": {"file_size": None, "z": [1]},
                "next_activity_time": "15:00:00",
                "email": [],
            },
            {
                "id": 2,
                "picture_id": {},
                "email": None,
                "phone": [{"value": "555-0100", "primary": True}],
            },
            {"id": 3, "picture_id": {"file_size": 9}, "owner_id": {"value": None}},
            {"id": 4, "picture_id": 12},
        ],
        "PERSONS/US/HIST",
    ),
    page(
        23,
        [
            {
                "id": 1,
                "active_flag": True,
                "prices": [None, {"price": "2.5", "cost": "n/a", "currency": " usd"}],
            },
            {"id": 2, "active_flag": False, "prices": [], "update_time": LATE},
            {
                "id": 2,
                "active_flag": True,
                "prices": [{"price": 1}],
                "update_time": EARLY,
            },
            {"id": 3, "prices": {"price": 1}},
            {"id": 4, "active_flag": 1},
        ],
        "PRODUCTS/US/HIST",
    ),
    page(24, [{"id": 9, "active_flag": True, "prices": [{}]}], "PRODUCTS/US/ACTIVE"),
]

FEED_SWITCHES = [
    make_feed_switch(1, "DEALS", 1, us_setting="a"),
    make_feed_switch(2, "DEALS", 2, us_setting="", canada_setting="b"),
    make_feed_switch(3, "DEALS", 3, disabled=1),
    make_feed_switch(4, "ORGANIZATIONS"),
    make_feed_switch(5, "PERSONS", 1),
    make_feed_switch(6, "PERSONS", 2, disabled=None),
    make_feed_switch(7, "PRODUCTS"),
    make_feed_switch(8, "NOTES"),
    make_feed_switch(9, None, us_setting="c"),
    make_feed_switch(10, "PERSONS ", 4, canada_setting="d"),
]

WH_DEALS = [
    make_deal(
        1,
        1,
        LATE,
        status="open",
        org_id=1,
        person_id=1,
        value=Decimal("-1.5"),
        deleted=False,
    ),
    make_deal(
        2,
        1,
        LATE,
        status="won",
        org_id=1,
        person_id=7,
        value=Decimal("99999999999999.9999"),
    ),
    make_deal(3, 1, EARLY, deleted=True),
    make_deal(4, 1, None),
    make_deal(5, None, EARLY),
    make_deal(6, None, EARLY),
    make_deal(7, None, None, "US/ACTIVE"),
    make_deal(8, 2, None, "US/ACTIVE", org_id=3),
    make_deal(9, 2, None, "US/ACTIVE", org_id=2, deleted=True),
    make_deal(10, 2, DST_GAP_TIMESTAMP + ".000001", add_time=at("1500-02-28 12:00:00")),
    make_deal(11, 2, "2023-12-31 23:59:59.999999", "CANADA/HIST", org_id=1),
    make_deal(
        12,
        3,
        "2024-03-10 23:59:59",
        "US/INACTIVE",
        expected_close_date=at("0001-01-01").date(),
    ),
    make_deal(13, 3, "2024-03-11 00:00:00", "CANADA/ACTIVE"),
    make_deal(14, 4, "2023-12-11 00:00:00", "007/"),
    *(
        make_deal(20 + number, 20 + number, EARLY, title=text, currency=text)
        for number, text in enumerate(EDGE_CASE_STRINGS)
    ),
]

_PERSONS = [
    {
        "id": "1.0",
        "name": "old",
        "update_time": EARLY,
        "active_flag": "True",
        "email": "[{'value': \"o'x\"}]",
    },
    {
        "id": "1",
        "name": " new ",
        "update_time": LATE,
        "org_id": "",
        "next_activity_time": "null",
    },
    {"id": "1", "name": "unreadable time", "update_time": "2024-3-01 00:00:00"},
    {"id": "x", "picture_id": "{'value': 5,"},
    {"id": "7", "active_flag": "true"},
    {"id": "8", "last_activity_date": "2024-02-30"},
    {"id": "9\n"},
    {"add_time": DST_GAP_TIMESTAMP},
    *(
        {"id": "2", "name": text, "participant_closed_deals_count": "-0"}
        for text in EDGE_CASE_STRINGS
    ),
]
STAGED_PERSONS = [
    {"staged_row_id": n, "region": "US", "slice": "HIST", **row}
    for n, row in enumerate(_PERSONS)
]

AGING_SOURCE = [
    aging(
        -5,
        "2024-02-28 00:00:00",
        creation_date=at(DST_GAP_TIMESTAMP + ".5"),
        type="CURRENT",
    ),
    aging(-1, "2024-03-01 00:00:00"),
    aging(1, "2024-03-10 00:00:00", creation_date=at("2024-03-09")),
    aging(2, "2024-03-10 00:00:00.000001"),
    aging(3, None, type=""),
    aging(4, "2024-03-01 00:00:00.75", days_to=4),
    aging(5, "2024-03-01 00:00:00"),
    aging(6, "2023-01-01 00:00:00.25"),
    aging(2**63 - 1, "2024-03-02 00:00:00", creation_date=at("1969-12-31 23:59:59.5")),
    *(
        aging(
            100 + number,
            "2024-03-05 00:00:00",
            report_heading2=text,
            attribute1=text,
            seed_data_source=text,
        )
        for number, text in enumerate(EDGE_CASE_STRINGS)
    ),
]

AGING_TARGET = [
    aging(-1, None),
    aging(1, None, creation_date=at("2024-03-08")),
    aging(3, None),
    aging(4, "2024-03-01 00:00:00", days_start=1),
    aging(5, "2024-03-09 00:00:00"),
    aging(6, "2023-01-01 00:00:00"),
    aging(50, "2024-03-02 00:00:00"),
]

_POSTING_ACCOUNT_FIELDS = {
    "enabled_flag": "Y",
    "summary_flag": "N",
    "last_update_date": at("2024-03-08"),
}
ACCOUNT_SOURCE = [
    {
        "code_combination_id": 1,
        **_POSTING_ACCOUNT_FIELDS,
        "segment1": "01",
        "attribute_number1": Decimal(0),
    },
    {
        "code_combination_id": 2,
        **_POSTING_ACCOUNT_FIELDS,
        "segment2": "01",
        "attribute_number2": Decimal("-0.0000000001"),
    },
    {
        "code_combination_id": 3,
        **_POSTING_ACCOUNT_FIELDS,
        "account_type": "A",
        "end_date_active": at("4712-12-31"),
    },
    {
        "code_combination_id": 4,
        **_POSTING_ACCOUNT_FIELDS,
        "enabled_flag": "y",
        "attribute_number3": Decimal("9" * 28),
    },
    {"code_combination_id": 5, "last_update_date": at("2019-01-01")},
    {"code_combination_id": 6},
]

_MARCH_2 = "03-02-2024 00:00:00"
LANDED_LINES = [
    *make_aging_file(
        2,
        "2024-03-03",
        [
            make_extract_line(50, _MARCH_2),
            make_extract_line("51.0", type='"a ""b"",\nc"'),
        ],
    ),
    *make_aging_file(
        1,
        "2024-03-03",
        [
            make_extract_line(50, _MARCH_2),
            make_extract_line(5, _MARCH_2),
            make_extract_line(3),
        ],
    ),
    *make_aging_file("x_UCM3", "2024-03-04", [make_extract_line(70, _MARCH_2)]),
    *make_aging_file(
        4,
        "2024-03-09",
        [
            make_extract_line(50, _MARCH_2),
            make_extract_line('"52"', "03-12-2023 02:30:00"),
        ]
        * 2,
    ),
    *make_aging_file(5, "2024-03-05", []),
    *make_landed_rows(
        "AP_AGING_PERIOD_LINES_UCM6.csv",
        "2024-03-06",
        [
            header(AGING_LINES).lower(),
            "",
            make_extract_line(60) + ",",
            make_extract_line(61, type='stray"quote'),
            make_extract_line(62, type='"unclosed'),
            make_extract_line(63, type='"closed"early'),
            make_extract_line(""),
            make_extract_line("+64"),
            make_extract_line("-1.0", "soon"),
            make_extract_line(65, "02-30-2024 00:00:00"),
            make_extract_line(66, days_to="1.5"),
            make_extract_line(50, days_to='""'),
        ],
    ),
    *make_landed_rows(
        "AP_AGING_PERIOD_LINES_UCM7.csv", "2024-03-07", [header(AGING_LINES)]
    ),
    (
        "AP_AGING_PERIOD_LINES_UCM8.csv",
        2,
        at("2024-03-02"),
        make_extract_line(52, "03-12-2023 02:30:00"),
    ),
    (
        "AP_AGING_PERIOD_LINES_UCM8.csv",
        9,
        at("2024-03-09 12:00"),
        make_extract_line(53),
    ),
    *make_landed_rows(
        "AP_AGING_PERIOD_LINES_UCM9.csv.tmp",
        "2024-03-09",
        [header(AGING_LINES), make_extract_line(80)],
    ),
    *make_landed_rows(
        "AP_AGING_PERIOD_LINES_UCM.csv",
        "2024-03-09",
        [header(AGING_LINES), make_extract_line(81)],
    ),
    *make_landed_rows("_UCM1.csv", "2024-03-09", ["A", "1"]),
    *make_landed_rows(
        "AP_AGING_PERIOD_LINES_PE_UCM1.csv",
        "2024-03-09",
        ["ID", "1", '"3"', "1", "4,4", "5.0", "x", "-1"],
    ),
    *make_landed_rows(
        "GL_CODE_COMBINATIONS_UCM1.csv",
        "2024-03-09",
        [
            header(ACCOUNTS),
            make_extract_line(
                1, "03-01-2024 10-00-00", ACCOUNTS, attribute_number1="0.00000000005"
            ),
            make_extract_line(2, "03-01-2024 10:00:00", ACCOUNTS),
        ],
    ),
    *make_landed_rows("PAIRS_UCM0.csv", "2024-03-08", ["A,B", "-1,x", "x,-1", "x,"]),
    *make_landed_rows(
        "PAIRS_UCM1.csv", "2024-03-08", ["A,B,note,NOTE,", "a|b,c,1,2,3", "a,b|c,,,"]
    ),
    *make_landed_rows(
        "PAIRS_UCM2.csv", "2024-03-08", ['B,"A",x.y z', "c,a|b,later", "short"]
    ),
    *make_landed_rows("PAIRS_UCM3.csv", "2024-03-08", ["A,C", "a,b"]),
    *make_landed_rows("PAIRS_UCM4.csv", "2024-03-08", ['A,"B', "a,b"]),
    *make_landed_rows("TWICE_UCM1.csv", "2024-03-08", ["A", "1"]),
    *make_landed_rows("NO_TARGET_UCM1.csv", "2024-03-08", ["A", "1", "01"]),
    *make_landed_rows(
        "HR_POSTINGS_UCM1.csv",
        "2024-03-08",
        ["LAST_UPDATE_DATE,POSTING_ID", f"{_MARCH_2},1", "soon,2"],
    ),
    *make_landed_rows(
        "HR_POSTINGS_UCM2.csv",
        "2024-03-09",
        ["POSTING_ID,LAST_UPDATE_DATE", "1,01-01-2020 00:00:00", "-1,"],
    ),
    *make_landed_rows(
        "HR_POSTINGS_UCM3.csv",
        "2024-03-09",
        [
            "POSTING_ID,LAST_UPDATE_DATE,START_DATE,END_DATE",
            f"3,{_MARCH_2},01-01-2022 00:00:00,12-31-4712 00:00:00",
            f"3,{_MARCH_2},01-01-2023 00:00:00,03-04-2024 00:00:00",
            f"4,{_MARCH_2},,01-01-2024 00:00:00",
        ],
    ),
    *make_landed_rows(
        "ERP_TABLE_ROW_CNT_UCM1.csv",
        "2024-03-09",
        [
            "ROW_COUNT,TABLE_NAME",
            "PAIRS,20",
            "PAIRS,3",
            "TWICE,0",
            "pairs,20",
            "AP_TYPE,-2",
            ",4",
            "KEYS_PE,5,6",
        ],
    ),
    *make_landed_rows(
        "ERP_TABLE_ROW_CNT_UCM2.csv",
        "2024-03-09",
        [
            "TABLE_NAME,ROW_COUNT",
            "PAIRS,21",
            "PAIRS,",
            "KEYS_PE,5.0",
            "AP_TYPE,4",
            "TWICE,many",
            "OTHER,99",
        ],
    ),
]

JOB_CATALOG = [
    job(AGING_LINES.name, "AGING_PERIOD_LINE_ID", size=9),
    job(AGING_LINES.name, size=0, batch_name="DWH_TEST"),
    job(AGING_LINES.name + "_PE", "ID", size=10),
    job(ACCOUNTS.name),
    job("PAIRS", "A", "B", size=10),
    job("PAIRS", "A", "B", size=10),
    job("TWICE", "A"),
    job("TWICE", "A", tgt_table="ELSEWHERE"),
    job("NO_TARGET", "A", tgt_table=None),
    job("HR_POSTINGS", tgt_table="NO_DOT"),
    job("KEYS_PE", "A"),
    job("AP_TYPE", "A"),
    job("DELETE_REC_UPD", depth=1),
    job("UNSURE", depth=None),
]

BATCH_PARAMETERS = [
    *parameters(
        "MAIN_INCR",
        SRC_EXTRACT_START_DATE="2024-02-28 09:00:00",
        NO_OF_ROWS="4",
        PRUNE_DAYS="12",
    ),
    *parameters(
        "MAIN_INCR", SRC_EXTRACT_START_DATE=None, PRUNE_DAYS="5", load_type="FULL"
    ),
    *parameters(
        "MAIN_HIST",
        SRC_EXTRACT_START_DATE="2019-01-01 00:00:00",
        LOAD_TYPE="FULL",
        NO_OF_ROWS="0",
    ),
    *parameters(
        "NEW_INCR",
        SRC_EXTRACT_START_DATE=DST_GAP_TIMESTAMP,
        PRUNE_DAYS="3000000000",
        NO_OF_FILES="2.0",
    ),
    *parameters("STUCK_INCR", SRC_EXTRACT_START_DATE="soon", LOAD_TYPE="FULL "),
    *parameters("LATER_INCR", SRC_EXTRACT_START_DATE="2024-04-01 00:00:00"),
]

RUN_LEDGER = [
    make_ledger_event(1, "MAIN_INCR/EXTRACT/1", "FAILED"),
    make_ledger_event(
        3,
        "MAIN_INCR/EXTRACT/1",
        "COMPLETED",
        window=("2024-01-01", "2024-01-20"),
        end_date=at("2024-03-11"),
    ),
    make_ledger_event(2, "MAIN_INCR/EXTRACT/1", "RUNNING"),
    make_ledger_event(2, "MAIN_INCR/EXTRACT/1", "RUNNING"),
    make_ledger_event(
        4,
        "MAIN_INCR/EXTRACT/2",
        "COMPLETED",
        window=("2024-01-05", "2024-01-06"),
        end_date=at("2024-02-01"),
    ),
    make_ledger_event(
        5, "MAIN_INCR/EXTRACT/3", "COMPLETED", window=("2024-01-20", "2024-01-21")
    ),
    make_ledger_event(
        6, "MAIN_INCR/EXTRACT/4", "COMPLETED", window=("2024-02-20", "2024-02-10")
    ),
    make_ledger_event(
        7,
        "MAIN_INCR/EXTRACT/5",
        "COMPLETED",
        window=("2024-03-01", "2024-03-13 02:30:00.5"),
    ),
    make_ledger_event(8, "MAIN_INCR/EXTRACT/6", "RUNNING", window=("2024-03-02", None)),
    make_ledger_event(9, "MAIN_INCR/EXTRACT/", "RUNNING", "2024-02-01"),
    make_ledger_event(10, "MAIN_INCR/LOAD/4", "RUNNING"),
    make_ledger_event(
        11, "MAIN_INCR/LOAD/5", "COMPLETED", end_date=at("2024-03-01 00:00:01.9")
    ),
    make_ledger_event(12, "MAIN_INCR/LOAD/4/1", "RUNNING", job_target="T"),
    make_ledger_event(13, "MAIN_INCR/LOAD//2", "RUNNING", job_target="OTHER"),
    make_ledger_event(
        14, "STUCK_INCR/EXTRACT/7", "COMPLETED", window=(None, "2024-03-11")
    ),
    make_ledger_event(15, "STUCK_INCR/LOAD/7", "completed"),
    make_ledger_event(16, "UNLISTED/EXTRACT/8", "FAILED"),
    make_ledger_event(17, "JOBS_ONLY/EXTRACT//3", "RUNNING"),
]

TASK_LOGS = [
    make_task_attempt(
        1, "ok\r\nERROR a:\rERRORS 'b'\n\nlast 12\n", modified_at=at("2024-03-09")
    ),
    make_task_attempt(
        2, "old ERROR", execution_date=at("2024-02-01"), modified_at=at("2024-03-10")
    ),
    make_task_attempt(3, None, log_path=None),
    make_task_attempt(4, "", "JOBS_ONLY/EXTRACT/T"),
    make_task_attempt(5, None, "UNLISTED/LOAD/T"),
    make_task_attempt(
        6, "error\nxERRORx ERROR 7\u2028more\x0b\n\n", "STUCK_INCR/LOAD/T"
    ),
    make_task_attempt(7, "\n\nERROR", state=None),
]

RAW_FILES = [
    *pieces(
        "AP_AGING_PERIOD_LINES_PE_UCM9.csv",
        '\ufeffAGING_PERIOD_LINE_ID\r\n1\r\n1\r\n\r\n"3"\r\n-1',
        4,
    ),
    *pieces(
        "NOTES_UCM1.csv",
        'ID,TEXT\n1,"a\r\n\n2,b"\n3,"never closed\n4,lone\rreturn\n5,"x"\n"\n"\n"\n6,end\r',
        5,
    ),
    *pieces("empty name.tmp", "", 1),
]

HR_POSTINGS = [
    make_posting(1, 1, "2020-01-01", "2021-03-09"),
    make_posting(2, 1, "2021-03-10", None, department="sales "),
    make_posting(3, 1, "2022-01-01", "2022-01-01", posting_id=2),
    make_posting(4, 2, "2024-03-10", "4712-12-31", department=None),
    make_posting(5, 3, "2025-01-01", None, department="Later"),
    make_posting(6, 4, None, None),
]

EDGE_CASE_TABLES = {
    "crm_pages": CRM_PAGES,
    "feed_switches": FEED_SWITCHES,
    "wh_deals": WH_DEALS,
    "staged_persons": STAGED_PERSONS,
    "ap_aging_period_lines": AGING_SOURCE,
    "gl_code_combinations": ACCOUNT_SOURCE,
    "ods_aging_period_lines": AGING_TARGET,
    "landed_lines": LANDED_LINES,
    "raw_files": RAW_FILES,
    "hr_postings": HR_POSTINGS,
    "job_catalog": JOB_CATALOG,
    "batch_parameters": BATCH_PARAMETERS,
    "run_ledger": RUN_LEDGER,
    "task_logs": TASK_LOGS,
}
