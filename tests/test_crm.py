import json
import random
from decimal import Decimal

import pytest

from quayside.plans.crm import arrivals, loaded_deals, pages, pulls, staging, sync
from quayside.plans.crm.feeds import FeedDisabledError, plan_pulls
from quayside.schemas.crm import (
    DEALS,
    ENTITIES,
    FEED_SWITCHES,
    ORGANIZATIONS,
    PAGES,
    PRODUCTS,
    REGIONS,
)
from tests.builders import body, make_deal, page, make_feed_switch
from tests.support import make_df, collect_sorted_rows, write_inputs

ALL_FEEDS_ENABLED = [make_feed_switch(i, name) for i, name in enumerate(ENTITIES)]
SAVED_FILTERS = {
    (entity, region, slice_name): f"{entity}-{region}-{slice_name}"
    for entity in ENTITIES
    for region in REGIONS
    for slice_name in ("HIST", "ACTIVE", "INACTIVE")
}


def test_disabled_feed_raises_before_writing(spark, tmp_path, warehouse):
    data_dir = write_inputs(
        tmp_path,
        feed_switches=[
            make_feed_switch(1, "DEALS", 1),
            make_feed_switch(2, "DEALS", 2, disabled=1),
        ],
    )
    with pytest.raises(FeedDisabledError, match="DEALS is switched off in CANADA"):
        sync.sync_deals(
            spark, data_dir, regions=["US", "CANADA"], warehouse_dir=warehouse.path
        )
    assert not sync.get_entity_table(warehouse, DEALS).exists()


def test_sync_overwrites_delivered_slices_and_preserves_failed_and_disabled_slices(
    spark, tmp_path, warehouse
):
    feeds = [
        "DEALS/US/HIST",
        "DEALS/US/ACTIVE",
        "DEALS/US/INACTIVE",
        "DEALS/CANADA/HIST",
    ]
    first_batch = [
        page(page_id, [{"id": 1}], feed) for page_id, feed in enumerate(feeds, 1)
    ]
    payloads = [
        [{"id": 2}, {"id": 2}, {"title": "no id"}],
        None,
        '{"success": false}',
        [{"id": 2}],
    ]
    second_batch = [
        page(page_id, *pair) for page_id, pair in enumerate(zip(payloads, feeds), 5)
    ]
    data_dir = write_inputs(
        tmp_path / "1", crm_pages=first_batch, feed_switches=ALL_FEEDS_ENABLED
    )
    sync.sync_deals(spark, data_dir, warehouse_dir=warehouse.path)

    data_dir = write_inputs(
        tmp_path / "2",
        crm_pages=second_batch,
        feed_switches=[make_feed_switch(1, "DEALS", 1)],
    )
    for _ in range(2):
        deals_df = sync.sync_deals(spark, data_dir, warehouse_dir=warehouse.path)
        expected = [("CANADA", "HIST", 1), ("US", "HIST", 2), ("US", "INACTIVE", 1)]
        assert collect_sorted_rows(deals_df, "region", "slice", "id") == expected

    assert collect_sorted_rows(
        warehouse.table("quarantine", "DEALS").read(), "page_id", "reason", "text"
    ) == [
        (5, "NO_ID", '{"title":"no id"}'),
        (7, "NO_DATA", '{"success": false}'),
    ]
    reports_df = warehouse.table("control", "feed_reports").read()
    report_rows = collect_sorted_rows(
        reports_df, "slice", "outcome", "staged_rows", "loaded_rows"
    )
    assert {
        ("HIST", "REPLACED", 3, 1),
        ("ACTIVE", "REPLACED", 0, 0),
        ("INACTIVE", "KEPT", 0, 0),
    } <= set(report_rows)


@pytest.mark.parametrize(
    "pages_landed", [2, 1], ids=["live feed fails", "no live page"]
)
def test_sync_preserves_live_deals_when_only_deleted_feed_succeeds(
    spark, tmp_path, warehouse, pages_landed
):
    deleted_filter = {"status_filter": "deleted"}
    live_filter = {"status_filter": "all_not_deleted"}
    first_batch = [
        page(1, None) | deleted_filter,
        page(2, [{"id": 1}, {"id": 2}]) | live_filter,
    ]
    second_batch = [
        page(3, [{"id": 2, "deleted": True}]) | deleted_filter,
        page(4, '{"success": false}') | live_filter,
    ]
    for name, landed_pages in (("1", first_batch), ("2", second_batch[:pages_landed])):
        data_dir = write_inputs(
            tmp_path / name, crm_pages=landed_pages, feed_switches=ALL_FEEDS_ENABLED
        )
        deals_df = sync.sync_deals(spark, data_dir, warehouse_dir=warehouse.path)
    assert collect_sorted_rows(deals_df, "id", "deleted") == [(1, None), (2, True)]
    assert collect_sorted_rows(
        warehouse.table("control", "feed_reports").read(), "outcome"
    ) == [("MERGED",), ("REPLACED",)]


def test_product_slices_and_history_update_atomically(
    spark, tmp_path, warehouse, monkeypatch
):
    def run_sync(name: str, is_active: bool) -> None:
        product_pages = [
            page(1, [{"id": 1, "active_flag": is_active}], "PRODUCTS/US/HIST")
        ]
        data_dir = write_inputs(
            tmp_path / name, crm_pages=product_pages, feed_switches=ALL_FEEDS_ENABLED
        )
        sync.sync_products(spark, data_dir, warehouse_dir=warehouse.path)

    def read_products() -> list[tuple]:
        return collect_sorted_rows(
            sync.get_entity_table(warehouse, PRODUCTS).read(), "slice", "active_flag"
        )

    run_sync("active", True)
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(sync, "split_by_flag", lambda history_df: 1 / 0)
        run_sync("stopped", False)
    assert read_products() == [("ACTIVE", True), ("HIST", True)]
    run_sync("retired", False)
    assert read_products() == [("HIST", False), ("INACTIVE", False)]


def test_entity_failure_is_reported_and_does_not_block_other_entities(
    spark, tmp_path, warehouse, monkeypatch
):
    landed_pages = [page(1, [{"id": 1}]), page(2, [{"id": 1}], "ORGANIZATIONS/US/HIST")]
    original_intake = sync.Intake
    monkeypatch.setattr(
        sync,
        "Intake",
        lambda df, entity: 1 / 0 if entity is DEALS else original_intake(df, entity),
    )
    data_dir = write_inputs(
        tmp_path, crm_pages=landed_pages, feed_switches=ALL_FEEDS_ENABLED
    )
    with pytest.raises(ExceptionGroup):
        sync.sync_all_feeds(spark, data_dir, warehouse_dir=warehouse.path)
    assert sync.get_entity_table(warehouse, ORGANIZATIONS).read().count() == 1
    assert collect_sorted_rows(
        warehouse.table("control", "feed_reports").read(), "entity", "outcome", "error"
    ) == [
        ("DEALS", "FAILED", "division by zero"),
        ("ORGANIZATIONS", "REPLACED", None),
    ]


@pytest.mark.parametrize(
    ("job", "expected"),
    [
        (
            loaded_deals.append_new_deals,
            [("ACTIVE", 1), ("HIST", 1), ("HIST", 1), ("HIST", 2)],
        ),
        (loaded_deals.refresh_deal_slices, [("ACTIVE", 1), ("HIST", 1), ("HIST", 2)]),
        (loaded_deals.history_purge, [("ACTIVE", 1)]),
        (loaded_deals.deduplicate_deals, [("ACTIVE", 1), ("HIST", 1)]),
    ],
)
def test_deal_maintenance_jobs_are_idempotent(
    spark, tmp_path, warehouse, job, expected
):
    existing_deals = [
        make_deal(1, 1),
        make_deal(2, 1),
        make_deal(3, 1, feed="US/ACTIVE"),
    ]
    data_dir = write_inputs(
        tmp_path, wh_deals=existing_deals, crm_pages=[page(1, [{"id": 1}, {"id": 2}])]
    )
    for _ in range(2):
        job(spark, data_dir, warehouse_dir=warehouse.path)
        deals_df = warehouse.working_copy("wh_deals").read()
        assert collect_sorted_rows(deals_df, "slice", "id") == expected
        assert set(DEALS.manifest) < set(deals_df.columns)
        assert collect_sorted_rows(deals_df, "count(DISTINCT load_row_id)") == [
            (len(expected),)
        ]


def test_page_explode_quarantines_invalid_pages_with_raw_body(
    spark, tmp_path, warehouse
):
    landed_pages = [
        page(1, [{"id": 1}]),
        page(2, None),
        page(3, '{"data": [{"id"'),
        page(4, '{"data": null}', offset=5),
    ]
    pages.page_explode(
        spark,
        write_inputs(tmp_path, crm_pages=landed_pages),
        warehouse_dir=warehouse.path,
    )
    assert collect_sorted_rows(
        warehouse.table("quarantine", "crm_pages").read(), "page_state", "body"
    ) == [
        ("DATA_LOST", '{"data": null}'),
        ("NOT_JSON", '{"data": [{"id"'),
    ]


def simulate_pagination(responses: dict[int, tuple]) -> tuple[str, list[int]]:
    offset, visited = 0, []
    while offset in responses and offset not in visited:
        visited.append(offset)
        records, next_offset = responses[offset]
        if records is None:
            return "EMPTY" if offset == 0 else "BROKEN", visited
        if next_offset is None:
            return "COMPLETE", visited
        offset = next_offset
    return "LOOP" if offset in visited else "MISSING", visited


@pytest.mark.usefixtures("as_if_large")
def test_scan_pulls_matches_reference_pagination_on_random_input(spark, warehouse):
    rng = random.Random(4)
    landed_pages = []
    expected_outcomes = []
    expected_records = []
    for pull_id in range(1, 121):
        num_pages, responses = rng.choice([2, 5, 12, 40]), {}
        for offset in [*range(num_pages), *rng.choices(range(num_pages), k=2)]:
            if rng.random() < 0.97:
                next_offset = rng.choices(
                    [offset + 1, rng.randrange(num_pages), None, "x"], [80, 12, 7, 1]
                )[0]
                responses[offset] = (
                    (
                        None
                        if rng.random() < 0.04
                        else [len(landed_pages)] * rng.randrange(3)
                    ),
                    next_offset,
                )
                landed_pages.append(
                    page(
                        len(landed_pages) + 1,
                        body(*responses[offset]),
                        pull=pull_id,
                        offset=offset,
                    )
                )
        outcome, visited = simulate_pagination(responses)
        pull_records = (
            [
                (pull_id, str(item))
                for offset in visited
                for item in responses[offset][0]
            ]
            if outcome == "COMPLETE"
            else []
        )
        expected_outcomes.append(
            (
                pull_id,
                outcome,
                len(visited),
                len(responses) - len(visited),
                len(pull_records),
            )
        )
        expected_records += pull_records

    assert {row[1] for row in expected_outcomes} == {
        "COMPLETE",
        "EMPTY",
        "BROKEN",
        "MISSING",
        "LOOP",
    }
    assert (
        collect_sorted_rows(
            pulls.scan_pulls(make_df(spark, PAGES, landed_pages), warehouse)
        )
        == expected_outcomes
    )
    assert collect_sorted_rows(
        warehouse.table("raw", "crm_records").read(), "pull_id", "record"
    ) == sorted(expected_records)


def test_all_switches_enabled_plans_22_feeds_with_two_pulls_per_deals_feed(spark):
    planned_pulls = plan_pulls(
        make_df(spark, FEED_SWITCHES, ALL_FEEDS_ENABLED), SAVED_FILTERS, first_pull_id=1
    )
    assert len({(pull.entity, pull.region, pull.slice) for pull in planned_pulls}) == 22
    assert [pull.pull_id for pull in planned_pulls] == list(range(1, 29))
    assert all(
        (pull.filter_id is None) == (pull.entity == "PRODUCTS")
        for pull in planned_pulls
    )


def test_live_scan_appends_pulls_with_increasing_ids(spark, tmp_path, warehouse):
    responses = {0: body([{"id": 1}], 500), 500: body([{"id": 2}])}
    data_dir = write_inputs(
        tmp_path, feed_switches=[make_feed_switch(1, "PRODUCTS", 1)]
    )
    for first_pull_id in (1, 3):
        result_df = pulls.rest_paged_scan(
            spark,
            data_dir,
            source=lambda pull, start, limit: responses[start],
            warehouse_dir=warehouse.path,
        )
        assert collect_sorted_rows(result_df) == [
            (first_pull_id, "COMPLETE", 2, 0, 2),
            (first_pull_id + 1, "COMPLETE", 2, 0, 2),
        ]
    assert collect_sorted_rows(
        warehouse.table("raw", "crm_pages").read(), "count(DISTINCT page_id)"
    ) == [(8,)]


def staged(tmp_path, column: str, values) -> str:
    rows = [
        {"staged_row_id": i, "region": "US", "slice": "HIST", column: value}
        for i, value in enumerate(values)
    ]
    return write_inputs(tmp_path, staged_persons=rows)


def test_positional_load_is_idempotent_and_quarantines_invalid_rows(
    spark, tmp_path, warehouse
):
    data_dir = staged(tmp_path, "org_id", ["923.0", "", "many"])
    for _ in range(2):
        persons_df = staging.positional_load(
            spark, data_dir, warehouse_dir=warehouse.path
        )
        assert collect_sorted_rows(persons_df, "staged_row_id", "org_id") == [
            (0, 923),
            (1, None),
        ]
    rejected_df = warehouse.table("quarantine", "loaded_persons").read()
    assert collect_sorted_rows(
        rejected_df, "staged_row_id", "failing_column", "failing_text"
    ) == [(2, "org_id", "many")]
    assert list((tmp_path / "warehouse" / "staging").rglob("*.csv.gz"))


def test_nested_default_fills_only_missing_file_sizes_and_is_idempotent(
    spark, tmp_path
):
    patched = {
        "{'value': 5}": "{'value': 5, 'file_size': 0}",
        '{"file_size":None,"name":"o\'x\\xa0"}': "{'file_size': 0, 'name': \"o'x\\xa0\"}",
        "{}": "{'file_size': 0}",
    }
    # The truncated, deeply nested and executable inputs are synthetic test cases.
    sizes = {f"{{'file_size': {2**63 - 1}}}": 2**63 - 1, "{'file_size':0}": 0}
    unchanged = [
        f"{{'file_size': {2**63}}}",
        "{'file_size': True}",
        "{'file_size': '9'}",
        "{'value': 5,",
        "{[]: 1}",
    ]
    unchanged += ["12", "", None, "[" * 500, "__import__('os').getpid()", "\x00"]
    expected = [(text, True, 0) for text in patched.values()] + [
        (text, False, size) for text, size in sizes.items()
    ]
    expected += [(text, False, None) for text in unchanged]

    data_dir = staged(tmp_path / "1", "picture_id", [*patched, *sizes, *unchanged])
    result = collect_sorted_rows(staging.nested_default(spark, data_dir))
    assert [row[1:] for row in result] == expected
    rerun_result = collect_sorted_rows(
        staging.nested_default(
            spark, staged(tmp_path / "2", "picture_id", [row[1] for row in result])
        )
    )
    assert [row[1:] for row in rerun_result] == [
        (text, False, size) for text, _, size in expected
    ]


def test_parses_contact_literals_and_counts_parse_failures(spark, tmp_path, warehouse):
    contacts = [
        {"label": "work", "value": "(200)\xa0555-0100", "primary": True},
        None,
        {"value": ' O\'x "y" \\ 🚢\n', "primary": 1},
        {"label": "", "value": 5, "primary": False},
    ]
    raw_values = [
        repr(contacts),
        r"[{'value': '\ud83d\udea2\ud800'}]",
        "[{'value': 'cut",
        "{'value': 'x'}",
        "[]",
        None,
    ]
    result_df = staging.retype_nested_text(
        spark, staged(tmp_path, "phone", raw_values), warehouse_dir=warehouse.path
    )
    assert collect_sorted_rows(result_df) == [
        (0, "phone", 0, "work", "(200)\xa0555-0100", True),
        (0, "phone", 2, None, ' O\'x "y" \\ 🚢\n', None),
        (0, "phone", 3, "", None, False),
        (1, "phone", 0, None, "🚢\ufffd", None),
    ]
    assert collect_sorted_rows(
        warehouse.table("control", "contact_parse_counts").read()
    ) == [("phone", 5, 1)]


def test_json_edge_cases_parse_with_default_session_config(spark, tmp_path):
    session = spark.newSession()
    big_int = "1234567890" * 4 + "12345"
    records = f"""[
        {{"id": 5, "title": "real", "unused": {{"a": 1, "a": 2}}}},
        {{"id": 5.00, "title": "no integer"}},
        {{"id": 6.0, "value": 1.23455{"0" * 34}1, "title": "a \\" 5.00,"}},
        {{"id": 7, "value": -3.00, "title": {big_int}, "org_id": {{"value": 8, "n": {big_int}, "e": 1.00e2}}}}
    ]"""
    data_dir = write_inputs(
        tmp_path,
        crm_pages=[page(1, f'{{"data": {records}}}')],
        feed_switches=ALL_FEEDS_ENABLED,
    )
    assert collect_sorted_rows(
        sync.sync_deals(session, data_dir), "id", "title", "value", "org_id"
    ) == [
        (5, "real", None, None),
        (6, 'a " 5.00,', Decimal("1.2346"), None),
        (7, big_int, Decimal(-3), 8),
    ]
    encoded = json.loads(
        collect_sorted_rows(
            pages.json_encode_structs(session, data_dir), "position", "record"
        )[3][1]
    )
    assert encoded["title"] == int(big_int) and json.loads(encoded["org_id"]) == {
        "value": 8,
        "n": int(big_int),
        "e": 100,
    }


def test_fetch_and_sync_overwrites_only_complete_slices(spark, tmp_path, warehouse):
    data_dir = write_inputs(tmp_path, feed_switches=[make_feed_switch(1, "DEALS", 1)])
    old_page = body([{"id": 1}])
    empty_page = body(None)
    first_page = body([{"id": 2}], 500)
    last_page = body([{"id": 3}])
    new_responses = {
        **{(slice_name, "deleted", 0): empty_page for slice_name in ("HIST", "ACTIVE")},
        ("HIST", "all_not_deleted", 0): first_page,
        ("HIST", "all_not_deleted", 500): last_page,
        ("ACTIVE", "all_not_deleted", 0): empty_page,
        ("INACTIVE", "deleted", 0): last_page,
        ("INACTIVE", "all_not_deleted", 0): first_page,
    }
    for source in (
        lambda *_: old_page,
        lambda pull, start, limit: new_responses.get((pull.slice, pull.status, start)),
    ):
        options = {
            "source": source,
            "saved_filters": SAVED_FILTERS,
            "warehouse_dir": warehouse.path,
        }
        deals_df = arrivals.fetch_and_sync(spark, data_dir, **options)

    assert collect_sorted_rows(deals_df, "slice", "id") == [
        ("HIST", 2),
        ("HIST", 3),
        ("INACTIVE", 1),
    ]
    assert collect_sorted_rows(
        warehouse.table("quarantine", "crm_pulls").read(), "slice", "outcome"
    ) == [("INACTIVE", "MISSING")]
    switches_df = make_df(spark, FEED_SWITCHES, [make_feed_switch(1, "DEALS", 3)])
    arrivals_df = arrivals.check_arrivals(
        warehouse.table("raw", "crm_pages").read(), switches_df
    )
    assert collect_sorted_rows(
        arrivals_df.groupBy("state", "pulls", "whole_pulls").count()
    ) == [
        ("ABSENT", 0, 0, 6),
        ("FAILED", 2, 1, 1),
        ("WHOLE", 2, 2, 5),
    ]
