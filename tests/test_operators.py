import random
from bisect import bisect_right
from itertools import accumulate

import pytest

from quayside.operators import lookup
from quayside.operators.chains import resolve_terminal_nodes, find_reachable_nodes
from quayside.operators.chunks import (
    assign_chunks,
    build_balanced_key_ranges,
    build_row_ranges,
)
from quayside.operators.conform import conform, conform_text
from quayside.operators.intervals import find_interval_gaps
from quayside.operators.latest import keep_latest
from quayside.operators.lookup import HotKeys, Lookup, get_broadcast_threshold
from quayside.operators.merge import changed_flags, flag_deleted, find_new_rows, upsert
from quayside.operators.ordered import (
    preceding_max,
    next_non_null,
    next_value,
    number_rows,
    position,
    running_total,
    with_window_columns,
)
from quayside.schemas.columns import parse_schema
from tests.support import make_df, collect_sorted_rows


@pytest.fixture(params=["small", "large"])
def any_size(request):
    if request.param == "large":
        request.getfixturevalue("as_if_large")


@pytest.mark.parametrize("partitions", [1, 5])
def test_keep_latest_returns_one_row_per_key_with_ties_and_nulls(spark, partitions):
    versions = {
        "rising": [1, 2, 3],
        "tied": [2, 2],
        "old tie": [1, 1, 3],
        "undated": [5, None],
        None: [None, None],
    }
    rows = [
        (key, time, index)
        for key, times in versions.items()
        for index, time in enumerate(times)
    ]
    df = make_df(spark, "key string, time int, row int", rows).repartition(partitions)
    assert collect_sorted_rows(keep_latest(df, ["key"], ["time", "row"])) == [
        (None, None, 1),
        ("old tie", 3, 2),
        ("rising", 3, 2),
        ("tied", 2, 1),
        ("undated", 5, 0),
    ]


@pytest.mark.usefixtures("any_size")
def test_window_columns_match_python_reference(spark):
    rng = random.Random(1)
    rows = [
        (rng.choice(["hot", "hot", "hot", None, "a", "z"]), n, rng.randrange(-9, 99))
        for n in range(200)
    ]
    expected = []
    for group in (None, "a", "hot", "z"):
        group_rows = [row for row in rows if row[0] == group]
        values = [value for _, _, value in group_rows]
        totals = list(accumulate(values))
        for index, row in enumerate(group_rows):
            lead_value = (values + [None])[index + 1]
            expected.append(
                (
                    *row,
                    index + 1,
                    totals[index],
                    lead_value,
                    max(totals[:index], default=None),
                )
            )

    rng.shuffle(rows)
    result_df = with_window_columns(
        make_df(spark, "name string, n int, value int", rows),
        ["name"],
        ["n"],
        {
            "place": position(),
            "total": running_total("value"),
            "following": next_value("value"),
        },
        {"best_total": preceding_max("total")},
    )
    assert collect_sorted_rows(result_df) == expected


@pytest.mark.usefixtures("any_size")
def test_next_non_null_skips_consecutive_nulls(spark):
    non_null_values = {3: 30, 4: 40, 90: 900}
    rows = [("a", n, non_null_values.get(n)) for n in range(100)] + [
        ("b", 0, 1),
        ("c", 0, None),
        ("c", 1, None),
    ]
    df = make_df(spark, "name string, n int, value int", rows)
    assert collect_sorted_rows(
        with_window_columns(df, ["name"], ["n"], {"following": next_non_null("value")})
    ) == [
        (
            name,
            n,
            value,
            next(
                (
                    non_null_values[index]
                    for index in non_null_values
                    if name == "a" and index > n
                ),
                None,
            ),
        )
        for name, n, value in rows
    ]


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("count", [0, 1, 300])
def test_row_numbers_are_consecutive_for_sparse_and_extreme_keys(spark, count):
    keys = [-(2**63), *range(0, 894, 3), 2**63 - 1][:count]
    shuffled_keys = random.Random(2).sample(keys, count)
    numbered_df, total = number_rows(
        make_df(spark, "key bigint", zip(shuffled_keys)), ["key"]
    )
    assert (collect_sorted_rows(numbered_df), total) == (
        list(zip(keys, range(1, count + 1))),
        count,
    )


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize(
    ("count", "size"), [(25, 10), (20, 10), (10, 10), (0, 10), (33, 1)]
)
def test_each_row_is_assigned_to_exactly_one_chunk(spark, count, size):
    keys = [number**3 - 50 for number in range(count)]
    chunked_df, total = assign_chunks(
        make_df(spark, "key bigint", zip(reversed(keys))), "key", size
    )
    assert (collect_sorted_rows(chunked_df), total) == (
        [(key, index // size + 1) for index, key in enumerate(keys)],
        count,
    )


def test_row_ranges_include_last_row_when_count_is_multiple_of_size(spark):
    ranges_df = build_row_ranges(
        make_df(spark, "n bigint, size bigint", [(20, 10), (0, 10), (25_001, 1)]),
        "n",
        "size",
    )
    assert collect_sorted_rows(ranges_df, "n", "row_from", "row_to") == [
        (0, 1, 11),
        (20, 1, 11),
        (20, 11, 21),
        *((25_001, row, row + 1) for row in range(1, 25_002)),
    ]


@pytest.mark.parametrize(
    "keys",
    [
        [5],
        [1, 2, 3],
        [number**3 for number in range(-2000, 3000)],
        range(2**63 - 500, 2**63),
    ],
    ids=["one", "fewer than ranges", "uneven", "beyond doubles"],
)
def test_key_ranges_are_balanced_with_exact_row_counts(spark, keys):
    ranges = collect_sorted_rows(
        build_balanced_key_ranges(make_df(spark, "key bigint", zip(keys)), "key", 16)
    )
    range_numbers, bounds, counts = zip(*ranges)
    cumulative_counts = [bisect_right(keys, bound) for bound in bounds]
    assert range_numbers == tuple(range(1, 17))
    assert set(bounds) <= set(keys) and bounds[-1] == keys[-1]
    assert list(accumulate(counts)) == cumulative_counts
    assert all(
        abs(count - number * len(keys) / 16) <= 0.005 * len(keys) + 1
        for number, count in zip(range_numbers, cumulative_counts)
    )


def test_empty_table_has_no_key_ranges(spark):
    assert build_balanced_key_ranges(
        make_df(spark, "key bigint", []), "key", 16
    ).isEmpty()


@pytest.mark.usefixtures("any_size")
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_standard_join(spark, how):
    large_df = make_df(
        spark, "key int, n int", [([7, 7, 7, None, n][n % 5], n) for n in range(100)]
    )
    lookup_df = make_df(
        spark,
        "key int, name string",
        [(7, "hot"), (7, "again"), (9, "cold"), (None, "none"), (-1, "unused")],
    )
    assert collect_sorted_rows(
        Lookup(lookup_df, ["key"]).join(large_df, how, ["n"])
    ) == collect_sorted_rows(large_df.join(lookup_df, "key", how))


@pytest.mark.usefixtures("as_if_large")
def test_lookup_salts_hot_key_across_partitions(spark):
    large_df = make_df(spark, "key int, n int", [(7, n) for n in range(400)])
    joined_df = Lookup(make_df(spark, "key int", [(7,)]), ["key"]).join(
        large_df, "inner", ["n"]
    )
    partition_counts_df = (
        joined_df.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_counts_df.collect()) < 200


@pytest.mark.usefixtures("as_if_large")
def test_hot_keys_with_known_counts_are_salted_under_different_join_key_name(spark):
    hot_keys = HotKeys(
        make_df(spark, "id int, members bigint", [(7, 400), (7, 5), (9, 1)]),
        ["id"],
        size="members",
    )
    large_df = make_df(
        spark, "key int, n int", [(9, -1), (None, -2), *((7, n) for n in range(400))]
    )
    lookup_df = make_df(spark, "key int, name string", [(7, "hot"), (9, "cold")])
    joined_df = hot_keys.join(large_df, lookup_df, ["key"], "left", ["n"])
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        large_df.join(lookup_df, "key", "left")
    )
    assert (
        max(
            count
            for _, count in joined_df.selectExpr("spark_partition_id()")
            .groupBy(1)
            .count()
            .collect()
        )
        < 200
    )


def test_hot_keys_are_counted_only_when_skew_is_possible(spark, monkeypatch):
    row_counts = []
    monkeypatch.setattr(lookup, "ROWS_PER_TASK", 10)
    monkeypatch.setattr(
        lookup, "_crowded_cells", lambda df, *_: row_counts.append(df.count())
    )
    for df in (spark.range(10), spark.range(12)):
        HotKeys(df, ["id"])
        HotKeys(df, ["id"], size="id")
    assert row_counts == [12, 2]


def test_lookup_compares_uncompressed_size_to_broadcast_threshold(spark):
    compressible_df = spark.range(40).selectExpr("id", f"repeat('x', {2**20}) AS text")
    assert get_broadcast_threshold(spark) == 32 * 2**20
    assert (
        Lookup(compressible_df.filter("id < 2"), ["id"]).is_small
        and not Lookup(compressible_df, ["id"]).is_small
    )


def test_find_reachable_nodes_handles_long_chains_and_cycles(spark):
    edges = [(node, node + 1) for node in range(20)] + [
        (20, 10),
        (50, 51),
        (60, 60),
        (70, 5),
    ]
    reachable_df = find_reachable_nodes(
        make_df(spark, "node int", [(0,), (60,), (99,)]),
        make_df(spark, "node int, successor int", edges),
    )
    assert collect_sorted_rows(reachable_df) == list(zip([*range(21), 60, 99]))


@pytest.mark.usefixtures("any_size")
def test_each_node_resolves_to_its_terminal_node(spark):
    edges_df = make_df(
        spark,
        "node int, successor int",
        [(node, node + 1) for node in range(9)] + [(30, 4), (40, 40)],
    )
    assert collect_sorted_rows(resolve_terminal_nodes(edges_df)) == [
        (node, 9) for node in [*range(9), 30]
    ] + [(40, 40)]


@pytest.mark.usefixtures("any_size")
def test_interval_gaps_match_brute_force_reference(spark):
    rng = random.Random(3)
    intervals = [
        (start, start + rng.randrange(-2, 9)) for start in rng.choices(range(300), k=80)
    ]
    covered = {
        half_step
        for start, end in intervals
        for half_step in range(2 * start, 2 * end + 1)
    }
    ends = sorted(
        half_step // 2 for half_step in covered if half_step + 1 not in covered
    )
    starts = sorted(
        half_step // 2 for half_step in covered if half_step - 1 not in covered
    )
    df = make_df(
        spark,
        "flow string, first int, last int",
        [("f", *interval) for interval in [*intervals, (None, 999)]],
    )
    assert collect_sorted_rows(find_interval_gaps(df, ["flow"], "first", "last")) == [
        ("f", *gap) for gap in zip(ends, starts[1:])
    ]


def test_upsert_replaces_whole_rows_on_composite_key_and_is_idempotent(spark):
    schema = "a int, b int, version int, text string"
    target_df = make_df(
        spark,
        schema,
        [(1, 1, 5, "old"), (1, 2, 5, "newer"), (1, 3, 5, "dated"), (2, 1, 5, "alone")],
    )
    source_df = make_df(
        spark,
        schema,
        [
            (1, 1, 5, None),
            (1, 2, 4, "stale"),
            (1, 3, None, "undated"),
            (3, 1, None, None),
        ],
    )
    merged_df = upsert(target_df, source_df, ["a", "b"], version="version")
    assert collect_sorted_rows(merged_df) == [
        (1, 1, 5, None, "UPDATED"),
        (1, 2, 5, "newer", "KEPT"),
        (1, 3, 5, "dated", "KEPT"),
        (2, 1, 5, "alone", "KEPT"),
        (3, 1, None, None, "INSERTED"),
    ]
    assert collect_sorted_rows(
        upsert(merged_df, source_df, ["a", "b"], "version").drop("action")
    ) == collect_sorted_rows(merged_df.drop("action"))
    assert (1, 2, 4, "stale", "UPDATED") in collect_sorted_rows(
        upsert(target_df, source_df, ["a", "b"])
    )


def test_find_new_rows_handles_duplicate_and_null_target_keys(spark):
    target_df = make_df(spark, "key int", [(1,), (1,), (None,)])
    assert collect_sorted_rows(
        find_new_rows(make_df(spark, "key int", [(1,), (2,)]), target_df, ["key"])
    ) == [(2,)]


def test_soft_delete_flag_is_cleared_when_key_reappears(spark):
    target_df = make_df(
        spark,
        "key int, is_deleted boolean",
        [(1, False), (2, False), (3, True), (4, True), (5, None)],
    )
    source_keys_df = make_df(spark, "key int", [(1,), (3,), (3,), (5,), (6,)])
    assert collect_sorted_rows(flag_deleted(target_df, source_keys_df, ["key"])) == [
        (1, False),
        (2, True),
        (3, False),
        (4, True),
        (5, False),
    ]
    assert collect_sorted_rows(changed_flags(target_df, source_keys_df, ["key"])) == [
        (2, True),
        (3, False),
    ]


def test_conform_reorders_casts_drops_and_adds_columns(spark):
    conformed_df = conform(
        make_df(spark, "extra int, ID int", [(0, 7)]),
        parse_schema("name string, id bigint"),
    )
    assert (conformed_df.dtypes, collect_sorted_rows(conformed_df)) == (
        [("name", "string"), ("id", "bigint")],
        [(None, 7)],
    )


def test_conform_text_reports_first_invalid_field(spark):
    raw_df = make_df(
        spark, "x string, y string", [("1.0", None), ("2", "maybe"), ("no", "no")]
    )
    assert collect_sorted_rows(
        conform_text(raw_df, parse_schema("id bigint, flag boolean"))
    ) == [
        (None, None, "id", "no"),
        (1, None, None, None),
        (2, None, "flag", "maybe"),
    ]
