from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlsplit

import pytest

from quayside.session import run_concurrently
from quayside.sources import keyed_tables
from quayside.sources.files import HadoopFileSystem
from quayside.sources.scratch import materialize, scratch_scope, shared_folder
from quayside.sources.warehouse import Warehouse
from tests.builders import make_deal
from tests.support import make_df, collect_sorted_rows, write_inputs


def make_versioned_df(spark, *rows):
    return make_df(spark, "part string, key int, version int", rows).coalesce(1)


def test_failed_overwrite_leaves_table_unchanged(spark, warehouse):
    table = warehouse.table("test", "t")
    table.overwrite(make_versioned_df(spark, ("a", 1, 1)))
    with pytest.raises(Exception, match="source broke"):
        table.overwrite(
            table.read().selectExpr(
                "part", "key", "CAST(raise_error('source broke') AS INT) AS version"
            )
        )
    assert collect_sorted_rows(warehouse.table("test", "t").read()) == [("a", 1, 1)]
    assert [path.name for path in Path(warehouse.path, "test", "t").iterdir()] == [
        "current"
    ]


@pytest.mark.parametrize("renames_made", range(1, 6))
def test_next_read_completes_interrupted_commit(
    spark, warehouse, monkeypatch, renames_made
):
    table = warehouse.table("test", "t", partition_by=["part"])
    original_move = HadoopFileSystem.move
    completed_moves = []
    table.overwrite(make_versioned_df(spark, ("a", 1, 1), ("b", 1, 1), ("kept", 1, 1)))

    def move_until_interrupted(fs, source, target):
        if len(completed_moves) == renames_made:
            raise KeyboardInterrupt
        completed_moves.append(original_move(fs, source, target))

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(HadoopFileSystem, "move", move_until_interrupted)
        table.replace_where(
            "part != 'kept'", make_versioned_df(spark, ("b", 2, 2), ("c", 2, 2))
        )
    assert collect_sorted_rows(warehouse.table("test", "t").read()) == [
        ("b", 2, 2),
        ("c", 2, 2),
        ("kept", 1, 1),
    ]


def test_table_is_plain_parquet_and_retains_replaced_data(spark, warehouse):
    table = warehouse.table("test", "t")
    table.overwrite(make_versioned_df(spark, ("a", 1, 1)))
    table.overwrite(table.read().selectExpr("part", "key + 1 AS key", "version"))
    table.append_records([{"key": 3, "note": "new"}], {"key": "int", "note": "string"})
    assert collect_sorted_rows(table.read(), "key", "note") == [(2, None), (3, "new")]
    assert collect_sorted_rows(spark.read.parquet(f"{table.path}/current"), "key") == [
        (2,),
        (3,),
    ]
    assert collect_sorted_rows(
        spark.read.parquet(f"{table.path}/replaced", recursiveFileLookup=True), "key"
    ) == [(1,)]


def test_replace_where_does_not_rewrite_other_partitions(spark, tmp_path):
    table = Warehouse(spark, str(tmp_path / "odd [place] 100%")).table(
        "test", "t", partition_by=["part"]
    )
    unaffected_rows = [("", 1, 1), ("007", 1, 1), ("a b/c=%41{}*", 1, 1)]
    table.overwrite(
        make_versioned_df(
            spark, *unaffected_rows, ("emptied", 1, 1), ("replaced", 1, 1)
        )
    )
    files_before = set(table.read().inputFiles())
    table.replace_where(
        "part IN ('emptied', 'replaced')", make_versioned_df(spark, ("replaced", 2, 2))
    )
    assert collect_sorted_rows(table.read()) == [*unaffected_rows, ("replaced", 2, 2)]
    assert len(files_before & set(table.read().inputFiles())) == len(unaffected_rows)


def test_merge_rewrites_only_affected_key_ranges(spark, warehouse, monkeypatch):
    monkeypatch.setattr(keyed_tables, "KEYS_PER_RANGE", 10)
    table = warehouse.keyed_table("test", "t", ["key"])
    table.merge_newest(
        make_versioned_df(spark, *(("old", key, 1) for key in range(120))), ["version"]
    )
    files_before = set(table.read().inputFiles())
    table.merge_newest(
        make_versioned_df(spark, ("new", 3, 2), ("stale", 55, 0), ("new", 500, 1)),
        ["version"],
    )
    assert {
        file.split("/")[-3] for file in files_before - set(table.read().inputFiles())
    } == {"key_range=0", "key_range=5"}
    assert collect_sorted_rows(table.read().filter("part != 'old'")) == [
        ("new", 3, 2),
        ("new", 500, 1),
    ]
    assert table.read().count() == 121


def test_append_missing_skips_existing_keys(spark, warehouse):
    table = warehouse.table("test", "t")
    table.append_missing(make_versioned_df(spark, ("a", 1, 1)), ["key"])
    table.append_missing(make_versioned_df(spark, ("b", 1, 2), ("b", 2, 2)), ["key"])
    assert collect_sorted_rows(table.read()) == [("a", 1, 1), ("b", 2, 2)]


def test_working_copy_does_not_modify_partitioned_input(spark, tmp_path, warehouse):
    unpartitioned_dir = write_inputs(
        tmp_path / "plain",
        wh_deals=[make_deal(1, 1), make_deal(2, 2, feed="CANADA/HIST")],
    )
    data_dir = tmp_path / "partitioned"
    spark.read.parquet(f"{unpartitioned_dir}/wh_deals.parquet").write.partitionBy(
        "region"
    ).parquet(f"{data_dir}/wh_deals.parquet")
    paths_before = sorted(data_dir.rglob("*"))
    table = warehouse.table("test", "t", partition_by=["region", "slice"]).start_from(
        str(data_dir), "wh_deals"
    )
    table.replace_where(
        "region = 'US'", table.read().filter("region = 'US'").replace(1, 5, "id")
    )
    assert collect_sorted_rows(
        table.start_from(str(data_dir), "wh_deals").read(), "region", "id"
    ) == [("CANADA", 2), ("US", 5)]
    assert sorted(data_dir.rglob("*")) == paths_before


def test_folder_names_prevent_path_traversal_and_collisions(warehouse):
    names = ["..", "../x", "a/b", "a%2Fb", "", "_hidden", "."]
    folders = [Path(warehouse.folder("layer", name)).resolve() for name in names]
    assert len(set(folders)) == len(names)
    assert {folder.parent for folder in folders} == {
        Path(warehouse.path, "layer").resolve()
    }


def test_scratch_data_is_written_to_shared_folder_and_deleted_on_scope_exit(spark):
    unscoped_df = materialize(spark.range(3))
    with scratch_scope():
        [scoped_df] = run_concurrently(spark, [lambda: materialize(spark.range(3))])
        scratch_file = Path(urlsplit(scoped_df.inputFiles()[0]).path)
        assert scratch_file.is_file() and scratch_file.is_relative_to(
            urlsplit(shared_folder(spark)).path
        )
    assert not scratch_file.exists()
    assert unscoped_df.count() == 3


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


def test_run_concurrently_completes_other_actions_when_one_fails(spark):
    completed = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [lambda: 1 / 0, *[lambda: completed.append(True)] * 20])
    assert len(completed) == 20
