from bisect import bisect_left
from collections import Counter

import pyarrow.parquet as pq
import pytest

from quayside.llm.sharding import assign_shards, build_hash_ring, write_shards
from quayside.operators import ordered
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, prose
from tests.support import collect_sorted_rows


def test_shard_assignment_matches_reference_consistent_hashing(spark):
    keys = spark.range(503).toDF("doc_id")
    num_shards = 7
    ring = build_hash_ring(num_shards, virtual_nodes=4)
    capacity = [
        503 // num_shards + (shard < 503 % num_shards) for shard in range(num_shards)
    ]
    expected = {}
    hashed_keys = collect_sorted_rows(
        keys, "shiftrightunsigned(xxhash64(doc_id), 2)", "doc_id"
    )
    ring_positions = sorted(
        (bisect_left(ring, (key_hash,)) % len(ring), key_hash, key)
        for key_hash, key in hashed_keys
    )
    for max_probes in (1, len(ring)):
        for node_index, _, key in ring_positions:
            candidates = (
                ring[(node_index + step) % len(ring)][1] for step in range(max_probes)
            )
            if (
                key not in expected
                and (shard := next((s for s in candidates if capacity[s]), None))
                is not None
            ):
                expected[key] = shard
                capacity[shard] -= 1
    assert (
        dict(
            collect_sorted_rows(
                assign_shards(keys, num_shards, virtual_nodes=4), "doc_id", "shard"
            )
        )
        == expected
    )


def test_adding_shard_reassigns_few_keys_and_load_is_bounded(spark):
    keys = spark.range(20_000).toDF("doc_id")
    before, after = (
        dict(
            collect_sorted_rows(
                assign_shards(keys, num_shards, slack=0.05), "doc_id", "shard"
            )
        )
        for num_shards in (20, 21)
    )
    assert max(Counter(before.values()).values()) <= 1050
    assert sum(before[key] != after[key] for key in before) < 2 * 20_000 / 21


@pytest.mark.usefixtures("as_if_large")
def test_skewed_key_and_edge_cases_are_balanced_with_contiguous_slots(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        *[(7, "copy")] * 40,
        (None, None),
        (None, prose(1, 20_000)),
    ]
    docs = documents(spark, rows).selectExpr("*", "'old' AS SHARD")
    assigned = assign_shards(docs, 4)
    assert collect_sorted_rows(assigned.drop("shard", "slot")) == collect_sorted_rows(
        docs.drop("SHARD")
    )
    assert collect_sorted_rows(assigned, "shard", "slot") == sorted(
        (n % 4, n // 4) for n in range(len(rows))
    )
    assert collect_sorted_rows(
        assign_shards(docs.repartition(5), 4)
    ) == collect_sorted_rows(assigned)

    write_shards(assigned, str(tmp_path / "shards"))
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path / "shards" / "shard=3")), "slot"
    ) == [(n,) for n in range(12)]


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("rows_per_task", [40, 1000])
def test_write_shards_preserves_slot_order_without_extra_shuffle(
    spark, tmp_path, monkeypatch, rows_per_task
):
    monkeypatch.setattr(ordered, "ROWS_PER_TASK", rows_per_task)
    keys = spark.range(900).toDF("doc_id")
    path = tmp_path / "shards"
    write_shards(assign_shards(keys, 3, virtual_nodes=16), str(path), in_order=True)
    assert collect_sorted_rows(
        spark.read.parquet(str(path)), "doc_id"
    ) == collect_sorted_rows(keys)
    assert len(list(path.glob("*/*.parquet"))) > 3
    for shard in range(3):
        files = sorted(path.glob(f"shard={shard}/*.parquet"))
        assert [
            slot for file in files for slot in pq.read_table(file)["slot"].to_pylist()
        ] == list(range(300))


def test_accepts_empty_input_and_rejects_invalid_shard_counts(spark):
    assert assign_shards(documents(spark, []), 40).isEmpty()
    for num_shards in (0, 10**6):
        with pytest.raises(ValueError):
            assign_shards(documents(spark, []), num_shards)
