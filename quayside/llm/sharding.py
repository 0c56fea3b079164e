"""Sharding by consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018).

Each shard owns many virtual nodes on a hash ring, and a key maps to the first node at or after its hash. Once a
shard is full, further keys overflow clockwise to the first node whose shard has spare capacity.

All keys in an arc (the range between two adjacent nodes) share a probe sequence, so overflow is resolved from
per-arc row counts, whose number depends only on the ring size. Rows are processed with DataFrame functions only:
they are counted, then shuffled once to be ranked within their arc, and the rank determines both shard and slot.
An arc assigned entirely to one shard has a known slot offset, so the same shuffle also puts it in slot order.
Only the remaining rows need a second shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from quayside.functions.sql_text import quoted
from quayside.llm.constants import constant_table
from quayside.operators import ordered

VIRTUAL_NODES = 128

# Bounds everything this module collects or broadcasts: at most three small rows per virtual node.
MAX_RING_POINTS = 2**20

RING_BITS = 62

_RUN_COLUMNS = {
    "arc": "int",
    "first_rank": "long",
    "last_rank": "long",
    "shard": "int",
    "first_slot": "long",
}


def assign_shards(
    df: DataFrame,
    num_shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = VIRTUAL_NODES,
) -> DataFrame:
    """Add or replace ``shard`` (0 to ``num_shards`` - 1) and ``slot`` (consecutive from 0 within each shard).

    Each shard holds at most ``1 + slack`` times the average row count, rounded up. With no slack, row counts
    differ by at most one. More slack means fewer keys are reassigned when rows or shards are added.

    Every row is assigned, including those with a null key. Rows with the same key go to the same shard until it
    is full, ordered by content hash. The result is independent of input partitioning. Each shard's slots
    increase across output partitions.
    """
    if num_shards < 1 or virtual_nodes < 1 or slack < 0:
        raise ValueError(
            "shards and virtual_nodes must be positive, and slack must not be negative"
        )
    if num_shards * virtual_nodes > MAX_RING_POINTS:
        raise ValueError(
            f"a ring has at most {MAX_RING_POINTS} points; use fewer virtual nodes"
        )
    spark = df.sparkSession
    ring = build_hash_ring(num_shards, virtual_nodes)

    data_cols = [
        quoted(name) for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    ring_position = F.shiftrightunsigned(F.xxhash64(quoted(key)), 64 - RING_BITS)
    with_arcs = _with_arc(
        spark,
        df.select(F.struct(*data_cols).alias("row"), ring_position.alias("place")),
        ring,
    )
    arc_counts = dict(with_arcs.groupBy("arc").count().collect())

    leading_runs, trailing_runs = _split_leading_whole_arcs(
        _allocate_runs(arc_counts, [shard for _, shard in ring], num_shards, slack),
        arc_counts,
    )
    leading_runs_df, trailing_runs_df = (
        constant_table(spark, _RUN_COLUMNS, runs)
        for runs in (leading_runs, trailing_runs)
    )
    output_exprs = "row.*", "shard", "first_slot + rank - first_rank AS slot"

    leading_rows = with_arcs.join(
        F.broadcast(leading_runs_df), "arc"
    ).repartitionByRange("shard", "first_slot")
    leading = _rank_within_groups(
        leading_rows, ["shard", "first_slot"], ordered.ROWS_PER_TASK
    )
    trailing_rows = with_arcs.join(F.broadcast(trailing_runs_df), "arc", "left_semi")
    ranked = _rank_within_groups(
        trailing_rows,
        ["arc"],
        max((arc_counts[arc] for arc, *_ in trailing_runs), default=0),
    )
    trailing = ranked.join(F.broadcast(trailing_runs_df), "arc").filter(
        "rank BETWEEN first_rank AND last_rank"
    )
    return leading.selectExpr(*output_exprs).union(
        trailing.selectExpr(*output_exprs).repartitionByRange("shard", "slot")
    )


def write_shards(assigned: DataFrame, path: str, in_order: bool = False) -> None:
    """Write one directory per shard, sorted by slot. Large shards are split across multiple tasks and files.

    Set ``in_order`` when the input comes directly from ``assign_shards`` to avoid another shuffle.
    """
    partitioned = assigned if in_order else assigned.repartitionByRange("shard", "slot")
    partitioned.sortWithinPartitions("shard", "slot").write.partitionBy(
        "shard"
    ).parquet(path)


def build_hash_ring(num_shards: int, virtual_nodes: int) -> list[tuple[int, int]]:
    """Return ``(position, shard)`` pairs in clockwise order. A shard's positions do not depend on ``num_shards``."""
    return sorted(
        (xxh3_64_intdigest(f"{shard}:{node}".encode()) >> (64 - RING_BITS), shard)
        for shard in range(num_shards)
        for node in range(virtual_nodes)
    )


def _with_arc(
    spark: SparkSession, df: DataFrame, ring: list[tuple[int, int]]
) -> DataFrame:
    """Add ``arc``, the index of the next node clockwise. Equal-width bins turn the range join into an equi-join."""
    bin_shift = RING_BITS - (len(ring).bit_length() - 1)
    arc_ends = [position for position, _ in ring] + [2**RING_BITS - 1]
    arc_bins = (
        (bin_id, prev_end, end, arc % len(ring))
        for arc, (prev_end, end) in enumerate(
            zip([-1, *arc_ends], arc_ends, strict=False)
        )
        for bin_id in range((prev_end + 1) >> bin_shift, (end >> bin_shift) + 1)
    )
    arcs = constant_table(
        spark,
        {"cell": "long", "arc_after": "long", "arc_end": "long", "arc": "int"},
        arc_bins,
    )
    joined = df.withColumn("cell", F.shiftright("place", bin_shift)).join(
        F.broadcast(arcs), "cell"
    )
    return joined.filter("place > arc_after AND place <= arc_end").select(
        "row", "place", "arc"
    )


def _rank_within_groups(
    df: DataFrame, group_by: list[str], max_group_size: int
) -> DataFrame:
    with_tiebreaker = df.withColumn("tie", F.xxhash64(F.to_json("row")))
    return ordered.with_window_columns(
        with_tiebreaker,
        group_by,
        ["place", "tie"],
        {"rank": ordered.position()},
        group_bound=max_group_size,
    )


def _split_leading_whole_arcs(
    runs: Iterable[tuple], arc_counts: dict[int, int]
) -> tuple[list[tuple], list[tuple]]:
    """Split runs into ``(leading, trailing)`` at each shard's first arc that is partial or too large for one task."""
    leading_runs = []
    trailing_runs = []
    split_shards = set()
    for run in runs:
        arc, first_rank, last_rank, shard, _ = run
        if (
            last_rank - first_rank + 1 < arc_counts[arc]
            or arc_counts[arc] > ordered.ROWS_PER_TASK
        ):
            split_shards.add(shard)
        (trailing_runs if shard in split_shards else leading_runs).append(run)
    return leading_runs, trailing_runs


def _allocate_runs(
    arc_counts: dict[int, int], arc_owners: list[int], num_shards: int, slack: float
) -> Iterator[tuple]:
    """Yield ``(arc, first_rank, last_rank, shard, first_slot)`` runs: primary shard assignments, then overflow."""
    total_rows = sum(arc_counts.values())
    base_capacity, remainder = divmod(total_rows + ceil(total_rows * slack), num_shards)
    capacity = [base_capacity + (shard < remainder) for shard in range(num_shards)]
    load = [0] * num_shards
    allocated = dict.fromkeys(arc_counts, 0)

    for max_probes in (1, len(arc_owners)):
        for arc in sorted(arc_counts):
            for probe in range(max_probes):
                shard = arc_owners[(arc + probe) % len(arc_owners)]
                if run_length := min(
                    arc_counts[arc] - allocated[arc], capacity[shard] - load[shard]
                ):
                    yield arc, allocated[arc] + 1, allocated[
                        arc
                    ] + run_length, shard, load[shard]
                    allocated[arc] += run_length
                    load[shard] += run_length
                if allocated[arc] == arc_counts[arc]:
                    break
