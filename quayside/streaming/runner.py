"""Start streaming queries with checkpoints stored in the warehouse."""

from __future__ import annotations

from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from quayside.sources.warehouse import Warehouse

_SHUFFLE_PARTITIONS_KEY = "spark.sql.shuffle.partitions"


def start(
    writer: DataStreamWriter,
    warehouse: Warehouse,
    name: str,
    every: str | None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Start a query with trigger interval ``every`` (e.g. ``"1 minute"``), or with ``availableNow`` if unset.

    Spark fixes the number of state partitions to the session's shuffle partition count on first start, and
    writes all of them in every micro-batch. Use ``state_partitions`` to override it for queries with small state.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = writer.option(
        "checkpointLocation", warehouse.folder("checkpoints", name)
    ).trigger(**trigger)
    if state_partitions is None:
        return writer.start()

    conf = warehouse.spark.conf
    original_partitions = conf.get(_SHUFFLE_PARTITIONS_KEY)
    conf.set(_SHUFFLE_PARTITIONS_KEY, state_partitions)
    try:
        return writer.start()
    finally:
        conf.set(_SHUFFLE_PARTITIONS_KEY, original_partitions)
