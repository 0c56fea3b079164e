"""Warehouse table locations and working copies of input tables."""

from __future__ import annotations

from collections.abc import Sequence
from urllib.parse import quote

from pyspark.sql import DataFrame, SparkSession

from quayside.schemas.crm import FEED_KEY
from quayside.schemas.erp import AGING_LINES
from quayside.sources.inputs import read_input
from quayside.sources.keyed_tables import KeyRangeTable
from quayside.sources.scratch import scratch_path
from quayside.sources.table import Table

# Maps each input table that jobs modify to its working copy: (layer, name, columns). The columns are
# the merge keys in the ODS layer and the partition columns elsewhere.
_WORKING_COPIES = {
    "wh_deals": ("crm", "wh_deals", FEED_KEY),
    "ods_aging_period_lines": ("ods", AGING_LINES.name, [AGING_LINES.key]),
    "batch_parameters": ("control", "batch_parameters", ()),
    "run_ledger": ("control", "run_ledger", ()),
}


class Warehouse:
    """A directory of tables, organized into layers such as ``crm``, ``ods``, ``control`` and ``quarantine``.

    If no path is given, uses a temporary warehouse in the shared scratch directory, which lasts until the
    application exits.
    """

    def __init__(self, spark: SparkSession, path: str | None = None) -> None:
        self.spark = spark
        self.path = path.rstrip("/") if path else scratch_path(spark, "warehouse")

    def folder(self, layer: str, name: str) -> str:
        """Return the directory for ``name``. Names may come from data, so each is escaped as one path segment."""
        segment = quote(name, safe="")
        if segment.startswith((".", "_")):
            segment = f"%{ord(segment[0]):X}{segment[1:]}"
        return f"{self.path}/{layer}/{segment or '%'}"

    def table(self, layer: str, name: str, partition_by: Sequence[str] = ()) -> Table:
        """Return a handle to the named table, which may not exist yet."""
        return Table(self.spark, self.folder(layer, name), partition_by)

    def keyed_table(self, layer: str, name: str, keys: Sequence[str]) -> KeyRangeTable:
        """Return a handle to the named merge target, which may not exist yet."""
        return KeyRangeTable(self.spark, self.folder(layer, name), keys)

    def working_copy(self, input_name: str, data_dir: str | None = None) -> Table:
        """Return the working copy of an input table, seeded from the input if ``data_dir`` is given."""
        layer, name, columns = _WORKING_COPIES[input_name]
        table = (self.keyed_table if layer == "ods" else self.table)(
            layer, name, columns
        )
        return table.start_from(data_dir, input_name) if data_dir else table


def read_current_table(
    spark: SparkSession, data_dir: str, input_name: str, warehouse_dir: str | None
) -> DataFrame:
    """Read the working copy of a mutable input table, falling back to the original input if there is none."""
    if (
        warehouse_dir
        and (table := Warehouse(spark, warehouse_dir).working_copy(input_name)).exists()
    ):
        return table.read()
    return read_input(spark, data_dir, input_name)
