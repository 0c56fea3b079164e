"""Write events to the append-only run ledger. Flows within one application may write concurrently."""

from __future__ import annotations

import logging
import time
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from quayside.functions.sql_text import literal, named
from quayside.operators.conform import conform
from quayside.operators.ordered import number_rows
from quayside.plans.runs.status import IS_BATCH_EVENT, RUN_KEY
from quayside.schemas.control import COMPLETED, ERRORS, FAILED, RUN_LEDGER, RUNNING
from quayside.sources.scratch import scratch_scope
from quayside.sources.small import create_dataframe
from quayside.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_COUNTERS = ("event_seq", "batch_id", "job_id")

# The highest ids this application has allocated per ledger, including ids that are not yet persisted.
_allocated_ids: dict[str, dict[str, int]] = {}


class RunLedger:
    """Access to the warehouse's run ledger and ``errors`` table for a run that started at ``as_of``.

    With ``data_dir``, a warehouse that has no ledger yet starts with a working copy of the input ledger.
    """

    def __init__(
        self, warehouse: Warehouse, as_of: datetime, data_dir: str | None = None
    ) -> None:
        self.as_of = as_of
        self.errors = warehouse.table("control", "errors")
        self._table = warehouse.working_copy("run_ledger", data_dir)
        self._started = time.monotonic()
        self._has_read_counters = False

    def events(self) -> DataFrame:
        """Return all events recorded so far."""
        return (
            self._table.read()
            if self._table.exists()
            else create_dataframe(self._table.spark, [], RUN_LEDGER)
        )

    def now(self) -> datetime:
        """Return the run's start time plus the elapsed time."""
        return self.as_of + timedelta(seconds=int(time.monotonic() - self._started))

    def with_new_ids(
        self, df: DataFrame, counters: Sequence[str], order_by: Sequence[str]
    ) -> DataFrame:
        """Assign new consecutive ids to the rows, in ``order_by`` order, for each counter (such as ``job_id``)."""
        numbered, count = number_rows(df, order_by, "_number")
        ids = {
            counter: F.expr(f"_number + {self._reserve(counter, count)}")
            for counter in counters
        }
        return numbered.withColumns(ids).drop("_number")

    @scratch_scope()
    def append(self, events: DataFrame, new_id: str | None = None) -> DataFrame:
        """Append rows as events and return them as stored. ``new_id`` names an id column to generate for each row."""
        timestamped = conform(
            events.select("*", *named(event_time=literal(self.now()))), RUN_LEDGER
        )
        counters = ["event_seq", new_id] if new_id else ["event_seq"]
        numbered = self.with_new_ids(
            timestamped, counters, order_by=[*RUN_KEY, "job_source"]
        )
        return self._table.append(numbered)

    def record(self, event: dict) -> None:
        """Append a single event for the current run."""
        metadata = {"event_seq": self.next_id("event_seq"), "event_time": self.now()}
        self._table.append_records([event | metadata], RUN_LEDGER)

    def next_id(self, counter: str) -> int:
        """Allocate the next ``event_seq``, ``batch_id`` or ``job_id``."""
        return self._reserve(counter, 1) + 1

    def last_id(self, counter: str) -> int:
        """Return the highest allocated value of a counter."""
        return self._reserve(counter, 0)

    @contextmanager
    def batch(self, flow: str, batch_name: str, **details: object) -> Iterator[Batch]:
        """Record a batch as RUNNING on entry and as COMPLETED or FAILED on exit.

        ``details`` are additional ledger columns. If they include ``batch_id``, no new id is allocated. If the
        batch fails, the exception is recorded in the error table and re-raised.
        """
        row = {
            "flow": flow,
            "batch_name": batch_name,
            "start_date": self.now(),
        } | details
        if "batch_id" not in row:
            row["batch_id"] = self.next_id("batch_id")
        self.record(row | {"status": RUNNING})
        try:
            yield Batch(self, row)
        except BaseException as error:
            self._close(row, FAILED)
            summary = f"{type(error).__name__}: {error}".partition("\n")[0]
            self.errors.append_records([row | {"error_summary": summary}], ERRORS)
            raise
        self._close(row, COMPLETED)

    def unfinished_batch(self, **filters: str) -> Row | None:
        """Return the latest matching batch (``batch_id``, ``start_date``, ``runs``) if not completed, else None."""
        predicates = [
            f"{column} = {literal(value)}" for column, value in filters.items()
        ]
        latest = (
            self.events()
            .filter(" AND ".join([IS_BATCH_EVENT, *predicates]))
            .groupBy("batch_id")
            .agg(
                *named(
                    start_date="max_by(start_date, event_seq)",
                    status="max_by(status, event_seq)",
                    runs=f"count(DISTINCT IF(status = '{RUNNING}', event_seq, NULL))",
                )
            )
            .orderBy(F.desc("batch_id"))
            .first()
        )
        return latest if latest and latest.status != COMPLETED else None

    def _close(self, row: dict, status: str) -> None:
        logger.info(
            "%s batch %s of %s: %s",
            row["batch_name"],
            row["batch_id"],
            row["flow"],
            status,
        )
        self.record(row | {"status": status, "end_date": self.now()})

    def _reserve(self, counter: str, count: int) -> int:
        """Reserve the next ``count`` values of a counter and return its previous value."""
        with self._table.lock:
            max_ids = _allocated_ids.setdefault(
                self._table.path, dict.fromkeys(_COUNTERS, 0)
            )
            if not self._has_read_counters:
                max_ids |= {
                    name: max(max_ids[name], value or 0)
                    for name, value in self._highest_stored().items()
                }
                self._has_read_counters = True
            max_ids[counter] += count
            return max_ids[counter] - count

    def _highest_stored(self) -> dict[str, int | None]:
        """Return each counter's maximum across both tables, since a crash can leave a job id only in ``errors``."""
        counter_schema = dict.fromkeys(_COUNTERS, "bigint")
        stored = [
            conform(table.read(), counter_schema)
            for table in (self._table, self.errors)
            if table.exists()
        ]
        max_ids = named(**{counter: f"max({counter})" for counter in _COUNTERS})
        return (
            reduce(DataFrame.union, stored).agg(*max_ids).first().asDict()
            if stored
            else {}
        )


class Batch:
    """A running batch. Its jobs may run in several threads."""

    def __init__(self, ledger: RunLedger, row: dict) -> None:
        self.id: int = row["batch_id"]
        self.as_of = ledger.as_of
        self._ledger = ledger
        self._key = {name: row[name] for name in ("flow", "batch_name", "batch_id")}

    @contextmanager
    def job(self, source: str, target: str) -> Iterator[None]:
        """Record a job of this batch as RUNNING on entry and as COMPLETED or FAILED on exit."""
        ledger, status = self._ledger, FAILED
        job_details = {"job_source": source, "job_target": target, "job_type": "SPARK"}
        row = (
            self._key
            | job_details
            | {"job_id": ledger.next_id("job_id"), "start_date": ledger.now()}
        )
        ledger.record(row | {"status": RUNNING})
        try:
            yield
            status = COMPLETED
        finally:
            ledger.record(row | {"status": status, "end_date": ledger.now()})
