"""Ingestion from an offset-paginated JSON API: executors fetch the pages and land the raw responses."""

import json
import sys
import time
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from datetime import datetime
from urllib.error import HTTPError
from urllib.parse import urlencode
from urllib.request import urlopen

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession

from quayside.functions.sql_text import literal, literal_list, named
from quayside.schemas.crm import PAGES
from quayside.sources.scratch import materialize

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

PAGE_SIZE = 500

_FETCHED_PAGES_SCHEMA = """stretch bigint, page_no bigint, pull_id bigint, entity string, region string, slice string,
    status_filter string, start_offset bigint, body string, resume_at bigint"""


@dataclass(frozen=True)
class Pull:
    """A single paginated extract of a feed, optionally restricted by a saved filter and a deal status."""

    pull_id: int
    entity: str
    region: str
    slice: str
    filter_id: str | None = None
    status: str | None = None


# Takes (pull, start offset, page size) and returns the response body, or None if there is no response.
PageSource = Callable[[Pull, int, int], str | None]


@dataclass(frozen=True)
class HttpPageSource:
    """A page source for ``<base_url>/<entity>?start=&limit=``, with one API token per region.

    HTTP 429, 5xx and connection errors are retried with linear backoff. A request that ultimately fails returns
    an error body, which marks its pull as failed. Tokens never appear in messages, query plans or landed rows.
    """

    base_url: str
    tokens: Mapping[str, str] = field(repr=False)
    attempts: int = 4
    pause_seconds: float = 10.0
    timeout_seconds: float = 120.0
    open_url: Callable = field(default=urlopen, repr=False)

    def __call__(self, pull: Pull, start: int, limit: int) -> str:
        query = {
            "start": start,
            "limit": limit,
            "filter_id": pull.filter_id,
            "status": pull.status,
        }
        query = {name: value for name, value in query.items() if value is not None}
        query["api_token"] = self.tokens[pull.region]
        url = f"{self.base_url.rstrip('/')}/{pull.entity.lower()}?{urlencode(query)}"
        for attempt in range(self.attempts):
            time.sleep(self.pause_seconds * attempt)
            try:
                with self.open_url(url, timeout=self.timeout_seconds) as response:
                    return response.read().decode()
            except HTTPError as error:
                last_error = f"HTTP {error.code}"
                if error.code < 500 and error.code != 429:
                    break
            except Exception as error:
                # The message may include the URL and leak the token, so record only the exception type.
                last_error = type(error).__name__
        return json.dumps({"success": False, "error": last_error})


@dataclass(frozen=True)
class _PageRange:
    """Consecutive pages of a pull, fetched by a single task."""

    pull: Pull
    start: int


def fetch_pages(
    spark: SparkSession,
    source: PageSource,
    pulls: Sequence[Pull],
    fetched_at: datetime,
    first_page_id: int = 1,
    page_size: int = PAGE_SIZE,
    pages_per_task: int = 50,
    max_connections: int = 32,
) -> Iterator[DataFrame]:
    """Paginate each pull from offset 0, following ``next_start``, and yield the raw pages in batches.

    The next offset is only known from a response, but full pages are ``page_size`` apart. Each batch therefore
    speculatively fetches a growing number of page ranges in parallel, from their predicted offsets, and
    a range is accepted only if the previous one ended at its start. Each batch is materialized as it is
    fetched, so losing an executor costs one page range, and downstream steps never call the API again.
    """
    next_offsets = dict.fromkeys(pulls, 0)
    seen_ranges, ranges_per_pull = set(), 0
    while next_offsets:
        active_pulls = list(next_offsets)[:max_connections]
        ranges_per_pull = min(
            2 * ranges_per_pull or 1, max_connections // len(active_pulls)
        )
        page_ranges = [
            _PageRange(pull, next_offsets[pull] + i * pages_per_task * page_size)
            for pull in active_pulls
            for i in range(ranges_per_pull)
        ]
        fetched_df = materialize(
            _fetch_page_ranges(spark, source, page_ranges, page_size, pages_per_task)
        )
        end_offsets = dict(
            fetched_df.groupBy("stretch")
            .agg(*named(resume_at="max_by(resume_at, page_no)"))
            .collect()
        )

        accepted_ids = []
        for range_id, page_range in enumerate(page_ranges):
            if next_offsets.get(page_range.pull) == page_range.start:
                accepted_ids.append(range_id)
                seen_ranges.add(page_range)
                next_offsets[page_range.pull] = end_offsets.get(range_id)
        next_offsets = {
            pull: offset
            for pull, offset in next_offsets.items()
            if offset is not None and _PageRange(pull, offset) not in seen_ranges
        }

        page_id_expr = f"{first_page_id} + stretch * {pages_per_task} + page_no"
        pages_df = fetched_df.where(f"stretch IN ({literal_list(accepted_ids)})")
        yield pages_df.select(
            "*", *named(page_id=page_id_expr, fetched_at=literal(fetched_at))
        ).select(*PAGES)
        first_page_id += len(page_ranges) * pages_per_task


def _fetch_page_ranges(
    spark: SparkSession,
    source: PageSource,
    page_ranges: list[_PageRange],
    page_size: int,
    pages_per_task: int,
) -> DataFrame:
    def fetch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for range_id in (
            int(range_id) for batch in batches for range_id in batch["id"]
        ):
            pull = page_ranges[range_id].pull
            offset = page_ranges[range_id].start
            seen_offsets = set()
            while offset is not None and len(seen_offsets) < pages_per_task:
                body = source(pull, offset, page_size)
                if body is None:
                    break
                seen_offsets.add(offset)
                next_offset = _parse_next_offset(body)
                next_offset = None if next_offset in seen_offsets else next_offset
                feed = (pull.pull_id, pull.entity, pull.region, pull.slice, pull.status)
                yield pd.DataFrame(
                    [
                        (
                            range_id,
                            len(seen_offsets) - 1,
                            *feed,
                            offset,
                            body,
                            next_offset,
                        )
                    ],
                    dtype=object,
                )
                offset = next_offset

    return spark.range(len(page_ranges), numPartitions=len(page_ranges)).mapInPandas(
        fetch, _FETCHED_PAGES_SCHEMA
    )


def _parse_next_offset(body: str) -> int | None:
    """Return the next page's offset, or None if this is the last page or the response is invalid."""
    try:
        page = json.loads(body)
        pagination = page["additional_data"]["pagination"]
        if (
            isinstance(page["data"], list)
            and pagination["more_items_in_collection"] is True
        ):
            return int(str(pagination["next_start"]).removesuffix(".0"))
    except (ValueError, KeyError, TypeError):
        pass
    return None
