"""The billing service as a Spark data source: one partition for each request, fetched only where a query needs it.

    spark.dataSource.register(cost_service(fetch))
    pages = (spark.read.format("cost_service").options(scopes="subscriptions/a, subscriptions/b",
                                                       start="2025-01-01", end="2025-01-31").load())
    decode_pages(pages.where("scope = 'subscriptions/a' AND start_date >= '2025-01-15'"))

Filters on scope, start_date and end_date take requests away before anything is fetched, given
``spark.sql.python.filterPushdown.enabled``. Every action fetches anew, so store the pages before working on them.
"""

from __future__ import annotations

import datetime as dt
import operator
from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

from pyspark.sql.datasource import (DataSource, DataSourceReader, EqualTo, Filter, GreaterThan, GreaterThanOrEqual, In,
                                    InputPartition, LessThan, LessThanOrEqual)

from costlake.sources.fetch import Fetch, fetch_request

SERVICE_SCHEMA = ("scope string, start_date date, end_date date, page_no int, attempt int, fetched_at timestamp, "
                  "http_status int, body string, error string")
DAY = dt.timedelta(days=1)
_TESTS: dict[type, Callable] = {EqualTo: operator.eq, In: lambda value, some: value in some, GreaterThan: operator.gt,
                                GreaterThanOrEqual: operator.ge, LessThan: operator.lt, LessThanOrEqual: operator.le}


class Request(NamedTuple):
    scope: str
    start_date: dt.date
    end_date: dt.date


class RequestPartition(InputPartition):
    """One request."""


def requests_of(options: dict[str, str]) -> list[Request]:
    """The requests that the options name: one per scope and day, or one per scope with ``period`` set to range.

    ``scopes`` is a comma-separated list, ``start`` and ``end`` are days, both included. Repeated and blank scopes don't
    count.
    """
    scopes = [s for s in dict.fromkeys(part.strip() for part in options.get("scopes", "").split(",")) if s]
    start, end = (dt.date.fromisoformat(options[name]) for name in ("start", "end"))
    if not scopes or start > end:
        raise ValueError("the cost service needs scopes and a start that is not after the end")
    if options.get("period", "day") == "range":
        return [Request(s, start, end) for s in scopes]
    days = [start + k * DAY for k in range((end - start).days + 1)]
    return [Request(s, day, day) for day in days for s in scopes]


class ServiceReader(DataSourceReader):
    """Plans one partition per request and fetches its pages."""

    def __init__(self, fetch: Fetch, options: dict[str, str]):
        self.fetch = fetch
        self.requests = requests_of(options)
        self.attempts, self.backoff_s = int(options.get("attempts", 5)), float(options.get("backoff", 2))

    def pushFilters(self, filters: list[Filter]) -> Iterable[Filter]:
        for f in filters:
            test, column = _TESTS.get(type(f)), f.attribute[0] if hasattr(f, "attribute") else None
            if test and column in Request._fields:
                self.requests = [r for r in self.requests if test(getattr(r, column), f.value)]
            else:
                yield f

    def partitions(self) -> list[InputPartition]:
        return [RequestPartition(r) for r in self.requests]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        if partition is None or partition.value is None:  # no request is left
            return
        for page in fetch_request(self.fetch, *partition.value, max_attempts=self.attempts, backoff_s=self.backoff_s):
            yield (*partition.value, *(page[c] for c in ("page_no", "attempt", "fetched_at", "http_status", "body", "error")))


def cost_service(fetch: Fetch, name: str = "cost_service") -> type[DataSource]:
    """A data source ``name`` to register with Spark, which calls the service with ``fetch`` (see ``costlake.sources.fetch``).

    Options: scopes, start, end, period (day or range), attempts and backoff in seconds.
    """
    class CostService(DataSource):
        @classmethod
        def name(cls) -> str:
            return name

        def schema(self) -> str:
            return SERVICE_SCHEMA

        def reader(self, schema) -> DataSourceReader:
            return ServiceReader(fetch, dict(self.options))

    return CostService
