"""The feed as a Spark data source: pages are fetched on the executors.

``spark.read.format("aqfeed")`` pages through a resource with offset/limit
requests. With ``partitions`` = N, partition i reads pages i, i+N, i+2N, ...
until it meets an empty page, so no total is needed and N requests run in
parallel; the pause between pages is multiplied by N to keep the overall
request rate. ``max_pages`` bounds the pages read (0 reads nothing).

Equality filters on ``state``, ``city`` or ``pollutant_id`` are pushed to the
feed as ``filters[field]=value`` request parameters (Spark re-checks them).

``spark.readStream.format("aqfeed")`` scans the same pages in micro-batches of
``batch_pages``, from the first on where ``new_scan`` is true. Spark stores the position after each one in the query's
checkpoint, so a scan that failed goes on at the page where it stopped. The
scan is over at the first empty page; another poll is another scan with a
checkpoint of its own.

Transports: ``pages_dir`` reads stored page bodies named
``page-<offset>.json`` from a folder that all workers see (a missing file is
an empty page); ``base_url`` calls the feed over HTTP with ``api_key``,
``format=json``, a 30 s timeout and no retry. An error response, a page that is
no JSON object, records that are no list and a missing folder fail the read.
"""

from __future__ import annotations

import json
import os
import sys
import time
import urllib.parse
import urllib.request

from pyspark import cloudpickle
from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceStreamReader, EqualTo, InputPartition
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

# Readers run in Python workers; ship this module with the tasks.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

FEED_SCHEMA = StructType([
    StructField("seq", LongType()),
    StructField("page_offset", LongType()),
    StructField("position", IntegerType()),
    StructField("record", StringType()),
    StructField("state", StringType()),
    StructField("city", StringType()),
    StructField("pollutant_id", StringType()),
])

# Fields the feed filters on by exact value.
FILTER_FIELDS = ("state", "city", "pollutant_id")


class FeedError(RuntimeError):
    """The feed answered a page request with an error."""


class FeedDataSource(DataSource):
    """Paged JSON feed of air-quality records."""

    @classmethod
    def name(cls) -> str:
        return "aqfeed"

    def schema(self):
        return FEED_SCHEMA

    def reader(self, schema):
        return FeedReader(dict(self.options))

    def streamReader(self, schema):
        return FeedScan(dict(self.options))


class _Stripe(InputPartition):
    def __init__(self, index: int, count: int):
        super().__init__(index)
        self.index = index
        self.count = count


class _Pages:
    """Fetching pages and turning them into rows."""

    def __init__(self, options: dict):
        self.options = options
        self.limit = int(options.get("limit", "1000"))
        self.n = max(1, int(options.get("partitions", "1")))
        budget = options.get("max_pages")
        self.max_pages = None if budget in (None, "") else int(budget)
        self.pause = float(options.get("polite_sleep", "0.2"))
        self.filters = {}

    def _body(self, offset: int):
        if "pages_dir" in self.options:
            folder = self.options["pages_dir"]
            if not os.path.isdir(folder):
                raise FeedError(f"there is no folder {folder}")
            path = os.path.join(folder, f"page-{offset}.json")
            if not os.path.exists(path):
                return {}
            with open(path, encoding="utf-8") as fh:
                return json.load(fh)
        params = {"api-key": self.options.get("api_key", ""), "format": "json",
                  "offset": offset, "limit": self.limit}
        params.update({f"filters[{k}]": v for k, v in self.filters.items()})
        url = self.options["base_url"] + "?" + urllib.parse.urlencode(params)
        with urllib.request.urlopen(url, timeout=30) as resp:
            return json.loads(resp.read().decode("utf-8"))

    def page(self, number: int) -> list:
        """The records of one page; none where the feed has ended."""
        offset = number * self.limit
        try:
            body = self._body(offset)
        except FeedError:
            raise
        except Exception as exc:  # its text may hold the key
            raise FeedError(f"page at offset {offset} failed: {type(exc).__name__}") from None
        records = body.get("records") if isinstance(body, dict) else body
        if not isinstance(body, dict) or not isinstance(records, list | None):
            raise FeedError(f"page at offset {offset} holds no list of records")
        if "pages_dir" in self.options and self.filters:
            return [r for r in records or [] if isinstance(r, dict) and all(r.get(k) == v for k, v in self.filters.items())]
        return records or []

    def rows(self, number: int, records: list):
        offset = number * self.limit
        for pos, rec in enumerate(records):
            fields = [rec.get(k) if isinstance(rec, dict) and isinstance(rec.get(k), str)
                      else None for k in FILTER_FIELDS]
            yield (offset + pos, offset, pos, json.dumps(rec, ensure_ascii=False), *fields)


class FeedReader(_Pages, DataSourceReader):
    def pushFilters(self, filters):
        for f in filters:
            if (isinstance(f, EqualTo) and len(f.attribute) == 1
                    and f.attribute[0] in FILTER_FIELDS and isinstance(f.value, str)):
                self.filters[f.attribute[0]] = f.value
            yield f

    def partitions(self):
        n = self.n if self.max_pages is None else max(1, min(self.n, self.max_pages))
        return [_Stripe(i, n) for i in range(n)]

    def read(self, partition):
        page = partition.index
        while self.max_pages is None or page < self.max_pages:
            records = self.page(page)
            if not records:
                return
            yield from self.rows(page, records)
            page += partition.count
            if self.pause:
                time.sleep(self.pause * partition.count)


class _Run(InputPartition):
    """Every ``count``-th page from one on, up to an end."""

    def __init__(self, first: int, end: int, count: int):
        super().__init__(first)
        self.first, self.end, self.count = first, end, count


class FeedScan(_Pages, DataSourceStreamReader):
    """One scan of the feed; a position is the number of pages read."""

    def __init__(self, options: dict):
        super().__init__(options)
        self.batch_pages = max(1, int(options.get("batch_pages", "100")))
        # Spark tells the position only with a batch to plan, so a query without a checkpoint says that it is new.
        self.at = 0 if options.get("new_scan") == "true" else None

    def initialOffset(self):
        return {"page": 0}

    def _has(self, page: int) -> bool:
        """Whether the scan goes on at a page. One that can't be read is left to a task, so that its batch is run again."""
        try:
            return (self.max_pages is None or page < self.max_pages) and bool(self.page(page))
        except FeedError:
            if self.at is None:
                raise
            return True

    def latestOffset(self):
        """The end of the next batch: the first empty page, at most ``batch_pages`` on.

        Takes a few requests, as pages are full up to the end. Where the position
        isn't known the batch holds all that is left of the scan.
        """
        low, high = self.at or 0, (self.at or 0) + self.batch_pages
        if self.at is None:
            while self._has(high - 1):
                low, high = high, 2 * high
        elif not self._has(low):
            return {"page": low}
        elif self._has(high - 1):
            return {"page": high}
        while low < high:
            middle = (low + high) // 2
            low, high = (middle + 1, high) if self._has(middle) else (low, middle)
        return {"page": low}

    def partitions(self, start, end):
        self.at = max(start["page"], end["page"])
        first = range(start["page"], min(end["page"], start["page"] + self.n))
        return [_Run(page, end["page"], self.n) for page in first]

    def read(self, partition):
        for page in range(partition.first, partition.end, partition.count):
            records = self.page(page)
            if not records:
                raise FeedError(f"page {page} was there and is empty now")
            yield from self.rows(page, records)
            if self.pause:
                time.sleep(self.pause * partition.count)


def register(spark) -> None:
    """Make ``spark.read.format("aqfeed")`` available in this session."""
    spark.dataSource.register(FeedDataSource)
