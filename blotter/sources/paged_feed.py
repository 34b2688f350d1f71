"""A Spark data source that downloads a paginated JSON feed, distributing days across executors.

It returns raw responses in the `feed_pages` schema, so a download can be landed, audited and
parsed by `operators.pages` like any other feed data.
"""

import json
import sys
import time
import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Iterator, Mapping
from datetime import UTC, date, datetime, timedelta
from http.client import HTTPException
from itertools import count

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

from blotter.schemas import TABLE_SCHEMAS

PAGE_SIZE = 1000


def open_data_url(endpoint: str) -> str:
    """Build the URL template for an endpoint that takes `$where`, `$order`, `$limit` and `$offset`.

    Days are half-open intervals and the row ID is the sort tiebreaker, so no record is missed at
    a day boundary and pagination is stable.
    """
    parameters = {
        "$where": "offense_date >= '{day}T00:00:00' AND offense_date < '{next_day}T00:00:00'",
        "$order": "offense_date, report_number, :id",
        "$limit": "{limit}",
        "$offset": "{offset}",
    }
    return f"{endpoint}?{urllib.parse.urlencode(parameters, safe='${}')}"


def download_pages(
    spark: SparkSession,
    url: str,
    first_day: date,
    last_day: date,
    *,
    page_size: int = PAGE_SIZE,
    pause_seconds: float = 1.0,
    timeout_seconds: float = 30.0,
    attempts: int = 3,
    max_connections: int = 8,
) -> DataFrame:
    """Fetch the responses for each day in an inclusive range, paginating until an empty page.

    `url` is a template that may use `{day}`, `{next_day}`, `{limit}` and `{offset}`. If a page
    fails `attempts` times, the rest of that day is skipped and the fetch audit reports it as
    incomplete. Every action on the result repeats the download, so write it out before using it.
    """
    # Pickle this module by value so that it does not need to be installed on the executors.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    spark.dataSource.register(PagedFeedDataSource)
    return spark.read.format(PagedFeedDataSource.name()).load(
        url=url,
        first_day=first_day.isoformat(),
        last_day=last_day.isoformat(),
        page_size=page_size,
        pause_seconds=pause_seconds,
        timeout_seconds=timeout_seconds,
        attempts=attempts,
        max_connections=max_connections,
    )


class PagedFeedDataSource(DataSource):
    """The `paged_feed` format. Its options are the parameters of `download_pages`."""

    @classmethod
    def name(cls) -> str:
        return "paged_feed"

    def schema(self) -> str:
        return TABLE_SCHEMAS["feed_pages"]

    def reader(self, schema) -> DataSourceReader:
        return _PageReader(self.options)


class _PageReader(DataSourceReader):
    def __init__(self, options: Mapping[str, str]):
        self.url = options["url"]
        self.days = range(
            date.fromisoformat(options["first_day"]).toordinal(),
            date.fromisoformat(options["last_day"]).toordinal() + 1,
        )
        self.page_size = int(options["page_size"])
        self.pause_seconds = float(options["pause_seconds"])
        self.timeout_seconds = float(options["timeout_seconds"])
        self.attempts = int(options["attempts"])
        self.max_connections = int(options["max_connections"])

    def partitions(self) -> list[InputPartition]:
        n_partitions = max(1, min(self.max_connections, len(self.days)))
        return [
            InputPartition(self.days[start::n_partitions])
            for start in range(n_partitions)
        ]

    def read(self, partition: InputPartition) -> Iterator[tuple]:
        for ordinal in partition.value:
            day = date.fromordinal(ordinal)
            for index, (offset, status, body) in enumerate(self._responses(day)):
                now = datetime.now(UTC).replace(tzinfo=None)
                yield ordinal << 32 | index, ordinal, day, offset, self.page_size, now, status, body

    def _responses(self, day: date) -> Iterator[tuple[int, int | None, str | None]]:
        for offset in count(0, self.page_size):
            url = self.url.format(
                day=day,
                next_day=day + timedelta(days=1),
                limit=self.page_size,
                offset=offset,
            )
            n_records = None
            for attempt in range(self.attempts):
                status, body = self._get(url)
                yield offset, status, body
                time.sleep(self.pause_seconds * 2**attempt)
                if status == 200 and (n_records := _count_records(body)) is not None:
                    break
            if not n_records:
                return

    def _get(self, url: str) -> tuple[int | None, str | None]:
        try:
            with urllib.request.urlopen(url, timeout=self.timeout_seconds) as response:
                return response.status or 200, response.read().decode(errors="replace")
        except urllib.error.HTTPError as error:
            return error.code, str(error.reason)
        except (OSError, HTTPException):
            return None, None


def _count_records(body: str) -> int | None:
    try:
        records = json.loads(body)
    except ValueError:
        return None
    is_valid = isinstance(records, list) and all(
        isinstance(record, dict) for record in records
    )
    return len(records) if is_valid else None
