"""Following a paged JSON API that keeps growing.

``PageList`` is a streaming source of page numbers and URLs.  Its position, the number of
the last page seen, is kept in the query's checkpoint, so a restarted query goes on after
it.  The driver only asks which page is the last; the pages are fetched by tasks.
"""

from __future__ import annotations

import urllib.error
import urllib.request
from collections.abc import Iterator

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from lodestar.functions.json import explode_key, select_fields
from lodestar.sinks.tables import append_by_name
from lodestar.sources.rest import fetch_urls

PAGES_PER_TASK = 10_000  # a task only names the pages


def page_exists(url: str, timeout: float) -> bool:
    """Whether there is something at ``url``.  Any answer but "not found" is an error."""
    try:
        with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=timeout):
            return True
    except urllib.error.HTTPError as e:
        if e.code in (404, 410):
            return False
        raise
    except urllib.error.URLError as e:
        if isinstance(e.reason, FileNotFoundError):
            return False
        raise


class PageReader(DataSourceStreamReader):
    def __init__(self, url: str, timeout: float) -> None:
        self.url, self.timeout, self.last = url, timeout, 0

    def _exists(self, page: int) -> bool:
        return page_exists(self.url.replace("{page}", str(page)), self.timeout)

    def initialOffset(self) -> dict:
        return {"page": 0}

    def latestOffset(self) -> dict:
        """Pages appear in order, so doubling steps and then halves find the last one."""
        step = 1
        while self._exists(self.last + step):
            self.last += step
            step *= 2
        while step > 1:
            step //= 2
            if self._exists(self.last + step):
                self.last += step
        return {"page": self.last}

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        first, last = start["page"] + 1, end["page"]
        return [InputPartition((i, min(i + PAGES_PER_TASK - 1, last))) for i in range(first, last + 1, PAGES_PER_TASK)]

    def read(self, partition: InputPartition) -> Iterator[tuple[int, str]]:
        first, last = partition.value
        return ((page, self.url.replace("{page}", str(page))) for page in range(first, last + 1))


class PageList(DataSource):
    """Stream of (page, url).  Options: ``url``, in which ``{page}`` stands for the page's
    number, from 1, and ``timeout`` in seconds (30).  A page that isn't there yet must
    answer 404 or 410."""

    @classmethod
    def name(cls) -> str:
        return "page_list"

    def schema(self) -> str:
        return "page BIGINT, url STRING"

    def streamReader(self, schema: StructType) -> PageReader:
        return PageReader(self.options["url"], float(self.options.get("timeout", 30)))


def _append_pages(records: DataFrame, target: str, first: int, last: int) -> None:
    """Append the records of pages ``first`` to ``last``.  If one of them is faulty, the
    pages before it are appended, and its error is raised."""
    try:
        append_by_name(records.where(F.col("page").between(first, last)), target)
    except PySparkException:
        if first == last:
            raise
        middle = (first + last) // 2
        _append_pages(records, target, first, middle)
        _append_pages(records, target, middle + 1, last)


def start_page_records(
    spark: SparkSession, url: str, key: str, fields: str, target: str, bodies_dir: str, checkpoint: str,
    concurrency: int = 8, every: str | None = None,
) -> StreamingQuery:
    """Append the records under ``key`` of every page of ``url`` (see ``PageList``) to
    ``target``, once each: its columns are ``page`` and ``fields`` (DDL).

    The query ends after the pages that exist now, or looks for new ones at the interval
    ``every``.  At most ``concurrency`` pages are fetched at a time, and each is saved in
    ``bodies_dir``, so no restart requests it again.  A page that is malformed, or lacks
    ``key`` or a field, stops the query with an error before any of its records is
    written; earlier pages stay.  If the API mends such a page, restart the query with
    another ``bodies_dir``.
    """
    spark.dataSource.register(PageList)

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        first, last = batch.agg(F.min("page"), F.max("page")).first()
        if first is None:
            return
        # A batch that is run again after a stop may have written some pages already.
        written = session.table(target).where(F.col("page").between(first, last)).agg(F.max("page")).first()[0]
        first = first if written is None else written + 1
        if first > last:
            return
        pages = batch.where(F.col("page") >= first)
        bodies = fetch_urls(pages, bodies_dir, concurrency=concurrency).join(pages, "url")
        records = select_fields(explode_key(bodies, key, keep=("page",)), fields, keep=("page",))
        try:
            _append_pages(records, target, first, last)
        finally:
            spark.catalog.refreshTable(target)  # a query's batches have a session of their own

    stream = spark.readStream.format("page_list").option("url", url).load()
    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
    return (writer.trigger(processingTime=every) if every else writer.trigger(availableNow=True)).start()
