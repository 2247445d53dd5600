"""Fetch every property's daily report from the reporting service, and save the pages.

A report's length is not known in advance, so requests are sent in rounds. Each round requests the
next pages of the properties that have not yet returned a short page or an error, and doubles the
number of pages per property. This spreads a large property across many parallel tasks, at the cost
of a few requests past its end, for which the service returns empty pages.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import UTC, date, datetime
from itertools import count

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from channelmill.functions.dates import REPORT_START, TODAY, DateLike, resolve_date
from channelmill.operators.extraction import REQUEST_FAILED, Extraction
from channelmill.operators.pages import page_row_count
from channelmill.operators.traffic import PAGE_SIZE
from channelmill.skew.joins import join_lookup
from channelmill.sources import report_service
from channelmill.sources.page_files import (
    append_report_pages,
    read_report_pages,
    write_report_pages,
)
from channelmill.sources.report_service import (
    PageRequest,
    ReportService,
    to_page_row,
    with_retries,
)
from channelmill.sources.schemas import REPORT_PAGES
from channelmill.sources.scratch import new_scratch_path
from channelmill.sources.tables import replace_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(report_service)


@dataclass(frozen=True)
class ReportFetcher:
    """Fetches the report for the date range `start` to `end` from `service`.

    At most `parallel_requests` run concurrently, to respect the service's quota. A request is
    tried up to `attempts` times with exponential backoff before its page is marked as failed.
    """

    service: ReportService
    start: DateLike = REPORT_START
    end: DateLike = TODAY
    page_size: int = PAGE_SIZE
    parallel_requests: int = 8
    attempts: int = 3
    pause_seconds: float = 1.0

    def __post_init__(self) -> None:
        if min(self.page_size, self.parallel_requests, self.attempts) < 1:
            raise ValueError(
                "page_size, parallel_requests and attempts must be positive"
            )

    def fetch(self, registry: DataFrame, path: str) -> int:
        """Overwrite `path` with each property's pages up to its first short or failed page.

        A failure stops only the affected property, and is saved as a page with an `error`. Returns
        the number of failed properties. If every request failed, `path` is left unchanged and a
        ConnectionError is raised.
        """
        start_offsets = registry.select(
            "property_id", F.lit(0).cast("bigint").alias("next_offset")
        )
        pages = self._pages(start_offsets, first_request_id=0)
        failure_count = _count_failures(pages)
        write_report_pages(pages, path)
        return failure_count

    def fetch_remaining(self, registry: DataFrame, path: str) -> int:
        """Resume from each failed request stored at `path`, and append the new pages.

        Use the same dates as the initial fetch, so that the offsets refer to the same rows.
        Failures are reported as in `fetch`.
        """
        extraction = Extraction.of(
            read_report_pages(registry.sparkSession, path), registry, True
        )
        start_offsets = (
            extraction.status()
            .where(F.col("status") == REQUEST_FAILED)
            .select("property_id", F.col("stop_offset").alias("next_offset"))
        )
        max_request_id = extraction.summaries.agg(F.max("request_id")).first()[0] or 0
        pages = self._pages(start_offsets, max_request_id + 1)
        failure_count = _count_failures(pages)
        append_report_pages(pages, path)
        return failure_count

    def _pages(self, start_offsets: DataFrame, first_request_id: int) -> DataFrame:
        """Fetch from each property's `next_offset`, and drop any responses past its last page."""
        spark = start_offsets.sparkSession
        fetch_pages = self._task(
            resolve_date(spark, self.start), resolve_date(spark, self.end)
        )
        scratch_path = new_scratch_path(spark, "fetched")
        for round_no in count():
            responses = self._requests(
                start_offsets, pages_each=2**round_no
            ).mapInArrow(fetch_pages, REPORT_PAGES)
            # Materialize immediately so that later actions do not call the service again.
            responses = replace_table(responses, f"{scratch_path}/pages/{round_no}")
            progress = replace_table(
                self._progress(responses), f"{scratch_path}/progress/{round_no}"
            )
            start_offsets = progress.where(F.col("last_offset").isNull())
            if start_offsets.isEmpty():
                break

        reader = spark.read.option("recursiveFileLookup", True)
        pages = reader.parquet(f"{scratch_path}/pages")
        last_offsets = (
            reader.parquet(f"{scratch_path}/progress")
            .select("property_id", "last_offset")
            .dropna()
        )
        return (
            join_lookup(pages, last_offsets, "property_id")
            .where(F.col("page_offset") <= F.col("last_offset"))
            .withColumn(
                "request_id", F.monotonically_increasing_id() + first_request_id
            )
            .select(*pages.columns)
        )

    def _requests(self, start_offsets: DataFrame, pages_each: int) -> DataFrame:
        max_offset = F.col("next_offset") + (pages_each - 1) * self.page_size
        offsets = F.explode(
            F.sequence("next_offset", max_offset, F.lit(self.page_size))
        )
        requests = start_offsets.select("property_id", offsets.alias("page_offset"))
        return requests.repartition(self.parallel_requests)

    def _progress(self, pages: DataFrame) -> DataFrame:
        is_last_page = F.col("error").isNotNull() | (page_row_count() < self.page_size)
        return pages.groupBy("property_id").agg(
            F.min(F.when(is_last_page, F.col("page_offset"))).alias("last_offset"),
            (F.max("page_offset") + self.page_size).alias("next_offset"),
        )

    def _task(self, start: date, end: date) -> Callable:
        """Build the `mapInArrow` function that fetches pages, holding one in memory at a time."""
        schema = to_arrow_schema(StructType.fromDDL(REPORT_PAGES))
        service = with_retries(self.service, self.attempts, self.pause_seconds)
        limit = self.page_size

        def fetch_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for page in (request for batch in batches for request in batch.to_pylist()):
                request = PageRequest(
                    page["property_id"], start, end, page["page_offset"], limit
                )
                try:
                    page["rows"] = [to_page_row(*values) for values in service(request)]
                except Exception as error:
                    page["error"] = f"{type(error).__name__}: {error}"
                page |= {"page_limit": limit, "fetched_at": datetime.now(UTC)}
                yield pa.RecordBatch.from_pylist([page], schema)

        return fetch_pages


def _count_failures(pages: DataFrame) -> int:
    request_count, failure_count, sample_error = pages.agg(
        F.count("*"), F.count("error"), F.min("error")
    ).first()
    if failure_count == request_count > 0:
        raise ConnectionError(
            f"all {request_count} requests failed, such as with {sample_error}"
        )
    return failure_count
