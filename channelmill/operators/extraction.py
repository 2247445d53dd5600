"""Find each property's pagination stop offset and the rows read up to it.

A client that paginates through a report stops at the first short page or failure. Saved pages are
unordered and include retries, duplicates and pages past the end, so the same stop offset is derived
here for all properties at once. It is computed from page summaries; the pages are only filtered.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from channelmill.operators.pages import (
    decode_rows,
    flatten_pages,
    page_row_count,
    summarize_pages,
)
from channelmill.skew.joins import join_lookup, with_group_totals
from channelmill.skew.windows import lead_non_null, running_sum, sliced_window
from channelmill.sources.scratch import stage

COMPLETE = "complete"
REQUEST_FAILED = "request_failed"
BAD_ROW = "bad_row"
MISSING_PAGE = "missing_page"

STATUS_COLUMNS = ("property_id", "status", "stop_offset", "rows_read", "active_rows")


@dataclass(frozen=True)
class Extraction:
    """An extraction of saved pages for the properties in `starts`, each from its `start_offset`.

    Requests for the same page are deduplicated to the first or, with `use_retries`, the first that
    succeeded. One property's failure never affects another.
    """

    pages: DataFrame
    starts: DataFrame
    use_retries: bool = False

    @classmethod
    def of(
        cls, pages: DataFrame, registry: DataFrame, use_retries: bool = False
    ) -> "Extraction":
        """Create an extraction that reads every registered property from offset 0."""
        starts = registry.select(
            "property_id", F.lit(0).cast("bigint").alias("start_offset")
        )
        return cls(pages, starts, use_retries)

    @classmethod
    def resumed(cls, pages: DataFrame, previous_status: DataFrame) -> "Extraction":
        """Resume from the failed requests of a previous extraction, using retries."""
        starts = previous_status.filter(F.col("status") == REQUEST_FAILED).select(
            "property_id", F.col("stop_offset").alias("start_offset")
        )
        remaining = join_lookup(pages, starts, "property_id").filter(
            "page_offset >= start_offset"
        )
        return cls(remaining.select(*pages.columns), starts, use_retries=True)

    @cached_property
    def summaries(self) -> DataFrame:
        """One summary row per request. Computing it scans, and so validates, every page."""
        return stage(summarize_pages(self.pages), "page-summaries")

    def status(self) -> DataFrame:
        """Return each property's extraction status, stop offset and row counts."""
        return self._ends.select(*STATUS_COLUMNS)

    def rows(self) -> DataFrame:
        """Return the decoded rows, active or not, read before each property stopped."""
        pages = _drop_superseded_requests(self.pages, self.summaries, self.use_retries)
        cutoffs = self._ends.select("property_id", "last_offset", "last_page_rows")
        offset = F.col("page_offset")
        last_offset = F.col("last_offset")
        truncated = F.when(
            offset == last_offset, F.slice("rows", 1, F.col("last_page_rows"))
        )
        pages_read = join_lookup(pages, cutoffs, "property_id").filter(
            offset <= last_offset
        )
        return decode_rows(
            flatten_pages(pages_read.withColumn("rows", F.coalesce(truncated, "rows")))
        )

    @cached_property
    def _ends(self) -> DataFrame:
        deduplicated = (
            self.summaries.groupBy("property_id", "page_offset")
            .agg(
                F.min_by(F.struct("*"), _request_priority(self.use_retries)).alias(
                    "page"
                )
            )
            .select("page.*")
        )
        return stage(_find_stop_offsets(deduplicated, self.starts), "extraction-ends")


def deduplicate_page_requests(pages: DataFrame, use_retries: bool = False) -> DataFrame:
    """Keep one request per page: the first or, with `use_retries`, the first that succeeded."""
    return _drop_superseded_requests(pages, pages, use_retries)


def stop_at_short_page(pages: DataFrame, page_size: int | None = None) -> DataFrame:
    """Keep each property's pages up to and including the first that is not full.

    The unfiltered row count is compared with `page_size`, which defaults to the page's own limit.
    Expects one request per page; see `deduplicate_page_requests`.
    """
    short_pages = pages.filter(page_row_count() < (page_size or F.col("page_limit")))
    cutoffs = short_pages.groupBy("property_id").agg(
        F.min("page_offset").alias("last_offset")
    )
    return (
        join_lookup(pages, stage(cutoffs, "short-pages"), "property_id", "left")
        .filter(
            F.col("last_offset").isNull()
            | (F.col("page_offset") <= F.col("last_offset"))
        )
        .select(*pages.columns)
    )


def stop_at_failure(rows: DataFrame, pages: DataFrame) -> DataFrame:
    """Keep each property's flattened rows before its first failed request or bad row.

    Expects one request per page; see `deduplicate_page_requests`.
    """
    has_failure = F.col("error").isNotNull() | F.col("bad_row").isNotNull()
    cutoffs = (
        summarize_pages(pages)
        .filter(has_failure)
        .groupBy("property_id")
        .agg(
            F.min("page_offset").alias("last_offset"),
            F.min_by("readable_rows", "page_offset").alias("last_page_rows"),
        )
    )
    offset = F.col("page_offset")
    last_offset = F.col("last_offset")
    before_bad_row = (offset == last_offset) & (
        F.col("row_index") < F.col("last_page_rows")
    )
    return (
        join_lookup(rows, stage(cutoffs, "failures"), "property_id", "left")
        .filter(last_offset.isNull() | (offset < last_offset) | before_bad_row)
        .select(*rows.columns)
    )


def _find_stop_offsets(summaries: DataFrame, starts: DataFrame) -> DataFrame:
    # Each property gets a sentinel that sorts first and acts as a full page without rows whose
    # next offset is the start offset. This avoids a special case for properties with no pages.
    sentinels = starts.withColumn("next_offset", F.col("start_offset"))
    pages = summaries.withColumn(
        "next_offset", F.col("page_offset") + F.col("page_limit")
    )
    pages_with_sentinels = pages.unionByName(sentinels, allowMissingColumns=True)
    window_exprs = {
        "rows_read": running_sum("readable_rows"),
        "active_so_far": running_sum("active_rows"),
        "found_next": lead_non_null("page_offset"),
    }
    status = (
        F.when(F.col("error").isNotNull(), REQUEST_FAILED)
        .when(F.col("bad_row").isNotNull(), BAD_ROW)
        .when(F.col("row_count") < F.col("page_limit"), COMPLETE)
        .when(~F.col("found_next").eqNullSafe(F.col("next_offset")), MISSING_PAGE)
    )
    is_missing = F.col("status") == MISSING_PAGE
    stop_record = F.struct(
        F.col("page_offset").alias("last_offset"),
        F.col("readable_rows").alias("last_page_rows"),
        "status",
        F.when(is_missing, F.col("next_offset"))
        .otherwise(F.col("page_offset"))
        .alias("stop_offset"),
        "rows_read",
        F.col("active_so_far").alias("active_rows"),
    )
    return (
        sliced_window(
            pages_with_sentinels, ["property_id"], ["page_offset"], window_exprs
        )
        .withColumn("status", status)
        .groupBy("property_id")
        .agg(
            F.max("start_offset").alias("start_offset"),
            F.min(F.when(F.col("status").isNotNull(), stop_record)).alias("end"),
        )
        .filter(F.col("start_offset").isNotNull())
        .select("property_id", "end.*")
    )


def _request_priority(use_retries: bool) -> Column:
    """Return the sort key for deduplicating a page's requests; the lowest is kept."""
    return F.struct(F.col("error").isNotNull() & F.lit(use_retries), "request_id")


def _drop_superseded_requests(
    pages: DataFrame, requests: DataFrame, use_retries: bool
) -> DataFrame:
    """Drop superseded requests with an anti join.

    They are a small minority, so Spark can usually broadcast them and avoid shuffling the pages.
    Otherwise the join key is unique, so the join cannot be skewed.
    """
    page_key = ["property_id", "page_offset"]
    ranked = requests.select(
        *page_key, "request_id", _request_priority(use_retries).alias("precedence")
    )
    superseded = (
        with_group_totals(ranked, page_key, counted=(F.min, "precedence"))
        .filter(F.col("precedence") != F.col("counted"))
        .select("request_id")
    )
    return pages.join(stage(superseded, "superseded"), "request_id", "left_anti")
