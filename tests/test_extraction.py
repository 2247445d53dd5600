"""Tests for extraction stop conditions. Each case is a separate property in one shared DataFrame."""

import pytest

from channelmill.jobs import resumable_load
from channelmill.operators.extraction import (
    Extraction,
    deduplicate_page_requests,
    stop_at_failure,
    stop_at_short_page,
)
from channelmill.operators.pages import decode_rows, flatten_pages
from channelmill.operators.properties import build_registry
from channelmill.operators.report_rows import keep_active_rows
from channelmill.sources import schemas
from tests.builders import make_page_row, make_report_page
from tests.support import make_df, collect_sorted_rows

_DIMENSIONS = ["20250115", "a / cpc", "c"]
_ACTIVE = ["1", "0", "0"]
_IDLE = ["0", "0", "0"]
ROW_KINDS = {
    "A": make_page_row(_DIMENSIONS, _ACTIVE),
    "I": make_page_row(_DIMENSIONS, _IDLE),
    "M": make_page_row(_DIMENSIONS, _ACTIVE[:2]),
    "D": make_page_row(_DIMENSIONS[:2], _ACTIVE),
    "d": make_page_row(_DIMENSIONS[:2], _IDLE),
    "U": make_page_row([None, *_DIMENSIONS[1:]], _ACTIVE),
    "0": None,
}

# Keys are space-separated pages with a page size of 2. "-" is an empty page, "!" a failed request,
# "?" a missing page, and "|" separates requests for the same page.
# Values are the expected (status, stop offset, positions of retained active rows).
CASES_WITHOUT_GAPS = {
    "AA A": ("complete", 2, [0, 1, 2]),
    "AA AA -": ("complete", 4, [0, 1, 2, 3]),
    "-": ("complete", 0, []),
    "II A": ("complete", 2, [2]),
    "A AA": ("complete", 0, [0]),
    "A !": ("complete", 0, [0]),
    "AA ! A": ("request_failed", 2, [0, 1]),
    "!": ("request_failed", 0, []),
    "MA A": ("complete", 2, [1, 2]),
    "0A A": ("complete", 2, [1, 2]),
    "AA DA A": ("bad_row", 2, [0, 1]),
    "AU A": ("bad_row", 0, [0]),
    "AA D": ("bad_row", 2, [0, 1]),
    "dA A": ("complete", 2, [1, 2]),
    "AI|IA A|!": ("complete", 2, [0, 2]),
    "AA !|AA A": ("request_failed", 2, [0, 1]),
}
CASES = CASES_WITHOUT_GAPS | {
    "?": ("missing_page", 0, []),
    "? A": ("missing_page", 0, []),
    "AA": ("missing_page", 2, [0, 1]),
    "AA ? A": ("missing_page", 2, [0, 1]),
}


def make_pages_df(spark, cases, property_ids=None):
    pages = []
    for case, property_id in zip(cases, property_ids or cases):
        for page_index, requests in enumerate(case.split()):
            for request in requests.split("|"):
                rows = [ROW_KINDS[kind] for kind in request if kind in ROW_KINDS]
                error = "" if request == "!" else None
                if request != "?":
                    pages.append(
                        make_report_page(
                            len(pages),
                            2 * page_index,
                            rows,
                            property_id=property_id,
                            error=error,
                        )
                    )
    return make_df(spark, schemas.REPORT_PAGES, reversed(pages))


def make_registry_df(spark, property_ids):
    return build_registry(
        spark, {property_id: property_id for property_id in property_ids}
    )


def get_expected_rows(cases):
    return sorted(
        (case, row_pos)
        for case, (*_, row_positions) in cases.items()
        for row_pos in row_positions
    )


def test_extraction_stops_independently_per_property(spark):
    extraction = Extraction.of(
        make_pages_df(spark, [*CASES, "A"]), make_registry_df(spark, CASES)
    )
    assert collect_sorted_rows(
        extraction.status(), "property_id", "status", "stop_offset"
    ) == sorted((case, status, offset) for case, (status, offset, _) in CASES.items())
    active_df = keep_active_rows(extraction.rows())
    assert collect_sorted_rows(
        active_df, "property_id", "row_pos"
    ) == get_expected_rows(CASES)


def test_chained_operators_return_same_rows_as_extraction(spark):
    pages_df = stop_at_short_page(
        deduplicate_page_requests(make_pages_df(spark, CASES_WITHOUT_GAPS)), page_size=2
    )
    active_df = keep_active_rows(
        decode_rows(stop_at_failure(flatten_pages(pages_df), pages_df))
    )
    assert collect_sorted_rows(
        active_df, "property_id", "row_pos"
    ) == get_expected_rows(CASES_WITHOUT_GAPS)


def test_overlapping_page_stops_extraction(spark):
    full_page_rows = [ROW_KINDS["A"]] * 2
    pages_df = make_df(
        spark,
        schemas.REPORT_PAGES,
        [make_report_page(n, n, full_page_rows) for n in range(3)],
    )
    extraction = Extraction.of(pages_df, make_registry_df(spark, ["p1"]))
    assert collect_sorted_rows(extraction.status()) == [("p1", "missing_page", 2, 2, 2)]
    assert collect_sorted_rows(extraction.rows(), "request_id", "row_index") == [
        (0, 0),
        (0, 1),
    ]


def test_decode_rows_uses_custom_column_names(spark):
    pages_df = make_df(
        spark,
        schemas.REPORT_PAGES,
        [make_report_page(1, 0, [make_page_row([" a ", "b"], ["1"])])],
    )
    decoded_df = decode_rows(flatten_pages(pages_df), ["city"], ["users", "views"])
    columns = ("city", "users", "views", "dimension_cells", "metric_cells")
    assert collect_sorted_rows(decoded_df, *columns) == [(" a ", "1", None, 2, 1)]


def test_resume_load_is_incremental_and_idempotent(spark, tmp_path):
    output_path = str(tmp_path / "load")
    property_ids = ["retried", "broken"]
    pages_df = make_pages_df(spark, ["AA !|!|IA|AA !", "AD|AA A"], property_ids)
    with pytest.raises(ValueError, match="load 1 has not finished"):
        resumable_load.resume_load(pages_df, output_path)

    resumable_load.first_load(
        pages_df, make_registry_df(spark, property_ids), output_path
    )
    resumable_load.resume_load(pages_df, output_path)
    resumable_load.resume_load(pages_df, output_path)
    updated_pages_df = make_pages_df(
        spark, ["AA !|!|IA|AA !|A", "AD|AA A"], property_ids
    )
    resumable_load.resume_load(updated_pages_df, output_path, load_no=3)

    columns = ("property_id", "page_offset", "row_index", "load_no")
    assert collect_sorted_rows(
        resumable_load.read_loaded_rows(spark, output_path), *columns
    ) == [
        ("broken", 0, 0, 1),
        ("retried", 0, 0, 1),
        ("retried", 0, 1, 1),
        ("retried", 2, 1, 2),
        ("retried", 4, 0, 3),
    ]
    checkpoints_df = resumable_load.read_load_checkpoints(spark, output_path)
    assert collect_sorted_rows(
        checkpoints_df, "property_id", "load_no", "status", "stop_offset"
    ) == [
        ("broken", 1, "bad_row", 0),
        ("retried", 1, "request_failed", 2),
        ("retried", 2, "request_failed", 4),
        ("retried", 3, "complete", 4),
    ]

    with pytest.raises(ValueError, match="load 3 already builds on load 2"):
        resumable_load.resume_load(updated_pages_df, output_path, load_no=2)
