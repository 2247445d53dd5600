"""Tests for traffic reports built from raw events."""

from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from channelmill.operators.traffic import (
    filter_date_range,
    paginate_report,
    report_page,
    run_report_request,
    build_traffic_report,
)
from channelmill.sources import schemas
from tests.builders import make_hit
from tests.support import make_df, collect_sorted_rows


def test_traffic_report_deduplicates_hits_and_sums_only_purchase_revenue(spark):
    hits = [
        *[make_hit(1, buys="10.00")] * 3,
        make_hit(2, buys="10.00"),
        make_hit(3, buys="-2.50", session_id=2),
        make_hit(4, buys="1", amount=None, session_id=None, visitor_id=2),
        make_hit(5, amount=Decimal(99)),
        make_hit(6, session_id=None, visitor_id=None, campaign=""),
    ]
    metrics = ["revenue", "transactions", "visitors", "sessions"]
    assert collect_sorted_rows(
        build_traffic_report(make_df(spark, schemas.HITS, hits), ["campaign"], metrics)
    ) == [
        ("p1", None, Decimal("17.50"), 4, 2, 2),
        ("p1", "", Decimal(0), 0, 0, 0),
    ]


def test_report_request_filters_by_property_and_inclusive_date_range(spark):
    hits = [make_hit(day, event_date=date(2025, 1, day)) for day in range(1, 5)]
    hits.append(make_hit(9, event_date=date(2025, 1, 2), property_id="p2"))
    report_df = run_report_request(
        make_df(spark, schemas.HITS, hits),
        ["p1"],
        "2025-01-02",
        "2025-01-03",
        ["raw_date"],
    )
    assert collect_sorted_rows(report_df, "raw_date", "sessions") == [
        ("20250102", 1),
        ("20250103", 1),
    ]


def test_date_range_defaults_to_report_start_through_today(spark):
    days = [date(2024, 12, 31), date(2025, 1, 1), date(9999, 1, 1)]
    df = make_df(spark, "event_date date", zip(days))
    assert collect_sorted_rows(filter_date_range(df)) == [(date(2025, 1, 1),)]


def test_consecutive_pages_have_no_overlaps_or_gaps(spark, as_if_large):
    report_df = spark.range(1000)
    pages = [
        report_page(report_df, [-F.col("id")], 400, offset) for offset in (0, 400, 800)
    ]
    assert [row for page in pages for row in collect_sorted_rows(page)] == [
        (n, 999 - n) for n in range(1000)
    ]


def test_only_last_page_per_property_is_partial(spark, as_if_large):
    row_counts = {"p1": 700, "p2": 600, "p3": 1}
    rows = [
        (property_id, n)
        for property_id, count in row_counts.items()
        for n in range(count)
    ]
    paginated_df = paginate_report(
        make_df(spark, "property_id string, n int", rows), ["n"], page_size=300
    )
    assert collect_sorted_rows(paginated_df) == [
        (
            property_id,
            n,
            n - n % 300,
            min(300, row_counts[property_id] - n + n % 300),
            n,
        )
        for property_id, n in rows
    ]


def test_invalid_request_arguments_raise_value_error(spark):
    hits_df = make_df(spark, schemas.HITS, [])
    with pytest.raises(ValueError, match="bounces"):
        build_traffic_report(hits_df, metrics=["bounces"])
    with pytest.raises(ValueError, match="negative"):
        report_page(hits_df, ["hit_id"], offset=-1)
    with pytest.raises(ValueError, match="positive"):
        paginate_report(hits_df, ["hit_id"], page_size=0)
