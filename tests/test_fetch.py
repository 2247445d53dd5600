"""Tests for fetching report pages from a fake service, without network access."""

import io
import json
import urllib.request
from datetime import date

from channelmill.jobs.fetch import ReportFetcher
from channelmill.operators.extraction import Extraction
from channelmill.operators.pages import page_audit
from channelmill.operators.properties import build_registry
from channelmill.sources.page_files import read_report_pages
from channelmill.sources.report_service import HttpReportService, PageRequest
from tests.support import collect_sorted_rows

REPORT_LENGTHS = {"long": 23, "even": 4, "empty": 0, "failing": 9}


def make_flaky_service(marker_dir):
    """Return a fake service that serves numbered rows.

    A request fails once for each `<property_id>-<offset>-*` marker file in `marker_dir`.
    """
    row_counts = REPORT_LENGTHS

    def fetch_page(request):
        for failure_marker in marker_dir.glob(
            f"{request.property_id}-{request.offset}-*"
        ):
            failure_marker.unlink()
            raise ConnectionError("service unavailable")
        row_positions = range(row_counts[request.property_id])[request.offset :][
            : request.limit
        ]
        return [
            ([f"{request.end:%Y%m%d}", None, str(n)], ["1", "0", "0"])
            for n in row_positions
        ]

    return fetch_page


def test_fetch_paginates_each_property_and_resumes_after_failure(spark, tmp_path):
    for marker_name in ("failing-4-a", "failing-4-b", "long-2-a"):
        (tmp_path / marker_name).touch()
    registry_df = build_registry(spark, {name: name for name in REPORT_LENGTHS})
    pages_path = str(tmp_path / "pages")
    fetcher = ReportFetcher(
        make_flaky_service(tmp_path),
        end="2025-02-01",
        page_size=2,
        attempts=2,
        pause_seconds=0,
    )

    fetcher.fetch(registry_df, pages_path)
    audit_df = page_audit(read_report_pages(spark, pages_path))
    assert collect_sorted_rows(audit_df, "property_id", "page_offset", "outcome") == [
        ("empty", 0, "empty"),
        *[("even", 0, "full"), ("even", 2, "full"), ("even", 4, "empty")],
        *[("failing", 0, "full"), ("failing", 2, "full"), ("failing", 4, "failed")],
        *[("long", offset, "full") for offset in range(0, 22, 2)],
        ("long", 22, "short"),
    ]
    assert collect_sorted_rows(audit_df.dropna(subset="error"), "error") == [
        ("ConnectionError: service unavailable",)
    ]

    fetcher.fetch_remaining(registry_df, pages_path)
    extraction = Extraction.of(
        read_report_pages(spark, pages_path), registry_df, use_retries=True
    )
    assert collect_sorted_rows(
        extraction.rows(), "property_id", "row_pos", "raw_date", "campaign"
    ) == sorted(
        (name, n, "20250201", str(n))
        for name, row_count in REPORT_LENGTHS.items()
        for n in range(row_count)
    )


def test_http_service_requests_daily_report(monkeypatch):
    http_requests = []

    def fake_urlopen(http_request, timeout):
        http_requests.append(http_request)
        row = {
            "dimensionValues": [{"value": "20250101"}, {}],
            "metricValues": [{"value": "1"}],
        }
        return io.StringIO(
            json.dumps({"rows": [row]} if len(http_requests) == 1 else {})
        )

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    # The URL and token are dummy values.
    service = HttpReportService(
        "https://reports.example/{property_id}/run", lambda: "made-up\n"
    )
    request = PageRequest("a/1", date(2025, 1, 1), date(2025, 6, 30), 200_000, 100_000)

    assert service(request) == [(["20250101", None], ["1"])]
    assert service(request) == []
    assert http_requests[0].full_url == "https://reports.example/a%2F1/run"
    assert http_requests[0].get_header("Authorization") == "Bearer made-up"
    assert json.loads(http_requests[0].data) == {
        "dimensions": [
            {"name": n} for n in ("date", "sessionSourceMedium", "sessionCampaignName")
        ],
        "metrics": [
            {"name": n} for n in ("sessions", "transactions", "purchaseRevenue")
        ],
        "dateRanges": [{"startDate": "2025-01-01", "endDate": "2025-06-30"}],
        "offset": 200_000,
        "limit": 100_000,
    }
