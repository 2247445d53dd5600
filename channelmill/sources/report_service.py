"""Minimal reporting service client for the fetch job. Each call fetches one page."""

import json
import time
import urllib.request
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import date
from urllib.parse import quote

# API names of the report's dimensions and metrics, in cell order.
DIMENSION_NAMES = ("date", "sessionSourceMedium", "sessionCampaignName")
METRIC_NAMES = ("sessions", "transactions", "purchaseRevenue")


@dataclass(frozen=True)
class PageRequest:
    """A request for up to `limit` rows of one property's daily report, starting at `offset`."""

    property_id: str
    start: date
    end: date
    offset: int
    limit: int


Cells = Sequence[str | None]
# Returns the dimension values and metric values of each requested row, or raises. It is
# pickled and called on the executors.
ReportService = Callable[[PageRequest], Sequence[tuple[Cells, Cells]]]


@dataclass(frozen=True)
class HttpReportService:
    """A client that sends report requests as JSON over HTTP.

    `url` contains a `{property_id}` placeholder. `token` is called for a bearer token before each
    request, so no secret is serialized with the job and long-running jobs can refresh the token.
    """

    url: str
    token: Callable[[], str] | None = None
    timeout_seconds: float = 300.0

    def __call__(self, request: PageRequest) -> list[tuple[Cells, Cells]]:
        body = {
            "dimensions": [{"name": name} for name in DIMENSION_NAMES],
            "metrics": [{"name": name} for name in METRIC_NAMES],
            "dateRanges": [
                {"startDate": str(request.start), "endDate": str(request.end)}
            ],
            "offset": request.offset,
            "limit": request.limit,
        }
        url = self.url.format(property_id=quote(request.property_id, safe=""))
        http_request = urllib.request.Request(url, json.dumps(body).encode())
        http_request.add_header("Content-Type", "application/json")
        if self.token:
            http_request.add_unredirected_header(
                "Authorization", f"Bearer {self.token().strip()}"
            )
        with urllib.request.urlopen(
            http_request, timeout=self.timeout_seconds
        ) as response:
            rows = json.load(response).get("rows") or []
        return [
            (
                _get_cell_values(row, "dimensionValues"),
                _get_cell_values(row, "metricValues"),
            )
            for row in rows
        ]


def with_retries(
    service: ReportService, attempts: int, pause_seconds: float
) -> ReportService:
    """Wrap `service` to retry failed requests with exponential backoff."""

    def fetch_with_retries(request: PageRequest) -> Sequence[tuple[Cells, Cells]]:
        for retry in range(attempts - 1):
            try:
                return service(request)
            except Exception:
                time.sleep(pause_seconds * 2**retry)
        return service(request)

    return fetch_with_retries


def to_page_row(dimensions: Cells, metrics: Cells) -> dict:
    """Convert a response row to the nested structure used in saved pages."""
    return {
        "dimension_values": [{"value": value} for value in dimensions],
        "metric_values": [{"value": value} for value in metrics],
    }


def _get_cell_values(row: dict, key: str) -> Cells:
    return [cell.get("value") for cell in row.get(key) or []]
