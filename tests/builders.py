"""Factory functions for test input rows. All values are synthetic."""

from datetime import UTC, datetime, timedelta
from decimal import Decimal

NOON = datetime(2025, 3, 5, 12, tzinfo=UTC)

REGISTRY = [("p1", "Site", "Site", 1), ("p2", "App", "App", 2)]

PAID = "search / cpc"
ORGANIC = "search / organic"
CRM = "insider / email"
DIRECT, BLOG = "(direct) / (none)", "blog / post"


def make_hit(
    hit_id: int, minutes: float = 0, buys: str | None = None, **overrides
) -> dict:
    """Build a hit `minutes` after `NOON`. If `buys` is set, it is a purchase of that amount."""
    event_ts = NOON + timedelta(minutes=minutes)
    return {
        "hit_id": hit_id,
        "property_id": "p1",
        "event_date": event_ts.date(),
        "source_medium": PAID,
        "session_id": 1,
        "visitor_id": 1,
        "is_purchase": buys is not None,
        "amount": None if buys is None else Decimal(buys),
        "event_name": "page_view" if buys is None else "purchase",
        "event_ts": event_ts,
        "received_ts": event_ts,
        **overrides,
    }


def make_report_row(row_id: int, **overrides) -> dict:
    """Build a report row that is active (has non-zero sessions) by default."""
    return {
        "row_id": row_id,
        "property_id": "p1",
        "raw_date": "20250115",
        "source_medium": PAID,
        "campaign": "brand",
        "sessions": "3",
        "transactions": "0",
        "revenue": "0",
        **overrides,
    }


def update(update_id: int, hours: int, **overrides) -> dict:
    """Build a restated report row extracted `hours` after `NOON`."""
    extracted_at = NOON + timedelta(hours=hours)
    timestamps = {"extracted_at": extracted_at, "received_ts": extracted_at}
    return make_report_row(0, update_id=update_id, **timestamps | overrides)


def make_page_row(dimensions: list | None, metrics: list | None) -> dict:
    """Build a report page row from dimension and metric values."""
    fields = {"dimension_values": dimensions, "metric_values": metrics}
    return {
        name: None if values is None else [{"value": value} for value in values]
        for name, values in fields.items()
    }


def make_report_page(
    request_id: int, offset: int, rows: list | None, **overrides
) -> dict:
    """Build a report page with a default page limit of two rows."""
    return {
        "request_id": request_id,
        "property_id": "p1",
        "page_offset": offset,
        "page_limit": 2,
        "fetched_at": NOON + timedelta(seconds=request_id),
        "rows": rows,
        **overrides,
    }
