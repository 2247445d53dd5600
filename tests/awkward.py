"""Synthetic input tables that cover the edge cases in a few thousand rows.

Values are drawn from small pools, so ties, duplicate keys and boundary values are common. The data
is skewed: one property, one visitor, one session and one restated row each account for about a
third of their table.
"""

import json
from datetime import UTC, datetime, timedelta
from decimal import Decimal
from random import Random

from tests.builders import make_page_row

# These characters sort in opposite orders by UTF-8 bytes and by UTF-16 code units.
_HIGH_CODE_POINT_CHARS = ("\N{WRAPPED PRESENT}", "\N{HALFWIDTH WHITE CIRCLE}")

SOURCES = [
    *(None, "", " ", "(not set)", "(NOT SET)", "None", "(all)", "(direct) / (none)"),
    *(
        "(Direct) / (None)",
        "Insider / InSite",
        "insider / whatsapp",
        "Insider / e-mail",
    ),
    *(
        "pushnews / firebase",
        "firebase / cpc",
        "whatsapp / paid",
        "Search / CPC",
        "search / cpc",
    ),
    *(
        "unpaid / organic",
        "search / organic",
        "blog / referral",
        "blog / post",
        "ÉMAIL / ação",
    ),
    *(
        "émail / AÇÃO",
        'a,"b" / c\\',
        "two\r\nlines",
        "x" * 1500 + " / cpc",
        *_HIGH_CODE_POINT_CHARS,
    ),
]
CAMPAIGNS = [
    *(
        None,
        "",
        "(not set)",
        "(organic)",
        "(other)",
        "(all)",
        "Big Sale",
        "big_sale",
        "big-\tsale",
    ),
    *(
        " BIG  SALE ",
        "big sale",
        "_",
        "- -",
        "line\nfeed",
        "cr\r",
        '"',
        '""',
        "#1",
        "ção",
    ),
    *_HIGH_CODE_POINT_CHARS,
]
COUNTS = [
    *(
        "0",
        "0",
        "1",
        "3",
        "12",
        "40",
        "75",
        "-2",
        "+7",
        " 5\t",
        "007",
        "999999999",
        "1000000000",
    ),
    *(
        "-9223372036854775808",
        "9223372036854775808",
        "2.0",
        "1e2",
        "1_0",
        "\x011",
        "",
        None,
    ),
]
AMOUNTS = [
    *(
        "0",
        "0",
        "0.00",
        "19.90",
        "250",
        "-25.5",
        ".5",
        "80.",
        "3e-8",
        "1.2345E3",
        "0.0000005",
    ),
    *(
        "-1.0000005",
        "999999999.9999994",
        "1e9",
        "0e999",
        "1e-999",
        " 7.5\n",
        "nan",
        "-nan",
        "+INF",
    ),
    *("-Infinity", "1.5d", "0x10", "42,50", ".", "", None),
]
BAD_DATES = [
    *(
        None,
        "",
        "(other)",
        "20250230",
        "18991231",
        "19000101",
        "99991231",
        "2025-01-15",
        "202501",
    ),
    *("2025011512", " 2025011", "+2025011", "20241231", "20250701"),
]
SITE_URLS = [
    None,
    "",
    "/?",
    "https://Shop.Example:443/?",
    "https://shop.example#?",
    "app://blog?",
]
UTM_QUERY_PARAMS = [
    *(
        "utm_source=a+b",
        "utm_source=",
        "utm_source=%E9",
        "utm_source=%",
        "UTM_SOURCE=x",
        "x=1#y",
    ),
    *(
        "utm_medium=CPC",
        "utm_medium=%zz",
        "utm_campaign=promo%C3%A7%C3%A3o%26?=",
        "utm_source",
    ),
]
REGISTRY = [
    ("p1", "Site", "Site", 2),
    ("p2", "App", "App", 1),
    ("p3", 'Loja, "São"', "Kiosk", 2),
    ("P4", "Site", "Site", 3),
    ("silent", "", "App", -1),
    *((f"q{n}", f"Store {n}", "App", 10 + n) for n in range(30)),
]
PROPERTY_IDS = ["p1", "p1", "p2", "p3", "P4", "unlisted"]
CHANNEL_RULES = [
    (5, "ties", 1, "any", ["CPC", None, ""], "First"),
    (6, "ties", 1, "any", ["search"], "Second"),
    (1, "ties", 2, "all", ["émail", "AÇÃO"], "Mail"),
    (2, "ties", -3, "equals", ["(not set)", " "], "Not Set"),
    (3, "ties", 0, "all", [None, ""], "Never"),
    (4, "ties", 0, "any", [".*", "%"], "Never"),
    (2**40, "wide", 1, "equals", ["NONE"], "Others"),
    (8, "wide", 2, "all", None, "Never"),
    (9, "off", 1, "ANY", ["a"], "Never"),
]
EVENTS = [
    "session_start",
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "purchase",
]
# Covers Sunday evenings, dates 90 days apart, the period boundaries and a clock a year behind.
_DAYS = [
    (2024, 3, 3),
    (2024, 12, 31),
    (2025, 1, 5),
    (2025, 3, 9),
    (2025, 3, 31),
    (2025, 4, 5),
]
_DAYS += [(2025, 6, 7), (2025, 6, 22), (2025, 6, 24), (2025, 6, 30)]
_EVENINGS = [datetime(*day, 22, tzinfo=UTC) for day in _DAYS]


def generate_edge_case_tables(seed: int = 0) -> dict[str, list]:
    """Generate the rows of every input table, keyed by table name."""
    rng = Random(seed)
    pages = _pages(rng)
    return {
        "registry": REGISTRY,
        "channel_rules": CHANNEL_RULES,
        "hits": _generate_hits(rng),
        "report_pages": pages,
        "report_rows": [
            {"row_id": 3 * n - 900, **_generate_report_row(rng)} for n in range(3000)
        ],
        "report_updates": _generate_updates(rng),
        "page_lines": [
            (n, "a.jsonl", json.dumps(p, default=str)) for n, p in enumerate(pages)
        ],
        "source_labels": [
            (n, source, rng.choice(["Paid", "CRM", "", None]), rng.choice(_EVENINGS))
            for n, source in enumerate(rng.choices(SOURCES[1:], k=30))
        ],
    }


def _generate_hits(rng: Random) -> list[dict]:
    hits = []
    for hit_id in rng.sample(range(-5000, 5000), 2400):
        event_ts = rng.choice(_EVENINGS) + timedelta(
            minutes=30 * rng.randrange(rng.choice([6, 6, 200])),
            microseconds=rng.choice([0, 0, 0, 1]),
        )
        visitor_id = rng.choice([7, rng.randrange(-5, 120), rng.randrange(-5, 120)])
        session_id = rng.choice([1, rng.randrange(-9, 90), rng.randrange(-9, 90)])
        delay_micros = rng.choice(
            [0, 0, -1, 86_400 * 10**6, 86_400 * 10**6 - 1, 10**12]
        )
        amount = rng.choice(["0.00", "-12.50", "19.90", "250.00", "99999999.99", None])
        site_url = rng.choice(SITE_URLS)
        hits.append(
            {
                "hit_id": hit_id,
                "property_id": rng.choice(PROPERTY_IDS),
                "event_date": (event_ts - timedelta(hours=3)).date(),
                "source_medium": rng.choice(rng.choice([SOURCES, SOURCES[:9]])),
                "campaign": rng.choice(CAMPAIGNS),
                "session_id": _maybe_null(rng, session_id),
                "is_purchase": rng.random() < 0.12,
                "amount": amount and Decimal(amount),
                "event_name": rng.choice(EVENTS),
                "event_ts": event_ts,
                "received_ts": event_ts + timedelta(microseconds=delay_micros),
                "visitor_id": _maybe_null(rng, visitor_id),
                "account_id": rng.randrange(400) if rng.random() < 0.15 else None,
                "transaction_id": rng.choice(
                    [None, "", " ", "t", f"T{rng.randrange(30)}"]
                ),
                "device": rng.choice([None, "", "mobile", "desktop"]),
                "page_url": site_url
                and site_url + "&".join(rng.choices(UTM_QUERY_PARAMS, k=3)),
                "referrer": rng.choice(SITE_URLS),
            }
        )
    return _add_duplicates(rng, hits)


def _generate_report_row(rng: Random) -> dict:
    day = datetime(2025, 1, 1) + timedelta(rng.choice([1, 7, 7]) * rng.randrange(26))
    use_valid_metrics = rng.random() < 0.7
    return {
        "property_id": rng.choice(PROPERTY_IDS),
        "raw_date": rng.choice(BAD_DATES) if rng.random() < 0.1 else f"{day:%Y%m%d}",
        "source_medium": rng.choice(SOURCES),
        "campaign": rng.choice(CAMPAIGNS),
        "sessions": rng.choice(COUNTS[:9] if use_valid_metrics else COUNTS),
        "transactions": rng.choice(COUNTS[:9] if use_valid_metrics else COUNTS),
        "revenue": rng.choice(AMOUNTS[:9] if use_valid_metrics else AMOUNTS),
    }


def _generate_updates(rng: Random) -> list[dict]:
    base_rows = [_generate_report_row(rng) for _ in range(80)]
    updates = []
    for update_id in rng.sample(range(5000), 900):
        is_hot_key = rng.random() < 0.35
        extracted_at = _EVENINGS[-1] + timedelta(
            hours=rng.randrange(400 if is_hot_key else 5)
        )
        updates.append(
            {
                **(base_rows[0] if is_hot_key else rng.choice(base_rows)),
                "update_id": update_id,
                "sessions": rng.choice(["0", "4", "4", "4", "04", "n/a"]),
                "transactions": rng.choice(["1", "1", "1", None]),
                "revenue": rng.choice(["0", "0", "0", "0", "9.5", "inf"]),
                "extracted_at": extracted_at,
                "received_ts": extracted_at + timedelta(hours=rng.randrange(72)),
            }
        )
    return _add_duplicates(rng, updates)


def _pages(rng: Random) -> list[dict]:
    pages = []
    for property_id in dict.fromkeys([*PROPERTY_IDS, *(f"q{n}" for n in range(30))]):
        page_limit = rng.choice([1, 3, 4])
        n_clean_pages = 200 if property_id == "p1" else 0
        n_pages = n_clean_pages + rng.randrange(1, 6)
        for page_index in range(n_pages):
            fault_rate = 0.12 if page_index >= n_clean_pages else 0.0
            page_size = (
                rng.randrange(page_limit + 1)
                if page_index == n_pages - 1
                else page_limit
            )
            for _ in range(rng.choices([0, 1, 2, 3], [fault_rate, 1, 0.6, 0.3])[0]):
                n_rows = (
                    page_size
                    + rng.choices([0, -1, 1], [1, fault_rate / 2, fault_rate])[0]
                )
                rows = [_generate_page_row(rng, fault_rate) for _ in range(n_rows)]
                offset_shift = (
                    rng.choice([-1, 1]) if rng.random() < fault_rate / 4 else 0
                )
                error = (
                    rng.choice(["", "a\nb"]) if rng.random() < 2 * fault_rate else None
                )
                pages.append(
                    {
                        "property_id": property_id,
                        "page_offset": page_index * page_limit + offset_shift,
                        "page_limit": page_limit,
                        "fetched_at": _EVENINGS[-1]
                        + timedelta(seconds=rng.random() * 99),
                        "error": error,
                        "rows": rows or rng.choice([[], None]),
                    }
                )
    rng.shuffle(pages)
    return [{"request_id": n, **page} for n, page in enumerate(pages)]


def _generate_page_row(rng: Random, fault_rate: float) -> dict | None:
    _, raw_date, *values = _generate_report_row(rng).values()
    dimensions = [raw_date or "", *values[:2]]
    metrics = values[2:]
    if rng.random() >= fault_rate:
        return make_page_row(dimensions, metrics)
    return rng.choice(
        [
            None,
            make_page_row(None, metrics),
            make_page_row(dimensions, None),
            make_page_row(dimensions[:2], metrics),
            make_page_row(dimensions, metrics[:2]),
            make_page_row([None, *dimensions[1:]], metrics),
            make_page_row([*dimensions, "extra"], [*metrics, "extra"]),
        ]
    )


def _maybe_null(rng: Random, value: int) -> int | None:
    return None if rng.random() < 0.06 else value


def _add_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    rows = rows + rng.choices(rows, k=len(rows) // 10) + rows[:1] * 100
    rng.shuffle(rows)
    return rows
