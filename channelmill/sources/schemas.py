"""Explicit schemas for the input tables. Schema inference is never used."""


def page_rows_type(value_type: str = "string") -> str:
    """Return the DDL type of a page's rows. Dimension and metric cells map to names by position."""
    cells_type = f"array<struct<value: {value_type}>>"
    return f"array<struct<dimension_values: {cells_type}, metric_values: {cells_type}>>"


DIMENSIONS = ("raw_date", "source_medium", "campaign")
METRICS = ("sessions", "transactions", "revenue")

_CELL_FIELDS = ", ".join(f"{name} string" for name in DIMENSIONS + METRICS)

REGISTRY = "property_id string, point_of_sale string, platform string, list_pos bigint"

HITS = """
    hit_id bigint, property_id string, event_date date, source_medium string, campaign string,
    session_id bigint, is_purchase boolean, amount decimal(18,2), event_name string,
    event_ts timestamp, received_ts timestamp, visitor_id bigint, account_id bigint,
    transaction_id string, device string, page_url string, referrer string
"""

REPORT_PAGES = f"""
    request_id bigint, property_id string, page_offset bigint, page_limit bigint,
    fetched_at timestamp, error string, rows {page_rows_type()}
"""

PAGE_LINES = "line_id bigint, file_name string, line_text string"

REPORT_ROWS = f"row_id bigint, property_id string, {_CELL_FIELDS}"

REPORT_UPDATES = f"""
    update_id bigint, property_id string, {_CELL_FIELDS}, extracted_at timestamp, received_ts timestamp
"""

SOURCE_LABELS = (
    "label_id bigint, source_medium string, hand_label string, labeled_at timestamp"
)

CHANNEL_RULES = """
    rule_id bigint, rule_set string, priority int, match_mode string, terms array<string>,
    channel string
"""

CRM_ASSIGNMENTS = """
    assignment_id bigint, campaign string, assigned_at timestamp, segment string, visitor_id bigint,
    is_holdout boolean
"""

SCHEMAS_BY_TABLE = {
    "registry": REGISTRY,
    "hits": HITS,
    "report_pages": REPORT_PAGES,
    "page_lines": PAGE_LINES,
    "report_rows": REPORT_ROWS,
    "report_updates": REPORT_UPDATES,
    "source_labels": SOURCE_LABELS,
    "channel_rules": CHANNEL_RULES,
    "crm_assignments": CRM_ASSIGNMENTS,
}
