"""DuckDB expressions and common table expressions (CTEs) used to build the reference queries.

Every rule is reimplemented rather than imported, so the SQL validates the Spark code
independently.
"""

IN_REPORT_PERIOD = "BETWEEN DATE '2025-01-01' AND DATE '2025-06-30'"

_WHITESPACE_PATTERN = r"[ \t\n\v\f\r]"


def filled(expr: str) -> str:
    """Return SQL that replaces nulls and empty strings with `(not set)`."""
    return f"coalesce(nullif({expr}, ''), '(not set)')"


def dashed(expr: str) -> str:
    """Return SQL that reformats a `YYYYMMDD` string as `YYYY-MM-DD`."""
    return f"(substr({expr}, 1, 4) || '-' || substr({expr}, 5, 2) || '-' || substr({expr}, 7, 2))"


def strip_whitespace(expr: str) -> str:
    """Return SQL that strips leading and trailing ASCII whitespace."""
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def count_of(expr: str) -> str:
    """Return SQL that parses a count string as BIGINT, or null if invalid."""
    trimmed = strip_whitespace(expr)
    return f"CASE WHEN regexp_full_match({trimmed}, '[+-]?[0-9]+') THEN try_cast({trimmed} AS BIGINT) END"


def amount_of(expr: str) -> str:
    """Return SQL that parses an amount string as DOUBLE, or null if invalid."""
    trimmed = strip_whitespace(expr)
    pattern = r"(?i)[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)(e[+-]?[0-9]+)?|nan|[+-]?inf(inity)?"
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') THEN try_cast({trimmed} AS DOUBLE) END"


def classify_activity(sessions: str = "sessions", revenue: str = "revenue") -> str:
    """Return SQL that classifies a row as active, idle or unreadable from its string metrics."""
    count = count_of(sessions)
    amount = amount_of(revenue)
    return f"""CASE WHEN {count} IS NULL OR {amount} IS NULL THEN 'unreadable'
        WHEN {count} > 0 OR ({amount} > 0 AND NOT isnan({amount})) THEN 'active' ELSE 'idle' END"""


def match_rules(source: str = "source_medium") -> str:
    """Return a SQL list with one boolean match flag per standard channel rule."""
    normalized = f"lower({filled(source)})"
    return f"""[
        {normalized} IN ('(not set)', 'none'),
        contains({normalized}, '(direct) / (none)'),
        contains({normalized}, 'insider') AND contains({normalized}, 'insite'),
        regexp_matches({normalized}, 'insider|pushnews|firebase'),
        regexp_matches({normalized}, 'insite|emkt|whatsapp'),
        regexp_matches({normalized}, 'cpc|display|paid'),
        contains({normalized}, 'organic'),
        contains({normalized}, 'referral'),
        contains({normalized}, 'blog')]"""


def first_matching_rule(source: str = "source_medium") -> str:
    """Return SQL for the 1-based index of the first matching standard rule."""
    return f"list_position({match_rules(source)}, true)"


def classify_channel(source: str = "source_medium") -> str:
    """Return SQL that maps a source/medium to its channel group using the standard rules."""
    labels = "Not Set,Direct,Organic,CRM,Others,Paid,Organic,Referral,Blog".split(",")
    return f"coalesce({labels}[{first_matching_rule(source)}], 'Others')"


def safe_divide(dividend: str, divisor: str) -> str:
    """Return SQL for a division that yields null unless the divisor is positive."""
    return (
        f"CASE WHEN ({divisor}) > 0 THEN ({dividend})::DOUBLE / ({divisor})::DOUBLE END"
    )


def truncate_date(period: str, date_expr: str) -> str:
    """Return SQL that truncates a date to the start of its week or month."""
    return f"date_trunc('{period}', {date_expr})::DATE"


REPORT_COLUMNS = f"""
    point_of_sale, {dashed("raw_date")} AS report_date,
    {filled("source_medium")} AS source_medium, {filled("campaign")} AS campaign,
    sessions, transactions, revenue, {classify_channel()} AS channel_group"""

CHANNEL_REPORT = f"""channel_report AS (
    SELECT row_id, property_id, list_pos, {REPORT_COLUMNS}
    FROM report_rows JOIN registry USING (property_id)
    WHERE {classify_activity()} = 'active')"""

PURCHASE_TOTALS = """
    count(*) FILTER (is_purchase) AS transactions,
    coalesce(sum(amount) FILTER (is_purchase), 0)::DECIMAL(28,2) AS revenue"""

HIT_METRICS = f"count(DISTINCT session_id) AS sessions, {PURCHASE_TOTALS}"

UNIQUE_HITS = f"unique_hits AS (SELECT DISTINCT *, {classify_channel()} AS channel_group FROM hits)"


def build_daily_traffic_cte(date_predicate: str) -> str:
    """Build the `daily_traffic` CTE for registered properties, filtered by `date_predicate`."""
    return f"""{UNIQUE_HITS},
daily_traffic AS (
    SELECT property_id, strftime(event_date, '%Y%m%d') AS raw_date, source_medium, campaign,
        {HIT_METRICS}
    FROM unique_hits SEMI JOIN registry USING (property_id)
    WHERE event_date {date_predicate}
    GROUP BY ALL)"""


DAILY_TRAFFIC = build_daily_traffic_cte(IN_REPORT_PERIOD)

SESSIONS_SUM = "sum(sessions)::BIGINT AS sessions"
REVENUE_SUM = "sum(revenue)::DECIMAL(28,6) AS revenue"
FACT_SUMS = f"{SESSIONS_SUM}, sum(transactions)::BIGINT AS transactions, {REVENUE_SUM}"


def build_facts_cte(table: str, id_columns: str) -> str:
    """Build the `facts` CTE, which parses the valid, active rows of `table` into typed columns."""
    return f"""facts AS (
    SELECT {id_columns}, property_id, point_of_sale, platform, report_date,
        {filled("source_medium")} AS source_medium, {filled("campaign")} AS campaign,
        {classify_channel()} AS channel_group, session_count AS sessions, order_count AS transactions,
        CASE WHEN abs(amount) < 1e-7 THEN 0
            ELSE try_cast({strip_whitespace("revenue")} AS DECIMAL(18,6)) END AS revenue
    FROM (
        SELECT *, try_cast({dashed("raw_date")} AS DATE) AS report_date,
            {count_of("sessions")} AS session_count, {count_of("transactions")} AS order_count,
            {amount_of("revenue")} AS amount
        FROM {table} JOIN registry USING (property_id)
        WHERE {classify_activity()} = 'active' AND regexp_full_match(raw_date, '[0-9]{{8}}'))
    WHERE report_date >= DATE '1900-01-01' AND abs(session_count::DOUBLE) < 1e9
        AND abs(order_count::DOUBLE) < 1e9 AND abs(amount) < 1e9)"""


FACTS = build_facts_cte("report_rows", "row_id")

PAGE_ROWS = f"""page_rows AS (
    SELECT *, {classify_activity()} = 'active' AS is_active,
        is_active AND (dimension_cells < 3 OR raw_date IS NULL) AS is_bad
    FROM (
        SELECT request_id, property_id, page_offset, (place - 1)::INT AS row_index,
            page_offset + place - 1 AS row_pos,
            cells.dimension_values[1].value AS raw_date,
            cells.dimension_values[2].value AS source_medium,
            cells.dimension_values[3].value AS campaign,
            cells.metric_values[1].value AS sessions,
            cells.metric_values[2].value AS transactions,
            cells.metric_values[3].value AS revenue,
            coalesce(len(cells.dimension_values), 0)::INT AS dimension_cells,
            coalesce(len(cells.metric_values), 0)::INT AS metric_cells
        FROM (
            SELECT request_id, property_id, page_offset, unnest(rows) AS cells,
                generate_subscripts(rows, 1) AS place
            FROM report_pages)))"""


def build_extraction_ctes(prefix: str, attempt_order: str = "request_id") -> str:
    """Build `<prefix>_ends` (status, stop offset per property) and `<prefix>_rows` (rows read)."""
    return f"""{prefix}_pages AS (
    SELECT *, CASE
            WHEN page_offset <> expected THEN 'missing_page'
            WHEN error IS NOT NULL THEN 'request_failed'
            WHEN bad_index IS NOT NULL THEN 'bad_row'
            WHEN coalesce(len(rows), 0) < page_limit THEN 'complete' END AS stop
    FROM (
        SELECT *, lag(page_offset + page_limit, 1, 0)
            OVER (PARTITION BY property_id ORDER BY page_offset) AS expected
        FROM (
            SELECT * FROM report_pages SEMI JOIN registry USING (property_id)
            QUALIFY row_number()
                OVER (PARTITION BY property_id, page_offset ORDER BY {attempt_order}) = 1))
    LEFT JOIN (
        SELECT request_id, min(row_index) AS bad_index FROM page_rows WHERE is_bad GROUP BY ALL
    ) USING (request_id)
    QUALIFY count(stop) OVER (PARTITION BY property_id ORDER BY page_offset
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) = 0),
{prefix}_ends AS (
    SELECT property_id, coalesce(max(stop), 'missing_page') AS status,
        coalesce(max(expected) FILTER (stop IS NOT NULL),
            arg_max(page_offset + page_limit, page_offset), 0) AS stop_offset
    FROM registry LEFT JOIN {prefix}_pages USING (property_id)
    GROUP BY ALL),
{prefix}_rows AS (
    SELECT page_rows.* FROM page_rows JOIN {prefix}_pages USING (request_id)
    WHERE stop IS NULL OR stop = 'complete' OR (stop = 'bad_row' AND row_index < bad_index))"""


EXTRACTION = f"{PAGE_ROWS}, {build_extraction_ctes('extraction')}"

SESSIONS = f"""{UNIQUE_HITS},
sessions AS (
    SELECT property_id, session_id, visitor_id, event_date AS session_date,
        event_ts AS started_at, max(event_ts) OVER whole AS ended_at, device,
        {filled("source_medium")} AS source_medium, {filled("campaign")} AS campaign,
        channel_group, count(*) OVER whole AS hit_count,
        count(*) FILTER (is_purchase) OVER whole AS transactions,
        coalesce(sum(amount) FILTER (is_purchase) OVER whole, 0)::DECIMAL(28,2) AS revenue
    FROM unique_hits
    WHERE session_id IS NOT NULL
    WINDOW whole AS (PARTITION BY property_id, session_id)
    QUALIFY row_number() OVER (PARTITION BY property_id, session_id ORDER BY event_ts, hit_id) = 1
)"""

JOURNEYS = f"""{SESSIONS},
journey_sessions AS (
    SELECT *, dense_rank() OVER (ORDER BY visitor_id, journey_no) AS journey
    FROM (
        SELECT *, row_number() OVER in_order AS step,
            count(*) FILTER (transactions > 0 OR visitor_id IS NULL)
                OVER (in_order ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS journey_no
        FROM sessions
        WINDOW in_order AS (PARTITION BY visitor_id ORDER BY started_at, session_id, property_id)))
"""

VISIT_HITS = f"""{UNIQUE_HITS},
visit_hits AS (
    SELECT *, count(*) FILTER (opens_visit)
        OVER (PARTITION BY property_id, visitor_id ORDER BY event_ts, hit_id) AS visit_no
    FROM (
        SELECT *, coalesce(epoch_us(event_ts) - lag(epoch_us(event_ts))
            OVER (PARTITION BY property_id, visitor_id ORDER BY event_ts, hit_id)
            > 30 * 60 * 1000000, true) AS opens_visit
        FROM unique_hits WHERE visitor_id IS NOT NULL))"""
