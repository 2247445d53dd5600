"""Tests for validating, classifying and casting decoded report rows."""

from datetime import date
from decimal import Decimal

from channelmill.jobs import fact_load
from channelmill.operators.properties import build_registry, union_properties
from channelmill.operators.report_rows import (
    channel_report,
    keep_active_rows,
    add_activity_status,
)
from channelmill.sources import schemas
from tests.builders import REGISTRY, make_report_row
from tests.support import make_df, collect_sorted_rows

# Each case is (sessions, transactions, revenue, expected activity status).
ACTIVITY_CASES = [
    ("3", "0", "0", "active"),
    ("0", "0", "9.90", "active"),
    ("0", "0", "0", "idle"),
    ("0", "4", "0", "idle"),
    ("3", "n/a", "0", "active"),
    ("3", "0", "-5", "active"),
    ("-1", "0", "5", "active"),
    ("0", "0", "-5", "idle"),
    ("3", "0", "abc", "unreadable"),
    ("3", "0", "1,5", "unreadable"),
    ("3", "0", "1.5d", "unreadable"),
    ("3", "0", None, "unreadable"),
    ("", "0", "5", "unreadable"),
    ("1.0", "0", "5", "unreadable"),
    (" 3 ", "0", "0", "active"),
    ("0", "0", "1e-7", "active"),
    ("0", "0", "inf", "active"),
    ("0", "0", "nan", "idle"),
    ("3", "0", "nan", "active"),
]


def make_report_rows_df(spark, row_overrides):
    return make_df(
        spark,
        schemas.REPORT_ROWS,
        [make_report_row(n, **fields) for n, fields in enumerate(row_overrides)],
    )


def test_row_is_active_if_sessions_and_revenue_parse_and_either_is_positive(spark):
    df = make_report_rows_df(
        spark, [dict(zip(schemas.METRICS, case)) for case in ACTIVITY_CASES]
    )
    expected = [(n, case[-1]) for n, case in enumerate(ACTIVITY_CASES)]
    assert collect_sorted_rows(add_activity_status(df), "row_id", "verdict") == expected
    assert collect_sorted_rows(keep_active_rows(df), "row_id") == [
        (n,) for n, status in expected if status == "active"
    ]


def test_channel_report_preserves_raw_metric_strings_and_duplicates(spark):
    metrics = {"sessions": " 03", "transactions": "n/a", "revenue": "12345678.90"}
    df = make_report_rows_df(
        spark,
        [
            {"source_medium": "Search / CPC", "campaign": "", **metrics},
            {"source_medium": "Search / CPC", "campaign": None, **metrics},
            {"property_id": "p2", "raw_date": "(other)", "source_medium": ""},
            {"property_id": "unlisted"},
        ],
    )
    duplicate_row = (
        "Site",
        "2025-01-15",
        "Search / CPC",
        "(not set)",
        *metrics.values(),
        "Paid",
    )
    assert collect_sorted_rows(
        channel_report(df, build_registry(spark, {"Site": "p1", "App": "p2"}))
    ) == [
        ("App", "(oth-er-)", "(not set)", "brand", "3", "0", "0", "Not Set"),
        duplicate_row,
        duplicate_row,
    ]


def test_build_registry_preserves_mapping_order(spark):
    assert (
        collect_sorted_rows(build_registry(spark, {"Site": "p1", "App": "p2"}))
        == REGISTRY
    )


def test_union_properties_matches_columns_by_name_and_keeps_duplicates(spark):
    report_dfs = [
        make_df(spark, "a int, b int", [(1, 2)]),
        make_df(spark, "b int, a int", [(2, 1)]),
    ]
    assert collect_sorted_rows(union_properties(report_dfs)) == [(1, 2), (1, 2)]


def test_fact_load_quarantines_invalid_rows_and_rerun_overwrites_both_outputs(
    spark, tmp_path
):
    invalid_cases = [
        ({"property_id": "unlisted", "campaign": ""}, "unregistered_property"),
        ({"sessions": "2.0"}, "unreadable"),
        ({"sessions": "0"}, "idle"),
        ({"raw_date": "20250230"}, "bad_date"),
        ({"transactions": None}, "bad_transactions"),
        ({"revenue": "nan"}, "metric_out_of_range"),
        ({"transactions": "-1000000000"}, "metric_out_of_range"),
        ({"revenue": "1e999999999"}, "metric_out_of_range"),
    ]
    rounding_cases = {
        "0.0000005": "0.000001",
        "-1.0000005": "-1.000001",
        "1e-999999999": "0",
    }
    df = make_report_rows_df(
        spark,
        [fields for fields, _ in invalid_cases]
        + [{"revenue": text} for text in rounding_cases],
    )
    registry_df = make_df(spark, schemas.REGISTRY, REGISTRY)
    path = str(tmp_path / "facts")

    fact_load.load_facts(df, registry_df, path)
    assert collect_sorted_rows(
        fact_load.read_facts(spark, path), "row_id", "report_date", "revenue"
    ) == [
        (n, date(2025, 1, 15), Decimal(amount))
        for n, amount in enumerate(rounding_cases.values(), start=len(invalid_cases))
    ]
    assert collect_sorted_rows(fact_load.read_quarantined_rows(spark, path)) == [
        (*make_report_row(n, **fields).values(), reason)
        for n, (fields, reason) in enumerate(invalid_cases)
    ]

    fact_load.load_facts(make_report_rows_df(spark, [{}]), registry_df, path)
    assert fact_load.read_facts(spark, path).count() == 1
    assert fact_load.read_quarantined_rows(spark, path).isEmpty()
