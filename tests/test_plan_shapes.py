"""Tests for the scans and shuffles in physical plans, which determine query cost at scale."""

import re

import pytest

from channelmill.operators.sessions import aggregate_sessions
from channelmill.plans.catalog import get_named_queries, get_query_sql
from channelmill.session import settings
from channelmill.sources import scratch
from channelmill.sources.tables import read_table
from tests.support import assert_matches_sql, get_physical_plan

QUERIES = get_named_queries()


@pytest.fixture
def plan_of(spark, sample_dir):
    return lambda name: get_physical_plan(QUERIES[name](spark, sample_dir))


def count_shuffles(plan):
    return len(re.findall(r"\bExchange ", plan))


def find_table_scans(plan, table):
    return [
        line
        for line in plan.splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def get_scanned_columns(scan):
    return set(re.findall(r"(\w+):", scan.partition("ReadSchema: ")[2]))


@pytest.mark.parametrize(
    ("name", "expected"),
    [
        ("build_channel_report", 0),
        ("decode_report_pages", 0),
        ("screen_report_rows", 0),
        ("classify_channels", 1),
        ("channel_daily_totals", 1),
        ("approx_channel_sessions", 1),
        ("recover_missing_sources", 1),
        ("channel_report", 2),
        ("channel_running_totals", 2),
        ("channel_month_over_month", 2),
        ("campaign_flights", 2),
    ],
)
def test_plan_has_expected_shuffles_and_no_python_udfs_or_nested_loops(
    plan_of, name, expected
):
    plan = plan_of(name)
    assert count_shuffles(plan) == expected
    assert not re.search("Python|Arrow|Pandas|NestedLoop|Cartesian", plan)


def test_channel_report_scans_hits_once_with_date_pushdown_and_column_pruning(plan_of):
    [scan] = find_table_scans(plan_of("channel_report"), "hits")
    assert "GreaterThanOrEqual(event_date,2025-01-01)" in scan
    assert "LessThanOrEqual(event_date," in scan
    assert get_scanned_columns(scan) == {
        *("hit_id", "property_id", "event_date", "source_medium", "campaign"),
        *("session_id", "is_purchase", "amount"),
    }


def test_small_registry_is_broadcast_joined_before_any_shuffle(plan_of):
    plan = plan_of("traffic_report_by_dimensions")
    assert plan.rindex("Exchange hashpartitioning") < plan.index("BroadcastHashJoin")


@pytest.mark.parametrize(
    "name", ["traffic_report_by_dimensions", "channel_daily_totals"]
)
def test_large_registry_is_joined_after_aggregation(plan_of, as_if_large, name):
    plan = plan_of(name)
    assert plan.rindex("SortMergeJoin") < plan.index("HashAggregate")


def test_top_campaigns_applies_window_group_limit_before_shuffle(plan_of):
    assert re.search(
        r"WindowGroupLimit .*, 10, Partial", plan_of("top_campaigns_per_channel")
    )


def test_sessions_prune_hit_count_scan_when_unused(spark, sample_dir):
    sessions_df = aggregate_sessions(read_table(spark, sample_dir, "hits"))
    assert len(find_table_scans(get_physical_plan(sessions_df), "hits")) == 3
    starts_scan, purchases_scan = find_table_scans(
        get_physical_plan(sessions_df.drop("hit_count")), "hits"
    )
    assert (
        "page_url" not in get_scanned_columns(starts_scan)
        and "EqualTo(is_purchase,true)" in purchases_scan
    )


@pytest.mark.parametrize("name", ["channel_funnel", "page_audit", "report_page"])
def test_windows_on_large_inputs_are_partitioned_by_slice(plan_of, as_if_large, name):
    plan = plan_of(name)
    windows = [line for line in plan.splitlines() if " Window [" in line]
    assert windows and all("_slice" in window for window in windows)
    assert not re.search("NestedLoop|Cartesian", plan)


@pytest.mark.parametrize(
    ("name", "expected"), [("sessionize_hits", 1), ("channel_funnel", 2)]
)
def test_skewed_visitor_key_adds_no_extra_hits_scan(
    spark, awkward_dir, as_if_large, monkeypatch, name, expected
):
    def record_plan_and_store(df, path):
        plans.append(get_physical_plan(df))
        return original_store(df, path)

    plans, original_store = [], scratch._store
    monkeypatch.setattr(scratch, "_store", record_plan_and_store)
    with settings(spark, {"spark.sql.shuffle.partitions": "64"}):
        result_df = QUERIES[name](spark, awkward_dir)
        assert (
            len(
                find_table_scans(
                    "\n".join([*plans, get_physical_plan(result_df)]), "hits"
                )
            )
            == expected
        )
        assert_matches_sql(result_df, get_query_sql(QUERIES[name]), awkward_dir)
