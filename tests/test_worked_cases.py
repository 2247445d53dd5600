"""Tests for named queries on small boundary-case inputs with hand-computed expected results."""

from datetime import date, timedelta

import pytest

from channelmill.functions.channels import Rule, channel_group
from channelmill.jobs import clean_hits
from channelmill.operators.rule_sets import apply_rule_sets
from channelmill.plans.catalog import get_named_queries
from channelmill.sources import schemas
from tests.builders import (
    CRM,
    NOON,
    ORGANIC,
    PAID,
    REGISTRY,
    make_page_row,
    make_hit,
    make_report_page,
    make_report_row,
    update,
)
from tests.support import (
    evaluate_column_function,
    make_df,
    collect_sorted_rows,
    write_tables,
)

MINUTES_PER_DAY = 24 * 60


@pytest.fixture
def result(spark, tmp_path):
    """Return a function that runs a named query on the given tables and collects sorted rows.

    The registry defaults to properties `p1` and `p2`.
    """

    def run_query(name, *columns, **tables):
        data_dir = write_tables(tmp_path, {"registry": REGISTRY, **tables})
        return collect_sorted_rows(get_named_queries()[name](spark, data_dir), *columns)

    return run_query


def day(month, day):
    return date(2025, month, day)


def make_fact_row(
    month_day="0115", sessions=1, transactions=0, revenue=0, source=PAID, **overrides
):
    metrics = dict(zip(schemas.METRICS, map(str, (sessions, transactions, revenue))))
    return make_report_row(
        0, raw_date=f"2025{month_day}", source_medium=source, **metrics, **overrides
    )


def test_channel_report_covers_report_start_through_today(result):
    hits = [
        make_hit(1, 160 * MINUTES_PER_DAY, "5"),
        make_hit(2, -64 * MINUTES_PER_DAY),
        make_hit(3, -63 * MINUTES_PER_DAY),
        make_hit(4, 40_000 * MINUTES_PER_DAY),
    ]
    assert result("channel_report", "report_date", hits=hits) == [
        ("2025-01-01",),
        ("2025-08-12",),
    ]


def test_daily_totals_sum_duplicates_and_require_positive_denominators(result):
    rows = [
        make_fact_row("0115", 4, 1, 10),
        make_fact_row("0115", 4, 1, 10),
        make_fact_row("0116", 0, -1, 5),
    ]
    rows += [make_fact_row("0117", 0, 3, 0), make_fact_row(property_id="unlisted")]
    assert result("channel_daily_totals", report_rows=rows) == [
        ("p1", "Site", day(1, 15), "Paid", 8, 2, 20, 0.25, 10.0),
        ("p1", "Site", day(1, 16), "Paid", 0, -1, 5, None, None),
    ]


def test_drilldown_distinguishes_literal_all_from_subtotal(result):
    rows = [
        make_fact_row(sessions=2, campaign="(all)"),
        make_fact_row(sessions=3, revenue=7, campaign=None),
    ]
    assert result("channel_drilldown", report_rows=rows) == [
        (0, "(all)", "(all)", "(all)", 2, 5, 0, 7),
        (1, "Paid", "(all)", "(all)", 2, 5, 0, 7),
        (2, "Paid", PAID, "(all)", 2, 5, 0, 7),
        (3, "Paid", PAID, "(all)", 1, 2, 0, 0),
        (3, "Paid", PAID, "(not set)", 1, 3, 0, 7),
    ]


def test_crm_source_shares_are_computed_per_platform_and_month(result):
    rows = [
        make_fact_row("0101", 3, 0, 10, CRM),
        make_fact_row("0131", 1, 0, 30, "Firebase / PushNews"),
    ]
    rows += [
        make_fact_row("0201", 5, source=CRM),
        make_fact_row("0101", 9, source="insider / insite"),
    ]
    assert result("crm_source_breakdown", report_rows=rows) == [
        ("Site", day(1, 1), "Firebase / PushNews", "pushnews", 1, 0, 30, 0.25, 0.75),
        ("Site", day(1, 1), CRM, "insider", 3, 0, 10, 0.75, 0.25),
        ("Site", day(2, 1), CRM, "insider", 5, 0, 0, 1.0, None),
    ]


def test_site_and_app_weeks_end_on_sunday(result):
    rows = [
        make_fact_row("0113", 2, 1, 30),
        make_fact_row("0119", 5, 2, 10, property_id="p2"),
        make_fact_row("0120", 7),
    ]
    assert result("site_app_comparison", report_rows=rows) == [
        (day(1, 13), "Paid", 2, 5, 1, 2, 30, 10, 0.25),
        (day(1, 20), "Paid", 7, 0, 0, 0, 0, 0, None),
    ]


def test_month_over_month_is_null_when_prior_month_is_missing(result):
    rows = [
        make_fact_row("0131", 1, 0, 10),
        make_fact_row("0201", 3, 0, 15),
        make_fact_row("0401", 2, 0, 9),
    ]
    assert result(
        "channel_month_over_month",
        report_rows=[*rows, make_fact_row("0228", source=CRM)],
    ) == [
        ("p1", "CRM", day(2, 1), 1, 0, None, None, None, 0.25),
        ("p1", "Paid", day(1, 1), 1, 10, None, None, None, 1.0),
        ("p1", "Paid", day(2, 1), 3, 15, 1, 10, 0.5, 0.75),
        ("p1", "Paid", day(4, 1), 2, 9, None, None, None, 1.0),
    ]


def test_running_totals_fill_date_gaps_and_use_seven_day_window(result):
    rows = [
        make_fact_row("0129", 1, 0, 10),
        make_fact_row("0201", 2, 0, 5),
        make_fact_row("0205", 4, 0, 1),
        make_fact_row("0701", 9),
    ]
    assert [row[2:] for row in result("channel_running_totals", report_rows=rows)] == [
        (day(1, 29), 1, 10, 1, 10, 10),
        *[(day(1, n), 0, 0, 1, 10, 10) for n in (30, 31)],
        (day(2, 1), 2, 5, 3, 15, 5),
        *[(day(2, n), 0, 0, 3, 15, 5) for n in (2, 3, 4)],
        (day(2, 5), 4, 1, 6, 6, 6),
    ]


def test_top_campaigns_break_ties_by_sessions_then_name_and_limit_to_ten(result):
    rows = [make_fact_row(revenue=5, campaign=name) for name in "abcdefghiZ"]
    rows += [
        make_fact_row(sessions=2, revenue=5, campaign="y"),
        make_fact_row(revenue=6, campaign="z"),
    ]
    ranking = result(
        "top_campaigns_per_channel", "campaign_rank", "campaign", report_rows=rows
    )
    assert ranking == list(enumerate("zyZabcdefg", start=1))


def test_revenue_concentration_excludes_non_positive_net_revenue(result):
    revenues = [("b", 25), ("a", 25), ("c", 50), ("d", 9), ("d", -9), ("e", -1)]
    rows = [make_fact_row(revenue=revenue, campaign=name) for name, revenue in revenues]
    assert result("campaign_revenue_concentration", report_rows=rows) == [
        (1, PAID, "c", 50, 50, 0.5),
        (2, PAID, "a", 25, 75, 0.75),
        (3, PAID, "b", 25, 100, 1.0),
    ]


def test_campaign_flight_splits_when_dates_are_over_three_days_apart(result):
    rows = [
        make_fact_row("0101"),
        make_fact_row("0104"),
        make_fact_row("0104"),
        make_fact_row("0108"),
        make_fact_row(campaign="(organic)"),
    ]
    assert result("campaign_flights", report_rows=rows) == [
        ("p1", "brand", day(1, 1), day(1, 4), 2, 3, 0, 0),
        ("p1", "brand", day(1, 8), day(1, 8), 1, 1, 0, 0),
    ]


def test_canonical_spelling_is_chosen_by_sessions_then_lexicographic_order(result):
    sessions_by_spelling = {
        "big_sale": 5,
        "Big Sale": 5,
        " big--sale": 4,
        "bíg sale": 9,
    }
    rows = [
        make_fact_row(sessions=sessions, campaign=name)
        for name, sessions in sessions_by_spelling.items()
    ]
    assert result("campaign_spelling_variants", report_rows=rows) == [
        (" big--sale", "big sale", "Big Sale", 3, 4, 0),
        ("Big Sale", "big sale", "Big Sale", 3, 5, 0),
        ("big_sale", "big sale", "Big Sale", 3, 5, 0),
    ]


def test_reconciliation_compares_to_six_decimals_and_skips_properties_without_hits(
    result,
):
    rows = [
        make_fact_row("0305", 1, 1, 5),
        make_fact_row("0306", 1, 1, "5.000001"),
        make_fact_row("0307"),
    ]
    rows += [make_fact_row("0305", property_id="p2")]
    hits = [
        make_hit(1, 0, "5"),
        make_hit(1, 0, "5"),
        make_hit(2, MINUTES_PER_DAY, "5"),
        make_hit(3, 3 * MINUTES_PER_DAY),
        make_hit(4, 118 * MINUTES_PER_DAY),
    ]
    columns = ("report_date", "status", "report_sessions", "hit_transactions")
    assert result(
        "reconcile_report_with_hits", *columns, report_rows=rows, hits=hits
    ) == [
        (day(3, 5), "equal", 1, 1),
        (day(3, 6), "different", 1, 1),
        (day(3, 7), "report_only", 1, None),
        (day(3, 8), "hits_only", None, 0),
    ]


def test_missing_days_include_leading_and_trailing_gaps(result):
    rows = [
        make_fact_row("0102"),
        make_fact_row("0103"),
        make_fact_row("0104", sessions=0),
        make_fact_row("0105"),
        make_fact_row("0630"),
    ]
    assert result("missing_report_days", report_rows=rows) == [
        ("p1", "Site", day(1, 1), day(1, 1), 1),
        ("p1", "Site", day(1, 4), day(1, 4), 1),
        ("p1", "Site", day(1, 6), day(6, 29), 175),
        ("p2", "App", day(1, 1), day(6, 30), 181),
    ]


def test_late_hit_profile_buckets_delays_by_whole_days(result):
    delays = [-3 * MINUTES_PER_DAY, -0.01, 0, MINUTES_PER_DAY - 0.01, MINUTES_PER_DAY]
    hits = [
        make_hit(n, -delay, "2", received_ts=NOON) for n, delay in enumerate(delays)
    ]
    assert result("late_hit_profile", hits=hits + hits[:1]) == [
        ("p1", -1, 2, 2, 4, 0.4),
        ("p1", 0, 2, 2, 4, 0.8),
        ("p1", 1, 1, 1, 2, 1.0),
    ]


def test_duplicate_purchase_audit_ignores_redelivered_hits(result):
    order_fields = {"transaction_id": "a"}
    hits = [
        make_hit(3, 0, "7", **order_fields),
        make_hit(2, 0, "5", source_medium=CRM, **order_fields),
    ]
    hits += [
        make_hit(1, 1, "1", **order_fields),
        make_hit(4, 0, "9", property_id="p2", **order_fields),
    ]
    hits += [make_hit(5, 0, "9", transaction_id="b")] * 2
    hits += [make_hit(n, 0, "9", transaction_id="") for n in (6, 7)]
    assert result("duplicate_purchase_audit", hits=hits) == [
        ("p1", "a", 2, day(3, 5), "CRM", 2, 8)
    ]


def test_anomaly_spike_drop_and_minimum_baseline_thresholds_are_inclusive(result):
    mondays = ("0602", "0609", "0616", "0623", "0630")
    sessions_by_source = {
        PAID: (1, 9, 11, 12, 20),
        CRM: (1, 9, 11, 12, 5),
        ORGANIC: (1, 9, 11, 12, 19),
        "a / referral": (1, 9, 10, 12, 99),
    }
    rows = [
        make_fact_row(day, n, source=source)
        for source, counts in sessions_by_source.items()
        for day, n in zip(mondays, counts)
    ]
    assert result("channel_anomaly_days", report_rows=rows) == [
        ("p1", "CRM", day(6, 30), 5, 10.0, "drop"),
        ("p1", "Paid", day(6, 30), 20, 10.0, "spike"),
    ]


DRAFT_RULES = [
    (7, "draft", 1, "any", ["CPC"], "Late"),
    (3, "draft", 1, "all", ["search", "", None, "cpc"], "Ads"),
    (1, "draft", 2, "any", ["search"], "Organic"),
    (2, "draft", 0, "equals", ["search", ".*"], "Never"),
    (4, "off", 0, "regex", ["search"], "Never"),
    (5, "off", 0, "all", [""], "Never"),
]


def test_rule_priority_ties_are_broken_by_lowest_id(result):
    rows = [make_fact_row(), make_fact_row(), make_fact_row(source=ORGANIC)]
    assert result(
        "classify_with_rule_sets", report_rows=rows, channel_rules=DRAFT_RULES
    ) == [
        ("draft", PAID, 3, "Ads"),
        ("draft", ORGANIC, 1, "Organic"),
        ("off", PAID, None, "Others"),
        ("off", ORGANIC, None, "Others"),
    ]


@pytest.mark.parametrize("bytes_per_pass", [1 << 30, 600_000])
def test_apply_rule_sets_handles_large_rule_table(spark, bytes_per_pass):
    rules = [(n, "big", -n, "any", [f"<{n}>"], f"c{n}") for n in range(20_000)]
    sources_df = make_df(
        spark, "source_medium string", [("<0>",), ("<5> <19999> <77>",), ("<20000>",)]
    )
    rules_df = make_df(spark, schemas.CHANNEL_RULES, rules)
    assert collect_sorted_rows(
        apply_rule_sets(sources_df, rules_df, bytes_per_pass),
        "rule_id",
        "channel_group",
    ) == [
        (None, "Others"),
        (0, "c0"),
        (19_999, "c19999"),
    ]


def test_channel_group_handles_large_rule_list(spark):
    rules = [Rule(n, "all", (f"<{n}>", None, "É"), f"c{n}") for n in range(20_000)]
    sources = ["<19999> é", "<9> <8> É", "<1>", None]
    channels = evaluate_column_function(
        spark, lambda source: channel_group(source, rules), sources
    )
    assert channels == ["c19999", "c8", "Others", "Others"]


def test_rule_change_impact_includes_changed_and_unchanged_traffic(result):
    rows = [
        make_fact_row(sessions=2),
        make_fact_row(sessions=3, source="Search / CPC"),
        make_fact_row(source=ORGANIC),
    ]
    assert result(
        "rule_change_impact", report_rows=rows, channel_rules=DRAFT_RULES[:4]
    ) == [
        ("draft", "Organic", "Organic", False, 1, 1, 1, 0, 0),
        ("draft", "Paid", "Ads", True, 2, 2, 5, 0, 0),
    ]


def test_only_sources_matching_no_rule_are_unclassified(result):
    rows = [
        make_fact_row("0102", source="tv / spot"),
        make_fact_row("0109", 2, source="TV / Spot", property_id="p2"),
    ]
    assert result(
        "unclassified_sources", report_rows=[*rows, make_fact_row(source="emkt / spot")]
    ) == [("tv / spot", 2, 2, day(1, 2), day(1, 9), 3, 0, 0)]


def test_rule_overlap_audit_reports_shadowed_rules(result):
    rows = [
        make_fact_row(sessions=2, source="whatsapp / paid"),
        make_fact_row(source="emkt"),
        make_fact_row(source="tv"),
    ]
    assert result(
        "rule_overlap_audit", report_rows=[*rows, rows[0], make_fact_row()]
    ) == [
        (5, 5, 2, 3, 5, 0),
        (5, 6, 1, 2, 4, 0),
        (6, 6, 1, 1, 1, 0),
    ]


def test_missing_sources_are_recovered_from_utm_tags_with_referrer_fallback(result):
    landings = [
        ("https://shop.example/?utm_source=a+b&utm_medium=c%70c&utm_source=z", None),
        (
            "https://shop.example/?utm_source=%zz&utm_campaign=%C3%A9",
            "http://News.example:80/x",
        ),
        ("https://shop.example/#?utm_source=a", "https://SHOP.example/cart"),
    ]
    hits = [
        make_hit(n, source_medium="", page_url=url, referrer=referrer)
        for n, (url, referrer) in enumerate(landings)
    ]
    assert result(
        "recover_missing_sources", hits=[*hits, make_hit(9, page_url=landings[0][0])]
    ) == [
        (0, "a b / cpc", "(not set)", "Paid"),
        (1, "news.example / referral", "é", "Referral"),
        (2, "(direct) / (none)", "(not set)", "Direct"),
    ]


def test_session_spanning_days_and_channels_counts_once_per_week(result):
    hits = [
        make_hit(1),
        make_hit(2, MINUTES_PER_DAY, "5", source_medium=CRM),
        make_hit(3, MINUTES_PER_DAY, session_id=2, visitor_id=None),
    ]
    rows = result("recount_sessions_by_period", hits=hits * 2)
    assert [row[1:] for row in rows if row[3] == "(all)" or row[1] == "week"] == [
        ("day", day(3, 5), "(all)", 1, 1, 0, 0),
        ("day", day(3, 6), "(all)", 2, 1, 1, 5),
        ("month", day(3, 1), "(all)", 2, 1, 1, 5),
        ("week", day(3, 3), "(all)", 2, 1, 1, 5),
        ("week", day(3, 3), "CRM", 1, 1, 1, 5),
        ("week", day(3, 3), "Paid", 2, 1, 0, 0),
    ]


def test_sessionize_starts_new_visit_only_when_gap_exceeds_thirty_minutes(result):
    hits = [
        make_hit(2, 0),
        make_hit(1, 0),
        make_hit(3, 30),
        make_hit(4, 60.001),
        make_hit(5, 89),
        make_hit(6, 119),
        make_hit(3, 30),
    ]
    hits += [make_hit(7, 119, property_id="p2"), make_hit(8, visitor_id=None)]
    assert result(
        "sessionize_hits", "hit_id", "visit_no", "visit_hit_id", "hit_no", hits=hits
    ) == [
        *[(1, 1, 1, 1), (2, 1, 1, 2), (3, 1, 1, 3)],
        *[(4, 2, 4, 1), (5, 2, 4, 2), (6, 2, 4, 3)],
        *[(7, 1, 7, 1), (8, None, None, None)],
    ]


def test_restatement_history_breaks_ties_by_highest_id_and_skips_unchanged_updates(
    result,
):
    updates = [
        update(2, 0, sessions="1"),
        update(1, 0, sessions="9"),
        update(3, 1, sessions="1"),
    ]
    updates += [update(4, 2, sessions="?"), update(5, 3, sessions="01")]
    columns = ("update_id", "version_no", "valid_from", "valid_to")
    assert result("restatement_history", *columns, report_updates=updates) == [
        (2, 1, NOON, NOON + timedelta(hours=3)),
        (5, 2, NOON + timedelta(hours=3), None),
    ]


def test_each_property_is_reported_from_exactly_one_input(result):
    row = make_page_row(["20250115", PAID, "c"], ["1", "0", "1.5"])
    pages = [
        make_report_page(1, 0, [row]),
        make_report_page(2, 0, [row] * 2, property_id="p2"),
    ]
    pages += [make_report_page(3, 0, [row] * 2, property_id="p3")]
    tables = {
        "registry": [*REGISTRY, ("p3", "Outlet", "Site", 3)],
        "report_pages": pages,
        "hits": [make_hit(1, buys="9"), make_hit(2, buys="7", property_id="p2")],
    }
    columns = ("property_id", "origin", "revenue")
    assert result("fill_failed_properties_from_hits", *columns, **tables) == [
        ("p1", "pages", "1.5"),
        ("p2", "hits", "7.00"),
        *[("p3", "partial", "1.5")] * 2,
    ]


def test_cohort_retention_weeks_start_on_monday(result):
    visits = [
        (1, 0, PAID, None),
        (1, 4, CRM, "3"),
        (2, 4, PAID, None),
        (2, 5, CRM, "8"),
    ]
    hits = [
        make_hit(
            n,
            day_offset * MINUTES_PER_DAY,
            amount,
            session_id=n,
            visitor_id=visitor_id,
            source_medium=source,
        )
        for n, (visitor_id, day_offset, source, amount) in enumerate(visits)
    ]
    assert result("channel_cohort_retention", hits=hits) == [
        (day(3, 3), "Paid", 0, 2, 2, 3, 1.0),
        (day(3, 3), "Paid", 1, 2, 1, 8, 0.5),
    ]


def test_campaign_gets_either_last_touch_or_assist_credit_per_journey(result):
    touchpoints = [
        ("a", None),
        ("b", None),
        ("a", None),
        ("b", "10"),
        ("a", "4"),
        ("b", None),
    ]
    hits = [
        make_hit(n, 60 * n, amount, session_id=n, source_medium=CRM, campaign=campaign)
        for n, (campaign, amount) in enumerate(touchpoints)
    ]
    assert result("crm_assisted_revenue", hits=hits) == [
        (CRM, "a", 2, 1, 1, 4, 10),
        (CRM, "b", 2, 1, 0, 10, 0),
    ]


def test_identity_stitching_resolves_long_chain_of_shared_logins_to_one_person(result):
    accounts = [n * 37 % 101 for n in range(101)]
    logins = [
        (visitor, account)
        for visitor in range(100)
        for account in accounts[visitor:][:2]
    ]
    hits = [
        make_hit(n, visitor_id=visitor, account_id=account)
        for n, (visitor, account) in enumerate([*logins, (200, 500)])
    ]
    identities = result(
        "stitch_site_app_visitors", "person_id", "visitor_count", hits=hits
    )
    assert identities == [(0, 100)] * 100 + [(200, 1)]


def test_customers_with_tied_metrics_get_equal_scores(result):
    amounts_by_account = {1: ["10"], 2: ["4", "6"], 3: ["-1"], 4: ["5"] * 6, 5: ["99"]}
    hits = [
        make_hit(
            10 * account + n,
            n * MINUTES_PER_DAY,
            amount,
            account_id=account,
            source_medium=CRM if n else PAID,
        )
        for account, amounts in amounts_by_account.items()
        for n, amount in enumerate(amounts)
    ]
    assert result("score_customers", hits=[*hits, hits[0], make_hit(1, buys="7")]) == [
        (1, "Paid", day(3, 5), 1, 10, 0, 1, 1, 2),
        (2, "Paid", day(3, 6), 2, 10, 6, 4, 2, 2),
        (3, "Paid", day(3, 5), 1, -1, 0, 1, 1, 1),
        (4, "Paid", day(3, 10), 6, 30, 25, 5, 5, 4),
        (5, "Paid", day(3, 5), 1, 99, 0, 1, 1, 5),
    ]


def test_hit_cleaning_at_threshold_boundaries(spark, tmp_path):
    crawler_hits = [make_hit(n, 6, received_ts=NOON, account_id=n) for n in (1, 2, 3)]
    buyer_hits = [
        make_hit(n, buys="1" if n == 4 else None, session_id=2) for n in (4, 5, 6)
    ]
    short_session_hits = [
        make_hit(n, session_id=3, visitor_id=2, account_id=n) for n in (7, 8, 8)
    ]
    overnight_fields = {
        "received_ts": NOON - timedelta(hours=10),
        "session_id": None,
        "visitor_id": None,
    }
    clock_offsets = (5, 5.01, -30 * MINUTES_PER_DAY, -30 * MINUTES_PER_DAY - 0.01)
    clock_skew_hits = [
        make_hit(n, minutes - 600, **overnight_fields)
        for n, minutes in enumerate(clock_offsets, start=10)
    ]
    hits_df = make_df(
        spark,
        schemas.HITS,
        crawler_hits + buyer_hits + short_session_hits + clock_skew_hits,
    )
    path = str(tmp_path)
    clean_hits.load_clean_hits(
        hits_df, path, clean_hits.CleaningLimits(session_hits=2, visitor_accounts=2)
    )

    columns = ("hit_id", "event_date", "visitor_id", "clock_mended", "visitor_cleared")
    assert collect_sorted_rows(clean_hits.read_clean_hits(spark, path), *columns) == [
        *[(n, day(3, 5), None, False, True) for n in (4, 5, 6)],
        *[(n, day(3, 5), 2, False, False) for n in (7, 8)],
        *[(10, day(3, 5), None, False, False), (11, day(3, 4), None, True, False)],
        *[(12, day(2, 3), None, False, False), (13, day(3, 4), None, True, False)],
    ]
    quarantined_df = clean_hits.read_quarantined_hits(spark, path)
    assert collect_sorted_rows(quarantined_df) == collect_sorted_rows(
        make_df(spark, schemas.HITS, crawler_hits)
    )
