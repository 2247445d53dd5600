"""Tests for attribution and journeys, using hand-computed cases and a brute-force Markov chain."""

from collections import Counter, defaultdict
from itertools import groupby, pairwise

import pytest

from channelmill.analytics import attribution
from channelmill.analytics.behaviour import compute_funnel
from channelmill.analytics.identity import stitch_visitors
from channelmill.analytics.markov import attribute_by_removal_effect
from channelmill.operators.sessions import aggregate_sessions
from channelmill.plans.journeys import (
    CHANNEL_CONVERSION_PATHS_SQL,
    markov_channel_attribution,
)
from channelmill.sources import schemas
from channelmill.sources.scratch import stage
from tests.builders import BLOG, CRM, DIRECT, ORGANIC, PAID, REGISTRY, make_hit
from tests.support import assert_same_rows, make_df, collect_sorted_rows, run_sql

MINUTES_PER_DAY = 24 * 60


def make_sessions_df(spark, *visitors):
    """Build weekly sessions from one list per visitor of sources or (source, purchase amount) pairs."""
    hits = []
    for visitor_id, visits in enumerate(visitors):
        for week, visit in enumerate(visits):
            source, amount = visit if isinstance(visit, tuple) else (visit, None)
            ids = {"session_id": len(hits), "visitor_id": visitor_id}
            hits.append(
                make_hit(
                    len(hits),
                    7 * MINUTES_PER_DAY * week,
                    amount,
                    source_medium=source,
                    **ids
                )
            )
    return stage(aggregate_sessions(make_df(spark, schemas.HITS, hits)), "sessions")


def simulate_markov_chain(paths):
    """Compute each channel's removal effect and attributed revenue by fixed-point iteration."""
    transitions = defaultdict(Counter)
    for path, journeys, conversions, _ in paths:
        states = ["Start", *(channel for channel, _ in groupby(path.split(" > ")))]
        for source, target in pairwise(states):
            transitions[source][target] += journeys
        transitions[states[-1]].update(
            Purchase=conversions, Exit=journeys - conversions
        )

    def compute_conversion_probability(removed_channel):
        probabilities = Counter(Purchase=1.0)
        for _ in range(3000):
            for state in transitions.keys() - {removed_channel}:
                weighted_sum = sum(
                    count * probabilities[target]
                    for target, count in transitions[state].items()
                )
                probabilities[state] = weighted_sum / transitions[state].total()
        return probabilities["Start"]

    baseline = compute_conversion_probability(None)
    channels = transitions.keys() - {"Start"}
    removal_effects = {
        channel: 1 - compute_conversion_probability(channel) / baseline
        for channel in channels
    }
    scale = float(sum(revenue for *_, revenue in paths)) / sum(removal_effects.values())
    return [
        (channel, effect, effect * scale) for channel, effect in removal_effects.items()
    ]


def test_last_touch_90_day_lookback_includes_both_bounds(spark):
    def make_purchase(hit_id, visitor_id, source=DIRECT):
        return make_hit(hit_id, buys="1", visitor_id=visitor_id, source_medium=source)

    hits = [
        *(
            make_purchase(1, 1),
            make_hit(11, -90 * MINUTES_PER_DAY, visitor_id=1, property_id="p2"),
        ),
        *(
            make_purchase(2, 2),
            make_hit(12, -90 * MINUTES_PER_DAY - 0.001, visitor_id=2),
            make_hit(22, 1, visitor_id=2),
        ),
        *(
            make_purchase(3, 3),
            make_hit(13, visitor_id=3),
            make_hit(23, visitor_id=3, source_medium=CRM),
        ),
        *(make_purchase(4, 4, ORGANIC), make_hit(14, visitor_id=4)),
        *(make_purchase(5, None, ""), make_hit(15, -1, visitor_id=None)),
    ]
    attributed_df = attribution.attribute_last_non_direct(
        make_df(spark, schemas.HITS, hits * 2)
    )
    assert collect_sorted_rows(
        attributed_df, "hit_id", "touch_hit_id", "credited_channel", "credited_campaign"
    ) == [
        (1, 11, "Paid", "(not set)"),
        (2, None, "Direct", None),
        (3, 23, "CRM", "(not set)"),
        (4, 4, "Organic", "(not set)"),
        (5, None, "Not Set", None),
    ]


@pytest.mark.parametrize("steps_per_stretch", [2, 1000])
def test_paths_end_at_purchases_and_collapse_consecutive_duplicates(
    spark, steps_per_stretch
):
    sessions = make_sessions_df(
        spark, [PAID, CRM, CRM, CRM, CRM, (PAID, "8"), PAID], [PAID], [PAID, CRM, PAID]
    )
    assert collect_sorted_rows(
        attribution.aggregate_conversion_paths(sessions, steps_per_stretch)
    ) == [
        ("Paid", 2, 0, 0),
        ("Paid > CRM > Paid", 2, 1, 8),
    ]


def test_all_four_models_attribute_same_total_revenue(spark):
    attributed_df = attribution.attribute_multi_touch(
        make_sessions_df(spark, [CRM, PAID, (PAID, "21"), BLOG])
    )
    assert_same_rows(
        collect_sorted_rows(attributed_df.drop("month_start")),
        [("CRM", 21, 0, 7.0, 3.0), ("Paid", 0, 21, 14.0, 18.0)],
    )


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_removal_effects_match_brute_force_markov_chain(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    paths = collect_sorted_rows(run_sql(CHANNEL_CONVERSION_PATHS_SQL, data_dir))
    assert_same_rows(
        collect_sorted_rows(markov_channel_attribution(spark, data_dir)),
        simulate_markov_chain(paths),
    )


def test_non_converting_channels_get_exactly_zero_credit(spark):
    sessions = make_sessions_df(spark, [(PAID, "6")], [PAID, BLOG, CRM, BLOG])
    blog, crm, paid = collect_sorted_rows(attribute_by_removal_effect(sessions))
    assert (blog, crm) == (("Blog", 0.0, 0.0), ("CRM", 0.0, 0.0))
    assert paid == ("Paid", pytest.approx(1), pytest.approx(6))


def test_attribution_is_null_or_empty_without_purchases(spark):
    assert collect_sorted_rows(
        attribute_by_removal_effect(make_sessions_df(spark, [PAID]))
    ) == [("Paid", None, None)]
    assert (
        collect_sorted_rows(attribute_by_removal_effect(make_sessions_df(spark))) == []
    )


def test_funnel_stages_count_only_in_order(spark):
    event_names = {
        "v": "view_item",
        "a": "add_to_cart",
        "c": "begin_checkout",
        "p": "purchase",
    }
    # Events not separated by a space share a timestamp. Values are the number of stages reached.
    cases = {
        "v a c p": 4,
        "pcav": 4,
        "a v c a c p": 4,
        "v a p c": 3,
        "v c a p": 2,
        "a c p": 0,
    }
    events = [
        (case, minute, code)
        for case in cases
        for minute, codes in enumerate(case.split())
        for code in codes
    ]
    hits = [
        make_hit(
            n,
            minute,
            "1" if code == "p" else None,
            property_id=case,
            event_name=event_names[code],
        )
        for n, (case, minute, code) in enumerate(events)
    ]
    funnel_rows = collect_sorted_rows(
        compute_funnel(make_df(spark, schemas.HITS, hits))
    )
    assert {case: sum(stages) for case, _, _, *stages in funnel_rows} == cases


def test_identity_stitching_links_logins_transitively_and_excludes_shared_devices(
    spark,
):
    logins = [
        (visitor, visitor + offset) for visitor in range(1, 9) for offset in (0, 1)
    ]
    logins += [(50, account) for account in (9, 100, 101)] + [(100, None), (60, 100)]
    hits = [
        make_hit(
            n,
            visitor_id=visitor,
            account_id=account,
            property_id="p2" if visitor == 8 else "p1",
        )
        for n, (visitor, account) in enumerate(logins)
    ]
    tables = make_df(spark, schemas.HITS, hits), make_df(
        spark, schemas.REGISTRY, REGISTRY
    )
    assert collect_sorted_rows(stitch_visitors(*tables, max_accounts=2)) == [
        *((visitor, 1, 8, True) for visitor in range(1, 9)),
        *((visitor, visitor, 1, False) for visitor in (50, 60, 100)),
    ]
