"""Tests for the models: held-out accuracy, recovery of simulated effects and no target leakage."""

from datetime import date, timedelta
from random import Random

import pytest

from channelmill.models import channel_labels, forecast, lift, purchase
from channelmill.plans import estimates
from channelmill.sources import schemas
from tests.builders import CRM, NOON, PAID, make_hit, make_report_row
from tests.support import assert_same_rows, make_df, collect_sorted_rows

MINUTES_PER_DAY = 24 * 60


def get_channel_suggestions(spark, labels, sources=()):
    """Predict channels from (source, channel, age in days) labels, with NOON as the training cutoff."""
    label_rows = [
        (n, *label[:2], NOON - timedelta(label[2])) for n, label in enumerate(labels)
    ]
    report_rows = [
        make_report_row(n, source_medium=source) for n, source in enumerate(sources)
    ]
    tables = make_df(spark, schemas.SOURCE_LABELS, label_rows), make_df(
        spark, schemas.REPORT_ROWS, report_rows
    )
    return channel_labels.predict_channels(
        channel_labels.build_labelled_sources(*tables, NOON)
    )


def test_channel_predictions_meet_held_out_accuracy_threshold(spark, large_sample_dir):
    predictions_pdf = (
        estimates.learn_channel_from_labels(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    test_pdf = predictions_pdf[predictions_pdf.data_split == "test"]
    assert predictions_pdf.source_key.is_unique and len(test_pdf) >= 200
    assert (test_pdf.predicted_channel == test_pdf.hand_label).mean() >= 0.8
    assert predictions_pdf.confidence.between(0, 1).all()


def test_uses_latest_label_and_excludes_held_out_labels_from_training(spark):
    labels = [
        ("a / mail", "Paid", 9),
        ("A / Mail", "CRM", 5),
        ("a / mail", None, 0),
        ("b / ppc", "Paid", 5),
        ("c / mail", "Secret", 7),
        ("c / mail", "Secret", 0),
    ]
    predictions_df = get_channel_suggestions(spark, labels, ["D / PPC", "", None])
    assert collect_sorted_rows(predictions_df.drop("confidence")) == [
        ("a / mail", "CRM", "train", "CRM"),
        ("b / ppc", "Paid", "train", "Paid"),
        ("c / mail", "Secret", "test", "CRM"),
        ("d / ppc", None, "unlabeled", "Paid"),
    ]


def test_channel_prediction_handles_single_class_and_empty_training_set(spark):
    columns = ("predicted_channel", "confidence")
    assert (
        collect_sorted_rows(
            get_channel_suggestions(spark, [("a", "CRM", 1)], ["b"]), *columns
        )
        == [("CRM", 1.0)] * 2
    )
    assert collect_sorted_rows(
        get_channel_suggestions(spark, [("a", "CRM", 0)]), *columns
    ) == [(None, None)]


def test_purchase_scores_meet_held_out_auc_and_calibration_thresholds(
    spark, large_sample_dir
):
    scored_pdf = (
        estimates.predict_session_purchase(spark, large_sample_dir)
        .toArrow()
        .to_pandas()
    )
    num_positives = scored_pdf.purchased.sum()
    num_negatives = (~scored_pdf.purchased).sum()
    positive_ranks = scored_pdf.purchase_probability.rank()[scored_pdf.purchased]
    assert min(num_positives, num_negatives) >= 500
    assert (positive_ranks.sum() - num_positives * (num_positives + 1) / 2) / (
        num_positives * num_negatives
    ) >= 0.66
    assert (
        0.8
        <= scored_pdf.purchase_probability.mean() / scored_pdf.purchased.mean()
        <= 1.2
    )


def test_scoring_avoids_target_leakage_and_handles_unseen_categories(spark):
    train_hits = [
        make_hit(n, -MINUTES_PER_DAY, "1" if n < 3 else None, session_id=n)
        for n in range(10)
    ]
    test_hits = [
        make_hit(20, buys="5", session_id=20),
        make_hit(21, session_id=21),
        make_hit(22, 1, session_id=21, account_id=4, device="mobile"),
        make_hit(
            23, session_id=23, property_id="new", source_medium=None, device="watch"
        ),
    ]
    scored_df = purchase.score_sessions(
        make_df(spark, schemas.HITS, train_hits + test_hits), NOON.date()
    )
    purchase_row, no_purchase_row, unseen_row = collect_sorted_rows(
        scored_df, "session_id", "purchased", "purchase_probability"
    )
    assert purchase_row[1] and not no_purchase_row[1]
    assert purchase_row[2] == no_purchase_row[2] == pytest.approx(0.3, abs=0.01)
    assert 0 < unseen_row[2] < 1


def test_scores_sessions_without_training_data(spark):
    scored_df = purchase.score_sessions(
        make_df(spark, schemas.HITS, [make_hit(1)]), NOON.date()
    )
    assert collect_sorted_rows(scored_df, "purchase_probability") == [(0.5,)]


DAILY_SESSIONS_SCHEMA = (
    "property_id string, channel_group string, day date, sessions bigint"
)


def test_forecast_outperforms_seasonal_naive_baseline(spark, large_sample_dir, caplog):
    with caplog.at_level("INFO", estimates.log.name):
        forecast_pdf = (
            estimates.forecast_channel_sessions(spark, large_sample_dir)
            .toArrow()
            .to_pandas()
        )
    totals_pdf = forecast_pdf.groupby(["channel_group", "forecast_date"]).sum(
        numeric_only=True
    )
    actual_sessions, forecast_error, baseline_error = caplog.records[-1].args
    assert actual_sessions == forecast_pdf.actual_sessions.sum() >= 2000
    assert forecast_error == pytest.approx(
        (totals_pdf.forecast_sessions - totals_pdf.actual_sessions).abs().sum()
    )
    assert forecast_error < baseline_error
    assert (forecast_pdf.groupby(list(forecast.SERIES_KEY)).size() == 14).all()
    assert (forecast_pdf.forecast_sessions >= 0).all()


def test_forecast_extrapolates_weekly_seasonality_and_ignores_future_actuals(spark):
    start, end = date(2025, 1, 6), date(2025, 3, 2)
    weekly_pattern = [5000, 4000, 4000, 4000, 6000, 1000, 1000]
    history_rows = [
        ("p1", "Paid", start + timedelta(n), weekly_pattern[n % 7]) for n in range(56)
    ]
    future_rows = [
        ("p1", "Paid", end + timedelta(1), 9),
        ("p2", "Paid", end + timedelta(1), 9),
    ]
    forecast_df = forecast.forecast_sessions(
        make_df(spark, DAILY_SESSIONS_SCHEMA, history_rows + future_rows), start, end, 7
    )
    assert collect_sorted_rows(forecast_df) == [
        (
            "p1",
            "Paid",
            end + timedelta(n + 1),
            0 if n else 9,
            pytest.approx(session_count, 1e-3),
            session_count,
        )
        for n, session_count in enumerate(weekly_pattern)
    ]


@pytest.mark.parametrize("earlier_sessions", [0, 2])
def test_lift_recovers_simulated_effect_despite_confounding(spark, earlier_sessions):
    rng, hits = Random(3), []
    for visitor_id in range(6000):
        is_loyal = rng.random() < 0.5
        is_exposed = rng.random() < (0.6 if is_loyal else 0.1)
        campaign = rng.choice(["works", "useless"])
        revenue = (
            rng.randrange(20)
            + 100 * is_loyal
            + 10 * (is_exposed and campaign == "works")
        )
        id_fields = {
            "visitor_id": visitor_id,
            "account_id": visitor_id if is_loyal else None,
        }
        source_fields = {
            "source_medium": CRM if is_exposed else PAID,
            "campaign": campaign,
        }
        session_history = [(-2 * MINUTES_PER_DAY, {}), (-60, {})][:earlier_sessions]
        for minutes, overrides in [
            *session_history,
            (0, source_fields),
            (3 * MINUTES_PER_DAY, {"buys": str(revenue)}),
        ]:
            hits.append(
                make_hit(
                    len(hits),
                    160 * MINUTES_PER_DAY + minutes,
                    session_id=len(hits),
                    **overrides,
                    **id_fields
                )
            )

    lift_by_campaign = {
        row.campaign: row
        for row in lift.compute_crm_lift(make_df(spark, schemas.HITS, hits)).collect()
    }
    simulated_lift = 10 * lift_by_campaign["works"].exposed_cases
    for campaign, true_lift in {
        "works": simulated_lift,
        "useless": 0,
        "(all)": simulated_lift,
    }.items():
        assert (
            lift_by_campaign[campaign].added_revenue_low
            < true_lift
            < lift_by_campaign[campaign].added_revenue_high
        )
        assert (
            lift_by_campaign[campaign].added_revenue_high
            - lift_by_campaign[campaign].added_revenue_low
            < simulated_lift / 5
        )


def session(session_id, visitor_id, day_offset=0, revenue=None, **overrides):
    return make_hit(
        session_id,
        day_offset * MINUTES_PER_DAY,
        revenue,
        session_id=session_id,
        visitor_id=visitor_id,
        **overrides
    )


def test_lift_counts_every_exposure_and_attributes_each_purchase_once(spark):
    hits = [
        session(1, 1, 0, source_medium=CRM, campaign="first"),
        session(2, 1, 1, "30"),
        session(3, 1, 2, source_medium=CRM, campaign="second"),
        session(4, 1, 2.1, "100", source_medium=CRM, campaign="third"),
        *(
            session(5, 2, 0, "4"),
            session(6, 2, 1),
            session(7, 2, 2),
            session(8, 2, 2.1, "20"),
        ),
        session(9, 3, 0, "999"),
        session(10, 3, 1, source_medium=CRM, campaign="late", device="tablet"),
    ]
    lift_df = lift.compute_crm_lift(make_df(spark, schemas.HITS, hits))
    assert_same_rows(
        collect_sorted_rows(
            lift_df, "campaign", "exposed_cases", "observed_revenue", "expected_revenue"
        ),
        [
            ("(all)", 3.0, 130.0, 24.0),
            ("first", 1.0, 30.0, 4.0),
            ("second", 0.5, 50.0, 10.0),
            ("third", 0.5, 50.0, 10.0),
            ("late", 1.0, None, None),
        ],
    )


def test_holdout_lift_is_stratified_by_send_and_segment(spark):
    groups = [
        ("buyer", False),
        ("buyer", True),
        ("buyer", True),
        (None, False),
        (None, False),
    ]
    groups += [(None, True), ("subscriber", False)]
    assignments = [
        (n, "sale", NOON, segment, n, is_holdout)
        for n, (segment, is_holdout) in enumerate(groups, 1)
    ]
    assignments += [assignments[0], (8, "sale", NOON, "buyer", 1, True)]
    assignments += [(9, "sale", NOON, None, None, False)]
    hits = [
        session(1, 1, 0, "100"),
        session(2, 2, 13.9, "60"),
        session(3, 4, 1, "7"),
    ] * 2
    hits += [
        session(4, 3, 14, "999"),
        session(5, 6, -0.1, "999"),
        session(6, 7, 1, "999"),
    ]
    tables = make_df(spark, schemas.CRM_ASSIGNMENTS, assignments), make_df(
        spark, schemas.HITS, hits
    )
    columns = (
        "campaign",
        "exposed_cases",
        "matched_cases",
        "expected_revenue",
        "added_revenue",
    )
    assert collect_sorted_rows(lift.compute_holdout_lift(*tables), *columns) == [
        ("(all)", 4, 3, 30, 77),
        ("sale", 4, 3, 30, 77),
    ]


def test_lift_excludes_revenue_outside_window_and_is_null_for_unmatched_cases(spark):
    hits = [
        session(1, 1, source_medium=CRM, campaign="matched"),
        session(2, 1, 13, "30"),
        session(3, 1, 14, "500"),
        session(4, 2, 0, "10"),
        session(
            5, 3, 0, "99", source_medium=CRM, campaign="unmatched", device="tablet"
        ),
        session(6, None, 0, "99"),
    ]
    lift_df = lift.compute_crm_lift(
        make_df(spark, schemas.HITS, hits), date(2025, 3, 1), date(2025, 3, 31)
    )
    assert_same_rows(
        collect_sorted_rows(
            lift_df, "campaign", "exposed_cases", "matched_cases", "added_revenue"
        ),
        [("(all)", 2, 1, 20.0), ("matched", 1, 1, 20.0), ("unmatched", 1, 0, None)],
    )
