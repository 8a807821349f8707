"""Tests for silver and gold layer business rules. Each synthetic user exercises one rule."""

from datetime import date, datetime, timedelta

import pytest

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.times import HOUR, MICROSECOND
from funnelwright.plans import silver, tables
from funnelwright.plans.layers import Layers
from funnelwright.quality.quarantine import ReconciliationError, reconcile_row_counts
from funnelwright.quality.validation import PASS, validate_gold
from funnelwright.sources.warehouse import Warehouse
from tests.samples import event, make_export_df, write_exports

SIGNUP = datetime(2024, 6, 5, 12)


def user(user_id, signup=SIGNUP, **columns) -> dict:
    return {"user_id": user_id, "signup_date": signup, **columns}


def click(user_id, offset_hours, source=None, campaign=None, click_id="c1") -> dict:
    return {
        "click_id": click_id,
        "user_id": user_id,
        "utm_source": source,
        "utm_campaign": campaign,
        "clicked_at": None if offset_hours is None else SIGNUP + offset_hours * HOUR,
    }


def term(user_id, offset_days, amount="5") -> dict:
    start = SIGNUP.date() + timedelta(days=offset_days)
    return {
        "subscription_id": "b1",
        "user_id": user_id,
        "start_date": start,
        "amount": amount,
    }


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    boundaries = {
        "at_24h": 24 * HOUR,
        "at_48h": 48 * HOUR,
        "at_168h": 168 * HOUR,
        "at_0h": 0 * HOUR,
    }
    boundaries |= {
        f"just_after_{name[3:]}": offset + MICROSECOND
        for name, offset in boundaries.items()
    }
    user_ids = (
        "backfilled",
        "null_source",
        "clicked_late",
        "converted",
        "early_payer",
        "skipper",
    )
    return write_exports(
        tmp_path_factory.mktemp("rules"),
        raw_users=[
            *map(user, (*boundaries, *user_ids, "twice", " ")),
            user("twice", SIGNUP + 10 * HOUR),
            user("stated", utm_source=" Email\t", raw_country=" u.s. "),
        ],
        raw_events=[
            *(
                event(name, "page_view", SIGNUP + offset)
                for name, offset in boundaries.items()
            ),
            event("converted", "complete_quiz", SIGNUP - MICROSECOND),
            event("converted", "complete_quiz", SIGNUP + 26 * HOUR - MICROSECOND),
            event("converted", "start_trial", SIGNUP + 30 * HOUR),
            event("skipper", "start_trial", SIGNUP),
            event("skipper", "Complete_Quiz", SIGNUP),
            event("twice", "complete_quiz", SIGNUP + 2 * HOUR),
            event("twice", "page_view", SIGNUP + 11 * HOUR),
        ],
        raw_marketing_clicks=[
            click("stated", -1, "search"),
            click("backfilled", 0, "social", click_id="c2"),
            click("backfilled", 0, " video ", click_id="c1"),
            click("null_source", -2, None),
            click("null_source", -1, "search"),
            click("clicked_late", 1, "search", " Promo_Q3"),
            click("clicked_late", None, "search", "undated"),
        ],
        raw_subscriptions=[
            term("converted", 0),
            term("early_payer", -1, amount="free"),
        ],
        raw_feature_flags=[
            {
                "user_id": "converted",
                "flag_name": "qs_v1",
                "exposed_at": SIGNUP + 28 * HOUR,
            },
            {"user_id": "clicked_late", "flag_name": " QuickStart"},
            {"user_id": "skipper", "flag_name": "QS_V1", "exposed_at": SIGNUP},
        ],
    )


@pytest.fixture(scope="module")
def gold(spark, source):
    return tables.gold_user_metrics(spark, source)


@pytest.fixture(scope="module")
def values(gold):
    rows = sorted(gold.collect(), key=lambda row: row.signup_at)

    def get_user_values(user_id: str, *columns: str) -> list:
        return [row[name] for row in rows if row.user_id == user_id for name in columns]

    return get_user_values


@pytest.mark.parametrize(
    ("user_id", "retained", "depth"),
    [
        ("at_0h", 0, 1),
        ("at_24h", 0, 1),
        ("just_after_24h", 1, 1),
        ("at_48h", 1, 1),
        ("just_after_48h", 1, 0),
        ("at_168h", 1, 0),
        ("just_after_168h", 0, 0),
    ],
)
def test_window_boundaries(values, user_id, retained, depth):
    assert values(user_id, "retained_7d", "event_depth_48h") == [retained, depth]


def test_channel_falls_back_from_utm_source_to_pre_signup_click_to_unknown(values):
    assert values("stated", "acquisition_channel", "country") == [
        "Email",
        "United States",
    ]
    assert values("backfilled", "acquisition_channel") == ["video"]
    assert values("null_source", "acquisition_channel") == ["Unknown"]
    assert values("clicked_late", "acquisition_channel") == ["Unknown"]


def test_exposure_ignores_timing_but_requires_exact_alias(values):
    assert values("clicked_late", "exposure_group") == ["quickstart_and_trial"]
    assert values("converted", "exposure_group") == ["quickstart_only"]
    assert values("skipper", "exposure_group") == ["control"]


def test_click_with_null_timestamp_is_first_touch(values):
    assert values("clicked_late", "first_utm_campaign", "campaigns_touched_count") == [
        "undated",
        2,
    ]


def test_activation_is_first_quiz_since_signup(values):
    lag_columns = (
        "hours_to_activation",
        "days_to_activation",
        "hours_exposure_to_activation",
    )
    assert values("converted", *lag_columns) == [25, 1, -2]


def test_payment_metrics_and_funnel_anomalies(values):
    columns = (
        "paid_at",
        "has_anomalous_subscription",
        "trial_to_paid",
        "funnel_anomaly",
    )
    assert values("converted", *columns) == [date(2024, 6, 5), 0, 1, None]
    assert values("early_payer", *columns) == [
        date(2024, 6, 4),
        1,
        None,
        "paid_without_activation",
    ]
    assert values("skipper", *columns) == [None, None, 0, "trial_without_activation"]


def test_duplicate_user_id_keeps_all_rows_and_aggregates_across_signups(values):
    assert values("twice", "hours_to_activation", "event_depth_48h") == [2, 3, -8, 3]
    assert values(" ", "user_id") == []


def test_validation_reports_every_failed_check(gold):
    failed_checks_df = validate_gold(gold, gold.limit(1)).filter(f"status != '{PASS}'")
    assert {row.test_name for row in failed_checks_df.collect()} == {
        "Row Count Check",
        "Duplicate User Check",
        "Activation Timing Check",
    }


def test_non_numeric_amounts_are_reported(spark, source, tmp_path, caplog):
    assert tables.silver_subscriptions(spark, source, tmp_path).count() == 2
    errors_df = Warehouse(spark, tmp_path)["subscription_load_errors"].read()
    assert errors_df.select("amount").collect() == [("free",)]
    assert "1 subscription amount" in caplog.text


def test_excludes_events_after_run_time(spark, source):
    events_df = Layers(spark, source, run_time=SIGNUP).silver_events
    assert {row.event_ts for row in events_df.collect()} == {
        SIGNUP - MICROSECOND,
        SIGNUP,
    }


def test_deduplication_keeps_lowest_ids_across_timestamp_formats(spark):
    retries = [
        event("u1", None, "2024-06-01 09:30:00", "e2", None),
        event("u1", None, "1717234200000", "e10", "s1"),
        event("u1", None, "2024-06-01T10:30:00+01", "e10", None),
        event("u1", None, "2024-06-01 09:30:00", " ", None),
    ]
    valid_df = silver.valid_events(
        make_export_df(spark, "raw_events", retries), RUN_TIME
    )
    deduplicated_df = silver.deduplicate_events(valid_df).select(
        "event_id", "session_id"
    )
    assert deduplicated_df.collect() == [("e10", None)]


def test_reconciliation_raises_on_row_count_mismatch(spark):
    with pytest.raises(
        ReconciliationError, match="5 raw events, but 3 kept and 1 rejected"
    ):
        reconcile_row_counts(spark.range(5), spark.range(3), spark.range(1))
