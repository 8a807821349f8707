"""Test jobs on small synthetic datasets against hand-calculated expected rows."""

from datetime import date, datetime, timedelta
from decimal import Decimal

import pytest
from pytest import approx

from funnelwright.jobs import get_all_jobs
from funnelwright.quality.validation import PASS, validate_gold
from tests.samples import event, table, write_exports

SIGNUP = datetime(2024, 6, 1)
EURO_RATES = [
    {"currency": "EUR", "rate_date": date(2024, 5, 31), "usd_rate": Decimal("1.5")},
    {"currency": "EUR", "rate_date": date(2024, 7, 1), "usd_rate": Decimal("2")},
]


def after(**offset) -> datetime:
    return SIGNUP + timedelta(**offset)


def user(user_id: str, **columns) -> dict:
    return {"user_id": user_id, "signup_date": SIGNUP, "utm_source": "search"} | columns


def make_quiz_event(user_id: str, **offset) -> dict:
    return event(user_id, "complete_quiz", after(**offset))


def trial(user_id: str, **offset) -> dict:
    return event(user_id, "start_trial", after(**offset))


def make_flag_exposure(user_id: str, **offset) -> dict:
    return {"user_id": user_id, "flag_name": "qs_v1", "exposed_at": after(**offset)}


def term(user_id: str, start: str, end: str | None = None, **columns) -> dict:
    """Build a subscription term row, $10/month by default, from month/day dates in 2024."""
    defaults = {
        "subscription_id": f"s-{user_id}",
        "plan": "basic",
        "amount": "10",
        "currency": "usd",
    }
    dates = {"start_date": day(start), "end_date": end and f"{end}/2024"}
    return {"user_id": user_id} | defaults | dates | columns


def day(month_day: str) -> date:
    return date(2024, *map(int, month_day.split("/")))


def make_invoice_entries(*invoices: dict) -> list[dict]:
    defaults = {
        "subscription_id": "s-a",
        "amount": Decimal(10),
        "currency": "usd",
        "status": "paid",
    }
    return [
        {"entry_id": n, "invoice_id": f"i{n}"} | defaults | row
        for n, row in enumerate(invoices)
    ]


@pytest.fixture
def run(spark, tmp_path):
    def collect_sorted_rows(
        job_name: str, options: dict | None = None, **exports
    ) -> list[tuple]:
        df = get_all_jobs()[job_name](
            spark, write_exports(tmp_path, **exports), **options or {}
        )
        return [tuple(row) for row in df.orderBy(*df.columns).collect()]

    return collect_sorted_rows


def test_ordered_funnel(run):
    rows = run(
        "ordered_funnel",
        raw_users=[*map(user, "abcd"), user("undated", signup_date=None)],
        raw_events=[
            *(make_quiz_event(user_id, days=1) for user_id in "abc"),
            *(trial(user_id, days=2) for user_id in "abd"),
            trial("c", hours=1),
        ],
        raw_subscriptions=[term("a", "6/3"), term("b", "6/2"), term("c", "6/9")],
    )
    assert [row[2:] for row in rows] == [
        ("signup", 4, None),
        ("activation", 3, 0.75),
        ("trial", 2, approx(2 / 3)),
        ("paid", 1, 0.5),
    ]


def test_activation_time_percentiles(run):
    quizzes = [
        make_quiz_event("a", minutes=59),
        make_quiz_event("b", hours=4),
        make_quiz_event("c", hours=20, minutes=30),
    ]
    rows = run(
        "activation_time_percentiles",
        raw_users=list(map(user, "abcd")),
        raw_events=quizzes,
    )
    assert rows == [("control", "hours_to_activation", 3, 8, 2, 4, 12, approx(18.4))]


def test_conversion_survival_curve(run):
    rows = run(
        "conversion_survival_curve",
        raw_users=[
            *map(user, "abc"),
            user("recent", signup_date=datetime(2024, 12, 27)),
        ],
        raw_subscriptions=[term("a", "5/20"), term("b", "6/11")],
    )
    assert rows == [("control", 0, 4, 1, 0.25), ("control", 10, 2, 1, 0.625)]


def test_event_sessions(run):
    events = [
        event("a", "login", after(), session_id="x"),
        event("a", "search", after(minutes=30), session_id="y"),
        event("a", "search", after(minutes=30), "e2", "retry"),
        event("a", "logout", after(minutes=60, seconds=1)),
    ]
    logout_ts = after(minutes=60, seconds=1)
    assert run("event_sessions", raw_events=events) == [
        ("a", 1, SIGNUP, after(minutes=30), 2, "login", "search", 2),
        ("a", 2, logout_ts, logout_ts, 1, "logout", "logout", 0),
    ]


def test_event_transitions(run):
    user_events = {
        "a": [("x", 0), ("y", 10), ("x", 20), ("y", 1820), ("x", 3621)],
        "b": [("z", 0), ("x", 0)],
    }
    events = [
        event(user_id, event_type, after(seconds=s))
        for user_id in user_events
        for event_type, s in user_events[user_id]
    ]
    assert run("event_transitions", raw_events=events) == [
        ("x", "y", 2, 1, approx(2 / 3), 905),
        ("x", "z", 1, 1, approx(1 / 3), 0),
        ("y", "x", 1, 1, 1, 10),
    ]


def test_monthly_recurring_revenue(run):
    terms = [
        term("stays", "6/1"),
        term("leaves", "6/1", "7/30", amount="7"),
        term("upgrades", "6/1", "6/30"),
        term("upgrades", "7/1", amount="25"),
        term("joins", "7/31", amount="4"),
    ]
    rows = run(
        "monthly_recurring_revenue",
        {"month_ends": [day("7/31")]},
        raw_subscriptions=terms,
    )
    assert rows == [(day("7/31"), "USD", 3, 39, 4, 7, 15)]


def test_subscription_periods(run):
    date_ranges = [
        ("6/1", "6/30"),
        ("6/5", "6/9"),
        ("7/1", "7/10"),
        ("7/12", "7/2"),
        ("7/14", None),
    ]
    assert run(
        "subscription_periods",
        raw_subscriptions=[term("a", *dates) for dates in date_ranges],
    ) == [
        ("a", day("6/1"), day("7/10"), 3, None),
        ("a", day("7/14"), None, 1, 3),
    ]


def test_subscription_rollup_clean(run):
    terms = [term("a", "5/31"), term("a", "6/1"), term("b", "5/1")]
    users = [user("a"), user("b")]
    rows = run("subscription_rollup_clean", raw_users=users, raw_subscriptions=terms)
    assert rows == [("a", day("5/31"), 1, day("6/1"), 1), ("b", day("5/1"), 0, None, 1)]


def test_subscriber_retention_curve(run):
    terms = [
        term("a", "6/1", "6/10"),
        term("a", "8/1"),
        term("b", "6/1", "6/30"),
        term("c", "6/1"),
    ]
    rows = run(
        "subscriber_retention_curve",
        raw_users=list(map(user, "abcd")),
        raw_subscriptions=[*terms, term("d", "12/20")],
    )
    assert rows == [("control", 10, 4, 1, 0.75), ("control", 30, 2, 1, 0.375)]


def test_channel_revenue_usd(run):
    eur_terms = [term("a", start, currency=" eur") for start in ("5/30", "6/30", "9/1")]
    rows = run(
        "channel_revenue_usd",
        raw_users=[user("a"), user("b", utm_source="social")],
        raw_subscriptions=[
            *eur_terms,
            term("b", "6/1"),
            term("b", "6/1"),
            term("nobody", "6/1"),
        ],
        currency_rates=EURO_RATES,
    )
    assert rows == [("search", 1, 3, 1, 35), ("social", 1, 1, 0, 10)]


def test_cohort_lifetime_value(run):
    terms = [term("a", "5/31", "7/30"), term("b", "7/15", "8/15", amount="4")]
    rows = run(
        "cohort_lifetime_value",
        raw_users=[user("a"), user("b")],
        raw_subscriptions=terms,
    )
    assert rows == [
        (day("6/1"), 0, 2, 20, 2, 10),
        (day("6/1"), 1, 1, 4, 2, 12),
        (day("6/1"), 2, 1, 4, 2, 14),
    ]


def test_plan_changes(run):
    terms = [
        term("a", "6/1"),
        term("a", "7/1"),
        term("a", "8/1", plan="PRO", amount="30"),
    ]
    terms += [
        term("b", "6/1"),
        term("b", "7/1"),
        term("b", "7/1", plan="pro", amount="20"),
    ]
    assert run("plan_changes", raw_subscriptions=terms) == [
        ("basic", "basic", 1, 1, 0),
        ("basic", "pro", 2, 2, 15),
    ]


def test_silver_invoices(run):
    base_invoice = {
        "invoice_id": "i0",
        "billed_on": day("6/30"),
        "currency": "eur",
        "recorded_at": SIGNUP,
    }
    ledger = make_invoice_entries(
        base_invoice | {"status": "open"},
        base_invoice | {"status": " Paid", "amount": Decimal("9.99")},
        base_invoice | {"status": "void", "recorded_at": None},
        {"subscription_id": "shared"},
        {"invoice_id": " "},
    )
    terms = [
        term("a", "6/1"),
        *(term(user_id, "6/1", subscription_id="shared") for user_id in "ab"),
    ]
    rows = run(
        "silver_invoices",
        raw_invoices=ledger,
        raw_subscriptions=terms,
        currency_rates=EURO_RATES,
    )
    assert rows == [
        (
            "i0",
            "s-a",
            "a",
            day("6/30"),
            Decimal("9.99"),
            "EUR",
            "paid",
            Decimal("14.985"),
        ),
        ("i3", "shared", None, None, 10, "USD", "paid", 10),
    ]


def test_billing_reconciliation(run):
    ledger = make_invoice_entries(
        {"billed_on": day("8/31")},
        {"billed_on": day("9/30"), "status": "void"},
        *[{"billed_on": day("10/31")}] * 2,
        {"billed_on": day("11/30"), "amount": Decimal("9.99"), "status": None},
        {"billed_on": date(2025, 1, 1)},
        {"billed_on": day("12/1"), "subscription_id": "typo"},
    )
    terms = [term("a", "8/31", "12/30", amount="9.995")] * 2
    assert run(
        "billing_reconciliation", raw_invoices=ledger, raw_subscriptions=terms
    ) == [
        ("s-a", day("9/1"), "USD", 1, 0, 10, 0, "missing_bill"),
        ("s-a", day("10/1"), "USD", 1, 2, 10, 20, "surplus_bill"),
        ("s-a", day("11/1"), "USD", 1, 1, 10, Decimal("9.99"), "wrong_amount"),
        ("typo", day("12/1"), "USD", 0, 1, 0, 10, "unknown_subscription"),
    ]


def test_refresh_with_cleaning_options(run):
    rows = run(
        "refresh_with_cleaning_options",
        raw_users=[user("a"), user("b")],
        raw_events=[
            event("a", " Complete_Quiz", "6/2/2024"),
            make_quiz_event("a", days=1),
        ],
        raw_subscriptions=[
            term("a", "6/2", "6/1"),
            term("a", "6/5"),
            term("b", "5/31"),
        ],
    )
    assert [row[-8:] for row in rows] == [
        (1, 0, None, 1, day("6/5"), 0, None, None),
        (0, 0, None, 0, None, 1, None, None),
    ]


def test_earliest_presignup_click(run):
    touchpoints = [
        ("a", " video", -5),
        ("a", "mail", -1),
        ("b", "ad", 0),
        ("c", "ad", 1),
    ]
    clicks = [
        {
            "click_id": "c1",
            "user_id": user_id,
            "utm_source": source,
            "clicked_at": after(hours=hours),
        }
        for user_id, source, hours in touchpoints
    ]
    users = list(map(user, "abc"))
    rows = run("earliest_presignup_click", raw_users=users, raw_marketing_clicks=clicks)
    assert rows == [("a", "video", after(hours=-5)), ("b", "ad", SIGNUP)]


def test_event_time_formats(run):
    raw_timestamps = [
        "2024-06-01",
        "2024-06-01T09:00:00Z",
        "2024-02-30",
        "2030-01-01",
        "6/1/2024",
        " ",
    ]
    events = [
        event("a", "search", raw_ts) for raw_ts in (*raw_timestamps, "1717234200000")
    ]
    assert run("event_time_formats", raw_events=events) == [
        ("blank", 1, 0, 0, 1),
        ("epoch_millis", 1, 1, 1, 0),
        ("iso_utc", 4, 3, 2, 0.5),
        ("us_date", 1, 0, 0, 1),
    ]


def test_label_spellings(run):
    users = [user("a", raw_country=" usa"), user("b"), user("c", utm_source="Search ")]
    assert run("label_spellings", raw_users=users) == [
        ("channel", "Search ", 1, "Search", "search"),
        ("channel", "search", 2, "search", "search"),
        ("country", " usa", 1, "United States", "United States"),
    ]


def test_cleaning_sensitivity(run):
    events = [
        make_quiz_event("a"),
        event("b", "complete_quiz", "6/1/2024"),
        event("c", "Complete_Quiz", "6/1/2024"),
        event("d", "login", SIGNUP, session_id="visit"),
        event(None, "complete_quiz", SIGNUP, session_id="visit"),
    ]
    rows = run(
        "cleaning_sensitivity", raw_users=list(map(user, "abcd")), raw_events=events
    )
    assert {row[0]: row[2:] for row in rows if row[1] == "activated"} == {
        "none": (1, 0, 0.25, 0),
        "us_dates": (2, 1, 0.5, 0.25),
        "event_names": (1, 0, 0.25, 0),
        "session_users": (2, 1, 0.5, 0.25),
        "all": (4, 3, 1, 0.75),
    }


def test_exposure_contamination(run):
    users = [user("a", email="m@x.example"), user("b", email="M@x.example"), user("c")]
    assert run(
        "exposure_contamination",
        raw_users=users,
        raw_feature_flags=[make_flag_exposure("a")],
    ) == [
        ("control", 2, 1, 1, 0, 0.5),
        ("quickstart_only", 1, 1, 0, 0, 0),
    ]


def test_quickstart_landmark_lift(run):
    rows = run(
        "quickstart_landmark_lift",
        {"landmark_hours": [6]},
        raw_users=list(map(user, "abcde")),
        raw_feature_flags=[
            make_flag_exposure("a", hours=6),
            make_flag_exposure("b", hours=7),
            make_flag_exposure("e"),
        ],
        raw_events=[
            make_quiz_event("a", days=1),
            make_quiz_event("b", days=1),
            make_quiz_event("c", days=8),
            make_quiz_event("e", hours=6),
        ],
    )
    assert rows == [(6, 1, 3, 1, approx(1 / 3), approx(2 / 3))]


def test_minimum_detectable_lift(run):
    rows = run(
        "minimum_detectable_lift",
        raw_users=list(map(user, "abcd")),
        raw_feature_flags=[make_flag_exposure("a"), make_flag_exposure("b")],
        raw_events=[make_quiz_event("a"), make_quiz_event("b")],
    )
    assert rows[0] == (
        "quickstart_only",
        "search",
        "activated",
        2,
        2,
        1,
        approx((1.96 + 0.84) / 2),
    )
    assert [row[5:] for row in rows[1:]] == [(0, None)] * 3


def test_propensity_weighted_lift(run):
    rows = run(
        "propensity_weighted_lift",
        raw_users=list(map(user, "abcd")),
        raw_feature_flags=[make_flag_exposure("a"), make_flag_exposure("b")],
        raw_events=[make_quiz_event("a"), make_quiz_event("b"), make_quiz_event("c")],
    )
    assert rows[0] == approx(("activated", 1, 0.5, 0.5, 0.125**0.5))


@pytest.mark.parametrize(
    ("failing", "fault"),
    [
        (None, {}),
        ("Row Count Check", {}),
        ("Metric Range Check", {"retained_7d": 2}),
        ("NULL Check - Key Columns", {"paid": None}),
        ("Funnel Monotonicity Check", {"paid": 1}),
        ("QuickStart Binary Check", {"quickstart_exposed": -1}),
        ("Duplicate User Check", {"user_id": "a"}),
        ("Activation Timing Check", {"hours_to_activation": -1}),
        ("Event Depth Check", {"event_depth_48h": -1}),
    ],
)
def test_each_violation_fails_only_its_validation_check(spark, failing, fault):
    metrics = "activated retained_7d started_trial paid quickstart_exposed".split()
    metrics += ["hours_to_activation", "event_depth_48h"]
    valid_rows = [
        {"user_id": user_id} | dict.fromkeys(metrics, int(user_id == "a"))
        for user_id in "ab"
    ]
    schema = ", ".join(["user_id string", *(f"{metric} int" for metric in metrics)])
    gold_df = table(
        spark, schema, [valid_rows[0].values(), (valid_rows[1] | fault).values()]
    )
    checks = validate_gold(
        gold_df, spark.range(3 if failing == "Row Count Check" else 2)
    ).collect()
    assert len({row.test_name for row in checks}) == 8
    assert {row.test_name for row in checks if row.status != PASS} == {failing} - {None}
