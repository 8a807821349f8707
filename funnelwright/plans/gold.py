"""Gold layer: one row per registration, with experiment exposures and funnel metrics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when, zeroifnull

from funnelwright.definitions import (
    ACTIVATION_EVENT,
    CONTROL,
    FIRST_48_HOURS,
    RETENTION_WEEK,
    SINCE_SIGNUP,
    TRACKED_CAMPAIGNS,
    TRIAL_CAMPAIGN,
    TRIAL_EVENT,
    UNKNOWN_CAMPAIGN,
)
from funnelwright.functions.columns import ColumnOrName, as_column, flag
from funnelwright.functions.times import DAY, HOUR, elapsed
from funnelwright.operators.signup_pairs import Signups, count_signup_pairs
from funnelwright.operators.skew import HotKeys, salted_lookup_join

TOUCH_COLUMNS = (
    *(f"touched_{name}" for name in TRACKED_CAMPAIGNS),
    "campaigns_touched_count",
)

# User attributes and experiment exposures.
PROFILE_COLUMNS = (
    "user_id",
    "signup_at",
    "signup_date",
    "signup_week",
    "country",
    "acquisition_channel",
    "quickstart_exposed",
    "quickstart_exposed_at",
    "first_utm_campaign",
    *TOUCH_COLUMNS,
    "trial_campaign_exposed",
    "exposure_group",
)

PAYMENT_COLUMNS = ("paid", "paid_at", "has_anomalous_subscription")

# The only gold columns aggregated from events; the other funnel columns are derived from these.
MILESTONE_COLUMNS = (
    "activated_at",
    "trial_started_at",
    "retained_7d",
    "event_depth_48h",
)


def exposure_group(quickstart_exposed: Column, campaign_exposed: Column) -> Column:
    """Map the two exposure conditions to an experiment group, treating null as not exposed."""
    return (
        when(quickstart_exposed & campaign_exposed, "quickstart_and_trial")
        .when(quickstart_exposed, "quickstart_only")
        .when(campaign_exposed, "trial_campaign_only")
        .otherwise(CONTROL)
    )


def first_event_time(
    event_type: str, timestamp_col: ColumnOrName = "event_ts"
) -> Column:
    """Return an aggregate expression for the earliest timestamp of the given event type."""
    return F.min(when(col("event_type") == event_type, as_column(timestamp_col)))


def compute_milestones(
    events: DataFrame, signups: Signups, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute MILESTONE_COLUMNS and `last_event_at` for each user active since signup, in one pass.

    Multiple registrations of a user id are aggregated together, and event depth counts
    event-signup pairs.
    """
    post_signup_events = with_milestone_weights(events, signups, hot_keys).filter(
        col("since") > 0
    )
    last_event_at = F.max("event_ts").alias("last_event_at")
    return post_signup_events.groupBy("user_id").agg(
        *milestone_aggregates(), last_event_at
    )


def with_milestone_weights(
    events: DataFrame,
    signups: Signups,
    hot_keys: HotKeys | None = None,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Add the weights required by `milestone_aggregates`, passing through the `keep` columns."""
    time_windows = {
        "since": SINCE_SIGNUP,
        "early": FIRST_48_HOURS,
        "returned": RETENTION_WEEK,
    }
    # Only milestone event names affect the result; nulling the others shrinks the largest join.
    milestone_type = when(
        col("event_type").isin(ACTIVATION_EVENT, TRIAL_EVENT), col("event_type")
    )
    activity = events.select(
        "user_id", milestone_type.alias("event_type"), "event_ts", *keep
    )
    return count_signup_pairs(activity, signups, "event_ts", time_windows, hot_keys)


def milestone_aggregates() -> list[Column]:
    """Return the per-user aggregates for MILESTONE_COLUMNS over `with_milestone_weights` output."""
    post_signup_ts = when(col("since") > 0, col("event_ts"))
    return [
        first_event_time(ACTIVATION_EVENT, post_signup_ts).alias("activated_at"),
        first_event_time(TRIAL_EVENT, post_signup_ts).alias("trial_started_at"),
        F.max(flag(col("returned") > 0)).alias("retained_7d"),
        F.sum("early").alias("event_depth_48h"),
    ]


def build_user_profiles(
    users: DataFrame,
    quickstart_exposures: DataFrame,
    campaign_touches: DataFrame,
    subscriptions: DataFrame,
    latest_signups: DataFrame,
    hot_keys: HotKeys | None = None,
    eligible_subscriptions: DataFrame | None = None,
) -> DataFrame:
    """Build the profile and payment columns for each row of `users`, without reading events.

    Every lookup table has one row per user, so Catalyst prunes the joins a report does not use.
    If `eligible_subscriptions` is given, only those determine `paid` and `paid_at`; the anomaly
    flag still covers all subscriptions.
    """
    paying_users = subscriptions.groupBy("user_id").agg(
        lit(1).alias("paid"), F.min("start_date").alias("paid_at")
    )
    lookups = [
        quickstart_exposures.withColumn("saw_quickstart", lit(True)),
        campaign_touches,
        paying_users,
        latest_signups,
    ]
    # A subscription predates a signup if and only if the earliest start predates the latest signup.
    starts_before_signup = col("paid_at") < col("last_signup_at").cast("date")
    quickstart_exposed = col("saw_quickstart")
    campaign_exposed = col(f"touched_{TRIAL_CAMPAIGN}") == 1
    derived_columns = {
        "acquisition_channel": col("utm_source"),
        "quickstart_exposed": flag(quickstart_exposed),
        "quickstart_exposed_at": col("first_exposed_at"),
        "first_utm_campaign": coalesce("first_utm_campaign", lit(UNKNOWN_CAMPAIGN)),
        **{name: zeroifnull(name) for name in TOUCH_COLUMNS},
        "trial_campaign_exposed": flag(campaign_exposed),
        "exposure_group": exposure_group(quickstart_exposed, campaign_exposed),
        "paid": zeroifnull("paid"),
        "has_anomalous_subscription": when(
            col("paid") == 1, flag(starts_before_signup)
        ),
    }
    if eligible_subscriptions is not None:
        first_payments = eligible_subscriptions.groupBy("user_id").agg(
            lit(1), F.min("start_date")
        )
        lookups.append(first_payments.toDF("user_id", "counted", "counted_at"))
        derived_columns |= {"paid": zeroifnull("counted"), "paid_at": col("counted_at")}
    return (
        salted_lookup_join(users, lookups, "user_id", "left", hot_keys)
        .withColumns(derived_columns)
        .select(*PROFILE_COLUMNS, *PAYMENT_COLUMNS)
    )


def build_user_metrics(
    profiles: DataFrame, milestones: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Build the gold table from the outputs of `build_user_profiles` and `compute_milestones`."""
    return with_funnel_columns(
        salted_lookup_join(profiles, milestones, "user_id", "left", hot_keys)
    )


def with_funnel_columns(df: DataFrame, *keep: str) -> DataFrame:
    """Derive the gold columns from profile, payment and milestone columns; pass `keep` through."""
    is_activated = col("activated_at").isNotNull()
    has_started_trial = col("trial_started_at").isNotNull()
    has_paid = col("paid") == 1
    anomaly_type = when(has_paid, "paid_without_activation").when(
        has_started_trial, "trial_without_activation"
    )
    hours_since_exposure = elapsed("quickstart_exposed_at", "activated_at", HOUR)
    return df.select(
        *PROFILE_COLUMNS,
        flag(is_activated).alias("activated"),
        "activated_at",
        elapsed("signup_at", "activated_at", HOUR).alias("hours_to_activation"),
        elapsed("signup_at", "activated_at", DAY).alias("days_to_activation"),
        hours_since_exposure.alias("hours_exposure_to_activation"),
        zeroifnull("retained_7d").alias("retained_7d"),
        zeroifnull("event_depth_48h").alias("event_depth_48h"),
        flag(has_started_trial).alias("started_trial"),
        "trial_started_at",
        *PAYMENT_COLUMNS,
        when(has_started_trial, col("paid")).alias("trial_to_paid"),
        when(~is_activated, anomaly_type).alias("funnel_anomaly"),
        *keep,
    )


def deduplicate_users(gold_df: DataFrame, *columns: str) -> DataFrame:
    """Return one row per user id with its earliest `signup_at` and the given `columns`.

    The values of `columns` must be the same across all rows of a user id.
    """
    return gold_df.groupBy("user_id", *columns).agg(
        F.min("signup_at").alias("signup_at")
    )
