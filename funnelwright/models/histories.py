"""Point-in-time user features, cut off at a fixed time after signup to prevent data leakage."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, lower

from funnelwright.functions.times import TimeRange
from funnelwright.models.traits import (
    NUM_HASH_BUCKETS,
    observed,
    trait,
    with_hashed_features,
)
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import get_first_registrations


def build_user_history_features(
    layers: Layers,
    gold_df: DataFrame,
    passthrough_cols: Sequence[str],
    feature_window: TimeRange,
    trait_codes: int = NUM_HASH_BUCKETS,
    with_flags: bool = True,
) -> DataFrame:
    """Return each user in `gold_df` with their first `signup_at`, `passthrough_cols` and `traits`.

    The features in `traits` are channel and country, plus the event types, campaigns and feature
    flags seen within `feature_window` of the user's first signup. The passthrough columns are not
    used as features.
    """
    users = get_first_registrations(
        gold_df, "acquisition_channel", "country", *passthrough_cols
    )
    events = layers.activity.select("user_id", "event_ts", lit("event"), "event_type")
    clicks = layers.silver_marketing_clicks
    other_sources = [
        clicks.select("user_id", "clicked_at", lit("campaign"), "utm_campaign")
    ]
    if with_flags:
        flags = layers.silver_feature_flags
        other_sources.append(
            flags.select("user_id", "exposed_at", lit("flag"), "flag_name")
        )
    timeline = reduce(DataFrame.union, other_sources, events).toDF(
        "user_id", "moment", "kind", "name"
    )
    in_window_df = salted_lookup_join(
        timeline, layers.signups, "user_id", hot=layers.busy_users_in(*other_sources)
    ).filter(feature_window.holds("moment", "signup_at"))
    static_features = [
        trait("channel", lower("acquisition_channel")),
        trait("country", "country"),
    ]
    return with_hashed_features(
        users,
        static_features,
        [observed(in_window_df, "history", "kind", "name")],
        trait_codes,
    )
