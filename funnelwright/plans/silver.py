"""Silver layer: parsing, deduplication and channel attribution.

Ids are checked for blank values but never trimmed or case-normalised, so joins use the raw values.
"""

from collections.abc import Mapping, Sequence
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    create_map,
    lit,
    struct,
    try_element_at,
    upper,
    when,
    zeroifnull,
)

from funnelwright.definitions import (
    COUNTRY_ALIASES,
    MIN_EVENT_TIME,
    QUICKSTART,
    QUICKSTART_ALIASES,
    TRACKED_CAMPAIGNS,
    UNKNOWN_CHANNEL,
)
from funnelwright.functions.columns import evaluate_once, flag
from funnelwright.functions.text import (
    blank_to_null,
    folded,
    has_text,
    parse_amount,
    trimmed,
)
from funnelwright.functions.times import at, parse_time, parse_us_date, week_start
from funnelwright.operators.skew import skew_safe_left_join, salted_lookup_join

# Deduplication key for events. Event and session ids are excluded because retries get new ones.
EVENT_KEY = ("user_id", "event_type", "event_ts")

# Sources of a user's acquisition channel, in order of precedence.
FROM_USER = "user_table"
FROM_CLICK = "marketing_click_backfill"
FROM_NOWHERE = "unknown"


class Cleaning(NamedTuple):
    """Optional cleaning rules, all disabled by default.

    `us_dates` parses month/day/year event timestamps as midnight. `normalise_types` trims and
    lower-cases event types. With `sound_subscriptions`, only subscriptions that pass
    `filter_valid_subscriptions` count as payments in gold.
    """

    us_dates: bool = False
    normalise_types: bool = False
    sound_subscriptions: bool = False

    def record(self) -> dict[str, int]:
        """Return the enabled options as commit metadata for a table built with them."""
        return {name: 1 for name, is_enabled in self._asdict().items() if is_enabled}

    @classmethod
    def recorded_in(cls, progress: Mapping[str, int]) -> "Cleaning":
        """Restore the options a stored table was built with from its commit metadata."""
        return cls(*(name in progress for name in cls._fields))


def with_parsed_timestamp(events: DataFrame, us_dates: bool = False) -> DataFrame:
    """Add an `instant` column holding the parsed `event_ts`, or null if it cannot be parsed."""
    parsed_ts = parse_time("event_ts")
    if us_dates:
        parsed_ts = coalesce(parsed_ts, parse_us_date("event_ts").cast("timestamp_ntz"))
    return events.withColumn("instant", evaluate_once(parsed_ts))


def is_timestamp_in_range(timestamp_col: str, run_time: datetime | Column) -> Column:
    """Check that a timestamp is after MIN_EVENT_TIME and not after `run_time`; null if missing."""
    return (col(timestamp_col) > at(MIN_EVENT_TIME)) & (
        col(timestamp_col) <= at(run_time)
    )


def valid_events(
    events: DataFrame,
    run_time: datetime | Column,
    us_dates: bool = False,
    normalise_types: bool = False,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse raw events and keep those with a user id, an event id and an in-range timestamp.

    Duplicates are not removed. `us_dates` also parses month/day/year as midnight; `normalise_types`
    trims and lower-cases event types; `keep` lists extra columns to pass through. `events` may be
    a streaming DataFrame.
    """
    events_with_ids = events.filter(has_text("user_id") & has_text("event_id"))
    return (
        with_parsed_timestamp(events_with_ids, us_dates)
        .filter(is_timestamp_in_range("instant", run_time))
        .select(
            "event_id",
            "user_id",
            (
                folded("event_type").alias("event_type")
                if normalise_types
                else "event_type"
            ),
            col("instant").alias("event_ts"),
            "session_id",
            *keep,
        )
    )


def dedup_rank() -> Column:
    """Return the tie-breaker for duplicate events; the row with the lowest value is kept."""
    return struct("event_id", "session_id")


def deduplicate_events(events: DataFrame, *extra_keys: str) -> DataFrame:
    """Deduplicate valid events on EVENT_KEY and `extra_keys`, independently of input order.

    Using an aggregate combines duplicates before the shuffle. For queries that need neither
    `event_id` nor `session_id`, Catalyst reduces it to a DISTINCT over three columns.
    """
    # Spark sorts by the keys in order. The nearly unique timestamp resolves most comparisons.
    return (
        events.groupBy("event_ts", "user_id", "event_type", *extra_keys)
        .agg(F.min(dedup_rank()).alias("survivor"))
        .select(
            "survivor.event_id",
            *EVENT_KEY,
            "survivor.session_id",
            col("event_ts").cast("date").alias("event_date"),
            *extra_keys,
        )
    )


def clean_clicks(clicks: DataFrame) -> DataFrame:
    """Drop clicks without a click id and normalise UTM tags. Blank user ids are kept as null."""
    return clicks.filter(has_text("click_id")).select(
        "click_id",
        blank_to_null("user_id").alias("user_id"),
        trimmed("utm_source").alias("utm_source"),
        folded("utm_campaign").alias("utm_campaign"),
        "clicked_at",
    )


def aggregate_campaign_touches(clicks: DataFrame) -> DataFrame:
    """Aggregate clicks per user: first click, tracked campaign flags and campaign count."""
    sort_key = struct("clicked_at", "click_id", "utm_source", "utm_campaign")
    touch_conditions = {
        f"touched_{name}": col("utm_campaign") == name for name in TRACKED_CAMPAIGNS
    }
    return (
        clicks.filter(col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(
            F.min(sort_key).alias("first"),
            *(
                F.max(flag(condition)).alias(name)
                for name, condition in touch_conditions.items()
            ),
            count_distinct("utm_campaign").alias("campaigns_touched_count"),
        )
        .select(
            "user_id",
            col("first.utm_campaign").alias("first_utm_campaign"),
            col("first.utm_source").alias("first_utm_source"),
            col("first.clicked_at").alias("first_click_at"),
            *touch_conditions,
            "campaigns_touched_count",
        )
    )


def canonical_country(raw_country: str) -> Column:
    """Map known country aliases to their canonical name; other values are only trimmed."""
    trimmed_name = trimmed(raw_country)
    map_literals = [
        lit(text)
        for country, aliases in COUNTRY_ALIASES.items()
        for alias in aliases
        for text in (alias, country)
    ]
    return coalesce(
        try_element_at(create_map(*map_literals), upper(trimmed_name)), trimmed_name
    )


def get_first_presignup_clicks(users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return the earliest cleaned click at or before the latest signup for each bronze user id.

    If any click precedes signup then the earliest one does, so both sides are aggregated to one
    row per user before the join.
    """
    return (
        clicks.filter(col("user_id").isNotNull() & col("clicked_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min(struct("clicked_at", "click_id", "utm_source")).alias("click"))
        .join(get_latest_signups(get_signup_times(users)), "user_id")
        .filter(col("click.clicked_at") <= col("last_signup_at"))
        .select(
            "user_id", col("click.utm_source").alias("click_source"), "click.clicked_at"
        )
    )


def clean_users(users: DataFrame, clicks: DataFrame) -> DataFrame:
    """Clean registrations and attribute an acquisition channel to each.

    Uses the registration's `utm_source`, falling back to the first pre-signup click, then Unknown.
    """
    user_source = trimmed(blank_to_null("utm_source"))
    click_source = col("click_source")
    source_origin = (
        when(user_source.isNotNull(), FROM_USER)
        .when(click_source.isNotNull(), FROM_CLICK)
        .otherwise(FROM_NOWHERE)
    )
    users_with_ids = users.filter(has_text("user_id"))
    return salted_lookup_join(
        users_with_ids, get_first_presignup_clicks(users, clicks), "user_id", "left"
    ).select(
        "user_id",
        folded("email").alias("email"),
        col("signup_date").alias("signup_at"),
        col("signup_date").cast("date").alias("signup_date"),
        week_start("signup_date").cast("timestamp_ntz").alias("signup_week"),
        coalesce(user_source, click_source, lit(UNKNOWN_CHANNEL)).alias("utm_source"),
        source_origin.alias("utm_source_origin"),
        "lifecycle_stage",
        canonical_country("raw_country").alias("country"),
        "external_id",
    )


def get_signup_times(users: DataFrame) -> DataFrame:
    """Return `user_id` and `signup_at` for each bronze registration that has a user id."""
    return users.filter(has_text("user_id")).select(
        "user_id", col("signup_date").alias("signup_at")
    )


def first_signups(users: DataFrame) -> DataFrame:
    """Return the earliest `signup_at` for each user id that has a signup time."""
    return (
        users.filter(col("signup_at").isNotNull())
        .groupBy("user_id")
        .agg(F.min("signup_at").alias("signup_at"))
    )


def get_latest_signups(users: DataFrame) -> DataFrame:
    """Return the latest signup time for each user id as `last_signup_at`."""
    return users.groupBy("user_id").agg(F.max("signup_at").alias("last_signup_at"))


def get_first_registrations(users: DataFrame, *columns: str) -> DataFrame:
    """Return `signup_at` and `columns` from the earliest registration of each user id.

    Null signup times sort last. Ties are broken by the lowest values of `columns`, in order.
    """
    sort_key = struct(col("signup_at").isNull(), "signup_at", *columns)
    return (
        users.groupBy("user_id")
        .agg(F.min(sort_key).alias("first"))
        .select("user_id", "first.signup_at", *(f"first.{name}" for name in columns))
    )


def canonical_flag(flag_name: str) -> Column:
    """Map exact QuickStart aliases to the canonical name; trim and lower-case any other name."""
    is_alias = col(flag_name).isin(*QUICKSTART_ALIASES)
    return when(is_alias, QUICKSTART).otherwise(folded(flag_name))


def clean_flags(flags: DataFrame) -> DataFrame:
    """Drop exposures without a user id and normalise flag names. Duplicates are kept."""
    return flags.filter(has_text("user_id")).select(
        "user_id", canonical_flag("flag_name").alias("flag_name"), "exposed_at"
    )


def get_first_quickstart_exposure(flags: DataFrame) -> DataFrame:
    """Return the first QuickStart exposure time for each exposed user."""
    return (
        flags.filter(col("flag_name") == QUICKSTART)
        .groupBy("user_id")
        .agg(F.min("exposed_at").alias("first_exposed_at"))
    )


def clean_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop subscriptions without an id, normalise plan and currency, parse amount and end date."""
    return subscriptions.filter(has_text("subscription_id")).select(
        "subscription_id",
        "user_id",
        folded("plan").alias("plan"),
        parse_amount("amount").alias("amount"),
        upper(trimmed("currency")).alias("currency"),
        "start_date",
        parse_us_date("end_date").alias("end_date"),
        "invoice_id",
    )


def find_unparseable_amounts(subscriptions: DataFrame) -> DataFrame:
    """Return the bronze subscriptions whose non-numeric amount becomes null during cleaning."""
    return subscriptions.filter(
        has_text("subscription_id")
        & has_text("amount")
        & parse_amount("amount").isNull()
    )


def flag_early_subscriptions(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Join cleaned subscriptions to each of the user's registrations and flag pre-signup starts."""
    signups = users.select("user_id", "signup_at")
    return skew_safe_left_join(subscriptions, signups, "user_id").select(
        *subscriptions.columns,
        flag(col("start_date") < col("signup_at").cast("date")).alias("is_anomalous"),
    )


def filter_valid_subscriptions(subscriptions: DataFrame) -> DataFrame:
    """Drop silver subscriptions that start before signup or end before they start."""
    ends_before_start = flag(col("end_date") < col("start_date"))
    return subscriptions.filter((col("is_anomalous") == 0) & (ends_before_start == 0))


def count_subscription_starts(subscriptions: DataFrame, users: DataFrame) -> DataFrame:
    """Count the rows of `flag_early_subscriptions` as `copies`, by user, start date and flag.

    Both sides are pre-aggregated by day, which avoids a join explosion for ids that are frequent
    in both. `registrations` is the user's row count in `users`.
    """
    daily_signups = (
        users.groupBy("user_id", col("signup_at").cast("date").alias("signup_date"))
        .agg(count("*").alias("signups"))
        .withColumn(
            "registrations", F.sum("signups").over(Window.partitionBy("user_id"))
        )
    )
    return (
        subscriptions.groupBy("user_id", "start_date")
        .count()
        .join(daily_signups, "user_id", "left")
        .select(
            "user_id",
            "start_date",
            flag(col("start_date") < col("signup_date")).alias("is_anomalous"),
            (col("count") * coalesce("signups", lit(1))).alias("copies"),
            zeroifnull("registrations").alias("registrations"),
        )
    )
