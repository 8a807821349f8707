"""How the thirteen tables depend on each other, and one way for every job to get at them."""

from collections.abc import Callable
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from funnelwright.definitions import RUN_TIME
from funnelwright.operators.signup_pairs import Signups
from funnelwright.operators.skew import (
    HotKeys,
    merge_hot_keys,
    detect_hot_keys,
    salted_lookup_join,
)
from funnelwright.plans import bronze, gold, silver
from funnelwright.sources.exports import CATALOG_PREFIX, read_export
from funnelwright.sources.warehouse import Layout, Progress, Warehouse

# Each table with those that must be stored before it is built, in an order that allows this.
TABLE_DEPENDENCIES = {
    "bronze_users": (),
    "bronze_events": (),
    "bronze_marketing_clicks": (),
    "bronze_subscriptions": (),
    "bronze_feature_flags": (),
    "silver_marketing_clicks": ("bronze_marketing_clicks",),
    "silver_feature_flags": ("bronze_feature_flags",),
    "silver_events": ("bronze_events",),
    "silver_users": ("bronze_users", "silver_marketing_clicks"),
    "silver_campaign_touches": ("silver_marketing_clicks",),
    "silver_quickstart_exposure": ("silver_feature_flags",),
    "silver_subscriptions": ("bronze_subscriptions", "silver_users"),
    "gold_user_metrics": (
        "silver_events",
        "silver_campaign_touches",
        "silver_quickstart_exposure",
        "silver_subscriptions",
    ),
}

# The user ids that need special care in joins, as found in these tables when they were stored.
HEAVY_USERS = "heavy_users"
HEAVY_USERS_FROM = ("silver_events", "silver_users")

# Days let merges skip most of the table. With a user's day in one file, per-user aggregates shrink
# the events before they are shuffled.
LAYOUTS = {"silver_events": Layout(partition_by="event_date", cluster_by="user_id")}

_DERIVATIONS: dict[str, Callable[["Layers"], DataFrame]] = {}


def _stored_or_derived(derive: Callable[["Layers"], DataFrame]) -> cached_property:
    """Turn the method that derives a table into a property that prefers the stored table."""
    name = derive.__name__
    _DERIVATIONS[name] = derive

    def table(layers: "Layers") -> DataFrame:
        return layers.stored[name].read() if layers.is_stored(name) else derive(layers)

    return cached_property(table)


class Layers:
    """The bronze, silver and gold tables behind one source.

    A table that is stored in `source`, as after a full refresh, is read from there. Any other is a
    lazy plan over the exports, of which Catalyst keeps only what the job at hand needs.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        run_time: datetime = RUN_TIME,
        cleaning: silver.Cleaning = silver.Cleaning(),
    ):
        self.spark = spark
        self.source = str(source)
        self.run_time = run_time
        self.cleaning = cleaning
        self.stored = Warehouse(spark, source)
        self._rebuilt: set[str] = set()

    def is_stored(self, name: str) -> bool:
        """Whether the table is read from storage: from the source, or from where it was rebuilt."""
        if name in self._rebuilt:
            return True
        return not self.source.startswith(CATALOG_PREFIX) and self.stored[name].exists()

    def rebuild(self, name: str, warehouse: Warehouse) -> DataFrame:
        """Derive one table afresh and store it. Tables built later read the stored rows."""
        derived = _DERIVATIONS[name](self)
        rows = warehouse[name].replace(
            derived, LAYOUTS.get(name), self.cleaning.record()
        )
        setattr(self, name, rows)
        self._rebuilt.add(name)
        return rows

    def _stamped(self, export: str) -> DataFrame:
        return bronze.with_ingested_at(
            read_export(self.spark, self.source, export), self.run_time
        )

    @_stored_or_derived
    def bronze_users(self) -> DataFrame:
        return self._stamped("raw_users")

    @_stored_or_derived
    def bronze_events(self) -> DataFrame:
        return self._stamped("raw_events")

    @_stored_or_derived
    def bronze_marketing_clicks(self) -> DataFrame:
        return self._stamped("raw_marketing_clicks")

    @_stored_or_derived
    def bronze_subscriptions(self) -> DataFrame:
        return self._stamped("raw_subscriptions")

    @_stored_or_derived
    def bronze_feature_flags(self) -> DataFrame:
        return self._stamped("raw_feature_flags")

    @_stored_or_derived
    def silver_marketing_clicks(self) -> DataFrame:
        return silver.clean_clicks(self.bronze_marketing_clicks)

    @_stored_or_derived
    def silver_events(self) -> DataFrame:
        return silver.deduplicate_events(self.valid_events)

    @_stored_or_derived
    def silver_feature_flags(self) -> DataFrame:
        return silver.clean_flags(self.bronze_feature_flags)

    @_stored_or_derived
    def silver_users(self) -> DataFrame:
        return silver.clean_users(self.bronze_users, self.silver_marketing_clicks)

    @_stored_or_derived
    def silver_campaign_touches(self) -> DataFrame:
        return silver.aggregate_campaign_touches(self.silver_marketing_clicks)

    @_stored_or_derived
    def silver_quickstart_exposure(self) -> DataFrame:
        return silver.get_first_quickstart_exposure(self.silver_feature_flags)

    @_stored_or_derived
    def silver_subscriptions(self) -> DataFrame:
        cleaned = silver.clean_subscriptions(self.bronze_subscriptions)
        return silver.flag_early_subscriptions(cleaned, self.registrations)

    @_stored_or_derived
    def gold_user_metrics(self) -> DataFrame:
        return self._derive_gold(self.silver_events)

    @cached_property
    def outcomes(self) -> DataFrame:
        """Gold without its event depth, the one column for which retries must be removed first."""
        stored = self.is_stored("gold_user_metrics")
        rows = self.gold_user_metrics if stored else self._derive_gold(self.activity)
        return rows.drop("event_depth_48h")

    @cached_property
    def profiles(self) -> DataFrame:
        """Gold's profile and payment columns, for jobs that need nothing from the events."""
        if self.is_stored("gold_user_metrics"):
            return self.gold_user_metrics.select(
                *gold.PROFILE_COLUMNS, *gold.PAYMENT_COLUMNS
            )
        return self._derive_profiles()

    def _derive_gold(self, events: DataFrame) -> DataFrame:
        reached = gold.compute_milestones(events, self.all_signups, self.busy_users)
        return gold.build_user_metrics(
            self._derive_profiles(), reached, self.repeated_users
        )

    def _derive_profiles(self) -> DataFrame:
        only_sound = self.cleaning.sound_subscriptions
        return gold.build_user_profiles(
            self.silver_users,
            self.silver_quickstart_exposure,
            self.silver_campaign_touches,
            self.subscription_terms,
            silver.get_latest_signups(self.registrations),
            self.repeated_users,
            (
                silver.filter_valid_subscriptions(self.silver_subscriptions)
                if only_sound
                else None
            ),
        )

    @cached_property
    def valid_events(self) -> DataFrame:
        """The parsed events before retries are removed."""
        us_dates, normalise_types, _ = self.cleaning
        return silver.valid_events(
            self.bronze_events, self.run_time, us_dates, normalise_types
        )

    @property
    def activity(self) -> DataFrame:
        """Who did what when, for jobs to which retries make no difference.

        Unless silver is stored, retries stay in, which saves the largest shuffle there is.
        """
        events = (
            self.silver_events if self.is_stored("silver_events") else self.valid_events
        )
        return events.select(*silver.EVENT_KEY)

    @property
    def events_with_signup(self) -> DataFrame:
        """The silver events of users with a signup time, each with the earliest `signup_at`."""
        events = self.silver_events.select(*silver.EVENT_KEY)
        return salted_lookup_join(events, self.signups, "user_id", hot=self.busy_users)

    @property
    def subscription_terms(self) -> DataFrame:
        """The distinct silver subscriptions without their anomaly flag, which would need a join."""
        if self.is_stored("silver_subscriptions"):
            return self.silver_subscriptions.drop("is_anomalous").distinct()
        return silver.clean_subscriptions(self.bronze_subscriptions).distinct()

    @property
    def subscription_starts(self) -> DataFrame:
        """The silver subscriptions as counts, for jobs that need only their start and its flag."""
        cleaned = silver.clean_subscriptions(self.bronze_subscriptions)
        return silver.count_subscription_starts(cleaned, self.registrations)

    @property
    def registrations(self) -> DataFrame:
        """`user_id` and `signup_at` of each silver user, which need no attribution."""
        if self.is_stored("silver_users"):
            return self.silver_users.select("user_id", "signup_at")
        return silver.get_signup_times(self.bronze_users)

    @property
    def signups(self) -> DataFrame:
        """Each user id that has a signup time, with its earliest as `signup_at`."""
        return silver.first_signups(self.registrations)

    @cached_property
    def all_signups(self) -> Signups:
        """The registrations, with the ids that have very many."""
        if self._heavy_counts is None:
            return Signups.of(self.registrations)
        crowded = self._heavy("crowded").select("user_id")
        return Signups(
            self.registrations, crowded if self._heavy_counts["crowded"] else None
        )

    @cached_property
    def busy_users(self) -> HotKeys:
        """The user ids whose events must be spread over several tasks in a join."""
        events = (
            self.silver_events
            if self.is_stored("silver_events")
            else self.bronze_events
        )
        return self._hot_users("busy", events)

    @cached_property
    def repeated_users(self) -> HotKeys:
        """The same for their registrations: placeholder ids that many people signed up with."""
        return self._hot_users("repeated", self.registrations)

    def store_heavy_users(self, warehouse: Warehouse) -> None:
        """Keep all three kinds of id beside the tables, which spares later jobs the search."""
        hot = {"busy": self.busy_users, "repeated": self.repeated_users}
        crowded = self.all_signups.crowded
        found = [(kind, *entry) for kind, keys in hot.items() for entry in keys.items()]
        schema = pa.schema(
            {"kind": pa.string(), "user_id": pa.string(), "slices": pa.int64()}
        )
        rows = self.spark.createDataFrame(
            pa.table(list(zip(*found)) or [[]] * 3, schema)
        )
        if crowded is not None:
            rows = rows.union(crowded.select(lit("crowded"), "user_id", lit(None)))
        counts = {kind: len(keys) for kind, keys in hot.items()} | {
            "crowded": crowded is not None
        }
        versions = {name: warehouse[name].version() for name in HEAVY_USERS_FROM}
        warehouse[HEAVY_USERS].replace(rows, progress=counts | versions)

    @cached_property
    def _heavy_counts(self) -> Progress | None:
        """Which kinds of heavy user are stored; None unless they describe the present tables."""
        if self._rebuilt.intersection(HEAVY_USERS_FROM) or not self.is_stored(
            HEAVY_USERS
        ):
            return None
        recorded = self.stored[HEAVY_USERS].progress()
        is_current = all(
            recorded[name] == self.stored[name].version() for name in HEAVY_USERS_FROM
        )
        return recorded if is_current else None

    def _heavy(self, kind: str) -> DataFrame:
        return self.stored[HEAVY_USERS].read().filter(col("kind") == kind).drop("kind")

    def _hot_users(self, kind: str, rows: DataFrame) -> HotKeys:
        if self._heavy_counts and self._heavy_counts[kind]:
            return dict(self._heavy(kind).collect())
        return detect_hot_keys(rows, "user_id")

    def busy_users_in(self, *others: DataFrame) -> HotKeys:
        """The user ids that are busy in the events or in any of the other tables."""
        return merge_hot_keys(
            self.busy_users, *(detect_hot_keys(rows, "user_id") for rows in others)
        )
