"""Sensitivity of the funnel rates to events that the standard cleaning rules do not repair."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, count_if, lit, try_divide

from funnelwright.behaviour.identity import recover_user_ids
from funnelwright.definitions import (
    ACTIVATION_EVENT,
    RETENTION_WEEK,
    RUN_TIME,
    TRIAL_EVENT,
)
from funnelwright.functions.columns import explode_rows
from funnelwright.functions.text import folded
from funnelwright.operators.outcomes import row_count
from funnelwright.operators.skew import HotKeys, salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import valid_events
from funnelwright.sources.exports import EVENT_COLUMNS

US_DATES = "us_dates"
EVENT_NAMES = "event_names"
SESSION_USERS = "session_users"
SCENARIOS = {
    "none": (),
    US_DATES: (US_DATES,),
    EVENT_NAMES: (EVENT_NAMES,),
    SESSION_USERS: (SESSION_USERS,),
    "all": (US_DATES, EVENT_NAMES, SESSION_USERS),
}


def cleaning_sensitivity(
    spark: SparkSession, source: str, run_time: datetime = RUN_TIME
) -> DataFrame:
    """Report how much repairing more events would raise activation, retention and trial rates.

    The repairs are parsing US dates, normalizing event names, and inferring a missing user id from
    the event's session. The population is the distinct user ids with a signup timestamp, each
    measured from its first signup.
    """
    layers = Layers(spark, source, run_time)
    events = find_repairable_events(layers.bronze_events, run_time)
    return rates_by_repair(events, layers.signups, layers.busy_users)


def find_repairable_events(raw_events: DataFrame, run_time: datetime) -> DataFrame:
    """Return the events that are valid after all repairs, flagged with the repairs they require."""
    recovered_df = recover_user_ids(raw_events).withColumnRenamed(
        "recovered_user_id", "user_id"
    )
    flagged_df = (
        raw_events.select(*EVENT_COLUMNS, lit(False).alias(SESSION_USERS))
        .union(recovered_df.select(*EVENT_COLUMNS, lit(True)))
        .withColumn(US_DATES, col("event_ts").contains("/"))
    )
    return valid_events(
        flagged_df, run_time, us_dates=True, keep=[US_DATES, SESSION_USERS]
    )


def rates_by_repair(
    events: DataFrame, signups: DataFrame, hot_keys: HotKeys | None = None
) -> DataFrame:
    """Compute the user count, rate and gain over baseline per scenario and metric in one pass."""
    indicators = {
        (scenario, metric): indicator
        for scenario, repairs in SCENARIOS.items()
        for metric, indicator in _outcome_indicators(repairs).items()
    }
    column_names = {key: "_".join(key) for key in indicators}
    totals = (
        salted_lookup_join(events, signups, "user_id", hot=hot_keys)
        .filter(col("event_ts") >= col("signup_at"))
        .withColumn("tidy_type", folded("event_type"))
        .withColumn("is_return", RETENTION_WEEK.holds("event_ts", "signup_at"))
        .groupBy("user_id")
        .agg(
            *(
                bool_or(indicator).alias(column_names[key])
                for key, indicator in indicators.items()
            )
        )
        .agg(*(count_if(name).alias(name) for name in column_names.values()))
    )
    metric_rows = explode_rows(
        {
            "repair": lit(scenario),
            "metric": lit(metric),
            "users": col(name),
            "gained_users": col(name) - col(column_names["none", metric]),
        }
        for (scenario, metric), name in column_names.items()
    )
    total_users = row_count(signups)
    return totals.select(metric_rows).withColumns(
        {
            "rate": try_divide("users", total_users),
            "gain": try_divide("gained_users", total_users),
        }
    )


def _outcome_indicators(repairs: Sequence[str]) -> dict[str, Column]:
    """Return a predicate per outcome that matches qualifying events when only `repairs` apply."""
    is_valid = lit(True)
    for repair in (US_DATES, SESSION_USERS):
        if repair not in repairs:
            is_valid &= ~col(repair)
    event_type = col("tidy_type" if EVENT_NAMES in repairs else "event_type")
    return {
        "activated": is_valid & (event_type == ACTIVATION_EVENT),
        "retained_7d": is_valid & col("is_return"),
        "started_trial": is_valid & (event_type == TRIAL_EVENT),
    }
