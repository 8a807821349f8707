"""Counting (activity, signup) pairs when a user id may have any number of signups."""

from collections.abc import Mapping
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from funnelwright.functions.columns import explode_rows, flag
from funnelwright.functions.times import MICROSECOND, TimeRange, at
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.operators.skew import HotKeys, detect_hot_keys, salted_lookup_join
from funnelwright.sources.scratch import materialise

MAX_JOINED_SIGNUPS = 8


class Signups(NamedTuple):
    """Signup rows and the high-fanout ids (`crowded`) with too many to join, or None if none do."""

    users: DataFrame
    crowded: DataFrame | None

    @classmethod
    def of(cls, users: DataFrame) -> "Signups":
        """Detect the high-fanout ids. They affect only the counting strategy, not the counts."""
        high_fanout_ids = (
            users.groupBy("user_id")
            .count()
            .filter(col("count") > MAX_JOINED_SIGNUPS)
            .select("user_id")
        )
        return cls(
            users,
            (
                None
                if high_fanout_ids.isEmpty()
                else materialise(high_fanout_ids, "crowded")
            ),
        )


def count_signup_pairs(
    activity: DataFrame,
    signups: Signups,
    timestamp_col: str,
    time_ranges: Mapping[str, TimeRange],
    hot_users: HotKeys | None = None,
    how: str = "inner",
) -> DataFrame:
    """Weight each activity row by the number of its user's signups whose time range contains it.

    The result has one weight column per time range. An input row may produce several rows with
    additive weights, so aggregate the result with sum, min or max. Rows with a null timestamp are
    dropped. Rows of unknown users are dropped too, unless `how` is left, in which case they are
    returned once with `is_orphan` set.

    Ids with few signups are joined directly. An id with more, such as a placeholder, would cause
    a many-to-many join explosion, so its pairs are counted with a running sum instead.
    """
    activity = activity.filter(col(timestamp_col).isNotNull())
    users = signups.users.select("user_id", "signup_at")
    high_fanout_ids = signups.crowded
    weights = [
        flag(time_range.holds(timestamp_col, "signup_at")).alias(name)
        for name, time_range in time_ranges.items()
    ]

    def count_pairs_by_join(signup_rows: DataFrame) -> DataFrame:
        pairs = salted_lookup_join(
            activity,
            signup_rows.withColumn("known", lit(True)),
            "user_id",
            how,
            hot_users,
        )
        return pairs.select(
            *activity.columns, *weights, col("known").isNull().alias("is_orphan")
        )

    if high_fanout_ids is None:
        return count_pairs_by_join(users)
    hot_signup_keys = detect_hot_keys(users, "user_id")
    low_fanout_signups = salted_lookup_join(
        users, high_fanout_ids, "user_id", "left_anti", hot_signup_keys
    )
    high_fanout_signups = salted_lookup_join(
        users.dropna(), high_fanout_ids, "user_id", "left_semi", hot_signup_keys
    )
    high_fanout_activity = salted_lookup_join(
        activity, high_fanout_ids, "user_id", "left_semi", hot_users
    )
    # Join each high-fanout id as one signup with a null timestamp so it is not flagged as an orphan.
    return count_pairs_by_join(
        low_fanout_signups.unionByName(high_fanout_ids, allowMissingColumns=True)
    ).unionByName(
        _count_pairs_by_running_sum(
            high_fanout_activity, high_fanout_signups, timestamp_col, time_ranges
        ).withColumn("is_orphan", lit(False))
    )


def _count_pairs_by_running_sum(
    activity: DataFrame,
    signups: DataFrame,
    timestamp_col: str,
    time_ranges: Mapping[str, TimeRange],
) -> DataFrame:
    """Compute weights as a running sum of +1 at each signup's range start and -1 after its end."""
    signup_at = col("signup_at")
    signup_count = col("count")
    zero_deltas = {name: lit(0).cast("long") for name in time_ranges}
    deltas = []
    for name, time_range in time_ranges.items():
        range_start = (
            at(datetime.min)
            if time_range.start is None
            else signup_at + lit(time_range.start)
        )
        deltas.append({timestamp_col: range_start, **zero_deltas, name: signup_count})
        if time_range.end is not None:
            deltas.append(
                {
                    timestamp_col: signup_at + lit(time_range.end + MICROSECOND),
                    **zero_deltas,
                    name: -signup_count,
                }
            )

    timeline = (
        signups.groupBy("user_id", "signup_at")
        .count()
        .select("user_id", lit(False).alias("is_activity"), explode_rows(deltas))
        .unionByName(
            activity.withColumns({"is_activity": lit(True), **zero_deltas}),
            allowMissingColumns=True,
        )
    )
    order_cols = [timestamp_col, "is_activity"]
    blocks = materialise(
        assign_range_blocks(timeline, "user_id", order_cols), "timeline"
    )
    return (
        with_running_aggregate(
            blocks,
            "user_id",
            order_cols,
            F.sum,
            {name: col(name) for name in time_ranges},
        )
        .filter("is_activity")
        .select(*activity.columns, *time_ranges)
    )
