"""Assumption checks for control comparisons: covariate balance, flag overlap and contamination."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    date_format,
    explode,
    greatest,
    lit,
    map_from_entries,
    map_keys,
    sqrt,
    struct,
    try_divide,
    try_element_at,
    zeroifnull,
)

from funnelwright.behaviour.identity import cluster_accounts
from funnelwright.definitions import CONTROL, QUICKSTART
from funnelwright.functions.columns import total
from funnelwright.functions.times import WEEK, TimeRange
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers


def exposure_covariate_balance(spark: SparkSession, source: str) -> DataFrame:
    """Check whether control resembles each exposed group in channel, country and signup month."""
    return compute_covariate_balance(Layers(spark, source).profiles)


def flag_overlap_audit(spark: SparkSession, source: str) -> DataFrame:
    """Report each group's exposure to other feature flags, overall and by the end of week one."""
    layers = Layers(spark, source)
    return compute_flag_overlap(layers.profiles, layers.silver_feature_flags)


def exposure_contamination(spark: SparkSession, source: str) -> DataFrame:
    """Count the accounts in each group whose owner received an exposure only on another account."""
    layers = Layers(spark, source)
    return compute_contamination(layers.profiles, cluster_accounts(layers.silver_users))


def compute_covariate_balance(gold: DataFrame) -> DataFrame:
    """Return shares and standardised difference vs control by exposed group and covariate level."""
    covariates = {
        "channel": col("acquisition_channel"),
        "country": col("country"),
        "signup_month": date_format("signup_date", "yyyy-MM"),
    }
    # There are four exposure groups, so these maps have at most four entries.
    users_by_group = map_from_entries(collect_list(struct("exposure_group", "count")))
    group_sizes = gold.groupBy("exposure_group").count().agg(users_by_group).scalar()
    level_counts = (
        gold.withColumns(covariates)
        .unpivot("exposure_group", list(covariates), "covariate", "level")
        .groupBy("covariate", "level", "exposure_group")
        .count()
        .groupBy("covariate", "level")
        .agg(users_by_group.alias("users"))
        .withColumn("sizes", group_sizes)
        .withColumn("exposure_group", explode(map_keys("sizes")))
    )
    group = col("exposure_group")
    group_share, control_share = (
        zeroifnull(try_element_at("users", group_key))
        / try_element_at("sizes", group_key)
        for group_key in (group, lit(CONTROL))
    )
    pooled_std = sqrt(
        (group_share * (1 - group_share) + control_share * (1 - control_share)) / 2
    )
    return level_counts.filter(
        (group != CONTROL) & (group_share + control_share > 0)
    ).select(
        "exposure_group",
        "covariate",
        "level",
        group_share.alias("group_share"),
        control_share.alias("control_share"),
        try_divide(group_share - control_share, pooled_std).alias(
            "standardised_difference"
        ),
    )


def compute_flag_overlap(gold: DataFrame, flags: DataFrame) -> DataFrame:
    """Count users per group and non-QuickStart flag, overall and by the end of their first week."""
    users = deduplicate_users(gold, "exposure_group")
    # Safe to broadcast: one row for each of the four exposure groups.
    group_sizes = broadcast(
        users.groupBy("exposure_group").agg(count("*").alias("group_users"))
    )
    in_first_week = TimeRange(end=WEEK).holds("first_shown_at", "signup_at")
    return (
        flags.filter(~col("flag_name").isin("", QUICKSTART))
        .groupBy("user_id", "flag_name")
        .agg(F.min("exposed_at").alias("first_shown_at"))
        .join(users, "user_id")
        .groupBy("exposure_group", "flag_name")
        .agg(
            count("*").alias("flagged_users"),
            count_if(in_first_week).alias("first_week_users"),
        )
        .join(group_sizes, "exposure_group")
        .select(
            "exposure_group",
            "flag_name",
            "group_users",
            "flagged_users",
            "first_week_users",
        )
        .withColumn("first_week_share", col("first_week_users") / col("group_users"))
    )


def compute_contamination(gold: DataFrame, clusters: DataFrame) -> DataFrame:
    """Count each group's accounts: total, linked, and exposed only through a linked account.

    Accounts are pre-aggregated by person and group, so each window partition has at most four rows.
    """
    exposures = {
        "quickstart": "quickstart_exposed",
        "campaign": "trial_campaign_exposed",
    }
    contamination_flags = {
        f"{name}_elsewhere": F.max(column).over(Window.partitionBy("person_id"))
        > col(column)
        for name, column in exposures.items()
    }
    contaminated_count = total("count", where=greatest(*contamination_flags))
    return (
        deduplicate_users(gold, "exposure_group", *exposures.values())
        .join(clusters, "user_id")
        .groupBy("person_id", "cluster_size", "exposure_group", *exposures.values())
        .count()
        .withColumns(contamination_flags)
        .groupBy("exposure_group")
        .agg(
            total("count").alias("accounts"),
            total("count", where=col("cluster_size") > 1).alias("linked_accounts"),
            *(
                total("count", where=col(name)).alias(name)
                for name in contamination_flags
            ),
            (contaminated_count / total("count")).alias("contaminated_share"),
        )
    )
