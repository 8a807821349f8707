"""Markov chain attribution: credit campaigns by the conversions lost if they were removed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_distinct,
    lit,
    struct,
    when,
    zeroifnull,
)

from funnelwright.operators.markov_chain import MAX_ITERATIONS, compute_state_flows
from funnelwright.operators.ordered import assign_range_blocks, with_running_aggregate
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise

# Normalised campaign names are lowercase, so they cannot collide with these state names.
START, PAID, LOST = "START", "PAID", "LOST"
MIN_REMOVAL_EFFECT = 1e-9

_CLICK_ORDER = ("clicked_at", "click_id", "campaign")


def markov_campaign_attribution(
    spark: SparkSession, source: str, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Score each campaign by its removal effect in a Markov chain of all click journeys."""
    layers = Layers(spark, source)
    return compute_removal_effects(
        layers.profiles, layers.silver_marketing_clicks, max_passes
    )


def compute_removal_effects(
    gold: DataFrame, clicks: DataFrame, max_passes: int = MAX_ITERATIONS
) -> DataFrame:
    """Return the journey count, removal effect and attributed conversions for each campaign.

    The removal effect and attributed conversions are null if no journey ends in payment.
    """
    touches = materialise(get_journey_touches(gold, clicks), "journeys")
    transitions = materialise(count_transitions(touches), "steps")
    campaigns = touches.groupBy("campaign").agg(
        count_distinct("user_id").alias("journeys")
    )

    journey_count, conversion_count = transitions.agg(
        F.sum(when(col("source") == START, col("count"))),
        F.sum(when(col("target") == PAID, col("count"))),
    ).first()
    # For a chain fitted to complete journeys, the conversion probability equals the observed rate.
    conversion_rate = lit(conversion_count).cast("double") / lit(journey_count)
    flows = materialise(
        compute_state_flows(transitions, START, PAID, LOST, max_passes), "flows"
    )
    effects = (
        flows.filter(~col("state").isin(START, PAID))
        .select(
            col("state").alias("campaign"),
            (col("flow") / conversion_rate).alias("effect"),
        )
        .filter(col("effect") >= MIN_REMOVAL_EFFECT)
    )
    removal_effect = when(conversion_rate.isNotNull(), zeroifnull("effect"))
    total_effect = effects.agg(F.sum("effect")).scalar()
    return campaigns.join(effects, "campaign", "left").select(
        "campaign",
        "journeys",
        removal_effect.alias("removal_effect"),
        (removal_effect / total_effect * lit(conversion_count)).alias(
            "attributed_conversions"
        ),
    )


def get_journey_touches(gold: DataFrame, clicks: DataFrame) -> DataFrame:
    """Return known users' distinct, dated campaign clicks through payment day, in range blocks."""
    is_valid = col("user_id").isNotNull() & col("clicked_at").isNotNull()
    campaign_clicks = clicks.filter(is_valid & (col("utm_campaign") != ""))
    is_unpaid = col("paid_at").isNull()
    touches = (
        salted_lookup_join(
            campaign_clicks,
            deduplicate_users(gold, "paid_at").drop("signup_at"),
            "user_id",
        )
        .filter(is_unpaid | (col("clicked_at").cast("date") <= col("paid_at")))
        .distinct()
        .withColumnRenamed("utm_campaign", "campaign")
        .select(
            "user_id",
            *_CLICK_ORDER,
            when(is_unpaid, LOST).otherwise(PAID).alias("ending")
        )
    )
    return assign_range_blocks(touches, "user_id", _CLICK_ORDER)


def count_transitions(touches: DataFrame) -> DataFrame:
    """Count the transitions from each `source` state to each `target` state."""
    sort_key = struct(*_CLICK_ORDER)
    with_previous = with_running_aggregate(
        touches,
        "user_id",
        _CLICK_ORDER,
        F.max,
        {"previous": sort_key},
        include_current=False,
    )
    click_edges = with_previous.select(
        coalesce("previous.campaign", lit(START)), "campaign"
    )
    terminal_edges = (
        touches.groupBy("user_id", "ending")
        .agg(F.max(sort_key).alias("last"))
        .select("last.campaign", "ending")
    )
    return (
        click_edges.union(terminal_edges)
        .toDF("source", "target")
        .groupBy("source", "target")
        .count()
    )
