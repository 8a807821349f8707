"""Rule-based attribution: first-touch, any-touch, last-touch, linear and time-decay models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, datediff, lit, nullif, struct

from funnelwright.definitions import TRACKED_CAMPAIGNS, UNKNOWN_CAMPAIGN
from funnelwright.functions.columns import explode_rows
from funnelwright.operators.outcomes import row_count
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.gold import deduplicate_users
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import get_first_presignup_clicks

LOOKBACK_DAYS = 30
HALF_LIFE_DAYS = 7
NO_CAMPAIGN = "(none)"


def earliest_presignup_click(spark: SparkSession, source: str) -> DataFrame:
    """List each user's earliest pre-signup click, the fallback for a missing signup channel."""
    layers = Layers(spark, source)
    return get_first_presignup_clicks(
        layers.bronze_users, layers.silver_marketing_clicks
    )


def campaign_touch_distribution(spark: SparkSession, source: str) -> DataFrame:
    """Compare user distribution across campaigns under first-touch and any-touch attribution."""
    return compute_touch_distribution(Layers(spark, source).profiles)


def multi_touch_attribution(
    spark: SparkSession,
    source: str,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """Attribute paid conversions using first-touch, last-touch, linear and time-decay models."""
    layers = Layers(spark, source)
    clicks = layers.silver_marketing_clicks
    return attribute_conversions(layers.profiles, clicks, lookback_days, half_life_days)


def compute_touch_distribution(
    gold: DataFrame, campaigns: Sequence[str] = TRACKED_CAMPAIGNS
) -> DataFrame:
    """Count users per model and campaign. First-touch shares sum to 1; any-touch shares may not."""
    touches = [("first_touch", col("first_utm_campaign"), lit(1))]
    touches += [("any_touch", lit(name), col(f"touched_{name}")) for name in campaigns]
    touch_rows = explode_rows(
        {"model": lit(model), "campaign": campaign, "touched": touched}
        for model, campaign, touched in touches
    )
    return (
        gold.select(touch_rows)
        .groupBy("model", "campaign")
        .agg(F.sum("touched").alias("users"))
        .withColumn("user_share", col("users") / row_count(gold))
    )


def attribute_conversions(
    gold: DataFrame,
    clicks: DataFrame,
    lookback_days: int = LOOKBACK_DAYS,
    half_life_days: float = HALF_LIFE_DAYS,
) -> DataFrame:
    """For each model, split one credit per paying user across clicks in the lookback window.

    Clicks are pre-aggregated by user and campaign before credit is computed, so each window
    partition holds one row per campaign rather than one per click.
    """
    payers = deduplicate_users(gold.filter(col("paid_at").isNotNull()), "paid_at").drop(
        "signup_at"
    )
    days_to_payment = datediff("paid_at", col("clicked_at").cast("date"))
    campaign = coalesce(nullif("utm_campaign", lit("")), lit(UNKNOWN_CAMPAIGN))
    sort_key = struct("clicked_at", "click_id", "campaign")
    touch_stats = (
        salted_lookup_join(clicks.filter(col("user_id").isNotNull()), payers, "user_id")
        .filter(days_to_payment.between(0, lookback_days))
        .distinct()
        .withColumn("campaign", campaign)
        .groupBy("user_id", "campaign")
        .agg(
            F.min(sort_key).alias("first"),
            F.max(sort_key).alias("last"),
            count("*").alias("touches"),
            F.sum(F.pow(0.5, days_to_payment / half_life_days)).alias("weight"),
        )
    )
    user_window = Window.partitionBy("user_id")
    credit_by_model = {
        "first_touch": (col("first") == F.min("first").over(user_window)).cast("long"),
        "last_touch": (col("last") == F.max("last").over(user_window)).cast("long"),
        "even_credit": col("touches") / F.sum("touches").over(user_window),
        "decay_credit": col("weight") / F.sum("weight").over(user_window),
    }
    return (
        payers.join(touch_stats, "user_id", "left")
        .withColumns(credit_by_model)
        .fillna({"campaign": NO_CAMPAIGN, **dict.fromkeys(credit_by_model, 1)})
        .groupBy("campaign")
        .agg(*(F.sum(model).alias(model) for model in credit_by_model))
    )
