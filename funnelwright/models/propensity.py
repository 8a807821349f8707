"""Inverse-propensity weights that make users with and without QuickStart comparable."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    greatest,
    least,
    lit,
    sqrt,
    struct,
    trunc,
    try_divide,
    when,
)

from funnelwright.definitions import OUTCOMES, RUN_TIME
from funnelwright.functions.columns import explode_rows, total
from funnelwright.models.training import fit_binary_classifier, with_score
from funnelwright.models.traits import (
    NUM_HASH_BUCKETS,
    trait,
    build_feature_vectorizer,
    with_hashed_features,
)
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import get_first_registrations
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

# Clip propensities to this range to cap each user's weight at 50.
LOWEST, HIGHEST = 0.02, 0.98
L2_PENALTY = 1.0


def quickstart_propensity_scores(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    trait_codes: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Estimate each user's propensity for QuickStart exposure and their inverse-propensity weight.

    The channel distribution of the exposed and unexposed groups, before and after weighting, is
    written to `propensity_balance`.
    """
    weighted_df = compute_propensity_weights(
        Layers(spark, source).profiles, trait_codes=trait_codes
    )
    Warehouse(spark, output)["propensity_balance"].replace(
        compute_channel_balance(weighted_df)
    )
    return weighted_df.select("user_id", "quickstart_exposed", "propensity", "weight")


def propensity_weighted_lift(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    trait_codes: int = NUM_HASH_BUCKETS,
) -> DataFrame:
    """Estimate each outcome's rate if all users, or none, had been exposed to QuickStart."""
    gold_df = Layers(spark, source, run_time).outcomes
    return compute_weighted_lifts(
        compute_propensity_weights(gold_df, *OUTCOMES, trait_codes=trait_codes)
    )


def compute_propensity_weights(
    gold_df: DataFrame, *passthrough_cols: str, trait_codes: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Compute each user's propensity score and weight from channel, country and signup month.

    `passthrough_cols` are extra gold columns to include in the output; they are not model inputs.
    """
    static_features = [
        trait("channel", "acquisition_channel"),
        trait("country", "country"),
        trait("month", trunc("signup_at", "month")),
    ]
    users = get_first_registrations(
        gold_df,
        "acquisition_channel",
        "country",
        "quickstart_exposed",
        *passthrough_cols,
    )
    users = materialise(
        with_hashed_features(users, static_features, trait_codes=trait_codes),
        "propensity",
    )
    examples = users.select("traits", col("quickstart_exposed").alias("label"))
    model = fit_binary_classifier(examples, build_feature_vectorizer(), L2_PENALTY)

    propensity = col("propensity")
    is_exposed = col("quickstart_exposed") == 1
    return (
        with_score(model, users, "propensity")
        .withColumn(
            "propensity", least(greatest(propensity, lit(LOWEST)), lit(HIGHEST))
        )
        .withColumn(
            "weight", 1 / when(is_exposed, propensity).otherwise(1 - propensity)
        )
    )


def compute_weighted_lifts(weighted_df: DataFrame) -> DataFrame:
    """Compute the weighted exposed and unexposed rates, lift and standard error for each outcome.

    The standard error treats the weights as fixed, which makes it slightly conservative.
    """
    is_exposed = col("quickstart_exposed") == 1
    estimates = weighted_df.agg(
        *(
            _weighted_mean(outcome, is_exposed).alias(f"{outcome}_with")
            for outcome in OUTCOMES
        ),
        *(
            _weighted_mean(outcome, ~is_exposed).alias(f"{outcome}_without")
            for outcome in OUTCOMES
        ),
    )
    metric_rows = explode_rows(
        {"metric": lit(name), "on": col(f"{name}_with"), "off": col(f"{name}_without")}
        for name in OUTCOMES
    )
    return estimates.select(metric_rows).select(
        "metric",
        col("on.mean").alias("rate_with"),
        col("off.mean").alias("rate_without"),
        (col("on.mean") - col("off.mean")).alias("lift"),
        sqrt(col("on.variance") + col("off.variance")).alias("standard_error"),
    )


def compute_channel_balance(weighted_df: DataFrame) -> DataFrame:
    """Compute each channel's share of exposed and unexposed users, before and after weighting."""
    is_exposed = col("quickstart_exposed") == 1
    weight_sums = {
        f"{group}_share_{stage}": total(weight, where=in_group)
        for stage, weight in (("before", lit(1.0)), ("after", col("weight")))
        for group, in_group in (("exposed", is_exposed), ("unexposed", ~is_exposed))
    }
    agg_exprs = [expr.alias(name) for name, expr in weight_sums.items()]
    return (
        weighted_df.groupBy("acquisition_channel")
        .agg(count("*").alias("users"), *agg_exprs)
        .withColumn("overall", weighted_df.agg(struct(*agg_exprs)).scalar())
        .withColumns(
            {name: try_divide(name, f"overall.{name}") for name in weight_sums}
        )
        .drop("overall")
    )


def _weighted_mean(outcome: str, in_group: Column) -> Column:
    weight = when(in_group, col("weight"))
    success = col(outcome)
    mean = F.sum(weight * success) / F.sum(weight)
    pos_sq_weights = F.sum(weight**2 * success)
    neg_sq_weights = F.sum(weight**2 * (1 - success))
    sum_sq_residuals = pos_sq_weights * (1 - mean) ** 2 + neg_sq_weights * mean**2
    return struct(
        mean.alias("mean"), (sum_sq_residuals / F.sum(weight) ** 2).alias("variance")
    )
