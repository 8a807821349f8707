"""Lapse (churn) prediction for recently active users."""

from datetime import datetime, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count_if, explode, lit, log1p, when

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import flag
from funnelwright.functions.times import (
    DAY,
    SECOND,
    MICROSECOND,
    WEEK,
    at,
    elapsed,
    month_start,
)
from funnelwright.models.training import (
    fit_binary_classifier,
    load_model,
    compute_ranking_metrics,
    save_model,
    with_score,
)
from funnelwright.plans.layers import Layers
from funnelwright.sources.scratch import materialise
from funnelwright.sources.warehouse import Warehouse

MODEL_NAME = "user_lapse_model"
HORIZON = timedelta(days=28)
L2_PENALTY = 1.0

FEATURES = (
    "days_silent",
    "days_known",
    "days_last_week",
    "days_last_four_weeks",
    "days_ever",
)


def user_lapse_model(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    run_time: datetime = RUN_TIME,
    train_cutoff: datetime | None = None,
    score_cutoff: datetime | None = None,
    retrain: bool = True,
) -> DataFrame:
    """Predict which users active in the last four weeks will be inactive for the next four.

    The model is trained as of `train_cutoff`, saved, and used to score users as of `score_cutoff`.
    If `retrain` is false, the saved model is used instead. Metrics are written to
    `user_lapse_quality`. The metrics and `lapsed` are valid only once four weeks have passed since
    `score_cutoff`, so the cutoffs default to three and two months before the month of the run.
    """
    train_cutoff = train_cutoff or month_start(run_time, 3)
    score_cutoff = score_cutoff or month_start(run_time, 2)
    warehouse = Warehouse(spark, output)
    cutoffs = {train_cutoff, score_cutoff} if retrain else {score_cutoff}
    examples = materialise(
        build_lapse_examples(Layers(spark, source, run_time).activity, cutoffs), "lapse"
    )
    if retrain:
        assembler = VectorAssembler(inputCols=list(FEATURES), outputCol="features")
        train_df = examples.filter(col("cutoff") == at(train_cutoff))
        model = fit_binary_classifier(
            train_df, assembler, L2_PENALTY, trust_one_label=False, standardise=True
        )
        save_model(warehouse, MODEL_NAME, model)
    else:
        model = load_model(warehouse, MODEL_NAME)
    inference_df = examples.filter(col("cutoff") == at(score_cutoff))
    scored_df = with_score(model, inference_df, "lapse_score").select(
        "user_id", col("label").alias("lapsed"), "lapse_score"
    )
    warehouse["user_lapse_quality"].replace(
        compute_ranking_metrics(scored_df, "lapsed", "lapse_score")
    )
    return scored_df


def build_lapse_examples(events: DataFrame, cutoffs: set[datetime]) -> DataFrame:
    """Build log-scaled FEATURES and a lapse label for each recently active user at each cutoff.

    Features count active days before the cutoff, where day 1 is the 24 hours ending at the cutoff.
    Events at or after the cutoff are assigned to day 0, which is used only for the label.
    """
    event_ts = col("event_ts")
    cutoff = col("cutoff")
    days_ago = col("days_ago")
    day_index = when(
        event_ts < cutoff, elapsed(event_ts + lit(MICROSECOND), cutoff, DAY) + 1
    ).otherwise(0)
    last_seen = F.max(when(days_ago > 0, col("last_event_at")))
    feature_exprs = (
        elapsed(last_seen, cutoff, SECOND) / DAY.total_seconds(),
        F.max(days_ago),
        count_if(days_ago.between(1, WEEK.days)),
        count_if(days_ago.between(1, HORIZON.days)),
        count_if(days_ago > 0),
    )
    return (
        events.withColumn("cutoff", explode(array(*map(at, sorted(cutoffs)))))
        .filter(event_ts < cutoff + lit(HORIZON))
        .groupBy("user_id", "cutoff", day_index.alias("days_ago"))
        .agg(F.max(event_ts).alias("last_event_at"))
        .groupBy("user_id", "cutoff")
        .agg(
            flag(F.min(days_ago) > 0).alias("label"),
            *(log1p(expr).alias(name) for name, expr in zip(FEATURES, feature_exprs)),
        )
        .filter(col("days_last_four_weeks") > 0)
    )
