"""Training, scoring, evaluation and persistence for the logistic regression models."""

import logging
from datetime import datetime
from uuid import uuid4

from pyspark.ml import Estimator, Pipeline, PipelineModel, Transformer
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import SQLTransformer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, try_divide, when

from funnelwright.functions.times import at, month_start
from funnelwright.sources.files import Folder
from funnelwright.sources.warehouse import Warehouse

TRAIN, TEST = "train", "test"
SCORE_DECIMALS = 4
MAX_ITERATIONS = 200

log = logging.getLogger(__name__)


def split_by_signup(run_time: datetime, test_months: int) -> Column:
    """Assign signups from the last `test_months` full months onwards to the test split.

    The split is time-based because a deployed model only scores users who sign up later.
    """
    test_start = at(month_start(run_time, test_months))
    return when(col("signup_at") >= test_start, TEST).otherwise(TRAIN)


def fit_binary_classifier(
    examples: DataFrame,
    feature_stage: Estimator | Transformer,
    penalty: float,
    trust_one_label: bool = True,
    standardise: bool = False,
) -> PipelineModel:
    """Fit an L2-regularised logistic regression on the binary `label` column.

    `penalty` is divided by the number of examples. Unless `standardise` is set, all coefficients
    are penalised equally, which shrinks those of rare features until enough examples support them.

    If either class is missing, return a constant model. It predicts the only observed label if
    there is one and `trust_one_label` is set, and 0.5 otherwise.
    """
    n_examples, positive_rate = examples.agg(count("*"), avg("label")).first()
    if positive_rate in (None, 0, 1):
        constant = positive_rate if n_examples and trust_one_label else 0.5
        statement = f"SELECT *, DOUBLE({constant}) AS constant_score FROM __THIS__"
        return PipelineModel([SQLTransformer(statement=statement)])
    estimator = LogisticRegression(
        regParam=penalty / n_examples,
        maxIter=MAX_ITERATIONS,
        tol=1e-4,
        standardization=standardise,
    )
    model = Pipeline(stages=[feature_stage, estimator]).fit(examples)
    warn_if_not_converged(
        "logistic regression", model.stages[-1].summary.totalIterations
    )
    return model


def warn_if_not_converged(algorithm: str, iterations: int) -> None:
    """Log a warning if training reached MAX_ITERATIONS; the model is usable but suboptimal."""
    if iterations >= MAX_ITERATIONS:
        log.warning("%s did not converge in %d iterations", algorithm, iterations)


def with_score(model: PipelineModel, df: DataFrame, output_col: str) -> DataFrame:
    """Add the positive-class probability predicted by a model from `fit_binary_classifier`."""
    scored_df = model.transform(df)
    is_constant = "constant_score" in scored_df.columns
    score = col("constant_score") if is_constant else vector_to_array("probability")[1]
    return scored_df.select(*df.columns, score.alias(output_col))


def compute_ranking_metrics(
    scored_df: DataFrame, label: str, score: str, *group_cols: str
) -> DataFrame:
    """Compute user count, base rate, mean score and ROC AUC from a histogram of the scores.

    For the AUC, scores that are equal when rounded to SCORE_DECIMALS decimals count as ties.
    """
    histogram = scored_df.groupBy(
        *group_cols, F.round(score, SCORE_DECIMALS).alias("level")
    ).agg(
        F.sum(label).alias("ones"),
        F.sum(1 - col(label)).alias("zeros"),
        F.sum(score).alias("mass"),
    )
    cumulative_negatives = F.sum("zeros").over(
        Window.partitionBy(*group_cols).orderBy("level")
    )
    positives = F.sum("ones")
    negatives = F.sum("zeros")
    return (
        histogram.withColumn(
            "wins", col("ones") * (cumulative_negatives - col("zeros") / 2)
        )
        .groupBy(*group_cols)
        .agg(
            (positives + negatives).alias("users"),
            (positives / (positives + negatives)).alias("base_rate"),
            (F.sum("mass") / (positives + negatives)).alias("mean_score"),
            try_divide(F.sum("wins"), positives.cast("double") * negatives).alias(
                "roc_auc"
            ),
        )
    )


def save_model(warehouse: Warehouse, name: str, model: PipelineModel) -> None:
    """Save a new model version, publishing it as the latest only after the write completes."""
    folder = Folder(warehouse.spark, f"{warehouse.path}/{name}")
    version = f"model-{uuid4().hex}"
    model.save(f"{folder.path}/{version}")
    folder.publish_text(f"version-{len(folder.names('version-*')) + 1:09d}", version)


def load_model(warehouse: Warehouse, name: str) -> PipelineModel:
    """Load the latest saved version of a model."""
    folder = Folder(warehouse.spark, f"{warehouse.path}/{name}")
    latest = folder.last_name("version-*")
    if latest is None:
        raise FileNotFoundError(f"no model is stored in {folder.path}")
    return PipelineModel.load(f"{folder.path}/{folder.read_text(latest)}")
