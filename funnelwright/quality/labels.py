"""Spelling variants of free-text labels, including those that normalization does not merge."""

from collections.abc import Callable, Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, first, lit

from funnelwright.functions.text import folded, has_text, trimmed
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import canonical_country, canonical_flag

# A table, its label column, and the normalization function that silver applies to that column.
LabelSpec = tuple[DataFrame, str, Callable[[str], Column]]


def label_spellings(spark: SparkSession, source: str) -> DataFrame:
    """List each raw country, channel, campaign, flag and event label with its normalized form."""
    layers = Layers(spark, source)
    return profile_label_variants(
        {
            "country": (layers.bronze_users, "raw_country", canonical_country),
            "channel": (layers.bronze_users, "utm_source", trimmed),
            "campaign": (layers.bronze_marketing_clicks, "utm_campaign", folded),
            "flag": (layers.bronze_feature_flags, "flag_name", canonical_flag),
            "event": (layers.bronze_events, "event_type", col),
        }
    )


def profile_label_variants(label_specs: Mapping[str, LabelSpec]) -> DataFrame:
    """Return `row_count`, normalized `label` and `usual_label` per `kind` and non-blank `spelling`.

    `usual_label` is the most frequent of the labels that differ only in case and padding. If it
    differs from `label`, reports are probably splitting one value across several groups.
    """
    spelling_counts = [
        df.groupBy(col(column).alias("spelling"))
        .agg(count("*").alias("row_count"))
        .filter(has_text("spelling"))
        .select(lit(kind).alias("kind"), "*", normalize("spelling").alias("label"))
        for kind, (df, column, normalize) in label_specs.items()
    ]
    variant_window = Window.partitionBy("kind", folded("label")).orderBy(
        desc("label_rows"), "label"
    )
    return (
        reduce(DataFrame.union, spelling_counts)
        .withColumn(
            "label_rows", F.sum("row_count").over(Window.partitionBy("kind", "label"))
        )
        .withColumn("usual_label", first("label").over(variant_window))
        .drop("label_rows")
    )
