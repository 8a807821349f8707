"""Subscription amounts converted to USD at the exchange rate on each term's start date.

Each job reads the `currency_rates` export from `rates_source`, which defaults to `source`.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    col,
    count,
    count_distinct,
    count_if,
    date_sub,
    explode,
    greatest,
    lag,
    lead,
    least,
    lit,
    sequence,
    struct,
    trunc,
    when,
)

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.functions.text import has_text
from funnelwright.functions.times import at, months_apart
from funnelwright.operators.skew import salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.plans.silver import get_first_registrations
from funnelwright.sources.exports import read_export


def channel_revenue_usd(
    spark: SparkSession, source: str, rates_source: str | None = None
) -> DataFrame:
    """Report bookings per acquisition channel, with all currencies converted to USD."""
    layers = Layers(spark, source)
    return bookings_by_channel(
        _load_terms_in_usd(layers, rates_source), layers.silver_users
    )


def cohort_lifetime_value(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    rates_source: str | None = None,
) -> DataFrame:
    """Report cumulative USD billed per user by monthly signup cohort and cohort age."""
    layers = Layers(spark, source, run_time)
    return compute_lifetime_value(
        _load_terms_in_usd(layers, rates_source), layers.signups, run_time
    )


def plan_changes(
    spark: SparkSession, source: str, rates_source: str | None = None
) -> DataFrame:
    """Report plan transitions between consecutive terms and the change in monthly price."""
    return count_plan_transitions(
        _load_terms_in_usd(Layers(spark, source), rates_source)
    )


def convert_to_usd(terms: DataFrame, rates: DataFrame) -> DataFrame:
    """Add `usd`, the amount converted at the rate as of `start_date`, or null if no rate exists."""
    usd = col("amount").cast("double") * col("usd_rate")
    return with_exchange_rate(terms, rates, "start_date").select(
        *terms.columns, usd.alias("usd")
    )


def with_exchange_rate(df: DataFrame, rates: DataFrame, date_col: str) -> DataFrame:
    """Add `usd_rate`, the rate for `currency` as of `date_col` (1 for USD, null if unavailable).

    Each rate is forward-filled daily until the next one, which turns the as-of lookup into an
    equi-join. A currency's latest rate applies to all later dates. The rates table grows only with
    the date range, so it stays small enough for Spark to broadcast.
    """
    window = Window.partitionBy("currency").orderBy("rate_date")
    quotes = rates.distinct().withColumn("next_quote", lead("rate_date").over(window))
    valid_days = sequence("rate_date", date_sub("next_quote", 1))
    daily_rates = quotes.select(
        "currency", explode(valid_days).alias(date_col), "usd_rate"
    )
    latest_rates = quotes.filter(col("next_quote").isNull()).select(
        "currency",
        col("rate_date").alias("last_quote"),
        col("usd_rate").alias("last_rate"),
    )
    rate = (
        when(col("currency") == "USD", 1)
        .when(col(date_col) >= col("last_quote"), col("last_rate"))
        .otherwise(col("usd_rate"))
    )
    return (
        df.join(daily_rates, ["currency", date_col], "left")
        .join(latest_rates, "currency", "left")
        .select(*df.columns, rate.alias("usd_rate"))
    )


def bookings_by_channel(terms: DataFrame, users: DataFrame) -> DataFrame:
    """Aggregate payers, terms and USD bookings by the channel of each user's first signup."""
    metrics = {
        "terms": count("*"),
        "unconverted_terms": count_if(col("usd").isNull()),
        "booked_usd": total("usd"),
    }
    return (
        terms.groupBy("user_id")
        .agg(*(expr.alias(name) for name, expr in metrics.items()))
        .join(get_first_registrations(users, "utm_source"), "user_id")
        .groupBy(col("utm_source").alias("acquisition_channel"))
        .agg(count("*").alias("payers"), *(F.sum(name).alias(name) for name in metrics))
    )


def explode_due_dates(terms: DataFrame, run_time: datetime) -> DataFrame:
    """Return one row per term and due date (`day`), up to the earlier of its end and the run date.

    A term is due on its start date and monthly thereafter, clamped to the end of shorter months.
    """
    last_day = least("end_date", at(run_time).cast("date"))
    renewals = sequence(lit(0), months_apart("start_date", last_day))
    return (
        terms.filter(col("start_date") <= last_day)
        .withColumn("renewal", explode(renewals))
        .withColumn("day", add_months("start_date", "renewal"))
        .filter(col("day") <= last_day)
    )


def compute_lifetime_value(
    terms: DataFrame, signups: DataFrame, run_time: datetime
) -> DataFrame:
    """Compute billed USD and cumulative USD per user by signup month and age in calendar months.

    A term is billed on its start date and monthly thereafter, up to its end or the run date.
    Pre-signup bills count at age 0. Terms with no USD amount and months with no bills are omitted.
    """
    cohorts = signups.select(
        "user_id", trunc("signup_at", "month").alias("signup_month")
    )
    cohort_sizes = cohorts.groupBy("signup_month").agg(count("*").alias("cohort_users"))
    priced_terms = salted_lookup_join(
        terms.filter(col("usd").isNotNull()), cohorts, "user_id"
    )
    age = greatest(months_apart("signup_month", "day"), lit(0))
    cumulative_usd = F.sum("billed_usd").over(
        Window.partitionBy("signup_month").orderBy("month_number")
    )
    return (
        explode_due_dates(priced_terms, run_time)
        .groupBy("signup_month", age.alias("month_number"))
        .agg(count("*").alias("bills"), F.sum("usd").alias("billed_usd"))
        .join(cohort_sizes, "signup_month")
        .withColumn("cumulative_usd_per_user", cumulative_usd / col("cohort_users"))
    )


def count_plan_transitions(terms: DataFrame) -> DataFrame:
    """Count transitions between users' consecutive terms for each pair of plans.

    Only the highest-priced term per user and start date is kept, so each window partition has at
    most one row per day. Same-plan renewals are included; terms without a plan are excluded.
    """
    window = Window.partitionBy("user_id").orderBy("start_date")
    return (
        terms.filter(
            has_text("user_id") & has_text("plan") & col("start_date").isNotNull()
        )
        .groupBy("user_id", "start_date")
        .agg(F.max(struct("usd", "plan")).alias("term"))
        .withColumn("previous", lag("term").over(window))
        .filter(col("previous").isNotNull())
        .groupBy(
            col("previous.plan").alias("from_plan"), col("term.plan").alias("to_plan")
        )
        .agg(
            count("*").alias("moves"),
            count_distinct("user_id").alias("users"),
            avg(col("term.usd") - col("previous.usd")).alias("mean_usd_change"),
        )
    )


def _load_terms_in_usd(layers: Layers, rates_source: str | None) -> DataFrame:
    rates = read_export(layers.spark, rates_source or layers.source, "currency_rates")
    return convert_to_usd(layers.subscription_terms, rates)
