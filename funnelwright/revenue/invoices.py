"""Latest invoice states from the billing ledger, and reconciliation against subscription terms."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit, struct, trunc, upper, when

from funnelwright.definitions import RUN_TIME
from funnelwright.functions.columns import total
from funnelwright.functions.text import folded, has_text, trimmed
from funnelwright.functions.times import at
from funnelwright.operators.skew import detect_hot_keys, salted_lookup_join
from funnelwright.plans.layers import Layers
from funnelwright.revenue.dollars import explode_due_dates, with_exchange_rate
from funnelwright.sources.exports import read_export
from funnelwright.sources.warehouse import Warehouse

# Status of a cancelled invoice.
VOID = "void"

_INVOICE_STATE_COLUMNS = (
    "subscription_id",
    "billed_on",
    "amount",
    "currency",
    "status",
)


def silver_invoices(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    ledger_source: str | None = None,
) -> DataFrame:
    """Deduplicate the billing ledger to each invoice's latest state, with its user and USD amount.

    Reads `raw_invoices` and `currency_rates` from `ledger_source`, which defaults to `source`.
    """
    entries, rates = (
        read_export(spark, ledger_source or source, name)
        for name in ("raw_invoices", "currency_rates")
    )
    invoices = clean_invoices(entries, Layers(spark, source).subscription_terms, rates)
    return Warehouse(spark, output)["silver_invoices"].replace(invoices)


def billing_reconciliation(
    spark: SparkSession,
    source: str,
    run_time: datetime = RUN_TIME,
    ledger_source: str | None = None,
) -> DataFrame:
    """Find the months in which a subscription's bills are missing, surplus or mispriced.

    Reads `raw_invoices` from `ledger_source`, which defaults to `source`.
    """
    invoices = get_latest_invoice_states(
        read_export(spark, ledger_source or source, "raw_invoices")
    )
    return find_billing_discrepancies(
        Layers(spark, source).subscription_terms, invoices, run_time
    )


def get_latest_invoice_states(entries: DataFrame) -> DataFrame:
    """Return the latest entry per invoice, by `recorded_at` (nulls oldest), then `entry_id`."""
    return (
        entries.filter(has_text("invoice_id"))
        .groupBy("invoice_id")
        .agg(
            F.max(struct("recorded_at", "entry_id", *_INVOICE_STATE_COLUMNS)).alias(
                "last"
            )
        )
        .select("invoice_id", *(f"last.{name}" for name in _INVOICE_STATE_COLUMNS))
        .withColumns(
            {"currency": upper(trimmed("currency")), "status": folded("status")}
        )
    )


def clean_invoices(entries: DataFrame, terms: DataFrame, rates: DataFrame) -> DataFrame:
    """Return the latest invoice states with `amount_usd` and the subscription's user, if unique."""
    owners = (
        terms.filter(has_text("user_id"))
        .groupBy("subscription_id")
        .agg(
            when(F.min("user_id") == F.max("user_id"), F.min("user_id")).alias(
                "user_id"
            )
        )
    )
    hot_keys = detect_hot_keys(entries, "subscription_id")
    invoices = salted_lookup_join(
        get_latest_invoice_states(entries), owners, "subscription_id", "left", hot_keys
    )
    usd = (col("amount") * col("usd_rate")).cast("decimal(38,9)")
    return with_exchange_rate(invoices, rates, "billed_on").select(
        "invoice_id",
        "subscription_id",
        "user_id",
        *_INVOICE_STATE_COLUMNS[1:],
        usd.alias("amount_usd"),
    )


def find_billing_discrepancies(
    terms: DataFrame, invoices: DataFrame, run_time: datetime
) -> DataFrame:
    """Classify billing mismatches before the run date per subscription, month and currency."""
    expected_bills = explode_due_dates(terms, run_time).select(
        "subscription_id",
        "day",
        "currency",
        F.round("amount", 2).alias("amount"),
        lit(True),
    )
    actual_bills = invoices.filter(
        has_text("subscription_id") & ~col("status").eqNullSafe(VOID)
    ).select("subscription_id", "billed_on", "currency", "amount", lit(False))
    side_filters = {"due": col("is_due"), "billed": ~col("is_due")}
    counts = [
        count_if(cond).alias(f"{side}_count") for side, cond in side_filters.items()
    ]
    amounts = [
        total("amount", where=cond).cast("decimal(38,2)").alias(f"{side}_amount")
        for side, cond in side_filters.items()
    ]
    count_diff = col("billed_count") - col("due_count")
    discrepancies = (
        expected_bills.union(actual_bills)
        .toDF("subscription_id", "day", "currency", "amount", "is_due")
        .filter(col("day") < at(run_time).cast("date"))
        .groupBy("subscription_id", trunc("day", "month").alias("month"), "currency")
        .agg(*counts, *amounts)
        .filter((count_diff != 0) | (col("due_amount") != col("billed_amount")))
    )
    known_subscriptions = terms.select(
        "subscription_id", lit(True).alias("is_known")
    ).distinct()
    finding = (
        when(col("is_known").isNull(), "unknown_subscription")
        .when(count_diff < 0, "missing_bill")
        .when(count_diff > 0, "surplus_bill")
        .otherwise("wrong_amount")
    )
    joined = discrepancies.join(known_subscriptions, "subscription_id", "left")
    return joined.select(*discrepancies.columns, finding.alias("finding"))
