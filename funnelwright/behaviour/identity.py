"""Identity resolution: match anonymous events to users and link accounts of the same person."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    lit,
    when,
    zeroifnull,
)

from funnelwright.functions.text import blank_to_null, has_text, is_blank
from funnelwright.operators.components import connected_components
from funnelwright.operators.skew import detect_hot_keys, salted_lookup_join
from funnelwright.plans.layers import Layers


def anonymous_event_recovery(spark: SparkSession, source: str) -> DataFrame:
    """Recover missing user ids from other events in the same client session."""
    return recover_user_ids(Layers(spark, source).bronze_events)


def identity_clusters(spark: SparkSession, source: str) -> DataFrame:
    """Cluster accounts that are transitively linked by shared emails or external ids."""
    return cluster_accounts(Layers(spark, source).silver_users)


def recover_user_ids(raw_events: DataFrame) -> DataFrame:
    """Return each anonymous event, with its session's user id if the session has exactly one.

    Comparing the min and max user id detects multi-user sessions, and scales even to a
    placeholder session id shared by millions of users.
    """
    events = raw_events.withColumn("session", blank_to_null("session_id"))
    session_owners = (
        events.filter(has_text("user_id") & has_text("session_id"))
        .groupBy("session")
        .agg(
            F.min("user_id").alias("owner"),
            (F.min("user_id") == F.max("user_id")).alias("sole"),
        )
    )
    outcome = (
        when(col("session").isNull(), "no_session")
        .when(col("owner").isNull(), "no_match")
        .when(col("sole"), "recovered")
        .otherwise("ambiguous")
    )
    return salted_lookup_join(
        events.filter(is_blank("user_id")), session_owners, "session", "left"
    ).select(
        "event_id",
        "event_type",
        "event_ts",
        "session_id",
        outcome.alias("outcome"),
        when(col("sole"), col("owner")).alias("recovered_user_id"),
    )


def cluster_accounts(users: DataFrame) -> DataFrame:
    """Return each silver user id with its cluster's minimum user id and size.

    Accounts that share an identifier are linked to their minimum user id rather than pairwise,
    so a placeholder email adds only one edge per account.
    """
    identifiers = array(
        concat(lit("email "), blank_to_null("email")),
        concat(lit("external "), blank_to_null("external_id")),
    )
    user_identifiers = users.select(
        "user_id", explode(identifiers).alias("identifier")
    ).filter(col("identifier").isNotNull())
    shared_identifiers = (
        user_identifiers.groupBy("identifier")
        .agg(F.min("user_id").alias("lowest"), F.max("user_id").alias("highest"))
        .filter(col("lowest") != col("highest"))
    )
    components = connected_components(
        salted_lookup_join(user_identifiers, shared_identifiers, "identifier"),
        "user_id",
        "lowest",
    )

    member_counts = components.groupBy(col("root").alias("person_id")).count()
    user_clusters = (
        users.select("user_id")
        .distinct()
        .join(components.withColumnRenamed("node", "user_id"), "user_id", "left")
        .select("user_id", coalesce("root", "user_id").alias("person_id"))
    )
    return salted_lookup_join(
        user_clusters,
        member_counts,
        "person_id",
        "left",
        detect_hot_keys(components, "root"),
    ).select("user_id", "person_id", (zeroifnull("count") + 1).alias("cluster_size"))
