"""Spark session setup with default settings tuned for the jobs."""

from pyspark.sql import SparkSession

# These settings affect only performance and timestamp display, not results.
SPARK_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Use a shuffled hash join when every build-side partition fits, to avoid sorting events.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # With thousands of reducers Spark averages block sizes, which hides skew from AQE.
    "spark.shuffle.accurateBlockSkewedFactor": "5",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.ui.retainedExecutions": "20",
}


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. If `master` is omitted, spark-submit's setting applies."""
    builder = SparkSession.builder.appName("funnelwright").config(
        map=SPARK_SETTINGS | (settings or {})
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, which jobs use as a proxy for data size."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
