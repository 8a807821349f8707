"""Column profiling and `user_id` referential integrity checks for the five raw exports."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    inline,
    length,
    lit,
    posexplode,
    struct,
    when,
    zeroifnull,
)

from funnelwright.functions.columns import explode_rows, total
from funnelwright.functions.text import blank_to_null, trimmed
from funnelwright.plans.layers import Layers


def raw_column_profile(spark: SparkSession, source: str) -> DataFrame:
    """Profile every export column for nulls, blanks, padding, distinct values and length."""
    return profile_columns(_get_raw_exports(Layers(spark, source)))


def orphan_references(spark: SparkSession, source: str) -> DataFrame:
    """Count each export's rows with no matching user, and those that would match after trimming."""
    tables = _get_raw_exports(Layers(spark, source))
    return count_orphans(tables.pop("raw_users"), tables)


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row of statistics per table column. String statistics are null for other types.

    Rows are grouped by value first, so each distinct value is evaluated only once.
    """
    columns = [
        (table_name, name, dtype == "string")
        for table_name, table in tables.items()
        for name, dtype in table.dtypes
    ]
    unpivoted_dfs, column_offset = [], 0
    for table in tables.values():
        values = array(*(col(name).cast("string") for name in table.columns))
        exploded = table.select(posexplode(values).alias("column_id", "value"))
        unpivoted_dfs.append(
            exploded.withColumn("column_id", col("column_id") + column_offset)
        )
        column_offset += len(table.columns)

    value = col("value")
    trimmed_value = trimmed("value")
    column_stats = (
        reduce(DataFrame.union, unpivoted_dfs)
        .groupBy("column_id", "value")
        .count()
        .groupBy("column_id")
        .agg(
            total("count").alias("row_count"),
            total("count", where=value.isNull()).alias("null_count"),
            count(value).alias("distinct_count"),
            total("count", where=trimmed_value == "").alias("blank_count"),
            total(
                "count", where=(trimmed_value != "") & (trimmed_value != value)
            ).alias("padded_count"),
            F.max(length(value)).cast("long").alias("max_length"),
        )
    )
    fields = ("column_id", "table_name", "column_name", "is_text")
    column_metadata = column_stats.sparkSession.range(1).select(
        explode_rows(
            dict(zip(fields, map(lit, (i, *column))))
            for i, column in enumerate(columns)
        )
    )
    is_text = col("is_text")
    return column_metadata.join(column_stats, "column_id", "left").select(
        "table_name",
        "column_name",
        *(
            zeroifnull(name).alias(name)
            for name in ("row_count", "null_count", "distinct_count")
        ),
        when(is_text, zeroifnull("blank_count")).alias("blank_count"),
        when(is_text, zeroifnull("padded_count")).alias("padded_count"),
        when(is_text, col("max_length")).alias("max_length"),
    )


def count_orphans(users: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Count the rows per table whose `user_id` is blank or has no match in `users`.

    All tables are counted per id in a single aggregation, which avoids a row-level join.
    """
    tagged_dfs = [
        df.select(blank_to_null("user_id").alias("user_id"), lit(name).alias("origin"))
        for name, df in {"": users, **tables}.items()
    ]
    counts_by_id = (
        reduce(DataFrame.union, tagged_dfs)
        .groupBy("user_id")
        .agg(
            bool_or(col("origin") == "").alias("known"),
            *(count_if(col("origin") == name).alias(name) for name in tables),
        )
    )
    is_orphan = col("user_id").isNotNull() & ~col("known")
    counts_by_trimmed_id = counts_by_id.groupBy(
        trimmed("user_id").alias("bare_id")
    ).agg(
        bool_or("known").alias("known_when_trimmed"),
        *(
            struct(
                total(name).alias("rows"),
                total(name, where=is_orphan).alias("orphans"),
                count_if(is_orphan & (col(name) > 0)).alias("ids"),
            ).alias(name)
            for name in tables
        ),
    )
    summaries = [
        struct(
            lit(name).alias("table_name"),
            total(f"{name}.rows").alias("row_count"),
            total(f"{name}.rows", where=col("bare_id").isNull()).alias(
                "blank_user_rows"
            ),
            total(f"{name}.orphans").alias("orphan_rows"),
            total(f"{name}.ids").alias("orphan_users"),
            total(f"{name}.orphans", where=col("known_when_trimmed")).alias(
                "fixable_rows"
            ),
        )
        for name in tables
    ]
    return counts_by_trimmed_id.agg(array(*summaries).alias("tables")).select(
        inline("tables")
    )


def _get_raw_exports(layers: Layers) -> dict[str, DataFrame]:
    names = ("users", "events", "marketing_clicks", "subscriptions", "feature_flags")
    return {
        f"raw_{name}": getattr(layers, f"bronze_{name}").drop("ingested_at")
        for name in names
    }
