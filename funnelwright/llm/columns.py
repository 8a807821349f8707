"""Helpers for passing a caller's columns through an operator without name collisions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct
from pyspark.sql.types import StructField, StructType


def rename_columns_by_position(df: DataFrame) -> DataFrame:
    """Rename columns to `_0`, `_1`, ... so that names are unique and contain no dots."""
    return df.toDF(*(f"_{i}" for i in range(len(df.columns))))


def pack_columns(df: DataFrame) -> Column:
    """Pack all columns into one struct so they cannot collide with an operator's own columns."""
    fields = [
        StructField(field.name, field.dataType)
        for field in rename_columns_by_position(df).schema
    ]
    return struct("*").cast(StructType(fields))


def unpack_columns(struct_col: str, df: DataFrame) -> list[Column]:
    """Unpack a struct built by `pack_columns`, restoring the column names of `df`."""
    return [col(f"{struct_col}._{i}").alias(name) for i, name in enumerate(df.columns)]
