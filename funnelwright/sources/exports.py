"""Declared schemas and batch and streaming readers for the raw exports.

A source is either a directory with one `<export>.parquet` or `<export>.csv` per export (a file or
a directory of files), or `catalog:<database>` to read same-named tables from the session catalog.

CSV files are split across tasks at line boundaries, and a malformed record fails the load. Enable
MULTI_LINE_SETTING if quoted values contain newlines; each file is then read by a single task.
"""

import operator
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    assert_true,
    coalesce,
    col,
    concat,
    expr,
    lit,
    raise_error,
    when,
)
from pyspark.sql.types import DecimalType, StructField, StructType

from funnelwright.functions.text import is_blank
from funnelwright.functions.times import parse_date, parse_time, to_utc_ntz
from funnelwright.sources.files import Folder

CATALOG_PREFIX = "catalog:"
FILES_PER_BATCH = 10_000
MULTI_LINE_SETTING = "spark.funnelwright.csv.multiLine"

EVENT_COLUMNS = ("event_id", "user_id", "event_type", "event_ts", "session_id")

SCHEMAS = {
    "raw_users": {
        "user_id": "string",
        "email": "string",
        "signup_date": "timestamp_ntz",
        "utm_source": "string",
        "lifecycle_stage": "string",
        "raw_country": "string",
        "created_at_str": "string",
        "external_id": "string",
    },
    "raw_events": dict.fromkeys(EVENT_COLUMNS, "string"),
    "raw_marketing_clicks": {
        "click_id": "string",
        "user_id": "string",
        "utm_source": "string",
        "utm_campaign": "string",
        "clicked_at": "timestamp_ntz",
    },
    "raw_subscriptions": {
        "subscription_id": "string",
        "user_id": "string",
        "plan": "string",
        "amount": "string",
        "currency": "string",
        "start_date": "date",
        "end_date": "string",
        "invoice_id": "string",
    },
    "raw_invoices": {
        "entry_id": "bigint",
        "invoice_id": "string",
        "subscription_id": "string",
        "billed_on": "date",
        "amount": "decimal(12,2)",
        "currency": "string",
        "status": "string",
        "recorded_at": "timestamp_ntz",
    },
    "raw_feature_flags": {
        "user_id": "string",
        "flag_name": "string",
        "exposed_at": "timestamp_ntz",
    },
    "raw_event_deliveries": {
        **dict.fromkeys(EVENT_COLUMNS, "string"),
        "delivered_at": "timestamp_ntz",
    },
    "raw_event_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_no": "int",
        "line": "string",
    },
    "currency_rates": {
        "currency": "string",
        "rate_date": "date",
        "usd_rate": "decimal(12,6)",
    },
}

_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "escape": '"',
    "mode": "FAILFAST",
    # A record with too few or too many fields is detected only when all fields are parsed.
    "columnPruning": False,
    # Use a sentinel absent from the data, so unquoted empty fields are null and "" stays empty.
    "nullValue": "\uffff",
}

# Per-type sentinels that never occur in exports, used to mark columns missing from a Parquet file.
_MISSING_COLUMN_SENTINELS = {
    "string": "'\U0010ffff absent'",
    "date": "DATE '9876-05-04'",
    "timestamp": "TIMESTAMP '9876-05-04 03:02:01Z'",
    "timestamp_ntz": "TIMESTAMP_NTZ '9876-05-04 03:02:01'",
    "integer": "-2147483601",
    "long": "-9223372036854775801",
    "double": "-9.87654321E300",
}


class ExportError(ValueError):
    """Raised when an export is missing or lacks a declared column."""


def read_export(spark: SparkSession, source: str, name: str) -> DataFrame:
    """Read an export and conform it to its declared schema, matching columns by name."""
    if table := _catalog_table(source, name):
        return conform_to_schema(spark.table(table), name)
    file_format, options = _detect_format(spark, source, name)
    path = f"{source}/{name}.{file_format}"
    raw_df = spark.read.load(path, file_format, **options)
    df = conform_to_schema(raw_df, name)
    if file_format == "parquet" and Folder(spark, source).has_folder(f"{name}.parquet"):
        _validate_file_columns(
            spark.read.schema(_with_sentinel_defaults(raw_df.schema)).parquet(path),
            name,
        )
    return df


def stream_export(
    spark: SparkSession, source: str, name: str, files_per_batch: int = FILES_PER_BATCH
) -> DataFrame:
    """Read an export as a stream and conform it to its declared schema."""
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_batch)
    if table := _catalog_table(source, name):
        return conform_to_schema(reader.table(table), name)
    file_format, options = _detect_format(spark, source, name)
    try:
        schema = spark.read.load(
            f"{source}/{name}.{file_format}", file_format, **options
        ).schema
    except AnalysisException as error:
        if error.getCondition() != "UNABLE_TO_INFER_SCHEMA":
            raise
        # No files to infer from yet, so future files must match the declared schema exactly.
        dtypes = (
            dict.fromkeys(SCHEMAS[name], "string")
            if file_format == "csv"
            else SCHEMAS[name]
        )
        schema = StructType.fromDDL(", ".join(map(" ".join, dtypes.items())))
    # The file stream source rejects a single-file path but accepts a glob that matches one.
    pattern = f"{source}/{{{name}.{file_format}}}"
    if file_format == "csv":
        return conform_to_schema(
            reader.load(pattern, file_format, schema, **options), name
        )
    raw_df = reader.load(pattern, file_format, _with_sentinel_defaults(schema))
    error_message = _missing_column_message(
        _missing_column_conditions(raw_df.schema, name)
    )
    return conform_to_schema(
        raw_df.filter(assert_true(error_message.isNull(), error_message).isNull()), name
    )


def conform_to_schema(df: DataFrame, name: str) -> DataFrame:
    """Select and cast an export's declared columns, dropping any others."""
    declared, actual = SCHEMAS[name], dict(df.dtypes)
    missing = [column for column in declared if column not in actual]
    if missing:
        raise ExportError(
            f"{name} lacks the column(s) {missing}; it has {list(actual)}"
        )
    if list(actual.items()) == list(declared.items()):
        return df
    return df.select(
        *(
            _cast_strict(column, actual[column], dtype).alias(column)
            for column, dtype in declared.items()
        )
    )


def _get_sentinel(field: StructField) -> str | None:
    dtype = field.dataType
    if isinstance(dtype, DecimalType):
        return (
            f"CAST('-{'9' * dtype.precision}E-{dtype.scale}' AS {dtype.simpleString()})"
        )
    return _MISSING_COLUMN_SENTINELS.get(dtype.typeName())


def _with_sentinel_defaults(schema: StructType) -> StructType:
    """Add sentinel defaults to the schema so that missing columns can be detected.

    Spark infers the schema from one file and would otherwise read columns missing from other
    files as null.
    """
    defaults = [
        {"EXISTS_DEFAULT": _get_sentinel(field)} if _get_sentinel(field) else {}
        for field in schema
    ]
    return StructType(
        [
            StructField(field.name, field.dataType, True, metadata)
            for field, metadata in zip(schema, defaults)
        ]
    )


def _missing_column_conditions(schema: StructType, name: str) -> dict[str, Column]:
    """Map each declared column to a condition that is true if the row's source file lacks it."""
    sentinel_fields = [
        field
        for field in schema
        if field.name in SCHEMAS[name] and _get_sentinel(field)
    ]
    return {
        field.name: col(field.name) == expr(_get_sentinel(field))
        for field in sentinel_fields
    }


def _missing_column_message(conditions: dict[str, Column]) -> Column:
    column = coalesce(
        *(when(is_missing, name) for name, is_missing in conditions.items())
    )
    return concat(
        lit("the column "), column, lit(" is missing from "), "_metadata.file_path"
    )


def _validate_file_columns(df: DataFrame, name: str) -> None:
    """Raise `ExportError` if any Parquet file lacks a declared column.

    Footer statistics rule out the sentinels in valid files. Only timestamp columns need a scan,
    so they are checked separately.
    """
    error_dfs = []
    for is_timestamp in (False, True):
        fields = [field for field in df.schema if is_timestamp == _is_timestamp(field)]
        if conditions := _missing_column_conditions(StructType(fields), name):
            invalid_df = df.filter(reduce(operator.or_, conditions.values()))
            error_dfs.append(
                invalid_df.select(
                    _missing_column_message(conditions).alias("complaint")
                )
            )
    if (
        error_message := reduce(DataFrame.union, error_dfs)
        .agg(F.min("complaint"))
        .first()[0]
    ):
        raise ExportError(error_message)


def _is_timestamp(field: StructField) -> bool:
    return field.dataType.typeName().startswith("timestamp")


def _catalog_table(source: str, name: str) -> str | None:
    source = str(source)
    if source.startswith(CATALOG_PREFIX):
        return f"{source.removeprefix(CATALOG_PREFIX)}.{name}"
    return None


def _detect_format(spark: SparkSession, source: str, name: str) -> tuple[str, dict]:
    folder = Folder(spark, source)
    if folder.has(f"{name}.parquet"):
        return "parquet", {}
    if folder.has(f"{name}.csv"):
        return "csv", _CSV_OPTIONS | {
            "multiLine": spark.conf.get(MULTI_LINE_SETTING, "false")
        }
    raise ExportError(f"{source} holds neither {name}.parquet nor {name}.csv")


def _cast_strict(name: str, actual_type: str, declared_type: str) -> Column:
    """Cast a column to its declared type, failing the load on unparseable non-blank strings."""
    value = col(name)
    if actual_type == declared_type:
        return value
    if actual_type == "timestamp" and declared_type == "timestamp_ntz":
        return to_utc_ntz(value)
    if actual_type != "string":
        return value.cast(declared_type)
    parse = {"timestamp_ntz": parse_time, "date": parse_date}.get(declared_type)
    parsed = parse(value) if parse else value.try_cast(declared_type)
    cast_error = raise_error(concat(lit(f"{name} is not a {declared_type}: "), value))
    return when(is_blank(value), None).otherwise(coalesce(parsed, cast_error))
