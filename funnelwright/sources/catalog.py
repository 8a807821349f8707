"""Catalog views over stored tables, readable from any Spark session without this package."""

from collections.abc import Sequence

from pyspark.sql.types import StructType


def quoted(name: str) -> str:
    """Quote a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def current_rows_query(
    path: str,
    schema: StructType,
    key_columns: Sequence[str],
    data_folders: Sequence[str],
    superseding_folders: Sequence[str],
) -> str:
    """Build SQL for the rows in `data_folders` whose key is not superseded by a later version."""
    dtypes = {quoted(field.name): field.dataType.simpleString() for field in schema}

    def build_union_query(folders: Sequence[str], columns: Sequence[str]) -> str:
        nulls = ", ".join(f"CAST(NULL AS {dtypes[name]}) AS {name}" for name in columns)
        values = ", ".join(f"CAST({name} AS {dtypes[name]})" for name in columns)
        scans = [
            f"SELECT {values}, '{_version(folder)}' FROM parquet.{quoted(f'{path}/{folder}')}"
            for folder in folders
        ]
        return " UNION ALL ".join(
            [f"SELECT {nulls}, '' AS table_version WHERE false", *scans]
        )

    query = f"SELECT {', '.join(dtypes)} FROM ({build_union_query(data_folders, list(dtypes))}) AS stored"
    if not superseding_folders:
        return query
    quoted_keys = [quoted(name) for name in key_columns]
    join_condition = " AND ".join(
        f"stored.{name} <=> later.{name}" for name in quoted_keys
    )
    return (
        f"{query} LEFT ANTI JOIN ({build_union_query(superseding_folders, quoted_keys)}) AS later"
        f" ON {join_condition} AND stored.table_version < later.table_version"
    )


def _version(folder: str) -> str:
    """Return the top-level folder name as the version; these names sort in load order."""
    return folder.split("/")[0]
