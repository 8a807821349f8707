"""Column helpers for flags, counts and reshaping."""

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, inline, lit, struct, when

ColumnOrName = Column | str


def as_column(col: ColumnOrName) -> Column:
    """Convert a column name to a Column, or return an existing Column unchanged."""
    return F.col(col) if isinstance(col, str) else col


def flag(condition: Column) -> Column:
    """Return 1 where the condition is true and 0 where it is false or null."""
    return when(condition, 1).otherwise(0)


def total(col: ColumnOrName, where: Column | None = None) -> Column:
    """Sum `col` over the rows matching `where`, returning 0 instead of null if there are none."""
    col = as_column(col)
    return coalesce(F.sum(col if where is None else when(where, col)), lit(0))


def explode_rows(rows: Iterable[Mapping[str, Column]]) -> Column:
    """Explode each input row into one row per mapping of column names to values."""
    structs = [
        struct(*(value.alias(name) for name, value in row.items())) for row in rows
    ]
    return inline(array(*structs))


def evaluate_once(expr: Column) -> Column:
    """Evaluate `expr` once per row, regardless of how many filters reference it.

    Catalyst inlines a projected expression into every predicate it pushes down, so a parsed column
    under a range filter is parsed three or four times. A generator blocks this predicate pushdown.
    """
    return explode(array(expr))
