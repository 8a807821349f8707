"""Strict parsing of single CSV lines. `from_csv` repairs bad quoting instead of reporting it."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    when,
)

from funnelwright.functions.columns import ColumnOrName, as_column

# Possessive quantifiers keep matching linear and avoid recursion on very long fields.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'


def _strip_carriage_return(line: ColumnOrName) -> Column:
    line = as_column(line)
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_fields(line: ColumnOrName, num_fields: int) -> Column:
    """Split a CSV line into fields, preserving quotes.

    Returns null unless the line has exactly `num_fields` well-formed fields.
    """
    text = concat(lit(","), _strip_carriage_return(line))
    fields = regexp_extract_all(text, lit(f",({_FIELD_PATTERN})"), 1)
    return when(text.rlike(rf"^(?:,{_FIELD_PATTERN}){{{num_fields}}}\z"), fields)


def field_value(field: Column) -> Column:
    """Unquote a CSV field. An empty field is null if unquoted and the empty string if quoted."""
    content = field.substr(lit(2), length(field) - 2)
    unquoted = replace(content, lit('""'), lit('"'))
    return when(field.startswith('"'), unquoted).when(field != "", field)
