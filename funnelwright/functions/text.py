"""Text cleaning that handles all Unicode whitespace; Spark's `trim` removes only U+0020."""

from pyspark.sql import Column
from pyspark.sql.functions import btrim, lit, lower, when

from funnelwright.functions.columns import ColumnOrName, as_column

# The 25 code points with the Unicode White_Space property.
WHITESPACE = (
    "\t\n\x0b\x0c\r \x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,2})?\z"


def trimmed(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace."""
    return btrim(text, lit(WHITESPACE))


def folded(text: ColumnOrName) -> Column:
    """Trim and lowercase text to normalise labels for comparison."""
    return lower(trimmed(text))


def has_text(text: ColumnOrName) -> Column:
    """Return true if the text contains a non-whitespace character. Never returns null.

    As a fast path, the common case of text starting with a visible ASCII character skips the regex.
    """
    text = as_column(text)
    return text.isNotNull() & (text.between("!", "~") | text.rlike(r"(?U)\S"))


def is_blank(text: ColumnOrName) -> Column:
    """Return true for null, empty or whitespace-only text. Never returns null."""
    return ~has_text(text)


def blank_to_null(text: ColumnOrName) -> Column:
    """Replace blank text with null, leaving other values unchanged."""
    return when(has_text(text), as_column(text))


def parse_amount(text: ColumnOrName) -> Column:
    """Parse numeric text as decimal(38,9), returning null for invalid input."""
    number = trimmed(text)
    return when(number.rlike(_NUMBER_PATTERN), number.try_cast("decimal(38,9)"))
