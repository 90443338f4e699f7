"""White space rules shared by validation and classification."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# ASCII white space: space, tab, line feed, carriage return, form feed, vertical tab.
WHITE_SPACE = " \t\n\r\f\u000b"


def strip_ws(col: Column) -> Column:
    """Trim white space (not only spaces) from both ends."""
    return F.btrim(col, F.lit(WHITE_SPACE))


def is_blank(col: Column) -> Column:
    """True for NULL, empty or white-space-only text."""
    return col.isNull() | (strip_ws(col) == F.lit(""))


def norm_lower(col: Column) -> Column:
    """Trimmed and lower-cased text, the form categorical fields compare in."""
    return F.lower(strip_ws(col))
