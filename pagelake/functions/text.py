"""Text cleaning expressions.

Silver trims only U+0020 spaces: tabs, no-break spaces and letter case are
left alone on purpose, so that such spellings stay visible as their own groups.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Java regex class of Unicode white space (the White_Space property), which
# includes tab, line breaks, no-break space and the wide spaces.
UNICODE_SPACE = r"\p{IsWhite_Space}"


def strip_spaces(column: Column | str) -> Column:
    """Remove leading and trailing U+0020 spaces only."""
    return F.btrim(_col(column), F.lit(" "))


def blank_to_null(column: Column | str) -> Column:
    """Turn an empty string into NULL."""
    return F.nullif(_col(column), F.lit(""))


def silver_text(column: Column | str) -> Column:
    """The silver form of a trimmed text column: U+0020 stripped, blank made NULL."""
    return blank_to_null(strip_spaces(column))


def strip_unicode_space(column: Column | str) -> Column:
    """Remove all leading and trailing Unicode white space."""
    pattern = f"^[{UNICODE_SPACE}]+|[{UNICODE_SPACE}]+$"
    return F.regexp_replace(_col(column), pattern, "")


def _col(column: Column | str) -> Column:
    return F.col(column) if isinstance(column, str) else column
