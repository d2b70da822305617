"""Column expressions over raw flight text.

All parsing is done with built-in expressions so it stays inside whole-stage code
generation; no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The spellings of a missing value in raw flight files, matched exactly (case-sensitive,
# no trimming).
MISSING_SPELLINGS = ("NA", "")

# A decimal number with optional sign, fraction or exponent, with surrounding white space
# allowed: '12', '-3', '12.0', ' 7 ', '1e3', '.5'. Anything else ('?', '', '0x10', 'NaN',
# '1.5d') is not a number.
NUMBER_PATTERN = r"^\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*$"

# An HHMM clock value: one to four ASCII digits ('5', '45', '930', '0930', '2400').
CLOCK_PATTERN = r"^[0-9]{1,4}$"


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_missing(c: str | Column) -> Column:
    """The value, or null when it is exactly one of the missing spellings."""
    c = _col(c)
    return F.when(~c.isin(*MISSING_SPELLINGS), c)


def _parsed_number(c: Column) -> tuple[Column, Column]:
    """The text cast to double, and whether it is a decimal number.

    The cast runs first and rejects most other text cheaply; the pattern then only checks
    text that already parsed, since the cast also takes 'NaN', '1.5d' and '0x1p3'. Every
    text the pattern accepts parses, so the check equals the pattern alone.
    """
    value = c.try_cast("double")
    return value, value.isNotNull() & c.rlike(NUMBER_PATTERN)


def is_number(c: str | Column) -> Column:
    """True when the text is a decimal number; false for other text; null for null."""
    c = _col(c)
    _value, ok = _parsed_number(c)
    return F.when(c.isNotNull(), ok)


def lenient_number(c: str | Column) -> Column:
    """The text parsed as a double, or null when it is null or not a number."""
    value, ok = _parsed_number(_col(c))
    return F.when(ok, value)


def strict_number(c: str | Column, name: str | None = None) -> Column:
    """The text parsed as a double; null stays null; any other text fails the query."""
    c = _col(c)
    value, ok = _parsed_number(c)
    label = name or "value"
    return (
        F.when(c.isNull(), F.lit(None).cast("double"))
        .when(ok, value)
        .otherwise(
            F.raise_error(F.concat(F.lit(f"not a number in column {label}: '"), c, F.lit("'")))
            .cast("double")
        )
    )


def is_clock(c: str | Column) -> Column:
    """True when the text is an HHMM clock value of one to four ASCII digits.

    Same as CLOCK_PATTERN, checked as a length and a character set instead of a regex.
    """
    c = _col(c)
    return F.length(c).between(1, 4) & (F.translate(c, "0123456789", "") == "")


def clock_hour(c: str | Column) -> Column:
    """Hour of an HHMM value (its number div 100); null unless it is 1-4 digits."""
    c = _col(c)
    return F.when(is_clock(c), (c.cast("int") / 100).cast("int"))


def clock_minute(c: str | Column) -> Column:
    """Minute of an HHMM value (its number mod 100); null unless it is 1-4 digits."""
    c = _col(c)
    return F.when(is_clock(c), c.cast("int") % 100)


def missing_or_nan(c: str | Column) -> Column:
    """True when a numeric value is null or NaN."""
    c = _col(c)
    return c.isNull() | F.isnan(c)
