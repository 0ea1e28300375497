"""Parsing numbers out of text fields.

Two rules exist: the lenient one used when loading training extracts
(blanks and junk silently become 0) and the strict one used on serving
input (blank means 0, junk is a violation).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# White space trimmed around text values: ASCII white space and the no-break space.
WHITESPACE = "[ \\t\\n\\r\\f\\x0B\\x{00A0}]"
# A decimal with optional sign, optional fraction and optional exponent.
DECIMAL_PATTERN = "^[+-]?([0-9]+(\\.[0-9]*)?|\\.[0-9]+)([eE][+-]?[0-9]+)?$"
INFINITY_PATTERN = "^[+-]?(inf|infinity)$"
NAN_PATTERN = "^[+-]?nan$"


def trim_space(col: Column) -> Column:
    """Strip white space (no-break space included) from both ends."""
    return F.regexp_replace(col, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def _infinity(text: Column) -> Column:
    return F.when(F.startswith(text, F.lit("-")), F.lit(float("-inf"))).otherwise(F.lit(float("inf")))


def is_decimal(text: Column) -> Column:
    return text.rlike(DECIMAL_PATTERN)


def lenient_number(col: Column) -> Column:
    """Blank, junk, null and NaN become 0.0; inf and infinity (any case) parse."""
    t = trim_space(col)
    lower = F.lower(t)
    return (
        F.when(is_decimal(t), t.try_cast("double"))
        .when(lower.rlike(INFINITY_PATTERN), _infinity(lower))
        .otherwise(F.lit(0.0))
    )


def lenient_parse_fails(col: Column) -> Column:
    """True where the lenient rule falls back to 0 (null, blank, junk, nan)."""
    t = trim_space(col)
    ok = is_decimal(t) | F.lower(t).rlike(INFINITY_PATTERN)
    return F.coalesce(~ok, F.lit(True))


def strict_number(col: Column) -> Column:
    """Blank is 0.0; a decimal, inf, infinity or nan parses; anything else is null."""
    t = trim_space(col)
    lower = F.lower(t)
    return (
        F.when(t == "", F.lit(0.0))
        .when(is_decimal(t), t.try_cast("double"))
        .when(lower.rlike(INFINITY_PATTERN), _infinity(lower))
        .when(lower.rlike(NAN_PATTERN), F.lit(float("nan")))
    )


def json_number(col: Column) -> Column:
    """Text of a JSON value as a finite number: true is 1, false 0; anything that is no decimal is null."""
    t = trim_space(col)
    value = F.when(t == "true", F.lit(1.0)).when(t == "false", F.lit(0.0)).when(is_decimal(t), t.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def json_whole_number(col: Column) -> Column:
    """Like :func:`json_number`, as a 64-bit integer; a fraction or a value beyond 64 bits is null.

    Digits are read as an integer, not through a double, so long ones stay exact.
    """
    t, value = trim_space(col), json_number(col)
    digits = F.regexp_extract(t, "^([+-]?[0-9]+)([.]0*)?$", 1)
    fraction = t.rlike("^[+-]?[0-9]*[.][0-9]*[1-9][0-9]*$")
    in_range = (value >= -2.0**63) & (value < 2.0**63)
    return F.when(digits != "", digits.try_cast("bigint")).when(
        ~fraction & in_range & (value % 1 == 0), value.try_cast("bigint"))


def wall_clock(value) -> Column:
    """A Python date-time, or None, as a literal without zone, whatever zone the machine is in."""
    return F.lit(None if value is None else value.isoformat(sep=" ")).cast("timestamp_ntz")
