"""Strict text-to-value rules shared by the JSON, CSV and landed-file readers.

All of them are built-in expressions, so they stay inside whole-stage code generation and
never raise under ANSI mode: text that does not fit gives null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optionally signed run of decimal digits, nothing else.
_INT_PATTERN = r"^[+-]?[0-9]+\z"
# The same, with or without a point and zeros behind it.
_WHOLE_PATTERN = r"^([+-]?[0-9]+)(?:\.0+)?\z"
# An optionally signed decimal number in plain notation.
_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)\z"

# The same, or with an exponent, as doubles from 10 million up are written.
_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]{1,3})?\z"


# White-space characters removed around numbers: space, tab, line feed, vertical tab,
# form feed and carriage return.
_WHITE_SPACE = " \t\n\x0b\f\r"


def strip_ws(c: Column) -> Column:
    """Remove surrounding white space (spaces, tabs, line breaks)."""
    return F.btrim(c, F.lit(_WHITE_SPACE))


def strict_int(c: Column) -> Column:
    """A signed digit run that fits 32 bits, after trimming white space; else null ('5411.0' is null)."""
    s = strip_ws(c)
    return F.when(s.rlike(_INT_PATTERN), s.try_cast("int"))


def whole_number(c: Column) -> Column:
    """Like ``strict_int``, but also with a point and zeros behind ('5411.0' is 5411)."""
    s = strip_ws(c)
    return F.when(s.rlike(_WHOLE_PATTERN), F.regexp_extract(s, _WHOLE_PATTERN, 1).try_cast("int"))


def strict_double(c: Column) -> Column:
    """A plain decimal number as a double, after trimming white space; else null."""
    s = strip_ws(c)
    return F.when(s.rlike(_DECIMAL_PATTERN), s.try_cast("double"))


def number(c: Column) -> Column:
    """A decimal number, with or without exponent, as a double, after trimming white space; else null."""
    s = strip_ws(c)
    return F.when(s.rlike(_NUMBER_PATTERN), s.try_cast("double"))


def strict_decimal(c: Column, precision: int, scale: int) -> Column:
    """A plain decimal number with at most ``scale`` fraction digits that fits; else null."""
    s = strip_ws(c)
    pattern = rf"^[+-]?([0-9]+(\.[0-9]{{0,{scale}}})?|\.[0-9]{{1,{scale}}})\z"
    return F.when(s.rlike(pattern), s.try_cast(f"decimal({precision},{scale})"))


def rounded_decimal(c: Column, precision: int, scale: int) -> Column:
    """A decimal number, with or without exponent, rounded half away from zero to ``scale`` places; else null."""
    s = strip_ws(c)
    # 18 places hold every digit that a double of 1 or more is printed with, so rounding happens once.
    wide = F.when(s.rlike(_NUMBER_PATTERN), s.try_cast("decimal(38,18)"))
    return F.round(wide, scale).try_cast(f"decimal({precision},{scale})")
