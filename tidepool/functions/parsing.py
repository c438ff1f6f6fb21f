"""Column expressions that read typed values out of exported text.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation and never drop a row: a value that does not convert becomes
NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The patterns end in \z: a plain $ would also match before a final line break.
# Integer text as exports write it: optional minus sign and ASCII digits,
# optionally followed by a point and only zeros ("12.0").
INTEGER_TEXT = r"^-?[0-9]+(\.0+)?\z"
# Plain integer text, the only form a crawler types as bigint.
STRICT_INTEGER_TEXT = r"^-?[0-9]+\z"
# A decimal number: sign, digits with at most one point, optional exponent.
DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
UNSIGNED_DIGITS = r"^[0-9]+\z"
ISO_DATE_TEXT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def integer_text(c, to_type: str = "bigint") -> Column:
    """Integer text (``-12``, ``12.0``) to ``to_type``; anything else is NULL."""
    c = _col(c)
    return F.when(c.rlike(INTEGER_TEXT), F.substring_index(c, ".", 1).try_cast(to_type))


def unsigned_int(c, to_type: str = "int") -> Column:
    """ASCII digits only (leading zeros allowed) within the range of ``to_type``."""
    c = _col(c)
    return F.when(c.rlike(UNSIGNED_DIGITS), c.try_cast(to_type))


def signed_int(c, to_type: str = "int") -> Column:
    """ASCII digits with an optional minus sign, within the range of ``to_type``."""
    c = _col(c)
    return F.when(c.rlike(STRICT_INTEGER_TEXT), c.try_cast(to_type))


def strip_wrapping_quotes(c) -> Column:
    """Remove one pair of single quotes wrapping the whole value (``'XYZ'``)."""
    return F.regexp_replace(_col(c), r"(?s)^'(.*)'$", "$1")


def parse_timestamp(c, fmt: str = "yyyy-MM-dd HH:mm:ss") -> Column:
    """Timestamp parsed with ``fmt``; NULL for null or unparseable text."""
    return F.try_to_timestamp(_col(c), F.lit(fmt))


def exact_date_timestamp(c) -> Column:
    """Midnight of an exact ``yyyy-MM-dd`` calendar date, else NULL.

    Other layouts, surrounding spaces and impossible dates (2019-02-30) fail.
    """
    c = _col(c)
    return F.when(c.rlike(ISO_DATE_TEXT), F.try_to_timestamp(c, F.lit("yyyy-MM-dd")))


def exact_date(c) -> Column:
    return F.to_date(exact_date_timestamp(c))


def text_type_checks(c) -> tuple[Column, Column]:
    """Per-value flags used by schema inference: (is integer, is number)."""
    c = _col(c)
    is_int = c.rlike(STRICT_INTEGER_TEXT) & c.try_cast("bigint").isNotNull()
    is_num = c.rlike(DECIMAL_TEXT)
    return is_int, is_num
