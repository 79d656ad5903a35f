"""Numeric expressions for amounts stored as decimal text.

Prices and freights arrive as text such as ``89.90``, ``89.9`` or ``90``.  They
are read as doubles for the facts, and as ``DECIMAL(18, 2)`` wherever they are
summed, so that totals are exact to the cent and do not depend on the order in
which partitions are combined.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scale used for exact money sums: two decimal places, up to 16 integer digits.
MONEY_TYPE = "decimal(18,2)"

# A plain decimal number: optional sign, digits, optional fraction.
PLAIN_DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _strict(c: Column, parsed: Column, what: str) -> Column:
    # Fail the job on a value that is present but does not parse, whatever the
    # session's ANSI setting; raise_error is a built-in and stays in codegen.
    bad = c.isNotNull() & parsed.isNull()
    return F.when(bad, F.raise_error(F.concat(F.lit(f"not {what}: "), c.cast("string")))).otherwise(parsed)


def as_type(c: Column | str, kind: str, strict: bool = True, what: str | None = None) -> Column:
    """Cast to the type ``kind``.  Malformed text fails the job (``strict``) or becomes NULL."""
    c = _col(c)
    parsed = c.try_cast(kind)
    return _strict(c, parsed, what or f"a value of type {kind}") if strict else parsed


def as_double(c: Column | str, strict: bool = True) -> Column:
    """Cast to double.  Malformed text fails the job (``strict``) or becomes NULL."""
    return as_type(c, "double", strict, "a number")


def as_money(c: Column | str, strict: bool = True) -> Column:
    """Decimal text to ``DECIMAL(18, 2)`` for exact sums; malformed text fails (``strict``) or is NULL."""
    return as_type(c, MONEY_TYPE, strict, "an amount")


def money_to_double(c: Column | str) -> Column:
    """An exact decimal total reported as double."""
    return _col(c).cast("double")


def strip_blanks(c: Column | str) -> Column:
    """Text without surrounding white space of any kind (spaces, tabs, line breaks)."""
    return F.regexp_replace(_col(c), r"^\s+|\s+$", "")


def is_plain_decimal(c: Column | str) -> Column:
    """True when the text, trimmed of surrounding white space, is a plain decimal number."""
    return F.coalesce(strip_blanks(c).rlike(PLAIN_DECIMAL_PATTERN), F.lit(False))
