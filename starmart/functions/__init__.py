"""Column expressions built from Spark SQL built-ins.

Everything here returns a ``Column`` and stays inside whole-stage code
generation; the only Python-evaluated helper is the Unicode folding in
``text.city_key`` which Spark has no built-in for.
"""

from starmart.functions.dates import (as_date, days_between, month_start, hour_start, hours_between,
                                      fractional_days_between)
from starmart.functions.numbers import as_double, as_money, is_plain_decimal, money_to_double
from starmart.functions.text import normalise_status, city_key

__all__ = [
    "as_date", "days_between", "month_start", "hour_start", "hours_between", "fractional_days_between",
    "as_double", "as_money", "is_plain_decimal", "money_to_double",
    "normalise_status", "city_key",
]
