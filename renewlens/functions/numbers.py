"""Exact ratios and currency formatting."""

from pyspark.sql import Column
from pyspark.sql import functions as F

REVENUE = "decimal(20,2)"
LIFETIME_VALUE = "decimal(30,2)"

_OPERAND_TYPE = "decimal(30,2)"


def rounded_ratio(
    part: Column | str, whole: Column | str, places: int, times: int = 1
) -> Column:
    """Return `times * part / whole` rounded half away from zero; null if `whole` is null or zero.

    Doubles can round ties incorrectly (23/160 would be 14.37%), and decimal division would round
    twice. Truncating to `places + 1` digits first ensures a single, exact rounding.
    """
    scale_factor = 10 ** (places + 1)
    scaled = _to_column(part).cast(_OPERAND_TYPE) * (times * scale_factor)
    divisor = _to_column(whole).cast(_OPERAND_TYPE)
    truncated = F.try_divide(scaled - F.try_mod(scaled, divisor), divisor)
    return F.round(truncated, -1).cast("double") / scale_factor


def percent(part: Column | str, whole: Column | str) -> Column:
    """Return `part` as a percentage of `whole`, rounded to two decimal places."""
    return rounded_ratio(part, whole, places=2, times=100)


def format_money(amount: Column | str) -> Column:
    """Format as whole pounds with thousands separators ('1,235'), rounding half away from zero."""
    return F.format_number(F.round(amount, 0), 0)


def _to_column(value: Column | str) -> Column:
    return F.col(value) if isinstance(value, str) else value
