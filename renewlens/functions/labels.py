"""Build CASE expressions from business rule mappings."""

from collections.abc import Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

Ranges = Mapping[str, tuple[Any, Any]]


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Return the result of the first matching (condition, result) pair, or `default`."""
    case_expr = None
    for condition, result in cases:
        case_expr = (
            F.when(condition, result)
            if case_expr is None
            else case_expr.when(condition, result)
        )
    return F.lit(default) if case_expr is None else case_expr.otherwise(default)


def recode(value: Column, replacements: Mapping[str, str]) -> Column:
    """Replace values that exactly match a key in `replacements`, leaving others unchanged."""
    return first_match(
        ((value == old, new) for old, new in replacements.items()), value
    )


def categorize(
    value: Column, categories: Mapping[str, Sequence[str]], default: str | None
) -> Column:
    """Map a value to its category, using `default` for unmapped values and nulls."""
    return first_match(
        ((value.isin(*members), name) for name, members in categories.items()), default
    )


def bucketize(value: Column, ranges: Ranges, default: str | None = None) -> Column:
    """Return the label of the first matching inclusive (low, high) range, or `default`."""
    return first_match(
        ((_within(value, *bounds), name) for name, bounds in ranges.items()), default
    )


def priority_rank(value: Column, priority_order: Sequence[str]) -> Column:
    """Rank values from 1 to n by `priority_order`. Unlisted values and nulls rank n + 1."""
    ranks = (
        (value == label, rank) for rank, label in enumerate(priority_order, start=1)
    )
    return first_match(ranks, len(priority_order) + 1)


def _within(value: Column, low: Any, high: Any) -> Column:
    if low is None:
        return value <= high
    return value >= low if high is None else value.between(low, high)
