"""Data quality rules, measured before and after cleaning and enforced where required."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.operators.aggregates import union_with_label, summarize


class DataQualityError(RuntimeError):
    """Raised when a clean table violates an enforced data quality rule."""


class QualityRule(NamedTuple):
    """A named rule with an aggregate that counts violations, which are fatal if `enforced`."""

    name: str
    violations: Callable[[], Column]
    enforced: bool = False
    compares_rows: bool = False


def _count_duplicate_keys() -> Column:
    # Wrap the key in a struct so that null counts as a distinct value.
    return F.count("*") - F.count_distinct(F.struct("coref"))


def _count_duplicate_entries() -> Column:
    return F.count_if(F.col("prospectstatus") == rules.DUPLICATE_ENTRY)


def _null_counter(column: str) -> Callable[[], Column]:
    return lambda: F.count_if(F.col(column).isNull())


LIVE_QUALITY_RULES = (
    QualityRule(
        "live_repeated_key", _count_duplicate_keys, enforced=True, compares_rows=True
    ),
    QualityRule("live_null_price", _null_counter("price")),
    QualityRule("live_null_tenure", _null_counter("tenure")),
    QualityRule("live_null_renewaldate", _null_counter("renewaldate")),
)
RENEWAL_QUALITY_RULES = (
    QualityRule(
        "renewals_repeated_key",
        _count_duplicate_keys,
        enforced=True,
        compares_rows=True,
    ),
    QualityRule("renewals_duplicate_entry", _count_duplicate_entries, enforced=True),
    QualityRule("renewals_null_price", _null_counter("price")),
    QualityRule("renewals_null_clients", _null_counter("clients")),
)
SUPPLEMENTAL_QUALITY_RULES = (
    QualityRule(
        "supplemental_null_companytype", _null_counter("companytype"), enforced=True
    ),
)


def enforce_rules(clean_df: DataFrame, quality_rules: Sequence[QualityRule]) -> None:
    """Eagerly check the enforced rules in one pass and raise DataQualityError on any violation."""
    counts = {rule.name: rule.violations() for rule in quality_rules if rule.enforced}
    if counts:
        _raise_on_violations(summarize(clean_df, [], **counts).first().asDict())


def write_and_validate(
    write: Callable[[DataFrame], DataFrame],
    clean_df: DataFrame,
    quality_rules: Sequence[QualityRule],
) -> None:
    """Write a table and check its enforced rules. Only cross-row rules need to read it back."""
    row_level_rules = [
        rule for rule in quality_rules if rule.enforced and not rule.compares_rows
    ]
    counts = [rule.violations().alias(rule.name) for rule in row_level_rules]
    obs = Observation()
    stored_df = write(clean_df.observe(obs, *counts) if counts else clean_df)
    _raise_on_violations(obs.get if counts else {})
    enforce_rules(stored_df, [rule for rule in quality_rules if rule.compares_rows])


def rule_violations(
    raw_df: DataFrame, clean_df: DataFrame, quality_rules: Sequence[QualityRule]
) -> DataFrame:
    """Return the violation count for each rule before and after cleaning.

    Evaluating the result fails if `clean_df` violates an enforced rule.
    """
    counts = {rule.name: rule.violations() for rule in quality_rules}
    stages = {
        "before": summarize(raw_df, [], **counts),
        "after": summarize(clean_df, [], **counts),
    }
    violations_df = union_with_label(stages, "stage").unpivot(
        "stage", list(counts), "rule_name", "rows"
    )
    summary_df = summarize(
        violations_df,
        ["rule_name"],
        rows_before=F.max(F.when(F.col("stage") == "before", F.col("rows"))),
        rows_after=F.max(F.when(F.col("stage") == "after", F.col("rows"))),
    )
    is_enforced = F.col("rule_name").isin(
        [rule.name for rule in quality_rules if rule.enforced]
    )
    message = F.format_string(
        "%d clean rows break the goal %s", "rows_after", "rule_name"
    )
    return summary_df.filter(
        F.assert_true(~is_enforced | (F.col("rows_after") == 0), message).isNull()
    )


def _raise_on_violations(violations: dict[str, int]) -> None:
    if failed_rules := {name: count for name, count in violations.items() if count}:
        raise DataQualityError(f"Rows that break a cleaning goal: {failed_rules}")
