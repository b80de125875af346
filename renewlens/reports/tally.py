"""Pre-aggregated renewal counts and revenue by band, status and outcome.

Most churn reports are roll-ups of these few hundred rows, so a job that produces many of them
scans the renewals table only once.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens.functions.numbers import REVENUE
from renewlens.operators.aggregates import summarize

DIMENSIONS = ("band", "prospectstatus", "prospectstatus_category", "prospectoutcome")


def aggregate_renewals(
    renewals: DataFrame, group_by: Sequence[Column | str] = DIMENSIONS
) -> DataFrame:
    """Return the number of `customers` and their total `revenue` for each group."""
    return summarize(renewals, group_by, customers=F.count("*"), revenue=F.sum("price"))


def sum_customers(condition: Column | None = None) -> Column:
    """Sum the pre-aggregated customer counts of matching rows, returning 0 if none match."""
    return F.coalesce(F.sum(_conditional_measure("customers", condition)), F.lit(0))


def sum_revenue(condition: Column | None = None) -> Column:
    """Sum the pre-aggregated revenue of matching customers, returning null if none has a price."""
    return F.sum(_conditional_measure("revenue", condition)).cast(REVENUE)


def has_outcome(outcome: str) -> Column:
    """Return a predicate matching rows with the given renewal outcome."""
    return F.col("prospectoutcome") == outcome


def has_status(status: str) -> Column:
    """Return a predicate matching rows with the given recorded status."""
    return F.col("prospectstatus") == status


def in_category(category: str) -> Column:
    """Return a predicate matching rows whose status is in the given churn category."""
    return F.col("prospectstatus_category") == category


def _conditional_measure(measure: str, condition: Column | None) -> Column:
    return F.col(measure) if condition is None else F.when(condition, F.col(measure))
