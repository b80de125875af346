"""Derive a renewal's churn category and outcome from its recorded status."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.labels import categorize


def drop_duplicate_entries(df: DataFrame) -> DataFrame:
    """Drop rows that staff flagged as duplicate entries. Rows with a null status are kept."""
    return df.filter(~F.col("prospectstatus").eqNullSafe(rules.DUPLICATE_ENTRY))


def categorize_status(
    df: DataFrame,
    categories: Mapping[str, Sequence[str]] = rules.STATUS_CATEGORIES,
    default: str = rules.RENEWED,
) -> DataFrame:
    """Add `prospectstatus_category` based on the recorded status.

    Unknown and null statuses map to `default`, even if the outcome is lost.
    """
    category = categorize(F.col("prospectstatus"), categories, default)
    return df.withColumn("prospectstatus_category", category)


def mark_pending(
    df: DataFrame, statuses: Sequence[str] = rules.PENDING_STATUSES
) -> DataFrame:
    """Set the outcome of undecided customers to pending; the source records them as lost."""
    is_pending = F.col("prospectstatus").isin(*statuses)
    outcome = F.when(is_pending, rules.PENDING).otherwise(F.col("prospectoutcome"))
    return df.withColumn("prospectoutcome", outcome)


def apply_status_rules(df: DataFrame) -> DataFrame:
    """Add the status category and mark undecided outcomes as pending."""
    return mark_pending(categorize_status(df))
