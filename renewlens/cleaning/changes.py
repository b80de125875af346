"""Process the status change log, which may contain late, out-of-order or duplicate events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.cleaning.statuses import apply_status_rules, drop_duplicate_entries

_CHANGE_FIELDS = ("changed_at", "change_id", "prospectstatus", "prospectoutcome")


def filter_valid_changes(changes: DataFrame) -> DataFrame:
    """Keep changes that have a customer key and timestamp and aren't flagged as duplicates."""
    has_required_fields = F.col("coref").isNotNull() & F.col("changed_at").isNotNull()
    return drop_duplicate_entries(changes.filter(has_required_fields))


def get_latest_changes(changes: DataFrame) -> DataFrame:
    """Return each customer's latest valid change, breaking ties by highest id (batch or stream)."""
    latest = F.max(F.struct(*_CHANGE_FIELDS)).alias("_latest")
    return (
        filter_valid_changes(changes)
        .groupBy("coref")
        .agg(latest)
        .select("coref", "_latest.*")
    )


def get_updated_renewals(renewals: DataFrame, latest_changes: DataFrame) -> DataFrame:
    """Return the renewals with a newer change in `latest_changes` than the last one applied.

    Each row has the change applied and includes `previous_outcome` and `previous_category`.
    Comparing against the last applied change makes replaying the log idempotent and allows
    batches to be applied in any order.
    """
    incoming_changes = latest_changes.select(
        "coref", F.struct(*_CHANGE_FIELDS).alias("_new")
    )
    is_newer = F.col("changed_at").isNull() | (
        F.struct("_new.changed_at", "_new.change_id")
        > F.struct("changed_at", "change_id")
    )
    updated_renewals = (
        renewals.join(incoming_changes, "coref")
        .filter(is_newer)
        .withColumns(
            {
                "previous_outcome": F.col("prospectoutcome"),
                "previous_category": F.col("prospectstatus_category"),
                **{field: F.col(f"_new.{field}") for field in _CHANGE_FIELDS},
            }
        )
    )
    return apply_status_rules(updated_renewals.drop("_new"))
