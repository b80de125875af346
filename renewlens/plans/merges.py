"""Incrementally update the stored clean tables.

Each merge is idempotent: it writes only changed rows, so a rerun writes none.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.book import Book
from renewlens.cleaning.changes import (
    get_latest_changes,
    get_updated_renewals,
    filter_valid_changes,
)
from renewlens.cleaning.live import get_changed_accounts
from renewlens.cleaning.repairs import DEFAULT_REPAIRS, Repairs
from renewlens.operators.dedup import dedup_by_order
from renewlens.operators.skew import join_many_to_one
from renewlens.quality.goals import LIVE_QUALITY_RULES, enforce_rules
from renewlens.session import materialize, run_concurrently
from renewlens.sources.schemas import (
    CLEAN_LIVE,
    RAW_LIVE_DELTA,
    RENEWAL_CHANGES,
    TRACKED_RENEWALS,
    UNKNOWN_CUSTOMER_CHANGES,
)
from renewlens.sources.store import Store
from renewlens.sources.tables import validate_columns


def merge_live_delivery(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str,
    repairs: Repairs = DEFAULT_REPAIRS,
) -> DataFrame:
    """Clean `raw_live_delta` and upsert it into the clean live table. Nothing is deleted.

    Prices are looked up from `raw_prices` in `data_dir`. Returns the inserted and updated rows
    with their `change_kind`.
    """
    validate_columns(spark, data_dir, RAW_LIVE_DELTA)
    delta_df = Book(spark, data_dir, repairs).live_delta
    with Store(spark, clean_dir).publish() as release:
        changed_df = release.upsert(
            CLEAN_LIVE, get_changed_accounts(release.read(CLEAN_LIVE), delta_df)
        )
        enforce_rules(release.read(CLEAN_LIVE), LIVE_QUALITY_RULES)
    return changed_df


def merge_status_changes(
    spark: SparkSession,
    data_dir: str,
    clean_dir: str,
    repairs: Repairs = DEFAULT_REPAIRS,
) -> DataFrame:
    """Apply each customer's latest change in `renewal_changes` to the clean renewals table.

    Valid changes for customers missing from that table are added to `unknown_customer_changes`,
    deduplicated by `change_id`. Returns the updated renewals.
    """
    changes_df = Book(spark, data_dir, repairs).raw(RENEWAL_CHANGES)
    latest_df = materialize(get_latest_changes(changes_df))

    def apply_changes() -> DataFrame:
        return release.upsert(
            TRACKED_RENEWALS, get_updated_renewals(renewals_df, latest_df)
        )

    def write_unknown_customer_changes() -> None:
        unmatched_df = latest_df.join(renewals_df, "coref", "left_anti")
        unknown_df = join_many_to_one(
            filter_valid_changes(changes_df), unmatched_df, "coref", "left_semi"
        )
        unknown_df = dedup_by_order(unknown_df, ["change_id"], [F.col("logged_at")])
        if release.has(UNKNOWN_CUSTOMER_CHANGES):
            unknown_df = unknown_df.join(
                release.read(UNKNOWN_CUSTOMER_CHANGES), "change_id", "left_anti"
            )
        release.upsert(UNKNOWN_CUSTOMER_CHANGES, unknown_df.select(changes_df.columns))

    with Store(spark, clean_dir).publish() as release:
        renewals_df = release.read_matching(TRACKED_RENEWALS, latest_df)
        updated_df, _ = run_concurrently(
            spark, [apply_changes, write_unknown_customer_changes]
        )
    return updated_df
