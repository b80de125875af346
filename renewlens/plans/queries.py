"""Run the batch jobs as ad hoc queries: each uses a new scratch directory and returns its output.

Queries that stage a delivery use their own namespace to avoid overwriting the default one.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from renewlens.book import Book
from renewlens.cleaning.renewals import cast_clients_to_int
from renewlens.operators.aggregates import union_with_label, summarize
from renewlens.operators.joins import join_null_safe
from renewlens.plans import clean_layer, merges, reporting, staging
from renewlens.plans.refresh import refresh
from renewlens.session import new_scratch_path
from renewlens.sources import schemas
from renewlens.sources.store import Store

# The column summed to produce each live-customer report's control total.
_CONTROL_COLUMNS = {
    "parent_revenue": "annual_revenue_contributed",
    "tenure_deciles": "avg_tenure",
    "customer_lifetime_value": "total_customer_lifetime_value",
}


def stage_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage `extract_lines` and return one row per loaded record or rejected line."""
    input_path = schemas.EXTRACT_LINES.path_in(data_dir)
    snapshot = staging.stage_delivery(
        spark, input_path, new_scratch_path(spark), "renewlens_trial_stage"
    )
    return staging.staged_lines(snapshot)


def clean_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the price list with trimmed bands and numeric prices."""
    return _clean_table(spark, data_dir, clean_layer.PRICES)


def clean_live(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the live accounts: typed, priced, imputed and deduplicated by customer."""
    return _clean_table(spark, data_dir, clean_layer.LIVE)


def clean_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the renewals: typed, priced, classified and deduplicated by customer."""
    return cast_clients_to_int(_clean_table(spark, data_dir, clean_layer.RENEWALS))


def clean_supplemental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate the company attributes, one row per hiring client."""
    return _clean_table(spark, data_dir, clean_layer.SUPPLEMENTAL)


def build_clean_layer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and validate all four clean tables and return one row of control totals for each."""
    snapshot = clean_layer.build_clean_layer(spark, data_dir, new_scratch_path(spark))
    return clean_layer.describe_layer(Book(spark, data_dir), snapshot)


def live_customer_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the live-customer reports and return the row count and control total of each."""
    clean_dir = _publish_input_tables(
        spark, {schemas.CLEAN_LIVE.name: Book(spark, data_dir).live}
    )
    reports = reporting.publish_live_reports(spark, clean_dir, new_scratch_path(spark))
    totals = {
        name: summarize(
            reports[name],
            [],
            row_count=F.count("*"),
            control_total=F.sum(column).cast("double"),
        )
        for name, column in _CONTROL_COLUMNS.items()
    }
    return union_with_label(totals, "report")


def renewal_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every renewal and churn report and return the row count of each."""
    clean_dir = new_scratch_path(spark)
    clean_layer.build_clean_layer(spark, data_dir, clean_dir)
    reports = reporting.publish_renewal_reports(
        spark, clean_dir, new_scratch_path(spark)
    )
    row_counts = {
        name: summarize(df, [], row_count=F.count("*")) for name, df in reports.items()
    }
    return union_with_label(row_counts, "report")


def refresh_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on `extract_lines` and return the lost revenue per band."""
    input_path = schemas.EXTRACT_LINES.path_in(data_dir)
    reports = refresh(
        spark, input_path, new_scratch_path(spark), "renewlens_trial_refresh"
    )
    return reports["lost_revenue_by_band"]


def churn_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a cube of churn metrics over band, company type, sector and scheme membership."""
    book = Book(spark, data_dir)
    return reporting.publish_churn_cube(
        book.renewals, book.supplemental, new_scratch_path(spark)
    )


def upsert_live_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the live delta and return the merged table with each row's `change_kind`."""
    clean_dir = _publish_input_tables(
        spark, {schemas.CLEAN_LIVE.name: Book(spark, data_dir).live}
    )
    changed_df = merges.merge_live_delivery(spark, data_dir, clean_dir).select(
        "coref", "change_kind"
    )
    merged_df = Store(spark, clean_dir).read(schemas.CLEAN_LIVE)
    return join_null_safe(merged_df, changed_df, ["coref"], "left").fillna(
        {"change_kind": "unchanged"}
    )


def merge_renewal_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the change log and return the stored renewals with their last-changed timestamps."""
    clean_dir = _publish_input_tables(
        spark, {schemas.CLEAN_RENEWALS.name: Book(spark, data_dir).renewals}
    )
    merges.merge_status_changes(spark, data_dir, clean_dir)
    return cast_clients_to_int(
        Store(spark, clean_dir).read(schemas.TRACKED_RENEWALS).drop("change_id")
    )


def _clean_table(
    spark: SparkSession, data_dir: str, step: clean_layer.CleaningStep
) -> DataFrame:
    snapshot = clean_layer.build_clean_layer(
        spark, data_dir, new_scratch_path(spark), [step]
    )
    return snapshot.read(step.target)


def _publish_input_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> str:
    """Publish a job's input tables to a new scratch directory and return its path."""
    scratch_dir = new_scratch_path(spark)
    with Store(spark, scratch_dir).publish() as release:
        for name, df in tables.items():
            release.write(name, df)
    return scratch_dir
