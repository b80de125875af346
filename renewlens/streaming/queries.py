"""One-off queries that run a stream on available data in a scratch folder and return its table."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from renewlens.cleaning.renewals import cast_clients_to_int
from renewlens.session import new_scratch_path
from renewlens.sources.schemas import CLEAN_RENEWALS, EXTRACT_LINES, Table
from renewlens.sources.store import Store
from renewlens.streaming import changes, customers, staging
from renewlens.streaming.sink import await_all


def stream_stage_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream `extract_lines` into the staging tables and return per-file load statistics."""
    scratch_dir = new_scratch_path(spark)
    await_all(
        staging.start_staging(spark, EXTRACT_LINES.path_in(data_dir), scratch_dir)
    )
    return Store(spark, scratch_dir).read(staging.FILE_LOADS)


def stream_clean_renewals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the clean renewals table from a stream of raw renewal rows."""
    renewals = _run_stream_and_read(
        spark, data_dir, customers.start_clean_renewals, CLEAN_RENEWALS
    )
    return cast_clients_to_int(renewals)


def stream_client_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's hiring client count and tier from a stream of supplemental rows."""
    return _run_stream_and_read(
        spark, data_dir, customers.start_client_counts, customers.CLIENT_COUNTS
    )


def stream_renewal_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each prospect's current status from the change log stream."""
    return _run_stream_and_read(
        spark, data_dir, changes.start_current_statuses, changes.CURRENT_STATUSES
    )


def stream_daily_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count won, lost, pending and late status changes per day from the change log stream."""
    return _run_stream_and_read(
        spark, data_dir, changes.start_daily_outcomes, changes.DAILY_OUTCOMES
    )


def stream_revenue_at_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute won, lost, pending and at-risk revenue per band from the change log stream."""
    return _run_stream_and_read(
        spark, data_dir, changes.start_revenue_at_risk, changes.REVENUE_AT_RISK
    )


def _run_stream_and_read(
    spark: SparkSession,
    data_dir: str,
    start: Callable[[SparkSession, str, str], StreamingQuery],
    table: Table | str,
) -> DataFrame:
    scratch_dir = new_scratch_path(spark)
    await_all(start(spark, data_dir, scratch_dir))
    return Store(spark, scratch_dir).read(table)
