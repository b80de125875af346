"""Compute the reports from a single snapshot of the clean tables and publish them together."""

from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from renewlens.cleaning.supplemental import PROFILES_VIEW, renewal_profiles
from renewlens.reports import lifetime, outcomes, portfolio, reasons, segments
from renewlens.reports.tally import aggregate_renewals
from renewlens.session import run_concurrently
from renewlens.sources.schemas import CLEAN_LIVE, CLEAN_RENEWALS, CLEAN_SUPPLEMENTAL
from renewlens.sources.store import Release, Store

Report = Callable[..., DataFrame]

LIVE_REPORTS = (
    lifetime.parent_revenue,
    lifetime.tenure_deciles,
    lifetime.customer_lifetime_value,
)


def publish_all_reports(
    spark: SparkSession, clean_dir: str, warehouse_dir: str
) -> dict[str, DataFrame]:
    """Publish the `live_reports` and `renewal_reports` stores and return the reports by name."""
    live_reports, renewal_reports = run_concurrently(
        spark,
        [
            partial(
                publish_live_reports, spark, clean_dir, f"{warehouse_dir}/live_reports"
            ),
            partial(
                publish_renewal_reports,
                spark,
                clean_dir,
                f"{warehouse_dir}/renewal_reports",
            ),
        ],
    )
    return {**live_reports, **renewal_reports}


def publish_live_reports(
    spark: SparkSession, clean_dir: str, report_dir: str
) -> dict[str, DataFrame]:
    """Replace the live-customer reports in `report_dir` and return the stored tables by name."""
    live_df = Store(spark, clean_dir).read(CLEAN_LIVE)
    with Store(spark, report_dir).publish() as release:
        return _write_reports(release, {report: [live_df] for report in LIVE_REPORTS})


def publish_renewal_reports(
    spark: SparkSession, clean_dir: str, report_dir: str
) -> dict[str, DataFrame]:
    """Replace the renewal and churn reports in `report_dir` and return the stored tables by name.

    The profiles and two small aggregate tables are written first and feed most of the reports, so
    the supplemental table, by far the largest, is scanned only once.
    """
    snapshot = Store(spark, clean_dir).snapshot()
    live_df = snapshot.read(CLEAN_LIVE)
    renewals_df = snapshot.read(CLEAN_RENEWALS)
    supplemental_df = snapshot.read(CLEAN_SUPPLEMENTAL)
    with Store(spark, report_dir).publish() as release:
        profiles_df, renewal_agg_df = run_concurrently(
            spark,
            [
                lambda: release.write(
                    PROFILES_VIEW, renewal_profiles(renewals_df, supplemental_df)
                ),
                lambda: release.write("renewal_tally", aggregate_renewals(renewals_df)),
            ],
        )
        # The profiles contain every distinct supplemental row for each customer with a renewal.
        segment_agg_df = release.write(
            "segment_tally", segments.aggregate_segments(renewals_df, profiles_df)
        )
        reports = _write_reports(
            release,
            {
                segments.tenure_by_outcome: [renewals_df, profiles_df],
                portfolio.retained_package_mix: [renewals_df, live_df],
                portfolio.band_mix: [renewal_agg_df, live_df],
                outcomes.outcomes_by_period: [renewals_df],
                outcomes.outcomes_by_month: [renewals_df],
                outcomes.outcomes_by_client_tier: [renewals_df],
                outcomes.clients_by_band: [renewals_df],
                reasons.price_objection_detail: [renewals_df],
                segments.company_types_in_band: [profiles_df],
                segments.competitor_losses: [profiles_df],
                segments.loss_rate_by_company_type: [profiles_df],
                segments.loss_rate_by_sector_band: [profiles_df],
                segments.ssip_outcome_share: [segment_agg_df],
                segments.ssip_renewal_rate: [segment_agg_df],
                segments.company_band_outcomes: [segment_agg_df],
                outcomes.outcome_summary: [renewal_agg_df],
                outcomes.arr_by_outcome: [renewal_agg_df],
                outcomes.outcomes_by_band: [renewal_agg_df],
                reasons.lost_revenue_by_band: [renewal_agg_df],
                reasons.loss_reasons_in_band: [renewal_agg_df],
                reasons.lost_by_status: [renewal_agg_df],
                reasons.pending_status_share: [renewal_agg_df],
                reasons.non_renewal_categories: [renewal_agg_df],
                reasons.unresponsive_by_band: [renewal_agg_df],
                reasons.price_objections_by_band: [renewal_agg_df],
                reasons.value_objection_summary: [renewal_agg_df],
                reasons.value_objections_by_band: [renewal_agg_df],
                reasons.circumstantial_by_band: [renewal_agg_df],
                reasons.circumstantial_by_status: [renewal_agg_df],
                reasons.residual_loss_reasons: [renewal_agg_df],
            },
        )
    profiles_df.createOrReplaceTempView(PROFILES_VIEW)
    return reports


def publish_churn_cube(
    renewals_df: DataFrame, supplemental_df: DataFrame, cube_dir: str
) -> DataFrame:
    """Replace the dashboard table `churn_cube` in `cube_dir` and return the stored table."""
    with Store(renewals_df.sparkSession, cube_dir).publish() as release:
        return release.write(
            "churn_cube", segments.churn_cube(renewals_df, supplemental_df)
        )


def _write_reports(
    release: Release, inputs: Mapping[Report, list[DataFrame]]
) -> dict[str, DataFrame]:
    """Write each report to a table named after its function."""

    def write(report: Report) -> tuple[str, DataFrame]:
        return report.__name__, release.write(report.__name__, report(*inputs[report]))

    return dict(
        run_concurrently(release.spark, [partial(write, report) for report in inputs])
    )
