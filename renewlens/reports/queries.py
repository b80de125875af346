"""Entry points that compute each report directly from the staged tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from renewlens import rules
from renewlens.book import Book
from renewlens.reports import journeys, lifetime, outcomes, portfolio, reasons, segments
from renewlens.reports.tally import aggregate_renewals
from renewlens.sources.schemas import RENEWAL_CHANGES
from renewlens.sources.tables import read_table


def outcome_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counts and percentages of won, lost and pending renewals."""
    return outcomes.outcome_summary(_load_renewal_aggregates(spark, data_dir))


def arr_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum annual recurring revenue by renewal outcome."""
    return outcomes.arr_by_outcome(_load_renewal_aggregates(spark, data_dir))


def outcomes_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal, loss and pending rates per price band."""
    return outcomes.outcomes_by_band(_load_renewal_aggregates(spark, data_dir))


def outcomes_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize renewal outcomes for the four pandemic periods of 2020."""
    return outcomes.outcomes_by_period(Book(spark, data_dir).renewals)


def outcomes_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute renewal volume and win rate per calendar month."""
    return outcomes.outcomes_by_month(Book(spark, data_dir).renewals)


def outcomes_by_client_tier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket customers into tiers by hiring client count and summarize outcomes per tier."""
    return outcomes.outcomes_by_client_tier(Book(spark, data_dir).renewals)


def clients_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean, median and 75th percentile of hiring client counts per band."""
    return outcomes.clients_by_band(Book(spark, data_dir).renewals)


def lost_revenue_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return lost customers and revenue per band, largest share of lost revenue first."""
    return reasons.lost_revenue_by_band(_load_renewal_aggregates(spark, data_dir))


def loss_reasons_in_band(
    spark: SparkSession, data_dir: str, band: str = "Band E"
) -> DataFrame:
    """Count lost customers in the given band by loss reason."""
    return reasons.loss_reasons_in_band(_load_renewal_aggregates(spark, data_dir), band)


def lost_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost customers per status and status category."""
    return reasons.lost_by_status(_load_renewal_aggregates(spark, data_dir))


def pending_status_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of pending renewals per status, with category totals."""
    return reasons.pending_status_share(_load_renewal_aggregates(spark, data_dir))


def non_renewal_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers per non-renewal category, with percentages of the lost customer total."""
    return reasons.non_renewal_categories(_load_renewal_aggregates(spark, data_dir))


def unresponsive_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize unresponsive customers and revenue at risk, per band and overall."""
    return reasons.unresponsive_by_band(_load_renewal_aggregates(spark, data_dir))


def price_objections_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and revenue of customers with price or value objections per band."""
    return reasons.price_objections_by_band(_load_renewal_aggregates(spark, data_dir))


def price_objection_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize price and value objections per status and band, with company size."""
    return reasons.price_objection_detail(Book(spark, data_dir).renewals)


def value_objection_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of all losses attributed to poor value for money."""
    return reasons.value_objection_summary(_load_renewal_aggregates(spark, data_dir))


def value_objections_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each band's losses attributed to poor value for money."""
    return reasons.value_objections_by_band(_load_renewal_aggregates(spark, data_dir))


def circumstantial_by_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each band's losses that were outside the business's control."""
    return reasons.circumstantial_by_band(_load_renewal_aggregates(spark, data_dir))


def circumstantial_by_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the customer count and revenue of circumstantial losses per status."""
    return reasons.circumstantial_by_status(_load_renewal_aggregates(spark, data_dir))


def residual_loss_reasons(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank loss reasons by revenue, excluding circumstantial, poor-value and non-responsive."""
    return reasons.residual_loss_reasons(_load_renewal_aggregates(spark, data_dir))


def ssip_outcome_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize renewal outcomes by membership of the SSIP mutual-recognition scheme."""
    return segments.ssip_outcome_share(_load_segment_aggregates(spark, data_dir))


def ssip_renewal_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the renewal rate by membership of the SSIP mutual-recognition scheme."""
    return segments.ssip_renewal_rate(_load_segment_aggregates(spark, data_dir))


def company_band_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each company type's renewals by band and outcome."""
    return segments.company_band_outcomes(_load_segment_aggregates(spark, data_dir))


def company_types_in_band(
    spark: SparkSession, data_dir: str, band: str = "Band A"
) -> DataFrame:
    """Count the profiles of customers due for renewal in the given band by company type."""
    return segments.company_types_in_band(Book(spark, data_dir).profiles, band)


def competitor_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count customers lost to competitors by band, SSIP membership, company type and sector."""
    return segments.competitor_losses(Book(spark, data_dir).profiles)


def loss_rate_by_company_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each company type's loss rate and its share of all losses."""
    return segments.loss_rate_by_company_type(Book(spark, data_dir).profiles)


def loss_rate_by_sector_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss rate per sector and band, sorted by loss count descending."""
    return segments.loss_rate_by_sector_band(Book(spark, data_dir).profiles)


def tenure_by_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and median tenure at renewal per outcome and company type."""
    book = Book(spark, data_dir)
    return segments.tenure_by_outcome(book.renewals, book.supplemental)


def approx_customers_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct customer counts per sector and company type."""
    return segments.approx_customers_by_segment(Book(spark, data_dir).supplemental)


def parent_revenue(
    spark: SparkSession, data_dir: str, fee: int = rules.SUBSIDIARY_FEE
) -> DataFrame:
    """Compute annual revenue from parent companies, including subsidiary fees."""
    return lifetime.parent_revenue(Book(spark, data_dir).live, fee)


def tenure_deciles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the tenure and anchorings of live customers by decile."""
    return lifetime.tenure_deciles(Book(spark, data_dir).live)


def subsidiary_clv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lifetime value of each parent company's direct subsidiaries."""
    return lifetime.subsidiary_clv(Book(spark, data_dir).live)


def customer_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all live customers by lifetime value, including that of their direct subsidiaries."""
    return lifetime.customer_lifetime_value(Book(spark, data_dir).live)


def top_customers_by_clv(spark: SparkSession, data_dir: str, k: int = 100) -> DataFrame:
    """Return the top `k` customers by lifetime value, compared with annual revenue."""
    return lifetime.top_customers_by_clv(Book(spark, data_dir).live, k)


def clv_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer percentile's share of total lifetime value."""
    return lifetime.clv_concentration(Book(spark, data_dir).live)


def approx_clv_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate percentiles of lifetime value per account type."""
    return lifetime.approx_clv_percentiles(Book(spark, data_dir).live)


def ultimate_parent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each customer's ultimate parent at any hierarchy depth and flag cycles."""
    return lifetime.ultimate_parent(Book(spark, data_dir).live)


def group_lifetime_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum annual revenue and lifetime value across each ownership group."""
    return lifetime.group_lifetime_value(Book(spark, data_dir).live)


def band_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each band's share of customers due for renewal with its share of live customers."""
    book = Book(spark, data_dir)
    return portfolio.band_mix(aggregate_renewals(book.renewals), book.live)


def retained_package_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of retained customers per service package."""
    book = Book(spark, data_dir)
    return portfolio.retained_package_mix(book.renewals, book.live)


def clv_by_renewal_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the revenue and lifetime value of live customers by band and renewal outcome."""
    book = Book(spark, data_dir)
    return portfolio.clv_by_renewal_outcome(book.renewals, book.live)


def rebanding_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the band transitions and revenue change from reassigning bands by employee count."""
    book = Book(spark, data_dir)
    return portfolio.rebanding_impact(book.renewals, book.price_list)


def revenue_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new, expansion and contraction annual revenue from the live table's increment."""
    book = Book(spark, data_dir)
    return portfolio.revenue_bridge(book.live, book.live_delta)


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the loss rate and cumulative retention rate for each year of tenure."""
    book = Book(spark, data_dir)
    return journeys.retention_curve(book.renewals, book.supplemental)


def status_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize prospect transitions between status categories and their durations."""
    return journeys.status_transitions(read_table(spark, data_dir, RENEWAL_CHANGES))


def status_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each logged status with its validity interval."""
    return journeys.status_history(read_table(spark, data_dir, RENEWAL_CHANGES))


def pending_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily count and revenue of pending renewals."""
    book = Book(spark, data_dir)
    return journeys.pending_backlog(book.renewals, book.raw(RENEWAL_CHANGES))


def _load_renewal_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_renewals(Book(spark, data_dir).renewals)


def _load_segment_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    book = Book(spark, data_dir)
    return segments.aggregate_segments(book.renewals, book.supplemental)
