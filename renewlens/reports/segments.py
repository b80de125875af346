"""Churn reports by company type, industry sector, SSIP membership and tenure.

A customer with conflicting supplemental rows is counted once per distinct combination of
attributes. The attributes used vary by report; see each function's docstring.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.supplemental import with_attributes
from renewlens.functions.dates import completed_years
from renewlens.functions.numbers import percent
from renewlens.operators.aggregates import summarize, summarize_with_totals
from renewlens.operators.dedup import find_duplicate_keys
from renewlens.operators.distribution import histogram, mean, quantile
from renewlens.operators.skew import join_many_to_one
from renewlens.reports.tally import (
    sum_customers,
    has_outcome,
    has_status,
    sum_revenue,
    aggregate_renewals,
)
from renewlens.session import materialize

COMPANY_ATTRIBUTES = ("companytype", "industrysector", "ssipmember")

# Maximum relative standard deviation for approx_count_distinct.
_APPROX_DISTINCT_RSD = 0.01


def aggregate_segments(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Aggregate renewals by SSIP membership, company type, band and outcome.

    A customer is counted once per distinct combination of `COMPANY_ATTRIBUTES`, so multiple
    sectors increase the count but multiple registration dates do not.
    """
    enriched = with_attributes(renewals, supplemental, COMPANY_ATTRIBUTES)
    return aggregate_renewals(
        enriched, ["ssipmember", "companytype", "band", "prospectoutcome"]
    )


def ssip_outcome_share(segment_tally: DataFrame) -> DataFrame:
    """Summarize renewal outcomes by membership of the SSIP mutual-recognition scheme."""
    group_cols = ["ssipmember", "prospectoutcome"]
    membership_total = F.sum("total").over(Window.partitionBy("ssipmember"))
    return (
        summarize(segment_tally, group_cols, total=sum_customers())
        .withColumn("pct_total", percent("total", membership_total))
        .orderBy(*map(F.asc_nulls_last, group_cols))
    )


def ssip_renewal_rate(segment_tally: DataFrame, by_outcome: bool = False) -> DataFrame:
    """Compute the renewal rate by SSIP membership, and by outcome if `by_outcome` is set.

    The rate is null for groups with no won renewals.
    """
    won_count = F.nullifzero(sum_customers(has_outcome(rules.WON)))
    return summarize(
        segment_tally,
        ["ssipmember", "prospectoutcome"] if by_outcome else ["ssipmember"],
        total_y_or_n=sum_customers(),
        renewal_rate=percent(won_count, sum_customers()),
    )


def company_band_outcomes(segment_tally: DataFrame) -> DataFrame:
    """Break down each company type's renewals by band and outcome."""
    group_cols = ["companytype", "band", "prospectoutcome"]
    share = percent("total", "total_company_type").alias("pct_of_total")
    return (
        summarize(segment_tally, group_cols, total=sum_customers())
        .withColumn(
            "total_company_type", F.sum("total").over(Window.partitionBy("companytype"))
        )
        .select(*group_cols, "total", share, "total_company_type")
        .orderBy(
            F.asc_nulls_last("companytype"),
            F.asc_nulls_last("band"),
            F.desc("pct_of_total"),
        )
    )


def company_types_in_band(profiles: DataFrame, band: str = "Band A") -> DataFrame:
    """Count profiles in the given band by company type."""
    return summarize(
        profiles.filter(F.col("band") == band), ["companytype"], total=F.count("*")
    )


def competitor_losses(profiles: DataFrame) -> DataFrame:
    """Count profiles lost to competitors by band and by each company attribute."""
    dimensions = ["band", *COMPANY_ATTRIBUTES]
    lost_profiles = profiles.filter(has_status(rules.COMPETITOR_ACCREDITATION))
    segment_totals = summarize_with_totals(
        lost_profiles.unpivot([], dimensions, "dimension", "segment"),
        ["dimension", "segment"],
        total=F.count("*"),
    )
    # Scale the numerator because the overall total counts each profile once per dimension.
    share = percent(F.col("total") * len(dimensions), "overall.total")
    return segment_totals.select(
        "dimension", "segment", "total", share.alias("pct_total")
    )


def loss_rate_by_company_type(profiles: DataFrame) -> DataFrame:
    """Compute each company type's profile loss rate and its share of all lost profiles."""
    company_type_totals = summarize_with_totals(
        profiles,
        ["companytype"],
        total_company_type=F.count("*"),
        total_lost=F.count_if(has_outcome(rules.LOST)),
    )
    shares = {
        "pct_total": percent("total_lost", "total_company_type"),
        "pct_total_lost": percent("total_lost", "overall.total_lost"),
    }
    return company_type_totals.withColumns(shares).drop("overall")


def loss_rate_by_sector_band(profiles: DataFrame) -> DataFrame:
    """Compute the loss rate per sector and band, sorted by loss count descending.

    `total_company_type` holds the profile count for each sector and band.
    """
    sector_band_totals = summarize(
        profiles,
        ["industrysector", "band"],
        total_company_type=F.count("*"),
        total_lost=F.count_if(has_outcome(rules.LOST)),
    )
    loss_rate = percent("total_lost", "total_company_type")
    return sector_band_totals.withColumn("pct_total", loss_rate).orderBy(
        F.desc("total_lost")
    )


def tenure_by_outcome(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Compute mean and median tenure at renewal per outcome and company type.

    Tenure is derived as completed years from registration to renewal because lost customers have
    no live account to read it from. A customer is counted once per distinct combination of
    registration date, company type and sector.
    """
    group_cols = ["prospectoutcome", "companytype"]
    attributes = ["registrationdate", "companytype", "industrysector"]
    tenure = completed_years(F.col("registrationdate"), F.col("renewaldate"))
    tenures = with_attributes(renewals, supplemental, attributes).withColumn(
        "tenure", tenure
    )
    return summarize(
        histogram(tenures, group_cols, "tenure"),
        group_cols,
        total=F.sum("frequency"),
        avg_tenure=mean(places=2),
        median_tenure=quantile(0.5),
    ).orderBy(F.desc_nulls_first("avg_tenure"))


def churn_cube(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Compute churn metrics for every grouping set of band, company type, sector and membership.

    `rolled_up` is a bitmask of the dimensions aggregated over: band (8), company type (4), sector
    (2) and membership (1). A customer is counted once per cell even if several of its profiles
    match, so detail rows may not sum to their subtotals.
    """
    fact_cols = ["band", "prospectoutcome", "price", *COMPANY_ATTRIBUTES]
    profiles = materialize(
        with_attributes(renewals, supplemental, COMPANY_ATTRIBUTES).select(
            "coref", *fact_cols
        )
    )
    # Only customers with multiple profiles can be double-counted. Null out the key for all others
    # so they are pre-aggregated before rows are expanded into grouping sets.
    flagged = join_many_to_one(
        profiles, find_duplicate_keys(profiles, ["coref"]), "coref", "left"
    )
    dedup_key = F.when(F.col("row_count").isNotNull(), F.col("coref")).alias("key")
    pre_aggregated = summarize(
        flagged, [dedup_key, *fact_cols], profiles=F.count("*"), rolled_up=F.lit(0)
    )
    distinct_customer_count = F.when(
        F.col("key").isNull(), F.sum("profiles")
    ).otherwise(1)
    cells = summarize(
        _expand_grouping_sets(pre_aggregated, dict(zip(COMPANY_ATTRIBUTES, (4, 2, 1)))),
        ["key", "rolled_up", *fact_cols],
        customers=distinct_customer_count,
        revenue=distinct_customer_count * F.col("price"),
    )
    # Each customer has a single band, so bands can be rolled up after deduplication.
    return summarize(
        _expand_grouping_sets(cells, {"band": 8}),
        ["rolled_up", "band", *COMPANY_ATTRIBUTES],
        customers=sum_customers(),
        won=sum_customers(has_outcome(rules.WON)),
        lost=sum_customers(has_outcome(rules.LOST)),
        pending=sum_customers(has_outcome(rules.PENDING)),
        lost_revenue=sum_revenue(has_outcome(rules.LOST)),
    )


def approx_customers_by_segment(supplemental: DataFrame) -> DataFrame:
    """Count client rows and approximate distinct customers per sector and company type.

    Only fixed-size HyperLogLog sketches are shuffled, not customer keys. Their buffers are
    fixed-width, so Spark can use hash aggregation regardless of the number of groups.
    """
    return summarize(
        supplemental,
        ["industrysector", "companytype"],
        client_rows=F.count("*"),
        customers=F.approx_count_distinct("coref", _APPROX_DISTINCT_RSD),
    )


def _expand_grouping_sets(df: DataFrame, grouping_bits: dict[str, int]) -> DataFrame:
    """Replicate each row for every grouping set of the columns in `grouping_bits`.

    Columns excluded from a grouping set are set to null and their bits are added to `rolled_up`.
    """
    for column, bit in grouping_bits.items():
        df = df.withColumn("_bit", F.explode(F.lit([0, bit]))).withColumns(
            {
                column: F.when(F.col("_bit") == 0, F.col(column)),
                "rolled_up": F.col("rolled_up") + F.col("_bit"),
            }
        )
    return df.drop("_bit")
