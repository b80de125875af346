"""Reports comparing the live customer base with renewals, the price list and incremental loads."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.bands import band_from_employees
from renewlens.functions.labels import Ranges
from renewlens.functions.numbers import REVENUE, percent
from renewlens.operators.aggregates import (
    union_with_label,
    summarize,
    summarize_with_totals,
)
from renewlens.operators.joins import join_null_safe
from renewlens.operators.lookup import Lookup
from renewlens.reports.lifetime import total_lifetime_value
from renewlens.reports.tally import sum_customers, has_outcome


def band_mix(tally: DataFrame, live: DataFrame) -> DataFrame:
    """Compare each band's share of customers due for renewal with its share of live customers."""
    sources = {
        "renewals": tally.select("band", "customers"),
        "live": live.select("band", F.lit(1).alias("customers")),
    }
    band_totals = summarize_with_totals(
        union_with_label(sources, "source"),
        ["band"],
        total=sum_customers(F.col("source") == "renewals"),
        clc_total=sum_customers(F.col("source") == "live"),
    )
    return band_totals.select(
        "band",
        "total",
        percent("total", "overall.total").alias("pct_of_total"),
        "clc_total",
        percent("clc_total", "overall.clc_total").alias("clc_pct_of_total"),
    ).orderBy(F.desc("total"))


def retained_package_mix(renewals: DataFrame, live: DataFrame) -> DataFrame:
    """Return the count and percentage of retained customers per package.

    The denominator is all won renewals, including those with no matching live account.
    """
    won_renewals = renewals.filter(has_outcome(rules.WON)).select("coref")
    accounts = live.select("coref", "package", F.lit(True).alias("is_live"))
    package_totals = summarize_with_totals(
        won_renewals.join(accounts, "coref", "left"),
        ["package"],
        won=F.count("*"),
        total=F.count("is_live"),
    )
    share = percent("total", "overall.won").alias("pct_total")
    return package_totals.filter(F.col("total") > 0).select("package", "total", share)


def clv_by_renewal_outcome(renewals: DataFrame, live: DataFrame) -> DataFrame:
    """Sum revenue and lifetime value by band and outcome, including accounts not due to renew."""
    due_renewals = renewals.select(
        "coref", "prospectoutcome", F.lit(True).alias("_due")
    )
    return summarize(
        live.join(due_renewals, "coref", "left"),
        ["band", F.col("_due").isNotNull().alias("is_due"), "prospectoutcome"],
        customers=F.count("*"),
        annual_revenue=F.sum("price"),
        lifetime_value=total_lifetime_value(),
    )


def rebanding_impact(
    renewals: DataFrame, price_list: Lookup, bands: Ranges = rules.EMPLOYEE_BANDS
) -> DataFrame:
    """Compute the band transitions and revenue change from reassigning bands by employee count.

    Revenue includes only `comparable` customers: those with both a current and an adjusted price.
    """
    implied_band = band_from_employees(F.col("employees"), bands)
    band_transitions = summarize(
        renewals,
        [F.col("band").alias("current"), implied_band.alias("band")],
        customers=F.count("*"),
        priced=F.count("price"),
        revenue=F.sum("price"),
    )
    is_comparable = F.col("list_price").isNotNull() & (F.col("priced") > 0)
    current_revenue = F.when(is_comparable, F.col("revenue"))
    adjusted_revenue = F.when(
        is_comparable, F.col("list_price") * F.col("priced")
    ).cast(REVENUE)
    return price_list.attach(band_transitions, "list_price", "_listed").select(
        F.col("current").alias("band"),
        F.col("band").alias("adjusted_band"),
        "customers",
        F.when(is_comparable, F.col("priced")).otherwise(0).alias("comparable"),
        current_revenue.alias("current_revenue"),
        adjusted_revenue.alias("adjusted_revenue"),
        (adjusted_revenue - current_revenue).cast(REVENUE).alias("revenue_change"),
    )


def revenue_bridge(live: DataFrame, live_delta: DataFrame) -> DataFrame:
    """Reconcile opening and closing annual revenue for a cleaned incremental load.

    Returns one row per closing band and `movement`: 'new', 'expansion', 'contraction',
    'newly_priced', 'no_longer_priced' or 'unchanged'. Null prices are treated as 0 so that the
    revenue columns reconcile.
    """
    existing = live.select("coref", F.struct("band", "price").alias("before"))
    updates = live_delta.select("coref", F.struct("band", "price").alias("after"))
    accounts = join_null_safe(existing, updates, ["coref"], "full").withColumn(
        "after", F.coalesce("after", "before")
    )
    opening_price = F.col("before.price")
    closing_price = F.col("after.price")
    movement = (
        F.when(F.col("before").isNull(), "new")
        .when(opening_price.eqNullSafe(closing_price), "unchanged")
        .when(opening_price.isNull(), "newly_priced")
        .when(closing_price.isNull(), "no_longer_priced")
        .when(closing_price > opening_price, "expansion")
        .otherwise("contraction")
    )
    opening_total = F.zeroifnull(F.sum(opening_price))
    closing_total = F.zeroifnull(F.sum(closing_price))
    return summarize(
        accounts,
        [F.col("after.band").alias("band"), movement.alias("movement")],
        customers=F.count("*"),
        opening_revenue=opening_total,
        closing_revenue=closing_total,
        revenue_change=(closing_total - opening_total).cast(REVENUE),
    )
