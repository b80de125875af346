"""Reports on the reasons for lost and pending renewals and their revenue impact."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.numbers import REVENUE, format_money, percent
from renewlens.operators.aggregates import summarize, summarize_with_totals
from renewlens.operators.distribution import histogram, mean, quantile
from renewlens.reports.tally import (
    sum_customers,
    has_outcome,
    has_status,
    in_category,
    sum_revenue,
)


def lost_revenue_by_band(tally: DataFrame) -> DataFrame:
    """Return lost customers, lost revenue and their shares by band, largest revenue share first."""
    is_lost = has_outcome(rules.LOST)
    band_totals = summarize_with_totals(
        tally,
        ["band"],
        due=sum_customers(),
        lost=sum_customers(is_lost),
        lost_revenue=sum_revenue(is_lost),
    )
    return (
        band_totals.filter(F.col("lost") > 0)
        .select(
            "band",
            F.col("lost").alias("contractors_in_band"),
            percent("lost", "overall.due").alias(
                "pct_of_total_contractors_up_for_renewal"
            ),
            percent("lost", "overall.lost").alias("pct_of_total_contractors_lost"),
            format_money("lost_revenue").alias("revenue_lost"),
            percent("lost_revenue", "overall.lost_revenue").alias(
                "pct_of_total_lost_revenue"
            ),
        )
        .orderBy(F.desc_nulls_first("pct_of_total_lost_revenue"))
    )


def loss_reasons_in_band(tally: DataFrame, band: str = "Band E") -> DataFrame:
    """Return the count and percentage of lost customers per status in the given band."""
    losses = tally.filter(has_outcome(rules.LOST) & (F.col("band") == band))
    status_totals = summarize_with_totals(
        losses, ["prospectstatus"], total=sum_customers()
    )
    return status_totals.select(
        "prospectstatus", "total", _share_of_total().alias("pct_total")
    )


def lost_by_status(tally: DataFrame) -> DataFrame:
    """Count lost customers per status, with category totals."""
    status_totals = summarize(
        tally.filter(has_outcome(rules.LOST)),
        ["prospectstatus", "prospectstatus_category"],
        total=sum_customers(),
    )
    return status_totals.withColumn("category_total", _category_total()).orderBy(
        F.desc("total")
    )


def pending_status_share(tally: DataFrame) -> DataFrame:
    """Return the count and percentage of pending customers per status, with category totals."""
    group_cols = ["prospectstatus", "prospectstatus_category"]
    status_totals = summarize_with_totals(
        tally.filter(has_outcome(rules.PENDING)), group_cols, total=sum_customers()
    )
    return status_totals.select(
        *group_cols,
        "total",
        _share_of_total().alias("pct"),
        _category_total().alias("category_total"),
    ).orderBy(F.desc("total"))


def non_renewal_categories(tally: DataFrame) -> DataFrame:
    """Count customers per non-renewal category, with percentages of the lost customer total.

    Pending customers are in the numerator but not the denominator, so percentages can exceed 100.
    """
    category_totals = summarize_with_totals(
        tally,
        ["prospectstatus_category"],
        total=sum_customers(~in_category(rules.RENEWED)),
        lost=sum_customers(has_outcome(rules.LOST)),
    )
    share = percent("total", "overall.lost").alias("pct_of_total")
    return (
        category_totals.filter(F.col("total") > 0)
        .select("prospectstatus_category", "total", share)
        .orderBy(F.desc("total"))
    )


def unresponsive_by_band(tally: DataFrame) -> DataFrame:
    """Summarize unresponsive customers and revenue at risk per band, regardless of outcome."""
    is_unresponsive = in_category(rules.UNRESPONSIVE)
    band_totals = summarize_with_totals(
        tally,
        ["band"],
        total_in_band=sum_customers(),
        total_band_unresponsive=sum_customers(is_unresponsive),
        at_risk=sum_revenue(is_unresponsive),
    )
    return band_totals.select(
        "band",
        "total_in_band",
        "total_band_unresponsive",
        percent("total_band_unresponsive", "total_in_band").alias(
            "band_unresponsive_rate"
        ),
        F.col("at_risk").alias("rev_at_risk_unresponsive"),
        F.col("overall.at_risk").cast(REVENUE).alias("rev_at_risk"),
    ).orderBy(F.desc("band_unresponsive_rate"))


def price_objections_by_band(tally: DataFrame) -> DataFrame:
    """Summarize price and value objections per band, regardless of outcome."""
    objections = tally.filter(in_category(rules.PRICE_OBJECTIONS))
    band_totals = summarize_with_totals(
        objections, ["band"], total=sum_customers(), at_stake=sum_revenue()
    )
    return band_totals.select(
        "band",
        "total",
        _share_of_total().alias("pct_of_total"),
        format_money("at_stake").alias("revenue_lost"),
    ).orderBy(F.desc("total"))


def price_objection_detail(renewals: DataFrame) -> DataFrame:
    """Summarize price and value objections per status and band, with revenue and company size."""
    group_cols = ["prospectstatus", "band"]
    objections = renewals.filter(in_category(rules.PRICE_OBJECTIONS))
    objection_stats = summarize_with_totals(
        histogram(objections, group_cols, "employees", revenue=F.sum("price")),
        group_cols,
        total=F.sum("frequency"),
        at_stake=sum_revenue(),
        avg_employees=mean(places=2),
        median_employees=quantile(0.5),
    )
    return objection_stats.select(
        *group_cols,
        "total",
        format_money("at_stake").alias("lost_revenue"),
        _share_of_total().alias("pct_total"),
        "avg_employees",
        "median_employees",
    ).orderBy(F.desc("total"))


def value_objection_summary(tally: DataFrame) -> DataFrame:
    """Return one row with the share of lost customers and revenue attributed to poor value."""
    loss_totals = summarize(
        tally.filter(has_outcome(rules.LOST)),
        [],
        **_loss_reason_measures(has_status(rules.NOT_VALUE_FOR_MONEY)),
    )
    return loss_totals.select(
        F.col("blamed").alias("total_nvfm"),
        F.col("blamed_revenue").alias("rev_lost"),
        F.col("lost_revenue").alias("total_rev_lost"),
        percent("blamed_revenue", "lost_revenue").alias("pct_rev_lost"),
        F.col("lost").alias("total_lost"),
        percent("blamed", "lost").alias("pct_total_lost"),
    )


def value_objections_by_band(tally: DataFrame) -> DataFrame:
    """Compute the share of each band's lost customers and revenue attributed to poor value."""
    band_totals = summarize(
        tally.filter(has_outcome(rules.LOST)),
        ["band"],
        **_loss_reason_measures(has_status(rules.NOT_VALUE_FOR_MONEY)),
    )
    return band_totals.select(
        "band",
        F.col("blamed").alias("total_nvfm"),
        F.col("lost").alias("total_band_lost"),
        F.col("blamed_revenue").alias("rev_lost_nvfm"),
        F.col("lost_revenue").alias("total_rev_lost_band"),
        percent("blamed_revenue", "lost_revenue").alias("pct_rev_lost_band_nvfm"),
        percent("blamed", "lost").alias("pct_total_lost_from_band"),
        format_money("blamed_revenue").alias("rev_lost"),
    ).orderBy(F.desc_nulls_first("total_rev_lost_band"))


def circumstantial_by_band(tally: DataFrame) -> DataFrame:
    """Compute the share of each band's losses that were outside the business's control."""
    band_totals = summarize_with_totals(
        tally.filter(has_outcome(rules.LOST)),
        ["band"],
        **_loss_reason_measures(in_category(rules.CIRCUMSTANTIAL)),
    )
    return band_totals.select(
        "band",
        F.col("blamed").alias("total_circumstantial"),
        F.col("lost").alias("total_band_lost"),
        F.col("blamed_revenue").alias("rev_lost_circumstantial"),
        F.col("lost_revenue").alias("total_rev_lost_band"),
        percent("blamed_revenue", "lost_revenue").alias(
            "pct_rev_lost_band_circumstantial"
        ),
        percent("blamed", "lost").alias("pct_total_lost_from_circumstantial"),
        F.col("overall.blamed_revenue").cast(REVENUE).alias("rev_lost_all_bands"),
    ).orderBy(F.desc_nulls_first("total_rev_lost_band"))


def circumstantial_by_status(tally: DataFrame) -> DataFrame:
    """Return the customer count and revenue of circumstantial losses per status.

    Percentages are relative to all circumstantial cases, regardless of outcome.
    """
    is_lost = has_outcome(rules.LOST)
    status_totals = summarize_with_totals(
        tally.filter(in_category(rules.CIRCUMSTANTIAL)),
        ["prospectstatus"],
        cases=sum_customers(),
        at_stake=sum_revenue(),
        total=sum_customers(is_lost),
        rev_lost=sum_revenue(is_lost),
    )
    revenue_share = F.try_divide(
        (F.col("rev_lost") * 100).cast("double"), "overall.at_stake"
    )
    return (
        status_totals.filter(F.col("total") > 0)
        .select(
            "prospectstatus",
            "total",
            percent("total", "overall.cases").alias("pct_total"),
            "rev_lost",
            revenue_share.alias("pct_circ_rev_loss"),
        )
        .orderBy(F.desc("total"))
    )


def residual_loss_reasons(tally: DataFrame) -> DataFrame:
    """Rank loss reasons by revenue, excluding circumstantial, poor-value and non-responsive."""
    residual_losses = tally.filter(
        has_outcome(rules.LOST)
        & ~in_category(rules.CIRCUMSTANTIAL)
        & ~F.col("prospectstatus").isin(rules.NOT_VALUE_FOR_MONEY, rules.NON_RESPONSIVE)
    )
    status_totals = summarize(
        residual_losses,
        ["prospectstatus"],
        rev_lost=sum_revenue(),
        total=sum_customers(),
    )
    return status_totals.orderBy(F.desc_nulls_first("rev_lost"))


def _loss_reason_measures(matches_reason: Column) -> dict[str, Column]:
    """Build customer and revenue aggregates for all lost renewals and those matching a reason."""
    return {
        "lost": sum_customers(),
        "lost_revenue": sum_revenue(),
        "blamed": sum_customers(matches_reason),
        "blamed_revenue": sum_revenue(matches_reason),
    }


def _share_of_total() -> Column:
    return percent("total", "overall.total")


def _category_total() -> Column:
    return F.sum("total").over(Window.partitionBy("prospectstatus_category"))
