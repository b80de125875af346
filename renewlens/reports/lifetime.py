"""Revenue, tenure and lifetime value of live customers.

Customer lifetime value (CLV) is the annual price multiplied by years of tenure.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.numbers import LIFETIME_VALUE, percent
from renewlens.operators.aggregates import summarize
from renewlens.operators.distribution import histogram, mean, quantile
from renewlens.operators.hierarchy import with_roots
from renewlens.operators.joins import join_null_safe
from renewlens.operators.ordering import with_ntile
from renewlens.session import materialize

TOTAL_CLV = "total_customer_lifetime_value"

# Amounts below this limit (in pounds) fit within a double's 15 digits of guaranteed precision.
_MAX_EXACT_DOUBLE_AMOUNT = 10**13


def lifetime_value() -> Column:
    """Return an account's individual CLV, or null if its price or tenure is null."""
    return (F.col("price") * F.col("tenure")).cast(LIFETIME_VALUE)


def total_lifetime_value() -> Column:
    """Return an aggregate expression that sums individual CLV."""
    return F.sum(lifetime_value()).cast(LIFETIME_VALUE)


def holder_key() -> Column:
    """Return a subsidiary's holding company key, or null for other accounts and empty keys."""
    has_holder = (F.col("subsidiarytype") == rules.SUBSIDIARY) & (
        F.col("holdingcoref") != ""
    )
    return F.when(has_holder, F.col("holdingcoref"))


def parent_revenue(live: DataFrame, fee: int = rules.SUBSIDIARY_FEE) -> DataFrame:
    """Return parents' total annual revenue as one row, including a fee per declared subsidiary."""
    subscription = F.col("price") + F.col("noofsubsidiaries").cast("long") * fee
    parents = live.filter(F.col("subsidiarytype") == rules.PARENT)
    return parents.agg(
        F.sum(subscription).cast(LIFETIME_VALUE).alias("annual_revenue_contributed")
    )


def tenure_deciles(live: DataFrame, groups: int = 10) -> DataFrame:
    """Compute mean and median tenure and anchorings per tenure ntile (descending, nulls first)."""
    group_column = "tenure_pctile_group"
    order = [F.desc_nulls_first("tenure"), F.asc_nulls_last("coref")]
    grouped = with_ntile(
        live.select("coref", "tenure", "noofanchorings"), order, groups, group_column
    )
    unpivoted = grouped.unpivot(
        group_column, ["tenure", "noofanchorings"], "measure", "reading"
    )
    group_keys = [group_column, "measure"]
    stats = summarize(
        histogram(unpivoted, group_keys, "reading"),
        group_keys,
        avg=mean(3),
        median=quantile(0.5),
    )

    def pivot_statistic(measure: str, statistic: str) -> Column:
        return F.max(F.when(F.col("measure") == measure, F.col(statistic)))

    return summarize(
        stats,
        [group_column],
        avg_tenure=pivot_statistic("tenure", "avg"),
        median_tenure=pivot_statistic("tenure", "median"),
        avg_anchorings=pivot_statistic("noofanchorings", "avg"),
        median_no_anchorings=pivot_statistic("noofanchorings", "median"),
    )


def individual_clv(live: DataFrame) -> DataFrame:
    """Return each customer's individual CLV with the columns it is derived from."""
    clv = lifetime_value().alias("individual_lifetime_value")
    return live.select(
        "coref", "subsidiarytype", "holdingcoref", "price", "tenure", clv
    )


def subsidiary_clv(live: DataFrame) -> DataFrame:
    """Return the count and total CLV of direct subsidiaries per holder."""
    return summarize(
        live.withColumn("parent_coref", holder_key()).filter(
            F.col("parent_coref").isNotNull()
        ),
        ["parent_coref"],
        number_of_subsidiaries=F.count("*"),
        total_subsidiary_clv=total_lifetime_value(),
    )


def rolled_up_clv(live: DataFrame) -> DataFrame:
    """Return each customer's CLV, with direct subsidiaries rolled up into their parent's total.

    Subsidiaries keep their own rows, so summing the totals double-counts them; use
    `group_lifetime_value` for additive totals.
    """
    is_parent = F.col("subsidiarytype") == rules.PARENT
    join_condition = is_parent & (F.col("coref") == F.col("parent_coref"))
    column_renames = {"price": "annual_price", "tenure": "tenure_years"}
    accounts = individual_clv(live).withColumnsRenamed(column_renames)
    contribution = F.coalesce("total_subsidiary_clv", F.lit(0).cast(LIFETIME_VALUE))
    totals = accounts.join(subsidiary_clv(live), join_condition, "left").select(
        *accounts.columns,
        (F.col("individual_lifetime_value") + contribution)
        .cast(LIFETIME_VALUE)
        .alias(TOTAL_CLV),
        F.coalesce("number_of_subsidiaries", F.lit(0)).alias("number_of_subsidiaries"),
        contribution.alias("subsidiary_contribution_to_clv"),
    )
    has_share = (F.col("number_of_subsidiaries") > 0) & (F.col(TOTAL_CLV) > 0)
    share = F.when(
        has_share, percent("subsidiary_contribution_to_clv", TOTAL_CLV)
    ).otherwise(0.0)
    return totals.withColumn("pct_clv_from_subsidiaries", share)


def customer_lifetime_value(live: DataFrame) -> DataFrame:
    """Return `rolled_up_clv` sorted by total CLV descending, nulls first."""
    # Many totals are tied; adding the key to the sort spreads them across tasks to avoid skew.
    return rolled_up_clv(live).orderBy(F.desc_nulls_first(TOTAL_CLV), "coref")


def top_customers_by_clv(live: DataFrame, k: int = 100) -> DataFrame:
    """Return the top `k` customers by CLV, with CLV as a percentage of total annual revenue."""
    order = [F.desc(TOTAL_CLV), F.asc_nulls_last("coref")]
    top_customers = (
        rolled_up_clv(live)
        .filter(F.col(TOTAL_CLV).isNotNull())
        .orderBy(*order)
        .limit(k)
    )
    ranked = top_customers.withColumn(
        "clv_rank", F.row_number().over(Window.orderBy(*order))
    )
    return ranked.withColumn(
        "annual_revenue", live.agg(F.sum("price")).scalar()
    ).select(
        "clv_rank",
        "coref",
        "number_of_subsidiaries",
        TOTAL_CLV,
        percent(TOTAL_CLV, "annual_revenue").alias("pct_of_annual_revenue"),
    )


def clv_concentration(live: DataFrame, num_slices: int = 100) -> DataFrame:
    """Compute the share of overall CLV in each customer ntile, highest value first.

    Uses individual CLV with no subsidiary rollup, so `cumulative_pct` ends at 100.
    """
    customer_values = live.select(lifetime_value().alias("value"), "coref").filter(
        F.col("value").isNotNull()
    )
    totals = summarize(
        with_ntile(customer_values, [F.desc("value"), "coref"], num_slices, "slice"),
        ["slice"],
        customers=F.count("*"),
        lifetime_value=F.sum("value").cast(LIFETIME_VALUE),
    )
    clv_sum = F.sum("lifetime_value")
    # One row per slice, so these unpartitioned windows stay small.
    grand_total = clv_sum.over(Window.partitionBy())
    running_total = clv_sum.over(Window.orderBy("slice"))
    return totals.select(
        "*",
        percent("lifetime_value", grand_total).alias("pct_of_value"),
        percent(running_total, grand_total).alias("cumulative_pct"),
    )


def approx_clv_percentiles(
    live: DataFrame,
    percentiles: Sequence[int] = (25, 50, 75, 90, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate total CLV percentiles per account type, within a rank error of 1/`accuracy`."""
    totals = rolled_up_clv(live).filter(F.col(TOTAL_CLV).isNotNull())
    percentile_arrays = summarize(
        totals,
        ["subsidiarytype"],
        customers=F.count("*"),
        pctile=F.lit(list(percentiles)),
        clv=F.percentile_approx(
            TOTAL_CLV, [percentile / 100 for percentile in percentiles], accuracy
        ),
    )
    exploded = percentile_arrays.select(
        "subsidiarytype", "customers", F.inline(F.arrays_zip("pctile", "clv"))
    )
    estimates = materialize(
        exploded.select("subsidiarytype", "pctile", "customers", "clv")
    )
    if estimates.filter(F.abs("clv") >= _MAX_EXACT_DOUBLE_AMOUNT).isEmpty():
        return estimates

    # `percentile_approx` uses doubles, so join back to the totals to recover the exact decimals.
    join_keys = ["subsidiarytype", "rounded"]
    totals = totals.withColumn("rounded", F.col(TOTAL_CLV).cast("double"))
    rounded_estimates = estimates.withColumn(
        "rounded", F.col("clv").cast("double")
    ).drop("clv")
    joined = join_null_safe(
        rounded_estimates,
        summarize(totals, join_keys, clv=F.min(TOTAL_CLV)),
        join_keys,
        "inner",
    )
    return joined.select(estimates.columns)


def ultimate_parent(live: DataFrame) -> DataFrame:
    """Return each customer's ultimate parent and hierarchy depth, or flag circular ownership."""
    return _with_ultimate_parent(live).select(
        "coref", "root_coref", "depth", "is_circular"
    )


def group_lifetime_value(live: DataFrame) -> DataFrame:
    """Sum revenue and CLV per ownership group; customers with circular ownership share one row."""
    return summarize(
        _with_ultimate_parent(live, "price", "tenure"),
        ["root_coref", "is_circular"],
        members=F.count("*"),
        max_depth=F.max("depth"),
        annual_revenue=F.sum("price"),
        group_clv=total_lifetime_value(),
    )


def _with_ultimate_parent(live: DataFrame, *extra_columns: str) -> DataFrame:
    edges = live.select("coref", holder_key().alias("holder"), *extra_columns)
    return with_roots(edges, "coref", F.col("holder")).withColumnRenamed(
        "root", "root_coref"
    )
