"""Referential integrity and consistency checks across tables and columns."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.functions.numbers import REVENUE
from renewlens.operators.aggregates import union_with_label, summarize
from renewlens.operators.skew import join_many_to_one
from renewlens.reports.lifetime import subsidiary_clv
from renewlens.reports.tally import in_category


def orphan_renewals(renewals: DataFrame, supplemental: DataFrame) -> DataFrame:
    """Return renewals whose customer has no supplemental row and therefore gets no client count."""
    supplemental_keys = supplemental.select("coref").distinct()
    return join_many_to_one(
        renewals.select("coref", "prospectstatus"),
        supplemental_keys,
        "coref",
        "left_anti",
    )


def customer_lookup(
    live_typed: DataFrame, supplemental: DataFrame, coref: str
) -> DataFrame:
    """Return a customer's account and supplemental rows. The filter is pushed down to both scans."""
    combined = union_with_label(
        {"raw_live": live_typed, "raw_supplemental": supplemental}, "source_table"
    )
    return combined.filter(F.col("coref") == coref)


def subsidiary_count_check(live: DataFrame) -> DataFrame:
    """Find unknown holders, non-parent holders and parents with a subsidiary count mismatch.

    In the first two cases, the subsidiaries' value is not rolled up to any parent.
    """
    holders = subsidiary_clv(live).select(
        F.col("parent_coref").alias("coref"),
        F.col("number_of_subsidiaries").alias("named_by"),
    )
    accounts = live.select(
        "coref",
        F.col("subsidiarytype").eqNullSafe(rules.PARENT).alias("is_parent"),
        F.col("noofsubsidiaries").alias("declared"),
    )
    is_parent = F.col("is_parent")
    observed = F.coalesce("named_by", F.lit(0))
    problem = (
        F.when(is_parent.isNull(), "unknown_holder")
        .when(~is_parent & (observed > 0), "not_parent")
        .when(is_parent & ~observed.eqNullSafe(F.col("declared")), "count_differs")
    )
    return (
        accounts.join(holders, "coref", "full")
        .select(
            "coref", problem.alias("problem"), "declared", observed.alias("observed")
        )
        .filter((F.col("coref") != "") & F.col("problem").isNotNull())
    )


def outcome_conflicts(renewals: DataFrame) -> DataFrame:
    """Find renewals with an inconsistent outcome and status, which distort the reports.

    The `problem` is 'unknown_outcome', 'won_despite_reason' if the status is a churn reason,
    or 'lost_without_reason' if the status is categorised as renewed.
    """
    outcome = F.col("prospectoutcome")
    has_churn_reason = ~in_category(rules.RENEWED)
    problem = (
        F.when(outcome == rules.WON, F.when(has_churn_reason, "won_despite_reason"))
        .when(outcome == rules.LOST, F.when(~has_churn_reason, "lost_without_reason"))
        .when(~outcome.eqNullSafe(rules.PENDING), "unknown_outcome")
    )
    flagged = renewals.select(
        "coref", "prospectstatus", outcome, "price", problem.alias("problem")
    )
    return flagged.filter(F.col("problem").isNotNull())


def band_conflicts(renewals: DataFrame, live: DataFrame) -> DataFrame:
    """Count customers whose renewal and account bands differ, grouped by band pair.

    `price_gap` sums renewal price minus account price, so a negative value means undercharging.
    """
    renewal_prices = renewals.select(
        "coref", F.col("band").alias("renewal_band"), F.col("price").alias("due")
    )
    accounts = live.select("coref", F.col("band").alias("live_band"), "price")
    mismatched = renewal_prices.join(accounts, "coref").filter(
        ~F.equal_null("live_band", "renewal_band")
    )
    return summarize(
        mismatched,
        ["live_band", "renewal_band"],
        customers=F.count("*"),
        price_gap=F.sum(F.col("due") - F.col("price")).cast(REVENUE),
    )


def key_variants(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Find customer keys whose lower-case letters or surrounding spaces break exact-match joins.

    Returns one row per table and key, with the normalised key in `tidy_coref`. `rows_in_<table>`
    counts the rows in each table that would match if the key were normalised.
    """
    keys = union_with_label(
        {name: df.select("coref") for name, df in tables.items()}, "source_table"
    )
    normalized_key = F.upper(F.trim("coref"))
    variants = summarize(
        keys.filter(F.col("coref") != normalized_key),
        ["source_table", "coref", normalized_key.alias("tidy_coref")],
        row_count=F.count("*"),
    )
    count_exprs = {
        f"rows_in_{name}": F.count_if(F.col("source_table") == name) for name in tables
    }
    key_counts = summarize(keys, [F.col("coref").alias("tidy_coref")], **count_exprs)
    joined = variants.join(key_counts, "tidy_coref", "left").fillna(
        0, list(count_exprs)
    )
    return joined.select(*variants.columns, *count_exprs)
