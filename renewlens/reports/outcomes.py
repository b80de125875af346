"""Renewal outcome reports (won, lost, pending), overall and by time, band and client count.

Rates use all renewals in a group as the denominator, so they sum to less than 100 when the group
contains other or null outcomes.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from renewlens import rules
from renewlens.cleaning.bands import client_tier
from renewlens.functions.labels import Ranges, bucketize
from renewlens.functions.numbers import format_money, percent
from renewlens.operators.aggregates import summarize
from renewlens.operators.distribution import histogram, mean, quantile
from renewlens.reports.tally import (
    sum_customers,
    has_outcome,
    sum_revenue,
    aggregate_renewals,
)


def outcome_rates(
    tally: DataFrame, by: list[Column | str], **measures: Column
) -> DataFrame:
    """Compute `total` and the `won`, `pending` and `lost` counts and rates for each group."""
    counts = summarize(
        tally,
        by,
        total=sum_customers(),
        won=sum_customers(has_outcome(rules.WON)),
        pending=sum_customers(has_outcome(rules.PENDING)),
        lost=sum_customers(has_outcome(rules.LOST)),
        **measures,
    )
    return counts.withColumns(
        {
            "win_rate": percent("won", "total"),
            "pending_rate": percent("pending", "total"),
            "loss_rate": percent("lost", "total"),
        }
    )


def outcome_summary(tally: DataFrame, *by: str) -> DataFrame:
    """Return won, lost and pending counts and percentages, as a single row if `by` is empty."""
    return outcome_rates(tally, list(by)).select(
        *by,
        F.col("won").alias("renewed_clients"),
        F.col("lost").alias("lost_clients"),
        F.col("win_rate").alias("pct_won"),
        F.col("loss_rate").alias("pct_lost"),
        F.col("pending").alias("pending_clients"),
        F.col("pending_rate").alias("pct_pending"),
    )


def arr_by_outcome(tally: DataFrame) -> DataFrame:
    """Sum annual recurring revenue by renewal outcome."""
    return summarize(tally, ["prospectoutcome"], arr=format_money(sum_revenue()))


def outcomes_by_band(tally: DataFrame) -> DataFrame:
    """Compute renewal, loss and pending rates per price band."""
    rates = outcome_rates(tally, ["band"]).select(
        "band",
        F.col("total").alias("clients_in_band"),
        F.col("won").alias("renewed_clients"),
        F.col("lost").alias("lost_clients"),
        F.col("win_rate").alias("band_renewal_rate_pct"),
        F.col("loss_rate").alias("band_loss_rate_pct"),
        F.col("pending").alias("pending_clients"),
        F.col("pending_rate").alias("band_pending_rate_pct"),
    )
    return rates.orderBy(F.asc_nulls_last("band"))


def outcomes_by_period(
    renewals: DataFrame,
    periods: Ranges = rules.PERIODS,
    default: str = rules.PERIOD_DEFAULT,
) -> DataFrame:
    """Compute outcome counts and rates per trading period, in chronological order.

    Renewals with a null date are assigned to the `default` period.
    """
    daily_totals = aggregate_renewals(renewals, ["renewaldate", "prospectoutcome"])
    period = bucketize(F.col("renewaldate"), periods, default).alias("period")
    rates = outcome_rates(daily_totals, [period], first_day=F.min("renewaldate"))
    return rates.orderBy(F.asc_nulls_last("first_day")).drop("first_day")


def outcomes_by_month(renewals: DataFrame) -> DataFrame:
    """Compute renewal volume and win rate per calendar month, aggregated across all years."""
    monthly_totals = aggregate_renewals(
        renewals, [F.month("renewaldate").alias("month"), "prospectoutcome"]
    )
    rates = outcome_rates(monthly_totals, ["month"]).select(
        "month", "total", "won", "pending", "win_rate"
    )
    return rates.orderBy(F.asc_nulls_last("month"))


def outcomes_by_client_tier(
    renewals: DataFrame,
    tiers: Ranges = rules.CLIENT_TIERS,
    default: str = rules.CLIENT_TIER_DEFAULT,
) -> DataFrame:
    """Bucket customers into tiers by hiring client count and summarize outcomes per tier."""
    tier = client_tier(F.col("clients"), tiers, default).alias("client_tier")
    return outcome_summary(
        aggregate_renewals(renewals, [tier, "prospectoutcome"]), "client_tier"
    )


def clients_by_band(renewals: DataFrame) -> DataFrame:
    """Compute the mean, median and 75th percentile of hiring client counts per band."""
    return summarize(
        histogram(renewals, ["band"], "clients"),
        ["band"],
        avg_clients=mean(places=2),
        median_clients=quantile(0.5),
        p75_clients=quantile(0.75),
    ).orderBy(F.asc_nulls_last("band"))
