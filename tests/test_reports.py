"""Tests for reports: hand-computed results, sort order and approximation error bounds."""

from collections import defaultdict
from datetime import date, datetime, timezone
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from renewlens import Book
from renewlens.registry import QUERIES
from renewlens.reports import journeys, lifetime, outcomes, portfolio, reasons, segments
from renewlens.reports.tally import aggregate_renewals
from renewlens.sources.schemas import (
    CLEAN_LIVE,
    CLEAN_RENEWALS,
    CLEAN_SUPPLEMENTAL,
    RENEWAL_CHANGES,
)
from tests.support import make_table_df, collect_tuples

# A leading minus means descending. Nulls sort as the highest value in both directions.
ROW_ORDER = {
    "band_from_employees": ["employees"],
    "outcomes_by_month": ["month"],
    "outcomes_by_band": ["band"],
    "clients_by_band": ["band"],
    "pending_status_share": ["-total"],
    "unresponsive_by_band": ["-band_unresponsive_rate"],
    "lost_revenue_by_band": ["-pct_of_total_lost_revenue"],
    "non_renewal_categories": ["-total"],
    "price_objections_by_band": ["-total"],
    "price_objection_detail": ["-total"],
    "value_objections_by_band": ["-total_rev_lost_band"],
    "circumstantial_by_band": ["-total_rev_lost_band"],
    "circumstantial_by_status": ["-total"],
    "lost_by_status": ["-total"],
    "residual_loss_reasons": ["-rev_lost"],
    "tenure_by_outcome": ["-avg_tenure"],
    "ssip_outcome_share": ["ssipmember", "prospectoutcome"],
    "company_band_outcomes": ["companytype", "band", "-pct_of_total"],
    "loss_rate_by_sector_band": ["-total_lost"],
    "band_mix": ["-total"],
    "customer_lifetime_value": ["-total_customer_lifetime_value"],
}


def assert_sorted(rows, sort_keys):
    expected = list(rows)
    for key in reversed(sort_keys):
        column = key.lstrip("-")
        expected.sort(
            key=lambda r: (r[column] is None, r[column]), reverse=key.startswith("-")
        )
    assert len(rows) > 1 and rows == expected


@pytest.mark.parametrize("name", ROW_ORDER)
def test_row_order(spark, awkward_dir, name):
    assert_sorted(QUERIES[name](spark, awkward_dir).collect(), ROW_ORDER[name])


def test_duplicate_key_rows_are_sorted_latest_first(spark, awkward_dir):
    duplicates = QUERIES["duplicate_key_rows"](spark, awkward_dir).collect()
    date_columns = {"raw_live": "auditstatusdate", "raw_renewals": "renewaldate"}
    rows = [
        row.asDict() | {"day": row[date_columns[row.source_table]]}
        for row in duplicates
    ]
    assert_sorted(rows, ["source_table", "coref", "-day"])


def test_period_bounds_are_inclusive_and_null_dates_map_to_last_period(spark):
    boundary_dates = [
        date(2020, *day)
        for day in [(11, 1), (10, 31), (7, 1), (6, 30), (3, 23), (3, 22)]
    ]
    renewals = make_table_df(
        spark, CLEAN_RENEWALS, [{"renewaldate": day} for day in [*boundary_dates, None]]
    )
    assert collect_tuples(
        outcomes.outcomes_by_period(renewals).select("period", "total")
    ) == [
        ("Pre-COVID (Jan-Mar)", 1),
        ("Lockdown 1 (Mar-Jun)", 2),
        ("Summer/Autumn (Jul-Oct)", 2),
        ("Lockdown 2 (Nov-Dec)", 2),
    ]


def test_zero_and_null_client_counts_map_to_top_tier(spark):
    rows = [{"clients": n, "prospectoutcome": "Won"} for n in (0, 1, 2, 4, 5, None)]
    tiers = outcomes.outcomes_by_client_tier(make_table_df(spark, CLEAN_RENEWALS, rows))
    counts = dict(collect_tuples(tiers.select("client_tier", "renewed_clients")))
    assert counts == {"Signle Client": 1, "Few Clients": 2, "Many Clients": 3}


def test_band_without_value_objections_has_zero_count_and_null_revenue(spark):
    rows = [{"band": "Band A", "prospectoutcome": "Lost", "price": 100}]
    agg_df = aggregate_renewals(make_table_df(spark, CLEAN_RENEWALS, rows))
    expected = [("Band A", 0, 1, None, 100, None, 0.0, None)]
    assert collect_tuples(reasons.value_objections_by_band(agg_df)) == expected


def test_circumstantial_shares_include_won_cases_in_denominator(spark):
    base_row = {
        "prospectstatus": "Outside UK",
        "prospectstatus_category": "Circumstantial",
    }
    rows = [
        {**base_row, "prospectoutcome": outcome, "price": 80}
        for outcome in ("Won", "Lost")
    ]
    agg_df = aggregate_renewals(make_table_df(spark, CLEAN_RENEWALS, rows))
    assert collect_tuples(reasons.circumstantial_by_status(agg_df)) == [
        ("Outside UK", 1, 50.0, 80, 50.0)
    ]


def test_renewal_rate_is_null_without_won_renewals(spark):
    cases = [("a", "Won", "Y"), ("b", "Lost", "Y"), ("c", "Lost", "N")]
    rows = [
        dict(zip(("coref", "prospectoutcome", "ssipmember"), case)) for case in cases
    ]
    agg_df = segments.aggregate_segments(
        make_table_df(spark, CLEAN_RENEWALS, rows),
        make_table_df(spark, CLEAN_SUPPLEMENTAL, rows),
    )
    assert set(collect_tuples(segments.ssip_renewal_rate(agg_df))) == {
        ("Y", 2, 50.0),
        ("N", 1, None),
    }
    assert ("Y", "Won", 1, 100.0) in collect_tuples(
        segments.ssip_renewal_rate(agg_df, by_outcome=True)
    )


def test_churn_cube_counts_multi_sector_customer_once_in_grand_total(spark):
    lost_renewals = [
        {"coref": coref, "prospectoutcome": "Lost", "price": 10} for coref in "abc"
    ]
    sectors = [("a", "Roofing"), ("a", "Joinery"), ("b", "Roofing"), ("c", "Roofing")]
    clients = [{"coref": coref, "industrysector": sector} for coref, sector in sectors]
    cube = segments.churn_cube(
        make_table_df(spark, CLEAN_RENEWALS, lost_renewals),
        make_table_df(spark, CLEAN_SUPPLEMENTAL, clients),
    )
    sector_and_grand_totals = cube.filter("rolled_up IN (13, 15)")
    result = sector_and_grand_totals.select(
        "industrysector", "customers", "lost_revenue"
    )
    assert set(collect_tuples(result)) == {
        ("Roofing", 3, 30),
        ("Joinery", 1, 10),
        (None, 3, 30),
    }


def test_clv_rolls_up_only_from_direct_subsidiaries_to_parents(spark):
    columns = ("coref", "subsidiarytype", "holdingcoref", "price", "tenure")
    expected = [
        ("b", "Subsidiary", "p", None, 3, None, None, 0, 0, 0.0),
        ("p", "Parent", None, 200, 5, 1000, 1300, 2, 300, 23.08),
        ("q", "Parent", None, 400, 1, 400, 400, 0, 0, 0.0),
        ("a", "Subsidiary", "p", 150, 2, 300, 300, 0, 0, 0.0),
        ("c", "Subsidiary", "", 150, 1, 150, 150, 0, 0, 0.0),
        ("d", "Subsidiary", "a", 100, 1, 100, 100, 0, 0, 0.0),
    ]
    live = make_table_df(
        spark, CLEAN_LIVE, [dict(zip(columns, row)) for row in reversed(expected)]
    )
    assert collect_tuples(lifetime.customer_lifetime_value(live)) == expected
    assert ("p", False, 4, 2, 450, 1400) in collect_tuples(
        lifetime.group_lifetime_value(live)
    )


def test_revenue_bridge_classifies_every_change(spark):
    def make_accounts_df(**prices):
        return make_table_df(
            spark, CLEAN_LIVE, [{"coref": c, "price": p} for c, p in prices.items()]
        )

    bridge = portfolio.revenue_bridge(
        make_accounts_df(a=10, b=10, c=10, d=None, e=10, f=10),
        make_accounts_df(a=15, b=8, c=None, d=4, e=10, g=7),
    )
    assert set(collect_tuples(bridge.drop("band"))) == {
        ("expansion", 1, 10, 15, 5),
        ("contraction", 1, 10, 8, -2),
        ("no_longer_priced", 1, 10, 0, -10),
        ("newly_priced", 1, 0, 4, 4),
        ("unchanged", 2, 20, 20, 0),
        ("new", 1, 0, 7, 7),
    }


def test_pending_backlog_tracks_entries_and_exits(spark):
    renewals = [
        {"coref": "a", "prospectoutcome": "Pending", "price": 100},
        {"coref": "b", "prospectoutcome": "Lost", "price": 30},
    ]
    events = [
        (1, "b", "Attempted Contact"),
        (2, "b", "Non Responsive"),
        (3, "a", "Renewed"),
    ]
    changes = [
        {
            "change_id": day,
            "coref": coref,
            "changed_at": datetime(2021, 1, day, tzinfo=timezone.utc),
            "prospectstatus": status,
        }
        for day, coref, status in [*events, *events, (4, "stranger", "Non Responsive")]
    ]
    backlog = journeys.pending_backlog(
        make_table_df(spark, CLEAN_RENEWALS, renewals),
        make_table_df(spark, RENEWAL_CHANGES, changes),
    )
    assert set(collect_tuples(backlog)) == {
        (None, 1, 0, 1, 100),
        (date(2021, 1, 1), 1, 0, 2, 130),
        (date(2021, 1, 3), 0, 1, 1, 30),
    }


def test_approx_customer_counts_are_within_five_percent(spark, sample_dir, awkward_dir):
    large_df = spark.range(600_000).select(
        (F.col("id") % 200_000).cast("string").alias("coref")
    )
    df = Book(spark, sample_dir).supplemental.union(
        Book(spark, awkward_dir).supplemental
    )
    df = df.unionByName(large_df, allowMissingColumns=True)
    grouped = df.groupBy("industrysector", "companytype")
    exact = {
        r[:2]: r[2:]
        for r in collect_tuples(grouped.agg(F.count("*"), F.count_distinct("coref")))
    }
    estimates = {
        r[:2]: r[2:] for r in collect_tuples(segments.approx_customers_by_segment(df))
    }
    assert estimates.keys() == exact.keys()
    for segment, (row_count, customer_count) in exact.items():
        assert estimates[segment] == (
            row_count,
            pytest.approx(customer_count, rel=0.05),
        )


def test_approx_percentiles_are_observed_values_within_rank_tolerance(
    spark, test_data, awkward_dir
):
    outlier = {
        "subsidiarytype": "Vast",
        "price": Decimal("99999999.99"),
        "tenure": 2**31 - 1,
    }
    for live in (
        Book(spark, str(test_data / "sf0.1")).live,
        Book(spark, awkward_dir).live.union(
            make_table_df(spark, CLEAN_LIVE, [outlier])
        ),
    ):
        totals = defaultdict(list)
        clv_df = lifetime.rolled_up_clv(live).select(
            "subsidiarytype", lifetime.TOTAL_CLV
        )
        for subsidiary_type, total in collect_tuples(clv_df):
            if total is not None:
                totals[subsidiary_type].append(total)
        estimates = collect_tuples(lifetime.approx_clv_percentiles(live))
        assert len(estimates) == 5 * len(totals)
        for subsidiary_type, percentile, customer_count, clv in estimates:
            assert customer_count == len(totals[subsidiary_type])
            ranks = [
                i
                for i, total in enumerate(sorted(totals[subsidiary_type]), start=1)
                if total == clv
            ]
            assert any(
                abs(i - customer_count * percentile / 100) <= customer_count / 1000 + 1
                for i in ranks
            )
