"""Tests for the physical plan properties that query scalability depends on."""

import re

import pytest

from renewlens import Book
from renewlens.registry import QUERIES
from tests.support import NO_BROADCAST, final_plan, rows_scanned, settings


@pytest.fixture
def plan_of(spark, awkward_dir):
    """Yield a function that returns a query's executed plan with auto-broadcast disabled."""
    with settings(spark, {**NO_BROADCAST, "spark.sql.maxMetadataStringLength": "1000"}):
        yield lambda name: final_plan(QUERIES[name](spark, awkward_dir))


def scanned_tables(plan: str) -> list[str]:
    return sorted(re.findall(r"FileScan .*/(\w+)\.parquet\]", plan))


@pytest.mark.parametrize(
    "name",
    [
        "lost_revenue_by_band",
        "loss_reasons_in_band",
        "pending_status_share",
        "non_renewal_categories",
        "unresponsive_by_band",
        "price_objections_by_band",
        "price_objection_detail",
        "circumstantial_by_band",
        "circumstantial_by_status",
    ],
)
def test_percent_of_total_queries_use_one_scan_and_no_join(plan_of, name):
    plan = plan_of(name)
    assert scanned_tables(plan) == ["raw_renewals"]
    assert "Join" not in plan


@pytest.mark.parametrize(
    "name", ["renewal_profiles", "competitor_losses", "loss_rate_by_company_type"]
)
@pytest.mark.parametrize("sectors", [2, 200])
def test_profile_queries_scan_once_and_salt_only_keys_with_many_distinct_profiles(
    spark, make_book, small_keys_are_hot, name, sectors
):
    clients = [{"coref": "hot", "industrysector": str(n % sectors)} for n in range(200)]
    clients += [{"coref": str(n)} for n in range(100)]
    renewals = [
        {"coref": c, "prospectstatus": "Competitor Accreditation"} for c in ("hot", "1")
    ]
    book = make_book(raw_supplemental=clients, raw_renewals=renewals)
    with settings(spark, NO_BROADCAST), rows_scanned(spark) as scanned:
        plan = final_plan(QUERIES[name](spark, book.data_dir))
    assert (scanned["raw_supplemental"], scanned["raw_renewals"]) == (300, 2)
    assert ("_salt" in plan) == (sectors == 200)


def test_approx_customers_by_segment_avoids_sort(plan_of):
    assert not re.search(
        "Sort|ObjectHashAggregate", plan_of("approx_customers_by_segment")
    )


@pytest.mark.parametrize(
    "name",
    ["customer_lifetime_value", "top_customers_by_clv", "subsidiary_count_check"],
)
def test_self_joins_clean_accounts_once(plan_of, name):
    plan = plan_of(name)
    assert len(re.findall(r"FileScan parquet \[coref", plan)) == 1
    assert not re.search("Broadcast|Cartesian|Python", plan)


def test_top_customers_avoids_global_sort(plan_of):
    plan = plan_of("top_customers_by_clv")
    assert "TakeOrderedAndProject" in plan and "rangepartitioning" not in plan


def test_dedup_applies_partial_group_limit_before_single_shuffle(spark, awkward_dir):
    plan = final_plan(Book(spark, awkward_dir).live)
    assert re.search(
        r"Exchange hashpartitioning\(coref.*\n.*WindowGroupLimit .* Partial", plan
    )
    assert plan.count("Exchange hashpartitioning") == 1


def test_customer_lookup_pushes_down_predicate_to_both_scans(plan_of):
    assert plan_of("customer_lookup").count("EqualTo(coref,TC932015)") == 2


def test_client_count_prunes_scan_to_key_column(plan_of):
    assert "ReadSchema: struct<coref:string>" in plan_of("clients_by_band")


def test_deciles_avoid_single_partition_shuffle(plan_of):
    assert "SinglePartition" not in plan_of("tenure_deciles")
