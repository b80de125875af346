"""End-to-end query tests on small staged datasets with hand-computed expected results."""

from collections import Counter
from datetime import datetime, timedelta, timezone
from decimal import Decimal

import pytest

from renewlens.registry import QUERIES

PRICES = [
    {"band": "Band A", "price": "£100.25"},
    {"band": "Band B", "price": "£1,000"},
    {"band": "Band D", "price": "On request"},
]
START = datetime(2021, 1, 1, tzinfo=timezone.utc)


def rows(columns: str, *values: tuple) -> list[dict]:
    return [dict(zip(columns.split(), row, strict=True)) for row in values]


def day(offset: float) -> datetime:
    return START + timedelta(days=offset)


@pytest.fixture
def answer(spark, make_book):
    def run_query(name: str, **tables: list[dict]) -> list[tuple]:
        result = QUERIES[name](
            spark, make_book(**{"raw_prices": PRICES, **tables}).data_dir
        )
        return [tuple(row.values()) for row in result.toArrow().to_pylist()]

    return run_query


def assert_same_rows(actual: list[tuple], *expected: tuple) -> None:
    assert Counter(actual) == Counter(expected)


def test_lost_revenue_by_band(answer):
    renewals = rows(
        "coref product prospectstatus prospectoutcome",
        ("a", "Plan Band A", "Outside UK", "Lost"),
        ("b", "Plan Band A", "Price Increase", "Lost"),
        ("c", "Plan Bond B", "Outside UK", "Lost"),
        ("d", "Plan Band D", "Outside UK", "Lost"),
        ("e", "Plan Band B", "Non Responsive", "Lost"),
        ("f", "Plan Band B", "Renewed", "Won"),
        ("g", "Plan Band B", "Duplicate Entry", "Lost"),
    )
    # Four of the six customers due for renewal are lost, totalling £1,200.50 in revenue.
    assert answer("lost_revenue_by_band", raw_renewals=renewals) == [
        ("Band D", 1, 16.67, 25.0, None, None),
        ("Band B", 1, 16.67, 25.0, "1,000", 83.3),
        ("Band A", 2, 33.33, 50.0, "201", 16.7),
    ]


def test_parent_revenue(answer):
    live = rows(
        "coref subsidiarytype noofsubsidiaries band",
        ("a", "Parent", "3", "Band A"),
        ("a", "Parent", "3", "Band A"),
        ("b", "Parent", "0", "Band B"),
        ("c", "Parent", None, "Band B"),
        ("d", "Parent", "2", "Band D"),
        ("e", "Standalone", "5", "Band B"),
    )
    assert answer("parent_revenue", raw_live=live) == [(Decimal("1400.25"),)]


def test_tenure_deciles(answer):
    tenures = [None, "9", "8", "5", "5", "5", "4", "3", "2", "1", "1", "1"]
    anchorings = ["1", "2", None, "7", "3", "4", None, "0", "0", "6", "8", "9"]
    live = rows(
        "coref tenure noofanchorings", *zip("abcdefghijkl", tenures, anchorings)
    )
    assert sorted(answer("tenure_deciles", raw_live=live)) == [
        (1, 9.0, 9.0, 1.5, 1.5),
        (2, 6.5, 6.5, 7.0, 7.0),
        (3, 5.0, 5.0, 3.0, 3.0),
        (4, 5.0, 5.0, 4.0, 4.0),
        (5, 4.0, 4.0, None, None),
        (6, 3.0, 3.0, 0.0, 0.0),
        (7, 2.0, 2.0, 0.0, 0.0),
        (8, 1.0, 1.0, 6.0, 6.0),
        (9, 1.0, 1.0, 8.0, 8.0),
        (10, 1.0, 1.0, 9.0, 9.0),
    ]


def test_retained_package_mix(answer):
    live = rows(
        "coref package",
        ("a", "Express"),
        ("b", "Express"),
        ("c", None),
        ("d", "Managed"),
    )
    live += [{"coref": None, "package": "Managed"}]
    won_rows = [(coref, "Won") for coref in ("a", "b", "c", "x", "y", None)]
    renewals = rows("coref prospectoutcome", *won_rows, ("d", "Lost"))
    package_mix = answer("retained_package_mix", raw_live=live, raw_renewals=renewals)
    assert_same_rows(package_mix, ("Express", 2, 33.33), (None, 1, 16.67))


def test_rebanding_impact(answer):
    renewals = rows(
        "coref product employees",
        ("a", "Plan Band A", "1"),
        ("b", "Plan Band A", "2"),
        ("c", "Plan Band A", "4"),
        ("d", "Plan Band B", "20"),
        ("e", "Plan Band D", "3"),
        ("f", "Plan Band B", None),
    )
    assert_same_rows(
        answer("rebanding_impact", raw_renewals=renewals),
        ("Band A", "Band A", 1, 1, 100.25, 100.25, 0),
        ("Band A", "Band B", 2, 2, 200.5, 2000, 1799.5),
        ("Band B", "Band D", 1, 0, None, None, None),
        ("Band D", "Band B", 1, 0, None, None, None),
        ("Band B", None, 1, 0, None, None, None),
    )


def test_retention_curve(answer):
    outcomes = ["Lost", "Won", "Won", "Won", "Lost", "Won", "Lost", None]
    renewal_values = zip("abcdefgh", outcomes, ["6/1/2020"] * 8)
    renewals = rows("coref prospectoutcome renewaldate", *renewal_values)
    supplemental = rows(
        "coref registrationdate",
        *[("a", "6/1/2019"), ("b", "6/2/2018"), ("c", "1/1/2019"), ("d", "1/1/2019")]
        * 2,
        *[("e", "6/1/2017"), ("e", "1/1/2020"), ("f", "1/1/2017"), ("f", None)],
        *[("g", "6/2/2020"), ("h", "1/1/2017")],
    )
    curve = sorted(
        answer("retention_curve", raw_renewals=renewals, raw_supplemental=supplemental)
    )
    assert curve == [
        pytest.approx((1, 4, 1, 0.25, 0.75)),
        pytest.approx((3, 2, 1, 0.5, 0.375)),
    ]


CHANGES = rows(
    "change_id coref changed_at prospectstatus prospectoutcome",
    (1, "a", day(0), "Non Responsive", "Lost"),
    (2, "a", day(1.5), "Renewed", "Won"),
    (2, "a", day(1.5), "Renewed", "Won"),
    (3, "a", day(1), "Duplicate Entry", "Lost"),
    (5, "b", day(2), "Refused to Discuss", "Lost"),
    (4, "b", day(2), "Non Responsive", "Lost"),
    (6, "b", day(6.5), "Renewed", "Won"),
    (7, "c", day(3), "Outside UK", "Lost"),
    (8, "c", None, "Renewed", "Won"),
    (9, None, day(0), "Renewed", "Won"),
)


def test_status_transitions(answer):
    assert_same_rows(
        answer("status_transitions", renewal_changes=CHANGES),
        ("Unresponsive", "Renewed", 2, 2, 3.0),
        ("Unresponsive", "Unresponsive", 1, 1, 0.0),
    )


def test_status_history(answer):
    assert sorted(answer("status_history", renewal_changes=CHANGES)) == [
        ("a", 1, "Non Responsive", "Unresponsive", "Pending", day(0), day(1.5)),
        ("a", 2, "Renewed", "Renewed", "Won", day(1.5), None),
        ("b", 4, "Non Responsive", "Unresponsive", "Pending", day(2), day(2)),
        ("b", 5, "Refused to Discuss", "Unresponsive", "Lost", day(2), day(6.5)),
        ("b", 6, "Renewed", "Renewed", "Won", day(6.5), None),
        ("c", 7, "Outside UK", "Circumstantial", "Lost", day(3), None),
    ]


def test_subsidiary_count_check(answer):
    holding_corefs = ["right", "right", "short", "alone", "ghost", "", None]
    live = rows(
        "coref subsidiarytype noofsubsidiaries holdingcoref",
        ("right", "Parent", "2", None),
        ("short", "Parent", "3", None),
        ("silent", "Parent", None, None),
        ("childless", "Parent", "0", None),
        ("alone", "Standalone", "1", "short"),
        *(
            (f"s{n}", "Subsidiary", None, holding_coref)
            for n, holding_coref in enumerate(holding_corefs)
        ),
    )
    assert sorted(answer("subsidiary_count_check", raw_live=live)) == [
        ("alone", "not_parent", 1, 1),
        ("ghost", "unknown_holder", None, 1),
        ("short", "count_differs", 3, 1),
        ("silent", "count_differs", None, 0),
    ]


def test_column_profile(answer):
    prices = rows(
        "band price", ("B", "1"), ("B", ""), ("A", " 1"), ("A", " "), (None, "")
    )
    profile = answer("column_profile", raw_prices=prices)
    assert (
        len(profile) == 34 and ("raw_live", "band", 0, 0, 0, 0, 0, None, 0) in profile
    )
    assert sorted(row[1:] for row in profile if row[0] == "raw_prices") == [
        ("band", 5, 1, 0, 0, 2, "A", 2),
        ("dummy", 5, 5, 0, 0, 0, None, 0),
        ("price", 5, 0, 2, 2, 4, "", 2),
    ]


def test_outcome_conflicts(answer):
    renewals = rows(
        "coref prospectstatus prospectoutcome price",
        ("a", "Outside UK", "Won", "5"),
        ("b", "Renewed", "Lost", "6"),
        ("c", "Renewed", "won", None),
        ("d", "Renewed", "Won", None),
        ("e", "Outside UK", "Lost", None),
        ("f", "Non Responsive", "Won", None),
    )
    assert sorted(answer("outcome_conflicts", raw_renewals=renewals)) == [
        ("a", "Outside UK", "Won", 5, "won_despite_reason"),
        ("b", "Renewed", "Lost", 6, "lost_without_reason"),
        ("c", "Renewed", "won", None, "unknown_outcome"),
    ]


def test_band_conflicts(answer):
    live = rows(
        "coref band", ("a", "Band B"), ("b", "Band B"), ("c", "Band A"), ("d", None)
    )
    renewals = rows("coref product", *((coref, "Plan Band A") for coref in "abcde"))
    conflicts = answer("band_conflicts", raw_live=live, raw_renewals=renewals)
    assert_same_rows(
        conflicts, ("Band B", "Band A", 2, -1799.5), (None, "Band A", 1, None)
    )


def test_key_variants(answer):
    variants = answer(
        "key_variants",
        raw_live=[{"coref": key} for key in ("AB1", "ab1", "ab1")],
        raw_renewals=[{"coref": key} for key in (" CD2", None, "")],
        raw_supplemental=[{"coref": "AB1"}] * 3,
    )
    assert sorted(variants) == [
        ("raw_live", "ab1", "AB1", 2, 1, 0, 3),
        ("raw_renewals", " CD2", "CD2", 1, 0, 0, 0),
    ]


def test_clv_concentration(answer):
    live = rows(
        "coref price tenure", ("a", "10", "1"), ("b", "20", "3"), ("c", "5", "2")
    )
    assert sorted(answer("clv_concentration", raw_live=[*live, {"coref": "d"}])) == [
        (1, 1, 60, 75.0, 75.0),
        (2, 1, 10, 12.5, 87.5),
        (3, 1, 10, 12.5, 100.0),
    ]
