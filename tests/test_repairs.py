"""Tests for user-supplied repairs, using synthetic misspellings."""

from datetime import date

import pytest

from renewlens import Book, Repairs
from renewlens.plans.clean_layer import UNREADABLE_VALUES, build_clean_layer
from renewlens.registry import QUERIES
from tests.support import collect_tuples


def test_repairs_are_applied_to_stored_clean_tables(spark, make_book, tmp_path):
    staged_book = make_book(
        raw_prices=[{"band": "Band D", "price": "£500"}],
        raw_live=[{"coref": "a", "band": "BandD", "renewaldate": "31.01.2021"}],
        raw_renewals=[
            {"coref": "a", "product": "Plan Bnad D"},
            {"coref": "b", "product": "Plan Bond B"},
            {"coref": "c", "product": "Plan Band C", "employees": "10"},
        ],
    )
    repairs = Repairs(
        {
            ("raw_live", "band"): {"BandD": "Band D"},
            ("raw_live", "renewaldate"): {"31.01.2021": "1/31/2021"},
            ("raw_renewals", "band"): {"Bnad D": "Band D"},
        },
        band_c_halves={"Band C2": (10, 15)},
    )
    clean_layer = build_clean_layer(
        spark, staged_book.data_dir, str(tmp_path), repairs=repairs
    )
    stored_book = Book(spark, str(tmp_path))
    assert collect_tuples(stored_book.live.select("price", "renewaldate")) == [
        (500, date(2021, 1, 31))
    ]
    assert sorted(
        collect_tuples(stored_book.renewals.select("coref", "band", "price"))
    ) == [
        ("a", "Band D", 500),
        ("b", "Band B", None),
        ("c", "Band C2", None),
    ]
    assert clean_layer.read(UNREADABLE_VALUES).count() == 0


def test_spelling_proposals_can_be_applied_as_repairs(spark, make_book):
    packages = ["Standard"] * 10 + ["Standrad", "standard "]
    accounts = [
        {"coref": str(n), "package": package} for n, package in enumerate(packages)
    ]
    data_dir = make_book(raw_live=accounts, raw_live_delta=accounts[-1:]).data_dir
    proposals = QUERIES["spelling_variants"](spark, data_dir)
    book = Book(spark, data_dir, Repairs.from_proposals(proposals))
    assert (
        collect_tuples(book.live.union(book.live_delta).select("package"))
        == [("Standard",)] * 13
    )


def test_repairs_reject_unknown_column():
    with pytest.raises(ValueError, match="pakage"):
        Repairs({("raw_live", "pakage"): {"a": "b"}})
