"""Test the cleaning rules against manually computed expected results."""

from datetime import date, datetime, timezone

from renewlens.cleaning.changes import get_latest_changes
from renewlens.cleaning.renewals import enrich_renewals, cast_clients_to_int
from renewlens.reports.outcomes import clients_by_band
from renewlens.sources import schemas
from tests.support import make_df, make_table_df, collect_tuples


def collect_by_customer(df, *columns):
    rows = collect_tuples(df.select("coref", *columns))
    return {row[0]: row[1] if len(columns) == 1 else row[1:] for row in rows}


def test_clean_tables_match_declared_schemas(make_book):
    book = make_book()
    for df, table in [
        (book.prices, schemas.CLEAN_PRICES),
        (book.live, schemas.CLEAN_LIVE),
        (book.renewals, schemas.CLEAN_RENEWALS),
        (book.supplemental, schemas.CLEAN_SUPPLEMENTAL),
    ]:
        assert df.schema.simpleString() == table.schema.simpleString()


def test_listed_bands_use_max_list_price_and_unlisted_bands_keep_original(make_book):
    price_list = [("Band D ", "Â£585"), (" Band D", "£1,629"), ("Band H", "On request")]
    bands = ["Band D", "Band D ", "Band H", "Legacy"]
    book = make_book(
        raw_prices=[{"band": band, "price": price} for band, price in price_list],
        raw_live=[{"coref": band, "band": band, "price": "75"} for band in bands],
    )
    assert book.live_typed.count() == 4
    assert collect_by_customer(book.live, "price") == dict(
        zip(bands, [1629, 75, None, 75])
    )


def test_live_deduplication_applies_sort_keys_in_priority_order(make_book):
    duplicate_pairs = {
        "stage": (
            {"accountstage": "vetting"},
            {"accountstage": "Renewal Process", "membershipstatus": "Accredited"},
        ),
        "membership": (
            {"membershipstatus": "Member Only"},
            {"renewaldate": "1/1/2021"},
        ),
        "recency": (
            {"auditstatusdate": "1/2/2020"},
            {"renewaldate": "1/1/2020", "price": "9"},
        ),
        "price": ({"price": "-1"}, {"tenure": "9"}),
        "tenure": (
            {"tenure": "10", "noofanchorings": "5"},
            {"tenure": "9", "noofanchorings": "1"},
        ),
        None: ({"noofanchorings": "9"}, {"noofanchorings": "10"}),
    }
    rows = [
        {"coref": coref, "package": package, **values}
        for coref, pair in duplicate_pairs.items()
        for package, values in zip(("winner", "loser"), pair)
    ]
    deduplicated = make_book(raw_live=rows).live
    assert collect_by_customer(deduplicated, "package") == dict.fromkeys(
        duplicate_pairs, "winner"
    )


def test_tenure_and_renewal_date_are_imputed_from_full_extract(make_book):
    book = make_book(
        raw_live=[
            {"coref": "a", "accountstage": "Published", "registrationdate": "6/1/2015"},
            {"coref": "a", "accountstagedate": "5/31/2020"},
            {"coref": "b", "registrationdate": "2/29/2016", "tenure": "1"},
            {"coref": "c", "tenure": "n/a"},
        ]
    )
    assert collect_by_customer(book.live, "tenure", "renewaldate") == {
        "a": (5, date(2020, 6, 1)),
        "b": (1, date(2017, 2, 28)),
        "c": (None, None),
    }


def test_band_is_derived_from_product_and_band_c_is_split_by_employee_count(make_book):
    expected = {("Plan Bond B", "3"): "Band B", ("Plan Band C2", "1"): "Band C2"}
    expected |= {("Solo", "1"): "Solo"}
    expected |= {("Plan Band C", size): "Band C1" for size in ("4", "10", "16", "many")}
    expected |= {("Plan Band C", size): "Band C2" for size in ("11", "15")}
    rows = [
        {"coref": repr(key), "product": key[0], "employees": key[1]} for key in expected
    ]
    actual = collect_by_customer(make_book(raw_renewals=rows).renewals, "band")
    assert actual == {repr(key): band for key, band in expected.items()}


def test_keeps_latest_renewal_and_treats_null_date_as_latest(make_book):
    rows = [{"coref": "a", "renewaldate": day} for day in ("1/1/2020", "", "6/1/2020")]
    rows += [{"coref": "b", "renewaldate": day} for day in ("10/28/2020", "29/10.2020")]
    rows += [
        {"coref": "c", "renewaldate": "6/1/2020", "prospectstatus": "Duplicate Entry"},
        {"coref": "c", "renewaldate": "1/1/2020"},
        {"coref": "d", "prospectstatus": "Duplicate Entry"},
    ]
    actual = collect_by_customer(make_book(raw_renewals=rows).renewals, "renewaldate")
    assert actual == {"a": None, "b": date(2020, 10, 29), "c": date(2020, 1, 1)}


def test_clients_are_counted_and_unmatched_customers_keep_original_value(make_book):
    book = make_book(
        raw_renewals=[{"coref": coref, "clients": "7"} for coref in ("a", "b", None)],
        raw_supplemental=[{"coref": "a"}] * 3 + [{"coref": None}],
    )
    assert collect_by_customer(book.renewals, "clients") == {"a": 3, "b": 7, None: 7}


def test_reports_preserve_client_counts_exceeding_int32(spark):
    rows = [{"coref": coref, "band": "Band A", "clients": 7} for coref in "ab"]
    counts = make_df(spark, "coref string, clients long", [("a", 2**40), ("b", 2)])
    renewals = enrich_renewals(
        make_table_df(spark, schemas.CLEAN_RENEWALS, rows), counts
    )
    assert collect_by_customer(renewals, "clients") == {"a": 2**40, "b": 2}
    assert collect_tuples(clients_by_band(renewals)) == [
        ("Band A", 2**39 + 1, 2**39 + 1, 3 * 2**38 + 0.5)
    ]
    assert collect_by_customer(cast_clients_to_int(renewals), "clients") == {
        "a": None,
        "b": 2,
    }


def test_status_determines_category_and_pending_outcome(make_book):
    expected = {
        "Price Increase": ("Price Objections / Low Derived Value", "Lost"),
        "Need time to consider - 60 days": ("Still in Decision Process", "Pending"),
        "Non Responsive": ("Unresponsive", "Pending"),
        "Refused to Discuss": ("Unresponsive", "Lost"),
        "Promised to Pay - Fees not Received": ("Payment Issues", "Pending"),
        "Existing scheme member": ("Unknown", "Pending"),
        "non responsive": ("Renewed", "Lost"),
        None: ("Renewed", "Lost"),
    }
    rows = [
        {"coref": s, "prospectstatus": s, "prospectoutcome": "Lost"} for s in expected
    ]
    renewals = make_book(raw_renewals=rows).renewals
    assert (
        collect_by_customer(renewals, "prospectstatus_category", "prospectoutcome")
        == expected
    )


def test_customer_has_one_profile_per_distinct_attribute_set(make_book):
    book = make_book(
        raw_renewals=[{"coref": "a"}, {"coref": "b"}, {"coref": None}],
        raw_supplemental=[
            {
                "coref": "a",
                "industrysector": "Roofing",
                "ssipmember": "Y",
                "companytype": "Other",
            },
            {"coref": "a", "industrysector": "Roofing", "ssipmember": "Y "},
            {"coref": "a", "industrysector": "Joinery", "ssipmember": "Y"},
            {"coref": None, "industrysector": "Joinery"},
        ],
    )
    profiles = book.profiles.select("coref", "industrysector", "companytype")
    assert sorted(collect_tuples(profiles)) == [
        ("a", "Joinery", "Other"),
        ("a", "Roofing", "Other"),
    ]


def test_keeps_latest_valid_change_and_breaks_ties_by_highest_id(spark):
    day_1, day_2, day_3 = (
        datetime(2021, 1, day, tzinfo=timezone.utc) for day in (1, 2, 3)
    )
    changes = [
        {"change_id": 9, "coref": "a", "changed_at": day_1},
        {"change_id": 2, "coref": "a", "changed_at": day_2},
        {"change_id": 3, "coref": "a", "changed_at": day_2},
        {
            "change_id": 4,
            "coref": "a",
            "changed_at": day_3,
            "prospectstatus": "Duplicate Entry",
        },
        {"change_id": 5, "coref": "b"},
        {"change_id": 6, "changed_at": day_3},
    ]
    latest = get_latest_changes(make_table_df(spark, schemas.RENEWAL_CHANGES, changes))
    assert collect_by_customer(latest, "change_id") == {"a": 3}
