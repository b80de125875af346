"""Tests for batch job output, failure recovery, idempotency and handling of invalid input."""

from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from renewlens import Book, Store
from renewlens.cleaning import sql as cleaning_sql
from renewlens.plans import clean_layer, merges, reporting
from renewlens.plans import sql as plans_sql
from renewlens.plans.refresh import refresh
from renewlens.quality.columns import find_unparseable_values
from renewlens.quality.goals import DataQualityError
from renewlens.registry import QUERIES
from renewlens.reports import sql as reports_sql
from renewlens.sources import schemas
from renewlens.sources.store import Release
from renewlens.sources.tables import SchemaMismatch
from tests import books
from tests.support import (
    cast_to_query_types,
    assert_matches_sql,
    collect_multiset,
    make_df,
    rows_scanned,
    collect_tuples,
)

PRICES_ONLY = [clean_layer.PRICES]


def test_stored_tables_and_reports_match_reference_sql(spark, awkward_dir, tmp_path):
    clean = clean_layer.build_clean_layer(spark, awkward_dir, f"{tmp_path}/clean")
    for step in clean_layer.ALL_STEPS:
        reference_sql = getattr(cleaning_sql, step.target.name.upper())
        assert_matches_sql(
            cast_to_query_types(clean.read(step.target)), reference_sql, awkward_dir
        )

    reports = reporting.publish_all_reports(spark, f"{tmp_path}/clean", str(tmp_path))
    assert len(reports) == 33
    for name, report_df in reports.items():
        assert_matches_sql(report_df, getattr(reports_sql, name.upper()), awkward_dir)
    profiles_df = cast_to_query_types(spark.table("renewal_profiles"))
    assert_matches_sql(profiles_df, cleaning_sql.RENEWAL_PROFILES, awkward_dir)


def test_cleaning_reports_unparseable_values_and_orphan_renewals(
    spark, make_book, tmp_path
):
    book = make_book(
        raw_prices=[{"band": "Band H", "price": "On request"}],
        raw_live=[{"coref": "a", "tenure": "10+", "renewaldate": " "}] * 2,
        raw_renewals=[
            {"coref": "a", "renewaldate": "29/10.2020"},
            {"coref": "b", "price": "?"},
        ],
        raw_supplemental=[
            {"coref": "a", "ssipmember": "Yes", "registrationdate": "TBC"}
        ],
    )
    clean = clean_layer.build_clean_layer(spark, book.data_dir, str(tmp_path))
    assert sorted(collect_tuples(clean.read(clean_layer.UNREADABLE_VALUES))) == [
        ("raw_live", "tenure", "10+", 2),
        ("raw_prices", "price", "On request", 1),
        ("raw_renewals", "price", "?", 1),
        ("raw_supplemental", "registrationdate", "TBC", 1),
        ("raw_supplemental", "ssipmember", "Yes", 1),
    ]
    assert collect_tuples(clean.read(clean_layer.ORPHAN_RENEWALS)) == [("b", None)]


def test_cleaning_reports_client_counts_exceeding_int32(
    spark, make_book, tmp_path, monkeypatch
):
    # Staging 2^31 rows is impractical in a test, so count each staged row as 2^30 rows.
    def inflate_value_counts(*args, value_counts=clean_layer.value_counts):
        return value_counts(*args).withColumn("row_count", F.col("row_count") * 2**30)

    monkeypatch.setattr(clean_layer, "value_counts", inflate_value_counts)
    customers = [{"coref": coref} for coref in "aab"]
    data_dir = make_book(raw_renewals=customers, raw_supplemental=customers).data_dir
    clean = clean_layer.build_clean_layer(
        spark, data_dir, str(tmp_path), [clean_layer.RENEWALS]
    )
    assert collect_tuples(clean.read(clean_layer.OVERSIZED_CLIENT_COUNTS)) == [
        ("a", 2**31)
    ]
    assert (
        QUERIES["clients_by_band"](spark, str(tmp_path)).first().avg_clients
        == 3 * 2**29
    )


def test_cleaning_scans_large_tables_at_most_twice(spark, awkward_dir, tmp_path):
    with rows_scanned(spark) as scanned:
        clean = clean_layer.build_clean_layer(spark, awkward_dir, str(tmp_path))
    tables = books.generate_edge_case_tables()
    book = Book(spark, awkward_dir)
    for name in ("raw_live", "raw_renewals", "raw_supplemental"):
        assert scanned[name] == 2 * len(tables[name])
    assert scanned["clean_supplemental"] == 0

    orphans_df = clean.read(clean_layer.ORPHAN_RENEWALS)
    assert collect_multiset(orphans_df) == collect_multiset(
        QUERIES["orphan_renewals"](spark, awkward_dir)
    )
    unparseable_df = clean.read(clean_layer.UNREADABLE_VALUES)
    for step in clean_layer.ALL_STEPS:
        actual_df = unparseable_df.filter(f"source_table = '{step.source.name}'")
        expected_df = find_unparseable_values(book.raw(step.source), step.parsers)
        assert collect_multiset(actual_df.drop("source_table")) == collect_multiset(
            expected_df
        )


def test_quality_rules_are_enforced_on_write(spark, awkward_dir, tmp_path):
    step = clean_layer.SUPPLEMENTAL
    passthrough_step = replace(step, rows=lambda book: book.raw(step.source))
    with pytest.raises(DataQualityError, match="supplemental_null_companytype"):
        clean_layer.build_clean_layer(
            spark, awkward_dir, str(tmp_path), [passthrough_step]
        )
    assert Store(spark, str(tmp_path)).last_number() == 0


def test_strict_cleaning_accepts_blanks_and_rejects_unparseable_values(
    spark, make_book, tmp_path
):
    def run_strict_cleaning(price):
        data_dir = make_book(raw_prices=[{"band": "Band H", "price": price}]).data_dir
        clean_layer.build_clean_layer(
            spark, data_dir, str(tmp_path), PRICES_ONLY, strict=True
        )

    run_strict_cleaning(" ")
    with pytest.raises(DataQualityError, match="On request"):
        run_strict_cleaning("On request")
    assert Store(spark, str(tmp_path)).last_number() == 1


def test_missing_staged_columns_raise_schema_mismatch(spark, tmp_path):
    make_df(spark, "band string, cost string", []).write.parquet(
        f"{tmp_path}/raw_prices.parquet"
    )
    with pytest.raises(SchemaMismatch, match="cost"):
        clean_layer.build_clean_layer(
            spark, str(tmp_path), f"{tmp_path}/clean", PRICES_ONLY
        )


def test_no_table_is_published_if_one_fails_validation(spark, awkward_dir, tmp_path):
    no_dedup_step = replace(clean_layer.LIVE, rows=lambda book: book.live_typed)
    with pytest.raises(DataQualityError):
        clean_layer.build_clean_layer(
            spark, awkward_dir, str(tmp_path), [clean_layer.PRICES, no_dedup_step]
        )
    with pytest.raises(FileNotFoundError):
        Store(spark, str(tmp_path)).read(schemas.CLEAN_PRICES)


def test_csv_refresh_can_be_rerun_after_failure(
    spark, awkward_dir, tmp_path, monkeypatch
):
    delivery_dir = books.write_csv_files(
        tmp_path / "delivery", books.generate_edge_case_tables()["extract_lines"]
    )
    original_write = Release.write

    def fail_on_renewals_write(release, table, rows):
        if table == schemas.CLEAN_RENEWALS:
            raise ConnectionError
        return original_write(release, table, rows)

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Release, "write", fail_on_renewals_write)
        refresh(spark, delivery_dir, f"{tmp_path}/warehouse", "csv_staging")
    files_after_failure = list(tmp_path.rglob("*"))

    reports = refresh(spark, delivery_dir, f"{tmp_path}/warehouse", "csv_staging")
    assert_matches_sql(
        reports["lost_revenue_by_band"], plans_sql.REFRESH_FROM_CSV, awkward_dir
    )
    expected_count = Book(spark, awkward_dir).raw(schemas.RAW_LIVE).count()
    assert spark.table("csv_staging.raw_live").count() == expected_count
    assert spark.table("csv_staging.rejected_lines").count() > 0
    assert all(map(Path.exists, files_after_failure))


def test_merge_live_delivery_is_idempotent(spark, awkward_dir, tmp_path):
    clean_dir = str(tmp_path)
    clean_layer.build_clean_layer(spark, awkward_dir, clean_dir, [clean_layer.LIVE])
    assert merges.merge_live_delivery(spark, awkward_dir, clean_dir).count() > 0
    merged_rows = collect_multiset(Store(spark, clean_dir).read(schemas.CLEAN_LIVE))
    assert merges.merge_live_delivery(spark, awkward_dir, clean_dir).count() == 0
    assert collect_multiset(Store(spark, clean_dir).read("clean_live")) == merged_rows


def test_change_log_merge_handles_overlapping_out_of_order_batches(
    spark, awkward_dir, tmp_path
):
    clean_dir = f"{tmp_path}/clean"
    clean_layer.build_clean_layer(spark, awkward_dir, clean_dir, [clean_layer.RENEWALS])
    changes = sorted(
        books.generate_edge_case_tables()["renewal_changes"],
        key=lambda change: change["logged_at"],
    )
    for name, batch in [("newer", changes[150:]), ("older", changes[:200])]:
        books.write_part_file(tmp_path / name, "renewal_changes", batch)
        merges.merge_status_changes(spark, f"{tmp_path}/{name}", clean_dir)
    assert merges.merge_status_changes(spark, awkward_dir, clean_dir).count() == 0

    store = Store(spark, clean_dir)
    merged_df = store.read(schemas.TRACKED_RENEWALS).drop("change_id")
    assert_matches_sql(
        cast_to_query_types(merged_df), plans_sql.MERGE_RENEWAL_CHANGES, awkward_dir
    )
    known_keys = {row.coref for row in merged_df.collect()} | {None}
    unmatched_changes = {
        (change["change_id"], change["coref"])
        for change in changes
        if change["coref"] not in known_keys
        and change["changed_at"]
        and change["prospectstatus"] != "Duplicate Entry"
    }
    reported_df = store.read(schemas.UNKNOWN_CUSTOMER_CHANGES).select(
        "change_id", "coref"
    )
    assert sorted(collect_tuples(reported_df)) == sorted(unmatched_changes)
    assert len(unmatched_changes) > len({coref for _, coref in unmatched_changes})
