"""Test that streams match batch results across arrival orders, batch boundaries and restarts."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from renewlens import Store
from renewlens.plans.staging import STAGING_TABLES, stage_delivery
from renewlens.sources import files, schemas
from renewlens.sources.tables import read_table
from renewlens.streaming import changes, customers, sql
from renewlens.streaming.sink import TriggerConfig, await_all
from renewlens.streaming.staging import start_staging
from tests import books
from tests.support import (
    cast_to_query_types,
    assert_matches_sql,
    collect_multiset,
    rows_scanned,
    settings,
    collect_tuples,
)

ONE_FILE_PER_BATCH = TriggerConfig(files_per_batch=1)

STREAMS = {
    "clean_renewals": (
        customers.start_clean_renewals,
        "raw_renewals",
        schemas.CLEAN_RENEWALS,
        sql.STREAM_CLEAN_RENEWALS,
    ),
    "client_counts": (
        customers.start_client_counts,
        "raw_supplemental",
        schemas.CLIENT_COUNTS,
        sql.STREAM_CLIENT_COUNTS,
    ),
    "current_statuses": (
        changes.start_current_statuses,
        "renewal_changes",
        schemas.CURRENT_STATUSES,
        sql.STREAM_RENEWAL_STATUS,
    ),
    "daily_outcomes": (
        changes.start_daily_outcomes,
        "renewal_changes",
        schemas.DAILY_OUTCOMES,
        sql.STREAM_DAILY_OUTCOMES,
    ),
    "revenue_at_risk": (
        changes.start_revenue_at_risk,
        "renewal_changes",
        changes.REVENUE_AT_RISK,
        sql.STREAM_REVENUE_AT_RISK,
    ),
}


@pytest.fixture(autouse=True)
def few_state_partitions(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        yield


def crash_while_publishing(monkeypatch, start_queries, after_marker: bool):
    """Run a stream and inject a failure just before or after it writes its next publish marker."""
    create_marker = files.create_marker

    def failing_create_marker(spark, path):
        if "/_published/" not in path:
            return create_marker(spark, path)
        if after_marker:
            create_marker(spark, path)
        raise ConnectionError("simulated crash")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(files, "create_marker", failing_create_marker)
        await_all(*start_queries())


@pytest.mark.parametrize("name", STREAMS)
def test_stream_handles_crashes_and_out_of_order_data(
    spark, tmp_path, monkeypatch, name
):
    monkeypatch.setattr("renewlens.sources.store.MAX_UPSERTS", 2)
    start_stream, source_table, output_table, reference_sql = STREAMS[name]
    tables = books.generate_edge_case_tables()
    rows = random.Random(5).sample(tables[source_table], len(tables[source_table]))
    data_dir = books.write_dataset(
        tmp_path / "data", **{**tables, source_table: rows[:3]}
    )

    def start_queries():
        return [start_stream(spark, data_dir, f"{tmp_path}/out", ONE_FILE_PER_BATCH)]

    await_all(*start_queries())
    for batch_rows in (rows[3:100], rows[100:200], rows[200:]):
        books.write_part_file(data_dir, source_table, batch_rows)
    crash_while_publishing(monkeypatch, start_queries, after_marker=False)
    crash_while_publishing(monkeypatch, start_queries, after_marker=True)
    await_all(*start_queries())

    store = Store(spark, f"{tmp_path}/out")
    assert store.last_number() == 4
    assert_matches_sql(
        cast_to_query_types(store.read(output_table)), reference_sql, data_dir
    )


def test_staging_ingests_each_line_exactly_once_across_restarts(
    spark, tmp_path, monkeypatch
):
    lines = books.generate_edge_case_tables()["extract_lines"]
    data_dir = f"{tmp_path}/data"
    output_dir = f"{tmp_path}/out"
    delivery_dir = schemas.EXTRACT_LINES.path_in(data_dir)

    def start_queries():
        return [start_staging(spark, delivery_dir, output_dir, ONE_FILE_PER_BATCH)]

    def move_then_fail(*args, move=files.move):
        move(*args)
        raise ConnectionError("simulated crash")

    books.write_part_file(data_dir, "extract_lines", lines[1::2])
    await_all(*start_queries())
    books.write_part_file(data_dir, "extract_lines", lines[::2])
    crash_while_publishing(monkeypatch, start_queries, after_marker=False)
    crash_while_publishing(monkeypatch, start_queries, after_marker=True)
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="simulated"
    ):
        patch.setattr(files, "move", move_then_fail)
        await_all(*start_queries())
    assert Store(spark, output_dir).last_number() == 1
    await_all(*start_queries())

    file_loads = Store(spark, output_dir).read(schemas.FILE_LOADS)
    assert_matches_sql(file_loads, sql.STREAM_STAGE_EXTRACTS, data_dir)
    batch_result = stage_delivery(
        spark, delivery_dir, f"{tmp_path}/batch", "in_one_batch"
    )
    for table in STAGING_TABLES:
        assert collect_multiset(
            read_table(spark, output_dir, table)
        ) == collect_multiset(batch_result.read(table))


def test_stream_uses_rocksdb_state_store_without_session_config(
    spark, awkward_dir, tmp_path
):
    await_all(query := customers.start_client_counts(spark, awkward_dir, str(tmp_path)))
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics
    assert spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) is None


@pytest.mark.parametrize(
    "name, stored",
    [("clean_renewals", "client_counts"), ("revenue_at_risk", "clean_renewals")],
)
def test_small_micro_batch_avoids_full_scan_of_stored_table(
    spark, tmp_path, name, stored
):
    start_stream, source_table, *_ = STREAMS[name]
    rows = [{"coref": str(n), "change_id": n, "changed_at": 0} for n in range(1200)]
    tables = {
        "raw_renewals": rows,
        "raw_supplemental": rows,
        "renewal_changes": rows[:1],
    }
    data_dir = books.write_dataset(tmp_path / "data", **tables)
    with settings(spark, {"spark.sql.shuffle.partitions": "4"}):
        await_all(start_stream(spark, data_dir, f"{tmp_path}/out"))
    books.write_part_file(data_dir, source_table, rows[7:8])
    with rows_scanned(spark) as scanned:
        await_all(start_stream(spark, data_dir, f"{tmp_path}/out"))
    assert 0 < scanned[stored] < 400


def test_running_stream_ingests_newly_staged_csv_files(spark, tmp_path):
    delivery_dir = tmp_path / "delivery"
    staging_dir = f"{tmp_path}/staged"
    output_dir = f"{tmp_path}/counted"
    delivery_dir.mkdir()

    def write_and_stage_csv(filename, *corefs):
        (delivery_dir / filename).write_text(
            "header\n" + "".join(f",{coref},,,,\n" for coref in corefs)
        )
        await_all(start_staging(spark, str(delivery_dir), staging_dir))

    write_and_stage_csv("supplemental_1.csv", "a", "b")
    query = customers.start_client_counts(
        spark, staging_dir, output_dir, TriggerConfig(every="100 milliseconds")
    )
    try:
        write_and_stage_csv("supplemental_2.csv", "a")
        query.processAllAvailable()
    finally:
        query.stop()
    counts = Store(spark, output_dir).read(schemas.CLIENT_COUNTS)
    assert sorted(collect_tuples(counts)) == [
        ("a", 2, "Few Clients"),
        ("b", 1, "Signle Client"),
    ]


def test_stream_ingests_file_with_old_modification_time(spark, tmp_path):
    data_dir = tmp_path / "data"
    output_dir = f"{tmp_path}/out"
    books.write_part_file(data_dir, "raw_supplemental", [{"coref": "a"}])
    await_all(customers.start_client_counts(spark, str(data_dir), output_dir))
    books.write_part_file(data_dir, "raw_supplemental", [{"coref": "a"}])
    os.utime(max(data_dir.rglob("part-*")), (86_400, 86_400))
    await_all(customers.start_client_counts(spark, str(data_dir), output_dir))
    assert collect_tuples(Store(spark, output_dir).read("client_counts")) == [
        ("a", 2, "Few Clients")
    ]


def test_renewals_stream_supports_large_price_list(spark, make_book, tmp_path):
    book = make_book(
        raw_prices=[{"band": f"Band {n}", "price": f"£{n}"} for n in range(200)],
        raw_renewals=[
            {"coref": "a", "product": "Plan Band 150"},
            {"coref": "b", "price": "7"},
        ],
    )
    await_all(customers.start_clean_renewals(spark, book.data_dir, str(tmp_path)))
    stored_df = Store(spark, str(tmp_path)).read(schemas.CLEAN_RENEWALS)
    assert collect_multiset(stored_df) == collect_multiset(book.renewals)
    assert sorted(collect_tuples(stored_df.select("coref", "price"))) == [
        ("a", 150),
        ("b", 7),
    ]


def test_stream_rejects_existing_store_without_checkpoint(spark, awkward_dir, tmp_path):
    with Store(spark, str(tmp_path)).publish():
        pass
    with pytest.raises(RuntimeError, match="no saved progress"):
        customers.start_client_counts(spark, awkward_dir, str(tmp_path))
