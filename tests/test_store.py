"""Tests for release publishing, upserts and catalog namespaces."""

from dataclasses import replace
from pathlib import Path

import pytest

from renewlens import Store
from renewlens.sources import store as store_module
from renewlens.sources.catalog import recreate_namespace
from renewlens.sources.schemas import INT, TEXT, Table, columns
from tests.support import (
    NO_BROADCAST,
    collect_multiset,
    final_plan,
    make_df,
    rows_scanned,
    settings,
    collect_tuples,
)

SCORES = Table("scores", columns(name=TEXT, score=INT), key=("name",))


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, str(tmp_path / "a store"))


def scores(spark, scores_by_name):
    return make_df(spark, "name string, score int", scores_by_name.items())


def write(store, scores_by_name, table=SCORES):
    with store.publish() as release:
        release.write(table, scores(store.spark, scores_by_name))
    return release


def upsert(store, scores_by_name):
    with store.publish() as release:
        release.upsert(SCORES, scores(store.spark, scores_by_name))
    return release


def test_missing_release_or_table_raises(store):
    with pytest.raises(FileNotFoundError):
        store.snapshot()
    write(store, {"a": 1})
    with pytest.raises(FileNotFoundError):
        store.read("other")


def test_failed_job_leaves_published_table_unchanged(spark, store):
    write(store, {"a": 1})
    with pytest.raises(ZeroDivisionError), store.publish() as release:
        release.write(SCORES, scores(spark, {"a": 2}))
        raise ZeroDivisionError
    assert collect_tuples(store.read(SCORES)) == [("a", 1)]
    write(store, {"a": 3})
    assert collect_tuples(store.read(SCORES)) == [("a", 3)]


def test_snapshot_is_isolated_from_later_releases(store):
    write(store, {"a": 1})
    snapshot = store.snapshot()
    write(store, {"a": 2})
    assert collect_tuples(snapshot.read(SCORES)) == [("a", 1)]


def test_publish_fails_on_concurrent_write_conflict(spark, store):
    with pytest.raises(
        RuntimeError, match="Another job"
    ), store.publish() as stale_release:
        stale_release.write(SCORES, scores(spark, {"slow": 1}))
        write(store, {"fast": 1})
    assert collect_tuples(store.read(SCORES)) == [("fast", 1)]


def test_upserts_apply_in_order_across_compactions(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 3)
    expected = {"a": 0, "b": 0, None: 0}
    base_release = write(store, expected)
    for updates in [
        {"a": 1},
        {"a": None, None: 2},
        {"c": 3},
        {},
        {"c": 5, "d": 5},
        {"b": 6},
    ]:
        upsert(store, updates)
        expected |= updates
        assert sorted(collect_tuples(store.read(SCORES)), key=repr) == sorted(
            expected.items(), key=repr
        )
    assert base_release.folder in store.obsolete_folders()
    write(store, {"z": 9})
    assert collect_tuples(store.read(SCORES)) == [("z", 9)]


def test_small_upserts_are_compacted_without_rewriting_base_table(
    spark, store, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 6)
    expected = {str(n): 0 for n in range(500)}
    base_release = write(store, expected)
    for batch in range(1, 21):
        upsert(store, updates := {str(batch % 7): batch, f"new {batch}": batch})
        expected |= updates

    obsolete = store.obsolete_folders()
    assert base_release.folder not in obsolete and len(obsolete) >= 20 - 6
    assert (
        len(list(Path(store.root.removeprefix("file:")).glob("*/scores.parquet"))) == 1
    )
    current_df = store.read(SCORES)
    assert sorted(collect_tuples(current_df)) == sorted(expected.items())
    assert not any(
        Path(folder).name in file
        for folder in obsolete
        for file in current_df.inputFiles()
    )


def test_upsert_applies_in_same_release_as_base_write(spark, store):
    with store.publish() as release:
        release.write(SCORES, scores(spark, {"a": 0}))
        release.upsert(SCORES, scores(spark, {"a": 1}))
    assert collect_tuples(store.read(SCORES)) == [("a", 1)]


def test_large_upserts_are_compacted_into_base_table(store, monkeypatch):
    monkeypatch.setattr(store_module, "MAX_UPSERTS", 2)
    write(store, {"a": 0, "b": 0})
    upsert(store, {"a": 1})
    upsert(store, {"c": 2})
    assert "Join" not in final_plan(store.read(SCORES))
    assert sorted(collect_tuples(store.read(SCORES))) == [("a", 1), ("b", 0), ("c", 2)]


def test_key_lookup_avoids_full_scan_or_shuffle_of_bucketed_table(spark, store):
    bucketed = replace(SCORES, bucketed=True)
    write(store, {str(n): n for n in range(4000)}, bucketed)
    few_keys_df, many_keys_df = (
        scores(spark, {str(n): None for n in range(size)}) for size in (2, 2000)
    )
    with rows_scanned(spark) as scanned:
        assert sorted(
            collect_tuples(store.snapshot().read_matching(bucketed, few_keys_df))
        ) == [("0", 0), ("1", 1)]
    assert 0 < scanned["scores"] < 4000 / 3
    with settings(spark, NO_BROADCAST):
        plan = final_plan(store.snapshot().read_matching(bucketed, many_keys_df))
    assert "Bucketed: true" in plan and plan.count("Exchange hashpartitioning") == 1

    upsert(store, {"1": -1, "3999": -1})
    for keys_df in (few_keys_df, many_keys_df):
        expected = store.read(SCORES).join(keys_df, "name", "left_semi")
        assert collect_multiset(
            store.snapshot().read_matching(bucketed, keys_df)
        ) == collect_multiset(expected)
    assert not any(
        table.name.startswith("renewlens_") for table in spark.catalog.listTables()
    )


def test_reading_upserted_table_requires_key(store):
    write(store, {"a": 1, "b": 1})
    upsert(store, {"a": 2})
    with pytest.raises(ValueError, match="with a key"):
        store.read(SCORES.name)


def test_obsolete_folders_lists_only_superseded_releases(spark, store):
    write(store, {"x": 1}, "other")
    superseded_releases = [write(store, {"a": 1}), upsert(store, {"a": 2})]
    write(store, {"a": 3})
    upsert(store, {"b": 4})
    with store.publish() as pending_release:
        pending_release.write(SCORES, scores(spark, {}))
        assert store.obsolete_folders() == [
            release.folder for release in superseded_releases
        ]


def test_recreate_namespace_updates_table_locations_without_deleting_files(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path / "it's here"))
    recreate_namespace(spark, "scoreboard", write(store, {"a": 1}).folder, [SCORES])
    assert collect_tuples(spark.table("scoreboard.scores")) == [("a", 1)]
    paths_before = set(tmp_path.rglob("*"))
    recreate_namespace(spark, "scoreboard", write(store, {"a": 2}).folder, [SCORES])
    assert collect_tuples(spark.table("scoreboard.scores")) == [("a", 2)]
    assert all(map(Path.exists, paths_before))


def test_recreate_namespace_rejects_externally_owned_namespace(spark, store, tmp_path):
    spark.sql(f"CREATE DATABASE finance LOCATION '{tmp_path}/finance'")
    with pytest.raises(ValueError, match="finance"):
        recreate_namespace(spark, "finance", write(store, {"a": 1}).folder, [SCORES])
