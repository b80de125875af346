"""Tests for generic operators against built-in windows, plain joins and brute-force results."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from renewlens.operators import skew
from renewlens.operators.aggregates import (
    frequent_values,
    summarize,
    summarize_with_totals,
)
from renewlens.operators.dedup import dedup_by_order, dedup_by_min
from renewlens.operators.distribution import histogram, mean, quantile
from renewlens.operators.hierarchy import with_roots
from renewlens.operators.joins import join_null_safe
from renewlens.operators.lookup import Lookup
from renewlens.operators.ordering import (
    with_ntile,
    with_row_number,
    sort_with_tiebreaker,
    with_next,
)
from tests.support import (
    NO_BROADCAST,
    collect_multiset,
    make_df,
    settings,
    collect_tuples,
)


@pytest.fixture
def lopsided(spark):
    """Return 3,000 skewed rows: a third with key 0, a third with a null key, many duplicated."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, 0).when(row_id % 3 == 1, row_id % 499 + 1)
    value = F.when(row_id % 11 > 0, row_id % 7)
    return spark.range(3000, numPartitions=12).select(
        key.alias("key"), value.alias("value")
    )


def largest_partition_share(df) -> float:
    partition_ids = (
        df.select("*", F.spark_partition_id().alias("partition")).toPandas().partition
    )
    return partition_ids.value_counts(normalize=True).max()


def test_find_hot_keys_detects_skewed_keys(lopsided, small_keys_are_hot):
    hot_df = lopsided.where(skew.find_hot_keys(lopsided, ["key"]))
    assert set(collect_tuples(hot_df.select("key"))) == {(0,), (None,)}


def test_small_table_has_no_hot_keys(lopsided):
    assert skew.find_hot_keys(lopsided, ["key"]) is None


def test_frequent_key_is_hot_only_if_it_exceeds_partition_size(spark):
    uniform_key = F.col("id") % 30
    df = spark.range(900_000).select(
        uniform_key.alias("even"), F.least(uniform_key, F.lit(20)).alias("key")
    )
    assert skew.find_hot_keys(df, ["even"]) is None
    assert collect_tuples(
        df.where(skew.find_hot_keys(df, ["key"])).select("key").distinct()
    ) == [(20,)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_plain_join(spark, lopsided, small_keys_are_hot, how):
    dim_df = spark.range(0, 500, 2).select(
        F.col("id").alias("key"), (F.col("id") * 2).alias("double")
    )
    salted_df = skew.join_many_to_one(lopsided, dim_df, "key", how)
    assert collect_multiset(salted_df) == collect_multiset(
        lopsided.join(dim_df, "key", how)
    )


def test_salted_join_spreads_hot_keys(spark, lopsided, small_keys_are_hot):
    dim_df = spark.range(500).toDF("key")
    with settings(spark, NO_BROADCAST):
        assert largest_partition_share(lopsided.join(dim_df, "key", "left")) > 1 / 3
        assert (
            largest_partition_share(
                skew.join_many_to_one(lopsided, dim_df, "key", "left")
            )
            < 0.2
        )


@pytest.mark.parametrize("max_hot_keys", [1, 10])
def test_with_row_number_matches_window(
    lopsided, small_keys_are_hot, monkeypatch, max_hot_keys
):
    monkeypatch.setattr(skew, "MAX_HOT_KEYS", max_hot_keys)
    order_by = [F.desc_nulls_first("value")]
    window = Window.partitionBy("key")
    expected_df = lopsided.select(
        "*", F.row_number().over(window.orderBy(*order_by)), F.count("*").over(window)
    )
    assert collect_multiset(
        with_row_number(lopsided, ["key"], order_by)
    ) == collect_multiset(expected_df)


def test_row_number_and_sort_spread_duplicates_across_partitions(
    spark, small_keys_are_hot
):
    duplicates_df = spark.range(4000, numPartitions=16).select(
        F.sign(F.col("id") + 1).alias("key")
    )
    assert (
        largest_partition_share(with_row_number(duplicates_df, ["key"], ["key"])) < 0.2
    )
    assert largest_partition_share(sort_with_tiebreaker(duplicates_df, ["key"])) < 0.2


def test_with_next_matches_lead(lopsided, small_keys_are_hot):
    lead = F.lead(F.struct("value")).over(Window.partitionBy("key").orderBy("value"))
    actual_df = with_next(lopsided, ["key"], ["value"], ["value"])
    assert collect_multiset(actual_df) == collect_multiset(lopsided.select("*", lead))


@pytest.mark.parametrize("size", [0, 3, 10, 23, 1004])
def test_with_ntile_matches_window(spark, small_keys_are_hot, size):
    df = spark.range(size).withColumn("value", F.nullif(F.col("id") % 5, F.lit(3)))
    order_by = [F.desc_nulls_first("value"), "id"]
    expected_df = df.select("*", F.ntile(10).over(Window.orderBy(*order_by)))
    assert collect_multiset(with_ntile(df, order_by, 10, "bucket")) == collect_multiset(
        expected_df
    )


def test_dedup_strategies_match_and_are_idempotent(lopsided):
    order_by = [F.asc_nulls_last("value")]
    deduped_df = dedup_by_order(lopsided, ["key"], order_by)
    assert deduped_df.count() == lopsided.select("key").distinct().count()
    assert collect_multiset(
        dedup_by_min(lopsided, ["key"], [F.col("value")])
    ) == collect_multiset(deduped_df)
    assert collect_multiset(
        dedup_by_order(deduped_df, ["key"], order_by)
    ) == collect_multiset(deduped_df)


@pytest.mark.parametrize("max_inline", [0, 10])
def test_lookup_fills_matched_rows_even_with_null(spark, max_inline):
    lookup_df = make_df(
        spark, "band string, price int", [("A", 100), ("H", None), (None, 5)]
    )
    df = make_df(
        spark,
        "id int, band string, price int",
        [(1, "A", 75), (2, "A", None), (3, "H", 75), (4, "Z", 75), (5, None, 75)],
    )
    lookup = Lookup(lookup_df, "band", "price", max_inline)
    assert lookup.fill(df).columns == df.columns
    assert [r.price for r in lookup.fill(df).sort("id").collect()] == [
        100,
        100,
        None,
        75,
        75,
    ]
    nulls_filled_df = lookup.fill(df, only_null=True)
    assert [r.price for r in nulls_filled_df.sort("id").collect()] == [
        75,
        100,
        75,
        75,
        75,
    ]


def test_null_safe_join_matches_null_keys(spark):
    left_df = make_df(spark, "key int, a int", [(None, 1), (1, 2)])
    right_df = make_df(spark, "key int, b int", [(None, 3), (2, 4)])
    joined_df = join_null_safe(left_df, right_df, ["key"], "full")
    assert set(collect_tuples(joined_df)) == {(None, 1, 3), (1, 2, None), (2, None, 4)}


def test_quantiles_interpolate_and_skip_nulls(spark):
    values = {
        "a": [1, 2, 4, 9, None],
        "b": [None],
        "c": [-(2**31), 2**31 - 1],
        None: [5, 5, 6],
    }
    df = make_df(
        spark, "key string, n int", [(k, n) for k, ns in values.items() for n in ns]
    )
    stats_df = summarize(
        histogram(df, ["key"], "n"),
        ["key"],
        avg=mean(2),
        p50=quantile(0.5),
        p75=quantile(0.75),
    )
    assert set(collect_tuples(stats_df)) == {
        ("a", 4.0, 3.0, 5.25),
        ("b", None, None, None),
        ("c", -0.5, -0.5, 1073741823.25),
        (None, 5.33, 5.0, 5.5),
    }


def test_totals_include_groups_filtered_out_downstream(lopsided):
    summary_df = summarize_with_totals(lopsided, ["key"], n=F.count("*"))
    assert collect_tuples(
        summary_df.where(F.col("key") == 0).select("n", "overall.n")
    ) == [(1000, 3000)]


def test_frequent_values_are_exact_at_threshold(spark):
    row_id = F.col("id")
    at_threshold = row_id % 100 == 0
    below_threshold = (row_id % 100 == 1) & (row_id > 1)
    value = (
        F.when(at_threshold, -1)
        .when(below_threshold, -2)
        .otherwise(row_id)
        .alias("value")
    )
    df = spark.range(70_000, numPartitions=7).select(value)
    assert collect_tuples(frequent_values(df, "value", min_percent=1)) == [
        (-1, 700, 70_000)
    ]


def test_with_roots_matches_naive_parent_traversal(spark, small_keys_are_hot):
    rng = random.Random(3)
    parents = {n: n - 1 for n in range(130)}
    parents |= {200 + n: 200 + (n + 1) % 8 for n in range(8)}
    parents |= {210: 210, 211: 205, 212: None, None: 129}
    parents |= {
        n: rng.choice([0, 0, 211, 999, None, n - 1, n + 1]) for n in range(300, 600)
    }

    def find_root(start):
        node, visited = start, {start}
        while parents[node] is not None and parents[node] in parents:
            node = parents[node]
            if node in visited:
                return start, None, None, True
            visited.add(node)
        return start, node, len(visited) - 1, False

    nodes_df = make_df(spark, "id int, parent int", parents.items())
    roots_df = with_roots(nodes_df, "id", F.col("parent")).drop("parent")
    assert sorted(collect_tuples(roots_df), key=repr) == sorted(
        map(find_root, parents), key=repr
    )
