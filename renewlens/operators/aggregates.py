"""Grouped aggregations, grand totals and value counts."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def summarize(
    rows: DataFrame, group_cols: Sequence[Column | str], /, **aggs: Column
) -> DataFrame:
    """Compute the named aggregates per group; always returns one row if `group_cols` is empty."""
    return rows.groupBy(*group_cols).agg(
        *(expr.alias(name) for name, expr in aggs.items())
    )


def summarize_with_totals(
    rows: DataFrame, group_cols: Sequence[Column | str], /, **aggs: Column
) -> DataFrame:
    """Run `summarize` and add an `overall` struct with the sum of each aggregate over all groups.

    The totals are a scalar subquery over the groups. It reuses their shuffle, so the input is
    read once, and unlike an unpartitioned window it doesn't move all groups to one partition.
    """
    grouped_df = summarize(rows, group_cols, **aggs)
    totals = grouped_df.agg(F.struct(*(F.sum(name).alias(name) for name in aggs)))
    return grouped_df.withColumn("overall", totals.scalar())


def value_counts(rows: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Count rows per `column_name` and `raw_value` (including null) of text columns in one scan."""
    unpivoted_df = rows.unpivot([], list(columns), "column_name", "raw_value")
    return summarize(unpivoted_df, ["column_name", "raw_value"], row_count=F.count("*"))


def filter_after_aggregation(counts: DataFrame, condition: Column) -> DataFrame:
    """Filter on grouping keys, blocking predicate pushdown so the filter runs once per group."""
    return counts.filter(F.when(condition, F.col("row_count")) > 0)


def frequent_values(rows: DataFrame, column: str, min_percent: float) -> DataFrame:
    """Return the non-null values found in at least `min_percent` of the rows, with exact counts.

    A first pass with a fixed-size sketch yields at most 200 / `min_percent` candidates, with no
    false negatives. A second pass counts only those, which avoids shuffling all distinct values.
    """
    candidates = rows.freqItems([column], support=min_percent / 200).first()[0]
    candidate_col = F.when(F.col(column).isin(candidates), F.col(column)).alias(column)
    counts = summarize_with_totals(rows, [candidate_col], row_count=F.count("*"))
    return (
        filter_after_aggregation(counts, F.col(column).isNotNull())
        .select(column, "row_count", F.col("overall.row_count").alias("total_rows"))
        .filter(F.col("row_count") * 100 >= F.col("total_rows") * min_percent)
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_col: str) -> DataFrame:
    """Union DataFrames by column name, prepending a `label_col` column with each one's name."""
    labelled_dfs = (
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), labelled_dfs)
