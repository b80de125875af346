"""Exact means and quantiles of integer columns, for groups of any size.

Spark's exact `percentile` holds a group's values in one task's memory. Here rows are first
counted per value and quantiles are computed from the cumulative counts, so a task only sorts
one row per distinct value and can spill to disk:

    summarize(histogram(df, ["band"], "clients"), ["band"], median=quantile(0.5))
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.functions.numbers import rounded_ratio
from renewlens.operators.aggregates import summarize


def histogram(
    df: DataFrame, group_cols: Sequence[str], column: str, **aggs: Column
) -> DataFrame:
    """Return one row per group and `value` of the column, with its `frequency` and any `aggs`.

    `reached` is the cumulative count of the group's non-null values; `population` is their total.
    """
    value = F.col(column).alias("value")
    counts = summarize(df, [*group_cols, value], frequency=F.count("*"), **aggs)
    non_null_count = F.sum(F.when(F.col("value").isNotNull(), F.col("frequency")))
    window = Window.partitionBy(*group_cols)
    return counts.withColumns(
        {
            "reached": non_null_count.over(window.orderBy("value")),
            "population": non_null_count.over(window),
        }
    )


def mean(places: int) -> Column:
    """Aggregate a histogram to the exact mean of its non-null values, rounded to `places`."""
    total = F.sum(F.col("value").cast("decimal(19,0)") * F.col("frequency"))
    return rounded_ratio(total, F.max("population"), places)


def quantile(p: float) -> Column:
    """Aggregate a histogram to the linearly interpolated value at position p * (n - 1)."""
    position = (F.col("population") - 1) * p
    lower, upper = (
        F.min(F.when(F.col("reached") > index, F.col("value"))).cast("double")
        for index in (F.floor(position), F.ceil(position))
    )
    return lower + (upper - lower) * F.max(position % 1)
