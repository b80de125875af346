"""Duplicate detection and deduplication by key. Null is treated as a regular key value."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_order(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]
) -> DataFrame:
    """Keep the first row for each key in the given sort order.

    Spark plans the filter as a window group limit on both sides of the shuffle. Each map task
    therefore emits at most one row per key, so hot keys don't cause skew.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_rank", rank).filter(F.col("_rank") == 1).drop("_rank")


def dedup_by_min(
    df: DataFrame, keys: Sequence[str], criteria: Sequence[Column]
) -> DataFrame:
    """Keep each key's row with the lowest `criteria`, compared lexicographically with nulls last.

    Slower than `dedup_by_order`, but uses an aggregation, so it also supports streaming.
    """
    sort_key = F.struct(
        *(field for value in criteria for field in (value.isNull(), value))
    )
    payload = F.struct(*(name for name in df.columns if name not in keys))
    deduped_df = df.groupBy(*keys).agg(F.min_by(payload, sort_key).alias("_best"))
    return deduped_df.select(*keys, "_best.*").select(*df.columns)


def dedup_stream(stream: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears. Use update mode.

    A streaming `dropDuplicates` would shuffle all duplicates of a row to one task. An aggregation
    combines them map-side, and a row is new if all its occurrences share one batch timestamp.
    """
    timestamped_df = stream.withColumn("_batch_time", F.current_timestamp())
    is_new = (F.min("_batch_time") == F.max("_batch_time")).alias("_is_new")
    return (
        timestamped_df.groupBy(*stream.columns)
        .agg(is_new)
        .filter("_is_new")
        .drop("_is_new")
    )


def find_duplicate_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that occur more than once, with their `row_count`."""
    return (
        df.groupBy(*keys)
        .agg(F.count("*").alias("row_count"))
        .filter(F.col("row_count") > 1)
    )
