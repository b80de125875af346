"""Distributed ROW_NUMBER, NTILE and LEAD that avoid sorting a large group in a single task."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.operators.joins import join_null_safe
from renewlens.operators.skew import find_hot_keys
from renewlens.session import materialize

Order = Sequence[Column | str]

# monotonically_increasing_id stores a row's index within its partition in this many low bits.
_INDEX_BITS = 33


def sort_with_tiebreaker(df: DataFrame, order_by: Order) -> DataFrame:
    """Sort with a tiebreaker so that repeated sort keys don't skew the range partitioning."""
    return _with_partition_id(df).orderBy(*order_by, "_origin").drop("_origin")


def with_global_index(
    df: DataFrame, order_by: Order, output_col: str
) -> tuple[DataFrame, int]:
    """Add a 0-based global index in the given order; return the DataFrame and its row count.

    Rows are range-partitioned and numbered within each partition, then offset by the sizes of
    the preceding partitions. Only those sizes are collected. Materializing the rows pins the range
    boundaries, which Spark would otherwise resample on each evaluation.
    """
    indexed_df = materialize(
        _with_partition_id(df)
        .repartitionByRange(*order_by, "_origin")
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.monotonically_increasing_id().alias(output_col))
    )
    partition_id = F.shiftright(output_col, _INDEX_BITS).cast("int")
    local_index = F.col(output_col).bitwiseAND(2**_INDEX_BITS - 1)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = [
        0,
        *accumulate(sizes.get(p, 0) for p in range(max(sizes, default=0) + 1)),
    ]
    return (
        indexed_df.withColumn(output_col, F.lit(offsets)[partition_id] + local_index),
        offsets[-1],
    )


def with_ntile(
    df: DataFrame, order_by: Order, num_buckets: int, output_col: str
) -> DataFrame:
    """Add a distributed NTILE, splitting the ordered rows into buckets 1 to `num_buckets`.

    If the rows don't divide evenly, the first buckets each get one extra row.
    """
    indexed_df, row_count = with_global_index(df, order_by, output_col)
    size, remainder = divmod(row_count, num_buckets)
    position = F.col(output_col)
    bucket = F.when(
        position < remainder * (size + 1), F.floor(position / (size + 1))
    ).otherwise(F.floor((position - remainder) / max(size, 1)))
    return indexed_df.withColumn(output_col, (bucket + 1).cast("int"))


def with_row_number(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Add `row_num`, the 1-based row number within each key, and `copies`, the key's row count."""
    window = Window.partitionBy(*keys)
    window_cols = {
        "row_num": F.row_number().over(window.orderBy(*order_by)).cast("long"),
        "copies": F.count("*").over(window),
    }
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumns(window_cols)

    hot_df, _ = with_global_index(df.filter(is_hot), [*keys, *order_by], "_position")
    # Safe to broadcast: one row per hot key, so at most MAX_HOT_KEYS rows.
    key_stats = hot_df.groupBy(*keys).agg(
        F.min("_position").alias("_first"), F.count("*").alias("copies")
    )
    numbered_df = join_null_safe(hot_df, F.broadcast(key_stats), keys, "inner").select(
        *df.columns,
        (F.col("_position") - F.col("_first") + 1).alias("row_num"),
        "copies"
    )
    return df.filter(~is_hot).withColumns(window_cols).unionByName(numbered_df)


def with_next(
    df: DataFrame, keys: Sequence[str], order_by: Order, columns: Sequence[str]
) -> DataFrame:
    """Add `next`, a struct of `columns` from the key's following row; null on its last row."""
    payload = F.struct(*columns)
    lead_col = F.lead(payload).over(Window.partitionBy(*keys).orderBy(*order_by))
    is_hot = find_hot_keys(df, keys)
    if is_hot is None:
        return df.withColumn("next", lead_col)

    hot_df, _ = with_global_index(df.filter(is_hot), [*keys, *order_by], "_position")
    prev_position = (F.col("_position") - 1).alias("_position")
    next_df = hot_df.select(*keys, prev_position, payload.alias("next"))
    joined_df = join_null_safe(hot_df, next_df, [*keys, "_position"], "left").drop(
        "_position"
    )
    return df.filter(~is_hot).withColumn("next", lead_col).unionByName(joined_df)


def _with_partition_id(df: DataFrame) -> DataFrame:
    """Add the partition ID as a tiebreaker that splits exact duplicates and is stable on retry."""
    return df.withColumn("_origin", F.spark_partition_id())
