"""Detect hot keys that are too large for one task, and salt them in skewed joins.

Aggregations need no salting, because partial aggregation reduces a hot key before the shuffle.
Joins and windows send all rows of a key to one task, and adaptive query execution (AQE) can split
neither a window nor a join whose other side comes directly from an aggregation.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from renewlens.session import materialize

HOT_KEY_ROWS_SETTING = "spark.renewlens.hotKeyRows"
DEFAULT_HOT_KEY_ROWS = 10_000

# Any key beyond this limit holds under 1/10,000 of the rows and is not treated as hot.
MAX_HOT_KEYS = 10_000

# Number of salt buckets per hot key. AQE splits any bucket that is still too large.
SALTS = 1024

# Expected number of sampled rows for a key at the hot-key threshold.
_PROBES_PER_HOT_KEY = 100

# Assuming wide rows underestimates the row count, which errs towards a larger sample.
_WIDE_ROW_BYTES = 500
_UNKNOWN_SIZE = 2**63 - 1

# A frequent-items sketch with this many counters per partition misses no hot key.
_COUNTERS_PER_PARTITION = 8


def get_min_hot_key_rows(spark: SparkSession) -> int:
    """Return the session's minimum row count for a key to be considered hot."""
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(rows: DataFrame, keys: Sequence[str]) -> Column | None:
    """Return a non-null predicate on `keys` that matches hot keys, or None if there are none.

    A key is hot if it reaches the row threshold and has more rows than an average shuffle
    partition. One job estimates this from a sample of the key columns, whose size scales with the
    partition count rather than the row count. The estimate only selects between two equivalent
    plans, so estimation errors affect performance but never results.
    """
    spark = rows.sparkSession
    threshold = _hot_key_threshold(rows)
    fraction = min(1.0, _PROBES_PER_HOT_KEY / threshold)
    key_hash = F.xxhash64(*keys)
    sample_df = (
        rows.select(*keys)
        .sample(fraction, seed=0)
        .select(key_hash.alias("fingerprint"))
    )
    # The rollup adds the total sample size as a row with a null fingerprint.
    top_counts = dict(
        sample_df.rollup("fingerprint")
        .count()
        .filter(F.col("count") >= threshold * fraction)
        .orderBy(F.desc("count"))
        .take(MAX_HOT_KEYS + 1)
    )
    avg_partition_rows = top_counts.pop(None, 0) / _get_shuffle_partitions(spark)
    hot_hashes = [
        key for key, count in top_counts.items() if count > avg_partition_rows
    ]
    return key_hash.isin(hot_hashes) if hot_hashes else None


def materialize_with_hot_keys(
    rows: DataFrame, key: str
) -> tuple[DataFrame, Column | None]:
    """Materialize `rows` and detect hot keys in a single job. The rows must be distinct.

    Key frequencies are estimated by a top-k sketch over a sample of the rows during the write.
    """
    spark = rows.sparkSession
    key_hash = F.xxhash64(key)
    obs = Observation()
    threshold = _hot_key_threshold(rows)
    stride = max(int(threshold / _PROBES_PER_HOT_KEY), 1)
    sampled_hash = F.when(F.hash(*rows.columns) % stride == 0, key_hash)
    # Reserve one slot for null, which represents the unsampled rows.
    k = min(_get_shuffle_partitions(spark), MAX_HOT_KEYS) + 1
    top_k = F.call_function(
        "approx_top_k", sampled_hash, F.lit(k), F.lit(_COUNTERS_PER_PARTITION * k)
    )
    stored_df = materialize(
        rows.observe(obs, top_k.alias("largest"), F.count("*").alias("rows"))
    )
    threshold = max(threshold, obs.get["rows"] / _get_shuffle_partitions(spark))
    hot_hashes = [
        h for h, n in obs.get["largest"] if h is not None and n * stride >= threshold
    ]
    return stored_df, key_hash.isin(hot_hashes) if hot_hashes else None


def join_many_to_one(
    df: DataFrame, dim_df: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join `df` to `dim_df`, which has at most one row per join key, salting any hot keys.

    `how` is inner, left, left_semi or left_anti.
    """
    return salted_join(find_hot_keys(df, [key]), df, dim_df, key, how)


def salted_join(
    is_hot: Column | None,
    df: DataFrame,
    dim_df: DataFrame,
    key: str,
    how: str = "inner",
    num_salts: int = SALTS,
) -> DataFrame:
    """Run a many-to-one join using a hot-key predicate precomputed by `find_hot_keys`.

    The rows of a hot key are distributed across salt buckets, and its row in `dim_df` is replicated
    for each salt. The salt is deterministic, so a retried task partitions its rows the same way.
    """
    if is_hot is None:
        return df.join(dim_df, key, how)
    salt = F.pmod(F.hash(F.spark_partition_id(), *df.columns), F.lit(num_salts))
    all_salts = F.when(is_hot, F.sequence(F.lit(0), F.lit(num_salts - 1))).otherwise(
        F.lit([0])
    )
    salted_df = df.withColumn("_salt", F.when(is_hot, salt).otherwise(0))
    replicated_df = dim_df.withColumn("_salt", F.explode(all_salts))
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _hot_key_threshold(rows: DataFrame) -> float:
    """Return the hot-key row threshold. Smaller keys fit in a normal-sized task for this input."""
    spark = rows.sparkSession
    return max(
        get_min_hot_key_rows(spark),
        _input_bytes(rows) / _WIDE_ROW_BYTES / _get_shuffle_partitions(spark),
    )


def _input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the largest stored table in the DataFrame's logical plan."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(leaf.computeStats().sizeInBytes())
        for leaf in map(leaves.apply, range(leaves.size()))
        if leaf.nodeName() == "LogicalRelation"
    )
    return max((size for size in sizes if size < _UNKNOWN_SIZE), default=0)
