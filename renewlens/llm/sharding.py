"""Size-balanced sharding with a k-d tree over metadata, using only DataFrame operations.

Each node is split along its widest dimension at the byte-weighted median, so a shard covers a
compact bounding box of metadata and a filtered read can skip most shards. A node with an odd shard
count is split slightly off the median. All nodes of a level are split together, using histograms
that are iteratively refined around their medians. Each level takes a few scans of a narrow table,
and the data collected to the driver is proportional to the number of shards.
"""

import math
from collections import defaultdict
from collections.abc import Mapping
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from renewlens.llm.frames import (
    literal_array,
    materialize_and_clean_shuffle,
    with_document,
)
from renewlens.operators.ordering import with_global_index
from renewlens.operators.skew import join_many_to_one

MAX_SHARDS = 1 << 18

# A key is a coordinate followed by a tie-breaking row hash, so a split can separate equal values.
_COORDINATE_BITS, _TIE_BITS = 30, 32
_MAX_KEY_SENTINEL = 2**63 - 1
_BINS_PER_PASS, _MIN_BINS_PER_NODE = 1 << 13, 16


def assign_shards(
    df: DataFrame,
    size: Column,
    dimensions: Mapping[str, Column],
    *,
    target_bytes: int = 1 << 30,
    shards: int | None = None,
    tolerance: float = 0.002,
) -> DataFrame:
    """Assign a 0-based `shard` and `slot` to each row of document metadata.

    The shard count is `shards` if given, otherwise it is derived from `target_bytes`. A split point
    is off by at most half a row, or by half of `tolerance` times the shard size in bytes. A
    dimension's width is its fraction of the full range if numeric, and of the distinct values
    otherwise. Null, NaN and infinite values sort first, and a null or negative size counts as 0.

    Exact duplicate rows go to the same shard. Small inputs can leave shards empty. Slots are
    contiguous and sorted by the input columns. The result does not depend on partitioning.
    """
    if not dimensions or target_bytes < 1:
        raise ValueError("Sharding needs a dimension and a positive target.")
    points = materialize_and_clean_shuffle(_with_keys(df, size, dimensions))
    total_bytes = points.agg(F.sum("bytes")).first()[0] or 0
    shards = max(1, math.ceil(total_bytes / target_bytes)) if shards is None else shards
    if not 1 <= shards <= MAX_SHARDS:
        raise ValueError(f"There must be 1 to {MAX_SHARDS} shards, not {shards}.")

    tree = _build_kd_tree(
        points, len(dimensions), shards, tolerance * total_bytes / shards
    )
    shard = literal_array([node.first_shard for node in tree], "int")[_find_leaf(tree)]
    indexed, _ = with_global_index(
        points.select("row", shard.alias("shard")), ["shard", "row"], "slot"
    )
    row_counts = dict(indexed.groupBy("shard").count().collect())
    shard_offsets = literal_array(
        accumulate((row_counts.get(s, 0) for s in range(shards)), initial=0), "long"
    )
    passthrough_columns = [
        name for name in df.columns if name.lower() not in ("shard", "slot")
    ]
    return indexed.select(
        *(F.col("row")[name].alias(name) for name in passthrough_columns),
        "shard",
        (F.col("slot") - shard_offsets[F.col("shard")]).alias("slot"),
    )


def write_shards(docs: DataFrame, assignment: DataFrame, path: str) -> None:
    """Write each shard's documents, in slot order, as one Parquet file in `path`/shard=<n>.

    `assignment` needs `doc_id`, `text_hash`, `shard` and `slot`. Any existing `shard` column in
    `docs` is replaced.
    """
    assigned_docs = with_document(
        assignment.select("doc_id", "text_hash", "shard", "slot"), docs
    )
    columns = [
        F.col("document")[name].alias(name) for name in docs.drop("shard").columns
    ]
    sorted_docs = assigned_docs.repartition("shard").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_docs.select(*columns, "shard").write.partitionBy("shard").parquet(path)


@dataclass
class _KdNode:
    """A k-d tree node covering `shards` shards. A leaf's `left` index points to itself."""

    first_shard: int
    shards: int
    left: int
    axis: int = 0
    cut: int = _MAX_KEY_SENTINEL


@dataclass(frozen=True)
class _SplitSearch:
    """Search state for a split point that lies `bytes` into the key range `low` to `high`."""

    low: int = 0
    high: int = -1
    bytes: float = 0.0


def _with_keys(
    df: DataFrame, size: Column, dimensions: Mapping[str, Column]
) -> DataFrame:
    """Return each `row` with its size in `bytes` and its `keys`, one integer per dimension."""
    axes = [f"axis_{i}" for i in range(len(dimensions))]
    base = materialize_and_clean_shuffle(
        df.select(
            F.struct("*").alias("row"),
            F.greatest(size.cast("long"), F.lit(0)).alias("bytes"),
            *(value.alias(axis) for axis, value in zip(axes, dimensions.values())),
        )
    )
    points, fractions = base, []
    for axis in axes:
        if isinstance(base.schema[axis].dataType, NumericType):
            value = F.when(
                F.abs(F.col(axis).cast("double")) < math.inf, F.col(axis).cast("double")
            )
            low, high = (
                bound or 0.0 for bound in base.agg(F.min(value), F.max(value)).first()
            )
            fractions.append((value - low) / (high - low or 1.0))
        else:
            ranks, distinct_count = with_global_index(
                base.select(axis).distinct(), [axis], f"{axis}_rank"
            )
            points = join_many_to_one(points, ranks, axis, "left")
            fractions.append(F.col(f"{axis}_rank") / max(distinct_count - 1, 1))
    tiebreaker = F.pmod(F.xxhash64("row"), F.lit(1 << _TIE_BITS))
    coordinates = (
        F.zeroifnull(F.floor(fraction * 2**_COORDINATE_BITS) + 1)
        for fraction in fractions
    )
    keys = F.array(
        *(F.shiftleft(coordinate, _TIE_BITS) + tiebreaker for coordinate in coordinates)
    )
    return points.select("row", "bytes", keys.alias("keys"))


def _build_kd_tree(
    points: DataFrame, num_axes: int, shards: int, tolerance_bytes: float
) -> list[_KdNode]:
    tree = [_KdNode(first_shard=0, shards=shards, left=0)]
    for _ in range(math.ceil(math.log2(shards))):
        searches = {}
        for stats in _compute_leaf_stats(points, tree, num_axes):
            node = tree[stats.node]
            if node.shards > 1:
                widths = [
                    (high >> _TIE_BITS) - (low >> _TIE_BITS)
                    for low, high in stats.ranges
                ]
                node.axis = widths.index(max(widths))
                left_bytes = stats.bytes * (node.shards // 2) / node.shards
                searches[stats.node] = _SplitSearch(
                    *stats.ranges[node.axis], left_bytes
                )
        for node_id, split_point in sorted(
            _find_split_points(points, tree, searches, tolerance_bytes).items()
        ):
            node = tree[node_id]
            left_shards = tree[node_id].shards // 2
            node.cut, node.left = split_point, len(tree)
            tree.append(_KdNode(node.first_shard, left_shards, len(tree)))
            tree.append(
                _KdNode(
                    node.first_shard + left_shards, node.shards - left_shards, len(tree)
                )
            )
    return tree


def _find_leaf(tree: list[_KdNode]) -> Column:
    """Traverse the tree with a row's keys and return the index of its leaf."""
    left_children = literal_array([node.left for node in tree], "int")
    axes = literal_array([node.axis for node in tree], "int")
    split_points = literal_array([node.cut for node in tree], "long")
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(tree[0].shards.bit_length())),
        F.lit(0),
        lambda node, _: left_children[node]
        + (F.col("keys")[axes[node]] >= split_points[node]).cast("int"),
    )


def _compute_leaf_stats(
    points: DataFrame, tree: list[_KdNode], num_axes: int
) -> list[Row]:
    """Collect the total bytes and per-dimension key range of each non-empty leaf."""
    keys = [F.col("keys")[axis] for axis in range(num_axes)]
    ranges = F.array(
        *(F.struct(F.min(key).alias("low"), F.max(key).alias("high")) for key in keys)
    )
    leaves = points.groupBy(_find_leaf(tree).alias("node"))
    return leaves.agg(F.sum("bytes").alias("bytes"), ranges.alias("ranges")).collect()


def _find_split_points(
    points: DataFrame,
    tree: list[_KdNode],
    searches: dict[int, _SplitSearch],
    tolerance_bytes: float,
) -> dict[int, int]:
    """Refine the bin containing each split point until it has one key or is within tolerance."""
    split_points = {}
    while searches:
        next_searches = {}
        for node_id, bins in _compute_histograms(points, tree, searches).items():
            remaining_bytes = searches[node_id].bytes
            for low, high, bin_bytes in sorted(bins):
                if remaining_bytes <= bin_bytes:
                    break
                remaining_bytes -= bin_bytes
            if low == high or bin_bytes <= tolerance_bytes:
                split_points[node_id] = (
                    low if 2 * remaining_bytes <= bin_bytes else high + 1
                )
            else:
                next_searches[node_id] = _SplitSearch(low, high, remaining_bytes)
        searches = next_searches
    return split_points


def _compute_histograms(
    points: DataFrame, tree: list[_KdNode], searches: dict[int, _SplitSearch]
) -> dict[int, list[tuple[int, int, int]]]:
    """Compute an equal-width histogram for each search, as (min key, max key, bytes) per bin."""
    num_bins = max(_MIN_BINS_PER_NODE, _BINS_PER_PASS // len(searches))
    ranges = [searches.get(node_id, _SplitSearch()) for node_id in range(len(tree))]
    node_col = F.col("node")
    low = literal_array([search.low for search in ranges], "long")[node_col]
    high = literal_array([search.high for search in ranges], "long")[node_col]
    key = F.col("keys")[literal_array([node.axis for node in tree], "int")[node_col]]
    bin_col = F.when(
        key.between(low, high), F.floor((key - low) / (high - low + 1) * num_bins)
    )
    bin_stats = (
        points.withColumn("node", _find_leaf(tree))
        .groupBy("node", bin_col)
        .agg(F.min(key), F.max(key), F.sum("bytes"))
    )
    histograms = defaultdict(list)
    for node_id, bin_id, *stats in bin_stats.collect():
        if bin_id is not None:
            histograms[node_id].append(tuple(stats))
    return histograms
