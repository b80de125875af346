"""Exact top-k inner product search, implemented as a Voronoi kNN join (Lu et al., VLDB 2012).

An extra coordinate maps all vectors onto a sphere, where a higher inner product means a shorter
distance. Queries and data are assigned to the cell of their nearest pivot. Per-cell statistics and
the triangle inequality bound the search radius of each cell's queries, so a data row is replicated
only to the query groups within that radius. Each group is then processed in blocks of bounded size.

Pruning is effective on clustered data. Without clusters, every row is replicated to every group.
"""

import math
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from renewlens.llm.arrays import struct_array
from renewlens.llm.frames import sliced_arrow_udf, materialize_and_clean_shuffle

# The routing table is broadcast and has at most one row per pair of pivots.
MAX_PIVOTS = 1024

_SAMPLE_PER_PIVOT = 32
_REFINEMENTS = 5
_SCORES_PER_TILE = 1 << 21
# Tolerance well above the rounding error of a distance on the unit sphere.
_SLACK = 1e-6


def quantize(vector: Column, scale: int = 256) -> Column:
    """Quantize each component x to floor(scale * x), or null if x is null, NaN or infinite."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.transform(scaled, lambda x: F.when(F.abs(x) < math.inf, F.floor(x)))


def top_inner_products(
    queries: DataFrame,
    data: DataFrame,
    k: int,
    *,
    pivots: int = 128,
    query_block: int = 2048,
    data_block: int = 8192,
) -> DataFrame:
    """Return each query's top `k` matches as `query_id`, 1-based `rank`, `vec_id` and `score`.

    Both inputs need a `vec_id` and an integer `vector`. Ties go to the smaller id, and a query
    never matches a row with its own id. Each task compares about `query_block` queries with
    `data_block` rows. Pivots are fitted on a bounded sample and affect only performance.

    A row is dropped if its id, its vector or any component is null, or if its squared norm is at
    least 2^62, where scores could overflow. Short vectors are zero-padded. Queries are
    deduplicated, but a duplicate data row can match twice. Empty input returns no rows.
    """
    if k < 1 or not 1 <= pivots <= MAX_PIVOTS:
        raise ValueError(f"k must be positive and pivots from 1 to {MAX_PIVOTS}.")
    spark = data.sparkSession
    queries = _filter_valid_vectors(queries).distinct()
    data = materialize_and_clean_shuffle(_filter_valid_vectors(data))
    if data.isEmpty() or queries.isEmpty():
        return spark.createDataFrame(
            [], "query_id long, rank int, vec_id long, score long"
        )

    sphere = _fit_sphere(data, pivots)
    queries = materialize_and_clean_shuffle(_with_cell(queries, sphere, is_query=True))
    data = _with_cell(data, sphere, is_query=False)
    groups, routes = _plan_search(
        queries, data, sphere.pivots, k, query_block, data_block
    )

    block_keys = ("group", "query_part", "data_part")
    query_blocks = _deal(
        queries.join(F.broadcast(groups), "cell"), "query_part", "data_part"
    )
    routed_data = data.join(F.broadcast(routes), "cell").filter(
        F.col("radius") >= F.col("min_radius")
    )
    candidates = (
        query_blocks.groupBy(*block_keys)
        .cogroup(_deal(routed_data, "data_part", "query_part").groupBy(*block_keys))
        .applyInArrow(
            lambda query_table, data_table: _top_k_in_block(
                query_table, data_table, k, sphere.width
            ),
            "query_id long, query_hash long, vec_id long, score long",
        )
    )
    rank_window = Window.partitionBy("query_id", "query_hash").orderBy(
        F.desc("score"), "vec_id"
    )
    rank = F.row_number().over(rank_window).alias("rank")
    return candidates.select("query_id", rank, "vec_id", "score").filter(
        F.col("rank") <= k
    )


@dataclass(frozen=True)
class _Sphere:
    """A unit-sphere embedding, with pivots, that reduces inner product search to kNN search."""

    width: int
    longest: float
    pivots: np.ndarray | None = None

    def lift(self, vectors: pa.Array, is_query: bool) -> np.ndarray:
        points = _to_matrix(vectors, self.width).astype(np.float64)
        if is_query:
            points /= np.linalg.norm(points, axis=1, keepdims=True).clip(1)
            return np.column_stack([points, np.zeros(len(points))])
        points /= self.longest
        return np.column_stack([points, np.sqrt((1 - (points**2).sum(axis=1)).clip(0))])

    def locate(self, vectors: pa.Array, is_query: bool) -> pa.Array:
        points = self.lift(vectors, is_query)
        cell = _nearest_centroid(points, self.pivots)
        return struct_array(
            cell=cell, radius=np.linalg.norm(points - self.pivots[cell], axis=1)
        )


def _filter_valid_vectors(rows: DataFrame) -> DataFrame:
    typed = rows.select(
        F.col("vec_id").cast("long"), F.col("vector").cast("array<long>")
    )
    return typed.filter(F.col("vec_id").isNotNull() & (_squared_length() < 2.0**62))


def _squared_length() -> Column:
    return F.aggregate("vector", F.lit(0.0), lambda acc, x: acc + x.cast("double") * x)


def _fit_sphere(data: DataFrame, pivots: int) -> _Sphere:
    stats = data.agg(F.count("*"), F.max(F.size("vector")), F.max(_squared_length()))
    row_count, width, max_squared_norm = stats.first()
    sphere = _Sphere(width, max(math.sqrt(max_squared_norm), 1.0))
    sample_size = pivots * _SAMPLE_PER_PIVOT
    oversampled = data.sample(min(1.0, 2 * sample_size / row_count), seed=0)
    sample = oversampled.orderBy(F.xxhash64("vec_id")).limit(sample_size).toArrow()
    points = sphere.lift(sample["vector"].combine_chunks(), is_query=False)
    centroids = points[:pivots]
    for _ in range(_REFINEMENTS):
        cells = _nearest_centroid(points, centroids)
        centroids = np.array(
            [points[cells == cell].mean(axis=0) for cell in np.unique(cells)]
        )
    return replace(sphere, pivots=centroids)


def _with_cell(rows: DataFrame, sphere: _Sphere, is_query: bool) -> DataFrame:
    locate_udf = sliced_arrow_udf(
        partial(sphere.locate, is_query=is_query),
        "cell long, radius double",
        limit=1 << 17,
    )
    return rows.withColumn("place", locate_udf("vector")).select(
        "vec_id", "vector", "place.*"
    )


def _plan_search(
    queries: DataFrame,
    data: DataFrame,
    pivots: np.ndarray,
    k: int,
    query_block: int,
    block: int,
) -> tuple[DataFrame, DataFrame]:
    """Return each query cell's group and the minimum radius each group needs per data cell."""
    query_stats = {
        row.cell: row
        for row in queries.groupBy("cell")
        .agg(F.count("*").alias("rows"), F.max("radius").alias("radius"))
        .collect()
    }
    # Hash ids into buckets and track each bucket's minimum distance to the pivot. Rows from k + 1
    # buckets have distinct ids, so at least k of them are not the query itself.
    data_stats = (
        data.groupBy(
            "cell", F.pmod(F.xxhash64("vec_id"), F.lit(4 * (k + 1))).alias("id_class")
        )
        .agg(F.count("*"), F.min("radius"), F.max("radius"))
        .toArrow()
    )
    data_cells, buckets, row_counts, min_radii, max_radii = (
        column.to_numpy() for column in data_stats.columns
    )
    distances = np.array([np.linalg.norm(pivots - pivot, axis=1) for pivot in pivots])

    def compute_radius_thresholds(cell: int) -> np.ndarray:
        upper_bounds = np.full(4 * (k + 1), np.inf)
        np.minimum.at(
            upper_bounds,
            buckets,
            query_stats[cell].radius + distances[cell, data_cells] + min_radii,
        )
        return (
            distances[cell]
            - query_stats[cell].radius
            - np.sort(upper_bounds)[k]
            - _SLACK
        )

    groups, routes = [], []
    query_counts = {cell: row.rows for cell, row in query_stats.items()}
    for group, query_cells in enumerate(
        _group_neighbouring_cells(query_counts, distances, query_block)
    ):
        thresholds = np.min(
            [compute_radius_thresholds(cell) for cell in query_cells], axis=0
        )
        in_range = max_radii >= thresholds[data_cells]
        partition_counts = (
            math.ceil(sum(query_counts[cell] for cell in query_cells) / query_block),
            math.ceil(row_counts[in_range].sum() / block),
        )
        groups += [(cell, group, *partition_counts) for cell in query_cells]
        routes += [
            (*route, group, *partition_counts)
            for route in enumerate(thresholds.tolist())
        ]
    group_schema = "group int, query_parts int, data_parts int"
    return (
        data.sparkSession.createDataFrame(groups, f"cell long, {group_schema}"),
        data.sparkSession.createDataFrame(
            routes, f"cell long, min_radius double, {group_schema}"
        ),
    )


def _group_neighbouring_cells(
    query_counts: dict[int, int], distances: np.ndarray, limit: int
) -> list[list[int]]:
    """Pack cells with their nearest neighbours into groups of up to `limit` queries."""
    groups, remaining = [], sorted(query_counts)
    while remaining:
        remaining.sort(key=distances[remaining[0]].item)
        num_cells = max(
            1,
            np.searchsorted(
                np.cumsum([query_counts[cell] for cell in remaining]), limit, "right"
            ),
        )
        groups.append(remaining[:num_cells])
        remaining = remaining[num_cells:]
    return groups


def _deal(rows: DataFrame, own_part: str, other_part: str) -> DataFrame:
    """Hash-partition one side of the join and replicate it to every partition of the other side."""
    return rows.select(
        "group",
        F.pmod(F.hash("vec_id", "vector"), F.col(f"{own_part}s")).alias(own_part),
        F.explode(F.sequence(F.lit(0), F.col(f"{other_part}s") - 1)).alias(other_part),
        "vec_id",
        "vector",
        F.xxhash64("vector").alias("vector_hash"),
    )


def _top_k_in_block(queries: pa.Table, data: pa.Table, k: int, width: int) -> pa.Table:
    data = data.sort_by("vec_id")
    query_ids = queries["vec_id"].to_numpy()
    data_ids = data["vec_id"].to_numpy()
    query_matrix, data_matrix = (
        _to_matrix(table["vector"].combine_chunks(), width) for table in (queries, data)
    )
    # Floating-point products are much faster, and exact as long as every partial sum is below 2^53.
    if (
        width
        * int(abs(query_matrix).max(initial=0))
        * int(abs(data_matrix).max(initial=0))
        < 2**53
    ):
        query_matrix = query_matrix.astype(np.float64)
        data_matrix = data_matrix.astype(np.float64)

    matches = [np.empty((3, 0), np.int64)]
    excluded_score = np.iinfo(np.int64).min
    step = max(1, _SCORES_PER_TILE // max(len(data), 1))
    for start in range(0, len(queries) if len(data) else 0, step):
        scores = (query_matrix[start : start + step] @ data_matrix.T).astype(np.int64)
        scores[query_ids[start : start + step, None] == data_ids] = excluded_score
        kth = max(len(data) - k, 0)
        thresholds = np.partition(scores, kth, axis=1)[:, [kth]].clip(
            excluded_score + 1
        )
        query_idx, data_idx = np.nonzero(scores >= thresholds)
        data_idx = data_idx[np.lexsort((-scores[query_idx, data_idx], query_idx))]
        is_top_k = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        matches.append(
            np.stack([start + query_idx, data_idx, scores[query_idx, data_idx]])[
                :, is_top_k
            ]
        )
    query_idx, data_idx, top_scores = np.hstack(matches)
    return pa.table(
        {
            "query_id": query_ids[query_idx],
            "query_hash": queries["vector_hash"].to_numpy()[query_idx],
            "vec_id": data_ids[data_idx],
            "score": top_scores,
        }
    )


def _to_matrix(vectors: pa.Array, width: int) -> np.ndarray:
    """Zero-pad or truncate vectors to `width`; extra components would only be multiplied by zero."""
    lengths = pc.list_value_length(vectors).to_numpy()
    has_value = np.arange(lengths.max(initial=width)) < lengths[:, None]
    matrix = np.zeros(has_value.shape, np.int64)
    matrix[has_value] = vectors.flatten().to_numpy()
    return matrix[:, :width]


def _nearest_centroid(points: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.argmax(points @ centroids.T - (centroids**2).sum(axis=1) / 2, axis=1)
