import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from renewlens.llm import queries
from renewlens.llm.frames import text_hash
from renewlens.llm.sharding import assign_shards, write_shards
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import collect_multiset, make_df, collect_tuples


def group_by_shard(assignment):
    shards = defaultdict(list)
    for row in assignment.collect():
        shards[row.shard].append(row)
    for rows in shards.values():
        assert sorted(row.slot for row in rows) == list(range(len(rows)))
    return shards


def test_square_grid_is_partitioned_into_quadrants(spark):
    grid = make_df(
        spark, "x int, y int", [(x, y) for x in range(10) for y in range(10)]
    )
    shards = group_by_shard(
        assign_shards(grid, F.lit(8), {"x": grid.x, "y": grid.y}, target_bytes=200)
    )
    quadrants = {
        shard: {(row.x // 5, row.y // 5) for row in rows}
        for shard, rows in shards.items()
    }
    assert quadrants == {0: {(0, 0)}, 1: {(0, 1)}, 2: {(1, 0)}, 3: {(1, 1)}}


def test_hot_key_is_split_and_assignment_is_independent_of_partitioning(spark):
    rng = random.Random(8)
    sources = ["hot"] * 6 + ["a", "b", "", None]
    scores = [1.0] * 8 + [None, math.nan, math.inf, -2.0]
    rows = [(i, *map(rng.choice, (sources, scores, range(100)))) for i in range(2000)]
    df = make_df(spark, "id long, source string, score double, bytes long", rows)
    dimensions = {"source": F.col("source"), "score": F.col("score")}
    assignment = assign_shards(df, F.col("bytes"), dimensions, shards=7)
    sizes = [
        sum(row.bytes for row in shard) for shard in group_by_shard(assignment).values()
    ]
    assert sizes == pytest.approx([sum(sizes) / 7] * 7, abs=100)
    repartitioned = assign_shards(
        df.repartition(5), F.col("bytes"), dimensions, shards=7
    )
    assert collect_multiset(
        assignment.select("id", "shard", "slot")
    ) == collect_multiset(repartitioned.select("id", "shard", "slot"))


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_edge_case_documents_are_written_to_assigned_shards(spark, rows, tmp_path):
    docs = make_documents_df(spark, rows)
    size = F.length("text").alias("size")
    metadata = docs.select("doc_id", text_hash(), size, "row", "shard")
    assignment = assign_shards(
        metadata, F.col("size"), {"size": F.col("size")}, shards=3
    )
    write_shards(docs, assignment, path := str(tmp_path / "shards"))
    written = spark.read.schema("doc_id long, text string, shard int").parquet(path)
    assert collect_multiset(written.select("doc_id", "text")) == Counter(rows)
    stored_order = sorted(
        collect_tuples(written.select("shard", "doc_id")), key=lambda row: row[0]
    )
    assert stored_order == collect_tuples(
        assignment.orderBy("shard", "slot").select("shard", "doc_id")
    )


def test_query_produces_forty_balanced_shards(spark, sample_dir):
    shards = group_by_shard(queries.document_shards(spark, sample_dir))
    sizes = [sum(row.size for row in rows) for rows in shards.values()]
    max_doc_size = max(row.size for rows in shards.values() for row in rows)
    assert sorted(shards) == list(range(40))
    assert sizes == pytest.approx([sum(sizes) / 40] * 40, abs=max_doc_size)
