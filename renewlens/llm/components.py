"""Connected components using minimum-neighbour hooking and tree contraction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from renewlens.llm.frames import materialize_and_clean_shuffle


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges (`a`, `b`), map each `node` to its `root`, the smallest node in its component.

    Root nodes have no output row. The number of nodes with remaining edges at least halves every
    two iterations. Large components only appear as join keys between materialized tables, where
    Spark can split skewed partitions.
    """
    edges = materialize_and_clean_shuffle(normalize_edges(edges))
    roots = None
    while True:
        new_roots = _compress_paths(
            edges.groupBy(F.col("b").alias("node")).agg(F.min("a").alias("root"))
        )
        roots = (
            new_roots
            if roots is None
            else materialize_and_clean_shuffle(merge_roots(roots, new_roots))
        )
        edges = materialize_and_clean_shuffle(
            normalize_edges(
                with_root(with_root(edges, new_roots, "a", "a"), new_roots, "b", "b")
            )
        )
        if edges.isEmpty():
            return roots


def normalize_edges(edges: DataFrame) -> DataFrame:
    """Order each edge so that `a` < `b`, and drop self-loops and duplicates."""
    ordered = edges.select(
        F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")
    )
    return ordered.filter(F.col("a") < F.col("b")).distinct()


def with_root(
    df: DataFrame, roots: DataFrame, node_col: str, output_col: str
) -> DataFrame:
    """Set `output_col` to the root of `node_col`, defaulting to the node itself."""
    lookup = roots.select(F.col("node").alias(node_col), F.col("root").alias("_root"))
    return (
        df.join(lookup, node_col, "left")
        .withColumn(output_col, F.coalesce("_root", node_col))
        .drop("_root")
    )


def merge_roots(roots: DataFrame, new_roots: DataFrame) -> DataFrame:
    """Remap `roots` through `new_roots` and return the union of both mappings."""
    return new_roots.unionByName(with_root(roots, new_roots, "root", "root"))


def _compress_paths(parents: DataFrame) -> DataFrame:
    """Resolve each node to its root by pointer jumping, halving the tree depth per iteration."""
    parents = materialize_and_clean_shuffle(parents)
    while True:
        grandparents = materialize_and_clean_shuffle(
            with_root(parents, parents, "root", "above")
        )
        parents = grandparents.select("node", F.col("above").alias("root"))
        if grandparents.filter(F.col("above") != F.col("root")).isEmpty():
            return parents
